"""Job entry points. Each takes a SparkSession and the location of the input tables, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under the shared
checkpoint directory. Jobs that depend on the current time or on thresholds take `settings`.
"""
