"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Each module implements one operator that takes DataFrames and returns a DataFrame, and `queries` applies
them to stored tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
