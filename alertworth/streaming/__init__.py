"""Structured Streaming versions of the jobs, reading Parquet files from a landing folder.

Labels arrive weeks after their payments and decisions can be redelivered at any time, so no stream
sets a watermark. State is persisted in the ledger tables instead of a state store.
"""
