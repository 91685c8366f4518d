"""Persisted tables that are updated incrementally by a scheduled batch load or a stream.

A ledger's `merge` applies one batch and `result` returns the current table. Late-arriving rows are
always accepted: the result does not depend on batch boundaries or arrival order.
"""
