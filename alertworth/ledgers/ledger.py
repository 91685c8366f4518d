"""Abstract base class for ledgers."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from alertworth.sources.merge_store import MergeStore


class Ledger(MergeStore, ABC):
    """A materialized result and the state needed to update it incrementally."""

    @abstractmethod
    def merge(self, *inputs: DataFrame) -> None:
        """Merge one batch of each input in exactly one commit."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the latest commit."""
