"""Incrementally maintained ledgers built from fraud labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, micros_between
from alertworth.ledgers.ledger import Ledger
from alertworth.operators.joins import lookup_join, union_by_name
from alertworth.operators.labels import latest_labels
from alertworth.operators.ordered import as_of_join
from alertworth.sources.merge_store import MergedTable
from alertworth.sources.schemas import INPUT_SCHEMAS

_FLAG_COLUMNS = ("source_file", "row_no", "payment_id", "added_at")
_FLAG_SCHEMA = (
    "source_file string, row_no bigint, payment_id string, added_at timestamp"
)


class CurrentLabels(Ledger):
    """Tracks the latest label for each payment. Merges are idempotent."""

    LABELS = MergedTable("labels", INPUT_SCHEMAS["payment_labels"], latest_labels)

    def merge(self, labels: DataFrame) -> None:
        self.commit({self.LABELS: latest_labels(labels)})

    def result(self) -> DataFrame:
        return self.read(self.LABELS)


def _get_earliest_confirmation(confirmations: DataFrame) -> DataFrame:
    return confirmations.groupBy(*_FLAG_COLUMNS).agg(
        F.min("confirmed_at").alias("confirmed_at")
    )


class FraudConfirmations(Ledger):
    """Tracks sheet rows whose payment was labelled fraud within `WITHIN_DAYS` days of being flagged.

    Flags and labels may arrive in either order.
    """

    WITHIN_DAYS = 14

    FLAGS = MergedTable(
        "flags", _FLAG_SCHEMA, sorted_by=("added_at", "source_file", "row_no")
    )
    FRAUDS = MergedTable(
        "frauds",
        "payment_id string, labeled_at timestamp",
        lambda df: df.distinct(),
        ("labeled_at", "payment_id"),
    )
    CONFIRMED = MergedTable(
        "confirmed",
        f"{_FLAG_SCHEMA}, confirmed_at timestamp",
        _get_earliest_confirmation,
    )

    def merge(self, flags: DataFrame, labels: DataFrame) -> None:
        """Merge cleaned, timestamped sheet rows and labels, and recompute matches for the affected payments.

        A new flag can only match labels at or after its timestamp, and a new label can only match flags within
        its lookback window, so older state is not read. Late-arriving rows just extend the scan further back.
        """
        new_flags = flags.select(*_FLAG_COLUMNS)
        new_frauds = (
            labels.where("is_fraud")
            .select("payment_id", "labeled_at")
            .dropna()
            .distinct()
        )
        affected_ids = (
            union_by_name(new_flags, new_frauds).select("payment_id").distinct()
        )
        lower_bound_micros = F.coalesce(
            F.unix_micros("added_at"),
            F.unix_micros("labeled_at") - self.WITHIN_DAYS * MICROS_PER_DAY,
        )
        scan_start = F.timestamp_micros(
            F.lit(
                union_by_name(new_flags, new_frauds)
                .agg(F.min(lower_bound_micros))
                .first()[0]
            ).cast("long")
        )

        stored_frauds = self.parts(self.FRAUDS).where(F.col("labeled_at") >= scan_start)
        frauds = union_by_name(
            lookup_join(stored_frauds, affected_ids, "payment_id", "left_semi"),
            new_frauds,
        )
        all_flags = union_by_name(
            self.parts(self.FLAGS).where(F.col("added_at") >= scan_start), new_flags
        )
        candidate_flags = lookup_join(
            all_flags, frauds.select("payment_id").distinct(), "payment_id", "left_semi"
        )
        confirmed = (
            as_of_join(
                candidate_flags,
                frauds,
                "payment_id",
                -F.unix_micros("added_at"),
                -F.unix_micros("labeled_at"),
            )
            .withColumn("confirmed_at", F.col("latest_event.labeled_at"))
            .where(
                micros_between("added_at", "confirmed_at")
                <= self.WITHIN_DAYS * MICROS_PER_DAY
            )
        )
        self.commit(
            {self.FLAGS: new_flags, self.FRAUDS: new_frauds, self.CONFIRMED: confirmed}
        )

    def result(self) -> DataFrame:
        lead_seconds = F.floor(
            micros_between("added_at", "confirmed_at") / MICROS_PER_SECOND
        )
        return self.read(self.CONFIRMED).withColumn("lead_seconds", lead_seconds)
