"""Incrementally maintained ledgers built from the analysts' review sheet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertworth.functions.logic import is_true
from alertworth.functions.numbers import or_zero, sum_or_zero
from alertworth.functions.text import split_names
from alertworth.ledgers.ledger import Ledger
from alertworth.operators.joins import lookup_join, union_by_name
from alertworth.operators.labels import FRAUD_VERDICTS
from alertworth.operators.precision import with_precision
from alertworth.operators.queue import clean_sheet, has_id
from alertworth.sources.merge_store import MergedTable, build_key_pushdown_filter
from alertworth.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def _merge_records_by_payment(records: DataFrame) -> DataFrame:
    """Merge records into one per payment, deduplicating alert names so that repeated flags don't grow the state."""
    last_row = F.struct("source_file", "row_no", "reviewed", "risk_status_enum")
    exploded = records.select("*", F.posexplode_outer("alerts").alias("place", "alert"))
    merged = exploded.groupBy("payment_id").agg(
        F.max(last_row).alias("last_row"),
        F.min("first_added_at").alias("first_added_at"),
        F.sort_array(F.collect_set("alert")).alias("alerts"),
        sum_or_zero(F.when(or_zero("place") == 0, F.col("sheet_rows"))).alias(
            "sheet_rows"
        ),
    )
    return merged.select(
        "payment_id", "last_row.*", "first_added_at", "alerts", "sheet_rows"
    )


class ReviewRecords(Ledger):
    """Tracks one record per flagged payment, with its latest verdict and every alert that flagged it."""

    RECORDS = MergedTable(
        "records",
        """payment_id string, source_file string, row_no bigint, reviewed string, risk_status_enum string,
        first_added_at timestamp, alerts array<string>, sheet_rows bigint""",
        _merge_records_by_payment,
    )
    EXPORTS = MergedTable(
        "exports", "source_file string, sheet_rows bigint, without_id bigint"
    )

    def merge(self, sheet: DataFrame) -> None:
        """Merge complete sheet exports, skipping any whose `source_file` has already been loaded."""
        loaded_files = self.read(self.EXPORTS).select("source_file")
        new_rows = clean_sheet(
            lookup_join(sheet, loaded_files, "source_file", "left_anti")
        )
        export_stats = new_rows.groupBy("source_file").agg(
            F.count("*").alias("sheet_rows"), F.count_if(~has_id()).alias("without_id")
        )
        records = new_rows.where(has_id()).withColumns(
            {
                "first_added_at": F.col("added_at"),
                "alerts": split_names("alert_codes"),
                "sheet_rows": F.lit(1),
            }
        )
        self.commit(
            {
                self.RECORDS: _merge_records_by_payment(records),
                self.EXPORTS: export_stats,
            }
        )

    def log_totals(self) -> None:
        totals = (
            self.read(self.EXPORTS)
            .agg(F.count("*"), sum_or_zero("sheet_rows"), sum_or_zero("without_id"))
            .first()
        )
        log.info(
            "%d exports with %d rows are loaded; %d rows were skipped for lacking an id",
            *totals,
        )

    def result(self) -> DataFrame:
        return self.read(self.RECORDS)


class PrecisionTally(Ledger):
    """Tracks precision per group of pairs as new pairs and fraud labels arrive.

    Pairs not yet counted as fraud are stored by payment and reclassified when the payment's first
    fraud label arrives. Subsequent labels for that payment, true or false, have no effect.
    """

    FRAUDS = MergedTable("frauds", "payment_id string", sorted_by=("payment_id",))

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_schema: str = "alert string, day date",
    ):
        super().__init__(spark, path)
        self._group = StructType.fromDDL(group_schema).names
        self._open = MergedTable(
            "open_pairs",
            f"payment_id string, {group_schema}, pairs bigint",
            sorted_by=("payment_id", *self._group),
        )
        self._counts = MergedTable(
            "counts",
            f"{group_schema}, total_payments bigint, fraud_payments bigint",
            self._add_up,
        )

    def merge(self, pairs: DataFrame | None, labels: DataFrame) -> None:
        """Merge new labels and, optionally, new reviewed pairs, which must include the grouping columns."""
        fraud_ids = labels.where("is_fraud").select("payment_id").distinct()
        key_filter = build_key_pushdown_filter(
            fraud_ids if pairs is None else union_by_name(fraud_ids, pairs),
            "payment_id",
        )
        stored_frauds = self.parts(self.FRAUDS).where(key_filter)
        new_frauds = checkpoint(
            fraud_ids.join(stored_frauds, "payment_id", "left_anti")
        )
        stored_open_pairs = self.parts(self._open).where(key_filter)
        count_deltas = lookup_join(
            stored_open_pairs, new_frauds, "payment_id", "left_semi"
        ).withColumns({"total_payments": F.lit(0), "fraud_payments": F.col("pairs")})
        new_open_pairs = stored_open_pairs.where(F.lit(False))

        if pairs is not None:
            frauds = union_by_name(stored_frauds, new_frauds).withColumn(
                "by_label", F.lit(True)
            )
            is_fraud = is_true("by_label") | F.col("risk_status_enum").isin(
                *FRAUD_VERDICTS
            )
            batch_counts = checkpoint(
                lookup_join(pairs, frauds, "payment_id")
                .groupBy("payment_id", *self._group)
                .agg(
                    F.count("*").alias("total_payments"),
                    F.count_if(is_fraud).alias("fraud_payments"),
                )
                .withColumn("pairs", F.col("total_payments") - F.col("fraud_payments"))
            )
            count_deltas = union_by_name(count_deltas, batch_counts)
            new_open_pairs = batch_counts.where(F.col("pairs") > 0)
        self.commit(
            {
                self.FRAUDS: new_frauds,
                self._open: new_open_pairs,
                self._counts: self._add_up(count_deltas),
            }
        )

    def result(self, after_batch: int | None = None) -> DataFrame:
        return with_precision(self.read(self._counts, after_batch))

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self._group).agg(
            *[F.sum(name).alias(name) for name in ("total_payments", "fraud_payments")]
        )
