"""Incrementally maintained ledgers built from the decision log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.functions.logic import is_true
from alertworth.functions.numbers import or_zero
from alertworth.functions.times import MICROS_PER_HOUR, micros_between
from alertworth.ledgers.ledger import Ledger
from alertworth.operators import decisions as decision_log
from alertworth.operators.joins import lookup_join, union_by_name
from alertworth.sources.merge_store import MergedTable, build_key_pushdown_filter
from alertworth.sources.scratch import checkpoint, written


class FirstDecisions(Ledger):
    """Tracks each entity's first decision. An earlier decision replaces the stored one, however late it arrives."""

    FIRST = MergedTable(
        "first",
        "entity_id string, created_at timestamp, decision string, source string, subcategory string",
        decision_log.earliest_per_entity,
    )

    def merge(self, decisions: DataFrame) -> None:
        """Merge a batch of decisions, which must include the `subcategory` column."""
        self.commit({self.FIRST: decision_log.earliest_per_entity(decisions)})

    def result(self) -> DataFrame:
        return decision_log.mark_incremental(self.read(self.FIRST))


def _deduplicate_decisions(decisions: DataFrame, seen: DataFrame) -> DataFrame:
    """Deduplicate a batch, drop decisions whose id is already in `seen`, and add `synced_micros`.

    Duplicates of a decision share its sync time, so only stored ids within the batch's sync time range are read.
    """
    incoming = decisions.withColumn("synced_micros", F.unix_micros("synced_at"))
    min_synced, max_synced = incoming.agg(
        F.min("synced_micros"), F.max("synced_micros")
    ).first()
    seen_in_range = seen.where(F.col("synced_micros").between(min_synced, max_synced))
    return checkpoint(
        incoming.distinct().join(seen_in_range, "decision_id", "left_anti")
    )


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("decisions", "late_decisions")]
    return counts.groupBy("hour_start", "source", "decision").agg(*sums)


class DecisionCounts(Ledger):
    """Tracks hourly decision counts, deduplicating decisions across all batches."""

    SEEN = MergedTable("seen", "decision_id bigint, synced_micros bigint")
    COUNTS = MergedTable(
        "counts",
        "hour_start timestamp, source string, decision string, decisions bigint, late_decisions bigint",
        _sum_hourly_counts,
    )

    def merge(self, decisions: DataFrame) -> None:
        incoming = decisions.select(
            "decision_id", "created_at", "synced_at", "source", "decision"
        )
        new_decisions = _deduplicate_decisions(incoming, self.read(self.SEEN))
        self.commit(
            {
                self.SEEN: new_decisions,
                self.COUNTS: decision_log.count_decisions_by_hour(new_decisions),
            }
        )

    def result(self) -> DataFrame:
        return self.read(self.COUNTS)


def _get_earliest_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy("payment_id").agg(
        *[F.min(name).alias(name) for name in ("created_at", "first_decided_at")]
    )


class UndecidedPayments(Ledger):
    """Tracks payments not decided within an hour. A decision made in time clears a payment even if it arrives late."""

    TIMES = MergedTable(
        "times",
        "payment_id string, created_at timestamp, first_decided_at timestamp",
        _get_earliest_times,
    )

    def merge(self, payments: DataFrame, decisions: DataFrame) -> None:
        creation_times = payments.select("payment_id", "created_at")
        decision_times = decisions.select(
            F.col("entity_id").alias("payment_id"),
            F.col("created_at").alias("first_decided_at"),
        )
        self.commit(
            {
                self.TIMES: _get_earliest_times(
                    union_by_name(creation_times.dropna(), decision_times.dropna())
                )
            }
        )

    def result(self) -> DataFrame:
        decided_in_time = is_true(
            micros_between("created_at", "first_decided_at") <= MICROS_PER_HOUR
        )
        return self.read(self.TIMES).where(F.isnotnull("created_at") & ~decided_in_time)


def _get_latest_revision(periods: DataFrame) -> DataFrame:
    key_columns = ("entity_id", "period_no")
    revision = F.struct(
        "revision",
        *[name for name in periods.columns if name not in (*key_columns, "revision")],
    )
    return (
        periods.groupBy(*key_columns)
        .agg(F.max(revision).alias("latest"))
        .select(*key_columns, "latest.*")
    )


class DecisionHistory(Ledger):
    """Tracks each entity's decision states with their validity periods (SCD Type 2). Merges are idempotent."""

    LOG = MergedTable(
        "log",
        "entity_id string, created_at timestamp, decision_id bigint, decision string, synced_micros bigint",
        sorted_by=("entity_id", "created_at", "decision_id"),
    )
    PERIODS = MergedTable(
        "periods",
        """entity_id string, period_no bigint, revision int, decision string, valid_from timestamp,
        valid_to timestamp, decisions bigint, first_id bigint""",
        _get_latest_revision,
        sorted_by=("entity_id", "period_no"),
    )

    def merge(self, decisions: DataFrame) -> None:
        """Rebuild each affected entity's history, starting from the period containing its earliest new decision.

        For in-order data, only the open period is rebuilt. Adding decisions never reduces the number of
        periods, so rebuilt periods are upserted by period number and no deletes are needed.
        """
        key_filter = build_key_pushdown_filter(decisions, "entity_id")
        log_columns = ["entity_id", "created_at", "decision_id", "decision"]
        stored_log = self.parts(self.LOG).where(key_filter)
        new_decisions = _deduplicate_decisions(
            decisions.select(*log_columns, "synced_at").dropna(), stored_log
        )

        sort_key = F.struct("created_at", "decision_id")
        period_start = F.struct(
            F.col("valid_from").alias("created_at"),
            F.col("first_id").alias("decision_id"),
        )
        starts_before_change = period_start < F.col("changed_from")
        affected_entities = new_decisions.groupBy("entity_id").agg(
            F.min(sort_key).alias("changed_from")
        )
        resume_points = written(
            _get_latest_revision(
                lookup_join(
                    self.parts(self.PERIODS).where(key_filter),
                    affected_entities,
                    "entity_id",
                    "inner",
                )
            )
            .groupBy("entity_id")
            .agg(
                F.max(F.when(starts_before_change, period_start)).alias("resume_at"),
                F.max(F.when(starts_before_change, F.col("period_no") - 1)).alias(
                    "settled"
                ),
            )
        )

        replay_log = lookup_join(stored_log, resume_points, "entity_id", "inner").where(
            ~is_true(sort_key < F.col("resume_at"))
        )
        rebuilt_periods = decision_log.build_decision_periods(
            union_by_name(replay_log, new_decisions).select(*log_columns)
        )
        renumbered_periods = lookup_join(
            rebuilt_periods, resume_points, "entity_id"
        ).withColumns(
            {
                "period_no": F.col("period_no") + or_zero("settled"),
                "revision": F.lit(self.batch_count() + 1),
            }
        )
        self.commit({self.LOG: new_decisions, self.PERIODS: renumbered_periods})

    def result(self) -> DataFrame:
        return self.read(self.PERIODS).drop("revision", "first_id")
