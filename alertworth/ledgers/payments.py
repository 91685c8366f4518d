"""Incrementally maintained ledgers built from payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertworth.ledgers.ledger import Ledger
from alertworth.operators.joins import lookup_join, union_by_name
from alertworth.operators.signals import (
    sessionize_payments,
    assign_payment_slots,
    span_aggregates,
)
from alertworth.sources.merge_store import MergedTable
from alertworth.sources.scratch import checkpoint, written

_SPAN_SCHEMA = (
    "first_at timestamp, last_at timestamp, payments bigint, total_amount decimal(28,2)"
)


def _merge_slots(slots: DataFrame) -> DataFrame:
    return slots.groupBy("org_id", "slot", "delivery_method_id").agg(*span_aggregates())


def _get_latest_revision(runs: DataFrame) -> DataFrame:
    """Return the latest revision of each session.

    A tombstone has zero payments, so a session rebuilt in the same revision takes precedence over it.
    """
    revision = F.struct("revision", "payments", "last_at", "total_amount", "payees")
    latest = runs.groupBy("org_id", "first_at").agg(F.max(revision).alias("latest"))
    return latest.select("org_id", "first_at", "latest.*")


def _get_earliest_per_payer(spans: DataFrame) -> DataFrame:
    return spans.groupBy("org_id").agg(F.min("first_at").alias("since"))


def _min_since_literal(payers: DataFrame) -> Column:
    """Return the minimum `since` as a literal, enabling predicate pushdown when scanning the stored state."""
    return F.timestamp_micros(
        F.lit(payers.agg(F.unix_micros(F.min("since"))).first()[0]).cast("long")
    )


class PaymentBursts(Ledger):
    """Tracks sessions (runs) of closely spaced payments per payer. A late-arriving payment can merge two sessions."""

    MAX_GAP = timedelta(minutes=30)
    MIN_PAYMENTS = 3

    SLOTS = MergedTable(
        "slots",
        f"org_id bigint, slot bigint, delivery_method_id bigint, {_SPAN_SCHEMA}",
        _merge_slots,
        ("last_at", "org_id"),
    )
    RUNS = MergedTable(
        "runs",
        f"org_id bigint, revision int, {_SPAN_SCHEMA}, payees bigint",
        _get_latest_revision,
        ("last_at", "org_id"),
    )

    def merge(self, payments: DataFrame) -> None:
        """Tombstone and rebuild each payer's sessions from its earliest new payment on, leaving older ones unchanged.

        A revision never moves a session's end earlier, so sessions that ended more than `MAX_GAP` before
        that payment can be filtered out before revisions are compared.
        """
        new_slots = checkpoint(
            _merge_slots(assign_payment_slots(payments, self.MAX_GAP))
        )
        affected_payers = _get_earliest_per_payer(new_slots)
        recent_runs = self.parts(self.RUNS).where(
            F.col("last_at")
            >= _min_since_literal(affected_payers) - F.lit(self.MAX_GAP)
        )
        revisions = lookup_join(recent_runs, affected_payers, "org_id", "inner")
        affected_revisions = revisions.where(
            F.col("last_at") >= F.col("since") - F.lit(self.MAX_GAP)
        )
        stale_runs = written(
            _get_latest_revision(affected_revisions).where(F.col("payments") > 0)
        )

        resume_points = _get_earliest_per_payer(union_by_name(new_slots, stale_runs))
        recent_slots = self.parts(self.SLOTS).where(
            F.col("last_at") >= _min_since_literal(resume_points)
        )
        replay_slots = lookup_join(
            recent_slots, resume_points, "org_id", "inner"
        ).where(F.col("last_at") >= F.col("since"))
        runs = union_by_name(
            sessionize_payments(union_by_name(replay_slots, new_slots), self.MAX_GAP),
            stale_runs.withColumn("payments", F.lit(0)),
        )
        self.commit(
            {
                self.SLOTS: new_slots,
                self.RUNS: runs.withColumn("revision", F.lit(self.batch_count() + 1)),
            }
        )

    def result(self) -> DataFrame:
        bursts = self.read(self.RUNS).where(F.col("payments") >= self.MIN_PAYMENTS)
        return bursts.select(
            "org_id", "first_at", "last_at", "payments", "total_amount", "payees"
        )
