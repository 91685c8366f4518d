"""Helpers shared by multiple jobs."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from alertworth.operators import (
    alerts,
    decisions,
    facts,
    incremental,
    labels,
    precision,
    queue,
)
from alertworth.operators.joins import BloomKeyFilter
from alertworth.settings import Settings
from alertworth.sources.scratch import written
from alertworth.sources.tables import Tables, ensure_min_partitions

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 100


def log_rows(level: int, message: str, rows: DataFrame) -> None:
    """Log one line per row, formatting `message` with its values. Output is truncated at `_MAX_LOGGED_ROWS`
    and followed by the total count, so callers must also write the full result to the output folder.
    """
    first_rows = rows.take(_MAX_LOGGED_ROWS + 1)
    for row in first_rows[:_MAX_LOGGED_ROWS]:
        log.log(level, message, *row)
    if len(first_rows) > _MAX_LOGGED_ROWS:
        log.log(
            level,
            "... and more, %d in all; the output folder lists every one",
            rows.count(),
        )


def compute_precision(tables: Tables, settings: Settings) -> DataFrame:
    review_queue = queue.build_review_queue(tables["review_sheet"], settings)
    return precision.alert_precision(review_queue, tables["payment_labels"], settings)


def load_wide_payments(tables: Tables) -> DataFrame:
    tables.require(["payments", "organizations", "delivery_methods"])
    payments = ensure_min_partitions(tables["payments"], "payment_id")
    return facts.denormalise_payments(
        payments, tables["organizations"], tables["delivery_methods"]
    )


def load_first_decisions(tables: Tables) -> DataFrame:
    return decisions.first_decisions(tables["decisions"], tables["decision_codes"])


class Hits:
    """Materialised hit rows with a `payment_id`, plus the decisions and labels for those payments.

    Decisions and labels are Bloom-filtered at scan time, so sorts and shuffles scale with the number of hits
    rather than the full history. The subsequent join with the hits removes any false positives.
    """

    def __init__(self, tables: Tables, rows: DataFrame):
        self.rows = written(rows)
        self._tables = tables
        self._wanted = BloomKeyFilter(self.rows, "payment_id", self.rows.count())

    def decisions(self) -> DataFrame:
        return self._wanted.narrow(self._tables["decisions"], "entity_id")

    def labels(self) -> DataFrame:
        return self._wanted.narrow(self._tables["payment_labels"], "payment_id")

    def first_decisions(self) -> DataFrame:
        return decisions.first_decisions(
            self.decisions(), self._tables["decision_codes"]
        )

    def outcomes(self, first: DataFrame | None = None) -> DataFrame:
        """Return hits not blocked for fraud, with label totals. If given, `first` replaces the decision log."""
        first = (
            self.first_decisions()
            if first is None
            else self._wanted.narrow(first, "entity_id")
        )
        return incremental.attach_outcomes(
            self.rows, first, labels.aggregate_labels(self.labels())
        )


class Replay:
    """A replay over both timeframes of the alerts in `conditions`, or of all defined alerts by default."""

    def __init__(
        self, tables: Tables, settings: Settings, conditions: DataFrame | None = None
    ):
        self.tables = tables
        self.settings = settings
        self.wide = load_wide_payments(tables)
        self.book = alerts.load_alerts(
            tables["alert_conditions"] if conditions is None else conditions,
            self.wide.schema,
        )

    def flagged(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Return one row per timeframe and flagged payment."""
        return alerts.replay_alerts(self.wide, self.book, self.settings, extra_columns)

    def outcomes(
        self, extra_columns: Sequence[str] = (), first: DataFrame | None = None
    ) -> DataFrame:
        """Return the flagged payments that were not blocked for fraud, with their label totals.

        If `first` is not provided, first decisions are derived from the decision log.
        """
        return Hits(self.tables, self.flagged(extra_columns)).outcomes(first)

    def statuses(self) -> DataFrame:
        return incremental.get_alert_statuses(self.tables.spark, self.book)
