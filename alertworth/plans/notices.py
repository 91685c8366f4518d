"""Run-level status notices, posted in addition to the per-alert threads."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.operators.joins import union_by_name
from alertworth.plans import layout
from alertworth.plans.run import Run
from alertworth.plans.stages import read_qualifying_alerts, write_markdown
from alertworth.settings import Settings
from alertworth.sources.chat import Channel, Message
from alertworth.sources.tables import collect_definitions, create_local_dataframe

log = logging.getLogger(__name__)

# Message template for each notice kind, in reporting order.
_MESSAGE_TEMPLATES = {
    "precision_failed": "Precision could not be computed, so no alert was judged. This needs a manual check.",
    "run_failed": "A stage failed, so there is no report. This needs a manual check.",
    "no_payments": "No payments are in scope, so no alert was judged. Check that the review sheet is being filled.",
    "evaluated": "Alerts evaluated: {count}.",
    "qualified": "Alerts precise enough to replay: {count}{names}.",
    "not_fetched": "Precise alerts whose SQL could not be fetched: {count}{names}.",
    "alert_failed": "Alerts that could not be replayed: {count}{names}.",
    "alert_skipped": "Alerts skipped for lack of conditions: {count}{names}.",
    "escalated": "Alerts escalated: {count}{names}.",
    "nothing_escalated": "No alert met the escalation threshold.",
    "conversion_failed": "Rule conversion failed, so no candidate rules are shown.",
    "sent": "Threads sent: {count}{names}.",
    "send_failed": "Threads that could not be sent in full: {count}{names}.",
}
_ALWAYS_REPORTED_KINDS = ("evaluated", "qualified", "escalated", "sent")


@dataclass(frozen=True)
class Notice:
    kind: str
    alerts: tuple[str, ...] = ()

    def body(self, settings: Settings) -> str:
        names = f" ({', '.join(self.alerts)})" if self.alerts else ""
        return f"Run of {settings.today.date()}. " + _MESSAGE_TEMPLATES[
            self.kind
        ].format(count=len(self.alerts), names=names)


def build_failure_notice(run: Run) -> Notice:
    return Notice("precision_failed" if "precision" in run.failures else "run_failed")


def build_completion_notices(run: Run, receipts_df: DataFrame) -> list[Notice]:
    """Build the notices for a run that produced a report, using its threads' delivery receipts."""
    qualified_df = read_qualifying_alerts(run.folder, run.settings)
    incremental_df = run.folder.read(layout.INCREMENTAL_VALUE)
    threads_df = receipts_df.groupBy("alert_name").agg(
        F.bool_and(F.col("status") == "sent").alias("whole")
    )
    dfs_by_kind = {
        "evaluated": run.folder.read(layout.PRECISION).withColumnRenamed(
            "alert", "alert_name"
        ),
        "qualified": qualified_df,
        "not_fetched": qualified_df.where(~F.col("fetched")),
        "alert_failed": incremental_df.where(F.col("status") == "failed"),
        "alert_skipped": incremental_df.where(F.col("status") == "skipped"),
        "escalated": incremental_df.where("passes_threshold"),
        "sent": threads_df.where("whole"),
        "send_failed": threads_df.where(~F.col("whole")),
    }
    combined_df = union_by_name(
        *[
            df.select(F.lit(kind).alias("kind"), "alert_name")
            for kind, df in dfs_by_kind.items()
        ]
    )
    alerts_by_kind = {kind: [] for kind in _ALWAYS_REPORTED_KINDS}
    for kind, name in sorted(collect_definitions(combined_df.distinct())):
        alerts_by_kind.setdefault(kind, []).append(name)
    if not alerts_by_kind["escalated"]:
        alerts_by_kind["nothing_escalated"] = []
    if "rule_candidates" in run.failures:
        alerts_by_kind["conversion_failed"] = []
    return [
        Notice(kind, tuple(alerts_by_kind[kind]))
        for kind in _MESSAGE_TEMPLATES
        if kind in alerts_by_kind
    ]


def publish_notices(notices: Sequence[Notice], run: Run, channel: Channel) -> None:
    """Post the notices as one message and save them. Posting failures are caught to avoid masking other errors."""
    bodies = [notice.body(run.settings) for notice in notices]
    text = "\n".join(bodies)
    log.info(text)
    try:
        channel.post(
            Message(hashlib.sha256(text.encode()).hexdigest()[:32], text, None)
        )
    except Exception as exc:
        bodies.append(f"These notices could not be posted: {type(exc).__name__}: {exc}")
        log.warning(bodies[-1])
    write_markdown(run.folder, layout.DELIVERY_REPORT, bodies, run.settings)


def to_dataframe(notices: Sequence[Notice], run: Run) -> DataFrame:
    rows = [
        (
            notice.kind,
            len(notice.alerts),
            list(notice.alerts),
            notice.body(run.settings),
        )
        for notice in notices
    ]
    return create_local_dataframe(
        run.tables.spark,
        rows,
        "kind string, alert_count bigint, alerts array<string>, body string",
    )
