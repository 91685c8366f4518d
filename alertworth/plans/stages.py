"""Pipeline stages that turn the review sheet into the analyst report, exchanging data through a run folder.

Each stage reads its upstream tables from the folder using their declared schemas, so any stage can
be rerun independently.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertworth.functions.text import file_label
from alertworth.operators import (
    alerts,
    conversion,
    incremental,
    precision,
    queue,
    reporting,
)
from alertworth.operators.joins import combine_summaries
from alertworth.plans import layout
from alertworth.plans.shared import Replay, log_rows
from alertworth.session import run_concurrently
from alertworth.settings import Settings
from alertworth.sources.run_folder import RunFolder, StageTable
from alertworth.sources.scratch import checkpoint
from alertworth.sources.tables import Tables, collect_definitions

log = logging.getLogger(__name__)

_REPORT_TITLES = {
    layout.REPORT: "Fraud alert report",
    layout.CONVERSION_REPORT: "Rule conversion",
    layout.SAVED_SQL_REPORT: "Alerts escalated by their saved SQL",
    layout.HISTORY_REPORT: "Escalation history",
    layout.DELIVERY_REPORT: "Notices and delivery",
}
_COUNTS_TEMPLATE = "Alerts evaluated: {alerts_evaluated}. Qualified: {alerts_qualified}. Escalated: {alerts_escalated}."


def store_precision(
    rows: DataFrame, labels: DataFrame, folder: RunFolder, settings: Settings
) -> None:
    """Write the precision report for a review queue, and log row counts before and after the review filter."""

    def write_report() -> None:
        report = precision.alert_precision(rows, labels, settings)
        folder.write(layout.PRECISION, precision.sort_report(report, settings))

    def log_counts() -> None:
        counts = rows.agg(F.count("*"), F.count_if(queue.is_reviewed())).first()
        log.info(
            "The queue has %d rows, of which %d remain after the review filter", *counts
        )

    run_concurrently(folder.spark, [write_report, log_counts])


def store_alert_queries(rows: DataFrame, tables: Tables, folder: RunFolder) -> None:
    """Write the URL and saved SQL of every alert in a review queue, and log alerts whose SQL was not found."""
    links = queue.resolve_links(tables["review_sheet"])
    folder.write(
        layout.ALERT_QUERIES,
        queue.find_saved_sql(
            queue.count_rows_per_alert(rows), links, tables["saved_queries"]
        ),
    )
    missing_queries = folder.read(layout.ALERT_QUERIES).where(~F.col("fetched"))
    log_rows(
        logging.WARNING,
        "The SQL of alert %r could not be fetched (link: %s)",
        missing_queries.select("alert_name", "url"),
    )


def read_qualifying_alerts(folder: RunFolder, settings: Settings) -> DataFrame:
    """Read the alerts that qualify on precision from a run folder, with their URL, SQL and `fetched` flag."""
    qualifying_alerts = precision.get_qualifying_alerts(
        folder.read(layout.PRECISION), settings
    )
    return folder.read(layout.ALERT_QUERIES).join(
        qualifying_alerts, F.col("alert_name") == F.col("alert"), "left_semi"
    )


def store_incremental_value(
    tables: Tables,
    folder: RunFolder,
    settings: Settings,
    first: DataFrame | None = None,
) -> None:
    """Replay qualifying alerts with fetched SQL, and write their escalation results and date filter audit."""
    qualifying_alerts = checkpoint(
        read_qualifying_alerts(folder, settings).where("fetched").select("alert_name")
    )
    conditions = tables["alert_conditions"].join(
        qualifying_alerts, "alert_name", "left_semi"
    )

    def write_metrics() -> None:
        replay = Replay(tables, settings, conditions)
        statuses = qualifying_alerts.join(
            replay.statuses(), "alert_name", "left"
        ).fillna({"status": "skipped"})
        metrics = incremental.compute_alert_metrics(
            replay.outcomes(first=first), statuses, settings
        )
        folder.write(
            layout.INCREMENTAL_VALUE, incremental.apply_gate(metrics, settings)
        )

    def write_audit() -> None:
        folder.write(
            layout.TIMEFRAME_AUDIT, alerts.audit_timeframes(conditions, settings)
        )

    run_concurrently(folder.spark, [write_metrics, write_audit])


def read_escalated_alerts(folder: RunFolder, settings: Settings) -> DataFrame:
    """Read the escalated alerts from a run folder, with their URL and SQL."""
    escalated = incremental.select_escalations(
        folder.read(layout.INCREMENTAL_VALUE), settings
    )
    return escalated.join(folder.read(layout.ALERT_QUERIES), "alert_name")


def store_rule_candidates(
    mapped_conditions: DataFrame, folder: RunFolder, settings: Settings
) -> None:
    """Write candidate rules for escalated alerts, as a table and one file per rule, plus the conversion report."""
    escalated = read_escalated_alerts(folder, settings)

    def write_rules() -> None:
        folder.write(
            layout.RULE_CANDIDATES,
            conversion.rule_candidates(escalated, mapped_conditions),
        )
        document = F.from_json("rule_json", layout.RULE_DOCUMENTS.schema)
        labelled_document = document.withField(
            "rule", file_label("alert_name", "alert_name")
        ).alias("document")
        folder.write(
            layout.RULE_DOCUMENTS,
            folder.read(layout.RULE_CANDIDATES)
            .select(labelled_document)
            .select("document.*"),
        )

    def build_alert_sections() -> list[str]:
        ranked_alerts = conversion.rank_for_activation(
            conversion.compute_conversion_coverage(mapped_conditions), escalated
        )
        return bodies(reporting.render_conversion_sections(ranked_alerts)) or [
            "No alert was escalated."
        ]

    def format_missing_features() -> str:
        return (
            "\n".join(
                bodies(
                    reporting.render_missing_features(
                        conversion.find_missing_features(mapped_conditions)
                    )
                )
            )
            or "None."
        )

    _, sections, missing_features = run_concurrently(
        folder.spark, [write_rules, build_alert_sections, format_missing_features]
    )
    write_markdown(
        folder,
        layout.CONVERSION_REPORT,
        [*sections, "## Missing features", missing_features],
        settings,
    )


def store_recommendations(folder: RunFolder, settings: Settings) -> None:
    """Build and write recommendations from the stage tables in a run folder. Rule candidates are optional."""
    has_rules = folder.has(layout.RULE_CANDIDATES)
    candidates = (
        folder.read(layout.RULE_CANDIDATES)
        if has_rules
        else folder.empty(layout.RULE_CANDIDATES)
    )
    upstream_dfs = [
        folder.read(table)
        for table in (layout.PRECISION, layout.INCREMENTAL_VALUE, layout.ALERT_QUERIES)
    ]
    folder.write(
        layout.RECOMMENDATIONS,
        reporting.build_recommendations(*upstream_dfs, candidates, settings),
    )


def store_report(
    folder: RunFolder, settings: Settings, notices: Sequence[str] = ()
) -> None:
    """Write the recommendations, report sections and final report, which starts with counts, notices and failures."""

    def write_alert_sections() -> list[str]:
        store_recommendations(folder, settings)
        folder.write(
            layout.REPORT_SECTIONS,
            reporting.report_sections(folder.read(layout.RECOMMENDATIONS), settings),
        )
        return bodies(
            folder.read(layout.REPORT_SECTIONS).orderBy("alert_name", "position")
        )

    def format_failures() -> list[str]:
        failed_alerts = folder.read(layout.INCREMENTAL_VALUE).where(
            F.col("status") == "failed"
        )
        notice = F.format_string("%s could not be replayed: %s.", "alert_name", "error")
        return sorted(set(bodies(failed_alerts.select(notice.alias("body")))))

    def format_counts() -> str:
        return _COUNTS_TEMPLATE.format(
            **count_alerts_by_stage(folder, settings).first().asDict()
        )

    sections, failure_notices, summary = run_concurrently(
        folder.spark, [write_alert_sections, format_failures, format_counts]
    )
    write_markdown(
        folder,
        layout.REPORT,
        [summary, *notices, *failure_notices, *sections],
        settings,
    )


def count_alerts_by_stage(folder: RunFolder, settings: Settings) -> DataFrame:
    """Return a single row with the number of alerts that reached each stage of a run."""

    def count_alerts(
        table: StageTable, alert_column: str, **conditions: Column
    ) -> DataFrame:
        any_match_exprs = [
            F.bool_or(condition).alias(metric)
            for metric, condition in conditions.items()
        ]
        alert_flags = folder.read(table).groupBy(alert_column).agg(*any_match_exprs)
        return alert_flags.agg(
            *[F.count_if(metric).alias(metric) for metric in conditions]
        )

    match_all = F.lit(True)
    return combine_summaries(
        count_alerts(
            layout.PRECISION,
            "alert",
            alerts_evaluated=match_all,
            alerts_qualified=precision.meets_precision_threshold(settings),
        ),
        count_alerts(
            layout.INCREMENTAL_VALUE,
            "alert_name",
            alerts_replayed=match_all,
            alerts_failed=F.col("status") == "failed",
            alerts_skipped=F.col("status") == "skipped",
            alerts_escalated=F.col("passes_threshold"),
        ),
        count_alerts(
            layout.RULE_CANDIDATES,
            "alert_name",
            rules_written=match_all,
            rules_fully_mappable=F.col("fully_mappable"),
        ),
    )


def write_markdown(
    folder: RunFolder, name: str, paragraphs: Sequence[str], settings: Settings
) -> None:
    folder.write_text(
        name,
        "\n\n".join([f"# {_REPORT_TITLES[name]}, {settings.today.date()}", *paragraphs])
        + "\n",
    )


def bodies(sections: DataFrame) -> list[str]:
    """Collect the report section bodies to the driver. The result is small, with only a few sections per alert."""
    return [section.body for section in collect_definitions(sections)]
