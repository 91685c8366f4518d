"""Pipeline orchestration: run the stages in order and track their completion."""

from __future__ import annotations

import json
import logging
from functools import cached_property, partial
from itertools import takewhile

from pyspark.sql import DataFrame

from alertworth.operators import conversion, queue
from alertworth.plans import layout, stages
from alertworth.session import run_concurrently
from alertworth.settings import Settings
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.schemas import INPUT_SCHEMAS
from alertworth.sources.scratch import checkpoint
from alertworth.sources.tables import Tables, create_local_dataframe

log = logging.getLogger(__name__)

# Stages in execution order, mapped to their output tables (primary table first).
STAGES = {
    "precision": (layout.PRECISION,),
    "alert_queries": (layout.ALERT_QUERIES,),
    "incremental_value": (layout.INCREMENTAL_VALUE, layout.TIMEFRAME_AUDIT),
    "rule_candidates": (layout.RULE_CANDIDATES, layout.RULE_DOCUMENTS),
    "report": (layout.REPORT_SECTIONS, layout.RECOMMENDATIONS),
}

# These stages read the review sheet and have no upstream stage, so they run concurrently. The rest are sequential.
_SHEET_STAGES = ("precision", "alert_queries")


class Run:
    """A single pipeline run over the given tables, writing to one output folder.

    If a maintained first-decisions table is passed as `first`, the decision log is not read. A rule
    conversion failure adds a notice and produces no rules, unless `needs_rules` makes it fatal. Any
    other failure is re-raised after replacing the report with a notice and clearing stale downstream
    output from a previous run. `failures` maps each failed stage to its exception.
    """

    def __init__(
        self,
        tables: Tables,
        output_dir: str | None,
        settings: Settings,
        first: DataFrame | None = None,
        needs_rules: bool = False,
    ):
        self.tables = tables
        self.folder = RunFolder(tables.spark, output_dir)
        self.settings = settings
        self.reused: list[str] = []
        self.failures: dict[str, Exception] = {}
        self._first = first
        self._needs_rules = needs_rules
        self._notices: list[str] = []

    def through(self, last_stage: str, resume: bool = False) -> RunFolder:
        """Run the stages up to and including `last_stage`. With `resume`, skip previously completed stages."""
        stage_names = list(STAGES)
        requested_stages = stage_names[: stage_names.index(last_stage) + 1]
        completed_stages = self._recorded_stages() if resume else []
        self.reused = [stage for stage in requested_stages if stage in completed_stages]
        self._record(completed_stages)
        if self.reused != requested_stages:
            self._withdraw_summary("incomplete")
        if "rule_candidates" in requested_stages and self._catalog_problems:
            self._notice(
                f"Rules are skeletons, because {'; '.join(self._catalog_problems)}."
            )

        all_succeeded = True
        for stage_group in _group_concurrent_stages(
            [stage for stage in requested_stages if stage not in completed_stages]
        ):
            all_succeeded = self._attempt(stage_group) and all_succeeded
            if all_succeeded:
                completed_stages += stage_group
                self._record(completed_stages)
        return self.folder

    @cached_property
    def mapped_conditions(self) -> DataFrame:
        """All alert conditions mapped to the feature catalog. Without a valid catalog, all are left unmapped."""
        if self._catalog_problems:
            catalog = create_local_dataframe(
                self.tables.spark, [], INPUT_SCHEMAS["feature_catalog"]
            )
        else:
            catalog = self.tables["feature_catalog"]
        return checkpoint(
            conversion.map_conditions(
                self.tables["alert_conditions"], catalog, self.settings
            )
        )

    @cached_property
    def has_precision(self) -> bool:
        return not self.folder.read(layout.PRECISION).isEmpty()

    @cached_property
    def _catalog_problems(self) -> list[str]:
        return self.tables.problems("feature_catalog")

    def _attempt(self, stage_group: list[str]) -> bool:
        """Run a group of stages and return whether it succeeded."""
        log.info("Run %s: %s", self.settings.run_date, " and ".join(stage_group))
        try:
            self._store(stage_group)
        except Exception as error:
            failed_stage = next(
                (stage for stage in stage_group if stage in self.failures),
                stage_group[0],
            )
            self.failures[failed_stage] = error
            if stage_group != ["rule_candidates"] or self._needs_rules:
                self._give_up(failed_stage)
                raise
            log.exception("Rule conversion failed")
            notice = f"Rule conversion failed ({type(error).__name__}), so no candidate rules are shown."
            self._notice(notice)
            self._leave_empty("rule_candidates", notice)
            return False
        return True

    def _store(self, stage_group: list[str]) -> None:
        if stage_group[0] in _SHEET_STAGES:
            self._store_from_sheet(stage_group)
        elif not self.has_precision:
            self._leave_empty(
                stage_group[0],
                "No reviewed payments are in scope, so no alert was judged.",
            )
        elif stage_group == ["incremental_value"]:
            stages.store_incremental_value(
                self.tables, self.folder, self.settings, self._first
            )
        elif stage_group == ["rule_candidates"]:
            stages.store_rule_candidates(
                self.mapped_conditions, self.folder, self.settings
            )
        else:
            stages.store_report(self.folder, self.settings, self._notices)

    def _store_from_sheet(self, stage_group: list[str]) -> None:
        tables = self.tables
        folder = self.folder
        settings = self.settings
        review_queue = queue.build_review_queue(tables["review_sheet"], settings)
        queue_rows = checkpoint(
            review_queue.select(
                "payment_id", "alert_codes", "added_at", "reviewed", "risk_status_enum"
            )
        )

        def run_stage(stage: str) -> None:
            try:
                if stage == "precision":
                    stages.store_precision(
                        queue_rows, tables["payment_labels"], folder, settings
                    )
                else:
                    stages.store_alert_queries(queue_rows, tables, folder)
            except Exception as error:
                self.failures[stage] = error
                raise

        run_concurrently(
            tables.spark, [partial(run_stage, stage) for stage in stage_group]
        )

    def _give_up(self, failed_stage: str) -> None:
        """Mark the run as failed and clear stale output for this run date from the failed stage onwards."""
        notice = f"The run failed at the {failed_stage} stage and needs a manual check."
        stage_names = list(STAGES)
        stages.write_markdown(self.folder, layout.REPORT, [notice], self.settings)
        self._withdraw_summary("failed")
        for stage in stage_names[stage_names.index(failed_stage) :]:
            if stage not in _SHEET_STAGES and self.folder.has(STAGES[stage][0]):
                self._leave_empty(stage, notice)

    def _withdraw_summary(self, status: str) -> None:
        """Overwrite a previous run's stale summary with the given status and null counts."""
        summary_table = layout.RUN_SUMMARY
        if self.folder.has(summary_table):
            row = (
                self.settings.run_date,
                status,
                *[None] * (len(summary_table.columns) - 2),
            )
            self.folder.write(
                summary_table,
                create_local_dataframe(self.tables.spark, [row], summary_table.schema),
            )

    def _leave_empty(self, stage: str, reason: str) -> None:
        """Write empty output for a stage, overwriting any output from a previous run for this date."""
        for table in STAGES[stage]:
            self.folder.write(table, self.folder.empty(table))
        if report_name := {
            "rule_candidates": layout.CONVERSION_REPORT,
            "report": layout.REPORT,
        }.get(stage):
            stages.write_markdown(self.folder, report_name, [reason], self.settings)

    def _notice(self, message: str) -> None:
        log.warning(message)
        self._notices.append(message)

    def _record(self, completed_stages: list[str]) -> None:
        self.folder.write_text(
            layout.PROGRESS,
            json.dumps({"settings": repr(self.settings), "complete": completed_stages}),
        )

    def _recorded_stages(self) -> list[str]:
        """Return the longest prefix of stages that completed with the same settings and whose tables are intact."""
        try:
            progress = json.loads(self.folder.read_text(layout.PROGRESS) or "{}")
        except json.JSONDecodeError:
            return []
        recorded = (
            progress.get("complete", [])
            if progress.get("settings") == repr(self.settings)
            else []
        )
        return list(
            takewhile(
                lambda stage: stage in recorded
                and all(map(self.folder.has, STAGES[stage])),
                STAGES,
            )
        )


def _group_concurrent_stages(pending_stages: list[str]) -> list[list[str]]:
    """Split the pending stages into ordered groups whose members run concurrently."""
    concurrent_group = [stage for stage in pending_stages if stage in _SHEET_STAGES]
    sequential_groups = [
        [stage] for stage in pending_stages if stage not in _SHEET_STAGES
    ]
    return (
        [concurrent_group, *sequential_groups]
        if concurrent_group
        else sequential_groups
    )
