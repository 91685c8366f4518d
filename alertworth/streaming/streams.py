"""Streaming job implementations."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from alertworth.ledgers.decisions import (
    DecisionCounts,
    FirstDecisions,
    UndecidedPayments,
)
from alertworth.ledgers.labels import FraudConfirmations
from alertworth.ledgers.payments import PaymentBursts
from alertworth.ledgers.reviews import PrecisionTally
from alertworth.operators.alerts import load_alerts, queue_entries
from alertworth.operators.decisions import attach_codes
from alertworth.operators.facts import denormalise_payments
from alertworth.operators.queue import (
    get_dated_rows,
    explode_alerts,
    filter_reviewed,
    validate_rows,
)
from alertworth.operators.rules import decide, load_rules
from alertworth.session import configure_session
from alertworth.sources import filesystem
from alertworth.sources.run_folder import StageTable
from alertworth.sources.schemas import INPUT_SCHEMAS
from alertworth.streaming.runtime import LedgerStream, Stream

_VALIDATED_ROWS_SCHEMA = """
    source_file string, row_no bigint, status string, payment_id string, added_at timestamp, alerts array<string>"""


class ReviewIntake(Stream):
    """Appends valid review sheet rows to one table and quarantines invalid rows with their raw values."""

    inputs = ("review_sheet",)

    ACCEPTED = StageTable("accepted", "parquet", _VALIDATED_ROWS_SCHEMA)
    QUARANTINE = StageTable(
        "quarantine",
        "parquet",
        f"{_VALIDATED_ROWS_SCHEMA}, raw struct<{INPUT_SCHEMAS['review_sheet']}>",
    )

    def sinks(self) -> dict[str, DataStreamWriter]:
        validated_df = validate_rows(self.arriving("review_sheet"))
        is_accepted = F.col("status") == "accepted"
        return {
            "accepted": self.append_to(self.ACCEPTED, validated_df.where(is_accepted)),
            "quarantine": self.append_to(
                self.QUARANTINE, validated_df.where(~is_accepted)
            ),
        }

    def result(self) -> DataFrame:
        return self.output.read(self.ACCEPTED).unionByName(
            self.output.read(self.QUARANTINE).drop("raw")
        )


class PaymentScreeningStream(Stream):
    """Enriches incoming payments with payer and payee data, evaluates them and appends the results to `table`.

    Payers and payees are reloaded for every micro-batch to pick up new records. Each batch is written
    to its own partition, which a retry overwrites.
    """

    inputs = ("payments",)
    table: StageTable

    @abstractmethod
    def judge(self, schema: StructType) -> Callable[[DataFrame], DataFrame]:
        """Load the definitions and return a transform from enriched payments with this schema to output rows."""

    def sinks(self) -> dict[str, DataStreamWriter]:
        def enrich_payments(payments_df: DataFrame) -> DataFrame:
            return denormalise_payments(
                payments_df,
                self.tables["organizations"],
                self.tables["delivery_methods"],
            )

        source_df = self.arriving("payments")
        name = self.table.name
        evaluate = self.judge(enrich_payments(source_df).schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            configure_session(batch_df.sparkSession)
            batch_partition = replace(
                self.table, name=f"{name}/batch={self.query_id(name)}-{batch_id}"
            )
            self.output.write(batch_partition, evaluate(enrich_payments(batch_df)))

        return {name: source_df.writeStream.foreachBatch(write_batch)}

    def result(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.output.path_of(self.table.name)):
            return self.output.empty(self.table)
        return self.output.read(self.table).drop("batch")


class AlertFeed(PaymentScreeningStream):
    """Emits a review-queue entry for each payment that an alert flags."""

    table = StageTable(
        "queue",
        "parquet",
        """payment_id string, org_id bigint, amount decimal(18,2), created_at timestamp, alert_count int,
        alert_codes string""",
    )

    def judge(self, schema: StructType) -> Callable[[DataFrame], DataFrame]:
        return partial(
            queue_entries, book=load_alerts(self.tables["alert_conditions"], schema)
        )


class RuleDecisions(PaymentScreeningStream):
    """Records the stored rules' decisions in shadow mode. Rules are validated before the stream starts."""

    table = StageTable(
        "decisions",
        "parquet",
        "payment_id string, rule_ids array<bigint>, top_rule_id bigint, decision string",
    )

    def judge(self, schema: StructType) -> Callable[[DataFrame], DataFrame]:
        rules_df = self.tables["decision_rules"]
        catalog_df = self.tables["feature_catalog"]
        return partial(
            decide,
            book=load_rules(rules_df, catalog_df, "payment", schema, self.settings),
        )


class DailyPrecisionStream(LedgerStream):
    inputs = ("review_sheet", "payment_labels")
    ledger = PrecisionTally

    def feeds(self) -> dict[str, DataFrame]:
        payment_alerts_df = explode_alerts(
            filter_reviewed(get_dated_rows(self.arriving("review_sheet")))
        )
        return {
            "pairs": payment_alerts_df.select(
                "payment_id",
                "risk_status_enum",
                "alert",
                F.to_date("added_at").alias("day"),
            ),
            "labels": self.arriving("payment_labels")
            .where("is_fraud")
            .select("payment_id", "is_fraud"),
        }


class FraudConfirmationStream(LedgerStream):
    inputs = ("review_sheet", "payment_labels")
    ledger = FraudConfirmations

    def feeds(self) -> dict[str, DataFrame]:
        return {
            "flags": get_dated_rows(self.arriving("review_sheet")).select(
                "source_file", "row_no", "payment_id", "added_at"
            ),
            "labels": self.arriving("payment_labels")
            .where("is_fraud")
            .select("payment_id", "is_fraud", "labeled_at"),
        }


class FirstDecisionStream(LedgerStream):
    inputs = ("decisions",)
    ledger = FirstDecisions

    def feeds(self) -> dict[str, DataFrame]:
        decisions_df = attach_codes(
            self.arriving("decisions"), self.tables["decision_codes"]
        )
        return {
            "decisions": decisions_df.select(
                "entity_id", "created_at", "decision", "source", "subcategory"
            )
        }


class DecisionCountStream(LedgerStream):
    inputs = ("decisions",)
    ledger = DecisionCounts

    def feeds(self) -> dict[str, DataFrame]:
        return {
            "decisions": self.arriving("decisions").select(
                "decision_id", "created_at", "synced_at", "source", "decision"
            )
        }


class UndecidedPaymentStream(LedgerStream):
    inputs = ("payments", "decisions")
    ledger = UndecidedPayments

    def feeds(self) -> dict[str, DataFrame]:
        return {
            "payments": self.arriving("payments").select("payment_id", "created_at"),
            "decisions": self.arriving("decisions").select("entity_id", "created_at"),
        }


class PaymentBurstStream(LedgerStream):
    inputs = ("payments",)
    ledger = PaymentBursts

    def feeds(self) -> dict[str, DataFrame]:
        return {
            "payments": self.arriving("payments").select(
                "org_id", "created_at", "amount", "delivery_method_id"
            )
        }


STREAMS: dict[str, type[Stream]] = {
    "review_intake": ReviewIntake,
    "alert_feed": AlertFeed,
    "rule_decisions": RuleDecisions,
    "precision": DailyPrecisionStream,
    "fraud_confirmations": FraudConfirmationStream,
    "first_decisions": FirstDecisionStream,
    "decision_counts": DecisionCountStream,
    "undecided_payments": UndecidedPaymentStream,
    "payment_bursts": PaymentBurstStream,
}
