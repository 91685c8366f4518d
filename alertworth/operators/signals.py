"""Alerts and features derived from a payer's or account's payment history.

Payments are pre-aggregated to one row per payer and day, or time slot, before applying window functions.
Window partition size is therefore bounded by the time range, regardless of a payer's payment count.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.logic import is_true
from alertworth.functions.numbers import MONEY, sum_money
from alertworth.functions.text import mail_domain, padded_routing
from alertworth.functions.times import (
    MICROS_PER_DAY,
    micros_between,
    timeframes_containing,
)
from alertworth.operators.joins import lookup_join
from alertworth.operators.labels import add_fraud_label_flag, get_known_frauds
from alertworth.operators.ordered import as_of_join
from alertworth.settings import Settings
from alertworth.sources.scratch import checkpoint


def find_takeover_hits(
    payments: DataFrame, decisions: DataFrame, min_score: float, settings: Settings
) -> DataFrame:
    """Find payments with a takeover `score` of at least `min_score`, created and scored in the same timeframe."""

    def explode_timeframes(df: DataFrame, timestamp_col: str) -> DataFrame:
        earliest_start = min(
            timeframe.start(settings.today) for timeframe in settings.timeframes
        )
        return df.where(F.col(timestamp_col) >= earliest_start).withColumn(
            "timeframe",
            F.explode(timeframes_containing(F.col(timestamp_col), settings)),
        )

    scores = (
        explode_timeframes(
            decisions.where(F.col("takeover_score") >= min_score), "synced_at"
        )
        .groupBy("timeframe", F.col("entity_id").alias("payment_id"))
        .agg(F.max("takeover_score").alias("score"))
    )
    return explode_timeframes(payments.where(F.isnotnull("org_id")), "created_at").join(
        scores, ["timeframe", "payment_id"]
    )


def deduplicate_hits_by_payer(hits: DataFrame) -> DataFrame:
    """Deduplicate hits by payer and timeframe, keeping the numerically largest payment ID."""
    numeric_sort_key = F.struct(F.length("payment_id"), "payment_id")
    return hits.groupBy("timeframe", "org_id").agg(
        F.max(numeric_sort_key)["payment_id"].alias("payment_id"),
        F.count("*").alias("qualifying_payments"),
        F.max("score").alias("top_score"),
    )


def compute_routing_number_risk(
    payments: DataFrame, delivery_methods: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count payers per routing number and compute the share with a fraudulent payment to any payee."""
    payments = payments.where(F.isnotnull("org_id"))
    fraud_payers = (
        payments.join(get_known_frauds(labels), "payment_id")
        .select("org_id", "is_fraud")
        .distinct()
    )
    routing_numbers = delivery_methods.where(F.col("routing_number") != "").select(
        "delivery_method_id", padded_routing("routing_number").alias("routing_number")
    )
    payer_method_counts = payments.groupBy("org_id", "delivery_method_id").agg(
        F.count("*").alias("payments")
    )
    payer_bank_counts = (
        lookup_join(payer_method_counts, routing_numbers, "delivery_method_id", "inner")
        .groupBy("routing_number", "org_id")
        .agg(F.sum("payments").alias("payments"))
    )
    return (
        lookup_join(payer_bank_counts, fraud_payers, "org_id")
        .groupBy("routing_number")
        .agg(
            F.sum("payments").alias("payments"),
            F.count("*").alias("organizations"),
            F.count("is_fraud").alias("bad_organizations"),
        )
        .withColumn(
            "bad_organization_rate", F.col("bad_organizations") / F.col("organizations")
        )
    )


def find_payments_after_inactivity(
    payments: DataFrame, min_idle_days: int
) -> DataFrame:
    """Find payments made after at least `min_idle_days` (must be >= 1) of payer inactivity.

    Inactivity is measured from the last payment of one active day to the first payment of the next.
    """
    valid_payments = payments.select("payment_id", "org_id", "created_at").dropna()
    active_days = valid_payments.groupBy(
        "org_id", F.to_date("created_at").alias("day")
    ).agg(F.min("created_at").alias("created_at"), F.max("created_at").alias("last_at"))
    idle_days = F.floor(
        micros_between("previous_at", "created_at") / MICROS_PER_DAY
    ).cast("int")
    reactivations = (
        active_days.withColumn(
            "previous_at",
            F.lag("last_at").over(Window.partitionBy("org_id").orderBy("day")),
        )
        .withColumn("idle_days", idle_days)
        .where(F.col("idle_days") >= min_idle_days)
    )
    return lookup_join(
        valid_payments, reactivations, ["org_id", "created_at"], "inner"
    ).select(*valid_payments.columns, "previous_at", "idle_days")


def find_volume_spikes(
    payments: DataFrame,
    labels: DataFrame,
    factor: int,
    lookback_days: int,
    min_prior_days: int,
) -> DataFrame:
    """Find days when a payer's volume is at least `factor` times its mean per active day in the lookback window."""
    valid_payments = (
        payments.where(F.col("amount") > 0)
        .select("payment_id", "org_id", "created_at", "amount")
        .dropna()
    )
    daily_totals = (
        add_fraud_label_flag(valid_payments, labels)
        .groupBy("org_id", F.to_date("created_at").alias("day"))
        .agg(
            F.count("*").alias("payments"),
            sum_money("amount").alias("day_amount"),
            F.count_if("is_fraud").alias("fraud_payments"),
        )
    )
    lookback_window = (
        Window.partitionBy("org_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_days = F.col("prior_days")
    prior_amount = F.col("prior_amount")
    return (
        daily_totals.withColumn(
            "prior_days", F.count("*").over(lookback_window).cast("int")
        )
        .withColumn(
            "prior_amount", F.sum("day_amount").over(lookback_window).cast(MONEY)
        )
        .where(
            (prior_days >= min_prior_days)
            & (F.col("day_amount") * prior_days >= factor * prior_amount)
        )
        .select(
            "org_id",
            "day",
            "payments",
            "day_amount",
            prior_days,
            prior_amount,
            "fraud_payments",
        )
    )


def find_payments_to_new_domains(
    payments: DataFrame, delivery_methods: DataFrame, max_age_days: int
) -> DataFrame:
    """Find payments made within `max_age_days` after the payee's email domain was first seen."""
    methods = delivery_methods.withColumn("domain", mail_domain("contact_email"))
    first_seen = methods.groupBy("domain").agg(
        F.min("created_at").alias("first_seen_at")
    )
    payees = lookup_join(
        methods.select("delivery_method_id", "domain"), first_seen, "domain", "inner"
    )
    domain_age_micros = micros_between("first_seen_at", "created_at")
    return (
        lookup_join(payments, payees, "delivery_method_id", "inner")
        .where(
            (domain_age_micros >= 0)
            & (domain_age_micros < max_age_days * MICROS_PER_DAY)
        )
        .select("payment_id", "domain", "first_seen_at")
    )


def find_payments_to_fraud_accounts(
    payments: DataFrame, delivery_methods: DataFrame, labels: DataFrame
) -> DataFrame:
    """Find payments created after another payment to the same account was labeled as fraud.

    A label's timestamp can precede its payment's creation, so each payment's own label is excluded.
    """
    accounts = delivery_methods.where(F.col("account_ref") != "").select(
        "delivery_method_id", "account_ref"
    )
    account_payments = lookup_join(
        payments, accounts, "delivery_method_id", "inner"
    ).join(get_known_frauds(labels), "payment_id", "left")
    account_payments = checkpoint(
        account_payments.select(
            "payment_id", "account_ref", "created_at", "known_at", "is_fraud"
        )
    )
    frauds = account_payments.where(F.isnotnull("known_at")).select(
        "account_ref", "known_at", "payment_id"
    )

    first_fraud = frauds.groupBy("account_ref").agg(
        F.min(F.struct("known_at", "payment_id")).alias("first")
    )
    is_first_fraud = F.col("payment_id") == F.col("first.payment_id")
    first_two_frauds = (
        lookup_join(frauds, first_fraud, "account_ref", "inner")
        .groupBy("account_ref", "first")
        .agg(F.min(F.when(~is_first_fraud, F.col("known_at"))).alias("second_at"))
    )
    flagged = (
        lookup_join(account_payments, first_two_frauds, "account_ref", "inner")
        .withColumn(
            "first_known_at",
            F.when(is_first_fraud, F.col("second_at")).otherwise(
                F.col("first.known_at")
            ),
        )
        .where(F.col("first_known_at") < F.col("created_at"))
        .select(*account_payments.columns, "first_known_at")
    )
    fraud_counts = as_of_join(
        flagged,
        frauds,
        "account_ref",
        F.col("created_at"),
        F.col("known_at"),
        inclusive=False,
    )
    self_match_count = is_true(F.col("known_at") < F.col("created_at")).cast("int")
    return fraud_counts.select(
        "payment_id",
        "account_ref",
        (F.col("earlier_events") - self_match_count).alias("known_frauds"),
        "first_known_at",
        is_true("is_fraud").alias("is_fraud"),
    )


def assign_payment_slots(payments: DataFrame, max_gap: timedelta) -> DataFrame:
    """Bucket timestamped payments into time slots for `sessionize_payments`.

    Each slot is `max_gap` long, so a payer's payments in one slot always belong to the same session.
    """
    slot = F.floor(F.unix_seconds("created_at") / int(max_gap.total_seconds()))
    return payments.dropna(subset=["org_id", "created_at"]).select(
        "org_id",
        slot.alias("slot"),
        "delivery_method_id",
        F.col("created_at").alias("first_at"),
        F.col("created_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("payments"),
        F.col("amount").cast(MONEY).alias("total_amount"),
    )


def span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge full or partial slots into one time span."""
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("payments").alias("payments"),
        sum_money("total_amount").alias("total_amount"),
    ]


def sessionize_payments(slots: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group each payer's payments into sessions with gaps of at most `max_gap`, and count distinct `payees`."""
    payer_window = Window.partitionBy("org_id").orderBy("slot")
    is_same_session = is_true(
        F.col("opens_at") <= F.lag("closes_at").over(payer_window) + F.lit(max_gap)
    )
    slot_sessions = (
        slots.groupBy("org_id", "slot")
        .agg(F.min("first_at").alias("opens_at"), F.max("last_at").alias("closes_at"))
        .withColumn("run", F.when(~is_same_session, F.col("slot")))
        .select("org_id", "slot", F.max("run").over(payer_window).alias("run"))
    )
    return (
        lookup_join(slots, slot_sessions, ["org_id", "slot"], "inner")
        .groupBy("org_id", "run")
        .agg(*span_aggregates(), F.count_distinct("delivery_method_id").alias("payees"))
        .drop("run")
    )
