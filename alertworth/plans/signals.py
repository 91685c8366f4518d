"""Jobs for alerts and features based on payer history or accounts shared between payers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.operators import network, signals
from alertworth.operators.labels import add_fraud_label_flag
from alertworth.settings import DEFAULTS, Settings
from alertworth.sources.tables import Location, Tables


def takeover_hits_per_org(
    spark: SparkSession,
    data_dir: Location,
    settings: Settings = DEFAULTS,
    min_score: float = 0.8,
) -> DataFrame:
    """Flag payments with a high account takeover score, keeping the highest payment ID per payer and timeframe.

    Each payer only needs one review. The payment creation time and the score sync time must fall within the
    same timeframe.
    """
    tables = Tables(spark, data_dir)
    return signals.deduplicate_hits_by_payer(
        signals.find_takeover_hits(
            tables["payments"], tables["decisions"], min_score, settings
        )
    )


def routing_number_risk(
    spark: SparkSession,
    data_dir: Location,
    settings: Settings = DEFAULTS,
    lookback_days: int = 180,
) -> DataFrame:
    """Score each bank by the share of its recent payers with fraud on any payment.

    As a rule feature, this adapts when fraudsters switch banks, whereas a static list of routing numbers
    goes stale.
    """
    tables = Tables(spark, data_dir)
    lookback_start = settings.today - timedelta(days=lookback_days)
    recent_payments = tables["payments"].where(
        F.col("created_at").between(lookback_start, settings.as_of)
    )
    return signals.compute_routing_number_risk(
        recent_payments, tables["delivery_methods"], tables["payment_labels"]
    )


def idle_org_alert(
    spark: SparkSession, data_dir: Location, min_idle_days: int = 45
) -> DataFrame:
    """Return payments made after at least `min_idle_days` of payer inactivity, with a fraud flag.

    Dormant accounts are a common takeover target. A payer's first payments are never flagged.
    """
    tables = Tables(spark, data_dir)
    return add_fraud_label_flag(
        signals.find_payments_after_inactivity(tables["payments"], min_idle_days),
        tables["payment_labels"],
    )


def volume_spike_alert(
    spark: SparkSession,
    data_dir: Location,
    factor: int = 5,
    lookback_days: int = 30,
    min_prior_days: int = 3,
) -> DataFrame:
    """Flag days on which a payer sends at least `factor` times its mean volume per active day.

    The mean covers the preceding `lookback_days`, which must include at least `min_prior_days` active days.
    Only positive amounts are included.
    """
    tables = Tables(spark, data_dir)
    return signals.find_volume_spikes(
        tables["payments"],
        tables["payment_labels"],
        factor,
        lookback_days,
        min_prior_days,
    )


def unseen_domain_alert(
    spark: SparkSession, data_dir: Location, new_for_days: int = 7
) -> DataFrame:
    """Flag payments whose payee email domain first appeared on a delivery method in the preceding `new_for_days`.

    Disposable domains are used soon after they are created. Each row includes a fraud flag.
    """
    tables = Tables(spark, data_dir)
    hits = signals.find_payments_to_new_domains(
        tables["payments"], tables["delivery_methods"], new_for_days
    )
    return add_fraud_label_flag(hits, tables["payment_labels"])


def linked_account_alert(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Flag payments made to an account after another payment to that account was labelled as fraud.

    For point-in-time correctness, only labels that existed when the payment was made are used.
    """
    tables = Tables(spark, data_dir)
    return signals.find_payments_to_fraud_accounts(
        tables["payments"], tables["delivery_methods"], tables["payment_labels"]
    )


def account_rings(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Assign every payer to a ring: a connected component of payers linked by shared payee accounts.

    Each ring is identified by its minimum payer ID and includes its size and the number of members that
    analysts have marked as fraudulent.
    """
    return network.rings(*_build_payer_network(Tables(spark, data_dir)))


def fraud_link_distance(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each payer's shortest-path distance, in hops, to a payer marked as fraudulent.

    Payers that share an account are one hop apart. Marked payers have distance 0; unreachable payers are omitted.
    """
    return network.compute_distance_to_fraud(
        *_build_payer_network(Tables(spark, data_dir))
    )


def risk_propagation(
    spark: SparkSession,
    data_dir: Location,
    base_risk: float = 0.01,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Score every payer between `base_risk` and 1 by propagating risk through shared accounts.

    Risk is averaged per account, so one fraudster among a biller's many customers has little effect on the
    other customers' scores.
    """
    return network.propagate_risk(
        *_build_payer_network(Tables(spark, data_dir)), base_risk, tolerance
    )


def _build_payer_network(tables: Tables) -> tuple[DataFrame, DataFrame]:
    organizations = tables["organizations"]
    return network.get_payers(organizations), network.build_payer_account_edges(
        organizations, tables["delivery_methods"]
    )
