"""Payments denormalised with the payer, payee and model values used by alerts and rules.

Conditions reference inputs by table alias and column: `p` is the payment, `o` its organization, `dm` its
delivery method and `m` its model result. In the wide table, `o.tax_id_type` becomes `o_tax_id_type`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.functions.json_values import (
    boolean_at,
    get_field,
    matches_schema,
    number_at,
    parse_with_schema,
    parse_variant,
)
from alertworth.functions.text import padded_routing
from alertworth.operators.joins import lookup_join

ALIASES = ("p", "o", "dm", "m")
ROUTING_FIELD = "dm_routing_number"

_MODEL_SCHEMA = "score double, features struct<ip_network_score double, ip_identity_score double, ip_is_proxy boolean>"
_MODEL_FIELDS = {
    "m_score": ("score", number_at),
    "m_ip_network_score": ("features.ip_network_score", number_at),
    "m_ip_identity_score": ("features.ip_identity_score", number_at),
    "m_ip_is_proxy": ("features.ip_is_proxy", boolean_at),
}

# Maps each column of the published fact table to its source column in the wide table.
_PUBLISHED_COLUMNS = {
    "payment_id": "payment_id",
    "org_id": "p_org_id",
    "amount": "p_amount",
    "created_at": "p_created_at",
    "scheduled_at": "p_scheduled_at",
    "create_origin": "p_create_origin",
    "delivery_type": "p_delivery_type",
    "memo": "p_memo",
    "tags": "p_tags",
    "company_name": "o_company_name",
    "org_created_at": "o_created_at",
    "org_create_origin": "o_create_origin",
    "tax_id_type": "o_tax_id_type",
    "risk_labels": "o_risk_labels",
    "dm_created_at": "dm_created_at",
    "is_verified": "dm_is_verified",
    "routing_number": "dm_routing_number",
    "account_ref": "dm_account_ref",
    "contact_email": "dm_contact_email",
    "score": "m_score",
    "ip_network_score": "m_ip_network_score",
    "ip_identity_score": "m_ip_identity_score",
    "ip_is_proxy": "m_ip_is_proxy",
}


def field_name(alias: str | None, column: str | None) -> str | None:
    """Return the wide table's column name for a condition's alias and column."""
    return f"{alias}_{column}" if alias in ALIASES and column is not None else None


def prefix_columns(df: DataFrame, alias: str) -> DataFrame:
    return df.toDF(*[field_name(alias, column) for column in df.columns])


def with_model_values(payments: DataFrame) -> DataFrame:
    """Return `payment_id` and the `p` and `m` columns, parsing the model JSON before any shuffle.

    The rare record that does not match the schema falls back to field-by-field parsing, so a value
    of the wrong JSON type becomes null without affecting the other fields.
    """
    model = F.col("model")
    model_variant = parse_variant("p_model_result")
    model_cols = {
        name: F.when(matches_schema(model), get_field(model, path)).otherwise(
            extract(model_variant, f"$.{path}")
        )
        for name, (path, extract) in _MODEL_FIELDS.items()
    }
    parsed = prefix_columns(payments, "p").withColumn(
        "model", parse_with_schema("p_model_result", _MODEL_SCHEMA)
    )
    return parsed.withColumns({"payment_id": F.col("p_payment_id"), **model_cols}).drop(
        "model"
    )


def denormalise_payments(
    payments: DataFrame, organizations: DataFrame, delivery_methods: DataFrame
) -> DataFrame:
    """Return one row per payment with all raw fields. Columns of an unmatched payer or payee are null."""
    payers = prefix_columns(organizations, "o").withColumn(
        "p_org_id", F.col("o_org_id")
    )
    payees = prefix_columns(delivery_methods, "dm").withColumn(
        "p_delivery_method_id", F.col("dm_delivery_method_id")
    )
    return lookup_join(
        lookup_join(with_model_values(payments), payees, "p_delivery_method_id"),
        payers,
        "p_org_id",
    )


def select_published_facts(facts: DataFrame) -> DataFrame:
    """Select and rename the columns published to other teams, padding routing numbers."""
    padded = facts.withColumn(ROUTING_FIELD, padded_routing(ROUTING_FIELD))
    return padded.select(*_PUBLISHED_COLUMNS.values()).toDF(*_PUBLISHED_COLUMNS)
