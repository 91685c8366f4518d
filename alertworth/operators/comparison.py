"""Compare alerts with rules evaluated on the same rows, and reconcile alerts with their saved SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertworth.functions.logic import is_true, keys_where
from alertworth.functions.numbers import sum_money, or_zero, sum_or_zero
from alertworth.operators import alerts, rule_logic
from alertworth.operators.joins import union_by_name
from alertworth.operators.labels import add_fraud_label_flag
from alertworth.operators.operands import load_json
from alertworth.operators.rules import HOLDING_DECISIONS, RuleSet
from alertworth.settings import Settings
from alertworth.sources.tables import collect_definitions, create_local_dataframe


def backtest(
    wide: DataFrame,
    labels: DataFrame,
    book: alerts.AlertRegistry,
    trees: DataFrame,
    catalog: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compare each alert with its converted rule in `trees`, counting matches, mismatches and fraud in the mismatches.

    Recency filters on the payment's creation time are treated as true on both sides, so the full history is included.
    """
    facts = rule_logic.load_facts(catalog, wide.schema)
    converted = {
        tree.alert_name: load_json(tree.conditions_json)
        for tree in collect_definitions(trees)
        if not tree.is_skeleton and tree.alert_name in book.trees
    }
    default_recency = alerts.make_recency_predicate(F.lit(settings.today))

    def is_recent(leaf: alerts.Leaf) -> Column:
        return F.lit(True) if leaf.field == "p_created_at" else default_recency(leaf)

    def compile_leaf(leaf: dict) -> Column:
        is_created_at = (
            leaf["fact"] in facts and facts[leaf["fact"]].field == "p_created_at"
        )
        if is_created_at and leaf["operator"] == "isDateWithinRange":
            return F.lit(True)
        return rule_logic.evaluate_leaf(leaf, facts, settings.today)

    matches = wide.select(
        "payment_id",
        keys_where(
            {
                name: alerts.build_predicate(book.trees[name], is_recent)
                for name in converted
            }
        ).alias("by_alert"),
        keys_where(
            {
                name: rule_logic.evaluate(tree, compile_leaf)
                for name, tree in converted.items()
            }
        ).alias("by_rule"),
    )
    name = F.col("alert_name")
    is_fraud = F.col("is_fraud")
    alert_hit = F.array_contains("by_alert", name)
    rule_hit = F.array_contains("by_rule", name)
    counts = (
        add_fraud_label_flag(matches, labels)
        .withColumn("alert_name", F.explode(F.array_union("by_alert", "by_rule")))
        .groupBy(name)
        .agg(
            F.count_if(alert_hit & rule_hit).alias("matched_both"),
            F.count_if(~rule_hit).alias("alert_only"),
            F.count_if(~alert_hit).alias("rule_only"),
            F.count_if(~rule_hit & is_fraud).alias("fraud_lost"),
            F.count_if(~alert_hit & is_fraud).alias("fraud_gained"),
        )
    )
    tested_alerts = create_local_dataframe(
        wide.sparkSession, [(name,) for name in converted], "alert_name string"
    )
    all_counts = tested_alerts.join(counts, "alert_name", "left").fillna(0)
    return all_counts.withColumn(
        "faithful", F.col("alert_only") + F.col("rule_only") == 0
    )


def compute_gain_over_rules(
    wide: DataFrame,
    labels: DataFrame,
    registry: alerts.AlertRegistry,
    rule_set: RuleSet,
    settings: Settings,
) -> DataFrame:
    """Count the hits that no rule holds or declines per alert and timeframe, and find the rule with the most overlap."""
    holding_rules = rule_set.only(lambda rule: rule.decision in HOLDING_DECISIONS)
    required_cols = sorted(
        {"p_amount", *(fact.field for fact in holding_rules.facts.values())}
    )
    flagged = alerts.replay_alerts(wide, registry, settings, keep=required_cols).select(
        "timeframe",
        "payment_id",
        "alerts",
        "p_amount",
        holding_rules.matching_ids().alias("rule_ids"),
    )
    set_totals = (
        add_fraud_label_flag(flagged, labels)
        .groupBy("timeframe", "alerts", "rule_ids")
        .agg(
            F.count("*").alias("payments"),
            F.count_if("is_fraud").alias("fraud"),
            sum_money(F.when(F.col("is_fraud"), F.col("p_amount"))).alias(
                "fraud_amount"
            ),
        )
    )
    # A held hit appears once per matching rule. Count it as held only for the first to avoid double counting.
    per_rule = (
        alerts.explode_alerts(set_totals)
        .select("*", F.posexplode_outer("rule_ids").alias("place", "rule_id"))
        .groupBy("alert_name", "timeframe", "rule_id")
        .agg(
            F.sum("payments").alias("payments"),
            sum_or_zero(F.when(is_true(F.col("place") == 0), F.col("payments"))).alias(
                "held"
            ),
            F.sum("fraud").alias("fraud"),
            sum_money("fraud_amount").alias("fraud_amount"),
        )
    )
    rule_id = F.col("rule_id")

    def when_not_held(name: str) -> Column:
        return F.when(rule_id.isNull(), F.col(name))

    return per_rule.groupBy("alert_name", "timeframe").agg(
        (F.sum("held") + sum_or_zero(when_not_held("payments"))).alias("hits"),
        F.sum("held").alias("held_hits"),
        sum_or_zero(when_not_held("payments")).alias("new_hits"),
        sum_or_zero(when_not_held("fraud")).alias("new_fraud"),
        sum_money(when_not_held("fraud_amount")).alias("new_fraud_amount"),
        F.min(F.when(rule_id.isNotNull(), F.struct(-F.col("payments"), rule_id)))[
            "rule_id"
        ].alias("closest_rule_id"),
    )


def reconcile_hits(
    sql_hits: DataFrame, tree_hits: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return one row per alert, timeframe and payment, with the `side` that flagged it: 'sql', 'tree' or 'both'."""
    keys = ["alert_name", "timeframe", "payment_id"]
    hits = union_by_name(
        *[
            df.select(*keys, F.lit(side).alias("side"))
            for side, df in (("sql", sql_hits), ("tree", tree_hits))
        ]
    )
    from_sql = F.col("side") == "sql"
    side = (
        F.when(F.bool_and(from_sql), "sql")
        .when(F.bool_or(from_sql), "both")
        .otherwise("tree")
    )
    return add_fraud_label_flag(
        hits.dropna().groupBy(*keys).agg(side.alias("side")), labels
    )


def summarise_agreement(
    jobs: DataFrame, mismatches: DataFrame, sql_hits: DataFrame
) -> DataFrame:
    """Add counts by side and a `status` per alert and timeframe. An `obstacle` becomes the status and nulls the counts.

    `sql_hits` has one row per `job` and payment. Payments absent from `mismatches` are flagged by both sides.
    """
    keys = ["alert_name", "timeframe"]
    side = F.col("side")
    is_fraud = F.col("is_fraud")
    predicates = {
        "sql_only": side == "sql",
        "tree_only": side == "tree",
        "sql_only_fraud": (side == "sql") & is_fraud,
        "tree_only_fraud": (side == "tree") & is_fraud,
    }
    counts = mismatches.groupBy(*keys).agg(
        *[F.count_if(predicate).alias(name) for name, predicate in predicates.items()]
    )
    sql_counts = sql_hits.groupBy("job").agg(
        F.count("payment_id").alias("sql_payments")
    )
    status = F.when(F.col("sql_only") + F.col("tree_only") > 0, "differs").otherwise(
        "agrees"
    )
    count_cols = {
        name: F.when(F.isnull("obstacle"), or_zero(name))
        for name in ("matched_both", *predicates)
    }
    return (
        jobs.join(counts, keys, "left")
        .join(sql_counts, "job", "left")
        .withColumn("matched_both", F.col("sql_payments") - or_zero("sql_only"))
        .withColumns({"status": F.coalesce("obstacle", status), **count_cols})
    )
