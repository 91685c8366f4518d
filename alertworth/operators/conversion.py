"""Convert alert conditions to JSON decision rules, for all alerts at once.

A condition whose column has no feature is omitted from the rule and listed in its notes. That widens
an AND and narrows an OR, which is why candidates require analyst review and start as 'pending'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.json_values import (
    list_at,
    parse_variant,
    quote_json_string,
    text_at,
)
from alertworth.functions.logic import is_true
from alertworth.functions.text import padded_routing, slug
from alertworth.functions.times import parse_time
from alertworth.settings import Settings

LEAF_STATUSES = ("mapped", "skipped", "flagged", "unmapped")

# Maps SQL operators to rule operators. BETWEEN is expanded into two inclusive bounds.
RULE_OPERATORS = {
    "=": "equal",
    "<>": "notEqual",
    "!=": "notEqual",
    "<": "lessThan",
    "<=": "lessThanInclusive",
    ">": "greaterThan",
    ">=": "greaterThanInclusive",
    "IN": "in",
    "NOT IN": "notIn",
    "IS NULL": "isNull",
    "IS NOT NULL": "isNotNull",
    "LIKE": "regExpMatches",
    "LAST_DAYS": "isDateWithinRange",
}

# Candidate rule defaults: low priority and a hold for manual review.
CANDIDATE_PRIORITY = 10
CANDIDATE_DECISION = "pending"

_NULL_OPERATORS = ("IS NULL", "IS NOT NULL")
_JSON_NUMBER_PATTERN = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"
_RENDERED_NODES_TYPE = (
    "array<struct<parent_id:bigint,json:string,leaf_count:int,nesting:int>>"
)


def map_conditions(
    conditions: DataFrame, catalog: DataFrame, settings: Settings
) -> DataFrame:
    """Join each node to its catalog entry and assign each leaf one of the `LEAF_STATUSES`.

    'skipped' leaves test values that the decision system manages or already excludes. 'flagged' leaves
    compare with a fixed date, which a standing rule cannot express. 'unmapped' leaves have no feature.
    """
    entries = catalog.withColumnRenamed("status", "catalog_status")
    nodes = conditions.join(
        entries, ["table_alias", "column_name"], "left"
    ).withColumns(
        {
            "field": F.concat("table_alias", F.lit("."), "column_name"),
            "operand": parse_variant("value_json"),
        }
    )
    sql_op = F.col("sql_op")
    catalog_status = F.col("catalog_status")
    is_redundant = (
        ~F.col("negated")
        & sql_op.isin("<>", "!=")
        & F.array_contains("skip_values", text_at("operand"))
    )
    is_convertible = (
        (catalog_status == "mapped")
        & F.col("fact").isNotNull()
        & sql_op.isin(*RULE_OPERATORS, "BETWEEN")
    )
    is_fixed_date = (F.col("value_type") == "timestamp") & ~sql_op.isin(
        "LAST_DAYS", *_NULL_OPERATORS
    )
    days_offset = F.datediff(parse_time(text_at("operand")), F.lit(settings.today))
    fixed_date_status = {
        "flag": F.lit("flagged"),
        "skip": F.lit("skipped"),
        "convert": F.when(
            sql_op.isin(">", ">=") & days_offset.isNotNull(), "mapped"
        ).otherwise("flagged"),
    }[settings.fixed_dates]
    status = (
        F.when(F.col("kind") != "leaf", None)
        .when((catalog_status == "skipped") | is_redundant, "skipped")
        .when(~is_true(is_convertible), "unmapped")
        .when(is_fixed_date, fixed_date_status)
        .otherwise("mapped")
    )
    has_fact = F.col("status").isin("mapped", "flagged")
    return nodes.withColumn("status", status).withColumns(
        {
            "fact": F.when(has_fact, F.col("fact")),
            "days_offset": F.when(has_fact & is_fixed_date, days_offset),
        }
    )


def get_leaf_statuses(mapped: DataFrame) -> DataFrame:
    leaves = mapped.where(F.col("kind") == "leaf")
    return leaves.select(
        "node_id", "alert_name", "field", "status", "fact", "days_offset"
    )


def build_rule_leaves(mapped: DataFrame) -> DataFrame:
    """Build the rule conditions for each mapped leaf: two for a BETWEEN, otherwise one."""
    exploded = mapped.where(F.col("status") == "mapped").select(
        "*", F.posexplode(_pieces()).alias("index", "made")
    )
    return exploded.select(
        "node_id",
        (F.col("index") + 1).alias("piece"),
        "alert_name",
        "fact",
        "made.operator",
        "made.value_json",
    )


def build_rule_trees(mapped: DataFrame) -> DataFrame:
    """Render each alert's nested all/any conditions as JSON, dropping unconverted leaves and empty groups.

    Each alert's nodes are collected into one row and folded bottom-up, so a tree of any depth
    needs only one shuffle.
    """
    leaf_fragments = F.transform(
        _pieces(),
        lambda condition: F.format_string(
            '"fact":%s,"path":"$.value","operator":"%s","value":%s',
            quote_json_string(F.col("fact")),
            condition["operator"],
            condition["value_json"],
        ),
    )
    converted = mapped.withColumn(
        "members", F.when(F.col("status") == "mapped", leaf_fragments)
    )
    node = F.struct(
        "ordinal", "node_id", "parent_id", "depth", "kind", "negated", "members"
    )
    definitions = converted.groupBy("alert_name").agg(
        F.sort_array(F.collect_list(node)).alias("nodes"),
        F.max("depth").alias("deepest"),
    )

    def render_level(below: Column, depth: Column) -> Column:
        level = F.filter("nodes", lambda node: node["depth"] == depth)
        rendered = F.transform(level, lambda node: _render_node(node, below))
        return F.filter(rendered, lambda node: node["leaf_count"] > 0)

    roots = F.aggregate(
        F.sequence("deepest", F.lit(0)),
        F.array().cast(_RENDERED_NODES_TYPE),
        render_level,
    )
    return definitions.select("alert_name", F.get(roots, 0).alias("root")).select(
        "alert_name",
        F.coalesce("root.json", F.lit('{"all":[]}')).alias("conditions_json"),
        F.coalesce("root.leaf_count", F.lit(0)).alias("leaf_count"),
        F.coalesce("root.nesting", F.lit(0)).alias("nesting"),
        F.isnull("root").alias("is_skeleton"),
    )


def compute_conversion_coverage(mapped: DataFrame) -> DataFrame:
    """Report each alert's leaf counts by status, whether it is fully mappable, and its omitted conditions."""
    status = F.col("status")
    source_text = F.coalesce("source_text", "field")
    note = F.when(
        status == "skipped",
        F.format_string(
            "Left out on purpose: %s (%s)",
            source_text,
            F.coalesce("note", F.lit("not an input to rules")),
        ),
    ).otherwise(
        F.format_string("Fixed date, to be dropped or made relative: %s", source_text)
    )

    def collect_in_node_order(text: Column, predicate: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(predicate, F.struct("node_id", text.alias("text"))))
        )["text"]

    coverage = mapped.groupBy("alert_name").agg(
        *[F.count_if(status == name).alias(name) for name in LEAF_STATUSES],
        F.count_if((status == "mapped") & (F.col("sql_op") == "LIKE")).alias(
            "patterns"
        ),
        collect_in_node_order(F.col("source_text"), status == "unmapped").alias(
            "unmapped_conditions"
        ),
        collect_in_node_order(note, status.isin("skipped", "flagged")).alias(
            "analyst_notes"
        ),
    )
    return coverage.withColumn(
        "fully_mappable",
        (F.col("mapped") > 0) & (F.col("flagged") + F.col("unmapped") == 0),
    )


def find_missing_features(mapped: DataFrame) -> DataFrame:
    """Find the fields that alerts use but rules cannot read, and the alerts blocked by each."""
    unmapped_fields = (
        mapped.where(F.col("status") == "unmapped")
        .groupBy(
            "alert_name",
            "field",
            F.isnotnull("catalog_status").alias("in_catalog"),
            "note",
        )
        .agg(F.count("*").alias("leaves"))
        .withColumn(
            "only_need", F.count("*").over(Window.partitionBy("alert_name")) == 1
        )
    )
    return unmapped_fields.groupBy("field").agg(
        F.sum("leaves").alias("leaves"),
        F.sort_array(F.collect_set("alert_name")).alias("alerts"),
        F.count_if("only_need").alias("sole_blocker_of"),
        F.bool_or("in_catalog").alias("in_catalog"),
        F.max("note").alias("note"),
    )


def render_rule_json(
    name: Column, conditions_json: Column, reason: Column, *extra_fields: Column
) -> Column:
    """Render a complete candidate rule as a JSON string. Fraud-pattern tags are left for the analyst to fill in."""
    params = F.struct(
        F.lit(CANDIDATE_DECISION).alias("decision"),
        F.array().cast("array<string>").alias("mos"),
        F.lit("fraud").alias("subcategory"),
        reason.alias("reason"),
    )
    rule = F.struct(
        name.alias("name"),
        F.lit(CANDIDATE_PRIORITY).alias("priority"),
        F.parse_json(conditions_json).alias("conditions"),
        F.struct(F.lit("decision").alias("type"), params.alias("params")).alias(
            "event"
        ),
        *extra_fields,
    )
    return F.to_json(rule, {"ignoreNullFields": "false"})


def rule_candidates(escalated: DataFrame, mapped: DataFrame) -> DataFrame:
    """Build a rule with conversion notes for each alert in `escalated`, which supplies its URL and summary metrics."""
    name = F.col("alert_name")
    notes = F.struct(
        name.alias("source_alert"),
        "url",
        F.struct("bad_rate_pct", "monthly_fraud_tpv").alias("alert_stats"),
        "unmapped_conditions",
        "analyst_notes",
    ).alias("_conversion_notes")
    document = render_rule_json(
        F.concat(name, F.lit(" — candidate")), F.col("conditions_json"), name, notes
    )
    converted = escalated.join(build_rule_trees(mapped), "alert_name").join(
        compute_conversion_coverage(mapped), "alert_name"
    )
    return converted.select(
        name,
        slug(name).alias("slug"),
        "stats_timeframe",
        "fully_mappable",
        "is_skeleton",
        document.alias("rule_json"),
    )


def rank_for_activation(coverage: DataFrame, escalated: DataFrame) -> DataFrame:
    """Add `escalated` and `activation_rank`, ranking fully mappable alerts first, then by descending fraud volume.

    The ranking window processes only one row per defined alert.
    """
    escalated_alerts = escalated.select(
        "alert_name", "monthly_fraud_tpv", F.lit(True).alias("escalated")
    )
    window = Window.partitionBy("escalated").orderBy(
        F.desc("fully_mappable"), F.desc("monthly_fraud_tpv"), "alert_name"
    )
    return (
        coverage.join(escalated_alerts, "alert_name", "left")
        .withColumn("escalated", is_true("escalated"))
        .withColumn(
            "activation_rank", F.when(F.col("escalated"), F.row_number().over(window))
        )
    )


def like_to_regex(pattern: Column) -> Column:
    """Convert a LIKE pattern to a regular expression, anchored except where it begins or ends with %."""
    escaped = F.regexp_replace(pattern, r"[\\.^$*+?()\[\]{}|]", r"\\$0")
    unanchored = F.replace(F.translate(escaped, "_", "."), F.lit("%"), F.lit(".*"))
    return F.regexp_replace(
        F.concat(F.lit("^"), unanchored, F.lit("$")), r"^\^\.\*|\.\*\$\z", ""
    )


def _pieces() -> Column:
    """Return a mapped leaf's rule conditions as an array of (operator, value_json) structs."""
    sql_op = F.col("sql_op")
    operand = F.col("operand")
    items = F.transform(list_at(operand), _typed_json)

    def make_condition(operator: Column | str, value_json: Column) -> Column:
        return F.struct(
            F.lit(operator).alias("operator"),
            F.coalesce(value_json, F.lit("null")).alias("value_json"),
        )

    def date_range_json(days: Column, inclusive: Column) -> Column:
        return F.to_json(
            F.struct(days.alias("daysOffset"), inclusive.alias("inclusive"))
        )

    pattern = F.struct(
        like_to_regex(text_at(operand)).alias("pattern"), F.lit("i").alias("flags")
    )
    value_json = (
        F.when(sql_op.isin(*_NULL_OPERATORS), "null")
        .when(
            sql_op == "LAST_DAYS",
            date_range_json(-F.try_variant_get(operand, "$", "bigint"), F.lit(True)),
        )
        .when(sql_op == "LIKE", F.to_json(pattern))
        .when(
            sql_op.isin("IN", "NOT IN"),
            F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")),
        )
        .otherwise(_typed_json(operand))
    )
    operators = F.map_from_arrays(
        F.lit(list(RULE_OPERATORS)), F.lit(list(RULE_OPERATORS.values()))
    )
    bounds = F.array(
        make_condition("greaterThanInclusive", F.get(items, 0)),
        make_condition("lessThanInclusive", F.get(items, 1)),
    )
    relative_range = F.array(
        make_condition(
            "isDateWithinRange", date_range_json(F.col("days_offset"), sql_op == ">=")
        )
    )
    return (
        F.when(sql_op == "BETWEEN", bounds)
        .when(F.isnotnull("days_offset"), relative_range)
        .otherwise(F.array(make_condition(operators[sql_op], value_json)))
    )


def _typed_json(item: Column) -> Column:
    """Serialize an operand as JSON of the fact's type, e.g. '750' as a number and a routing number as a string."""
    value_type = F.col("value_type")
    text = text_at(item)
    normalized = text.try_cast("double").cast("string")
    number = F.when(text.rlike(_JSON_NUMBER_PATTERN), text).when(
        normalized.rlike(_JSON_NUMBER_PATTERN), normalized
    )
    converted = (
        F.when(value_type == "number", number)
        .when(value_type == "boolean", text.try_cast("boolean").cast("string"))
        .when(value_type == "routing", quote_json_string(padded_routing(text)))
    )
    return F.coalesce(converted, F.to_json(item))


def _render_node(node: Column, below: Column) -> Column:
    """Render a node as JSON with its leaf count and nesting depth. `below` holds the rendered nodes one level down."""
    children = F.filter(below, lambda child: child["parent_id"] == node["node_id"])
    fragments = node["members"]
    is_leaf = node["kind"] == "leaf"
    fragment_count = F.coalesce(F.array_size(fragments), F.lit(0))
    keyword = F.when(node["kind"] == "or", "any").otherwise("all")
    body = (
        F.when(
            ~is_leaf,
            F.format_string('"%s":[%s]', keyword, F.array_join(children["json"], ",")),
        )
        .when(
            fragment_count > 1,
            F.format_string('"all":[{%s}]', F.array_join(fragments, "},{")),
        )
        .otherwise(F.get(fragments, 0))
    )
    subtree_leaf_count = F.aggregate(
        children["leaf_count"], F.lit(0), lambda acc, count: acc + count
    )
    return F.struct(
        node["parent_id"].alias("parent_id"),
        F.format_string(
            "{%s%s}", body, F.when(node["negated"], ',"not":true').otherwise("")
        ).alias("json"),
        F.when(is_leaf, fragment_count)
        .otherwise(subtree_leaf_count)
        .alias("leaf_count"),
        F.when(is_leaf, fragment_count - 1)
        .otherwise(F.array_max(children["nesting"]) + 1)
        .alias("nesting"),
    )
