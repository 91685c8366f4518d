"""Evaluate alerts, defined as condition trees, together on each payment.

The trees are loaded from a table, so a new alert needs no code change. Each compiles to one boolean
column with SQL's three-valued logic, and a payment is flagged only where that column is true.
"""

from __future__ import annotations

import logging
import operator
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial
from json import JSONDecodeError

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from alertworth.functions.logic import (
    all_of,
    any_of,
    is_true,
    keys_where,
    compile_condition_tree,
)
from alertworth.functions.text import ROUTING_DIGITS, join_names
from alertworth.functions.times import (
    explode_timeframes,
    first_run_date_at_or_after,
    in_any_timeframe,
    shift_timestamp,
)
from alertworth.operators import operands
from alertworth.operators.facts import ROUTING_FIELD, field_name
from alertworth.settings import Settings, Timeframe
from alertworth.sources.tables import collect_definitions

log = logging.getLogger(__name__)

# Recency filters on these fields test when the activity happened, so a replay replaces them with the
# timeframe. Those on review dates or organization age describe the payer and are left unchanged.
ACTIVITY_FIELDS = ("p_created_at", "p_scheduled_at", "dm_created_at")

_COMPARISONS = {
    "=": operator.eq,
    "<>": operator.ne,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}

_OPERATOR_PREDICATES: dict[str, Callable[[Column, object], Column]] = {
    **_COMPARISONS,
    "IN": lambda column, values: column.isin(values),
    "NOT IN": lambda column, values: ~column.isin(values),
    "BETWEEN": lambda column, bounds: column.between(*bounds),
    "LIKE": lambda column, pattern: column.like(pattern.replace("\\", "\\\\")),
}
_NULL_PREDICATES = {"IS NULL": F.isnull, "IS NOT NULL": F.isnotnull}
_RECENCY_OP = "LAST_DAYS"


class InvalidAlertError(ValueError):
    """Raised when an alert definition cannot be evaluated."""


@dataclass(frozen=True)
class Leaf:
    field: str
    sql_op: str
    operand: object
    negated: bool = False
    node_id: int | None = None

    @property
    def moves_in_replay(self) -> bool:
        return self.sql_op == _RECENCY_OP and self.field in ACTIVITY_FIELDS


@dataclass(frozen=True)
class Group:
    kind: str
    children: tuple[Group | Leaf, ...]
    negated: bool = False


@dataclass(frozen=True)
class AlertRegistry:
    """Condition trees of valid alerts, keyed by name in code point order, and the error for each invalid alert."""

    trees: dict[str, Group | Leaf]
    broken: dict[str, str]


RecencyPredicate = Callable[[Leaf], Column]


def load_alerts(conditions: DataFrame, schema: StructType) -> AlertRegistry:
    """Load and validate alerts against the wide payment table's schema. Invalid alerts do not affect the others."""
    field_types = {field.name: field.dataType for field in schema}
    nodes_by_alert = defaultdict(list)
    for node in collect_definitions(conditions):
        nodes_by_alert[node.alert_name].append(node)

    registry = AlertRegistry({}, {})
    for name in sorted(nodes_by_alert):
        try:
            registry.trees[name] = _build_tree(nodes_by_alert[name], field_types)
        except InvalidAlertError as exc:
            log.warning("Alert %r is broken: %s", name, exc)
            registry.broken[name] = str(exc)
    return registry


def build_predicate(tree: Group | Leaf, is_recent: RecencyPredicate) -> Column:
    """Compile a condition tree to a boolean column, using `is_recent` for its "last N days" leaves."""

    def unpack_node(node: Group | Leaf) -> tuple[str, tuple, bool]:
        return (
            (node.kind, node.children, node.negated)
            if isinstance(node, Group)
            else ("leaf", (), node.negated)
        )

    def compile_leaf(leaf: Leaf) -> Column:
        if leaf.sql_op == _RECENCY_OP:
            return is_recent(leaf)
        if leaf.sql_op in _NULL_PREDICATES:
            return _NULL_PREDICATES[leaf.sql_op](leaf.field)
        return (
            _null_boolean()
            if leaf.operand is None
            else _OPERATOR_PREDICATES[leaf.sql_op](F.col(leaf.field), leaf.operand)
        )

    return compile_condition_tree(tree, unpack_node, compile_leaf)


def make_recency_predicate(midnight: Column) -> RecencyPredicate:
    """Return the default "last N days" predicate: at or after N days before the given midnight."""
    return lambda leaf: (
        _null_boolean()
        if leaf.operand is None
        else F.col(leaf.field) >= shift_timestamp(midnight, -leaf.operand)
    )


def match_alerts(wide: DataFrame, book: AlertRegistry, settings: Settings) -> DataFrame:
    """Return one row per alert and payment that it flags on the run date."""
    firing = _firing_alerts(book.trees, make_recency_predicate(F.lit(settings.today)))
    return wide.select(F.explode(firing).alias("alert_name"), "payment_id")


def alerts_firing_at_creation(book: AlertRegistry) -> Column:
    """Return the names of the alerts that flag a payment as of its creation date."""
    return _firing_alerts(
        book.trees, make_recency_predicate(F.date_trunc("day", "p_created_at"))
    )


def queue_entries(wide: DataFrame, book: AlertRegistry) -> DataFrame:
    """Return one review queue entry per payment that any alert flags on its creation date."""
    return _filter_flagged(wide, alerts_firing_at_creation(book)).select(
        "payment_id",
        F.col("p_org_id").alias("org_id"),
        F.col("p_amount").alias("amount"),
        F.col("p_created_at").alias("created_at"),
        F.size("alerts").alias("alert_count"),
        join_names("alerts").alias("alert_codes"),
    )


def replay_alerts(
    wide: DataFrame, book: AlertRegistry, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per timeframe and flagged payment, with the sorted alert names in `alerts`.

    Recency filters on activity fields are replaced by the timeframe, and an alert without one is
    bounded on the payment's creation time. The names stay in an array so that downstream joins shuffle each
    payment once per timeframe, however many alerts flag it. `keep` lists additional columns to retain.
    """

    def with_timeframes(payments: DataFrame) -> DataFrame:
        return payments.select("*", explode_timeframes(settings))

    in_replay_range = partial(in_any_timeframe, settings=settings)
    output_cols = ["timeframe", "payment_id", "alerts", *keep]
    return _replay(
        wide, book, with_timeframes, F.lit(settings.today), in_replay_range, output_cols
    )


def replay_on_dates(
    wide: DataFrame, book: AlertRegistry, run_dates: Sequence[date], settings: Settings
) -> DataFrame:
    """Compute point-in-time `replay_alerts` results for all run dates, using the payments that existed at each run.

    A row is valid for runs from `since` (inclusive) to `until` (exclusive). A payment's alerts can only change on
    a date when one of its timestamps crosses a bound, so it is evaluated once per interval between these breakpoints.
    """
    first_run, last_run = (
        datetime.combine(day, settings.as_of.timetz())
        for day in (min(run_dates), max(run_dates))
    )
    first_day, last_day = (
        replace(settings, as_of=run).today for run in (first_run, last_run)
    )
    known_from = F.col("known_from")
    end_date = F.date_add(F.lit(last_day.date()), 1)

    def breakpoint_date(field: str, age: timedelta) -> Column:
        in_range = F.col(field).between(
            shift_timestamp(F.lit(first_day), -age),
            shift_timestamp(F.lit(last_day), -age),
        )
        return F.greatest(
            F.when(
                in_range, F.date_add(F.to_date(shift_timestamp(F.col(field), age)), 1)
            ),
            known_from,
        )

    def build_breakpoints(timeframe: Timeframe) -> Column:
        dates = [
            breakpoint_date(field, age)
            for field, age in _get_recency_breakpoints(book, timeframe)
        ]
        return F.struct(
            F.lit(timeframe.name).alias("timeframe"),
            F.lit(timeframe.from_days).alias("from_days"),
            F.lit(timeframe.to_days).cast("int").alias("to_days"),
            F.sort_array(F.array_distinct(F.array(known_from, *dates, end_date))).alias(
                "turns"
            ),
        )

    def with_timeframes(payments: DataFrame) -> DataFrame:
        # Project the breakpoints as separate columns so they use codegen. Inside the generator they would be interpreted.
        timeframe_cols = {
            f"frame_{i}": build_breakpoints(timeframe)
            for i, timeframe in enumerate(settings.timeframes)
        }
        bounds = {
            "lower_bound": F.date_sub("since", "from_days"),
            "upper_bound": F.date_sub("since", "to_days"),
        }
        return (
            payments.where(~is_true(F.col("p_created_at") > last_run))
            .withColumn(
                "known_from",
                first_run_date_at_or_after(
                    F.greatest("p_created_at", F.lit(first_run)), settings
                ),
            )
            .withColumns(timeframe_cols)
            .select("*", F.inline(F.array(*timeframe_cols)))
            .select(
                "*",
                F.posexplode(F.array_remove("turns", end_date)).alias("turn", "since"),
            )
            .withColumn("until", F.get("turns", F.col("turn") + 1))
            .withColumns({name: day.cast("timestamp") for name, day in bounds.items()})
        )

    earliest = min(timeframe.start(first_day) for timeframe in settings.timeframes)
    output_cols = ["since", "until", "timeframe", "payment_id", "alerts"]
    return _replay(
        wide,
        book,
        with_timeframes,
        F.col("since").cast("timestamp"),
        lambda ts: ts >= earliest,
        output_cols,
    )


def iter_leaf_ablations(tree: Group | Leaf) -> Iterator[tuple[Leaf, Group | Leaf]]:
    """Yield each leaf that a replay does not replace, with the tree pruned of that leaf and any groups left empty."""
    stack = [(tree, ())]
    while stack:
        node, path = stack.pop()
        if isinstance(node, Group):
            stack += [
                (child, ((node, index), *path))
                for index, child in enumerate(node.children)
            ]
        elif not node.moves_in_replay:
            pruned = ()
            for group, index in path:
                children = group.children[:index] + pruned + group.children[index + 1 :]
                pruned = (replace(group, children=children),) if children else ()
            yield node, Group("and", pruned)


def explode_alerts(flagged: DataFrame) -> DataFrame:
    """Explode the `alerts` array into one row per `alert_name`."""
    other_cols = [name for name in flagged.columns if name != "alerts"]
    return flagged.select(F.explode("alerts").alias("alert_name"), *other_cols)


def audit_timeframes(conditions: DataFrame, settings: Settings) -> DataFrame:
    """Report how a replay handles each date filter: 'replaced' by the timeframe, 'kept' for a `reason`, or 'added'."""
    is_date_leaf = is_true(
        (F.col("kind") == "leaf")
        & F.col("column_name").isin("created_at", "scheduled_at", "reviewed_at")
    )
    wide_field = F.concat("table_alias", F.lit("_"), "column_name")
    is_replaced = is_true(
        (F.col("sql_op") == _RECENCY_OP) & wide_field.isin(*ACTIVITY_FIELDS)
    )
    is_unbounded_root = (F.col("depth") == 0) & ~F.bool_or(is_replaced).over(
        Window.partitionBy("alert_name")
    )
    action = (
        F.when(is_replaced, "replaced")
        .when(is_date_leaf, "kept")
        .when(is_unbounded_root, "added")
    )
    is_added = F.col("action") == "added"
    is_bounded = F.col("action") != "kept"
    reason = (
        F.when(
            F.col("column_name") == "reviewed_at",
            "a review date describes the payer, not when the activity was",
        )
        .when(
            ~is_true(wide_field.isin(*ACTIVITY_FIELDS)),
            "the field does not tell when the activity was",
        )
        .otherwise("it tests a fixed date or a missing one, not recency")
    )
    return (
        conditions.withColumn("action", action)
        .where(F.col("action").isNotNull())
        .select("*", explode_timeframes(settings))
        .select(
            "node_id",
            "timeframe",
            "alert_name",
            F.when(is_added, "p.created_at")
            .otherwise(F.concat("table_alias", F.lit("."), "column_name"))
            .alias("field"),
            F.when(~is_added, F.col("source_text")).alias("original"),
            "action",
            F.when(is_bounded, F.col("lower_bound")).alias("lower_bound"),
            F.when(is_bounded, F.col("upper_bound")).alias("upper_bound"),
            F.when(~is_bounded, reason).alias("reason"),
        )
    )


def _firing_alerts(
    trees: dict[str, Group | Leaf], is_recent: RecencyPredicate
) -> Column:
    return keys_where(
        {name: build_predicate(tree, is_recent) for name, tree in trees.items()}
    )


def _filter_flagged(df: DataFrame, firing: Column) -> DataFrame:
    """Keep rows where at least one alert fires. Uses explode because a filter would evaluate every alert twice."""
    wrapped_alerts = F.when(F.size("fired") > 0, F.array("fired"))
    return df.withColumn("fired", firing).withColumn(
        "alerts", F.explode(wrapped_alerts)
    )


def _ensure_time_bound(tree: Group | Leaf) -> Group | Leaf:
    if _has_moving_leaf(tree):
        return tree
    return Group("and", (Leaf("p_created_at", _RECENCY_OP, timedelta()), tree))


def _get_recency_breakpoints(
    book: AlertRegistry, timeframe: Timeframe
) -> list[tuple[str, timedelta]]:
    """Return the (field, age) thresholds beyond which a recency predicate changes its result."""
    bounds = [timedelta(days=timeframe.from_days)]
    if timeframe.to_days is not None:
        bounds.append(timedelta(days=timeframe.to_days, microseconds=-1))
    breakpoints = set()
    for leaf in (
        leaf
        for tree in book.trees.values()
        for leaf in _iter_leaves(_ensure_time_bound(tree))
    ):
        if leaf.moves_in_replay:
            breakpoints.update((leaf.field, age) for age in bounds)
        elif leaf.sql_op == _RECENCY_OP and leaf.operand is not None:
            breakpoints.add((leaf.field, leaf.operand))
    return sorted(breakpoints)


def _replay(
    wide: DataFrame,
    book: AlertRegistry,
    with_timeframes: Callable[[DataFrame], DataFrame],
    today: Column,
    in_replay_range: Callable[[Column], Column],
    output_cols: Sequence[str],
) -> DataFrame:
    """Evaluate alerts within the bounds added by `with_timeframes`, all of which `in_replay_range` must cover.

    Payments are read in two disjoint scans. Those whose own dates are in range pass a date-only filter and
    are evaluated against all alerts. The remaining history is evaluated only against alerts with no bound on
    the payment's dates, such as those on new payees, and is scanned with only their columns and filters.
    """
    default_recency = make_recency_predicate(today)
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    in_bounds = {
        field: F.col(field).between(lower, F.coalesce(upper, field))
        for field in ACTIVITY_FIELDS
    }

    def flag_payments(payments: DataFrame, trees: dict[str, Group | Leaf]) -> DataFrame:
        firing = _firing_alerts(
            trees,
            lambda leaf: (
                in_bounds[leaf.field] if leaf.moves_in_replay else default_recency(leaf)
            ),
        )
        return _filter_flagged(with_timeframes(payments), firing).select(*output_cols)

    def build_prefilter(tree: Group | Leaf) -> Column:
        static_predicates = [
            build_predicate(conjunct, default_recency)
            for conjunct in _iter_conjuncts(tree)
            if all(
                leaf.field.startswith("p_") and leaf.sql_op != _RECENCY_OP
                for leaf in _iter_leaves(conjunct)
            )
        ]
        return all_of(
            [
                *static_predicates,
                *(
                    in_replay_range(F.col(field))
                    for field in _get_bounding_fields(tree)
                ),
            ]
        )

    trees = {name: _ensure_time_bound(tree) for name, tree in book.trees.items()}
    payment_date_fields = {
        name: next(
            (field for field in _get_bounding_fields(tree) if field.startswith("p_")),
            None,
        )
        for name, tree in trees.items()
    }
    date_filter = any_of(
        in_replay_range(F.col(field))
        for field in sorted(set(payment_date_fields.values()) - {None})
    )
    hits = flag_payments(wide.where(date_filter), trees)
    if unbounded := {
        name: tree for name, tree in trees.items() if payment_date_fields[name] is None
    }:
        history = wide.where(
            ~is_true(date_filter) & any_of(map(build_prefilter, unbounded.values()))
        )
        return hits.unionByName(flag_payments(history, unbounded))
    return hits


def _get_bounding_fields(tree: Group | Leaf) -> list[str]:
    """Return the fields that must fall within the timeframe for the tree to match."""
    leaves = (
        conjunct for conjunct in _iter_conjuncts(tree) if isinstance(conjunct, Leaf)
    )
    return sorted(
        {leaf.field for leaf in leaves if leaf.moves_in_replay and not leaf.negated}
    )


def _has_moving_leaf(node: Group | Leaf) -> bool:
    return any(leaf.moves_in_replay for leaf in _iter_leaves(node))


def _iter_leaves(tree: Group | Leaf) -> Iterator[Leaf]:
    return _flatten_groups(tree, lambda _: True)


def _iter_conjuncts(tree: Group | Leaf) -> Iterator[Group | Leaf]:
    """Yield the top-level conjuncts, flattening non-negated AND groups."""
    return _flatten_groups(
        tree, lambda group: group.kind == "and" and not group.negated
    )


def _flatten_groups(
    tree: Group | Leaf, should_expand: Callable[[Group], bool]
) -> Iterator[Group | Leaf]:
    """Yield nodes depth-first, replacing each group that satisfies `should_expand` with its children."""
    stack = [tree]
    while stack:
        node = stack.pop()
        if isinstance(node, Group) and should_expand(node):
            stack += reversed(node.children)
        else:
            yield node


def _null_boolean() -> Column:
    return F.lit(None).cast("boolean")


def _build_tree(nodes: list[Row], field_types: dict[str, DataType]) -> Group | Leaf:
    """Build an alert's tree by `parent_id`. Raise on orphan nodes, as dropping them would flag the wrong payments."""
    children = defaultdict(list)
    for node in sorted(nodes, key=lambda node: (node.ordinal, node.node_id)):
        children[node.parent_id].append(node)
    if len(children[None]) != 1 or len({node.node_id for node in nodes}) < len(nodes):
        raise InvalidAlertError(
            f"its conditions are not one tree ({len(children[None])} of them have no parent)"
        )
    bfs_order = list(children[None])
    for node in bfs_order:
        bfs_order += [] if node.kind == "leaf" else children[node.node_id]
    if len(bfs_order) < len(nodes):
        raise InvalidAlertError(
            f"{len(nodes) - len(bfs_order)} of its conditions are not attached to its root"
        )

    subtrees = {}
    for node in reversed(bfs_order):
        if node.kind == "leaf":
            subtrees[node.node_id] = _build_leaf(node, field_types)
        elif node.kind in ("and", "or"):
            child_trees = tuple(
                subtrees[child.node_id] for child in children[node.node_id]
            )
            subtrees[node.node_id] = Group(node.kind, child_trees, node.negated)
        else:
            raise InvalidAlertError(f"unknown node kind {node.kind!r}")
    return subtrees[bfs_order[0].node_id]


def _build_leaf(node: Row, field_types: dict[str, DataType]) -> Leaf:
    field = field_name(node.table_alias, node.column_name)
    if field not in field_types:
        raise InvalidAlertError(f"unknown column {node.table_alias}.{node.column_name}")
    if node.sql_op not in (*_OPERATOR_PREDICATES, *_NULL_PREDICATES, _RECENCY_OP):
        raise InvalidAlertError(f"unknown operator {node.sql_op!r}")
    try:
        operand = _parse_operand(
            node.sql_op,
            operands.load_json(node.value_json or "null"),
            field,
            field_types[field],
        )
    except (JSONDecodeError, operands.InvalidOperandError) as exc:
        raise InvalidAlertError(
            f"bad operand for {node.table_alias}.{node.column_name}: {exc}"
        ) from exc
    return Leaf(field, node.sql_op, operand, node.negated, node.node_id)


def _parse_operand(
    sql_op: str, value: object, field: str, column_type: DataType
) -> object:
    def parse_scalar(item: object) -> object:
        if item is None:
            return None
        item = operands.typed(operands.coerce_scalar(item, column_type), column_type)
        return (
            item.rjust(ROUTING_DIGITS, "0") if field == ROUTING_FIELD and item else item
        )

    if value is None or sql_op in _NULL_PREDICATES:
        return None
    if sql_op == _RECENCY_OP:
        if column_type.typeName() != "timestamp":
            raise operands.InvalidOperandError(f"{_RECENCY_OP} needs a time column")
        return operands.days_to_timedelta(operands.coerce_scalar(value, LongType()))
    if sql_op == "LIKE":
        if not isinstance(column_type, StringType):
            raise operands.InvalidOperandError("LIKE needs a text column")
        return operands.typed(value, column_type)
    if sql_op in _COMPARISONS:
        return parse_scalar(value)
    items = [parse_scalar(item) for item in operands.require_list(value)]
    if sql_op == "BETWEEN" and len(items) != 2:
        raise operands.InvalidOperandError("BETWEEN needs two bounds")
    return items
