"""Compile JSON decision rule conditions into boolean columns over the wide payment table.

A condition is `{all: [...]}`, `{any: [...]}` or a leaf `{fact, operator, value}`, each with an optional
`not: true`. Logic is three-valued. The three null checks are always true or false; any other leaf is
unknown (null) if its fact is null or if its fact, operator and operand are incompatible.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructType,
    TimestampType,
)

from alertworth.functions.logic import all_of, is_true, compile_condition_tree
from alertworth.functions.text import padded_routing
from alertworth.functions.times import shift_timestamp
from alertworth.operators.facts import ROUTING_FIELD, field_name
from alertworth.operators.operands import (
    InvalidOperandError,
    days_to_timedelta,
    require_list,
    typed,
)
from alertworth.sources.tables import collect_definitions


@dataclass(frozen=True)
class Fact:
    """A field that rules can reference."""

    field: str
    data_type: DataType

    @property
    def value(self) -> Column:
        return (
            padded_routing(self.field)
            if self.field == ROUTING_FIELD
            else F.col(self.field)
        )


def load_facts(catalog: DataFrame, schema: StructType) -> dict[str, Fact]:
    """Return the catalog's mapped facts whose fields exist in `schema`, keyed by fact name."""
    entries = collect_definitions(
        catalog.where((F.col("status") == "mapped") & F.isnotnull("fact"))
    )
    field_by_fact = {
        entry.fact: field_name(entry.table_alias, entry.column_name)
        for entry in entries
    }
    return {
        fact: Fact(field, schema[field].dataType)
        for fact, field in sorted(field_by_fact.items())
        if field in schema.names
    }


def parse_group(condition: dict) -> tuple[str, list] | None:
    """Return a group's keyword and children, or None for a leaf."""
    return next(
        (
            (key, condition[key])
            for key in ("all", "any")
            if isinstance(condition.get(key), list)
        ),
        None,
    )


def iter_leaves(condition: dict) -> Iterator[dict]:
    """Yield the leaf conditions in document order."""
    stack = [condition]
    while stack:
        node = stack.pop()
        if group := parse_group(node):
            stack += reversed(group[1])
        else:
            yield node


def evaluate(condition: dict, leaf_evaluator: Callable[[dict], Column]) -> Column:
    """Compile a condition into a boolean column. An empty `all` is true and an empty `any` is false."""

    def parse_node(node: dict) -> tuple[str, list, bool]:
        keyword, children = parse_group(node) or (None, [])
        return (
            {"all": "and", "any": "or", None: "leaf"}[keyword],
            children,
            node.get("not") is True,
        )

    return compile_condition_tree(condition, parse_node, leaf_evaluator)


def evaluate_leaf(leaf: dict, facts: Mapping[str, Fact], today: datetime) -> Column:
    """Evaluate a leaf without applying `not`. Date ranges are relative to `today`, a midnight timestamp."""
    unknown = F.lit(None).cast("boolean")
    fact = facts.get(leaf["fact"])
    operator_name = leaf["operator"]
    if fact is None:
        return unknown
    predicate = (
        partial(_is_date_within_range, today=today)
        if operator_name == "isDateWithinRange"
        else _OPERATOR_PREDICATES[operator_name]
    )
    try:
        return predicate(fact, leaf.get("value"))
    except InvalidOperandError:
        return unknown


def _compare(
    relation: Callable[[Column, object], Column], fact: Fact, operand: object
) -> Column:
    return relation(fact.value, typed(operand, fact.data_type))


def _is_in(fact: Fact, operand: object) -> Column:
    _require_compatible(not isinstance(fact.data_type, ArrayType))
    items, all_compatible = _filter_compatible_items(operand, fact.data_type)
    return _membership_result(fact, fact.value.isin(items), all_compatible)


def _intersects(fact: Fact, operand: object) -> Column:
    _require_compatible(isinstance(fact.data_type, ArrayType))
    items, all_compatible = _filter_compatible_items(
        operand, fact.data_type.elementType
    )
    return _membership_result(
        fact,
        F.arrays_overlap(fact.value, F.lit(items).cast(fact.data_type)),
        all_compatible,
    )


def _contains_all(fact: Fact, operand: object) -> Column:
    _require_compatible(isinstance(fact.data_type, ArrayType))
    return F.when(
        fact.value.isNotNull(),
        all_of(_intersects(fact, [item]) for item in require_list(operand)),
    )


def _filter_compatible_items(operand: object, item_type: DataType) -> tuple[list, bool]:
    """Return the items that convert to `item_type`, and whether all did. Nulls never match and are skipped."""
    items, all_compatible = [], True
    for item in require_list(operand):
        try:
            items += [] if item is None else [typed(item, item_type)]
        except InvalidOperandError:
            all_compatible = False
    return items, all_compatible


def _membership_result(fact: Fact, is_match: Column, all_compatible: bool) -> Column:
    """Return a membership test's result. A non-match is unknown if the fact is null or any item was incompatible."""
    return (
        F.when(fact.value.isNotNull(), is_true(is_match))
        if all_compatible
        else F.when(is_match, True)
    )


def _length(fact: Fact) -> Column:
    _require_compatible(isinstance(fact.data_type, (StringType, ArrayType)))
    return (
        F.length(fact.value)
        if isinstance(fact.data_type, StringType)
        else F.array_size(fact.value)
    )


def _is_null_or_empty(fact: Fact, _operand: object) -> Column:
    has_length = isinstance(fact.data_type, (StringType, ArrayType))
    return (
        fact.value.isNull() | (_length(fact) == 0)
        if has_length
        else fact.value.isNull()
    )


def _is_date_within_range(fact: Fact, operand: object, today: datetime) -> Column:
    _require_compatible(
        isinstance(fact.data_type, TimestampType) and isinstance(operand, dict)
    )
    lower_bound = shift_timestamp(
        F.lit(today), days_to_timedelta(operand.get("daysOffset"))
    )
    return (
        fact.value >= lower_bound
        if operand.get("inclusive") is True
        else fact.value > lower_bound
    )


def _matches_regex(fact: Fact, operand: object) -> Column:
    _require_compatible(
        isinstance(fact.data_type, StringType) and isinstance(operand, dict)
    )
    flags = typed(operand.get("flags") or "", StringType())
    inline_flags = "".join(flag for flag in "ims" if flag in flags)
    pattern = f"(?d{inline_flags})" + typed(operand.get("pattern"), StringType())
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        raise InvalidOperandError(f"{pattern!r} is not a regular expression") from error
    return fact.value.rlike(pattern)


def _require_compatible(is_compatible: bool) -> None:
    if not is_compatible:
        raise InvalidOperandError(
            "the operator does not apply to this fact and operand"
        )


_OPERATOR_PREDICATES: dict[str, Callable[[Fact, object], Column]] = {
    "equal": partial(_compare, operator.eq),
    "notEqual": partial(_compare, operator.ne),
    "lessThan": partial(_compare, operator.lt),
    "lessThanInclusive": partial(_compare, operator.le),
    "greaterThan": partial(_compare, operator.gt),
    "greaterThanInclusive": partial(_compare, operator.ge),
    "in": _is_in,
    "notIn": lambda fact, operand: ~_is_in(fact, operand),
    "contains": lambda fact, operand: _intersects(fact, [operand]),
    "doesNotContain": lambda fact, operand: ~_intersects(fact, [operand]),
    "intersects": _intersects,
    "containsArray": _contains_all,
    "isNull": lambda fact, _operand: fact.value.isNull(),
    "isNotNull": lambda fact, _operand: fact.value.isNotNull(),
    "isNullOrEmpty": _is_null_or_empty,
    "regExpMatches": _matches_regex,
    "lengthGreaterThan": lambda fact, operand: _length(fact)
    > typed(operand, DoubleType()),
}

OPERATORS = (*_OPERATOR_PREDICATES, "isDateWithinRange")
