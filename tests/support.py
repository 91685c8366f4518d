"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone
from decimal import Decimal
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from alertworth import sql_definitions
from alertworth.settings import as_utc
from alertworth.sources.schemas import INPUT_SCHEMAS

# Force shuffle joins and many partitions so small inputs exercise the same code paths as large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema.

    Omitted columns are null. Timestamps may be ISO strings, and decimals may be any numeric type.
    """
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))

    def coerce_value(column: str, value: object) -> object:
        column_type = schema.field(column).type
        if value is not None and pa.types.is_decimal(column_type):
            return Decimal(str(value))
        return (
            parse_utc(value)
            if isinstance(value, str) and pa.types.is_timestamp(column_type)
            else value
        )

    return pa.Table.from_pylist(
        [{key: coerce_value(key, value) for key, value in row.items()} for row in rows],
        schema,
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_input_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_sheet_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build spreadsheet rows for a single export file, with row numbers starting at 2."""
    return [
        {"source_file": "a.xlsx", "row_no": row_no, **row}
        for row_no, row in enumerate(make_records(columns, *rows), start=2)
    ]


def make_alert_nodes(trees: dict[str, tuple]) -> list[dict]:
    """Flatten alert condition trees into node rows.

    Each node is ("and" | "or", *children), ("not", node) or (field, operator, operand).
    """
    rows, node_ids = [], count(1)

    def add_node(
        alert_name: str, node: tuple, parent_id: int | None, depth: int, ordinal: int
    ) -> None:
        negated = node[0] == "not"
        head, *rest = node[1] if negated else node
        row = {
            "node_id": next(node_ids),
            "alert_name": alert_name,
            "parent_id": parent_id,
            "depth": depth,
        }
        row |= {"ordinal": ordinal, "negated": negated, "kind": head}
        rows.append(row)
        if head in ("and", "or"):
            for child_ordinal, child in enumerate(rest):
                add_node(alert_name, child, row["node_id"], depth + 1, child_ordinal)
        else:
            (alias, column), (sql_op, operand) = head.split("."), rest
            row |= {
                "kind": "leaf",
                "table_alias": alias,
                "column_name": column,
                "sql_op": sql_op,
            }
            row |= {
                "value_json": json.dumps(operand),
                "source_text": f"{head} {sql_op} {operand!r}",
            }

    for alert_name, tree in trees.items():
        add_node(alert_name, tree, None, 0, 0)
    return rows


def make_leaf(fact: str, operator: str, value: object = None) -> dict:
    return {"fact": fact, "path": "$.value", "operator": operator, "value": value}


def make_rule(
    rule_id: int,
    conditions: object,
    entity_type: str = "payment",
    priority: int | None = 10,
    **params,
) -> dict:
    event = {"type": "decision", "params": {"decision": "pending", **params}}
    document = {
        "name": f"rule {rule_id}",
        "priority": priority,
        "conditions": conditions,
        "event": event,
    }
    return {
        "rule_id": rule_id,
        "entity_type": entity_type,
        "rule_json": json.dumps(document),
    }


def dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_rows(
    result: DataFrame | pa.Table, columns: str | None = None
) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with timestamps normalized to UTC."""

    def normalize_value(value: object) -> object:
        return as_utc(value) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> list:
        unrounded_key = [
            (
                value is not None,
                repr(value) if isinstance(value, (list, dict)) else value,
            )
            for value in row
        ]
        return [
            (is_not_null, round(value, 4) if isinstance(value, float) else value)
            for is_not_null, value in unrounded_key
        ]

    rows = [
        tuple(
            normalize_value(row[name]) for name in (columns.split() if columns else row)
        )
        for row in dicts(result)
    ]
    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert all(map(_values_match, got, want)), f"got {got}, expected {want}"
    assert len(actual_rows) == len(expected_rows)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-9)
    return got == want


class SqlDefinitions:
    """Query a folder of input tables with DuckDB, materializing each SQL definition once as a table."""

    def __init__(self, folder: str):
        self._connection = duckdb.connect(config={"temp_directory": ""})
        self._connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            self._connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )

    def table(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", uses=name)

    def query(self, sql: str, uses: str = "") -> pa.Table:
        for name in uses.split():
            for table_name in (*sql_definitions.resolve_dependencies(name), name):
                self._connection.execute(
                    f"CREATE TABLE IF NOT EXISTS {table_name} AS {sql_definitions.read_statement(table_name)}"
                )
        return self._connection.sql(sql).to_arrow_table()


@cache
def sql_over(folder: str) -> SqlDefinitions:
    return SqlDefinitions(folder)


def get_executed_plan(result: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(result: DataFrame) -> int:
    """Run the query and return the number of rows scanned. The plan must have a single scan and no shuffles."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
