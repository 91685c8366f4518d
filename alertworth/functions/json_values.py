"""Typed access to JSON strings that may be truncated, have missing fields or not match the expected schema."""

from __future__ import annotations

import operator
import secrets
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# The sentinel key is random so that input data cannot forge it.
_SENTINEL = f"k{secrets.token_hex(5)}"


def parse_variant(text: Column | str) -> Column:
    """Parse the text as a variant; null unless it is exactly one JSON value."""
    wrapped = value_at(F.try_parse_json(_wrap_with_sentinel(text)), f"$.{_SENTINEL}")
    return F.when(
        value_at(wrapped, f"$[1].{_SENTINEL}").isNotNull(), value_at(wrapped, "$[0]")
    )


def parse_with_schema(text: Column | str, schema: str) -> Column:
    """Parse JSON with a schema, several times faster than as a variant. See `get_field` and `matches_schema`."""
    return F.from_json(
        _wrap_with_sentinel(text),
        f"{_SENTINEL} array<struct<{schema}, {_SENTINEL} boolean>>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def matches_schema(parsed: Column) -> Column:
    """Return true if the input was exactly one JSON value and matched the schema's types."""
    return parsed["misfit"].isNull() & F.get(parsed[_SENTINEL], 1)[_SENTINEL]


def get_field(parsed: Column, field_path: str) -> Column:
    return reduce(operator.getitem, field_path.split("."), F.get(parsed[_SENTINEL], 0))


def value_at(document: Column | str, path: str) -> Column:
    return F.try_variant_get(document, path, "variant")


def text_at(document: Column | str, path: str = "$") -> Column:
    """Extract a string, serializing any other type as JSON; null if the value is missing or null."""
    return F.try_variant_get(document, path, "string")


def list_at(document: Column | str, path: str = "$") -> Column:
    """Extract a JSON array as an array of variants; null for any other type."""
    return F.try_variant_get(document, path, "array<variant>")


def number_at(document: Column | str, path: str) -> Column:
    """Extract a JSON number; null for any other type, including a quoted number."""
    value_type = F.schema_of_variant(value_at(document, path))
    return F.when(
        ~value_type.isin("STRING", "BOOLEAN"),
        F.try_variant_get(document, path, "double"),
    )


def boolean_at(document: Column | str, path: str) -> Column:
    """Extract a JSON boolean; null for any other type, including 1 or "true"."""
    value_type = F.schema_of_variant(value_at(document, path))
    return F.when(value_type == "BOOLEAN", F.try_variant_get(document, path, "boolean"))


def quote_json_string(text: Column) -> Column:
    """Encode the text as a JSON string literal."""
    return F.to_json(text.cast("variant"))


def _wrap_with_sentinel(text: Column | str) -> Column:
    """Wrap the text in a JSON array, followed by a sentinel. Spark ignores anything after a complete value, so
    finding the sentinel at index 1 confirms that the text had no trailing content and did not close the array.
    """
    return F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
