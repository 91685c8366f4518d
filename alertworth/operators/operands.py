"""Convert alert and rule condition operands from JSON to the type of the column they are compared with.

Converting up front avoids cast failures during the payment scan.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal, InvalidOperation

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    TimestampType,
)

from alertworth.settings import as_utc

_MAX_CALENDAR_DAYS = (datetime.max - datetime.min).days + 1


class InvalidOperandError(ValueError):
    """Raised when an operand is incompatible with its operator or column type."""


def load_json(text: str) -> object:
    """Parse JSON, reading floats as Decimal so that values like 4999.99 compare exactly with amounts."""
    return json.loads(text, parse_float=Decimal)


def is_number(value: object) -> bool:
    return (
        isinstance(value, (int, float, Decimal))
        and not isinstance(value, bool)
        and Decimal(value).is_finite()
    )


def typed(value: object, column_type: DataType) -> object:
    """Convert a JSON scalar to the column's type. Strings are parsed only for timestamp columns."""
    if isinstance(column_type, NumericType) and is_number(value):
        number = Decimal(str(value))
        fits_decimal = number.adjusted() < 19 and number.as_tuple().exponent > -19
        return (
            Decimal(f"{number:f}")
            if fits_decimal and not isinstance(column_type, DoubleType)
            else float(number)
        )
    if isinstance(column_type, BooleanType) and isinstance(value, bool):
        return value
    if isinstance(column_type, StringType) and isinstance(value, str):
        return value
    if isinstance(column_type, TimestampType) and isinstance(value, str):
        try:
            return as_utc(datetime.fromisoformat(value))
        except ValueError as error:
            raise InvalidOperandError(f"{value!r} is not a time") from error
    raise InvalidOperandError(
        f"{value!r} does not fit a {column_type.simpleString()} column"
    )


def coerce_scalar(value: object, column_type: DataType) -> object:
    """Apply SQL-style implicit coercion: '750' to a number, 'true' to a boolean, 750 to a string."""
    if isinstance(column_type, NumericType) and isinstance(value, str):
        try:
            return Decimal(value)
        except InvalidOperation:
            return value
    if isinstance(column_type, BooleanType) and isinstance(value, str):
        return {"true": True, "false": False}.get(value.strip().lower(), value)
    if isinstance(column_type, StringType) and is_number(value):
        return str(value)
    return value


def days_to_timedelta(days: object) -> timedelta:
    """Convert days to a timedelta, clamped to the span of `datetime`, which already covers every timestamp."""
    if not is_number(days):
        raise InvalidOperandError(f"{days!r} is not a number of days")
    return timedelta(
        days=float(max(-_MAX_CALENDAR_DAYS, min(days, _MAX_CALENDAR_DAYS)))
    )


def require_list(value: object) -> list:
    if not isinstance(value, list):
        raise InvalidOperandError(f"{value!r} is not a list")
    return value
