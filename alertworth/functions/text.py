"""Cleaning and splitting of manually entered text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from alertworth.functions.logic import as_column

# The characters with the Unicode White_Space property. Spark's `trim` only removes the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ROUTING_DIGITS = 9

_NAME_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def stripped(text: Column | str) -> Column:
    """Trim leading and trailing whitespace; null becomes ''.

    Trimming is slow, so it is skipped in the common case where the text starts and ends with visible ASCII.
    """
    text = as_column(text)
    first_byte, last_byte = (
        F.substring(text.cast("binary"), pos, 1).cast("string") for pos in (1, -1)
    )
    is_trimmed = first_byte.between("!", "~") & last_byte.between("!", "~")
    return F.when(is_trimmed, text).otherwise(
        F.coalesce(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))
    )


def split_names(cell: Column | str) -> Column:
    """Split a comma-separated cell into trimmed, non-empty names, preserving order and duplicates."""
    return F.regexp_extract_all(F.coalesce(cell, F.lit("")), F.lit(_NAME_PATTERN), 0)


def join_names(names: Column | str) -> Column:
    """Join an array of names into a comma-separated string, sorted by code point."""
    return F.array_join(F.sort_array(names), ", ")


def slug(name: Column | str) -> Column:
    """Return a filename-safe slug. Slugs can collide, so never use one as a key."""
    return F.translate(
        F.regexp_replace(name, "[^A-Za-z0-9]", "_"), ascii_uppercase, ascii_lowercase
    )


def file_label(name: Column | str, unique_key: Column | str) -> Column:
    """Build a readable, unique label that fits in a filename from the name's slug and a hash of `unique_key`."""
    return F.concat_ws(
        "-",
        F.substring(slug(name), 1, 180),
        F.substring(F.sha2(unique_key, 256), 1, 12),
    )


def padded_routing(number: Column | str) -> Column:
    """Left-pad a routing number to restore its leading zeros. Empty and overlong values are unchanged."""
    number = as_column(number)
    needs_padding = F.length(number).between(1, ROUTING_DIGITS - 1)
    return F.when(needs_padding, F.lpad(number, ROUTING_DIGITS, "0")).otherwise(number)


def mail_domain(address: Column | str) -> Column:
    """Extract the trimmed, lowercase email domain after the last @; null if missing or empty."""
    domain = F.lower(stripped(F.substring_index(address, "@", -1)))
    return F.when(F.contains(address, F.lit("@")), F.nullif(domain, F.lit("")))


def or_unknown(text: Column | str) -> Column:
    """Replace null with 'unknown' for use as a report dimension."""
    return F.coalesce(text, F.lit("unknown"))
