"""Deduplicate runs of lines across the corpus using winnowing (Schleimer et al., 2003).

A window is the shortest run starting at a given line that is long enough to remove. Its minimum line hash
is its fingerprint, so two copies of a run always select the same line. Positions are joined on
fingerprint, and matching positions are extended in both directions with the surrounding lines.

Each extension is compared only with its first occurrence rather than pairwise, so very frequent lines
cost no more per occurrence than others. Overlapping matches together cover runs of any length.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from alertworth.llm.runtime import (
    temp_column_name,
    materialize,
    text_bytes,
    with_udf_columns,
)
from alertworth.operators.joins import lookup_join

_SIGN_BIT = 1 << 63
_SELECTED_SCHEMA = """
    selected array<struct<fingerprint: long, extensions: array<struct<digest: long, first: int, last: int>>>>
"""


@dataclass(frozen=True)
class _Winnower:
    min_lines: int
    min_bytes: int

    def select(self, text: bytes) -> tuple[list]:
        """Return the fingerprint of each selected line, along with the runs that selected it."""
        nonblank = [
            (line_no, line)
            for line_no, line in enumerate(map(bytes.strip, text.split(b"\n")))
            if line
        ]
        hashes = [xxh3_128_digest(line) for _, line in nonblank]
        byte_offsets = [0, *accumulate(len(line) for _, line in nonblank)]
        extensions: dict[int, list[tuple[int, int, int]]] = {}
        for start in range(len(nonblank)):
            min_hash_index = None
            for end in range(
                start + 1, min(len(nonblank), start + max(self.min_lines, 2)) + 1
            ):
                if (
                    end - start < self.min_lines
                    and byte_offsets[end] - byte_offsets[start] < self.min_bytes
                ):
                    continue
                if min_hash_index is None:
                    min_hash_index = min(range(start, end), key=hashes.__getitem__)
                digest = xxh3_64_intdigest(b"".join(hashes[start:end])) - _SIGN_BIT
                extensions.setdefault(min_hash_index, []).append(
                    (digest, nonblank[start][0], nonblank[end - 1][0])
                )
        return (
            [
                (int.from_bytes(hashes[index][:8]) - _SIGN_BIT, runs)
                for index, runs in extensions.items()
            ],
        )


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, keeping the first occurrence by `doc_id` and starting line.

    A run must have at least `min_lines` lines or `min_bytes` bytes, so isolated short duplicates are
    kept; `min_lines=1` removes every duplicate line. Lines of the original input are trimmed and
    compared by 128-bit hash. Blank lines are ignored when matching and removed only inside a duplicate run.
    Adds `removed_lines`, the zero-based numbers of the removed lines.

    Null or empty text is unchanged. Rows with the same id are treated as one document and have the same
    line numbers removed. Rows with a null id are excluded from matching. Other columns pass through
    unless the added column has the same name. Empty input returns an empty DataFrame.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    docs_with_id = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    winnowed = with_udf_columns(
        docs_with_id,
        _Winnower(min_lines, min_bytes).select,
        _SELECTED_SCHEMA,
        text_bytes(),
    )
    duplicate_runs = _find_duplicate_runs(
        materialize(winnowed.select("doc_id", F.inline("selected")))
    )

    removed_col = temp_column_name()
    lines_col = temp_column_name()
    line_numbers = F.array_sort(
        F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last"))))
    )
    removals = materialize(
        duplicate_runs.groupBy("doc_id").agg(line_numbers.alias(removed_col))
    )
    # Removals scale with the corpus, so never broadcast them. A shuffle hash join avoids sorting the documents.
    joined = docs.join(removals.hint("shuffle_hash"), "doc_id", "left")
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), removed_col
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_numbers, lambda i: F.col(lines_col)[i]), "\n"
    )
    output_columns = {
        "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
        "removed_lines": F.coalesce(removed_col, F.array().cast("array<int>")),
    }
    return (
        joined.withColumn(lines_col, F.split("text", "\n"))
        .withColumns(output_columns)
        .drop(removed_col, lines_col)
    )


def _find_duplicate_runs(positions: DataFrame) -> DataFrame:
    """Return the extensions of duplicate fingerprints that also occur at an earlier position."""
    duplicate_fingerprints = (
        positions.groupBy("fingerprint").count().where(F.col("count") > 1)
    )
    matched = lookup_join(positions, duplicate_fingerprints, "fingerprint", "left_semi")
    extensions = materialize(
        matched.select("doc_id", "fingerprint", F.inline("extensions"))
    )
    position = F.struct("doc_id", "first")
    join_keys = ["fingerprint", "digest"]
    first_occurrences = extensions.groupBy(*join_keys).agg(
        F.min(position).alias("earliest")
    )
    return lookup_join(extensions, first_occurrences, join_keys, "inner").where(
        position > F.col("earliest")
    )
