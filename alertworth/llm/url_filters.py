"""Check each URL capture against the blocklist as of its fetch time, using only Spark SQL.

The blocklist is a changelog with one row per change:

| Column | Meaning |
| --- | --- |
| `kind` | `site`: a domain and its subdomains, optionally limited to a path and its subpaths. `word`: a URL token. |
| `pattern` | e.g. `example.com`, `example.com/forum` or `casino` |
| `action` | `block`, `allow`, or `remove` to revoke the previous action |
| `effective_at` | when the change took effect; null means no start bound |
| `expires_at` | when it expires unless superseded; null means never |

Captures and validity intervals are as-of joined on one evenly range-partitioned timeline per pattern. This
avoids join explosion and task skew, even if one host has a third of the captures or a pattern has a long history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertworth.llm.runtime import temp_column_name, materialize
from alertworth.operators.joins import lookup_join
from alertworth.operators.ordered import RangePartitionedRows, as_of_join
from alertworth.session import configure_session

_OPEN_END_MICROS = 2**63 - 1
# In ascending precedence, to break ties between changes to a pattern with the same timestamp.
_ACTIONS = ("remove", "allow", "block")
# Captures the host and path of a URL. The scheme, user and port are optional.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]]*\]|[^\s/?#:]++)(?::\d*+)?"
    r"(/[^?#]*|(?=[?#]|\s*$))"
)
_IP_ADDRESS_PATTERN = r"^(\[.*\]|[\d.]+)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert the changelog to rows of `entry`, `action` and a half-open [`valid_from`, `valid_to`) in microseconds.

    `entry` combines the kind and the normalized pattern, e.g. `site:example.com/forum`. A change is
    valid until it expires or is superseded by the next change to its pattern. Rows with an unknown kind
    or action, or an invalid pattern, are ignored.
    """
    pattern = F.col("pattern")
    action = F.lower(F.trim("action"))
    entry = F.when(
        F.col("kind") == "site",
        _site_key(_host_labels(pattern), _path_segments(pattern)),
    ).when(F.col("kind") == "word", F.concat(F.lit("word:"), F.lower(F.trim(pattern))))
    changes = entries.where(action.isin(*_ACTIONS)).select(
        entry.alias("entry"),
        F.coalesce(_to_micros("effective_at"), F.lit(-_OPEN_END_MICROS)).alias(
            "valid_from"
        ),
        F.struct(
            F.array_position(F.lit(list(_ACTIONS)), action),
            F.coalesce(_to_micros("expires_at"), F.lit(_OPEN_END_MICROS)).alias(
                "expires"
            ),
            action.alias("action"),
        ).alias("change"),
    )
    deduped_df = (
        changes.dropna()
        .groupBy("entry", "valid_from")
        .agg(F.max("change").alias("change"))
    )
    negated_start = -F.col("valid_from")
    with_next_df = (
        RangePartitionedRows.of(deduped_df, ["entry"], [negated_start])
        .look_back({}, {"next": negated_start})
        .rows
    )
    valid_to = F.least("change.expires", -F.col("next"))
    intervals = with_next_df.select(
        "entry", "change.action", "valid_from", valid_to.alias("valid_to")
    )
    return intervals.where(
        (F.col("action") != "remove") & (F.col("valid_from") < F.col("valid_to"))
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `verdict`, the matched `entry`, `listed_since` and `kept` to rows of `url` and `fetched_at`.

    Among entries active at fetch time, the longest domain takes precedence, then the longest path, then
    word entries; `block` wins a tie with `allow`. The verdict is `blocked`, `allowed`, `unlisted`, or
    `invalid` if the URL is null or has no host. `kept` is false for blocked and invalid captures. Matching
    ignores the scheme, user, port, query, fragment, host case and percent-encoding in the path.

    Captures with a null fetch time match only open-ended entries. Duplicate rows are preserved. Other
    columns pass through unless they share a name with an added column. With an empty blocklist, every
    valid URL is unlisted. Empty input gives empty output.
    """
    configure_session(captures.sparkSession)
    join_key = temp_column_name()
    match_col = temp_column_name()
    capture = F.struct(
        "url",
        F.coalesce(_to_micros("fetched_at"), F.lit(_OPEN_END_MICROS - 1)).alias("time"),
    )
    matches = _match_most_specific_entries(
        captures.select(capture.alias("capture")),
        materialize(build_validity_intervals(entries)),
    )
    joined_df = lookup_join(
        captures.withColumn(join_key, capture),
        matches.toDF(join_key, match_col),
        join_key,
    )

    best_match = F.col(match_col)
    verdict = (
        F.when(_host_labels(F.col("url")).isNull(), "invalid")
        .when(best_match["action"] == "block", "blocked")
        .when(best_match["action"] == "allow", "allowed")
        .otherwise("unlisted")
    )
    return joined_df.withColumns(
        {
            "verdict": verdict,
            "entry": best_match["entry"],
            "listed_since": F.timestamp_micros(
                F.nullif(best_match["valid_from"], F.lit(-_OPEN_END_MICROS))
            ),
            "kept": verdict.isin("allowed", "unlisted"),
        }
    ).drop(join_key, match_col)


def _match_most_specific_entries(
    captures: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the most specific active entry for each capture, omitting captures with no match."""
    entry = F.col("entry")
    num_labels = F.when(
        entry.startswith("site:"),
        F.size(F.split(F.substring_index(entry, "/", 1), r"\.")),
    ).otherwise(0)
    num_segments = F.size(F.split(entry, "/")) - 1
    max_labels, max_segments = intervals.agg(
        F.max(num_labels), F.max(num_segments)
    ).first()

    url = F.col("capture.url")
    parsed_df = captures.distinct().withColumns(
        {"labels": _host_labels(url), "segments": _path_segments(url)}
    )
    entry_keys = _candidate_entries(
        F.col("labels"), F.col("segments"), max_labels or 1, max_segments or 0
    )
    candidates = parsed_df.where(F.col("labels").isNotNull()).select(
        "capture", F.explode(entry_keys).alias("entry")
    )
    listed_df = lookup_join(
        candidates, intervals.select("entry").distinct(), "entry", "left_semi"
    )

    joined_df = as_of_join(
        materialize(listed_df),
        intervals,
        "entry",
        F.col("capture.time"),
        F.col("valid_from"),
    )
    active_df = joined_df.where(F.col("capture.time") < F.col("latest_event.valid_to"))
    precedence = F.struct(
        num_labels,
        num_segments,
        "latest_event.action",
        "entry",
        "latest_event.valid_from",
    )
    return active_df.groupBy("capture").agg(F.max(precedence))


def _candidate_entries(
    labels: Column, segments: Column, max_labels: int, max_segments: int
) -> Column:
    """Build every entry key that could match a URL, up to the blocklist's maximum domain and path depth."""

    def build_site_keys(count: Column) -> Column:
        depths = F.sequence(F.lit(0), F.least(F.size(segments), F.lit(max_segments)))
        return F.transform(
            depths,
            lambda depth: _site_key(
                F.slice(labels, -count, count), F.slice(segments, 1, depth)
            ),
        )

    site_keys = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels))),
            build_site_keys,
        )
    )
    url_text = F.lower(F.array_join(F.concat(labels, segments), " "))
    words = F.array_distinct(F.regexp_extract_all(url_text, F.lit(r"[\p{L}\p{N}]+"), 0))
    return F.concat(
        site_keys, F.transform(words, lambda word: F.concat(F.lit("word:"), word))
    )


def _site_key(labels: Column, segments: Column) -> Column:
    return F.concat(
        F.lit("site:"),
        F.array_join(labels, "."),
        F.array_join(F.array_prepend(segments, ""), "/"),
    )


def _host_labels(url: Column) -> Column:
    """Split the host into dot-separated labels, or return null if there is no host. An IP address is one label."""
    host = F.nullif(
        F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(".")), F.lit("")
    )
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        F.split(host, r"\.")
    )


def _path_segments(url: Column) -> Column:
    path = F.trim(F.regexp_extract(url, _URL_PATTERN, 2))
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    return F.filter(F.split(decoded, "/"), lambda segment: ~segment.isin("", "."))


def _to_micros(timestamp_col: str) -> Column:
    return F.unix_micros(F.col(timestamp_col).cast("timestamp"))
