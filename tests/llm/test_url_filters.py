"""Tests for URL filtering. All URLs and filter list entries are synthetic."""

from datetime import timedelta
from random import Random

from pyspark.sql import functions as F

from alertworth.llm.url_filters import filter_urls
from alertworth.sources.tables import create_local_dataframe
from tests.support import get_executed_plan, collect_sorted_rows, parse_utc


def day(offset_days: float | None):
    return (
        None
        if offset_days is None
        else parse_utc("2023-01-01") + timedelta(days=offset_days)
    )


def make_captures_df(spark, rows):
    capture_rows = [
        (page_id, url, day(fetch_day)) for page_id, (url, fetch_day) in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, capture_rows, "page_id long, url string, fetched_at timestamp"
    )


def make_entries_df(spark, rows):
    entry_rows = [(*row[:3], day(row[3]), day(row[4])) for row in rows]
    schema = "kind string, pattern string, action string, effective_at timestamp, expires_at timestamp"
    return create_local_dataframe(spark, entry_rows, schema)


def test_most_specific_active_entry_takes_precedence(spark):
    entries = [
        ("site", "Bad.example", "block", 10, None),
        ("site", "bad.example", "remove", 20, None),
        ("site", "bad.example", "block", 30, 40),
        ("site", "bad.example/open/", "allow", None, None),
        ("site", "ok.bad.example", "allow", 12, None),
        ("word", "Casino", "block", None, None),
        ("site", "tie.example", "allow", 1, None),
        ("site", "tie.example", "block", 1, None),
        ("site", "0.1", "block", 0, None),
        ("site", None, "block", 0, None),
        (None, "x.example", None, 0, None),
    ]
    cases = [
        ("http://bad.example", 9.9, "unlisted"),
        ("http://bad.example", 10, "blocked"),
        ("http://bad.example", 20, "unlisted"),
        ("http://bad.example", 39, "blocked"),
        ("http://bad.example", 39, "blocked"),
        ("http://bad.example", 40, "unlisted"),
        ("http://bad.example", None, "unlisted"),
        ("HTTPS://me:pw@WWW.Bad.Example.:8080/a?b#c", 15, "blocked"),
        ("http://notbad.example/bad.example", 15, "unlisted"),
        ("http://bad.example@x.example/", 15, "unlisted"),
        ("http://bad.example//%6Fpen/page", 15, "allowed"),
        ("http://bad.example/opened", 15, "blocked"),
        ("http://ok.bad.example", 11, "blocked"),
        ("http://ok.bad.example/casino", 12, "allowed"),
        ("http://big-casino.example", None, "blocked"),
        ("http://casinos.example/%zz", 5, "unlisted"),
        ("tie.example/" + "a/" * 20_000, 1, "blocked"),
        ("http://10.0.0.1/", 5, "unlisted"),
        (None, 5, "invalid"),
        ("", 5, "invalid"),
        ("not a url", 5, "invalid"),
        ("http:///x", 5, "invalid"),
    ]
    pages_df = make_captures_df(spark, [case[:2] for case in cases]).withColumns(
        {"entry": F.lit(1), "capture": F.lit(2)}
    )
    verdicts_df = filter_urls(pages_df, make_entries_df(spark, entries))
    actual = collect_sorted_rows(
        verdicts_df, "page_id verdict kept entry listed_since capture"
    )
    assert [row[1:3] for row in actual] == [
        (case[2], case[2] in ("allowed", "unlisted")) for case in cases
    ]
    assert actual[3][3:] == ("site:bad.example", day(30), 2)
    assert not any(
        node in get_executed_plan(verdicts_df)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


def test_skewed_host_with_long_history_matches_log_replay(spark, as_on_a_cluster):
    rng = Random(7)
    hosts = ["hot.example"] * 10 + [f"h{number}.example" for number in range(10)]
    entries = [
        (
            "site",
            rng.choice(hosts),
            rng.choice(["block", "allow", "remove"]),
            start_day,
            rng.choice([None, start_day + 3]),
        )
        for start_day in rng.sample(range(1000), 400)
    ]
    fetches = [(rng.choice(hosts), rng.randrange(1000)) for _ in range(2000)]

    def get_expected_verdict(host: str, fetch_day: int) -> str:
        history = [
            (start_day, action, expiry_day)
            for _, site, action, start_day, expiry_day in entries
            if site == host and start_day <= fetch_day
        ]
        _, action, expiry_day = max(history, default=(0, "remove", None))
        return (
            "unlisted"
            if action == "remove" or expiry_day is not None and expiry_day <= fetch_day
            else f"{action}ed"
        )

    verdicts_df = filter_urls(
        make_captures_df(spark, fetches), make_entries_df(spark, entries)
    )
    assert collect_sorted_rows(verdicts_df, "page_id verdict") == [
        (page_id, get_expected_verdict(*fetch)) for page_id, fetch in enumerate(fetches)
    ]


def test_handles_empty_filter_list_and_empty_input(spark):
    empty_entries_df = make_entries_df(spark, [])
    assert collect_sorted_rows(
        filter_urls(make_captures_df(spark, [("a.example", 1)]), empty_entries_df),
        "verdict",
    ) == [("unlisted",)]
    assert filter_urls(make_captures_df(spark, []), empty_entries_df).collect() == []
