from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from alertworth.functions import display, json_values, logic, numbers, text, times
from alertworth.operators.conversion import like_to_regex
from alertworth.sources.tables import create_local_dataframe
from tests.support import dicts, parse_utc


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = create_local_dataframe(
            spark, [(value,) for value in cases], f"given {input_type}"
        )
        rows = dicts(input_df.withColumn("got", column_fn(F.col("given"))))
        assert {row["given"]: row["got"] for row in rows} == cases

    return assert_cases


def test_stripped_trims_only_unicode_whitespace(check):
    check(text.stripped, {"\t a b 　\n": "a b", None: "", "​x": "​x", "  ": ""})


def test_split_names_preserves_order_case_and_duplicates(check):
    check(
        text.split_names,
        {"B,,B , a b ,": ["B", "B", "a b"], " , ": [], None: [], "x\ny": ["x\ny"]},
    )


def test_slug_replaces_each_code_point(check):
    check(text.slug, {"Big (Any) 9": "big__any__9", "Éclair": "_clair", "a🧾b": "a_b"})


def test_only_short_routing_numbers_are_padded(check):
    check(
        text.padded_routing,
        {"1": "000000001", "": "", None: None, "1234567890": "1234567890"},
    )


def test_mail_domain(check):
    check(
        text.mail_domain,
        {"a@b@ X.Test ": "x.test", "x.test": None, "a@ ": None, None: None},
    )


def test_parse_time_accepts_only_iso_formats(check):
    valid_cases = {
        "2024-01-30": "2024-01-30T00:00",
        " 2024-01-30 10:15\t": "2024-01-30T10:15",
        "2024-01-30T10:15Z": "2024-01-30T10:15",
        "2024-01-30 10:15+05:30": "2024-01-30T04:45",
        "2024-01-30T23:15:01.000250-05:00": "2024-01-31T04:15:01.000250",
    }
    invalid_inputs = [
        "45000",
        "2024-02-30",
        "2024-1-30",
        "2024-01-30 24:00",
        "2024-01-30 10:15:00.1234567",
        "2024-01-30Z",
        None,
    ]
    check(
        times.parse_time,
        {raw: parse_utc(expected) for raw, expected in valid_cases.items()}
        | dict.fromkeys(invalid_inputs),
    )


def test_percentages_round_exactly_at_ties(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (160, 800, 4000)
        for numerator in range(denominator + 1)
    ]
    counts_df = create_local_dataframe(spark, pairs, "part bigint, whole bigint")
    rounded_df = counts_df.select(
        "*",
        numbers.precision_pct("part", "whole"),
        numbers.bad_rate_pct("part", "whole"),
    )
    for numerator, denominator, precision, bad_rate in rounded_df.collect():
        exact = Decimal(100 * numerator) / denominator
        assert precision == float(exact.quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        assert bad_rate == float(exact.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_display_formatting_rounds_half_up(check):
    check(
        display.percent_text,
        {17.75: "17.8%", 10.05: "10.1%", 0.0: "0.0%", 100.0: "100.0%"},
        "double",
    )
    check(
        display.dollar_text,
        {42500.49: "$42,500", 2.5: "$3", -29.5: "$-30", -0.3: "$0"},
        "double",
    )


def test_json_values_of_the_wrong_type_are_null(check):
    def extract_number(column):
        return json_values.number_at(json_values.parse_variant(column), "$.a")

    # The malformed JSON is synthetic test data.
    invalid_inputs = [
        '{"a": "1"}',
        '{"a": true}',
        '{"a": [1]}',
        '{"a": 1',
        '{"a": 1} junk',
        '{"a": 1}}',
        "",
        None,
    ]
    check(
        extract_number,
        {'{"a": 1}': 1.0, '{"a": 1, "a": 2.5e-1}': 0.25}
        | dict.fromkeys(invalid_inputs),
    )


def test_like_patterns_convert_to_regex(check):
    check(
        like_to_regex,
        {
            "a.b%": r"^a\.b",
            "%x_y": "x.y$",
            "%(a)%b%": r"\(a\).*b",
            "$\\": r"^\$\\$",
            "a.*": r"^a\.\*$",
        },
    )


def test_any_of_handles_thousands_of_conditions(check):
    check(
        lambda column: logic.any_of([column == number for number in range(2000)]),
        {1999: True, -1: False, None: None},
        "int",
    )


def test_poisson_weights_have_mean_and_variance_one(spark):
    weight = numbers.poisson_weight("id")
    moments = F.avg(weight), F.var_pop(weight), F.avg((weight == 0).cast("int"))
    mean, variance, zero_fraction = spark.range(200_000).agg(*moments).first()
    assert (mean, variance, zero_fraction) == pytest.approx((1, 1, 0.3679), abs=0.015)
