"""Approximate jobs stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from alertworth.operators import sketches
from alertworth.plans import monitoring, tuning
from tests.support import collect_sorted_rows, sql_over


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1") if request.param == "large" else awkward_dir


def test_alert_reach(spark, folder):
    exact_sql = """
        SELECT alert, period, count(*), count(DISTINCT payment_id)
        FROM clean_sheet, unnest(names) AS n(alert),
            unnest([date_trunc('week', added_at)::DATE::TEXT, 'all']) AS p(period)
        WHERE is_dated GROUP BY ALL"""
    expected_rows = collect_sorted_rows(
        sql_over(folder).query(exact_sql, uses="clean_sheet")
    )
    for (*actual, estimate), (*expected, distinct_count) in zip(
        collect_sorted_rows(monitoring.approx_alert_reach(spark, folder)),
        expected_rows,
        strict=True,
    ):
        assert actual == expected and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_high_cardinality_reach_is_accurate_and_ignores_order_and_duplicates(spark):
    def collect_estimates(ids_df) -> list[tuple]:
        pairs_df = ids_df.selectExpr(
            "'A' AS alert",
            "string(id) AS payment_id",
            "timestamp_seconds(id % 2 * 1e6) AS added_at",
        )
        return collect_sorted_rows(
            sketches.estimate_reach(sketches.build_weekly_reach_sketches(pairs_df)),
            "period distinct_payments",
        )

    baseline = collect_estimates(spark.range(200_000, numPartitions=1))
    assert [estimate for _, estimate in baseline] == pytest.approx(
        [100_000, 100_000, 200_000], rel=0.05
    )
    assert (
        collect_estimates(
            spark.range(199_999, -1, -1, numPartitions=7).union(spark.range(500))
        )
        == baseline
    )


def test_decision_latency(spark, folder):
    exact_sql = """
        SELECT date_trunc('week', created_at)::DATE, coalesce(delivery_type, 'unknown'),
            list_sort(list((epoch_us(decided_at) - epoch_us(created_at)) / 1e6))
        FROM payments
        JOIN (SELECT entity_id, min(created_at) AS decided_at FROM decisions GROUP BY ALL) ON entity_id = payment_id
        WHERE created_at IS NOT NULL AND decided_at IS NOT NULL GROUP BY 1, 2"""
    latencies = {
        (week, rail): seconds
        for week, rail, seconds in collect_sorted_rows(
            sql_over(folder).query(exact_sql)
        )
    }
    for week, rail, count, *percentiles in collect_sorted_rows(
        monitoring.approx_decision_latency(spark, folder)
    ):
        seconds, tolerance = latencies.pop((week, rail)), 0.002 * count + 1
        assert count == len(seconds) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in seconds
            assert (
                bisect_left(seconds, value) + 1 - tolerance
                <= quantile * count
                <= bisect_right(seconds, value) + tolerance
            )
    assert not latencies


def test_heavy_keys(spark, folder):
    exact_sql = """
        SELECT kind, value, count(*), sum(count(*)) OVER (PARTITION BY kind)::BIGINT FROM (
            SELECT 'entity' AS kind, entity_id AS value FROM decisions
            UNION ALL SELECT 'payer', org_id::VARCHAR FROM payments
            UNION ALL SELECT unnest(['account', 'routing']), unnest([account_ref, routing_number]) FROM delivery_methods
        ) WHERE value IS NOT NULL GROUP BY kind, value"""
    reported = {
        (kind, value): counts
        for kind, value, *counts in collect_sorted_rows(
            monitoring.approx_heavy_keys(spark, folder)
        )
    }
    for kind, value, count, total in collect_sorted_rows(
        sql_over(folder).query(exact_sql)
    ):
        if (kind, value) in reported:
            estimate, reported_total = reported.pop((kind, value))
            assert (
                count >= 0.005 * total
                and reported_total == total
                and abs(estimate - count) <= 0.0025 * total
            )
        else:
            assert count < 0.01 * total
    assert not reported


def test_gate_stability_matches_large_simulation_and_is_deterministic(
    spark, sample_dir, configure
):
    payer_totals_sql = """
        SELECT alert_name, timeframe, span_days, count(*), count(*) FILTER (is_fraud),
            coalesce(sum(hit.amount) FILTER (is_fraud), 0)::DOUBLE
        FROM incremental_payments hit JOIN payments USING (payment_id) JOIN timeframes USING (timeframe)
        GROUP BY alert_name, timeframe, span_days, org_id"""
    payer_totals = defaultdict(list)
    timeframe_days = {}
    for alert_name, timeframe, span_days, *totals in collect_sorted_rows(
        sql_over(sample_dir).query(payer_totals_sql, uses="incremental_payments")
    ):
        payer_totals[alert_name, timeframe].append(totals)
        timeframe_days[timeframe] = span_days

    estimates = collect_sorted_rows(tuning.gate_stability(spark, sample_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, len(totals)) for key, totals in payer_totals.items()
    )
    for alert_name, timeframe, payer_count, probability in estimates:
        review_load, fraud_count, fraud_tpv = (
            np.random.default_rng(1).poisson(1, (20_000, payer_count))
            @ np.array(payer_totals[alert_name, timeframe])
        ).T
        bad_rate = 100 * fraud_count / np.maximum(review_load, 1)
        monthly_factor = 30 / timeframe_days[timeframe]
        passes_gate = (np.rint(review_load * monthly_factor) < 600) & (
            (bad_rate >= 8) | ((bad_rate >= 6) & (fraud_tpv * monthly_factor >= 14_000))
        )
        assert probability == pytest.approx(passes_gate.mean(), abs=0.1)

    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_rows(tuning.gate_stability(spark, sample_dir)) == estimates
