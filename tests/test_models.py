"""Tests for trained models, evaluated on held-out data or against a reference implementation."""

import json
from itertools import accumulate

import numpy as np
import pytest

from alertworth.plans import layout, models
from alertworth.settings import DEFAULTS
from tests.support import (
    assert_same_rows,
    dicts,
    read_input_rows,
    collect_sorted_rows,
    make_sheet_rows,
    sql_over,
)

PAYMENT_TABLES = ("payments", "organizations", "delivery_methods")


def compute_auc(scores_and_labels: list[tuple[float, bool | None]]) -> float:
    positives, negatives = (
        np.array([score for score, label in scores_and_labels if label is target])
        for target in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 30
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_fraud_model_outperforms_stored_score_without_label_leakage(
    spark, sample_dir, make_tables, tmp_path
):
    holdout_sql = """
        SELECT payment_id, bool_or(is_fraud), coalesce(score, 0)
        FROM payment_facts LEFT JOIN payment_labels USING (payment_id)
        WHERE created_at >= '2024-01-01' GROUP BY ALL"""
    holdout_rows = collect_sorted_rows(
        sql_over(sample_dir).query(holdout_sql, uses="payment_facts")
    )
    predictions = collect_sorted_rows(
        models.fraud_model(spark, sample_dir, str(tmp_path))
    )
    assert [row[:2] for row in predictions] == [row[:2] for row in holdout_rows]

    model_auc, baseline_auc = (
        compute_auc([(score, label) for _, label, score in rows])
        for rows in (predictions, holdout_rows)
    )
    assert model_auc >= baseline_auc + 0.03
    reported_auc = json.loads((tmp_path / layout.FRAUD_MODEL_QUALITY).read_text())[
        "area_under_roc"
    ]
    assert reported_auc == pytest.approx(
        {"model": model_auc, "stored_score": baseline_auc}
    )

    holdout_ids = {row[0] for row in holdout_rows}
    masked_labels_dir = make_tables(
        payment_labels=[
            label
            for label in read_input_rows(sample_dir, "payment_labels")
            if label["payment_id"] not in holdout_ids
        ],
        **{name: read_input_rows(sample_dir, name) for name in PAYMENT_TABLES},
    )
    predictions_without_labels = collect_sorted_rows(
        models.fraud_model(spark, masked_labels_dir)
    )
    assert [row[2] for row in predictions_without_labels] == pytest.approx(
        [row[2] for row in predictions], abs=1e-9
    )


def test_models_score_edge_case_rows(spark, awkward_dir):
    for job in (models.fraud_model, models.review_priority_model):
        probabilities = collect_sorted_rows(
            job(spark, awkward_dir), "fraud_probability"
        )
        assert probabilities and all(
            0 <= probability <= 1 for (probability,) in probabilities
        )


def test_unreviewed_queue_is_ranked_by_descending_fraud_probability(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ranked_df = models.review_priority_model(spark, data_dir)
    unreviewed_sql = "SELECT source_file, row_no, payment_id, is_fraud FROM tagged_sheet WHERE in_scope AND NOT is_reviewed"
    assert_same_rows(
        ranked_df.drop("fraud_probability", "position"),
        sql_over(data_dir).query(unreviewed_sql, uses="tagged_sheet"),
    )

    rows = sorted(
        dicts(ranked_df),
        key=lambda row: (-row["fraud_probability"], row["source_file"], row["row_no"]),
    )
    assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))
    assert (
        compute_auc([(row["fraud_probability"], row["is_fraud"]) for row in rows])
        >= 0.75
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_calibration_matches_isotonic_regression(spark, request, as_on_a_cluster, data):
    data_dir = request.getfixturevalue(data)
    counts_sql = """
        SELECT score, count(*) AS payments, count(*) FILTER (is_fraud) AS fraud_payments
        FROM payment_facts
        JOIN (SELECT payment_id, bool_or(is_fraud) AS is_fraud FROM payment_labels GROUP BY ALL) USING (payment_id)
        WHERE created_at < '2024-01-01' AND score IS NOT NULL AND is_fraud IS NOT NULL GROUP BY score"""
    calibrated_df = models.score_calibration(spark, data_dir)
    assert_same_rows(
        calibrated_df.drop("calibrated_rate"),
        sql_over(data_dir).query(counts_sql, uses="payment_facts"),
    )

    _, payment_counts, fraud_counts, rates = zip(*collect_sorted_rows(calibrated_df))
    expected = []
    while len(expected) < len(rates):
        start = len(expected)
        means = [
            fraud_count / total
            for fraud_count, total in zip(
                accumulate(fraud_counts[start:]), accumulate(payment_counts[start:])
            )
        ]
        expected += [min(means)] * (len(means) - means[::-1].index(min(means)))
    assert rates == pytest.approx(expected, abs=1e-12)


def test_learned_rules_perform_as_reported_when_run_as_stored_rules(
    spark, sample_dir, make_tables, tmp_path
):
    learned_rules = collect_sorted_rows(
        models.learned_rule_candidates(spark, sample_dir, str(tmp_path))
    )
    documents = [
        line
        for path in tmp_path.glob("learned_rules/*.json")
        for line in path.read_text().splitlines()
    ]
    stored_rules_dir = make_tables(
        decision_rules=[
            {
                "rule_id": int(json.loads(rule_json)["name"].split()[-1]),
                "entity_type": "payment",
                "rule_json": rule_json,
            }
            for rule_json in documents
        ],
        **{
            name: read_input_rows(sample_dir, name)
            for name in (*PAYMENT_TABLES, "feature_catalog")
        },
    )
    matches = collect_sorted_rows(
        sql_over(stored_rules_dir).table("payment_rule_matches"),
        "rule_id payment_id priority decision",
    )
    assert {match[2:] for match in matches} == {(10, "pending")}

    unblocked_sql = """
        SELECT payment_id, payment.created_at, is_fraud
        FROM tagged_payments payment SEMI JOIN payment_labels USING (payment_id)
        JOIN first_decisions ON entity_id = payment_id AND incremental WHERE payment.created_at IS NOT NULL"""
    examples = collect_sorted_rows(
        sql_over(sample_dir).query(
            unblocked_sql, uses="tagged_payments first_decisions"
        )
    )
    train_ids = {
        payment_id
        for payment_id, created_at, _ in examples
        if created_at < DEFAULTS.mature_before
    }
    test_ids = {payment_id for payment_id, _, _ in examples} - train_ids
    fraud_ids = {payment_id for payment_id, _, is_fraud in examples if is_fraud}

    assert [row[0] for row in learned_rules] == list(
        range(1, len(learned_rules) + 1)
    ) and len(learned_rules) <= 10
    for rule_no, conditions, *counts in learned_rules:
        matched_ids = {
            payment_id for rule_id, payment_id, *_ in matches if rule_id == rule_no
        }
        assert counts == [
            len(matched_ids & subset)
            for subset in (
                train_ids,
                train_ids & fraud_ids,
                test_ids,
                test_ids & fraud_ids,
            )
        ]
        assert counts[0] >= 10 and 100 * counts[1] >= 8 * counts[0]
        assert (
            1 <= len(json.loads(conditions)["all"]) <= 4
            and "risk_labels" not in conditions
        )
    true_positive_ids = {match[1] for match in matches} & fraud_ids
    for split_ids in (train_ids, test_ids):
        assert len(true_positive_ids & split_ids) >= 0.3 * len(fraud_ids & split_ids)


@pytest.mark.parametrize("data", ["small_dir", "sample_dir", "awkward_dir"])
def test_peer_groups_have_low_within_cluster_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    profiles_sql = """
        SELECT org_id, count(*) AS payments, coalesce(sum(amount) FILTER (amount > 0), 0) AS volume,
            count(DISTINCT delivery_method_id) AS payees, count(*) FILTER (delivery_type = 'domestic_wire') AS wires
        FROM payments WHERE org_id IS NOT NULL GROUP BY org_id"""
    peer_groups_df = models.payer_peer_groups(spark, data_dir)
    assert_same_rows(
        peer_groups_df.drop("peer_group", "distance"),
        sql_over(data_dir).query(profiles_sql),
    )

    matrix = np.array(collect_sorted_rows(peer_groups_df), float)
    log_features = np.log1p(matrix[:, 1:5])
    groups = matrix[:, 5]
    distances = matrix[:, 6]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroid_distances = {
        group: np.linalg.norm(points - points[groups == group].mean(axis=0), axis=1)
        for group in set(groups)
    }
    assert set(groups) <= set(range(6))
    assert distances == pytest.approx(
        [centroid_distances[group][i] for i, group in enumerate(groups)], abs=1e-9
    )
    assert (distances**2).sum() <= 0.35 * (points**2).sum()
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.95
    )


@pytest.mark.parametrize("amounts", [[0.1] * 3, [1, 1, 50], [1, 2, 3, 3, 3, 3, 3, 3]])
def test_identical_payers_share_a_group(spark, make_tables, amounts):
    payments = [
        {"payment_id": str(org_id), "org_id": org_id, "amount": amount}
        for org_id, amount in enumerate(amounts)
    ]
    groups, distances = zip(
        *collect_sorted_rows(
            models.payer_peer_groups(spark, make_tables(payments=payments)),
            "peer_group distance",
        )
    )
    assert len(set(groups)) == len(set(amounts)) and max(distances) < 1e-12


def test_priority_model_learns_rarest_alert_name_in_large_vocabulary(
    spark, make_tables
):
    common_names = [
        ",".join(f"name {i}" for i in range(start, start + 100))
        for start in range(0, 5000, 100)
    ]
    reviews = [(names, "Yes", "Good Payment") for names in common_names * 21] + [
        ("Rare", "Yes", "Bad Payment")
    ] * 20
    rows = [(str(i), "2024-01-30", *review) for i, review in enumerate(reviews)]
    rows += [(name, "2024-01-30", name, "No", "") for name in ("Rare", "Unseen")]
    tables = make_tables(
        review_sheet=make_sheet_rows(
            "payment_id added_at alert_codes reviewed risk_status_enum", *rows
        )
    )
    probabilities = dict(
        collect_sorted_rows(
            models.review_priority_model(spark, tables), "payment_id fraud_probability"
        )
    )
    assert probabilities["Rare"] > 2 * probabilities["Unseen"]
