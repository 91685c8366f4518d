"""Tests for edge cases in the rule format. The invalid rules are synthetic test data."""

from alertworth.plans import rules
from tests.awkward import CATALOG
from tests.support import make_leaf, collect_sorted_rows, make_rule

IS_LARGE = make_leaf("payment.amount", "greaterThan", 5)

# Expected outcome of each leaf condition for a payment with tags ["a", null] and no score.
CONDITION_CASES = [
    (make_leaf("payment.amount", "equal", 10.10), True),
    (make_leaf("payment.amount", "lessThan", 1e300), True),
    (make_leaf("payment.amount", "greaterThan", 10.0999), True),
    (make_leaf("payment.amount", "equal", "10.10"), None),
    (make_leaf("payment.amount", "equal", None), None),
    (make_leaf("payment.amount", "notEqual", True), None),
    (make_leaf("payment.amount", "in", []), False),
    (make_leaf("payment.amount", "in", 10.1), None),
    (make_leaf("payment.amount", "in", ["x", 10.1]), True),
    (make_leaf("payment.amount", "in", ["x", 3]), None),
    (make_leaf("payment.amount", "notIn", [None, 3]), True),
    (make_leaf("payment.amount", "isNullOrEmpty"), False),
    (make_leaf("model.score", "notIn", []), None),
    (make_leaf("model.score", "isNullOrEmpty"), True),
    (make_leaf("payment.tags", "contains", "b"), False),
    (make_leaf("payment.tags", "contains", None), False),
    (make_leaf("payment.tags", "doesNotContain", "b"), True),
    (make_leaf("payment.tags", "intersects", []), False),
    (make_leaf("payment.tags", "containsArray", []), True),
    (make_leaf("payment.tags", "containsArray", ["a", None]), False),
    (make_leaf("payment.tags", "lengthGreaterThan", 1), True),
    (make_leaf("payment.tags", "equal", "a"), None),
    (make_leaf("payment.memo", "lengthGreaterThan", 3), False),
    (make_leaf("payment.memo", "regExpMatches", {"pattern": "X", "flags": "i"}), True),
    (make_leaf("payment.memo", "regExpMatches", {"pattern": "É", "flags": "i"}), False),
    (make_leaf("payment.memo", "regExpMatches", {"pattern": "(", "flags": ""}), None),
    (
        make_leaf(
            "payment.created_at",
            "isDateWithinRange",
            {"daysOffset": -10, "inclusive": True},
        ),
        True,
    ),
    (
        make_leaf(
            "payment.created_at",
            "isDateWithinRange",
            {"daysOffset": -10, "inclusive": False},
        ),
        False,
    ),
    (make_leaf("payment.created_at", "isDateWithinRange", -10), None),
]


def test_leaf_outcomes(spark, make_tables):
    tables = make_tables(
        payments=[
            {
                "payment_id": "1",
                "amount": "10.10",
                "tags": ["a", None],
                "memo": "é🧾x",
                "created_at": "2024-01-21",
            }
        ],
        decision_rules=[
            make_rule(1, {"any": [condition for condition, _ in CONDITION_CASES]})
        ],
        feature_catalog=CATALOG,
    )
    rows = collect_sorted_rows(
        rules.rule_leaf_outcomes(spark, tables),
        "leaf_no true_count false_count unknown_count",
    )
    outcomes = [(True, False, None)[counts.index(1)] for _, *counts in rows]
    assert [
        (condition, outcome)
        for (condition, _), outcome in zip(CONDITION_CASES, outcomes, strict=True)
    ] == CONDITION_CASES


def test_invalid_rules_are_quarantined_and_never_match(spark, make_tables, tmp_path):
    invalid_cases = [
        (make_rule(2, None), ["malformed"]),
        (make_rule(3, {"all": [IS_LARGE, 5]}), ["malformed"]),
        (make_rule(4, {"all": {"any": []}}), ["malformed"]),
        (make_rule(5, {"any": [{"all": [None]}]}), ["malformed"]),
        (make_rule(6, IS_LARGE, decision=None), ["malformed"]),
        ({**make_rule(7, IS_LARGE), "rule_json": "[]"}, ["malformed"]),
        (
            {
                **make_rule(8, IS_LARGE),
                "rule_json": make_rule(8, IS_LARGE)["rule_json"] + "}",
            },
            ["malformed"],
        ),
        (make_rule(9, IS_LARGE, mos=["SF", None]), ["mos"]),
        (make_rule(10, IS_LARGE, mos="SF"), ["mos"]),
        (
            make_rule(
                11, make_leaf("payment.Amount", "Equal"), decision="block", mos=["sf"]
            ),
            ["decision", "fact", "mos", "operator"],
        ),
    ]
    tables = make_tables(
        payments=[{"payment_id": "1", "amount": 10}],
        decision_rules=[
            make_rule(1, IS_LARGE, priority=None),
            *[rule for rule, _ in invalid_cases],
        ],
        feature_catalog=CATALOG,
    )
    assert collect_sorted_rows(
        rules.payment_rule_matches(spark, tables, str(tmp_path))
    ) == [("1", 1, None, "pending", None, None)]
    quarantined_rows = collect_sorted_rows(
        spark.read.json(f"{tmp_path}/invalid_rules"), "rule_id problems"
    )
    assert quarantined_rows == [
        (rule["rule_id"], problems) for rule, problems in invalid_cases
    ]
