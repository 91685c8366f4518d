"""Generate small random tables covering boundary timestamps, ties, duplicates, nulls and hot keys.

All data is synthetic, including the addresses, routing numbers and malformed JSON.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from random import Random

from alertworth.settings import DEFAULTS
from tests.support import make_alert_nodes, make_leaf, make_records, make_rule

PAYMENTS, PAYERS, METHODS = 500, 40, 90

AMOUNTS = (-20, 0, 0.01, 100, 100.5, 750, 4999.99, 5000, 12345.67, 90000)
RAILS = ("ach", "check", "domestic_wire", "ACH", "(all)")
ORIGINS = ("web", "api", "unknown")
MEMOS = (
    "",
    "urgent",
    "URGENT\nreally",
    "a.b",
    "axb",
    "50% off",
    "back\\slash",
    "🧾🧾",
    "it's ${due}",
)
ROUTING = ("012345678", "12345678", "987654321", "", "1234567890")
TAG_LISTS = ([], [None], ["new"], ["new", None, "rush"], ["rush", "rush"], ["New"])

CATALOG = make_records(
    "table_alias column_name fact value_type status skip_values note",
    ("p", "amount", "payment.amount", "number", "mapped", [], None),
    ("m", "score", "model.score", "number", "mapped", None, None),
    ("p", "created_at", "payment.created_at", "timestamp", "mapped", [], None),
    ("dm", "created_at", "delivery_method.created_at", "timestamp", "mapped", [], None),
    ("o", "created_at", "organization.created_at", "timestamp", "mapped", [], None),
    ("p", "delivery_type", "payment.delivery_type", "text", "mapped", ["ACH"], None),
    ("p", "memo", "payment.memo", "text", "mapped", [], None),
    ("o", "tax_id_type", "organization.tax_id_type", "text", "mapped", [], None),
    ("dm", "is_verified", "delivery_method.is_verified", "boolean", "mapped", [], None),
    ("m", "ip_is_proxy", "model.ip_is_proxy", "boolean", "mapped", [], None),
    (
        "dm",
        "routing_number",
        "delivery_method.routing_number",
        "routing",
        "mapped",
        [],
        None,
    ),
    ("p", "tags", "payment.tags", "list", "mapped", [], None),
    ("o", "risk_labels", "organization.risk_labels", "list", "mapped", [], None),
    ("p", "status", "payment.status", "text", "skipped", None, "an outcome"),
    ("p", "is_financed", None, "boolean", "missing", [], "requested"),
)

ALERT_LEAVES = (
    *[
        ("p.amount", op, bound)
        for op in ("<", "<=", ">", ">=", "=")
        for bound in ("750", 4999.99)
    ],
    *[
        (field, "LAST_DAYS", days)
        for field in ("p.created_at", "p.scheduled_at", "dm.created_at")
        for days in (1, 14)
    ],
    *[
        ("p.memo", "LIKE", pattern)
        for pattern in (
            "%urgent%",
            "a_b",
            "a.b%",
            "URGENT_%",
            "back\\%",
            "%${due}",
            "__",
        )
    ],
    ("o.created_at", "LAST_DAYS", 90),
    ("o.reviewed_at", "LAST_DAYS", "30"),
    ("o.created_at", ">=", "2023-11-02"),
    ("dm.created_at", "BETWEEN", ["2023-11-02", "2024-01-17"]),
    ("p.amount", "BETWEEN", ["100", 5000]),
    ("p.delivery_type", "IN", ["ach", "check"]),
    ("p.delivery_type", "NOT IN", ["ach"]),
    ("p.delivery_type", "<>", "ACH"),
    ("p.create_origin", "!=", "web"),
    ("p.status", "=", "paid"),
    ("p.is_financed", "=", "true"),
    ("dm.is_verified", "=", "false"),
    ("m.ip_is_proxy", "=", True),
    ("m.score", ">=", 0.5),
    ("dm.routing_number", "IN", [12345678, 987654321]),
    ("dm.routing_number", "=", "12345678"),
    ("p.memo", "IS NULL", None),
    ("p.tags", "IS NOT NULL", None),
)

PAYER_RULE_LEAVES = (
    make_leaf("organization.risk_labels", "contains", "fraud"),
    make_leaf("organization.risk_labels", "isNullOrEmpty"),
    make_leaf("organization.tax_id_type", "notEqual", "EIN"),
    make_leaf(
        "organization.created_at",
        "isDateWithinRange",
        {"daysOffset": -90, "inclusive": True},
    ),
)

RULE_LEAVES = (
    *PAYER_RULE_LEAVES,
    *[
        make_leaf("payment.amount", operator, 4999.99)
        for operator in (
            "equal",
            "lessThan",
            "lessThanInclusive",
            "greaterThan",
            "greaterThanInclusive",
        )
    ],
    *[
        make_leaf("payment.memo", operator)
        for operator in ("isNull", "isNotNull", "isNullOrEmpty")
    ],
    *[
        make_leaf("payment.tags", operator, ["new", "rush"])
        for operator in ("intersects", "containsArray")
    ],
    *[
        make_leaf(fact, "lengthGreaterThan", 2)
        for fact in ("payment.memo", "payment.tags", "payment.amount")
    ],
    make_leaf("payment.amount", "in", [100, 5000.0]),
    make_leaf("payment.amount", "equal", "100"),
    make_leaf("model.score", "lessThan", 0.5),
    make_leaf("payment.delivery_type", "notIn", ["ach", "check"]),
    make_leaf("delivery_method.routing_number", "equal", "012345678"),
    make_leaf("delivery_method.is_verified", "equal", True),
    make_leaf("payment.tags", "doesNotContain", "new"),
    make_leaf("payment.memo", "contains", "urgent"),
    make_leaf(
        "payment.created_at",
        "isDateWithinRange",
        {"daysOffset": -14, "inclusive": False},
    ),
    make_leaf("payment.memo", "regExpMatches", {"pattern": "^urg|a\\.b", "flags": "i"}),
    make_leaf("payment.memo", "regExpMatches", {"pattern": "GENT", "flags": ""}),
)


class _RandomValueGenerator(Random):
    def maybe(self, value: object, probability: float = 0.93) -> object:
        return value if self.random() < probability else None

    def pick(self, *values: object) -> object:
        return self.maybe(self.choice(values))

    def key(self, num_keys: int) -> int:
        """Return a skewed key: a third of draws hit one hot key, and a few reference nonexistent keys."""
        return 7 if self.random() < 1 / 3 else self.randint(1, num_keys + 3)

    def moment(self) -> datetime:
        """Return a timestamp at or near a window boundary, or a random one from recent months."""
        if self.random() < 0.35:
            return DEFAULTS.as_of - timedelta(minutes=10 * self.randint(-400, 28_000))
        days = self.choice((0, 1, 3, 7, 14, 30, 45, 90, 180))
        boundary = self.choice((DEFAULTS.as_of, DEFAULTS.today)) - timedelta(days)
        return boundary + timedelta(
            seconds=self.choice((0, 0, 0, 1e-6, -1e-6, 1800, 3600, 3600.000001))
        )

    def time_text(self) -> str | None:
        timestamp = self.moment()
        offset_time = timestamp.astimezone(timezone(timedelta(hours=5, minutes=30)))
        if self.random() < 0.1:
            return self.pick(
                "",
                "soon",
                "45000",
                "01/30/2024",
                "2024-02-30",
                "2024-01-30 24:00",
                "2024-1-30",
                "2024-01-30Z",
            )
        naive_text = f"{timestamp:%Y-%m-%d %H:%M:%S.%f}"
        variants = (
            naive_text,
            f" {naive_text}\t",
            offset_time.isoformat(),
            offset_time.isoformat(" ", "minutes"),
        )
        return self.choice(
            (*variants, f"{timestamp:%Y-%m-%d}", f"{timestamp:%Y-%m-%dT%H:%MZ}")
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomValueGenerator(seed)
    alerts = {
        name: ("and", *_generate_alert_children(rng, 3))
        for name in ("A/B", "A B", "a b", "Éclair", "𝒳", "ｚ", *"CDEFGHIJ")
    }
    alerts["Broken"] = ("and", ("p.no_such_column", ">", 1), ("p.amount", ">", 1))
    alerts["Unmappable"] = ("and", ("p.is_financed", "=", True))
    alert_names = [*alerts, "Undefined", "Deleted"]
    saved_queries = [
        {"url": f"u/{name}", "name": name, "sql_text": f'-- "{name}",\r\nSELECT \\ \n'}
        for name in alert_names[:-1]
    ]
    labels = [_generate_label(rng) for _ in range(1400)]
    decisions = [_generate_decision(rng, decision_id) for decision_id in range(1800)]
    return {
        "review_sheet": [
            _generate_sheet_row(rng, row_no, alert_names) for row_no in range(2, 700)
        ],
        "payments": [
            _generate_payment(rng, payment_id) for payment_id in range(1, PAYMENTS + 1)
        ],
        "organizations": [
            _generate_organization(rng, org_id) for org_id in range(1, PAYERS + 1)
        ],
        "delivery_methods": [
            _generate_delivery_method(rng, method_id)
            for method_id in range(1, METHODS + 1)
        ],
        "payment_labels": labels + rng.sample(labels, 100),
        "decisions": decisions + rng.choices(decisions, k=300),
        "decision_codes": make_records(
            "code_id subcategory",
            *[
                (1, "policy"),
                (2, "compliance"),
                (2, None),
                (3, "policy"),
                (3, "fraud"),
                (4, "Policy"),
                (None, "policy"),
            ],
        ),
        "saved_queries": [
            *saved_queries,
            {"url": "u/Deleted", "name": "Deleted"},
            {"url": "old/C", "name": "C", "sql_text": ""},
        ],
        "alert_conditions": make_alert_nodes(alerts),
        "feature_catalog": CATALOG,
        "decision_rules": _generate_rules(rng),
    }


def _generate_alert_children(rng: _RandomValueGenerator, depth: int) -> list[tuple]:
    children = []
    for _ in range(rng.randint(1, 2 if depth == 3 else 3)):
        is_nested = depth > 0 and rng.random() < 0.4
        child = (
            (
                rng.choice(("and", "or", "or")),
                *_generate_alert_children(rng, depth - 1),
            )
            if is_nested
            else rng.choice(ALERT_LEAVES)
        )
        children.append(("not", child) if rng.random() < 0.25 else child)
    return children


def _generate_condition(
    rng: _RandomValueGenerator, leaves: tuple[dict, ...], depth: int
) -> dict:
    if depth > 0 and rng.random() < 0.6:
        node = {
            rng.choice(("all", "any")): [
                _generate_condition(rng, leaves, depth - 1)
                for _ in range(rng.randint(0, 3))
            ]
        }
    else:
        node = rng.choice(leaves)
    return {**node, "not": True} if rng.random() < 0.25 else node


def _generate_rules(rng: _RandomValueGenerator) -> list[dict]:
    def make_payment_rule(rule_id: int, conditions: dict, decision: str) -> dict:
        return make_rule(
            rule_id,
            conditions,
            priority=rng.pick(-1, 10, 10, 50),
            decision=decision,
            mos=rng.pick([], ["SF"]),
        )

    is_large = make_leaf("payment.amount", "greaterThan", 700)
    return [
        *[
            make_payment_rule(
                rule_id, _generate_condition(rng, RULE_LEAVES, 3), "approved"
            )
            for rule_id in range(1, 10)
        ],
        *[
            make_payment_rule(
                rule_id,
                {"all": [is_large, _generate_condition(rng, RULE_LEAVES, 2)]},
                "pending",
            )
            for rule_id in (10, 11, 12)
        ],
        *[
            make_rule(
                rule_id,
                _generate_condition(rng, PAYER_RULE_LEAVES, 2),
                "organization",
                decision="block",
            )
            for rule_id in (20, 21, 22)
        ],
        make_rule(
            30, {"all": list(RULE_LEAVES)}, decision="declined", subcategory="fraud"
        ),
        make_rule(
            31,
            {"any": [make_leaf("payment.status", "like", "x")]},
            decision="Pending",
            mos=["sf"],
        ),
        make_rule(32, {"all": [is_large]}, "organization", decision="block"),
        make_rule(33, {"all": [{"fact": "payment.amount"}]}),
        {
            "rule_id": 34,
            "entity_type": "payment",
            "rule_json": make_rule(34, is_large)["rule_json"][:-1],
        },
    ]


def _generate_sheet_row(
    rng: _RandomValueGenerator, row_no: int, alert_names: list[str]
) -> dict:
    payment_id = rng.key(PAYMENTS)
    row_alerts = rng.choices(
        alert_names[: rng.choice((5, len(alert_names)))], k=rng.randint(0, 4)
    )
    return {
        "source_file": rng.choice(("a.xlsx", "B.xlsx", "é.xlsx", "d.xlsx")),
        "row_no": row_no,
        "payment_id": rng.pick(
            *[str(payment_id)] * 6, f" {payment_id}\n", f"0{payment_id}", " "
        ),
        "amount": rng.pick(*AMOUNTS),
        "created_at": rng.maybe(rng.moment()),
        "alert_codes": rng.maybe(
            rng.choice((",", ", ", " ,　,")).join(row_alerts)
            + rng.choice(("", ",", " "))
        ),
        "added_at": rng.time_text(),
        "analyst": rng.pick("kim", " KIM", "Zoë", ""),
        "reviewed": rng.pick("Yes", "Yes", "yes\t", "N/A", " nO ", ""),
        "risk_status_enum": rng.pick(
            *["Good Payment"] * 12, "Bad Payment", " bad payment ", "BAD PAYMENT"
        ),
        "notes": rng.pick(
            "",
            " ",
            '"',
            '""',
            "\\",
            '\\"',
            "a,b",
            "one\r\ntwo\rthree\n",
            "null",
            "N/A",
            "#",
            "\x00",
        ),
        "date_reviewed": rng.time_text(),
        "alert_url": (
            rng.maybe(f"u/{row_alerts[0]}", 0.5)
            if row_alerts and "J" not in row_alerts
            else None
        ),
    }


def _generate_payment(rng: _RandomValueGenerator, payment_id: int) -> dict:
    features = {
        "ip_network_score": rng.pick(0.2, 1, "1"),
        "ip_is_proxy": rng.pick(True, False, "true", 1),
    }
    model_json = json.dumps(
        {
            "score": rng.pick(0, 0.25, 0.5, 0.75, 1e-7, "0.9", "NaN", "", True, [1]),
            "features": rng.pick(features, []),
        }
    )
    return {
        "payment_id": str(payment_id),
        "org_id": rng.maybe(rng.key(PAYERS)),
        "amount": rng.pick(*AMOUNTS),
        "created_at": rng.maybe(rng.moment()),
        "create_origin": rng.pick(*ORIGINS),
        "delivery_type": rng.pick(*RAILS),
        "delivery_method_id": rng.maybe(rng.key(METHODS)),
        "scheduled_at": rng.maybe(rng.moment()),
        "status": rng.pick("paid", "failed"),
        "is_financed": rng.pick(True, False),
        "memo": rng.pick(*MEMOS),
        "tags": rng.pick(*TAG_LISTS),
        "model_result": rng.pick(
            *[model_json] * 6,
            model_json[:-1],
            f"{model_json} junk",
            f"[{model_json}]",
            model_json.replace('"', "'"),
            "",
        ),
    }


def _generate_organization(rng: _RandomValueGenerator, org_id: int) -> dict:
    return {
        "org_id": org_id,
        "created_at": rng.maybe(rng.moment()),
        "tax_id_type": rng.pick("EIN", "SSN", ""),
        "reviewed_at": rng.maybe(rng.moment(), 0.5),
        "risk_labels": rng.pick(
            [], [], ["watch"], ["Fraud"], [None], ["trusted"], [None, "fraud"]
        ),
    }


def _generate_delivery_method(rng: _RandomValueGenerator, method_id: int) -> dict:
    domain = f"d{rng.randint(1, 40)}.test"
    return {
        "delivery_method_id": method_id,
        "org_id": rng.maybe(rng.randint(1, PAYERS + 3)),
        "created_at": rng.maybe(rng.moment()),
        "is_verified": rng.pick(True, False),
        "routing_number": rng.pick(*ROUTING),
        "account_ref": rng.pick(*[f"ac{rng.randint(1, 45)}"] * 8, "biller", ""),
        "contact_email": rng.pick(
            f"a@{domain}", f"a@b@ {domain.upper()} ", f"b@{domain}", domain, "a@ "
        ),
    }


def _generate_label(rng: _RandomValueGenerator) -> dict:
    return {
        "payment_id": str(rng.key(PAYMENTS)),
        "amount": rng.pick(*AMOUNTS),
        "is_fraud": rng.maybe(rng.random() < 0.12),
        "is_bad": rng.pick(True, False),
        "labeled_at": rng.maybe(rng.moment()),
    }


def _generate_decision(rng: _RandomValueGenerator, decision_id: int) -> dict:
    return {
        "decision_id": decision_id,
        "entity_id": rng.choice((*[""] * 9, "org-")) + str(rng.key(PAYMENTS)),
        "created_at": rng.maybe(rng.moment()),
        "decision": rng.pick(
            "approve", "approve", "approve", "pending", "decline", "Approve"
        ),
        "source": rng.pick("system", "system", "analyst"),
        "code_id": rng.maybe(rng.randint(1, 6), 0.5),
        "takeover_score": rng.pick(0.1, 0.79999, 0.8, 0.95),
        "synced_at": rng.moment(),
    }
