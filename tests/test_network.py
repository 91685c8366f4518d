"""Payer networks that are hard on iterative jobs: long chains, a closed loop and a hub."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from alertworth.plans import signals
from alertworth.sources.scratch import LoopState
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_sorted_rows,
    sql_over,
)

CHAIN_LENGTH = 600


@pytest.fixture
def stretched_dir(make_tables) -> str:
    ids = Random(3).sample(range(-50, 5000), 1000)
    chain = ids[:CHAIN_LENGTH]
    loop = ids[CHAIN_LENGTH:750]
    hub = ids[750:990]
    accounts = [
        *pairwise(chain),
        *pairwise([*loop, loop[0]]),
        (*hub, chain[-1]),
        (chain[100], chain[200]),
    ]
    holdings = [
        (org_id, f"ac{number}")
        for number, holders in enumerate(accounts)
        for org_id in holders
    ]
    return make_tables(
        organizations=[
            {
                "org_id": org,
                "risk_labels": ["fraud"] * (org in (chain[0], loop[0], loop[70])),
            }
            for org in ids
        ],
        delivery_methods=[
            {"delivery_method_id": no, "org_id": org, "account_ref": ref}
            for no, (org, ref) in enumerate(holdings)
        ],
    )


@pytest.mark.parametrize("job", [signals.account_rings, signals.fraud_link_distance])
def test_long_chains_take_few_passes(spark, stretched_dir, monkeypatch, job):
    passes, advance = [], LoopState.advance

    def counted(state, rows, **measures):
        passes.append(state)
        return advance(state, rows, **measures)

    monkeypatch.setattr(LoopState, "advance", counted)
    assert_same_rows(
        job(spark, stretched_dir), sql_over(stretched_dir).table(job.__name__)
    )
    assert len(passes) < CHAIN_LENGTH / 12


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "stretched_dir"])
def test_risk_equals_the_direct_solution(spark, request, data):
    folder = request.getfixturevalue(data)
    payers = sorted(
        read_input_rows(folder, "organizations"), key=lambda payer: payer["org_id"]
    )
    held = set(collect_sorted_rows(sql_over(folder).table("payer_accounts")))
    accounts = sorted({account for _, account in held})
    holds = np.array(
        [
            [(payer["org_id"], account) in held for account in accounts]
            for payer in payers
        ],
        float,
    )
    prior = np.array(
        [1 if "fraud" in (payer["risk_labels"] or []) else 0.01 for payer in payers]
    )
    counts = holds.sum(axis=1)
    mean_of_accounts = (holds / np.maximum(counts, 1)[:, None]) @ (
        holds / holds.sum(axis=0)
    ).T + np.diag(counts == 0)
    exact = np.linalg.solve(np.eye(len(payers)) - mean_of_accounts / 2, prior / 2)

    org_ids, found_counts, risks = zip(
        *collect_sorted_rows(signals.risk_propagation(spark, folder))
    )
    assert list(org_ids) == [payer["org_id"] for payer in payers] and list(
        found_counts
    ) == list(counts)
    assert np.abs(np.array(risks) - exact).max() <= 1e-9
