"""Graph algorithms on payers connected through shared payee accounts.

A biller's account can be shared by a third of all payers, so payers are never joined pairwise. Values
are propagated from payers to accounts, aggregated per account and propagated back to payers.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.functions.logic import is_true
from alertworth.functions.numbers import or_zero, sum_or_zero
from alertworth.operators.components import find_connected_components
from alertworth.operators.joins import lookup_join, union_by_name
from alertworth.sources.scratch import LoopState, checkpoint

# A search that has not converged after this many hops is traversing long chains, so shortcut edges are added.
_HOPS_BEFORE_SHORTCUTS = 10
_STEPS_PER_CYCLE = 5


def get_payers(organizations: DataFrame) -> DataFrame:
    """Return every organization, with `marked` true if analysts have marked it as fraud."""
    return organizations.select(
        "org_id", is_true(F.array_contains("risk_labels", "fraud")).alias("marked")
    )


def build_payer_account_edges(
    organizations: DataFrame, delivery_methods: DataFrame
) -> DataFrame:
    """Return one edge per known payer and payee account, with the account's payer count and minimum `org_id`."""
    with_account = delivery_methods.where(F.col("account_ref") != "").select(
        "org_id", "account_ref"
    )
    edges = lookup_join(
        with_account, organizations.select("org_id"), "org_id", "left_semi"
    ).distinct()
    account_stats = edges.groupBy("account_ref").agg(
        F.count("*").alias("holders"), F.min("org_id").alias("least_holder")
    )
    return checkpoint(lookup_join(edges, account_stats, "account_ref", "inner"))


def rings(payers: DataFrame, account_edges: DataFrame) -> DataFrame:
    """Return each payer with its connected component's ID (minimum `org_id`), size and count of marked payers."""
    members = payers.join(
        find_connected_components(_build_star_edges(account_edges), "org_id"),
        "org_id",
        "left",
    ).select("org_id", "marked", F.coalesce("lesser", "org_id").alias("ring_id"))
    ring_stats = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"), F.count_if("marked").alias("marked_orgs")
    )
    return lookup_join(members, ring_stats, "ring_id", "inner").select(
        "org_id", "ring_id", "ring_size", "marked_orgs"
    )


def compute_distance_to_fraud(payers: DataFrame, account_edges: DataFrame) -> DataFrame:
    """Find each reachable payer's nearest marked payer and its distance in `hops`, breaking ties by lowest ID.

    Uses a multi-source breadth-first search in which only payers whose path just improved are expanded.
    """
    shared_edges = account_edges.where(F.col("holders") > 1).select(
        "org_id", "account_ref"
    )
    state, shortcuts = LoopState(), None
    distances = payers.where("marked").select(
        "org_id",
        F.lit(0).alias("hops"),
        F.col("org_id").alias("nearest_org_id"),
        F.lit(True).alias("improved"),
    )
    for iteration in itertools.count():
        distances, metrics = state.advance(distances, improved=F.count_if("improved"))
        if not metrics["improved"]:
            break
        if iteration == _HOPS_BEFORE_SHORTCUTS:
            shortcuts = _build_chain_shortcuts(_build_star_edges(account_edges))
        distances = _relax_edges(distances, shared_edges, shortcuts)
    return distances.drop("improved")


def propagate_risk(
    payers: DataFrame, account_edges: DataFrame, base_risk: float, tolerance: float
) -> DataFrame:
    """Compute each payer's `risk` as half its prior plus half the mean risk of its `accounts`, within `tolerance`.

    The prior is 1 for a marked payer and `base_risk` otherwise, and an account's risk is the mean
    over its payers. An unshared account's risk equals its payer's, so it is eliminated algebraically:
    risk = (accounts * prior + summed risk of shared accounts) / (accounts + shared accounts).
    """
    is_shared = F.col("holders") > 1
    account_counts = account_edges.groupBy("org_id").agg(
        F.count("*").alias("accounts"), F.count_if(is_shared).alias("shared")
    )
    priors = payers.join(account_counts, "org_id", "left").select(
        "org_id",
        or_zero("accounts").alias("accounts"),
        F.when(F.col("marked"), 1.0).otherwise(base_risk).alias("prior"),
        (F.col("accounts") + F.col("shared")).alias("divisor"),
    )
    connected_payers = priors.where(F.col("divisor") > F.col("accounts"))
    solved_risks = _solve_risk(
        connected_payers,
        account_edges.where(is_shared).select("org_id", "account_ref"),
        tolerance,
    )
    risk = F.least(
        F.greatest(F.coalesce("risk", "prior"), F.lit(base_risk)), F.lit(1.0)
    )
    return priors.join(solved_risks, "org_id", "left").select(
        "org_id", "accounts", risk.alias("risk")
    )


def _build_star_edges(account_edges: DataFrame) -> DataFrame:
    """Link each account's payers to its minimum `org_id` (`lesser`), preserving connectivity without all-pairs edges."""
    non_root_edges = account_edges.where(F.col("org_id") > F.col("least_holder"))
    return non_root_edges.select(
        "org_id", F.col("least_holder").alias("lesser")
    ).distinct()


def _relax_edges(
    distances: DataFrame, shared_edges: DataFrame, shortcuts: DataFrame | None
) -> DataFrame:
    """Extend the frontier's paths to its neighbours and keep each payer's shortest. Ties keep the existing path."""
    shortest_path = F.min(F.struct("hops", "nearest_org_id", "improved")).alias("route")
    frontier = distances.where("improved")
    account_paths = (
        lookup_join(shared_edges, frontier, "org_id", "inner")
        .groupBy("account_ref")
        .agg(shortest_path)
    )
    neighbours = lookup_join(shared_edges, account_paths, "account_ref", "inner")
    candidates = neighbours.select("org_id", "route.*", F.lit(1).alias("length"))
    if shortcuts is not None:
        shortcut_paths = frontier.join(shortcuts, "org_id").withColumn(
            "org_id", F.col("target")
        )
        candidates = union_by_name(
            candidates, shortcut_paths.select(*candidates.columns)
        )
    existing_paths = distances.withColumn("improved", F.lit(False))
    paths = union_by_name(
        existing_paths, candidates.withColumn("hops", F.col("hops") + F.col("length"))
    )
    return paths.groupBy("org_id").agg(shortest_path).select("org_id", "route.*")


def _build_chain_shortcuts(star_edges: DataFrame) -> DataFrame:
    """Build shortcut edges (`target`, `length`) of 1, 2, 4, ... hops along degree-2 chains by pointer jumping.

    A payer on a chain has at most two shortcuts of each length. Each represents a real walk in the
    graph, so shortcuts speed up convergence without changing the resulting distances.
    """
    edges = union_by_name(
        star_edges.toDF("org_id", "target"), star_edges.toDF("target", "org_id")
    )
    chain_nodes = (
        edges.groupBy("org_id").count().where(F.col("count") == 2).select("org_id")
    )
    edges = lookup_join(
        lookup_join(edges, chain_nodes, "org_id", "left_semi"),
        chain_nodes.toDF("target"),
        "target",
        "left_semi",
    )
    shortcuts = edges.withColumns(
        {"second": F.col("target"), "next_to_last": F.col("org_id"), "length": F.lit(1)}
    )

    state, length = LoopState(), 1
    while True:
        shortcuts, metrics = state.advance(
            shortcuts, longest=F.count_if(F.col("length") == length)
        )
        # An open chain runs out of shortcuts; on a cycle they would eventually exceed the cycle's length.
        if metrics["longest"] <= 2 * length:
            return shortcuts.select("org_id", "target", "length")
        longest = shortcuts.where(F.col("length") == length)
        extensions = longest.select(
            F.col("org_id").alias("target"),
            F.struct("second", "next_to_last", "target").alias("on"),
        )
        length *= 2
        doubled = longest.join(extensions, "target").where(
            F.col("on.second") != F.col("next_to_last")
        )
        shortcuts = union_by_name(
            shortcuts,
            doubled.select(
                "org_id",
                "second",
                "on.next_to_last",
                "on.target",
                F.lit(length).alias("length"),
            ),
        )


def _solve_risk(
    connected_payers: DataFrame, shared_edges: DataFrame, tolerance: float
) -> DataFrame:
    """Solve the risk equations for payers that share an account, using cyclic Chebyshev iteration.

    The system's eigenvalues lie in [1/2, 1]. Using the reciprocals of that interval's Chebyshev nodes as
    step sizes reduces the error nearly sixfold per step, versus twofold for fixed-point iteration. It
    also bounds the error remaining after a cycle in terms of the change during that cycle.
    """
    chebyshev_nodes = [
        0.75 + 0.25 * math.cos(math.pi * (step + 0.5) / _STEPS_PER_CYCLE)
        for step in range(_STEPS_PER_CYCLE)
    ]
    error_reduction_per_cycle = math.cosh(_STEPS_PER_CYCLE * math.acosh(3))

    # A group is either a shared account or a single payer (a self-loop). Reading a payer's own risk from a
    # group lets each step reference the previous risks only once, so a cycle's query plan grows linearly.
    group_keys = ["account_ref", "owner"]
    self_loops = connected_payers.withColumns(
        {"account_ref": F.lit(""), "owner": F.col("org_id")}
    )
    account_memberships = lookup_join(
        shared_edges, connected_payers, "org_id", "inner"
    ).withColumn("owner", F.lit(0))
    memberships = checkpoint(union_by_name(self_loops, account_memberships))
    is_self_loop = F.col("account_ref") == ""
    mean = F.col("mean")
    divisor = F.col("divisor")

    state = LoopState()
    current = memberships.where(is_self_loop).select(
        "org_id", divisor, F.col("prior").alias("risk")
    )
    while True:
        risks = current.select("org_id", "risk")
        for node in chebyshev_nodes:
            group_means = (
                lookup_join(memberships, risks, "org_id", "inner")
                .groupBy(*group_keys)
                .agg(F.avg("risk").alias("mean"))
            )
            self_contribution = (
                mean + (F.col("accounts") * F.col("prior") / divisor - mean) / node
            )
            contribution = F.when(is_self_loop, self_contribution).otherwise(
                mean / divisor / node
            )
            risks = (
                lookup_join(memberships, group_means, group_keys, "inner")
                .groupBy("org_id")
                .agg(F.sum(contribution).alias("risk"))
            )
        updated = current.withColumnRenamed("risk", "before").join(risks, "org_id")
        delta_norm = F.sqrt(
            sum_or_zero(divisor * (F.col("risk") - F.col("before")) ** 2)
        )
        current, metrics = state.advance(updated, change=delta_norm)
        current = current.drop("before")
        if metrics["change"] / (error_reduction_per_cycle - 1) <= tolerance:
            return current.select("org_id", "risk")
