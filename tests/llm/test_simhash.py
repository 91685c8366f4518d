import re
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from alertworth.llm import queries
from alertworth.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    group_fingerprints,
    group_near_duplicates,
)
from alertworth.sources.tables import create_local_dataframe
from tests.llm.corpus import make_documents_df, generate_sentence
from tests.support import read_input_rows, collect_sorted_rows


def compute_reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using all-pairs Hamming distance."""
    component_ids, unvisited = {}, set(fingerprints)
    while unvisited:
        root = min(unvisited)
        frontier = [root]
        unvisited.remove(root)
        while frontier:
            component_ids[node := frontier.pop()] = root
            neighbors = [
                other
                for other in unvisited
                if (fingerprints[node] ^ fingerprints[other]).bit_count()
                <= max_distance
            ]
            unvisited.difference_update(neighbors)
            frontier += neighbors
    return component_ids


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a b c",
        "A b c d e",
        "É\xa0x\x0bY\tz w w w w w",
        generate_sentence(Random(1), 33_000),
    ],
    ids=range(7),
)
def test_simhash_matches_reference(text):
    assert compute_simhash(text.encode()) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize("segments", [2, 3, 5])
def test_chains_dense_clusters_and_distance_boundary_match_brute_force(spark, segments):
    rng = Random(segments)

    def flip_random_bits(
        value: int, num_bits: int, positions: range = range(64)
    ) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    values = [rng.getrandbits(64)]
    for _ in range(12):
        values.append(flip_random_bits(values[-1], 4))
    for _ in range(300):
        values += [
            centre := rng.getrandbits(64),
            flip_random_bits(centre, rng.choice([4, 5])),
        ]
    values += [
        flip_random_bits(centre, rng.randint(0, 7), range(32)) for _ in range(1600)
    ]
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    signed_fingerprints = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    components_df = group_fingerprints(
        create_local_dataframe(
            spark, signed_fingerprints, "doc_id long, fingerprint long"
        ),
        4,
        segments,
    )
    assert dict(
        collect_sorted_rows(components_df, "doc_id component_id")
    ) == find_connected_components(fingerprints)


def test_keeps_one_row_per_near_duplicate_group(spark):
    rng = Random(6)
    text = generate_sentence(rng, 3000)
    unrelated_text = generate_sentence(rng, 50)
    rows = [
        (9, text),
        (4, text + " more"),
        (4, text + " more"),
        (5, unrelated_text),
        (1, None),
        (2, " "),
        (None, text),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("fingerprint", F.lit("mine"))
    actual = collect_sorted_rows(drop_near_duplicates(docs_df), "doc_id fingerprint")
    assert actual == [(None, "mine"), (1, "mine"), (4, "mine"), (5, "mine")]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        row["doc_id"]: compute_reference_simhash(row["text"])
        for row in read_input_rows(small_dir, "documents")
    }
    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(fingerprints).items()
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, small_dir)) == expected
