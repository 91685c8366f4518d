from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from alertworth.llm import queries
from alertworth.llm.suffix_dedup import remove_repeated_passages
from alertworth.llm.suffix_sort import SuffixArray
from tests.llm.corpus import make_documents_df, generate_sentence
from tests.support import read_input_rows, collect_sorted_rows


def brute_force_substring_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes by indexing every substring of `length` bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(texts):
        for start in range(len(text) - length + 1):
            first_doc_by_substring.setdefault(text[start : start + length], doc_id)
    results = []
    for doc_id, text in sorted(texts):
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if first_doc_by_substring[text[start : start + length]] < doc_id:
                removed_mask[start : start + length] = True
        span_bounds = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in span_bounds]
        results.append(
            (doc_id, spans, np.frombuffer(text, np.uint8)[~removed_mask].tobytes())
        )
    return results


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a" * 25, b"a", b"\xff", b"\0", b"ab" * 9]), max_size=25
    ),
    st.integers(1, 60),
)
def test_suffixes_are_sorted_within_their_buckets(fragments, depth):
    text = b"".join(fragments) + b"a" * 60
    starts = np.arange(len(text) - depth + 1)
    keys = [(start // 100, text[start : start + depth]) for start in starts]
    suffixes = SuffixArray(np.frombuffer(text, np.uint8), starts, starts // 100, depth)
    assert [keys[start] for start in suffixes.order] == sorted(keys)
    assert suffixes.heads.tolist() == [
        i == 0 for _, run in groupby(sorted(keys)) for i, _ in enumerate(run)
    ]


def test_removes_50_byte_duplicates_and_handles_edge_cases(spark):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (5, f"1{passage}2"),
        (7, f"3{passage[:49]}4"),
        (8, f"é{passage}ü"),
        (8, f"é{passage}ü"),
        (None, passage),
        (1, passage[:25]),
        (2, passage[25:]),
        (3, None),
        (4, ""),
        (-(2**63), "x" * 200),
        (2**63 - 1, "x" * 50),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"kept": F.lit(1), "start": F.lit("mine"), "a.b": F.lit(2)}
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert sorted(deduped_df.columns) == [
        "a.b",
        "doc_id",
        "kept",
        "removed_spans",
        "start",
        "text",
    ]
    changed_texts = {8: "éü", 2**63 - 1: ""}
    expected = [
        (doc_id, changed_texts.get(doc_id, text or "").encode(), "mine")
        for doc_id, text in rows
    ]
    assert sorted(
        collect_sorted_rows(deduped_df, "doc_id kept start"), key=repr
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("length, shard_bytes", [(50, 16 << 20), (13, 40_000)])
def test_duplicates_frequent_passages_and_long_texts_match_brute_force(
    spark, length, shard_bytes
):
    rng = Random(length)
    shared_passage = generate_sentence(rng, 30)
    long_text = generate_sentence(rng, 25_000)
    texts = [long_text, long_text[60_000:140_000] + "!", "ab" * 40_000, "ba" * 90]
    texts += [
        f"{generate_sentence(rng, 3)} {shared_passage[: rng.randint(20, 150)]} {'=' * 400} {generate_sentence(rng, 2)}"
        for _ in range(400)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, rows), length, shard_bytes
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id removed_spans kept"
    ) == brute_force_substring_dedup(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    ]
    byte_counts = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert collect_sorted_rows(queries.repeated_passages(spark, small_dir)) == [
        (
            doc_id,
            byte_counts[doc_id],
            byte_counts[doc_id] - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, spans, remaining_bytes in brute_force_substring_dedup(rows, 50)
    ]
