import re
import struct
from hashlib import sha256
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F

from alertworth.llm import queries
from alertworth.llm.byte_bpe import Vocabulary, decode, encode
from alertworth.sources.tables import create_local_dataframe
from tests.llm.corpus import make_documents_df, generate_sentence
from tests.support import get_executed_plan, read_input_rows, collect_sorted_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def whole_text_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "t",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, whole_text_ids
):
    rng = Random(3)
    texts = [
        None,
        "",
        " ",
        "it's  we'LL \n\n\t x \r\n",
        "<|endoftext|>",
        "日本語 🙂🙂 ٣٤ é",
        "\0\x1c\x85\xa0  a",
        "a" * 3000,
        generate_sentence(rng, 30_000),
        *(generate_sentence(rng, 20) for _ in range(30)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"ids": F.lit("x"), "block": F.lit(1)}
    )
    actual = collect_sorted_rows(
        decode(encode(docs_df, vocabulary, block_bytes=100), vocabulary),
        "doc_id packed_ids decoded",
    )
    expected = [
        (doc_id, pack_token_ids(whole_text_ids(text)), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_merges_lowest_rank_first_within_word_boundaries(spark):
    ranks = SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"c ": 258, b" ab": 259}
    encoded_df = encode(
        make_documents_df(spark, [(1, "abc ab"), (2, None)]), Vocabulary(ranks)
    )
    assert collect_sorted_rows(encoded_df, "doc_id ids") == [
        (1, [97, 256, 259]),
        (2, []),
    ]
    assert (
        get_executed_plan(encoded_df).count("Exchange hashpartitioning(block") == 1
    ), "only the ids travel to the blocks"


def test_decode_uses_token_table_subquery_and_replaces_unknown_ids(spark):
    rows = [(1, [104, 999, None, 105], "old"), (2, None, "old"), (None, [], None)]
    decoded_df = decode(
        create_local_dataframe(spark, rows, "row int, ids array<int>, decoded string"),
        Vocabulary(SINGLE_BYTES),
    )
    assert collect_sorted_rows(decoded_df) == [
        (None, b""),
        (1, "h��i".encode()),
        (2, b""),
    ]
    assert re.search(
        r"transform\(.*[sS]ubquery", get_executed_plan(decoded_df)
    ), "the table must not be copied into each row"


def test_empty_input_returns_no_rows(spark):
    byte_vocabulary = Vocabulary(SINGLE_BYTES)
    assert (
        decode(
            encode(make_documents_df(spark, []), byte_vocabulary), byte_vocabulary
        ).collect()
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="each byte"):
        Vocabulary({b"a": 0})


def test_token_round_trip_query_matches_reference_digests(
    spark, small_dir, whole_text_ids
):
    assert collect_sorted_rows(queries.token_round_trip(spark, small_dir)) == sorted(
        (
            row["doc_id"],
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )
        for row in read_input_rows(small_dir, "documents")
        for ids in [whole_text_ids(row["text"])]
    )
