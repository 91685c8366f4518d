from hashlib import sha256
from random import Random

import corpus_pipeline
from alertworth.llm.runtime import materialize
from alertworth.sources.tables import create_local_dataframe
from tests.llm.corpus import generate_sentence
from tests.support import dicts, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int"


def test_each_stage_transforms_rows_and_cleaning_preserves_schema(spark):
    rng = Random(11)
    texts = {doc_id: generate_sentence(rng, 60) for doc_id in range(10, 30)}
    texts |= {
        1: None,
        2: "Too short.",
        3: "Home | News | Shop\n" + (clean_text := generate_sentence(rng, 50)),
        40: texts[10],
        41: texts[11] + "\n" + (unique_line := generate_sentence(rng, 50)),
        42: texts[12].replace(" ", "  "),
    }
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2], None, "mine", 7)
        for doc_id, text in texts.items()
    ]
    docs_df = input_df = create_local_dataframe(
        spark, [*rows, rows[5]], DOCUMENTS_SCHEMA
    )
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(docs_df := materialize(stage(spark, docs_df, "")))
    *cleaning_dfs, tokens_df = stage_dfs

    assert all(df.dtypes == input_df.dtypes for df in cleaning_dfs)
    quality_filtered, line_deduped, near_deduped, mixed = map(dicts, cleaning_dfs)
    assert {row["doc_id"] for row in quality_filtered} == set(texts) - {1, 2}
    assert {row["doc_id"] for row in line_deduped} == set(texts) - {1, 2, 40}
    assert sorted((row["doc_id"], row["text"]) for row in near_deduped) == [
        (3, clean_text),
        *((doc_id, texts[doc_id]) for doc_id in range(10, 30)),
        (41, unique_line),
    ]
    assert all(
        (row["n_chars"], row["kept"], row["row"]) == (len(row["text"]), "mine", 7)
        for row in mixed
    )
    assert (
        abs(
            sum(len(row["text"].split()) for row in mixed if row["source"] == "a")
            - 1300 * 5 / 7
        )
        <= 30
    )
    assert collect_sorted_rows(tokens_df, "doc_id decoded_sha256") == sorted(
        (row["doc_id"], sha256(row["text"].encode()).hexdigest()) for row in mixed
    )


def test_duplicate_one_line_footer_is_kept_only_in_first_document(spark):
    # The pages and footer are synthetic test data.
    footer = "Thanks for reading."
    texts = [*(f"Story {doc_id}\n{footer}" for doc_id in range(40)), footer]
    docs_df = create_local_dataframe(
        spark,
        [
            (doc_id, text, None, "a", None, "mine", 7)
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS_SCHEMA,
    )
    assert collect_sorted_rows(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, ""), "doc_id text"
    ) == [
        (0, texts[0]),
        *((doc_id, f"Story {doc_id}") for doc_id in range(1, 40)),
    ]


def test_empty_documents_table_produces_no_tokens(spark, tmp_path):
    create_local_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
