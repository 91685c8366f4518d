from random import Random

import pytest
from pyspark.sql import functions as F

from alertworth.llm import queries
from alertworth.llm.quality import QualityRules, evaluate_quality
from tests.llm.corpus import make_documents_df, generate_sentence
from tests.support import dicts, read_input_rows


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{number}" for number in range(start, start + count))


@pytest.mark.parametrize(
    "line, rule",
    [
        ("Home | News | About us", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        ("win### big$$$ now***.", "symbols"),
        ("BUY!! IT!! NOW!!", "exclamations"),
        ("buy buy buy buy now now now now.", "stutter"),
        ("Next page", "unpunctuated"),
        (make_numbered_words(0, 120), "unpunctuated"),
        ("a line of wrapped prose that breaks off in the", None),
        ("Yes.", None),
        ("It costs $5 & tax!", None),
        ("  ", None),
    ],
    ids=range(11),
)
def test_detects_line_rule_violations(line, rule):
    assert QualityRules().broken_rule(line) == rule


def test_quality_metrics_thresholds_and_edge_cases(spark):
    body = generate_sentence(Random(9), 60)
    menu = "Home | News | Shop"
    repeated_phrase = make_numbered_words(0, 15)
    texts = {
        1: None,
        2: "é#\xa0x\x0b<y>\n \n \né#\xa0x\x0b<y>",
        3: make_numbered_words(0, 19) + ".",
        4: make_numbered_words(0, 20) + ".",
        5: f"{repeated_phrase} {make_numbered_words(100, 70)}. {repeated_phrase}",
        6: f"{repeated_phrase} {make_numbered_words(100, 69)}. {repeated_phrase}",
        7: "x " * 9,
        8: f"{menu}\n{body}\n\nNext page",
        9: "\n".join(
            [body, *(f"{number} | {number}a | {number}b" for number in range(60))]
        ),
        10: make_numbered_words(0, 100_000) + ".",
    }
    docs_df = make_documents_df(
        spark, [*texts.items(), (4, texts[4]), (None, "")]
    ).withColumn("kept", F.lit("mine"))
    rows = dicts(evaluate_quality(docs_df))
    rows_by_id = {row["doc_id"]: row for row in rows}
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert len(rows) == 12
    assert [
        [rows_by_id[doc_id][name] for name in metric_columns] for doc_id in (1, 2, 7)
    ] == [
        [0, 0, 0, 0, 0],
        [4, 14, 6, 1, 0],
        [9, 9, 0, 0, 9],
    ]
    assert {doc_id for doc_id, row in rows_by_id.items() if row["kept"]} == {
        4,
        5,
        8,
        10,
    }
    assert [
        (rows_by_id[doc_id]["rejected_for"], rows_by_id[doc_id]["base_failed"])
        for doc_id in (3, 6, 9)
    ] == [
        ("too_short", True),
        ("repetitive", True),
        ("lost_text", False),
    ]
    assert rows_by_id[8]["clean_text"] == body + "\n"
    assert rows_by_id[8]["removed_lines"] == [
        {"line": 0, "rule": "navigation"},
        {"line": 3, "rule": "unpunctuated"},
    ]
    assert evaluate_quality(docs_df.limit(0)).collect() == []


def test_quality_verdicts_query_agrees_with_labels(spark, sample_dir):
    verdicts = {
        row["doc_id"]: row for row in dicts(queries.quality_verdicts(spark, sample_dir))
    }
    labeled_verdicts = [
        (verdicts[label["doc_id"]], label["quality"])
        for label in read_input_rows(sample_dir, "labels")
    ]
    for quality in (0, 1):
        matches = [
            row["kept"] == quality
            for row, label in labeled_verdicts
            if label == quality and not row["base_failed"]
        ]
        assert sum(matches) >= 0.97 * len(matches) > 0
