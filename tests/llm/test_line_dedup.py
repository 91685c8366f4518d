from random import Random

import pytest
from pyspark.sql import functions as F

from alertworth.llm import queries
from alertworth.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import make_documents_df
from tests.support import get_executed_plan, read_input_rows, collect_sorted_rows


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int = 3, min_bytes: int = 200
) -> list[tuple]:
    """Deduplicate by comparing every run of non-blank lines, of any length, with all runs that start earlier."""
    seen_runs, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:end])
                if run in seen_runs and (
                    len(run) >= min_lines or len("".join(run).encode()) >= min_bytes
                ):
                    removed_indices.update(
                        range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
                    )
                seen_runs.add(run)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                sorted(removed_indices),
            )
        )
    return results


@pytest.mark.parametrize("min_lines, min_bytes", [(1, 200), (4, 12)])
def test_winnowing_finds_every_repeated_run(
    spark, as_on_a_cluster, min_lines, min_bytes
):
    rng = Random(min_lines)
    lines = ["hot"] * 8 + [
        " hot\r",
        "",
        "é" * 5,
        "a long enough line",
        *"abcdefghijklmn",
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 25))))
        for doc_id in rng.sample(range(999), 150)
    ]
    deduped_df = remove_repeated_lines(
        make_documents_df(spark, rows), min_lines, min_bytes
    )
    assert collect_sorted_rows(deduped_df) == brute_force_line_dedup(
        rows, min_lines, min_bytes
    )


def test_keeps_short_duplicate_runs_and_handles_edge_cases(spark):
    long_text = "\n".join(map(str, range(20_000)))
    rows = [
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nx"),
        (3, "y\na\n\nb\nc\n\nz"),
        (4, None),
        (5, ""),
        (6, long_text),
        (7, long_text + "\nend"),
        (None, "a\nb\nc"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"removed_lines": F.lit("x"), "first": F.lit(0)}
    )
    assert collect_sorted_rows(remove_repeated_lines(docs_df), "doc_id text") == [
        (None, "a\nb\nc"),
        *rows[:3],
        (3, "y\n\nz"),
        *rows[4:7],
        (7, "end"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_repeated_lines_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(small_dir, "documents")
    ]
    deduped_df = queries.repeated_lines(spark, small_dir)
    assert collect_sorted_rows(
        deduped_df, "doc_id text removed_lines"
    ) == brute_force_line_dedup(rows, min_lines=1)


def test_repeated_lines_query_keeps_only_first_occurrence_of_short_lines(
    spark, tmp_path
):
    # The pages and footer are synthetic test data.
    rows = [(doc_id, f"Story {doc_id}\nThanks for reading.") for doc_id in range(40)]
    make_documents_df(spark, [*rows, (40, "Twice\n\nOnce\nTwice")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        queries.repeated_lines(spark, str(tmp_path)), "doc_id text removed_lines"
    ) == [
        (*rows[0], []),
        *((doc_id, f"Story {doc_id}", [1]) for doc_id in range(1, 40)),
        (40, "Twice\n\nOnce", [3]),
    ]


def test_plan_uses_shuffled_hash_join_without_broadcast_or_sort(spark):
    plan = get_executed_plan(
        remove_repeated_lines(
            make_documents_df(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\nd")])
        )
    )
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan and "Sort" not in plan
