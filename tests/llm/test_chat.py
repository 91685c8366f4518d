"""Tests for chat formatting and windowing. All conversations are synthetic."""

from random import Random

from pyspark.sql import functions as F

from alertworth.llm.chat import WindowBudget, format_chats, parse_windows
from alertworth.sources.tables import create_local_dataframe
from tests.support import dicts, get_executed_plan, collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def count_x(text):
    return F.regexp_count(text, F.lit("X"))


def test_later_windows_keep_system_turn_and_mask_repeated_turns(spark):
    turn_sizes = [
        ("system", 2),
        ("user", 3),
        ("assistant", 3),
        ("user", 3),
        ("assistant", 2),
        ("user", 20),
    ]
    rows = [(1, turn, role, "X" * size) for turn, (role, size) in enumerate(turn_sizes)]
    budget = WindowBudget(tokens=10, history_tokens=3, count_tokens=count_x)
    windows_df = parse_windows(
        format_chats(create_local_dataframe(spark, rows, TURNS_SCHEMA), budget)
    )
    assert collect_sorted_rows(
        windows_df, "first_turn n_tokens repeated_turns loss_texts over_budget"
    ) == [
        (0, 8, 0, ["XXX"], False),
        (3, 10, 2, ["XX"], False),
        (5, 22, 1, [], True),
    ]
    assert collect_sorted_rows(windows_df, "first_turn text")[1][1] == (
        "<turn>system<text>XX</turn>\n<turn>assistant<text>XXX</turn>\n"
        "<turn>user<text>XXX</turn>\n<turn>assistant<text>XX</turn>\n"
    )
    assert "Python" not in get_executed_plan(windows_df)


def test_turns_round_trip_exactly_once_and_windows_respect_budget(
    spark, as_on_a_cluster
):
    rng = Random(4)
    fragments = [
        "<turn>",
        "</turn>\n",
        "<text>",
        "<\\turn>",
        "<\\\\/turn>",
        "<",
        "\\",
        "turn>",
        "$1",
        "🙂",
        "\n",
        " ok ",
    ]

    def generate_turn() -> tuple[str, str]:
        role = rng.choice(["user", "assistant", "assistant", "system", "<text>"])
        return role, "".join(rng.choices(fragments, k=rng.choice([0, 2, 9, 30])))

    conversations = {
        conv_id: [generate_turn() for _ in range(rng.randint(1, 12))]
        for conv_id in range(40)
    }
    conversations[40] = [
        ("system", "Be brief."),
        *(generate_turn() for _ in range(400)),
    ]
    conversations[41] = [
        ("system", "s" * 900),
        ("assistant", "y" * 200_000),
        generate_turn(),
    ]
    rows = [
        (conv_id, 7 * index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    budget = WindowBudget(
        tokens=400, history_tokens=120, history_turns=2, count_tokens=F.length
    )
    windows = dicts(
        parse_windows(
            format_chats(
                create_local_dataframe(
                    spark, rng.sample(rows, len(rows)), TURNS_SCHEMA
                ),
                budget,
            )
        )
    )

    for conv_id, turns in conversations.items():
        conv_windows = sorted(
            (window for window in windows if window["conv_id"] == conv_id),
            key=lambda w: w["first_turn"],
        )
        assert [
            (turn["role"], turn["text"])
            for window in conv_windows
            for turn in window["new_turns"]
        ] == turns
        expected_loss_texts = [text for role, text in turns if role == "assistant"]
        assert [
            text for window in conv_windows for text in window["loss_texts"]
        ] == expected_loss_texts
        has_system = turns[0][0] == "system"
        for window in conv_windows:
            assert (
                window["n_tokens"] == len(window["text"])
                and window["repeated_turns"] <= 2 + has_system
            )
            assert len(window["text"]) <= 400 or (
                len(window["new_turns"]),
                window["over_budget"],
            ) == (1, True)
            assert window["text"].startswith("<turn>system<text>") or not has_system


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (1, 2, "assistant", "twice"),
        (1, 2, "assistant", "twice"),
        (None, 0, "assistant", None),
    ]
    turns_df = create_local_dataframe(spark, rows, TURNS_SCHEMA).withColumns(
        {"span": F.lit("x"), "position": F.lit(9)}
    )
    null_id_window, first_conv_window = collect_sorted_rows(
        parse_windows(format_chats(turns_df)), "conv_id new_turns loss_texts"
    )
    assert null_id_window == (None, [{"role": "assistant", "text": ""}], [""])
    assert [turn["text"] for turn in first_conv_window[1]] == [
        "a",
        "b",
        "",
        "twice",
        "twice",
        "last",
    ]
    assert first_conv_window[2] == ["twice", "twice"]


def test_empty_input_returns_no_rows(spark):
    assert format_chats(create_local_dataframe(spark, [], TURNS_SCHEMA)).collect() == []
