"""Format conversations as bounded-length training windows with a loss mask, using only Spark SQL.

Each turn is rendered as `<turn>role<text>text</turn>` followed by a newline. If a role or text contains
one of these markers, with any number of backslashes after its `<`, it is escaped with one more backslash.
Nothing else is changed, so unescaped markers always come from the template and every text round-trips.

Windows are planned from token counts alone using distributed prefix sums, and the texts are joined
in at the end. Turns are only ever collected per window, never per conversation.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertworth.functions.numbers import or_zero
from alertworth.llm.runtime import materialize
from alertworth.operators.joins import lookup_join, union_by_name
from alertworth.operators.ordered import RangePartitionedRows
from alertworth.session import configure_session

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_MARKER_TAIL = r"(\\*+(?:/?turn|text)>)"
_SPAN_KEYS = ["conversation", "span"]


def rough_token_count(text: Column) -> Column:
    """Estimate the token count: one per four letters or digits of a word, and one per other non-whitespace character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]{1,4}|\S"))


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's token count and on the conversation history it may repeat as context."""

    tokens: int = 2048
    history_tokens: int = 512
    history_turns: int = 4
    count_tokens: Callable[[Column], Column] = rough_token_count

    def __post_init__(self) -> None:
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError(
                "the history must not be negative, and must be smaller than the window"
            )


def format_chats(
    conversations: DataFrame, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one row per training window.

    Each turn is new in exactly one window. Later windows start by repeating the initial system turn,
    if any, and the most recent turns that fit. Returns `conv_id`, `first_turn` (the zero-based index of
    the first new turn), `text`, `n_tokens`, `repeated_turns` and `loss_spans` (the `start` and `length`,
    in code points, of each new assistant text). Turns are never truncated; one that cannot fit gets a
    window marked `over_budget`.

    Null roles and texts are treated as empty, null turn numbers sort last, and rows with a null
    `conv_id` form one conversation. Rows that share a turn number are all kept, including duplicates,
    and ordered deterministically by role and text. Other columns are dropped, and empty input gives
    an empty result.
    """
    configure_session(conversations.sparkSession)
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_key = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        role.alias("role"),
        F.left(text, F.lit(16)).alias("opening"),
        F.xxhash64(text).alias("hash"),
    )
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        turn_key.alias("turn_key"),
        F.concat(
            F.lit(TURN_START),
            escape(role),
            F.lit(TEXT_START),
            escape(text),
            F.lit(TURN_END),
        ).alias("rendered"),
    )
    token_count = F.greatest(budget.count_tokens(F.col("rendered")), F.lit(1)).cast(
        "long"
    )
    window_turns = _plan_windows(
        turns.select("conversation", "turn_key", token_count.alias("tokens")), budget
    )
    return _render_windows(
        lookup_join(
            window_turns, turns.distinct(), ["conversation", "turn_key"], "inner"
        ),
        budget,
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<" + _MARKER_TAIL, r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\" + _MARKER_TAIL, "<$1")


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding `new_turns` (role and text) and `loss_texts` (the text of each loss span)."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), TEXT_START)
        return F.struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    new_turns = F.filter(
        F.split("text", TURN_END),
        lambda turn, index: (turn != "") & (index >= F.col("repeated_turns")),
    )
    loss_texts = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr("text", span["start"] + 1, span["length"])),
    )
    return windows.withColumns(
        {"new_turns": F.transform(new_turns, parse_turn), "loss_texts": loss_texts}
    )


def _plan_windows(turn_sizes: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per turn per window (`span`), with the turn's `position` and a `repeated` flag.

    A sliding window, sized to the token budget left after the system turn, advances with a stride that
    reserves space for history. Each turn is new at the first step whose window covers its end. If the
    turn starts before that window, it gets its own span between the two steps.
    """
    prefix_sums = {"position": F.lit(1), "start": "tokens"}
    indexed_turns = materialize(
        RangePartitionedRows.of(turn_sizes, ["conversation"], ["turn_key"])
        .look_back(prefix_sums)
        .rows
    )
    is_system = (F.col("position") == 0) & (F.col("turn_key.role") == "system")
    system_turns = indexed_turns.where(is_system).select(
        "conversation", F.col("tokens").alias("system_tokens")
    )

    system_tokens = or_zero("system_tokens")
    window_size = F.greatest(budget.tokens - system_tokens, F.lit(1))
    stride = F.greatest(window_size - budget.history_tokens, F.ceil(window_size / 2))
    start_offset = F.col("start") - system_tokens
    step = F.greatest(
        F.ceil((start_offset + F.col("tokens") - window_size) / stride), F.lit(0)
    )
    span_id = 2 * step - ((step > 0) & (start_offset < step * stride)).cast("long")
    new_turns = lookup_join(indexed_turns, system_turns, "conversation").withColumns(
        {"span": span_id, "repeated": F.lit(False)}
    )

    spans = new_turns.groupBy(*_SPAN_KEYS, "system_tokens").agg(
        F.min("position").alias("first"),
        F.min("start").alias("first_start"),
        F.sum("tokens").alias("new_tokens"),
    )
    first_position = F.col("first")
    candidate_positions = F.array_union(
        F.array(F.lit(0).cast("long")),
        F.sequence(first_position - budget.history_turns, first_position),
    )
    history_positions = F.filter(
        candidate_positions, lambda position: position.between(0, first_position - 1)
    )
    history_budget = F.least(
        F.lit(budget.history_tokens),
        budget.tokens - system_tokens - F.col("new_tokens"),
    )
    is_recent = first_position - F.col("position") <= budget.history_turns
    fits_budget = F.col("first_start") - F.col("start") <= history_budget
    history_candidates = lookup_join(
        spans.withColumn("position", F.explode(history_positions)),
        indexed_turns,
        ["conversation", "position"],
        "inner",
    )
    repeated_turns = history_candidates.where(
        is_system | (is_recent & fits_budget)
    ).withColumn("repeated", F.lit(True))
    return union_by_name(
        *(
            df.select(*_SPAN_KEYS, "turn_key", "position", "tokens", "repeated")
            for df in (new_turns, repeated_turns)
        )
    )


def _render_windows(window_turns: DataFrame, budget: WindowBudget) -> DataFrame:
    rendered = F.col("rendered")
    is_new = ~F.col("repeated")
    turn_offset = F.sum(F.length(rendered)).over(
        Window.partitionBy(*_SPAN_KEYS).orderBy("position")
    ) - F.length(rendered)
    header_length = F.instr(rendered, TEXT_START) + len(TEXT_START) - 1
    text_length = F.length(rendered) - header_length - len(TURN_END)
    loss_span = F.struct(
        (turn_offset + header_length).cast("int").alias("start"),
        text_length.alias("length"),
    )
    turns_with_loss = window_turns.withColumn(
        "loss", F.when(is_new & (F.col("turn_key.role") == "assistant"), loss_span)
    )
    windows = turns_with_loss.groupBy(*_SPAN_KEYS).agg(
        F.min(F.when(is_new, F.col("position"))).alias("first_turn"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("position", "rendered")))["rendered"],
            "",
        ).alias("text"),
        F.sum("tokens").alias("n_tokens"),
        F.count_if("repeated").alias("repeated_turns"),
        F.sort_array(F.collect_list("loss")).alias("loss_spans"),
        (F.sum("tokens") > budget.tokens).alias("over_budget"),
    )
    return windows.select("conversation.conv_id", "*").drop(*_SPAN_KEYS)
