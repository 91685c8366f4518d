"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Words are delimited by ASCII whitespace. Each document is evaluated independently, so no shuffle is needed.
"""

from __future__ import annotations

import operator
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from alertworth.llm.runtime import text_bytes, with_udf_columns

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_MARK = re.compile(r"[.!?:;…。！？؟।]")
_MENU_SEPARATORS = ("|", "·", "•", "›", " » ", " > ", " / ")
# Lowercase phrases typical of site notices and page controls.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    removed_lines array<struct<line: int, rule: string>>, lost_share double, clean_text string,
    rejected_for string, kept boolean
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. The `*_share` fields are fractions between 0 and 1."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.4
    fragment_words: int = 6
    run_on_words: int = 120
    max_symbol_share: float = 0.1
    max_words_per_menu_item: int = 4
    max_notice_words: int = 30
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def broken_rule(self, line: str) -> str | None:
        """Return the name of the first rule the line violates, or None. Blank lines always pass."""
        data = line.encode()
        n_words = len(words := data.split())
        if not n_words:
            return None
        n_separators = sum(map(line.count, _MENU_SEPARATORS))
        if (
            n_separators >= 2
            and n_words - n_separators
            <= self.max_words_per_menu_item * (n_separators + 1)
        ):
            return "navigation"
        if n_words <= self.max_notice_words and any(
            map(line.lower().__contains__, self.phrases)
        ):
            return "boilerplate"
        if _count_characters(data, _SYMBOLS) > max(
            2, self.max_symbol_share * len(line)
        ):
            return "symbols"
        if line.count("!") > max(3, n_words / 2):
            return "exclamations"
        if sum(map(operator.eq, words, words[1:])) > max(3, n_words / 2):
            return "stutter"
        # Medium-length lines are exempt: they may be hard-wrapped prose, which can break mid-sentence.
        if (
            not self.fragment_words < n_words < self.run_on_words
            and not _SENTENCE_MARK.search(line)
        ):
            return "unpunctuated"
        return None

    def judge(self, data: bytes) -> tuple:
        """Evaluate one document and return its values in `_VERDICT_SCHEMA` order."""
        text = data.decode(errors="replace")
        words = data.split()
        nonblank_lines = [line for line in data.split(b"\n") if line.strip()]
        n_repeat_words = _count_repeated_words(words, self.repeat_window)
        too_short = len(words) < self.min_words
        repetitive = 100 * n_repeat_words > self.max_repeat_percent * len(words)

        lines = text.split("\n")
        violations = list(map(self.broken_rule, lines))
        removed_lines = [
            (line_no, rule) for line_no, rule in enumerate(violations) if rule
        ]
        lost_share = sum(len(lines[line_no]) for line_no, _ in removed_lines) / max(
            1, sum(map(len, lines))
        )
        checks = {
            "too_short": too_short,
            "repetitive": repetitive,
            "lost_text": lost_share > self.max_lost_share,
        }
        rejection_reason = next(
            (reason for reason, failed in checks.items() if failed), None
        )
        return (
            len(words),
            len(text) - _count_characters(data, _WHITE_SPACE),
            _count_characters(data, _SYMBOLS),
            len(nonblank_lines) - len(set(nonblank_lines)),
            n_repeat_words,
            too_short or repetitive,
            removed_lines,
            lost_share,
            "\n".join(line for line, rule in zip(lines, violations) if not rule),
            rejection_reason,
            rejection_reason is None,
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each unfiltered `text`, along with its `clean_text` and a `kept` flag.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier one) and `n_repeat_words` (words covered by a repeated n-gram).
    `base_failed` flags text that is too short or repetitive before cleaning. `removed_lines` lists the
    zero-based number and violated rule of each failing line, `lost_share` is the fraction of characters
    removed, and `rejected_for` is `too_short`, `repetitive`, `lost_text` or null.

    Null text is treated as empty and therefore too short. All rows are preserved, including duplicates
    and rows with a null id. Other columns pass through unless an added column has the same name.
    Empty input returns an empty DataFrame.
    """
    return with_udf_columns(docs, rules.judge, _VERDICT_SCHEMA, text_bytes())


def _count_characters(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _count_repeated_words(words: list[bytes], ngram_size: int) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    n_covered = 0
    covered_end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            n_covered += min(ngram_size, start + ngram_size - covered_end)
            covered_end = start + ngram_size
    return n_covered
