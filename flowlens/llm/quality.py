"""Text quality rules as a short-circuit cascade, the cheapest way to reject first."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.texts import read_documents, with_text_columns

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\r\x0b\f"
CAPITALS = bytes(range(65, 91))


class TextMeasures:
    """Figures of one text, each computed when first asked for.  A null text has no words."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode("utf-8", "surrogatepass")

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of characters other than ASCII white space."""
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - (len(self.raw) - len(self.raw.translate(None, SPACE)))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def n_capitals(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, CAPITALS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line.strip(SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of three that occur twice or more in the text."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:], strict=False))
        if len(set(windows)) == len(windows):
            return 0
        seen, covered, reached = Counter(windows), 0, 0
        for start, window in enumerate(windows):
            if seen[window] > 1:
                covered += start + 3 - max(start, reached)
                reached = start + 3
        return covered


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a text."""

    name: str
    rejects: Callable[[TextMeasures], bool]


#: Too little text, or mostly the same phrases again.
BASE_RULES = (
    Rule("few words", lambda t: t.n_words < 50),
    Rule("repeated phrases", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
#: Signs of markup, tables, shouting and boilerplate.
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: t.n_symbols > 0.2 * t.n_words),
    Rule("capitals", lambda t: t.n_capitals > 0.3 * t.word_chars),
    Rule("exclamations", lambda t: t.raw.count(b"!") > 0.2 * t.n_words),
    Rule("repeated lines", lambda t: 2 * t.n_dup_lines > len(t.lines)),
    Rule("word length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 500) -> list[Rule]:
    """``rules`` with the most rejections per second first, as measured on the first ``sample_rows`` texts.

    Each rule is timed alone, on a text not measured before.  Only these figures reach the caller, never
    a text, and Spark reads no more partitions than they need.  The order decides how fast a text is
    judged, not how.
    """
    def profile(texts):
        figures = []
        for text in texts:
            row = []
            for rule in rules:
                began = time.perf_counter_ns()
                rejected = rule.rejects(TextMeasures(text))
                row += [time.perf_counter_ns() - began, int(rejected)]
            figures.append(row)
        return [figures]

    rows = with_text_columns(docs, profile, "figures array<long>", text, carry=[]).limit(sample_rows).collect()
    gain = [sum(r[0][2 * k + 1] for r in rows) / (1 + sum(r[0][2 * k] for r in rows)) for k in range(len(rules))]
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain[k])]


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = (), text: str = "text",
                carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``kept`` and ``rejected_by``, the first rule of the cascade that rejects the text.

    ``measures`` names figures of ``TextMeasures`` to report as long columns; the cascade itself computes
    only what it needs to reach a verdict.  A null or empty text counts as no words.  Input columns
    with the names of new ones are replaced; ``carry`` lists those to keep (default: all).
    """
    ordered = order_rules(docs, rules, text)

    def judge(texts):
        columns: list[list] = [[] for _ in range(2 + len(measures))]
        for text in texts:
            measured = TextMeasures(text)
            reason = next((rule.name for rule in ordered if rule.rejects(measured)), None)
            for column, value in zip(columns, (reason is None, reason, *(getattr(measured, m) for m in measures)), strict=True):
                column.append(value)
        return columns

    return with_text_columns(docs, judge, ", ".join(["kept boolean", "rejected_by string", *(f"{m} long" for m in measures)]), text, carry)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document.

    One row per document: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 50 words, or more than half of them in repeated phrases) and kept.
    """
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = apply_rules(read_documents(spark, data_dir), measures=measures, carry=["doc_id"])
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *measures, base_failed.alias("base_failed"), "kept")
