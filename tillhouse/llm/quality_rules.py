"""Rule-based quality filtering as a cascade that short-circuits at the first rule to reject a text.

A sample is profiled for the cost of each metric and the texts each rule rejects. The rules then run in
the order that rejects the most texts per second. The order affects the run time and which rule a
rejection is attributed to, but never whether a text is kept.
"""

import string
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from tillhouse.llm.arrays import sum_segments
from tillhouse.llm.batches import is_arrow_compatible, map_texts
from tillhouse.llm.rows import (
    bounded_sample,
    join_findings,
    row_key,
    unpack_row,
    pack_row,
)
from tillhouse.llm.words import WHITE_SPACE, WordBatch
from tillhouse.storage import materialize

SAMPLE_ROWS = 2_000
REPEAT_WORDS = 5
# Characters that are frequent in markup, menus and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"
# In UTF-8, bytes above this range are the lead bytes of non-ASCII characters.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))

Metric = Callable[[list[bytes]], Sequence[int]]


def _make_char_counter(included_bytes: bytes) -> Metric:
    excluded_bytes = bytes(range(256)).translate(None, included_bytes)
    return lambda texts: [len(text.translate(None, excluded_bytes)) for text in texts]


def _make_word_counter(mask_fn: Callable[[WordBatch], np.ndarray]) -> Metric:
    def count_words(texts: list[bytes]) -> np.ndarray:
        words = WordBatch(texts)
        return sum_segments(mask_fn(words), words.offsets)

    return count_words


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


# Words are split on ASCII whitespace and compared verbatim. Any non-ASCII character counts as a letter.
METRICS: dict[str, Metric] = {
    "n_words": lambda texts: [len(text.split()) for text in texts],
    "word_chars": _make_char_counter(
        bytes(range(256)).translate(None, WHITE_SPACE + UTF8_CONTINUATION_BYTES)
    ),
    "n_symbols": _make_char_counter(SYMBOLS),
    "n_letters": _make_char_counter(LETTERS),
    "n_capitals": _make_char_counter(string.ascii_uppercase.encode()),
    "n_lines": lambda texts: [
        sum(1 for line in text.split(b"\n") if line.strip()) for text in texts
    ],
    "n_dup_lines": lambda texts: [_count_duplicate_lines(text) for text in texts],
    "n_repeat_words": _make_word_counter(lambda words: words.in_repeats(REPEAT_WORDS)),
    "n_doubled_words": _make_word_counter(WordBatch.doubled),
}


class LazyMetrics:
    """Cached metrics for a batch of texts, computed on demand for only the requested rows."""

    def __init__(self, texts: list[bytes]) -> None:
        self._texts = texts
        self._values = {name: np.full(len(texts), -1) for name in METRICS}

    def of(self, name: str, indices: np.ndarray) -> np.ndarray:
        values = self._values[name]
        missing = indices[values[indices] < 0]
        if len(missing):
            values[missing] = METRICS[name]([self._texts[i] for i in missing])
        return values[indices]


@dataclass(frozen=True)
class Rule:
    """A threshold rule that rejects a text whose ``measure`` is below ``least`` or above ``most``.

    If ``percent_of`` is set, the thresholds are percentages of that metric.
    """

    name: str
    measure: str
    least: float = 0
    most: float | None = None
    percent_of: str | None = None

    @property
    def measures(self) -> set[str]:
        return {self.measure, self.percent_of} - {None}

    def rejects(self, metrics: LazyMetrics, indices: np.ndarray) -> np.ndarray:
        value = 100 * metrics.of(self.measure, indices)
        denominator = metrics.of(self.percent_of, indices) if self.percent_of else 100
        too_low = value < self.least * denominator
        return (
            too_low
            if self.most is None
            else too_low | (value > self.most * denominator)
        )


TOO_SHORT = Rule("too_short", "n_words", least=10)
REPETITIVE = Rule("repetitive", "n_repeat_words", most=20, percent_of="n_words")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("many_symbols", "n_symbols", most=25, percent_of="n_words"),
    Rule("odd_word_length", "word_chars", least=200, most=2_000, percent_of="n_words"),
    Rule("few_letters", "n_letters", least=40, percent_of="word_chars"),
    Rule("shouting", "n_capitals", most=60, percent_of="n_letters"),
    Rule("duplicate_lines", "n_dup_lines", most=50, percent_of="n_lines"),
    Rule("stuttering", "n_doubled_words", most=35, percent_of="n_words"),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Profile ``rules`` on at most ``sample_rows`` documents and order them by rejections per unit cost."""
    metric_names = sorted(set().union(*[rule.measures for rule in rules]))

    def profile_batch(texts: list[bytes]) -> dict:
        metrics = LazyMetrics(texts)
        indices = np.arange(len(texts))
        seconds = []
        for name in metric_names:
            start_time = time.thread_time()
            metrics.of(name, indices)
            seconds.append((time.thread_time() - start_time) / len(texts))
        rejected = np.array([rule.rejects(metrics, indices) for rule in rules]).reshape(
            len(rules), len(texts)
        )
        return {"rejected": rejected.T.tolist(), "seconds": [seconds] * len(texts)}

    sample = bounded_sample(docs.select("doc_id", "text"), sample_rows, "doc_id")
    profiles = map_texts(
        sample, profile_batch, "rejected array<boolean>, seconds array<double>", keep=()
    ).collect()
    if not profiles:
        return list(rules)
    costs = dict(zip(metric_names, np.mean([row.seconds for row in profiles], axis=0)))
    return order_rules(rules, np.array([row.rejected for row in profiles]), costs)


def order_rules(
    rules: Sequence[Rule], rejected: np.ndarray, costs: Mapping[str, float]
) -> list[Rule]:
    """Order rules greedily, given the ``rejected`` matrix (texts by rules) and the per-metric ``costs``.

    Each step picks the rule that rejects the most remaining texts per unit cost, counting only metrics
    not yet computed. Ties are broken by lower cost, then by input order.
    """
    pending = dict(zip(rules, rejected.T))
    ordered_rules = []
    remaining, computed_metrics = np.ones(len(rejected), bool), set()

    def score_rule(rule: Rule) -> tuple[float, float]:
        cost = sum(costs[name] for name in rule.measures - computed_metrics)
        return np.count_nonzero(pending[rule] & remaining) / max(cost, 1e-12), -cost

    while pending:
        best_rule = max(pending, key=score_rule)
        remaining &= ~pending.pop(best_rule)
        computed_metrics |= best_rule.measures
        ordered_rules.append(best_rule)
    return ordered_rules


def apply_cascade(
    docs: DataFrame,
    cascade: Sequence[Rule],
    report: Sequence[str] = (),
    keep: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, the ``report`` metrics, ``kept`` and the ``rejected_by`` rule for every row.

    Each row is evaluated independently on its full text, without a shuffle. Null text is treated as empty.
    """

    def evaluate_batch(texts: list[bytes]) -> dict:
        metrics = LazyMetrics(texts)
        indices = np.arange(len(texts))
        remaining = indices
        rejected_by = np.full(len(texts), None)
        for rule in cascade:
            rejected = rule.rejects(metrics, remaining)
            rejected_by[remaining[rejected]] = rule.name
            remaining = remaining[~rejected]
        verdicts = {"kept": np.isin(indices, remaining), "rejected_by": rejected_by}
        return {name: metrics.of(name, indices) for name in report} | verdicts

    schema = ", ".join(
        [*(f"{name} bigint" for name in report), "kept boolean", "rejected_by string"]
    )
    return map_texts(docs, evaluate_batch, schema, keep)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that pass all ``rules``, unchanged.

    If the schema is Arrow-compatible, full rows pass through the cascade without a shuffle. Otherwise
    the rejected rows are removed with an anti join.
    """
    cascade = plan_cascade(docs, rules, sample_rows)
    if is_arrow_compatible(docs.schema):
        return unpack_row(
            apply_cascade(docs, cascade, keep=[pack_row(docs)]).filter("kept")
        )
    rejected = apply_cascade(docs, cascade, keep=[row_key(docs).alias("key")]).filter(
        "NOT kept"
    )
    return unpack_row(
        join_findings(
            docs,
            row_key(docs),
            materialize(rejected.select("key").distinct()),
            "left_anti",
        )
    )
