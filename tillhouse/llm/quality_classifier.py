"""Model-based quality scoring: a conditional random field scores each line, and scores are weighted by line length."""

import string
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col

from tillhouse.llm.arrays import (
    to_list_array,
    from_list_array,
    sizes_to_offsets,
    get_parent_indices,
    sum_segments,
)
from tillhouse.llm.batches import map_texts
from tillhouse.llm.line_crf import ChainLayout, LineCrf, fit_crf
from tillhouse.llm.quality_rules import UTF8_CONTINUATION_BYTES, REPEAT_WORDS, SYMBOLS
from tillhouse.llm.rows import bounded_sample, draw
from tillhouse.llm.words import WordBatch
from tillhouse.operators.dedup import get_first_records
from tillhouse.storage import ScratchDirectory

MAX_TRAINING_DOCS = 5_000
MAX_TRAINING_LINES = 40

# The fraction of a line's characters in each of these classes is a feature.
CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    SYMBOLS,
    b".,;:",
    b"!?",
    b"()[]{}/\\=_+@^~",
)
FEATURE_COUNT = len(CHARACTER_CLASSES) + 9


def train_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LineCrf:
    """Fit a CRF on a sample of up to ``max_docs`` labelled documents, using up to ``max_lines`` consecutive lines each.

    ``labels_df`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other values and documents with conflicting
    labels are ignored. Lines inherit their document's label, and documents are concatenated in pairs so that the
    model also sees quality transitions within a text. With no labels, the model scores every line 0.5.
    """
    texts_df = docs.select("doc_id", "text")
    mean_labels_df = (
        labels_df.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels_df = mean_labels_df.filter(col("quality").isin(0, 1)).join(
        texts_df.select("doc_id").distinct(), "doc_id", "left_semi"
    )

    def extract_features(batch: list[bytes]) -> dict:
        lines = LineBatch(batch)
        doc_features = np.split(lines.features(), sizes_to_offsets(lines.counts)[1:-1])
        starts = [
            len(text) % max(len(matrix) - max_lines + 1, 1)
            for text, matrix in zip(batch, doc_features)
        ]
        return {
            "features": [
                matrix[start : start + max_lines].ravel()
                for matrix, start in zip(doc_features, starts)
            ]
        }

    with ScratchDirectory(docs.sparkSession) as scratch:
        sampled_df = texts_df.join(
            broadcast(
                bounded_sample(scratch.store(valid_labels_df), max_docs, "doc_id")
            ),
            "doc_id",
        )
        features_df = map_texts(
            sampled_df,
            extract_features,
            "features array<double>",
            keep=["doc_id", "quality"],
        )
        sample = (
            get_first_records(features_df, ["doc_id"], ["features"])
            .withColumn("turn", draw("doc_id"))
            .toArrow()
        )

    sample = sample.sort_by("turn")
    features, offsets = from_list_array(sample["features"])
    line_counts = np.diff(offsets) // FEATURE_COUNT
    paired_chains = ChainLayout(
        np.bincount(np.arange(len(line_counts)) // 2, line_counts).astype(int)
    )
    return fit_crf(
        features.reshape(-1, FEATURE_COUNT),
        np.repeat(np.asarray(sample["quality"]), line_counts),
        paired_chains,
    )


def score_quality(docs: DataFrame, model: LineCrf) -> DataFrame:
    """Return each row's ``doc_id``, ``line_scores`` and ``score``, the mean line score weighted by character count.

    A line's score is the probability that it is good, given the whole text; blank lines are not scored.
    A null or blank text scores 0. Scores depend only on the text, and no shuffle is required.
    """

    def score_batch(texts: list[bytes]) -> dict:
        lines = LineBatch(texts)
        good_probs = model.good_probabilities(
            lines.features(), ChainLayout(lines.counts)
        )
        doc_indices = get_parent_indices(lines.counts)
        good_chars, total_chars = (
            np.bincount(doc_indices, weights, len(texts))
            for weights in (good_probs * lines.chars, lines.chars)
        )
        return {
            "score": np.round(good_chars / np.maximum(total_chars, 1), 9),
            "line_scores": to_list_array(
                good_probs.astype(np.float32), sizes_to_offsets(lines.counts)
            ),
        }

    return map_texts(
        docs, score_batch, "score double, line_scores array<float>", slice_bytes=2**19
    )


class LineBatch:
    """The non-blank lines of a batch of texts, flattened into one sequence."""

    def __init__(self, texts: list[bytes]) -> None:
        self._texts = texts
        self._by_text = [
            [line for line in map(bytes.strip, text.split(b"\n")) if line]
            for text in texts
        ]
        self._lines = [line for lines in self._by_text for line in lines]
        self.counts = np.array([len(lines) for lines in self._by_text])
        self.chars = np.array(
            [
                len(line.translate(None, UTF8_CONTINUATION_BYTES))
                for line in self._lines
            ],
            int,
        )

    def features(self) -> np.ndarray:
        """Return one feature row per line: log sizes, character and word ratios, and structural flags."""
        words = WordBatch(self._texts)
        word_counts = np.array([len(line.split()) for line in self._lines], int)

        def average_by_line(values: np.ndarray) -> np.ndarray:
            return sum_segments(values, sizes_to_offsets(word_counts)) / word_counts

        log_sizes = [
            np.log(values)
            for values in (self.chars, word_counts, average_by_line(words.sizes))
        ]
        ratios = [
            *(self._character_counts().T / self.chars),
            *map(
                average_by_line,
                (words.sizes <= 3, words.in_repeats(REPEAT_WORDS), words.doubled()),
            ),
        ]
        flags = [
            [line[:1].isupper() for line in self._lines],
            [line.endswith((b".", b"?", b'"')) for line in self._lines],
            [
                counts[line] > 1
                for lines, counts in zip(self._by_text, map(Counter, self._by_text))
                for line in lines
            ],
        ]
        return np.column_stack([*log_sizes, *ratios, *flags])

    def _character_counts(self) -> np.ndarray:
        ignored_bytes = bytes(range(256)).translate(None, b"".join(CHARACTER_CLASSES))
        filtered_lines = [line.translate(None, ignored_bytes) for line in self._lines]
        counts = [
            [
                len(line) - len(line.translate(None, char_class))
                for char_class in CHARACTER_CLASSES
            ]
            for line in filtered_lines
        ]
        return np.array(counts).reshape(-1, len(CHARACTER_CLASSES))
