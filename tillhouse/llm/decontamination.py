"""Detect benchmark contamination in a corpus with a prefix-filtered set containment join.

Each window of a benchmark item is a set of shingles with offsets. A document span that meets the
containment threshold must contain one of the window's rarest shingles, its *prefix*. Shingle frequencies
are therefore computed over the whole corpus, and documents are joined on the prefixes only. Length and
position filters prune most candidates, and the rest are verified word by word over a window-length span.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased.
"""

import string
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_size,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    zip_with,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions.numbers import null_to_zero
from tillhouse.llm.batches import (
    TEXT_INDEX_COLUMN,
    map_texts,
    broadcast_with_worker_cache,
)
from tillhouse.llm.rows import join_findings, row_key, unpack_row
from tillhouse.llm.words import LOWER_ALPHANUMERIC_TABLE, WordBatch, run_hashes
from tillhouse.operators.joins import join_dimension
from tillhouse.session import configure_session
from tillhouse.storage import ScratchDirectory, materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A Bloom filter drops nearly all corpus shingles before the shuffles. It is capped at 64 MB;
# beyond that, a larger benchmark only lets more false positives through to the join.
FILTER_BITS_PER_SHINGLE = 512
MAX_FILTER_BITS = 2**29

ShingleFilter = Callable[[WordBatch], tuple[np.ndarray, np.ndarray]]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 100,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit`` (words in any matched window) and sorted matching ``items``.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window_words`` consecutive words of
    an item, or the whole item if it is shorter. It matches when at least ``min_percent`` of its shingles occur
    at the same relative offsets, so the default requires an exact match.

    Null texts have zero words. Items with a null ID count towards ``n_hit`` but are not listed, and duplicate
    items are listed once. Duplicate rows each get the same result.
    """
    return _compute_contamination(docs, benchmark, window_words, min_percent).select(
        "key.doc_id", "n_words", "n_hit", "items"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_percent: int = 100,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match and return the rest unchanged."""
    contamination = _compute_contamination(docs, benchmark, window_words, min_percent)
    contaminated_keys = materialize(
        contamination.filter(col("n_hit") > 0).select("key")
    )
    return unpack_row(
        join_findings(docs, row_key(docs), contaminated_keys, "left_anti")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int, min_percent: int
) -> DataFrame:
    if window_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A window needs a word, and the containment must be above 0 and at most 100 percent."
        )
    configure_session(docs.sparkSession)
    with ScratchDirectory(docs.sparkSession) as scratch:
        windows = scratch.store(_build_item_windows(benchmark, window_words))
        shingles = scratch.store(_build_window_shingles(windows))
        widths = [row.width for row in shingles.select("width").distinct().collect()]
        prefixes = scratch.store(
            _select_prefix_shingles(
                shingles,
                _count_shingle_frequencies(
                    docs, _build_shingle_filter(shingles, widths)
                ),
                min_percent,
            )
        )
        probes = scratch.store(
            _build_probe_rows(
                docs, _build_shingle_filter(prefixes, widths), window_words
            )
        )

        matches = _verify_candidates(
            probes.join(prefixes, "shingle"), min_percent
        ).join(windows, "window")
        spans = sort_array(collect_set(struct("start", "end")))
        hits = matches.groupBy("key").agg(
            _count_covered_positions(spans).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("items"),
        )
        doc_stats = join_dimension(
            probes.filter(col("shingle").isNull()).select("key", "n_words"),
            hits,
            "key",
            "left",
        )
        return materialize(
            doc_stats.withColumns(
                {"n_hit": null_to_zero("n_hit"), "items": coalesce("items", array())}
            )
        )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with each window's words joined by single spaces."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    items = with_column_evaluated_once(
        benchmark.select("item_id", "text"), "words", words
    )
    starts = sequence(
        lit(1), greatest(array_size("words") - (window_words - 1), lit(1))
    )
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return (
        items.select("item_id", explode(windows).alias("window"))
        .filter(col("window") != "")
        .distinct()
    )


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Explode each ``window`` of ``length`` words into one row per ``shingle``, with its ``offset`` and ``width``."""

    def compute_shingles(texts: list[bytes]) -> dict:
        words = WordBatch(texts, LOWER_ALPHANUMERIC_TABLE)
        widths = np.minimum(words.counts, SHINGLE_WORDS)
        shingle_hashes = map(
            run_hashes, np.split(words.hashes, words.offsets[1:-1]), widths
        )
        return {
            "length": words.counts,
            "width": widths,
            "shingles": list(shingle_hashes),
        }

    distinct_windows = (
        windows.select("window").distinct().withColumn("text", col("window"))
    )
    shingled = map_texts(
        distinct_windows,
        compute_shingles,
        "length int, width int, shingles array<bigint>",
        keep=["window"],
    )
    return shingled.select(
        "window", "length", "width", posexplode("shingles").alias("offset", "shingle")
    )


def _build_shingle_filter(shingles: DataFrame, widths: list[int]) -> ShingleFilter:
    """Broadcast a Bloom filter of ``shingles`` and return a function that applies it on the executors.

    The function returns the hash and starting word index of each possible match.
    """
    num_bits = min(
        1 << ((shingles.count() + 1) * FILTER_BITS_PER_SHINGLE).bit_length(),
        MAX_FILTER_BITS,
    )
    shifts = (0, 32)
    bits = shingles.select(
        explode(
            array(*[shiftright("shingle", shift) % num_bits for shift in shifts])
        ).alias("bit")
    )
    mask = expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask")
    cell_masks = bits.groupBy(shiftright("bit", 6).alias("cell")).agg(mask).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[np.asarray(cell_masks["cell"])] = np.asarray(cell_masks["mask"])
    get_bitmap = broadcast_with_worker_cache(shingles.sparkSession, np.asarray, bitmap)

    def filter_shingles(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        candidates = [np.empty((2, 0), np.int64)]
        for width in widths:
            hashes, starts = words.shingles(width)
            for shift in shifts:
                bit = (hashes >> shift) & (num_bits - 1)
                hit_indices = np.flatnonzero((get_bitmap()[bit >> 6] >> (bit & 63)) & 1)
                hashes = hashes[hit_indices]
                starts = starts[hit_indices]
            candidates.append(np.stack([hashes, starts]))
        return tuple(np.hstack(candidates))

    return filter_shingles


def _count_shingle_frequencies(
    docs: DataFrame, shingle_filter: ShingleFilter
) -> DataFrame:
    """Return the corpus frequency of each ``shingle`` that passes the Bloom filter."""

    def count_shingles(texts: list[bytes]) -> dict:
        hashes, counts = np.unique(
            shingle_filter(WordBatch(texts, LOWER_ALPHANUMERIC_TABLE))[0],
            return_counts=True,
        )
        return {"shingle": hashes, "frequency": counts}

    partial_counts = map_texts(
        docs, count_shingles, "shingle bigint, frequency bigint", keep=()
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _shingle_count() -> Column:
    return col("length") - col("width") + 1


def _min_matching_shingles(min_percent: int) -> Column:
    return ceil(_shingle_count() * min_percent / 100)


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, min_percent: int
) -> DataFrame:
    """Select the k + 1 rarest shingles of each window, where k is the number of mismatches allowed."""
    with_frequency = join_dimension(shingles, frequencies, "shingle", "left")
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = with_frequency.withColumn("rank", row_number().over(by_frequency))
    return ranked.filter(
        col("rank") <= _shingle_count() - _min_matching_shingles(min_percent) + 1
    ).drop("rank", "frequency")


def _build_probe_rows(
    docs: DataFrame, shingle_filter: ShingleFilter, window_words: int
) -> DataFrame:
    """Return one row per ``shingle`` that passes the Bloom filter, plus one null-shingle row per document.

    A shingle's ``context`` starts at word ``context_start`` and covers every window that could contain it.
    """

    def build_probes(texts: list[bytes]) -> dict:
        words = WordBatch(texts, LOWER_ALPHANUMERIC_TABLE)
        hashes, starts = shingle_filter(words)
        parent_indices = words.owners[starts]
        doc_offsets = words.offsets[parent_indices]
        context_starts = np.maximum(
            starts - max(window_words - SHINGLE_WORDS, 0), doc_offsets
        )
        columns = {
            "shingle": hashes.tolist(),
            "position": (starts - doc_offsets).tolist(),
            "context_start": (context_starts - doc_offsets).tolist(),
            "context": words.passages(
                context_starts,
                np.minimum(starts + window_words, words.offsets[parent_indices + 1]),
            ),
        }
        text_indices = np.concatenate([parent_indices, np.arange(len(texts))])
        padded = {
            name: values + [None] * len(texts) for name, values in columns.items()
        }
        return padded | {
            TEXT_INDEX_COLUMN: text_indices,
            "n_words": words.counts[text_indices],
        }

    schema = "n_words bigint, shingle bigint, position int, context_start int, context binary"
    return map_texts(docs, build_probes, schema, keep=[row_key(docs).alias("key")])


def _verify_candidates(candidates: DataFrame, min_percent: int) -> DataFrame:
    """Keep the candidates whose window fits in the document and matches the word span [``start``, ``end``)."""
    start = col("position") - col("offset")
    end = start + col("length")
    in_bounds = candidates.filter(
        (col("n_words") >= col("length")) & (start >= 0) & (end <= col("n_words"))
    )
    context = split(col("context").cast("string"), " +")
    span_words = F.slice(context, start - col("context_start") + 1, col("length"))
    compared = with_column_evaluated_once(
        in_bounds,
        "equal",
        zip_with(span_words, split("window", " "), lambda x, y: x == y),
    )
    matched_shingles = F.filter(
        sequence(lit(1), _shingle_count()),
        lambda pos: array_min(F.slice("equal", pos, col("width"))),
    )
    matches = compared.filter(
        size(matched_shingles) >= _min_matching_shingles(min_percent)
    )
    return matches.select("key", "window", start.alias("start"), end.alias("end"))


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by the union of the sorted ``spans``."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["count"] + newly_covered).alias("count"), max_end.alias("reach")
        )

    initial_value = struct(lit(0).cast("bigint").alias("count"), lit(0).alias("reach"))
    return aggregate(spans, initial_value, merge_span)["count"]
