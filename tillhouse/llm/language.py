"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text, using a suffix
automaton of the reference (one transition per byte). Each phrase costs the bits needed to encode its position in
the reference, which makes references of different lengths comparable. The lowest-cost language is predicted.
"""

import string
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.frames import create_small_df
from tillhouse.functions import is_true
from tillhouse.llm.arrays import get_parent_indices, get_local_indices
from tillhouse.llm.batches import map_texts, broadcast_with_worker_cache
from tillhouse.llm.rows import draw
from tillhouse.operators.dedup import first_rows

UNDETERMINED = "und"
REFERENCE_BYTES = 32_000
PASSAGE_CHARS = 200
# Limits the size of the broadcast references and of the automata each worker builds from them (about 5 MB each).
MAX_LANGUAGES = 200
# Texts are split into lanes (chunks) of this length for vectorised parsing. Each lane's start state is predicted
# from a warm-up over the end of the previous lane and verified afterwards. Neither length affects the results.
LANE_BYTES = 512
WARMUP_BYTES = 64

_NOT_LETTERS = bytes(range(128)).translate(None, string.ascii_letters.encode())
_LETTERS_ONLY_TABLE = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS)).lower()


def sample_reference_texts(
    labelled_df: DataFrame, reference_bytes: int = REFERENCE_BYTES
) -> dict[str, bytes]:
    """Build a reference of at most ``reference_bytes`` for each ``lang`` from passages sampled across its texts.

    Rows with a null language or no letters are ignored, and duplicate texts count once.
    """
    texts_df = labelled_df.filter(col("lang").isNotNull() & _has_letter()).select(
        "lang",
        "text",
        xxhash64("text").alias("hash"),
        ceil(F.length("text") / PASSAGE_CHARS).alias("passages"),
    )
    passage_counts = (
        texts_df.drop("text")
        .distinct()
        .groupBy("lang")
        .agg(F.sum("passages"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(passage_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")

    target_passages = reference_bytes // PASSAGE_CHARS + 1
    fractions = [(lang, 2 * target_passages / count) for lang, count in passage_counts]
    texts_df = texts_df.join(
        broadcast(
            create_small_df(
                labelled_df.sparkSession, fractions, "lang string, share double"
            )
        ),
        "lang",
    )
    sampled_indices = F.filter(
        sequence(lit(0), col("passages") - 1), lambda i: draw("hash", i) <= col("share")
    )

    def extract_passage(index: Column) -> Column:
        text = substring(
            "text", (index * PASSAGE_CHARS + 1).cast("int"), PASSAGE_CHARS
        ).cast("binary")
        return struct(draw("hash", index).alias("draw"), text.alias("passage"))

    passages_df = texts_df.select(
        "lang", inline(transform(sampled_indices, extract_passage))
    ).distinct()
    sampled_df = first_rows(
        passages_df, ["lang"], ["draw", "passage"], 2 * target_passages, "place"
    )
    by_language_df = sampled_df.groupBy("lang").agg(
        sort_array(collect_list(struct("place", "passage")))["passage"]
    )
    return {
        lang: normalise_text(b" ".join(passages))[:reference_bytes]
        for lang, passages in sorted(by_language_df.collect())
    }


def identify_languages(docs: DataFrame, references: Mapping[str, bytes]) -> DataFrame:
    """Return each row's ``doc_id`` and ``lang_pred``, with the prediction's ``score`` (0 to 1) and ``bits_per_byte``.

    The prediction uses the full text and no other column; ties are broken by language name. The score grows
    with the margin over the other languages and is split evenly among tied ones. A text that is null or has no
    letters is ``und`` with score 0, as is every text if there are no references. No shuffle is required.
    """
    if not references:
        predictions_df = docs.select(
            "doc_id",
            lit(False).alias("has_letter"),
            lit(UNDETERMINED).alias("lang_pred"),
        )
        predictions_df = predictions_df.withColumns(
            {"score": lit(0.0), "bits_per_byte": lit(0.0)}
        )
    else:
        predictions_df = _cross_parse_documents(docs, dict(sorted(references.items())))
    has_letter = col("has_letter")
    return predictions_df.select(
        "doc_id",
        when(has_letter, col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter, col("score")).otherwise(0.0).alias("score"),
        when(has_letter, col("bits_per_byte")).alias("bits_per_byte"),
    )


def _cross_parse_documents(docs: DataFrame, references: dict[str, bytes]) -> DataFrame:
    languages = np.array(list(references), object)
    phrase_bits = np.log2([len(text) + 256 for text in references.values()])
    get_parsers = broadcast_with_worker_cache(
        docs.sparkSession,
        lambda texts: list(map(CrossParser, texts)),
        list(references.values()),
    )

    def predict_batch(texts: list[bytes]) -> dict:
        lanes = Lanes([normalise_text(text) for text in texts])
        bits = (
            np.column_stack([parser.count_phrases(lanes) for parser in get_parsers()])
            * phrase_bits
        )
        min_bits = bits.min(axis=1, keepdims=True)
        # Random variation in the cost grows with its square root, so scale the margins by that.
        odds = np.exp2((min_bits - bits) / np.sqrt(min_bits + 1))
        return {
            "lang_pred": languages[bits.argmin(axis=1)],
            "score": 1 / odds.sum(axis=1),
            "bits_per_byte": min_bits[:, 0] / np.maximum(lanes.text_sizes, 1),
        }

    schema = "lang_pred string, score double, bits_per_byte double"
    return map_texts(
        docs,
        predict_batch,
        schema,
        ["doc_id", _has_letter().alias("has_letter")],
        slice_bytes=4 * 2**20,
    )


def _has_letter() -> Column:
    return is_true(col("text").rlike(r"\p{L}"))


def normalise_text(text: bytes) -> bytes:
    """Lowercase A-Z, collapse each run of non-letter ASCII characters to one space, and trim the ends."""
    return b" ".join(text.translate(_LETTERS_ONLY_TABLE).split())


class Lanes:
    """Texts split into lanes, sorted longest first. ``columns[i]`` holds byte ``i`` of every lane that has one.

    ``following`` maps each lane to the next lane of the same text (always a higher index), or 0 if there is none.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.text_sizes = np.array([len(text) for text in texts])
        lane_counts = -(-self.text_sizes // LANE_BYTES)
        sizes = np.minimum(
            np.repeat(self.text_sizes, lane_counts)
            - LANE_BYTES * get_local_indices(lane_counts),
            LANE_BYTES,
        )
        order = np.argsort(-sizes, kind="stable")
        padded = b"".join(
            text.ljust(count * LANE_BYTES) for text, count in zip(texts, lane_counts)
        )
        self._grid = (
            np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES)[order].T.copy()
        )
        self._sizes = sizes[order]
        self.columns = [
            row[:count]
            for row, count in zip(
                self._grid, len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
            )
        ]
        self.owners = get_parent_indices(lane_counts)[order]
        self.following = np.roll(
            np.where(get_local_indices(lane_counts) > 0, np.argsort(order), 0), -1
        )[order]

    def content(self, lane: int) -> np.ndarray:
        return self._grid[: self._sizes[lane], lane]


class CrossParser:
    """A suffix automaton stored as a dense transition table, where a byte that can't extend a phrase starts the next.

    A state ``s`` below the number of symbols means that a phrase has just started with symbol ``s``; higher states
    are the automaton's own. Symbol 0 represents any byte missing from the reference and forms a phrase by itself.
    """

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        edges = build_suffix_automaton(reference)
        self._width = len(alphabet) + 1
        self._symbol = np.zeros(256, np.intp)
        self._symbol[alphabet] = np.arange(1, self._width)
        n_states = self._width + len(edges)
        self._table = np.tile(
            np.arange(self._width, dtype=np.min_scalar_type(n_states)), (n_states, 1)
        )
        transitions = [
            (state, byte, target)
            for state, out_edges in enumerate(edges)
            for byte, target in out_edges.items()
        ]
        sources, byte_values, targets = np.array(transitions, int).reshape(-1, 3).T
        self._table[self._width + sources, self._symbol[byte_values]] = (
            self._width + targets
        )
        self._table[1 : self._width] = self._table[self._table[self._width, 1:]]

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in each text, with exactly the same result as a sequential parse.

        Parses from different offsets converge quickly, so few lanes have a mispredicted start and need reparsing.
        """
        start_states = np.zeros(len(lanes.owners), self._table.dtype)
        continued_lanes = np.flatnonzero(lanes.following)
        predicted_states, _ = self._parse_in_step(
            lanes.columns[LANE_BYTES - WARMUP_BYTES :], start_states
        )
        start_states[lanes.following[continued_lanes]] = predicted_states[
            continued_lanes
        ]
        end_states, phrase_counts = self._parse_in_step(lanes.columns, start_states)
        for lane in continued_lanes[
            end_states[continued_lanes] != predicted_states[continued_lanes]
        ]:
            while (next_lane := lanes.following[lane]) and start_states[
                next_lane
            ] != end_states[lane]:
                start_states[next_lane], lane = end_states[lane], next_lane
                end_states[lane], phrase_counts[lane] = self._parse_alone(
                    lanes.content(lane), start_states[lane]
                )
        return np.bincount(lanes.owners, phrase_counts, len(lanes.text_sizes))

    def _parse_in_step(
        self, columns: list[np.ndarray], start_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Parse all lanes in lockstep, returning each lane's end state and the number of phrases that start in it."""
        states = start_states.copy()
        phrase_counts = np.zeros(len(start_states), np.uint16)
        for column in columns:
            active_states = states[: len(column)]
            active_states[:] = self._table.take(
                active_states * np.intp(self._width) + self._symbol.take(column)
            )
            phrase_counts[: len(column)] += active_states < self._width
        return states, phrase_counts

    def _parse_alone(self, lane: np.ndarray, state: int) -> tuple[int, int]:
        phrase_count = 0
        for symbol in self._symbol.take(lane).tolist():
            state = self._table.item(state, symbol)
            phrase_count += state < self._width
        return state, phrase_count


def build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Return each state's outgoing edges in the text's suffix automaton. Paths from state 0 spell its substrings."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(out_edges: dict[int, int], suffix_link: int, length: int) -> int:
        edges.append(out_edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(edges) - 1

    for byte in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            suffix_links[target] = suffix_links[last] = add_state(
                dict(edges[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = suffix_links[last]
                state = suffix_links[state]
    return edges
