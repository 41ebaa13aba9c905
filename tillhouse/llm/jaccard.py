"""Exact Jaccard similarity self-join of documents on word shingles, using size-banded tiles and bitmap signatures.

1. Shingles are counted over the corpus, and documents with identical sets are deduplicated (``shingles.py``).
2. Sets are bucketed into power-of-two size bands. Two similar sets are guaranteed to share one of their rarest
   shingles in the smaller set's band. Each such shingle is assigned a *leader*, the most representative set
   that contains it. A leader's *neighbourhood* is every set containing a shingle assigned to that leader. Each
   similar pair therefore shares a neighbourhood, while each set belongs to only a few.
3. Neighbourhoods are partitioned into blocks of bounded size, and each pair of blocks forms a tile. Within a tile,
   signature popcounts give an upper bound on each overlap before the arrays are intersected (``tiles.py``).

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
shingle, and a null or blank text matches nothing. Shingles are compared by 63-bit hashes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import null_to_zero
from tillhouse.llm import tiles
from tillhouse.llm.components import connected_components
from tillhouse.llm.rows import join_findings, unpack_row
from tillhouse.llm.shingles import partition_into_chunks, find_shared_shingles
from tillhouse.operators.dedup import get_first_records
from tillhouse.operators.joins import join_dimension
from tillhouse.session import overridden, configure_session
from tillhouse.storage import ScratchDirectory, materialize

# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and partitioning settings. The partitioning settings never affect the result."""

    shingle_words: int = 5
    min_percent: int = 75
    """Minimum Jaccard similarity (intersection over union), in percent, for two sets to match."""
    chunk_bytes: int = 4 * 2**20
    """Bytes of text to shingle and count per chunk."""
    fan_out_bits: int = 14
    """Each chunk's counts are partitioned into at most ``2**fan_out_bits`` buckets."""
    block_sets: int = 256
    block_shingles: int = 2**20
    """A block is full at about this many shingles or ``block_sets`` sets."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0 and at most 100 percent."
            )
        if (
            min(self.chunk_bytes, self.fan_out_bits) < 1
            or not 2 <= self.block_sets <= self.block_shingles
        ):
            raise ValueError(
                "The units of work must not be empty, and a block must hold at least two sets."
            )


def find_similar_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    The cost is linear in the size of a near-duplicate group, because sets that are already connected
    are not compared. Rows with the same ID are treated as one document with the matches of all its texts.
    A row with a null ID matches nothing and has a null component.
    """
    with _open_tiled_join(docs, settings) as join:
        initial_edges = join.compare(
            join.scattered_tiles(), tiles.merged_labels, "node bigint, root bigint"
        )
        roots = connected_components(join.copies().union(initial_edges), join.scratch)
        if not join.crowded.isEmpty():
            remaining_edges = join.compare(
                join.grid_tiles(roots), tiles.merged_labels, "node bigint, root bigint"
            )
            roots = connected_components(roots.union(remaining_edges), join.scratch)
        docs_with_roots = join.documents.join(
            roots, col("doc_id") == col("node"), "left"
        )
        return materialize(
            docs_with_roots.select(
                "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
            )
        )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the exact duplicates of each set.

    Pairs have ``left_id`` < ``right_id``, ``n_common`` and ``n_union``. A set is identified by its smallest
    document ID, and the duplicates map every other ``doc_id`` to that ``set_id``. The number of pairs is
    quadratic in the number of near duplicates, so prefer ``find_similar_groups`` where possible.
    """
    with _open_tiled_join(docs, settings) as join:
        assignments = (
            join.scattered_tiles()
            .filter(col("blocks") == 1)
            .drop("blocks")
            .unionByName(join.grid_tiles())
        )
        schema = "left_id bigint, right_id bigint, n_common bigint, n_union bigint"
        pairs = join.compare(assignments, tiles.all_links, schema)
        return materialize(pairs.distinct()), materialize(join.copies().distinct())


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows with the smallest ID in each ``find_similar_groups`` group, plus all rows with a null ID."""
    groups = find_similar_groups(docs, settings)
    duplicate_keys = materialize(
        groups.filter(col("doc_id") != col("component_id")).select(
            col("doc_id").alias("key")
        )
    )
    return unpack_row(
        join_findings(docs, docs["doc_id"].cast("bigint"), duplicate_keys, "left_anti")
    )


class _TiledJoin:
    """Materialized tables for one similarity join, and strategies for partitioning its neighbourhoods into tiles."""

    def __init__(
        self, docs: DataFrame, settings: JoinSettings, scratch: ScratchDirectory
    ) -> None:
        self.settings, self.scratch = settings, scratch
        chunks = partition_into_chunks(docs, settings.chunk_bytes, scratch)
        self.documents = scratch.store(
            find_shared_shingles(
                chunks,
                settings.shingle_words,
                settings.min_percent,
                settings.fan_out_bits,
            )
        )
        self.hopeful = self.documents.filter(col("digest").isNotNull())
        self.sets = scratch.store(
            get_first_records(self.hopeful, ["digest"], ["doc_id"]).withColumnRenamed(
                "doc_id", "set_id"
            )
        )
        members = scratch.store(self._neighbourhoods())
        block_counts = members.groupBy("leader").agg(
            self._blocks(col("load")).alias("blocks")
        )
        self.members = scratch.store(join_dimension(members, block_counts, "leader"))
        self.crowded = self.members.filter(col("blocks") > 1)

    def copies(self) -> DataFrame:
        with_set_id = self.hopeful.select("doc_id", "digest").join(
            self.sets.select("set_id", "digest"), "digest"
        )
        return with_set_id.filter(col("doc_id") != col("set_id")).select(
            "doc_id", "set_id"
        )

    def _neighbourhoods(self) -> DataFrame:
        """Return one row per (``leader``, ``set_id``). ``is_host`` marks sets that can be the smaller of a pair."""
        settings = self.settings
        set_size = col("n_shingles")
        n_shared = F.size("shingles")
        min_match_size = ceil(set_size * settings.min_percent / 100)
        # The overlap is a larger fraction of the smaller set, so a shorter prefix is enough for that set.
        host_prefix = (
            n_shared
            - ceil(set_size * 2 * settings.min_percent / (100 + settings.min_percent))
            + 1
        )
        min_load = settings.block_shingles // settings.block_sets
        max_load = settings.block_shingles // 2
        banded = self.sets.select(
            "set_id",
            "prefix",
            _size_band(set_size).alias("own_band"),
            host_prefix.alias("host_prefix"),
            (1 - n_shared / set_size).cast("float").alias("novelty"),
            least(greatest(n_shared, lit(min_load)), lit(max_load)).alias("load"),
            explode(sequence(_size_band(min_match_size), _size_band(set_size))).alias(
                "band"
            ),
        )
        postings = banded.select(
            "*", posexplode("prefix").alias("place", "shingle")
        ).select(
            xxhash64("shingle", "band").alias("key"),
            (
                (col("band") == col("own_band")) & (col("place") < col("host_prefix"))
            ).alias("is_host"),
            "set_id",
            "novelty",
            "load",
        )
        leader_id = F.min(when(col("is_host"), struct("novelty", "set_id")))["set_id"]
        leaders = (
            postings.groupBy("key")
            .agg(when(count("*") > 1, leader_id).alias("leader"))
            .dropna()
        )
        with_leader = join_dimension(postings, leaders, "key")
        return with_leader.groupBy("leader", "set_id").agg(
            F.max("is_host").alias("is_host"), F.max("load").alias("load")
        )

    def _blocks(self, load: Column) -> Column:
        """Return an aggregate expression for the number of blocks needed to hold the sets."""
        return ceil(null_to_zero(F.sum(load)) / self.settings.block_shingles)

    def scattered_tiles(self) -> DataFrame:
        """Create one tile per block, replicating the leader to all of them and hashing each other set to up to two.

        A single tile covers all pairs. Multiple tiles overlap enough to connect nearly all of a large group.
        """
        n_blocks = col("blocks")
        block_ids = array_distinct(
            array(*[pmod(xxhash64("set_id", lit(seed)), n_blocks) for seed in (0, 1)])
        )
        assignments = self.members.select(
            "leader", "set_id", "blocks", explode(block_ids).alias("block")
        )
        assignments = assignments.union(
            assignments.filter(n_blocks > 1)
            .withColumn("set_id", col("leader"))
            .distinct()
        )
        return assignments.withColumns(
            {
                "label": col("set_id"),
                "tile_row": col("block"),
                "tile_column": col("block"),
            }
        )

    def grid_tiles(self, roots: DataFrame | None = None) -> DataFrame:
        """Create tiles for all candidate pairs in multi-block neighbourhoods that ``roots`` does not yet connect.

        Blocks are ordered by kind: the largest component, then the remaining ``is_host`` sets, then all
        other sets. No comparisons are needed within the first kind or within the last.
        """
        members = self.crowded.withColumn("label", col("set_id"))
        if roots is not None:
            members = members.join(roots, col("set_id") == col("node"), "left")
            members = self.scratch.store(
                members.withColumn("label", coalesce("root", "set_id"))
            )
        component_loads = members.groupBy("leader", "label").agg(
            F.sum("load").alias("load")
        )
        largest_components = component_loads.groupBy("leader").agg(
            F.max(struct("load", "label"))["label"].alias("largest")
        )
        kind = (
            when(col("label") == col("largest"), 0).when(col("is_host"), 1).otherwise(2)
        )
        members = self.scratch.store(
            join_dimension(members, largest_components, "leader").withColumn(
                "kind", kind
            )
        )
        block_counts = members.groupBy("leader").agg(
            *[
                self._blocks(when(col("kind") == i, col("load"))).alias(f"blocks_{i}")
                for i in range(3)
            ]
        )

        def select_by_kind(*values: Column) -> Column:
            return array(*values)[col("kind")]

        zero = lit(0)
        n_connected = col("blocks_0")
        n_host = col("blocks_1")
        n_other = col("blocks_2")
        n_blocks = n_connected + n_host + n_other
        block_id = select_by_kind(zero, n_connected, n_connected + n_host) + pmod(
            xxhash64("set_id"), select_by_kind(n_connected, n_host, n_other)
        )
        paired_blocks = sequence(
            select_by_kind(n_connected, zero, zero),
            select_by_kind(n_blocks, n_blocks, n_connected + n_host) - 1,
        )
        assignments = join_dimension(
            members, block_counts.filter(n_blocks > n_connected), "leader"
        ).select(
            "leader",
            "set_id",
            "label",
            block_id.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        tile_coordinates = {
            "tile_row": least("block", "partner"),
            "tile_column": greatest("block", "partner"),
        }
        return assignments.withColumns(tile_coordinates).drop("partner")

    def compare(
        self,
        assignments: DataFrame,
        compare_tile: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Group the sets by tile and apply ``compare_tile`` to each group."""
        min_percent = self.settings.min_percent
        with_shingles = assignments.join(
            self.sets.select("set_id", "n_shingles", "shingles"), "set_id"
        )
        by_tile = with_shingles.groupBy("leader", "tile_row", "tile_column")
        return by_tile.applyInArrow(
            lambda tile: compare_tile(tile, min_percent), schema
        )


@contextmanager
def _open_tiled_join(docs: DataFrame, settings: JoinSettings) -> Iterator[_TiledJoin]:
    spark = docs.sparkSession
    configure_session(spark)
    with ScratchDirectory(spark) as scratch, overridden(spark, SHUFFLE_CLEANUP_CONF):
        yield _TiledJoin(docs, settings, scratch)


def _size_band(size: Column) -> Column:
    return length(F.bin(size))
