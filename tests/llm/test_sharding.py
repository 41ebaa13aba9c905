"""Test Hilbert curve indexing, balanced range sharding along the curve, and file-level data skipping."""

import re
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import shiftright, spark_partition_id

from tests.llm.support import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import get_executed_plan, rows
from tillhouse.frames import create_small_df
from tillhouse.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tillhouse.session import overridden


@pytest.fixture(scope="module")
def facts(spark):
    """Build skewed data where a third of the rows share all dimension values, IDs repeat and any column may be null."""
    rng = Random(6)
    records = [
        (i // 2, rng.choice([None, *"abcdef"]), rng.random(), rng.randint(1, 99))
        for i in range(2000)
    ]
    records += [(3 * i, "hot", 1.5, 10) for i in range(1001)]
    records += [(None, None, None, None), (None, "a", float("nan"), 5)] * 2
    return create_small_df(
        spark, records, "doc_id bigint, source string, score double, size int"
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = {
        f"axis_{axis}": (shiftright("id", bits * axis) % 2**bits).cast("int")
        for axis in range(dimensions)
    }
    points_df = spark.range(2 ** (bits * dimensions)).withColumns(axes)
    curve = rows(with_hilbert_index(points_df, list(axes), bits), "curve_index", *axes)
    assert [index for index, *_ in curve] == list(range(len(curve)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in pairwise(curve)
    )
    first_subcube = curve[: len(curve) >> dimensions]
    assert max(max(point[1:]) for point in first_subcube) < 2 ** (bits - 1)


@pytest.mark.parametrize("shards", [7, 10])
def test_shards_are_balanced_ranges_with_contiguous_slots(facts, shards, as_if_large):
    sharded_df = assign_shards(facts, ["source", "score", "size"], shards)
    assignments = rows(sharded_df, "shard", "slot", "curve_index")
    counts = Counter(shard for shard, _, _ in assignments)
    assert (
        list(counts) == list(range(shards))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert [slot for _, slot, _ in assignments] == [
        slot for count in counts.values() for slot in range(count)
    ]
    assert all(prev[2] <= curr[2] for prev, curr in pairwise(assignments))
    assert rows(sharded_df, "doc_id", "source", "size") == rows(
        facts, "doc_id", "source", "size"
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(sharded_df))


def test_shard_weights_are_balanced_within_max_row_weight(facts):
    weights = defaultdict(int)
    for shard, size in rows(
        assign_shards(facts, ["source", "size"], 5, weight="size"), "shard", "size"
    ):
        weights[shard] += size or 1
    assert all(
        abs(weight - sum(weights.values()) / 5) <= 99 for weight in weights.values()
    )


def test_skewed_key_is_split_across_partitions(spark, facts):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 12,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, shuffle_conf):
        sharded_df = assign_shards(facts, ["source"], 2)
        partition_sizes = Counter(
            partition_id
            for _, partition_id in rows(sharded_df.select("slot", spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 600


def test_filter_on_either_dimension_prunes_files(spark, tmp_path):
    grid_df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "id div 64 AS y"
    )
    manifest = write_shards(
        assign_shards(grid_df, ["x", "y"], 4),
        str(tmp_path / "shards"),
        ["x", "y"],
        rows_per_file=256,
    )
    assert rows(manifest, "n_rows") == [(256,)] * 16
    assert len(list(tmp_path.glob("shards/shard=*/run=*/*.parquet"))) == 16
    assert [
        manifest.where(f"20 BETWEEN min_{name} AND max_{name}").count() for name in "xy"
    ] == [4, 4]


def test_handles_edge_cases_more_shards_than_rows_and_empty_tables(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), ["text"], 20
    )
    assert rows(sharded_df, "slot", "place", "_key") == [(0, "extra", "extra")] * len(
        EDGE_CASE_ROWS
    )
    assert assign_shards(documents(spark, []), ["text"], 3).isEmpty()


def test_write_shards_preserves_data_in_conflicting_run_column(spark, tmp_path):
    docs = spark.range(4).selectExpr("id AS doc_id", "id + 10 AS run", "'own' AS _run")
    manifest = write_shards(
        assign_shards(docs, ["run"], 2), str(tmp_path / "shards"), ["run"]
    )
    assert rows(manifest) == [(0, 0, 2, 10, 11), (1, 0, 2, 12, 13)]
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "__run", "_run") == [
        (doc_id, doc_id + 10, "own") for doc_id in range(4)
    ]
