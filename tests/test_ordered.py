"""Sliced windows match a standard window per group without processing a whole group in one task."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc_nulls_last,
    lag,
    lead,
    ntile,
    rank,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import get_executed_plan, rows
from tillhouse.frames import create_small_df
from tillhouse.operators import ordered
from tillhouse.operators.quantiles import with_ntiles
from tillhouse.session import overridden


@pytest.fixture(scope="module")
def readings(spark):
    """Skewed data with two hot keys (one null) and many small groups; half of all values are tied."""
    rng = Random(7)
    records = [
        (
            n,
            rng.choice(["hot", None, f"g{n % 90}"]),
            rng.choice([None, 5, 5, 5, n % 40, -n]),
        )
        for n in range(900)
    ]
    return create_small_df(
        spark, rng.sample(records, len(records)), "id int, grp string, value int"
    )


@pytest.fixture(params=[1, 20, 10**9], ids=["every row a cut", "some cuts", "no cuts"])
def any_slicing(request, spark):
    with overridden(spark, {ordered.SLICE_ROWS_SETTING: request.param}):
        yield


def build_sequence_metrics():
    return {
        "position": ordered.position(),
        "total": ordered.total("value"),
        "maximum": ordered.maximum("value"),
        "previous": ordered.previous("value"),
        "following": ordered.following("value"),
    }


def compute_metrics_with_window(readings, by):
    window = Window.partitionBy(*by).orderBy("value", "id")
    metrics = [
        row_number(),
        F.sum("value"),
        F.max("value"),
        lag("value"),
        lead("value"),
    ]
    return readings.select("*", *[metric.over(window) for metric in metrics])


@pytest.mark.parametrize("by", [[], ["grp"]], ids=["whole table", "per group"])
def test_sliced_metrics_match_standard_window(readings, by, any_slicing):
    sliced_df = ordered.with_window_columns(
        readings, build_sequence_metrics(), by=by, order=["value", "id"]
    )
    assert rows(sliced_df) == rows(compute_metrics_with_window(readings, by))


@pytest.mark.parametrize("by", [[], ["grp"]], ids=["whole table", "per group"])
def test_ranks_with_many_ties(readings, by, any_slicing):
    ranks = {"rank": ordered.rank(), "dense_rank": ordered.dense_rank()}
    window = Window.partitionBy(*by).orderBy(desc_nulls_last("value"))
    sliced_df = ordered.with_descending_ranks(
        readings, ranks, by=by, score="value", row_id=["id"]
    )
    assert rows(sliced_df) == rows(
        readings.select("*", rank().over(window), dense_rank().over(window))
    )


def test_small_and_large_groups_are_computed_separately(spark, readings):
    seen_groups = {}

    def compute(df, all_small):
        seen_groups[all_small] = {group for (group,) in rows(df, "grp")}
        return ordered.with_window_columns(
            df,
            build_sequence_metrics(),
            by=["grp"],
            order=["value", "id"],
            all_small=all_small,
        )

    with overridden(spark, {ordered.SLICE_ROWS_SETTING: 2}):
        assert rows(ordered.apply_by_group_size(readings, ["grp"], compute)) == rows(
            compute_metrics_with_window(readings, ["grp"])
        )
    assert seen_groups[False] == {"hot", None}
    assert not seen_groups[True] & seen_groups[False]


def test_heavily_tied_scores_are_distributed_across_tasks(spark):
    scores_df = spark.range(20_000).withColumn(
        "score", when(col("id") < 10_000, 0).otherwise(col("id"))
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with overridden(spark, {ordered.SLICE_ROWS_SETTING: 100, **shuffle_conf}):
        ranked_df = ordered.with_descending_ranks(
            scores_df, {"rank": ordered.rank()}, score="score", row_id=["id"]
        )
        partition_sizes = Counter(
            partition_id
            for _, partition_id in rows(ranked_df.select("rank", spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 3000


@pytest.mark.parametrize("size", [100_000, 1_000_000])
def test_sample_size_is_bounded_regardless_of_table_size(spark, size):
    sample_df = ordered.take_bounded_sample(
        spark.range(size).select(xxhash64("id").alias("_draw")), one_in=2, most=2048
    )
    assert "SinglePartition" not in get_executed_plan(sample_df)
    assert sample_df.count() == 2048


def test_small_groups_are_shuffled_once(readings):
    def compute(df, all_small):
        windowed_df = ordered.with_window_columns(
            df, build_sequence_metrics(), by=["grp"], order=["id"], all_small=all_small
        )
        ranks = {"rank": ordered.rank()}
        return ordered.with_descending_ranks(
            windowed_df,
            ranks,
            by=["grp"],
            score="value",
            row_id=["id"],
            all_small=all_small,
        )

    assert (
        get_executed_plan(
            ordered.apply_by_group_size(readings, ["grp"], compute)
        ).count("Exchange")
        == 1
    )


@pytest.mark.parametrize("size", [0, 1, 3, 5, 899])
def test_with_ntiles_matches_builtin_ntile(readings, size, as_if_large):
    subset_df = readings.filter(col("id") < size).withColumn("other", -col("id") / 3)
    actual_df = with_ntiles(
        subset_df, {"by_value": "value", "by_other": "other"}, key="id", count=4
    )
    expected_df = subset_df.select(
        "*", *[ntile(4).over(Window.orderBy(name, "id")) for name in ("value", "other")]
    )
    assert rows(actual_df) == rows(expected_df)
