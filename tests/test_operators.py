"""Tests for DataFrame operators against brute-force Python reference implementations."""

from collections import Counter
from datetime import date, timedelta
from itertools import groupby, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, xxhash64

from tests.support import get_executed_plan, sort_rows, rows
from tillhouse.frames import create_small_df
from tillhouse.operators import checks
from tillhouse.operators.dedup import (
    deduplicate,
    get_latest_records,
    get_top_records_with_ties,
)
from tillhouse.operators.intervals import join_effective_value
from tillhouse.operators.joins import densify_counts, join_dimension
from tillhouse.operators.links import resolve_hierarchy, traverse_linked_lists
from tillhouse.operators.profile import profile_partitions
from tillhouse.operators.sequences import (
    merge_consecutive_dates,
    find_value_runs,
    with_days_until_greater,
)
from tillhouse.operators.sets import count_set_overlap, diff_snapshots
from tillhouse.operators.subtotals import compute_subtotals
from tillhouse.session import overridden


def day(offset: int) -> date:
    return date(1969, 11, 1) + timedelta(offset)


def test_latest_records_and_top_records_with_ties(spark):
    versions = [("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), (None, None, "z")]
    df = create_small_df(spark, versions, "k string, v int, t string")
    assert rows(get_latest_records(df, ["k"], ["v"])) == [
        (None, None, "z"),
        ("a", 2, "y"),
    ]
    assert rows(get_top_records_with_ties(df, ["k"], "v")) == [
        (None, None, "z"),
        ("a", 2, "y"),
        ("a", 2, "y"),
    ]


def test_duplicates_are_dropped_before_shuffle(spark):
    duplicates_df = spark.range(1000).select((col("id") % 3).alias("k"))
    pre_shuffle_plan = get_executed_plan(deduplicate(duplicates_df, "k")).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_dimension_splits_skewed_partition(spark, how):
    fact_df = spark.range(0, 60_000, 1, 8).select(
        greatest("id", lit(20_000)).alias("k"), xxhash64("id").alias("x")
    )
    dimension_df = deduplicate(spark.range(50_000).select(col("id").alias("k")), "k")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with overridden(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            join_dimension(fact_df, dimension_df, "k", how)
        )


@pytest.mark.parametrize("block_labels", [2, 200])
def test_densify_counts(spark, block_labels):
    sparse_counts = {(1, "a"): 4, (1, "e"): 1, (3, "c"): 2, (99, "a"): 7}
    dense_df = densify_counts(
        create_small_df(
            spark,
            [(*key, n) for key, n in sparse_counts.items()],
            "entity int, label string, n bigint",
        ),
        create_small_df(spark, [(1,), (2,), (3,)], "entity int"),
        create_small_df(spark, "abcde", "label string"),
        block_labels,
    )
    assert rows(dense_df) == [
        (*key, sparse_counts.get(key, 0)) for key in product([1, 2, 3], "abcde")
    ]


def test_join_effective_value_with_overlapping_periods(spark):
    rng = Random(3)
    lookups = [(key, day(n)) for key in "abc" for n in rng.sample(range(200), 60)]
    periods = [
        (
            rng.choice("aab"),
            day(start),
            day(start + rng.randint(-3, 70)) if start % 40 else None,
            rng.randint(1, 9),
        )
        for start in rng.choices(range(20, 180, 4), k=50)
    ]

    def lookup_as_of(key, as_of_date):
        return max(
            (
                (s, v)
                for k, s, e, v in periods
                if k == key and s <= as_of_date <= (e or date.max)
            ),
            default=None,
        )

    result_df = join_effective_value(
        create_small_df(spark, lookups, "k string, today date"),
        create_small_df(spark, periods, "k string, since date, until date, v int"),
        calendar=create_small_df(spark, [(day(n),) for n in range(200)], "today date"),
        key="k",
        day="today",
        start="since",
        end="until",
        value="v",
    )
    assert rows(result_df) == sort_rows(
        (*row, lookup_as_of(*row)[1]) for row in lookups if lookup_as_of(*row)
    )


def traverse_links(links, start):
    """Return the nodes visited from ``start``, stopping at a dangling link or a cycle."""
    path = []
    while start in links and start not in path:
        path.append(start)
        start = links[start]
    return path


HIERARCHIES = {
    "random": {n: Random(n).choice([None, 999, *range(60)]) for n in range(60)},
    "long chain": {n: n - 1 or None for n in range(1, 41)},
    "long loop with a tail": {
        **{n: (n + 7) % 19 for n in range(19)},
        **{-n: 1 - n for n in range(1, 12)},
    },
    "own manager of all": dict.fromkeys(range(30), 3),
}


@pytest.mark.parametrize("parents", HIERARCHIES.values(), ids=HIERARCHIES)
def test_resolve_hierarchy(spark, parents):
    paths = {node: traverse_links(parents, node) for node in parents}
    descendant_counts = Counter(
        ancestor for path in paths.values() for ancestor in path[1:]
    )

    def build_expected_row(node):
        last = paths[node][-1]
        if parents[last] in parents:
            return node, "loop", None, None, descendant_counts[node]
        return (
            node,
            "top" if parents[last] is None else "broken",
            last,
            len(paths[node]) - 1,
            descendant_counts[node],
        )

    result_df = resolve_hierarchy(
        create_small_df(spark, parents.items(), "id int, boss int"),
        node="id",
        parent="boss",
    )
    assert rows(result_df) == sort_rows(map(build_expected_row, parents))


@pytest.mark.parametrize("short_nodes", [3, 256], ids=["by doubling", "in place"])
def test_traverse_linked_lists(spark, short_nodes):
    lists = {
        "long": {str(n): str(n + 1) for n in range(21)},
        "loop": {"0": "1", "1": "2", "2": "3", "3": "4", "4": "2", "stray": "1"},
        "no start": {"1": "2", "2": "3", "3": "4", "4": None},
        "single": {"0": "0"},
    }
    links = [(name, *link) for name, nodes in lists.items() for link in nodes.items()]
    df = create_small_df(spark, links, "feed string, token string, next string")
    result_df = traverse_linked_lists(
        df, by="feed", node="token", link="next", start="0", short_nodes=short_nodes
    )
    expected = [
        (name, node, n)
        for name, nodes in lists.items()
        for n, node in enumerate(traverse_links(nodes, "0"), 1)
    ]
    assert rows(result_df) == sort_rows(expected)


def test_value_runs_span_partition_boundaries(spark, as_if_large):
    rng = Random(5)
    events = [(3 * n, "a" if 50 < n < 120 else rng.choice("aab")) for n in range(200)]
    runs = [
        (value, [position for position, _ in run])
        for value, run in groupby(events, key=lambda event: event[1])
    ]
    runs_df = find_value_runs(
        create_small_df(spark, events, "place int, kind string"),
        order="place",
        value="kind",
    )
    assert rows(runs_df) == sort_rows(
        (value, positions[0], positions[-1], len(positions))
        for value, positions in runs
    )


def test_merge_consecutive_dates(spark):
    dates_df = create_small_df(
        spark,
        [*[("a", day(n)) for n in (1, 2, 3, 5)], (None, day(4))],
        "k string, d date",
    )
    expected = [
        (None, day(4), day(4), 1),
        ("a", day(1), day(3), 3),
        ("a", day(5), day(5), 1),
    ]
    assert rows(merge_consecutive_dates(dates_df, by=["k"], day="d")) == expected


def test_days_until_greater_across_blocks(spark):
    rng = Random(9)
    readings = [
        (key, day(n), rng.randint(0, 9))
        for key in ("a", "b", None)
        for n in rng.sample(range(300), 40)
    ]

    def count_days_until_greater(key, start, value):
        return min(
            (
                (d - start).days
                for k, d, v in readings
                if k == key and d > start and v > value
            ),
            default=0,
        )

    df = create_small_df(spark, readings, "k string, d date, v int")
    actual = rows(with_days_until_greater(df, "wait", by="k", day="d", value="v"))
    assert actual == sort_rows(
        (*reading, count_days_until_greater(*reading)) for reading in readings
    )


def test_set_operators_ignore_duplicates_and_treat_null_as_value(spark):
    left_df = create_small_df(spark, [(1,), (1,), (2,), (None,)], "id int")
    right_df = create_small_df(spark, [(2,), (3,), (4,), (None,)], "id int")
    assert rows(count_set_overlap(left_df, right_df)) == [(5, 2, 1, 2, 3)]
    assert dict(rows(diff_snapshots(left_df, right_df))) == {
        None: "retained",
        1: "deleted",
        2: "retained",
        3: "new",
        4: "new",
    }


def test_subtotals_distinguish_null_keys_from_rollup_rows(spark):
    sales_df = create_small_df(
        spark,
        [("north", "x", 1), ("north", None, 2), (None, "x", 4)],
        "a string, b string, v int",
    )
    rollup_df = compute_subtotals(
        sales_df, {"detail": ["a", "b"], "subtotal": ["a"], "total": []}, F.sum("v")
    )
    assert rows(rollup_df) == [
        ("detail", None, "x", 4),
        ("detail", "north", None, 2),
        ("detail", "north", "x", 1),
        ("subtotal", None, "ALL", 4),
        ("subtotal", "north", "ALL", 3),
        ("total", "ALL", "ALL", 7),
    ]


def test_checks_count_violations_before_and_after_deduplication(spark):
    people = [(1, 1, None), (1, 1, None), (1, 2, "a"), (2, 1, "a"), (3, 1, None)]
    visits = [(10, 1, 5), (11, 9, 0), (11, 9, 0), (12, None, -1), (13, 2, None)]
    tables = {
        "people": checks.Table(
            create_small_df(spark, people, "id int, version int, name string"),
            ["id"],
            "version",
        ),
        "visits": checks.Table(
            create_small_df(spark, visits, "id int, person int, minutes int"), ["id"]
        ),
    }
    rules = [
        checks.NotNull("people", "name"),
        checks.NotNull("visits", "id"),
        checks.Positive("visits", "minutes"),
        checks.ForeignKeyCheck("visits", "person", parent="people"),
        checks.UniqueCheck("people", "id"),
        checks.UniqueCheck("people", "name"),
    ]
    assert rows(checks.run_checks(tables, rules)) == [
        ("not_null", "people.name", 3, 1),
        ("not_null", "visits.id", 0, 0),
        ("range", "visits.minutes", 3, 2),
        ("reference", "visits.person", 3, 2),
        ("unique", "people.id", 2, 0),
        ("unique", "people.name", 4, 2),
    ]


def test_partition_profile_matches_actual_shuffle(spark):
    keys_df = create_small_df(
        spark,
        [(key,) for key in [None, *["hot"] * 50, *map(str, range(49))]],
        "k string",
    )
    shuffled_rows = rows(keys_df.repartition(5, "k").select(spark_partition_id(), "k"))
    counts_by_partition = {
        partition_id: Counter(key for _, key in group)
        for partition_id, group in groupby(shuffled_rows, key=lambda row: row[0])
    }
    profile_df = profile_partitions(keys_df, "k", 5)
    assert rows(
        profile_df,
        "partition_no",
        "row_count",
        "key_count",
        "heaviest_key_rows",
        "times_fair_share",
    ) == [
        (
            partition_id,
            counts.total(),
            len(counts),
            max(counts.values()),
            counts.total() / 20,
        )
        for partition_id, counts in counts_by_partition.items()
    ]
    assert ("hot", 50) in rows(profile_df, "heaviest_key", "heaviest_key_rows")
