"""Tests for warehouse table naming, lineage and crash recovery."""

import uuid
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import crash_in, rows
from tillhouse import Load, Warehouse, storage
from tillhouse.frames import create_small_df
from tillhouse.session import run_concurrently, overridden, configure_session


def make_parts_df(spark, *records):
    return create_small_df(spark, records, "id bigint, part string")


def reopen_warehouse(warehouse):
    """Simulate a new session by opening the same root with a prefix that is not registered in the catalog."""
    return Warehouse(warehouse.spark, warehouse.root, f"again_{uuid.uuid4().hex}_")


@pytest.mark.parametrize("table", ["gold.../x", "gold.a b", "gold.", "tin.orders"])
def test_unsafe_table_names_are_rejected(spark, warehouse, table):
    with pytest.raises(ValueError, match="plain|Unknown layer"):
        warehouse.replace(table, spark.range(1))


def test_namespace_cannot_be_reused_with_different_root(spark, warehouse, tmp_path):
    warehouse.namespace("gold")
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).namespace("gold")


def test_new_session_discovers_and_appends_to_existing_tables(spark, warehouse):
    warehouse.replace("gold.split", make_parts_df(spark, (1, "a"), (2, "b")), ["part"])
    warehouse.replace("gold.split_but_empty", make_parts_df(spark), ["part"])
    warehouse.append("gold.plain", make_parts_df(spark, (1, "a")))
    reopened = reopen_warehouse(warehouse)
    assert rows(
        reopened.append(
            "gold.plain", make_parts_df(spark, (2, "b")).select("part", "id")
        )
    ) == [(1, "a"), (2, "b")]
    counts_df = reopened.row_counts(["gold.split", "gold.missing"])
    assert rows(counts_df) == [("gold.missing", None), ("gold.split", 2)]


def test_replace_drops_all_existing_partitions(spark, warehouse):
    with overridden(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.replace("gold.t", make_parts_df(spark, (1, "a")), ["part"])
        assert rows(
            warehouse.replace("gold.t", make_parts_df(spark, (2, "b")), ["part"])
        ) == [(2, "b")]


def test_drop_layer_permanently_deletes_tables_and_data(spark, warehouse):
    warehouse.replace("silver.stray", make_parts_df(spark, (1, "a")))
    warehouse.drop_layer("silver")
    assert reopen_warehouse(warehouse).contents("silver") == {}
    warehouse.append("silver.stray", make_parts_df(spark, (2, "b")))
    assert rows(reopen_warehouse(warehouse).read("silver.stray")) == [(2, "b")]


def test_append_ignores_uncommitted_files_from_crashed_write(spark, warehouse):
    warehouse.append("bronze.t", make_parts_df(spark, (1, "a")))
    stale_task_dir = Path(
        warehouse.folder("bronze", "t").removeprefix("file:"),
        "_temporary/0/task_1_0000_m_000000",
    )
    stale_task_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [2], "part": ["b"]}), stale_task_dir / "part-0.parquet"
    )
    assert rows(warehouse.append("bronze.t", make_parts_df(spark, (2, "b")))) == [
        (1, "a"),
        (2, "b"),
    ]


def test_partition_replacement_resumes_after_crash(spark, warehouse):
    warehouse.replace("silver.t", make_parts_df(spark, (1, "a"), (2, "b")), ["part"])
    with crash_in(Warehouse, "finish_replacement"):
        warehouse.replace_partitions(
            "silver.t", make_parts_df(spark, (3, "b"), (4, "c")), ["part"]
        )
    reopened = reopen_warehouse(warehouse)
    reopened.finish_replacement("silver.t", ["part"])
    assert rows(reopened.read("silver.t")) == [(1, "a"), (3, "b"), (4, "c")]


def test_incompletely_staged_partitions_are_not_committed(spark, warehouse):
    warehouse.replace("silver.t", make_parts_df(spark, (1, "a")), ["part"])
    warehouse.replace_partitions(
        "silver.t", make_parts_df(spark, (2, "a"), (3, "a")), ["part"]
    )
    assert not list(
        Path(warehouse.folder("silver", "t").removeprefix("file:"), "_staging").rglob(
            "*.parquet"
        )
    )
    with crash_in(storage.SharedPath, "write_text"):
        warehouse.replace_partitions(
            "silver.t", make_parts_df(spark, (4, "a")), ["part"]
        )
    warehouse.finish_replacement("silver.t", ["part"])
    assert rows(warehouse.read("silver.t")) == [(2, "a"), (3, "a")]


def test_each_layer_has_its_own_lineage_columns(spark, warehouse):
    load = Load(spark, warehouse, "batch-1")
    bronze_df = load.bronze("t", spark.range(1), "a.csv")
    silver_df = load.silver("t", bronze_df)
    gold_df = load.gold("t", silver_df)
    started_at = load.started_at.replace(tzinfo=None)
    assert rows(bronze_df, "_source_file", "_ingested_at", "_batch_id") == [
        ("a.csv", started_at, "batch-1")
    ]
    assert (silver_df.columns, gold_df.columns) == (
        ["id", "_silver_loaded_at"],
        ["id", "_gold_loaded_at"],
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    checkpoint_uri = storage.SharedPath(spark, storage.get_checkpoint_dir(spark)).uri()
    assert all(
        storage.SharedPath(spark, file).uri().startswith(checkpoint_uri)
        for file in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == [(0,), (1,), (2,)]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_directory_deletes_only_its_own_files_on_exit(spark):
    retained_df = storage.materialize(spark.range(1))
    with storage.ScratchDirectory(spark) as scratch:
        assert rows(scratch.store(spark.range(1))) == [(0,)]
    assert not scratch.exists()
    assert rows(retained_df) == [(0,)]


def test_temporary_results_from_other_threads_are_deleted_on_exit(spark):
    retained_df = storage.materialize(spark.range(1))
    with storage.short_lived_results():
        (temp_df,) = run_concurrently(
            spark, lambda: storage.materialize(spark.range(1))
        )
    assert not storage.SharedPath(spark, temp_df.inputFiles()[0]).exists()
    assert rows(retained_df) == [(0,)]


def test_configure_session_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.fileCompressionFactor", "3")
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    configure_session(session)
    assert session.conf.get("spark.sql.sources.fileCompressionFactor") == "3"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
