"""Tests for the CLI, run in the shared test Spark session."""

import re
import shutil

import pytest

from tests.support import rows
from tillhouse import cli
from tillhouse.jobs import find_jobs
from tillhouse.session import overridden
from tillhouse.sources.database import SETTINGS_PREFIX, Database
from tillhouse.warehouse import ROOT_SETTING


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture
def main(spark, root, caplog):
    """Yield a CLI runner, restoring the warehouse root and log level on teardown."""
    with overridden(spark, {ROOT_SETTING: ""}), caplog.at_level("INFO", "tillhouse"):
        yield lambda *args: cli.main([*map(str, args), "--warehouse", root])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())


def test_sql_can_query_views_over_stored_tables(sources, main, capsys):
    orders = [
        ("O1", "C1", "2024-01-05", None, None, 100),
        ("O2", "C1", "2024-02-05", None, None, 150),
    ]
    main("run", "daily_sales", sources(raw_orders=orders))
    capsys.readouterr()
    main("sql", "SELECT max(growth_pct) AS best FROM gold.v_mom_growth")
    assert "|50.0|" in capsys.readouterr().out


def test_tables_shows_row_count_and_publish_writes_to_jdbc(
    spark, sources, main, capsys
):
    main(
        "run",
        "period_sales",
        sources(raw_orders=[("O1", "C1", "2024-01-05", None, None, 100)]),
    )
    capsys.readouterr()
    main("tables", "gold")
    assert re.search(r"gold.period_sales *\|4 ", capsys.readouterr().out)

    with pytest.raises(RuntimeError, match="jdbc.url"):
        main("publish", "gold.period_sales")
    database = Database.in_process(spark)
    with overridden(spark, {f"{SETTINGS_PREFIX}url": database.url}):
        main("publish", "gold.period_sales")
    assert rows(database.query(spark, "SELECT * FROM period_sales")) == rows(
        spark.table("gold.period_sales")
    )


def test_sql_can_query_source_tables(sources, main, capsys):
    input_dir = sources(employees=[(1, "Ann"), (2, "bo"), (3, None)])
    main(
        "sql",
        "SELECT emp_name FROM employees WHERE emp_name ILIKE 'B_'",
        "--source-dir",
        input_dir,
    )
    assert re.findall(r"\w+", capsys.readouterr().out) == ["emp_name", "bo"]


def test_rebuild_gold_includes_silver_upserts(spark, sources, main):
    change = (1, 1, "2025-01-01 00:00:00Z", "N1", "C1", "2025-01-01", None, None, 5)
    input_dir = sources(
        raw_orders=[("O1", "C1", "2024-12-31", None, None, 100)], order_batches=[change]
    )
    main("run", "silver_build", input_dir)
    main("run", "incremental_order_upsert", input_dir)
    main("rebuild", "gold")
    assert rows(spark.table("gold.daily_sales"), "revenue_7day_sum") == [(100,), (105,)]


def test_strict_run_exits_with_error_on_stage_failure(main, empty_dir, tmp_path):
    shutil.copytree(
        empty_dir, tmp_path / "sources", ignore=shutil.ignore_patterns("raw_inventory*")
    )
    with pytest.raises(SystemExit, match="FAIL"):
        main("run", "run_layers", tmp_path / "sources", "--strict")


def test_stream_processes_available_data_and_terminates(spark, main, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/access_log.parquet", tmp_path)
    main("stream", "hourly_traffic", tmp_path)
    assert not spark.table("gold.hourly_traffic").isEmpty()


def test_fetch_writes_failures_to_dead_letter_table(spark, main, tmp_path):
    (tmp_path / "urls.txt").write_text(" no address \n\n")
    main("fetch", "feeds", tmp_path / "urls.txt", "--connections", 1)
    assert rows(spark.table("audit.dead_feeds"), "first_url", "error_type") == [
        ("no address", "InvalidUrl")
    ]
