"""Run the retail warehouse's batch and streaming jobs, ingest from HTTP services, and query stored tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import Job, find_jobs, summary
from tillhouse.load import Load
from tillhouse.plans.ingest.database import ingest_table
from tillhouse.plans.ingest.live import ingest_numbered_feeds, ingest_requests
from tillhouse.plans.layers.catalog import register_catalog
from tillhouse.plans.layers.gold import build_gold
from tillhouse.plans.layers.silver import build_silver
from tillhouse.plans.shop import AS_OF
from tillhouse.session import build_session
from tillhouse.sources import web
from tillhouse.sources.database import Database
from tillhouse.sources.tables import register_sources
from tillhouse.streaming.counters import (
    follow_daily_active_users,
    follow_hourly_traffic,
)
from tillhouse.streaming.inbox import FileStreamSource
from tillhouse.streaming.orders import follow_order_changes
from tillhouse.warehouse import LAYERS, ROOT_SETTING, Warehouse, get_unqualified_name

LAYER_BUILDERS = {"silver": build_silver, "gold": build_gold}
STREAMS = {
    "order_changes": follow_order_changes,
    "hourly_traffic": follow_hourly_traffic,
    "daily_active_users": follow_daily_active_users,
}
PAGINATION_STRATEGIES = {
    "cursor": web.paginate_by_cursor(),
    "linked": web.paginate_by_link(),
}

# Job parameter types exposed as CLI options, mapped to their string parsers.
_OPTION_TYPES: dict[type, Callable[[str], object]] = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
}


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_parameters = inspect.signature(args.job).parameters
    return args.job(
        spark,
        **{name: value for name, value in vars(args).items() if name in job_parameters},
    )


def _rebuild_layer(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return LAYER_BUILDERS[args.layer](Load(spark), args.as_of)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    source = FileStreamSource(args.inbox, args.files_per_batch, args.interval)
    STREAMS[args.name](Warehouse.of(spark), source).awaitTermination()


def _fetch_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    requests_df = (
        spark.read.text(args.urls)
        .selectExpr("trim(value) AS url", "url AS first_url")
        .filter("url != ''")
    )
    service = web.HttpService(
        policy=web.FetchPolicy(args.connections, args.requests_per_second)
    )
    if args.paging == "numbered":
        pages_df = ingest_numbered_feeds(
            Load(spark), args.table, service, requests_df, ["first_url"], args.lanes
        )
    else:
        pages_df = ingest_requests(
            Load(spark),
            args.table,
            service,
            requests_df,
            ["first_url"],
            PAGINATION_STRATEGIES.get(args.paging),
        )
    return pages_df.groupBy("outcome").count()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    register_catalog(Warehouse.of(spark))
    if args.source_dir:
        register_sources(spark, args.source_dir)
    return spark.sql(args.query)


def _count_table_rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse.of(spark)
    layers = [args.layer] if args.layer else LAYERS
    tables = [
        name
        for layer in layers
        for name, kind in warehouse.contents(layer).items()
        if kind == "TABLE"
    ]
    return warehouse.row_counts(tables).orderBy("table_name")


def _ingest_database_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    target = args.target or args.table.rpartition(".")[2].lower()
    return (
        ingest_table(
            Load(spark),
            Database.from_settings(spark),
            args.table,
            target,
            args.split_by,
        )
        .groupBy()
        .count()
    )


def _publish_table(spark: SparkSession, args: argparse.Namespace) -> None:
    df = Warehouse.of(spark).read(args.table)
    Database.from_settings(spark).write(
        args.target or get_unqualified_name(args.table), df, args.mode
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("source_dir", help="the folder of the source tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        option_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if option_type is bool:
            parser.add_argument(option, action="store_true")
        elif option_type in _OPTION_TYPES:
            parser.add_argument(
                option,
                type=_OPTION_TYPES[option_type],
                default=default,
                help=f"default: {default}",
            )


def _set_command(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame | None]
) -> None:
    """Bind ``command`` to ``parser`` and add its session and output options."""
    parser.set_defaults(command=command)
    parser.add_argument(
        "--warehouse",
        dest="root",
        required=command is not _run,
        help="the warehouse's root folder",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless the cluster's configuration names it"
    )
    if command not in (_stream, _publish_table):
        parser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        parser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet, instead of printing it",
        )
        parser.add_argument(
            "--explain",
            action="store_true",
            help="also print the plan that gives the result",
        )
        parser.add_argument(
            "--strict",
            action="store_true",
            help="exit with an error if a row has the status FAIL",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run = subparsers.add_parser(
        "run", help="run a job on the source tables; 'run --help' lists them all"
    )
    job_subparsers = run.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(find_jobs().items()):
        job_parser = job_subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        _add_job_options(job_parser, job)
        _set_command(job_parser, _run)

    rebuild = subparsers.add_parser(
        "rebuild", help="rebuild a layer from the stored one below it"
    )
    rebuild.add_argument("layer", choices=LAYER_BUILDERS)
    rebuild.add_argument(
        "--as-of", type=date.fromisoformat, default=AS_OF, help=f"default: {AS_OF}"
    )
    _set_command(rebuild, _rebuild_layer)

    stream = subparsers.add_parser(
        "stream", help="keep a table current from an inbox of Parquet files"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("inbox")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval",
        help="like '5 minutes'; without it, the stream ends once it has caught up",
    )
    _set_command(stream, _stream)

    fetch = subparsers.add_parser(
        "fetch", help="fetch JSON into a bronze table and its dead-letter table"
    )
    fetch.add_argument("table")
    fetch.add_argument("urls", help="text files with one URL per line")
    fetch.add_argument("--paging", choices=["numbered", *PAGINATION_STRATEGIES])
    fetch.add_argument(
        "--lanes",
        type=int,
        default=1,
        help="how many tasks share the pages of one numbered feed",
    )
    fetch.add_argument("--connections", type=int, default=web.FetchPolicy.connections)
    fetch.add_argument(
        "--requests-per-second", type=float, default=web.FetchPolicy.requests_per_second
    )
    _set_command(fetch, _fetch_feed)

    query = subparsers.add_parser("sql", help="query the warehouse's tables and views")
    query.add_argument("query")
    query.add_argument(
        "--source-dir",
        help="a folder of source tables to query as well, under their names",
    )
    _set_command(query, _run_query)

    tables = subparsers.add_parser(
        "tables", help="count the rows of every table, or of those in one layer"
    )
    tables.add_argument("layer", nargs="?", choices=LAYERS)
    _set_command(tables, _count_table_rows)

    pull = subparsers.add_parser(
        "pull",
        help="copy a table of the database that the session's settings name to bronze",
    )
    pull.add_argument("table", help="its name in the database")
    pull.add_argument(
        "--target", help="its name in bronze; by default the same, without the schema"
    )
    pull.add_argument(
        "--split-by",
        help="a number or date column by which several connections share the table",
    )
    _set_command(pull, _ingest_database_table)

    publish = subparsers.add_parser(
        "publish", help="copy a table to the database that the session's settings name"
    )
    publish.add_argument("table", help="like gold.daily_sales")
    publish.add_argument(
        "--target",
        help="its name in the database; by default the same, without the layer",
    )
    publish.add_argument(
        "--mode", choices=["error", "append", "ignore", "overwrite"], default="error"
    )
    _set_command(publish, _publish_table)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(args.master, {ROOT_SETTING: args.root} if args.root else None)
    result_df = args.command(spark, args)
    if result_df is None:
        return
    if args.explain:
        result_df.explain("formatted")
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
    if (
        args.strict
        and "status" in result_df.columns
        and not result_df.filter("status = 'FAIL'").isEmpty()
    ):
        raise SystemExit("At least one row has the status FAIL.")
