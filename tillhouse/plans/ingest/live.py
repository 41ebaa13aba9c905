"""Ingest from live HTTP services into bronze, with a dead-letter table for failed requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    json_array_length,
    lit,
    sequence,
    struct,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions import is_true
from tillhouse.load import Load
from tillhouse.operators.joins import join_dimension
from tillhouse.session import run_concurrently
from tillhouse.sources.web import Paginator, HttpService, paginate_by_number
from tillhouse.storage import ScratchDirectory


def write_fetch_outcomes(
    load: Load, name: str, outcomes: DataFrame, source: Column
) -> DataFrame:
    """Write successes to ``bronze.<name>`` and failures to ``audit.dead_<name>``; return both without ``body``.

    ``outcomes`` is read twice, so it should be materialized first.
    """
    is_ok = col("outcome") == "ok"
    succeeded, failed = run_concurrently(
        load.spark,
        lambda: load.bronze(name, outcomes.filter(is_ok), source),
        lambda: load.set_aside(f"dead_{name}", outcomes.filter(~is_ok)),
    )
    return format_output(succeeded).unionByName(format_output(failed)).drop("body")


def ingest_requests(
    load: Load,
    name: str,
    service: HttpService,
    requests: DataFrame,
    key: Sequence[str],
    paginator: Paginator | None = None,
) -> DataFrame:
    """Fetch each request's ``url``, plus subsequent pages if ``paginator`` is given; return each page's outcome."""
    with ScratchDirectory(load.spark) as scratch:
        return write_fetch_outcomes(
            load,
            name,
            scratch.store(service.fetch(requests, key, paginator)),
            col("url"),
        )


def ingest_numbered_feeds(
    load: Load,
    name: str,
    service: HttpService,
    feeds: DataFrame,
    key: Sequence[str],
    num_shards: int,
    page_param: str = "page",
) -> DataFrame:
    """Fetch each feed's ``url`` from page 1 up to the first empty or failed page.

    Unlike cursor pagination, numbered pages can be split across tasks: each shard (the ``lane`` column)
    fetches pages with a stride of ``num_shards``. Shards stop independently, and any pages after the
    feed's first empty or failed page are dropped.
    """
    shard, page_no = col("lane"), col("page_no")
    separator = when(col("url").contains("?"), "&").otherwise("?")
    requests = feeds.withColumn(
        "lane", explode(sequence(lit(1), lit(num_shards)))
    ).withColumn(
        "url", concat("url", separator, lit(f"{page_param}="), shard.cast("string"))
    )
    responses = service.fetch(
        requests, [*key, "lane"], paginate_by_number(page_param, step=num_shards)
    )
    numbered_pages = responses.withColumns(
        {"page_no": (page_no - 1) * num_shards + shard, "_feed": struct(*key)}
    ).drop("lane")
    has_records = (col("outcome") == "ok") & is_true(json_array_length("body") > 0)
    with ScratchDirectory(load.spark) as scratch:
        pages = scratch.store(numbered_pages)
        last_pages = (
            pages.filter(~has_records)
            .groupBy("_feed")
            .agg(F.min(page_no).alias("_last_page"))
        )
        pages_in_range = join_dimension(pages, last_pages, "_feed").filter(
            page_no <= col("_last_page")
        )
        return write_fetch_outcomes(
            load, name, pages_in_range.drop("_feed", "_last_page"), col("url")
        )
