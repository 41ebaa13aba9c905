"""Jobs that process recorded HTTP API responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    from_json,
    get,
    isnull,
    lit,
    map_entries,
    map_values,
    min_by,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions import ColumnOrName
from tillhouse.functions.numbers import null_to_zero
from tillhouse.load import Load
from tillhouse.operators.dedup import get_first_records, first_rows, get_latest_records
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.links import traverse_linked_lists
from tillhouse.plans.ingest.live import write_fetch_outcomes
from tillhouse.sources import web
from tillhouse.sources.json_text import explode_with_position, is_json
from tillhouse.sources.responses import (
    parse_successful_responses,
    live_weather_readings,
)
from tillhouse.sources.tables import read_for_parsing, read_source
from tillhouse.storage import ScratchDirectory, materialize
from tillhouse.warehouse import Warehouse

NOT_AVAILABLE = "N/A"
FIRST_CURSOR = "start"


def _read_api_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_for_parsing(spark, source_dir, "api_responses")


def _or_not_available(value: ColumnOrName) -> Column:
    return coalesce(value, lit(NOT_AVAILABLE))


def land_live_weather(load: Load, calls: DataFrame) -> DataFrame:
    """Overwrite ``bronze.weather_live`` with the readings from the recorded API calls."""
    return load.bronze("weather_live", live_weather_readings(calls), "api:weather")


def api_fetch_outcomes(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify recorded requests by the retry policy; write successes to bronze and failures to a dead-letter table.

    Missing responses, 429 and 5xx are retried, up to four attempts. The first non-retryable attempt
    determines the outcome; if there is none, the request is marked as exhausted.
    """
    status = col("status_code")
    is_transient = col("is_transient")
    calls = read_source(spark, source_dir, "api_responses")
    attempts = first_rows(
        calls, ["request_id"], ["call_id"], web.MAX_ATTEMPTS, "attempts"
    )
    attempts = attempts.withColumn(
        "is_transient",
        status.isNull() | (status == web.TOO_MANY_REQUESTS) | (status >= 500),
    )
    terminal_attempt_no = when(~is_transient, col("attempts"))
    outcome = (
        when(is_transient, "exhausted")
        .when(status >= 400, "client_error")
        .when(is_json("body"), "ok")
        .otherwise("bad_body")
    )
    outcomes = get_first_records(
        attempts,
        ["request_id"],
        [terminal_attempt_no.asc_nulls_last(), desc("attempts")],
    ).select(
        "request_id",
        outcome.alias("outcome"),
        "attempts",
        "call_id",
        "endpoint",
        "resource_key",
        "status_code",
        "error_type",
        "body",
    )
    source = concat(lit("api:"), "endpoint")
    with ScratchDirectory(spark) as scratch:
        return write_fetch_outcomes(
            Load(spark, warehouse), "api_requests", scratch.store(outcomes), source
        )


def _get_latest_pages(calls: DataFrame, endpoint: str) -> DataFrame:
    """Return the parsed ``doc`` of the latest successful call for each resource key and page token."""
    pages = parse_successful_responses(
        calls.filter(col("page_token").isNotNull()), endpoint
    )
    key = ["resource_key", "page_token"]
    return get_latest_records(pages, key, ["call_id"]).select(*key, "doc")


def api_paged_posts(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each board's posts from page 1 up to the first empty or missing page.

    A board that ends on a missing page may be incomplete, and is listed in ``audit.incomplete_boards``.
    """
    calls = _read_api_calls(spark, source_dir).filter(col("endpoint") == "posts")
    numbered_calls = calls.filter(col("page_token").rlike(r"\A[1-9][0-9]{0,17}\z"))
    board = col("resource_key").alias("board")
    page_no = col("page_no")
    pages = materialize(
        _get_latest_pages(numbered_calls, "posts").select(
            board,
            col("page_token").cast("bigint").alias("page_no"),
            size("doc").alias("posts"),
            "doc",
        )
    )
    # Pagination can only stop at page 1 or right after a non-empty page. Pick the first such page with no posts.
    next_pages = pages.filter(col("posts") > 0).select(
        "board", (page_no + 1).alias("page_no")
    )
    stop_pages = (
        calls.select(board, lit(1).alias("page_no"))
        .unionByName(next_pages)
        .unionByName(pages.drop("doc"), allowMissingColumns=True)
        .groupBy("board", "page_no")
        .agg(F.max("posts").alias("posts"))
        .filter(null_to_zero("posts") == 0)
        .groupBy("board")
        .agg(
            F.min(page_no).alias("stop_page"),
            min_by(isnull("posts"), page_no).alias("is_missing"),
        )
    )
    Load(spark, warehouse).report(
        "incomplete_boards", stop_pages.filter("is_missing").drop("is_missing")
    )
    reachable_pages = join_dimension(pages, stop_pages, "board").filter(
        page_no < col("stop_page")
    )
    return explode_with_position(
        reachable_pages, "doc", "item_no", "board", "page_no"
    ).select(
        "board",
        page_no.cast("int"),
        "item_no",
        col("element.id").alias("post_id"),
        col("element.userId").alias("user_id"),
        "element.title",
    )


def api_cursor_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each thread's comments, following next-page cursors until there is no next page or a cycle is found."""
    thread = col("resource_key").alias("thread")
    pages = materialize(
        _get_latest_pages(_read_api_calls(spark, source_dir), "comments").select(
            thread, "page_token", "doc.*"
        )
    )
    visited = traverse_linked_lists(
        pages, by="thread", node="page_token", link="next", start=FIRST_CURSOR
    )
    reachable_pages = pages.join(visited, ["thread", "page_token"])
    return explode_with_position(
        reachable_pages, "results", "item_no", "thread", "step"
    ).select(
        "thread",
        col("step").cast("int").alias("page_no"),
        "item_no",
        col("element.id").alias("comment_id"),
        col("element.body").alias("comment_text"),
    )


def api_posts_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest version of each fetched post, enriched with author details (N/A where missing)."""
    calls = _read_api_calls(spark, source_dir)
    versions = explode_with_position(
        parse_successful_responses(calls, "posts"), "doc", "item_no", "call_id"
    ).select(
        "call_id",
        "item_no",
        col("element.id").alias("post_id"),
        "element.title",
        col("element.userId").alias("user_id"),
    )
    posts = get_latest_records(
        versions.filter(col("post_id").isNotNull()), ["post_id"], ["call_id", "item_no"]
    )
    authors = get_latest_records(
        parse_successful_responses(calls, "users"), ["resource_key"], ["call_id"]
    )
    keyed_posts = posts.withColumn("resource_key", col("user_id").cast("string"))
    return join_dimension(
        keyed_posts, authors.select("resource_key", "doc"), "resource_key", "left"
    ).select(
        "post_id",
        "title",
        "user_id",
        _or_not_available("doc.name").alias("user_name"),
        _or_not_available("doc.email").alias("user_email"),
        _or_not_available("doc.company.name").alias("user_company"),
        _or_not_available("doc.address.city").alias("user_city"),
    )


def api_countries_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten each fetched country to one row, with its first capital and currency and defaults for missing values."""
    # Parsing sorts object keys, so read currencies and languages from the raw JSON to preserve their order.
    raw_json = from_json("body", "array<string>").alias("text")
    responses = parse_successful_responses(
        _read_api_calls(spark, source_dir), "countries"
    ).select("call_id", "doc", raw_json)
    countries = explode_with_position(
        responses, arrays_zip("doc", "text"), "item_no", "call_id"
    )
    ordered_maps = from_json(
        "element.text", "currencies map<string, variant>, languages map<string, string>"
    )
    country = col("element.doc")
    currency = get(map_entries("keyed.currencies"), 0)
    languages = array_compact(map_values("keyed.languages"))
    return with_column_evaluated_once(countries, "keyed", ordered_maps).select(
        "call_id",
        "item_no",
        country["name"]["common"].alias("common_name"),
        country["name"]["official"].alias("official_name"),
        _or_not_available(country["region"]).alias("region"),
        _or_not_available(country["subregion"]).alias("subregion"),
        _or_not_available(get(country["capital"], 0)).alias("capital"),
        null_to_zero(country["population"]).alias("population"),
        null_to_zero(country["area"]).alias("area_km2"),
        _or_not_available(currency["key"]).alias("currency"),
        _or_not_available(try_variant_get(currency["value"], "$.name", "string")).alias(
            "currency_name"
        ),
        _or_not_available(when(size(languages) > 0, array_join(languages, ", "))).alias(
            "languages"
        ),
        coalesce(country["timezones"], array()).alias("timezones"),
    )


def api_forecast_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per forecast day from responses that contain one array per metric."""
    daily = parse_successful_responses(
        _read_api_calls(spark, source_dir), "forecast"
    ).select("call_id", "resource_key", "doc.daily.*")
    days = transform(
        "time",
        lambda day, index: struct(
            day.alias("forecast_date"),
            get("temperature_2m_max", index).alias("temp_max_c"),
            get("precipitation_sum", index).alias("precipitation_mm"),
        ),
    )
    forecast = explode_with_position(
        daily, days, "day_no", "call_id", col("resource_key").alias("city")
    )
    return forecast.select("call_id", "day_no", "city", "element.*")
