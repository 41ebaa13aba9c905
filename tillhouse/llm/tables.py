"""The tables of a text corpus and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import configure_session
from tillhouse.sources.tables import repartition_for_parallelism, source_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read ``<source_dir>/<table_name>.parquet`` with its declared schema."""
    configure_session(spark)
    path = source_path(source_dir, table_name)
    return repartition_for_parallelism(
        spark.read.schema(SCHEMAS[table_name]).parquet(path), path
    )
