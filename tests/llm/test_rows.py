"""Test that join_findings matches a plain join regardless of filter saturation, and that samples are bounded."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.support import rows
from tillhouse.llm.rows import bounded_sample, join_findings, unpack_row


@pytest.mark.parametrize("cells", [1, 2**21], ids=["full filter", "sparse filter"])
def test_join_findings_matches_plain_join(spark, monkeypatch, cells, as_if_large):
    monkeypatch.setattr("tillhouse.llm.rows.MAX_FILTER_CELLS", cells)
    docs = spark.range(2000).select(nullif("id", lit(0)).alias("doc_id"))
    findings = spark.range(0, 4000, 7).selectExpr("id AS key", "-id AS note")
    for how, result_columns in {"left": ["note"], "left_anti": []}.items():
        expected = docs.join(findings, col("doc_id") == col("key"), how).drop("key")
        assert rows(
            unpack_row(
                join_findings(docs, docs["doc_id"], findings, how), *result_columns
            )
        ) == rows(expected)


@pytest.mark.parametrize("size", [0, 30, 5000])
def test_sample_is_bounded_and_independent_of_partitioning(spark, size):
    single_partition, multi_partition = (
        rows(bounded_sample(spark.range(size, numPartitions=count), 50, "id"))
        for count in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == min(
        size, 50
    )
