"""Employee reporting hierarchy. The data may contain dangling manager references and cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tillhouse.functions import is_true
from tillhouse.functions.numbers import null_to_zero, rounded_mean
from tillhouse.operators.links import resolve_hierarchy
from tillhouse.sources.tables import read_source


def employee_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee with their manager, direct report statistics and node type (Root, Inner or Leaf)."""
    employees = read_source(spark, source_dir, "employees")
    managers = employees.select(
        col("emp_id").alias("manager_id"),
        col("emp_name").alias("manager_name"),
        col("job_title").alias("manager_title"),
        col("salary").alias("manager_salary"),
    )
    team_stats = employees.groupBy(col("manager_id").alias("emp_id")).agg(
        count("*").alias("reports"),
        rounded_mean("age", 0).cast("int").alias("avg_report_age"),
    )
    node_type = (
        when(isnull("manager_id"), "Root")
        .when(isnotnull("reports"), "Inner")
        .otherwise("Leaf")
    )
    return (
        employees.join(team_stats, "emp_id", "left")
        .join(managers, "manager_id", "left")
        .select(
            "emp_id",
            "emp_name",
            "manager_name",
            "manager_title",
            is_true(col("salary") > col("manager_salary")).alias("earns_more"),
            null_to_zero("reports").alias("direct_reports"),
            "avg_report_age",
            node_type.alias("node_type"),
        )
    )


def reporting_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each employee's top-level ancestor, depth and descendant count, flagging broken or cyclic chains."""
    chains = resolve_hierarchy(
        read_source(spark, source_dir, "employees"), node="emp_id", parent="manager_id"
    )
    return chains.select(
        "emp_id",
        "chain_status",
        col("last_node").alias("top_emp_id"),
        col("depth").cast("int"),
        col("descendants").alias("all_reports"),
    )
