"""Salary reports by department. Employees with a null department form their own group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tillhouse.frames import format_output
from tillhouse.functions import is_true
from tillhouse.functions.numbers import rounded_mean
from tillhouse.load import Load
from tillhouse.operators.dedup import first_rows
from tillhouse.operators.joins import join_dimension
from tillhouse.session import run_concurrently
from tillhouse.sources.files import write_csv
from tillhouse.sources.tables import read_source
from tillhouse.warehouse import Warehouse

# A department is flagged as high-pay when its active headcount and average salary both exceed these thresholds.
HIGH_PAY_STAFF = 2
HIGH_PAY_SALARY = 65_000

# Inclusive bounds of the middle salary band.
MIDDLE_BAND = (50_000, 80_000)


def dept_payroll(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return active headcount and payroll per department, and export the result as CSV.

    Active employees with a null salary are written to ``audit.missing_salaries``.
    """
    active_employees = read_source(spark, source_dir, "employees").filter(
        col("status") == "active"
    )
    salary = col("salary")
    has_high_avg_salary = is_true(F.sum(salary) > count(salary) * HIGH_PAY_SALARY)
    payroll = active_employees.groupBy("dept").agg(
        count("*").alias("active_count"),
        count_if(salary.isNull()).alias("skipped_count"),
        F.sum(salary).alias("total_payroll"),
        rounded_mean(salary, 2).alias("avg_salary"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
        F.sum(salary * col("months_worked")).alias("annual_pay"),
        ((count("*") > HIGH_PAY_STAFF) & has_high_avg_salary).alias("is_high_pay"),
    )
    missing_salaries = active_employees.filter(salary.isNull()).select(
        "emp_id", "emp_name", "dept"
    )
    load = Load(spark, warehouse)
    run_concurrently(
        spark,
        lambda: write_csv(
            payroll, load.warehouse.folder("exports", "dept_payroll"), "overwrite"
        ),
        lambda: load.set_aside("missing_salaries", missing_salaries),
    )
    return format_output(payroll)


def top_salaries_per_dept(
    spark: SparkSession, source_dir: str, levels: int = 3
) -> DataFrame:
    """Return employees in each department's top ``levels`` distinct salaries, with its second-highest salary."""
    employees = read_source(spark, source_dir, "employees").filter(isnotnull("salary"))
    # A struct join key makes the join null-safe on department. Only distinct salaries are ranked,
    # which keeps window partitions small when many employees share a salary.
    employees = employees.withColumn("grade", struct("dept", "salary"))
    distinct_salaries = employees.select("dept", "salary").distinct()
    top_salaries = first_rows(
        distinct_salaries, ["dept"], [desc("salary")], max(levels, 2), "salary_rank"
    )
    second_highest = F.max(when(col("salary_rank") == 2, col("salary"))).over(
        Window.partitionBy("dept")
    )
    top_salaries = top_salaries.select(
        struct("dept", "salary").alias("grade"),
        "salary_rank",
        second_highest.alias("second_highest"),
    )
    top_earners = join_dimension(
        employees, top_salaries.filter(col("salary_rank") <= levels), "grade"
    )
    return format_output(
        top_earners,
        "emp_id",
        "dept",
        "emp_name",
        "salary",
        "salary_rank",
        "second_highest",
    )


def dept_salary_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count employees, and those paid above the company average, by department and salary band, including empty bands."""
    employees = read_source(spark, source_dir, "employees")
    salary = col("salary")
    company_totals = employees.agg(
        struct(F.sum(salary).alias("total"), count(salary).alias("staff"))
    ).scalar()
    employees = employees.withColumn(
        "is_above", salary * company_totals["staff"] > company_totals["total"]
    )
    lower_bound, upper_bound = MIDDLE_BAND
    band_conditions = {
        "low": salary < lower_bound,
        "middle": salary.between(lower_bound, upper_bound),
        "high": salary > upper_bound,
    }
    band_counts = [
        struct(
            lit(band).alias("band"),
            count_if(in_band).alias("employees"),
            count_if(in_band & col("is_above")).alias("above_average"),
        )
        for band, in_band in band_conditions.items()
    ]
    return (
        employees.groupBy("dept")
        .agg(array(*band_counts).alias("bands"))
        .select("dept", inline("bands"))
    )
