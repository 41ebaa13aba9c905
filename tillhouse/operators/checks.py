"""Data-quality rules that count their violations, so that one failing rule never hides another.

Each rule produces two counts in one pass: over ``all_rows`` of a table, and over the ``kept_rows`` left
after removing duplicates and superseded versions. Each table is scanned once into a summary of its
distinct rows, holding only keys and violation flags, and all rules are evaluated against that summary.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from tillhouse.frames import union_all
from tillhouse.functions.numbers import null_to_zero
from tillhouse.session import run_concurrently
from tillhouse.storage import materialize

COUNT_COLUMNS = ("all_rows", "kept_rows")


@dataclass(frozen=True)
class Table:
    """A table to validate. Rows with the same ``key`` and ``version`` are duplicates; the latest version is kept."""

    rows: DataFrame
    key: Sequence[str]
    version: str | None = None

    def tally(self, rules: Sequence["Rule"]) -> "Table":
        """Materialize distinct rows of the columns the rules need, with ``all_rows`` and ``kept_rows`` counts."""
        dedup_cols = [*self.key, self.version] if self.version else self.key
        key_rule_cols = [rule.column for rule in rules if isinstance(rule, KeyRule)]
        flags = {
            rule.flag: rule.is_broken() for rule in rules if isinstance(rule, RowRule)
        }
        grouped = self.rows.withColumns(flags).groupBy(
            *dict.fromkeys([*dedup_cols, *key_rule_cols, *flags])
        )
        is_latest = lit(True)
        if self.version:
            is_latest = col(self.version).eqNullSafe(
                F.max(self.version).over(Window.partitionBy(*self.key))
            )
        counts_df = grouped.agg(F.count("*").alias("all_rows")).withColumn(
            "kept_rows", is_latest.cast("int")
        )
        return replace(self, rows=materialize(counts_df))


@dataclass(frozen=True)
class Rule(ABC):
    table: str
    column: str
    check_type: ClassVar[str]

    def finding(self, count_violations: Callable[[Column], Column]) -> Column:
        """Build the aggregate for this rule's report entry. ``count_violations`` maps a row count to its violations."""
        return struct(
            lit(self.check_type).alias("check_type"),
            lit(f"{self.table}.{self.column}").alias("target"),
            *[
                null_to_zero(F.sum(count_violations(col(name)))).alias(name)
                for name in COUNT_COLUMNS
            ],
        )


class RowRule(Rule):
    """A rule evaluated on each row independently."""

    @abstractmethod
    def is_broken(self) -> Column: ...

    @property
    def flag(self) -> str:
        """The name of the summary column that flags violations of this rule."""
        return f"_{type(self).__name__}_{self.column}"

    def violations(self, count: Column) -> Column:
        return when(col(self.flag), count)


class KeyRule(Rule):
    """A rule that compares values across rows."""

    @abstractmethod
    def check(self, summaries: Mapping[str, Table]) -> DataFrame: ...


class NotNull(RowRule):
    """Values must not be null; empty strings pass."""

    check_type = "not_null"

    def is_broken(self) -> Column:
        return col(self.column).isNull()


class Positive(RowRule):
    """Values must be above zero; null passes."""

    check_type = "range"

    def is_broken(self) -> Column:
        return col(self.column) <= 0


class NotNegative(RowRule):
    """Values must be zero or more; null passes."""

    check_type = "range"

    def is_broken(self) -> Column:
        return col(self.column) < 0


class UniqueCheck(KeyRule):
    """Counts violations as the row count minus the number of distinct non-null values."""

    check_type = "unique"

    def check(self, summaries: Mapping[str, Table]) -> DataFrame:
        counts_df = _count_by_value(summaries[self.table], self.column)
        allowed_count = col(self.column).isNotNull().cast("int")
        return _build_report(
            counts_df,
            self.finding(lambda count: greatest(count - allowed_count, lit(0))),
        )


@dataclass(frozen=True)
class ForeignKeyCheck(KeyRule):
    """Counts the rows whose value is null or has no matching key in the ``parent`` table."""

    parent: str
    check_type = "reference"

    def check(self, summaries: Mapping[str, Table]) -> DataFrame:
        parent = summaries[self.parent]
        parent_keys_df = parent.rows.select(*parent.key).toDF(self.column)
        orphans_df = _count_by_value(summaries[self.table], self.column).join(
            parent_keys_df, self.column, "left_anti"
        )
        return _build_report(orphans_df, self.finding(lambda count: count))


def _count_by_value(summary: Table, column: str) -> DataFrame:
    """Return both counts per value of ``column``, skipping the aggregation if the summary is already at that grain."""
    if [column] == list(summary.key) and not summary.version:
        return summary.rows
    return summary.rows.groupBy(column).agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS]
    )


def _build_report(df: DataFrame, *findings: Column) -> DataFrame:
    return df.agg(array(*findings).alias("findings")).select(inline("findings"))


def verdict(violations: Column) -> Column:
    return when(violations == 0, "PASS").otherwise("FAIL")


def run_checks(tables: Mapping[str, Table], rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule: ``check_type``, ``target``, and violation counts in ``all_rows`` and ``kept_rows``."""
    table_rules = {
        name: [rule for rule in rules if rule.table == name] for name in tables
    }
    tasks = [partial(table.tally, table_rules[name]) for name, table in tables.items()]
    summaries = dict(
        zip(
            tables,
            run_concurrently(tables[rules[0].table].rows.sparkSession, *tasks),
            strict=True,
        )
    )
    reports = [rule.check(summaries) for rule in rules if isinstance(rule, KeyRule)]
    for name, summary in summaries.items():
        if findings := [
            rule.finding(rule.violations)
            for rule in table_rules[name]
            if isinstance(rule, RowRule)
        ]:
            reports.append(_build_report(summary.rows, *findings))
    return union_all(reports)
