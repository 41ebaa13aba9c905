"""Parse messy CSV files using each file's own header.

Spark's CSV source applies one column order to all files and doesn't expose line numbers. These parsers
take a DataFrame of whole files (``file_path``, ``file_text``) instead. Quoted fields may contain commas
and doubled quotes, but not line breaks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    get,
    greatest,
    inline_outer,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions.dates import iso_date
from tillhouse.functions.numbers import null_to_zero, parse_number
from tillhouse.functions.text import trim_to_null

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"\G( *+{_QUOTED_PATTERN} *+|[^,]*+),"
# A field that starts with a quote needs a closing quote; a quote anywhere else is a literal character.
_VALID_FIELD_PATTERN = (
    rf' *+(?:{_QUOTED_PATTERN} *+(?=,|\z)|"(?:[^",]++|"")*+"[^,]*+|(?!")[^,]*+)'
)

SAMPLE_LINES = 3
# Minimum fraction of a column's non-null values that must match a type for it to be suggested.
TYPE_SUGGESTION_THRESHOLD = 0.9


def _unquote(field: Column) -> Column:
    field = trim(field)
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unquoted).otherwise(field)


def has_unclosed_quote(line: Column) -> Column:
    """Return whether any field in the line starts with a quote that is never closed."""
    return line.contains('"') & ~line.rlike(
        rf"\A(?:{_VALID_FIELD_PATTERN},)*+{_VALID_FIELD_PATTERN}\z"
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unclosed quote."""
    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1), _unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        ~has_unclosed_quote(line), fields
    )


def _with_header(files_df: DataFrame) -> DataFrame:
    """Split each file into ``lines`` and parse its column names into ``header``."""
    files_df = with_column_evaluated_once(
        files_df, "lines", split("file_text", r"\r?\n")
    ).select("file_path", "lines")
    column_names = transform(split_fields(col("lines")[0]), lambda name: trim(name))
    return with_column_evaluated_once(
        files_df, "header", coalesce(column_names, array())
    )


def _parse_data_lines(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the non-blank lines after the header into ``fields``, recording any parse error in ``problem``."""
    lines_df = (
        files_df.withColumn("width", size("header"))
        .select(
            "file_path",
            "width",
            *passthrough_cols,
            posexplode("lines").alias("index", "line"),
        )
        .filter((col("index") > 0) & (trim("line") != ""))
        .withColumn("line_num", col("index").cast("bigint") + 1)
    )
    parse_error = when(col("fields").isNull(), "unclosed quote").when(
        size("fields") != col("width"),
        format_string("%d fields instead of %d", size("fields"), "width"),
    )
    return with_column_evaluated_once(
        lines_df, "fields", split_fields(col("line"))
    ).withColumn("problem", parse_error)


def read_by_header(
    files_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse files that must contain ``columns``, in any order, and return the valid and rejected rows.

    Valid rows have ``file_path``, ``line_num`` and the columns as trimmed strings, null if empty. Rejected
    rows have ``file_path``, ``line_num``, ``line`` and ``problem``. A file with a missing column is rejected
    entirely and reported once, on its header line.
    """
    required_columns = lit(list(columns))
    files_df = _with_header(files_df).withColumn(
        "missing", array_except(required_columns, "header")
    )
    has_all_columns = size("missing") == 0
    column_indexes = transform(
        required_columns, lambda name: (array_position("header", name) - 1).cast("int")
    )
    lines_df = _parse_data_lines(
        files_df.filter(has_all_columns).withColumn("places", column_indexes), "places"
    )

    values = [
        trim_to_null(get("fields", col("places")[i])).alias(name)
        for i, name in enumerate(columns)
    ]
    valid_df = lines_df.filter(col("problem").isNull()).select(
        "file_path", "line_num", *values
    )
    rejected_lines_df = lines_df.filter(col("problem").isNotNull()).select(
        "file_path", "line_num", "line", "problem"
    )
    rejected_files_df = files_df.filter(~has_all_columns).select(
        "file_path",
        lit(1).alias("line_num"),
        col("lines")[0].alias("line"),
        concat(lit("header lacks "), array_join("missing", ", ")).alias("problem"),
    )
    return valid_df, rejected_lines_df.unionByName(rejected_files_df)


def _build_type_checks(value: Column) -> dict[str, Column]:
    """Map each candidate type, from narrowest to widest, to a predicate testing whether ``value`` matches it."""
    is_integer = value.rlike(r"\A-?(0|[1-9][0-9]*)\z")
    is_date = iso_date(value).isNotNull()
    has_time = value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}")
    return {
        "boolean": lower(value).isin("true", "false"),
        "int": is_integer & value.try_cast("int").isNotNull(),
        "bigint": is_integer & value.try_cast("bigint").isNotNull(),
        # Leading zeros indicate an identifier, such as a postcode, and a numeric cast would drop them.
        "double": parse_number(value).isNotNull() & ~value.rlike(r"\A-?0[0-9]"),
        "date": is_date,
        "timestamp": is_date | (has_time & value.try_cast("timestamp").isNotNull()),
        "string": value.isNotNull(),
    }


def infer_columns(files_df: DataFrame) -> DataFrame:
    """Infer column types from all well-formed lines, returning one row per file and header column.

    ``inferred_type`` is the narrowest type that matches every value. ``suggested_type`` is the narrowest
    that meets ``TYPE_SUGGESTION_THRESHOLD``, and ``misfit_count`` counts the values that don't match it.
    ``sample_values`` come from the first well-formed lines, and ``broken_lines`` counts malformed lines.
    A file without a header yields one row with a null ``column_name``.
    """
    files_df = _with_header(files_df)
    values_df = (
        _parse_data_lines(files_df)
        .filter(col("problem").isNull())
        .select("file_path", posexplode("fields").alias("index", "value"))
        .withColumn("value", trim_to_null("value"))
    )
    type_checks = _build_type_checks(col("value"))
    counts_df = values_df.groupBy("file_path", "index").agg(
        count("*").alias("rows"),
        struct(
            *[count_if(check).alias(name) for name, check in type_checks.items()]
        ).alias("fits"),
    )
    match_counts = col("fits")

    def find_narrowest_type(min_fraction: float) -> Column:
        min_matches = greatest(match_counts["string"] * min_fraction, lit(1))
        candidates = [
            when(
                match_counts[name] >= min_matches,
                struct(lit(name).alias("type"), match_counts[name].alias("fitting")),
            )
            for name in type_checks
        ]
        return coalesce(*candidates)

    suggestion = find_narrowest_type(TYPE_SUGGESTION_THRESHOLD)
    profile_df = (
        _extract_header_columns(files_df)
        .join(counts_df, ["file_path", "index"], "left")
        .select(
            "file_path",
            (col("index") + 1).alias("column_no"),
            "column_name",
            find_narrowest_type(1)["type"].alias("inferred_type"),
            suggestion["type"].alias("suggested_type"),
            col("rows").alias("row_count"),
            (col("rows") - match_counts["string"]).alias("null_count"),
            (match_counts["string"] - suggestion["fitting"]).alias("misfit_count"),
            coalesce("samples", array()).alias("sample_values"),
            (col("data_lines") - null_to_zero("rows"))
            .cast("bigint")
            .alias("broken_lines"),
        )
    )
    default_type = when(isnotnull("column_no"), "string")
    typed_df = profile_df.withColumns(
        {
            name: coalesce(name, default_type)
            for name in ("inferred_type", "suggested_type")
        }
    )
    return typed_df.fillna(0, ["row_count", "null_count", "misfit_count"])


def _extract_header_columns(files_df: DataFrame) -> DataFrame:
    """Return each header column's ``index``, ``column_name`` and ``samples``, with its file's ``data_lines`` count."""
    data_lines = F.filter("lines", lambda line, index: (index > 0) & (trim(line) != ""))
    valid_rows = F.filter(
        transform(data_lines, split_fields),
        lambda row: array_size(row) == size("header"),
    )
    sampled_df = with_column_evaluated_once(
        files_df, "first_rows", F.slice(valid_rows, 1, SAMPLE_LINES)
    )

    def build_column_struct(name: Column, index: Column) -> Column:
        samples = transform("first_rows", lambda row: trim_to_null(row[index]))
        return struct(
            index.alias("index"), name.alias("column_name"), samples.alias("samples")
        )

    column_structs = when(
        trim(col("lines")[0]) != "", transform("header", build_column_struct)
    )
    line_counts_df = sampled_df.withColumn("data_lines", size(data_lines))
    return line_counts_df.select(
        "file_path", "data_lines", inline_outer(column_structs)
    )
