"""File readers and writers. Writers fail if the output directory exists, unless ``mode`` specifies otherwise."""

import uuid
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    substr,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.frames import create_small_df
from tillhouse.session import use_default_file_size, get_shuffle_partitions
from tillhouse.sources.csv_text import has_unclosed_quote
from tillhouse.storage import SharedPath

CORRUPT_RECORD = "_corrupt_record"

# RFC 4180 CSV: quotes inside a quoted field are doubled, and surrounding whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's readers skip empty and hidden files. These are usually marker files,
# so they are read on the driver, up to this total size.
MAX_HIDDEN_BYTES = 64 * 2**20

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "_source_file": col("_metadata.file_path"),
            "_source_bytes": col("_metadata.file_size"),
        }
    )


def _add_corrupt_record_field(schema: StructType) -> StructType:
    return StructType(list(schema)).add(CORRUPT_RECORD, "string")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read raw CSV files with a header. An empty field is null, and a quoted empty field is an empty string.

    Each row includes its ``_source_file`` and that file's ``_source_bytes``. A record that doesn't match the
    schema keeps its raw text in ``_corrupt_record``. Large files are split across tasks unless ``line_breaks``
    enables multiline values. By default, these are detected with a quick scan of the lines.
    """
    if line_breaks is None:
        line_breaks = (
            not spark.read.text(path).filter(has_unclosed_quote(col("value"))).isEmpty()
        )
    # Use a null marker that no export contains; otherwise Spark would also read "" as null.
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=line_breaks, nullValue=uuid.uuid4().hex
    )
    return _with_file_metadata(
        reader.schema(_add_corrupt_record_field(schema)).csv(path)
    )


def read_json_arrays(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON array files into one row per element, with the same extra columns as ``read_csv``."""
    return _with_file_metadata(
        spark.read.schema(_add_corrupt_record_field(schema)).json(path, multiLine=True)
    )


def read_log_lines(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    """Read every physical line of the log files under ``path`` as ``line_id``, ``log_file`` and ``log_line``.

    ``line_id`` increases monotonically within each file, with gaps. It needs no shuffle, however files are split.
    """
    lines_df = spark.read.text(
        path, recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    # Only a file's last split can be shorter. That can only increase its index, so order is preserved.
    split_index = expr("_metadata.file_block_start DIV _metadata.file_block_length")
    split_index = least(split_index, lit(2 ** (63 - _ROW_BITS) - 1))
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return lines_df.select(
        (shiftleft(split_index, _ROW_BITS) + row_index).alias("line_id"),
        col("_metadata.file_path").alias("log_file"),
        col("value").alias("log_line"),
    )


def read_named_logs(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    """Read logs like ``read_log_lines``, with the file name prefix as ``log_name`` (app for app.log.1)."""
    lines_df = read_log_lines(spark, path, name_pattern)
    log_name = substring_index(substring_index("log_file", "/", -1), ".", 1)
    return lines_df.select("line_id", log_name.alias("log_name"), "log_line")


def read_landing_folder(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    """Read one row per file, including empty and hidden files.

    The columns are ``file_path`` (relative to ``path``), ``landed_at`` and ``file_text``.
    """
    root = f"{SharedPath(spark, path).uri()}/"
    files_df = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    visible_df = files_df.select(
        substr("path", lit(len(root) + 1)), "modificationTime", "content"
    )
    return (
        _read_skipped_files(spark, root, name_pattern)
        .union(visible_df)
        .select(
            "file_path",
            "landed_at",
            make_valid_utf8(col("content").cast("string")).alias("file_text"),
        )
    )


def _read_skipped_files(spark: SparkSession, root: str, name_pattern: str) -> DataFrame:
    def is_hidden(name: str) -> bool:
        has_hidden_name = (
            name.startswith(".")
            or name.startswith("_")
            and "=" not in name
            or name.endswith("._COPYING_")
        )
        return has_hidden_name and not name.startswith(
            ("_metadata", "_common_metadata")
        )

    sizes = {
        name: size
        for name, size in SharedPath(spark, root).file_sizes()
        if fnmatchcase(name.rpartition("/")[2], name_pattern)
        and (not size or any(map(is_hidden, name.split("/"))))
    }
    if sum(sizes.values()) > MAX_HIDDEN_BYTES:
        raise ValueError(
            f"Spark can't read hidden files; rename the large ones, like {max(sizes, key=sizes.get)}."
        )
    files = {name: SharedPath(spark, root + name) for name in sizes}
    rows = [
        (name, file.modified_at(), file.read_bytes()) for name, file in files.items()
    ]
    return create_small_df(
        spark, rows, "file_path string, landed_at timestamp, content binary"
    )


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    df.write.options(**_CSV_DIALECT).csv(path, mode=mode)


def write_json_lines(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write one JSON object per row and return a DataFrame that reads the output."""
    df.write.json(path, mode=mode, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_text_lines(lines_df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write a single string column as UTF-8 lines and return a DataFrame that reads the output."""
    lines_df.write.mode(mode).text(path)
    return lines_df.sparkSession.read.text(path).toDF(*lines_df.columns)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    mode: str = "error",
    files_per_folder: int | None = None,
) -> DataFrame:
    """Write Parquet partitioned by ``partition_col`` and return a DataFrame that reads the output.

    Each partition directory gets ``files_per_folder`` files, or fewer if it has very few rows. By default the
    file count depends on size: a small partition gets one file, and a large one is split across tasks as needed.
    """
    if files_per_folder is None:
        repartitioned_df = df.hint("rebalance", partition_col)
    elif files_per_folder < 1:
        raise ValueError("files_per_folder must be at least 1")
    else:
        # Assign a directory's files to consecutive tasks so that no task merges two of them.
        num_tasks = max(files_per_folder, get_shuffle_partitions(df.sparkSession))
        file_index = pmod(xxhash64(*df.columns), lit(files_per_folder))
        repartitioned_df = df.repartitionById(
            num_tasks,
            pmod(F.hash(partition_col) + file_index, lit(num_tasks)).cast("int"),
        )
    with use_default_file_size(df.sparkSession):
        repartitioned_df.write.option("partitionOverwriteMode", "static").parquet(
            path, mode=mode, partitionBy=partition_col
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)
