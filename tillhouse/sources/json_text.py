"""Strict JSON parsing against a declared schema.

``from_json`` accepts trailing content after the document, and nulls an entire array if one element
has the wrong type. Here the whole string must be well-formed, and a type mismatch nulls only the
affected value. The top-level array, or each array in the top-level object, is split into elements
before casting, so the parser's size limits apply per element rather than per document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    from_json,
    isnotnull,
    json_object_keys,
    length,
    lit,
    posexplode,
    raise_error,
    schema_of_variant,
    size,
    struct,
    substring_index,
    transform,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructType,
)

from tillhouse.frames import with_column_evaluated_once
from tillhouse.functions import ColumnOrName, is_true

# Maximum string length that Spark's JSON parser accepts. Its per-element limit, 128 MB, is higher.
MAX_STRING_LENGTH = 20_000_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _wrap_with_checksum(json_col: ColumnOrName) -> Column:
    """Wrap the input as ``{"doc": input, "seal": checksum}``. The checksum is its own hash, so it can't forge it."""
    return concat(
        lit('{"doc":'),
        json_col,
        lit(',"seal":'),
        xxhash64(json_col).cast("string"),
        lit("}"),
    )


def is_json(json_col: ColumnOrName) -> Column:
    """Return whether the input is exactly one well-formed JSON value, without materializing it. False for null."""
    checksum_matches = from_json(
        _wrap_with_checksum(json_col), "seal bigint", _STRICT_JSON_OPTIONS
    )["seal"] == xxhash64(json_col)
    return is_true(
        checksum_matches & (size(json_object_keys(_wrap_with_checksum(json_col))) == 2)
    )


def _is_parseable(json_col: str, data_type: DataType) -> Column:
    opening_pattern = r"\[" if isinstance(data_type, ArrayType) else r"\{"
    return is_json(json_col) & col(json_col).rlike(rf"\A\s*+{opening_pattern}")


def _extract_typed_value(variant: Column, path: str, data_type: DataType) -> Column:
    """Extract the value at ``path``, or null if it doesn't match ``data_type``. Any value can be read as a string."""
    if isinstance(data_type, StructType):
        fields = [
            _extract_typed_value(variant, f"{path}['{f.name}']", f.dataType).alias(
                f.name
            )
            for f in data_type
        ]
        return when(
            try_variant_get(variant, path, "struct<>").isNotNull(), struct(*fields)
        )
    if isinstance(data_type, ArrayType):
        elements = try_variant_get(variant, path, "array<variant>")
        return transform(
            elements,
            lambda element: _extract_typed_value(element, "$", data_type.elementType),
        )
    value = try_variant_get(variant, path, data_type.simpleString())
    if isinstance(data_type, StringType):
        return value
    actual_type = schema_of_variant(try_variant_get(variant, path, "variant"))
    if isinstance(data_type, IntegralType):
        return when(actual_type == "BIGINT", value)
    if isinstance(data_type, DoubleType):
        return when(
            substring_index(actual_type, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE"),
            value,
        )
    raise TypeError(f"JSON can't be read strictly as {data_type.simpleString()}")


def _get_variant_type(data_type: DataType) -> str:
    return "array<variant>" if isinstance(data_type, ArrayType) else "variant"


def _cast_variant(variant: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            variant,
            lambda element: _extract_typed_value(element, "$", data_type.elementType),
        )
    return _extract_typed_value(variant, "$", data_type)


def with_parsed_json(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse ``json_col`` with ``schema`` into ``doc``, which is null for malformed JSON or the wrong top-level type.

    A well-formed document with a value exceeding the parser's limits is not dropped. It fails the job
    with an error that identifies the row by its first column.
    """
    data_type = DataType.fromDDL(schema)
    variants = col("_parts.doc")
    if isinstance(data_type, StructType):
        variant_schema = (
            "struct<"
            + ", ".join(
                f"`{field.name}`: {_get_variant_type(field.dataType)}"
                for field in data_type
            )
            + ">"
        )
        document = struct(
            *[
                _cast_variant(variants[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
        )
    else:
        variant_schema = _get_variant_type(data_type)
        document = _cast_variant(variants, data_type)
    parsed = when(
        _is_parseable(json_col, data_type),
        from_json(
            _wrap_with_checksum(json_col),
            f"doc {variant_schema}, fault string",
            _STRICT_JSON_OPTIONS,
        ),
    )
    # Within the length limit, a corrupt record can only mean a non-array value in an array field.
    is_too_large = col("_parts.fault").isNotNull() & (
        length(json_col) > MAX_STRING_LENGTH
    )
    id_col = df.columns[0]
    size_error = raise_error(
        format_string(f"A JSON value in {id_col} %s is too large to be read.", id_col)
    )
    validated_doc = when(is_too_large, size_error).when(isnotnull("_parts"), document)
    return with_column_evaluated_once(
        with_column_evaluated_once(df, "_parts", parsed), "doc", validated_doc
    ).drop("_parts")


def find_unparseable_rows(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Return the rows for which ``with_parsed_json`` yields a null ``doc``, without extracting any JSON fields."""
    return df.filter(~_is_parseable(json_col, DataType.fromDDL(schema)))


def explode_with_position(
    df: DataFrame,
    array_col: ColumnOrName,
    position_col: str,
    *passthrough_cols: ColumnOrName,
) -> DataFrame:
    """Explode an array into one row per ``element``, with a 1-based ``position_col`` and the ``passthrough_cols``."""
    exploded_df = df.select(
        *passthrough_cols, posexplode(array_col).alias(position_col, "element")
    )
    return exploded_df.withColumn(position_col, col(position_col) + 1)
