"""Strict JSON parsing and type conversion.

Fields are parsed as `variant` wherever their JSON type matters. This distinguishes `"12"` from `12` and prevents
one invalid field from affecting the others.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    inline_outer,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Options that make `to_json` and `from_json` preserve nulls and full timestamp precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator to block predicate pushdown.

    With a plain projection, Spark would inline their expressions into every filter that references them.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline_outer(array(values)))


def with_parsed_json(
    rows: DataFrame, input_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse the JSON in `input_col` into `output_col` using `schema`; null unless the entire input is valid.

    Spark's parsers ignore trailing content after the first value. To detect it, the input is wrapped in an
    array followed by a sentinel element, and is accepted only if the parser reaches the sentinel. The sentinel
    contains a hash of the input, so the input cannot spoof it with a second element of its own.
    """
    sentinel = xxhash64(input_col).cast("string")
    prefix, suffix = _get_json_wrapper(DataType.fromDDL(schema))
    wrapped_json = concat(
        lit("["), input_col, lit(f",{prefix}"), sentinel, lit(f"{suffix}]")
    )
    is_complete = (size(output_col) == 2) & get(output_col, 1).cast("string").contains(
        sentinel
    )
    parsed_df = with_pushdown_barrier(
        rows, **{output_col: parse_json(wrapped_json, f"array<{schema}>")}
    )
    return parsed_df.withColumn(output_col, when(is_complete, get(output_col, 0)))


def parse_json(text: Column, schema: str) -> Column:
    """Parse the first JSON value in `text` using `schema`, with Spark's non-standard extensions disabled."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _get_json_wrapper(data_type: DataType) -> tuple[str, str]:
    """Return the JSON prefix and suffix that make a number parse as `data_type` (string or variant leaves only)."""
    match data_type:
        case ArrayType():
            prefix = "["
            inner_type = data_type.elementType
            suffix = "]"
        case MapType():
            prefix = '{"":'
            inner_type = data_type.valueType
            suffix = "}"
        case StructType():
            prefix = f"{{{json.dumps(data_type[0].name)}:"
            inner_type = data_type[0].dataType
            suffix = "}"
        case _:
            return "", ""
    inner_prefix, inner_suffix = _get_json_wrapper(inner_type)
    return prefix + inner_prefix, inner_suffix + suffix


def is_object_array(parsed_array: Column) -> Column:
    """Check that an array of structs or maps parsed successfully and has no null elements."""
    return coalesce(
        forall(parsed_array, lambda element: element.isNotNull()), lit(False)
    )


def _is_number(variant: Column) -> Column:
    return schema_of_variant(variant).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def as_text(variant: Column) -> Column:
    """Cast a variant to a string; null unless it is a JSON string."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def as_number(variant: Column) -> Column:
    """Cast a variant to a double; null unless it is a JSON number."""
    return when(_is_number(variant), variant.try_cast("double"))


def as_money(variant: Column) -> Column:
    """Cast a variant to a decimal, rounding half away from zero to cents; null unless it is a JSON number in range."""
    return when(_is_number(variant), variant.try_cast("decimal(18,2)"))


def as_timestamp(variant: Column) -> Column:
    """Cast a variant to a timestamp; null unless it is a valid `yyyy-MM-dd HH:mm:ss[.ffffff]` value."""
    text = variant.try_cast("string")
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def as_type(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to `data_type`; null on a type mismatch or an out-of-range value."""
    match data_type:
        case StringType():
            return as_text(variant)
        case TimestampNTZType():
            return as_timestamp(variant)
        case BooleanType():
            return when(
                schema_of_variant(variant) == "BOOLEAN", variant.cast(data_type)
            )
        case IntegralType():
            return when(
                schema_of_variant(variant) == "BIGINT", variant.try_cast(data_type)
            )
        case FractionalType():
            return when(_is_number(variant), variant.try_cast(data_type))
    raise ValueError(
        f"a JSON value cannot fill a column of type {data_type.simpleString()}"
    )


def is_missing_or_null(variant: Column) -> Column:
    """Check whether a variant is missing or a JSON null."""
    return variant.isNull() | is_variant_null(variant)


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double, rejecting values such as `NaN` or `12d` that a plain cast accepts."""
    return when(text.rlike(r"\A[-+.0-9eE]+\z"), text.try_cast("double"))
