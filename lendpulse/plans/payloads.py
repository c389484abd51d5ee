"""Decode loan application JSON payloads: result sets from the lending source, and single records.

An error page or truncated reply must never be mistaken for an empty or shorter result. Each reply is
therefore validated as a whole, and is usable only if it is an array containing only objects.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    exists,
    flatten,
    get,
    lit,
    map_values,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from lendpulse.functions.json_values import (
    as_money,
    as_number,
    as_text,
    as_timestamp,
    as_type,
    is_object_array,
    is_missing_or_null,
    with_parsed_json,
)
from lendpulse.sources.named import load

# JSON field names in the lending source's application payloads.
LOAN_NUMBER_FIELD = "DisplayNumber"
RECEIVED_AT_FIELD = "DateApplicationReceived"
AMOUNT_FIELD = "LoanAmount"


def _variant_struct_ddl(*field_names: str) -> str:
    escaped_names = (name.replace("`", "``") for name in dict.fromkeys(field_names))
    return f"struct<{','.join(f'`{name}`:variant' for name in escaped_names)}>"


def _with_parsed_objects(replies: DataFrame, element_type: str) -> DataFrame:
    parsed = with_parsed_json(replies, "body", f"array<{element_type}>", "objects")
    return parsed.withColumn("usable", is_object_array(col("objects")))


def _reply_error_reason() -> Column:
    return when(col("body").isNull(), "no_body").when(
        ~col("usable"), "not_an_array_of_objects"
    )


def decode_replies(replies: DataFrame) -> DataFrame:
    """Explode usable replies into one typed row per object. A missing or invalid field nulls only its own column."""
    parsed = _with_parsed_objects(
        replies, _variant_struct_ddl(LOAN_NUMBER_FIELD, RECEIVED_AT_FIELD, AMOUNT_FIELD)
    )
    objects = parsed.filter("usable").select(
        "reply_id", posexplode("objects").alias("index", "members")
    )
    return objects.select(
        "reply_id",
        (col("index") + 1).alias("position"),
        as_text(objects.members[LOAN_NUMBER_FIELD]).alias("loan_number"),
        as_timestamp(objects.members[RECEIVED_AT_FIELD]).alias("received_at"),
        as_money(objects.members[AMOUNT_FIELD]).alias("amount"),
    )


def find_invalid_replies(replies: DataFrame) -> DataFrame:
    """Return invalid replies with a `reason`. An empty array is a valid result and is not included."""
    invalid = _with_parsed_objects(
        replies, _variant_struct_ddl(LOAN_NUMBER_FIELD)
    ).filter(~col("usable"))
    return invalid.select(
        "reply_id", "fetched_at", _reply_error_reason().alias("reason"), "body"
    )


def reply_rows_to_series(
    replies: DataFrame, label: str = LOAN_NUMBER_FIELD, value: str = AMOUNT_FIELD
) -> DataFrame:
    """Extract the `label` and `value` fields of each reply into aligned arrays, preserving order and nulls."""
    objects = coalesce(when(col("usable"), col("objects")), array())
    return _with_parsed_objects(replies, _variant_struct_ddl(label, value)).select(
        "reply_id",
        "usable",
        transform(objects, lambda obj: as_text(obj[label])).alias("labels"),
        transform(objects, lambda obj: as_number(obj[value])).alias("datasets"),
    )


def decode_positional_batches(replies: DataFrame, schema: StructType) -> DataFrame:
    """Decode each reply into a `rows` array matching `schema`, with a rejection `reason` if it is invalid.

    Values are mapped to columns by position, not by name. Null is valid for every column. A single object
    with the wrong number of fields, or a single value of the wrong type, invalidates the whole batch.
    """
    fields = list(enumerate(schema))

    def cast_to_schema(values: Column) -> Column:
        return struct(
            *(
                as_type(get(values, i), field.dataType).alias(field.name)
                for i, field in fields
            )
        )

    def flag_failed_casts(values: Column, row: Column) -> Column:
        return array(
            *(
                row[field.name].isNull() & ~is_missing_or_null(get(values, i))
                for i, field in fields
            )
        )

    reason = (
        _reply_error_reason()
        .when(
            exists("values", lambda values: size(values) != len(schema)),
            "wrong_number_of_values",
        )
        .when(
            array_contains(
                flatten(zip_with("values", "rows", flag_failed_casts)), True
            ),
            "value_does_not_fit",
        )
    )
    return (
        _with_parsed_objects(replies, "map<string,variant>")
        .withColumn("values", transform("objects", map_values))
        .withColumn("rows", transform("values", cast_to_schema))
        .select("reply_id", "rows", reason.alias("reason"))
    )


def decode_lead_records(records: DataFrame) -> DataFrame:
    """Add `loan_number` and `received_at` from each record's payload, and a `reason` if it is invalid."""
    parsed = with_parsed_json(
        records,
        "payload",
        _variant_struct_ddl(LOAN_NUMBER_FIELD, RECEIVED_AT_FIELD),
        "members",
    )
    typed = parsed.withColumns(
        {
            "loan_number": nullif(as_text(parsed.members[LOAN_NUMBER_FIELD]), lit("")),
            "received_at": as_timestamp(parsed.members[RECEIVED_AT_FIELD]),
        }
    )
    reason = (
        when(col("members").isNull(), "not_a_json_object")
        .when(col("loan_number").isNull(), "no_loan_number")
        .when(col("received_at").isNull(), "no_valid_time")
    )
    return typed.withColumn("reason", reason).drop("members")


def run_reply_rows_to_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reply's loan numbers and amounts as aligned label and value arrays."""
    return reply_rows_to_series(load(spark, folder, "source_replies"))
