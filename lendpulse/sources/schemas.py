"""Schema declarations and validation for the input relations."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
)

from lendpulse.errors import SchemaMismatchError

LENDING = "lending"
CALL_CENTER = "call_center"

# Relations that feed the dashboard, grouped by source.
KPI_RELATIONS = {
    CALL_CENTER: ("calls", "agent_stats"),
    LENDING: ("loans", "loan_history", "borrowers", "payments"),
}

# Event-time column of each relation. Loans are omitted: they have several dates, any of which can validly be null.
EVENT_TIME_COLUMNS = {
    "calls": "call_at",
    "agent_stats": "stat_at",
    "loan_history": "effective_at",
    "borrowers": "created_at",
    "payments": "effective_at",
}

# Timestamp columns that reports filter on. A landed table is partitioned by the first and sorted by the rest.
TIME_FILTER_COLUMNS = {
    "calls": ("call_at",),
    "agent_stats": ("stat_at",),
    "loans": ("originated_at", "collection_start_at", "effective_at", "applied_at"),
    "loan_history": ("effective_at", "recorded_at", "collection_start_at"),
    "borrowers": ("created_at",),
    "payments": ("effective_at", "returned_at"),
}

RELATION_SCHEMAS = {
    "borrowers": """client_id bigint, created_at timestamp_ntz, phone string, email string,
        monthly_income decimal(18,2), pay_frequency string""",
    "loans": """loan_id bigint, client_id bigint, loan_number string, store_name string, status string,
        applied_at timestamp_ntz, originated_at timestamp_ntz, effective_at timestamp_ntz,
        collection_start_at timestamp_ntz, amount decimal(18,2), renews_loan_id bigint""",
    "loan_history": """entry_id bigint, loan_id bigint, effective_at timestamp_ntz, status string,
        outstanding_principal decimal(18,2), outstanding_total decimal(18,2),
        collection_start_at timestamp_ntz, recorded_at timestamp_ntz""",
    "payments": """payment_id bigint, loan_id bigint, effective_at timestamp_ntz, is_debit int, status string,
        returned_at timestamp_ntz, amount decimal(18,2), pay_method string, recorded_at timestamp_ntz""",
    "calls": """call_id bigint, call_at timestamp_ntz, campaign string, peer_account string, params string,
        disposition string, talk_seconds int, recorded_at timestamp_ntz""",
    "agent_stats": "agent string, stat_at timestamp_ntz, obj string",
    "agent_roster": "assignment_id bigint, agent string, site string, assigned_at timestamp_ntz",
    "leads": "loan_number string, received_at timestamp_ntz",
    "lead_records": "record_id bigint, saved_at timestamp_ntz, payload string",
    "source_replies": "reply_id bigint, fetched_at timestamp_ntz, body string",
    "dashboard_docs": "doc_id bigint, saved_at timestamp_ntz, body string",
}

_INTEGERS_BY_WIDTH = (BooleanType(), ByteType(), ShortType(), IntegerType(), LongType())


@cache
def schema_of(relation: str) -> StructType:
    """Return the declared schema of a relation."""
    if relation not in RELATION_SCHEMAS:
        raise ValueError(
            f"unknown relation {relation!r}; choose from {sorted(RELATION_SCHEMAS)}"
        )
    return StructType.fromDDL(RELATION_SCHEMAS[relation])


def _can_widen(from_type: DataType, to_type: DataType) -> bool:
    if from_type in _INTEGERS_BY_WIDTH and to_type in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(from_type) <= _INTEGERS_BY_WIDTH.index(to_type)
    if isinstance(from_type, DecimalType) and isinstance(to_type, DecimalType):
        return (
            0
            <= to_type.scale - from_type.scale
            <= to_type.precision - from_type.precision
        )
    return from_type == NullType() or (from_type, to_type) == (
        DateType(),
        TimestampNTZType(),
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str, parse_text: bool = False
) -> DataFrame:
    """Validate that `df` has every column in `schema`, and widen columns stored in a narrower type.

    Extra columns are kept. With `parse_text`, intended for untyped formats, strings are cast to any declared type.
    Time-zone-aware timestamps are rejected because their date would depend on the session time zone. All
    mismatches are reported in a single `SchemaMismatchError`.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors, casts = [], {}
    for field in schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif actual_type.simpleString() == field.dataType.simpleString():
            continue
        elif _can_widen(actual_type, field.dataType) or (
            parse_text and actual_type == StringType()
        ):
            casts[field.name] = col(field.name).cast(field.dataType)
        else:
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")
    return df.withColumns(casts) if casts else df


def align_to_table_schema(
    df: DataFrame, schema: StructType, table_name: str
) -> DataFrame:
    """Align `df` to a table's column order and types for insertion, filling missing columns with null."""
    unknown_cols = [column for column in df.columns if column not in schema.names]
    if unknown_cols:
        raise SchemaMismatchError(
            f"{table_name}: the table has no column {', '.join(unknown_cols)}"
        )
    aligned_cols = [
        col(column) if column in df.columns else lit(None).alias(column)
        for column in schema.names
    ]
    return conform_to_schema(df.select(*aligned_cols), schema, table_name)
