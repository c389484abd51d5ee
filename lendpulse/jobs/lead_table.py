"""Maintain the call center's lead table with clear, append, save, upsert and merge jobs.

Each job identifies its target by source and table name and updates it atomically. The target can be a file-based
or database table. The `run_` entry points never modify their input folder: they work on a copy of its leads.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, inline, lit

from lendpulse.functions.times import trailing_days
from lendpulse.operators.rows import latest_per_key, union_by_name, within
from lendpulse.plans.payloads import decode_lead_records, decode_positional_batches
from lendpulse.session import cached, resolve_output_folder
from lendpulse.sources.named import FolderSource, Sources, load
from lendpulse.sources.schemas import CALL_CENTER
from lendpulse.sources.tables import Table
from lendpulse.vocabulary import REPORTING_DATE

LEAD_TABLE = "leads"


def _select_target_columns(target_df: DataFrame, df: DataFrame) -> DataFrame:
    """Select the two required lead columns, plus any audit columns that exist in the target."""
    required_columns = ("loan_number", "received_at")
    return df.select(
        *(
            name
            for name in df.columns
            if name in required_columns or name in target_df.columns
        )
    )


def clear_table(sources: Sources, source: str, table: str) -> None:
    """Delete all rows from a table without dropping it."""
    sources[source].table(table).clear()


def append_recent_applications(
    sources: Sources,
    source: str,
    table: str,
    loans: DataFrame,
    as_of: date,
    days: int = 7,
) -> None:
    """Append one lead for each application in the lookback period."""
    recent_df = within(loans, "applied_at", trailing_days(as_of, days))
    sources[source].table(table).append(
        recent_df.select("loan_number", col("applied_at").alias("received_at"))
    )


def append_batches(
    sources: Sources,
    source: str,
    table: str,
    replies: DataFrame,
    refused: Table,
    columns: Sequence[str] = (),
) -> None:
    """Append replies whose rows all match the target schema by position, and record rejected replies in `refused`.

    Values map to `columns`, defaulting to all of the table's own columns, so this works for any table.
    """
    target = sources[source].table(table)
    with cached(
        decode_positional_batches(
            replies, target.read().select(*columns or target.columns()).schema
        )
    ) as batches_df:
        refused.overwrite(
            batches_df.filter(col("reason").isNotNull()).select("reply_id", "reason")
        )
        target.append(batches_df.filter(col("reason").isNull()).select(inline("rows")))


def save_records(
    sources: Sources, source: str, table: str, records: DataFrame, quarantine: Table
) -> None:
    """Deduplicate and append valid records, and write invalid ones to `quarantine` with a rejection reason.

    If the target has a `record_id` column, previously loaded records are skipped, making reruns idempotent.
    """
    target = sources[source].table(table)
    target_df = target.read()
    deduplicated_df = records.select("record_id", "saved_at", "payload").distinct()
    with cached(decode_lead_records(deduplicated_df)) as decoded_df:
        invalid_df = decoded_df.filter(col("reason").isNotNull()).select(
            *deduplicated_df.columns, "reason"
        )
        quarantine.merge(
            invalid_df,
            lambda existing_df, new_df: union_by_name([existing_df, new_df]).distinct(),
        )
        valid_df = decoded_df.filter(col("reason").isNull()).drop("payload", "reason")
        if "record_id" in target_df.columns:
            valid_df = valid_df.join(
                target_df.select("record_id").dropna(), "record_id", "left_anti"
            )
        target.append(_select_target_columns(target_df, valid_df))


def upsert_records(
    sources: Sources, source: str, table: str, records: DataFrame
) -> None:
    """Upsert the latest valid record for each loan number, replacing all target rows with that number.

    If the target has `saved_at` and `record_id` columns, its existing rows are included in the ranking, so a
    late-arriving older record does not overwrite a newer one.
    """
    target = sources[source].table(table)
    target_df = target.read()
    order_columns = ["saved_at", "record_id"]
    valid_df = decode_lead_records(records).filter(col("reason").isNull())
    candidate_dfs = [
        valid_df.select(
            "loan_number", "received_at", *order_columns, lit(True).alias("incoming")
        )
    ]
    if set(order_columns) <= set(target_df.columns):
        candidate_dfs.append(
            target_df.select(
                "loan_number", *order_columns, lit(False).alias("incoming")
            ).dropna()
        )
    updates_df = (
        latest_per_key(
            union_by_name(candidate_dfs), ["loan_number"], [*order_columns, "incoming"]
        )
        .filter("incoming")
        .drop("incoming")
    )
    target.upsert(_select_target_columns(target_df, updates_df), ["loan_number"])


def build_application_leads(loans: DataFrame) -> DataFrame:
    """Build one lead per loan number, using its earliest application time as `received_at`."""
    applications_df = loans.filter(
        (col("loan_number") != "") & col("applied_at").isNotNull()
    )
    return applications_df.groupBy("loan_number").agg(
        F.min("applied_at").alias("received_at")
    )


def sync_applications(
    sources: Sources, source: str, table: str, loans: DataFrame
) -> None:
    """Merge the lending source's applications into the target, one lead per loan number.

    If the target has an `action` column, each merged row is labeled `matched` or `inserted`.
    """
    target = sources[source].table(table)
    target_df = target.read()
    existing_keys_df = target_df.select(
        "loan_number", lit("matched").alias("action")
    ).distinct()
    updates_df = (
        build_application_leads(loans)
        .join(existing_keys_df, "loan_number", "left")
        .fillna({"action": "inserted"})
    )
    target.upsert(_select_target_columns(target_df, updates_df), ["loan_number"])


def _create_working_copy(
    spark: SparkSession, folder: str, output: str | None, **audit_types: str
) -> Sources:
    """Create a call-center source at `output`, seeding a missing lead table from `folder` with null audit columns."""
    source = FolderSource(
        spark, CALL_CENTER, resolve_output_folder(spark, output, "call-center")
    )
    if not source.table(LEAD_TABLE).exists():
        audit_columns = {
            name: lit(None).cast(data_type) for name, data_type in audit_types.items()
        }
        source.table(LEAD_TABLE).overwrite(
            load(spark, folder, "leads").withColumns(audit_columns)
        )
    return Sources(source)


def _read_leads(sources: Sources, *columns: str) -> DataFrame:
    return (
        sources[CALL_CENTER]
        .table(LEAD_TABLE)
        .read()
        .select("loan_number", "received_at", *columns)
    )


def run_lead_table_clear_reload(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Clear the lead table, reload the last seven days' applications, and return summary statistics per stage."""
    sources = _create_working_copy(spark, folder, output)
    loans = load(spark, folder, "loans")
    snapshots = {"before": _read_leads(sources)}
    clear_table(sources, CALL_CENTER, LEAD_TABLE)
    snapshots["cleared"] = _read_leads(sources)
    append_recent_applications(sources, CALL_CENTER, LEAD_TABLE, loans, as_of)
    snapshots["reloaded"] = _read_leads(sources)
    return union_by_name(
        leads_df.agg(
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            count_distinct("loan_number").alias("loan_numbers"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        for stage, leads_df in snapshots.items()
    )


def run_lead_bulk_append(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the lending source's replies to the lead table, batch by batch, and return the table."""
    sources = _create_working_copy(spark, folder, output, amount="decimal(18,2)")
    rejected_table = sources[CALL_CENTER].table("refused_batches")
    append_batches(
        sources,
        CALL_CENTER,
        LEAD_TABLE,
        load(spark, folder, "source_replies"),
        rejected_table,
    )
    return _read_leads(sources, "amount")


def run_lead_record_save(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append valid lead records to the lead table, quarantine invalid ones, and return the table."""
    sources = _create_working_copy(spark, folder, output, record_id="bigint")
    quarantine = sources[CALL_CENTER].table("quarantined_records")
    save_records(
        sources,
        CALL_CENTER,
        LEAD_TABLE,
        load(spark, folder, "lead_records"),
        quarantine,
    )
    return _read_leads(sources)


def run_lead_record_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the lead records into the lead table by loan number, and return the table."""
    sources = _create_working_copy(
        spark, folder, output, saved_at="timestamp_ntz", record_id="bigint"
    )
    upsert_records(
        sources, CALL_CENTER, LEAD_TABLE, load(spark, folder, "lead_records")
    )
    return _read_leads(sources, "record_id")


def run_lead_sync_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge all applications into the lead table, and return it with each row's merge action."""
    sources = _create_working_copy(spark, folder, output, action="string")
    sync_applications(sources, CALL_CENTER, LEAD_TABLE, load(spark, folder, "loans"))
    return _read_leads(sources, "action").fillna({"action": "kept"})
