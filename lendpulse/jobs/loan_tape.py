"""Export the loan tape for investors and auditors: one row per originated loan as of a reporting date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_diff, lit, when, zeroifnull

from lendpulse.functions.numbers import MONEY_TOTAL_TYPE
from lendpulse.functions.times import day_of
from lendpulse.operators.calendars import build_grid
from lendpulse.plans.history import latest_entries
from lendpulse.plans.payments import debits
from lendpulse.session import resolve_output_folder
from lendpulse.sources.named import Source, Sources
from lendpulse.sources.schemas import LENDING
from lendpulse.sources.tables import Table
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary

_BALANCE_COLUMNS = ("status", "outstanding_principal", "outstanding_total")


def build_loan_tape(
    loans: DataFrame,
    loan_history: DataFrame,
    payments: DataFrame,
    as_of: date,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return each loan originated by `as_of` with its latest balance, settled debit summary and days in collection.

    Entries and debits are included by effective time, however late they were recorded, and duplicates count once.
    Both are reduced to one row per loan before the join.
    """
    is_effective = day_of("effective_at") <= as_of
    balances_df = latest_entries(loan_history.filter(is_effective), *_BALANCE_COLUMNS)
    payment_summary_df = (
        debits(payments.filter(is_effective & vocabulary.is_settled()))
        .select(
            "payment_id",
            "loan_id",
            "effective_at",
            "amount",
            vocabulary.is_cleared().alias("is_cleared"),
        )
        .distinct()
        .groupBy("loan_id")
        .agg(
            F.sum(when(col("is_cleared"), col("amount"))).alias("collected"),
            F.max(when(col("is_cleared"), col("effective_at"))).alias("last_paid_at"),
            count_if(~col("is_cleared")).alias("returned_debits"),
        )
    )
    collection_days = date_diff(lit(as_of), day_of("collection_start_at"))
    return (
        loans.filter(day_of("originated_at") <= as_of)
        .drop("status")
        .join(balances_df, "loan_id", "left")
        .join(payment_summary_df, "loan_id", "left")
        .select(
            "loan_id",
            "client_id",
            "store_name",
            "amount",
            *_BALANCE_COLUMNS,
            zeroifnull("collected").cast(MONEY_TOTAL_TYPE).alias("collected"),
            "last_paid_at",
            zeroifnull("returned_debits").alias("returned_debits"),
            when(collection_days >= 0, collection_days).alias("collection_days"),
        )
    )


def export_tape(
    lending_source: Source,
    output: str,
    as_of: date,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> None:
    """Overwrite only the `as_of` partition of the table at `output` with the loan tape, even if the tape is empty."""
    tape_df = build_loan_tape(
        *map(lending_source.read, ("loans", "loan_history", "payments")),
        as_of,
        vocabulary,
    )
    tape_table = Table(lending_source.spark, output, partition_by="as_of")
    tape_table.merge(
        build_grid(lending_source.spark, as_of=[as_of]),
        lambda *_: tape_df.withColumn("as_of", lit(as_of)),
    )


def read_tape(spark: SparkSession, output: str, as_of: date) -> DataFrame:
    """Read the stored loan tape for a reporting date."""
    return (
        Table(spark, output)
        .read_partitions_of(build_grid(spark, as_of=[as_of]))
        .drop("as_of")
    )


def run_loan_tape_export(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Export the loan tape for the reporting date and return it."""
    output = resolve_output_folder(spark, output, "loan-tapes")
    export_tape(Sources.in_folder(spark, folder)[LENDING], output, as_of)
    return read_tape(spark, output, as_of)
