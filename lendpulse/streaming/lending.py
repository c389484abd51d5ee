"""Streaming jobs for payments and loan balance entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from lendpulse.functions.numbers import sum_or_zero, truncated_percent
from lendpulse.functions.times import day_of
from lendpulse.plans.defaults import debit_outcomes
from lendpulse.plans.history import ENTRY_ORDER, filter_dated_entries
from lendpulse.sources.keys import UpsertKey
from lendpulse.streaming.core import MicroBatch, Job, read_relation_stream, with_bucket
from lendpulse.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_BALANCE_COLUMNS = (
    "loan_id",
    "entry_id",
    "effective_at",
    "status",
    "outstanding_principal",
    "outstanding_total",
)


def start_returned_percent(
    payments: DataFrame, job: Job, terms: Vocabulary = DEFAULT_VOCABULARY
) -> StreamingQuery:
    """Append deduplicated payments to the `payments` table and maintain the returned percentage in `daily`."""
    payments_table = job.table("payments", partition_by="bucket")
    daily_table = job.table("daily")
    conditions = {
        "payments": lit(True),
        "returned": terms.is_returned(),
        "cleared": terms.is_cleared(),
    }

    def aggregate_daily(df: DataFrame) -> DataFrame:
        totals = df.groupBy("day").agg(
            *(sum_or_zero(name).alias(name) for name in conditions)
        )
        return totals.withColumn(
            "percent",
            truncated_percent(totals.returned, totals.returned + totals.cleared),
        )

    def process_batch(batch: MicroBatch) -> None:
        with batch.first_deliveries(payments_table, "payment_id") as new_df:
            indicators = (
                condition.cast("int").alias(name)
                for name, condition in conditions.items()
            )
            dated_df = new_df.select(
                day_of("effective_at").alias("day"), *indicators
            ).dropna(subset=["day"])
            batch.fold(daily_table, dated_df, aggregate_daily)

    return job.start(with_bucket(payments, "payment_id"), process_batch)


def start_payment_defaults(
    payments: DataFrame,
    job: Job,
    depth: int = 3,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> StreamingQuery:
    """Maintain the `leading_debits` table: each loan's first `depth` debit times and whether a debit failed at each.

    A timestamp evicted by a late-arriving debit can never qualify again, so the stored rows are the only state needed.
    An existing table created with a different `depth` is rejected.
    """
    debits_table = job.table(
        "leading_debits",
        "bucket",
        UpsertKey("loan_id", ["defaulted"], series="debit_at", depth=depth),
    )
    outcomes = with_bucket(debit_outcomes(payments, terms), "loan_id")
    return job.start(outcomes, lambda batch: batch.upsert(debits_table, batch.rows))


def start_loan_balances(loan_history: DataFrame, job: Job) -> StreamingQuery:
    """Upsert each loan's latest entry into the `balances` table, by effective time rather than arrival time."""
    balances_table = job.table("balances", "bucket", UpsertKey("loan_id", ENTRY_ORDER))
    entries = with_bucket(
        filter_dated_entries(loan_history).select(*_BALANCE_COLUMNS), "loan_id"
    )
    return job.start(entries, lambda batch: batch.upsert(balances_table, batch.rows))


def run_stream_returned_percent(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available payments and return the daily percentage of returned payments."""
    job = Job.at(spark, output, "returned-percent")
    start_returned_percent(
        read_relation_stream(spark, folder, "payments"), job
    ).awaitTermination()
    return job.table("daily").read()


def run_stream_payment_defaults(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available payments and return each loan's first three debit times with their outcomes."""
    job = Job.at(spark, output, "payment-defaults")
    job.finish(
        start_payment_defaults(read_relation_stream(spark, folder, "payments"), job)
    )
    return (
        job.table("leading_debits")
        .read()
        .select("loan_id", "n", "debit_at", "defaulted")
    )


def run_stream_loan_balance_upsert(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available balance entries and return each loan's current balance."""
    job = Job.at(spark, output, "loan-balances")
    job.finish(
        start_loan_balances(read_relation_stream(spark, folder, "loan_history"), job)
    )
    return job.table("balances").read().select(*_BALANCE_COLUMNS)
