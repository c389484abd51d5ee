"""Reports on payments and their returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, nullif, when

from lendpulse.functions.numbers import money_total, truncated_percent
from lendpulse.functions.times import full_months
from lendpulse.operators.calendars import aggregate_by_month
from lendpulse.operators.joins import last_before
from lendpulse.operators.rows import in_period
from lendpulse.operators.timeline import (
    Timeline,
    apply_over_timeline,
    running_max,
    running_min,
    total,
)
from lendpulse.plans.figures import Metric, Figures, hit_percent
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary


def debits(payments: DataFrame) -> DataFrame:
    """Keep debit payments with a non-null `loan_id` and `effective_at`."""
    return payments.filter(
        (col("is_debit") != 0)
        & col("loan_id").isNotNull()
        & col("effective_at").isNotNull()
    )


def returned_percent_metric(
    payments: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> Figures:
    """Build the metric for returned payments as a percentage of settled payments, including credits."""
    metric = Metric("returned_percent", "Percent of rejected", hit_percent)
    return metric.over(
        payments.filter(terms.is_settled()), "effective_at", terms.is_returned()
    )


def returned_percent(
    payments: DataFrame,
    as_of: date,
    days: int = 90,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Evaluate `returned_percent_metric` over the period as a single-point series."""
    return returned_percent_metric(payments, terms).on(as_of, days).drop("metric")


def monthly_returned_percent(
    payments: DataFrame,
    as_of: date,
    months: int = 3,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute returned and cleared payment counts and the returned percentage for each of the last full months."""
    counts = {
        "returned": count_if(terms.is_returned()),
        "cleared": count_if(terms.is_cleared()),
    }
    monthly = aggregate_by_month(payments, "effective_at", as_of, months, **counts)
    return monthly.withColumn(
        "percent",
        truncated_percent(monthly.returned, monthly.returned + monthly.cleared),
    )


def monthly_payments_vs_returns(
    payments: DataFrame, as_of: date, months: int = 3
) -> DataFrame:
    """Compare the number of payments due with the number returned in each of the last full months."""
    period = full_months(as_of, months)
    relevant = payments.filter(
        in_period(payments, "effective_at", period)
        | in_period(payments, "returned_at", period)
    )
    events = relevant.unpivot([], ["effective_at", "returned_at"], "event", "at")
    counts = {
        "payments": count_if(col("event") == "effective_at"),
        "returned": count_if(col("event") == "returned_at"),
    }
    monthly = aggregate_by_month(events, "at", as_of, months, **counts)
    return monthly.withColumn("difference", monthly.payments - monthly.returned)


def rank_debits(
    payments: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Dense-rank each loan's distinct debits by effective time, and add the previous rank's timestamp.

    Debits with the same timestamp, such as an installment and its fee, share a rank. They are ordered by id
    only so that a skewed loan with many debits at one timestamp can still be split across tasks.
    """

    def add_dense_rank(df: DataFrame, timeline: Timeline) -> DataFrame:
        lagged = timeline.before(
            df.distinct(), preceding_at=running_max(col("effective_at"))
        )
        # The previous rank's timestamp on the first debit of each subsequent rank; null on all other debits.
        prev_rank_at = nullif("preceding_at", "effective_at")
        increment = prev_rank_at.isNotNull().cast("int")
        return timeline.before(
            lagged,
            earlier_steps=total(increment),
            stepped_from=running_max(prev_rank_at),
        ).select(
            "payment_id",
            "loan_id",
            "effective_at",
            (1 + col("earlier_steps") + increment).cast("int").alias("position"),
            coalesce(prev_rank_at, "stepped_from").alias("previous_debit_at"),
            "failed",
        )

    is_failed = terms.is_failed().alias("failed")
    loan_debits = debits(payments).select(
        "payment_id", "loan_id", "effective_at", is_failed
    )
    return apply_over_timeline(
        loan_debits, ["loan_id"], ["effective_at", "payment_id"], add_dense_rank
    )


def returned_payment_episodes(
    payments: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Group each loan's consecutive debit timestamps with a return into episodes (gaps and islands).

    Timestamps in an episode share the same `cured_at`: the next settled debit timestamp with no returns.
    """
    is_returned = col("bad")

    def find_episodes(df: DataFrame, timeline: Timeline) -> DataFrame:
        attempts = (
            df.distinct()
            .groupBy("loan_id", "effective_at")
            .agg(
                bool_or(is_returned).alias("bad"),
                F.sum(when(is_returned, col("amount"))).alias("amount"),
            )
        )
        return (
            timeline.after(
                attempts, cured_at=running_min(when(~is_returned, col("effective_at")))
            )
            .filter(is_returned)
            .groupBy("loan_id", "cured_at")
            .agg(
                F.min("effective_at").alias("started_at"),
                F.max("effective_at").alias("ended_at"),
                count("*").alias("attempts"),
                money_total("amount").alias("returned_amount"),
            )
            .select(
                "loan_id",
                "started_at",
                "ended_at",
                "attempts",
                "returned_amount",
                "cured_at",
            )
        )

    settled = (
        debits(payments)
        .filter(terms.is_settled())
        .withColumn("bad", terms.is_returned())
    )
    outcomes = settled.select("payment_id", "loan_id", "effective_at", "amount", "bad")
    return apply_over_timeline(outcomes, ["loan_id"], ["effective_at"], find_episodes)


def join_prior_balances(payments: DataFrame, loan_history: DataFrame) -> DataFrame:
    """As-of join each distinct payment to its loan's latest prior balance entry; ties go to the highest entry id."""
    entries = loan_history.select(
        "loan_id",
        "effective_at",
        "entry_id",
        col("status").alias("loan_status"),
        "outstanding_total",
    )
    payment_keys = payments.select("payment_id", "loan_id", "effective_at")
    return last_before(
        payment_keys, entries, "loan_id", "effective_at", "effective_at"
    ).select(
        "payment_id",
        "loan_id",
        "match.entry_id",
        "match.loan_status",
        "match.outstanding_total",
    )


def run_returned_percent(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the returned percentage of settled payments over the last 90 days."""
    return returned_percent(load(spark, folder, "payments"), as_of)


def run_monthly_returned_percent(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the returned percentage for each of the last three full months."""
    return monthly_returned_percent(load(spark, folder, "payments"), as_of)


def run_monthly_payments_vs_returns(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report payments made and payments returned in each of the last three full months."""
    return monthly_payments_vs_returns(load(spark, folder, "payments"), as_of)


def run_debit_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Report each debit's chronological rank within its loan."""
    return rank_debits(load(spark, folder, "payments"))


def run_returned_payment_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Report each loan's episodes of consecutive returned debits and when they were cured."""
    return returned_payment_episodes(load(spark, folder, "payments"))


def run_payment_balance_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the loan status and balance immediately before each payment."""
    return join_prior_balances(
        load(spark, folder, "payments"), load(spark, folder, "loan_history")
    )
