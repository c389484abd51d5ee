"""Reports built from each loan's history of balance entries.

Entries are ordered by effective time. When several share a timestamp, the one with the highest id is a
correction and takes precedence.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    date_sub,
    greatest,
    inline_outer,
    lead,
    lit,
    percentile_approx,
    struct,
    when,
)

from lendpulse.functions.numbers import money_total, sum_or_zero
from lendpulse.functions.times import day_of, full_months, month_of
from lendpulse.operators import calendars
from lendpulse.operators.rows import latest_per_key
from lendpulse.operators.timeline import (
    Timeline,
    apply_over_timeline,
    running_max,
    running_min,
    total,
)
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary

ENTRY_ORDER = ("effective_at", "entry_id")


def filter_dated_entries(loan_history: DataFrame) -> DataFrame:
    """Keep entries with a non-null `loan_id` and `effective_at`."""
    return loan_history.filter(
        col("loan_id").isNotNull() & col("effective_at").isNotNull()
    )


def latest_entries(
    loan_history: DataFrame, *columns: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the id, timestamp and `columns` of the latest entry for each loan and optional `per` group."""
    selected_cols = dict.fromkeys(
        ["loan_id", *per, "entry_id", "effective_at", *columns]
    )
    return latest_per_key(
        filter_dated_entries(loan_history).select(*selected_cols),
        ["loan_id", *per],
        ENTRY_ORDER,
    )


def portfolio_balance_daily(
    loan_history: DataFrame,
    as_of: date,
    days: int = 90,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute the end-of-day count and balances of outstanding loans for every day of the period.

    A loan's state is forward-filled until its next entry. Entries before the period are clamped to its
    first day, so the window processes at most one row per loan per day of the period.
    """
    start_date = as_of - timedelta(days=days)
    entries = loan_history.filter(day_of("effective_at") <= as_of)
    entries = entries.withColumn(
        "first_day", greatest(day_of("effective_at"), lit(start_date))
    )
    states = latest_entries(
        entries,
        "status",
        "outstanding_principal",
        "outstanding_total",
        per=["first_day"],
    )
    next_state_day = lead("first_day").over(
        Window.partitionBy("loan_id").orderBy("first_day")
    )
    spans = states.withColumn("last_day", date_sub(next_state_day, 1)).filter(
        terms.is_outstanding()
    )
    partial_aggs = {
        "loans": count("*"),
        "principal": F.sum("outstanding_principal"),
        "total": F.sum("outstanding_total"),
    }
    return calendars.aggregate_onto_grid(
        calendars.build_grid(
            loan_history.sparkSession, day=calendars.days(start_date, as_of)
        ),
        calendars.expand_spans_to_days(spans, start_date, as_of, partial_aggs),
        loans=sum_or_zero("loans"),
        principal=money_total("principal"),
        total=money_total("total"),
    )


def loan_status_periods(loan_history: DataFrame) -> DataFrame:
    """Collapse each loan's consecutive same-status entries into periods, each valid until the next one starts."""

    def build_periods(df: DataFrame, timeline: Timeline) -> DataFrame:
        entries = timeline.before(
            latest_per_key(df, ["loan_id", "effective_at"], ["entry_id"]),
            previous=running_max(struct("effective_at", "status")),
            entries_before=total(lit(1)),
        )
        is_period_start = col("previous").isNull() | ~col("status").eqNullSafe(
            col("previous.status")
        )
        entries = timeline.after(
            entries,
            next_opening=running_min(
                when(is_period_start, struct("effective_at", "entries_before"))
            ),
            entries_after=total(lit(1)),
        )
        entries_until_next_period = col("next_opening.entries_before") - col(
            "entries_before"
        )
        return entries.filter(is_period_start).select(
            "loan_id",
            "status",
            col("effective_at").alias("valid_from"),
            col("next_opening.effective_at").alias("valid_to"),
            coalesce(entries_until_next_period, col("entries_after") + 1).alias(
                "entries"
            ),
            col("outstanding_total").alias("opening_total"),
        )

    dated_entries = filter_dated_entries(loan_history).select(
        "loan_id", *ENTRY_ORDER, "status", "outstanding_total"
    )
    return apply_over_timeline(
        dated_entries, ["loan_id"], ["effective_at"], build_periods
    )


def count_status_transitions(loan_history: DataFrame) -> DataFrame:
    """Count status changes between consecutive entries of a loan, as `(from_status, to_status, moves)`.

    Corrections count as transitions here. A loan's first status is a transition from null.
    """

    def pair_with_previous_status(df: DataFrame, timeline: Timeline) -> DataFrame:
        with_previous = timeline.before(
            df.distinct(), previous=running_max(struct(*ENTRY_ORDER, "status"))
        )
        return with_previous.select("previous.status", "status").toDF(
            "from_status", "to_status"
        )

    entries = (
        filter_dated_entries(loan_history)
        .dropna(subset=["status"])
        .select("loan_id", *ENTRY_ORDER, "status")
    )
    return (
        apply_over_timeline(
            entries, ["loan_id"], ENTRY_ORDER, pair_with_previous_status
        )
        .filter(~col("from_status").eqNullSafe(col("to_status")))
        .groupBy("from_status", "to_status")
        .agg(count("*").alias("moves"))
    )


def status_roll_rates(
    loan_history: DataFrame, as_of: date, months: int = 3
) -> DataFrame:
    """Compute status roll rates, with loan counts and opening balances, for each of the last full months.

    A single aggregation per loan finds its state at every month boundary, so the history is scanned once.
    """
    start_date = lit(full_months(as_of, months).start.date())

    def get_state_at(month_offset: int) -> Column:
        is_before_boundary = day_of("effective_at") < add_months(
            start_date, month_offset
        )
        return F.max(
            when(
                is_before_boundary, struct(*ENTRY_ORDER, "status", "outstanding_total")
            )
        )

    transitions = (
        struct(
            add_months(start_date, month).alias("month"),
            get_state_at(month)["status"].alias("from_status"),
            get_state_at(month + 1)["status"].alias("to_status"),
            get_state_at(month)["outstanding_total"].alias("opening_total"),
        )
        for month in range(months)
    )
    return (
        filter_dated_entries(loan_history)
        .filter(day_of("effective_at") < as_of.replace(day=1))
        .groupBy("loan_id")
        .agg(array(*transitions).alias("moves"))
        .select(inline_outer("moves"))
        .dropna(subset=["from_status", "to_status"])
        .groupBy("month", "from_status", "to_status")
        .agg(
            count("*").alias("loans"),
            money_total("opening_total").alias("opening_total"),
        )
        .withColumn(
            "share",
            col("loans")
            / F.sum("loans").over(Window.partitionBy("month", "from_status")),
        )
    )


def reconcile_loan_history(loans: DataFrame, loan_history: DataFrame) -> DataFrame:
    """Find mismatches between the loan and history views: `no_history`, `unknown_loan` or `status_differs`.

    The dashboard counts loans from one view and sums balances from the other, so mismatches make its charts diverge.
    """
    booked = loans.select(
        "loan_id",
        "originated_at",
        lit(True).alias("booked"),
        loans.status.alias("loan_status"),
    )
    latest_history = latest_entries(loan_history, "status").withColumnRenamed(
        "status", "history_status"
    )
    finding = (
        when(col("booked").isNull(), "unknown_loan")
        .when(
            col("effective_at").isNull(),
            when(col("originated_at").isNotNull(), "no_history"),
        )
        .when(~col("loan_status").eqNullSafe(col("history_status")), "status_differs")
    )
    return (
        booked.join(latest_history, "loan_id", "full")
        .select("loan_id", finding.alias("finding"), "loan_status", "history_status")
        .dropna(subset=["finding"])
    )


def balance_quantiles(
    loan_history: DataFrame,
    accuracy: int = 2000,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of posted balances per month and outstanding status.

    Each quantile is an observed balance, with a relative rank error of at most `1 / accuracy`.
    """
    quantiles = percentile_approx("outstanding_total", [0.5, 0.9, 0.99], accuracy)
    return (
        loan_history.dropna(subset=["effective_at", "outstanding_total"])
        .filter(terms.is_outstanding())
        .groupBy(month_of("effective_at").alias("month"), "status")
        .agg(
            count("*").alias("entries"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def run_portfolio_balance_daily(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report end-of-day portfolio balances for the reporting date and the preceding 90 days."""
    return portfolio_balance_daily(load(spark, folder, "loan_history"), as_of)


def run_loan_status_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Report the loan history as periods of unchanged status."""
    return loan_status_periods(load(spark, folder, "loan_history"))


def run_status_roll_rates(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report status roll rates for each of the last three full months."""
    return status_roll_rates(load(spark, folder, "loan_history"), as_of)


def run_loan_history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatches between the loan view and the history view."""
    return reconcile_loan_history(
        load(spark, folder, "loans"), load(spark, folder, "loan_history")
    )


def run_approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate quantiles of posted balances per month and status."""
    return balance_quantiles(load(spark, folder, "loan_history"))
