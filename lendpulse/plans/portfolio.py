"""Loan portfolio reports: originations, outstanding balances, store performance and renewals."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    lit,
    trim,
    when,
    zeroifnull,
)

from lendpulse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_sum,
    money_total,
    sum_or_zero,
)
from lendpulse.functions.text import loose_form
from lendpulse.functions.times import (
    LAST_MINUTE,
    day_of,
    month_day_label,
    month_of,
    trailing_days,
)
from lendpulse.operators.calendars import aggregate_onto_grid, build_grid
from lendpulse.operators.graphs import trace_to_roots
from lendpulse.operators.rows import within
from lendpulse.operators.series import with_series_position
from lendpulse.plans.defaults import first_debit_failed
from lendpulse.plans.payments import debits
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary


def originations_per_day(
    loans: DataFrame,
    as_of: date,
    days: int = 7,
    language: str = "en",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count loans originated on each day of the period, regardless of current status, as `(day, label, value)`."""
    return (
        within(loans, "originated_at", trailing_days(as_of, days))
        .groupBy(*by, day_of("originated_at").alias("day"))
        .agg(count("*").alias("value"))
        .withColumn("label", month_day_label(col("day"), language))
    )


def production_chart_order() -> list[Column]:
    """Return the production chart's sort keys. It sorts by day of month, so March 1 precedes February 28."""
    return [dayofmonth("day"), col("day")]


def daily_originations(
    loans: DataFrame,
    as_of: date,
    days: int = 7,
    language: str = "en",
    chronological: bool = False,
) -> DataFrame:
    """Return `originations_per_day` as a series, in `production_chart_order` unless `chronological` is set."""
    sort_keys = ["day"] if chronological else production_chart_order()
    return with_series_position(
        originations_per_day(loans, as_of, days, language), *sort_keys
    )


def outstanding_per_day(
    df: DataFrame,
    time_col: str,
    agg_expr: Column,
    as_of: date,
    days: int = 7,
    terms: Vocabulary = DEFAULT_VOCABULARY,
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate rows with an outstanding status by the date of `time_col`, as `(day, label, value)`.

    This is daily activity; see `history.portfolio_balance_daily` for a running balance. The
    period ends at 23:59:00, and days without rows are omitted.
    """
    return (
        within(df, time_col, trailing_days(as_of, days, until=LAST_MINUTE))
        .filter(terms.is_outstanding())
        .groupBy(*by, day_of(time_col).alias("day"))
        .agg(agg_expr.alias("value"))
        .withColumn("label", col("day").cast("string"))
    )


def outstanding_loans(
    loans: DataFrame, as_of: date, days: int = 7, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return a series of outstanding loan counts by funding date."""
    return with_series_position(
        outstanding_per_day(loans, "effective_at", count("*"), as_of, days, terms),
        "day",
    )


def outstanding_principal(
    loan_history: DataFrame,
    as_of: date,
    days: int = 7,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return a series of daily principal totals over balance entries with an outstanding status."""
    principal = money_sum("outstanding_principal")
    return with_series_position(
        outstanding_per_day(
            loan_history, "effective_at", principal, as_of, days, terms
        ),
        "day",
    )


def principal_entering_collection(
    loan_history: DataFrame,
    as_of: date,
    days: int = 7,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return a series like `outstanding_principal`, with entries grouped by their loan's collection start date."""
    principal = money_sum("outstanding_principal")
    daily = outstanding_per_day(
        loan_history, "collection_start_at", principal, as_of, days, terms
    )
    return with_series_position(daily, "day")


def loose_match_status_counts(
    loans: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count loans per dashboard store and status, using normalized (`loans`) and exact (`exact_loans`) matching.

    The lending database ignores case and trailing spaces, but these reports do not. The difference between
    the two columns is the number of loans that exact matching misses.
    """
    grid = build_grid(
        loans.sparkSession,
        store=[name for _, name in terms.stores],
        status=dict.fromkeys(terms.outstanding + terms.charged_off),
    )
    raw_counts = loans.groupBy("store_name", col("status").alias("spelled")).count()
    join_keys = [(col("store"), col("store_name")), (col("status"), col("spelled"))]
    is_exact = (col("store") == col("store_name")) & (col("status") == col("spelled"))
    return (
        grid.join(
            raw_counts,
            [
                loose_form(expected) == loose_form(actual)
                for expected, actual in join_keys
            ],
            "left",
        )
        .groupBy("store", "status")
        .agg(
            sum_or_zero("count").alias("loans"),
            sum_or_zero(when(is_exact, col("count"))).alias("exact_loans"),
        )
    )


def store_scorecard(
    loans: DataFrame, payments: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Aggregate loans, distinct debits, returns and first payment defaults by store and origination month.

    `level` is `month` for detail rows, `store` for store subtotals and `all` for the grand total.
    """
    debit_stats = (
        debits(payments)
        .select("payment_id", "loan_id", "effective_at", "status")
        .distinct()
        .groupBy("loan_id")
        .agg(
            count("*").alias("debits"),
            count_if(terms.is_returned()).alias("returned_debits"),
            first_debit_failed(terms).cast("bigint").alias("first_defaults"),
        )
    )
    measures = {
        "loans": sum_or_zero("loans"),
        "amount": money_total("amount"),
        **{
            name: sum_or_zero(name)
            for name in ("debits", "returned_debits", "first_defaults")
        },
    }
    originated = loans.dropna(subset=["originated_at"]).withColumn("loans", lit(1))
    monthly = (
        originated.join(debit_stats, "loan_id", "left")
        .groupBy(
            coalesce(trim("store_name"), lit("")).alias("store"),
            month_of("originated_at").alias("month"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    # A rollup would omit the grand total row when there are no loans.
    level = col("level")
    levels = monthly.withColumn(
        "level", explode(lit(["month", "store", "all"]))
    ).withColumns(
        {
            "store": when(level != "all", col("store")),
            "month": when(level == "month", col("month")),
        }
    )
    return aggregate_onto_grid(
        build_grid(loans.sparkSession, level=["all"], store=[None], month=[None]),
        levels,
        **measures
    )


def renewal_chains(loans: DataFrame) -> DataFrame:
    """Return each loan's root loan, renewal depth and cumulative amount lent along the renewal chain.

    All three are null if the loan's renewal chain contains a cycle.
    """
    weight = zeroifnull("amount").cast(MONEY_TOTAL_TYPE)
    chains = trace_to_roots(
        loans.select("loan_id", "renews_loan_id", weight).toDF(
            "node", "parent", "weight"
        )
    )
    return chains.select(
        col("node").alias("loan_id"),
        col("root").alias("root_loan_id"),
        col("depth").cast("int"),
        col("weight").alias("chain_amount"),
    )


def run_daily_originations(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report loans originated on each of the last seven days."""
    return daily_originations(load(spark, folder, "loans"), as_of)


def run_outstanding_loans(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report outstanding loans funded on each of the last seven days."""
    return outstanding_loans(load(spark, folder, "loans"), as_of)


def run_outstanding_principal(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report outstanding principal posted on each of the last seven days."""
    return outstanding_principal(load(spark, folder, "loan_history"), as_of)


def run_principal_entering_collection(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report outstanding principal by collection start date for the last seven days."""
    return principal_entering_collection(load(spark, folder, "loan_history"), as_of)


def run_loose_match_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report loan counts per store and status, with and without normalizing case and trailing spaces."""
    return loose_match_status_counts(load(spark, folder, "loans"))


def run_store_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report originations and early losses by store and origination month, with totals."""
    return store_scorecard(
        load(spark, folder, "loans"), load(spark, folder, "payments")
    )


def run_renewal_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each loan through its renewal chain to the root loan."""
    return renewal_chains(load(spark, folder, "loans"))
