"""Reports on loans in collection: counts, balances, aging and collection call outcomes."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    element_at,
    explode,
    lit,
    sequence,
    when,
)

from lendpulse.functions.numbers import (
    money_sum,
    money_total,
    sum_or_zero,
    truncated_percent,
)
from lendpulse.functions.text import is_blank
from lendpulse.functions.times import (
    Period,
    day_of,
    month_of,
    months_apart,
    trailing_days,
)
from lendpulse.operators.calendars import (
    aggregate_onto_grid,
    build_grid,
    aggregate_by_month,
)
from lendpulse.operators.joins import (
    is_small,
    last_before,
    lookup_join,
    join_aggregated_details,
    screened,
)
from lendpulse.operators.rows import union_by_name, within
from lendpulse.operators.series import aggregate_to_series
from lendpulse.plans.calls import dialed_loan_number
from lendpulse.plans.figures import Metric, Figures, hit_percent
from lendpulse.plans.history import latest_entries
from lendpulse.plans.payments import debits
from lendpulse.session import materialize
from lendpulse.sources.named import load
from lendpulse.vocabulary import (
    LOOKBACK_DAYS,
    REPORTING_DATE,
    DEFAULT_VOCABULARY,
    Vocabulary,
)

CHARGED_OFF_METRIC = Metric(
    "charged_off_percent", "Percent of Charged Off", hit_percent
)


def past_due_counts(
    as_of: date, lookback_days: Sequence[int] = LOOKBACK_DAYS
) -> tuple[Period, dict[str, Column]]:
    """Return the longest lookback period and, by label, aggregates counting loans entering collection in each period.

    The periods overlap. The longest has no upper bound, so it also counts future-dated collections.
    """
    *shorter_lookbacks, max_lookback = sorted(lookback_days)
    longest_period = trailing_days(as_of, max_lookback, until=None)
    periods = {
        f"1 - {days} days": trailing_days(as_of, days) for days in shorter_lookbacks
    } | {f"{max_lookback} days": longest_period}
    return longest_period, {
        label: count_if(period.contains("collection_start_at"))
        for label, period in periods.items()
    }


def past_due_loans(
    loans: DataFrame, as_of: date, lookback_days: Sequence[int] = LOOKBACK_DAYS
) -> DataFrame:
    """Return `past_due_counts` as a series, regardless of current loan status."""
    longest_period, count_exprs = past_due_counts(as_of, lookback_days)
    return aggregate_to_series(
        within(loans, "collection_start_at", longest_period), count_exprs
    )


def past_due_amount(
    loans: DataFrame,
    loan_history: DataFrame,
    as_of: date,
    lookback_days: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """Return a series of balance totals for loans that entered collection in each lookback period.

    This sums all of a loan's balance entries, not just the latest. Use `aging_buckets` for the amount owed.
    """
    collection_loans = within(
        loans, "collection_start_at", trailing_days(as_of, max(lookback_days))
    )
    posted_balances = join_aggregated_details(
        collection_loans.select("loan_id", "collection_start_at"),
        loan_history.select("loan_id", "outstanding_total"),
        "loan_id",
        lambda entries, group_cols: entries.groupBy(*group_cols).agg(
            F.sum("outstanding_total").alias("posted")
        ),
    )
    sum_exprs = {
        f"$ Past Due {days} days": money_sum(
            when(
                trailing_days(as_of, days).contains("collection_start_at"),
                col("posted"),
            )
        )
        for days in sorted(lookback_days)
    }
    return aggregate_to_series(posted_balances, sum_exprs)


def aging_buckets(
    loans: DataFrame,
    loan_history: DataFrame,
    as_of: date,
    bucket_edges: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """Return loan counts and balances as of the reporting date, in disjoint buckets of days in collection."""
    bounds = [0, *sorted(bucket_edges)]
    labels = [f"{low + 1}-{high}" for low, high in pairwise(bounds)] + [
        f"over {bounds[-1]}"
    ]
    age_days = date_diff(lit(as_of), day_of("collection_start_at"))
    bucket_index = sum((age_days > bound).cast("int") for bound in bounds)
    bucketed_loans = loans.filter(day_of("collection_start_at") < as_of).select(
        "loan_id", bucket_index.alias("ord")
    )
    history_to_date = loan_history.filter(day_of("effective_at") <= as_of)
    if is_small(bucketed_loans):
        history_to_date = history_to_date.join(
            broadcast(bucketed_loans), "loan_id", "left_semi"
        )
    else:
        history_to_date, _ = screened(history_to_date, bucketed_loans, ["loan_id"])
    balances = latest_entries(history_to_date, "outstanding_total")
    totals = aggregate_onto_grid(
        build_grid(loans.sparkSession, ord=range(1, len(labels) + 1)),
        bucketed_loans.join(balances, "loan_id", "left"),
        loans=count("loan_id"),
        balance=money_total("outstanding_total"),
    )
    return totals.select(
        "ord", element_at(lit(labels), col("ord")).alias("bucket"), "loans", "balance"
    )


def charged_off_metric(
    loans: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> Figures:
    """Build the charged-off percentage metric over loans that entered collection and have a non-blank status."""
    return CHARGED_OFF_METRIC.over(
        loans.filter(~is_blank("status")), "collection_start_at", terms.is_charged_off()
    )


def charged_off_percent(
    loans: DataFrame,
    as_of: date,
    days: int = 90,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return `charged_off_metric` for the period as a single-point series."""
    return charged_off_metric(loans, terms).on(as_of, days).drop("metric")


def monthly_charged_off_percent(
    loans: DataFrame,
    as_of: date,
    months: int = 3,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return loan counts and the charged-off percentage by collection month, for the last `months` full months.

    Loans with a blank status are excluded.
    """
    count_exprs = {
        "loans": count("status"),
        "charged_off": count_if(terms.is_charged_off()),
    }
    monthly_counts = aggregate_by_month(
        loans.filter(~is_blank("status")),
        "collection_start_at",
        as_of,
        months,
        **count_exprs,
    )
    return monthly_counts.withColumn(
        "percent", truncated_percent(monthly_counts.charged_off, monthly_counts.loans)
    )


def monthly_returned_customers(
    loans: DataFrame,
    as_of: date,
    months: int = 3,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Count distinct customers with an unrecovered loan, by the month the loan entered collection."""
    unrecovered_loans = loans.filter(col("status").isin(*terms.unrecovered))
    return aggregate_by_month(
        unrecovered_loans,
        "collection_start_at",
        as_of,
        months,
        customers=count_distinct("client_id"),
    )


def vintage_collection_curves(loans: DataFrame, as_of: date) -> DataFrame:
    """Compute the cumulative share of loans in collection by months on book, for each full origination month."""
    current_month = as_of.replace(day=1)
    vintage = month_of("originated_at")
    loan_counts = (
        loans.filter(day_of("originated_at") < current_month)
        .groupBy(
            vintage.alias("vintage"),
            months_apart(vintage, day_of("collection_start_at")).alias("entered"),
        )
        .count()
    )
    month_offsets = sequence(
        lit(0), months_apart(col("vintage"), lit(current_month)) - 1
    )
    in_collection_count = when(col("entered") <= col("months_on_book"), col("count"))
    return (
        loan_counts.withColumn("months_on_book", explode(month_offsets))
        .groupBy("vintage", "months_on_book")
        .agg(
            F.sum("count").alias("loans"),
            sum_or_zero(in_collection_count).alias("in_collection"),
        )
        .withColumn("share", col("in_collection") / col("loans"))
    )


def build_collections_worklist(
    loans: DataFrame,
    payments: DataFrame,
    loan_history: DataFrame,
    as_of: date,
    days: int = 90,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return distinct loans that entered collection, had a debit returned or were posted as delinquent in the period."""
    period = trailing_days(as_of, days)
    signals = (
        within(loans, "collection_start_at", period),
        within(debits(payments), "effective_at", period).filter(terms.is_returned()),
        within(loan_history, "effective_at", period).filter(
            col("status").isin(*terms.delinquent)
        ),
    )
    flagged_loans = (
        union_by_name(signal.select("loan_id") for signal in signals)
        .dropna()
        .distinct()
    )
    return flagged_loans.join(
        loans.select("loan_id", "loan_number", "status"), "loan_id", "left"
    )


def collection_call_outcomes(
    calls: DataFrame,
    loans: DataFrame,
    payments: DataFrame,
    days: int = 7,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Summarize each agent's answered collection calls and the cleared debits that followed within `days`.

    Each debit is attributed to the latest preceding call for its loan. A reused loan number resolves to the
    lowest `loan_id`.
    """
    is_collection_call = (
        (col("campaign") == terms.collection_campaign)
        & terms.is_answered()
        & terms.is_agent_call()
    )
    collection_calls = calls.filter(
        is_collection_call & col("call_at").isNotNull()
    ).withColumnRenamed("peer_account", "agent")
    answered_calls = materialize(
        collection_calls.select("call_at", "call_id", "agent", dialed_loan_number())
    )
    loan_id_lookup = loans.groupBy("loan_number").agg(F.min("loan_id").alias("loan_id"))
    matched_calls = materialize(
        lookup_join(answered_calls, loan_id_lookup, ["loan_number"], "inner").drop(
            "loan_number"
        )
    )
    cleared_debits = (
        debits(payments)
        .filter(terms.is_cleared())
        .select("payment_id", "loan_id", "effective_at", "amount")
    )
    attributed_debits = (
        last_before(cleared_debits, matched_calls, "loan_id", "effective_at", "call_at")
        .filter(col("effective_at") - col("match.call_at") <= lit(timedelta(days=days)))
        .select("match.agent", "match.call_id", "payment_id", "amount")
    )
    return (
        union_by_name([answered_calls.select("agent", "call_id"), attributed_debits])
        .groupBy("agent", "call_id")
        .agg(count("payment_id").alias("payments"), F.sum("amount").alias("amount"))
        .groupBy("agent")
        .agg(
            count("*").alias("calls"),
            count_if(col("payments") > 0).alias("paid_calls"),
            F.sum("payments").alias("payments"),
            money_total("amount").alias("collected"),
        )
    )


def run_past_due_loans(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count loans that entered collection in the last 10, 30, 60 and 90 days."""
    return past_due_loans(load(spark, data_dir, "loans"), as_of)


def run_past_due_amount(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Sum the posted balances of loans that entered collection in the last 10, 30, 60 and 90 days."""
    return past_due_amount(
        load(spark, data_dir, "loans"), load(spark, data_dir, "loan_history"), as_of
    )


def run_aging_buckets(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report loan counts and latest balances, bucketed by days in collection."""
    return aging_buckets(
        load(spark, data_dir, "loans"), load(spark, data_dir, "loan_history"), as_of
    )


def run_charged_off_percent(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the charged-off percentage of loans that entered collection in the last 90 days."""
    return charged_off_percent(load(spark, data_dir, "loans"), as_of)


def run_monthly_charged_off_percent(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the charged-off percentage for each of the last three full collection months."""
    return monthly_charged_off_percent(load(spark, data_dir, "loans"), as_of)


def run_monthly_returned_customers(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count customers with an unrecovered loan in each of the last three full collection months."""
    return monthly_returned_customers(load(spark, data_dir, "loans"), as_of)


def run_vintage_collection_curves(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the cumulative share of loans in collection by origination month and months on book."""
    return vintage_collection_curves(load(spark, data_dir, "loans"), as_of)


def run_collections_worklist(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List loans with any delinquency signal in the last 90 days."""
    tables = (
        load(spark, data_dir, name) for name in ("loans", "payments", "loan_history")
    )
    return build_collections_worklist(*tables, as_of)


def run_collection_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payments collected within a week of each agent's collection calls."""
    return collection_call_outcomes(
        *(load(spark, data_dir, name) for name in ("calls", "loans", "payments"))
    )
