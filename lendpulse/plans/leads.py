"""Reports that track leads from receipt through first contact to loan origination.

Call center data identifies a loan only by its display number, so joins use an exact string match on it.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    percentile_approx,
    struct,
    trim,
    try_divide,
    when,
)

from lendpulse.functions.times import (
    day_of,
    month_of,
    seconds_between,
    trailing_days,
    week_of,
)
from lendpulse.operators.joins import first_from
from lendpulse.operators.rows import within
from lendpulse.plans.calls import dialed_loan_number
from lendpulse.session import materialize
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary


def lead_waits(
    leads: DataFrame, calls: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return distinct leads with their first agent call (`contact_at`) and exact `wait_seconds`, or nulls if none."""
    # The as-of join scans its input several times, so materialize it to parse the call parameters only once.
    contacts = materialize(
        calls.filter(terms.is_agent_call()).select(dialed_loan_number(), "call_at")
    )
    matched = first_from(
        leads.select("loan_number", "received_at"),
        contacts,
        "loan_number",
        "received_at",
        "call_at",
    )
    contact_at = col("match.call_at").alias("contact_at")
    wait_seconds = seconds_between(col("received_at"), col("match.call_at"))
    return matched.select(
        "loan_number", "received_at", contact_at, wait_seconds.alias("wait_seconds")
    )


def lead_to_contact_minutes(
    leads: DataFrame,
    calls: DataFrame,
    as_of: date,
    days: int = 7,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the lead count, number contacted at any later time and mean wait in minutes per receipt date."""
    return lead_service_levels(leads, calls, as_of, days, terms).drop(
        "same_day_percent"
    )


def lead_service_levels(
    leads: DataFrame,
    calls: DataFrame,
    as_of: date,
    days: int = 7,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the `lead_to_contact_minutes` metrics plus the percentage of all leads contacted on the day of receipt."""
    same_day_count = count_if(day_of("contact_at") == day_of("received_at"))
    recent_leads = within(leads, "received_at", trailing_days(as_of, days))
    calls_since_start = within(calls, "call_at", trailing_days(as_of, days, until=None))
    return (
        lead_waits(recent_leads, calls_since_start, terms)
        .groupBy(day_of("received_at").alias("day"))
        .agg(
            count("*").alias("leads"),
            count("wait_seconds").alias("contacted"),
            try_divide(
                F.sum("wait_seconds").cast("double"), count("wait_seconds") * 60
            ).alias("mean_minutes"),
            (100 * same_day_count / count("*")).alias("same_day_percent"),
        )
    )


def contact_delay_quantiles(
    leads: DataFrame,
    calls: DataFrame,
    accuracy: int = 1000,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute the approximate p50 and p90 wait of contacted leads, in whole seconds, per week of receipt.

    Each quantile is an observed wait, with a relative rank error of at most `1 / accuracy`.
    """
    quantiles = percentile_approx(
        col("wait_seconds").cast("bigint"), [0.5, 0.9], accuracy
    )
    return (
        lead_waits(leads, calls, terms)
        .dropna(subset=["wait_seconds"])
        .groupBy(week_of("received_at").alias("week"))
        .agg(
            count("*").alias("contacted"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
        )
    )


def lead_funnel(
    leads: DataFrame,
    calls: DataFrame,
    loans: DataFrame,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Count leads received, called, reached by an agent and converted to a loan, by store and month of receipt.

    Leads are deduplicated by loan number, keeping the earliest receipt; a reused number maps to its first loan.
    The latest call is enough to detect a call after receipt, so all three tables are pre-aggregated by loan number.
    """
    unique_leads = (
        leads.filter((col("loan_number") != "") & col("received_at").isNotNull())
        .groupBy("loan_number")
        .agg(F.min("received_at").alias("received_at"))
    )
    latest_calls = calls.groupBy(dialed_loan_number()).agg(
        F.max("call_at").alias("last_called_at"),
        F.max(when(terms.is_answered() & terms.is_agent_call(), col("call_at"))).alias(
            "last_reached_at"
        ),
    )
    first_loan = min_by(struct("store_name", "originated_at"), "loan_id")
    loans_by_number = loans.groupBy("loan_number").agg(first_loan.alias("loan"))
    store = coalesce(trim("loan.store_name"), lit(""))
    return (
        unique_leads.join(latest_calls, "loan_number", "left")
        .join(loans_by_number, "loan_number", "left")
        .groupBy(store.alias("store"), month_of("received_at").alias("month"))
        .agg(
            count("*").alias("leads"),
            count_if(col("last_called_at") >= col("received_at")).alias("called"),
            count_if(col("last_reached_at") >= col("received_at")).alias("reached"),
            count("loan.originated_at").alias("originated"),
        )
    )


def run_lead_to_contact_minutes(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the mean minutes from lead receipt to first agent call for each of the last seven days."""
    return lead_to_contact_minutes(
        load(spark, folder, "leads"), load(spark, folder, "calls"), as_of
    )


def run_approx_contact_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate weekly quantiles of the wait from lead receipt to first agent call."""
    return contact_delay_quantiles(
        load(spark, folder, "leads"), load(spark, folder, "calls")
    )


def run_lead_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report the lead-to-loan conversion funnel by store and month."""
    return lead_funnel(
        *(load(spark, folder, name) for name in ("leads", "calls", "loans"))
    )
