"""Reports that depend only on call records."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    call_function,
    char_length,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    when,
)

from lendpulse.functions import call_params
from lendpulse.functions.times import MIDNIGHT, day_of, month_day_label, trailing_days
from lendpulse.operators.rows import within
from lendpulse.operators.series import with_series_position
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary

# The dialer writes the age of the lead as the third call parameter.
LEAD_AGE_POSITION = 3

_SKETCH_MERGE_GROUPS = 512


def dialed_loan_number() -> Column:
    """Extract the loan number from the call parameters, or null if it is missing."""
    return call_params.get_value_by_name(col("params"), "loan").alias("loan_number")


def extract_lead_ages(
    calls: DataFrame, max_chars: int = 1, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return agent calls in loan campaigns, with the lead age parsed into the numeric `reading` column.

    Ages longer than `max_chars` characters indicate recycled leads and are filtered out. Any remaining value
    that is not a whole number defaults to 0.
    """
    lead_age = call_params.get_value_by_position(col("params"), LEAD_AGE_POSITION)
    new_lead_calls = calls.filter(
        terms.is_loan_call()
        & terms.is_agent_call()
        & (char_length(lead_age) <= max_chars)
    )
    return new_lead_calls.withColumn(
        "reading",
        when(lead_age.rlike(r"\A[0-9]+\z"), lead_age.try_cast("bigint")).otherwise(0),
    )


def time_to_contact(
    calls: DataFrame,
    as_of: date,
    days: int = 7,
    language: str = "en",
    max_chars: int = 1,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return a daily series of the mean lead age at contact, rounded half-even to a whole number.

    The period ends at the start of the reporting date to exclude that day's incomplete data.
    """
    recent_calls = within(calls, "call_at", trailing_days(as_of, days, until=MIDNIGHT))
    daily_averages = (
        extract_lead_ages(recent_calls, max_chars, terms)
        .groupBy(day_of("call_at").alias("day"))
        .agg(bround(avg("reading")).alias("value"))
    )
    return with_series_position(
        daily_averages.withColumn("label", month_day_label(col("day"), language)), "day"
    )


def call_params_layout(calls: DataFrame) -> DataFrame:
    """Count occurrences, short values and whole-number values for each parameter name and position.

    `time_to_contact` reads by position, so this shows what it would read if the dialer's layout drifted.
    """
    value = call_params.field_value(col("field"))
    return (
        calls.select(
            posexplode(call_params.fields(col("params"))).alias("index", "field")
        )
        .groupBy(
            (col("index") + 1).alias("position"),
            call_params.field_name(col("field")).alias("name"),
        )
        .agg(
            count("*").alias("calls"),
            count_if(char_length(value) < 2).alias("short_values"),
            count_if(value.rlike(r"\A[0-9]+\z")).alias("numeric_values"),
        )
    )


def daily_call_example(
    calls: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Count calls per day and loan campaign, with the maximum parameter string as a deterministic example."""
    return (
        calls.filter(col("call_at").isNotNull() & terms.is_loan_call())
        .groupBy(day_of("call_at").alias("day"), "campaign")
        .agg(count("*").alias("calls"), F.max("params").alias("example_params"))
    )


def find_most_called_loans(calls: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find loan numbers with at least `min_share` of the calls that reference a loan, e.g. those stuck in a dialer.

    Each task builds a fixed-size frequent-items sketch, which avoids shuffling raw loan numbers. The estimation
    error is below a fifth of `min_share`, so a threshold of three quarters of `min_share` returns every loan
    number that reaches `min_share` and none below half of it.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"the share must lie between 0.0001 and 1, got {min_share}")
    top_k = lit(ceil(2 / min_share))
    max_items_tracked = lit(ceil(20 / min_share))
    # Merge the per-task sketches in two stages so that no single task has to read them all.
    sketch = call_function(
        "approx_top_k_accumulate", col("loan_number"), max_items_tracked
    )
    sketches = (
        calls.select(dialed_loan_number())
        .dropna()
        .groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("calls"))
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_items = call_function("approx_top_k_estimate", merged_sketch, top_k)
    # Group by a constant: a global aggregate would also run the combine on empty partitions, which fails in Spark 4.1.
    return (
        sketches.groupBy(lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("calls").alias("all_calls"))
        .select("all_calls", inline("frequent").alias("loan_number", "calls"))
        .filter(col("calls") >= 0.75 * min_share * col("all_calls"))
        .drop("all_calls")
    )


def run_time_to_contact(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report the mean time to contact for each of the last seven days."""
    return time_to_contact(load(spark, data_dir, "calls"), as_of)


def run_call_params_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the call parameters by name and position."""
    return call_params_layout(load(spark, data_dir, "calls"))


def run_daily_call_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily calls per loan campaign, with an example parameter string."""
    return daily_call_example(load(spark, data_dir, "calls"))


def run_approx_most_called_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan numbers that account for approximately one in 500 calls or more."""
    return find_most_called_loans(load(spark, data_dir, "calls"))
