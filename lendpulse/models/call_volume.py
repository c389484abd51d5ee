"""Forecast next week's hourly call volume in the loan campaigns, for staffing."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_diff,
    dayofweek,
    floor,
    hour,
    lit,
    make_dt_interval,
    try_divide,
    when,
    zeroifnull,
)

from lendpulse.functions.times import day_of
from lendpulse.operators import calendars
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary


def call_volume_forecast(
    calls: DataFrame,
    as_of: date,
    level_half_life: float = 1,
    seasonal_half_life: float = 26,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the `forecast` and `actual` distinct call counts per campaign and hour for the week after `as_of`.

    The forecast uses all calls through `as_of` and none after, exponentially weighted with half-lives in weeks.
    A campaign's weekly level drifts, so it has a short half-life. Its day-of-week and hour-of-day shares are stable
    but noisy, so they have a long one. The forecast is the product of the level and both shares.
    """
    if min(level_half_life, seasonal_half_life) <= 0:
        raise ValueError("a half-life must be positive")
    start_date = as_of + timedelta(days=1)
    end_date = as_of + timedelta(weeks=1)
    loan_calls = calls.filter(
        vocabulary.is_loan_call() & (day_of("call_at") <= end_date)
    )
    hourly = calendars.aggregate_onto_grid(
        calendars.build_grid(
            calls.sparkSession,
            campaign=vocabulary.loan_campaigns,
            day=calendars.days(start_date, end_date),
            hour=range(24),
        ),
        loan_calls.select(
            "call_id",
            "campaign",
            day_of("call_at").alias("day"),
            hour("call_at").alias("hour"),
        ),
        actual=count_distinct("call_id"),
    )
    weeks_ago = floor(date_diff(lit(as_of), "day") / 7)

    def sum_weighted_calls(half_life: float, *partition_cols: Column) -> Column:
        weighted = when(
            weeks_ago >= 0, col("actual") * F.pow(0.5, weeks_ago / half_life)
        )
        return F.sum(weighted).over(Window.partitionBy("campaign", *partition_cols))

    def compute_share(period: Column) -> Column:
        return try_divide(
            sum_weighted_calls(seasonal_half_life, period),
            sum_weighted_calls(seasonal_half_life),
        )

    decay = 0.5 ** (1 / level_half_life)
    n_weeks = F.max(weeks_ago).over(Window.partitionBy("campaign")) + 1
    level = try_divide(
        sum_weighted_calls(level_half_life) * (1 - decay), 1 - F.pow(decay, n_weeks)
    )
    # Round off floating-point noise that depends on summation order.
    forecast = F.round(
        level * compute_share(dayofweek("day")) * compute_share(col("hour")), 8
    )
    hour_start = col("day").cast("timestamp_ntz") + make_dt_interval(hours="hour")
    return (
        hourly.withColumn("forecast", zeroifnull(forecast))
        .filter(col("day") > as_of)
        .select("campaign", hour_start.alias("hour_start"), "actual", "forecast")
    )


def run_call_volume_forecast(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Forecast hourly call volume in the two loan campaigns for the week after the reporting date."""
    return call_volume_forecast(load(spark, folder, "calls"), as_of)
