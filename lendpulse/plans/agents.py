"""Agent activity reports: productivity, scorecards and staffing."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from lendpulse.functions.json_values import (
    with_pushdown_barrier,
    parse_double,
    with_parsed_json,
)
from lendpulse.functions.numbers import capped, percent, sum_or_zero
from lendpulse.functions.times import (
    EPOCH,
    day_of,
    seconds_between,
    trailing_days,
    timestamp_ntz_literal,
)
from lendpulse.operators.rows import union_by_name, within
from lendpulse.operators.series import rank_by_value
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary


def agent_counters(
    agent_stats: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Parse each interval's JSON counters into seconds, capped at the interval length.

    `capped` flags rows that exceeded the cap. `state` is `ok` or the reason the row is not fully usable for
    productivity. Quoted numbers are parsed as numbers. Nested fields do not describe the agent and are ignored.
    """
    max_seconds = terms.interval_seconds
    raw_stats = agent_stats.select("agent", "stat_at", "obj")
    parsed_stats = with_parsed_json(
        raw_stats, "obj", "struct<logged:string,occupation:string>", "counters"
    )
    numeric_stats = with_pushdown_barrier(
        parsed_stats,
        logged=parse_double(col("counters.logged")),
        occupation=parse_double(col("counters.occupation")),
    )
    logged = col("logged")
    occupation = col("occupation")
    state = (
        when(col("counters").isNull(), "unreadable")
        .when(logged.isNull(), "no_logged")
        .when(logged <= 0, "logged_out")
        .when(occupation.isNull(), "no_occupation")
        .otherwise("ok")
    )
    return numeric_stats.select(
        "agent",
        "stat_at",
        capped(logged, max_seconds).alias("logged"),
        capped(occupation, max_seconds).alias("occupation"),
        coalesce(greatest(logged, occupation) > max_seconds, lit(False)).alias(
            "capped"
        ),
        state.alias("state"),
    )


def get_logged_in_intervals(
    agent_stats: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the `agent_counters` rows for intervals in which the agent was logged in."""
    counters = agent_counters(agent_stats, terms)
    return counters.filter(col("logged") > 0).select(
        "agent", "stat_at", "logged", "occupation"
    )


def time_total_aggregates() -> list[Column]:
    """Return time aggregates for `get_logged_in_intervals`. Logged time counts even if occupation is null."""
    return [
        sum_or_zero("logged").alias("logged_seconds"),
        sum_or_zero("occupation").alias("occupied_seconds"),
    ]


def productivity() -> Column:
    """Return occupied time as a percentage of logged time, using the `time_total_aggregates` columns.

    The result can exceed 100 because counters are only capped per interval.
    """
    return percent(col("occupied_seconds"), col("logged_seconds"))


def agent_productivity(
    agent_stats: DataFrame,
    as_of: date,
    days: int = 7,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return a series of agents ranked by descending productivity, rounded half-even to a whole number."""
    recent_intervals = get_logged_in_intervals(
        within(agent_stats, "stat_at", trailing_days(as_of, days)), terms
    )
    totals = recent_intervals.groupBy(col("agent").alias("label")).agg(
        *time_total_aggregates()
    )
    return rank_by_value(
        totals.select("label", zeroifnull(bround(productivity())).alias("value"))
    )


def agent_daily_scorecard(
    agent_stats: DataFrame, calls: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Aggregate time and calls per agent and day, for days with logged time or calls.

    The two tables are unioned and then aggregated, which gives a full outer join in one shuffle.
    """
    agent_calls = calls.filter(terms.is_agent_call()).select(
        col("peer_account").alias("agent"),
        day_of("call_at").alias("day"),
        "call_at",
        "disposition",
        "talk_seconds",
    )
    logged_in_intervals = get_logged_in_intervals(agent_stats, terms).withColumn(
        "day", day_of("stat_at")
    )
    return (
        union_by_name([logged_in_intervals, agent_calls])
        .dropna(subset=["agent", "day"])
        .groupBy("agent", "day")
        .agg(
            *time_total_aggregates(),
            count("call_at").alias("calls"),
            count_if(terms.is_answered()).alias("answered"),
            F.sum(greatest("talk_seconds", lit(0))).alias("talk_seconds"),
        )
        .withColumn("productivity", productivity())
    )


def compute_interval_staffing(
    agent_stats: DataFrame, calls: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Compute logged-in agents, distinct calls started and talk seconds per 15-minute interval with activity.

    A call's talk time is split across the intervals it overlaps. Calls with the same start and end intervals
    are aggregated before the explode, so long calls do not inflate the row count.
    """
    interval_seconds = terms.interval_seconds

    def to_epoch_seconds(time_col: str) -> Column:
        return seconds_between(timestamp_ntz_literal(EPOCH), col(time_col))

    def floor_to_interval(seconds: Column) -> Column:
        return (seconds - pmod(seconds, interval_seconds)).cast("bigint")

    agent_intervals = (
        get_logged_in_intervals(agent_stats.dropna(subset=["agent", "stat_at"]), terms)
        .select(floor_to_interval(to_epoch_seconds("stat_at")).alias("start"), "agent")
        .distinct()
    )
    call_start = to_epoch_seconds("call_at")
    call_end = call_start + greatest("talk_seconds", lit(0))
    call_spans = (
        calls.select("call_id", "call_at", "talk_seconds")
        .dropna(subset=["call_at"])
        .distinct()
        .groupBy(
            floor_to_interval(call_start).alias("first"),
            floor_to_interval(call_end).alias("last"),
        )
        .agg(
            count("*").alias("spanning"),
            F.sum(pmod(call_start, interval_seconds)).alias("silent_at_first"),
            F.sum(interval_seconds - pmod(call_end, interval_seconds)).alias(
                "silent_at_last"
            ),
        )
    )
    is_first = col("start") == col("first")
    is_last = col("start") == col("last")
    seconds_before_start = when(is_first, col("silent_at_first")).otherwise(0)
    seconds_after_end = when(is_last, col("silent_at_last")).otherwise(0)
    call_intervals = call_spans.withColumn(
        "start", explode(sequence("first", "last", lit(interval_seconds)))
    ).select(
        "start",
        when(is_first, col("spanning")).alias("calls"),
        (
            col("spanning") * interval_seconds
            - seconds_before_start
            - seconds_after_end
        ).alias("talk_seconds"),
    )
    return (
        union_by_name([agent_intervals, call_intervals])
        .groupBy(
            (
                timestamp_ntz_literal(EPOCH) + expr("INTERVAL 1 SECOND") * col("start")
            ).alias("interval_start")
        )
        .agg(
            count("agent").alias("agents"),
            sum_or_zero("calls").alias("calls"),
            sum_or_zero("talk_seconds").cast("double").alias("talk_seconds"),
        )
        .filter(greatest("agents", "calls", "talk_seconds") > 0)
    )


def run_agent_productivity(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rank agents by occupied time as a percentage of logged-in time over the last seven days."""
    return agent_productivity(load(spark, data_dir, "agent_stats"), as_of)


def run_agent_daily_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's logged time, occupied time and calls per day."""
    return agent_daily_scorecard(
        load(spark, data_dir, "agent_stats"), load(spark, data_dir, "calls")
    )


def run_interval_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged-in agents and call volume per 15-minute interval."""
    return compute_interval_staffing(
        load(spark, data_dir, "agent_stats"), load(spark, data_dir, "calls")
    )
