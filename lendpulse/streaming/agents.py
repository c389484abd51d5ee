"""Streaming jobs that compute agent productivity and work sessions from interval counters."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count_if, floor, lit
from pyspark.sql.streaming import StreamingQuery

from lendpulse.functions.times import (
    EPOCH,
    day_of,
    seconds_between,
    timestamp_ntz_literal,
    week_of,
)
from lendpulse.plans.agents import (
    get_logged_in_intervals,
    productivity,
    time_total_aggregates,
)
from lendpulse.streaming.core import MicroBatch, Job, read_relation_stream
from lendpulse.vocabulary import DEFAULT_VOCABULARY, Vocabulary

SESSION_GAP = timedelta(minutes=30)


def _get_valid_logged_in_intervals(
    agent_stats: DataFrame, terms: Vocabulary
) -> DataFrame:
    return get_logged_in_intervals(
        agent_stats.dropna(subset=["agent", "stat_at"]), terms
    )


def start_agent_productivity(
    agent_stats: DataFrame, job: Job, terms: Vocabulary = DEFAULT_VOCABULARY
) -> StreamingQuery:
    """Maintain the `daily` table of logged time, occupied time and rounded productivity per agent and day.

    The stored totals are the only state. Each micro-batch's totals are merged into the affected week partitions.
    """
    daily_table = job.table("daily", partition_by="week")

    def aggregate_daily_totals(df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("logged_seconds", "occupied_seconds")
        )
        totals_df = df.groupBy("week", "agent", "day").agg(*sum_exprs)
        return totals_df.withColumn("productivity", bround(productivity()))

    def process_batch(batch: MicroBatch) -> None:
        group_keys = (
            week_of("stat_at").alias("week"),
            "agent",
            day_of("stat_at").alias("day"),
        )
        batch.fold(
            daily_table,
            batch.rows.groupBy(*group_keys).agg(*time_total_aggregates()),
            aggregate_daily_totals,
        )

    return job.start(_get_valid_logged_in_intervals(agent_stats, terms), process_batch)


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge each key's `(first_at, last_at, intervals)` rows into sessions if they overlap or are at most `gap` apart.

    Intervals that start in the same `gap`-sized time bucket always share a session, so they are pre-aggregated.
    The window then processes one row per bucket, regardless of how many readings an agent has.
    """
    agg_exprs = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("intervals").alias("intervals"),
    )
    time_bucket = floor(
        seconds_between(timestamp_ntz_literal(EPOCH), col("first_at"))
        / gap.total_seconds()
    )
    window_spec = Window.partitionBy(*keys).orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.groupBy(*keys, time_bucket.alias("cell"))
        .agg(*agg_exprs)
        .withColumn("after_break", col("first_at") - previous_max_end > lit(gap))
        .withColumn("session", count_if("after_break").over(window_spec))
        .groupBy(*keys, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


def start_agent_sessions(
    agent_stats: DataFrame, job: Job, terms: Vocabulary = DEFAULT_VOCABULARY
) -> StreamingQuery:
    """Maintain the `sessions` table of agent work sessions. A late reading can extend or merge existing sessions.

    Stored sessions are split at week boundaries, so a micro-batch rewrites only the affected week partitions. Read
    them with `work_sessions`. The `seen` table, partitioned by day, tracks processed readings for deduplication.
    """
    sessions_table = job.table("sessions", partition_by="week")
    seen_table = job.table("seen", partition_by="bucket")

    def process_batch(batch: MicroBatch) -> None:
        with batch.first_deliveries(seen_table, "agent", "stat_at") as new_readings_df:
            point_intervals_df = new_readings_df.select(
                week_of("stat_at").alias("week"),
                "agent",
                col("stat_at").alias("first_at"),
                col("stat_at").alias("last_at"),
                lit(1).alias("intervals"),
            )
            batch.fold(
                sessions_table,
                point_intervals_df,
                lambda intervals_df: merge_intervals(intervals_df, ["week", "agent"]),
            )

    return job.start(
        _get_valid_logged_in_intervals(agent_stats, terms).select(
            "agent", "stat_at", day_of("stat_at").alias("bucket")
        ),
        process_batch,
    )


def work_sessions(job: Job) -> DataFrame:
    """Return the sessions stored by `start_agent_sessions`, merged across week boundaries."""
    return merge_intervals(job.table("sessions").read(), ["agent"])


def run_stream_agent_productivity(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available interval counters and return each agent's daily productivity."""
    job = Job.at(spark, output, "agent-productivity")
    start_agent_productivity(
        read_relation_stream(spark, folder, "agent_stats"), job
    ).awaitTermination()
    return job.table("daily").read().drop("week")


def run_stream_agent_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available interval counters and return each agent's work sessions."""
    job = Job.at(spark, output, "agent-sessions")
    start_agent_sessions(
        read_relation_stream(spark, folder, "agent_stats"), job
    ).awaitTermination()
    return work_sessions(job)
