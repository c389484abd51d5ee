"""Incrementally maintain daily outstanding principal, including balance entries that arrive weeks late."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lendpulse.functions.numbers import money_total, sum_or_zero
from lendpulse.functions.times import MIDNIGHT, Period, day_of, timestamp_ntz_literal
from lendpulse.operators.rows import union_by_name, within
from lendpulse.session import new_scratch_path
from lendpulse.sources.named import load
from lendpulse.sources.tables import Table
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary

_WATERMARK_KEY = "loaded through recorded_at"


def load_increment(
    loan_history: DataFrame,
    daily_table: Table,
    recorded_before: datetime | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> None:
    """Aggregate entries recorded since the last load into `(day, entries, principal)` by effective date.

    The watermark (the latest `recorded_at`) is committed atomically with the totals, so reruns are idempotent even
    after an interruption. More entries may still arrive with exactly the watermark timestamp, so that timestamp's
    contribution to each total is stored separately, then subtracted and recomputed by the next load.

    If the source is still being written, pass a `recorded_before` up to which it is complete: entries that
    arrive with a `recorded_at` earlier than the watermark are missed.
    """
    recorded_at = col("recorded_at")
    increment_df = loan_history
    if previous_watermark := daily_table.progress().get(_WATERMARK_KEY):
        increment_df = within(
            increment_df,
            "recorded_at",
            Period(datetime.fromisoformat(previous_watermark), None),
        )
    if recorded_before:
        increment_df = increment_df.filter(
            recorded_at < timestamp_ntz_literal(recorded_before)
        )
    (watermark,) = increment_df.agg(F.max(recorded_at)).first()
    if watermark is None and daily_table.exists():
        return

    watermark_lit = timestamp_ntz_literal(watermark) if watermark else lit(None)
    input_dfs = [
        increment_df.filter(
            (recorded_at <= watermark_lit)
            & vocabulary.is_outstanding()
            & col("effective_at").isNotNull()
        ).select(
            day_of("effective_at").alias("day"),
            lit(1).alias("entries"),
            col("outstanding_principal").alias("principal"),
            when(recorded_at == watermark_lit, 1).alias("newest_entries"),
            when(recorded_at == watermark_lit, col("outstanding_principal")).alias(
                "newest_principal"
            ),
        )
    ]
    if daily_table.exists():
        finalized_totals = (
            (col(name) - col(f"newest_{name}")).alias(name)
            for name in ("entries", "principal")
        )
        input_dfs.append(daily_table.read().select("day", *finalized_totals))
    aggregations = (
        agg_func(prefix + name).alias(prefix + name)
        for prefix in ("", "newest_")
        for name, agg_func in (("entries", sum_or_zero), ("principal", money_total))
    )
    daily_table.overwrite(
        union_by_name(input_dfs).groupBy("day").agg(*aggregations),
        progress={_WATERMARK_KEY: watermark and watermark.isoformat()},
    )


def run_late_entry_restatement(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return daily principal as known at the end of the reporting date and as restated by later entries."""
    loan_history = load(spark, folder, "loan_history")
    daily_table = Table(spark, new_scratch_path(spark, "daily-principal"))
    load_increment(
        loan_history,
        daily_table,
        recorded_before=datetime.combine(as_of + timedelta(days=1), MIDNIGHT),
    )
    initial_df = daily_table.read().selectExpr(
        "day", "entries AS first_entries", "principal AS first_principal"
    )
    load_increment(loan_history, daily_table)
    return initial_df.join(
        daily_table.read().select("day", "entries", "principal"), "day", "right"
    )
