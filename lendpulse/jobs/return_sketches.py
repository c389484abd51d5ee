"""Estimate the distinct loans with a returned payment over any date range without rescanning payments.

Distinct counts are not additive across days, but HyperLogLog sketches can be merged.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from lendpulse.functions.times import day_of
from lendpulse.operators import calendars
from lendpulse.operators.rows import union_by_name
from lendpulse.session import resolve_output_folder
from lendpulse.sources.named import load
from lendpulse.sources.tables import Table
from lendpulse.vocabulary import (
    LOOKBACK_DAYS,
    REPORTING_DATE,
    DEFAULT_VOCABULARY,
    Vocabulary,
)

# 2 ** 14 registers: at most 16 kB per day, with a standard error of 0.8%.
_REGISTER_BITS = 14


def add_to_sketches(
    payments: DataFrame,
    sketch_table: Table,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> None:
    """Merge loans with a returned payment into one sketch per effective date. Reruns are idempotent."""
    sketches_df = (
        payments.filter(
            vocabulary.is_returned()
            & col("loan_id").isNotNull()
            & col("effective_at").isNotNull()
        )
        .groupBy(day_of("effective_at").alias("day"))
        .agg(hll_sketch_agg("loan_id", _REGISTER_BITS).alias("sketch"))
    )
    if sketch_table.exists():
        sketches_df = (
            union_by_name([sketch_table.read(), sketches_df])
            .groupBy("day")
            .agg(hll_union_agg("sketch").alias("sketch"))
        )
    sketch_table.overwrite(sketches_df)


def estimate_returned_loans_by_horizon(
    sketches_df: DataFrame,
    start_date: date,
    end_date: date,
    horizons: Sequence[int] = LOOKBACK_DAYS,
) -> DataFrame:
    """Estimate distinct loans for each reporting date in the range and each lookback horizon, in whole days."""
    spans_df = sketches_df.withColumn(
        "horizon_days", explode(lit([*horizons]))
    ).withColumns(
        {"first_day": col("day"), "last_day": date_add("day", "horizon_days")}
    )
    merged_sketch = hll_union_agg("sketch")
    estimates_df = calendars.aggregate_onto_grid(
        calendars.build_grid(
            sketches_df.sparkSession,
            day=calendars.days(start_date, end_date),
            horizon_days=horizons,
        ),
        calendars.expand_spans_to_days(
            spans_df,
            start_date,
            end_date,
            {"sketch": merged_sketch},
            by=["horizon_days"],
        ),
        loans=hll_sketch_estimate(merged_sketch),
    )
    return estimates_df.withColumnRenamed("day", "as_of")


def run_approx_returned_loans_by_horizon(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Write the daily sketches and estimate loans with a returned payment for the last 30 reporting dates."""
    sketch_table = Table(spark, resolve_output_folder(spark, output, "return-sketches"))
    add_to_sketches(load(spark, folder, "payments"), sketch_table)
    return estimate_returned_loans_by_horizon(
        sketch_table.read(), as_of - timedelta(days=29), as_of
    )
