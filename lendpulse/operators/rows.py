"""Helpers for filtering, unioning and deduplicating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct

from lendpulse.functions.times import Period


def in_period(df: DataFrame, time_col: str, period: Period) -> Column:
    """Return a predicate for `time_col` falling within `period`, in a form that supports predicate pushdown.

    Parquet scans cannot skip data on TIMESTAMP_NTZ columns. If the table has a `<time_col>_day` or
    `<time_col>_month` date column, the bounds are also applied to it to prune partitions, row groups and pages.
    """
    predicate = period.contains(time_col)
    start_date = period.start.date()
    for date_col, lower_bound in (
        (f"{time_col}_day", start_date),
        (f"{time_col}_month", start_date.replace(day=1)),
    ):
        if date_col in df.columns:
            predicate &= col(date_col) >= lower_bound
            if period.end is not None:
                predicate &= col(date_col) <= period.end.date()
    return predicate


def within(df: DataFrame, time_col: str, period: Period) -> DataFrame:
    """Filter to rows whose `time_col` falls within `period`; see `in_period`."""
    return df.filter(in_period(df, time_col, period))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by `order`. The row is kept intact, so nulls are not filled from other rows.

    Uses an aggregation rather than a window, so each task reduces a key to one row before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order))
    return (
        df.groupBy(*keys)
        .agg(latest_row.alias("winner"))
        .select(*keys, "winner.*")
        .select(*df.columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: str, n: int, rank: str
) -> DataFrame:
    """Return the first `n` rows for each key by `order`, numbered from 1 in the column named by `rank`.

    Spark applies the `row_number` limit in each task before the shuffle, so at most `n` rows per key and task
    are shuffled, regardless of skew.
    """
    ranked = df.withColumn(
        rank, row_number().over(Window.partitionBy(*keys).orderBy(order))
    )
    return ranked.filter(col(rank) <= n)
