"""Gap-filling aggregations that return a row for every day, month or bucket, including those without data."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from lendpulse.functions.times import full_months, month_of
from lendpulse.operators.rows import union_by_name, within


def build_grid(spark: SparkSession, **dimensions: Sequence | Column) -> DataFrame:
    """Build the Cartesian product of `dimensions`, given as lists or constant array expressions."""
    grid = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(
            name, explode(values if isinstance(values, Column) else lit([*values]))
        )
    return grid.select(*dimensions)


def days(start_date: date, end_date: date) -> Column:
    """Return an array of the dates from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the last date {end_date} lies before the first, {start_date}"
        )
    return sequence(lit(start_date), lit(end_date))


def aggregate_onto_grid(
    grid: DataFrame, rows: DataFrame, **measures: Column
) -> DataFrame:
    """Aggregate `rows` by the columns of `grid`, including grid cells that have no data.

    The grid is unioned with the input, with nulls in all other columns, to avoid a join. Measures must
    therefore ignore nulls: count a column, not `*`.
    """
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return union_by_name([rows, grid]).groupBy(*grid.columns).agg(*agg_exprs)


def aggregate_by_month(
    rows: DataFrame, time: str, as_of: date, months: int, **measures: Column
) -> DataFrame:
    """Compute `measures` for each of the last `months` full months before `as_of`; see `aggregate_onto_grid`."""
    period = full_months(as_of, months)
    with_month = within(rows, time, period).withColumn("month", month_of(time))
    month_starts = array(
        *(add_months(lit(period.start.date()), offset) for offset in range(months))
    )
    return aggregate_onto_grid(
        build_grid(rows.sparkSession, month=month_starts), with_month, **measures
    )


def expand_spans_to_days(
    spans: DataFrame,
    start_date: date,
    end_date: date,
    partial_aggs: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate `spans` and explode each into one row per `day` it covers from `start_date` to `end_date`.

    A span runs from `first_day` to `last_day`, and is open-ended if `last_day` is null. Rows with the same
    span are aggregated before the explode, so the output size is bounded by the date range regardless of the
    input size. The caller must merge the partial aggregates for each day.
    """
    clipped = spans.withColumns(
        {
            "first_day": greatest("first_day", lit(start_date)),
            "last_day": least("last_day", lit(end_date)),
        }
    )
    return (
        clipped.filter(col("first_day") <= col("last_day"))
        .groupBy(*by, "first_day", "last_day")
        .agg(*(agg_expr.alias(name) for name, agg_expr in partial_aggs.items()))
        .select(
            *by, explode(sequence("first_day", "last_day")).alias("day"), *partial_aggs
        )
    )
