"""Build and reshape chart series.

A series has one of two formats: *points*, rows of `(ord, label, value)` with a one-based `ord`, or *packed*,
a single row with the parallel arrays `labels` and `datasets`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
)

from lendpulse.operators.joins import has_small_inputs
from lendpulse.operators.numbering import with_row_index


def aggregate_to_series(df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
    """Compute global aggregates in a single scan and return one point per label, even if `df` is empty."""
    totals = df.agg(array(*aggregates.values()).alias("datasets"))
    return unpack(totals.withColumn("labels", lit([*aggregates])))


def with_series_position(points: DataFrame, *order: Column | str) -> DataFrame:
    """Number `(label, value)` rows by `order`. Intended for series bounded by a date range; see `rank_by_value`."""
    return unpack(pack(points, order=order))


def rank_by_value(points: DataFrame) -> DataFrame:
    """Rank `(label, value)` rows by descending value, breaking ties by label. Values must not be null.

    Unless the input files are small, the rows are sorted eagerly and range-partitioned by value and label.
    This spreads a heavily skewed value across partitions, however similar its labels are.
    """
    order = [-col("value"), col("label")]
    if has_small_inputs(points):
        return with_series_position(points, *order)
    ranked = with_row_index(points.select("label", "value"), order, "ord")
    return ranked.select((col("ord") + 1).cast("int").alias("ord"), "label", "value")


def pack(
    points: DataFrame, by: Sequence[str] = (), order: Sequence[Column | str] = ("ord",)
) -> DataFrame:
    """Pack points into one row per series. Without `by`, empty input still returns one row of empty arrays.

    Points are collected as structs, since `collect_list` would drop null labels or values and misalign the arrays.
    """
    point = struct(struct(*order).alias("place"), "label", "value")
    packed = points.groupBy(*by).agg(sort_array(collect_list(point)).alias("points"))
    return packed.select(
        *by, col("points.label").alias("labels"), col("points.value").alias("datasets")
    )


def unpack(packed: DataFrame, mark_empty: bool = False) -> DataFrame:
    """Explode packed series into points, preserving all other columns.

    With `mark_empty`, an empty series produces a placeholder row with `ord` 0 and a null label and value.
    """
    other_cols = [name for name in packed.columns if name not in ("labels", "datasets")]
    explode = posexplode_outer if mark_empty else posexplode
    return packed.select(
        *other_cols, explode(arrays_zip("labels", "datasets")).alias("index", "point")
    ).select(
        *other_cols,
        coalesce(col("index") + 1, lit(0)).alias("ord"),
        col("point.labels").alias("label"),
        col("point.datasets").alias("value"),
    )
