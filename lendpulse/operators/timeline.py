"""Skew-resistant running aggregates over each key's history.

A window partitioned by key sorts all of a key's rows in one task, and a hot key, such as a suspense account or a
phone number stuck in a dialer, can make up a third of a table. This module splits hot keys into slices. The window
runs within each slice, and its result is merged with the aggregate of the preceding slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    zeroifnull,
)

from lendpulse.operators.hot_keys import HotKeys, find_hot_keys

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, prefix_agg: Column) -> Column:
        """Aggregate over `window` and merge with `prefix_agg`, the partial result from preceding slices."""
        return self.merge(self.aggregate(self.value).over(window), prefix_agg)


def total(value: Column) -> RunningAggregate:
    """Return a running sum, which is zero if there are no values."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum, null if there are no values. Use a timestamp-first struct to get the latest row."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum, null if there are no values. Use a timestamp-first struct to get the earliest row."""
    return RunningAggregate(value, F.min, least)


def _preceding_window(
    partition_cols: Sequence[str], order: Sequence[Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Timeline:
    """Partition keys and sort order for running aggregates; see `apply_over_timeline`.

    Rows passed to `before` and `after` must be unique on `keys` and `order`. The result may include a helper
    column that lets a second call reuse the first call's shuffle, so select the required columns at the end.
    """

    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys | None = None

    def before(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add each measure, aggregated over the preceding rows with the same key."""
        return self._accumulate(rows, measures, asc)

    def after(self, rows: DataFrame, **measures: RunningAggregate) -> DataFrame:
        """Add each measure, aggregated over the following rows with the same key."""
        return self._accumulate(rows, measures, desc)

    def _accumulate(
        self,
        rows: DataFrame,
        measures: Mapping[str, RunningAggregate],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        order = [direction(name) for name in self.order]
        if self.hot is None:
            key_window = _preceding_window(self.keys, order)
            return rows.withColumns(
                {name: m.over(key_window, lit(None)) for name, m in measures.items()}
            )

        if _SLICE_COLUMN not in rows.columns:
            rows = self.hot.with_slice(rows, _SLICE_COLUMN)
        slice_keys = [_SLICE_COLUMN, *self.keys]
        slice_window = _preceding_window(slice_keys, order)
        prefix_window = _preceding_window(self.keys, [direction(_SLICE_COLUMN)])
        slice_aggs = (m.aggregate(m.value).alias(name) for name, m in measures.items())
        prefix_aggs = (
            m.aggregate(col(name)).over(prefix_window).alias(name)
            for name, m in measures.items()
        )
        # At most two rows per slice boundary, so the broadcast is bounded regardless of the table's size.
        prefix_df = (
            rows.groupBy(*slice_keys)
            .agg(*slice_aggs)
            .select(
                struct(*slice_keys).alias("_carried_to"),
                struct(*prefix_aggs).alias("_carried"),
            )
        )
        return (
            rows.join(
                broadcast(prefix_df), struct(*slice_keys) == col("_carried_to"), "left"
            )
            .withColumns(
                {
                    name: m.over(slice_window, col("_carried")[name])
                    for name, m in measures.items()
                }
            )
            .drop(*prefix_df.columns)
        )


def apply_over_timeline(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply `transform(rows, timeline)`, which must process each key independently.

    The transform is planned twice. Non-hot keys are shuffled once by key, so its aggregations and windows
    need no further shuffle. Hot keys stay spread across partitions and use a sliced timeline.
    """
    hot_keys = find_hot_keys(rows, keys, order)
    if hot_keys is None:
        return transform(rows.repartition(*keys), Timeline(keys, order))
    non_hot_df = transform(
        rows.filter(~hot_keys.contains_row()).repartition(*keys), Timeline(keys, order)
    )
    return non_hot_df.unionByName(
        transform(rows.filter(hot_keys.contains_row()), Timeline(keys, order, hot_keys))
    )
