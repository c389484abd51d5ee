"""Upsert keys, which define how a keyed table is deduplicated."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendpulse.operators.joins import screened
from lendpulse.operators.rows import top_n_per_key, latest_per_key, union_by_name


@dataclass(frozen=True)
class UpsertKey:
    """Deduplication rule that keeps the latest row per key `column`, as ordered by the `winner` columns.

    If `series` is set, each key keeps its latest row for each of the `depth` smallest values of that column, numbered
    from 1 in the `rank` column. In both cases the result is independent of write order.
    """

    column: str
    winner: Sequence[str]
    series: str | None = None
    depth: int = 1
    rank: str = "n"

    def current(self, df: DataFrame) -> DataFrame:
        """Deduplicate `df`, keeping the current rows for each key."""
        if self.series is None:
            return latest_per_key(df, [self.column], self.winner)
        latest_df = latest_per_key(df, [self.column, self.series], self.winner)
        return top_n_per_key(
            latest_df, [self.column], self.series, self.depth, self.rank
        )

    def after(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge `changes_df` into the already deduplicated `base_df`. Keys without changes are not shuffled."""
        matched_df, unmatched_df = screened(base_df, changes_df, [self.column])
        return union_by_name(
            [unmatched_df, self.current(union_by_name([matched_df, changes_df]))]
        )
