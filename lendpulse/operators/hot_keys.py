"""Detect keys that are too large for one task, and compute range boundaries to split them.

The results only affect how rows are partitioned. Operators that use them return the same rows and values
regardless of what the sample contains.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from lendpulse.functions.json_values import LOSSLESS_JSON_OPTIONS

# Slices are hash-partitioned, so several small slices per task balance better than one large one.
_SLICES_PER_TASK = 4
_MAX_SLICES = 20_000
_SAMPLED_ROWS_PER_SLICE = 32


@dataclass(frozen=True)
class HotKeys:
    """Keys with enough rows to fill at least one slice of a table. There are at most about 20,000."""

    fingerprints: Sequence[int]
    position: Column
    cuts: Column
    cut_count: int

    def contains_row(self) -> Column:
        """Return a predicate that is true for rows with a hot key. It is never null."""
        return self.position["fingerprint"].isin(*self.fingerprints)

    def with_slice(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or before its position, found by binary search.

        Each step is a separate projection, since a higher-order function would be interpreted rather than compiled.
        """
        slice_index = col(output_col)
        df = df.withColumns({output_col: lit(0), "_position": self.position})
        for step in (1 << bit for bit in reversed(range(self.cut_count.bit_length()))):
            boundary_reached = get(self.cuts, slice_index + (step - 1)) <= col(
                "_position"
            )
            df = df.withColumn(
                output_col, slice_index + when(boundary_reached, step).otherwise(0)
            )
        return df.drop("_position")


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    row_count: int | None = None,
) -> HotKeys | None:
    """Sample `df` to find hot keys and the boundaries that split each into equal-sized slices by `order`.

    Runs eagerly. It scans the key and order columns, after counting the rows unless `row_count` is given.
    The sample size scales with the number of shuffle partitions, not the number of rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stride = _SAMPLED_ROWS_PER_SLICE
    sample_size = min(num_partitions * _SLICES_PER_TASK, _MAX_SLICES) * stride
    position = struct(xxhash64(*keys).alias("fingerprint"), *order)
    sample = df.select(position.alias("position")).sample(
        sample_size / max(row_count or df.count(), sample_size), seed=0
    )

    def is_slice_boundary(entry: Column, index: Column) -> Column:
        same_key = get("ordered", index - stride)["fingerprint"] == entry["fingerprint"]
        return (index % stride == 0) & same_key

    sorted_sample = sample.agg(sort_array(collect_list("position")).alias("ordered"))
    cuts_df = sorted_sample.select(F.filter("ordered", is_slice_boundary).alias("cuts"))
    fingerprints, cuts_json = cuts_df.select(
        "cuts.fingerprint", to_json("cuts", LOSSLESS_JSON_OPTIONS)
    ).first()
    if not fingerprints:
        return None
    cuts = from_json(
        lit(cuts_json), cuts_df.schema["cuts"].dataType, LOSSLESS_JSON_OPTIONS
    )
    return HotKeys(sorted(set(fingerprints)), position, cuts, len(fingerprints))
