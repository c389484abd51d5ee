"""Global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

from lendpulse.session import materialize

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row index by `order` as `output_col`. Ties share a partition, so `order` should have few.

    The rows are sorted once and materialized in the shared folder. Only partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS)
    sizes = dict(sorted(sorted_df.groupBy(partition_id).count().collect()))
    offsets = [
        start - (pid << _ROW_BITS)
        for pid, start in zip(sizes, accumulate(sizes.values(), initial=0))
    ]
    offset_table = pa.table(
        {
            "_task": pa.array(sizes.keys(), pa.int64()),
            "_shift": pa.array(offsets, pa.int64()),
        }
    )
    joined = sorted_df.join(
        broadcast(df.sparkSession.createDataFrame(offset_table)),
        partition_id == col("_task"),
    )
    return joined.withColumn(output_col, col(output_col) + col("_shift")).drop(
        *offset_table.column_names
    )
