"""Global row ranking with a least-significant-digit (LSD) radix sort.

The integer keys are concatenated into one number, which is split into digits. Each pass is a stable counting sort on
one digit. Rows are grouped into blocks of consecutive positions, and prefix sums of the per-block digit counts give
each row its next position. Keys are never compared, and duplicate keys do not cause partition skew.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from lendpulse.session import materialize

DIGIT_BITS = 12

_BLOCK_ROWS = 1 << 20
# Blocks are hash-partitioned, so several small blocks per task balance the load better than one large one.
_BLOCKS_PER_TASK = 4


def with_radix_rank(
    df: DataFrame, keys: Sequence[Column], rank_col: str, digit_bits: int = DIGIT_BITS
) -> DataFrame:
    """Add `rank_col`, a 1-based row number in ascending order of the integer `keys`, most significant key first.

    Nulls sort last, and ties keep their input order. To sort a key in descending order, pass its `bitwise_not`. Each
    key uses only as many bits as its range needs, and each pass sorts on at most `digit_bits` bits.
    """
    key_parts = [part.cast("long") for key in keys for part in (isnull(key), key)]
    columns = {f"key{index}": part for index, part in enumerate(key_parts)} | {
        "place": monotonically_increasing_id()
    }
    ranked = materialize(
        df.select(
            struct("*").alias("row"),
            *(expr.alias(name) for name, expr in columns.items()),
        )
    )
    key_cols = ranked.columns[1:-1]
    row_count, *ranges = ranked.agg(
        count("*"), *(struct(F.min(key), F.max(key)) for key in key_cols)
    ).first()

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = min(1 + row_count // (num_partitions * _BLOCKS_PER_TASK), _BLOCK_ROWS)
    fields = [
        _to_unsigned_key(col(key), low or 0, high or 0)
        for key, (low, high) in zip(key_cols, ranges, strict=True)
    ]
    for digit in _split_digits(fields[::-1], digit_bits):
        ranked = materialize(_counting_sort_pass(ranked, digit, block_rows))
    return ranked.select(
        col("row").withField(rank_col, col("place") + 1).alias("row")
    ).select("row.*")


def _to_unsigned_key(key: Column, low: int, high: int) -> tuple[Column, int]:
    """Return an order-preserving unsigned encoding of `key` and its bit width."""
    width = (high - low).bit_length()
    return zeroifnull(key - low if width < 64 else key.bitwiseXOR(-(2**63))), width


def _split_digits(fields: Sequence[tuple[Column, int]], max_bits: int) -> list[Column]:
    """Split the concatenated `fields` into one or more equal-width digits. Both are ordered least significant first."""
    *starts, total_bits = accumulate((width for _, width in fields), initial=0)
    num_passes = max(math.ceil(total_bits / max_bits), 1)
    digit_bits = math.ceil(total_bits / num_passes)

    def extract_digit(low_bit: int) -> Column:
        overlapping = [
            (
                shiftrightunsigned(value, low_bit - start)
                if start <= low_bit
                else shiftleft(value, start - low_bit)
            )
            for (value, width), start in zip(fields, starts, strict=True)
            if max(start, low_bit) < min(start + width, low_bit + digit_bits)
        ]
        return reduce(
            lambda acc, part: acc.bitwiseOR(part), overlapping, lit(0)
        ).bitwiseAND((1 << digit_bits) - 1)

    return [
        extract_digit(index * digit_bits).cast("long") for index in range(num_passes)
    ]


def _counting_sort_pass(df: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """Update `place` with a stable counting sort on `digit`, breaking ties by the current `place`."""
    bucket_keys = ["digit", "block"]
    bucketed = df.withColumns(
        {"digit": digit, "block": call_function("div", col("place"), lit(block_rows))}
    )
    digit_counts = dict(sorted(bucketed.groupBy("digit").count().collect()))
    offset_data = {
        "digit": digit_counts.keys(),
        "smaller": [*accumulate(digit_counts.values(), initial=0)][:-1],
    }
    digit_offsets = df.sparkSession.createDataFrame(
        pa.table({k: pa.array(v, pa.int64()) for k, v in offset_data.items()})
    )

    preceding_blocks = (
        Window.partitionBy("digit")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = bucketed.groupBy(*bucket_keys).agg(
        zeroifnull(F.sum(count("*")).over(preceding_blocks)).alias("earlier")
    )
    row_offset = (
        row_number().over(Window.partitionBy(*bucket_keys).orderBy("place")) - 1
    )
    with_offsets = (
        bucketed.withColumn("within", row_offset)
        .join(block_offsets, bucket_keys)
        .join(broadcast(digit_offsets), "digit")
    )
    return with_offsets.withColumn(
        "place", col("smaller") + col("earlier") + col("within")
    ).select(*df.columns)
