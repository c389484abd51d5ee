"""Incrementally sync landed tables with their sources by applying only the differences.

The sources have no change log. Loans are updated in place, rows arrive weeks late or without a timestamp, and some
tables have no primary key. Source and target are therefore reconciled in two steps. Daily checksums first locate
mismatches without shuffling rows. Only rows in mismatched buckets are then compared by occurrence count. The
comparison is stateless, so a sync can safely be rerun or interrupted at any point.
"""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lendpulse.functions.numbers import sum_or_zero
from lendpulse.functions.times import MIDNIGHT, Period, day_of
from lendpulse.jobs.extract import extract, land
from lendpulse.operators.joins import among, apart_from
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize
from lendpulse.sources.named import Source, Sources
from lendpulse.sources.schemas import TIME_FILTER_COLUMNS, KPI_RELATIONS
from lendpulse.sources.tables import Table

log = logging.getLogger(__name__)

# Checksum each day in buckets so that one late row does not force a comparison of the whole day.
_BUCKETS_PER_DAY = 32
_ROWS_PER_TASK = 1 << 21


class ChangeCounts(NamedTuple):
    """The number of rows added to and removed from a table. An update counts as one of each."""

    added: int = 0
    removed: int = 0


def catch_up(
    sources: Sources,
    output: str,
    grain: str = "month",
    wanted: Mapping[str, Sequence[str]] = KPI_RELATIONS,
) -> dict[str, ChangeCounts]:
    """Sync each table that `extract` lands in `output` with its source, and return the change counts."""
    return extract(sources, output, grain, wanted, copy=level)


def level(
    source: Source, relation: str, output: str, grain: str = "month"
) -> ChangeCounts:
    """Atomically apply a relation's inserts, updates and deletes to its landed table.

    New rows are appended, and only partitions with removed rows are rewritten. If nothing differs, nothing is written.
    If the table is missing or the source schema has changed, it is fully reloaded with the given `grain`.
    """
    table = Table(source.spark, f"{output}/{relation}")
    source_df = source.read_whole(relation)
    if (
        table.exists()
        and table.read().select(*table.columns()).dtypes == source_df.dtypes
    ):
        with source.blamed_for(f"{relation} could not be compared"):
            diff_df = diff_rows(
                source_df,
                table,
                next(iter(TIME_FILTER_COLUMNS.get(relation, ())), None),
            )
        changes = ChangeCounts() if diff_df is None else _apply_diff(table, diff_df)
    else:
        removed_count = table.read().count() if table.exists() else 0
        land(source, relation, output, grain)
        changes = ChangeCounts(table.read().count(), removed_count)
    log.info("%s gained %d rows and lost %d", relation, *changes)
    return changes


def diff_rows(rows: DataFrame, table: Table, time: str | None) -> DataFrame | None:
    """Return each `row` whose source count (`wanted`) and target count (`held`) differ, or None if all match.

    `time` is the timestamp column whose date partitions the table. After comparing checksums, only mismatched
    partitions are reread, and a database source is queried only from the first mismatched day onward.
    """

    def bucket_and_union(wanted: DataFrame, target_df: DataFrame) -> DataFrame:
        return union_by_name(
            [
                _assign_hash_buckets(wanted, time, 1),
                _assign_hash_buckets(target_df.select(*wanted.columns), time, -1),
            ]
        )

    side = col("side")
    bucket = struct("day", "part").alias("cell")
    aggregations = F.sum(side).alias("surplus"), F.sum(
        side * col("digest").cast("decimal(19,0)")
    ).alias("checksum")
    checksums_df = (
        bucket_and_union(rows, table.read()).groupBy("day", "part").agg(*aggregations)
    )
    mismatched_df = materialize(
        checksums_df.filter(
            (checksums_df.surplus != 0) | (checksums_df.checksum != 0)
        ).select(bucket)
    )
    mismatch_count, first_day = mismatched_df.agg(count("*"), F.min("cell.day")).first()
    if not mismatch_count:
        return None

    target_df = table.read()
    if time:
        target_df = table.read_partitions_of(
            mismatched_df.select(col("cell.day").alias(time))
        )
        time_filter = (
            Period(datetime.combine(first_day, MIDNIGHT), None).contains(time)
            if first_day
            else lit(False)
        )
        rows = rows.filter(time_filter | isnull(time))
    candidates_df = among(
        bucket_and_union(rows, target_df).select(bucket, "side", "row"),
        mismatched_df,
        ["cell"],
    )
    counts_df = candidates_df.groupBy("row").agg(
        count_if(side > 0).alias("wanted"), count_if(side < 0).alias("held")
    )
    return materialize(counts_df.filter(counts_df.wanted != counts_df.held))


def _assign_hash_buckets(rows: DataFrame, time: str | None, side: int) -> DataFrame:
    # The hash skips nulls, so null flags are needed to detect a value moving to an adjacent null column.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return rows.select(
        (day_of(time) if time else lit(None).cast("date")).alias("day"),
        pmod(row_hash, _BUCKETS_PER_DAY).alias("part"),
        row_hash.alias("digest"),
        lit(side).alias("side"),
        struct("*").alias("row"),
    )


def _apply_diff(table: Table, diff_df: DataFrame) -> ChangeCounts:
    """Apply a diff. Rows with excess copies are deleted entirely, then reinserted to match the source count."""
    count_delta = col("wanted") - col("held")
    copies_to_write = when(count_delta > 0, count_delta).otherwise(col("wanted"))
    totals = (
        sum_or_zero(expr)
        for expr in (
            when(count_delta > 0, count_delta),
            when(count_delta < 0, -count_delta),
            copies_to_write,
        )
    )
    added_count, removed_count, write_count = diff_df.agg(*totals).first()
    inserts_df = _replicate_rows(
        diff_df.select("row", copies_to_write.alias("copies")), write_count
    )
    deletes_df = diff_df.filter(count_delta < 0).select("row")

    def replace_rows(existing_df: DataFrame, _: DataFrame) -> DataFrame:
        retained_df = apart_from(
            existing_df.select(struct(*table.columns()).alias("row")),
            deletes_df,
            ["row"],
        )
        return union_by_name([retained_df, inserts_df]).select("row.*")

    if removed_count:
        table.merge(deletes_df.select("row.*"), replace_rows)
    elif added_count:
        table.append(inserts_df.select("row.*"))
    table.compact()
    return ChangeCounts(added_count, removed_count)


def _replicate_rows(counts_df: DataFrame, total: int) -> DataFrame:
    """Repeat each `row` `copies` times. Counts can be very large, so copies are distributed across tasks in chunks."""
    copies = col("copies")
    max_chunk_size = _ROWS_PER_TASK // 16
    offsets_df = counts_df.filter(copies > 0).withColumn(
        "start", explode(sequence(lit(0), copies - 1, lit(max_chunk_size)))
    )
    chunks_df = offsets_df.repartition(1 + total // _ROWS_PER_TASK)
    chunk_size = least(copies - col("start"), lit(max_chunk_size))
    return chunks_df.withColumn("copy", explode(sequence(lit(1), chunk_size))).select(
        "row"
    )
