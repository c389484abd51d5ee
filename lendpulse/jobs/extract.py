"""Land source relations as Parquet tables to keep reporting load off the live databases."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from lendpulse.functions.numbers import sum_or_zero
from lendpulse.operators.rows import union_by_name
from lendpulse.session import resolve_output_folder
from lendpulse.sources.named import Source, Sources
from lendpulse.sources.schemas import TIME_FILTER_COLUMNS, KPI_RELATIONS
from lendpulse.sources.tables import Table

Outcome = TypeVar("Outcome")

# SQL templates that derive a partition date from a timestamp, by partition grain.
GRAINS = {"day": "CAST({} AS DATE)", "month": "trunc(CAST({} AS DATE), 'month')"}


def land(source: Source, relation: str, output: str, grain: str = "month") -> None:
    """Copy one relation to the table `<output>/<relation>`. If the read fails, the previous copy is preserved.

    Each of its `TIME_FILTER_COLUMNS` gets a derived date column, which `within` uses for data skipping. Later writes
    derive these too. The table is partitioned by the day or month of the first, and files are sorted by the dates.
    """
    source_df = source.read_whole(relation)
    time_columns = TIME_FILTER_COLUMNS.get(relation, ())
    column_grains = [(column, grain) for column in time_columns[:1]] + [
        (column, "day") for column in (*time_columns[1:], *time_columns[:1])
    ]
    date_columns = {
        f"{column}_{column_grain}": GRAINS[column_grain].format(column)
        for column, column_grain in column_grains
    }
    table = Table(
        source.spark,
        f"{output}/{relation}",
        partition_by=next(iter(date_columns), None),
        derived=date_columns,
    )
    with source.blamed_for(f"{relation} could not be copied"):
        # Without a shuffle, every task could write a small file for every day.
        table.overwrite(source_df, regroup=grain == "day")


def extract(
    sources: Sources,
    output: str,
    grain: str = "month",
    wanted: Mapping[str, Sequence[str]] = KPI_RELATIONS,
    copy: Callable[[Source, str, str, str], Outcome] = land,
) -> dict[str, Outcome]:
    """Run `copy` concurrently for each source's `wanted` relations. `output` can then serve as any source's folder.

    A failed relation does not block the others. The first failure is raised after all tasks have finished.
    """
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {sorted(GRAINS)}")
    tasks = [
        (sources[name], relation)
        for name, relations in wanted.items()
        for relation in relations
    ]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = {
            relation: pool.submit(
                inheritable_thread_target(source.spark)(copy),
                source,
                relation,
                output,
                grain,
            )
            for source, relation in tasks
        }
    return {relation: future.result() for relation, future in futures.items()}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column.

    Each column is scanned and aggregated separately, because multiple distinct counts in one aggregation would
    replicate every row once per column.
    """
    value, frequency = col("value"), col("count")
    return union_by_name(
        df.groupBy(df[name].alias("value"))
        .count()
        .agg(
            lit(name).alias("column_name"),
            sum_or_zero(frequency).alias("row_count"),
            sum_or_zero(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
        )
        for name in df.columns
    )


def profile_landed_relations(spark: SparkSession, output: str) -> DataFrame:
    """Run `profile_columns` on every landed relation, for reconciliation against the source's counts."""
    date_columns = [
        f"{column}_{grain}"
        for time_columns in TIME_FILTER_COLUMNS.values()
        for column in time_columns
        for grain in GRAINS
    ]
    return union_by_name(
        profile_columns(
            Table(spark, f"{output}/{relation}").read().drop(*date_columns)
        ).select(lit(source).alias("source"), lit(relation).alias("relation"), "*")
        for source, relations in KPI_RELATIONS.items()
        for relation in relations
    )


def run_named_source_extract(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Land the six dashboard relations, and return a profile of their columns."""
    output = resolve_output_folder(spark, output, "landed")
    extract(Sources.in_folder(spark, folder), output)
    return profile_landed_relations(spark, output)
