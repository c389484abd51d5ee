"""Test that table writes are atomic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from lendpulse.errors import SchemaMismatchError
from lendpulse.sources.keys import UpsertKey
from lendpulse.sources.tables import Table
from tests.support import make_df, rows_of

SCHEMA = "part int, key string, value bigint"
ROWS = [(1, "a", 1), (1, "a", 2), (2, "b", 3), (None, None, 4)]


@pytest.fixture(params=[None, "part"], ids=["plain", "partitioned"])
def table(spark, tmp_path, request):
    seeded_table = Table(spark, str(tmp_path), partition_by=request.param)
    seeded_table.overwrite(make_df(spark, SCHEMA, ROWS), progress={"step": 1})
    return seeded_table


def test_append_fills_missing_columns_and_preserves_earlier_snapshots(
    spark, table, tmp_path
):
    snapshot_df = table.read()
    table.append(
        make_df(spark, "value int, part int", [(9, 3)]), progress={"other": "x"}
    )
    reopened = Table(spark, str(tmp_path))
    assert rows_of(snapshot_df) == ROWS
    assert rows_of(reopened.read()) == [*ROWS[:3], (3, None, 9), ROWS[3]]
    assert reopened.progress() == {"step": 1, "other": "x"}


@pytest.mark.parametrize(
    ("schema", "fault"),
    [("extra int", "no column extra"), ("value string", "value is string")],
)
def test_append_rejects_incompatible_schema(spark, table, schema, fault):
    with pytest.raises(SchemaMismatchError, match=fault):
        table.append(make_df(spark, schema, []))


def test_upsert_replaces_all_rows_with_matching_key(spark, table):
    table.upsert(make_df(spark, SCHEMA, [(1, "a", 7), (None, "c", 8)]), ["key"])
    assert rows_of(table.read()) == [
        (1, "a", 7),
        (2, "b", 3),
        (None, "c", 8),
        (None, None, 4),
    ]


def test_clear_preserves_schema(table):
    dtypes = table.read().dtypes
    table.clear()
    assert (table.read().dtypes, table.read().count()) == (dtypes, 0)
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True]


@pytest.mark.parametrize(
    "change", [Table.overwrite, Table.append, Table.replace_partitions]
)
def test_partial_write_failure_leaves_table_unchanged(spark, table, tmp_path, change):
    value = when(col("id") < 7, col("id")).otherwise(raise_error(lit("made-up outage")))
    df = spark.range(8, numPartitions=8).select(
        lit(1).alias("part"), lit("z").alias("key"), value.alias("value")
    )
    with pytest.raises(Exception, match="made-up outage"):
        change(table, df, progress={"step": 2})
    reopened = Table(spark, str(tmp_path))
    assert (rows_of(reopened.read()), reopened.progress()) == (ROWS, {"step": 1})


def test_stale_writer_cannot_overwrite_concurrent_commit(spark, table, tmp_path):
    def merge_with_concurrent_clear(stored_df, _updates_df):
        Table(spark, str(tmp_path)).clear()
        return stored_df

    with pytest.raises(FileExistsError):
        table.merge(make_df(spark, SCHEMA, ROWS), merge_with_concurrent_clear)
    assert table.read().count() == 0


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="part")
    table.overwrite(make_df(spark, SCHEMA, ROWS))
    files_before = set(table.read().inputFiles())
    table.upsert(make_df(spark, SCHEMA, [(2, "b", 5)]), ["key"])
    assert [
        "part=2" in path for path in files_before - set(table.read().inputFiles())
    ] == [True]


def test_merge_can_empty_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.overwrite(make_df(spark, SCHEMA, [*ROWS, (5, "x=1/%20 y", 6)]))
    table.merge(
        make_df(spark, SCHEMA, [ROWS[3], (0, "x=1/%20 y", 0)]),
        lambda stored_df, _updates_df: stored_df.limit(0),
    )
    assert rows_of(table.read()) == ROWS[:3]


def test_compaction_preserves_rows_and_progress(spark, table):
    for value in (5, 6):
        table.append(make_df(spark, SCHEMA, [(2, "c", value)]))
    rows_before = rows_of(table.read())
    table.compact(appends_above=3)
    assert table.unused_folders() == []
    table.compact(appends_above=2)
    assert len(table.unused_folders()) >= 2
    assert (rows_of(table.read()), table.progress()) == (rows_before, {"step": 1})


def test_read_and_clear_raise_for_missing_table(spark, tmp_path):
    for operation in (Table.read, Table.clear):
        with pytest.raises(FileNotFoundError):
            operation(Table(spark, str(tmp_path)))


def test_reopened_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    Table(spark, str(tmp_path), "part", key=UpsertKey("key", ["value"])).append(
        make_df(spark, SCHEMA, ROWS)
    )
    table = Table(spark, str(tmp_path))
    expected = [(1, "a", 2), (1, "c", None), (2, "b", 3), (None, None, 9)]
    table.append(make_df(spark, SCHEMA, [(1, "a", 0), (1, "c", None), (None, None, 9)]))
    files_before = set(table.read().inputFiles())
    assert rows_of(table.read()) == expected
    table.fold_log()
    assert rows_of(table.read()) == expected
    assert [
        "part=2" in path for path in files_before & set(table.read().inputFiles())
    ] == [True]
    with pytest.raises(ValueError, match="another key"):
        Table(spark, str(tmp_path), key=UpsertKey("value", ["key"])).append(
            make_df(spark, SCHEMA, ROWS)
        )
