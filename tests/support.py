"""Helpers for building small test tables and comparing results against reference SQL."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendpulse.sources.schemas import RELATION_SCHEMAS

AS_OF = date(2022, 3, 3)

at = datetime.fromisoformat


def make_records(columns, *rows):
    """Build a list of dicts from space-separated column names and row tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. Timestamps and decimals may be strings; omitted columns are null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(RELATION_SCHEMAS.get(schema, schema))
    )

    def coerce(value, data_type):
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return at(value)
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(data_type)
            else value
        )

    records = (
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    )
    return pa.Table.from_pylist(
        [
            {
                name: coerce(value, arrow_schema.field(name).type)
                for name, value in row.items()
            }
            for row in records
        ],
        arrow_schema,
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from `rows`. `schema` is a declared relation name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows),
        StructType.fromDDL(RELATION_SCHEMAS.get(schema, schema)),
    )


def write_input_tables(folder, **tables):
    """Write every declared relation to `folder` as Parquet and return the path. Relations not in `tables` are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for relation in RELATION_SCHEMAS:
        pq.write_table(
            make_arrow_table(relation, tables.get(relation, [])),
            f"{folder}/{relation}.parquet",
        )
    return str(folder)


@contextmanager
def tiny_tasks(spark):
    """Temporarily disable AQE partition coalescing so small test inputs are not merged into a single task."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def _sort_key(row):
    return [
        repr(round(value, 6) + 0.0) if isinstance(value, float) else repr(value)
        for value in row
    ]


def sorted_rows(rows):
    """Return rows as tuples in a canonical order for comparison."""
    return sorted(map(tuple, rows), key=_sort_key)


def rows_of(result):
    return sorted_rows(result.collect())


def series_to_pairs(series_df):
    """Return a series as (label, value) pairs, asserting that `ord` is consecutive and starts at 1."""
    points = sorted(series_df.collect(), key=lambda point: point.ord)
    assert [point.ord for point in points] == list(range(1, len(points) + 1))
    return [(point.label, point.value) for point in points]


def run_duckdb_query(folder, query):
    """Run a DuckDB query over the tables in `folder` and return the column names and sorted rows."""
    connection = duckdb.connect()
    for relation in RELATION_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {relation} AS FROM '{folder}/{relation}.parquet'"
        )
    result = connection.sql(query)
    return list(result.columns), sorted_rows(result.fetchall())


def _values_match(one, other):
    if type(one) is not type(other):
        return False
    return (
        math.isclose(one, other, abs_tol=1e-9)
        if isinstance(one, float)
        else one == other
    )


def assert_matches_sql(result, folder, query):
    columns, expected = run_duckdb_query(folder, query)
    actual = rows_of(result)
    assert result.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)} from {folder}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row} from {folder}"
