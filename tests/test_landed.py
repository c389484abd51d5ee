"""Tests that landed tables stay correct and support pruning after appends, upserts and incremental syncs."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from lendpulse.errors import SourceFailure
from lendpulse.functions.times import trailing_days
from lendpulse.jobs import catch_up as catching_up
from lendpulse.jobs.catch_up import ChangeCounts, catch_up, level
from lendpulse.jobs.extract import land
from lendpulse.jobs.lead_table import append_batches
from lendpulse.operators import joins
from lendpulse.operators.rows import union_by_name, within
from lendpulse.plans.customers import run_new_customers
from lendpulse.sources.named import FolderSource, RelationMapping, Sources, load
from lendpulse.sources.schemas import TIME_FILTER_COLUMNS, LENDING, schema_of
from lendpulse.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    AS_OF,
    series_to_pairs,
    make_df,
    make_records,
    rows_of,
    write_input_tables,
)

OLD, RECENT = "2021-05-05", "2022-03-01"
PAYMENTS = make_records(
    "payment_id effective_at status pay_method",
    (1, OLD, "Checked", None),
    (2, "2022-01-15", "Pending", None),
    (3, None, "Checked", None),
)


def make_folder_source(spark, folder, **tables):
    return FolderSource(spark, LENDING, write_input_tables(folder, **tables))


def assert_landed_matches_source(spark, landed_folder, source_folder, relation):
    table = Table(spark, f"{landed_folder}/{relation}")
    assert rows_of(table.read().select(*table.columns())) == rows_of(
        load(spark, source_folder, relation)
    )


@pytest.mark.parametrize(
    ("relation", "grain"),
    [*((name, "month") for name in TIME_FILTER_COLUMNS), ("loans", "day")],
)
def test_period_filter_reflects_appended_and_upserted_rows(
    spark, tmp_path, relation, grain
):
    key_field = schema_of(relation)[0]
    time_columns = TIME_FILTER_COLUMNS[relation]

    def make_dated_records(*rows):
        key_type = str if key_field.dataType.simpleString() == "string" else int
        return [
            {key_field.name: key_type(row_id), **dict.fromkeys(time_columns, timestamp)}
            for row_id, timestamp in rows
        ]

    def get_recent_ids():
        df = load(spark, tmp_path, relation)
        recent_df = union_by_name(
            within(df, column, trailing_days(AS_OF, 7)) for column in time_columns
        )
        return sorted(int(row[0]) for row in recent_df.collect())

    source = make_folder_source(
        spark,
        tmp_path / "source",
        **{relation: make_dated_records((1, OLD), (2, RECENT), (3, None), (4, OLD))},
    )
    land(source, relation, str(tmp_path), grain)
    table = Table(spark, f"{tmp_path}/{relation}")
    table.append(make_df(spark, relation, make_dated_records((5, RECENT), (6, OLD))))
    assert get_recent_ids() == sorted([2, 5] * len(time_columns))
    table.upsert(
        make_df(
            spark,
            relation,
            make_dated_records((1, RECENT), (2, OLD), (3, RECENT), (7, RECENT)),
        ),
        [key_field.name],
    )
    assert (get_recent_ids(), table.read().count()) == (
        sorted([1, 3, 5, 7] * len(time_columns)),
        7,
    )


def test_append_batches_maps_values_to_non_derived_columns_only(spark, tmp_path):
    land(
        make_folder_source(
            spark, tmp_path / "source", borrowers=[{"created_at": RECENT}]
        ),
        "borrowers",
        str(tmp_path),
    )
    body = '[{"a": 2, "b": "2022-03-01 10:00:00", "c": "x", "d": "y", "e": 1.5, "f": "weekly"}]'
    replies_df = make_df(spark, "source_replies", [(1, RECENT, body)])
    rejected_table = Table(spark, f"{tmp_path}/refused")
    append_batches(
        Sources.in_folder(spark, str(tmp_path)),
        LENDING,
        "borrowers",
        replies_df,
        rejected_table,
    )
    assert [
        count for _, count in series_to_pairs(run_new_customers(spark, str(tmp_path)))
    ] == [2]


@pytest.mark.parametrize(
    "change", [Table.overwrite, Table.append, Table.replace_partitions]
)
def test_stale_derived_date_columns_are_recomputed_on_write(spark, tmp_path, change):
    land(
        make_folder_source(spark, tmp_path / "source", payments=PAYMENTS[:1]),
        "payments",
        str(tmp_path),
    )
    table = Table(spark, f"{tmp_path}/payments")
    change(
        table,
        table.read().withColumn(
            "effective_at", lit("2022-03-02").cast("timestamp_ntz")
        ),
    )
    dates_df = table.read().select("effective_at_month", "effective_at_day")
    assert rows_of(dates_df)[-1] == (date(2022, 3, 1), date(2022, 3, 2))


def test_remapped_timestamp_is_not_pruned_by_stored_date(spark, tmp_path):
    land(
        make_folder_source(spark, tmp_path / "source", borrowers=[{"created_at": OLD}]),
        "borrowers",
        str(tmp_path),
    )
    mappings = {
        "borrowers": RelationMapping(
            columns={"created_at": "created_at + INTERVAL 300 DAYS"}
        )
    }
    borrowers_df = FolderSource(spark, LENDING, str(tmp_path), layouts=mappings).read(
        "borrowers"
    )
    assert within(borrowers_df, "created_at", trailing_days(AS_OF, 7)).count() == 1


def test_sync_applies_source_changes_to_all_tables_and_is_idempotent(
    spark, awkward_folder, tmp_path
):
    current_tables = generate_edge_case_tables(seed=1)
    other_tables = generate_edge_case_tables(seed=2)
    landed_folder = str(tmp_path / "landed")
    initial_tables = {
        name: rows[::2] + rows[:9] + other_tables[name][:20]
        for name, rows in current_tables.items()
    }
    catch_up(
        Sources.in_folder(
            spark, write_input_tables(tmp_path / "earlier", **initial_tables)
        ),
        landed_folder,
    )
    changes = catch_up(Sources.in_folder(spark, awkward_folder), landed_folder)
    for relation, (added, removed) in changes.items():
        assert_landed_matches_source(spark, landed_folder, awkward_folder, relation)
        assert removed and added - removed == len(current_tables[relation]) - len(
            initial_tables[relation]
        )

    versions = sorted(tmp_path.glob("landed/*/versions/*"))
    assert catch_up(
        Sources.in_folder(spark, awkward_folder), landed_folder
    ) == dict.fromkeys(TIME_FILTER_COLUMNS, ChangeCounts())
    assert sorted(tmp_path.glob("landed/*/versions/*")) == versions


def test_sync_rewrites_only_partitions_with_removed_rows(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/payments")

    def sync_and_track_rewrites(folder_name, payments):
        files_before = set(table.read().inputFiles())
        changes = level(
            make_folder_source(spark, tmp_path / folder_name, payments=payments),
            "payments",
            str(tmp_path),
        )
        assert_landed_matches_source(
            spark, tmp_path, tmp_path / folder_name, "payments"
        )
        return changes, {
            file.split("/")[-2]
            for file in files_before - set(table.read().inputFiles())
        }

    assert level(
        make_folder_source(spark, tmp_path / "first", payments=PAYMENTS),
        "payments",
        str(tmp_path),
    ) == (3, 0)
    updated_payments = [
        *PAYMENTS,
        PAYMENTS[0],
        PAYMENTS[2],
        {"payment_id": 4, "effective_at": OLD},
    ]
    assert sync_and_track_rewrites("grown", updated_payments) == ((3, 0), set())
    updated_payments[1] = {
        **updated_payments[1],
        "status": None,
        "pay_method": "Pending",
    }
    assert sync_and_track_rewrites("changed", updated_payments) == (
        (1, 1),
        {"effective_at_month=2022-01-01"},
    )


def test_sync_handles_many_changes_and_duplicates_without_broadcasting_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "is_small", lambda df: False)
    monkeypatch.setattr(catching_up, "_ROWS_PER_TASK", 160)
    level(
        make_folder_source(spark, tmp_path / "first", payments=PAYMENTS * 300),
        "payments",
        str(tmp_path),
    )
    updated_source = make_folder_source(
        spark, tmp_path / "later", payments=PAYMENTS[:1] * 1005 + PAYMENTS[2:] * 21
    )
    assert level(updated_source, "payments", str(tmp_path)) == (705, 579)
    assert_landed_matches_source(spark, tmp_path, updated_source.location, "payments")


def test_failed_sync_can_be_retried(spark, tmp_path, monkeypatch):
    initial_source = make_folder_source(
        spark, tmp_path / "first", payments=PAYMENTS[:2]
    )
    updated_source = make_folder_source(
        spark, tmp_path / "later", payments=PAYMENTS[1:]
    )
    level(initial_source, "payments", str(tmp_path))

    def fail_commit(*_):
        raise ConnectionError("made-up stop")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Table, "_commit", fail_commit)
        level(updated_source, "payments", str(tmp_path))
    failing_mappings = {
        "payments": RelationMapping(
            columns={
                "status": "if(payment_id > 0, raise_error('made-up outage'), status)"
            }
        )
    }
    with pytest.raises(SourceFailure):
        level(
            FolderSource(
                spark, LENDING, updated_source.location, layouts=failing_mappings
            ),
            "payments",
            str(tmp_path),
        )
    assert_landed_matches_source(spark, tmp_path, initial_source.location, "payments")
    assert level(updated_source, "payments", str(tmp_path)) == (1, 1)
    assert_landed_matches_source(spark, tmp_path, updated_source.location, "payments")


def test_relation_without_time_filter_columns_syncs_and_fully_reloads_on_new_column(
    spark, tmp_path
):
    level(
        make_folder_source(spark, tmp_path / "first", leads=[("1", None), ("2", OLD)]),
        "leads",
        str(tmp_path),
    )
    updated_source = make_folder_source(
        spark, tmp_path / "later", leads=[("2", OLD), (None, None), (None, None)]
    )
    assert level(updated_source, "leads", str(tmp_path)) == (2, 1)
    assert_landed_matches_source(spark, tmp_path, updated_source.location, "leads")
    source_with_new_column = FolderSource(
        spark,
        LENDING,
        updated_source.location,
        layouts={"leads": RelationMapping(columns={"list": "'web'"})},
    )
    assert level(source_with_new_column, "leads", str(tmp_path)) == (3, 3)
    assert Table(spark, f"{tmp_path}/leads").columns() == [
        "loan_number",
        "received_at",
        "list",
    ]
