"""Tests for input validation and idempotency of the table jobs. All test data is synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from lendpulse.jobs import lead_table
from lendpulse.jobs.decode import run_source_reply_decode
from lendpulse.jobs.loan_tape import read_tape, run_loan_tape_export
from lendpulse.jobs.restatement import load_increment
from lendpulse.sources.named import Sources
from lendpulse.sources.schemas import CALL_CENTER
from lendpulse.sources.tables import Table
from tests.support import AS_OF, at, make_df, make_records, rows_of, write_input_tables

NOON = "2022-03-01 12:00:00"


def make_application(loan_number, received_at=NOON, **extra_fields):
    return {
        "DisplayNumber": loan_number,
        "DateApplicationReceived": received_at,
        **extra_fields,
    }


def make_replies(*bodies):
    serialized_bodies = (
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    )
    return make_records("reply_id body", *enumerate(serialized_bodies))


@pytest.mark.parametrize(
    ("source", "table"), [("", "leads"), (CALL_CENTER, " "), (CALL_CENTER, None)]
)
def test_lead_jobs_reject_blank_source_or_table_name(spark, tmp_path, source, table):
    common_args = (Sources.in_folder(spark, str(tmp_path)), source, table)
    args_by_job = {
        lead_table.clear_table: (),
        lead_table.append_recent_applications: (make_df(spark, "loans", []), AS_OF),
        lead_table.append_batches: (None, None),
        lead_table.save_records: (None, None),
        lead_table.upsert_records: (None,),
        lead_table.sync_applications: (None,),
    }
    for job, job_args in args_by_job.items():
        with pytest.raises(ValueError, match="must not be blank"):
            job(*common_args, *job_args)


def test_bulk_append_maps_values_by_position_and_rejects_invalid_batches(
    spark, tmp_path
):
    valid_record = {"z": "o'k", "y": NOON, "x": 1.005}
    replies = make_replies(
        [valid_record, dict.fromkeys("abc")],
        [valid_record, make_application("2")],
        [valid_record, {**valid_record, "x": "1"}],
        "[{",
        None,
        [],
    )
    result_df = lead_table.run_lead_bulk_append(
        spark, write_input_tables(tmp_path, source_replies=replies), f"{tmp_path}/out"
    )
    assert rows_of(result_df) == [
        ("o'k", at(NOON), Decimal("1.01")),
        (None, None, None),
    ]
    assert rows_of(Table(spark, f"{tmp_path}/out/refused_batches").read()) == [
        (1, "wrong_number_of_values"),
        (2, "value_does_not_fit"),
        (3, "not_an_array_of_objects"),
        (4, "no_body"),
    ]


def test_append_batches_populates_selected_columns_of_any_table(spark, tmp_path):
    sources = Sources.in_folder(spark, str(tmp_path))
    target_table = sources[CALL_CENTER].table("attempts")
    target_table.overwrite(
        make_df(spark, "note string, tries int, reached boolean", [])
    )
    values = [(True, 2), (1, 2), (True, 2.5), (True, 2**40)]
    replies = make_replies(*([{"a": reached, "b": tries}] for reached, tries in values))
    rejected_table = sources[CALL_CENTER].table("refused")
    batches_df = make_df(spark, "source_replies", replies)
    lead_table.append_batches(
        sources,
        CALL_CENTER,
        "attempts",
        batches_df,
        rejected_table,
        columns=["reached", "tries"],
    )
    assert (rows_of(target_table.read()), rejected_table.read().count()) == (
        [(None, 2, True)],
        3,
    )


def test_decode_distinguishes_failed_replies_from_empty_replies(spark, tmp_path):
    folder = write_input_tables(
        tmp_path, source_replies=make_replies([], {"fault": "timeout"}, None)
    )
    assert run_source_reply_decode(spark, folder, f"{tmp_path}/failed").count() == 0
    assert rows_of(Table(spark, f"{tmp_path}/failed").read().select("reply_id")) == [
        (1,),
        (2,),
    ]


def test_save_records_is_idempotent(spark, tmp_path):
    payloads = [
        make_application("1"),
        make_application("1"),
        make_application(""),
        make_application("2", "03/01/2022"),
        [],
    ]
    records = [
        (record_id, NOON, json.dumps(payload))
        for record_id, payload in enumerate(payloads)
    ] * 2
    folder = write_input_tables(tmp_path, lead_records=records)
    for _ in range(2):
        assert (
            rows_of(lead_table.run_lead_record_save(spark, folder, f"{tmp_path}/out"))
            == [("1", at(NOON))] * 2
        )
    quarantined_df = (
        Table(spark, f"{tmp_path}/out/quarantined_records")
        .read()
        .select("record_id", "reason")
    )
    assert rows_of(quarantined_df) == [
        (2, "no_loan_number"),
        (3, "no_valid_time"),
        (4, "not_a_json_object"),
    ]


def test_upsert_ignores_late_arriving_older_record(spark, tmp_path):
    newer = (1, "2022-03-02", json.dumps(make_application("1")))
    older = (2, "2022-03-01", json.dumps(make_application("1", "2020-01-01 00:00:00")))
    for run_index, record in enumerate([newer, older, newer]):
        folder = write_input_tables(
            tmp_path / str(run_index), leads=[("1", None)] * 2, lead_records=[record]
        )
        assert rows_of(
            lead_table.run_lead_record_upsert(spark, folder, f"{tmp_path}/out")
        ) == [("1", at(NOON), 1)]


def test_lead_sync_merge_is_idempotent(spark, awkward_folder, tmp_path):
    first_run_df, second_run_df = (
        lead_table.run_lead_sync_merge(spark, awkward_folder, str(tmp_path))
        for _ in range(2)
    )
    assert rows_of(first_run_df.drop("action")) == rows_of(second_run_df.drop("action"))
    assert second_run_df.filter("action = 'inserted'").count() == 0


def test_incremental_load_does_not_double_count_on_repeated_or_earlier_cutoff(
    spark, tmp_path
):
    entries = [
        (NOON, "New Loan", 10, recorded_at)
        for recorded_at in ("2022-03-01", "2022-03-04", "2022-03-09")
    ]
    history_df = make_df(
        spark,
        "loan_history",
        make_records("effective_at status outstanding_principal recorded_at", *entries),
    )
    totals = []
    for cutoff in (
        "2022-01-01",
        "2022-03-04",
        "2022-03-04",
        "2022-03-05",
        "2022-03-02",
        None,
        None,
    ):
        daily_table = Table(spark, str(tmp_path))
        load_increment(history_df, daily_table, cutoff and at(cutoff))
        totals.append(sum(row.principal for row in daily_table.read().collect()))
    assert totals == [0, 10, 10, 20, 20, 30, 30]


def test_incremental_load_counts_late_arriving_entries_at_watermark(spark, tmp_path):
    entries = make_records(
        "effective_at status outstanding_principal recorded_at",
        (NOON, "New Loan", 10, "2022-03-04"),
    )
    daily_table = Table(spark, str(tmp_path))
    for entry_count in (1, 3, 3):
        load_increment(
            make_df(spark, "loan_history", entries * entry_count), daily_table
        )
        assert rows_of(daily_table.read().select("entries", "principal")) == [
            (entry_count, 10 * entry_count)
        ]


def test_loan_tape_export_overwrites_only_its_as_of_date(spark, empty_folder, tmp_path):
    folder = write_input_tables(
        tmp_path / "tables",
        loans=make_records(
            "loan_id originated_at collection_start_at",
            (1, NOON, "2022-03-02"),
            (2, None, None),
        ),
        loan_history=make_records(
            "entry_id loan_id effective_at status",
            (2, 1, NOON, "new"),
            (1, 1, "2022-03-02", "late"),
        ),
        payments=make_records(
            "payment_id loan_id effective_at is_debit status amount",
            *[(1, 1, NOON, 1, "Checked", 30)] * 2,
            (2, 1, NOON, 0, "Checked", 500),
            (3, 1, "2022-03-03 23:59:59.5", 1, "None", 30),
        ),
    )
    output_path = f"{tmp_path}/tapes"
    earlier_date = date(2022, 3, 1)
    columns = [
        "loan_id",
        "status",
        "collected",
        "last_paid_at",
        "returned_debits",
        "collection_days",
    ]
    run_loan_tape_export(spark, folder, earlier_date, output_path)
    assert rows_of(
        run_loan_tape_export(spark, folder, AS_OF, output_path)[columns]
    ) == [(1, "late", 30, at(NOON), 1, 1)]
    assert run_loan_tape_export(spark, empty_folder, AS_OF, output_path).count() == 0
    assert rows_of(read_tape(spark, output_path, earlier_date)[columns]) == [
        (1, "new", 30, at(NOON), 0, None)
    ]
