"""Test that streaming jobs match their SQL definitions despite out-of-order data and interrupted runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lendpulse.definitions import definition
from lendpulse.errors import SchemaMismatchError
from lendpulse.sources.tables import Table
from lendpulse.streaming import agents, contacts, core, lending
from lendpulse.streaming.core import MicroBatch, Job, read_relation_stream
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    make_df,
    make_records,
    rows_of,
)

STREAMS = {
    "daily_agent_productivity": (agents.run_stream_agent_productivity, ["agent_stats"]),
    "work_sessions": (agents.run_stream_agent_sessions, ["agent_stats"]),
    "daily_time_to_contact": (contacts.run_stream_time_to_contact, ["calls"]),
    "same_day_contacts": (contacts.run_stream_same_day_contact, ["leads", "calls"]),
    "ingest_outcomes": (contacts.run_stream_lead_ingest, ["lead_records"]),
    "daily_returned_percent": (lending.run_stream_returned_percent, ["payments"]),
    "leading_debits": (lending.run_stream_payment_defaults, ["payments"]),
    "latest_entries": (lending.run_stream_loan_balance_upsert, ["loan_history"]),
}


def write_micro_batch(input_dir, relation, table):
    folder = Path(input_dir, f"{relation}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    temp_file = folder / ".draft"
    pq.write_table(table, temp_file)
    temp_file.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("result", STREAMS)
def test_stream_handles_out_of_order_data_and_failure_after_commit(
    spark, awkward_folder, tmp_path, monkeypatch, result
):
    run_stream, relations = STREAMS[result]
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "job")

    def process_batch(batch_index):
        for relation in relations:
            rows = pq.read_table(f"{awkward_folder}/{relation}.parquet")
            write_micro_batch(input_dir, relation, rows[batch_index::3])
        return run_stream(spark, input_dir, output_dir)

    original_commit = Table._commit

    def commit_and_fail(table, version):
        original_commit(table, version)
        raise ConnectionError("made-up stop")

    process_batch(0)
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patched.setattr(Table, "_commit", commit_and_fail)
        process_batch(1)
    assert_matches_sql(process_batch(2), awkward_folder, definition(result))


def test_late_reading_merges_two_sessions_in_running_job(spark, tmp_path):
    def write_readings(*times):
        write_micro_batch(
            tmp_path,
            "agent_stats",
            make_arrow_table(
                "agent_stats", [("ana", time, '{"logged": 1}') for time in times]
            ),
        )

    write_readings("2022-02-27 23:30", "2022-02-28 00:30")
    job = Job(spark, str(tmp_path / "job"), every="100 milliseconds")
    query = agents.start_agent_sessions(
        read_relation_stream(spark, str(tmp_path), "agent_stats"), job
    )
    try:
        query.processAllAvailable()
        assert agents.work_sessions(job).count() == 2
        write_readings("2022-02-28 00:00", "2022-02-28 00:30")
        query.processAllAvailable()
        assert rows_of(agents.work_sessions(job)) == [
            ("ana", at("2022-02-27 23:30"), at("2022-02-28 00:30"), 3)
        ]
    finally:
        query.stop()


def test_late_debit_shifts_ranks_without_affecting_other_buckets(spark, tmp_path):
    def process_debits(*debits):
        rows = make_records(
            "loan_id effective_at status is_debit", *((*debit, 1) for debit in debits)
        )
        write_micro_batch(tmp_path, "payments", make_arrow_table("payments", rows))
        return lending.run_stream_payment_defaults(
            spark, str(tmp_path), str(tmp_path / "job")
        )

    other_bucket_loan_id = 1 << 30
    process_debits(
        (other_bucket_loan_id, "2022-01-01", "None"),
        *((1, f"2022-01-0{day}", "Rejected") for day in (2, 3, 4)),
    )
    assert rows_of(process_debits((1, "2022-01-01", "Checked"))) == [
        (1, 1, at("2022-01-01"), False),
        (1, 2, at("2022-01-02"), True),
        (1, 3, at("2022-01-03"), True),
        (other_bucket_loan_id, 1, at("2022-01-01"), True),
    ]


def test_running_job_keeps_latest_row_per_loan_and_compacts_periodically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(core, "APPENDS_PER_COMPACTION", 3)
    (tmp_path / "loan_history.parquet").mkdir()
    job = Job(spark, f"{tmp_path}/job", every="100 milliseconds")
    query = lending.start_loan_balances(
        read_relation_stream(spark, str(tmp_path), "loan_history"), job
    )
    balances, batch_files, expected = Table(spark, f"{tmp_path}/job/balances"), [], {}
    try:
        for entry_id, loan_ids in [
            (5, [*range(100), 1 << 30]),
            (6, [7]),
            (1, [7, 200]),
            (7, [8]),
            (8, [7, 7]),
        ]:
            entries = make_records(
                "entry_id loan_id effective_at",
                *((entry_id, loan_id, "2022-01-01") for loan_id in loan_ids),
            )
            write_micro_batch(
                tmp_path, "loan_history", make_arrow_table("loan_history", entries)
            )
            query.processAllAvailable()
            expected |= {
                loan_id: max(entry_id, expected.get(loan_id, 0)) for loan_id in loan_ids
            }
            assert sorted(balances.read()["loan_id", "entry_id"].collect()) == sorted(
                expected.items()
            )
            batch_files.append(set(balances.read().inputFiles()))
    finally:
        query.stop()
    assert (
        batch_files[0] < batch_files[1] < batch_files[2]
        and batch_files[3] < batch_files[4]
    )
    assert all("bucket=256" in path for path in batch_files[2] & batch_files[3])

    job.finish(query)
    stored_df = spark.read.parquet(*balances.read().inputFiles())
    assert sorted(stored_df["loan_id", "entry_id"].collect()) == sorted(
        expected.items()
    )


def test_stored_debits_are_current_before_log_compaction(
    spark, awkward_folder, tmp_path
):
    payments = pq.read_table(f"{awkward_folder}/payments.parquet")
    for batch in (payments[1::2], payments[::2], payments[:30]):
        write_micro_batch(tmp_path, "payments", batch)
        stream = read_relation_stream(spark, str(tmp_path), "payments")
        lending.start_payment_defaults(
            stream, Job(spark, f"{tmp_path}/job")
        ).awaitTermination()
    stored_df = (
        Table(spark, f"{tmp_path}/job/leading_debits")
        .read()
        .select("loan_id", "n", "debit_at", "defaulted")
    )
    assert_matches_sql(stored_df, awkward_folder, definition("leading_debits"))


@pytest.mark.parametrize(
    ("start", "relation"),
    [
        (contacts.start_time_to_contact, "calls"),
        (agents.start_agent_sessions, "agent_stats"),
    ],
)
def test_deduplication_uses_no_stateful_operators(
    spark, awkward_folder, tmp_path, start, relation
):
    query = start(
        read_relation_stream(spark, awkward_folder, relation), Job(spark, str(tmp_path))
    )
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[]]


def test_sparse_ids_are_deduplicated_into_one_file_per_bucket(spark, tmp_path):
    base_ids = [bucket << 22 for bucket in range(-20, 20)]
    payments = make_arrow_table(
        "payments",
        [{"payment_id": base + offset} for base in base_ids for offset in range(10)],
    )
    for _ in range(2):
        write_micro_batch(tmp_path, "payments", payments)
        lending.run_stream_returned_percent(spark, str(tmp_path), str(tmp_path / "job"))
    stored_df = Table(spark, str(tmp_path / "job/payments")).read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (
        len(payments),
        len(base_ids),
    )


def test_stream_accepts_empty_input_dir_but_rejects_missing_columns(spark, tmp_path):
    (tmp_path / "leads.parquet").mkdir()
    assert read_relation_stream(spark, str(tmp_path), "leads").isStreaming
    write_micro_batch(
        tmp_path, "leads", make_arrow_table("loan_number string", [("1",)])
    )
    with pytest.raises(SchemaMismatchError, match="received_at"):
        read_relation_stream(spark, str(tmp_path), "leads")


def test_append_rejects_table_ahead_of_checkpoint(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    df = make_df(spark, "id int", [(1,)])
    MicroBatch(df, number=5).append(table, df)
    with pytest.raises(RuntimeError, match="checkpoint"):
        MicroBatch(df, number=0).append(table, df)
