"""Streaming jobs for lead ingestion and time-to-contact metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from lendpulse.functions.times import day_of, week_of
from lendpulse.operators.joins import lookup_join
from lendpulse.operators.rows import union_by_name
from lendpulse.operators.timeline import (
    Timeline,
    apply_over_timeline,
    running_min,
    total,
)
from lendpulse.plans.calls import extract_lead_ages, dialed_loan_number
from lendpulse.plans.payloads import decode_lead_records
from lendpulse.session import cached
from lendpulse.streaming.core import (
    MicroBatch,
    Job,
    read_relation_stream,
    with_bucket,
    unseen,
)
from lendpulse.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_LOAN_DAY_KEYS = ("loan_number", "day")


def start_time_to_contact(
    calls: DataFrame, job: Job, terms: Vocabulary = DEFAULT_VOCABULARY
) -> StreamingQuery:
    """Maintain the `daily` table: the count of distinct calls with a lead age, and the mean lead age, per day.

    The `seen` table stores the IDs of calls already counted, for deduplication.
    """
    daily_table = job.table("daily")
    seen_table = job.table("seen", partition_by="bucket")

    def aggregate_daily(df: DataFrame) -> DataFrame:
        totals = df.groupBy("day").agg(
            *(F.sum(name).alias(name) for name in ("calls", "reading_sum"))
        )
        return totals.withColumn("value", bround(totals.reading_sum / totals.calls))

    def process_batch(batch: MicroBatch) -> None:
        with batch.first_deliveries(seen_table, "call_id") as new_df:
            batch.fold(
                daily_table,
                new_df.select(
                    "day", lit(1).alias("calls"), col("reading").alias("reading_sum")
                ),
                aggregate_daily,
            )

    lead_ages = extract_lead_ages(calls.dropna(subset=["call_at"]), terms=terms)
    dated_df = lead_ages.select("call_id", day_of("call_at").alias("day"), "reading")
    return job.start(with_bucket(dated_df, "call_id"), process_batch)


def start_lead_ingest(records: DataFrame, job: Job) -> StreamingQuery:
    """Deduplicate lead records, appending valid ones to the `leads` table and invalid ones to `quarantine`."""
    leads_table, quarantine_table = (
        job.table(name, partition_by="bucket") for name in ("leads", "quarantine")
    )
    is_valid = col("reason").isNull()

    def process_batch(batch: MicroBatch) -> None:
        valid_df = batch.rows.filter(is_valid).select(
            "record_id", "loan_number", "received_at", "bucket"
        )
        invalid_df = batch.rows.filter(~is_valid).select(
            "record_id", "saved_at", "payload", "reason", "bucket"
        )
        batch.append(leads_table, unseen(valid_df, leads_table, "record_id"))
        batch.append(
            quarantine_table, unseen(invalid_df, quarantine_table, "record_id")
        )

    return job.start(
        with_bucket(decode_lead_records(records), "record_id"), process_batch
    )


def ingest_outcomes(job: Job) -> DataFrame:
    """Return the outcome (saved or quarantined) of every record processed by `start_lead_ingest`."""
    saved_df = job.table("leads").read().withColumn("outcome", lit("saved"))
    quarantined_df = (
        job.table("quarantine").read().withColumn("outcome", lit("quarantined"))
    )
    return union_by_name([saved_df, quarantined_df]).select(
        "record_id", "outcome", "loan_number", "received_at"
    )


def same_day_contacts(events: DataFrame) -> DataFrame:
    """For each distinct lead, return the earliest timestamp and the count of subsequent calls on the same day.

    An event is `(loan_number, day, at, call_id)`. Lead events have a null `call_id`, so they sort before calls
    with the same timestamp.
    """
    is_call = col("call_id").isNotNull()

    def aggregate_subsequent_calls(df: DataFrame, timeline: Timeline) -> DataFrame:
        first_call_at = running_min(when(is_call, col("at")))
        call_count = total(is_call.cast("int"))
        leads = timeline.after(
            df.distinct(), contacted_at=first_call_at, attempts=call_count
        ).filter(~is_call)
        return leads.select(
            "loan_number",
            "day",
            leads.at.alias("received_at"),
            "contacted_at",
            "attempts",
        )

    sort_columns = ["at", "call_id"]
    return apply_over_timeline(
        events.select(*_LOAN_DAY_KEYS, *sort_columns),
        _LOAN_DAY_KEYS,
        sort_columns,
        aggregate_subsequent_calls,
    )


def _recompute_contacts(
    logged: DataFrame, stored: DataFrame, touched: DataFrame
) -> DataFrame:
    recomputed_df = same_day_contacts(logged).withColumn("week", week_of("day"))
    return union_by_name(
        [recomputed_df, lookup_join(stored, touched, _LOAN_DAY_KEYS, "left_anti")]
    )


def start_same_day_contact(
    leads: DataFrame, calls: DataFrame, job: Job, terms: Vocabulary = DEFAULT_VOCABULARY
) -> StreamingQuery:
    """Maintain the `contacts` table: each lead's first agent call and attempt count on the day it was received.

    A stream-stream outer join would require a watermark and would match every lead for a loan number with every
    call. Instead, both streams are appended to the `events` table, and each `(loan_number, day)` key affected by
    a batch is recomputed from that log.
    """
    events_table, contacts_table = (
        job.table(name, partition_by="week") for name in ("events", "contacts")
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append(events_table, batch.rows.distinct())
        with (
            cached(
                batch.rows.select("week", *_LOAN_DAY_KEYS).distinct()
            ) as affected_keys,
            cached(
                lookup_join(
                    events_table.read_partitions_of(affected_keys),
                    affected_keys,
                    _LOAN_DAY_KEYS,
                    "left_semi",
                )
            ) as affected_events,
        ):
            batch.merge(
                contacts_table,
                affected_keys,
                partial(_recompute_contacts, affected_events),
            )

    lead_events = leads.select("loan_number", col("received_at").alias("at"))
    call_events = calls.filter(terms.is_agent_call()).select(
        dialed_loan_number(), col("call_at").alias("at"), "call_id"
    )
    events = union_by_name([lead_events, call_events]).filter(
        (col("loan_number") != "") & col("at").isNotNull()
    )
    return job.start(
        events.withColumns({"day": day_of("at"), "week": week_of("at")}), process_batch
    )


def run_stream_time_to_contact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available calls and return the daily time to contact."""
    job = Job.at(spark, output, "time-to-contact")
    start_time_to_contact(
        read_relation_stream(spark, folder, "calls"), job
    ).awaitTermination()
    return job.table("daily").read().select("day", "calls", "value")


def run_stream_lead_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available lead records and return whether each was saved or quarantined."""
    job = Job.at(spark, output, "lead-ingest")
    start_lead_ingest(
        read_relation_stream(spark, folder, "lead_records"), job
    ).awaitTermination()
    return ingest_outcomes(job)


def run_stream_same_day_contact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Process all available leads and calls and return each lead's same-day contact metrics."""
    job = Job.at(spark, output, "same-day-contact")
    leads = read_relation_stream(spark, folder, "leads")
    calls = read_relation_stream(spark, folder, "calls")
    start_same_day_contact(leads, calls, job).awaitTermination()
    return (
        job.table("contacts")
        .read()
        .select("loan_number", "received_at", "contacted_at", "attempts")
    )
