"""Decode source JSON into typed rows once, so that downstream readers do not have to parse it."""

from pyspark.sql import DataFrame, SparkSession

from lendpulse.plans.agents import agent_counters
from lendpulse.plans.payloads import decode_replies, find_invalid_replies
from lendpulse.session import resolve_output_folder
from lendpulse.sources.named import load
from lendpulse.sources.tables import Table


def run_agent_stats_flatten(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the agents' interval counters to a typed table and return it."""
    counters_table = Table(
        spark, resolve_output_folder(spark, output, "agent-counters")
    )
    counters_table.overwrite(agent_counters(load(spark, folder, "agent_stats")))
    return counters_table.read()


def run_source_reply_decode(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the applications decoded from the lending source's replies, and write invalid replies to a table."""
    replies_df = load(spark, folder, "source_replies")
    Table(spark, resolve_output_folder(spark, output, "failed-replies")).overwrite(
        find_invalid_replies(replies_df)
    )
    return decode_replies(replies_df)
