"""Backfill the history of headline metrics, since the dashboard shows only the latest values."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendpulse.dashboard.screens import HEADLINE_DAYS, build_headline_metrics
from lendpulse.operators.rows import union_by_name
from lendpulse.session import resolve_output_folder
from lendpulse.sources.named import Sources
from lendpulse.sources.schemas import LENDING
from lendpulse.sources.tables import Table
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary


def backfill(
    sources: Sources,
    history: Table,
    start_date: date,
    end_date: date,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> None:
    """Write `(as_of, metric, value)` for each reporting date in `[start_date, end_date]`, preserving other dates.

    The number of source scans is independent of the date range. The history table has only six rows per day, so it
    is overwritten in full.
    """
    source_dfs = map(sources[LENDING].read, ("borrowers", "loans", "payments"))
    history_dfs = [
        metrics.between(start_date, end_date, HEADLINE_DAYS)
        for metrics in build_headline_metrics(*source_dfs, terms)
    ]
    if history.exists():
        history_dfs.append(
            history.read().filter(~col("as_of").between(start_date, end_date))
        )
    history.overwrite(union_by_name(history_dfs))


def run_dashboard_backfill(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Backfill headline metrics for the last 30 reporting dates, and return the history table."""
    history = Table(spark, resolve_output_folder(spark, output, "headline-history"))
    backfill(
        Sources.in_folder(spark, folder), history, as_of - timedelta(days=29), as_of
    )
    return history.read()
