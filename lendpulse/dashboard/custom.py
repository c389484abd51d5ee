"""Publish individual dashboard series from a user-defined SQL query or any report."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from lendpulse.dashboard.screens import PORTFOLIO_SCREEN, PRODUCTION_SCREEN
from lendpulse.dashboard.store import Dashboard, restore
from lendpulse.errors import SchemaMismatchError
from lendpulse.functions.times import trailing_days
from lendpulse.plans.portfolio import run_outstanding_loans
from lendpulse.sources.named import Sources
from lendpulse.sources.schemas import LENDING
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY

COLLECTED_BY_METHOD_SQL = """
SELECT pay_method, sum(amount) AS collected
FROM payments
WHERE status = :cleared AND is_debit != 0 AND effective_at BETWEEN :start AND :end
GROUP BY pay_method
ORDER BY pay_method NULLS FIRST
"""


def publish_custom_metric(
    sources: Sources,
    dashboard: Dashboard,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    *,
    source: str,
    label: str,
    value: str,
    screen: str,
    metric: str,
    relations: Sequence[str] = (),
) -> None:
    """Run a Spark SQL query on a source and publish its `label` and `value` columns as a series, in query order.

    See `Source.query` for `parameters` and `relations`. If either column is missing, the dashboard is left unchanged.
    """
    dashboard.publish(
        to_series_points(
            sources[source].query(statement, parameters, relations), label, value
        ),
        screen,
        metric,
    )


def to_series_points(df: DataFrame, label: str, value: str) -> DataFrame:
    """Project a query result to `(ord, label, value)`, where `ord` preserves the row order."""
    missing = [name for name in (label, value) if name not in df.columns]
    if missing:
        raise SchemaMismatchError(
            f"the result has the columns {df.columns} but not {missing}"
        )
    label_column, value_column = (
        col(f"`{name.replace('`', '``')}`") for name in (label, value)
    )
    # The ids increase monotonically within and across partitions, so they preserve the sort order.
    return df.select(monotonically_increasing_id(), label_column, value_column).toDF(
        "ord", "label", "value"
    )


def run_custom_metric_publish(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish the last 90 days' cleared debits by payment method, and return the dashboard's points."""
    dashboard = restore(spark, folder, output)
    period = trailing_days(as_of, 90)
    publish_custom_metric(
        Sources.in_folder(spark, folder),
        dashboard,
        COLLECTED_BY_METHOD_SQL,
        {
            "cleared": DEFAULT_VOCABULARY.cleared,
            "start": period.start,
            "end": period.end,
        },
        source=LENDING,
        label="pay_method",
        value="collected",
        screen=PORTFOLIO_SCREEN,
        metric="collected_by_method",
    )
    return dashboard.points()


def run_metric_series_replace(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Republish the outstanding loans, clear the agent leaderboard, and return the dashboard's points."""
    dashboard = restore(spark, folder, output)
    dashboard.publish(
        run_outstanding_loans(spark, folder, as_of),
        PORTFOLIO_SCREEN,
        "number_of_loans_outstanding",
    )
    dashboard.blank(PRODUCTION_SCREEN, "productivity")
    return dashboard.points()
