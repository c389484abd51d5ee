"""Catalog of user-defined metrics, recomputed for the reporting date on every refresh."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lendpulse.dashboard.custom import to_series_points
from lendpulse.dashboard.screens import (
    CHART_DAYS,
    CONTACT_SCREEN,
    PORTFOLIO_SCREEN,
    PRODUCTION_SCREEN,
)
from lendpulse.dashboard.store import Dashboard, in_slot, restore
from lendpulse.functions.times import trailing_days
from lendpulse.operators.rows import union_by_name
from lendpulse.sources.named import Sources
from lendpulse.sources.schemas import CALL_CENTER, EVENT_TIME_COLUMNS, LENDING
from lendpulse.vocabulary import REPORTING_DATE


@dataclass(frozen=True)
class Metric:
    """Defines the series `name` on `screen` from the `label` and `value` columns of a Spark SQL query on a source.

    In addition to `parameters`, the query can use `:as_of`, plus `:start` and `:end` for the trailing `days` days.
    `dated_by` maps relations to the time columns used to filter them to that period.
    """

    screen: str
    name: str
    source: str
    statement: str
    label: str = "label"
    value: str = "value"
    days: int = CHART_DAYS
    dated_by: Mapping[str, str] = field(default_factory=dict)
    parameters: Mapping[str, Any] = field(default_factory=dict)
    relations: Sequence[str] = ()

    def series(self, sources: Sources, as_of: date) -> DataFrame:
        """Validate the query and return the packed series as a lazy DataFrame."""
        period = trailing_days(as_of, self.days)
        query_params = {
            "as_of": as_of,
            "start": period.start,
            "end": period.end,
            **self.parameters,
        }
        time_filters = {
            relation: (time_column, period)
            for relation, time_column in self.dated_by.items()
        }
        try:
            result = sources[self.source].query(
                self.statement, query_params, self.relations, time_filters
            )
            return in_slot(
                to_series_points(result, self.label, self.value), self.screen, self.name
            )
        except (AnalysisException, ValueError) as error:
            raise ValueError(
                f"the metric {self.screen}.{self.name} is not valid"
            ) from error


def metrics_from_config(metric_configs: Iterable[Mapping[str, Any]]) -> list[Metric]:
    """Build metrics from config entries whose keys match the `Metric` fields."""
    try:
        return [Metric(**entry) for entry in metric_configs]
    except TypeError as error:
        raise ValueError("a metric has missing or unknown settings") from error


def publish_catalog(
    sources: Sources, dashboard: Dashboard, metrics: Sequence[Metric], as_of: date
) -> None:
    """Recompute all `metrics`, replace their series and rewrite the document.

    All queries are validated before any runs, so an invalid query changes nothing. Each source's series are then
    computed in one plan and committed together. If a source fails, series from earlier sources are still published.
    """
    slot_counts = Counter((metric.screen, metric.name) for metric in metrics)
    if duplicate_slots := [slot for slot, count in slot_counts.items() if count > 1]:
        raise ValueError(f"several metrics claim the slots {duplicate_slots}")
    series_by_source = {}
    for metric in metrics:
        series_by_source.setdefault(metric.source, []).append(
            metric.series(sources, as_of)
        )
    try:
        for source, series_dfs in series_by_source.items():
            with sources[source].blamed_for("its metrics could not be computed"):
                dashboard.replace(union_by_name(series_dfs))
    finally:
        dashboard.write_document()


LATE_ARRIVAL_PERCENT_SQL = """
WITH dated AS (SELECT IDENTIFIER(:time) AS happened_at, recorded_at FROM IDENTIFIER(:relation))
SELECT date(happened_at) AS label, 100 * count_if(recorded_at > happened_at + INTERVAL 1 DAY) / count(*) AS value
FROM dated
GROUP BY label
ORDER BY label
"""

APPROVED_PERCENT_SQL = """
SELECT trim(store_name) AS label, 100 * count_if(originated_at <= :end) / count(*) AS value
FROM loans
GROUP BY label
ORDER BY label NULLS FIRST
"""


def _build_late_arrival_metric(screen: str, source: str, relation: str) -> Metric:
    time_column = EVENT_TIME_COLUMNS[relation]
    metric_options = {
        "dated_by": {relation: time_column},
        "parameters": {"relation": relation, "time": time_column},
    }
    return Metric(
        screen,
        f"late_{relation}_percent",
        source,
        LATE_ARRIVAL_PERCENT_SQL,
        **metric_options,
    )


# Daily late-arrival rates for calls and payments, and the application approval rate per store.
OPERATIONS_METRICS = (
    _build_late_arrival_metric(CONTACT_SCREEN, CALL_CENTER, "calls"),
    _build_late_arrival_metric(PORTFOLIO_SCREEN, LENDING, "payments"),
    Metric(
        PRODUCTION_SCREEN,
        "approved_percent",
        LENDING,
        APPROVED_PERCENT_SQL,
        days=30,
        dated_by={"loans": "applied_at"},
    ),
)


def run_metric_catalog_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Publish late-arrival and approval rates from the metric catalog, and return the dashboard's points."""
    dashboard = restore(spark, folder, output)
    publish_catalog(
        Sources.in_folder(spark, folder), dashboard, OPERATIONS_METRICS, as_of
    )
    return dashboard.points()
