"""Dashboard metrics: scalar values computed over a trailing period.

Each metric is defined once, independently of any period, as a formula over timestamped rows (cases) and the
subset that meets a condition (hits). The dashboard evaluates it for one reporting date and the history for a
date range, so the two stay consistent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    inline,
    lit,
    struct,
    when,
)

from lendpulse.functions.numbers import sum_or_zero, truncated_percent
from lendpulse.functions.times import day_of, trailing_days
from lendpulse.operators import calendars
from lendpulse.operators.rows import within


def hit_count(hits: Column, _cases: Column) -> Column:
    """Return the hit count as the metric value."""
    return hits


def hit_count_if_any_case(hits: Column, cases: Column) -> Column:
    """Return the hit count, or null if there are no cases."""
    return when(cases > 0, hits)


def hit_percent(hits: Column, cases: Column) -> Column:
    """Return hits as a percentage of cases, truncated to a whole number, or null if there are no cases."""
    return truncated_percent(hits, cases)


@dataclass(frozen=True)
class Metric:
    """A metric definition: its dashboard name, display label and formula over `(hits, cases)`."""

    metric: str
    label: str
    formula: Callable[[Column, Column], Column]

    def over(self, df: DataFrame, time_col: str, is_hit: Column) -> "Figures":
        """Bind this metric to `df`, treating each row as a case timestamped by `time_col`."""
        cases = df.withColumnsRenamed(
            {
                time_col: "at",
                f"{time_col}_day": "at_day",
                f"{time_col}_month": "at_month",
            }
        )
        return Figures(
            [self], cases.withColumns({"metric": lit(self.metric), "hit": is_hit})
        )


@dataclass(frozen=True)
class Figures:
    """Metrics computed in a shared scan. `cases` has the columns `metric`, `at` (timestamp) and `hit` (boolean)."""

    figures: Sequence[Metric]
    cases: DataFrame

    def on(self, as_of: date, days: int) -> DataFrame:
        """Evaluate the metrics for one reporting date, returning a single-point series per `metric`."""

        def build_point(metric: Metric) -> Column:
            matches_metric = col("metric") == metric.metric
            value = metric.formula(
                count_if(matches_metric & col("hit")), count_if(matches_metric)
            )
            fields = {
                "metric": metric.metric,
                "ord": 1,
                "label": metric.label,
                "value": value,
            }
            return struct(
                *(lit(field_value).alias(name) for name, field_value in fields.items())
            )

        recent_cases = within(self.cases, "at", trailing_days(as_of, days))
        return recent_cases.agg(
            array(*map(build_point, self.figures)).alias("points")
        ).select(inline("points"))

    def between(self, start_date: date, end_date: date, days: int) -> DataFrame:
        """Return `(as_of, metric, value)` for every reporting date from `start_date` to `end_date` in a single scan."""
        metric_names = [metric.metric for metric in self.figures]
        grid = calendars.build_grid(
            self.cases.sparkSession,
            day=calendars.days(start_date, end_date),
            metric=metric_names,
        )
        cases_in_range = within(
            self.cases,
            "at",
            trailing_days(end_date, days + (end_date - start_date).days),
        )
        # Periods end at exactly 23:59:59, so timestamps later in that second are counted from the next day.
        rounded_up_at = col("at") + lit(timedelta(microseconds=999_999))
        spans = cases_in_range.withColumns(
            {
                "first_day": rounded_up_at.cast("date"),
                "last_day": date_add(day_of("at"), days),
            }
        )
        partial_aggregates = {"hits": count_if("hit"), "cases": count("*")}
        daily_counts = calendars.expand_spans_to_days(
            spans, start_date, end_date, partial_aggregates, by=["metric"]
        )
        count_exprs = sum_or_zero("hits"), sum_or_zero("cases")
        value_exprs = (
            when(col("metric") == metric.metric, metric.formula(*count_exprs))
            for metric in self.figures
        )
        return calendars.aggregate_onto_grid(
            grid, daily_counts, value=coalesce(*value_exprs)
        ).withColumnRenamed("day", "as_of")
