"""Dashboard screen definitions: the series on each screen and their data sources."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lendpulse.dashboard.loan_counts import ORIGINATIONS, loan_counts
from lendpulse.dashboard.store import in_slot
from lendpulse.operators.rows import union_by_name
from lendpulse.plans import (
    agents,
    arrears,
    calls,
    customers,
    defaults,
    payments,
    portfolio,
    sites,
)
from lendpulse.plans.figures import Figures
from lendpulse.session import materialize
from lendpulse.sources.named import Source
from lendpulse.sources.schemas import CALL_CENTER, LENDING, conform_to_schema, schema_of
from lendpulse.vocabulary import DEFAULT_VOCABULARY, Vocabulary

# Screen keys in the JSON document. The front end depends on these and on the metric names below.
CONTACT_SCREEN = "screen1"
PRODUCTION_SCREEN = "screen2"
SITES_SCREEN = "screen3"
PORTFOLIO_SCREEN = "screen4"

# The sites screen is opt-in because it requires an agent roster, which not every call center maintains.
DEFAULT_SCREENS = (CONTACT_SCREEN, PRODUCTION_SCREEN, PORTFOLIO_SCREEN)
ALL_SCREENS = (CONTACT_SCREEN, PRODUCTION_SCREEN, SITES_SCREEN, PORTFOLIO_SCREEN)

# Columns required by the default screens. All other source columns are optional.
COLUMNS_BY_RELATION = {
    "calls": ("call_at", "campaign", "peer_account", "params"),
    "agent_stats": ("agent", "stat_at", "obj"),
    "loans": (
        "loan_id",
        "client_id",
        "store_name",
        "status",
        "originated_at",
        "effective_at",
        "collection_start_at",
    ),
    "loan_history": (
        "loan_id",
        "effective_at",
        "status",
        "outstanding_principal",
        "outstanding_total",
    ),
    "borrowers": ("client_id", "created_at"),
    "payments": ("loan_id", "effective_at", "is_debit", "status"),
}

ROSTER_RELATION = "agent_roster"
SITE_METRICS = ("agents", "calls", "answer_percent", "productivity")

CHART_DAYS = 7
HEADLINE_DAYS = 90

Reader = Callable[..., DataFrame]


@dataclass(frozen=True)
class Edition:
    """Settings shared by all series in a refresh.

    `contact_language` sets the language of month names on the contact screen. With `loose_codes`, statuses and
    other codes match regardless of case and trailing spaces.
    """

    as_of: date
    contact_language: str = "en"
    terms: Vocabulary = DEFAULT_VOCABULARY
    loose_codes: bool = False

    def reader(self, source: Source, roster: DataFrame | None = None) -> Reader:
        """Return a memoized reader that loads and validates a relation's columns.

        If provided, `roster` overrides the source's agent roster.
        """

        @cache
        def read(relation: str, *columns: str) -> DataFrame:
            if relation == ROSTER_RELATION and roster is not None:
                return conform_to_schema(
                    roster, schema_of(ROSTER_RELATION), ROSTER_RELATION
                )
            df = source.read(relation, columns or COLUMNS_BY_RELATION.get(relation, ()))
            return self.terms.respell(df) if self.loose_codes else df

        return read


@dataclass(frozen=True)
class Section:
    """A group of series that share a screen and a source."""

    screen: str
    source: str
    parts: tuple[Callable[[Reader, Edition], Iterator[DataFrame]], ...]


def build_headline_metrics(
    borrowers_df: DataFrame,
    loans_df: DataFrame,
    payments_df: DataFrame,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> list[Figures]:
    """Build the scalar KPIs shown on the portfolio screen."""
    return [
        customers.sign_up_metric(borrowers_df),
        payments.returned_percent_metric(payments_df, terms),
        arrears.charged_off_metric(loans_df, terms),
        defaults.payment_default_metrics(payments_df, terms=terms),
    ]


def _build_contact_time_series(read: Reader, edition: Edition) -> Iterator[DataFrame]:
    points = calls.time_to_contact(
        read("calls"),
        edition.as_of,
        language=edition.contact_language,
        terms=edition.terms,
    )
    yield in_slot(points, CONTACT_SCREEN, "timeToContact")


def _build_agent_ranking_series(read: Reader, edition: Edition) -> Iterator[DataFrame]:
    points = agents.agent_productivity(
        read("agent_stats"), edition.as_of, terms=edition.terms
    )
    yield in_slot(points, PRODUCTION_SCREEN, "productivity")


def _build_site_series(read: Reader, edition: Edition) -> Iterator[DataFrame]:
    calls_df = read(
        "calls", "call_id", "call_at", "peer_account", "disposition", "talk_seconds"
    )
    source_dfs = read("agent_stats"), calls_df, read(ROSTER_RELATION)
    performance = materialize(
        sites.site_performance(*source_dfs, edition.as_of, terms=edition.terms)
    )
    for metric in SITE_METRICS:
        yield in_slot(
            performance.select("site", "site", metric).toDF("ord", "label", "value"),
            SITES_SCREEN,
            metric,
        )


def _build_portfolio_series(read: Reader, edition: Edition) -> Iterator[DataFrame]:
    loans_df, history_df, borrowers_df, payments_df = map(
        read, ("loans", "loan_history", "borrowers", "payments")
    )
    as_of, terms = edition.as_of, edition.terms
    charts = {
        "dollar_outstanding": portfolio.outstanding_principal(
            history_df, as_of, terms=terms
        ),
        "dollars_in_past_due": arrears.past_due_amount(loans_df, history_df, as_of),
    }
    for metric, points in charts.items():
        yield in_slot(points, PORTFOLIO_SCREEN, metric)
    yield in_slot(
        customers.new_customer_store_loans(loans_df, borrowers_df, as_of, terms=terms),
        PORTFOLIO_SCREEN,
    )
    for metrics in build_headline_metrics(borrowers_df, loans_df, payments_df, terms):
        if arrears.CHARGED_OFF_METRIC not in metrics.figures:
            yield in_slot(metrics.on(as_of, HEADLINE_DAYS), PORTFOLIO_SCREEN)


def _build_loan_count_series(read: Reader, edition: Edition) -> Iterator[DataFrame]:
    packed = loan_counts(
        read("loans"), edition.as_of, CHART_DAYS, HEADLINE_DAYS, edition.terms
    )
    yield packed.withColumn(
        "screen",
        when(col("metric") == ORIGINATIONS, PRODUCTION_SCREEN).otherwise(
            PORTFOLIO_SCREEN
        ),
    )


SECTIONS = (
    Section(CONTACT_SCREEN, CALL_CENTER, (_build_contact_time_series,)),
    Section(PRODUCTION_SCREEN, CALL_CENTER, (_build_agent_ranking_series,)),
    Section(SITES_SCREEN, CALL_CENTER, (_build_site_series,)),
    Section(PRODUCTION_SCREEN, LENDING, (_build_loan_count_series,)),
    Section(
        PORTFOLIO_SCREEN, LENDING, (_build_loan_count_series, _build_portfolio_series)
    ),
)


def build_section_series(
    sections: Sequence[Section], read: Reader, edition: Edition
) -> DataFrame:
    """Build the packed series for sections with the same source. Builders shared across screens run only once."""
    builders = dict.fromkeys(
        builder for section in sections for builder in section.parts
    )
    series = union_by_name(
        packed for builder in builders for packed in builder(read, edition)
    )
    return series.filter(col("screen").isin(*(section.screen for section in sections)))
