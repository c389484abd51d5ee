"""Tests for the structure of the physical plans, which determines how reports scale to large tables."""

import contextlib
import io
import re

import pytest

from lendpulse.cli import discover_reports
from lendpulse.dashboard.screens import SECTIONS, Edition, build_section_series
from lendpulse.operators import joins
from lendpulse.sources.named import FolderSource
from lendpulse.sources.schemas import LENDING
from tests.support import AS_OF, rows_of

REPORTS = {
    name: run
    for name, run in discover_reports().items()
    if run.__module__.startswith("lendpulse.plans.")
}

# These reports run iteratively, so the returned plan covers only the final iteration.
ITERATIVE_REPORTS = {"borrower_identity_groups", "renewal_chains"}


@pytest.fixture
def plan_of(spark, sample_folder):
    """Yield a function that returns a report's physical plan with automatic broadcast joins disabled."""

    def explain_report(report_name):
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            REPORTS[report_name](spark, sample_folder).explain()
        return stdout.getvalue()

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield explain_report
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - ITERATIVE_REPORTS))
def test_reports_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow|InPandas", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "scans", "joins"),
    [
        ("past_due_loans", 1, 0),
        ("past_due_amount", 2, 1),
        ("new_customer_store_loans", 2, 1),
        ("first_payment_default", 1, 0),
        ("second_payment_default", 1, 0),
        ("third_payment_default", 1, 0),
        ("monthly_payments_vs_returns", 1, 0),
        ("status_roll_rates", 1, 0),
        ("portfolio_balance_daily", 1, 0),
    ],
)
def test_each_table_is_scanned_once(plan_of, name, scans, joins):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Join ")) == (scans, joins)


@pytest.mark.parametrize(
    ("name", "time", "others"),
    [
        ("time_to_contact", "call_at", {"campaign", "peer_account", "params"}),
        ("agent_productivity", "stat_at", {"agent", "obj"}),
        ("outstanding_principal", "effective_at", {"status", "outstanding_principal"}),
        ("returned_percent", "effective_at", {"status"}),
        ("new_customers", "created_at", set()),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, time, others):
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of(name)
    ).groups()
    assert (
        f"GreaterThanOrEqual({time}," in pushed_filters
        and f"LessThanOrEqual({time}," in pushed_filters
    )
    assert set(re.findall(r"(\w+):", read_schema)) == {time, *others}


@pytest.mark.parametrize("name", ["third_payment_default", "nth_payment_default"])
def test_payment_default_reports_use_partial_window_group_limit(plan_of, name):
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan_of(name))


def test_window_group_limit_is_applied_to_debits_before_first_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        plan_of("third_payment_default").rpartition("Exchange")[2],
    )


@pytest.mark.parametrize(
    "name", ["past_due_amount", "aging_buckets", "new_customer_store_loans"]
)
def test_parent_table_is_broadcast_only_below_size_threshold(
    spark, sample_folder, plan_of, monkeypatch, name
):
    broadcast_result = rows_of(REPORTS[name](spark, sample_folder))
    assert "Broadcast" in plan_of(name)
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_BROADCAST_ROWS", 5)
    # The only remaining broadcast is the Bloom filter, which is bounded in size.
    assert all(
        "[_word#" in join for join in re.findall(r"Broadcast\w*Join.*", plan_of(name))
    )
    assert rows_of(REPORTS[name](spark, sample_folder)) == broadcast_result


def test_child_rows_are_prefiltered_before_shuffle_when_parent_table_is_large(
    plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "is_small", lambda df: False)
    plan_above_scan = plan_of("past_due_amount").partition("FileScan")[0]
    assert "LeftSemi" in plan_above_scan.rpartition("Exchange")[2]


def test_dashboard_refresh_scans_loans_three_times(spark, sample_folder):
    context = Edition(AS_OF)
    lending_sections = [section for section in SECTIONS if section.source == LENDING]
    series_df = build_section_series(
        lending_sections,
        context.reader(FolderSource(spark, LENDING, sample_folder)),
        context,
    )
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        series_df.explain("formatted")
    assert stdout.getvalue().count("/loans.parquet") == 3


def test_non_skewed_loans_are_shuffled_once_and_hot_key_is_sliced(plan_of):
    non_skewed_plan, hot_key_plan = re.split(
        r"\n   \+- ", plan_of("returned_payment_episodes")
    )
    assert non_skewed_plan.count("Exchange") == 1
    assert "hashpartitioning(_slice" in hot_key_plan


def test_json_counters_are_parsed_once_per_row(plan_of):
    assert plan_of("agent_daily_scorecard").count("from_json") == 1
