"""Test the analytical reports on small datasets against hand-calculated results."""

from datetime import date

from lendpulse.plans import agents, arrears, customers, history, leads, portfolio
from tests.support import AS_OF, at, make_df, make_records, rows_of

DECEMBER = date(2021, 12, 1)
JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)
ENTRY_COLUMNS = "entry_id loan_id effective_at status outstanding_total"


def test_roll_rates_compare_monthly_opening_and_closing_status(spark):
    entries = make_records(
        ENTRY_COLUMNS,
        (1, 1, "2021-12-15", "new", 100),
        (2, 1, "2022-01-31 23:59:59", "paid", 0),
        (3, 1, "2022-01-31 23:59:59", "late", 120),
        *[(4, 2, "2021-12-31", "new", None)] * 2,
        (5, 2, "2022-02-01", None, 5),
        (6, 3, "2022-02-01", "new", 70),
    )
    assert rows_of(
        history.status_roll_rates(make_df(spark, "loan_history", entries), AS_OF)
    ) == [
        (JANUARY, "new", "late", 1, 100, 0.5),
        (JANUARY, "new", "new", 1, 0, 0.5),
        (FEBRUARY, "late", "late", 1, 120, 1.0),
    ]


def test_daily_balance_is_forward_filled_until_next_entry(spark):
    entries = make_records(
        ENTRY_COLUMNS,
        (1, 1, "2020-01-01", "New Loan", 100),
        (2, 1, "2022-03-03 23:59:59.5", "Paid Off", 0),
        (3, 2, "2022-03-01 08:00", "New Loan", 50),
        (4, 2, "2022-03-01 08:00", "New Loan", 40),
        (5, 2, "2022-03-02", "Returned Item", None),
    )
    daily = history.portfolio_balance_daily(
        make_df(spark, "loan_history", entries), AS_OF, days=3
    )
    assert [
        (row.day.day, row.loans, row.total) for row in daily.orderBy("day").collect()
    ] == [
        (28, 1, 100),
        (1, 2, 140),
        (2, 2, 100),
        (3, 1, 0),
    ]


def test_vintage_curves_accumulate_by_months_on_book(spark):
    loans = make_records(
        "originated_at collection_start_at",
        ("2021-12-31", "2022-01-01"),
        ("2021-12-01", "2021-11-30"),
        ("2021-12-02", "2022-03-01"),
        ("2021-12-03", None),
        ("2022-02-28", None),
        ("2022-03-01", "2022-03-01"),
    )
    assert rows_of(
        arrears.vintage_collection_curves(make_df(spark, "loans", loans), AS_OF)
    ) == [
        (DECEMBER, 0, 4, 1, 0.25),
        (DECEMBER, 1, 4, 2, 0.5),
        (DECEMBER, 2, 4, 2, 0.5),
        (FEBRUARY, 0, 1, 0, 0.0),
    ]


def test_talk_time_is_split_across_15_minute_intervals(spark):
    readings = [
        ("ana", f"2022-03-01 09:{minute}", '{"logged": 60}') for minute in ("00", "14")
    ]
    readings += [
        ("ben", "2022-03-01 09:00", '{"logged": 0}'),
        ("ben", "2022-03-01 10:00", '{"logged": "5"}'),
    ]
    calls = make_records(
        "call_id call_at talk_seconds",
        *[(1, "2022-03-01 09:14:59.5", 1000)] * 2,
        (2, "2022-03-01 09:15", -1),
    )
    staffing = agents.compute_interval_staffing(
        make_df(spark, "agent_stats", readings), make_df(spark, "calls", calls)
    )
    assert sorted(rows_of(staffing)) == [
        (at("2022-03-01 09:00"), 1, 1, 0.5),
        (at("2022-03-01 09:15"), 0, 1, 900.0),
        (at("2022-03-01 09:30"), 0, 0, 99.5),
        (at("2022-03-01 10:00"), 1, 0, 0.0),
    ]


def test_funnel_counts_each_lead_once_per_stage_reached(spark):
    received = [
        ("1", "2022-01-10"),
        ("1", "2022-02-10"),
        ("2", "2022-01-10"),
        ("3", "2022-02-01"),
        ("", "2022-01-01"),
    ]
    calls = make_records(
        "call_id call_at peer_account params disposition",
        (1, "2022-01-10", "ana", "loan=1", "ANSWERED"),
        (2, "2022-01-09", "ana", "loan=2", "ANSWERED"),
        (3, "2022-01-11", "Predictive", "src=web:loan=2", "ANSWERED"),
    )
    loans = make_records(
        "loan_id loan_number store_name originated_at",
        (1, "1", " North", None),
        (2, "1", "South", "2022-01-12"),
        (3, "2", "North", "2022-01-12"),
    )
    input_dfs = (
        make_df(spark, "leads", received),
        make_df(spark, "calls", calls),
        make_df(spark, "loans", loans),
    )
    assert rows_of(leads.lead_funnel(*input_dfs)) == [
        ("", FEBRUARY, 1, 0, 0, 0),
        ("North", JANUARY, 2, 2, 1, 1),
    ]


def test_scorecard_rolls_up_months_and_stores(spark):
    loans = make_records(
        "loan_id store_name originated_at amount",
        (1, " North", "2022-01-05", 100),
        (2, "North", "2022-02-05", None),
        (3, None, "2022-01-05", 7),
        (4, "North", None, 999),
    )
    payments = make_records(
        "payment_id loan_id effective_at is_debit status",
        (1, 1, "2022-01-06", 0, "Rejected"),
        (2, 1, "2022-01-20", 1, "Checked"),
        *[(3, 1, "2022-02-03", 1, "None")] * 2,
        (4, 2, "2022-02-20", 1, "Pending"),
    )
    assert rows_of(
        portfolio.store_scorecard(
            make_df(spark, "loans", loans), make_df(spark, "payments", payments)
        )
    ) == [
        ("all", None, None, 3, 107, 3, 1, 1),
        ("month", "", JANUARY, 1, 7, 0, 0, 0),
        ("month", "North", JANUARY, 1, 100, 2, 1, 0),
        ("month", "North", FEBRUARY, 1, 0, 1, 0, 1),
        ("store", "", None, 1, 7, 0, 0, 0),
        ("store", "North", None, 2, 100, 3, 1, 1),
    ]


def test_returning_customers_are_matched_transitively_by_phone_or_email(spark):
    # The phone numbers and email addresses are synthetic.
    borrowers = make_records(
        "client_id created_at phone email",
        (1, "2021-06-01", "555-0101", None),
        (2, "2022-02-10", "(555) 0101", "p@example.test"),
        (3, "2022-01-10", None, " P@example.test"),
        (4, "2022-01-11", "555-0102", ""),
        (5, "2022-02-12", None, ""),
    )
    assert rows_of(
        customers.monthly_first_time_customers(
            make_df(spark, "borrowers", borrowers), AS_OF
        )
    ) == [
        (DECEMBER, 0, 0, 0),
        (JANUARY, 2, 1, 1),
        (FEBRUARY, 2, 1, 1),
    ]
