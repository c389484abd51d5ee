"""Tests for the dashboard KPI series, using small datasets and hand-calculated expected values."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from lendpulse.plans import (
    agents,
    arrears,
    calls,
    customers,
    defaults,
    payments,
    portfolio,
)
from lendpulse.vocabulary import DEFAULT_VOCABULARY
from tests.support import AS_OF, at, series_to_pairs, make_df, make_records, rows_of

BOUGHT, ORGANIC = (name for _, name in DEFAULT_VOCABULARY.stores)

ROWS = {
    "calls": make_records(
        "call_at campaign peer_account params",
        ("2022-02-28 09:00", "LOANS<-", "a1", "id=1:src=w:days=2:x=1"),
        ("2022-02-28 10:00", "LOANPredictive<-", "a2", "id=2:src=w:days=3"),
        ("2022-02-28 11:00", "LOANS<-", "a1", "id=3:src=w:days=12:x=1"),
        ("2022-03-01 09:00", "LOANS<-", "a1", "id=4:days=8"),
        ("2022-03-01 10:00", "LOANS<-", "a1", "id=5:src=w:days=:x=1"),
        ("2022-03-01 11:00", "LOANS<-", "a1", "id=6:src=w:days=x:x=1"),
        ("2022-03-01 12:00", "LOANS<-", "PowerDialer", "id=7:src=w:days=9"),
        ("2022-03-01 13:00", "LOANS<-", None, "id=8:src=w:days=9"),
        ("2022-03-01 14:00", "SUPPORT<-", "a1", "id=9:src=w:days=9"),
        ("2022-03-01 15:00", "LOANS<-", "a1", None),
        ("2022-03-03 00:00:00", "LOANS<-", "a1", "id=10:src=w:days=5"),
        ("2022-03-03 00:00:01", "LOANS<-", "a1", "id=11:src=w:days=9"),
    ),
    "agent_stats": [
        ("a1", "2022-02-24", '{"logged":1000,"occupation":950}'),
        ("a1", "2022-03-01", '{"logged":900,"occupation":450}'),
        ("a1", "2022-03-02", '{"logged":0,"occupation":500}'),
        ("a2", "2022-03-01", '{"logged":800,"occupation":100}'),
        ("a3", "2022-03-01", '{"logged":900}'),
        ("a4", "2022-03-01", '{"logged":100,"occupation":200}'),
        ("a5", "2022-02-23 23:59:59", '{"logged":900,"occupation":900}'),
    ],
    "borrowers": make_records(
        "client_id created_at",
        (1, "2021-12-03"),
        (2, "2021-12-02 23:59:59"),
        (3, "2022-03-03 23:59:59"),
        (4, "2022-03-03 23:59:59.500"),
    ),
    "loans": make_records(
        "loan_id client_id store_name status originated_at effective_at collection_start_at",
        (1, 1, BOUGHT, "New Loan", "2022-02-28", "2022-02-28", None),
        (2, 1, BOUGHT, "Returned Item", "2022-02-28", "2022-03-01", "2022-02-21"),
        (3, 3, BOUGHT.strip(), "Charged Off", "2022-03-01", "2022-03-01", "2022-02-01"),
        (
            4,
            3,
            ORGANIC,
            "Pending Collection",
            "2022-03-03 23:59:30",
            "2022-03-03 23:59:30",
            "2022-01-02",
        ),
        (5, 2, ORGANIC, "", "2021-11-01", None, "2021-12-03"),
        (6, 9, ORGANIC, "Paid Off", "2021-11-01", "2021-11-01", "2022-04-01"),
        (7, 2, "ST03", None, "2021-11-01", "2021-11-01", "2021-12-02"),
    ),
    "loan_history": make_records(
        "entry_id loan_id effective_at status outstanding_principal outstanding_total",
        (1, 1, "2022-03-01", "New Loan", "50.25", "55.00"),
        (2, 2, "2022-02-28", "New Loan", "100.00", "110.00"),
        (3, 2, "2022-03-01", "Returned Item", "100.00", "125.50"),
        (4, 3, "2022-03-01", "Charged Off", "200.00", "260.00"),
        (5, 5, "2021-12-05", "Returned Item", "300.00", "330.00"),
    ),
    "payments": make_records(
        "loan_id effective_at is_debit status",
        (1, "2022-01-01", 1, "Rejected"),
        (1, "2022-01-15", 1, "Checked"),
        (1, "2022-02-01", 1, "Checked"),
        (2, "2022-01-01", 1, "Checked"),
        (2, "2022-01-15", 1, "Checked"),
        (2, "2022-02-01", 1, "Rejected"),
        (2, "2022-02-15", 1, "None"),
        (3, "2021-11-01", 1, "Rejected"),
        (3, "2021-11-15", 1, "Rejected"),
        (3, "2022-01-15", 1, "Rejected"),
        (4, "2022-01-01", 0, "Checked"),
        (4, "2022-01-10", 1, "Checked"),
        (4, "2022-01-10", 1, "Pending"),
        (4, "2022-01-20", 1, None),
        (5, "2022-01-05", 1, "Checked"),
        (5, "2022-01-19", 1, "Rejected"),
        (5, "2022-01-19", 1, "None"),
    ),
}


@pytest.fixture(scope="module")
def tables(spark):
    return {relation: make_df(spark, relation, rows) for relation, rows in ROWS.items()}


def test_time_to_contact_parses_single_digit_ages_up_to_midnight_cutoff(tables):
    assert series_to_pairs(calls.time_to_contact(tables["calls"], AS_OF)) == [
        ("February 28", 2),
        ("March 1", 3),
        ("March 3", 5),
    ]


def test_time_to_contact_supports_spanish_labels_and_two_digit_ages(tables):
    series_df = calls.time_to_contact(
        tables["calls"], AS_OF, language="es", max_chars=2
    )
    assert series_to_pairs(series_df) == [
        ("febrero 28", 6),
        ("marzo 1", 3),
        ("marzo 3", 5),
    ]


def test_time_to_contact_rejects_unsupported_language(tables):
    with pytest.raises(ValueError, match="'fr'"):
        calls.time_to_contact(tables["calls"], AS_OF, language="fr")


def test_agent_productivity_caps_each_interval_and_rounds_half_to_even(tables):
    series_df = agents.agent_productivity(tables["agent_stats"], AS_OF)
    assert series_to_pairs(series_df) == [
        ("a4", 200),
        ("a1", 75),
        ("a2", 12),
        ("a3", 0),
    ]


def test_originations_sort_by_day_of_month_unless_chronological(tables):
    by_day_of_month_df = portfolio.daily_originations(tables["loans"], AS_OF)
    by_date_df = portfolio.daily_originations(
        tables["loans"], AS_OF, chronological=True
    )
    assert series_to_pairs(by_day_of_month_df) == [
        ("March 1", 1),
        ("March 3", 1),
        ("February 28", 2),
    ]
    assert series_to_pairs(by_date_df) == [
        ("February 28", 2),
        ("March 1", 1),
        ("March 3", 1),
    ]


def test_outstanding_series_cut_off_at_start_of_last_minute(tables):
    assert series_to_pairs(portfolio.outstanding_loans(tables["loans"], AS_OF)) == [
        ("2022-02-28", 1),
        ("2022-03-01", 1),
    ]
    principal_df = portfolio.outstanding_principal(tables["loan_history"], AS_OF)
    assert series_to_pairs(principal_df) == [
        ("2022-02-28", 100),
        ("2022-03-01", Decimal("150.25")),
    ]


def test_new_customers_period_bounds_are_inclusive(tables):
    assert series_to_pairs(customers.new_customers(tables["borrowers"], AS_OF)) == [
        ("New customers count", 2)
    ]


def test_store_loan_counts_require_exact_store_name_match(tables):
    series_df = customers.new_customer_store_loans(
        tables["loans"], tables["borrowers"], AS_OF
    )
    assert rows_of(series_df.select("metric", "value")) == [
        ("newcustomers_st01", 2),
        ("newcustomers_st02", 1),
    ]


def test_only_90_day_past_due_bucket_includes_future_dates(tables):
    series_df = arrears.past_due_loans(tables["loans"], AS_OF)
    assert series_to_pairs(series_df) == [
        ("1 - 10 days", 1),
        ("1 - 30 days", 2),
        ("1 - 60 days", 3),
        ("90 days", 5),
    ]


def test_past_due_amount_sums_all_entries_while_aging_uses_latest(tables):
    past_due_amounts = series_to_pairs(
        arrears.past_due_amount(tables["loans"], tables["loan_history"], AS_OF)
    )
    assert [value for _, value in past_due_amounts] == [235.5, 495.5, 495.5, 825.5]
    assert rows_of(
        arrears.aging_buckets(tables["loans"], tables["loan_history"], AS_OF)
    ) == [
        (1, "1-10", 1, 125.5),
        (2, "11-30", 1, 260),
        (3, "31-60", 1, 0),
        (4, "61-90", 1, 330),
        (5, "over 90", 1, 0),
    ]


def test_percentages_are_truncated(tables):
    assert series_to_pairs(payments.returned_percent(tables["payments"], AS_OF)) == [
        ("Percent of rejected", 46)
    ]
    assert series_to_pairs(arrears.charged_off_percent(tables["loans"], AS_OF)) == [
        ("Percent of Charged Off", 66)
    ]


def test_code_lists_can_be_overridden(tables):
    strict_vocabulary = replace(DEFAULT_VOCABULARY, charged_off=("Charged Off",))
    assert series_to_pairs(
        arrears.charged_off_percent(tables["loans"], AS_OF, terms=strict_vocabulary)
    ) == [("Percent of Charged Off", 33)]


def test_dashboard_payment_defaults_count_later_failures_once_per_status(tables):
    assert series_to_pairs(
        defaults.first_payment_default(tables["payments"], AS_OF)
    ) == [("FPD", 2)]
    assert series_to_pairs(
        defaults.later_payment_default(tables["payments"], 2, AS_OF)
    ) == [("SPD", 4)]
    assert series_to_pairs(
        defaults.later_payment_default(tables["payments"], 3, AS_OF)
    ) == [("TPD", 3)]
    assert rows_of(defaults.default_loan_detail(tables["payments"], AS_OF)) == [
        (1, at("2022-01-01"), 1, 0, 0),
        (2, at("2022-01-01"), 0, 2, 2),
        (3, at("2021-11-01"), 0, 0, 1),
        (4, at("2022-01-10"), 1, 0, 0),
        (5, at("2022-01-05"), 0, 2, 0),
    ]


def test_status_variants_count_as_one_status_after_normalization(spark):
    statuses = ["Checked", "CHECKED ", "Pending", "pending"]
    debits = [
        (1, f"2022-01-0{day}", 1, status)
        for day, status in enumerate(statuses, start=1)
    ]
    payments_df = make_df(
        spark, "payments", make_records("loan_id effective_at is_debit status", *debits)
    )
    assert series_to_pairs(defaults.later_payment_default(payments_df, 2, AS_OF)) == [
        ("SPD", 3)
    ]
    assert series_to_pairs(
        defaults.later_payment_default(
            DEFAULT_VOCABULARY.respell(payments_df), 2, AS_OF
        )
    ) == [("SPD", 1)]


def test_nth_payment_default_checks_only_the_nth_payment(tables):
    assert rows_of(defaults.nth_payment_default(tables["payments"], AS_OF)) == [
        (1, 4, 2),
        (2, 4, 1),
        (3, 3, 2),
    ]


def test_metric_is_consistent_between_single_date_and_date_range(tables):
    metric = customers.sign_up_metric(tables["borrowers"])
    dates = [date(2022, 3, day) for day in (2, 3, 4)]
    values_by_date = {
        row.as_of: row.value
        for row in metric.between(dates[0], dates[-1], days=90).collect()
    }
    assert (
        [values_by_date[day] for day in dates]
        == [metric.on(day, days=90).first().value for day in dates]
        == [2, 2, 2]
    )


def test_monthly_lookback_crosses_year_boundary(tables):
    monthly_df = customers.monthly_new_customers(
        tables["borrowers"], date(2022, 1, 1), months=2
    )
    assert rows_of(monthly_df) == [(date(2021, 11, 1), 0), (date(2021, 12, 1), 2)]
