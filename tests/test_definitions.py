"""Tests for the reference SQL definitions that every exact report must match."""

import pytest

from lendpulse.cli import discover_reports
from lendpulse.definitions import definition

# Reports based on sketches or trained models are tested for accuracy rather than exact equality.
APPROXIMATE_REPORTS = {
    "agent_segments",
    "approx_balance_quantiles",
    "approx_contact_delay_quantiles",
    "approx_most_called_loans",
    "approx_returned_loans_by_horizon",
    "call_volume_forecast",
    "charge_off_probability",
    "first_payment_default_model",
    "payment_return_model",
    "scheduled_debit_risk",
}

REPORTS = discover_reports()


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_report"):
        definition("no_such_report")
