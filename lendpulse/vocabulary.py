"""Lender-specific code lists and the row predicates built from them.

Every job that depends on a code list takes a `terms` argument, so a lender with different codes only needs to
pass `dataclasses.replace(DEFAULT_VOCABULARY, ...)`. Codes are compared by exact string match unless the rows
are first normalized with `Vocabulary.respell`.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lendpulse.functions.text import normalize_spelling

# Default reporting date for the `run_*` functions, fixed so that their results are reproducible.
REPORTING_DATE = date(2022, 3, 3)

# Lookback windows for the arrears series, in days.
LOOKBACK_DAYS = (10, 30, 60, 90)


@dataclass(frozen=True)
class Vocabulary:
    """Code values as they appear in the source systems."""

    # Call center: loan sales campaigns, and accounts that belong to automated dialers rather than agents.
    loan_campaigns: tuple[str, ...] = ("LOANS<-", "LOANPredictive<-")
    collection_campaign: str = "COLLECT->"
    dialers: tuple[str, ...] = ("PowerDialer", "Predictive")
    answered: str = "ANSWERED"
    # Agent counters cover a 15-minute interval, so any larger value is an overrun.
    interval_seconds: int = 900

    # Loan statuses. A "Returned Item" loan counts as both outstanding and charged off.
    outstanding: tuple[str, ...] = (
        "New Loan",
        "Pending Collection",
        "Pending Paid Off",
        "Returned Item Pending Paid Off",
        "Returned Item",
    )
    charged_off: tuple[str, ...] = (
        "Returned Item",
        "Returned Item Paid Off",
        "Charged Off",
    )
    unrecovered: tuple[str, ...] = ("Charged Off", "Returned Item")
    delinquent: tuple[str, ...] = ("Pending Collection", "Returned Item")
    repaid: tuple[str, ...] = ("Paid Off", "Returned Item Paid Off")
    written_off: str = "Charged Off"

    # Payment statuses. "None" is a literal string sent by the bank, not a null.
    cleared: str = "Checked"
    returned: tuple[str, ...] = ("Rejected", "None")

    # Short code and name of each store on the dashboard. The leading space is part of the first store's name.
    stores: tuple[tuple[str, str], ...] = (
        ("st01", " ST01-LeadBuy-ELW"),
        ("st02", "ST02-Organic-ELW"),
    )

    @classmethod
    def configured(cls, settings: Mapping[str, Any]) -> "Vocabulary":
        """Build a vocabulary that overrides the defaults with JSON settings, converting lists to tuples."""

        def convert_lists_to_tuples(value: Any) -> Any:
            return (
                tuple(map(convert_lists_to_tuples, value))
                if isinstance(value, list)
                else value
            )

        return cls(
            **{name: convert_lists_to_tuples(value) for name, value in settings.items()}
        )

    def respell(self, df: DataFrame) -> DataFrame:
        """Normalize codes that differ only in case or trailing spaces, which many databases treat as equal."""
        loan_statuses = (
            *self.outstanding,
            *self.charged_off,
            *self.unrecovered,
            *self.delinquent,
            *self.repaid,
        )
        codes_by_column = {
            "status": (*loan_statuses, self.written_off, self.cleared, *self.returned),
            "store_name": [name for _, name in self.stores],
            "campaign": (*self.loan_campaigns, self.collection_campaign),
            "disposition": [self.answered],
            "peer_account": self.dialers,
            "agent": self.dialers,
        }
        return df.withColumns(
            {
                name: normalize_spelling(df[name], codes_by_column[name])
                for name in df.columns
                if name in codes_by_column
            }
        )

    def is_loan_call(self) -> Column:
        """Return whether the call belongs to a loan sales campaign."""
        return col("campaign").isin(*self.loan_campaigns)

    def is_agent_call(self) -> Column:
        """Return whether a human agent handled the call. A null account yields null, so filters drop the row."""
        return ~col("peer_account").isin(*self.dialers)

    def is_answered(self) -> Column:
        """Return whether the call was answered."""
        return col("disposition") == self.answered

    def is_outstanding(self) -> Column:
        """Return whether the loan is still outstanding."""
        return col("status").isin(*self.outstanding)

    def is_charged_off(self) -> Column:
        """Return whether the loan counts as charged off."""
        return col("status").isin(*self.charged_off)

    def is_cleared(self) -> Column:
        """Return whether the bank cleared the payment."""
        return col("status") == self.cleared

    def is_returned(self) -> Column:
        """Return whether the bank returned the payment."""
        return col("status").isin(*self.returned)

    def is_settled(self) -> Column:
        """Return whether the payment was either cleared or returned."""
        return col("status").isin(self.cleared, *self.returned)

    def is_failed(self) -> Column:
        """Return whether the payment has a non-null status other than cleared. Broader than returned; never null."""
        return col("status").isNotNull() & ~self.is_cleared()


DEFAULT_VOCABULARY = Vocabulary()
