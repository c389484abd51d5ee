"""Predict first-payment default from features available at application time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log, trim, when

from lendpulse.functions.times import trailing_days, timestamp_ntz_literal
from lendpulse.models import risk
from lendpulse.operators.joins import lookup_join
from lendpulse.plans.defaults import first_debits
from lendpulse.session import materialize, resolve_output_folder
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary

_NUMERIC_FEATURES = (
    "relative_amount",
    "relative_income",
    "income_unknown",
    "is_renewal",
)
_CATEGORICAL_FEATURES = ("store", "pay_frequency")

# Dollar amounts used to impute missing values, and the threshold above which stated income is treated as annual.
_TYPICAL_AMOUNT = 800
_TYPICAL_INCOME = 3000
_YEARLY_INCOME_THRESHOLD = 18_000


def _log_ratio(value: Column, baseline: int) -> Column:
    return when(value > 0, log(value / baseline)).otherwise(0.0)


def build_application_features(loans: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Build features for every loan, including those with an unknown borrower or missing values."""
    loan_df = loans.select(
        "loan_id", "client_id", "store_name", "amount", "renews_loan_id"
    )
    stated_income = col("monthly_income").cast("double")
    income = when(stated_income > _YEARLY_INCOME_THRESHOLD, stated_income / 12).when(
        stated_income > 0, stated_income
    )
    return lookup_join(
        loan_df,
        borrowers.select("client_id", "monthly_income", "pay_frequency"),
        ["client_id"],
    ).select(
        "loan_id",
        _log_ratio(col("amount").cast("double"), _TYPICAL_AMOUNT).alias(
            "relative_amount"
        ),
        _log_ratio(income, _TYPICAL_INCOME).alias("relative_income"),
        income.isNull().cast("double").alias("income_unknown"),
        col("renews_loan_id").isNotNull().cast("double").alias("is_renewal"),
        trim("store_name").alias("store"),
        "pay_frequency",
    )


def backtest(
    loans: DataFrame,
    borrowers: DataFrame,
    payments: DataFrame,
    as_of: date,
    model_path: str,
    days: int = 90,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Train and save a model on loans first debited before the holdout period, and score those first debited in it."""
    holdout = trailing_days(as_of, days)
    dataset = materialize(
        build_application_features(loans, borrowers).join(
            first_debits(payments, terms), "loan_id"
        )
    )
    train_df = dataset.filter(
        col("first_debit_at") < timestamp_ntz_literal(holdout.start)
    )
    model = risk.train(
        train_df, "defaulted", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, model_path
    )
    scored = risk.score(model, dataset.filter(holdout.contains("first_debit_at")))
    return scored.select("loan_id", "defaulted", "probability")


def score_applications(
    loans: DataFrame, borrowers: DataFrame, model_path: str
) -> DataFrame:
    """Return `(loan_id, probability)` for each application, using the model saved by `backtest`."""
    scored = risk.score(
        risk.saved(loans.sparkSession, model_path),
        build_application_features(loans, borrowers),
    )
    return scored.select("loan_id", "probability")


def run_first_payment_default_model(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Train and save the first-payment default model, and score the loans first debited in the last 90 days."""
    tables = (load(spark, folder, name) for name in ("loans", "borrowers", "payments"))
    return backtest(
        *tables, as_of, resolve_output_folder(spark, output, "first-default-model")
    )
