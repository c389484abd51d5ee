"""Predict which debits the bank will return, based on each loan's debit history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from lendpulse.functions.times import day_of, seconds_between, trailing_days
from lendpulse.models import risk
from lendpulse.operators.timeline import (
    Timeline,
    apply_over_timeline,
    running_max,
    total,
)
from lendpulse.plans.payments import debits
from lendpulse.session import materialize, resolve_output_folder
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary

_CATEGORICAL_FEATURES = ("pay_method",)
_TYPICAL_DEBIT = 75
# Pseudocounts of returned and cleared debits, which give loans without history a prior.
_PRIOR_RETURNS, _PRIOR_CLEARINGS = 0.5, 2
# No ordinary loan has more debits than this. The cap keeps suspense accounts from becoming outliers.
_HISTORY_LENGTH_CAP = 50


def _with_prior_debit_stats(rows: DataFrame, timeline: Timeline) -> DataFrame:
    """Add a `past` struct summarizing the loan's settled debits with strictly earlier timestamps.

    A fee debited at the same timestamp as an installment would leak its label, so all debits that share a
    timestamp use the statistics computed for the first of them.
    """
    effective_at = col("effective_at")
    returned = col("returned")
    measures = {
        "returns": total(returned.cast("int")),
        "clearings": total((~returned).cast("int")),
        "returned_at": running_max(when(returned, effective_at)),
        "cleared_at": running_max(when(~returned, effective_at)),
    }
    running_stats = timeline.before(
        rows.distinct(), preceding_at=running_max(effective_at), **measures
    )
    stats_if_first = when(
        ~effective_at.eqNullSafe(col("preceding_at")), struct("effective_at", *measures)
    )
    forward_filled = timeline.before(running_stats, past=running_max(stats_if_first))
    return forward_filled.select(
        *rows.columns, coalesce(stats_if_first, "past").alias("past")
    )


def _numeric_features() -> dict[str, Column]:
    past = col("past")
    last_settled_at = greatest(past.returned_at, past.cleared_at)

    def log_days_since(timestamp: Column) -> Column:
        return log1p(seconds_between(timestamp, col("effective_at")) / 86_400)

    return {
        "return_odds": log1p(past.returns / _PRIOR_RETURNS)
        - log1p(past.clearings / _PRIOR_CLEARINGS),
        "experience": log1p(
            least(past.returns + past.clearings, lit(_HISTORY_LENGTH_CAP))
        ),
        "last_returned": past.returned_at == last_settled_at,
        "last_cleared": past.cleared_at == last_settled_at,
        "since_return": log_days_since(past.returned_at),
        "since_clearing": log_days_since(past.cleared_at),
        "relative_amount": log(col("amount") / _TYPICAL_DEBIT),
    }


def build_debit_features(
    payments: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Build features for each distinct debit, plus the `returned` label, which is null until the debit settles."""
    label = when(terms.is_settled(), terms.is_returned()).alias("returned")
    debit_df = debits(payments).select(
        "payment_id", "loan_id", "effective_at", "amount", "pay_method", label
    )
    with_history = apply_over_timeline(
        debit_df, ["loan_id"], ["effective_at", "payment_id"], _with_prior_debit_stats
    )
    features = {
        name: zeroifnull(feature.cast("double"))
        for name, feature in _numeric_features().items()
    }
    return with_history.withColumns(features).drop("past")


def backtest(
    payments: DataFrame,
    as_of: date,
    model_path: str,
    days: int = 30,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Train and save a model on settled debits, holding out the last `days` days, and score the holdout."""
    cutoff = trailing_days(as_of, days).start.date()
    day = day_of("effective_at")
    dataset = materialize(
        build_debit_features(
            payments.filter(terms.is_settled() & (day <= as_of)), terms
        )
    )
    model = risk.train(
        dataset.filter(day < cutoff),
        "returned",
        [*_numeric_features()],
        _CATEGORICAL_FEATURES,
        model_path,
    )
    return risk.score(model, dataset.filter(day >= cutoff)).select(
        "payment_id", "returned", "probability"
    )


def score_scheduled_debits(
    payments: DataFrame,
    as_of: date,
    model_path: str,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Predict the return `probability` of debits after `as_of`, using only outcomes up to that date.

    Uses the latest model at `model_path`. If none exists, one is trained on those outcomes and saved.
    """
    spark = payments.sparkSession
    is_future = day_of("effective_at") > as_of
    dataset = build_debit_features(
        payments.withColumn("status", when(~is_future, col("status"))), terms
    )
    if risk.model_exists(spark, model_path):
        model = risk.saved(spark, model_path)
    else:
        dataset = materialize(dataset)
        model = risk.train(
            dataset.dropna(subset=["returned"]),
            "returned",
            [*_numeric_features()],
            _CATEGORICAL_FEATURES,
            model_path,
        )
    scored = risk.score(model, dataset.filter(is_future))
    return scored.select(
        "payment_id", "loan_id", "effective_at", "amount", "probability"
    )


def run_payment_return_model(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Train and save the payment return model, and score the settled debits of the last 30 days."""
    return backtest(
        load(spark, folder, "payments"),
        as_of,
        resolve_output_folder(spark, output, "return-model"),
    )


def run_scheduled_debit_risk(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    output: str | None = None,
) -> DataFrame:
    """Score the debits scheduled after the reporting date, using the payment return model saved at `output`."""
    return score_scheduled_debits(
        load(spark, folder, "payments"),
        as_of,
        resolve_output_folder(spark, output, "return-model"),
    )
