"""Early payment defaults: loans that fail on their first debits.

A debit's position is the dense rank of its timestamp among all of the loan's debits, so the reporting period
filter must be applied after ranking. The dashboard's second and third payment defaults are broader than their
names suggest: any failure at or after that position counts, once per status. `nth_payment_default` counts
failures at the exact position only.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    dense_rank,
    element_at,
    explode,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from lendpulse.functions.times import trailing_days
from lendpulse.operators.calendars import aggregate_onto_grid, build_grid
from lendpulse.operators.rows import top_n_per_key, within
from lendpulse.plans.figures import Metric, Figures, hit_count, hit_count_if_any_case
from lendpulse.plans.payments import debits
from lendpulse.sources.named import load
from lendpulse.vocabulary import REPORTING_DATE, DEFAULT_VOCABULARY, Vocabulary

# The dashboard's payment default metrics, keyed by debit position.
PAYMENT_DEFAULT_METRICS = {
    1: Metric("fpd", "FPD", hit_count),
    2: Metric("spd", "SPD", hit_count_if_any_case),
    3: Metric("tpd", "TPD", hit_count_if_any_case),
}

_SALT_BUCKETS = 256


def first_debit_failed(terms: Vocabulary = DEFAULT_VOCABULARY) -> Column:
    """Return an aggregate that is true if any debit at the loan's earliest debit timestamp failed."""
    return F.min(when(terms.is_failed(), col("effective_at"))).eqNullSafe(
        F.min("effective_at")
    )


def first_debits(
    payments: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return `(loan_id, first_debit_at, defaulted)` for every loan with a debit."""
    return (
        debits(payments)
        .groupBy("loan_id")
        .agg(
            F.min("effective_at").alias("first_debit_at"),
            first_debit_failed(terms).alias("defaulted"),
        )
    )


def debit_outcomes(
    payments: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return `(loan_id, debit_at, defaulted)` for every debit."""
    return debits(payments).select(
        "loan_id",
        col("effective_at").alias("debit_at"),
        terms.is_failed().alias("defaulted"),
    )


def leading_debits(outcomes: DataFrame, max_position: int) -> DataFrame:
    """Reduce `debit_outcomes` to each loan's first `max_position` debit timestamps, ranked in column `n`.

    A timestamp is marked as defaulted if any of its debits failed.
    """
    outcomes_by_time = outcomes.groupBy("loan_id", "debit_at").agg(
        bool_or("defaulted").alias("defaulted")
    )
    return top_n_per_key(
        outcomes_by_time, ["loan_id"], "debit_at", max_position, rank="n"
    ).select("loan_id", "n", "debit_at", "defaulted")


def payment_default_metrics(
    payments: DataFrame,
    positions: Sequence[int] = (1, 2, 3),
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> Figures:
    """Build the payment default metrics for the given positions in a single scan. Cases retain `loan_id`.

    For position 1, all debits at a loan's earliest timestamp form one case. For later positions, each distinct
    status at or after that position is a case, dated by its first occurrence. A case is a hit if it failed.

    Only the first few timestamps per status can date a case, and they include the loan's earliest timestamps
    overall, so each task drops the rest before any shuffle. The remaining rows are filtered again and
    deduplicated within a fixed number of salt buckets. This bounds skew: even the largest loan sends at most
    three rows per status and salt bucket to a single task.
    """
    if not positions or not set(positions) <= PAYMENT_DEFAULT_METRICS.keys():
        raise ValueError(
            f"defaults are defined for positions {list(PAYMENT_DEFAULT_METRICS)}, got {list(positions)}"
        )
    salt = spark_partition_id() % _SALT_BUCKETS
    salted_debits = debits(payments).select(
        "loan_id", "status", "effective_at", salt.alias("lane")
    )
    local_rank = dense_rank().over(
        Window.partitionBy("loan_id", "status", "lane").orderBy("effective_at")
    )
    candidates = (
        salted_debits.withColumn("own", local_rank)
        .filter(col("own") <= max(positions))
        .distinct()
    )
    n, position = col("n"), col("position")
    cases = (
        candidates.withColumn(
            "position",
            dense_rank().over(Window.partitionBy("loan_id").orderBy("effective_at")),
        )
        .withColumn("n", explode(lit([*positions])))
        .filter((position == n) | ((n > 1) & (position > n)))
        .groupBy("loan_id", n, when(n > 1, col("status")).alias("case_status"))
        .agg(F.min("effective_at").alias("at"), bool_or(terms.is_failed()).alias("hit"))
        .withColumn(
            "metric",
            element_at(
                lit([metric.metric for metric in PAYMENT_DEFAULT_METRICS.values()]), n
            ),
        )
    )
    return Figures(
        [PAYMENT_DEFAULT_METRICS[debit_position] for debit_position in positions], cases
    )


def first_payment_default(
    payments: DataFrame,
    as_of: date,
    days: int = 90,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Count loans whose first debit fell in the period and failed, as a single-point series. No ranking is needed."""
    metric = PAYMENT_DEFAULT_METRICS[1].over(
        first_debits(payments, terms), "first_debit_at", col("defaulted")
    )
    return metric.on(as_of, days).drop("metric")


def later_payment_default(
    payments: DataFrame,
    position: int,
    as_of: date,
    days: int = 90,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return the period's metric for position 2 or 3 as a single-point series. See `payment_default_metrics`."""
    return (
        payment_default_metrics(payments, [position], terms)
        .on(as_of, days)
        .drop("metric")
    )


def nth_payment_default(
    payments: DataFrame,
    as_of: date,
    days: int = 90,
    max_position: int = 3,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Count loans whose nth debit fell in the period, and those where it failed, for each n up to `max_position`."""
    due_debits = within(
        leading_debits(debit_outcomes(payments, terms), max_position),
        "debit_at",
        trailing_days(as_of, days),
    )
    position_grid = build_grid(payments.sparkSession, n=range(1, max_position + 1))
    return aggregate_onto_grid(
        position_grid,
        due_debits,
        loans_due=count("loan_id"),
        loans_defaulted=count_if("defaulted"),
    )


def default_loan_detail(
    payments: DataFrame,
    as_of: date,
    days: int = 90,
    terms: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Return each loan's contribution to the three payment default metrics, excluding loans with none."""
    is_hit_in_period = col("hit") & trailing_days(as_of, days).contains("at")
    metric_names = [metric.metric for metric in PAYMENT_DEFAULT_METRICS.values()]
    count_exprs = (
        count_if(is_hit_in_period & (col("metric") == name)).alias(name)
        for name in metric_names
    )
    cases = payment_default_metrics(payments, terms=terms).cases
    return (
        cases.groupBy("loan_id")
        .agg(F.min("at").alias("first_debit_at"), *count_exprs)
        .filter(greatest(*metric_names) > 0)
    )


def run_first_payment_default(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count loans whose first debit fell in the last 90 days and failed."""
    return first_payment_default(load(spark, data_dir, "payments"), as_of)


def run_second_payment_default(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count failures after a loan's first debit that first occurred in the last 90 days."""
    return later_payment_default(load(spark, data_dir, "payments"), 2, as_of)


def run_third_payment_default(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count failures after a loan's second debit that first occurred in the last 90 days."""
    return later_payment_default(load(spark, data_dir, "payments"), 3, as_of)


def run_nth_payment_default(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count loans that failed on exactly their first, second or third debit in the last 90 days."""
    return nth_payment_default(load(spark, data_dir, "payments"), as_of)


def run_default_loan_detail(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List the loans that contribute to the three payment default metrics."""
    return default_loan_detail(load(spark, data_dir, "payments"), as_of)
