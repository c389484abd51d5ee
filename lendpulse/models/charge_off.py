"""Long-run charge-off probability by loan status, modeled as an absorbing Markov chain."""

import pandas as pd
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, pmod, zeroifnull

from lendpulse.functions.numbers import sum_or_zero
from lendpulse.operators.rows import union_by_name
from lendpulse.plans.history import count_status_transitions
from lendpulse.session import materialize
from lendpulse.sources.named import load
from lendpulse.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_CONVERGENCE_TOLERANCE = 1e-12
_STATUSES_PER_TILE = 1024


def charge_off_probability(
    loan_history: DataFrame, terms: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return each status's count of outgoing `transitions` and its `probability` of eventual charge-off.

    Loans are assumed to follow the historical transition probabilities until charged off or repaid. Each iteration
    squares the transition matrix, doubling the number of steps covered, until the charge-off probabilities converge.
    A status that cannot reach charge-off never gets a matrix entry for it, so its probability is exactly 0.
    """
    transition_counts = materialize(count_status_transitions(loan_history))
    statuses = transition_counts.select(
        col("to_status").alias("from_status")
    ).distinct()
    outgoing_counts = transition_counts.groupBy("from_status").agg(
        F.sum("moves").alias("transitions")
    )
    transition_probs = (
        transition_counts.where(
            ~col("from_status").isin(terms.written_off, *terms.repaid)
        )
        .join(outgoing_counts, "from_status")
        .select(
            "from_status",
            "to_status",
            (col("moves") / col("transitions")).alias("chance"),
        )
    )
    self_loop = statuses.where(col("from_status") == terms.written_off).withColumns(
        {"to_status": col("from_status"), "chance": lit(1.0)}
    )
    is_charge_off = col("to_status") == terms.written_off
    steps = materialize(union_by_name([transition_probs, self_loop]))
    tiles = 1 + statuses.count() // _STATUSES_PER_TILE
    prev_mass, absorbed_mass = 0.0, 1.0
    while absorbed_mass - prev_mass > _CONVERGENCE_TOLERANCE * absorbed_mass:
        steps = materialize(_squared(steps, tiles))
        prev_mass = absorbed_mass
        absorbed_mass = steps.where(is_charge_off).agg(sum_or_zero("chance")).first()[0]
    return (
        statuses.join(outgoing_counts, "from_status", "left")
        .join(steps.where(is_charge_off), "from_status", "left")
        .select(
            col("from_status").alias("status"),
            zeroifnull("transitions").alias("transitions"),
            least(zeroifnull("chance"), lit(1.0)).alias("probability"),
        )
    )


def _squared(steps: DataFrame, tiles: int) -> DataFrame:
    """Square the transition matrix `steps` using block matrix multiplication.

    A self-join would pair every incoming transition of a high-degree status with every outgoing one. Instead,
    statuses are hash-partitioned into tiles, and each task multiplies two small matrices.
    """

    def multiply_tiles(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        left, right = (
            pdf.set_index(["from_status", "to_status"]).chance.unstack()
            for pdf in (left_pdf, right_pdf)
        )
        shared = left.columns.intersection(right.index)
        product = left[shared].fillna(0).to_numpy(float) @ right.loc[shared].fillna(
            0
        ).to_numpy(float)
        row_idx, col_idx = product.nonzero()
        status_pairs = {
            "from_status": left.index[row_idx],
            "to_status": right.columns[col_idx],
        }
        return pd.DataFrame({**status_pairs, "chance": product[row_idx, col_idx]})

    def group_by_tile(from_axis: str, to_axis: str, replicate: str) -> GroupedData:
        axis_cols = {from_axis: "from_status", to_axis: "to_status"}
        tiled = steps.withColumns(
            {
                axis: pmod(F.hash(status), lit(tiles))
                for axis, status in axis_cols.items()
            }
        )
        return tiled.withColumn(replicate, explode(lit([*range(tiles)]))).groupBy(
            "start", "between", "end"
        )

    lhs = group_by_tile("start", "between", replicate="end")
    rhs = group_by_tile("between", "end", replicate="start")
    products = lhs.cogroup(rhs).applyInPandas(multiply_tiles, steps.schema)
    return products.groupBy("from_status", "to_status").agg(
        F.sum("chance").alias("chance")
    )


def run_charge_off_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the probability of eventual charge-off for each loan status."""
    return charge_off_probability(load(spark, folder, "loan_history"))
