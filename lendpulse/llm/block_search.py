"""Helpers shared by both searches. Queries are sent to the index in bounded batches, so the index is never moved."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
    zeroifnull,
)

from lendpulse.session import materialize, new_scratch_path

# Approximate number of values per index shard and per query batch.
BLOCK_VALUES = 1 << 21


def clean_vectors(df: DataFrame) -> DataFrame:
    """Return one `(vec_id, embedding)` row per id, dropping nulls and vectors with a null or non-finite component.

    Duplicate ids are resolved by keeping the lexicographically largest vector.
    """
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = df.filter(isnotnull("vec_id") & is_finite)
    return valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the `k` highest-scoring pairs for each query, breaking ties by smallest vector id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[top_indices],
            "vec_id": vec_ids[top_indices],
            "score": scores[top_indices],
        }
    )


def ranked(candidates: DataFrame, k: int) -> DataFrame:
    """Rank distinct `(query_id, vec_id, score)` rows and keep the top `k` per query. Tasks prune before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def get_top_k_thresholds(
    top_results: DataFrame, query_ids: np.ndarray, k: int, min_score: float | int
) -> np.ndarray:
    """Return the current `k`-th best score for each of the sorted `query_ids`, or `min_score` if it has fewer results."""
    ids, scores = (
        top_results.filter(col("rank") == k)
        .select("query_id", "score")
        .toArrow()
        .columns
    )
    thresholds = np.full(len(query_ids), min_score)
    thresholds[np.searchsorted(query_ids, ids.to_numpy())] = scores.to_numpy()
    return thresholds


def count_blocks(df: DataFrame, array_column: str, block_values: int) -> int:
    """Return the number of blocks needed to hold the values in `array_column`."""
    return (
        1 + df.agg(zeroifnull(F.sum(size(array_column) + 1))).first()[0] // block_values
    )


def search_in_batches(
    queries: DataFrame,
    array_column: str,
    search: Callable[[pa.Table], DataFrame],
    score_type: str,
    block_values: int,
) -> DataFrame:
    """Run `search` on each query batch, sorted by id, and return all `(query_id, rank, vec_id, score)` rows.

    Each batch holds about `block_values` values in `array_column`, which limits the data sent to tasks. Its results
    are written to storage before the next batch is collected.
    """
    spark = queries.sparkSession
    queries = materialize(queries)
    num_batches = count_blocks(queries, array_column, block_values)
    output_dir = new_scratch_path(spark, "found")
    batched_queries = queries.withColumn(
        "batch", pmod(xxhash64("vec_id"), lit(num_batches))
    )
    if num_batches > 1:
        batched_queries = materialize(batched_queries.repartition("batch"), "batch")
    output_paths = []
    for batch_id in range(num_batches):
        batch = batched_queries.filter(col("batch") == batch_id).toArrow()
        if batch.num_rows:
            output_paths.append(f"{output_dir}/{batch_id}")
            search(batch.sort_by("vec_id")).write.parquet(output_paths[-1])
    return spark.read.schema(
        f"query_id bigint, rank int, vec_id bigint, score {score_type}"
    ).parquet(*output_paths)
