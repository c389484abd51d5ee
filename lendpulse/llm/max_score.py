"""Exact top-k search over integer term weights using MaxScore (Turtle and Flood, 1995).

Each query term has an upper bound on its score contribution. The lowest-impact terms, whose bounds sum to less than
the k-th best score, are non-essential: they cannot put a row in the top k on their own. Only the essential terms'
posting lists are traversed. Non-essential lists are probed in descending bound order while a row can still qualify.

Posting lists are built once per shard and materialized. Each query batch first searches a few pilot shards, whose
k-th best scores become the initial thresholds for the remaining shards.
"""

import math
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_entries,
    map_from_entries,
    pmod,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from lendpulse.llm.batches import Batches, sizes_to_offsets
from lendpulse.llm.block_search import (
    BLOCK_VALUES,
    top_k_per_query,
    count_blocks,
    clean_vectors,
    ranked,
    search_in_batches,
    get_top_k_thresholds,
)
from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.session import materialize

_SCORE_LIMIT = 2**62
_SEEDS_PER_RESULT = 2
# Cap the sum of non-essential bounds at the k-th best score divided by this value. Using the full score would mean
# probing every row with a positive partial score, which costs more than traversing a few more lists.
_NON_ESSENTIAL_PARTS = 2
_SHARDS_PER_PILOT = 32
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


@dataclass
class Postings:
    """Inverted index for one shard. The sorted `rows` and their `weights` for `terms[n]` begin at `starts[n]`."""

    ids: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self.size = len(self.ids)
        self.keys = (
            np.repeat(np.arange(len(self.terms)) * self.size, np.diff(self.starts))
            + self.rows
        )
        self.extremes = np.stack(
            [
                ufunc.reduceat(self.weights, self.starts[:-1])
                for ufunc in (np.minimum, np.maximum)
            ]
        )

    @classmethod
    def of(cls, ids: np.ndarray, entries: pa.Array) -> "Postings":
        """Build an inverted index from one list of `(term, weight)` entries per id."""
        terms, weights = (column.to_numpy() for column in entries.flatten().flatten())
        term_order = np.argsort(terms, kind="stable")
        rows = np.repeat(np.arange(len(ids)), entries.value_lengths().to_numpy())
        terms, lengths = np.unique(terms, return_counts=True)
        return cls(
            ids, terms, sizes_to_offsets(lengths), rows[term_order], weights[term_order]
        )

    def probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up the rows' weights in the given posting lists by binary search, returning 0 for missing entries."""
        keys = list_ids * self.size + rows
        positions = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.weights[positions] * (self.keys[positions] == keys)

    def contenders(
        self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int = -_SCORE_LIMIT
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows and exact scores, including all that reach `floor` and the shard's `k`-th best score."""
        list_ids = np.searchsorted(self.terms, terms)
        is_indexed = np.searchsorted(self.terms, terms, "right") > list_ids
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        if (
            np.abs(self.extremes[:, list_ids] * weights.astype(float)).max(axis=0).sum()
            >= _SCORE_LIMIT
        ):
            raise OverflowError("the weights are too large for scores of 64 bits")
        # A missing term contributes 0 to a row's score, so upper bounds are never negative.
        upper_bounds = (self.extremes[:, list_ids] * weights).max(axis=0, initial=0)
        order = np.argsort(-upper_bounds, kind="stable")
        list_ids = list_ids[order]
        weights = weights[order]
        suffix_bounds = np.append(np.cumsum(upper_bounds[order][::-1])[::-1], 0)

        scores = np.zeros(self.size, np.int64)
        n_essential = last_update = 0
        for start, end, weight in zip(
            self.starts[list_ids], self.starts[list_ids + 1], weights, strict=True
        ):
            if suffix_bounds[n_essential] < floor // _NON_ESSENTIAL_PARTS:
                break
            np.add.at(scores, self.rows[start:end], weight * self.weights[start:end])
            n_essential += 1
            # Update the threshold whenever the remaining bound drops below a quarter of its value at the last update.
            if suffix_bounds[n_essential] < suffix_bounds[last_update] // 4:
                last_update = n_essential
                floor = max(
                    floor,
                    self._kth_best_of_leaders(
                        scores, list_ids[n_essential:], weights[n_essential:], k
                    ),
                )
        floor = max(
            floor,
            self._kth_best_of_leaders(
                scores, list_ids[n_essential:], weights[n_essential:], k
            ),
        )

        rows = np.flatnonzero(scores >= floor - suffix_bounds[n_essential])
        scores = scores[rows]
        for term_idx in range(n_essential, len(list_ids)):
            scores += weights[term_idx] * self.probe(list_ids[term_idx], rows)
            competitive = np.flatnonzero(scores >= floor - suffix_bounds[term_idx + 1])
            rows = rows[competitive]
            scores = scores[competitive]
        return rows, scores

    def _kth_best_of_leaders(
        self, scores: np.ndarray, list_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> int:
        """Return a lower bound on the `k`-th best score by fully scoring the rows with the highest partial scores."""
        n_seeds = _SEEDS_PER_RESULT * k
        if self.size < n_seeds:
            return -_SCORE_LIMIT
        top_rows = np.argpartition(scores, -n_seeds)[-n_seeds:]
        return np.sort(
            scores[top_rows] + weights @ self.probe(list_ids[:, None], top_rows)
        )[-k]


_POSTINGS_FIELDS = [field.name for field in fields(Postings)]


@dataclass(frozen=True)
class PostingIndex:
    """Materialized table with one row of `Postings` per `shard`. Shard ids range from 0 to `count - 1`."""

    shards: DataFrame
    count: int

    def save(self, path: str) -> None:
        """Write the index to the new directory `path` for reuse in later sessions."""
        self.shards.write.option("maxRecordsPerFile", 1).parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PostingIndex":
        """Load an index written by `save`."""
        shards = spark.read.parquet(path)
        return cls(shards, 1 + shards.agg(zeroifnull(F.max("shard"))).first()[0])


def _prepare_sparse_vectors(rows: DataFrame) -> DataFrame:
    entries = F.filter(
        map_entries(col("weights").cast("map<bigint, bigint>")),
        lambda entry: entry["value"] != 0,
    )
    valid_rows = rows.dropna(subset=["vec_id", "weights"])
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(entries).alias("entries")
    )


def build_postings(rows: DataFrame, block_values: int = BLOCK_VALUES) -> PostingIndex:
    """Build an inverted index from rows with a `vec_id` and `weights`, a map from integer terms to signed integers.

    Rows are hash-partitioned by id, so identical vectors cause no skew and each shard is a representative sample. Rows
    with a null id or map are dropped, and null weights count as 0. Rows are deduplicated by id, keeping the
    lexicographically greatest entry list. Other columns are ignored.
    """

    def build_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        postings = Postings.of(
            shard["vec_id"].to_numpy(), shard["entries"].combine_chunks()
        )
        return pa.table(
            {
                "shard": [*key],
                **{
                    name: [getattr(postings, name).tobytes()]
                    for name in _POSTINGS_FIELDS
                },
            }
        )

    rows = materialize(_prepare_sparse_vectors(rows))
    n_shards = max(
        count_blocks(rows, "entries", block_values),
        rows.sparkSession.sparkContext.defaultParallelism + 1,
    )
    partitioned = rows.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(n_shards))
    ).repartition(n_shards, "shard")
    shards = partitioned.groupBy("shard").applyInArrow(
        build_shard,
        ", ".join(["shard bigint", *(f"{n} binary" for n in _POSTINGS_FIELDS)]),
    )
    return PostingIndex(materialize(shards, maxRecordsPerFile="1"), n_shards)


def _search_shards(
    batch: pa.Table, floors: np.ndarray, k: int, shards: Batches
) -> Batches:
    for shard in (
        row for shard_batch in shards for row in shard_batch.to_struct_array()
    ):
        postings = Postings(
            *(np.frombuffer(shard[name].as_py(), np.int64) for name in _POSTINGS_FIELDS)
        )
        results = []
        for query_id, entries, floor in zip(
            batch["vec_id"].to_pylist(), batch["entries"], floors, strict=True
        ):
            # Request k + 1 results because the query may match its own row.
            rows, scores = postings.contenders(
                *(column.to_numpy() for column in entries.values.flatten()),
                k + 1,
                floor,
            )
            not_self = postings.ids[rows] != query_id
            results.append(
                top_k_per_query(
                    np.full(not_self.sum(), query_id),
                    postings.ids[rows[not_self]],
                    scores[not_self],
                    k,
                )
            )
        yield from pa.concat_tables(results).combine_chunks().to_batches()


def top_scores(
    index: PostingIndex, queries: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's top `k` inner products, breaking ties by smaller id.

    Queries are cleaned like the rows in `build_postings`. Every row except the one with the query's id is a candidate,
    even if its score is zero or negative. An empty index or query set yields no results. Weights that could overflow a
    64-bit score raise an error. The index is scanned once per query batch and never shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    is_pilot = col("shard") < math.ceil(index.count / _SHARDS_PER_PILOT)

    def search_batch(batch: pa.Table) -> DataFrame:
        def score_shards(shards: DataFrame, floors: np.ndarray) -> DataFrame:
            return shards.mapInArrow(
                partial(_search_shards, batch, floors, k), _RESULT_SCHEMA
            )

        pilot_results = materialize(
            ranked(
                score_shards(
                    index.shards.filter(is_pilot), np.full(len(batch), -_SCORE_LIMIT)
                ),
                k,
            )
        )
        floors = get_top_k_thresholds(
            pilot_results, batch["vec_id"].to_numpy(), k, -_SCORE_LIMIT
        )
        return ranked(
            score_shards(index.shards.filter(~is_pilot), floors).union(
                pilot_results.drop("rank")
            ),
            k,
        )

    return search_in_batches(
        _prepare_sparse_vectors(queries),
        "entries",
        search_batch,
        "bigint",
        block_values,
    )


def quantize_embeddings(embeddings: DataFrame, levels: int = 256) -> DataFrame:
    """Convert `clean_vectors` output to `(vec_id, weights)`, with one term per dimension weighted `floor(levels * x)`."""
    entries = transform(
        "embedding",
        lambda x, dimension: struct(dimension, F.floor(x.cast("double") * levels)),
    )
    return clean_vectors(embeddings).select(
        "vec_id", map_from_entries(entries).alias("weights")
    )


@corpus_job
def run_top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 inner product matches for each quantized embedding whose id is a multiple of 50."""
    vectors = quantize_embeddings(read_table(spark, folder, "embeddings"))
    return top_scores(
        build_postings(vectors), vectors.filter(col("vec_id") % 50 == 0), k=5
    )
