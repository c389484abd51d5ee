"""Approximate maximum inner product search over a materialized index of one-bit codes.

Each query batch scans the codes twice. The first pass estimates scores in each query's top clusters and reranks the
best candidates to get a threshold. The second probes every cluster that could still reach the threshold and selects the
codes whose upper confidence bound does. Both passes fetch only the candidate vectors for exact scoring.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    lit,
    size,
    xxhash64,
)

from lendpulse.llm.batches import Batches, to_list_array, to_padded_matrix
from lendpulse.llm.block_search import (
    BLOCK_VALUES,
    top_k_per_query,
    clean_vectors,
    ranked,
    search_in_batches,
    get_top_k_thresholds,
)
from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.llm.learning import sample_by_hash
from lendpulse.llm.one_bit_codes import (
    CODE_SCHEMA,
    VALUES_PER_CHUNK,
    QueryBitPlanes,
    Quantizer,
    normalize_rows,
    to_packed_words,
)
from lendpulse.operators.joins import screened
from lendpulse.operators.rows import top_n_per_key
from lendpulse.session import materialize

# Error decreases with the square root of the code length, so short vectors are rotated into at least this many dimensions.
MIN_BITS = 256
# Error bound in standard deviations. A neighbor exactly at the threshold is missed about 3% of the time.
CONFIDENCE = 1.9
# Maximum number of scalar values in the sample used to fit the centroids.
SAMPLE_VALUES = 1 << 22

_SAMPLED_PER_CLUSTER = 32
_CODES_PER_TASK = 1 << 19
_INITIAL_PROBE_FRACTION = 1 / 8
_SEEDS_PER_RESULT = 2
# Allows for floating-point rounding when a code's estimation error is zero.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OneBitIndex:
    """Materialized vector and code tables, with their quantizer and the number of codes per cluster.

    `vectors` has `(key, vec_id, embedding)` for every valid row. Identical vectors share a `key` and one row in `codes`.
    """

    vectors: DataFrame
    codes: DataFrame
    quantizer: Quantizer
    cluster_sizes: np.ndarray

    def save(self, path: str) -> None:
        """Write the index to the new directory `path` for later sessions. A partially written index cannot be loaded."""
        arrays = {**vars(self.quantizer), "cluster_sizes": self.cluster_sizes}
        metadata = pa.table({name: [array.tolist()] for name, array in arrays.items()})
        self.vectors.write.parquet(f"{path}/vectors")
        self.codes.write.parquet(f"{path}/codes")
        self.codes.sparkSession.createDataFrame(metadata).write.parquet(
            f"{path}/quantizer"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneBitIndex":
        """Load an index written by `save`."""
        vectors, codes, metadata = (
            spark.read.parquet(f"{path}/{name}")
            for name in ("vectors", "codes", "quantizer")
        )
        centroids, rotation, cluster_sizes = map(np.array, metadata.first())
        return cls(vectors, codes, Quantizer(centroids, rotation), cluster_sizes)


@dataclass(frozen=True)
class Visitors:
    """A query batch prepared for executor tasks. Queries are referenced by their index in the batch."""

    quantizer: Quantizer
    ids: np.ndarray
    queries: np.ndarray
    planes: QueryBitPlanes

    @classmethod
    def of(cls, quantizer: Quantizer, batch: pa.Table) -> "Visitors":
        """Build a query batch from `(vec_id, embedding)` rows."""
        queries = quantizer.vectors(batch["embedding"].combine_chunks())
        return cls(
            quantizer,
            batch["vec_id"].to_numpy(),
            queries,
            quantizer.planes(normalize_rows(queries)[0]),
        )

    def seeds(
        self, probe_thresholds: np.ndarray, n_seeds: int, codes: Batches
    ) -> Batches:
        """Yield `(query, key, shortfall)` for each query's top `n_seeds` estimates in a partition.

        Only clusters whose centroid score reaches the query's probe threshold are searched.
        """
        top_scores = np.full((len(self.ids), n_seeds), -np.inf)
        keys = np.zeros(top_scores.shape, np.int64)
        for run, centroid_scores in self._runs(codes):
            for chunk, estimates in self._estimates(
                run, centroid_scores, centroid_scores >= probe_thresholds
            ):
                scores = np.hstack([top_scores[chunk], estimates])
                top_idx = np.argpartition(scores, -n_seeds, axis=1)[:, -n_seeds:]
                prev_keys = np.take_along_axis(
                    keys[chunk], np.minimum(top_idx, n_seeds - 1), axis=1
                )
                keys[chunk] = np.where(
                    top_idx < n_seeds,
                    prev_keys,
                    run["key"].to_numpy()[np.maximum(top_idx - n_seeds, 0)],
                )
                top_scores[chunk] = np.take_along_axis(scores, top_idx, axis=1)
        valid = np.nonzero(top_scores > -np.inf)
        yield pa.record_batch(
            {
                "query": valid[0].astype(np.int32),
                "key": keys[valid],
                "shortfall": -top_scores[valid],
            }
        )

    def chosen(
        self, thresholds: np.ndarray, confidence: float, codes: Batches
    ) -> Batches:
        """Yield `(key, queries)` for each code whose upper bound reaches at least one query's threshold."""
        thresholds = thresholds / normalize_rows(self.queries)[1]
        for run, centroid_scores in self._runs(codes):
            scale, error, distance = (
                run[name].to_numpy() for name in ("scale", "error", "distance")
            )
            cutoffs = thresholds - _TOLERANCE * (
                np.abs(centroid_scores) + distance.max()
            )
            pairs = [(np.zeros(0, np.intp),) * 2]
            for chunk, upper_bounds in self._estimates(
                run, centroid_scores, centroid_scores + distance.max() >= cutoffs
            ):
                upper_bounds += confidence * np.hypot(
                    error, scale * self.planes.rounding[chunk]
                )
                query_idx, code_idx = np.nonzero(upper_bounds >= cutoffs[chunk, None])
                pairs.append((code_idx, chunk[query_idx]))
            code_idx, query_idx = map(np.concatenate, zip(*pairs, strict=True))
            order = np.argsort(code_idx, kind="stable")
            candidate_idx, starts = np.unique(code_idx[order], return_index=True)
            queries = to_list_array(
                np.append(starts, len(order)), query_idx[order].astype(np.int32)
            )
            yield pa.record_batch(
                {"key": run["key"].take(candidate_idx), "queries": queries}
            )

    def exact(self, thresholds: np.ndarray, k: int, candidates: Batches) -> Batches:
        """Yield each query's top `k` exact scores reaching its threshold, per batch of `(vec_id, embedding, queries)`."""
        for batch in candidates:
            vectors, ids = (
                self.quantizer.vectors(batch["embedding"]),
                batch["vec_id"].to_numpy(),
            )
            query_idx = batch["queries"].flatten().to_numpy()
            vector_idx = np.repeat(
                np.arange(len(ids)), batch["queries"].value_lengths().to_numpy()
            )
            chunks = np.array_split(
                np.arange(len(query_idx)),
                1 + len(query_idx) * vectors.shape[1] // VALUES_PER_CHUNK,
            )
            products = (
                np.einsum(
                    "ij,ij->i",
                    self.queries[query_idx[chunk]],
                    vectors[vector_idx[chunk]],
                )
                for chunk in chunks
            )
            scores = np.concatenate([*products])
            mask = (scores >= thresholds[query_idx]) & (
                self.ids[query_idx] != ids[vector_idx]
            )
            yield from top_k_per_query(
                self.ids[query_idx[mask]], ids[vector_idx[mask]], scores[mask], k
            ).to_batches()

    def _runs(self, codes: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield each contiguous run of same-cluster codes and the unit queries' inner products with its centroid."""
        unit_queries, _ = normalize_rows(self.queries)
        for batch in codes:
            clusters = batch["cluster"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(clusters, prepend=-1)), len(clusters)]
            ):
                yield batch.slice(
                    start, end - start
                ), unit_queries @ self.quantizer.centers[clusters[start]]

    def _estimates(
        self, run: pa.RecordBatch, centroid_scores: np.ndarray, probe_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of the query indices selected by `probe_mask`, with their unit-query estimates for the run."""
        words = to_packed_words(run["bits"])
        scale = run["scale"].to_numpy()
        query_idx = np.flatnonzero(probe_mask)
        chunk_size = 1 + VALUES_PER_CHUNK // len(run)
        for chunk in (
            query_idx[start : start + chunk_size]
            for start in range(0, len(query_idx), chunk_size)
        ):
            yield chunk, self.planes.signed_sums(
                chunk, words
            ) * scale + centroid_scores[chunk, None]


def _clean_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    return clean_vectors(embeddings.filter(exists("embedding", lambda x: x != 0)))


def build_index(
    embeddings: DataFrame, min_bits: int = MIN_BITS, seed: int = 0
) -> OneBitIndex:
    """Index all `(vec_id, embedding)` rows. Only centroid fitting uses a sample, capped by `SAMPLE_VALUES`.

    Zero vectors and rows rejected by `clean_vectors` are dropped. Shorter vectors are treated as zero-padded, and
    other columns are ignored.
    """
    vectors = materialize(
        _clean_nonzero_vectors(embeddings).select(
            xxhash64("embedding").alias("key"), "*"
        )
    )
    n_vectors, dim = vectors.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()
    n_clusters = 1 + min(
        math.isqrt(n_vectors) // 4, SAMPLE_VALUES // (_SAMPLED_PER_CLUSTER * dim)
    )
    sample = (
        sample_by_hash(vectors, n_clusters * _SAMPLED_PER_CLUSTER)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    quantizer = Quantizer.fit(to_padded_matrix(sample, dim), n_clusters, min_bits, seed)

    @arrow_udf(CODE_SCHEMA)
    def encode(embedding: pa.Array) -> pa.Array:
        return quantizer.encode(embedding)

    codes = (
        vectors.select("key", encode("embedding").alias("code"))
        .select("key", "code.*")
        .dropDuplicates(["key"])
    )
    n_partitions = max(
        n_vectors // _CODES_PER_TASK,
        embeddings.sparkSession.sparkContext.defaultParallelism,
    )
    codes = materialize(
        codes.repartitionByRange(n_partitions, "cluster", "key").sortWithinPartitions(
            "cluster"
        )
    )
    sizes = dict(codes.groupBy("cluster").count().collect())
    return OneBitIndex(
        vectors,
        codes,
        quantizer,
        np.array([sizes.get(n, 0) for n in range(len(quantizer.centers))]),
    )


def nearest(
    index: OneBitIndex,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for `k` approximate nearest neighbors per `(vec_id, embedding)` query.

    Scores are exact double-precision inner products, with ties broken by smaller id. The row with the query's own id
    is excluded, and a query gets fewer than `k` results only if there are too few rows. Queries are cleaned like
    indexed rows. The codes are scanned twice per query batch and never shuffled.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    quantizer = index.quantizer
    sizes = index.cluster_sizes
    n_seeds = _SEEDS_PER_RESULT * (k + 1)

    @arrow_udf("double")
    def get_probe_thresholds(embedding: pa.Array) -> pa.Array:
        unit_queries = normalize_rows(quantizer.vectors(embedding))[0]
        min_codes = max(_INITIAL_PROBE_FRACTION * sizes.sum(), n_seeds)
        return pa.array(
            [
                _compute_probe_threshold(quantizer.centers @ query, sizes, min_codes)
                for query in unit_queries
            ],
            pa.float64(),
        )

    def search_batch(batch: pa.Table) -> DataFrame:
        query_batch = Visitors.of(quantizer, batch)

        def rerank(candidates: DataFrame, thresholds: np.ndarray) -> DataFrame:
            candidates = materialize(candidates)
            # Among identical vectors, only the smallest ids can rank. Keep k + 1 because one may be the query itself.
            candidate_vectors = top_n_per_key(
                screened(index.vectors, candidates, ["key"])[0],
                ["key"],
                "vec_id",
                k + 1,
                "copy",
            )
            score_exact = partial(query_batch.exact, thresholds, k)
            return candidate_vectors.join(candidates, "key").mapInArrow(
                score_exact, "query_id bigint, vec_id bigint, score double"
            )

        find_seeds = partial(query_batch.seeds, batch["visit_from"].to_numpy(), n_seeds)
        estimates = index.codes.mapInArrow(
            find_seeds, "query int, key bigint, shortfall double"
        )
        seeds_by_key = top_n_per_key(
            estimates, ["query"], "shortfall", n_seeds, "rank"
        ).groupBy("key")
        seed_results = rerank(
            seeds_by_key.agg(collect_list("query").alias("queries")),
            np.full(len(batch), -np.inf),
        )
        seed_results = materialize(ranked(seed_results, k))
        thresholds = get_top_k_thresholds(seed_results, query_batch.ids, k, -np.inf)
        candidates = index.codes.mapInArrow(
            partial(query_batch.chosen, thresholds, confidence),
            "key bigint, queries array<int>",
        )
        return ranked(
            rerank(candidates, thresholds)
            .union(seed_results.drop("rank"))
            .dropDuplicates(["query_id", "vec_id"]),
            k,
        )

    # Truncate queries to the index dimension, since extra components would only be multiplied by zero.
    queries = _clean_nonzero_vectors(queries).withColumn(
        "embedding", F.slice("embedding", 1, len(quantizer.rotation))
    )
    queries = queries.withColumn("visit_from", get_probe_thresholds("embedding"))
    return search_in_batches(queries, "embedding", search_batch, "double", block_values)


def _compute_probe_threshold(
    centroid_scores: np.ndarray, cluster_sizes: np.ndarray, min_codes: float
) -> float:
    """Return the centroid score cutoff that selects enough top clusters to cover `min_codes` codes."""
    order = np.argsort(-centroid_scores)
    last = np.searchsorted(np.cumsum(cluster_sizes[order]), min_codes)
    return (
        centroid_scores[order[last]] - _TOLERANCE * np.abs(centroid_scores).max()
        if last < len(order)
        else -np.inf
    )


@corpus_job
def run_nearest_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbors of each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )
