import math
import random
import uuid

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from lendpulse.definitions import definition
from lendpulse.llm.max_score import (
    PostingIndex,
    Postings,
    build_postings,
    quantize_embeddings,
    run_top_inner_products,
    top_scores,
)
from lendpulse.llm.one_bit_codes import QueryBitPlanes, Quantizer, to_packed_words
from lendpulse.llm.one_bit_search import (
    CONFIDENCE,
    OneBitIndex,
    Visitors,
    build_index,
    nearest,
    run_nearest_neighbors,
)
from tests.llm.texts import EMBEDDINGS_SCHEMA, with_conflicting_columns
from tests.support import make_df, rows_of, sorted_rows

WEIGHTS_SCHEMA = "vec_id bigint, weights map<bigint, bigint>"
MAP_ENTRIES_TYPE = pa.list_(pa.struct({"key": pa.int64(), "value": pa.int64()}))
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [1.0, -math.inf]),
    (None, [9.0, 9.0]),
]
EDGE_CASE_VECTORS = [
    (0, [1.0, 0.5]),
    (1, [1.0, 0.5]),
    (1, [1.0, 0.5]),
    (2, [1.0, 0.5]),
    (3, [-1.0]),
    (4, [0.0, 0.0]),
]


def brute_force_top_k(vectors, query_ids, k):
    def inner_product(query_id, vec_id):
        return sum(
            weight * vectors[vec_id].get(term, 0)
            for term, weight in vectors[query_id].items()
        )

    return [
        (query_id, rank + 1, vec_id, -neg_score)
        for query_id in query_ids
        for rank, (neg_score, vec_id) in enumerate(
            sorted((-inner_product(query_id, n), n) for n in vectors if n != query_id)[
                :k
            ]
        )
    ]


@pytest.mark.parametrize(
    "terms, held, lowest", [(12, 12, -9), (60, 4, 1), (400, 2, -3)]
)
def test_top_scores_are_exact_for_dense_and_sparse_weights(spark, terms, held, lowest):
    rng = random.Random(terms)
    vectors = {
        n: {
            term: rng.randint(lowest, 9)
            for term in rng.sample(range(terms), rng.randint(0, held))
        }
        for n in range(400)
    }
    vectors |= dict.fromkeys(range(400, 600), vectors[7])
    vectors_df = spark.createDataFrame(list(vectors.items()), WEIGHTS_SCHEMA)
    result_df = top_scores(
        build_postings(vectors_df, 300),
        vectors_df.filter("vec_id % 7 = 0"),
        k=4,
        block_values=300,
    )
    assert rows_of(result_df) == sorted_rows(
        brute_force_top_k(vectors, range(0, 600, 7), 4)
    )


def test_frequent_low_weight_term_is_probed_for_few_rows(monkeypatch):
    entries = [[(0, 1), (1, 100 + n)] if n < 20 else [(0, 1)] for n in range(10_000)]
    postings = Postings.of(np.arange(10_000), pa.array(entries, MAP_ENTRIES_TYPE))
    probe_sizes = []
    original_probe = Postings.probe
    monkeypatch.setattr(
        Postings,
        "probe",
        lambda *args: probe_sizes.append(len(args[-1])) or original_probe(*args),
    )
    rows, scores = postings.contenders(np.array([0, 1]), np.array([1, 1]), 3)
    assert (rows.tolist(), scores.tolist()) == ([17, 18, 19], [118, 119, 120])
    assert 0 < sum(probe_sizes) < 30
    assert postings.contenders(np.array([0, 1]), np.array([1, 1]), 3, floor=120)[
        0
    ].tolist() == [19]


def test_raises_on_int64_score_overflow():
    postings = Postings.of(np.arange(1), pa.array([[(0, 2**40)]], MAP_ENTRIES_TYPE))
    with pytest.raises(OverflowError):
        postings.contenders(np.array([0]), np.array([2**40]), 1)


def test_exact_search_handles_edge_case_rows_in_saved_index(spark, tmp_path):
    vectors_df = quantize_embeddings(
        with_conflicting_columns(
            make_df(
                spark,
                EMBEDDINGS_SCHEMA,
                [*EDGE_CASE_VECTORS, (5, []), *INVALID_VECTORS],
            )
        ),
        levels=3,
    )
    build_postings(vectors_df).save(f"{tmp_path}/index")
    index = PostingIndex.load(spark, f"{tmp_path}/index")
    empty_index = build_postings(vectors_df.limit(0))
    result_df = top_scores(index, vectors_df.filter("vec_id % 10 = 0"), k=9)
    assert rows_of(result_df) == [
        (0, 1, 1, 10),
        (0, 2, 2, 10),
        (0, 3, 4, 0),
        (0, 4, 5, 0),
        (0, 5, 3, -9),
    ]
    assert (
        top_scores(empty_index, vectors_df, k=1).count()
        == top_scores(index, vectors_df.limit(0), k=1).count()
        == 0
    )


def test_exact_search_matches_sql_definition(spark, large_folder):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW embeddings AS FROM '{large_folder}/embeddings.parquet'"
    )
    expected = connection.sql(definition("top_inner_products")).fetchall()
    assert rows_of(run_top_inner_products(spark, large_folder)) == sorted_rows(expected)


def measure_shuffle_bytes(spark, job):
    """Run `job` and return the total shuffle write bytes of its stages, read from Spark's status store."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


@pytest.mark.parametrize("exact", [True, False])
def test_total_shuffle_across_query_batches_is_smaller_than_index(spark, exact):
    vectors = np.random.default_rng(0).normal(size=(20_000, 32)).astype(np.float32)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    )
    vectors_df, build, search = (
        (quantize_embeddings(vectors_df), build_postings, top_scores)
        if exact
        else (vectors_df, build_index, nearest)
    )
    index = build(vectors_df)
    queries_df = vectors_df.filter("vec_id < 8")
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: results.extend(search(index, queries_df, 3, block_values=70).collect()),
    )
    assert len(results) == 24 and 0 < shuffle_bytes < 0.15 * vectors.nbytes


def quantize_vectors(vectors, clusters):
    quantizer = Quantizer.fit(vectors, clusters, min_bits=256, seed=0)
    codes = pa.Table.from_struct_array(quantizer.encode(pa.array(list(vectors))))
    return quantizer, codes.append_column("key", [range(len(vectors))])


def test_packed_bit_estimates_are_unbiased_and_consistent_with_reported_error():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 48)) * rng.uniform(0.5, 2, (4000, 1))
    query = np.ones(48) / 48**0.5
    quantizer, codes = quantize_vectors(vectors, clusters=3)
    planes = quantizer.planes(query[None])
    residuals = vectors - quantizer.centers[codes["cluster"].to_numpy()]
    (sums,) = planes.signed_sums(
        np.array([0]), to_packed_words(codes["bits"].combine_chunks())
    )
    quantized_query = planes.low + planes.step * np.rint(
        (query @ quantizer.rotation - planes.low) / planes.step
    )
    assert sums == pytest.approx(
        np.sign(residuals @ quantizer.rotation) @ quantized_query[0]
    )
    normalized_errors = (sums * codes["scale"].to_numpy() - residuals @ query) / codes[
        "error"
    ].to_numpy()
    assert abs(normalized_errors.mean()) < 0.05 and 0.1 < normalized_errors.std() < 1.05


@pytest.mark.parametrize(
    ("apart", "most_estimated"), [(0, 1), (4, 0.3)], ids=["one cloud", "twenty clouds"]
)
def test_bounds_prune_most_rerank_candidates_and_skip_distant_clusters(
    monkeypatch, apart, most_estimated
):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(4000, 48))
        + apart * rng.normal(size=(20, 48))[rng.integers(0, 20, 4000)]
    )
    quantizer, codes = quantize_vectors(vectors, clusters=40)
    query_batch = Visitors.of(
        quantizer, pa.table({"vec_id": range(50), "embedding": list(vectors[:50])})
    )
    estimates = []
    original_signed_sums = QueryBitPlanes.signed_sums
    monkeypatch.setattr(
        QueryBitPlanes,
        "signed_sums",
        lambda *args: estimates.append(original_signed_sums(*args)) or estimates[-1],
    )
    scores = vectors[:50] @ vectors.T
    thresholds = np.sort(scores)[:, -10]
    candidates = pa.Table.from_batches(
        query_batch.chosen(
            thresholds, CONFIDENCE, codes.sort_by("cluster").to_batches()
        )
    )
    candidate_pairs = {
        (query, row["key"])
        for row in candidates.to_pylist()
        for query in row["queries"]
    }
    assert (
        len(candidate_pairs & {*zip(*np.nonzero(scores >= thresholds[:, None]))}) >= 490
        and len(candidate_pairs) < 0.05 * scores.size
    )
    assert sum(block.size for block in estimates) <= most_estimated * scores.size


def test_recall_against_brute_force(spark, large_folder):
    rows = (
        spark.read.parquet(f"{large_folder}/embeddings.parquet")
        .orderBy("vec_id")
        .collect()
    )
    ids = np.array([row.vec_id for row in rows])
    vectors = np.array([row.embedding for row in rows])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (ids[q], ids[n])
        for q in np.flatnonzero(ids % 20 == 0)
        for n in np.argsort(-scores[q])[:20]
    }
    results = (
        run_nearest_neighbors(spark, large_folder).orderBy("query_id", "rank").collect()
    )
    assert (
        len(ground_truth & {(row.query_id, row.vec_id) for row in results})
        >= 0.99 * len(ground_truth)
        == 0.99 * len(results)
    )
    exact_scores = [
        scores[tuple(np.searchsorted(ids, [row.query_id, row.vec_id]))]
        for row in results
    ]
    assert [row.score for row in results] == pytest.approx(exact_scores, abs=1e-14)
    assert results == sorted(
        results, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_approximate_search_handles_edge_case_rows_in_saved_index(spark, tmp_path):
    vectors_df = with_conflicting_columns(
        make_df(
            spark, EMBEDDINGS_SCHEMA, [*EDGE_CASE_VECTORS, (5, []), *INVALID_VECTORS]
        )
    )
    build_index(vectors_df).save(f"{tmp_path}/index")
    result_df = nearest(
        OneBitIndex.load(spark, f"{tmp_path}/index"),
        vectors_df.filter("vec_id IN (0, 4, 90, 92)"),
        k=9,
    )
    assert rows_of(result_df) == [(0, 1, 1, 1.25), (0, 2, 2, 1.25), (0, 3, 3, -1.0)]
    assert nearest(build_index(vectors_df.limit(0)), vectors_df, k=1).count() == 0


def test_breaks_ties_among_identical_vectors_by_smallest_id(spark):
    vectors_df = make_df(
        spark, EMBEDDINGS_SCHEMA, [(n, [0.1, 0.7, -0.3]) for n in range(900)]
    )
    result_df = nearest(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 400 = 1"),
        k=3,
        block_values=8,
    )
    assert sorted(row[:3] for row in result_df.collect())[:6] == [
        *[(1, 1, 0), (1, 2, 2), (1, 3, 3)],
        *[(401, 1, 0), (401, 2, 1), (401, 3, 2)],
    ]
