import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import bitwise_not, col

from lendpulse.llm.importance import (
    NgramHasher,
    filter_sampled_documents,
    resample,
    run_importance_resampling,
)
from lendpulse.llm.radix_sort import with_radix_rank
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of, tiny_tasks, sorted_rows


def reference_importance_sample(
    rows, targets, percent=10, min_words=20, max_ngram=1, num_buckets=10_000
):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def hash_ngrams(text):
        words = tokenize(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, max_ngram + 1)
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    source_total = source_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    ratios = (
        (target_counts[n] + 1) * source_total / ((source_counts[n] + 1) * target_total)
        for n in range(num_buckets)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    scored = []
    for doc_id, text in rows:
        buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(buckets), weight, score, None, len(tokenize(text))])
    eligible = sorted(
        (row for row in scored if row[5] >= min_words),
        key=lambda row: (-row[3], row[0] is None, row[0]),
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return sorted_rows(scored)


@pytest.mark.parametrize(
    ("majors", "minors", "digit_bits"),
    [
        ([None, -3, 0, 0, 0, 4], range(-20, 20), 4),
        ([-(2**63), -1, 0, 2**63 - 1], [5], 22),
        ([7], [7], 12),
    ],
    ids=["digits across keys", "widest key", "all equal"],
)
def test_radix_rank_matches_stable_sort(spark, majors, minors, digit_bits):
    rng = random.Random(0)
    rows = [
        (rng.choice(majors), rng.choice(minors), position) for position in range(600)
    ]
    with tiny_tasks(spark):
        df = make_df(spark, "major bigint, minor int, place int", rows)
        ranked_df = with_radix_rank(
            df, [col("major"), bitwise_not("minor")], "rank", digit_bits
        )
    expected_order = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, -row[1])
    )
    assert rows_of(ranked_df) == sorted_rows(
        (*row, rank) for rank, row in enumerate(expected_order, 1)
    )


def test_resample_with_ngrams_matches_reference_on_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 9)) for _ in range(300)),
        generate_prose(rng, 450_000),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (20, texts[20]), (None, texts[21])]
    rows += [(n, "ba be") for n in range(400, 900)]
    targets = [None, "two words", generate_prose(rng, 500)]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    actual = rows_of(
        resample(
            docs,
            documents(spark, targets),
            90,
            2,
            features=NgramHasher(longest_run=3, buckets=97),
        )
    )
    assert actual == reference_importance_sample(rows, targets, 90, 2, 3, 97)
    assert (
        max(Counter(row[3] for row in actual if row[0] != 20 and row[4]).values()) > 1
    ), "some scores should tie"


@pytest.mark.parametrize(
    ("texts", "targets"), [([], ["a"]), (["a b", "b"], []), ([None, ""], [None])]
)
def test_empty_tables(spark, texts, targets):
    result_df = resample(
        documents(spark, texts),
        documents(spark, targets),
        50,
        1,
        features=NgramHasher(longest_run=2),
    )
    assert rows_of(result_df) == reference_importance_sample(
        [*enumerate(texts)], targets, 50, 1, 2
    )


@pytest.mark.parametrize("few", [True, False], ids=["broadcast ids", "screened ids"])
def test_filter_sampled_documents_preserves_columns_without_join_fanout(
    spark, monkeypatch, few
):
    monkeypatch.setattr("lendpulse.operators.joins.is_small", lambda _: few)
    docs = with_conflicting_columns(
        documents(spark, ["a", "b", "b", None, "c", "d"], [1, 2, 2, 3, None, 5])
    )
    ranks_df = make_df(
        spark,
        "doc_id bigint, rank bigint",
        [(1, None), (2, 1), (2, 2), (3, 3), (None, 4), (5, None)],
    )
    sampled_df = filter_sampled_documents(docs, ranks_df)
    assert sampled_df.columns == docs.columns and rows_of(sampled_df) == rows_of(
        docs.filter("doc_id IN (2, 3)")
    )
    assert not filter_sampled_documents(docs, ranks_df.limit(0)).collect()


def test_sample_corpus_matches_reference(spark, sample_folder):
    rows = (
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    targets = [
        row.text
        for row in spark.read.parquet(f"{sample_folder}/benchmark.parquet").collect()
    ]
    assert rows_of(
        run_importance_resampling(spark, sample_folder)
    ) == reference_importance_sample(rows, targets)
