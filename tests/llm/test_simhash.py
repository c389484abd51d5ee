import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from lendpulse.llm.hamming_trie import build_hamming_edges, find_near_pairs
from lendpulse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    run_simhash_groups,
)
from lendpulse.operators import joins
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of, tiny_tasks


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def generate_clustered_fingerprints(seed):
    """Generate fingerprints from random walks of bit flips, with some walks sharing a long common prefix."""
    rng = random.Random(seed)
    fingerprints = {0, 2**63, 2**64 - 1}
    for walk in range(30):
        fingerprint = rng.getrandbits(10 if walk % 3 == 0 else 64)
        for _ in range(12):
            for _ in range(rng.randint(1, 4)):
                fingerprint ^= 1 << rng.randrange(10 if walk % 3 == 0 else 64)
            fingerprints.add(fingerprint)
    return sorted(fingerprints)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 6])
def test_trie_finds_each_near_pair_once(max_distance):
    fingerprints = generate_clustered_fingerprints(max_distance)
    chunks = find_near_pairs(np.array(fingerprints, np.uint64), max_distance)
    actual = sorted(
        tuple(sorted(fingerprints[i] for i in pair))
        for chunk in chunks
        for pair in chunk.T
    )
    assert actual == [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("subtree_size", [20, 10_000])
def test_hamming_edges_yield_same_components_as_all_near_pairs(spark, subtree_size):
    fingerprints = (
        np.array(generate_clustered_fingerprints(7), np.uint64).view(np.int64).tolist()
    )
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    edges = build_hamming_edges(
        make_df(spark, "fingerprint bigint", zip(fingerprints)), 2, subtree_size
    ).collect()
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints, near_pairs
    )


def test_groups_match_brute_force_pairwise_comparison(spark, tmp_path):
    rng = random.Random(0)
    words = generate_prose(rng, 1500).split(" ")
    edited_texts = []
    for _ in range(120):
        words[rng.randrange(len(words))] = "edit"
        edited_texts.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        *edited_texts,
        *["One and the same."] * 200,
        *(generate_prose(rng, 30) for _ in range(200)),
    ]
    texts.append(generate_prose(rng, 450_000))
    rng.shuffle(texts)
    with_conflicting_columns(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = list(map(plain_fingerprint, texts))
    near_pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_component_ids(range(len(texts)), near_pairs)
    assert any(
        (fingerprints[n] ^ fingerprints[component_id]).bit_count() > 2
        for n, component_id in component_ids.items()
    )
    with tiny_tasks(spark):
        actual = sorted(map(tuple, run_simhash_groups(spark, str(tmp_path)).collect()))
    assert actual == [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in component_ids.items()
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A  B c"),
        (3, None),
        (4, ""),
        (None, "alone"),
        (5, "same id"),
    ]
    ids, texts = zip(*rows, strict=True)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows_of(deduplicated_df.select("doc_id", "text")) == [
        (3, None),
        (5, "a b c"),
        (5, "same id"),
        (None, "alone"),
    ]
    groups_df = find_near_duplicate_groups(docs).select("doc_id", "component_id")
    assert rows_of(groups_df) == [
        (3, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (5, 5),
        (None, 5),
        (None, None),
    ]


@pytest.mark.parametrize("losers_are_few", [True, False])
def test_shuffles_only_duplicate_candidates(spark, monkeypatch, losers_are_few):
    monkeypatch.setattr(joins, "is_small", lambda df: losers_are_few)
    deduplicated_df = drop_near_duplicates(
        documents(spark, ["a b c", "A  B c", "other"])
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "hashpartitioning(unnamed" not in plan
        if losers_are_few
        else re.search(r"_word#.*LeftAnti", plan)
    )
    assert rows_of(deduplicated_df.select("doc_id")) == [(0,), (2,)]


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0
