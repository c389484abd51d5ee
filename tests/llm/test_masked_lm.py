import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lendpulse.llm.batches import sanitize_text
from lendpulse.llm.masked_lm import (
    fit_masked_model,
    run_pseudo_likelihood,
    score_corpus,
    score_documents,
)
from lendpulse.llm.token_lines import (
    UNKNOWN_ID,
    build_vocabulary,
    encode,
    iter_line_ids,
)
from lendpulse.llm.token_tree import PAD_ID, TokenTree
from lendpulse.llm.window_network import CONTEXT_RADIUS, NetworkShape, WindowNetwork
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import rows_of, tiny_tasks

# The weight tables are small enough that most tokens and internal nodes must share rows.
SMALL_CAPACITY_TREE = TokenTree(
    np.array([1, 2, 5, 37]),
    np.array([1, 90, 50, 37]),
    own_symbols=6,
    own_forks=4,
    shared_rows=3,
)


def reference_tokenize(text):
    return re.findall(r"[!-/:-@\[-`{-~]+|[^!-/:-@\[-`{-~\s]+", text or "", re.ASCII)


def reference_pseudo_log_likelihood(model, token_to_id, text):
    tree = model.shape.tree
    code_dim = model.shape.code
    parameters = model.parameters.astype(float)
    (
        embeddings,
        hidden_weights,
        hidden_bias,
        output_weights,
        output_bias,
        node_weights,
    ) = model.shape.unpack(parameters)[0]
    line = np.array(
        [PAD_ID] * CONTEXT_RADIUS
        + [token_to_id.get(token, UNKNOWN_ID) for token in reference_tokenize(text)]
        + [PAD_ID] * CONTEXT_RADIUS
    )
    total = 0.0
    for position in range(CONTEXT_RADIUS, len(line) - CONTEXT_RADIUS):
        context = np.delete(
            line[position - CONTEXT_RADIUS : position + CONTEXT_RADIUS + 1],
            CONTEXT_RADIUS,
        )
        hidden = np.maximum(
            embeddings[tree.symbols(context)].ravel() @ hidden_weights + hidden_bias[0],
            0,
        )
        outputs = hidden @ output_weights + output_bias[0]
        path = tree.paths(line[position : position + 1])
        total += outputs[code_dim + path.bands[0]] - np.log(
            np.exp(outputs[code_dim:]).sum()
        )
        total -= np.log1p(
            np.exp(-path.sides * (node_weights[path.forks] @ outputs[:code_dim]))
        ).sum()
    return pytest.approx(total, rel=1e-4, abs=1e-3), len(line) - 2 * CONTEXT_RADIUS


def generate_paired_word_text(rng, num_pairs):
    """Generate word pairs from a 1000-word vocabulary. Only right context predicts `openN`, and only left context `closeN`."""
    return " ".join(f"open{n} close{n}" for n in rng.choices(range(500), k=num_pairs))


def mean_log_probability(docs, model):
    return (
        score_documents(docs, model)
        .agg(F.sum("pseudo_log_likelihood") / F.sum("n_tokens"))
        .first()[0]
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return fit_masked_model(
        documents(
            spark,
            [*(generate_paired_word_text(rng, 300) for _ in range(900)), "x" * 3000],
        )
    )


@pytest.fixture
def network():
    shape = NetworkShape(SMALL_CAPACITY_TREE, embedding=2, hidden=5, code=4)
    return WindowNetwork(
        shape, np.random.default_rng(0).normal(0, 0.5, len(shape.initial(0)))
    )


def test_token_probabilities_sum_to_one_and_depend_on_context(network):
    def predict_probabilities(context):
        lines = (
            np.insert(context, CONTEXT_RADIUS, token)
            for token in range(1, SMALL_CAPACITY_TREE.sizes.sum() + 1)
        )
        return np.exp([network.log_probabilities(line)[0] for line in lines])

    probs_a = predict_probabilities([2, 3, 40, 0])
    probs_b = predict_probabilities([0, 4, 9, 5])
    assert (probs_a.sum(), probs_b.sum()) == pytest.approx((1, 1))
    assert np.abs(np.diff(probs_a / probs_b)).min() > 1e-6


def test_paths_match_leaf_to_root_traversal():
    tree = TokenTree(np.array([1, 3, 200_000, 70]), np.ones(4), own_forks=1 << 18)
    ids = np.array([1, 2, 4, 5, 131_071, 131_072, 200_004, 200_005, 200_074, 2])
    paths = tree.paths(ids)
    token_indices = paths.to_forks(np.arange(len(ids)))
    for i, token in enumerate(ids):
        band = next(band for band in range(4) if token <= tree.sizes[: band + 1].sum())
        band_offset = tree.sizes[:band].sum()
        node = tree.sizes[band] + token - 1 - band_offset
        expected_path = []
        while node > 1:
            expected_path.append(
                (tree.shared_rows + band_offset + node // 2, 1 if node % 2 else -1)
            )
            node //= 2
        assert paths.bands[i] == band
        assert [
            *zip(
                paths.forks[token_indices == i],
                paths.sides[token_indices == i],
                strict=True,
            )
        ] == expected_path
    assert (
        paths.to_tokens(paths.forks).tolist()
        == np.bincount(token_indices, paths.forks, len(ids)).tolist()
    )


def test_token_ids_of_every_width_round_trip_through_encoding(spark):
    words = [f"w{i}" for i in range(80_000)]
    texts_df = documents(spark, [" ".join(words)]).select("doc_id", sanitize_text())
    vocabulary = build_vocabulary(texts_df.select("text"))
    token_to_id = dict(vocabulary.table["token", "id"].collect())
    batches = (
        encode(texts_df, vocabulary, col("line"), 2, held_ids=70_000)
        .toArrow()
        .sort_by("line")
        .to_batches()
    )
    decoded_ids = np.concatenate(
        [
            line[CONTEXT_RADIUS:-CONTEXT_RADIUS]
            for batch in batches
            for line in iter_line_ids(batch)
        ]
    )
    assert decoded_ids[decoded_ids != PAD_ID].tolist() == [
        token_to_id[word] for word in words
    ]


@pytest.mark.parametrize(
    "length", [40, 512 + 2 * CONTEXT_RADIUS], ids=["one block", "two blocks"]
)
def test_gradient_matches_finite_differences(network, length):
    line = np.random.default_rng(1).integers(-5, 46, length).clip(PAD_ID)
    shape = network.shape

    def loss(step):
        return (
            -WindowNetwork(shape, network.parameters + step)
            .log_probabilities(line)
            .sum()
        )

    gradient = np.zeros_like(network.parameters)
    for layer, (rows, values) in zip(
        shape.unpack(gradient)[0], network.gradient(line), strict=True
    ):
        layer[rows] = values
    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(gradient)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_vocabulary_groups_all_tokens_into_frequency_bands(spark):
    texts = [
        generate_prose(random.Random(seed), 2000) for seed in range(5)
    ] + EDGE_CASE_TEXTS
    counts = Counter(token for text in texts for token in reference_tokenize(text))
    with tiny_tasks(spark):
        vocabulary = build_vocabulary(documents(spark, texts).select(sanitize_text()))
    rows = vocabulary.table.orderBy("id").collect()
    assert {row.token: row.uses for row in rows} == counts and [
        row.id for row in rows
    ] == [*range(2, len(rows) + 2)]
    for size, band_frequency in zip(
        vocabulary.tree.sizes[1:], vocabulary.tree.uses[1:], strict=True
    ):
        band, rows = rows[:size], rows[size:]
        assert band == sorted(band) and sum(row.uses for row in band) == band_frequency
        assert max(row.uses for row in band) < 1.5 * min(row.uses for row in band)
    assert not rows


def test_predicts_unseen_text_from_bidirectional_context(spark, model):
    rng = random.Random(1)
    words = generate_paired_word_text(rng, 300).split()
    texts = [
        " ".join(words),
        " ".join(rng.sample(words, len(words))),
        generate_paired_word_text(rng, 200_000),
    ]
    ordered_row, shuffled_row, long_row = (
        score_documents(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    # Unidirectional context could not achieve a perplexity below sqrt(500).
    assert (
        max(ordered_row.pseudo_perplexity, long_row.pseudo_perplexity) < 1.2
        and shuffled_row.pseudo_perplexity > 1000
    )
    assert long_row.n_tokens == 400_000


@pytest.mark.parametrize("held_ids", [0, 300, 1 << 16])
def test_scores_match_per_token_masking_for_any_task_vocabulary_size(
    spark, model, held_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_paired_word_text(random.Random(2), 2100) + " close1, open9!",
        "open7 " * 3000,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    token_to_id = dict(model.vocabulary.table["token", "id"].collect())
    rows = score_documents(docs, model, held_ids).orderBy("doc_id").collect()
    assert [row[2:] for row in rows] == [
        reference_pseudo_log_likelihood(model, token_to_id, text) for text in texts
    ]
    assert [row.pseudo_perplexity for row in rows[:4]] == [None] * 4


@pytest.mark.parametrize(
    "texts, ids",
    [([], []), ([None, ""], [1, 2]), (["a b", "a b", "a b"], [7, 7, None])],
)
def test_handles_tiny_corpora_duplicate_rows_and_null_ids(spark, texts, ids):
    docs = documents(spark, texts, ids)
    model = fit_masked_model(docs)
    for rows in map(rows_of, (score_documents(docs, model), score_corpus(model))):
        assert [row[0] for row in rows] == ids and all(
            np.isfinite(row[2]) for row in rows
        )


def test_model_beats_unigram_baseline_on_held_out_documents_for_any_partition_count(
    spark, large_folder
):
    docs = spark.read.parquet(f"{large_folder}/documents.parquet")
    model_2_parts, model_32_parts = (
        fit_masked_model(docs.filter("doc_id % 5 != 0").repartition(num_partitions))
        for num_partitions in (2, 32)
    )
    models = (
        model_2_parts,
        model_32_parts,
        replace(model_2_parts, parameters=model_2_parts.shape.initial(0)),
    )
    score_2_parts, score_32_parts, baseline_score = (
        mean_log_probability(docs.filter("doc_id % 5 = 0"), model) for model in models
    )
    # The two runs partition their lines differently, which alone changes the perplexity by a few percent.
    assert score_2_parts > baseline_score + 1 and abs(
        score_2_parts - score_32_parts
    ) < math.log(1.1)


def test_trains_on_and_scores_every_token_in_sample_corpus(spark, sample_folder):
    rows = spark.read.parquet(f"{sample_folder}/documents.parquet")[
        "doc_id", "text"
    ].collect()
    scored_df = run_pseudo_likelihood(spark, sample_folder).filter(
        "pseudo_log_likelihood < 0"
    )
    assert dict(scored_df["doc_id", "n_tokens"].collect()) == {
        doc_id: len(reference_tokenize(text)) for doc_id, text in rows
    }
