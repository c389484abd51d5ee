import random
import re
import string
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import asc_nulls_last, avg, isnull

from lendpulse.llm.batches import sanitize_text
from lendpulse.llm.learning import sample_by_hash, get_training_labels
from lendpulse.llm.ngrams import NGRAM_FEATURE_NAMES, count_ngrams
from lendpulse.llm.quality import (
    Risk,
    acceptance,
    corpus_mean,
    drop_low_quality,
    fit_quality,
    compute_ridge_penalty,
    run_quality_scores,
    score_quality,
)
from lendpulse.llm.text_profile import STATISTICS, text_profile
from tests.llm.texts import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_labelled_corpus,
    make_labelled_tables,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(9)
    ngrams = count_ngrams(
        documents(spark, [generate_prose(rng, 150) for _ in range(400)]).select(
            sanitize_text()
        )
    )
    return lambda texts: documents(spark, texts).select(
        "doc_id", text_profile(ngrams).alias("profile")
    )


def collect_scores(model, profiles_df):
    return [
        score
        for _, score in sorted(
            profiles_df.select("doc_id", model.score("profile")).collect()
        )
    ]


def test_profile_matches_hand_computed_values(profiles):
    actual = dict(profiles(["ab", "ab ab ab C!", " ", None]).collect())
    ratios = dict(zip(STATISTICS, np.square(actual[1][1:]), strict=True))
    expected = {
        "capitals": 1 / 11,
        "words_equal_to_the_last": 0.5,
        "repeated_words": 0.5,
        "repeated_word_pairs": 0.25,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)
    assert actual[1][0] == 4 and actual[2] == actual[3] == []


def test_ngram_features_use_out_of_fold_counts(spark):
    variants = [f"aab aa{' ' * n}" for n in range(9)]
    train_text, other_fold_text = (
        next(text for text in variants if zlib.crc32(text.encode()) % 2 == fold)
        for fold in (0, 1)
    )
    query_text = next(
        text
        for text in (f"aab {letter}" for letter in "stuvwxyz")
        if zlib.crc32(text.encode()) % 2
    )
    profile = text_profile(
        count_ngrams(documents(spark, [train_text]).select(sanitize_text()))
    )
    actual = dict(
        documents(spark, [train_text, other_fold_text, query_text])
        .coalesce(1)
        .select("text", profile)
        .collect()
    )
    unseen_ratios = {
        text: np.square(values[-len(NGRAM_FEATURE_NAMES) :][1::2])
        for text, values in actual.items()
    }
    assert unseen_ratios[train_text] == pytest.approx([1, 1, 1]) and unseen_ratios[
        other_fold_text
    ][1:] == pytest.approx([0, 0])
    assert unseen_ratios[query_text] == pytest.approx([1 / 5, 1 / 2, 1 / 2])


def test_distributed_risk_and_gradient_match_numpy_and_fit_minimizes_risk(profiles):
    corpus = generate_labelled_corpus(900)
    unlabelled_df = profiles([text for text, _, _ in corpus[:600]])
    positive_df = profiles([text for text, quality, _ in corpus[600:] if quality])
    model = fit_quality(positive_df, unlabelled_df)
    positive_inputs, unlabelled_inputs = (
        model.yardstick.inputs(df.toArrow()[1].combine_chunks())
        for df in (positive_df, unlabelled_df)
    )
    ridge = compute_ridge_penalty(len(positive_inputs))

    def reference_risk(weights):
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-inputs @ weights)))
            for inputs in (positive_inputs, unlabelled_inputs)
        )
        return (
            model.prior * (1 - positive_mean)
            + max(unlabelled_mean - model.prior * positive_mean, 0)
            + ridge / 2 * weights @ weights
        )

    weights = np.random.default_rng(0).normal(0, 0.2, len(model.weights))
    (mean_acceptance,) = corpus_mean(
        unlabelled_df, model.yardstick, partial(acceptance, [weights])
    )
    risk = Risk(
        weights,
        model.prior,
        ridge,
        model.prior * acceptance([weights], positive_inputs)[0],
        mean_acceptance,
    )
    steps = np.eye(len(weights)) * 1e-6
    assert risk.value == pytest.approx(reference_risk(weights))
    numerical_gradient = [
        (reference_risk(weights + step) - reference_risk(weights - step)) / 2e-6
        for step in steps
    ]
    assert sum(risk.slopes) == pytest.approx(numerical_gradient, abs=1e-7)
    perturbed_weights = (
        model.weights + sign * 3e5 * step for step in steps for sign in (1, -1)
    )
    assert (
        reference_risk(model.weights)
        < min(map(reference_risk, perturbed_weights)) + 2e-4
    )


def test_rejects_random_letters_and_shuffled_words(spark):
    rng = random.Random(4)
    good_texts = [generate_prose(rng, rng.randint(60, 200)) for _ in range(1400)]
    noise_texts = [
        re.sub("[a-z]", lambda _: rng.choice(string.ascii_lowercase), text)
        for text in good_texts[:100]
    ]
    shuffled_texts = [
        " ".join(rng.sample(text.split(), len(text.split())))
        for text in good_texts[100:200]
    ]
    docs = documents(
        spark,
        [*good_texts, *noise_texts, *shuffled_texts, good_texts[0], None],
        [*range(1600), 0, None],
    )
    scored_df = score_quality(
        with_conflicting_columns(docs),
        make_df(spark, LABELS_SCHEMA, [(n, 1, 0) for n in range(0, 1400, 2)]),
    )
    duplicate_prediction, *predictions, null_id_prediction = (
        row.predicted for row in scored_df.orderBy(asc_nulls_last("doc_id")).collect()
    )
    assert (
        np.mean(predictions[:1400]) > 0.98
        and sum(predictions[1400:1500]) <= 2
        and sum(predictions[1500:]) <= 10
    )
    assert (duplicate_prediction, null_id_prediction, len(predictions)) == (
        predictions[0],
        0,
        1600,
    )


@pytest.mark.parametrize("bad_texts", [0, 200, 1200])
def test_recovers_prior_and_classes_without_negative_labels(profiles, bad_texts):
    corpus = generate_labelled_corpus(7000)
    positives, negatives = (
        [text for text, quality, _ in corpus if quality == label] for label in (1, 0)
    )
    unlabelled_df = profiles(positives[:800] + negatives[:bad_texts])
    model = fit_quality(profiles(positives[-400:]), unlabelled_df, max_examples=500)
    assert model.prior == pytest.approx(800 / (800 + bad_texts), abs=0.04)
    is_accepted = np.array(collect_scores(model, unlabelled_df)) >= 0.3
    assert (
        is_accepted[:800].mean() > 0.98 and is_accepted[800:].sum() <= 0.02 * bad_texts
    )


def test_filter_keeps_rows_unchanged_and_scores_full_text(spark):
    corpus = generate_labelled_corpus(600)
    rng = random.Random(1)
    docs, labels = make_labelled_tables(spark, corpus)
    trailing_spam_text = generate_prose(rng, 3000) + " >> BUY!!!" * 300_000
    clean_text = generate_prose(rng, 100)
    long_text = generate_prose(rng, 400_000)
    extra_docs = documents(
        spark,
        [None, "", trailing_spam_text, clean_text, clean_text, clean_text, long_text],
        [900, 901, 902, 903, 903, None, 904],
    )
    docs = with_conflicting_columns(docs.union(extra_docs))
    expected_ids = [
        903,
        904,
        *(n for n, (_, quality, _) in enumerate(corpus) if quality),
    ]
    assert rows_of(drop_low_quality(docs, labels)) == rows_of(
        docs.filter(docs.doc_id.isin(expected_ids) | isnull("doc_id"))
    )


def test_accepts_all_non_blank_texts_without_positive_examples(spark, profiles):
    profiles_df = profiles(EDGE_CASE_TEXTS)
    assert collect_scores(
        fit_quality(profiles_df.limit(0), profiles_df), profiles_df
    ) == [0.0] * 4 + [0.5] * (len(EDGE_CASE_TEXTS) - 4)
    assert all(
        0 <= score <= 1
        for score in collect_scores(
            fit_quality(profiles_df.filter("doc_id = 5"), profiles_df), profiles_df
        )
    )
    assert (
        drop_low_quality(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
        ).count()
        == 0
    )
    assert (
        score_quality(documents(spark, []), make_df(spark, LABELS_SCHEMA, [])).count()
        == 0
    )


def test_training_labels_exclude_invalid_and_held_out_rows(spark):
    rows = [(n, 1, 0) for n in range(50)] + [
        (None, 1, 0),
        (51, None, 0),
        (53, 7, 0),
        (1, 0, 0),
    ]
    training_labels = get_training_labels(
        make_df(spark, LABELS_SCHEMA, rows), "quality"
    )
    assert sorted(map(tuple, training_labels.collect())) == [
        (n, 1) for n in range(50) if zlib.crc32(str(n).encode()) % 5
    ]


def test_sample_by_hash_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        rows_of(sample_by_hash(spark.range(5000, numPartitions=num_partitions), 100))
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 100


def test_held_out_accuracy_on_sample_corpus(spark, large_folder):
    scored_df = run_quality_scores(spark, large_folder)
    held_out_df = scored_df.filter("held_out").join(
        spark.read.parquet(f"{large_folder}/labels.parquet"), "doc_id"
    )
    accuracy = dict(
        held_out_df.groupBy("quality")
        .agg(avg((held_out_df.predicted == held_out_df.quality).cast("int")))
        .collect()
    )
    assert min(accuracy[0], accuracy[1]) > 0.98
    assert (
        scored_df.count()
        == spark.read.parquet(f"{large_folder}/documents.parquet").count()
    )
