"""A text quality classifier trained with positive-unlabelled (PU) learning, so it needs no negative examples.

The unlabelled texts are a mixture of positives (good) and negatives (bad). Given the class prior, the loss on negatives
is the loss on the mixture minus the prior times the loss on trusted texts. This estimate is unbiased, and is clamped
at zero because negative values would reward overfitting (Kiryo et al., 2017). The prior comes from best-bin estimation
(Garg et al., 2021).

Each text is read once and reduced to a compact profile of surface statistics and hashed n-gram features. Every training
step aggregates over all unlabelled profiles and uses second-order information, so about a dozen passes are enough.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, size, struct

from lendpulse.llm.batches import Batches, to_padded_matrix, tree_sum, sanitize_text
from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.llm.learning import (
    sample_by_hash,
    build_predictions,
    sigmoid,
    get_training_labels,
)
from lendpulse.llm.ngrams import count_ngrams
from lendpulse.llm.text_profile import STATISTICS, text_profile
from lendpulse.session import materialize

QUALITY_THRESHOLD = 0.3
MAX_EXAMPLES = 20_000

_MIN_SPREAD = 0.03
_SHORT_TEXT_WORDS = 20
_PRIOR_RISK = 0.1
_RANKING_PASSES = 4
_RISK_PASSES = 8
_STEP_SIZES = (1 / 16, 1 / 4, 1, 2, 4)

# Takes a function that returns a mean over one batch of inputs, and returns that mean over all unlabelled texts.
CorpusMean = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class FeatureScaler:
    """The center and spread of each statistic, fitted on the trusted texts."""

    center: np.ndarray
    spread: np.ndarray

    def inputs(self, profiles: pa.Array) -> np.ndarray:
        """Build the feature matrix: an intercept, then how far each statistic is above and below its normal range.

        Statistics computed from only a few words are noisy, so short texts get a wider range.
        """
        word_counts, statistics = np.hsplit(
            to_padded_matrix(profiles, 1 + len(STATISTICS)), [1]
        )
        z_scores = (
            (statistics - self.center)
            / self.spread
            * np.sqrt(word_counts / (word_counts + _SHORT_TEXT_WORDS))
        )
        excess = np.log1p(np.maximum(np.hstack([z_scores, -z_scores]) - 1, 0))
        return np.column_stack([np.ones(len(excess)), excess])


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `FeatureScaler.inputs`. `prior` is the estimated positive rate of the unlabelled texts."""

    yardstick: FeatureScaler
    weights: np.ndarray
    prior: float

    def score(self, profile: Column | str) -> Column:
        """Score a `text_profile` from 0 to 1, where higher is better. A text without words scores 0."""

        @arrow_udf("double")
        def score_batch(profiles: pa.Array) -> pa.Array:
            has_words = profiles.value_lengths().to_numpy() > 0
            return pa.array(
                sigmoid(self.yardstick.inputs(profiles) @ self.weights) * has_words
            )

        return score_batch(profile)


class Risk(NamedTuple):
    """The PU risk at `weights`, from the `acceptance` of the trusted (prior-weighted) and unlabelled texts."""

    weights: np.ndarray
    prior: float
    ridge: float
    good: np.ndarray
    mixed: np.ndarray

    @property
    def value(self) -> float:
        """The sum of the loss on positives, the loss on negatives (clamped at zero) and the ridge penalty."""
        negative_loss = max(self.mixed[0, 0] - self.good[0, 0], 0)
        return (
            self.prior
            - self.good[0, 0]
            + negative_loss
            + self.ridge / 2 * self.weights @ self.weights
        )

    @property
    def slopes(self) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of the loss on positives plus the ridge penalty, and the gradient of the loss on negatives."""
        return (
            self.ridge * self.weights - self.good[0, 1:],
            self.mixed[0, 1:] - self.good[0, 1:],
        )

    def step(self) -> np.ndarray:
        """Return the step that minimizes a quadratic approximation, with the loss on negatives clamped at zero."""
        hessian = (self.good + self.mixed)[1:, 1:] + self.ridge * np.eye(
            len(self.weights)
        )
        base_step, negative_step = (
            -np.linalg.solve(hessian, gradient) for gradient in self.slopes
        )
        remaining_loss = self.mixed[0, 0] - self.good[0, 0] + self.slopes[1] @ base_step
        return (
            base_step
            + np.clip(
                remaining_loss / max(-self.slopes[1] @ negative_step, 1e-30), 0, 1
            )
            * negative_step
        )


def compute_ridge_penalty(num_trusted: int) -> float:
    """Return the L2 penalty. Small trusted sets miss harmless variation, so they need stronger regularization."""
    return 5e-5 + 0.3 / num_trusted


def acceptance(candidates: Iterable[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Compute the mean of `[[score, score gradient], [score * inputs, Hessian]]` for each candidate weight vector.

    The score equals the sigmoid loss for a negative example. The bottom two blocks are the gradient and Hessian of the
    logistic loss, and that Hessian bounds the Hessian of the score.
    """

    def compute_moments(weights: np.ndarray) -> np.ndarray:
        scores = sigmoid(inputs @ weights)
        gradients = inputs.T * (scores * (1 - scores))
        return np.block(
            [
                [scores.sum(), gradients.sum(axis=1)],
                [(scores @ inputs)[:, None], gradients @ inputs],
            ]
        )

    return np.array([*map(compute_moments, candidates)]) / len(inputs)


def corpus_mean(
    profiles: DataFrame,
    yardstick: FeatureScaler,
    terms: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Average `terms` over all `profiles` in a single pass; see `CorpusMean`."""

    def sum_batches(batches: Batches) -> Iterator[np.ndarray]:
        return (
            np.append(terms(yardstick.inputs(batch["profile"])), 1) * batch.num_rows
            for batch in batches
        )

    shape = terms(np.ones((1, 1 + 2 * len(STATISTICS)))).shape
    sums = tree_sum(profiles.select("profile"), sum_batches, np.prod(shape) + 1)
    return (sums[:-1] / sums[-1]).reshape(shape)


def fit_quality(
    trusted: DataFrame, unlabelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a model by minimizing the non-negative PU risk. Both DataFrames need a `text_profile` column named `profile`.

    Uses at most `max_examples` trusted rows. Every step uses all unlabelled rows without collecting them to the driver.

    Profiles are deduplicated, and texts without words are excluded. If that leaves either DataFrame empty, there is
    nothing to train on, and every text with words scores 0.5.
    """
    trusted, unlabelled = (
        materialize(df.select("profile").distinct()).filter(size("profile") > 0)
        for df in (trusted, unlabelled)
    )
    positives = sample_by_hash(trusted, max_examples).toArrow()[0].combine_chunks()
    num_stats = len(STATISTICS)
    if not len(positives) or not (corpus_size := unlabelled.count()):
        return QualityModel(
            FeatureScaler(np.zeros(num_stats), np.ones(num_stats)),
            np.zeros(1 + 2 * num_stats),
            1.0,
        )
    trusted_stats = to_padded_matrix(positives, 1 + num_stats)[:, 1:]
    scaler = FeatureScaler(
        np.median(trusted_stats, axis=0),
        np.maximum(trusted_stats.std(axis=0), _MIN_SPREAD),
    )
    positives = scaler.inputs(positives)
    corpus_mean_fn = partial(corpus_mean, unlabelled, scaler)
    prior, initial_weights = _estimate_prior(positives, corpus_mean_fn, corpus_size)
    return QualityModel(
        scaler, _minimize_risk(positives, corpus_mean_fn, prior, initial_weights), prior
    )


def _estimate_prior(
    positives: np.ndarray, corpus_mean_fn: CorpusMean, corpus_size: int
) -> tuple[float, np.ndarray]:
    """Return the estimated class prior, and initial weights whose decision boundary is the threshold used for it.

    A ranker is trained on one of two folds of the trusted texts. Above a high enough score nearly all texts are
    positive, so the prior is the corpus's fraction above that threshold divided by the held-out fold's. The folds are
    then swapped, and the threshold is chosen to minimize the upper confidence bound of the pooled ratio.

    The ranker is also trained on the corpus, which biases each text's score down and can make a clean corpus appear to
    contain negatives. If this shifts the fraction by more than its standard error, leave-one-out scores are used.
    """
    folds = positives[::2], positives[1::2] if len(positives) > 1 else positives
    rankers, hessians = _fit_rankers(folds, corpus_mean_fn)
    holdout_scores = [
        holdout @ ranker for holdout, ranker in zip(folds[::-1], rankers, strict=True)
    ]
    thresholds = (
        np.array(
            [np.quantile(scores, np.linspace(0, 0.9, 181)) for scores in holdout_scores]
        )
        - 1e-9
    )

    def fraction_above(fold_scores: Iterable[np.ndarray]) -> np.ndarray:
        below = (
            np.searchsorted(np.sort(scores), cutoffs) / len(scores)
            for scores, cutoffs in zip(fold_scores, thresholds, strict=True)
        )
        return 1 - sum(below) / len(thresholds)

    def compute_in_sample_and_loo_fractions(inputs: np.ndarray) -> np.ndarray:
        scores = rankers @ inputs.T
        loo_correction = (
            sigmoid(scores)
            * (inputs @ np.linalg.inv(hessians) * inputs).sum(axis=2)
            / corpus_size
        )
        return np.array(
            [fraction_above(scores), fraction_above(scores + loo_correction)]
        )

    fractions = corpus_mean_fn(compute_in_sample_and_loo_fractions)
    trusted_fractions = fraction_above(holdout_scores)
    best_bins = np.argmin(
        (fractions + np.sqrt(2 * np.log(4 / _PRIOR_RISK) / len(folds[1])))
        / trusted_fractions,
        axis=1,
    )
    in_sample, leave_one_out = fractions[:, best_bins[0]]
    is_overfit = int(
        (leave_one_out - in_sample) ** 2 > in_sample * (1 - in_sample) / corpus_size
    )
    corpus_fractions = fractions[is_overfit]
    best_bin = best_bins[is_overfit]
    weights = rankers.mean(axis=0)
    weights[0] -= thresholds[:, best_bin].mean()
    return (
        min(float(corpus_fractions[best_bin] / trusted_fractions[best_bin]), 1.0),
        weights,
    )


def _fit_rankers(
    folds: tuple[np.ndarray, ...], corpus_mean_fn: CorpusMean
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per fold of trusted texts to separate it from the corpus, using Newton's method.

    Returns the weights and the Hessians from the last iteration.
    """
    rankers = np.zeros((len(folds), folds[0].shape[1]))
    for _ in range(_RANKING_PASSES):
        hessians = []
        for weights, fold, corpus_moments in zip(
            rankers, folds, corpus_mean_fn(partial(acceptance, rankers)), strict=True
        ):
            moments = acceptance([weights], fold)[0] + corpus_moments
            ridge = (1 + len(fold) ** 0.5) / len(fold)
            gradient = moments[1:, 0] - fold.mean(axis=0) + ridge * weights
            hessians.append(moments[1:, 1:] + ridge * np.eye(len(weights)))
            weights -= np.linalg.solve(hessians[-1], gradient)
    return rankers, np.array(hessians)


def _minimize_risk(
    positives: np.ndarray,
    corpus_mean_fn: CorpusMean,
    prior: float,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Minimize the risk with one line search per pass, stopping early when it improves by less than 0.1%."""

    def select_best(candidates: list[np.ndarray]) -> Risk:
        evaluated = zip(
            candidates,
            acceptance(candidates, positives),
            corpus_mean_fn(partial(acceptance, candidates)),
            strict=True,
        )
        risks = (
            Risk(
                weights,
                prior,
                compute_ridge_penalty(len(positives)),
                prior * trusted,
                unlabelled,
            )
            for weights, trusted, unlabelled in evaluated
        )
        return min(risks, key=lambda risk: risk.value)

    best = select_best([initial_weights * step_size for step_size in _STEP_SIZES])
    for _ in range(_RISK_PASSES):
        previous = best
        updated = select_best(
            [best.weights + step_size * best.step() for step_size in _STEP_SIZES]
        )
        best = min(previous, updated, key=lambda risk: risk.value)
        if best.value > 0.999 * previous.value:
            break
    return best.weights


def _profile_and_fit(
    documents: DataFrame, labels: DataFrame, max_examples: int, passthrough_col: Column
) -> tuple[QualityModel, DataFrame]:
    """Fit a model using training labels of 1 as positives, and return it with all profiles and `passthrough_col`."""
    positive_labels = sample_by_hash(
        get_training_labels(labels, "quality").filter(col("label") == 1), max_examples
    )
    trusted = documents.select("doc_id", sanitize_text()).join(
        broadcast(positive_labels), "doc_id", "left_semi"
    )
    trusted = materialize(trusted.select("text").distinct())
    profile = text_profile(count_ngrams(trusted)).alias("profile")
    profiles = materialize(documents.select(passthrough_col, profile))
    return fit_quality(trusted.select(profile), profiles, max_examples), profiles


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = QUALITY_THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return `build_predictions` output for each text plus the estimated `prior`, using up to `max_examples` positives.

    Labels of 0 and all held-out labels are ignored. A text that is null or has no words scores 0. Returns one row per
    input row, including duplicates and null ids. Empty input returns no rows, and other columns are ignored. Long
    texts are not truncated, and profiling one takes a few dozen times its size in memory.
    """
    model, profiles = _profile_and_fit(documents, labels, max_examples, col("doc_id"))
    return build_predictions(
        profiles, model.score("profile"), threshold, prior=lit(model.prior)
    )


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = QUALITY_THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the rows whose `score_quality` score is at least `threshold`, unchanged.

    Rows are materialized with their profiles to avoid profiling them again or shuffling them. Texts that are null or
    have no words are dropped. Duplicate rows are kept or dropped together, and other columns do not affect the result.
    """
    model, profiles = _profile_and_fit(
        documents, labels, max_examples, struct("*").alias("row")
    )
    return profiles.filter(model.score("profile") >= threshold).select("row.*")


@corpus_job
def run_quality_scores(
    spark: SparkSession, folder: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Compute the quality score of every document."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return score_quality(documents, labels, max_examples=max_examples)
