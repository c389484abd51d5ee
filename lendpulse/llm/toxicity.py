"""Detect toxic passages using only document-level labels.

Each word is scored by its log-odds of coming from a toxic document, minus a fixed penalty so that ordinary text has
negative drift. Passages are the maximal-scoring segments. In clean text, the number of segments reaching score s in
n words is approximately Poisson with mean `rate * n * exp(-decay * s)` (Karlin and Altschul, 1990), which gives each
passage its significance. The passages' `surprise` values are aggregated into the document's evidence score.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    exp,
    expm1,
    lit,
    log,
    log1p,
    rint,
    size,
    sqrt,
    transform,
    zeroifnull,
)

from lendpulse.llm.batches import sanitize_text
from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.llm.learning import (
    sample_by_hash,
    fit_logistic,
    build_predictions,
    get_training_labels,
)
from lendpulse.llm.lexicon import MAX_IN_MEMORY_TERMS, SCORE_SCALE, Lexicon, fit_lexicon
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize

REJECT_THRESHOLD = 0.5
MAX_EXAMPLES = 100_000
# A passage is significant if its E-value (expected count in clean text of the document's length) is below this.
SIGNIFICANCE_LEVEL = 0.05

# Looser E-value cutoff for evidence: weak passages are inconclusive alone but informative in combination.
_MIN_EVIDENCE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the extreme-value distribution of its segment scores in clean text, and a logistic calibration.

    The methods take the `scan` column produced by `Lexicon.scanned`.
    """

    lexicon: Lexicon
    rate: float
    decay: float
    intercept: float = -1.0
    slope: float = 0.0

    def passages(
        self, scan: Column, significance: float = SIGNIFICANCE_LEVEL
    ) -> Column:
        """Return the significant segments, each with `surprise`, the negative log of its E-value."""
        log_baseline = log(self.rate * scan["words"])
        scored_segments = transform(
            scan["segments"],
            lambda segment: segment.withField(
                "surprise", self.decay * segment["score"] - log_baseline
            ),
        )
        return F.filter(
            scored_segments,
            lambda segment: segment["surprise"] >= -math.log(significance),
        )

    def evidence(self, scan: Column) -> Column:
        """Sum each passage's surprise in excess of the minimum that qualifies, and return the square root."""
        surprises = self.passages(scan, _MIN_EVIDENCE)["surprise"]
        min_surprise = -math.log(_MIN_EVIDENCE)
        return sqrt(
            aggregate(surprises, lit(0.0), lambda acc, x: acc + (x - min_surprise))
        )

    def score(self, scan: Column) -> Column:
        """Return the probability that the text is toxic. Text with no evidence scores below 0.5."""
        return 1 / (1 + exp(-self.intercept - self.slope * self.evidence(scan)))


def fit_toxicity(
    examples: DataFrame, max_in_memory_terms: int = MAX_IN_MEMORY_TERMS
) -> ToxicityModel:
    """Fit a model on deduplicated `(text, label)` rows, where 1 is toxic and 0 is clean. Other labels are ignored.

    Tasks hold at most `max_in_memory_terms` lexicon terms, which does not affect scores. Calibration scans each example
    with leave-one-out counts. Unless both labels are present, the model classifies nothing as toxic.
    """
    examples = examples.filter(col("label").isin(0, 1)).select(
        sanitize_text(), col("label").cast("int")
    )
    examples = materialize(examples.distinct())
    lexicon = fit_lexicon(examples, max_in_memory_terms)
    scans = union_by_name(
        lexicon.scanned(examples.filter(col("label") == label), left_out=label)
        for label in (0, 1)
    )
    scans = materialize(scans.select("row.label", "scan"))

    # Quantize scores to integers so that the total does not depend on summation order.
    scaled_score = aggregate(
        "scan.segments.score",
        lit(0.0),
        lambda acc, score: acc + rint(score * SCORE_SCALE),
    )
    totals = (
        zeroifnull(F.sum(column))
        for column in ("scan.words", size("scan.segments"), scaled_score)
    )
    n_words, n_segments, scaled_score = (
        scans.filter(col("label") == 0).agg(*totals).first()
    )
    model = ToxicityModel(
        lexicon,
        (n_segments + 1) / (n_words + 1),
        (n_segments + 1) / (scaled_score / SCORE_SCALE + 1),
    )

    # Log-scale binning limits the histogram to a few thousand bins.
    evidence_bin = expm1(F.round(log1p(model.evidence(col("scan"))), 2))
    bins = scans.groupBy(evidence_bin, "label").count().collect()
    evidence, labels, counts = np.array(sorted(bins), float).reshape(-1, 3).T
    if len(set(labels)) < 2:
        return model
    intercept, slope = fit_logistic(
        np.column_stack([np.ones(len(bins)), evidence]), labels, counts, ridge=0.1
    )
    return replace(
        model,
        intercept=min(float(intercept), model.intercept),
        slope=max(float(slope), 0.0),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return `build_predictions` output per document, with significant `passages` as `(start, end, score, surprise)`.

    Null or empty text has no passages and scores below 0.5. Each input row yields one output row, including duplicates
    and rows with a null id. Empty input yields no rows, and extra columns are ignored. Long texts are scanned whole,
    using a few dozen times their size in memory.
    """
    scans = model.lexicon.scanned(documents.select("doc_id", "text")).select(
        "row.doc_id", "scan"
    )
    scan = col("scan")
    return build_predictions(
        scans, model.score(scan), threshold, passages=model.passages(scan)
    )


def _fit_from_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> ToxicityModel:
    sampled_labels = broadcast(
        sample_by_hash(get_training_labels(labels, "toxic"), max_examples)
    )
    return fit_toxicity(
        documents.select("doc_id", "text").join(sampled_labels, "doc_id")
    )


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = REJECT_THRESHOLD,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train on up to `max_examples` labels and keep the rows that `score_toxicity` scores below `threshold`.

    Rows are unchanged. Null and empty texts are kept, duplicates are treated alike, and extra columns have no effect.
    """
    model = _fit_from_labels(documents, labels, max_examples)
    return (
        model.lexicon.scanned(documents)
        .filter(model.score(col("scan")) < threshold)
        .select("row.*")
    )


@corpus_job
def run_toxicity_scores(
    spark: SparkSession, folder: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train on up to `max_examples` labels and return each document's toxicity score and passages."""
    documents = read_table(spark, folder, "documents")
    return score_toxicity(
        documents,
        _fit_from_labels(documents, read_table(spark, folder, "labels"), max_examples),
    )
