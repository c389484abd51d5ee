"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are reduced to hashed word n-gram counts. Each bucket gets the log-ratio of its target probability to its
source probability, and a document's weight is the mean log-ratio of its n-grams. Adding Gumbel noise and taking the
top scores gives a weighted sample without replacement. Log-ratios and scores are integers in thousandths of a nat, so
sums are exact and the scores can be radix-sorted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    conv,
    floor,
    isnotnull,
    lit,
    log,
    sha2,
    struct,
    substring,
    when,
)

from lendpulse.llm.batches import (
    Batches,
    build_byte_class_table,
    compute_checksums,
    map_text_batches,
    slice_batches,
    split_tokens,
    tree_sum,
    sanitize_text,
)
from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.llm.radix_sort import with_radix_rank
from lendpulse.operators.joins import among
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize

_LOG_WEIGHT_SCALE = 1000
_ALPHANUMERIC_BYTE_CLASSES = build_byte_class_table(
    "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())
)
_WEIGHT_SCHEMA = "struct<n_words: bigint, n_features: bigint, weight: bigint>"


@dataclass(frozen=True)
class NgramHasher:
    """Hashes space-joined n-grams of 1 to `longest_run` words into `buckets` using CRC-32.

    Text is tokenized on non-alphanumeric ASCII characters, and ASCII letters are lowercased.
    """

    longest_run: int = 1
    buckets: int = 10_000

    def counts(self, texts: DataFrame) -> np.ndarray:
        """Count the n-grams in each bucket across all texts, without truncation."""

        def count_buckets(batches: Batches) -> Iterator[np.ndarray]:
            for batch in slice_batches(batches):
                yield from (
                    np.bincount(bucket_ids, minlength=self.buckets)
                    for _, bucket_ids in self._runs(batch["text"])
                )

        return tree_sum(texts.select(sanitize_text()), count_buckets, self.buckets)

    def gains(self, documents: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's scaled, floored log-ratio of `target` to `documents` frequency, add-one smoothed."""
        source_counts = self.counts(documents) + 1
        target_counts = self.counts(target) + 1
        ratios = (
            target_counts * source_counts.sum() / (source_counts * target_counts.sum())
        )
        return np.array(
            [math.floor(_LOG_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios]
        )

    def weighed(self, log_ratios: np.ndarray, text: Column | str = "text") -> Column:
        """Return the struct `(n_words, n_features, weight)` for the full text. Texts without features get weight 0."""

        def compute_weights(texts: pa.Array) -> pa.Array:
            counts, total = [], np.zeros(len(texts), np.int64)
            for text_indices, bucket_ids in self._runs(texts):
                counts.append(np.bincount(text_indices, minlength=len(texts)))
                np.add.at(total, text_indices, log_ratios[bucket_ids])
            columns = [counts[0], sum(counts), total // np.maximum(sum(counts), 1)]
            return pa.StructArray.from_arrays(
                columns, ["n_words", "n_features", "weight"]
            )

        return map_text_batches(compute_weights, _WEIGHT_SCHEMA, text)

    def _runs(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the text index and bucket id of every n-gram."""
        words = split_tokens(pc.ascii_lower(texts), _ALPHANUMERIC_BYTE_CLASSES)
        text_indices = words.owners
        ngrams = words.strings
        space = pa.scalar(" ", pa.large_string())
        for offset in range(self.longest_run):
            if offset:
                ngrams = pc.binary_join_element_wise(
                    ngrams[:-1], words.strings[offset:], space
                )
            valid_starts = np.flatnonzero(
                text_indices[: len(ngrams)] == text_indices[offset:]
            )
            encoded = ngrams.dictionary_encode()
            yield text_indices[valid_starts], (
                compute_checksums(encoded.dictionary) % self.buckets
            )[encoded.indices.to_numpy()[valid_starts]]


def gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise derived only from `seed` and `doc_id`, so that sampling is reproducible."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_LOG_WEIGHT_SCALE * log(-log(uniform)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: float = 10,
    min_words: int = 20,
    seed: int = 2024,
    features: NgramHasher = NgramHasher(),
) -> DataFrame:
    """Return `(doc_id, n_features, weight, score, rank, n_words)` per document. `rank` is null unless sampled.

    Samples the top-scoring `percent` percent (rounded down) of documents with at least `min_words` words, breaking
    ties by ascending id. Text is never shuffled, and only the bucket counts are collected to the driver.

    Null or empty texts have no words. Duplicate rows are counted and sampled independently. A null id is hashed as an
    empty string for the noise and sorts last in ties. An empty `target` is treated as uniform, empty input returns no
    rows, and extra columns are ignored. Long texts are processed in full, using a few dozen times their size in memory.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"cannot draw {percent} percent")
    weight_struct = features.weighed(features.gains(documents, target))
    scored = documents.select(
        col("doc_id").cast("long"), weight_struct.alias("weighed")
    ).select("doc_id", "weighed.*")
    scored = materialize(scored.withColumn("score", col("weight") + gumbel_noise(seed)))

    eligible = scored.filter(col("n_words") >= min_words)
    sample_size = math.floor(Fraction(str(percent)) * eligible.count() / 100)
    ranked = with_radix_rank(eligible, [bitwise_not("score"), col("doc_id")], "rank")
    with_sample_rank = ranked.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    all_documents = union_by_name(
        [with_sample_rank, scored.filter(col("n_words") < min_words)]
    )
    return all_documents.select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words"
    )


def filter_sampled_documents(documents: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the full `documents` rows whose `doc_id` has a rank in `rankings`, the output of `resample`.

    Every row with a sampled id is returned once, and rows with a null id are excluded. Definite non-matches are
    filtered out at the scan. For a smaller sample, filter `rankings` by `rank` first instead of ranking again.
    """
    join_key = col("doc_id").cast("long").alias("key")
    sampled_ids = materialize(
        rankings.filter(isnotnull("rank")).select(join_key).distinct()
    )
    return among(
        documents.select(join_key, struct("*").alias("row")), sampled_ids, ["key"]
    ).select("row.*")


@corpus_job
def run_importance_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's similarity to the benchmark texts and rank the sampled 10%."""
    return resample(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
