"""Features that score a text's spelling, vocabulary and word order against hashed n-gram counts of trusted texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendpulse.llm.batches import (
    Batches,
    Tokens,
    build_byte_class_table,
    compute_checksums,
    flatten_bytes,
    slice_batches,
    split_tokens,
    tree_sum,
)

# "joints" are word-boundary n-grams: the last two bytes of a word and the first byte of the next.
NGRAM_KINDS = ("byte_triples", "words", "joints")
NGRAM_FEATURE_NAMES = tuple(
    f"{metric}_{kind}" for kind in NGRAM_KINDS for metric in ("surprise_of", "unseen")
)
WHITESPACE_BYTE_CLASSES = build_byte_class_table()

_BUCKET_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FOLDS = 2


@dataclass(frozen=True)
class NgramCounts:
    """N-gram `counts` of trusted texts, indexed by kind, fold and hash bucket.

    Each text is assigned to one of two folds by checksum and scored against the other fold's counts. This prevents
    a trusted text's own n-grams from leaking into its score.
    """

    counts: np.ndarray

    def familiarity(
        self, texts: pa.Array, words: Tokens, encoded: pa.DictionaryArray
    ) -> Iterator[np.ndarray]:
        """Yield the `NGRAM_FEATURE_NAMES` columns: per kind, mean surprisal and square root of the unseen fraction."""
        for counts, (indices, offsets) in zip(
            self.counts[:, ::-1], _hash_ngrams(texts, words, encoded), strict=True
        ):
            smoothed = counts + np.float32(0.5)
            surprisal = np.log(smoothed.sum(axis=1, keepdims=True) / smoothed)
            # Pack both metrics into one complex number so they share a single lookup and sum.
            metrics = (
                (surprisal + np.complex64(1j) * (counts == 0)).ravel().take(indices)
            )
            means = np.zeros(len(texts), complex)
            non_empty = np.flatnonzero(np.diff(offsets))
            means[non_empty] = (
                np.add.reduceat(metrics, offsets[non_empty])
                / np.diff(offsets)[non_empty]
            )
            yield from (means.real, np.sqrt(means.imag))


def count_ngrams(texts: DataFrame) -> NgramCounts:
    """Count all n-grams in a `text` column produced by `sanitize_text`."""
    shape = (len(NGRAM_KINDS), _FOLDS, 1 << _BUCKET_BITS)

    def count_per_batch(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches):
            words = split_tokens(batch["text"], WHITESPACE_BYTE_CLASSES)
            hashed = _hash_ngrams(
                batch["text"], words, words.strings.dictionary_encode()
            )
            yield np.concatenate(
                [
                    np.bincount(indices, minlength=_FOLDS << _BUCKET_BITS)
                    for indices, _ in hashed
                ]
            )

    return NgramCounts(
        tree_sum(texts, count_per_batch, np.prod(shape), np.float32)
        .astype(np.float32)
        .reshape(shape)
    )


def _hash_ngrams(
    texts: pa.Array, words: Tokens, encoded: pa.DictionaryArray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind, yield every n-gram's flattened (fold, bucket) index and the offsets delimiting the texts."""
    data, text_offsets = flatten_bytes(texts)
    sizes = np.diff(text_offsets)
    fold_bits = (compute_checksums(texts) % _FOLDS << _BUCKET_BITS).astype(np.uint32)
    # One trigram ends at each byte, zero-padded at the start of its text.
    trigrams = data.astype(np.uint32)
    for lag in (1, 2):
        lagged = np.roll(data, lag).astype(np.uint32)
        for position in range(lag):
            lagged[text_offsets[:-1][sizes > position] + position] = 0
        trigrams |= np.left_shift(lagged, 8 * lag, out=lagged)

    prev_suffixes = np.roll(trigrams[words.byte_ends - 1] & 0xFFFF, 1)
    prev_suffixes[words.bounds[:-1][words.counts > 0]] = 0
    word_hashes = compute_checksums(encoded.dictionary).astype(np.uint32)[
        encoded.indices.to_numpy()
    ]
    boundary_ngrams = prev_suffixes << 8 | data[words.byte_starts]
    for codes, offsets in (
        (trigrams, text_offsets),
        (word_hashes, words.bounds),
        (boundary_ngrams, words.bounds),
    ):
        codes *= _HASH_MULTIPLIER
        codes >>= 32 - _BUCKET_BITS
        codes |= np.repeat(fold_bits, np.diff(offsets))
        yield codes, offsets
