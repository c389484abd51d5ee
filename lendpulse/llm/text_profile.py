"""Document-level statistics that distinguish prose from menus, spam and noise in any whitespace-delimited language."""

import string
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from lendpulse.llm.batches import (
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    map_text_batches,
    split_tokens,
)
from lendpulse.llm.ngrams import (
    WHITESPACE_BYTE_CLASSES,
    NGRAM_FEATURE_NAMES,
    NgramCounts,
)

_BYTE_GROUPS = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "controls": bytes([*range(9), *range(14, 32), 127]),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_GROUP_MATRIX = np.array(
    [[byte in group for group in _BYTE_GROUPS.values()] for byte in range(256)],
    np.float64,
)
_IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])
# Count repeats within segments of this many words, since nearly every word repeats in a book-length text.
_SEGMENT_WORDS = 128

STATISTICS = (
    *_BYTE_GROUPS,
    "byte_entropy",
    "log_word_length",
    "short_words",
    "long_words",
    "words_not_beginning_with_a_letter",
    "words_not_ending_in_a_letter",
    "words_equal_to_the_last",
    "repeated_words",
    "repeated_word_pairs",
    *NGRAM_FEATURE_NAMES,
)


def text_profile(ngrams: NgramCounts, text: Column | str = "text") -> Column:
    """Return an array of the word count followed by the `STATISTICS`. It is empty if the text is null or has no words.

    Fractions are square-root transformed so that rare and common features have similar variance.
    """
    return map_text_batches(partial(_compute_profiles, ngrams), "array<float>", text)


def _compute_profiles(ngrams: NgramCounts, texts: pa.Array) -> pa.Array:
    data, text_offsets = flatten_bytes(texts)
    sizes = np.diff(text_offsets)
    bins = np.repeat(np.arange(len(texts)) * 256, sizes) + data
    byte_freqs = (
        np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)
        / np.maximum(sizes, 1)[:, None]
    )

    words = split_tokens(texts, WHITESPACE_BYTE_CLASSES)
    text_indices = words.owners
    word_lengths = words.byte_ends - words.byte_starts
    encoded = words.strings.dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary) + 1
    prev_word_ids = np.roll(word_ids, 1)
    is_segment_start = (
        np.arange(len(word_ids)) - words.bounds[text_indices]
    ) % _SEGMENT_WORDS == 0
    prev_word_ids[is_segment_start] = vocab_size - 1
    segment_word_keys = np.cumsum(is_segment_start) * vocab_size + word_ids

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    def flag_duplicates(keys: np.ndarray) -> np.ndarray:
        # Keys are prefixed with the segment index, so sorting never moves a word into another text.
        return np.diff(np.sort(keys), prepend=-1) == 0

    word_flags = (
        word_lengths <= 3,
        word_lengths >= 20,
        ~_IS_LETTER[data[words.byte_starts]],
        ~_IS_LETTER[data[words.byte_ends - 1]],
        word_ids == prev_word_ids,
        flag_duplicates(segment_word_keys),
        flag_duplicates(segment_word_keys * vocab_size + prev_word_ids),
    )
    statistics = np.column_stack(
        [
            words.counts,
            np.sqrt(byte_freqs @ _BYTE_GROUP_MATRIX),
            -(byte_freqs * np.log(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
            np.log1p(mean_per_text(word_lengths)),
            *(np.sqrt(mean_per_text(flags)) for flags in word_flags),
            *ngrams.familiarity(texts, words, encoded),
        ]
    )
    has_words = words.counts > 0
    return to_list_array(
        sizes_to_offsets(has_words * statistics.shape[1]),
        statistics[has_words].astype(np.float32).ravel(),
    )
