"""Fit a word toxicity lexicon of any size and scan texts for their highest-scoring segments.

Each task keeps the most frequent terms in memory, plus a Bloom filter of the remaining overflow terms. Texts that may
contain an overflow term get its counts through a join. Every learned term is therefore used, and the in-memory limit
affects only how much data is shuffled.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    substring,
    zeroifnull,
)

from lendpulse.functions.json_values import with_pushdown_barrier
from lendpulse.llm.batches import (
    Batches,
    Tokens,
    build_byte_class_table,
    compute_checksums,
    flatten_bytes,
    to_list_array,
    map_text_batches,
    slice_batches,
    split_tokens,
)
from lendpulse.llm.segments import find_maximal_segments
from lendpulse.operators.joins import lookup_join
from lendpulse.session import materialize

MAX_IN_MEMORY_TERMS = 200_000
SCORE_SCALE = 1000
# Strength of the Dirichlet prior, as a pseudo-count of documents.
PRIOR_WEIGHT = 5
# Per-word penalty in nats. Words shared by a few toxic texts by chance stay below it, however often they are repeated.
WORD_COST = 2.0

# A stem is a word's prefix followed by a marker that cannot occur in a word.
_STEM_LETTERS, _STEM_MARK = 4, "*"
_MAX_IN_MEMORY_TERM_LENGTH = 64
_FILTER_WORDS = 1 << 20
_WORD_BYTE_CLASSES = build_byte_class_table(
    "".join(map(chr, range(33))) + string.punctuation
)
_SEGMENTS_SCHEMA = "struct<words: bigint, segments: array<struct<start: bigint, end: bigint, score: double>>>"


@dataclass(frozen=True)
class TermCounts:
    """In-memory `(term, toxic, texts)` rows: each term's document frequency in toxic and in all training texts.

    Stems use `base_rate` as their prior and words use their stem's rate, so unseen inflections are also scored.
    """

    base_rate: float
    rows: pa.Table

    def segments(
        self,
        texts: pa.Array,
        joined_counts: pa.Array | None = None,
        left_out: int | None = None,
    ) -> pa.Array:
        """Return each text's word count and maximal segments, with offsets in code points.

        `joined_counts` supplies additional term count rows per text. For leave-one-out scoring, one text with the
        label `left_out` is subtracted from all counts.
        """
        if joined_counts is not None:
            extra_rows = pa.Table.from_struct_array(joined_counts.flatten()).cast(
                self.rows.schema
            )
            return replace(
                self, rows=pa.concat_tables([self.rows, extra_rows])
            ).segments(texts, left_out=left_out)
        normalized, words = _words(texts)
        encoded = words.strings.dictionary_encode()
        toxic_rate = np.full(len(encoded.dictionary), self.base_rate)
        for terms in (_stem_words(encoded.dictionary), encoded.dictionary):
            toxic_rate = self._toxic_share(terms, toxic_rate, left_out)
        log_odds = np.log(
            toxic_rate / (1 - toxic_rate) * (1 - self.base_rate) / self.base_rate
        )
        scores = np.rint((log_odds - WORD_COST) * SCORE_SCALE).astype(np.int64)
        first_word, last_word, sums = find_maximal_segments(
            scores[encoded.indices.to_numpy()], words.bounds
        )

        data, text_offsets = flatten_bytes(normalized)
        list_offsets = np.searchsorted(first_word, words.bounds)
        text_byte_starts = np.repeat(text_offsets[:-1], np.diff(list_offsets))
        byte_offsets = np.stack(
            [
                text_byte_starts,
                words.byte_starts[first_word],
                words.byte_ends[last_word],
            ]
        )
        text_starts, *span = byte_offsets - np.searchsorted(
            np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
        )
        segments = pa.StructArray.from_arrays(
            [*(span - text_starts), sums / SCORE_SCALE], ["start", "end", "score"]
        )
        return pa.StructArray.from_arrays(
            [words.counts, to_list_array(list_offsets, segments)], ["words", "segments"]
        )

    def _toxic_share(
        self, terms: pa.Array, prior: np.ndarray, left_out: int | None
    ) -> np.ndarray:
        row_indices = (
            pc.index_in(terms, self.rows["term"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(row_indices >= 0)
        toxic_counts = self.rows["toxic"].to_numpy()[row_indices[matched]] - (
            left_out == 1
        )
        total_counts = self.rows["texts"].to_numpy()[row_indices[matched]] - (
            left_out is not None
        )
        toxic_rate = prior.copy()
        toxic_rate[matched] = (toxic_counts + PRIOR_WEIGHT * prior[matched]) / (
            total_counts + PRIOR_WEIGHT
        )
        return toxic_rate


@dataclass(frozen=True)
class Lexicon:
    """In-memory terms (`held`), overflow terms (`others`) and a single-hash Bloom filter of the latter (`marks`)."""

    held: TermCounts
    others: DataFrame
    marks: np.ndarray

    def scanned(self, df: DataFrame, left_out: int | None = None) -> DataFrame:
        """Return each input row as a `row` struct, with a `scan` struct of `(words, segments)` for its full `text`."""
        df = df.select(struct("*").alias("row"))
        find_segments = partial(self.held.segments, left_out=left_out)

        def scan_texts(subset: DataFrame, *extra_cols: str) -> DataFrame:
            return subset.select(
                "row",
                map_text_batches(
                    find_segments, _SEGMENTS_SCHEMA, "row.text", *extra_cols
                ).alias("scan"),
            )

        if not self.marks.any():
            return scan_texts(df)
        df = with_pushdown_barrier(
            df,
            terms=map_text_batches(
                partial(_find_candidate_terms, self.marks), "array<string>", "row.text"
            ),
        )
        candidates = materialize(
            df.filter(size("terms") > 0).withColumn(
                "number", monotonically_increasing_id()
            )
        )
        matches = lookup_join(
            candidates.select("number", explode("terms").alias("term")),
            self.others,
            ["term"],
            "inner",
        )
        counts_by_row = matches.groupBy("number").agg(
            collect_list(struct("term", "toxic", "texts")).alias("joined")
        )
        scanned_candidates = scan_texts(
            candidates.join(counts_by_row, "number", "left"), "joined"
        )
        return scan_texts(df.filter(size("terms") == 0)).union(scanned_candidates)


def fit_lexicon(
    examples: DataFrame, max_in_memory_terms: int = MAX_IN_MEMORY_TERMS
) -> Lexicon:
    """Fit a lexicon by counting all words and stems in distinct `(text, label)` rows.

    Keeps the terms that can raise a score above zero, plus all words with such a stem. Other terms are neutral.
    """
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "texts")]
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, toxic bigint, texts bigint"
    )
    counts = materialize(partial_counts.groupBy("term").agg(*sums))
    is_stem = col("term").endswith(_STEM_MARK)
    toxic_count, total_count = counts.filter(~is_stem).agg(*sums).first()
    base_rate = (toxic_count + 1) / (total_count + 2)

    # A word and its stem can each contribute half of the log-odds needed to exceed WORD_COST.
    min_odds = math.exp(WORD_COST / 2) * base_rate / (1 - base_rate)
    toxic_rate = (col("toxic") + PRIOR_WEIGHT * base_rate) / (
        col("texts") + PRIOR_WEIGHT
    )
    is_predictive = (toxic_rate > min_odds / (1 + min_odds)) & (col("toxic") > 1)
    stems = counts.filter(is_stem & is_predictive).select(col("term").alias("stem"))
    term_stem = concat(substring("term", 1, _STEM_LETTERS), lit(_STEM_MARK))
    with_stems = counts.join(stems, term_stem == col("stem"), "left")
    terms = materialize(
        with_stems.filter(is_predictive | isnotnull("stem")).drop("stem")
    )

    top_terms = (
        terms.filter(length("term") <= _MAX_IN_MEMORY_TERM_LENGTH)
        .orderBy(desc("texts"), "term")
        .limit(max_in_memory_terms)
    )
    in_memory = top_terms.toArrow()
    overflow = terms.join(broadcast(top_terms.select("term")), "term", "left_anti")
    return Lexicon(
        TermCounts(base_rate, in_memory),
        overflow,
        _build_bloom_filter(overflow, terms.count() - in_memory.num_rows),
    )


def _build_bloom_filter(terms: DataFrame, term_count: int) -> np.ndarray:
    """Build a single-hash Bloom filter, kept sparse to limit false positives since each text has hundreds of terms."""
    bitset = np.zeros(min(64 * term_count, _FILTER_WORDS), np.int64)
    if term_count:
        bit_index = crc32("term") % (64 * len(bitset))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        word_indices, word_masks = (
            terms.groupBy(shiftright(bit_index, 6)).agg(bit_or(mask)).toArrow().columns
        )
        bitset[word_indices.to_numpy()] = word_masks.to_numpy()
    return bitset


def _find_candidate_terms(marks: np.ndarray, texts: pa.Array) -> pa.Array:
    terms, text_indices, term_ids = _extract_distinct_terms(texts)
    bit_indices = compute_checksums(terms) % (64 * len(marks))
    is_candidate = (marks[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)[
        term_ids
    ]
    list_offsets = np.searchsorted(
        text_indices[is_candidate], np.arange(len(texts) + 1)
    )
    return to_list_array(
        list_offsets, terms.take(term_ids[is_candidate]).cast(pa.string())
    )


def _words(texts: pa.Array) -> tuple[pa.Array, Tokens]:
    """Return the lowercased texts, with code point offsets preserved, and their alphanumeric tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    return normalized, split_tokens(normalized, _WORD_BYTE_CLASSES)


def _stem_words(words: pa.Array) -> pa.Array:
    marker, separator = pa.array([_STEM_MARK, ""], words.type)
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, _STEM_LETTERS), marker, separator
    )


def _extract_distinct_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words and stems, and the deduplicated `(text index, term id)` pairs sorted by text."""
    _, words = _words(texts)
    encoded = words.strings.dictionary_encode()
    stems = _stem_words(encoded.dictionary).dictionary_encode()
    terms = pa.concat_arrays([encoded.dictionary, stems.dictionary])
    word_ids = encoded.indices.to_numpy()
    stem_ids = (stems.indices.to_numpy() + len(encoded.dictionary))[word_ids]
    pairs = np.sort(
        words.owners * len(terms) + np.stack([word_ids, stem_ids]), axis=None
    )
    return terms, *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(len(terms), 1))


def _split_by_label(batches: Batches) -> Iterator[tuple[int, pa.Array]]:
    for batch in batches:
        for label in (0, 1):
            yield from (
                (label, chunk["text"])
                for chunk in slice_batches(
                    [batch.filter(pc.equal(batch["label"], label))]
                )
            )


def _count_terms(batches: Batches) -> Batches:
    for label, texts in _split_by_label(batches):
        terms, _, term_ids = _extract_distinct_terms(texts)
        doc_freqs = np.bincount(term_ids, minlength=len(terms))
        yield pa.record_batch(
            {
                "term": terms.cast(pa.string()),
                "toxic": doc_freqs * label,
                "texts": doc_freqs,
            }
        )
