"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
    zeroifnull,
)

from lendpulse.llm.batches import (
    sizes_to_offsets,
    build_byte_class_table,
    flatten_bytes,
    map_text_batches,
    split_tokens,
)
from lendpulse.llm.corpus import corpus_job, read_table
from lendpulse.llm.hamming_trie import build_hamming_edges
from lendpulse.operators.graphs import connected_components
from lendpulse.operators.joins import among, apart_from, lookup_join
from lendpulse.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_WHITESPACE_BYTE_CLASSES = build_byte_class_table()
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint the full text as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Repeated shingles count each time, and a text
    shorter than one shingle is treated as a single shingle. A text that is null or has no words has fingerprint 0.
    """
    return map_text_batches(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint", text
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_tokens(pc.ascii_lower(texts), _WHITESPACE_BYTE_CLASSES)
    empty, space = pa.array(["", " "], pa.large_string())
    normalized, word_offsets = flatten_bytes(
        pc.binary_join_element_wise(words.strings, empty, space)
    )
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = (words.counts - widths + 1) * (widths > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = (
        np.arange(len(text_indices))
        + (words.bounds - sizes_to_offsets(shingle_counts))[text_indices]
    )
    spans = map(
        slice,
        memoryview(word_offsets[starts]),
        memoryview(word_offsets[starts + widths[text_indices]] - 1),
    )
    digests = map(
        xxhash.xxh64_intdigest,
        map(normalized.tobytes().__getitem__, spans),
        repeat(_SEED),
    )
    hashes = (
        np.fromiter(digests, "<u8", len(text_indices)).view(np.uint8).reshape(-1, 8)
    )

    histograms = (
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        for byte in hashes.T
    )
    bit_counts = np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _min_key_per_component(
    fingerprints: DataFrame, key: Column, max_distance: int
) -> DataFrame:
    """Return `(fingerprint, smallest)`, where `smallest` is the minimum `key` in the fingerprint's connected component.

    Rows are aggregated by fingerprint first, so identical fingerprints add no comparisons.
    """
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(key).alias("own"))
    )
    components = connected_components(build_hamming_edges(vertices, max_distance)).toDF(
        "fingerprint", "component"
    )
    connected = materialize(vertices.join(components, "fingerprint"))
    component_mins = connected.groupBy("component").agg(F.min("own").alias("smallest"))
    fingerprint_mins = lookup_join(connected, component_mins, ["component"]).select(
        "fingerprint", "smallest"
    )
    min_key = coalesce("smallest", "own").alias("smallest")
    return vertices.join(fingerprint_mins, "fingerprint", "left").select(
        "fingerprint", min_key
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)`, where `component_id` is the smallest id in the document's group.

    Fingerprints within Hamming distance `max_distance` are grouped transitively. Texts without words share fingerprint
    0 and are grouped like any others. Returns one row per input row, including duplicates. `component_id` is null only
    if every id in the group is null. Empty input returns no rows, and other columns are ignored. Long texts are not
    truncated, and fingerprinting one takes a few dozen times its size in memory.
    """
    fingerprints = materialize(
        documents.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    groups = lookup_join(
        fingerprints,
        _min_key_per_component(fingerprints, col("doc_id"), max_distance),
        ["fingerprint"],
    )
    return groups.select("doc_id", "fingerprint", col("smallest").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicate_groups` group: the one with the smallest id, nulls last.

    Ties are broken by text hash, and an arbitrary row is kept if both id and hash are equal.
    A text is shuffled only if it might be dropped.
    """
    dedup_keys = {
        "unnamed": isnull("doc_id"),
        "id": zeroifnull("doc_id"),
        "text_hash": xxhash64("text"),
    }
    key_cols = [column.alias(name) for name, column in dedup_keys.items()]
    fingerprints = materialize(
        documents.select(*key_cols, simhash("text", shingle_words).alias("fingerprint"))
    )
    canonical_keys = (
        _min_key_per_component(fingerprints, struct(*dedup_keys), max_distance)
        .select("smallest.*")
        .distinct()
    )
    key_counts = (
        fingerprints.groupBy(*dedup_keys)
        .count()
        .join(canonical_keys.withColumn("stays", lit(True)), [*dedup_keys], "left")
    )
    duplicate_keys = materialize(
        key_counts.filter(isnull("stays") | (col("count") > 1))
    )
    rows = documents.select(*key_cols, struct("*").alias("row"))
    repeated_canonical_keys = duplicate_keys.filter("stays")
    deduped = apart_from(rows, duplicate_keys, [*dedup_keys])
    if not repeated_canonical_keys.isEmpty():
        deduped = deduped.unionByName(
            among(rows, repeated_canonical_keys, [*dedup_keys]).dropDuplicates(
                [*dedup_keys]
            )
        )
    return deduped.select("row.*")


@corpus_job
def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and its fingerprint in hexadecimal."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
