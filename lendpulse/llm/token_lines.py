"""Encode a corpus as lines of token ids, using a vocabulary that covers every token in it.

Each task looks up the most frequent tokens in memory. The rest are resolved by a join with the vocabulary table, which
grows with the corpus. Texts are concatenated and split into short lines (sequence packing), so their lengths no longer
matter.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    first,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from lendpulse.llm.batches import (
    Batches,
    sizes_to_offsets,
    build_byte_class_table,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    slice_batches,
    split_tokens,
)
from lendpulse.llm.token_tree import PAD_ID, TokenTree
from lendpulse.llm.window_network import CONTEXT_RADIUS
from lendpulse.operators.joins import lookup_join
from lendpulse.operators.numbering import with_row_index
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize

# The id for out-of-vocabulary tokens. It has its own frequency band, with a count of one.
UNKNOWN_ID = PAD_ID + 1
MAX_IN_MEMORY_IDS = 1 << 18

# A line stores its ids as byte planes: low bytes, then middle bytes, then high bytes, which compress to almost nothing.
_BYTE_PLANE_SHIFTS = np.array([[0], [8], [16]])
_MAX_IN_MEMORY_TOKEN_LENGTH = 64
_BANDS_PER_OCTAVE = 2
_LINE_TOKENS = 2048
_PADDED_LINE_LENGTH = _LINE_TOKENS + 2 * CONTEXT_RADIUS
_WORD_PUNCT_BYTE_CLASSES = build_byte_class_table(marks=string.punctuation)
_PARTIAL_ENCODING_SCHEMA = (
    "texts array<struct<row: bigint, doc_id: bigint, start: bigint>>, ids binary, "
    "spots array<int>, unheld array<string>"
)


@dataclass(frozen=True)
class Vocabulary:
    """`table` has `(token, uses, id)` for every token in a corpus, and `tree` groups the ids into frequency bands."""

    table: DataFrame
    tree: TokenTree


def build_vocabulary(texts: DataFrame) -> Vocabulary:
    """Count the tokens in a DataFrame of `sanitize_text` output and assign each an id.

    A token is a run of ASCII punctuation, or a run of other characters excluding ASCII whitespace.
    """

    def count_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            tokens, counts = (
                split_tokens(batch["text"], _WORD_PUNCT_BYTE_CLASSES)
                .strings.value_counts()
                .flatten()
            )
            yield pa.record_batch({"token": tokens.cast(pa.string()), "uses": counts})

    token_counts = (
        texts.mapInArrow(count_tokens, "token string, uses bigint")
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
    )
    band = -floor(_BANDS_PER_OCTAVE * log2("uses"))
    table = with_row_index(token_counts, [band, "token"], "id").withColumn(
        "id", col("id") + (UNKNOWN_ID + 1)
    )
    band_stats = sorted(table.groupBy(band).agg(count("*"), F.sum("uses")).collect())
    return Vocabulary(
        table, TokenTree(*np.array([(1, 1), *(row[1:] for row in band_stats)]).T)
    )


def encode(
    texts: DataFrame,
    vocabulary: Vocabulary,
    group: Column,
    num_partitions: int,
    held_ids: int = MAX_IN_MEMORY_IDS,
) -> DataFrame:
    """Encode `(doc_id, text)` rows as `(group, line, texts, ids, joined)`, to be read with `iter_line_ids`.

    The `texts` column holds the offset of each row's tokens in the line. `group` is an expression over the unique id
    `line`, and the output is partitioned by it into `num_partitions` partitions. `held_ids` limits the in-memory lookup
    and does not affect the resulting ids.
    """
    is_in_memory = (col("id") < min(held_ids, MAX_IN_MEMORY_IDS)) & (
        octet_length("token") <= _MAX_IN_MEMORY_TOKEN_LENGTH
    )
    in_memory_vocab = (
        vocabulary.table.filter(is_in_memory).select("token", "id").toArrow()
    )
    tokens = in_memory_vocab["token"].combine_chunks().cast(pa.large_string())
    ids = np.append(in_memory_vocab["id"].to_numpy(), UNKNOWN_ID).astype(np.int32)

    def encode_batches(batches: Batches) -> Batches:
        return (
            _partially_encode_batch(batch, tokens, ids)
            for batch in slice_batches(batches)
        )

    partial_lines = texts.withColumn("row", monotonically_increasing_id()).mapInArrow(
        encode_batches, _PARTIAL_ENCODING_SCHEMA
    )
    keys = {
        "line": monotonically_increasing_id(),
        "unheld": transform("unheld", lambda token: xxhash64(token)),
    }
    partial_lines = materialize(partial_lines.withColumns(keys), compression="zstd")

    unresolved = partial_lines.select(
        "line", inline(arrays_zip("spots", "unheld")).alias("spot", "hash")
    )
    remaining_vocab = vocabulary.table.filter(~is_in_memory).select(
        xxhash64("token").alias("hash"), "id"
    )
    packed_id_position = col("id") * _PADDED_LINE_LENGTH + col("spot")
    resolved = lookup_join(unresolved, remaining_vocab, ["hash"], "inner").select(
        "line", packed_id_position.alias("joined")
    )
    combined = union_by_name(
        [partial_lines.select("line", struct("texts", "ids").alias("draft")), resolved]
    )
    aggs = first("draft", ignorenulls=True).alias("draft"), collect_list(
        "joined"
    ).alias("joined")
    lines = (
        combined.withColumn("group", group)
        .repartition(num_partitions, "group")
        .groupBy("group", "line")
        .agg(*aggs)
    )
    return lines.select("group", "line", "draft.*", "joined")


def _partially_encode_batch(
    batch: pa.RecordBatch, in_memory_tokens: pa.Array, held_ids: np.ndarray
) -> pa.RecordBatch:
    """Encode a batch as lines that overlap by their context, with `UNKNOWN_ID` for tokens not in `in_memory_tokens`.

    The unresolved tokens are returned in `unheld` and their positions in `spots`.
    """
    tokens = split_tokens(batch["text"], _WORD_PUNCT_BYTE_CLASSES)
    text_starts = sizes_to_offsets(tokens.counts + CONTEXT_RADIUS)
    # Each position holds its token's index, or -1 for the padding before, between and after the texts.
    token_indices = np.full(text_starts[-1] + 2 * CONTEXT_RADIUS, -1)
    token_indices[
        np.arange(len(tokens.strings)) + CONTEXT_RADIUS * (tokens.owners + 1)
    ] = np.arange(len(tokens.strings))
    line_starts = np.arange(0, text_starts[-1], _LINE_TOKENS)
    lines = [
        token_indices[start : start + _PADDED_LINE_LENGTH] for start in line_starts
    ]
    token_indices, line_offsets = np.concatenate(lines), sizes_to_offsets(
        np.array([*map(len, lines)])
    )

    token_ids = held_ids[
        pc.index_in(tokens.strings, in_memory_tokens).fill_null(-1).to_numpy()
    ]
    ids = np.append(token_ids, PAD_ID)[token_indices]
    planes = np.concatenate(
        [
            (line >> _BYTE_PLANE_SHIFTS).astype(np.uint8).ravel()
            for line in np.split(ids, line_offsets[1:-1])
        ]
    )
    unresolved_positions = np.flatnonzero(ids == UNKNOWN_ID)
    unresolved_offsets = np.searchsorted(unresolved_positions, line_offsets)

    split_points = np.union1d(text_starts[:-1], line_starts)
    text_indices = np.searchsorted(text_starts, split_points, "right") - 1
    columns = {
        "row": batch["row"].take(text_indices),
        "doc_id": batch["doc_id"].take(text_indices),
        "start": split_points % _LINE_TOKENS,
    }
    return pa.record_batch(
        {
            "texts": to_list_array(
                np.searchsorted(split_points, [*line_starts, text_starts[-1]]),
                pa.record_batch(columns).to_struct_array(),
            ),
            "ids": unflatten_bytes(
                planes, line_offsets * len(_BYTE_PLANE_SHIFTS), pa.large_binary()
            ).cast(pa.binary()),
            "spots": to_list_array(
                unresolved_offsets,
                (unresolved_positions % _PADDED_LINE_LENGTH).astype(np.int32),
            ),
            "unheld": to_list_array(
                unresolved_offsets,
                tokens.strings.take(token_indices[unresolved_positions]).cast(
                    pa.string()
                ),
            ),
        }
    )


def iter_line_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the token ids of each line from `encode`, including `CONTEXT_RADIUS` context ids at each end."""
    data, byte_offsets = flatten_bytes(batch["ids"])
    packed_by_line = np.split(
        batch["joined"].flatten().to_numpy(),
        np.cumsum(batch["joined"].value_lengths().to_numpy())[:-1],
    )
    for planes, packed in zip(
        np.split(data, byte_offsets[1:-1]), packed_by_line, strict=True
    ):
        ids = (planes.reshape(len(_BYTE_PLANE_SHIFTS), -1) << _BYTE_PLANE_SHIFTS).sum(
            axis=0
        )
        resolved_ids, positions = np.divmod(packed, _PADDED_LINE_LENGTH)
        ids[positions] = resolved_ids
        yield ids
