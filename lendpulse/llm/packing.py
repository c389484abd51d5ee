"""Pack tokenized documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendpulse.llm.batches import (
    Batches,
    sizes_to_offsets,
    slice_batches,
    sanitize_text,
)
from lendpulse.llm.byte_bpe import ByteBpe, Encoder, pack_ids
from lendpulse.llm.corpus import corpus_job, read_table, resolve_tokenizer_path
from lendpulse.llm.packing_plan import Slot, plan_slots
from lendpulse.session import materialize

CAPACITY = 2048

# Stripes (salt buckets) are hash-partitioned across tasks. Many small ones per task balance better than one large one.
_STRIPES_PER_TASK = 32


def split_into_pieces(
    documents: DataFrame, bpe: ByteBpe, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and return `(doc_id, piece, start, length, ids)` rows.

    Only documents longer than `capacity` are split. The first piece holds the remainder and the rest are full.
    `start` is the piece's token offset in its document. Null or empty text yields just `eos_id`. Duplicate rows and
    rows with a null id are processed normally. Empty input yields no rows, and other columns are ignored.
    Long texts are tokenized in one pass, using a few dozen times their size in memory.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = Encoder(bpe)
        for batch in slice_batches(batches):
            token_ids, offsets = encoder.ids(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
            )
            end = (
                doc_lengths[doc_idx]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": pack_ids(
                        np.insert(token_ids, offsets[1:], eos_id),
                        sizes_to_offsets(end - start),
                    ),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each `(doc_id, piece, length, ...)` row a `sequence_id` and an `offset` within that sequence.

    Packing patterns are fitted to the length histogram by non-negative least squares. Pieces remaining after the
    counts are rounded are packed by best-fit decreasing. A piece's rank within its length then determines its slot.
    Only the histogram and slots are held on the driver, and both are bounded by `capacity`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row, including duplicates, is assigned
    exactly once. Other columns are preserved, but existing `sequence_id` and `offset` columns are replaced.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    slots = broadcast(_build_slot_table(pieces.sparkSession, plan_slots(histogram)))
    position = col("rank") - col("first_rank")
    assigned = (
        _rank_within_length(pieces, histogram)
        .join(slots, "length")
        .filter((position >= 0) & (position < col("places")))
    )
    return assigned.select(
        "row.*",
        (col("first_sequence") + position % col("sequences")).alias("sequence_id"),
        (
            col("offset")
            + call_function("div", position, col("sequences")) * col("length")
        ).alias("offset"),
    )


def _rank_within_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Return `(length, rank, row)`, with a zero-based rank among pieces of the same length.

    Lengths can be heavily skewed, as with full-length pieces. Each length is therefore salted into stripes in
    proportion to its share of rows or tokens. Ranks within a stripe are offset by the row count of preceding stripes.
    """
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    token_counts = histogram * np.arange(len(histogram))
    shares = np.maximum(
        histogram / max(histogram.sum(), 1), token_counts / max(token_counts.sum(), 1)
    )
    n_stripes = lit(1 + (shares * n_partitions * _STRIPES_PER_TASK).astype(np.int32))[
        col("length").cast("int")
    ]
    row_id = struct("_metadata.file_name", "_metadata.row_index")
    salted = pieces.select(
        "length",
        pmod(xxhash64(row_id), n_stripes).alias("stripe"),
        xxhash64(row_id).alias("draw"),
        struct("*").alias("row"),
    )
    preceding_window = (
        Window.partitionBy("length")
        .orderBy("stripe")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stripe_offsets = salted.groupBy("length", "stripe").agg(
        zeroifnull(F.sum(F.count("*")).over(preceding_window)).alias("ahead")
    )
    rank_in_stripe = (
        row_number().over(Window.partitionBy("length", "stripe").orderBy("draw")) - 1
    )
    # Rank before joining so the join reuses the window's sort order and the token ids go through only one sort.
    ranked = salted.withColumn("in_stripe", rank_in_stripe).join(
        stripe_offsets, ["length", "stripe"]
    )
    return ranked.select(
        "length", (col("ahead") + col("in_stripe")).alias("rank"), "row"
    )


def _build_slot_table(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    """Build a DataFrame of slots, adding each slot's piece count (`places`) and starting rank (`first_rank`)."""
    columns = dict(
        zip(
            Slot._fields,
            np.array(sorted(slots), np.int64).reshape(-1, len(Slot._fields)).T,
            strict=True,
        )
    )
    columns["places"] = columns["sequences"] * columns["per_sequence"]
    offsets = sizes_to_offsets(columns["places"])
    columns["first_rank"] = (
        offsets[:-1] - offsets[np.searchsorted(columns["length"], columns["length"])]
    )
    return spark.createDataFrame(pa.table(columns))


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus `doc_ids` and `offsets` for an attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def build_checksummed_pieces(
    documents: DataFrame, tokenizers: str | None = None
) -> DataFrame:
    """Split documents into pieces using the standard vocabulary, and add a CRC-32 of each piece's token ids."""
    bpe = ByteBpe.from_tokenizer_file(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    )
    return split_into_pieces(documents, bpe).withColumn("ids_crc32", crc32("ids"))


@corpus_job
def run_sequence_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the sequence assignment of every document piece, with a checksum in place of its token ids."""
    return assign_pieces_to_sequences(
        build_checksummed_pieces(
            read_table(spark, folder, "documents"), tokenizers
        ).drop("ids")
    )
