"""Pack documents into sequences with balanced training cost.

With per-document attention masking, two full sequences can differ widely in cost, and a training step waits for its
slowest device. Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough free space.
Documents are never split just for balance, so a sequence dominated by one long document remains more expensive.

Each task packs its own documents, one pool at a time, into completely full sequences. Only the remainder, less than
one sequence per task, is shuffled and packed with the remainders of other tasks.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    bit_count,
    col,
    crc32,
    greatest,
    isnull,
    lit,
    rpad,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lendpulse.llm.batches import (
    Batches,
    sizes_to_offsets,
    slice_batches,
    sanitize_text,
)
from lendpulse.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe, Encoder, pack_ids
from lendpulse.llm.corpus import corpus_job, read_table, resolve_tokenizer_path
from lendpulse.llm.packing import assemble_sequences
from lendpulse.session import materialize

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "cost",
)
_PIECE_SCHEMA = pa.schema(
    {**dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()), "ids": pa.binary()}
)
_SEQUENCES_PER_TASK = 1 << 32
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at `start`."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes


class Placement(NamedTuple):
    """The target sequence and offset for `length` tokens of `item`, beginning at `start`. Both are None if unassigned."""

    item: int
    start: int
    length: int
    sequence: int | None = None
    offset: int | None = None


@dataclass(frozen=True)
class Packer:
    """Packs sequences of `capacity` tokens, balancing cost within pools of about `pool_sequences` sequences.

    A piece of n tokens costs `linear * n + quadratic * n * n`. A transformer layer with hidden size d performs 24 * d^2
    operations per token and 4 * d per token pair, so the defaults correspond to a hidden size of 1024.
    """

    capacity: int = 2048
    linear: int = 6 * 1024
    quadratic: int = 1
    pool_sequences: int = 2048

    def cost(self, length: int) -> int:
        """Estimate the training cost of a piece with `length` tokens."""
        return (self.linear + self.quadratic * length) * length

    def assign(self, lengths: Iterable[int], num_sequences: int) -> Iterator[Placement]:
        """Assign items, longest first, to the lowest-cost sequence with enough free space.

        An item that fits nowhere fills the sequence with the most free space, and its remainder is requeued. Items are
        therefore split only to complete a sequence. Ties are broken by lowest item index and lowest sequence index.
        """
        queue = [(-length, item, 0) for item, length in enumerate(lengths)]
        heapify(queue)
        # Waiting sequences are ordered by free space. Once the current item fits, they move to a heap ordered by cost.
        candidates = []
        waiting = [(-self.capacity, 0, sequence) for sequence in range(num_sequences)]
        while queue:
            neg_length, item, start = heappop(queue)
            length = -neg_length
            while waiting and -waiting[0][0] >= length:
                neg_free, cost, sequence = heappop(waiting)
                heappush(candidates, (cost, sequence, neg_free))
            if candidates:
                cost, sequence, neg_free = heappop(candidates)
            elif waiting:
                neg_free, cost, sequence = heappop(waiting)
                heappush(queue, (-(length + neg_free), item, start - neg_free))
                length = -neg_free
            else:
                yield Placement(item, start, length)
                continue
            yield Placement(item, start, length, sequence, self.capacity + neg_free)
            if neg_free + length:
                heappush(
                    waiting, (neg_free + length, cost + self.cost(length), sequence)
                )

    def pack(
        self, pieces: Iterable[Piece], first_sequence_id: int, pad_last: bool
    ) -> Batches:
        """Pack a task's pieces and yield record batches. The remainder stays unassigned unless `pad_last` is set."""
        pool, num_tokens = [], 0
        for piece in pieces:
            pool.append(piece)
            num_tokens += len(piece.ids) // TOKEN_ID_DTYPE.itemsize
            if num_tokens >= self.pool_sequences * self.capacity:
                num_sequences, num_tokens = divmod(num_tokens, self.capacity)
                placed = self._placed(pool, num_sequences)
                yield from self._rows(
                    [pair for pair in placed if pair[1].sequence is not None],
                    first_sequence_id,
                )
                pool = [
                    part for part, placement in placed if placement.sequence is None
                ]
                first_sequence_id += num_sequences
        num_sequences = (
            -(-num_tokens // self.capacity) if pad_last else num_tokens // self.capacity
        )
        yield from self._rows(self._placed(pool, num_sequences), first_sequence_id)

    def _placed(
        self, pool: list[Piece], num_sequences: int
    ) -> list[tuple[Piece, Placement]]:
        def slice_piece(placement: Placement) -> Piece:
            doc_id, start, doc_tokens, ids = pool[placement.item]
            byte_start = placement.start * TOKEN_ID_DTYPE.itemsize
            return Piece(
                doc_id,
                start + placement.start,
                doc_tokens,
                ids[
                    byte_start : byte_start + placement.length * TOKEN_ID_DTYPE.itemsize
                ],
            )

        lengths = (len(piece.ids) // TOKEN_ID_DTYPE.itemsize for piece in pool)
        return [
            (slice_piece(placement), placement)
            for placement in self.assign(lengths, num_sequences)
        ]

    def _rows(
        self, placed: list[tuple[Piece, Placement]], first_sequence_id: int
    ) -> Batches:
        def to_row(piece: Piece, placement: Placement) -> tuple:
            sequence_id = (
                None
                if placement.sequence is None
                else first_sequence_id + placement.sequence
            )
            assignment = (sequence_id, placement.offset, self.cost(placement.length))
            return (
                piece.doc_id,
                piece.start,
                placement.length,
                piece.doc_tokens,
                *assignment,
                piece.ids,
            )

        batch_size = 1 + _TOKENS_PER_BATCH // self.capacity
        for start in range(0, len(placed), batch_size):
            columns = zip(
                *(to_row(*pair) for pair in placed[start : start + batch_size]),
                strict=True,
            )
            yield pa.record_batch([*map(list, columns)], _PIECE_SCHEMA)


def pack_balanced(
    documents: DataFrame,
    bpe: ByteBpe,
    end_id: int,
    packer: Packer = Packer(),
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, pack the tokens into sequences, and return one row per piece.

    The output columns are `doc_id`, `start` (token offset in the document), `length`, `ids_crc32`, `doc_tokens`,
    `sequence_id`, `offset` (contiguous from 0), the piece's `cost` and, if `keep_ids` is set, its `ids`. Each token
    belongs to exactly one piece. Sequence ids are unique but not consecutive, and which pieces share a sequence depends
    on the partitioning. Total padding is less than one sequence per `pool_sequences` tasks.

    A null or empty text encodes to just `end_id`. Duplicate rows and rows with a null id are treated as regular
    documents. Empty input returns no rows, and other columns are ignored. Each text is encoded in full, which takes a
    few dozen times its size in memory.
    """

    def encode_pieces(batches: Batches) -> Iterator[Piece]:
        encoder = Encoder(bpe)
        for batch in slice_batches(batches):
            ids, offsets = encoder.ids(batch["text"])
            sizes = np.diff(offsets) + 1
            terminated_ids = pack_ids(
                np.insert(ids, offsets[1:], end_id), sizes_to_offsets(sizes)
            )
            yield from map(
                Piece,
                batch["doc_id"].to_pylist(),
                [0] * len(sizes),
                sizes.tolist(),
                terminated_ids.to_pylist(),
            )

    def get_first_sequence_id(phase: int) -> int:
        return (2 * TaskContext.get().partitionId() + phase) * _SEQUENCES_PER_TASK

    def pack_texts(batches: Batches) -> Batches:
        return packer.pack(
            encode_pieces(batches), get_first_sequence_id(0), pad_last=False
        )

    def pack_remainders(batches: Batches) -> Batches:
        pieces = (Piece(**row) for batch in batches for row in batch.to_pylist())
        return packer.pack(pieces, get_first_sequence_id(1), pad_last=True)

    texts = documents.select(col("doc_id").cast("long"), sanitize_text())
    schema = from_arrow_schema(_PIECE_SCHEMA)
    is_unassigned = isnull("sequence_id")
    token_columns = {
        "ids_crc32": crc32("ids"),
        "ids": when(is_unassigned | keep_ids, col("ids")),
    }
    packed = materialize(
        texts.mapInArrow(pack_texts, schema).withColumns(token_columns)
    )

    remainders = packed.where(is_unassigned)
    num_pools = 1 + remainders.agg(zeroifnull(F.sum("length"))).first()[0] // (
        packer.pool_sequences * packer.capacity
    )
    repartitioned = (
        remainders.select(*Piece._fields)
        .repartition(num_pools)
        .sortWithinPartitions(*Piece._fields)
    )
    packed_remainders = materialize(
        repartitioned.mapInArrow(pack_remainders, schema).withColumns(token_columns)
    )
    pieces = packed.where(~is_unassigned).union(packed_remainders)
    return pieces.select(
        *_NUMERIC_COLUMNS[:3],
        "ids_crc32",
        *_NUMERIC_COLUMNS[3:],
        *(["ids"] if keep_ids else []),
    )


def build_training_sequences(
    pieces: DataFrame, pad_id: int, packer: Packer = Packer()
) -> DataFrame:
    """Build one training row per sequence from the pieces that `pack_balanced` produced with the same `packer`.

    `ids` is padded to capacity with `pad_id` unless `n_tokens` is a power of two, which attention kernels accept
    without padding. Piece i belongs to document `doc_ids[i]` and spans `bounds[i]` to `bounds[i + 1]` (exclusive), the
    format variable-length attention expects. `cost` is the total cost of the pieces. Empty input returns no rows.
    """
    sequences = assemble_sequences(pieces).withColumn(
        "n_tokens", (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )
    sequences = sequences.withColumn("bounds", array_append("offsets", col("n_tokens")))
    num_tokens = col("n_tokens")
    padded_length = when(bit_count(num_tokens) == 1, num_tokens).otherwise(
        greatest(num_tokens, lit(packer.capacity))
    )
    padded_ids = rpad(
        "ids",
        (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    piece_costs = transform(
        "offsets", lambda offset, i: packer.cost(col("bounds")[i + 1] - offset)
    )
    cost = aggregate(piece_costs, lit(0).cast("long"), lambda acc, x: acc + x)
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        "doc_ids",
        "bounds",
        cost.alias("cost"),
    )


@corpus_job
def run_balanced_packing(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack the corpus into cost-balanced sequences and return each piece's placement, with a checksum instead of ids."""
    bpe = ByteBpe.from_tokenizer_file(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    )
    return pack_balanced(
        read_table(spark, folder, "documents"), bpe, end_id=1, keep_ids=False
    )
