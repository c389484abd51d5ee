import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendpulse.llm.balanced_packing import (
    Packer,
    pack_balanced,
    run_balanced_packing,
    build_training_sequences,
)
from lendpulse.llm.byte_bpe import ByteBpe
from lendpulse.llm.corpus import resolve_tokenizer_path
from lendpulse.llm.packing import assemble_sequences
from lendpulse.llm.packing_plan import pack_best_fit_decreasing
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_tokenizer_file(resolve_tokenizer_path("byte_bpe_50k.json"))


def reference_assign(packer, lengths, num_sequences):
    queue = [(length, item, 0) for item, length in enumerate(lengths)]
    used = [0] * num_sequences
    costs = [0] * num_sequences
    while queue:
        queue.sort(key=lambda entry: (-entry[0], *entry[1:]))
        length, item, start = queue.pop(0)
        piece_length = min(length, packer.capacity - min(used, default=packer.capacity))
        if not piece_length:
            yield item, start, length, None, None
            continue
        sequence_id = min(
            (
                n
                for n in range(num_sequences)
                if used[n] + piece_length <= packer.capacity
            ),
            key=costs.__getitem__,
        )
        yield item, start, piece_length, sequence_id, used[sequence_id]
        used[sequence_id] += piece_length
        costs[sequence_id] += (
            packer.linear * piece_length + packer.quadratic * piece_length**2
        )
        if piece_length < length:
            queue.append((length - piece_length, item, start + piece_length))


def assert_valid_packing(pieces, texts, bpe, capacity):
    """Assert that every token appears in exactly one piece and the packing uses the minimum number of sequences."""
    tokenizer = Tokenizer.from_str(bpe.definition)
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        ) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= capacity - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert len(sequence_lengths) == -(-sum(doc_offsets.values()) // capacity)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 25), max_size=20), st.integers(0, 12), st.integers(0, 9))
def test_assignment_matches_linear_scan_reference(lengths, num_sequences, linear):
    packer = Packer(capacity=16, linear=linear)
    assert list(packer.assign(lengths, num_sequences)) == list(
        reference_assign(packer, lengths, num_sequences)
    )


def test_has_lower_cost_variance_than_best_fit_and_splits_few_documents():
    packer = Packer()
    lengths = (
        np.random.default_rng(0).lognormal(5, 0.8, 20_000).astype(int).clip(1, 2048)
    )
    num_sequences = int(lengths.sum()) // 2048
    placements = [
        p
        for p in packer.assign(lengths.tolist(), num_sequences)
        if p.sequence is not None
    ]
    balanced_costs = np.bincount(
        [p.sequence for p in placements], [packer.cost(p.length) for p in placements]
    )
    best_fit_costs = np.zeros(len(lengths))
    for (
        length,
        first_sequence,
        count,
        items_per_sequence,
        _,
    ) in pack_best_fit_decreasing(np.bincount(lengths, minlength=2049).tolist()):
        best_fit_costs[
            first_sequence : first_sequence + count
        ] += items_per_sequence * packer.cost(length)
    assert balanced_costs.std() < 0.7 * best_fit_costs[:num_sequences].std() and len(
        placements
    ) < 1.05 * len(lengths)


def test_packs_edge_case_and_long_texts_across_multiple_pools(spark, bpe):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 90)) for _ in range(400)),
        *["ba be"] * 300,
    ]
    texts.append(generate_prose(rng, 450_000))
    packed_df = pack_balanced(
        with_conflicting_columns(documents(spark, texts)),
        bpe,
        1,
        Packer(128, pool_sequences=16),
    )
    pieces = packed_df.collect()
    assert_valid_packing(pieces, dict(enumerate(texts)), bpe, 128)
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)
    assert (
        sum(len(row.ids) != 4 * 128 for row in assemble_sequences(packed_df).collect())
        <= 3
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, bpe):
    pieces = (
        pack_balanced(documents(spark, ["a", "a", None], [7, 7, None]), bpe, 1)
        .orderBy("offset")
        .collect()
    )
    assert [(piece.doc_id, piece.length, piece.offset) for piece in pieces] == [
        (7, 2, 0),
        (7, 2, 2),
        (None, 1, 4),
    ]
    assert pack_balanced(documents(spark, []), bpe, 1).count() == 0


@pytest.mark.parametrize(
    ("words", "sizes"), [(6, [(8, 8), (13, 16)]), (5, [(7, 16), (13, 16)])]
)
def test_pads_training_sequences_unless_length_is_power_of_two(
    spark, bpe, words, sizes
):
    packer = Packer(capacity=16, linear=3)
    packed_df = pack_balanced(
        documents(spark, [" a" * 12, " a" * words, None]), bpe, 1, packer
    )
    pieces = packed_df.orderBy("offset").collect()
    sequences = build_training_sequences(packed_df, 70_000, packer).collect()
    assert sorted((row.n_tokens, len(row.ids) // 4) for row in sequences) == sizes
    for row in sequences:
        sequence_pieces = [
            piece for piece in pieces if piece.sequence_id == row.sequence_id
        ]
        assert row.ids[: 4 * row.n_tokens] == b"".join(
            piece.ids for piece in sequence_pieces
        )
        assert set(np.frombuffer(row.ids, "<u4")[row.n_tokens :]) <= {70_000}
        assert row.bounds == [
            0,
            *(piece.offset + piece.length for piece in sequence_pieces),
        ]
        assert (row.doc_ids, row.cost) == (
            [piece.doc_id for piece in sequence_pieces],
            sum(piece.cost for piece in sequence_pieces),
        )
    assert not build_training_sequences(packed_df.limit(0), 0, packer).collect()


def test_packs_entire_sample_corpus(spark, sample_folder, bpe):
    texts = dict(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_valid_packing(
        run_balanced_packing(spark, sample_folder).collect(), texts, bpe, 2048
    )
