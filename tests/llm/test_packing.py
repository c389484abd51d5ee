import random
import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendpulse.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe
from lendpulse.llm.corpus import resolve_tokenizer_path
from lendpulse.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_pieces_to_sequences,
    run_sequence_packing,
)
from lendpulse.llm.packing_plan import (
    pack_best_fit_decreasing,
    find_best_patterns,
    fit_repeat_counts,
    plan_slots,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, tiny_tasks


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_tokenizer_file(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ids_of(bpe):
    tokenizer = Tokenizer.from_str(bpe.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def count_sequences(slots):
    return max((slot.first_sequence + slot.sequences for slot in slots), default=0)


def assert_contiguous(pieces, capacity):
    """Assert that `(sequence, offset, length)` triples are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 2048, 5000])
def test_plan_assigns_every_piece_exactly_once(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 3000)
    pieces = [
        (
            slot.first_sequence + sequence,
            slot.offset + position * slot.length,
            slot.length,
        )
        for slot in plan_slots(np.bincount(lengths, minlength=capacity + 1))
        for sequence in range(slot.sequences)
        for position in range(slot.per_sequence)
    ]
    assert sorted(length for _, _, length in pieces) == sorted(lengths)
    assert assert_contiguous(pieces, capacity) <= 1.05 * lengths.sum() / capacity


def exact_fit_patterns(capacity):
    return [
        pattern
        for pattern in combinations_with_replacement(range(capacity, -1, -1), 3)
        if sum(pattern) == capacity
    ]


def brute_force_min_sequences(lengths, capacity, free_space=()):
    if not lengths:
        return len(free_space)
    length, *rest = lengths
    next_states = {
        tuple(sorted([*free_space[:n], free - length, *free_space[n + 1 :]]))
        for n, free in enumerate([*free_space, capacity])
    }
    return min(
        brute_force_min_sequences(rest, capacity, state)
        for state in next_states
        if state[0] >= 0
    )


@pytest.mark.parametrize("capacity", [1, 2, 10, 31])
def test_pattern_search_considers_every_exact_fit_of_up_to_three_lengths(capacity):
    values = np.random.default_rng(capacity).normal(size=capacity + 1)
    ranked_patterns = sorted(
        exact_fit_patterns(capacity), key=lambda pattern: values[[*pattern]].sum()
    )
    assert list(find_best_patterns(values, above=-np.inf)) == sorted(
        {pattern[0]: pattern for pattern in ranked_patterns}.values()
    )


def test_patterns_cover_all_lengths_at_large_capacity():
    patterns, repeats = fit_repeat_counts(np.append(0, np.full(4096, 50)))
    assert set(patterns[:, repeats > 0.5].ravel()) == set(range(4097))


def test_small_plans_are_within_one_sequence_of_brute_force_optimum():
    cases = np.random.default_rng(0).integers(1, 17, (40, 9)).tolist()
    excess = [
        count_sequences(plan_slots(np.bincount(case, minlength=21)))
        - brute_force_min_sequences(case, 20)
        for case in cases
    ]
    assert set(excess) <= {0, 1} and sum(excess) <= 2


def test_repeat_counts_satisfy_nonnegative_least_squares_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1000, 24))
    patterns, repeats = fit_repeat_counts(histogram)
    selected_matrix, full_matrix = (
        [np.bincount(pattern, minlength=25) for pattern in group]
        for group in (patterns.T, exact_fit_patterns(24))
    )
    weighted_residual = np.arange(25) * (histogram - repeats @ selected_matrix)
    assert repeats.min() >= 0
    assert (full_matrix @ weighted_residual).max() < 1 and np.abs(
        selected_matrix @ weighted_residual
    )[repeats > 0].max() < 1


def test_pattern_packing_beats_best_fit_decreasing_on_billions_of_pieces():
    histogram = np.zeros(101, np.int64)
    histogram[[44, 28]] = 10**9, 2 * 10**9
    assert (
        count_sequences(plan_slots(histogram))
        == 10**9
        < 0.9 * count_sequences(pack_best_fit_decreasing(histogram.tolist()))
    )


def test_documents_round_trip_through_packed_sequences(spark, bpe, ids_of):
    rng, capacity = random.Random(0), 32
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        " a" * 63,
        *["same text"] * 200,
        generate_prose(rng, 20_000),
    ]
    texts += [generate_prose(rng, rng.randint(1, 30)) for _ in range(200)]
    with tiny_tasks(spark):
        assigned_df = assign_pieces_to_sequences(
            split_into_pieces(
                with_conflicting_columns(documents(spark, texts)), bpe, capacity
            ),
            capacity,
        )
        pieces = assigned_df.orderBy("doc_id", "piece").collect()
        sequences = {
            row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
        }
    assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], capacity
    )
    ids_by_doc = defaultdict(list)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
        assert piece.start == len(ids_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == capacity
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)[
            piece.offset :
        ][: piece.length].tolist()
    assert list(ids_by_doc.values()) == list(map(ids_of, texts))


def test_skewed_piece_lengths_are_balanced_across_partitions(spark):
    pieces_df = spark.range(40_000).selectExpr("IF(id % 10 = 0, 7, 16) AS length")
    with tiny_tasks(spark):
        partition_ids = (
            assign_pieces_to_sequences(pieces_df, 16)
            .selectExpr("spark_partition_id() AS task", "sequence_id")
            .toArrow()["task"]
        )
    partition_sizes = np.bincount(partition_ids.to_numpy())
    assert (
        len(partition_sizes) > 1
        and partition_sizes.max() < 1.5 * partition_sizes.mean()
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, bpe):
    pieces = assign_pieces_to_sequences(
        split_into_pieces(documents(spark, ["hi", "hi", None], ids=[7, 7, None]), bpe)
    ).collect()
    assert sorted(piece.length for piece in pieces) == [1, 2, 2]
    assert (
        assert_contiguous(
            [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 2048
        )
        == 1
    )
    assert (
        assemble_sequences(
            assign_pieces_to_sequences(split_into_pieces(documents(spark, []), bpe))
        ).count()
        == 0
    )


def test_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces_df = make_df(
        spark,
        "length int, rank string, row string, offset string",
        [(5, "a", "b", "old")],
    )
    assert [
        tuple(row) for row in assign_pieces_to_sequences(pieces_df, 5).collect()
    ] == [(5, "a", "b", 0, 0)]
    with pytest.raises(ValueError, match="from 1 to 4"):
        assign_pieces_to_sequences(pieces_df, 4)


def test_sample_corpus_packs_with_minimal_padding(spark, sample_folder, ids_of):
    ids_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{sample_folder}/documents.parquet").collect()
    }
    pieces = run_sequence_packing(spark, sample_folder).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start :][: piece.length], TOKEN_ID_DTYPE
            )
        )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        assert_contiguous(
            [(row.sequence_id, row.offset, row.length) for row in pieces], 2048
        )
        < 1.005 * total_tokens / 2048
    )
