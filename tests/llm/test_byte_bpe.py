import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendpulse.llm import byte_bpe
from lendpulse.llm.byte_bpe import (
    TOKEN_ID_DTYPE,
    ByteBpe,
    Encoder,
    decode,
    encode,
    run_bpe_round_trip,
)
from lendpulse.llm.corpus import resolve_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows_of

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranked():
    path = resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference_tokenizer = tiktoken.Encoding(
        "ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Encoder(ByteBpe.from_rank_file(path)), reference_tokenizer


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_tokenizer_file(resolve_tokenizer_path("byte_bpe_50k.json"))


def encode_to_id_lists(encoder, texts):
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("as'tl1.é日 \n\t\x1c\x85\xa0 　×ª") | st.text(), min_size=1, max_size=5
    )
)
def test_token_ids_match_tiktoken(ranked, texts):
    encoder, reference_tokenizer = ranked
    assert encode_to_id_lists(encoder, texts) == [
        reference_tokenizer.encode_ordinary(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(ranked, monkeypatch):
    encoder, reference_tokenizer = ranked
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 0)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encode_to_id_lists(encoder, [text]) == [
            reference_tokenizer.encode_ordinary(text)
        ]


def test_ids_and_offsets_match_hugging_face_and_text_round_trips(spark, bpe):
    texts = [*EDGE_CASE_TEXTS, generate_prose(random.Random(0), 450_000)]
    reference_tokenizer = Tokenizer.from_str(bpe.definition)
    reference_tokenizer.encode_special_tokens = True
    encoded_df = encode(with_conflicting_columns(documents(spark, texts)), bpe)
    rows = decode(encoded_df, bpe).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        expected = reference_tokenizer.encode(text, add_special_tokens=False)
        assert np.frombuffer(row["ids"], TOKEN_ID_DTYPE).tolist() == expected.ids
        assert list(zip(row["starts"], row["ends"], strict=True)) == expected.offsets
        assert (row["text"], row["utf8"]) == (text, text.encode())


def test_decode_preserves_bytes_of_character_split_across_rows(spark, bpe):
    ids = np.array(encode_to_id_lists(Encoder(bpe), ["a😀"])[0], TOKEN_ID_DTYPE)
    parts = [
        ids[:-1].tobytes(),
        ids[-1:].tobytes(),
        None,
        np.array([2**32 - 1], TOKEN_ID_DTYPE).tobytes(),
    ]
    df = make_df(
        spark,
        "n int, ids binary, text string",
        [(n, part, "old") for n, part in enumerate(parts)],
    )
    first_row, second_row, null_row, unknown_id_row = (
        decode(df, bpe).orderBy("n").collect()
    )
    assert (first_row.utf8 + second_row.utf8).decode() == "a😀"
    assert (first_row.text, null_row.text, unknown_id_row.text) == ("a�", "", "�")


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, bpe):
    encoded_df = encode(documents(spark, ["hi", "hi", "hi"], ids=[7, 7, None]), bpe)
    assert rows_of(decode(encoded_df, bpe).select("doc_id", "text")) == [
        (7, "hi"),
        (7, "hi"),
        (None, "hi"),
    ]
    assert decode(encode(documents(spark, []), bpe), bpe).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_tokenizer_file(resolve_tokenizer_path("word_bpe_49k.json"))


def test_round_trip_report(spark, sample_folder, ranked):
    expected = []
    for row in pq.read_table(f"{sample_folder}/documents.parquet").to_pylist():
        ids = np.array(ranked[1].encode_ordinary(row["text"]), TOKEN_ID_DTYPE)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"])))
    assert sorted(
        map(tuple, run_bpe_round_trip(spark, sample_folder).collect())
    ) == sorted(expected)
