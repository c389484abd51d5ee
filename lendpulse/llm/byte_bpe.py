"""Byte-level BPE encoding and decoding with the `tokenizers` library, over Arrow batches.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers. Trainers
memory-map this format, and Spark can measure, slice and hash it without unpacking it.
"""

import base64
import codecs
import json
import string
from dataclasses import dataclass
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    sha2,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer, models, pre_tokenizers

from lendpulse.llm.batches import (
    Batches,
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    slice_batches,
    sanitize_text,
)
from lendpulse.llm.corpus import corpus_job, read_table, resolve_tokenizer_path

TOKEN_ID_DTYPE = np.dtype("<u4")

# In a vocabulary, printable Latin-1 bytes map to themselves. Other bytes map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_CHARACTER = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)
CHARACTER_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(BYTE_TO_CHARACTER)
}

_ENCODED_SCHEMA = "doc_id bigint, ids binary, starts array<int>, ends array<int>"
# Word cache size limit. The cache is rehashed for every slice, so a much larger one would cost more than it saves.
_REMEMBERED_BYTES = 5 << 20
_WORDS_PER_CALL = 32
# Match only letters in the blocks up to Cyrillic, which are consistent across all Unicode versions in use.
_LETTERS_PATTERN = r"^ ?[^\PL\x{500}-\x{10FFFF}]+$"


def _as_characters(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", BYTE_TO_CHARACTER)[0]


def _as_bytes(token: str) -> bytes:
    return token.translate(CHARACTER_TO_BYTE).encode("latin-1")


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE vocabulary with the standard pre-tokenization regex, stored as `tokenizers` JSON."""

    definition: str

    @classmethod
    def from_tokenizer_file(cls, path: str) -> "ByteBpe":
        """Load a `tokenizers` file, rejecting tokenizers that modify the text before splitting it."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            config.get("normalizer")
            or not is_standard
            or pre_tokenizer.get("add_prefix_space")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(definition)

    @classmethod
    def from_rank_file(cls, path: str) -> "ByteBpe":
        """Load a `tiktoken` rank file (one base64 token and rank per line) as a tokenizer that produces the same ids.

        Rank-based BPE can merge any adjacent pair that forms a token, so every such split becomes a merge rule.
        """
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        ranks = {
            _as_characters(base64.b64decode(token)): int(rank) for token, rank in lines
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls(tokenizer.to_str())

    def spellings(self) -> pa.Array:
        """Return a lookup table from token id to raw bytes, with a final U+FFFD entry for unknown ids."""
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        id_to_bytes = ["\ufffd".encode()] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            id_to_bytes[token_id] = _as_bytes(token)
        return pa.array(id_to_bytes, pa.large_binary())


class Encoder:
    """A per-task tokenizer that deduplicates and caches words, so most of the text bypasses the `tokenizers` library."""

    def __init__(self, bpe: ByteBpe):
        self._tokenizer = Tokenizer.from_str(bpe.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        # Pick a separator byte that appears in no merge, so several words can be joined and tokenized in one call.
        unmerged = set(BYTE_TO_CHARACTER[:32]) - set(
            "".join(token for token in vocabulary if len(token) > 1)
        )
        self._separator = min(
            (char for char in unmerged if char in vocabulary), default=None
        )
        self._tokens = pa.array(
            [_as_bytes(token) for token in vocabulary], pa.large_binary()
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = unflatten_bytes(data, boundaries, pa.large_string()).dictionary_encode()
        packed, word_offsets = flatten_bytes(
            self._ids_of_words(words.dictionary).take(words.indices)
        )
        return (
            packed.view(TOKEN_ID_DTYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(cache_misses)
        # A run of letters is a single regex match, so it can skip pre-tokenization unless it is already a token.
        is_token = pc.is_in(new_words.cast(pa.large_binary()), self._tokens)
        use_fast_path = pc.and_not(
            pc.match_substring_regex(new_words, _LETTERS_PATTERN), is_token
        ).to_numpy(zero_copy_only=False)
        use_fast_path &= self._separator is not None
        for mask, encode_words in (
            (use_fast_path, self._merged),
            (~use_fast_path, self._split_and_merged),
        ):
            if mask.any():
                cache_indices[cache_misses[mask]] = len(self._words) + np.arange(
                    mask.sum()
                )
                self._words = pa.concat_arrays([self._words, new_words.filter(mask)])
                self._ids = pa.concat_arrays(
                    [self._ids, encode_words(new_words.filter(mask))]
                )
        encoded_words = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        return encoded_words

    def _merged(self, words: pa.Array) -> pa.Array:
        separator, empty_string = pa.array(
            [_as_bytes(self._separator).decode(), ""], pa.large_string()
        )
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(words, separator, empty_string)
        )
        text = _as_characters(data.tobytes())
        tokenize = self._tokenizer.model.tokenize
        chunks = (
            text[start:end]
            for start, end in pairwise(
                [*offsets[:-1:_WORDS_PER_CALL].tolist(), len(text)]
            )
        )
        ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(map(tokenize, chunks))),
            TOKEN_ID_DTYPE,
        )
        is_separator = ids == self._tokenizer.model.token_to_id(self._separator)
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return unflatten_bytes(
            ids[~is_separator],
            np.append(0, ends) * TOKEN_ID_DTYPE.itemsize,
            pa.large_binary(),
        )

    def _split_and_merged(self, words: pa.Array) -> pa.Array:
        encoded = [
            self._tokenizer.encode(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        ]
        offsets = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64))
        return unflatten_bytes(
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE),
            offsets * TOKEN_ID_DTYPE.itemsize,
            pa.large_binary(),
        )


def _build_suffix_classes() -> np.ndarray:
    """Build a lookup table keyed by a text's last two bytes: 2 for a definite letter, 0 for possible whitespace, else 1."""
    table = np.ones((256, 256), np.uint8)
    for character in map(chr, range(0x3001)):
        *prefix, last_byte = character.encode()
        if character.isspace() or (character.isalpha() and len(prefix) < 2):
            table[prefix[-1] if prefix else slice(None), last_byte] = (
                2 * character.isalpha()
            )
    return table.ravel()


_SUFFIX_CLASSES = _build_suffix_classes()
# Lookup table keyed by the next byte: 2 for ASCII whitespace, 1 for ASCII digits and punctuation, else 0.
_FIRST_BYTE_CLASSES = bytes(
    (
        2
        if chr(byte) in string.whitespace
        else int(chr(byte) in string.digits + string.punctuation)
    )
    for byte in range(256)
)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find byte offsets that no pre-tokenization match can span: where whitespace begins and where letters end."""
    next_classes = np.frombuffer(
        data.tobytes().translate(_FIRST_BYTE_CLASSES), np.uint8
    )
    candidates = np.flatnonzero(next_classes[2:] != 0) + 2
    suffix_classes = _SUFFIX_CLASSES[
        data[candidates - 2].astype(np.intp) * 256 + data[candidates - 1]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = suffix_classes + next_classes[candidates] > 2
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _compute_char_offsets(
    texts: pa.Array, token_sizes: np.ndarray, token_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each token's start (inclusive) and end (exclusive) character offsets within its text."""
    data, text_offsets = flatten_bytes(texts)
    chars_before = sizes_to_offsets((data & 0xC0) != 0x80).astype(np.int32)
    byte_offsets = sizes_to_offsets(token_sizes)
    text_starts = np.repeat(chars_before[text_offsets[:-1]], np.diff(token_offsets))
    return (
        chars_before[byte_offsets[:-1] + 1] - 1 - text_starts,
        chars_before[byte_offsets[1:]] - text_starts,
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `ids` at `offsets` and pack each slice into one binary value."""
    return unflatten_bytes(
        ids, offsets * TOKEN_ID_DTYPE.itemsize, pa.large_binary()
    ).cast(pa.binary())


def _encode_batches(batches: Batches, bpe: ByteBpe, id_to_bytes: pa.Array) -> Batches:
    encoder = Encoder(bpe)
    token_sizes = np.diff(flatten_bytes(id_to_bytes)[1]).astype(np.int32)
    for batch in slice_batches(batches):
        ids, offsets = encoder.ids(batch["text"])
        starts, ends = _compute_char_offsets(batch["text"], token_sizes[ids], offsets)
        columns = [
            batch["doc_id"],
            pack_ids(ids, offsets),
            to_list_array(offsets, starts),
            to_list_array(offsets, ends),
        ]
        yield pa.record_batch(columns, names=["doc_id", "ids", "starts", "ends"])


def _decode_batches(batches: Batches, id_to_bytes: pa.Array) -> Batches:
    for batch in slice_batches(batches, "ids"):
        packed, offsets = flatten_bytes(batch["ids"])
        data, token_offsets = flatten_bytes(
            id_to_bytes.take(
                np.minimum(packed.view(TOKEN_ID_DTYPE), len(id_to_bytes) - 1)
            )
        )
        decoded = unflatten_bytes(
            data, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize], pa.large_binary()
        )
        yield batch.append_column("utf8", decoded.cast(pa.binary()))


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitize_text())


def encode(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Tokenize each `text` and return `(doc_id, ids, starts, ends)` without a shuffle.

    `starts` and `ends` are each token's offsets in code points, with exclusive ends. If a character is split across
    tokens, each of those tokens covers it. Special token strings are treated as ordinary text.

    Each input row produces one output row, including duplicates and rows with a null id. A null or empty text has no
    tokens. Empty input returns no rows, and other columns are ignored. Each text is encoded in full, which takes a few
    dozen times its size in memory.
    """
    id_to_bytes = bpe.spellings()
    return _select_texts(documents).mapInArrow(
        lambda batches: _encode_batches(batches, bpe, id_to_bytes), _ENCODED_SCHEMA
    )


def decode(rows: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode the `ids` column, adding `utf8` (the exact decoded bytes) and `text`.

    Bytes are concatenated before UTF-8 decoding, so characters split across tokens are restored. A partial character
    at either end of a row becomes U+FFFD in `text`, while `utf8` keeps its bytes so adjacent rows can be concatenated.
    Unknown ids become U+FFFD in both columns, and null `ids` are treated as empty. Existing `utf8` and `text` columns
    are replaced, and other columns are preserved.
    """
    id_to_bytes = bpe.spellings()
    rows = rows.drop("utf8", "text").withColumn("ids", coalesce("ids", lit(b"")))
    schema = StructType([*rows.schema, StructField("utf8", BinaryType())])
    decoded = rows.mapInArrow(
        lambda batches: _decode_batches(batches, id_to_bytes), schema
    )
    return decoded.withColumn("text", sanitize_text(col("utf8").cast("string")))


def round_trip(documents: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Return the output of `encode` plus the `utf8` column of `decode`, using one Python worker per task instead of two."""
    id_to_bytes = bpe.spellings()

    def encode_and_decode(batches: Batches) -> Batches:
        return _decode_batches(_encode_batches(batches, bpe, id_to_bytes), id_to_bytes)

    return _select_texts(documents).mapInArrow(
        encode_and_decode, f"{_ENCODED_SCHEMA}, utf8 binary"
    )


@corpus_job
def run_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, and report digests of both results."""
    bpe = ByteBpe.from_rank_file(
        resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers)
    )
    return round_trip(read_table(spark, folder, "documents"), bpe).select(
        "doc_id",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("utf8", 256).alias("decoded_sha256"),
        zeroifnull(try_element_at("ends", lit(-1))).cast("long").alias("chars_covered"),
    )
