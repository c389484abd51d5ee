"""One-bit quantization with random rotation, and inner product estimation from packed bits (Gao and Long, 2024).

A vector is encoded as the signs of its rotated residual from the nearest centroid. One stored scalar makes inner
product estimates unbiased, and a second bounds their error.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendpulse.llm.batches import (
    sizes_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    to_padded_matrix,
)

CODE_SCHEMA = "struct<cluster: bigint, bits: binary, scale: double, error: double, distance: double>"
VALUES_PER_CHUNK = 1 << 16

_QUERY_BITS = 4
_CLUSTERING_STEPS = 8
_TINY = np.finfo(float).tiny


class QueryBitPlanes(NamedTuple):
    """Rotated unit queries quantized to `low + step * level`, with the levels stored as packed bit planes.

    `total` is the sum of a quantized query's components, and `rounding` is the L2 norm of its quantization error.
    """

    bits: np.ndarray
    low: np.ndarray
    step: np.ndarray
    total: np.ndarray
    rounding: np.ndarray

    def signed_sums(self, query_idx: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Compute the inner product of each selected query with each code's sign vector.

        `words` has one row per 64-bit word of the codes. The sum needs only bitwise ANDs and popcounts.
        """
        level_sums = np.zeros((len(query_idx), words.shape[1]), np.int32)
        and_buffer = np.empty(level_sums.shape, np.uint64)
        popcounts = np.empty(level_sums.shape, np.uint8)
        for plane in self.bits[::-1]:
            level_sums <<= 1
            for query_word, code_word in zip(plane[query_idx].T, words, strict=True):
                level_sums += np.bitwise_count(
                    np.bitwise_and(query_word[:, None], code_word, out=and_buffer),
                    out=popcounts,
                )
        code_popcounts = np.bitwise_count(words).sum(axis=0, dtype=np.int32)
        return (
            2
            * (self.step[query_idx] * level_sums + self.low[query_idx] * code_popcounts)
            - self.total[query_idx]
        )


@dataclass(frozen=True)
class Quantizer:
    """Cluster centroids and a random rotation matrix with one orthonormal row per dimension and one column per bit."""

    centers: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_clusters: int, min_bits: int, seed: int
    ) -> "Quantizer":
        """Fit up to `n_clusters` centroids by running k-means on the sample's distinct rows."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        rotation = np.linalg.qr(
            rng.standard_normal((64 * math.ceil(max(dim, min_bits) / 64), dim))
        ).Q.T
        points = (
            rng.permutation(np.unique(sample, axis=0))
            if len(sample)
            else np.zeros((1, dim))
        )
        quantizer = cls(points[:n_clusters], rotation)
        for _ in range(_CLUSTERING_STEPS):
            _, labels, sizes = np.unique(
                quantizer.clusters_of(points), return_inverse=True, return_counts=True
            )
            sums = np.add.reduceat(
                points[np.argsort(labels, kind="stable")], sizes_to_offsets(sizes)[:-1]
            )
            quantizer = cls(sums / sizes[:, None], rotation)
        return quantizer

    def vectors(self, embeddings: pa.Array) -> np.ndarray:
        """Convert embeddings to a matrix padded to the quantizer's dimension."""
        return to_padded_matrix(embeddings, len(self.rotation))

    def clusters_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centroid."""
        half_sq_norms = (self.centers**2).sum(axis=1) / 2
        chunks = np.array_split(
            vectors, 1 + len(vectors) * len(half_sq_norms) // (16 * VALUES_PER_CHUNK)
        )
        return np.concatenate(
            [
                (chunk @ self.centers.T - half_sq_norms).argmax(axis=1)
                for chunk in chunks
            ]
        )

    def encode(self, embeddings: pa.Array) -> pa.Array:
        """Encode vectors as `CODE_SCHEMA` structs, with the estimator's `scale` and standard `error` for a unit query."""
        vectors = self.vectors(embeddings)
        clusters = self.clusters_of(vectors)
        rotated = (vectors - self.centers[clusters]) @ self.rotation
        n_bits = rotated.shape[1]
        sq_norms = (rotated**2).sum(axis=1)
        scale = sq_norms / np.maximum(np.abs(rotated).sum(axis=1), _TINY)
        error = np.sqrt(np.maximum(n_bits * scale**2 - sq_norms, 0) / (n_bits - 1))
        packed = unflatten_bytes(
            np.packbits(rotated > 0),
            np.arange(len(vectors) + 1) * (n_bits // 8),
            pa.large_binary(),
        )
        columns = [clusters, packed.cast(pa.binary()), scale, error, np.sqrt(sq_norms)]
        return pa.StructArray.from_arrays(
            columns, ["cluster", "bits", "scale", "error", "distance"]
        )

    def planes(self, unit_queries: np.ndarray) -> QueryBitPlanes:
        """Rotate and quantize unit queries into bit planes for inner product estimation."""
        rotated = unit_queries @ self.rotation
        low = rotated.min(axis=1, keepdims=True)
        step = np.maximum(np.ptp(rotated, axis=1, keepdims=True), _TINY) / (
            2**_QUERY_BITS - 1
        )
        levels = np.rint((rotated - low) / step).astype(np.uint8)
        bits = np.array(
            [
                np.packbits(levels >> bit & 1, axis=1).view(np.uint64)
                for bit in range(_QUERY_BITS)
            ]
        )
        quantized = low + step * levels
        quantization_error = np.linalg.norm(quantized - rotated, axis=1, keepdims=True)
        return QueryBitPlanes(
            bits, low, step, quantized.sum(axis=1, keepdims=True), quantization_error
        )


def to_packed_words(bits: pa.Array) -> np.ndarray:
    """Convert stored codes to the packed 64-bit word layout expected by `QueryBitPlanes.signed_sums`."""
    return np.ascontiguousarray(
        flatten_bytes(bits)[0].view(np.uint64).reshape(len(bits), -1).T
    )


def normalize_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized vectors and their original norms."""
    norms = np.maximum(np.linalg.norm(vectors, axis=1), _TINY)
    return vectors / norms[:, None], norms
