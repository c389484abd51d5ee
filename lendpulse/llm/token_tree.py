"""A hierarchical softmax tree for a vocabulary of any size, computed arithmetically from token ids.

Ids are assigned by frequency band, and alphabetically within each band. The root selects the band. Each band is a
balanced binary subtree, so its upper nodes (forks) split on features that context can predict: case, script,
language and stem.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from lendpulse.llm.batches import sizes_to_offsets

# Padding id that separates texts. It belongs to no band because it is never predicted.
PAD_ID = 0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Ids below this limit get their band from a lookup table; the rest use binary search.
_MAX_PRECOMPUTED_IDS = 1 << 17


class TreePaths(NamedTuple):
    """Each token's band, plus the weight row and branch direction (1 or -1) of every fork on its path.

    Forks are grouped by height above the leaf. With tokens sorted by `order`, deepest first, each height covers only a
    prefix of the tokens, whose length is stored in `widths`. Values can thus map between tokens and forks by slicing.
    """

    bands: np.ndarray
    order: np.ndarray
    widths: list[int]
    forks: np.ndarray
    sides: np.ndarray

    def to_forks(self, values: np.ndarray) -> np.ndarray:
        """Copy each token's value to every fork on its path."""
        return _concat_prefixes(values.take(self.order, axis=0), self.widths)

    def to_tokens(self, values: np.ndarray) -> np.ndarray:
        """Sum the fork values along each token's path."""
        sums = np.zeros((len(self.order), *values.shape[1:]), values.dtype)
        offset = 0
        for width in self.widths:
            sums[:width] += values[offset : offset + width]
            offset += width
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return sums.take(inverse_order, axis=0)


def _concat_prefixes(values: np.ndarray, widths: list[int]) -> np.ndarray:
    return np.concatenate([values[:width] for width in widths])


@dataclass(frozen=True)
class TokenTree:
    """Frequency bands with token counts `sizes` and total occurrence counts `uses`. Token ids start at 1.

    To bound the network's weight count, ids beyond the first `own_symbols` and forks beyond a band's first `own_forks`
    each map to a pool of `shared_rows` weight rows. Every token still has a unique path.
    """

    sizes: np.ndarray
    uses: np.ndarray
    own_symbols: int = 1 << 14
    own_forks: int = 1 << 10
    shared_rows: int = 1 << 11

    @cached_property
    def _first_ids(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes) + 1

    @cached_property
    def _first_bands(self) -> np.ndarray:
        ids = np.arange(min(self._first_ids[-1], _MAX_PRECOMPUTED_IDS))
        return (np.searchsorted(self._first_ids, ids, "right") - 1).astype(np.int8)

    @cached_property
    def _first_forks(self) -> np.ndarray:
        return (
            sizes_to_offsets(np.minimum(self.sizes, self.own_forks)) + self.shared_rows
        )

    @property
    def symbol_rows(self) -> int:
        """The number of embedding rows indexed by `symbols`."""
        return self.shared_rows + min(int(self._first_ids[-1]), self.own_symbols)

    @property
    def fork_rows(self) -> int:
        """The number of fork weight rows indexed by `paths`."""
        return int(self._first_forks[-1])

    def symbols(self, ids: np.ndarray) -> np.ndarray:
        """Return each id's input embedding row. Rare tokens share a row with their alphabetical neighbors."""
        symbols = ids + self.shared_rows
        rare_indices = np.flatnonzero(ids >= self.own_symbols)
        bands, positions = self._locate(ids[rare_indices])
        symbols[rare_indices] = positions * self.shared_rows // self.sizes[bands]
        return symbols

    def paths(self, ids: np.ndarray) -> TreePaths:
        """Return each token's path. Fork n has children 2n and 2n + 1; in a band of size s, leaves start at s."""
        bands, positions = self._locate(ids)
        leaves = self.sizes[bands] + positions
        depths = (np.frexp(leaves)[1] - 1).astype(np.int8)
        order = np.argsort(-depths, kind="stable")
        widths = (len(ids) - np.cumsum(np.bincount(depths, minlength=1))).tolist()
        children = _concat_prefixes(leaves[order], widths) >> np.repeat(
            np.arange(len(widths)), widths
        )
        parents = children >> 1
        forks = _concat_prefixes(self._first_forks[bands[order]], widths) + parents
        shared = np.flatnonzero(parents >= self.own_forks)
        forks[shared] = (forks[shared].view(np.uint64) * _HASH_MULTIPLIER >> 32).astype(
            np.uint32
        ) % self.shared_rows
        return TreePaths(
            bands,
            order,
            widths,
            forks,
            ((children.astype(np.int8) & 1) * 2 - 1).astype(np.float32),
        )

    def _locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bands = self._first_bands.take(ids, mode="clip").astype(np.intp)
        rare_indices = np.flatnonzero(ids >= _MAX_PRECOMPUTED_IDS)
        bands[rare_indices] = (
            np.searchsorted(self._first_ids, ids[rare_indices], "right") - 1
        )
        return bands, ids - self._first_ids[bands]
