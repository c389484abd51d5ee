"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np


def find_maximal_segments(
    scores: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first index, last index and sum of each maximal segment, in order. Segments never cross `boundaries`.

    Scores are integers so that a segment's sum is exact regardless of the preceding values. A segment is maximal if all
    its proper subsegments have a lower sum and no longer segment containing it has that property.
    """
    prefix_sums = np.cumsum(scores, dtype=np.int64)
    positive_idx = np.flatnonzero(scores > 0)
    columns = (
        np.searchsorted(boundaries, positive_idx, "right"),
        positive_idx,
        prefix_sums[positive_idx] - scores[positive_idx],
        prefix_sums[positive_idx],
    )
    entries = zip(*(column.tolist() for column in columns), strict=True)
    segments = [
        segment
        for _, group in groupby(entries, key=lambda entry: entry[0])
        for segment in _scan(group)
    ]
    first, last, low, high, _ = np.array(segments, np.int64).reshape(-1, 5).T
    return first, last, high - low


def _scan(
    positive_entries: Iterator[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int, int]]:
    """Merge one sequence's positive scores into `(first, last, low, high, link)` segments.

    `low` and `high` are the prefix sums before and after a segment. `link` points to the nearest earlier segment with a
    smaller `low`. Following it skips the segments in between, which keeps the scan linear.
    """
    segments = []
    for _, last, low, high in positive_entries:
        first, link = last, len(segments) - 1
        while True:
            while link >= 0 and segments[link][2] >= low:
                link = segments[link][4]
            if link < 0 or segments[link][3] >= high:
                break
            first, _, low, _, prev_link = segments[link]
            del segments[link:]
            link = prev_link
        segments.append((first, last, low, high, link))
    return segments
