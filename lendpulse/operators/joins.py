"""Skew-resistant joins that avoid per-key Cartesian products."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lendpulse.operators.hot_keys import find_hot_keys
from lendpulse.operators.rows import union_by_name
from lendpulse.operators.timeline import (
    Timeline,
    apply_over_timeline,
    running_max,
    running_min,
)

# Broadcast thresholds for tables with a few narrow columns, by row count or by input file size.
_BROADCAST_ROWS = 1_000_000
_BROADCAST_BYTES = 8 << 20

# Maximum number of 64-bit words in a Bloom filter, and the number of bits each key sets within one word.
_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 3
# Words are packed into rows for the broadcast, since one row per word would take several times the filter's size.
_WORDS_PER_ROW = 32


def has_small_inputs(rows: DataFrame) -> bool:
    """Return whether a narrow table fits in one task, based on input file size alone. Does not trigger a job."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _BROADCAST_BYTES


def is_small(rows: DataFrame) -> bool:
    """Return whether a narrow table can be broadcast, counting its rows only if the file size is inconclusive."""
    return has_small_inputs(rows) or rows.count() <= _BROADCAST_ROWS


def join_aggregated_details(
    parents: DataFrame,
    details: DataFrame,
    key: str,
    aggregate_fn: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Join `parents`, which must be unique on `key`, to the result of `aggregate_fn(details, grouping_columns)`.

    A small parent table is broadcast, so unmatched details are dropped without a shuffle. Otherwise the details
    are Bloom-filtered with `screened` and aggregated before the join, which removes the key skew.
    """
    if is_small(parents):
        return aggregate_fn(details.join(broadcast(parents), key), parents.columns)
    return aggregate_fn(screened(details, parents, [key])[0], [key]).join(parents, key)


def screened(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches for the keys in `table`.

    Broadcasts a Bloom filter whose size is bounded regardless of the table's size. The false positive rate is about
    1% at ten million keys and grows beyond that. Equal keys, including nulls, always go to the same output.
    Every action on the results rebuilds and rebroadcasts the filter.
    """
    _require_same_key_types(rows, table, keys)
    word_index, mask = _bloom_filter_entry(xxhash64(*keys))
    offset = (word_index % _WORDS_PER_ROW).cast("int")
    entries = table.select(
        (word_index - offset).alias("_word"), offset.alias("place"), mask.alias("bits")
    )
    packed_words = array(
        *(expr(f"bit_or(IF(place = {i}, bits, 0))") for i in range(_WORDS_PER_ROW))
    )
    bloom_filter = broadcast(entries.groupBy("_word").agg(packed_words.alias("_bits")))
    might_contain = (word_index - offset == col("_word")) & (
        mask.bitwiseAND(get("_bits", offset)) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def _bloom_filter_entry(key_hash: Column) -> tuple[Column, Column]:
    mask = lit(0)
    for i in range(_BITS_PER_KEY):
        bit_index = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    return pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), _FILTER_WORDS), mask


def among(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join `rows` to `table`, which must be unique on `keys`. Only rows that pass `screened` are shuffled."""
    table = table.select(*keys)
    if is_small(table):
        return rows.join(broadcast(table), list(keys), "left_semi")
    return lookup_join(
        screened(rows, table, keys)[0], table, keys, "left_semi", picked_from=rows
    )


def apart_from(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join `rows` to `table`. This is the complement of `among` and has the same cost."""
    table = table.select(*keys)
    if is_small(table):
        return rows.join(broadcast(table), list(keys), "left_anti")
    candidates, unmatched = screened(rows, table, keys)
    return union_by_name(
        [lookup_join(candidates, table, keys, "left_anti", picked_from=rows), unmatched]
    )


def _require_same_key_types(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> None:
    if any(dict(rows.dtypes)[key] != dict(table.dtypes)[key] for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
    picked_from: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup `table` with at most one row per key. Supports left, inner, semi and anti joins.

    Rows with a hot key, which may be null, are not shuffled. They use a broadcast join against the one
    lookup row for each hot key. AQE skew join handling is not a substitute, as it does not apply when the
    table is aggregated by the join key. Passing `row_count` avoids an extra scan.

    If `rows` is an expensive subset, pass its source as `picked_from` to count and sample that instead.
    No task then receives more rows than it would when joining the entire source.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    _require_same_key_types(rows, table, keys)
    keys = list(keys)
    hot_keys = find_hot_keys(
        rows if picked_from is None else picked_from, keys, row_count=row_count
    )
    if hot_keys is None:
        return rows.join(table, keys, how)
    is_hot = hot_keys.contains_row()
    hot_lookup = broadcast(table.dropna(subset=keys).filter(is_hot))
    return union_by_name(
        [
            rows.filter(~is_hot).join(table, keys, how),
            rows.filter(is_hot).join(hot_lookup, keys, how),
        ]
    )


def last_before(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str
) -> DataFrame:
    """As-of join each distinct left row to the latest strictly earlier right row with the same key.

    The right row is returned in the struct column `match`, or null if there is none. Timestamp ties resolve to
    the greatest right row, comparing the remaining columns from left to right.
    """

    def match_backward(events: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.before(events, match=running_max(col("right")))

    return _asof_match(left, right, key, left_time, right_time, match_backward)


def first_from(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str
) -> DataFrame:
    """As-of join each distinct left row to the earliest right row with the same key at or after its timestamp.

    The right row is returned in the struct column `match`, or null if there is none. Timestamp ties resolve to
    the smallest right row, comparing the remaining columns from left to right.
    """

    def match_forward(events: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.after(events, match=running_min(col("right")))

    return _asof_match(left, right, key, left_time, right_time, match_forward)


def _asof_match(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    match_fn: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Union both sides into one timeline, with left rows first at equal timestamps, and apply `match_fn`.

    The `tie` column is a tiebreaker, so a hot key can be split even if all its rows share one timestamp.
    """

    def to_events(rows: DataFrame, time_col: str, side: str) -> DataFrame:
        row = struct(
            time_col, *(name for name in rows.columns if name not in (key, time_col))
        )
        columns = {
            "at": col(time_col),
            "is_right": lit(side == "right"),
            "tie": xxhash64(row),
            side: row,
        }
        return rows.select(
            key, *(column.alias(name) for name, column in columns.items())
        )

    def match_left_rows(events: DataFrame, timeline: Timeline) -> DataFrame:
        match = when(col("at").isNotNull(), col("match")).alias("match")
        return (
            match_fn(events.distinct(), timeline)
            .filter(~col("is_right"))
            .select(key, "left.*", match)
        )

    candidates = right.filter(col(key).isNotNull() & col(right_time).isNotNull())
    all_events = union_by_name(
        [to_events(left, left_time, "left"), to_events(candidates, right_time, "right")]
    )
    return apply_over_timeline(
        all_events, [key], ["at", "is_right", "tie"], match_left_rows
    )
