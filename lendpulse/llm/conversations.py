"""Repair conversations so that each consists of an optional system turn followed by user/assistant pairs.

The edits are keep (K, cost 0), reassign the role (R, 2), delete (D, 3) and insert an empty turn (I, 2). Blank and
duplicate rows must be deleted, and retaining a truncated row costs 1 extra. The minimum-cost edit sequence is chosen,
with ties broken by the lexicographically smallest audit string (the concatenated edit codes).

Long conversations are split into chunks, identified by the `stretch` column. Each chunk is collapsed to its
minimum-cost transitions between grammar states, and the same shortest-path search over those transitions determines
each chunk's start and end states. No task has to hold an entire long conversation in memory.
"""

from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lendpulse.llm.batches import sanitize_text
from lendpulse.llm.edit_lattice import (
    Lattice,
    Transition,
    collapse_lattice,
    find_shortest_path,
    replay_transitions,
)
from lendpulse.operators.joins import among, apart_from, lookup_join
from lendpulse.operators.numbering import with_row_index
from lendpulse.operators.rows import union_by_name
from lendpulse.session import materialize

CHUNK_ROWS = 1024
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Grammar states, named for the most recent turn. A complete conversation returns to the initial state.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_EXPECTED_NEXT_ROLE = {
    _NOTHING: _USER,
    _SYSTEM: _USER,
    _USER: _ASSISTANT,
    _ASSISTANT: _USER,
}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_INSERT_TRANSITIONS = tuple(
    Transition(state, next_state, 2, "I", advances=False)
    for state, next_state in _EXPECTED_NEXT_ROLE.items()
)
_FINAL_TRANSITIONS = (
    *_INSERT_TRANSITIONS,
    Transition(_NOTHING, _NOTHING, 0, ""),
    Transition(_ASSISTANT, _NOTHING, 0, ""),
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: bigint, letter: string>>"
)
_BOUNDARY_STATES_SCHEMA = "array<struct<first: int, last: int>>"
_REPAIR_SCHEMA = "struct<cost: bigint, audit: string, kept: array<struct<edit: string, step: int, role: string>>>"
_CHUNK_KEYS = ["conversation", "stretch"]


def repair_conversations(turns: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Repair `(conv_id, turn, role, text)` rows and return one row per chunk of at most `chunk_rows` input rows.

    The output columns are `conv_id`, `stretch` (zero-based chunk index), `stretches` (chunk count), `COUNT_COLUMNS`,
    `audit` and `repaired`, an array of `(turn, role, text, edit)`. To get the result for a full conversation, sum the
    counts and concatenate `audit` and `repaired` in chunk order. That result does not depend on `chunk_rows`.

    Each row is flagged with the first fault that applies: `blank` (only ASCII whitespace), `duplicate` (same role and
    text as an earlier row) or `truncated` (not ending in `.`, `!` or `?`). `gaps` counts missing turn numbers, and
    `illegal` counts invalid role transitions between adjacent rows. Roles are identified by their first letter.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, and rows
    with a null `conv_id` form one conversation. Repeated rows count as duplicates. Empty input returns no rows, and
    other columns are ignored. Texts of any length stay in the JVM, and those of short conversations are shuffled once.
    """
    if chunk_rows < 2:
        raise ValueError("a stretch needs room for at least two rows")
    key = struct("conv_id").alias("conversation")
    turns = turns.select(
        key,
        col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text(),
    )
    turn_counts = turns.groupBy("conversation.conv_id").count()
    long_conversations = materialize(
        turn_counts.where(col("count") > chunk_rows).select(key, "count")
    )
    max_turns = long_conversations.agg(F.max("count")).first()[0]
    if max_turns is None:
        return _repair_chunks(_chunk_short_conversations(turns))
    chunks = materialize(
        _chunk_long_conversations(
            among(turns, long_conversations, ["conversation"]), chunk_rows
        )
    )
    chunk_transitions = chunks.select(
        *_CHUNK_KEYS,
        _apply_search_udf(
            lambda symbols: _collapse_to_tuples(_lattice(symbols)),
            _TRANSITIONS_SCHEMA,
            "marks",
        ).alias("moves"),
    )
    resolved_chunks = chunks.join(
        _resolve_boundary_states(
            chunk_transitions, (max_turns - 1) // chunk_rows, chunk_rows
        ),
        _CHUNK_KEYS,
    )
    return union_by_name(
        map(
            _repair_chunks,
            [
                _chunk_short_conversations(
                    apart_from(turns, long_conversations, ["conversation"])
                ),
                resolved_chunks,
            ],
        )
    )


def explode_repaired_turns(stretches: DataFrame) -> DataFrame:
    """Return `(conv_id, stretch, place, turn, role, text, edit)` per repaired turn. Inserted turns have a null `turn`."""
    exploded = stretches.select(
        "conv_id", "stretch", posexplode("repaired").alias("place", "entry")
    )
    return exploded.select("conv_id", "stretch", "place", "entry.*")


def _chunk_short_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each short conversation into a single chunk."""
    turn_window = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "place"
    )
    annotated = turns.withColumns(
        {
            "place": row_number().over(turn_window),
            "before": lag(_turn_header()).over(turn_window),
        }
    )
    annotated = annotated.withColumn("repeats", row_number().over(duplicate_window) > 1)
    chunks = _aggregate_chunks(
        annotated.withColumns(
            {"stretch": lit(0).cast("long"), "stretches": lit(1).cast("long")}
        )
    )
    return chunks.withColumns({"first": lit(_NOTHING), "last": lit(_NOTHING)})


def _chunk_long_conversations(turns: DataFrame, chunk_rows: int) -> DataFrame:
    """Split long conversations into chunks, using row index joins instead of the windows in `_chunk_short_conversations`."""
    turns = materialize(turns.withColumn("tie", monotonically_increasing_id()))
    turns = with_row_index(
        turns, ["conversation", "turn", "role", "text", "tie"], "place"
    )
    turns = turns.withColumn(
        "content", struct("conversation", "role", sha2("text", 256).alias("digest"))
    )
    first_occurrences = turns.groupBy("content").agg(F.min("place").alias("first_seen"))
    index_ranges = turns.groupBy("conversation").agg(
        F.min("place").alias("begin"), F.max("place").alias("end")
    )
    previous_turns = turns.select(
        (col("place") + 1).alias("place"), _turn_header().alias("before")
    )

    metadata = lookup_join(
        turns.select("conversation", "content", "place"), first_occurrences, ["content"]
    ).drop("content")
    metadata = lookup_join(materialize(metadata), index_ranges, ["conversation"]).drop(
        "conversation"
    )
    annotated = turns.join(metadata, "place").join(previous_turns, "place", "left")
    row_index = col("place")
    start_index = col("begin")
    return _aggregate_chunks(
        annotated.withColumns(
            {
                "repeats": row_index > col("first_seen"),
                "before": when(row_index > start_index, col("before")),
                "stretch": _integer_divide(row_index - start_index, chunk_rows),
                "stretches": _integer_divide(col("end") - start_index, chunk_rows) + 1,
            }
        )
    )


def _turn_header() -> Column:
    return struct("turn", substring("role", 1, 1).alias("initial"))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _aggregate_chunks(turns: DataFrame) -> DataFrame:
    """Compute each chunk's fault counts, ordered `rows` and `marks` (the input symbols for `_lattice`)."""
    role_initial = _turn_header()["initial"]
    fault = (
        when(~col("text").rlike(f"[^{_WHITESPACE_CHARS}]"), "blank")
        .when(col("repeats"), "duplicate")
        .when(
            ~right(rtrim("text", lit(" \t\n\v\f\r")), lit(1)).isin(*".!?"), "truncated"
        )
    )
    role_code = when(role_initial.isin(*"sua"), role_initial).otherwise("x")
    symbol = (
        when(isnull("fault"), role_code)
        .when(col("fault") == "truncated", upper(role_code))
        .otherwise("-")
    )
    grouped = turns.withColumn("fault", fault).groupBy(*_CHUNK_KEYS, "stretches")
    chunks = grouped.agg(
        F.sum(greatest(col("turn") - col("before.turn") - 1, lit(0))).alias("gaps"),
        *(
            count_if(col("fault") == name).alias(name)
            for name in ("blank", "duplicate", "truncated")
        ),
        count_if(~concat("before.initial", role_initial).isin("su", "ua", "au")).alias(
            "illegal"
        ),
        sort_array(
            collect_list(struct("place", symbol.alias("mark"), "turn", "role", "text"))
        ).alias("rows"),
    )
    end_symbol = when(col("stretch") == col("stretches") - 1, "$")
    return chunks.withColumn("marks", concat_ws("", "rows.mark", end_symbol))


def _lattice(symbols: str) -> Lattice:
    """Build one lattice step per symbol: a role initial (uppercase if truncated), `-` (forced delete) or `$` (end)."""
    transitions_by_symbol = {
        symbol: _get_transitions(symbol) for symbol in set(symbols)
    }
    return [transitions_by_symbol[symbol] for symbol in symbols]


def _get_transitions(symbol: str) -> tuple[Transition, ...]:
    if symbol == "$":
        return _FINAL_TRANSITIONS
    transitions = [Transition(state, state, 3, "D") for state in _STATES]
    penalty = int(symbol.isupper())
    if symbol != "-":
        for state, next_state in _EXPECTED_NEXT_ROLE.items():
            role_matches = symbol.lower() == _ROLES[next_state][0]
            transitions.append(
                Transition(state, next_state, penalty, "K")
                if role_matches
                else Transition(state, next_state, 2 + penalty, "R")
            )
    if symbol in "sS":
        transitions.append(Transition(_NOTHING, _SYSTEM, penalty, "K"))
    return (*_INSERT_TRANSITIONS, *transitions)


def _collapse_to_tuples(lattice: Lattice) -> list[tuple]:
    return [transition[:4] for transition in collapse_lattice(lattice, _STATES)]


def _resolve_boundary_states(
    chunk_transitions: DataFrame, max_chunk_index: int, fan_in: int
) -> DataFrame:
    """Resolve each chunk's `first` and `last` states from its `moves`, combining at most `fan_in` chunks per search."""

    def build_lattice(members: list[list[dict]]) -> Lattice:
        return [[Transition(**fields) for fields in member] for member in members]

    def find_boundary_states(
        members: list[list[dict]], start_state: int, end_state: int
    ) -> list[tuple[int, int]]:
        _, audit = find_shortest_path(build_lattice(members), start_state, end_state)
        return [
            transition[:2]
            for _, transition in replay_transitions(
                build_lattice(members), start_state, audit
            )
        ]

    members = sort_array(collect_list(struct("stretch", "moves"))).alias("members")
    groups = chunk_transitions.groupBy(
        "conversation", _integer_divide(col("stretch"), fan_in).alias("group")
    ).agg(members)
    groups = materialize(groups.withColumnRenamed("group", "stretch"))
    if max_chunk_index < fan_in:
        groups = groups.withColumns({"first": lit(_NOTHING), "last": lit(_NOTHING)})
    else:
        transitions = _apply_search_udf(
            lambda members: _collapse_to_tuples(build_lattice(members)),
            _TRANSITIONS_SCHEMA,
            "members.moves",
        )
        groups = groups.join(
            _resolve_boundary_states(
                groups.select(*_CHUNK_KEYS, transitions.alias("moves")),
                max_chunk_index // fan_in,
                fan_in,
            ),
            _CHUNK_KEYS,
        )
    resolved_groups = groups.withColumn(
        "ends",
        _apply_search_udf(
            find_boundary_states,
            _BOUNDARY_STATES_SCHEMA,
            "members.moves",
            "first",
            "last",
        ),
    )
    exploded = resolved_groups.select(
        "conversation", inline(arrays_zip("members", "ends"))
    )
    return exploded.select("conversation", "members.stretch", "ends.*")


def _repair_chunks(stretches: DataFrame) -> DataFrame:
    def repair_chunk(
        symbols: str, start_state: int, end_state: int
    ) -> tuple[int, str, list[tuple]]:
        lattice = _lattice(symbols)
        cost, audit = find_shortest_path(lattice, start_state, end_state)
        transitions = [
            (step, transition)
            for step, transition in replay_transitions(lattice, start_state, audit)
            if transition.letter != "D"
        ]
        return (
            cost,
            audit,
            [
                (transition.letter, step, _ROLES.get(transition.target))
                for step, transition in transitions
            ],
        )

    @arrow_udf(_REPAIR_SCHEMA)
    def repair_udf(
        symbols: pa.Array, start_states: pa.Array, end_states: pa.Array
    ) -> pa.Array:
        # Most conversations follow one of a few patterns, so memoize the search within each batch.
        return pa.array(
            map(
                cache(repair_chunk),
                symbols.to_pylist(),
                start_states.to_pylist(),
                end_states.to_pylist(),
            ),
            arrow_type,
        )

    def build_repaired_turn(entry: Column) -> Column:
        row = when(entry["edit"] != "I", col("rows")[entry["step"]])
        edit = entry["edit"]
        role = when(edit == "K", row["role"]).otherwise(entry["role"])
        columns = {
            "turn": row["turn"],
            "role": role,
            "text": coalesce(row["text"], lit("")),
            "edit": edit,
        }
        return struct(*(column.alias(name) for name, column in columns.items()))

    arrow_type = to_arrow_type(DataType.fromDDL(_REPAIR_SCHEMA))
    with_repairs = stretches.withColumn(
        "repair", repair_udf("marks", "first", "last")
    ).select("*", "repair.*")
    repaired = transform("kept", build_repaired_turn).alias("repaired")
    return with_repairs.select(
        "conversation.conv_id",
        "stretch",
        "stretches",
        *COUNT_COLUMNS,
        "audit",
        repaired,
    )


def _apply_search_udf(search: Callable, result_type: str, *columns: str) -> Column:
    """Apply `search` to each row's `columns` using an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(search, *(array.to_pylist() for array in arrays)), arrow_type
        )

    return arrow_udf(apply_to_batch, result_type)(*columns)
