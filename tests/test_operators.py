"""Tests comparing the DataFrame operators with brute-force reference implementations on skewed data."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from lendpulse.operators import joins
from lendpulse.operators.graphs import connected_components, trace_to_roots
from lendpulse.operators.hot_keys import find_hot_keys
from lendpulse.operators.joins import first_from, last_before, lookup_join
from lendpulse.operators.numbering import with_row_index
from lendpulse.operators.series import rank_by_value, pack, unpack
from lendpulse.operators.timeline import (
    Timeline,
    apply_over_timeline,
    running_max,
    running_min,
    total,
)
from tests.support import series_to_pairs, make_df, rows_of, tiny_tasks, sorted_rows


def make_skewed_rows(row_count, seed, times=40):
    """Generate (key, time, id) rows where about a third have key 0 and a sixth have a null key."""
    rng = random.Random(seed)
    keys = (
        rng.choice([0, 0, None, *rng.sample(range(1, 60), 3)]) for _ in range(row_count)
    )
    return [
        (key, rng.choice([None, *range(times)]), row_id)
        for row_id, key in enumerate(keys)
    ]


@pytest.mark.parametrize("order", ["id", "one_instant"])
def test_hot_key_is_split_into_balanced_slices(spark, order):
    df = spark.range(90_000).withColumns(
        {"key": expr("if(id % 3 = 0, -1, id)"), "one_instant": lit(7)}
    )
    hot_keys = find_hot_keys(df, ["key"], list(dict.fromkeys([order, "id"])))
    slice_counts = (
        hot_keys.with_slice(df.filter(hot_keys.contains_row()), "slice")
        .groupBy("key", "slice")
        .count()
        .collect()
    )
    assert {row.key for row in slice_counts} == {-1}
    assert max(row["count"] for row in slice_counts) < 90_000 / 8


@pytest.mark.parametrize("cuts", ["its own", "those of other rows", "none"])
def test_timeline_aggregates_are_independent_of_slice_boundaries(spark, cuts):
    schema = "key int, time int, id int"
    rows = make_skewed_rows(1200, seed=1)
    keys, order_columns = ["key"], ["time", "id"]

    def compute_running_aggregates(df, timeline):
        lookback_df = timeline.before(
            df, total=total(col("time")), top=running_max(col("id"))
        )
        return timeline.after(lookback_df, bottom=running_min(col("top"))).select(
            "id", "total", "top", "bottom"
        )

    if cuts == "its own":
        result_df = apply_over_timeline(
            make_df(spark, schema, rows),
            keys,
            order_columns,
            compute_running_aggregates,
        )
    else:
        other_df = make_df(
            spark,
            schema,
            [] if cuts == "none" else make_skewed_rows(900, seed=2, times=5),
        )
        result_df = compute_running_aggregates(
            make_df(spark, schema, rows),
            Timeline(keys, order_columns, find_hot_keys(other_df, keys, order_columns)),
        )

    expected = []
    for key in {row[0] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] is not None, row[1], row[2]),
        )
        running_max_ids = [
            max((row[2] for row in key_rows[:index]), default=None)
            for index in range(len(key_rows))
        ]
        for index, (_, _, row_id) in enumerate(key_rows):
            running_total = sum(row[1] or 0 for row in key_rows[:index])
            expected.append(
                (
                    row_id,
                    running_total,
                    running_max_ids[index],
                    min(running_max_ids[index + 1 :], default=None),
                )
            )
    assert rows_of(result_df) == sorted_rows(expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how):
    df = make_df(spark, "key int, time int, id int", make_skewed_rows(1200, seed=3))
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(key, f"n{key}") for key in [None, *range(0, 60, 2)]],
    )
    assert rows_of(lookup_join(df, lookup_df, ["key"], how)) == rows_of(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            make_df(spark, "key int", []), make_df(spark, "key bigint", []), ["key"]
        )


@pytest.mark.parametrize(
    ("join", "qualifies", "best"),
    [(last_before, int.__lt__, max), (first_from, int.__ge__, min)],
)
def test_as_of_joins_match_brute_force_search(spark, join, qualifies, best):
    left_rows = make_skewed_rows(700, seed=4) * 2
    right_rows = make_skewed_rows(500, seed=5) * 2
    joined_df = join(
        make_df(spark, "key int, asked int, id int", left_rows),
        make_df(spark, "key int, offered int, offer int", right_rows),
        "key",
        "asked",
        "offered",
    )

    def find_expected_match(key, left_time):
        if key is None or left_time is None:
            return None
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key and row[1] is not None and qualifies(row[1], left_time)
        ]
        return best(candidates)[1] if candidates else None

    expected = [
        (row_id, find_expected_match(key, left_time))
        for key, left_time, row_id in set(left_rows)
    ]
    assert rows_of(joined_df.select("id", "match.offer")) == sorted_rows(expected)


def test_trace_to_roots_handles_long_chains_fan_out_and_cycles(spark):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= dict.fromkeys(range(100, 400), 40)
    parents |= {
        500: 500,
        501: 500,
        502: None,
        600: 601,
        601: 602,
        602: 600,
        603: 602,
        700: 701,
        701: 700,
    }

    def build_expected_row(node):
        path = [node]
        while (parent := parents[path[-1]]) in parents and parent != path[-1]:
            if parent in path:
                return node, None, None, None
            path.append(parent)
        return node, path[-1], len(path) - 1, sum(path)

    nodes_df = make_df(
        spark,
        "node bigint, parent bigint, weight bigint",
        [(n, p, n) for n, p in parents.items()],
    )
    assert rows_of(trace_to_roots(nodes_df)) == sorted_rows(
        map(build_expected_row, parents)
    )


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_connected_components_are_found_across_tasks(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("lendpulse.operators.graphs._LINKS_PER_TASK", links_per_task)
    rng = random.Random(6)
    nodes = rng.sample(range(-(2**60), 2**60), 1500)
    chain_nodes = nodes[:600]
    star_nodes = nodes[600:1100]
    remaining_nodes = nodes[1100:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *((star_nodes[0], node) for node in star_nodes),
    ]
    edges += [tuple(rng.sample(remaining_nodes, 2)) for _ in range(150)]

    expected_components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected_components[src] | expected_components[dst]
        expected_components |= dict.fromkeys(merged, merged)

    with tiny_tasks(spark):
        component_ids = dict(
            connected_components(
                make_df(spark, "a bigint, b bigint", edges * 2)
            ).collect()
        )
    component_sizes = Counter(component_ids.values())
    assert component_ids.keys() == expected_components.keys()
    assert all(
        component_ids[node] in members
        and component_sizes[component_ids[node]] == len(members)
        for node, members in expected_components.items()
    )


@pytest.fixture(params=[True, False], ids=["few rows", "many rows"])
def either_size(request, monkeypatch):
    monkeypatch.setattr(
        "lendpulse.operators.series.has_small_inputs", lambda _: request.param
    )


def test_rank_by_value_returns_expected_schema_for_empty_input(spark, either_size):
    ranked_df = rank_by_value(make_df(spark, "label string, value double", []))
    assert (
        ranked_df.dtypes == [("ord", "int"), ("label", "string"), ("value", "double")]
        and not ranked_df.collect()
    )


def test_rank_by_value_avoids_skew_for_ties_with_shared_label_prefix(
    spark, monkeypatch
):
    monkeypatch.setattr("lendpulse.operators.series.has_small_inputs", lambda _: False)
    scores = [(f"agent{number:04}", 100.0) for number in range(4000)]
    with tiny_tasks(spark):
        ranked_df = rank_by_value(
            make_df(spark, "label string, value double", scores).repartition(3)
        )
    rows_per_task = Counter(
        file_name
        for (file_name,) in ranked_df.selectExpr("input_file_name()").collect()
    )
    assert (
        series_to_pairs(ranked_df) == scores
        and max(rows_per_task.values()) < len(scores) / 4
    )


def test_rank_by_value_breaks_ties_by_code_point_with_nulls_first(spark, either_size):
    scores = [("b", 5.0), ("B", 5.0), (None, 5.0), ("z", 9.0), ("é", 5.0), ("a", -1.0)]
    ranked = series_to_pairs(
        rank_by_value(
            make_df(spark, "label string, value double", scores).repartition(3)
        )
    )
    assert [label for label, _ in ranked] == ["z", None, "B", "b", "é", "a"]


def test_rank_by_value_orders_tied_values_across_groups(spark, either_size):
    labels = [None, "", "1", *(f"{number}x" for number in range(500))]
    scores = [
        (label, 80.0 if index % 7 else 90.0) for index, label in enumerate(labels, 1)
    ]
    ranked = series_to_pairs(
        rank_by_value(
            make_df(spark, "label string, value double", scores).repartition(3)
        )
    )
    assert ranked == sorted(
        scores, key=lambda score: (-score[1], score[0] is not None, score[0] or "")
    )


def test_pack_and_unpack_preserve_order_and_nulls(spark):
    points = [(3, "c", None), (1, None, 1.5), (2, None, None)]
    packed_df = pack(
        make_df(spark, "ord int, label string, value double", points).repartition(3)
    )
    assert tuple(packed_df.first()) == ([None, None, "c"], [1.5, None, None])
    assert rows_of(unpack(packed_df)) == sorted_rows(points)


@pytest.mark.parametrize(
    "filter_words",
    [None, 1, 1 << 21],
    ids=["broadcast", "full filter", "sparse filter"],
)
def test_semi_and_anti_joins_match_standard_joins(spark, monkeypatch, filter_words):
    if filter_words:
        monkeypatch.setattr(joins, "is_small", lambda df: False)
        monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    keys = [None, *range(300), *[6] * 400, *[7] * 400]
    left_df = make_df(
        spark, "key bigint, value int", [(key, value) for value, key in enumerate(keys)]
    )
    right_df = make_df(
        spark, "key bigint", [(key,) for key in (None, *range(0, 400, 3))]
    )
    assert rows_of(joins.among(left_df, right_df, ["key"])) == rows_of(
        left_df.join(right_df, "key", "left_semi")
    )
    assert rows_of(joins.apart_from(left_df, right_df, ["key"])) == rows_of(
        left_df.join(right_df, "key", "left_anti")
    )


def test_bloom_filter_has_low_false_positive_rate(spark, monkeypatch):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 2048)
    candidates_df, unmatched_df = joins.screened(
        spark.range(110_000), spark.range(10_000), ["id"]
    )
    assert 10_000 < candidates_df.count() == 110_000 - unmatched_df.count() < 11_500


@pytest.mark.parametrize(
    ("join", "kept"), [(joins.among, 1100), (joins.apart_from, 900)]
)
def test_join_builds_bloom_filter_once_and_still_handles_hot_key(
    spark, monkeypatch, join, kept
):
    keys_read = spark.sparkContext.accumulator(0)
    original_screened = joins.screened

    def count_keys_read(batches):
        for batch in batches:
            keys_read.add(batch.num_rows)
            yield batch

    def spy_on_screened(left_df, right_df, join_keys):
        return original_screened(
            left_df, right_df.mapInArrow(count_keys_read, right_df.schema), join_keys
        )

    monkeypatch.setattr(joins, "is_small", lambda df: False)
    monkeypatch.setattr(joins, "screened", spy_on_screened)
    result_df = join(
        spark.range(2000).selectExpr("IF(id < 1000, id, 7) AS id"),
        spark.range(0, 100, 1, 1),
        ["id"],
    )
    assert (len(result_df.collect()), keys_read.value) == (kept, 100)
    hot_key_hash = spark.range(7, 8).select(xxhash64("id")).first()[0]
    assert (
        str(hot_key_hash) in result_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_large_bloom_filter_is_broadcast_with_low_size_overhead(spark, capsys):
    candidates_df, _ = joins.screened(spark.range(1000), spark.range(4_000_000), ["id"])
    assert len(candidates_df.collect()) == 1000
    candidates_df.explain("formatted")
    (broadcast_size_mib,) = re.findall(
        r"BroadcastQueryStage.*sizeInBytes=([\d.]+) MiB", capsys.readouterr().out
    )
    assert float(broadcast_size_mib) < 40


@pytest.mark.parametrize("size", [0, 1000])
def test_row_index_follows_sort_order_across_partitions(spark, size):
    with tiny_tasks(spark):
        indexed_df = with_row_index(spark.range(size), [desc("id")], "place")
    assert sorted(indexed_df.collect()) == [(n, size - 1 - n) for n in range(size)]
