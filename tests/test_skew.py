"""Tests that skew-aware operators return exactly the same results as their naive equivalents."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_entries, spark_partition_id

from millrace.operators.cdc.profiles import find_hot_keys
from millrace.operators.common.components import connected_components
from millrace.operators.common.folding import with_cumulative_entries
from millrace.operators.common.medians import exact_medians
from millrace.operators.common.ordered import (
    OrderedGroups,
    WindowFrame,
    next_value,
    running_max,
    previous_non_null,
    total,
)
from millrace.operators.common.skew import broadcast_if_small, lookup, measure_skew
from tests.building import make_df, sort_rows, collect_sorted


def make_skewed_rows(size=900):
    rng = random.Random(5)
    return [
        (
            rng.choice(["hot", str(rng.randrange(200))]),
            position**6,
            rng.choice([None, None, rng.randint(-50, 50)]),
        )
        for position in range(size)
    ]


SCHEMA = "key string, position bigint, value bigint"


def test_measure_skew_flags_only_hot_key(spark, eager_splitting):
    df = make_df(spark, make_skewed_rows(), SCHEMA)
    assert collect_sorted(
        df.filter(measure_skew(df, ["key"]).is_heavy()).select("key").distinct()
    ) == [("hot",)]


def test_measure_skew_flags_no_keys_in_small_table(spark):
    assert not measure_skew(
        make_df(spark, make_skewed_rows(), SCHEMA), ["key"]
    ).heavy_hashes


@pytest.mark.parametrize("span", WindowFrame)
def test_running_aggregates_match_python_reference(spark, eager_splitting, span):
    rows = make_skewed_rows()
    in_frame = {
        WindowFrame.BEFORE: int.__lt__,
        WindowFrame.THROUGH: int.__le__,
        WindowFrame.WHOLE: lambda *_: True,
    }[span]
    expected = []
    for key, position, _ in rows:
        frame_values = [
            value
            for row_key, row_pos, value in rows
            if row_key == key and in_frame(row_pos, position) and value is not None
        ]
        expected.append(
            (
                position,
                max(frame_values, default=None),
                sum(frame_values) if frame_values else None,
            )
        )

    df = make_df(spark, rows, SCHEMA)
    value = col("value")
    result_df = OrderedGroups(df, ["key"], ["position"]).scan(
        df, top=running_max(value, span), sum=total(value, span)
    )
    assert collect_sorted(result_df, "position", "top", "sum") == expected


@pytest.mark.parametrize(
    "kept",
    ["true", "value > 45 OR position % 97 = 0"],
    ids=["all rows", "most slices empty"],
)
def test_previous_and_next_values_match_python_reference(spark, eager_splitting, kept):
    df = make_df(spark, make_skewed_rows(), SCHEMA)
    value = col("value")
    rows = collect_sorted(df.filter(kept))
    expected = []
    for key, position, _ in rows:
        preceding = [
            row_value
            for row_key, row_pos, row_value in rows
            if row_key == key and row_pos < position and row_value is not None
        ]
        following = [
            row_value
            for row_key, row_pos, row_value in rows
            if row_key == key and row_pos > position
        ]
        expected.append(
            (
                key,
                position,
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
        )

    groups = OrderedGroups(df, ["key"], ["position"])
    result_df = groups.scan(
        df.filter(kept), last=previous_non_null(value), next=next_value(value)
    )
    assert collect_sorted(result_df, "key", "position", "last", "next") == expected


@pytest.fixture
def fixed_shuffles(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic execution on large data."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size, _ in collect_sorted(
            df.groupBy(spark_partition_id()).agg(count("*"), F.max("extra"))
        )
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_key_is_split_across_partitions(spark, eager_splitting, fixed_shuffles):
    df = spark.range(20_000).selectExpr(
        "IF(id % 2 = 0, -1, id) AS key", "id AS position"
    )
    lookup_df = df.select("key", lit(1).alias("extra")).distinct()
    assert largest_task_share(lookup(df, lookup_df, ["key"], ["position"])) < 0.3
    assert (
        largest_task_share(
            OrderedGroups(df, ["key"], ["position"]).scan(
                df, extra=total(lit(1), WindowFrame.THROUGH)
            )
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_regular_join(spark, eager_splitting, how):
    rows = make_skewed_rows()
    labels = {"hot": "H", "7": "seven", "unused": "?"}
    joined_df = lookup(
        make_df(spark, rows, SCHEMA),
        make_df(spark, labels.items(), "key string, label string"),
        ["key"],
        ["position"],
        how,
    )
    assert collect_sorted(joined_df) == sort_rows(
        (*row, labels.get(row[0])) for row in rows if how == "left" or row[0] in labels
    )


@pytest.mark.parametrize(
    "limit, strategy", [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_table_is_broadcast_only_if_measured_size_is_within_limit(
    spark, capsys, fixed_shuffles, limit, strategy
):
    spark.range(1000).join(broadcast_if_small(spark.range(100), limit), "id").explain()
    assert strategy in capsys.readouterr().out


def test_find_hot_keys_is_exact_on_high_cardinality_data(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 300 IN (1, 2, 4) THEN 'just' "
        "WHEN id % 300 = 5 THEN 'under' ELSE string(id) END"
    )
    changes_df = spark.range(300_000).selectExpr(
        "0 AS log_partition", f"{key_expr} AS row_key"
    )
    assert collect_sorted(find_hot_keys(changes_df)) == [
        (0, "just", 3000, 300_000),
        (0, "third", 100_000, 300_000),
    ]


def test_exact_medians_match_the_standard_library(spark, eager_splitting):
    rows = make_skewed_rows()
    values_by_key = defaultdict(list)
    for key, _, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    medians_df = exact_medians(make_df(spark, rows, SCHEMA), ["key"], col("value"))
    assert collect_sorted(medians_df) == sort_rows(
        (key, statistics.median(values), len(values))
        for key, values in values_by_key.items()
    )


@pytest.mark.parametrize("edges_per_task", [0, 100, 10_000])
def test_connected_components_finds_chain_hub_and_cycle_across_partitions(
    spark, fixed_shuffles, edges_per_task
):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    hub = [("hub", f"hub{n}") for n in range(200)]
    cycle = [(f"cycle{n}", f"cycle{(n + 1) % 9}") for n in range(9)] * 2
    edges = chain + hub + cycle + [("loop", "loop")]
    random.Random(2).shuffle(edges)

    nodes_by_component = defaultdict(list)
    edges_df = make_df(spark, edges, "a string, b string").repartition(8)
    for node, component in collect_sorted(
        connected_components(edges_df, edges_per_task)
    ):
        nodes_by_component[component].append(node)
    expected = [
        sorted({node for edge in subgraph for node in edge})
        for subgraph in (chain, cycle, hub)
    ]
    assert sorted(nodes_by_component.values()) == [*expected, ["loop"]]


def test_empty_graph_has_no_components(spark):
    assert (
        collect_sorted(connected_components(make_df(spark, [], "a string, b string")))
        == []
    )


@pytest.mark.parametrize("split", [False, True])
def test_entries_accumulate_across_chunks_and_slices(spark, request, split):
    if split:
        request.getfixturevalue("eager_splitting")
    rng = random.Random(3)
    updates = []
    state_by_key = defaultdict(dict)
    expected = {}
    for position in range(4000):
        key = rng.choice(["hot"] * 8 + ["a", f"cold{position % 300}"])
        written = {
            name: position
            for name in rng.choices("abcdef", [200, 50, 5, 1, 1, 1], k=rng.randrange(3))
        }
        updates.append((key, position, list(written.items())))
        state_by_key[key] = expected[position] = state_by_key[key] | written
    updates_df = make_df(
        spark,
        updates,
        "key string, position int, written array<struct<key:string,value:int>>",
    )
    result_df = with_cumulative_entries(updates_df, "key", ["position"])
    assert collect_sorted(result_df, "position", map_from_entries("entries")) == list(
        expected.items()
    )
