"""Tests comparing the generic operators with brute-force Python implementations."""

import itertools
import random
from collections import defaultdict

import pytest

from storeline.operators import graph, joins, sequences
from storeline.operators.keyed import diff_snapshots, last_per_key, compute_net_change
from storeline.sources.files import create_literal_df
from tests.support import assert_rows, collect_tuples

EVENT_SCHEMA = "key bigint, at bigint, value bigint"


def random_events(seed: int) -> list[tuple]:
    """Generate skewed events, with about half on key 0 and some null values."""
    rng = random.Random(seed)
    return [
        (rng.choice([0, rng.randrange(12)]), ts, rng.choice([None, *range(-9, 9)]))
        for ts in rng.sample(range(-300, 300), 240)
    ]


def group_events_by_key(events: list[tuple]) -> list[list[tuple]]:
    sorted_events = sorted(events, key=lambda event: event[:2])
    return [
        list(rows)
        for _, rows in itertools.groupby(sorted_events, lambda event: event[0])
    ]


def shortest_distances(edges: list[tuple], start) -> dict:
    distances, frontier = {start: 0}, {start}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_last_per_key_returns_entire_row_including_nulls(spark):
    df = create_literal_df(
        spark, [(1, 1, 5), (1, 2, None), (1, 2, None), (None, 1, 7)], EVENT_SCHEMA
    )
    assert_rows(last_per_key(df, ["key"], "at"), [(1, 2, None), (None, 1, 7)])


def test_applying_diff_reproduces_new_snapshot(spark):
    rng = random.Random(2)
    old_snapshot, new_snapshot = (
        {
            key: (rng.choice([None, 1]), rng.choice([None, 1]))
            for key in rng.sample(range(60), 40)
        }
        for _ in range(2)
    )
    snapshot_dfs = [
        create_literal_df(
            spark, [(key, *values) for key, values in snapshot.items()], EVENT_SCHEMA
        )
        for snapshot in (old_snapshot, new_snapshot)
    ]
    for key, op, ts, value, changed_columns in collect_tuples(
        diff_snapshots(*snapshot_dfs, "key")
    ):
        old_values = old_snapshot.pop(key, None)
        assert (old_values is None) == (op == "c")
        comparisons = (
            zip(("at", "value"), old_values, (ts, value), strict=True)
            if op == "u"
            else ()
        )
        assert changed_columns == tuple(
            name for name, old, new in comparisons if old != new
        )
        assert changed_columns or op != "u"
        if op != "d":
            old_snapshot[key] = (ts, value)
    assert old_snapshot == new_snapshot


def test_net_change_omits_keys_with_zero_delta(spark):
    before_df = create_literal_df(
        spark, [(1, 1, 5), (2, 1, 5), (None, 1, 1)], EVENT_SCHEMA
    )
    after_df = create_literal_df(spark, [(1, 1, 5), (2, 1, 7), (3, 1, 0)], EVENT_SCHEMA)
    assert_rows(
        compute_net_change(before_df, after_df, ["key"]),
        [(2, 0, 2), (3, 1, 0), (None, -1, -1)],
    )


@pytest.fixture(
    params=[0, 1, 7, 100], ids=lambda num_partitions: f"{num_partitions} spans"
)
def spanning(request, spark):
    """Return a session that splits hot keys into N range partitions and a hot-key flag (N > 0)."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", max(request.param, 1))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session, request.param > 0


def test_neighbours_and_running_max_are_independent_of_partitioning(spanning):
    spark, is_hot = spanning
    events = random_events(3)
    df = create_literal_df(spark, events, EVENT_SCHEMA)
    expected_neighbours, expected_maxima = [], []
    for key_events in group_events_by_key(events):
        padded = [None, *[(value,) for *_, value in key_events], None]
        for row_number, event in enumerate(key_events, 1):
            expected_neighbours.append(
                (*event, padded[row_number - 1], padded[row_number + 1], row_number)
            )
            seen_values = [
                value for *_, value in key_events[:row_number] if value is not None
            ]
            expected_maxima.append((*event, max(seen_values, default=None)))
    numbered_df = sequences.with_neighbours(
        df, "key", ["at"], is_hot, ["value"], "place"
    )
    assert_rows(numbered_df, expected_neighbours)
    unnumbered_df = sequences.with_neighbours(df, "key", ["at"], is_hot, ["value"])
    assert_rows(unnumbered_df, [row[:-1] for row in expected_neighbours])
    assert_rows(
        sequences.with_running_max(df, ["key"], ["at"], is_hot, "value", "max"),
        expected_maxima,
    )


def test_only_hot_keys_are_range_partitioned(spark, monkeypatch):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", 50)
    events = [*random_events(4), (None, 1, 1)]
    flagged_df = sequences.split_hot_keys(
        create_literal_df(spark, events, EVENT_SCHEMA),
        "key",
        lambda df, is_hot: df.selectExpr("*", f"{is_hot} AS spanned"),
    )
    assert_rows(flagged_df, [(*event, event[0] == 0) for event in events])


@pytest.mark.parametrize("hot_rows", [0, 2000])
@pytest.mark.parametrize("size", [20_000, 60_000])
def test_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, size, hot_rows
):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(sequences, "TASK_ROWS", 1000)
    partitioned_df = sequences.split_hot_keys(
        spark.range(size).selectExpr(f"IF(id < {hot_rows}, 0, id DIV 2) AS key"),
        "key",
        lambda df, is_hot: df.selectExpr(
            f"{is_hot} AS spanned", "spark_partition_id() AS task"
        ),
    )
    partition_sizes = [
        n
        for _, n in collect_tuples(
            partitioned_df.filter("NOT spanned").groupBy("task").count()
        )
    ]
    assert sum(partition_sizes) == size - hot_rows and max(partition_sizes) < 1250


def test_number_of_hot_keys_is_not_capped(spark, monkeypatch):
    monkeypatch.setattr(sequences, "HOT_KEY_ROWS", 2)
    flagged_df = sequences.split_hot_keys(
        spark.range(50_001).selectExpr("id DIV 2 AS key"),
        "key",
        lambda df, is_hot: df.selectExpr(f"{is_hot} AS spanned"),
    )
    assert_rows(flagged_df.groupBy("spanned").count(), [(True, 50_000), (False, 1)])


@pytest.mark.parametrize("spanning", [7], indirect=True)
@pytest.mark.parametrize("at", ["0", "id * id * id", "IF(id = 0, -9e18, 1)"])
def test_range_partitions_are_balanced_with_skewed_timestamps(spanning, at):
    df = spanning[0].range(7000).selectExpr("0 AS key", f"bigint({at}) AS at", "id")
    partitioned_df = sequences._with_range_partitioned_windows(
        df, ["key"], ["at", "id"], [], ["count(*) AS size"]
    )
    assert partitioned_df.selectExpr("max(size)").first()[0] < 2000


def test_floored_balance_matches_sequential_reference(spanning):
    spark, is_hot = spanning
    movements = [
        (key, ts // 4 * 20_000, value or 0) for key, ts, value in random_events(5)
    ]
    ledger = defaultdict(lambda: [0, 0, 0, 0])
    for key, _, amount in sorted(
        movements, key=lambda movement: (movement[1], movement[2] < 0)
    ):
        inflow, outflow, shortfall, balance = ledger[key]
        shortfall += max(-amount - balance, 0)
        balance = max(balance + amount, 0)
        ledger[key] = [
            inflow + max(amount, 0),
            outflow + max(-amount, 0),
            shortfall,
            balance,
        ]
    df = create_literal_df(spark, movements, EVENT_SCHEMA)
    result_df = sequences.compute_floored_balance(df, "key", "at", is_hot, "value")
    assert_rows(result_df, [(key, *totals) for key, totals in ledger.items()])


@pytest.mark.parametrize("most_keys", [0, 100])
def test_keys_are_broadcast_only_within_threshold(spark, monkeypatch, most_keys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_keys)
    keys_df = create_literal_df(spark, [(3,), (3,), (None,), (7,), (99,)], "id bigint")
    matched_df = joins.KeySet(keys_df).restrict(spark.range(10), "id")
    assert_rows(matched_df, [(3,), (7,)])
    assert ("broadcast" in matched_df._jdf.queryExecution().analyzed().toString()) == (
        most_keys > 0
    )
    assert (
        joins.KeySet(keys_df.filter("id IS NULL"))
        .restrict(spark.range(10), "id")
        .isEmpty()
    )


def test_keys_above_broadcast_threshold_prefilter_by_range(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 20)
    target_keys = [-70_000, *range(90_000, 100_000, 3)]
    key_set = joins.KeySet(create_literal_df(spark, zip(target_keys), "id bigint"))
    df = spark.range(-100_000, 100_000)
    candidate_keys = {key for (key,) in collect_tuples(key_set.narrow(df, "id"))}
    assert set(target_keys) <= candidate_keys and len(candidate_keys) < 12_000
    assert_rows(key_set.restrict(df, "id"), zip(target_keys))


def make_random_graph() -> list[tuple]:
    rng = random.Random(6)
    return [(rng.randrange(40), rng.randrange(40)) for _ in range(60)] + [
        (1, 1),
        (2, 3),
        (2, 3),
    ]


GRAPHS = {
    "cycles and parallel paths": make_random_graph(),
    "long chain": [(node, node + 1) for node in range(70)],
    "hub": [(node, 100) for node in range(20)]
    + [(100, node) for node in range(20, 40)]
    + [(39, 40), (40, 41)],
}


@pytest.mark.parametrize("shape", GRAPHS)
def test_transitive_closure_matches_breadth_first_search(spark, shape):
    edges = GRAPHS[shape]
    expected = [
        (start, node, hops)
        for start in {src for src, _ in edges}
        for node, hops in shortest_distances(edges, start).items()
        if hops
    ]
    assert_rows(
        graph.transitive_closure(create_literal_df(spark, edges, "src int, dst int")),
        expected,
    )


@pytest.mark.parametrize("max_hops", [None, 5])
@pytest.mark.parametrize("shape", GRAPHS)
def test_labels_propagate_from_nearest_seed(spark, shape, max_hops):
    edges = GRAPHS[shape]
    seeds = [(node, f"label {node % 2}", node) for node in (0, 1, 2, 2, 9, 500)]
    nearest_seeds = {}
    for start, label, origin in seeds:
        for node, hops in shortest_distances(edges, start).items():
            if max_hops is None or hops <= max_hops:
                nearest_seeds[node, label] = min(
                    nearest_seeds.get((node, label), (hops, origin)), (hops, origin)
                )
    result_df = graph.propagate_labels(
        create_literal_df(spark, seeds, "node int, label string, origin int"),
        create_literal_df(spark, edges, "src int, dst int"),
        max_hops,
    )
    expected = [(*key, *nearest) for key, nearest in nearest_seeds.items()]
    assert_rows(result_df, expected, "node", "label", "hops", "origin")


def test_hub_node_does_not_slow_label_propagation_along_chain(spark, monkeypatch):
    hub_edges = [(n, 1000) for n in range(1001, 1031)] + [
        (1000, n) for n in range(1031, 1061)
    ]
    edges = [*[(n, n + 1) for n in range(256)], *hub_edges, (256, 1001)]
    calls, original_doubled = [], graph._doubled
    monkeypatch.setattr(
        graph, "_doubled", lambda *args: calls.append(1) or original_doubled(*args)
    )
    seeds_df = create_literal_df(spark, [(0, 0)], "node int, label int")
    result_df = graph.propagate_labels(
        seeds_df, create_literal_df(spark, edges, "src int, dst int")
    )
    assert_rows(result_df, shortest_distances(edges, 0).items(), "node", "hops")
    assert len(calls) <= 11


def make_ladder_graph_with_cycles() -> list[tuple]:
    ladder_edges = [(node, node + step) for node in range(24) for step in (1, 2)]
    cycle_edges = [(100 + node, 100 + (node + 1) % 30) for node in range(30)]
    return [
        *ladder_edges,
        *cycle_edges,
        (25, 100),
        (110, 200),
        (200, 201),
        (201, 201),
        (300, 301),
        (301, 300),
    ]


@pytest.mark.parametrize(
    "edges",
    [[], make_random_graph(), GRAPHS["hub"], make_ladder_graph_with_cycles()],
    ids=len,
)
def test_cycle_witnesses_reach_same_nodes_as_cycles(spark, edges):
    def get_reachable_nodes(start_nodes) -> set:
        return {
            node for start in start_nodes for node in shortest_distances(edges, start)
        }

    cycle_nodes = [src for src, dst in edges if src in shortest_distances(edges, dst)]
    witnesses_df = graph.find_cycle_witnesses(
        create_literal_df(spark, [*edges, (None, 0)], "src int, dst int")
    )
    assert get_reachable_nodes(
        node for (node,) in collect_tuples(witnesses_df)
    ) == get_reachable_nodes(cycle_nodes)


def test_cycle_detection_on_long_chain_bounds_iterations_and_materialized_edges(
    spark, monkeypatch
):
    stored_dfs, original_stored = [], graph.stored
    monkeypatch.setattr(
        graph,
        "stored",
        lambda df: stored_dfs.append(original_stored(df)) or stored_dfs[-1],
    )
    assert graph.find_cycle_witnesses(
        spark.range(200).selectExpr("id src", "id + 1 dst")
    ).isEmpty()
    edge_counts = [df.count() for df in stored_dfs if "src" in df.columns]
    assert len(edge_counts) <= 12 and sum(edge_counts) < 500
