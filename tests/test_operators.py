"""Compare order-dependent and iterative operators with brute-force results when groups span many partitions."""

import random
from itertools import groupby, pairwise

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit
from crewbrief.operators import graphs, ordering, rollup
from crewbrief.operators.fuzzy_names import match_nearest_staff
from crewbrief.operators.logins import assign_unique_logins
from crewbrief.queries import streams
from crewbrief.session import stage
from tests.builders import ago
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def many_partitions(set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


NAMES = st.sampled_from(
    ["A_B", "A_B_1", "A_B_2", "A_B_3", "A_B_1_1", "A_B_01", "a_B", "A_", "A__1"]
)


def test_skewed_login_base_gets_unused_suffixes_in_order(spark):
    new_users_df = spark.range(20000).withColumn("login_base", lit("A"))
    existing_logins_df = spark.range(1, 20000, 2).select(
        concat_ws("_", lit("A"), "id").alias("login")
    )
    free_suffixes = [*range(0, 20000, 2), *range(20000, 30000)]
    expected = [
        (user_id, "A", f"A_{suffix}" if suffix else "A")
        for user_id, suffix in enumerate(free_suffixes)
    ]
    assert_same_rows(
        assign_unique_logins(new_users_df, existing_logins_df, ["id"]), expected
    )


def test_preceding_max_propagates_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), n, rng.choice([None, None, rng.randrange(n + 1)]))
        for n in range(200)
    ]
    partitioned_df = ordering.slice_by_range(
        spark.createDataFrame(rows, "key string, n int, value int"), ["key", "n"]
    )
    assert (
        partitioned_df.where("key = 'a'")
        .select(ordering.SLICE_COLUMN)
        .distinct()
        .count()
        > 3
    )
    result_df = ordering.with_preceding_max(
        partitioned_df, ["key"], ["n"], col("value"), "before"
    )
    expected = [
        (
            *row,
            max(
                (
                    v
                    for key, n, v in rows
                    if key == row[0] and n < row[1] and v is not None
                ),
                default=None,
            ),
        )
        for row in rows
    ]
    assert_same_rows(result_df.select("key", "n", "value", "before"), expected)


def test_run_numbering_continues_across_partitions(spark):
    states = random.Random(2).choices("aaaab", k=80)
    df = spark.createDataFrame(
        [(1, n, s, n // 4) for n, s in enumerate(states)],
        ["key", "n", "state", ordering.SLICE_COLUMN],
    )
    run_indexes = [index for index, (_, run) in enumerate(groupby(states)) for _ in run]
    numbered_df = ordering.number_runs(df, ["key"], "n", ["state"]).select(
        "n", "run_index", "n_runs"
    )
    assert_same_rows(
        numbered_df,
        [(n, index, run_indexes[-1] + 1) for n, index in enumerate(run_indexes)],
    )


def test_next_event_time_matches_equal_and_distant_timestamps(spark):
    df = spark.createDataFrame(
        [(1, ago(minutes=m)) for m in (999, 300, 300, 299, 0)],
        "key int, at timestamp_ntz",
    )
    events_df = spark.createDataFrame(
        [(1, ago(minutes=300)), (1, ago(minutes=5)), (2, ago())],
        "key int, t timestamp_ntz",
    )
    matched_df = ordering.with_next_event_time(
        df, events_df, ["key"], "at", "t", "next"
    ).select("next")
    assert_same_rows(
        matched_df, [(ago(minutes=300),)] * 3 + [(ago(minutes=5),), (None,)]
    )


def test_transitive_closure_of_long_cycle_with_self_loop(spark):
    edges_df = spark.createDataFrame(
        [*((n, (n + 1) % 70) for n in range(70)), (5, 5)], "above long, below long"
    )
    depths = {(a, b): (b - a - 1) % 70 + 1 for a in range(70) for b in range(70)} | {
        (5, 5): 1
    }
    assert_same_rows(
        graphs.closure(edges_df), [(*pair, depth) for pair, depth in depths.items()]
    )


def test_transitive_closure_of_strongly_connected_hub_graph(spark):
    spokes = range(1, 40)
    edges_df = spark.createDataFrame(
        [pair for n in spokes for pair in ((0, n), (n, -n), (-n, 0))],
        "above long, below long",
    )
    hops_to_hub = {0: 0} | {n: 2 for n in spokes} | {-n: 1 for n in spokes}
    depths = {
        (a, b): hops_to_hub[a] + (3 - hops_to_hub[b]) % 3
        for a in hops_to_hub
        for b in hops_to_hub
    }
    depths |= {(0, 0): 3} | {(n, -n): 1 for n in spokes}
    assert_same_rows(
        graphs.closure(edges_df), [(*pair, depth) for pair, depth in depths.items()]
    )


def test_rollup_counts_nodes_once_with_multiple_parents_self_loops_and_cycles(spark):
    rng, edges = random.Random(6), []
    for start in range(0, 1200, 12):
        subgraph_nodes = range(start, start + 12)
        for node in subgraph_nodes:
            edges += [
                (rng.choice(subgraph_nodes), node)
                for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]))
            ]
    amounts = [
        (node, rng.choice([None, *range(100)]))
        for node in rng.choices(range(1210), k=1000)
    ]

    expected = []
    for root in {node for edge in edges for node in edge} | {
        node for node, _ in amounts
    }:
        reachable = {root}
        while (
            frontier := {node for parent, node in edges if parent in reachable}
            - reachable
        ):
            reachable |= frontier
        expected.append(
            (
                root,
                len(reachable),
                sum(amount or 0 for node, amount in amounts if node in reachable),
            )
        )
    input_dfs = spark.createDataFrame(edges), spark.createDataFrame(
        amounts, "node long, amount long"
    )
    assert_same_rows(rollup.aggregate_descendants(*input_dfs), expected)


def test_rollup_of_long_chain_and_cycle_does_not_materialise_closure(
    spark, monkeypatch
):
    def stage_and_count(df):
        staged_df = stage(df)
        row_counts.append(staged_df.count())
        return staged_df

    row_counts, length = [], 200
    for module in (rollup, graphs):
        monkeypatch.setattr(module, "stage", stage_and_count)
    nodes = random.Random(7).sample(range(2 * length), 2 * length)
    chain, cycle = nodes[:length], nodes[length:]
    edges_df = spark.createDataFrame([*pairwise(chain), *pairwise([*cycle, cycle[0]])])
    expected = [(node, length - depth) for depth, node in enumerate(chain)] + [
        (node, length) for node in cycle
    ]
    assert_same_rows(
        rollup.aggregate_descendants(edges_df, spark.createDataFrame([], "node long")),
        expected,
    )
    assert max(row_counts) <= 2 * len(nodes)


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(4).sample(range(600), 600)
    chains = [nodes[:400], nodes[400:598], nodes[598:]]
    edges_df = spark.createDataFrame(
        [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(graphs.connected_components(edges_df), expected)
