"""Test graph algorithms on inputs that break naive implementations: long paths, cycles and hubs."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from leadloom.operators import graph
from leadloom.session import session_settings


def create_edges_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "src int, dst int")


def test_traverse_chains_numbers_nodes_until_end_or_cycle(spark):
    long_chain = Random(0).sample(range(100, 1000), 300)
    successors = {
        **dict(pairwise([*long_chain, None])),
        # A path into a cycle, a self-loop, and two nodes unreachable from any start node.
        **{1: 2, 2: 3, 3: 4, 4: 2, 7: 7, 8: 3, 9: 8},
    }
    start_nodes = {long_chain[0], 1, 7}
    links_df = spark.createDataFrame(
        [
            (node, successor, node in start_nodes)
            for node, successor in successors.items()
        ],
        "node int, successor int, is_start boolean",
    )

    steps = dict(graph.traverse_chains(links_df).select("node", "step").collect())

    assert steps == {
        **{n: i for i, n in enumerate(long_chain)},
        1: 0,
        2: 1,
        3: 2,
        4: 3,
        7: 0,
    }


def test_connected_components_handles_long_path_hub_and_cycle(spark):
    path = Random(0).sample(range(1000, 1200), 200)
    hub = [(99, leaf) for leaf in range(10, 99)]
    cycle = [(1, 2), (2, 3), (3, 1), (3, 1), (2, 2)]

    components_df = graph.connected_components(
        create_edges_df(spark, [*pairwise(path), *hub, *cycle, (5, 5)])
    )

    assert sorted(components_df.collect()) == [
        (2, 1),
        (3, 1),
        *[(node, 10) for node in range(11, 100)],
        *[(node, 1000) for node in range(1001, 1200)],
    ]


def test_nearest_sources_has_no_hop_limit_and_breaks_ties_by_smallest_id(spark):
    edges_df = create_edges_df(spark, [*pairwise(range(27)), (50, 51)])
    sources_df = spark.createDataFrame([(0,), (26,), (26,)], "node int")

    result_df = graph.nearest_sources(edges_df, sources_df)

    assert sorted(result_df.collect()) == [
        (n, *min((n, 0), (26 - n, 26))) for n in range(27)
    ]


def test_nearest_sources_does_not_materialise_every_hop_of_a_long_chain(
    spark, monkeypatch
):
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *args: writes.append(original_write(*args))
    )
    edges_df = create_edges_df(spark, pairwise(range(201)))
    sources_df = spark.sql("SELECT 0 AS node")

    # Disable AQE because replanning so many tiny joins would dominate the runtime.
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = graph.nearest_sources(edges_df, sources_df)

    assert sorted(result_df.collect()) == [(n, n, 0) for n in range(201)]
    assert len(writes) < 40


@pytest.mark.parametrize(
    ("iterations", "expected"),
    [(0, [0.5, 0.5]), (1, [0.2875, 0.7125]), (2, [0.3778125, 0.6221875])],
)
def test_page_rank_redistributes_dangling_node_rank_to_all_nodes(
    spark, iterations, expected
):
    nodes_df = spark.createDataFrame([(1,), (2,)], "node int")
    edges_df = create_edges_df(spark, [(1, 2)]).selectExpr("*", "1D AS share")

    actual = graph.page_rank(nodes_df, edges_df, iterations).orderBy("node").collect()

    assert [row.rank for row in actual] == pytest.approx(expected)
