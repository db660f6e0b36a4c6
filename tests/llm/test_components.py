import random

from staycast.llm.components import connected_components
from staycast.operators.sizing import local_table
from tests.llm.samples import reference_connected_components


def test_chain_and_star_graphs_match_reference_across_buckets(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-(2**62), 2**62 - 1), 400)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], node) for node in nodes[51:200]),
        *(tuple(rng.choices(nodes[200:], k=2)) for _ in range(90)),
        (nodes[45], nodes[45]),
    ]
    edges_df = local_table(spark, edges * 2, "a long, b long")
    actual = connected_components(edges_df, links_per_task=60).collect()
    expected = [
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_empty_edge_list_returns_no_rows(spark):
    assert connected_components(local_table(spark, [], "a long, b long")).count() == 0
