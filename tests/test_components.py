import random
from itertools import pairwise

from filmstrata.operators.components import connected_components
from tests.compare import rows_of
from tests.rows import make_df


def reference_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


def test_matches_reference_on_chain_star_and_random_graphs(spark, either_join):
    rng = random.Random(1)
    sorted_chain = list(pairwise(range(200)))
    shuffled_chain = list(pairwise(rng.sample(range(1_000, 1_200), 200)))
    star_edges = [(2_500, node) for node in range(2_000, 3_000)]
    random_edges = [
        (rng.randrange(-300, -1), rng.randrange(-300, -1)) for _ in range(200)
    ]
    edges = [
        *sorted_chain,
        *shuffled_chain,
        *star_edges,
        *random_edges,
        *random_edges[:10],
        (2**40, 2**40),
    ]

    components_df = connected_components(
        make_df(spark, edges, "one bigint, other bigint")
    )

    assert rows_of(components_df) == reference_components(edges)


def test_self_loops_and_null_endpoints_yield_no_components(spark):
    assert (
        connected_components(
            make_df(spark, [(1, 1), (2, None)], "one bigint, other bigint")
        ).count()
        == 0
    )
