import random
from collections import defaultdict

from caseloom.operators.graphs import connected_components, resolve_pointer_chains
from tests.brute_force import merge_overlapping_groups
from tests.support import assert_rows_equal, rows


def test_connected_components_on_chains_stars_cycles_and_random_edges(table):
    rng = random.Random(0)
    edges = [
        *((node, node + 1) for node in range(600)),
        *((1000, node) for node in range(1001, 1500)),
        *((2000 + node, 2000 + (node + 1) % 30) for node in range(30)),
        *((rng.randrange(3000, 3400), rng.randrange(3400, 3800)) for _ in range(400)),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in rows(
        connected_components(table("a int, b int", *edges, *edges[:50], (9999, 9999)))
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, merge_overlapping_groups(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(table):
    assert connected_components(table("a string, b string")).isEmpty()


def test_pointer_chains_resolve_to_root_or_null_for_cycles(table):
    chain = [(node, node - 1) for node in range(1, 71)]
    other_pointers = [
        (100, None),
        (101, 100),
        (200, 201),
        (201, 202),
        (202, 200),
        (203, 200),
        (300, 300),
    ]
    assert_rows_equal(
        resolve_pointer_chains(table("node int, target int", *chain, *other_pointers)),
        [
            *((node, 0, node) for node in range(1, 71)),
            *[(100, 100, 0), (101, 100, 1)],
            *((node, None, None) for node in (200, 201, 202, 203, 300)),
        ],
    )


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    components_df = connected_components(spark.range(3000).selectExpr("id", "id + 1"))
    assert components_df.select("component").distinct().count() == 1
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**100
    )
