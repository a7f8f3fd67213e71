"""Test connected components on graphs whose components are known by construction."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from starforge.operators.components import connected_components
from tests.helpers import make_df, collect_tuples


def compute_components(spark, edges, **options) -> set[frozenset]:
    node_labels = collect_tuples(
        connected_components(make_df(spark, "a string, b string", edges), **options)
    )
    nodes_by_component = defaultdict(set)
    for node, component in node_labels:
        nodes_by_component[component].add(node)
    assert len(node_labels) == len(dict(node_labels))
    assert all(label in nodes for label, nodes in nodes_by_component.items())
    return set(map(frozenset, nodes_by_component.values()))


def build_test_graph(size: int) -> tuple[list, set[frozenset]]:
    """Return edges and components for a chain, star, random tree, two-way pair and self-loop."""
    rng = random.Random(size)
    chain, star, tree = ([f"{prefix}{n}" for n in range(size)] for prefix in "cst")
    rng.shuffle(chain)
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *((tree[n], rng.choice(tree[:n])) for n in range(1, size)),
        *[("x", ""), ("", "x"), ("alone", "alone")],
    ]
    return edges, set(map(frozenset, (chain, star, tree, ["x", ""], ["alone"])))


def test_long_chains_and_hubs_form_one_component_each(spark):
    edges, expected = build_test_graph(5000)
    assert compute_components(spark, edges) == expected


def test_finds_components_using_only_contraction(spark):
    edges, expected = build_test_graph(30)
    assert compute_components(spark, edges, finish_at=0) == expected


def test_contraction_works_without_broadcasts(spark, no_broadcasts):
    edges, expected = build_test_graph(200)
    assert compute_components(spark, edges, finish_at=200) == expected


@pytest.mark.parametrize("edges", [[], [("a", "a")]])
def test_handles_empty_and_self_loop_only_graphs(spark, edges):
    assert compute_components(spark, edges) == set(map(frozenset, edges))
