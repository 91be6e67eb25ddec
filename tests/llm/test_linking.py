"""Tests that connected components match brute force, in a single task or across many."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from depthline.llm.arrays import find_component_roots
from depthline.llm.linking import EDGES_PER_TASK, components
from tests.llm.brute_force import get_component_ids


def brute_force_components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    nodes = sorted({node for edge in edges for node in edge})
    undirected_edges = {tuple(sorted(edge)) for edge in edges}
    return list(
        zip(
            nodes,
            get_component_ids(
                nodes, lambda a, b: (nodes[a], nodes[b]) in undirected_edges
            ),
        )
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_local_components_match_brute_force(edges):
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    assert list(zip(*find_component_roots(*endpoints.T))) == brute_force_components(
        edges
    )


def test_distributed_components_match_brute_force(spark, configure):
    configure(EDGES_PER_TASK, 10)
    edges = [(n, n + 3) for n in range(24)] + [(50, n) for n in range(40, 50)]
    actual = components(spark.createDataFrame(edges, "node long, root long"))
    assert sorted(map(tuple, actual.table.collect())) == brute_force_components(edges)
