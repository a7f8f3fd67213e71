"""Connected components by iterative graph contraction.

Each round merges every node into its neighbour with the lowest hash, so paths of any length shrink
geometrically and star subgraphs collapse. Once few enough edges remain, a single task labels the
rest. See Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions".
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.operators.joins import join_lookup
from starforge.sources.scratch import materialize

MAX_SINGLE_TASK_EDGES = 500_000


def connected_components(
    edges: DataFrame, finish_at: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return ``(node, component)`` for every node in the edge list ``(a, b)``.

    Nodes must be non-null strings; use a self-loop to include an isolated node. Each component is
    labelled with one of its nodes. Every round is materialized, so it survives executor loss.
    """
    edges = materialize(
        edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    leaders_by_round = []
    while not leaders_by_round or edges.count() > finish_at:
        leaders_by_round.append(
            materialize(_choose_leaders(edges, seed=len(leaders_by_round)))
        )
        edges = materialize(_contract_edges(edges, leaders_by_round[-1]))

    labels = _label_in_single_task(edges)
    for leaders in reversed(leaders_by_round):
        leader_labels = materialize(labels.selectExpr("node AS leader", "component"))
        labels = join_lookup(leaders, leader_labels, ["leader"]).selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    endpoints = (
        f"struct(xxhash64({seed}, {side}) AS hash, {side} AS node)" for side in "ab"
    )
    return (
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"least({', '.join(endpoints)}) AS offer"
        )
        .groupBy("node")
        .agg(expr("min(offer).node AS leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace endpoints with their leaders, dropping self-loops and duplicate edges."""
    joined = edges
    for side in "ab":
        endpoint_leaders = leaders.selectExpr(
            f"node AS {side}", f"leader AS leader_{side}"
        )
        joined = join_lookup(joined, endpoint_leaders, [side], "inner", keys_like=edges)
    return (
        joined.filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    """Label components in a single task. The caller must check that the graph is small enough."""

    # Self-contained, so it can run on executors where this package is not installed.
    def label_components(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[side] for side in "ab" for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        a, b = np.split(encoded.indices.to_numpy(), 2)
        nodes = encoded.dictionary
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes.take(root)})

    return edges.coalesce(1).mapInArrow(
        label_components, "node string, component string"
    )
