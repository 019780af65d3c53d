"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Every node merges into its neighbour with the smallest hash. This shrinks any graph, including long chains, by a
constant factor on average, so after a logarithmic number of iterations it is small enough for a single task.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadrisk.sources.scratch import checkpoint, measure

MAX_SINGLE_TASK_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Assign a ``component`` ID to each ``node``, given integer edges ``(a, b)`` without self-loops. Two nodes share
    an ID if and only if they are connected."""
    mappings = []
    graph = measure(edges)
    while graph.size > max_single_task_edges:
        neighbours = graph.rows.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
        )
        target = expr(f"min_by(other, xxhash64(other, {len(mappings)})) AS target")
        mapping = checkpoint(neighbours.groupBy("node").agg(target))
        relabelled_edges = graph.rows.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        contracted_edges = relabelled_edges.where("new_a != new_b")
        graph = measure(
            contracted_edges.selectExpr(
                "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
            ).distinct()
        )
        mappings.append(mapping)

    components = _union_find(graph.rows)
    for mapping in reversed(mappings):
        labelled_nodes = mapping.join(
            components.toDF("target", "component"), "target", "left"
        )
        components = labelled_nodes.selectExpr(
            "node", "coalesce(component, target) AS component"
        )
    return components


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parents = {}

        def find_root(node: int) -> int:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parent
            return node

        for batch in batches:
            for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
                parents[find_root(a)] = find_root(b)
        yield pd.DataFrame(
            {"node": list(parents), "component": [find_root(node) for node in parents]},
            dtype="int64",
        )

    return edges.coalesce(1).mapInPandas(
        label_components, "node bigint, component bigint"
    )
