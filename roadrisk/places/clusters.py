"""Detection of hotspot areas and corridors by clustering dense grid cells."""

from pyspark.sql import DataFrame

from roadrisk.functions.measures import build_aggregates
from roadrisk.operators.components import connected_components
from roadrisk.places.maps import FINE_CELL_DEGREES, density_grid
from roadrisk.sources.scratch import checkpoint, measure

# Adjacency is symmetric, so four of the eight neighbour offsets are enough to find every edge.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def hotspot_clusters(
    accidents: DataFrame, cell_degrees: float = FINE_CELL_DEGREES
) -> DataFrame:
    """Assign each dense cell to a cluster, identified by the member cell with the smallest coordinates.

    A cell is dense if its count is at least the mean of the non-empty cells. Dense cells that share an edge or a
    corner belong to the same cluster.
    """
    # The checkpoint also keeps the non-deterministic node IDs from being recomputed.
    cells = checkpoint(
        density_grid(accidents, cell_degrees).selectExpr(
            "*", "monotonically_increasing_id() AS node"
        )
    )
    density_threshold = cells.selectExpr(
        "(sum(accidents) + count(1) - 1) DIV nullif(count(1), 0)"
    ).first()[0]
    dense_cells = cells.where(f"accidents >= {density_threshold or 0}")

    coords_sql = ", ".join(
        f"cell_x + {dx}, cell_y + {dy}" for dx, dy in _NEIGHBOUR_OFFSETS
    )
    neighbours = dense_cells.selectExpr(
        "node AS a",
        f"stack({len(_NEIGHBOUR_OFFSETS)}, {coords_sql}) AS (cell_x, cell_y)",
    )
    edges = neighbours.join(dense_cells, ["cell_x", "cell_y"]).selectExpr(
        "a", "node AS b"
    )
    members = checkpoint(
        dense_cells.join(connected_components(edges), "node", "left").selectExpr(
            "cell_x", "cell_y", "accidents", "coalesce(component, node) AS cluster"
        )
    )
    clusters = members.groupBy("cluster").agg(
        *build_aggregates(
            anchor="min(struct(cell_x, cell_y))",
            cluster_cells="count(1)",
            cluster_accidents="sum(accidents)",
        )
    )
    return members.join(measure(clusters).for_join(), "cluster").selectExpr(
        "cell_x",
        "cell_y",
        "accidents",
        "anchor.cell_x AS anchor_x",
        "anchor.cell_y AS anchor_y",
        "cluster_cells",
        "cluster_accidents",
    )
