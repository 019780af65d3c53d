"""Near-duplicate embedding detection with E8 lattice locality-sensitive hashing (Jegou et al., ICASSP 2008).

For each hash table, a unit vector is randomly projected onto a few eight-dimensional blocks. Each block is decoded to
the nearest point of E8, the best known lattice quantiser in eight dimensions. The vector is assigned to that Voronoi
cell and to the adjacent cells across its nearest facets (multi-probe LSH). Vectors that collide in a cell are candidate
pairs, which are verified by exact cosine similarity.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, expr, lit, xxhash64

from roadrisk.llm import links
from roadrisk.llm.batches import Batches, Ragged, to_padded_matrix
from roadrisk.llm.links import iter_tile_batches, union_roots
from roadrisk.llm.steps import checkpoint_and_measure
from roadrisk.sources.literals import create_literal_df

BLOCK_VECTORS = 1024

# With the default tables and DEFAULT_CAPACITY unrelated vectors, each collides with fewer than one other on average.
# Each extra E8 block multiplies the capacity by CAPACITY_PER_BLOCK, and needs TABLES_PER_BLOCK times as many tables for
# the same recall.
DEFAULT_CAPACITY = 1_000_000
CAPACITY_PER_BLOCK = 500
TABLES_PER_BLOCK = 1.8

_HASH_BATCH_SIZE = 64
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` hash tables, each using ``blocks`` copies of E8 and ``probes`` extra probes.

    ``noise`` is the standard deviation, in lattice units per coordinate, of the difference between the projections of
    a pair at the similarity threshold. The defaults give over 99.9% recall on such pairs. More blocks reduce random
    collisions but require more tables.
    """

    tables: int = 8
    blocks: int = 3
    probes: int = 7
    noise: float = 0.13
    seed: int = 0

    @classmethod
    def for_size(cls, n_vectors: int) -> "LatticeHash":
        """Return the cheapest settings that keep random collisions rare among ``n_vectors``, at the default recall."""
        extra_blocks = next(
            n for n in count() if n_vectors <= DEFAULT_CAPACITY * CAPACITY_PER_BLOCK**n
        )
        return cls(
            tables=math.ceil(cls.tables * TABLES_PER_BLOCK**extra_blocks),
            blocks=cls.blocks + extra_blocks,
        )

    def cells(self, unit_vectors: np.ndarray, distance: float) -> np.ndarray:
        """Return the hash keys of each vector's own and probed cells, scaled for pairs that are ``distance`` apart."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        shifts = rng.uniform(0, 2, shape)
        weights = rng.integers(1 << 62, size=shape)
        table_keys = rng.integers(1 << 62, size=self.tables)
        directions = (
            rng.standard_normal((unit_vectors.shape[1], *shape)) * self.noise / distance
        )
        neighbours = e8_neighbours()
        key_deltas = (weights @ (2 * neighbours.T).astype(np.int64)).reshape(
            self.tables, -1
        )

        keys = np.empty((len(unit_vectors), 1 + self.probes, self.tables), np.int64)
        for start in range(0, len(keys), _HASH_BATCH_SIZE):
            chunk = slice(start, start + _HASH_BATCH_SIZE)
            projected = np.tensordot(unit_vectors[chunk], directions, 1) + shifts
            points = nearest_e8_points(projected)
            keys[chunk] = (
                ((2 * points).astype(np.int64) * weights).sum(axis=(2, 3)) + table_keys
            )[:, None]
            probe_scores = (projected - points).astype(np.float32).reshape(
                -1, 8
            ) @ neighbours.T
            probe_scores = probe_scores.reshape(len(points), self.tables, -1)
            for probe in range(1, 1 + self.probes):
                nearest_facet = probe_scores.argmax(axis=2)
                keys[chunk, probe] += key_deltas[np.arange(self.tables), nearest_facet]
                np.put_along_axis(
                    probe_scores, nearest_facet[..., None], -np.inf, axis=2
                )
        return keys.reshape(len(keys), -1)


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Decode to E8 along the last axis. E8 is the union of D8 (integer vectors with an even sum) and D8 + 1/2."""
    integer = _nearest_d8_points(points)
    half_integer = _nearest_d8_points(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2 - (points - half_integer) ** 2).sum(
        axis=-1, keepdims=True
    ) <= 0
    return np.where(integer_is_nearer, integer, half_integer)


def _nearest_d8_points(points: np.ndarray) -> np.ndarray:
    """Round to integers and, if the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
    return (
        rounded
        + np.copysign(rounded.sum(axis=-1, keepdims=True) % 2, error) * is_max_error
    )


def e8_neighbours() -> np.ndarray:
    """Return the 240 lattice points nearest to the origin, one per facet of its Voronoi cell."""
    candidates = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)], np.float32
    )
    return candidates[
        ((candidates**2).sum(axis=1) == 2) & (candidates.sum(axis=1) % 2 == 0)
    ]


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    hashing: LatticeHash | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept`` for each
    input row.

    Two rows are linked if LSH finds the pair, they match on the ``within`` column (if given), and their cosine
    similarity in double precision is at least ``threshold``. Shorter vectors are zero-padded. By default, ``hashing``
    is sized for the ``within`` group with the most distinct vectors.

    A row has no links and is kept if its id, ``within`` value or vector is null, or if the vector is zero or has a null
    or non-finite component. Duplicate rows are linked to each other, and different vectors with the same id share their
    links.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    scope = lit(0) if within is None else col(within)
    df = vectors.select(
        col("vec_id").cast("bigint").alias("id"), "embedding", scope.alias("scope")
    )
    is_valid = "id IS NOT NULL AND scope IS NOT NULL AND exists(embedding, x -> x != 0)"
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    digest = "struct(xxhash64(scope, embedding) AS first, xxhash64(0, embedding, scope) AS second)"
    df = df.selectExpr(
        "*", f"if({is_valid} AND {is_finite}, {digest}, NULL) AS fingerprint"
    )
    deduped = checkpoint_and_measure(
        links.deduplicate_by_fingerprint(
            df.withColumn("scope", xxhash64("scope")), "embedding", "scope"
        )
    ).rows

    if hashing is None:
        hashing = LatticeHash.for_size(
            deduped.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
        )
    assign_cells = partial(_assign_cells, hashing, math.sqrt(2 - 2 * threshold))
    cells = deduped.select("id", "scope", "embedding").mapInArrow(
        assign_cells, "id bigint, cells array<bigint>"
    )
    members = links.assign_neighbourhoods(
        checkpoint_and_measure(cells).rows.selectExpr("explode(cells) AS bucket", "id")
    )

    neighbourhoods = members.groupBy("id").agg(collect_list("home").alias("homes"))
    candidates = checkpoint_and_measure(
        deduped.drop("fingerprint").join(neighbourhoods, "id")
    ).rows
    cliques = _find_core_cliques(candidates, members, threshold, block_vectors)
    flagged = members.join(cliques, ["home", "id"], "left").selectExpr(
        "*", "1 AS weight", "root IS NULL AS active"
    )
    tiles = links.by_tile(
        links.deal_to_tiles(flagged, block_vectors).join(candidates, "id")
    )
    tile_edges = tiles.mapInArrow(
        partial(_link_tiles, threshold), "id bigint, root bigint, others bigint"
    )
    edges = checkpoint_and_measure(tile_edges.union(cliques.drop("home"))).rows

    link_counts = deduped.join(
        edges.groupBy("id").agg(F.sum("others").alias("others")), "id", "left"
    )
    link_counts = link_counts.withColumn(
        "n_links", expr("copies - 1 + coalesce(others, 0)")
    )
    clustered = links.with_components(
        df, link_counts, links.label_components(edges), "n_links"
    )
    return clustered.selectExpr(
        "id AS vec_id", "coalesce(n_links, 0) AS n_links", "component_id", "kept"
    )


def _find_core_cliques(
    candidates: DataFrame, members: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return ``(home, id, root, others)`` for the vectors of each large neighbourhood that provably form a clique.

    Vectors within half the threshold angle of the neighbourhood's mean direction are all linked to each other, so a
    dense cluster takes only linear time.
    """

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> coalesce(double(a) * b, 0)), 0D, (sum, x) -> sum + x)"

    oversized = checkpoint_and_measure(
        members.groupBy("home").count().where(f"count > {block_vectors}")
    )
    if not oversized.size:
        return create_literal_df(
            members.sparkSession,
            [],
            "home bigint, id bigint, root bigint, others bigint",
        )
    keys = ["home", "scope"]
    assigned = candidates.withColumn("home", array_min("homes")).join(
        oversized.for_join(), "home", "left_semi"
    )
    with_norms = assigned.selectExpr(
        "*", f"sqrt({dot('embedding', 'embedding')}) AS norm"
    )
    with_norms = with_norms.where("norm BETWEEN 1e-100 AND 1e100")
    by_axis = with_norms.selectExpr(
        *keys, "norm", "posexplode(embedding) AS (axis, x)"
    ).groupBy(*keys, "axis")
    axis_sums = by_axis.agg(expr("sum(x / norm) AS x")).groupBy(*keys)
    centroids = checkpoint_and_measure(
        axis_sums.agg(expr("sort_array(collect_list(struct(axis, x))).x AS centre"))
    ).rows

    min_cosine = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    is_core = f"{dot('embedding', 'centre')} > {min_cosine!r}D * norm * sqrt({dot('centre', 'centre')})"
    core_members = checkpoint_and_measure(
        with_norms.join(centroids, keys).where(is_core).select(*keys, "id", "copies")
    ).rows
    totals = checkpoint_and_measure(
        core_members.groupBy(*keys).agg(
            F.min("id").alias("root"), F.sum("copies").alias("total")
        )
    )
    return core_members.join(totals.for_join(), keys).selectExpr(
        "home", "id", "root", "total - copies AS others"
    )


def _scale_embeddings(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors, each scaled by a power of two so squaring cannot overflow or underflow, and their norms."""
    matrix = to_padded_matrix(embeddings).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _assign_cells(hashing: LatticeHash, distance: float, batches: Batches) -> Batches:
    for batch in batches:
        matrix, norms = _scale_embeddings(batch["embedding"])
        cells = (
            hashing.cells(matrix / norms[:, None], distance)
            ^ batch["scope"].to_numpy()[:, None]
        )
        cell_lists = Ragged.of_lengths(cells.ravel(), np.full(*cells.shape)).to_lists()
        yield pa.record_batch({"id": batch["id"], "cells": cell_lists})


def _link_tiles(threshold: float, batches: Batches) -> Batches:
    """Yield each linked row's ``root`` and its link count within the tile (``others``), including duplicates."""
    for batch, tiles in iter_tile_batches(batches):
        matrix, norms = _scale_embeddings(batch["embedding"])
        scope, copies, home = (
            batch[name].to_numpy() for name in ("scope", "copies", "home")
        )
        neighbourhoods = Ragged.of_lists(batch["homes"])
        roots = np.arange(batch.num_rows)
        degree = np.zeros(batch.num_rows, np.int64)
        for left, right in tiles:
            linked = (
                matrix[left] @ matrix[right].T / (norms[left, None] * norms[right])
                >= threshold
            )
            linked &= (scope[left, None] == scope[right]) & (left[:, None] < right)
            linked &= ~_shares_earlier_neighbourhood(
                neighbourhoods.take(left), neighbourhoods.take(right), home[left[0]]
            )
            degree[left] += linked @ copies[right]
            degree[right] += copies[left] @ linked
            rows, columns = np.nonzero(linked)
            union_roots(roots, left[rows], right[columns])
        yield pa.record_batch(
            {"id": batch["id"], "root": batch["id"].take(roots), "others": degree}
        ).filter(degree > 0)


def _shares_earlier_neighbourhood(
    left: Ragged, right: Ragged, neighbourhood_id: int
) -> np.ndarray:
    """Flag pairs that share a neighbourhood with a smaller id, so that each pair is counted only in its first one."""
    seen = np.zeros((len(left.lengths), len(right.lengths)), bool)
    left_rows, right_rows = left.owners, right.owners
    for earlier_id in np.intersect1d(
        left.values[left.values < neighbourhood_id], right.values
    ):
        seen[
            np.ix_(
                left_rows[left.values == earlier_id],
                right_rows[right.values == earlier_id],
            )
        ] = True
    return seen
