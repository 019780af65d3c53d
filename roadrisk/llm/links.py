"""Cluster near duplicates from hash buckets without materialising every pair in a bucket.

Exact duplicates are reduced to one representative. Overlapping buckets are merged into neighbourhoods, so each row is
shuffled about once instead of once per hash table. A neighbourhood of any size is split into blocks of bounded weight.
Each task compares a pair of blocks (a tile) and emits only a spanning forest of the links it finds.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, first

from roadrisk.llm.batches import Batches, rebatch_by_group
from roadrisk.llm.steps import checkpoint_and_measure
from roadrisk.operators.components import connected_components

TILE_KEYS = ("home", "low", "high")


def deduplicate_by_fingerprint(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-null ``fingerprint`` with its smallest ``id``, row count (``copies``) and ``columns``."""
    first_values = (first(column).alias(column) for column in columns)
    grouped = df.where("fingerprint IS NOT NULL").groupBy("fingerprint")
    return grouped.agg(
        F.min("id").alias("id"), count("*").alias("copies"), *first_values
    )


def assign_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return ``(home, id)`` rows such that ids sharing a ``bucket`` in ``entries`` share a neighbourhood (``home``).

    Each bucket is labelled with its smallest id, and each label is then remapped once to the smallest neighbourhood
    containing that id. One round of label propagation merges the buckets of a group of near duplicates; more rounds
    would chain unrelated groups through random collisions.
    """
    id_ranges = entries.groupBy("bucket").agg(
        F.min("id").alias("home"), F.max("id").alias("last")
    )
    shared_buckets = checkpoint_and_measure(id_ranges.where("home < last").drop("last"))
    members = checkpoint_and_measure(
        entries.join(shared_buckets.for_join(), "bucket")
        .select("home", "id")
        .distinct()
    ).rows
    label_ranges = members.groupBy("id").agg(
        F.min("home").alias("target"), F.max("home").alias("home")
    )
    label_map = checkpoint_and_measure(
        label_ranges.where("home = id AND target < id").drop("id")
    )
    relabelled = members.join(label_map.for_join(), "home", "left").selectExpr(
        "coalesce(target, home) AS home", "id"
    )
    return checkpoint_and_measure(relabelled.distinct()).rows


def deal_to_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members to tiles so that each pair in a neighbourhood is compared once if either member is ``active``.

    Returns ``(home, low, high, block, id)`` rows. Active members are hash-partitioned into the leading blocks and
    inactive members into the rest, with a total ``weight`` of about ``block_weight`` per block. Tile ``(low, high)``
    contains blocks ``low`` and ``high``.
    """

    def count_blocks(condition: str) -> str:
        return f"int(least(ceil(sum(if({condition}, weight, 0)) / {block_weight}), count_if({condition})))"

    block_counts = members.groupBy("home").agg(
        expr(f"{count_blocks('active')} AS first_blocks"),
        expr(f"{count_blocks('NOT active')} AS other_blocks"),
    )
    block_expr = "if(active, pmod(hash(id), first_blocks), first_blocks + pmod(hash(id), other_blocks)) AS block"
    partner_expr = "explode(sequence(0, first_blocks + if(active, other_blocks, 0) - 1)) AS partner"
    with_counts = members.join(
        checkpoint_and_measure(block_counts.where("first_blocks > 0")).for_join(),
        "home",
    )
    paired = with_counts.selectExpr("home", "id", block_expr, partner_expr)
    return paired.selectExpr(
        "home",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "id",
    )


def by_tile(dealt: DataFrame) -> DataFrame:
    """Repartition and sort rows by tile, as required by ``iter_tile_batches``."""
    return dealt.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "block")


def iter_tile_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Yield batches of complete tiles with the row indices of each tile's two blocks, which may be the same block."""
    for batch, offsets in rebatch_by_group(batches, TILE_KEYS):
        block = batch["block"].to_numpy()
        masks = [block == batch[column].to_numpy() for column in ("low", "high")]
        tiles = (
            tuple(start + np.flatnonzero(mask[start:stop]) for mask in masks)
            for start, stop in pairwise(offsets)
        )
        yield batch, [
            (left, right) for left, right in tiles if len(left) and len(right)
        ]


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs of row indices in place. The union-find array ``roots`` maps each row to its smallest connected row."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def label_components(links: DataFrame) -> DataFrame:
    """Label each ``id`` linked to another by an ``(id, root)`` edge with the smallest reachable id (``component_id``)."""
    edges = links.where("id != root").selectExpr("id AS a", "root AS b").distinct()
    nodes = checkpoint_and_measure(connected_components(edges)).rows
    min_ids = checkpoint_and_measure(
        nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    return nodes.join(min_ids.for_join(), "component").selectExpr(
        "node AS id", "component_id"
    )


def with_components(
    df: DataFrame, deduped: DataFrame, components: DataFrame, *columns: str
) -> DataFrame:
    """Add ``component_id`` to every row, and a ``kept`` flag that is true where it equals the row's own id.

    ``deduped`` holds one representative per fingerprint. Its ``columns`` are also added, and are null for singletons.
    """
    clustered = deduped.join(components, "id", "left").where(
        "copies > 1 OR component_id IS NOT NULL"
    )
    labels = checkpoint_and_measure(
        clustered.selectExpr(
            "fingerprint", "coalesce(component_id, id) AS component_id", *columns
        )
    )
    joined = df.join(labels.for_join(), "fingerprint", "left")
    labelled = joined.withColumn("component_id", coalesce("component_id", "id"))
    return labelled.withColumn("kept", expr("id <=> component_id"))
