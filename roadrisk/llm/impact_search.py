"""Exact score-at-a-time top-k inner product search over an impact-ordered index (Anh and Moffat, SIGIR 2006).

Each dimension is a term, and a component's quantised value is its impact. Rows with the same impact in a dimension form
a posting segment. Segments are accumulated in descending order of absolute impact, for a block of queries at a time. By
Cauchy-Schwarz, a row's unprocessed residual can change its score by at most the residual norm times the query norm. A
query terminates early once these bounds prune all but a few candidates, which are then rescored exactly.

The index is split into shards and the queries into blocks, so memory per task is independent of the number of either.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, desc, row_number, struct

from roadrisk.llm.batches import Batches, to_padded_matrix, run_offsets
from roadrisk.llm.steps import checkpoint_and_measure
from roadrisk.sources.scratch import ObservedCheckpoint

IMPACT_LEVELS = 16

# Rescoring this fraction of a shard costs about as much as processing one more impact level.
RESCORE_FRACTION = 1 / 32

INDEX_SCHEMA = (
    "shard int, ids array<bigint>, vectors array<array<bigint>>, "
    "dimensions array<bigint>, impacts array<bigint>, offsets array<bigint>, postings array<int>"
)

_QUERY_BATCH_SIZE = 256


def quantize_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each component ``x`` of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large enough that a score could
    overflow a 64-bit integer.
    """
    squared_norm = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs(double(x)) * {scale} + 1, 2))"
    valid_df = vectors.where(f"vec_id IS NOT NULL AND {squared_norm} < 9.2e18")
    vector_expr = f"transform(embedding, x -> floor(double(x) * {scale})) AS vector"
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", vector_expr)


def build_index(vectors: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """Build an index with one row per shard of about ``shard_rows`` integer vectors.

    Input rows are deduplicated. The result can be stored as a regular table.
    """
    return (
        _assign_hash_buckets(vectors, "shard", shard_rows)
        .groupBy("shard")
        .applyInArrow(_index_shard, INDEX_SCHEMA)
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = 4096
) -> DataFrame:
    """Find the ``k`` indexed rows with the highest inner product for each integer query vector, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties are broken by ascending id, a query with
    fewer than ``k`` candidates returns them all, and shorter vectors are zero-padded. Queries are deduplicated, and
    different queries with the same id share one ranking.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    shards = checkpoint_and_measure(index, last="max(shard)")
    query_list = collect_list(struct("vec_id", "vector")).alias("queries")
    blocks = checkpoint_and_measure(
        _assign_hash_buckets(queries, "block", block_queries)
        .groupBy("block")
        .agg(query_list),
        last="max(block)",
    )

    def replicate(rows: DataFrame, other: ObservedCheckpoint, column: str) -> DataFrame:
        return rows.selectExpr(
            "*", f"explode(sequence(0, {other.figures['last'] or 0})) AS {column}"
        )

    shards_by_block = replicate(shards.rows, blocks, "block")
    blocks_by_shard = replicate(blocks.rows, shards, "shard")
    tasks = shards_by_block.join(blocks_by_shard.hint("merge"), ["shard", "block"])
    hits = tasks.mapInArrow(
        partial(_search_shards, k), "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def _assign_hash_buckets(vectors: DataFrame, column: str, size: int) -> DataFrame:
    deduped = checkpoint_and_measure(vectors.select("vec_id", "vector").distinct())
    return deduped.rows.selectExpr(
        "*",
        f"int(pmod(xxhash64(vec_id, vector), {deduped.size // size + 1})) AS {column}",
    )


def _index_shard(rows: pa.Table) -> pa.Table:
    vectors = rows["vector"].combine_chunks()
    matrix = to_padded_matrix(vectors)
    step = np.abs(matrix).max(initial=0) // IMPACT_LEVELS + 1
    quantised = (matrix + step // 2) // step * step
    postings, dimensions = np.nonzero(quantised)
    impacts = quantised[postings, dimensions]
    order = np.lexsort((impacts, dimensions, -np.abs(impacts)))
    postings = postings[order]
    dimensions = dimensions[order]
    impacts = impacts[order]
    offsets = run_offsets(dimensions, impacts)
    arrays = {
        "ids": rows["vec_id"].combine_chunks(),
        "vectors": vectors,
        "dimensions": dimensions[offsets[:-1]],
        "impacts": impacts[offsets[:-1]],
        "offsets": offsets,
        "postings": postings.astype(np.int32),
    }
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table({"shard": rows["shard"][:1], **columns})


def _search_shards(k: int, batches: Batches) -> Batches:
    for batch in batches:
        for task in batch.to_struct_array():
            shard = Shard(task)
            queries = task["queries"].values
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                query_ids, vectors = queries.slice(start, _QUERY_BATCH_SIZE).flatten()
                yield shard.search(query_ids.to_numpy(), to_padded_matrix(vectors), k)


class Shard:
    """One row of the index table. The postings of segment ``i`` are ``postings[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, row: pa.StructScalar):
        self.vectors = to_padded_matrix(row["vectors"].values)
        self.ids, self.dimensions, self.impacts, self.offsets, self.postings = (
            row[name].values.to_numpy()
            for name in ("ids", "dimensions", "impacts", "offsets", "postings")
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top ``k`` rows in this shard for each query."""
        n_dims = self.vectors.shape[1]
        queries = np.pad(queries, ((0, 0), (0, n_dims)))[:, :n_dims]
        hits = []
        for query_idx, candidates in self.possible_members(query_ids, queries, k):
            scores = self.vectors[candidates] @ queries[query_idx]
            ids = self.ids[candidates]
            top_idx = np.lexsort((ids, -scores))[:k]
            hits.append(
                (
                    np.full(len(top_idx), query_ids[query_idx]),
                    ids[top_idx],
                    scores[top_idx],
                )
            )
        return pa.record_batch(
            list(np.concatenate(hits, axis=1)), names=["query_id", "vec_id", "score"]
        )

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the top-``k`` candidate rows that remain after pruning."""
        active = np.arange(len(queries))
        weights = queries.T.astype(np.float32)
        accumulators = np.zeros((len(self.ids), len(queries)), np.float32)
        residuals = self.vectors.astype(np.float64)
        norms = np.linalg.norm(self.vectors, axis=1)
        # An impact is at most twice the original value, so this bounds the total float32 rounding error.
        tolerance = 4 * (queries.shape[1] + 8) * np.finfo(np.float32).eps * norms

        levels = list(pairwise(run_offsets(np.abs(self.impacts)))) or [(0, 0)]
        for start, stop in levels:
            for segment in range(start, stop):
                rows = self.postings[self.offsets[segment] : self.offsets[segment + 1]]
                dimension = self.dimensions[segment]
                accumulators[rows] += (
                    np.float32(self.impacts[segment]) * weights[dimension]
                )
                residuals[rows, dimension] -= self.impacts[segment]
            residual_norms = np.linalg.norm(residuals, axis=1) + tolerance
            exhausted = stop == len(self.impacts)
            if not exhausted and residual_norms.sum() > norms.sum() / 4:
                continue

            mask = _top_k_candidate_mask(
                accumulators.T,
                weights.T,
                residual_norms,
                query_ids[active, None] != self.ids,
                k,
            )
            done = exhausted | (
                mask.sum(axis=1) <= k + RESCORE_FRACTION * len(self.ids)
            )
            yield from zip(active[done], map(np.flatnonzero, mask[done]))
            if done.all():
                return
            active = active[~done]
            weights = weights.compress(~done, axis=1)
            accumulators = accumulators.compress(~done, axis=1)


def _top_k_candidate_mask(
    scores: np.ndarray,
    queries: np.ndarray,
    residual_norms: np.ndarray,
    eligible: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a per-query mask of the eligible rows whose upper bound is at least the ``k``-th highest lower bound."""
    if scores.shape[1] <= k:
        return eligible
    margins = np.outer(
        np.linalg.norm(queries, axis=1), residual_norms.astype(np.float32)
    )
    scores = np.ascontiguousarray(scores)
    kth_lower_bound = np.partition(
        np.where(eligible, scores - margins, -np.inf), -k, axis=1
    )[:, [-k]]
    return eligible & (scores + margins >= kth_lower_bound)
