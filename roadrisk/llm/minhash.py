"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk 2006; Christiani, SISAP 2019).

Standard banding computes independent minhashes for every hash table. This module computes ``m`` small collections of
minhashes and uses each pair of collections as the key of one table. That gives ``m * (m - 1) / 2`` tables, so the
minhash count grows only with the square root of the table count. Candidates are verified on their full shingle sets.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, desc, expr, row_number, xxhash64

from roadrisk.functions.measures import build_aggregates
from roadrisk.llm import links
from roadrisk.llm.batches import (
    Batches,
    Ragged,
    select_id_and_text,
    concat_ranges,
    run_offsets,
    prefix_sums,
    slice_batches,
)
from roadrisk.llm.links import iter_tile_batches, union_roots
from roadrisk.llm.steps import checkpoint_and_measure

HASHES_PER_COLLECTION = 4

# Target bytes of text per block. A fixed per-document overhead also bounds the number of documents in a block.
BLOCK_BYTES = 1 << 20
DOCUMENT_BYTES = 1 << 10

# Roughly this many members of a neighbourhood, plus its shortest, are replicated to all of its blocks as probes.
NUM_PROBES = 16

# If a document would be replicated to more tiles than this, split its neighbourhood by rare shingles instead.
MAX_TILES = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds the 64-bit hashes of its
    distinct n-grams of ``shingle_words`` words; a shorter document forms a single shingle. Two documents are linked if
    their Jaccard similarity is at least ``percent``, and ``component_id`` is the smallest id in a connected component.
    The false negative rate is below ``miss_rate`` for pairs at the threshold, and far lower for more similar pairs.

    Documents with no words or a null id are never linked and always kept. Duplicate rows get the same result, and
    different texts with the same id share their links.
    """
    if shingle_words < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ValueError(
            "Shingles need a word, the threshold must be in 1..100, and the miss rate between 0 and 1"
        )
    texts_df = select_id_and_text(docs_df).toDF("id", "text")
    signature_fn = partial(
        _compute_signatures,
        shingle_words,
        min_collections_for_miss_rate(percent / 100, miss_rate),
    )
    signatures_df = checkpoint_and_measure(
        texts_df.mapInArrow(
            signature_fn,
            "id bigint, n_shingles bigint, fingerprint binary, keys array<bigint>",
        )
    ).rows
    distinct_df = checkpoint_and_measure(
        links.deduplicate_by_fingerprint(signatures_df, "keys")
    ).rows
    members_df = links.assign_neighbourhoods(build_lsh_buckets(distinct_df))
    candidate_ids = checkpoint_and_measure(members_df.select("id").distinct())
    candidates_df = checkpoint_and_measure(
        texts_df.join(candidate_ids.for_join(), "id", "left_semi").distinct()
    ).rows
    components_df = _Verifier(
        candidates_df, shingle_words, percent, block_bytes
    ).components(members_df)
    clustered_df = links.with_components(signatures_df, distinct_df, components_df)
    return clustered_df.selectExpr("id AS doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the full rows that ``near_duplicates`` keeps, deduplicating repeated rows that have a non-null id."""
    results_by_doc = (
        near_duplicates(docs_df, shingle_words, percent)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    doc_stats_df = results_by_doc.agg(
        bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicates = checkpoint_and_measure(
        doc_stats_df.where("NOT kept OR n_rows > 1"), repeated="count_if(kept)"
    )
    deduplicated_df = docs_df.join(duplicates.for_join(), "doc_id", "left_anti")
    if duplicates.figures["repeated"]:
        repeated_df = docs_df.join(
            duplicates.for_join(duplicates.rows.where("kept")), "doc_id", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            repeated_df.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated_df.to(docs_df.schema)


def min_collections_for_miss_rate(similarity: float, miss_rate: float) -> int:
    """Return the fewest collections for a pair at ``similarity`` to match on two with probability ``1 - miss_rate``."""
    p_match = similarity**HASHES_PER_COLLECTION
    return next(
        m
        for m in count(2)
        if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1) <= miss_rate
    )


def build_lsh_buckets(signatures_df: DataFrame) -> DataFrame:
    """Return one ``(bucket, id)`` row for each pair of a document's collection ``keys``.

    Keys unique to one document cannot form a shared bucket and are filtered out, so most documents produce no rows.
    """
    keys_df = signatures_df.selectExpr("id", "explode(keys) AS key")
    shared_keys = checkpoint_and_measure(
        keys_df.groupBy("key").count().where("count > 1").select("key")
    )
    doc_keys_df = (
        keys_df.join(shared_keys.for_join(), "key")
        .groupBy("id")
        .agg(expr("sort_array(collect_set(key)) AS keys"))
    )
    exploded_df = checkpoint_and_measure(
        doc_keys_df.where("size(keys) > 1")
    ).rows.selectExpr("id", "keys", "posexplode(keys) AS (number, one)")
    key_pairs_df = exploded_df.selectExpr(
        "id", "one", "explode(slice(keys, 1, number)) AS other"
    )
    return key_pairs_df.selectExpr("xxhash64(one, other) AS bucket", "id")


@dataclass(frozen=True)
class _Verifier:
    """Verifies links among ``candidates`` (rows of ``id`` and ``text``) using exact Jaccard similarity."""

    candidates: DataFrame
    shingle_words: int
    percent: int
    block_bytes: int

    def components(self, members_df: DataFrame) -> DataFrame:
        """Compute the same connected components as an all-pairs comparison per neighbourhood, with fewer comparisons.

        Comparing within blocks resolves small neighbourhoods and connects large groups of near-duplicates. If many
        members remain unconnected, for example because they only share a passage, they are regrouped by rare shingles.
        Finally, members outside a neighbourhood's largest component are compared with the whole neighbourhood.
        """
        edges_df, multi_block_df = self._compare_inside_blocks(members_df)
        components_df = links.label_components(edges_df)
        unresolved_df, n_tiles = self._undecided(multi_block_df, components_df)
        if n_tiles > MAX_TILES:
            edges_df, multi_block_df = self._compare_inside_blocks(
                links.assign_neighbourhoods(self._rare_shingles(unresolved_df))
            )
            components_df = links.label_components(edges_df.union(components_df))
            unresolved_df, n_tiles = self._undecided(multi_block_df, components_df)
        if not n_tiles:
            return components_df
        edges_df = self._compare(links.deal_to_tiles(unresolved_df, self.block_bytes))
        return links.label_components(edges_df.union(components_df))

    def _compare(self, tiled_df: DataFrame) -> DataFrame:
        link_tiles = partial(_link_tiles, self.shingle_words, self.percent)
        return links.by_tile(tiled_df.join(self.candidates, "id")).mapInArrow(
            link_tiles, "id bigint, root bigint"
        )

    def _compare_inside_blocks(
        self, members_df: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the edges within each block (including probes) and the members of any multi-block neighbourhoods."""
        weights_df = self.candidates.selectExpr(
            "id", f"octet_length(text) + {DOCUMENT_BYTES}L AS weight"
        )
        weighted_df = members_df.join(weights_df, "id")
        aggregates = build_aggregates(
            blocks=f"int(least(ceil(sum(weight) / {self.block_bytes}), count(1)))",
            size="count(1)",
            shortest="min(struct(weight, id)).id",
        )
        multi_block = checkpoint_and_measure(
            weighted_df.groupBy("home").agg(*aggregates).where("blocks > 1")
        )
        is_probe = f"id = shortest OR pmod(xxhash64(id), size) < {NUM_PROBES} AND 2 * weight <= {self.block_bytes}"
        blocks_expr = f"if({is_probe}, sequence(0, blocks - 1), array(coalesce(pmod(hash(id), blocks), 0)))"
        assignments_df = weighted_df.join(
            multi_block.for_join(), "home", "left"
        ).selectExpr("home", "id", f"explode({blocks_expr}) AS block")
        edges_df = self._compare(
            assignments_df.selectExpr("*", "block AS low", "block AS high")
        )
        return edges_df, (
            weighted_df.join(multi_block.for_join(), "home", "left_semi")
            if multi_block.size
            else None
        )

    def _undecided(
        self, multi_block_df: DataFrame | None, components_df: DataFrame
    ) -> tuple[DataFrame | None, int]:
        """Return the members of multi-component neighbourhoods, flagged ``active`` if outside the largest component,
        and the maximum number of blocks filled by the active members of any neighbourhood.
        """
        if multi_block_df is None:
            return None, 0
        labelled_df = multi_block_df.join(components_df, "id", "left").withColumn(
            "component_id", coalesce("component_id", "id")
        )
        members_df = checkpoint_and_measure(labelled_df).rows
        component_weights_df = members_df.groupBy("home", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        aggregates = build_aggregates(
            largest="max(struct(weight, component_id)).component_id",
            rest="sum(weight) - max(weight)",
        )
        multi_component = checkpoint_and_measure(
            component_weights_df.groupBy("home").agg(*aggregates).where("rest > 0"),
            most="coalesce(max(rest), 0)",
        )
        unresolved_df = members_df.join(multi_component.for_join(), "home").withColumn(
            "active", expr("component_id != largest")
        )
        return unresolved_df, math.ceil(
            multi_component.figures["most"] / self.block_bytes
        )

    def _rare_shingles(self, members_df: DataFrame) -> DataFrame:
        """Return ``(bucket, id)`` rows for each member's rarest shingles, using prefix filtering.

        The prefixes of two linked sets both contain their rarest common shingle (Chaudhuri et al., ICDE 2006).
        """
        texts_df = self.candidates.join(members_df, "id", "left_semi")
        shingled_df = texts_df.mapInArrow(
            partial(_list_shingles, self.shingle_words),
            "id bigint, shingles array<bigint>",
        )
        sets_df = checkpoint_and_measure(
            shingled_df.withColumn("set_id", xxhash64("shingles"))
        ).rows
        shingles_df = sets_df.selectExpr(
            "id", "set_id", "size(shingles) AS size", "explode(shingles) AS bucket"
        )
        shared_shingles = checkpoint_and_measure(
            shingles_df.groupBy("bucket").count().where("count > 1")
        )
        frequency_window = Window.partitionBy("id", "set_id").orderBy(
            desc("count"), "bucket"
        )
        ranked_df = shingles_df.join(shared_shingles.for_join(), "bucket").withColumn(
            "rank", row_number().over(frequency_window)
        )
        return checkpoint_and_measure(
            ranked_df.where(f"100L * rank >= {self.percent}L * size").select(
                "bucket", "id"
            )
        ).rows


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]
    is_word = hashes != xxhash.xxh3_64_intdigest(b"")
    n_words = np.diff(prefix_sums(is_word)[tokens.offsets.to_numpy()])

    # Zero-pad each text so that shingles never cross text boundaries and a short text still forms one full shingle.
    starts = prefix_sums(n_words + shingle_words)
    padded_hashes = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], n_words)] = hashes[is_word]
    shingle_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_words):
        shingle_hashes = (
            shingle_hashes + padded_hashes[shift : shift + starts[-1]]
        ) * _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(32)

    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_lists = Ragged.of_lengths(
        shingle_hashes[concat_ranges(starts[:-1], n_shingles)], n_shingles
    )
    for shingles in shingle_lists.rows():
        shingles.sort()
    unique_indices = run_offsets(shingle_lists.values, shingle_lists.owners)[:-1]
    return Ragged(
        shingle_lists.values[unique_indices],
        np.searchsorted(unique_indices, shingle_lists.offsets),
    )


def collection_keys(sets: Ragged, collections: int) -> np.ndarray:
    """Hash each set's minhashes into one key per collection. All sets must be non-empty."""
    rng = np.random.default_rng(0)
    multipliers = (
        rng.integers(
            1 << 32, size=(collections, HASHES_PER_COLLECTION), dtype=np.uint32
        )
        | 1
    )
    values = sets.values.astype(np.uint32)
    keys = np.tile(
        np.arange(collections, dtype=np.uint64) * _HASH_MULTIPLIER,
        (len(sets.lengths), 1),
    )
    for (collection, _), multiplier in np.ndenumerate(multipliers):
        minhashes = np.minimum.reduceat(values * multiplier, sets.offsets[:-1])
        keys[:, collection] = (keys[:, collection] + minhashes) * _HASH_MULTIPLIER
    return keys.view(np.int64)


def _compute_signatures(
    shingle_words: int, collections: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        is_eligible = (sets.lengths > 0) & batch["id"].is_valid().to_numpy(
            zero_copy_only=False
        )
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets.rows()]
        keys = collection_keys(sets.take(np.flatnonzero(is_eligible)), collections)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_shingles": sets.lengths,
                "fingerprint": pa.array(digests, pa.binary(), mask=~is_eligible),
                "keys": Ragged.of_lengths(
                    keys.ravel(), is_eligible * collections
                ).to_lists(),
            }
        )


def _list_shingles(shingle_words: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], shingle_words)
        yield pa.record_batch(
            {
                "id": batch["id"],
                "shingles": Ragged(shingles.view(np.int64), offsets).to_lists(),
            }
        )


def _link_tiles(shingle_words: int, percent: int, batches: Batches) -> Batches:
    for batch, tiles in iter_tile_batches(batches):
        sets = shingle_sets(batch["text"], shingle_words)
        roots = np.arange(batch.num_rows)
        sizes = sets.lengths
        for left, right in tiles:
            intersection = intersection_sizes(sets.take(left), sets.take(right))
            union = sizes[left, None] + sizes[right] - intersection
            rows, columns = np.nonzero(
                (100 * intersection >= percent * union) & (intersection > 0)
            )
            union_roots(roots, left[rows], right[columns])
        yield pa.record_batch({"id": batch["id"], "root": batch["id"].take(roots)})


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets, using an inverted index of ``right``."""
    order = np.argsort(right.values)
    sorted_values = right.values[order]
    set_ids = right.owners[order]
    match_starts = np.searchsorted(sorted_values, left.values)
    n_matches = np.searchsorted(sorted_values, left.values, "right") - match_starts
    postings = (
        set_ids[concat_ranges(match_starts[start:stop], n_matches[start:stop])]
        for start, stop in pairwise(left.offsets)
    )
    return np.array(
        [
            np.bincount(matched_ids, minlength=len(right.lengths))
            for matched_ids in postings
        ]
    )
