"""A linear classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, ACL 2012).

Each feature indicates the presence of an n-gram in a space-padded word. Before regularized logistic regression, it is
scaled by the log ratio of its document frequency in toxic versus clean texts, so naive Bayes acts as a prior that the
training data can override. Each text's features are normalized by the square root of its feature count, because long
texts match many features by chance while short toxic texts match only a few.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, xxhash64
from pyspark.sql.types import StructType

from roadrisk.llm.batches import (
    Batches,
    Ragged,
    run_offsets,
    slice_batches,
    sanitize_text,
)
from roadrisk.llm.memo import WordCache
from roadrisk.llm.steps import checkpoint_and_measure

SHORTEST_GRAM, LONGEST_GRAM = 3, 8

# Candidates are the most frequent n-grams in toxic examples. The most discriminative candidates become features.
CANDIDATES_PER_FEATURE = 32
EXAMPLES_PER_TASK = 3500

_GRAM_BITS = 44
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 19
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: hashed ``grams`` with their log-count ``ratios`` and regression ``coefficients``."""

    grams: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored by the intercept alone."""
        grams = pd.Index(self.grams)
        weights = self.ratios * self.coefficients
        intercept = self.intercept

        def scores(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_cache = WordCache(partial(_word_feature_indices, grams))
            for texts in text_batches:
                margins = []
                for batch in slice_batches(
                    [pa.record_batch({"text": texts})], max_bytes=_SLICE_BYTES
                ):
                    features = _distinct_per_text(batch["text"], feature_cache)
                    margins.append(
                        np.bincount(
                            features.owners,
                            _normalize_features(weights, features),
                            batch.num_rows,
                        )
                    )
                yield pa.array(
                    0.5 + 0.5 * np.tanh((np.concatenate(margins) + intercept) / 2)
                )

        return arrow_udf(scores, "double")(sanitize_text(column))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_features: int = 1 << 12,
    smoothing: float = 3.0,
    penalty: float = 0.03,
) -> ToxicityModel:
    """Fit the model on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled ids are sampled by hash, each with its full text. ``smoothing`` is the pseudocount
    of texts containing every n-gram. ``penalty`` is the L2 regularization strength: the weight of half the squared
    coefficient norm relative to the summed loss.

    Other labels and null ids are ignored, rows are deduplicated, and an id with conflicting labels is treated as toxic.
    If either class is missing, or no n-gram occurs in two toxic examples, the model always predicts the smoothed
    fraction of toxic examples, which is 1/3 for an empty training set.
    """
    labels_by_id = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    labels_by_id = labels_by_id.agg(F.max("toxic").cast("int").alias("toxic"))
    sampled_labels_df = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled_df = docs.select("doc_id", sanitize_text()).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    examples = checkpoint_and_measure(
        labelled_df.distinct().drop("doc_id"), toxic="count_if(toxic = 1)"
    )
    n_toxic = examples.figures["toxic"]
    n_clean = examples.size - examples.figures["toxic"]
    train_df = examples.rows.coalesce(examples.size // EXAMPLES_PER_TASK + 1)

    grams = ratios = np.empty(0)
    if n_toxic and n_clean:
        grams, ratios = _select_grams_by_chi_square(
            train_df, n_toxic, n_clean, max_features, smoothing
        )
    if not len(grams):
        return ToxicityModel(
            np.empty(0, np.int64),
            ratios,
            ratios,
            math.log((n_toxic + 1) / (n_clean + 2)),
        )
    schema = StructType().add("label", "integer").add("features", VectorUDT())
    features_df = checkpoint_and_measure(
        train_df.mapInArrow(
            partial(_vectorize_examples, pd.Index(grams), ratios), schema
        )
    ).rows
    estimator = LogisticRegression(
        regParam=penalty / examples.size, standardization=False, maxIter=60, tol=1e-5
    )
    lr_model = estimator.fit(features_df)
    return ToxicityModel(
        grams, ratios, lr_model.coefficients.toArray(), lr_model.intercept
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows with a toxicity score below ``threshold``, preserving all columns."""
    return docs.where(model.score() < threshold)


def _select_grams_by_chi_square(
    train_df: DataFrame, n_toxic: int, n_clean: int, max_features: int, smoothing: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top n-grams by chi-square association with the label, and their smoothed log-count ratios."""
    toxic_counts_df = train_df.where("toxic = 1").mapInArrow(
        _count_all_grams, "gram bigint, texts bigint"
    )
    frequent_df = (
        toxic_counts_df.groupBy("gram")
        .agg(F.sum("texts").alias("texts"))
        .where("texts > 1")
    )
    candidates = (
        frequent_df.orderBy(desc("texts"), "gram")
        .limit(max_features * CANDIDATES_PER_FEATURE)
        .toArrow()["gram"]
    )

    count_candidates = partial(_count_known_grams, pd.Index(candidates.to_numpy()))
    counts_by_gram = train_df.mapInArrow(
        count_candidates, "gram bigint, clean bigint, toxic bigint"
    ).groupBy("gram")
    totals_df = counts_by_gram.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # Split the pseudocount in proportion to class size, so a rare n-gram's ratio shrinks towards 1.
    smoothing_rate = smoothing / (n_toxic + n_clean)
    rates_df = totals_df.selectExpr(
        "gram",
        f"toxic / {n_toxic} + {smoothing_rate!r}D AS in_toxic",
        f"clean / {n_clean} + {smoothing_rate!r}D AS in_clean",
        f"(toxic + clean) / {n_toxic + n_clean + 1} AS in_all",
    )
    chi_square = expr("pow(in_toxic - in_clean, 2) / (in_all * (1 - in_all))")
    selected_df = (
        rates_df.orderBy(chi_square.desc(), "gram")
        .limit(max_features)
        .selectExpr("gram", "ln(in_toxic / in_clean) AS ratio")
    )
    return tuple(column.to_numpy() for column in selected_df.toArrow().columns)


def _count_all_grams(batches: Batches) -> Batches:
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        grams, doc_counts = np.unique(
            _distinct_per_text(batch["text"], word_grams).values, return_counts=True
        )
        yield pa.record_batch({"gram": grams, "texts": doc_counts})


def _count_known_grams(grams: pd.Index, batches: Batches) -> Batches:
    feature_cache = WordCache(partial(_word_feature_indices, grams))
    counts = np.zeros((2, len(grams)), np.int64)
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        features = _distinct_per_text(batch["text"], feature_cache)
        labels = np.repeat(batch["toxic"].to_numpy(), features.lengths)
        np.add.at(counts.ravel(), labels * len(grams) + features.values, 1)
    yield pa.record_batch(
        {"gram": grams.to_numpy(), "clean": counts[0], "toxic": counts[1]}
    ).filter(counts.any(axis=0))


def _vectorize_examples(
    grams: pd.Index, ratios: np.ndarray, batches: Batches
) -> Batches:
    """Convert each example to a label and an MLlib sparse feature vector."""
    feature_cache = WordCache(partial(_word_feature_indices, grams))
    for batch in slice_batches(batches, max_bytes=_SLICE_BYTES):
        features = _distinct_per_text(batch["text"], feature_cache)
        fields = {
            "type": np.zeros(batch.num_rows, np.int8),
            "size": np.full(batch.num_rows, len(grams), np.int32),
            "indices": Ragged(
                features.values.astype(np.int32), features.offsets
            ).to_lists(),
            "values": Ragged(
                _normalize_features(ratios, features), features.offsets
            ).to_lists(),
        }
        yield pa.record_batch(
            {
                "label": batch["toxic"],
                "features": pa.record_batch(fields).to_struct_array(),
            }
        )


def _normalize_features(weights: np.ndarray, features: Ragged) -> np.ndarray:
    """Return each feature's weight divided by ``sqrt(n + 1)``, where ``n`` is the feature count of its text."""
    return weights[features.values] / np.repeat(
        np.sqrt(features.lengths + 1), features.lengths
    )


def _distinct_per_text(
    texts: pa.Array, featurize_words: Callable[[Ragged], Ragged]
) -> Ragged:
    """Apply ``featurize_words`` to the words of each text and return the sorted, distinct feature ids per text.

    Texts are lowercased and split into words on non-alphanumeric ASCII characters.
    """
    data, offsets = Ragged.of_bytes(pc.utf8_lower(texts))
    is_word_byte = _IS_WORD_BYTE.take(data)
    follows_delimiter = np.concatenate([[True], ~is_word_byte])
    follows_delimiter[offsets] = True
    is_word_start = is_word_byte & follows_delimiter[:-1]
    words = Ragged(
        data[is_word_byte], np.flatnonzero(np.append(is_word_start[is_word_byte], True))
    )
    features = featurize_words(words)
    text_features = Ragged(
        features.values,
        features.offsets[np.searchsorted(np.flatnonzero(is_word_start), offsets)],
    )

    keys = np.sort(text_features.owners << _GRAM_BITS | text_features.values)
    keys = keys[run_offsets(keys)[:-1]]
    return Ragged(
        keys & (1 << _GRAM_BITS) - 1,
        np.searchsorted(keys, np.arange(len(offsets)) << _GRAM_BITS),
    )


def word_grams(words: Ragged) -> Ragged:
    """Return the hashed character n-grams of each UTF-8 word."""
    padded = Ragged.of_characters(
        [f" {word} " for word in words.to_binary().cast(pa.string()).to_numpy(False)]
    )
    n_chars = len(padded.values)
    code_points = np.concatenate([padded.values, np.zeros(LONGEST_GRAM, np.uint32)])
    remaining_chars = np.repeat(padded.offsets[1:], padded.lengths) - np.arange(n_chars)
    hashes = np.empty((LONGEST_GRAM, n_chars), np.int64)
    hash_state = np.zeros(n_chars, np.uint64)
    for offset in range(LONGEST_GRAM):
        hash_state = (
            hash_state + code_points[offset : offset + n_chars]
        ) * _HASH_MULTIPLIER
        hashes[offset] = hash_state >> np.uint64(64 - _GRAM_BITS)
    in_bounds = np.arange(SHORTEST_GRAM, LONGEST_GRAM + 1) <= remaining_chars[:, None]
    grams_by_start = Ragged.of_lengths(
        hashes[SHORTEST_GRAM - 1 :].T[in_bounds], in_bounds.sum(axis=1)
    )
    return Ragged(grams_by_start.values, grams_by_start.offsets[padded.offsets])


def _word_feature_indices(grams: pd.Index, words: Ragged) -> Ragged:
    """Return the indices in ``grams`` of each word's n-grams, skipping out-of-vocabulary n-grams."""
    hashes, offsets = word_grams(words)
    indices = grams.get_indexer(hashes)
    matched_positions = np.flatnonzero(indices >= 0)
    return Ragged(
        indices[matched_positions].astype(np.int32),
        np.searchsorted(matched_positions, offsets),
    )
