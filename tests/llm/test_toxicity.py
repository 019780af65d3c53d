"""Test the toxicity classifier on held-out documents and edge cases. The toxic terms are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from roadrisk.llm import queries, toxicity
from roadrisk.llm.batches import Ragged
from roadrisk.sources.literals import create_literal_df
from tests.llm.support import documents, to_sorted_tuples, generate_text
from tests.support import get_sample_dir, read_source_rows


def labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng = random.Random(1)
    texts = [
        generate_text(rng, 30) + " zorkwit" * (doc_id % 4 == 0) for doc_id in range(200)
    ]
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            (None, "zorkwit"),
            (200, "zorkwit"),
            (201, "zorkwit"),
        ],
    )
    return toxicity.fit_toxicity(
        docs_df,
        labels(spark, [*label_rows, (0, 0), (None, 0), (200, None), (201, 7)]),
        smoothing=2,
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark):
    data_dir = get_sample_dir("sf0.1")
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_source_rows(data_dir, "labels")
    }
    scored_rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scored_rows) == 10_000
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
    eval_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels_by_id
    ]
    toxic, predicted = np.array(
        [(labels_by_id[row.doc_id], row.predicted) for row in eval_rows]
    ).T
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01


def test_features_are_scaled_by_log_count_ratio(model):
    ngrams = toxicity.word_grams(Ragged.of_bytes(pa.array(["zorkwit"]))).values
    assert len(ngrams) == sum(len(" zorkwit ") - size + 1 for size in range(3, 9))
    assert model.ratios[np.isin(model.grams, ngrams)] == pytest.approx(
        [math.log((1 + 0.01) / 0.01)] * len(ngrams)
    )


def test_drops_toxic_rows_regardless_of_term_position_or_form(spark, model):
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "abc def"),
        (3, "abc"),
        (3, "abc"),
        (4, "?! " * 10),
        (5, "q" * 500_000),
    ]
    toxic_rows = [
        (6, "You ZORKWIT!!!"),
        (7, "zorkwits"),
        (8, "abc " * 500_000 + "zorkwit"),
    ]
    docs_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_sorted_tuples(
        row[:2] for row in filtered_df.collect()
    ) == to_sorted_tuples(clean_rows)
    assert toxicity.drop_toxic(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("marks", "share"), [([], 1 / 3), ([(1, 0)], 1 / 4), ([(1, 0), (2, 1)], 2 / 5)]
)
def test_score_falls_back_to_class_prior_without_training_signal(spark, marks, share):
    docs_df = documents(spark, [(1, "abc"), (2, None)])
    scores = docs_df.select(
        toxicity.fit_toxicity(docs_df, labels(spark, marks)).score()
    ).collect()
    assert [score for (score,) in scores] == pytest.approx([share] * 2)
