"""End-to-end pipeline tests on the sample corpus with injected synthetic documents."""

import random

import pytest

import corpus_pipeline
from roadrisk.llm import queries
from roadrisk.sources.literals import create_literal_df
from roadrisk.sources.parquet import write_table
from tests.llm.support import apply_random_edits, generate_text, with_clashing_columns

rng = random.Random(1)
ORIGINAL, PASSAGE, BEFORE, AFTER, OTHER = (
    generate_text(rng, num_words) for num_words in (300, 55, 200, 200, 200)
)
INJECTED_DOCUMENTS = {
    9001: ORIGINAL,
    9002: ORIGINAL,
    9003: apply_random_edits(rng, ORIGINAL, 3),
    9004: f"{OTHER}:{PASSAGE}",
    9005: f"{BEFORE} {PASSAGE} {AFTER}",
    9006: "What a stupid idiot, a pathetic loser, a worthless disgusting moron.",
    9007: None,
    9008: "",
    None: "A text without an id.",
}


def test_stages_handle_injected_documents_and_preserve_schema(spark, sample, tmp_path):
    injected_df = create_literal_df(
        spark,
        [*INJECTED_DOCUMENTS.items(), (9001, ORIGINAL)],
        "doc_id bigint, text string",
    )
    corpus_df = queries.read_table(spark, sample, "documents").unionByName(
        injected_df, allowMissingColumns=True
    )
    stage_dfs = [with_clashing_columns(corpus_df)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            write_table(stage(spark, stage_dfs[-1], sample), str(tmp_path), name)
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    injected_rows_by_stage = (
        df.where("coalesce(doc_id > 9000, true)").collect() for df in stage_dfs[1:]
    )
    non_toxic, deduped, without_repeats, pieces = injected_rows_by_stage
    assert {row.doc_id for row in non_toxic} == INJECTED_DOCUMENTS.keys() - {9006}
    expected = {
        doc_id: text
        for doc_id, text in INJECTED_DOCUMENTS.items()
        if doc_id not in (9002, 9003, 9006)
    }
    assert {row.doc_id: row.text for row in deduped} == expected and len(
        deduped
    ) == len(expected)
    assert {row.doc_id: row.text for row in without_repeats} == expected | {
        9005: f"{BEFORE}  {AFTER}"
    }
    assert {row.n_chars for row in without_repeats} == {
        None,
        len(BEFORE) + 2 + len(AFTER),
    }
    assert {row.doc_id for row in pieces} == expected.keys()


@pytest.mark.parametrize("size", [0, 30])
def test_run_packs_deduplicated_documents(spark, tmp_path, size):
    texts = [generate_text(random.Random(i % 20), 40) for i in range(size)]
    create_literal_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    create_literal_df(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == set(range(min(size, 20)))
