"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. Every stage except the
last preserves its input columns. Null text is treated as empty, and empty input produces empty output. See the
operators in ``roadrisk.llm`` for how null ids and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadrisk.llm import minhash, queries, repeats, toxicity
from roadrisk.llm.steps import configure_arrow_batch_size
from roadrisk.sources.parquet import write_table
from roadrisk.sources.scratch import new_scratch_path

# About 50 words, assuming 5 bytes per word including the trailing space.
PASSAGE_BYTES = 250


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    configure_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return minhash.drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence, and recompute ``n_chars`` for modified documents.

    A document made up entirely of duplicate passages is kept with empty text.
    """
    derived_columns = {"n_chars": length} if "n_chars" in docs.columns else {}
    return repeats.remove_repeats(docs, PASSAGE_BYTES, derived=derived_columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    configure_arrow_batch_size(spark)
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared checkpoint directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), scratch_dir, name)
    return docs
