"""Queries that run each operator with production settings on a full table in a directory of Parquet tables.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
)

from roadrisk.llm import (
    impact_search,
    lattice,
    main_text,
    minhash,
    packing,
    repeats,
    sentence_pieces,
    token_counts,
    toxicity,
    urls,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)

# Keywords for gambling, adult, drug-selling, spam and ad sites. URLs containing one are labelled blocked for training.
BLOCKLIST_WORDS = (
    *("bets", "betting", "casino", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids", "viagra"),
    *("phishing", "spam", "warez"),
    *("ads", "adserver", "popunder"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked. URLs are segmented with a unigram model fit on the page text."""
    pages_df = read_table(spark, data_dir, "pages")
    unigrams = urls.fit_unigrams(
        pages_df.select(regexp_replace("html", "<[^<>]*>", " ").alias("text")),
        BLOCKLIST_WORDS,
    )
    tokenized_df = urls.tokenize_urls(pages_df, unigrams)
    training_df = tokenized_df.withColumn(
        "blocked", arrays_overlap("tokens", lit(list(BLOCKLIST_WORDS)))
    )
    return urls.classify_urls(
        tokenized_df, URL_RULES, urls.fit_naive_bayes(training_df)
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by quantized inner product for every 50th embedding."""
    vectors_df = impact_search.quantize_vectors(
        read_table(spark, data_dir, "embeddings")
    )
    return impact_search.top_k(
        impact_search.build_index(vectors_df), vectors_df.where("vec_id % 50 = 0"), k=5
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_for_training(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into context-length sequences and return each piece with its ``ids`` and their checksum."""
    pieces_df = packing.pack_documents(
        docs_df, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir), CONTEXT_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and an 85% Jaccard similarity threshold."""
    return minhash.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts_df = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster within its label, using a cosine similarity threshold of 0.98."""
    return lattice.cluster_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 400 bytes, and hash the remaining content."""
    repeats_df = repeats.find_repeats(
        read_table(spark, data_dir, "documents"), min_length=400, keep_first=False
    )
    return repeats_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity classifier on the documents in ``data_dir``, excluding held-out labels."""
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a threshold of 0.5."""
    score = toxicity_model(spark, data_dir).score().alias("score")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.selectExpr("*", "int(score >= 0.5) AS predicted")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds the context length, and how many characters fit."""
    docs_df = read_table(spark, data_dir, "documents")
    counts_df = token_counts.prefix_token_counts(
        docs_df, tokenizer_file(BYTE_TOKENIZER, tokenizer_dir)
    )
    n_tokens = token_counts.total_tokens(col("prefix_tokens")).cast("bigint")
    return counts_df.select(
        "doc_id",
        "n_bytes",
        n_tokens.alias("n_tokens"),
        (n_tokens > CONTEXT_TOKENS).alias("over_limit"),
        token_counts.longest_prefix_within(col("prefix_tokens"), CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and of the decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    encoded_df = sentence_pieces.encode_documents(
        docs_df, tokenizer_file(PIECE_TOKENIZER, tokenizer_dir), round_trip=True
    )
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
