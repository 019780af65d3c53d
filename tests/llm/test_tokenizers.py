"""Test byte-level BPE, prefix token counts and SentencePiece against the reference libraries."""

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence, size
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roadrisk.llm import queries, sentence_pieces, token_counts
from roadrisk.llm.batches import Ragged
from roadrisk.llm.byte_bpe import Encoder, load_vocabulary
from roadrisk.llm.memo import WordCache
from roadrisk.sources.literals import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, to_sorted_tuples
from tests.support import read_source_rows

BYTE_FILE, PIECE_FILE = map(
    queries.tokenizer_file, (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)
)
BYTE_LIBRARY = Tokenizer.from_file(BYTE_FILE)
PIECE_LIBRARY = SentencePieceProcessor(model_file=PIECE_FILE)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    (3, "twice"),
    (3, "twice"),
    (4, "a" * 30_000),
    (5, "ab é\n" * 300_000),
]

# The unknown token, two control tokens, byte tokens for a space and two multibyte characters, and space-prefixed tokens.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 35, 198, 172, 229, 153, 132, 259, 264, 28705]

many_examples = settings(max_examples=150, deadline=None, database=None)


def byte_ids(text: str | None) -> list[int]:
    return BYTE_LIBRARY.encode(text or "", add_special_tokens=False).ids


def to_ragged_bytes(texts: list[str]) -> Ragged:
    return Ragged.of_bytes(pa.array(texts, pa.string()))


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(load_vocabulary(BYTE_FILE))


@pytest.fixture(scope="module")
def counter() -> token_counts.PrefixCounter:
    return token_counts.PrefixCounter(load_vocabulary(BYTE_FILE))


@pytest.fixture(scope="module")
def pieces() -> sentence_pieces.PieceModel:
    return sentence_pieces.PieceModel(PIECE_FILE)


@many_examples
@given(EDGE_CASE_TEXTS)
def test_byte_bpe_ids_match_reference(encoder, texts):
    assert encoder(to_ragged_bytes(texts)).to_lists().to_pylist() == list(
        map(byte_ids, texts)
    )


@many_examples
@given(EDGE_CASE_TEXTS)
def test_prefix_counts_match_encoding_each_prefix(counter, texts):
    expected = [
        [len(byte_ids(text[:end])) for end in range(len(text) + 1)] for text in texts
    ]
    assert counter(to_ragged_bytes(texts)).to_lists().to_pylist() == expected


def test_special_token_does_not_span_texts(encoder):
    texts = ["a<|endof", "text|><|endoftext|>"]
    assert encoder(to_ragged_bytes(texts)).to_lists().to_pylist() == list(
        map(byte_ids, texts)
    )


def test_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: Ragged(words.values.astype("int32") + 1, words.offsets),
        max_bytes=20,
    )
    for words in (["ab", "c", "ab"], ["c", "defghijklmno"], ["ab", "c"]):
        assert cache(to_ragged_bytes(words)).to_lists().to_pylist() == [
            [ord(c) + 1 for c in word] for word in words
        ]


def test_rejects_unsupported_vocabularies(tmp_path):
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(queries.tokenizer_file("word_bpe_49k.json"))
    config = json.loads(Path(BYTE_FILE).read_text(encoding="utf-8"))
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="from earlier ones"):
        load_vocabulary(str(tmp_path / "reversed.json"))


def test_document_token_counts_match_reference(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_source_rows(sample, "documents")
    }
    actual = queries.document_token_counts(spark, sample).collect()
    assert len(actual) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, truncated_length in actual:
        text = texts[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            len(byte_ids(text)),
            n_tokens > 1024,
        )
        assert (truncated_length < len(text)) == over_limit


def test_prefix_counts_handle_edge_case_rows(spark):
    counts_df = token_counts.prefix_token_counts(
        documents(spark, EDGE_CASE_ROWS), BYTE_FILE
    )
    totals_df = counts_df.select(
        "doc_id", size("prefix_tokens"), token_counts.total_tokens(col("prefix_tokens"))
    )
    expected = [
        (doc_id, len(text or "") + 1, len(byte_ids(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples(totals_df.collect()) == to_sorted_tuples(expected)
    assert (
        token_counts.prefix_token_counts(documents(spark, []), BYTE_FILE).collect()
        == []
    )


def test_prefix_lookup_and_truncation_handle_non_monotonic_counts(spark):
    text = "An internationalization 😀  test"
    counts = [len(byte_ids(text[:end])) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = token_counts.prefix_token_counts(
        documents(spark, [(1, text)]), BYTE_FILE
    )
    limits_df = counts_df.withColumn("n", explode(sequence(lit(-1), lit(40))))
    counts_col = col("prefix_tokens")
    n_col = col("n")
    result_df = limits_df.select(
        "n",
        token_counts.count_prefix_tokens(counts_col, n_col),
        token_counts.truncate(lit(text), counts_col, n_col),
    )
    assert result_df.collect() == [(-1, None, None)] + [
        (
            n,
            counts[min(n, len(text))],
            text[: max(end for end, count in enumerate(counts) if count <= n)],
        )
        for n in range(41)
    ]


@many_examples
@given(EDGE_CASE_TEXTS)
def test_sentencepiece_encode_matches_reference(pieces, texts):
    ids = pieces.encode(texts, WordCache(pieces.merge), check=False)
    assert ids.to_lists().to_pylist() == PIECE_LIBRARY.encode(texts)


@many_examples
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_TOKEN_IDS), max_size=6), min_size=1))
def test_sentencepiece_decode_matches_reference(pieces, rows):
    ids = Ragged.of_lists(pa.array(rows, pa.list_(pa.int32())))
    assert pieces.decode(ids, check=False) == [
        PIECE_LIBRARY.decode(row) if row else "" for row in rows
    ]


def test_encode_check_raises_on_library_mismatch(pieces):
    no_merge_cache = WordCache(
        lambda words: Ragged(words.values.astype("int32") + 3, words.offsets)
    )
    with pytest.raises(sentence_pieces.LibraryMismatchError):
        pieces.encode(["the"], no_merge_cache, check=True)


def test_document_round_trips_match_reference(spark, sample):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = (
        (row["doc_id"], PIECE_LIBRARY.encode(row["text"]))
        for row in read_source_rows(sample, "documents")
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(PIECE_LIBRARY.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert sorted(queries.piece_round_trips(spark, sample).collect()) == sorted(
        expected
    )


def test_sentencepiece_round_trips_edge_case_rows(spark):
    for rows in (EDGE_CASE_ROWS, []):
        encoded_df = sentence_pieces.encode_documents(
            documents(spark, rows), PIECE_FILE
        )
        decoded = sentence_pieces.decode_documents(encoded_df, PIECE_FILE).collect()
        assert to_sorted_tuples(decoded) == to_sorted_tuples(
            (doc_id, text or "") for doc_id, text in rows
        )


def test_null_and_out_of_range_ids_decode_as_unknown(spark):
    encoded_df = create_literal_df(
        spark, [(1, None), (2, [None, -1, 32_000])], "doc_id bigint, ids array<int>"
    )
    decoded = sentence_pieces.decode_documents(encoded_df, PIECE_FILE).collect()
    assert decoded == [(1, ""), (2, PIECE_LIBRARY.decode([0, 0, 0]))]
