"""Helpers for building small test corpora. All texts, vectors and addresses are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence

import duckdb
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadrisk.plain_sql import plain_sql
from roadrisk.sources.literals import create_literal_df
from tests import brute_force
from tests.support import Row

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    id row row_id version bucket home kept removed bytes score toxic label_of start length rank fingerprint keys
    component_id n_rows count names tokens host rest a.b
""".split()

# Known tokenizer edge cases, and Hypothesis strategies that combine them into texts.
FRAGMENTS = [
    *(
        "a",
        "aa",
        "the",
        "é",
        "漢",
        "😀",
        "1",
        "23",
        "!",
        "=" * 70,
        "ab" * 40,
        "\x00",
        "\U000e0100",
    ),
    *(" ", "  ", " " * 70, "\n", "\r", "\t", "\x1c", "\x85", "\xa0", "\u3000", "▁"),
    *("'", "'s", "'re", "'l", "l", "<|", "<|endoftext|>", "<s>", "<0x41>"),
]
_EDGE_CASE_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=8
).map("".join)
EDGE_CASE_TEXTS = st.lists(_EDGE_CASE_TEXT, min_size=1)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a three-partition (doc_id, text) DataFrame with extra columns that collide with internal names."""
    return with_clashing_columns(
        create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def find_connected_components(
    ids: Iterable[int], has_edge: Callable[[int, int], bool]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component by checking all pairs."""
    ids = list(ids)
    components = brute_force.components(
        ids, lambda src: [dst for dst in ids if has_edge(src, dst)]
    )
    return {node: min(component) for component in components for node in component}


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def run_reference_sql(data_dir: str, query_name: str) -> list[Row]:
    """Run one of the package's reference SQL queries in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(plain_sql(query_name)).to_arrow_table().to_pylist()
