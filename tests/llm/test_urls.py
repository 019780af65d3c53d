"""Test URL filter rules, word segmentation and naive Bayes classification on synthetic URLs."""

import itertools
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadrisk.llm import queries, urls
from roadrisk.sources.literals import create_literal_df
from tests.llm.support import to_sorted_tuples, with_clashing_columns
from tests.support import read_source_rows

# Expected (host, path, rule, verdict) for each URL.
EXPECTED_VERDICTS = {
    "https://WWW.Example.NET/en/1?x=/de/#y": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net?next=/en/": ("example.net", "", None, "allow"),
    "http://a.example.com/de/x": ("a.example.com", "/de/x", "example.com/de/", "block"),
    "http://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", "allow"),
    "http://freecasinobets.test/": ("freecasinobets.test", "/", None, "block"),
    "http://news.test/freecasino/bets": (
        "news.test",
        "/freecasino/bets",
        None,
        "block",
    ),
    "http://roadsnews.test/": ("roadsnews.test", "/", None, "allow"),
    "http://news.test/": ("news.test", "/", None, "allow"),
    "http://news.test/roads/2": ("news.test", "/roads/2", None, "allow"),
    "x://É.test:80/a\nb://c": ("É.test:80", "/a\nb://c", None, "allow"),
    "example.net/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def collect_verdicts(spark, data_dir, rows) -> list:
    pages_df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    with_clashing_columns(pages_df).write.parquet(f"{data_dir}/pages.parquet")
    return queries.url_verdicts(spark, str(data_dir)).collect()


def test_rules_take_precedence_over_classifier(spark, tmp_path):
    url_rows = [
        *enumerate(EXPECTED_VERDICTS),
        (None, "example.net/de/"),
        (1, "http://example.net/EN/"),
    ]
    pages = [
        (page_id, url, url and "<p>Free news of roads</p>") for page_id, url in url_rows
    ]
    actual = collect_verdicts(spark, tmp_path, pages)
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(
        (page_id, *EXPECTED_VERDICTS[url]) for page_id, url in url_rows
    )
    tokens_by_host = {row.host: row.tokens for row in actual}
    assert tokens_by_host["freecasinobets.test"] == ["free", "casino", "bets", "test"]
    assert tokens_by_host["roadsnews.test"] == ["roads", "news", "test"]


def test_long_hostname_is_fully_segmented(spark, tmp_path):
    host = "news" * 2520 + "casino"
    (result,) = collect_verdicts(
        spark, tmp_path, [(1, f"http://{host}", "news " * 100)]
    )
    assert "".join(result.tokens) == host and result.tokens[-1] == "casino"


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert collect_verdicts(spark, tmp_path, []) == []


def test_classifier_blocks_only_unwanted_hosts_when_no_rule_matches(spark, sample):
    actual = queries.url_verdicts(spark, sample).collect()
    assert sorted(row.page_id for row in actual) == sorted(
        row["page_id"] for row in read_source_rows(sample, "pages")
    )
    unwanted_pattern = re.compile("casino|bets|adult|pills|spam|ads")
    classifier_verdicts = {
        (bool(unwanted_pattern.search(row.host)), row.verdict)
        for row in actual
        if not row.rule
    }
    assert classifier_verdicts == {(True, "block"), (False, "allow")}


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", max_size=3), st.integers(1, 99)),
)
def test_viterbi_finds_most_probable_segmentation(name, counts):
    def probability(words) -> float:
        return math.prod(
            counts.get(word, 10 ** (1 - len(word))) / 1000 for word in words
        )

    splits = (
        offsets
        for count in range(len(name))
        for offsets in itertools.combinations(range(1, len(name)), count)
    )
    segmentations = (
        [name[a:b] for a, b in itertools.pairwise((0, *offsets, len(name)))]
        for offsets in splits
    )
    words = urls.viterbi_segment(name, counts, 1000)
    assert "".join(words) == name and math.isclose(
        probability(words), max(map(probability, segmentations))
    )


def test_log_odds_count_every_occurrence_of_a_known_token(spark):
    examples = [
        (["win", "win", "now"], True),
        (["news", "now"], False),
        (["news"], False),
        (["win"], None),
    ]
    model = urls.fit_naive_bayes(
        create_literal_df(spark, examples, "tokens array<string>, blocked boolean")
    )
    schema = "page_id bigint, host string, path string, tokens array<string>"
    tokenized_df = create_literal_df(
        spark, [(1, "", "", ["win", "win", "news", "new"])], schema
    )
    (result,) = urls.classify_urls(tokenized_df, [], model).collect()
    assert result.log_odds == pytest.approx(
        math.log(2 / 3 * (2.5 / 0.5) ** 2 * 0.5 / 2.5)
    )
    assert result.verdict == "block"
