"""Classify URLs as allowed or blocked using rules, falling back to a token-based model when no rule matches.

Host names concatenate words, as in ``freecasinobets``. The Viterbi algorithm segments them using a unigram model of the
corpus, and multinomial naive Bayes scores the host and path tokens. Word counts and weights are joined as DataFrames,
so neither has a size limit. Each distinct name and token sequence is processed once, however many URLs share it.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    get,
    length,
    lit,
    ln,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha1,
    split,
    struct,
    translate,
    unhex,
)

from roadrisk.llm.batches import Batches, sanitize_text
from roadrisk.llm.steps import checkpoint_and_measure

# A host name label has at most 63 characters. Longer letter sequences are segmented in chunks of that size.
NAME_PATTERN = r"\p{L}{1,63}"
MAX_WORD_LENGTH = 24

# Pseudocount added to each supplied word's observed count, as a fraction of the corpus size.
SUPPLIED_WORD_SHARE = 1e-4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class UnigramModel(NamedTuple):
    """The ``count`` of each ``word``, and the sum of all counts."""

    counts: DataFrame
    total: float


class NaiveBayes(NamedTuple):
    """A model of the log odds of blocking: a ``prior`` plus a ``weight`` per occurrence of each ``token``."""

    weights: DataFrame
    prior: float


def fit_unigrams(texts: DataFrame, supplied_words: Sequence[str] = ()) -> UnigramModel:
    """Count the lowercased letter sequences in ``text``, always including ``supplied_words`` in the vocabulary."""
    words = texts.select(
        explode(split(lower(sanitize_text()), r"\P{L}+")).alias("word")
    )
    word_counts = checkpoint_and_measure(
        words.where(length("word").between(1, MAX_WORD_LENGTH)).groupBy("word").count(),
        total="sum(count)",
    )
    # Enforce a minimum corpus size so an unknown word costs more than a supplied one, even for an empty corpus.
    total = max(word_counts.figures["total"] or 0, 1 / SUPPLIED_WORD_SHARE)
    supplied_counts = texts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(supplied_words)).cast("array<string>")),
        lit(total * SUPPLIED_WORD_SHARE),
    )
    return UnigramModel(word_counts.rows.union(supplied_counts), total)


def segment_names(names: DataFrame, unigrams: UnigramModel) -> DataFrame:
    """Return each distinct lowercase ``name`` with its most probable segmentation into ``words``.

    Relative to a word seen once, an out-of-vocabulary word is ten times less probable for each letter after the first.
    """
    starts = names.selectExpr("name", "explode(sequence(1, length(name))) AS start")
    spans = starts.selectExpr(
        "*",
        f"explode(sequence(1, least(length(name) - start + 1, {MAX_WORD_LENGTH}))) AS size",
    )
    substrings = spans.selectExpr(
        "name", "substring(name, start, size) AS word"
    ).distinct()
    known_words = expr(
        "collect_list(if(count IS NULL, NULL, struct(word, count))) AS known"
    )
    lattices = (
        substrings.join(unigrams.counts, "word", "left")
        .groupBy("name")
        .agg(known_words)
    )
    return lattices.mapInArrow(
        partial(_segment, unigrams.total), "name string, words array<string>"
    )


def viterbi_segment(name: str, counts: dict[str, float], total: float) -> list[str]:
    """Split ``name`` into words with the Viterbi algorithm, breaking ties in favour of the longest final word."""

    def cost(word: str) -> float:
        return math.log10(total) + (
            -math.log10(counts[word]) if word in counts else len(word) - 1
        )

    best = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        best.append(
            min(
                (best[start][0] + cost(name[start:stop]), start)
                for start in range(stop)
            )
        )
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]


def _segment(total: float, batches: Batches) -> Batches:
    for batch in batches:
        segmentations = []
        for name, known_words in zip(
            batch["name"].to_pylist(), batch["known"].to_pylist()
        ):
            counts = {}
            for entry in known_words:
                counts[entry["word"]] = counts.get(entry["word"], 0) + entry["count"]
            segmentations.append(viterbi_segment(name, counts, total))
        yield pa.record_batch(
            {
                "name": batch["name"],
                "words": pa.array(segmentations, pa.list_(pa.string())),
            }
        )


def tokenize_urls(pages: DataFrame, unigrams: UnigramModel) -> DataFrame:
    """Return each page's ``page_id``, ``host`` and ``path``, with the host and path segmented into ``tokens``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows, up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    url_parts = pages.select(
        "page_id",
        translate(host, _UPPER, _UPPER.lower()).alias("host"),
        path.alias("path"),
    )
    names = regexp_extract_all(lower(concat("host", "path")), lit(NAME_PATTERN), 0)
    keyed_urls = checkpoint_and_measure(
        url_parts.withColumn("names", names).withColumn("wording", _digest("names"))
    ).rows

    exploded_names = keyed_urls.select(
        "wording", posexplode("names").alias("place", "name")
    ).distinct()
    segmented = checkpoint_and_measure(
        segment_names(exploded_names.select("name").distinct(), unigrams)
    ).rows
    ordered_tokens = expr(
        "flatten(sort_array(collect_list(struct(place, words))).words) AS tokens"
    )
    tokens_by_key = checkpoint_and_measure(
        exploded_names.join(segmented, "name").groupBy("wording").agg(ordered_tokens)
    ).rows
    joined = keyed_urls.join(tokens_by_key, "wording", "left")
    return checkpoint_and_measure(
        joined.selectExpr(
            "page_id", "host", "path", "coalesce(tokens, array()) AS tokens"
        )
    ).rows


def fit_naive_bayes(examples: DataFrame, smoothing: float = 1.0) -> NaiveBayes:
    """Fit a naive Bayes model on ``tokens`` and the boolean label ``blocked``, ignoring null labels.

    Each token gets a pseudocount of ``smoothing``, split between the classes in proportion to their sizes. An equal
    split would turn every rare word in an allowed URL into evidence for the much smaller blocked class.
    """
    labelled = examples.where("blocked IS NOT NULL")
    class_aggs = (
        count_if("blocked").alias("in_blocked"),
        count_if(~col("blocked")).alias("in_allowed"),
    )
    url_counts = labelled.agg(*class_aggs).first()
    token_counts = checkpoint_and_measure(
        labelled.selectExpr("explode(tokens) AS token", "blocked")
        .groupBy("token")
        .agg(*class_aggs),
        in_blocked="coalesce(sum(in_blocked), 0)",
        in_allowed="coalesce(sum(in_allowed), 0)",
    )

    def log_likelihood(count_col: str) -> Column:
        total = max(token_counts.figures[count_col], 1)
        pseudocount = smoothing * total / max(sum(token_counts.figures.values()), 1)
        return ln(
            (col(count_col) + pseudocount) / (total + pseudocount * token_counts.size)
        )

    weight = log_likelihood("in_blocked") - log_likelihood("in_allowed")
    prior = math.log(
        (url_counts.in_blocked + smoothing) / (url_counts.in_allowed + smoothing)
    )
    return NaiveBayes(
        token_counts.rows.select("token", weight.alias("weight")),
        prior if url_counts.in_blocked else -math.inf,
    )


def classify_urls(
    tokenized: DataFrame, rules: Sequence[Rule], model: NaiveBayes
) -> DataFrame:
    """Classify the output of ``tokenize_urls``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``tokens`` and the model's ``log_odds`` of blocking.

    The longest matching rule applies, with ties going to ``block``. If no rule matches, a URL is blocked when its log
    odds are positive. Unknown tokens have zero weight, and a model trained without blocked URLs never blocks.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict must be 'allow' or 'block'")
    keyed_urls = tokenized.select(
        "page_id", "host", "path", "tokens", _digest("tokens").alias("wording")
    )
    exploded_tokens = keyed_urls.select(
        "wording", posexplode("tokens").alias("place", "token")
    ).distinct()
    # Sum as decimals so the result does not depend on row order.
    evidence = expr("double(sum(cast(weight AS decimal(18, 9)))) AS evidence")
    scores = checkpoint_and_measure(
        exploded_tokens.join(model.weights, "token").groupBy("wording").agg(evidence)
    ).rows

    log_odds = coalesce("evidence", lit(0.0)) + model.prior
    scored_urls = keyed_urls.join(scores, "wording", "left").withColumns(
        {"fit": _longest_matching_rule(rules), "log_odds": log_odds}
    )
    verdict_expr = (
        "coalesce(fit.verdict, if(log_odds > 0, 'block', 'allow')) AS verdict"
    )
    rule_expr = "concat(fit.host, fit.path) AS rule"
    return scored_urls.selectExpr(
        "page_id", "host", "path", rule_expr, verdict_expr, "tokens", "log_odds"
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def matches_url(rule: Column) -> Column:
        dotted_host = concat(lit("."), "host")
        return dotted_host.endswith(concat(lit("."), rule.host)) & col(
            "path"
        ).startswith(rule.path)

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rule_array = array(*(struct(*map(lit, rule)) for rule in sorted_rules))
    return get(
        F.filter(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )


def _digest(words_col: str) -> Column:
    """Hash a word array into a compact join key, to avoid copying a long URL onto every exploded row."""
    return unhex(sha1(array_join(words_col, " ")))
