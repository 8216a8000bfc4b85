"""URL filtering with a manual allowlist and blocklist, falling back to association rules mined from labels."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.expressions import let
from riskframe.llm.examples import sample_labelled_rows
from riskframe.llm.tasks import (
    BatchColumns,
    with_batch_columns,
    unused_column_name,
    sanitize_text,
)
from riskframe.workspace import temporary_materializer

ALLOW, BLOCK = "allow", "block"
MAX_RULE_TOKENS = 3
# FP-growth enumerates every subset of a frequent itemset, so cap the number of input tokens per URL.
MINED_TOKENS_PER_URL = 10


class ListedRule(NamedTuple):
    """An allow or block rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """An association rule that matches URLs containing all of ``tokens``.

    ``support`` is the number of matching URLs labelled bad, and ``confidence`` is their fraction of all matching URLs.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


class RuleIndex:
    """An inverted index from tokens to token sets. Each set is keyed by its first token, ideally its rarest."""

    def __init__(self, token_sets: Iterable[Sequence[str]]):
        self._filed: dict[str, list[tuple[int, frozenset[str]]]] = defaultdict(list)
        for rule_id, tokens in enumerate(token_sets):
            self._filed[tokens[0]].append((rule_id, frozenset(tokens)))

    def matches(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the token sets that are subsets of ``tokens``."""
        present = set(tokens)
        return [
            rule_id
            for token in present
            for rule_id, required in self._filed.get(token, ())
            if required <= present
        ]


@dataclass(frozen=True)
class UrlFilter:
    """Applies the longest matching ``listed`` rule. If none matches, blocks URLs that match any ``mined`` rule."""

    listed: Sequence[ListedRule] = ()
    mined: Sequence[MinedRule] = ()

    def judge(self, pages: DataFrame, url_col: str = "url") -> DataFrame:
        """Add or replace the ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` columns.

        ``rule`` is the listed rule applied and ``mined_rule`` is the first matching mined rule; each is null if there
        is no match. Each row is classified independently on its full URL, so duplicate rows are kept. A URL that is
        null or lacks ``://`` has an empty host and path and is allowed. For listed rules of equal length, block takes
        precedence over allow.
        """
        index = RuleIndex(rule.tokens for rule in self.mined)
        names = pa.array([" & ".join(rule.tokens) for rule in self.mined], pa.string())
        confidences = pa.array([rule.confidence for rule in self.mined], pa.float64())

        def find_first_match(token_lists: pa.Array) -> BatchColumns:
            rule_ids = pa.array(
                [
                    min(index.matches(row), default=None)
                    for row in token_lists.to_pylist()
                ],
                pa.int64(),
            )
            return {
                "mined_rule": names.take(rule_ids),
                "confidence": confidences.take(rule_ids),
            }

        temp_col = unused_column_name(pages, "listed")
        df = with_batch_columns(
            pages,
            url_tokens(url_col),
            find_first_match,
            "mined_rule string, confidence double",
        )
        df = df.withColumns(
            {
                "host": url_host(url_col),
                "path": url_path(url_col),
                temp_col: self.listed_rule(url_col),
            }
        )
        verdict = F.coalesce(
            F.col(temp_col)["verdict"],
            F.when(F.isnull("mined_rule"), ALLOW).otherwise(BLOCK),
        )
        return df.withColumns(
            {"rule": F.col(temp_col)["rule"], "verdict": verdict}
        ).drop(temp_col)

    def listed_rule(self, url_col: str) -> Column:
        """Return a (``rule``, ``verdict``) struct for the longest matching listed rule, or null if none matches."""
        longest_first = sorted(
            self.listed,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
        )

        def find_longest_match(parsed_url: Column) -> Column:
            cases = [
                F.when(
                    parsed_url["host"].endswith("." + rule.host)
                    & parsed_url["path"].startswith(rule.path),
                    F.struct(
                        F.lit(rule.host + rule.path).alias("rule"),
                        F.lit(rule.verdict).alias("verdict"),
                    ),
                )
                for rule in longest_first
            ]
            return F.coalesce(
                *cases, F.lit(None).cast("struct<rule: string, verdict: string>")
            )

        dotted_host = F.concat(F.lit("."), url_host(url_col))
        return let(
            F.struct(dotted_host.alias("host"), url_path(url_col).alias("path")),
            find_longest_match,
        )


def url_host(url_col: str) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``, and lower-case its ASCII letters."""
    host = F.regexp_extract(sanitize_text(url_col), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url_col: str) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return F.regexp_extract(sanitize_text(url_col), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url_col: str) -> Column:
    """Extract distinct lower-cased alphabetic tokens, each prefixed with its URL component, as in ``host:casino``."""

    def tokenize_component(component: str, text: Column) -> Column:
        tokens = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(
            tokens, lambda token: F.concat(F.lit(component + ":"), token)
        )

    query = F.regexp_extract(sanitize_text(url_col), r"://[^?#]*+\??([^#]*)", 1)
    components = {"host": url_host(url_col), "path": url_path(url_col), "query": query}
    return F.array_distinct(
        F.concat(*map(tokenize_component, components, components.values()))
    )


def mine_rules(
    pages: DataFrame,
    labels: DataFrame,
    min_support: float = 0.0005,
    min_count: int = 10,
    min_confidence: float = 0.7,
    max_examples: int = 500_000,
    max_rules: int = 100_000,
) -> list[MinedRule]:
    """Mine association rules that predict a bad page from its URL tokens, sorted by descending confidence.

    Rules are mined from at most ``max_examples`` pages (``page_id``, ``url``) labelled bad (1) or good (0) in
    ``labels`` (``page_id``, ``label``). A rule's bad matches must reach both ``min_count`` and a ``min_support``
    fraction of all examples, and its confidence must exceed that of each sub-rule. FP-growth generates at most
    ``max_rules`` candidate itemsets from the most predictive tokens of the bad URLs. Their support and confidence are
    then computed on the full token set of every example.
    """
    with temporary_materializer(pages.sparkSession, "url-rules") as materialize:
        sample = sample_labelled_rows(
            pages.select("page_id", "url"), labels, "page_id", max_examples
        )
        examples = materialize(
            sample.distinct().select(url_tokens("url").alias("tokens"), "label")
        )
        n_examples, n_bad = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        min_bad = max(min_count, math.ceil(min_support * n_examples), 1)
        if n_bad < min_bad:
            return []
        token_counts = _count_frequent_items(
            examples.select(F.explode("tokens").alias("item"), "label"),
            min_bad,
            max_rules,
        )
        candidates = _mine_frequent_itemsets(
            materialize(_select_predictive_tokens(examples, token_counts)),
            (min_bad - 0.5) / n_bad,
            max_rules,
        )
        candidates = [
            tuple(sorted(items, key=lambda token: (token_counts[token][1], token)))
            for items in candidates
        ]
        index = RuleIndex(candidates)

        def find_all_matches(token_lists: pa.Array) -> BatchColumns:
            return {"matches": list(map(index.matches, token_lists.to_pylist()))}

        matched = with_batch_columns(
            examples, F.col("tokens"), find_all_matches, "matches array<int>"
        )
        rule_counts = _count_frequent_items(
            matched.select(F.explode("matches").alias("item"), "label"),
            min_bad,
            max_rules,
        )
    rules = [
        MinedRule(candidates[rule_id], bad, bad / total)
        for rule_id, (bad, total) in rule_counts.items()
    ]
    return _prune_redundant_rules(
        [rule for rule in rules if rule.confidence >= min_confidence]
    )


def _count_frequent_items(items: DataFrame, min_bad: int, max_items: int) -> dict:
    """Return (bad, total) counts for the top ``max_items`` items that occur in at least ``min_bad`` bad examples."""
    counts = items.groupBy("item").agg(
        F.sum("label").alias("bad"), F.count("*").alias("total")
    )
    frequent = (
        counts.filter(F.col("bad") >= min_bad)
        .orderBy(F.desc("bad"), "item")
        .limit(max_items)
    )
    return {row.item: (row.bad, row.total) for row in frequent.collect()}


def _select_predictive_tokens(
    examples: DataFrame, token_counts: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Select the frequent tokens with the highest confidence from each bad example."""
    sort_keys = {
        token: (-bad / total, token) for token, (bad, total) in token_counts.items()
    }

    def select_top(token_lists: pa.Array) -> BatchColumns:
        ranked = (
            sorted(filter(sort_keys.__contains__, row), key=sort_keys.get)
            for row in token_lists.to_pylist()
        )
        return {"items": [tokens[:MINED_TOKENS_PER_URL] for tokens in ranked]}

    return with_batch_columns(
        examples.filter("label = 1"), F.col("tokens"), select_top, "items array<string>"
    ).select("items")


def _mine_frequent_itemsets(
    transactions: DataFrame, min_support: float, max_sets: int
) -> list[list[str]]:
    frequent = FPGrowth(minSupport=min_support).fit(transactions).freqItemsets
    itemsets = frequent.filter(F.size("items") <= MAX_RULE_TOKENS).select(
        F.sort_array("items").alias("tokens"), "freq"
    )
    return [
        row.tokens
        for row in itemsets.orderBy(F.size("tokens"), F.desc("freq"), "tokens")
        .limit(max_sets)
        .collect()
    ]


def _prune_redundant_rules(rules: list[MinedRule]) -> list[MinedRule]:
    confidences = {rule.tokens: rule.confidence for rule in rules}

    def improves_confidence(rule: MinedRule) -> bool:
        subsets = (
            subset
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )
        return all(confidences.get(subset, 0) < rule.confidence for subset in subsets)

    return sorted(
        filter(improves_confidence, rules),
        key=lambda rule: (-rule.confidence, -rule.support, rule.tokens),
    )
