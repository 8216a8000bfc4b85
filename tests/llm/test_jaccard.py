from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from riskframe.llm import jaccard, queries
from riskframe.llm.components import find_connected_components
from riskframe.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from riskframe.llm.jaccard import JaccardJoin
from riskframe.workspace import temporary_materializer
from tests.helpers import (
    assert_rows_equal,
    get_data_folder,
    settings,
    lower_hot_key_threshold,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    generate_text,
    load_sample_documents,
    split_words,
)

OUTPUT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(rows, threshold_percent=75, width=5):
    shingle_sets = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components, degrees = {doc_id: {doc_id} for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(components[doc_id]), degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates():
    """Generate a skewed corpus of near-duplicates.

    It contains edit chains that cross the similarity threshold, one heavily duplicated text, a large
    near-duplicate cluster, and boilerplate shared by half of the chains.
    """
    rng, texts = Random(1), [generate_text(0, 60)] * 120

    def apply_random_edit(text):
        words = text.split()
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
        return " ".join(words[: len(words) - rng.randint(0, 2)] or words)

    texts += [apply_random_edit(generate_text(0, 60)) for _ in range(150)]
    for seed in range(1, 50):
        texts.append(
            generate_text(seed, rng.choice([3, 5, 8, 30, 45, 200]))
            + " all rights reserved by us all" * (seed % 2)
        )
        texts += [apply_random_edit(texts[-1]) for _ in range(rng.randint(0, 2))]
        for _ in range(rng.randint(0, 4)):
            texts.append(apply_random_edit(texts[-1]))
    rng.shuffle(texts)
    return list(
        enumerate(
            [*texts, "Ab  C", "aB\nc", "É c", "é c", "a b c d e f g h", "a b c d e f g"]
        )
    )


def test_matches_brute_force_with_tile_overflow_and_salted_keys(
    spark, docs, monkeypatch
):
    monkeypatch.setattr(jaccard, "_FILTER_WORDS", 2)
    with lower_hot_key_threshold(spark), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result_df = JaccardJoin(tile_shingles=3000).classes(
            docs(generate_near_duplicates())
        )
    assert_rows_equal(
        result_df.select(*OUTPUT_COLUMNS),
        brute_force_components(generate_near_duplicates()),
    )


def test_components_are_unchanged_when_link_counting_is_disabled(spark, docs):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = JaccardJoin(tile_shingles=1000).classes(
            docs(generate_near_duplicates()), count_links=False
        )
    assert "n_links" not in result_df.columns
    assert_rows_equal(
        result_df.select(*OUTPUT_COLUMNS[:-1]),
        [row[:-1] for row in brute_force_components(generate_near_duplicates())],
    )


def test_documents_in_cluster_spanning_fifty_tiles_probe_few_tiles(docs, monkeypatch):
    probe_counts = []
    original_visits = JaccardJoin._visits

    def spy_on_visits(*args):
        probes_df = original_visits(*args)
        probe_counts.append(probes_df.count())
        return probes_df

    monkeypatch.setattr(JaccardJoin, "_visits", spy_on_visits)
    near_duplicates = [(n, f"{generate_text(0, 100)} copy{n}") for n in range(2, 1002)]
    # The longer outlier matches no hub document, so it joins the component only transitively, via the shorter one.
    outliers = [
        (1, f"{generate_text(0, 100)} {generate_text(1, 20)}"),
        (0, f"{generate_text(0, 100)} {generate_text(1, 50)}"),
    ]
    deduplicated_df = JaccardJoin(tile_shingles=20 * 256).keep_first(
        docs([*near_duplicates, *outliers, (2000, generate_text(2))])
    )
    assert_rows_equal(deduplicated_df.select("doc_id"), [(0,), (2000,)])
    assert sum(probe_counts) < 2 * len(near_duplicates)


def test_threshold_and_shingle_width_are_configurable(docs):
    assert_rows_equal(
        JaccardJoin(0.4, 2)
        .classes(docs(generate_near_duplicates()))
        .select(*OUTPUT_COLUMNS),
        brute_force_components(generate_near_duplicates(), 40, 2),
    )
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(0)


def test_query_matches_brute_force(spark):
    assert_rows_equal(
        queries.find_near_duplicates(spark, get_data_folder("sf0.01")),
        brute_force_components(load_sample_documents()),
    )


def test_removes_only_duplicates_from_edge_case_rows(awkward):
    deduplicated_df = JaccardJoin().keep_first(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        list(set(EDGE_CASE_DOCS) - {(None, generate_text(8))}),
    )


def test_empty_corpus_has_no_components(docs):
    assert JaccardJoin().classes(docs([])).collect() == []


def test_count_tree_returns_exactly_the_pairs_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    threshold = Fraction(3, 4)
    shingle_sets = [
        rng.choice(100, rng.integers(80, 100), replace=False) * 7 + n % 30 * 1009
        for n in range(300)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vectors = build_count_vectors(
        np.concatenate(shingle_sets), np.repeat(np.arange(300), sizes), 300
    )
    overlap_bounds = np.minimum(vectors[:, None], vectors).sum(axis=2)
    expected = set(
        zip(
            *np.nonzero(
                meets_jaccard_threshold(
                    overlap_bounds, sizes[:, None] + sizes, threshold
                )
            ),
            strict=True,
        )
    )
    assert (
        set(
            zip(
                *CountTree(vectors, sizes).search(vectors, sizes, threshold),
                strict=True,
            )
        )
        == expected
    )
    assert 300 < len(expected) < 300 * 300 / 4


def test_long_chain_and_star_form_two_components(spark, table):
    chain = Random(2).sample(range(40), 40)
    edges = [*zip(chain, chain[1:], strict=False), *[(199, n) for n in range(100, 200)]]
    with temporary_materializer(spark, "test") as materialize:
        components_df = find_connected_components(
            table("a long, b long", edges), materialize
        )
        assert_rows_equal(
            components_df,
            [(n, n // 100 * 100) for n in (*range(1, 40), *range(101, 200))],
        )
