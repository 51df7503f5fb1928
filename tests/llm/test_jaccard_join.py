"""Tests for the heavy-light Jaccard join, using a brute-force all-pairs comparison as the reference."""

import random

import pytest
from pyspark.sql import functions as F

from riskflow.llm import jaccard_join as join
from riskflow.llm.components import connected_components
from riskflow.sources.workspace import Workspace
from tests.llm.support import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import create_df, collect_sorted_tuples


def brute_force_clusters(rows, shingle_size=5, threshold_percent=80):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    neighbors = {
        id_a: [
            id_b
            for id_b, b in shingles.items()
            if id_b != id_a and a and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for id_a, a in shingles.items()
    }
    component_ids = {}
    for doc_id in sorted(shingles):
        stack = [doc_id]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = doc_id
                stack += neighbors[node]
    return sorted(
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    )


@pytest.fixture(scope="module")
def corpus():
    base_text = prose("family", 90)
    sliding_window_words = prose("drifting", 400).split()
    boilerplate = prose("footer", 25)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[prose("copied", 30)] * 40,
        *(apply_random_edits(base_text, n, n % 4) for n in range(70)),
        *(" ".join(sliding_window_words[pos : pos + 60]) for pos in range(0, 150, 5)),
        *(f"{prose(n, n % 12)} {boilerplate}" for n in range(40)),
        *(prose("short", length) for length in range(1, 16)),
        *(prose(n, 12, vocabulary=2) for n in range(40)),
        base_text.upper().replace(" ", "\n"),
        "É a",
        "é a",
    ]
    return list(zip(random.Random(2).sample(range(-400, 400), len(texts)), texts))


def test_sizes_components_and_link_counts_match_brute_force(spark, corpus, any_sizes):
    assert collect_sorted_tuples(
        join.jaccard_join(documents(spark, corpus))
    ) == brute_force_clusters(corpus)


def test_skipping_connected_pairs_preserves_components(spark, corpus, small_slabs):
    assert collect_sorted_tuples(
        join.near_duplicate_groups(documents(spark, corpus))
    ) == [row[:3] for row in brute_force_clusters(corpus)]


@pytest.mark.parametrize("boundary", [0, 6, 128])
def test_heavy_light_boundary_does_not_affect_results(
    spark, corpus, monkeypatch, boundary
):
    monkeypatch.setattr(join, "choose_boundary", lambda _: boundary)
    assert collect_sorted_tuples(
        join.jaccard_join(documents(spark, corpus), 3, 60)
    ) == brute_force_clusters(corpus, 3, 60)


def test_boundary_selection_is_cost_based(spark):
    def compute_boundary(*set_stats, n_blocks=1):
        block_columns = {
            "block_sets": F.lit(1),
            "block_documents": F.lit(1),
            "n_blocks": F.lit(n_blocks),
        }
        return join.choose_boundary(
            create_df(spark, "n_prefix long, scan_length long", set_stats).withColumns(
                block_columns
            )
        )

    assert compute_boundary((3, 3000), (10, 20), (40, 80)) == 3
    assert compute_boundary((3, 3000), (10, 20), (40, 8000), (500, 10**9)) == 40
    assert (
        compute_boundary((10, 20))
        == compute_boundary((40, 8000), n_blocks=200)
        == compute_boundary()
        == 0
    )


@pytest.fixture
def n_pairs(configure, monkeypatch):
    """Record the number of block pairs passed to each ``check`` call, using 20 sets per block."""

    def counting_check(self, blocks, pairs_df):
        counts.append(pairs_df.count())
        return original_check(self, blocks, pairs_df)

    counts = []
    original_check = join._SetSimilarityJoin.check
    monkeypatch.setattr(join._SetSimilarityJoin, "check", counting_check)
    configure(join.BLOCK_SETS_SETTING, 20)
    return counts


def test_prunes_dissimilar_pairs_that_share_a_template(spark, n_pairs):
    template = prose("template", 104)
    templated_texts = [f"{template} {prose(n, 16 + n % 8)}" for n in range(1000)]
    result_df = join.jaccard_join(
        documents(spark, enumerate([template, *templated_texts, *templated_texts]))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "component_id", "n_links") == [
        (0, 0, 2000),
        *((n, 0, 2) for n in range(1, 2001)),
    ]
    assert sum(n_pairs) < 3 * len(templated_texts) / 20


def test_large_cluster_requires_few_comparisons_per_block(spark, n_pairs):
    near_duplicates = [
        (n, apply_random_edits(prose("large", 400), n, 4)) for n in range(2000)
    ]
    assert set(
        collect_sorted_tuples(
            join.near_duplicate_groups(documents(spark, near_duplicates)),
            "component_id",
        )
    ) == {(0,)}
    assert sum(n_pairs) < 6 * len(near_duplicates) / 20


def test_similarity_threshold_is_inclusive_for_very_long_texts(spark):
    words = [f"w{n}" for n in range(100_004)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:80_004])),
        (3, " ".join(words[20_001:])),
    ]
    expected = [(1, 100_000, 1, 1), (2, 80_000, 1, 1), (3, 79_999, 3, 0)]
    assert collect_sorted_tuples(join.jaccard_join(documents(spark, rows))) == expected


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (5, "a b"),
        (3, "A b"),
        (3, "A b"),
        (4, "x"),
        (4, None),
        (None, "a b"),
        (8, None),
        (9, None),
    ]
    docs_df = documents(spark, rows, "component_id", "dropped_id", "row", "count")
    deduplicated_df = join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "a b"),
        (3, "A b"),
        (4, "x"),
        (8, None),
        (9, None),
    ]


def test_deduplicate_by_id_breaks_ties_independently_of_row_order(spark):
    rows = [(1, "a b", source) for source in ("web", None, "books", "news")]
    input_dfs = (
        create_df(spark, "doc_id long, text string, source string", ordered_rows)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        join._deduplicate_by_id(df.selectExpr("*", "map(1, source) AS tags"))
        for df in input_dfs
    )
    assert [forward_df.first()] == reversed_df.collect()


def test_empty_input_returns_no_rows(spark):
    assert join.jaccard_join(documents(spark, [])).collect() == []


def test_rejects_threshold_of_50_percent(spark):
    with pytest.raises(ValueError, match="51 to 100"):
        join.jaccard_join(documents(spark, []), percent=50)


def test_connected_components_of_long_shuffled_path(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [(71, 70)]
    with Workspace(spark, "test") as workspace:
        roots = collect_sorted_tuples(
            connected_components(
                create_df(spark, "node long, root long", edges), workspace
            )
        )
    assert roots == [(node, 0) for node in range(1, 60)] + [(71, 70)]
