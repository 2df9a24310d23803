"""Tests of the Jaccard similarity join and its building blocks against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgecast.llm import parity_join
from ridgecast.llm.arrays import mix64
from ridgecast.llm.components import connected_components
from ridgecast.llm.parity_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from ridgecast.llm.parity_sketch import (
    SimilarityConfig,
    build_parity_bitmaps,
    select_prefix_cells,
    build_sketches,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    create_df,
    create_edge_case_corpus,
    generate_text,
    split_words,
)
from tests.support import collect_by_key


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            {node: low if label == high else label for node, label in labels.items()}
            if low != high
            else labels
        )
    return labels


def reference_duplicate_groups(texts, shingle_size, threshold_percent):
    tokenized = [split_words(text) for text in texts]
    shingle_sets = [
        {
            tuple(w[start : start + shingle_size])
            for start in range(max(1, len(w) - shingle_size + 1))
            if w
        }
        for w in tokenized
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * (n := len(a & b)) >= threshold_percent * (len(a) + len(b) - n)
    ]
    return {
        node: (len(shingle_sets[node]), label)
        for node, label in reference_connected_components(
            range(len(texts)), edges
        ).items()
    }


def collect_duplicate_groups(spark, texts, *join_args):
    return {
        n: row[1:]
        for n, row in collect_by_key(
            find_near_duplicate_groups(corpus(spark, texts), *join_args), "doc_id"
        ).items()
    }


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([50, 80, 85, 100]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_always_share_a_prefix_key(
    n_shared, split_ratio, percent, seed
):
    similarity = SimilarityConfig(1, Fraction(percent, 100))
    n_differing = n_shared * (100 - percent) // percent
    hashes = mix64(np.arange(seed, seed + n_shared + n_differing, dtype=np.uint64))
    n_first_only = round(n_differing * split_ratio)
    shingles = np.concatenate(
        [np.sort(hashes[: n_shared + n_first_only]), np.sort(hashes[n_first_only:])]
    )
    sizes = np.array([n_shared + n_first_only, n_shared + n_differing - n_first_only])
    sketches = build_sketches(shingles, sizes, similarity)
    prefix_cells = select_prefix_cells(
        sketches, similarity.reach(sizes), commonness=sketches.keys % 5
    )
    set_ids = np.repeat(sketches.sets, sketches.n_cells)[prefix_cells]
    assert set(sketches.keys[prefix_cells[set_ids == 0]]) & set(
        sketches.keys[prefix_cells[set_ids == 1]]
    )
    first, second = build_parity_bitmaps(shingles, sizes)
    assert (
        np.bitwise_count(first ^ second).sum()
        <= n_differing
        <= similarity.allowed(sizes.sum())
    )


@pytest.mark.parametrize(("width", "percent", "tile_rows"), [(4, 85, 256), (5, 80, 8)])
def test_duplicate_groups_match_brute_force(spark, width, percent, tile_rows):
    rng = random.Random(4)
    boilerplate = generate_text(1, 80)
    texts = [
        apply_random_edits(generate_text(size, size), seed, seed % 5)
        for size in (3, 30, 68, 135, 260, 600)
        for seed in range(12)
    ]
    texts += [
        apply_random_edits(generate_text(2, 150), seed, 1 + seed % 7)
        for seed in range(150)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 40)}" for seed in range(100, 200)
    ]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 200])
        for start in range(0, 200, 10)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a  B",
        "a b c",
        "É b",
        "é b",
        generate_text(5, 30_000),
        generate_text(5, 29_000),
    ]
    rng.shuffle(texts)
    assert collect_duplicate_groups(
        spark, texts, width, percent / 100, tile_rows
    ) == reference_duplicate_groups(texts, width, percent)


def test_finds_all_similar_pairs_and_reports_exact_duplicates_separately(spark):
    texts = [" ".join(f"w{n}" for n in range(start, start + 90)) for start in range(30)]
    similar_pairs, exact_duplicates = find_similar_pairs(
        corpus(spark, [*texts, texts[3].upper(), None]), width=1, tile_rows=4
    )
    expected = [
        (i, j, (90 - j + i) / (90 + j - i))
        for i, j in combinations(range(30), 2)
        if j - i <= 10
    ]
    assert sorted(map(tuple, similar_pairs.collect())) == expected
    assert exact_duplicates.collect() == [(30, 3)]


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_words):
        return " ".join(f"{prefix}{n}" for n in range(n_words))

    actual = collect_duplicate_groups(
        spark,
        [
            make_text("a", 20),
            make_text("a", 17),
            make_text("b", 100),
            make_text("b", 84),
        ],
        1,
        0.85,
    )
    assert actual == {0: (20, 0), 1: (17, 0), 2: (100, 2), 3: (84, 3)}


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of texts in each tile passed to the verification step."""
    original_verify = parity_join._verified_links
    tile_sizes = []

    def verify_spy(tiled_df, *args):
        tile_sizes.extend(
            row["count"]
            for row in tiled_df.groupBy("hub", "row", "column").count().collect()
        )
        return original_verify(tiled_df, *args)

    monkeypatch.setattr(parity_join, "_verified_links", verify_spy)
    return tile_sizes


def test_large_near_duplicate_cluster_uses_small_tiles_and_linear_work(spark, tiles):
    texts = [f"{generate_text(1, 200)} visitor {n}" for n in range(1500)] + [
        generate_text(1, 200)
    ] * 1500
    assert {
        label
        for _, label in collect_duplicate_groups(spark, texts, 5, 0.8, 32).values()
    } == {0}
    assert max(tiles) < 3 * 32 and sum(tiles) < 10 * 1500


def generate_templated_page(page_id, n_unique_words):
    """Generate a page of 170 shared template words followed by words unique to the page."""
    return " ".join(
        [
            *(f"menu{n}" for n in range(170)),
            *(f"page{page_id}word{n}" for n in range(n_unique_words)),
        ]
    )


def test_templated_pages_just_below_threshold_take_linear_work(spark, tiles):
    pages = [generate_templated_page(page_id, 18) for page_id in range(1000)]
    near_duplicates = [f"{pages[n % 2]} visitor{n}" for n in range(1000)]
    actual = collect_duplicate_groups(spark, pages + near_duplicates, 4, 0.85, 32)
    assert [label for _, (_, label) in sorted(actual.items())] == [
        *range(1000),
        *[0, 1] * 500,
    ]
    assert max(tiles) < 4 * 32 and sum(tiles) < 10 * 2000


def test_templated_pages_around_threshold_match_brute_force(spark):
    """Two pages are near-duplicates if they have at most 30 unique words combined."""
    texts = [
        generate_templated_page(page_id, n_unique)
        for page_id, n_unique in enumerate([*[19, 18, 17] * 40, 13, 14, 15])
    ]
    expected = reference_duplicate_groups(texts, 1, 85)
    assert collect_duplicate_groups(spark, texts, 1, 0.85, 4) == expected
    assert len({label for _, label in expected.values()}) == 81


def test_connected_components_labels_paths_and_stars_with_min_node(spark):
    nodes = random.Random(1).sample(range(-100, 1000), 120)
    edges = [
        *zip(nodes[:70], nodes[1:70]),
        *((nodes[70], node) for node in nodes[71:]),
        (nodes[71], nodes[72]),
    ]
    actual = connected_components(
        create_df(
            spark, "high long, low long", [(max(edge), min(edge)) for edge in edges * 2]
        )
    )
    assert dict(actual.collect()) == {
        node: label
        for node, label in reference_connected_components(nodes, edges).items()
        if node != label
    }


def test_handles_edge_case_rows_and_preserves_columns(spark):
    documents = create_edge_case_corpus(spark, "component_id", "hub")
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert set(collect_by_key(deduplicated, "doc_id")) == {
        *range(len(EDGE_CASE_TEXTS)),
        100,
        101,
    }
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()
