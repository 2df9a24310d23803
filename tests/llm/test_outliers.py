"""Tests of text statistics against a Python reference, and of the robust covariance fit against NumPy."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgecast.llm.outliers import reject_outliers
from ridgecast.llm.robust_covariance import RobustCovariance, chi_square_quantile
from ridgecast.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    create_edge_case_corpus,
    generate_text,
    split_words,
)
from tests.support import collect_by_key, get_query_plan


def reference_counts(text):
    text, words = text or "", split_words(text, lower=False)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def test_text_statistics_match_reference(spark):
    rng, fragments = random.Random(3), ["a ", "b ", "a\n", "A#\r\n", " ", "\n"]
    texts = [
        "".join(rng.choices(fragments, [20, 4, 3, 1, 1, 1], k=n)) for n in range(90)
    ]
    texts += [*EDGE_CASE_TEXTS, "w " * 8, "w " * 9, "ab c d e f g h i a bc d e f g h i"]
    texts += [f"{generate_text(1, 20_000)} {generate_text(1, 30)}"]
    actual = collect_by_key(
        corpus(spark, texts).select(
            "doc_id", text_statistics(F.col("text")).alias("counts")
        ),
        "doc_id",
    )
    assert [actual[doc_id].counts[:6] for doc_id in range(len(texts))] == [
        reference_counts(text) for text in texts
    ]


def fit_and_score(spark, samples_by_group, **estimator_kwargs):
    rows = [
        (group, key, *map(float, point))
        for group, samples in enumerate(samples_by_group)
        for key, point in enumerate(samples)
    ]
    points = create_df(
        spark, "fit_group long, row_key long, x0 double, x1 double", rows
    )
    estimator = RobustCovariance([1e-3, 1e-3], **estimator_kwargs)
    fits = estimator.fit(points)
    return collect_by_key(fits, "fit_group"), collect_by_key(
        estimator.distances(points, fits), "fit_group", "row_key"
    )


def test_fit_is_robust_to_20_percent_clustered_outliers(spark):
    rng = np.random.default_rng(5)
    covariance = np.array([[1, 0.9], [0.9, 1]])
    samples = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 1600),
            rng.normal([1.6, -1.6], 0.1, (400, 2)),
        ]
    )
    fits, rows = fit_and_score(spark, [samples, samples * 3 + 50])
    assert (fits[0].m0, fits[0].m1, fits[1].m0 / 50) == pytest.approx(
        (0, 0, 1), abs=0.1
    )
    cholesky = np.array([[fits[0].l0_0, 0], [fits[0].l1_0, fits[0].l1_1]])
    distances = np.array([rows[0, key].squared_distance for key in range(2000)])
    centred = samples - [fits[0].m0, fits[0].m1]
    np.testing.assert_allclose(
        distances,
        np.sum(centred @ np.linalg.inv(cholesky @ cholesky.T) * centred, axis=1),
    )
    is_outlier = distances > chi_square_quantile(0.999, 2)
    assert is_outlier[1600:].all() and is_outlier[:1600].mean() < 0.005


def test_fit_matches_minimum_covariance_determinant_subset(spark):
    samples = np.random.default_rng(8).normal(size=(12, 2))
    samples[:3] += [[9, 0], [-7, 8], [0, -12]]
    best_subset = min(
        combinations(samples, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    fits, _ = fit_and_score(spark, [samples])
    assert (fits[0].m0, fits[0].m1) == pytest.approx(np.mean(best_subset, axis=0))


def test_warns_when_fit_does_not_converge(spark):
    with pytest.warns(UserWarning, match="settled"):
        fit_and_score(
            spark, [np.random.default_rng(1).normal(size=(50, 2))], max_steps=1
        )


def test_outliers_are_detected_per_language_and_source(spark):
    def generate_tabular_text(seed):
        return generate_text(seed, 90).replace(" ", " | ")

    rows = [(n, generate_text(n, 60 + n), "xx", "web") for n in range(70)]
    rows += [(100 + n, generate_tabular_text(n), "xx", "tables") for n in range(70)]
    rows += [(200 + n, generate_text(7, 80), None, f"tiny{n}") for n in range(70)]
    rows += [
        (900, generate_tabular_text(900), "xx", "web"),
        (901, generate_text(901, 90), "xx", "tables"),
    ]
    rows += [
        (902, generate_text(902, 90).upper(), None, None),
        (903, "spam " * 50, "xx", "web"),
    ]
    scored_df = reject_outliers(create_df(spark, DOCUMENT_SCHEMA, rows))
    rejected = {
        row.doc_id: row.base_failed for row in scored_df.collect() if not row.kept
    }
    assert rejected == {900: False, 901: False, 902: False, 903: True}
    assert not any(
        operator in get_query_plan(scored_df)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_duplicate_texts_do_not_dominate_the_fit(spark):
    texts = [generate_text(n, 60 + 5 * n) for n in range(70)] + [
        generate_text(0, 90).upper().replace(" ", " $$ ")
    ] * 700
    results = collect_by_key(reject_outliers(corpus(spark, texts)), "doc_id")
    assert [results[doc_id].kept for doc_id in range(len(texts))] == [True] * 70 + [
        False
    ] * 700


def test_outlier_detection_is_consistent_across_group_sizes(spark):
    sizes = (0, 3, 15, 58, 59, 60)
    outlier_text = generate_text(0, 90).upper().replace(" ", " $$ ")
    rows = [
        (1000 * size + n, generate_text(n, 60 + 5 * n), "xx", f"s{size}")
        for size in sizes
        for n in range(1, size + 1)
    ]
    rows += [(1000 * size, outlier_text, "xx", f"s{size}") for size in sizes]
    results = collect_by_key(
        reject_outliers(create_df(spark, DOCUMENT_SCHEMA, rows)), "doc_id"
    )
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {
        1000 * size for size in sizes
    }
    distances = [results[1000 * size].distance for size in sizes]
    assert len(set(distances)) == len(sizes) and max(distances) < 1.05 * min(distances)
    small_corpus_results = collect_by_key(
        reject_outliers(
            corpus(
                spark, [outlier_text, *(generate_text(n, 80 + n) for n in range(1, 9))]
            )
        ),
        "doc_id",
    )
    assert [doc_id for doc_id, row in small_corpus_results.items() if not row.kept] == [
        0
    ]


def test_returns_a_result_for_every_edge_case_row(spark):
    documents = create_edge_case_corpus(spark, "kept", "origin", "x0")
    results = reject_outliers(documents).collect()
    assert len(results) == documents.count()
    assert [(row.doc_id, row.distance) for row in results if row.kept] == [(100, 0)] * 2
    assert reject_outliers(corpus(spark, [])).isEmpty()
