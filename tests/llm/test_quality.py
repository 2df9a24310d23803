"""Tests for boosted trees against a recursive traversal, and for the quality classifier on held-out texts."""

import numpy as np
import pytest

from ridgecast.llm.boosting import BoostingParams, fit_boosted_trees
from ridgecast.llm.quality import (
    STATISTICS,
    compute_document_statistics,
    fit_quality,
    score_quality,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    labels,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import collect_by_key


def test_trees_learn_feature_interaction_and_scores_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(6000, 3))
    targets = (features[:, 0] * features[:, 1] > 0).astype(int)
    model = fit_boosted_trees(features[:5000], targets[:5000])
    probabilities = model.probabilities(features[5000:])
    assert np.mean((probabilities > 0.5) == targets[5000:]) > 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    margins = [
        model.prior
        + sum(get_leaf_value(tree, row) for tree in range(BoostingParams.trees))
        for row in features[5000:5020]
    ]
    np.testing.assert_allclose(probabilities[:20], 1 / (1 + np.exp(-np.array(margins))))


def test_single_stump_equals_one_newton_step():
    stump_params = BoostingParams(trees=1, depth=1, learning_rate=1, l2=0.5)
    model = fit_boosted_trees(
        np.array([[7.0, 1], [7, 2], [7, 4], [7, 5]]),
        np.array([0, 0, 1, 1]),
        stump_params,
    )
    assert (model.prior, model.features.item(), model.thresholds.item()) == (0, 1, 3)
    assert model.leaves.tolist() == [[-1, 1]]


def test_statistics_match_hand_computed_values_and_are_independent_of_batching():
    texts = ["Go go go!\nGo go go!", "go!", *(text or "" for text in EDGE_CASE_TEXTS)]
    batch_stats = compute_document_statistics(texts)
    actual = dict(zip(STATISTICS, batch_stats[0]))
    expected = {
        "words": 6,
        "distinct_word_share": 2 / 6,
        "echoed_word_share": 2 / 6,
        "repeated_line_share": 0.5,
    }
    expected |= {
        "distinct_trigram_share": 3 / 4,
        "capital_share": 2 / 20,
        "symbol_share": 2 / 20,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    np.testing.assert_array_equal(
        batch_stats, np.vstack([compute_document_statistics([text]) for text in texts])
    )


def test_classifier_separates_corrupted_from_clean_held_out_texts(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: f"{text[:40]} " * 9,
    ]
    texts = [
        (
            generate_text(n, 30 + n)
            if n % 2
            else corruptions[n % 3](generate_text(n, 30 + n))
        )
        for n in range(300)
    ]
    documents = corpus(spark, texts)
    scored = collect_by_key(
        score_quality(documents, fit_quality(documents, labels(spark, [0, 1] * 75))),
        "doc_id",
    )
    assert all(scored[n].predicted == n % 2 for n in range(150, 300))


@pytest.mark.parametrize(
    ("marks", "predicted"), [([], 1), ([None, 1, 1], 1), ([0] * 8, 0)]
)
def test_handles_edge_case_rows_and_single_class_labels(spark, marks, predicted):
    documents = create_edge_case_corpus(spark, "predicted")
    model = fit_quality(documents, labels(spark, marks))
    scored = score_quality(documents, model).collect()
    assert len(scored) == documents.count()
    assert {(0 < row.score < 1, row.predicted, row.judged) for row in scored} == {
        (True, predicted, "mine")
    }
    assert score_quality(corpus(spark, []), model).isEmpty()
