"""Tests of quality, language and toxicity scores against brute-force Python references. All texts are synthetic."""

import math
import random
import re
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from ridgecast.llm import queries, toxicity
from ridgecast.llm.boosting import BoostingParams, fit_boosted_trees
from ridgecast.llm.crf import ChainTagger
from ridgecast.llm.quality import compute_document_statistics
from ridgecast.llm.text import TokenizedTexts, folded_alphabet
from tests.llm.corpora import corpus, generate_text
from tests.llm.test_language import generate_multilingual_docs, reference_probability
from tests.llm.test_queries import is_in_fold
from tests.support import collect_by_key, write_tables


def logistic(margin):
    return 1 / (1 + math.exp(-margin))


def create_documents_table(rows):
    return pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    )


def verify_tree_and_get_leaves(forest, tree, features, derivatives, rows, node=0):
    """Return each row's leaf value, asserting that every split maximizes gain on the training rows.

    ``derivatives`` maps each training row to its negative gradient and Hessian.
    """

    def node_stats(subset):
        train_derivatives = [derivatives[row] for row in subset if row in derivatives]
        return (
            sum(g for g, _ in train_derivatives),
            sum(h for _, h in train_derivatives) + BoostingParams.l2,
            len(train_derivatives),
        )

    def split_rows(feature, threshold):
        return [
            [row for row in rows if (features[row][feature] > threshold) == is_right]
            for is_right in (False, True)
        ]

    def gain(children):
        child_stats = [node_stats(child) for child in children]
        is_allowed = all(
            count >= BoostingParams.min_leaf_rows for *_, count in child_stats
        )
        return (
            sum(g**2 / h for g, h, _ in child_stats) - grad_sum**2 / hess_sum
            if is_allowed
            else 0
        )

    (grad_sum, hess_sum, _), n_internal_nodes = (
        node_stats(rows),
        forest.features.shape[1],
    )
    if node >= n_internal_nodes:
        return dict.fromkeys(rows, BoostingParams.learning_rate * grad_sum / hess_sum)
    left, right = fitted_split = split_rows(
        forest.features[tree, node], forest.thresholds[tree, node]
    )
    candidate_splits = {split for row in rows for split in enumerate(features[row])}
    assert gain(fitted_split) == pytest.approx(
        max([0, *(gain(split_rows(*split)) for split in candidate_splits)]), abs=1e-8
    )
    shared_args = forest, tree, features, derivatives
    return verify_tree_and_get_leaves(
        *shared_args, left, 2 * node + 1
    ) | verify_tree_and_get_leaves(*shared_args, right, 2 * node + 2)


def test_quality_scores_match_exhaustive_split_search(spark, tmp_path):
    rng, ids = random.Random(0), range(30)
    texts = [None, *(generate_text(n, 5 + 3 * n) for n in ids[1:])]
    targets = [rng.randrange(2) for _ in ids]
    train_ids = [n for n in ids if not is_in_fold(n, 5, 0)]
    features = compute_document_statistics([text or "" for text in texts])
    forest = fit_boosted_trees(features[train_ids], np.take(targets, train_ids))
    n_positive = sum(targets[n] for n in train_ids)
    margins = [math.log((n_positive + 1) / (len(train_ids) - n_positive + 1))] * len(
        ids
    )
    for tree in range(BoostingParams.trees):
        derivatives = {
            n: (
                targets[n] - logistic(margins[n]),
                logistic(margins[n]) * logistic(-margins[n]),
            )
            for n in train_ids
        }
        leaves = verify_tree_and_get_leaves(
            forest, tree, features.tolist(), derivatives, ids
        )
        margins = [margins[n] + leaves[n] for n in ids]

    documents = create_documents_table((n, texts[n], "xx", "web") for n in ids)
    labels = pa.table(
        {
            "doc_id": ids,
            **dict.fromkeys(("quality", "toxic"), pa.array(targets, pa.int32())),
        }
    )
    actual = collect_by_key(
        queries.quality_scores(
            spark, write_tables(tmp_path, documents=documents, labels=labels)
        ),
        "doc_id",
    )
    assert [actual[n].score for n in ids] == pytest.approx(list(map(logistic, margins)))
    assert [actual[n].predicted for n in ids] == [
        logistic(margin) >= 0.3 for margin in margins
    ]


def char_four_grams(text):
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def test_language_predictions_match_reference_kneser_ney(spark, tmp_path):
    unlabelled = [None, "12 -- 34", "Kato stalo", "k", "senir жаmu"]
    rows = [
        *generate_multilingual_docs(range(24)),
        *((24 + n, text, None, "web") for n, text in enumerate(unlabelled)),
    ]
    counts = {}
    for doc_id, text, lang, _ in rows:
        if lang and not is_in_fold(doc_id, 4, 2):
            counts.setdefault(lang, Counter()).update(char_four_grams(text))
    surprisal = cache(
        lambda lang, ngram: -math.log2(reference_probability(ngram, counts[lang]))
    )

    def predict_language(ngrams):
        entropies = {
            lang: sum(surprisal(lang, ngram) for ngram in ngrams) / len(ngrams)
            for lang in sorted(counts)
        }
        best = min(entropies, key=entropies.get)
        return best, 1 / sum(
            2 ** ((entropies[best] - entropy) * math.sqrt(len(ngrams)))
            for entropy in entropies.values()
        )

    input_dir = write_tables(tmp_path, documents=create_documents_table(rows))
    actual = collect_by_key(queries.language_predictions(spark, input_dir), "doc_id")
    for doc_id, text, *_ in rows:
        lang, score = (
            predict_language(ngrams)
            if (ngrams := char_four_grams(text))
            else ("und", 0)
        )
        assert (actual[doc_id].lang_pred, actual[doc_id].score) == (
            lang,
            pytest.approx(score),
        )


def test_toxicity_scores_and_spans_match_brute_force_marginals(spark):
    weights = {"zx": 7.0, "qv": 3.5, "ok": -1.0}
    bias = -4.0
    coupling = 1.5
    features = toxicity._hash_features(
        TokenizedTexts([" ".join(weights)], folded_alphabet())
    )[0]
    tagger = ChainTagger(features, np.array([*weights.values()]), bias, coupling)
    model = toxicity.ToxicityModel(tagger, np.array([-3, 2, 1, 0.25]))
    rng = random.Random(1)
    texts = [rng.choices(list(weights), k=1 + n % 8) for n in range(40)]
    actual = collect_by_key(
        toxicity.score_toxicity(corpus(spark, list(map(" ".join, texts))), model),
        "doc_id",
    )

    def potential(words, tags):
        emission_score = sum(
            tag * (bias + weights[word]) for tag, word in zip(tags, words)
        )
        return math.exp(emission_score + coupling * sum(map(all, pairwise(tags))))

    for doc_id, words in enumerate(texts):
        potentials = {
            tags: potential(words, tags) for tags in product((0, 1), repeat=len(words))
        }
        normalizer = sum(potentials.values())
        marginals = [
            sum(value * tags[i] for tags, value in potentials.items()) / normalizer
            for i in range(len(words))
        ]
        toxic_mass = sum(
            prob for prob in marginals if prob >= toxicity.NEGLIGIBLE_THRESHOLD
        )
        margin = (
            -3
            + 2 * max(marginals)
            + math.log1p(toxic_mass)
            + math.log1p(100 * toxic_mass / len(words)) / 4
        )
        assert actual[doc_id].score == pytest.approx(logistic(margin))
        runs = re.finditer("1+", "".join(str(int(prob >= 0.5)) for prob in marginals))
        assert actual[doc_id].spans == [
            (3 * run.start(), 3 * run.end() - 1) for run in runs
        ]
