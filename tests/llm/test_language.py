"""Tests of Kneser-Ney smoothing against a recursive reference, and of language identification on synthetic languages."""

import re
from collections import Counter

import numpy as np
import pytest

from ridgecast.llm.kneser_ney import (
    OPEN_ALPHABET_SIZE,
    KneserNeyModel,
    extract_char_ngrams,
)
from ridgecast.llm.language import CALIBRATION_FOLDS, fit_languages, identify_languages
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    corpus,
    create_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import collect_by_key

SYLLABLES = {
    "ka": ("ka", "ri", "to", "mu", "sen"),
    "lo": ("lo", "sta", "ir", "um", "ke"),
    "жа": ("жа", "ру", "ком"),
}


def fit_kneser_ney(text, order):
    ngrams = extract_char_ngrams([text], order)
    return KneserNeyModel(ngrams.distinct, np.bincount(ngrams.uses))


def char_trigrams(text):
    padded = "  " + "".join(f"{word} " for word in re.findall("[a-z]+", text.lower()))
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_probability(ngram, counts):
    if not ngram:
        return 1 / OPEN_ALPHABET_SIZE
    lower_order_prob = reference_probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 2 * n2 + 2)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_kneser_ney_probabilities_match_reference():
    train_text = generate_text(1, 150)
    test_text = f"... {generate_text(2, 20)} 42 quiz"
    ngrams = extract_char_ngrams(["before", test_text], 3)
    actual = (
        2
        ** -fit_kneser_ney(train_text, 3).surprisal(ngrams.distinct)[
            ngrams.uses[ngrams.sizes[0] :]
        ]
    )
    counts = Counter(char_trigrams(train_text))
    np.testing.assert_allclose(
        actual,
        [reference_probability(ngram, counts) for ngram in char_trigrams(test_text)],
    )


@pytest.mark.parametrize("context", ["   ", " ta", "zzz"])
def test_probabilities_sum_to_one(context):
    ngrams = np.column_stack(
        [
            np.tile(list(map(ord, context)), (OPEN_ALPHABET_SIZE, 1)),
            np.arange(OPEN_ALPHABET_SIZE),
        ]
    )
    assert np.sum(
        2 ** -fit_kneser_ney(generate_text(1, 500), 4).surprisal(ngrams)
    ) == pytest.approx(1)


def generate_multilingual_docs(doc_ids):
    languages = list(SYLLABLES)
    return [
        (
            n,
            generate_text(n, 8 + n % 40, SYLLABLES[languages[n % 3]]),
            languages[n % 3],
            "web",
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def models(spark):
    return fit_languages(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [*generate_multilingual_docs(range(9000)), (-1, "unlabelled", None, "web")],
        )
    )


def test_identifies_held_out_texts_with_calibrated_rejection_rate(spark, models):
    rows = identify_languages(
        create_df(
            spark, DOCUMENT_SCHEMA, generate_multilingual_docs(range(10_000, 12_000))
        ),
        models,
        0.05,
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.9 for row in rows)
    assert 0.01 < np.mean([row.rejected for row in rows]) < 0.07


def test_duplicate_training_texts_do_not_skew_rejection_threshold(spark):
    repetitive_docs = corpus(
        spark, ["kakaka riri totomu " * n for n in range(200, 300)]
    )
    duplicate_text = (
        repetitive_docs.filter(f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) = 0")
        .first()
        .text
    )
    train_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            *generate_multilingual_docs(range(3000)),
            *((-n, duplicate_text, "ka", "web") for n in range(1, 1500)),
        ],
    )
    rows = identify_languages(
        create_df(
            spark, DOCUMENT_SCHEMA, generate_multilingual_docs(range(10_000, 11_000))
        ),
        fit_languages(train_df),
    ).collect()
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in rows]) > 0.98
    )


def test_unknown_languages_are_rejected_and_texts_without_letters_are_undetermined(
    spark, models
):
    texts = [generate_text(1, 50), "漢字 かな " * 9, None, "", "12 + 3 🙂 \u0301"]
    predictions = collect_by_key(
        identify_languages(corpus(spark, texts), models), "doc_id"
    )
    assert all(row.rejected for row in predictions.values())
    assert {predictions[0].lang_pred, predictions[1].lang_pred} <= set(SYLLABLES)
    assert {
        (predictions[n].lang_pred, predictions[n].score, predictions[n].cross_entropy)
        for n in (2, 3, 4)
    } == {("und", 0, None)}


def test_pruned_models_identify_languages_and_break_ties_alphabetically(spark):
    rows = [
        *generate_multilingual_docs(range(30)),
        *(
            (n, text, "aa", source)
            for n, text, _, source in generate_multilingual_docs(range(0, 30, 3))
        ),
    ]
    documents = create_df(spark, DOCUMENT_SCHEMA, rows)
    predictions = identify_languages(
        documents, fit_languages(documents, max_grams=160)
    ).collect()
    assert {(row.lang, row.lang_pred) for row in predictions} == {
        ("aa", "aa"),
        ("ka", "aa"),
        ("lo", "lo"),
        ("жа", "жа"),
    }


@pytest.mark.parametrize("max_grams", [1, 300])
def test_max_grams_does_not_change_predictions(spark, max_grams):
    train_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            *generate_multilingual_docs(range(300)),
            (-1, "quiz 𝒳y", "ka", "web"),
            (-2, "x", "stray", "web"),
        ],
    )
    test_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            *generate_multilingual_docs(range(1000, 1060)),
            (2000, "quiz 𝒳y kari", None, None),
        ],
    )
    documents = create_edge_case_corpus(spark, "lang_pred", "text_key").unionByName(
        test_df, allowMissingColumns=True
    )
    baseline_rows, capped_rows = (
        sorted(
            identify_languages(documents, fitted).collect(),
            key=lambda row: repr((row.doc_id, row.text)),
        )
        for fitted in (
            fit_languages(train_df),
            fit_languages(train_df, max_grams=max_grams),
        )
    )
    expected = [
        [
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        ]
        for row in baseline_rows
    ]
    assert [list(row) for row in capped_rows] == expected


def test_handles_edge_case_rows_and_empty_training_set(spark):
    documents = create_edge_case_corpus(spark, "lang_pred", "calibrates")
    rows = identify_languages(documents, fit_languages(documents)).collect()
    assert Counter(row.lang_pred for row in rows) == {"xx": 8, "und": 5}
    empty_models = fit_languages(corpus(spark, []))
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(documents, empty_models).collect()
    } == {("und", 0)}
    assert identify_languages(corpus(spark, []), empty_models).isEmpty()
