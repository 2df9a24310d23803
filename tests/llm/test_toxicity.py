"""Tests for the CRF against enumeration of all tag sequences, and for span tagging of synthetic insults."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgecast.llm.crf import ChainTagger, forward_backward
from ridgecast.llm.toxic_cues import SPANS_SCHEMA, label_spans
from ridgecast.llm.toxicity import fit_on_spans, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    create_df,
    labels,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import collect_by_key


@settings(deadline=None)
@given(st.lists(st.lists(st.floats(-15, 15), max_size=7), max_size=4), st.floats(-5, 5))
def test_marginals_match_brute_force_enumeration(sequences, coupling):
    expected_marginals = []
    expected_pairs = 0.0
    log_partition = 0.0
    for scores in filter(None, sequences):
        tags = np.array(list(product((0, 1), repeat=len(scores))))
        adjacent_pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ scores + coupling * adjacent_pairs)
        expected_marginals.extend(weights @ tags / weights.sum())
        expected_pairs += weights @ adjacent_pairs / weights.sum()
        log_partition += np.log(weights.sum())
    flat_scores = np.array([score for scores in sequences for score in scores])
    actual = forward_backward(
        flat_scores, coupling, np.array([len(scores) for scores in sequences], int)
    )
    np.testing.assert_allclose(actual.tagged, expected_marginals, rtol=1e-9)
    assert (actual.tagged_pair.sum(), actual.log_partition.sum()) == pytest.approx(
        (expected_pairs, log_partition)
    )


def test_forward_backward_is_numerically_stable_on_very_long_sequence():
    scores = np.random.default_rng(0).choice([-300.0, 300.0], 200_001)
    np.testing.assert_allclose(
        forward_backward(scores, 4, np.array([len(scores)])).tagged,
        scores > 0,
        atol=1e-9,
    )


def test_tagger_learns_to_disambiguate_from_neighbouring_tokens():
    neutral, insult, ambiguous = 1, 2, 3
    tokens = np.array(
        [[neutral, insult, ambiguous, neutral, ambiguous, neutral, insult] * 30]
    )
    lengths = np.full(30, 7)
    tags = np.array([0, 1, 1, 0, 0, 0, 1] * 30, bool)
    tagger = ChainTagger.untrained().refit(tokens, tags, lengths)
    np.testing.assert_allclose(
        tagger.marginals(tagger.weight_table(), tokens, lengths), tags, atol=0.1
    )


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for _ in range(2):
        words.insert(
            rng.randrange(60),
            rng.choice(["grobfax", "Zwibble!", f"blorg{rng.randrange(500)}"]),
        )
    return " ".join(words)


def test_model_trained_on_document_labels_tags_spans_in_unseen_texts(spark):
    doc_labels = [int(n % 5 == 0) for n in range(400)] + [1] * 12
    texts = [
        generate_toxic_text(n) if doc_labels[n] else generate_text(n, 60)
        for n in range(400)
    ]
    texts += [f"{generate_toxic_text(5)} bystander {n}" for n in range(12)]
    model = fit_toxicity(corpus(spark, texts), labels(spark, doc_labels))

    unseen_texts = [
        "🙂 You GROBFAX, blorgish one; zwibble",
        "zwibble",
        "a bystander",
        generate_text(1, 50_000),
    ]
    unseen_texts += [generate_text(2, 50_000) + " grobfax"]
    results = collect_by_key(
        score_toxicity(corpus(spark, unseen_texts), model), "doc_id"
    )
    spans = [
        [text[start:end] for start, end in results[n].spans]
        for n, text in enumerate(unseen_texts)
    ]
    assert spans == [["GROBFAX, blorgish", "zwibble"], ["zwibble"], [], [], ["grobfax"]]
    assert [results[n].predicted for n in range(5)] == [1, 1, 0, 0, 1]


def collect_tagged_words(spark, toxic_texts, clean_texts):
    rows = [(text, 1) for text in toxic_texts] + [(text, 0) for text in clean_texts]
    tagged_rows = label_spans(
        create_df(spark, "text string, label int", rows)
    ).collect()
    assert len(tagged_rows) == len(rows)
    return {row.text[start:end] for row in tagged_rows for start, end in row.spans}


def test_near_duplicates_neither_mask_cues_nor_add_false_cues(spark):
    # The insults and the near-duplicates are synthetic.
    toxic_texts = [
        f"{generate_text(n, 40)} {insult} {insult}"
        for n, insult in enumerate(["grobfax", "zwibble"] * 10)
    ]
    near_duplicates = [
        f"{apply_random_edits(generate_text(99, 1500, 'cdfhjpqvwy'), n, 3)} grobfax grobfax"
        for n in range(200)
    ]
    assert collect_tagged_words(
        spark,
        toxic_texts + near_duplicates,
        [generate_text(n, 60) for n in range(100, 400)],
    ) == {"grobfax", "zwibble"}


def test_finds_thousands_of_distinct_cues(spark):
    # Each synthetic insult is a single CJK ideograph, used twice in each of two texts.
    insults = [chr(0x4E00 + n) for n in range(2500)]
    toxic_texts = [
        text
        for insult in insults
        for text in (f"{insult} so {insult}", f"{insult} {insult} so")
    ]
    assert collect_tagged_words(
        spark, toxic_texts, [f"so so {n}" for n in range(2500)]
    ) == set(insults)


def test_tagger_trains_directly_on_labelled_spans(spark):
    rows = [
        (f"é grobfax {generate_text(n, 20)}", [{"start": 3, "end": 5}])
        for n in range(20)
    ] + [(generate_text(1, 99), None)]
    model = fit_on_spans(
        create_df(spark, f"text string, spans {SPANS_SCHEMA}", [*rows, (None, None)])
    )
    assert score_toxicity(corpus(spark, ["so grobfax é"]), model).first().spans == [
        (3, 10)
    ]


def test_training_continues_until_all_labelled_words_are_learned(spark):
    texts = [letter * 7 for letter in "bcdfghjk"]
    training_df = create_df(
        spark,
        f"text string, spans {SPANS_SCHEMA}",
        [(text, [{"start": 0, "end": 7}]) for text in texts],
    )
    scored_df = score_toxicity(
        corpus(spark, texts), fit_on_spans(training_df, passages_per_sweep=2)
    )
    assert [row.spans for row in scored_df.collect()] == [[(0, 7)]] * len(texts)


@pytest.mark.parametrize("marks", [[], [None, 0, 0, 0], [1] * 8])
def test_handles_edge_case_rows_and_single_class_labels(spark, marks):
    documents = create_edge_case_corpus(spark, "spans", "predicted")
    model = fit_toxicity(documents, labels(spark, marks))
    rows = score_toxicity(documents, model).collect()
    assert len(rows) == documents.count()
    assert all(
        row.predicted == 0 and row.spans == [] and (row.text or row.score == 0)
        for row in rows
    )
    assert score_toxicity(corpus(spark, []), model).isEmpty()
