"""Tests for periodic run detection and its recompression grammar against brute force. All texts are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgecast.llm import periodic_runs
from ridgecast.llm.periodic_runs import RunFinder, find_periodic_runs
from ridgecast.llm.recompression import Grammar
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    create_edge_case_corpus,
    generate_text,
    split_words,
)
from tests.support import get_query_plan

REPETITIVE_WORDS_STRATEGY = st.recursive(
    st.lists(st.sampled_from("abc"), max_size=4),
    lambda children: st.builds(
        lambda prefix, unit, repeats: prefix + unit * repeats,
        children,
        children,
        st.integers(1, 5),
    ),
    max_leaves=6,
).map(lambda words: words[:200])


def brute_force_runs(text, min_repeats=4, min_words=6):
    words, runs = split_words(text, lower=False), []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_repeats * period):
                    segment = words[start:end]
                    if all(
                        segment[shift:] != segment[:-shift]
                        for shift in range(1, period)
                    ):
                        runs.append((start, end - start, period))
                start = end - period + 1
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    kept_words = [
        word for pos, word in enumerate(words) if pos not in dropped_positions
    ]
    return (
        len(words),
        sorted(runs, key=lambda run: (run[0], run[2])),
        " ".join(kept_words),
    )


def to_result_tuple(row):
    return row.n_words, [tuple(run) for run in row.runs], row.collapsed


@settings(max_examples=200, deadline=None)
@given(REPETITIVE_WORDS_STRATEGY)
def test_grammar_computes_longest_common_extensions_in_both_directions(letters):
    symbols = np.array([0, *map(ord, letters[:60]), 1])
    grammar, (left, right) = Grammar.of(symbols), np.triu_indices(len(symbols), 1)
    for directed_grammar, sequence in (
        (grammar, symbols),
        (grammar.mirrored(), symbols[::-1]),
    ):
        expected = [
            np.argmin(sequence[i : i + len(sequence) - j] == sequence[j:])
            for i, j in zip(left, right)
        ]
        assert directed_grammar.extensions(left, right).tolist() == expected


def test_grammar_is_shallow_and_linear_in_size():
    symbols = np.r_[0, np.random.default_rng(1).integers(2, 6, 100_000), 1]
    levels = Grammar.of(symbols).levels
    assert len(levels) < 100 and sum(len(level.symbols) for level in levels) < 8 * len(
        symbols
    )
    assert {level.has_blocks for level in levels} == {True, False}


@settings(max_examples=300, deadline=None)
@given(
    st.lists(REPETITIVE_WORDS_STRATEGY.map(" ".join), min_size=1, max_size=4),
    st.integers(2, 5),
    st.integers(0, 12),
)
def test_runs_match_brute_force_and_respect_text_boundaries(
    texts, min_repeats, min_words
):
    counts, runs, collapsed = RunFinder(min_repeats, min_words)(texts)
    actual = zip(
        counts,
        ([tuple(run.values()) for run in text_runs] for text_runs in runs.to_pylist()),
        collapsed.to_pylist(),
    )
    assert list(actual) == [
        brute_force_runs(text, min_repeats, min_words) for text in texts
    ]


def test_results_are_independent_of_candidate_batch_size(monkeypatch):
    texts = ["a a a a a a b " * 9, "x y " * 30]
    expected = RunFinder(4, 6)(texts)
    monkeypatch.setattr(periodic_runs, "_CANDIDATES_AT_ONCE", 3)
    assert RunFinder(4, 6)(texts)[1:] == expected[1:]


def test_runs_match_hand_computed_examples(spark):
    texts = [
        "no no no no no",
        "go no\tno no\nno no no No",
        "a b a b a b a",
        "a b a b a b a b a c",
    ]
    texts += ["x x x x x x y " * 4]
    assert [
        to_result_tuple(row)[1:]
        for row in find_periodic_runs(corpus(spark, texts)).orderBy("doc_id").collect()
    ] == [
        ([], texts[0]),
        ([(1, 6, 1)], "go no No"),
        ([], texts[2]),
        ([(0, 9, 2)], "a b c"),
        ([(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)], "x y"),
    ]


def test_find_periodic_runs_matches_brute_force_without_shuffle(spark):
    rng = random.Random(4)
    repetitions = [
        f"{generate_text(seed + 99, rng.randint(1, 40))} " * rng.randint(1, 7)
        for seed in range(60)
    ]
    texts = [
        f"{generate_text(seed, seed)} {repetition}{generate_text(seed, seed % 7)}"
        for seed, repetition in enumerate(repetitions)
    ] + EDGE_CASE_TEXTS
    runs_df = find_periodic_runs(corpus(spark, texts))
    assert "Exchange" not in get_query_plan(runs_df)
    assert [to_result_tuple(row) for row in runs_df.orderBy("doc_id").collect()] == [
        brute_force_runs(text) for text in texts
    ]


def test_handles_very_long_texts_and_periods(spark):
    unit = " ".join(f"w{i}" for i in range(50_000))
    runs_df = find_periodic_runs(
        corpus(spark, ["la " * 400_000, f"start {f'{unit} ' * 4}w0 end"])
    ).orderBy("doc_id")
    assert [to_result_tuple(row)[1:] for row in runs_df.collect()] == [
        ([(0, 400_000, 1)], "la"),
        ([(1, 200_001, 50_000)], f"start {unit} end"),
    ]


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    documents = create_edge_case_corpus(spark, "runs", "collapsed", "start")
    rows = find_periodic_runs(documents).collect()
    assert len(rows) == documents.count()
    assert all(
        to_result_tuple(row) == brute_force_runs(row.text)
        and row.start == row.judged == "mine"
        for row in rows
    )
    assert find_periodic_runs(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_periodic_runs(documents, min_repeats=1)
