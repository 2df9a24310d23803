"""Tests of the containment search against a brute-force comparison of all documents and benchmark items."""

import re

import pytest

from ridgecast.llm import screen
from ridgecast.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    create_df,
    create_edge_case_corpus,
    generate_text,
)
from tests.support import collect_by_key

ITEM_SCHEMA = "item_id long, text string"


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return set(zip(*(words[shift:] for shift in range(5))))


@pytest.mark.parametrize(("percent", "screen_words"), [(80, 1 << 20), (50, 1)])
def test_containment_search_matches_brute_force(
    spark, monkeypatch, percent, screen_words
):
    monkeypatch.setattr(screen, "SCREEN_WORDS", screen_words)
    items = [
        f"Which of these is true? {generate_text(size, size)}"
        for size in (1, 4, 9, 15, 16, 17, 31, 33, 70, 200)
    ]
    leaks = {
        n: apply_random_edits(items[n % 10], n, n // 10 % 9) for n in range(300, 480)
    }
    texts = [
        f"{generate_text(n, 50 * (n % 7))} {leak} {generate_text(-n, 9)}"
        for n, leak in leaks.items()
    ]
    halves = items[9][:600], items[9][600:]
    texts += [
        generate_text(1, 40_000) + " " + items[3].upper().replace(" ", " -- "),
        f" {generate_text(2, 900)} ".join(halves),
    ]
    item_shingles = [shingles(item) for item in items]
    overlaps = {
        (n, i): len(doc & item)
        for n, doc in enumerate(map(shingles, texts))
        for i, item in enumerate(item_shingles)
    }
    expected = {
        pair: n / len(item_shingles[pair[1]])
        for pair, n in overlaps.items()
        if 100 * n >= percent * len(item_shingles[pair[1]])
    }
    matches = find_benchmark_items(
        corpus(spark, texts),
        create_df(spark, ITEM_SCHEMA, list(enumerate(items))),
        5,
        percent / 100,
    )
    assert {
        pair: row.containment
        for pair, row in collect_by_key(matches, "doc_id", "item_id").items()
    } == expected
    assert {(180, 3), (181, 9)} <= set(expected) and min(expected.values()) < 0.9


def test_handles_short_blank_null_id_and_duplicate_items(spark):
    items = [
        (1, "red green blue"),
        (1, "red green blue"),
        (2, "one"),
        (3, None),
        (4, "?!"),
        (None, "a b c d e f"),
    ]
    texts = [
        "so Red, green & blue it is",
        "red green blue",
        "red green and blue",
        "one",
        "a b c d e f a b c d e f",
    ]
    matches = find_benchmark_items(
        corpus(spark, texts), create_df(spark, ITEM_SCHEMA, items)
    )
    assert set(collect_by_key(matches, "doc_id", "item_id", "containment")) == {
        (0, 1, 1),
        (1, 1, 1),
        (3, 2, 1),
        (4, None, 1),
    }


def test_finds_two_word_items_and_items_without_spaces(spark):
    # The benchmark questions are synthetic.
    benchmark = create_df(
        spark, ITEM_SCHEMA, [(1, "Name three"), (2, "哪一条河流最长？")]
    )
    documents = corpus(
        spark,
        [
            "now name three rivers",
            "他问哪一条河流最长，没有人知道",
            "name all three",
            "河流最长",
        ],
    )
    assert set(
        collect_by_key(find_benchmark_items(documents, benchmark), "doc_id", "item_id")
    ) == {(0, 1), (1, 2)}
    assert set(
        collect_by_key(drop_contaminated(documents, benchmark, min_words=3), "doc_id")
    ) == {0, 2, 3}


def test_handles_edge_case_rows_and_empty_inputs(spark):
    documents = create_edge_case_corpus(spark, "item_id", "needs")
    benchmark = create_df(spark, ITEM_SCHEMA, [(1, generate_text(1, 24))])
    decontaminated = drop_contaminated(documents, benchmark)
    assert decontaminated.columns == documents.columns
    assert set(collect_by_key(decontaminated, "doc_id")) == {
        *range(len(EDGE_CASE_TEXTS)),
        101,
    }
    assert find_benchmark_items(documents, create_df(spark, ITEM_SCHEMA, [])).isEmpty()
    assert drop_contaminated(corpus(spark, []), benchmark).isEmpty()
