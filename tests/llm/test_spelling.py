"""Tests for spelling variant grouping against brute force. All words are synthetic."""

import random
from collections import Counter
from itertools import product

import pytest

from ridgecast.llm import spelling
from ridgecast.llm.reduced_words import Letters
from ridgecast.llm.spelling import group_spellings, extract_words
from tests.llm.corpora import corpus, create_df, create_edge_case_corpus


def is_near(left, right):
    left, right = sorted([left, right], key=len)
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(right[:pos] + right[pos + 1 :] == left for pos in range(len(right)))


def brute_force_corrections(counts, min_length=7, min_count=2, dominance=10):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    top_neighbour = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def groups(spark, counts, **options):
    occurrences = create_df(spark, "word string, uses int", list(counts.items()))
    occurrences = occurrences.selectExpr(
        "word", "explode(sequence(1, uses)) AS n", "'mine' AS root"
    )
    return sorted(map(tuple, group_spellings(occurrences, **options).collect()))


def test_neighbourhood_is_all_strings_within_edit_distance_one():
    words = ["", "\0", "\1\1\0\2", "\2\2\2"]
    alphabet = "\0\1\2"
    actual = {
        pair
        for edits in Letters.of(words).neighbourhood(3)
        for pair in zip(edits.word, edits.result)
    }
    strings = [
        "".join(letters)
        for size in range(6)
        for letters in product(alphabet, repeat=size)
    ]
    hashes = dict(zip(strings, Letters.of(strings).hashes))
    assert len(set(hashes.values())) == len(strings)
    neighbours = {
        (i, hashes[candidate])
        for i, word in enumerate(words)
        for candidate in strings
        if is_near(candidate, word)
    }
    assert actual == neighbours | {
        (i, hashes[word]) for i, word in enumerate(words) if word
    }


def test_corrections_ties_and_chains_match_hand_computed_examples(spark):
    counts = {
        "balloons": 2000,
        "baloons": 200,
        "baloonz": 20,
        "galoonz": 2,
        "galoony": 1,
        "baloon": 900,
    }
    counts |= {
        "théâtres": 30,
        "thèâtres": 30,
        "theâtres": 3,
        "thaâtres": 4,
        "unrelated": 5,
        "unrleated": 500,
    }
    assert groups(spark, counts) == [
        ("balloons", None, "balloons", 2000, 1, None),
        ("baloons", "balloons", "balloons", 200, 2, 2000),
        ("baloonz", "baloons", "balloons", 20, 2, 200),
        ("galoonz", "baloonz", "balloons", 2, 1, 20),
        ("thaâtres", None, "thaâtres", 4, 3, None),
        ("theâtres", "thèâtres", "thèâtres", 3, 3, 30),
        ("thèâtres", None, "thèâtres", 30, 3, None),
        ("théâtres", None, "théâtres", 30, 3, None),
        ("unrelated", None, "unrelated", 5, 0, None),
        ("unrleated", None, "unrleated", 500, 0, None),
    ]


@pytest.mark.parametrize("n_symbols", [1, 2, 8])
def test_dense_vocabulary_matches_brute_force(spark, n_symbols):
    rng = random.Random(n_symbols)
    words = (
        "".join(rng.choices("abcdé𝒳 ", [8, 4, 2, 1, 1, 1, 1], k=rng.randint(0, 8)))
        for _ in range(1200)
    )
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20, 50]) for word in words}
    options = {"min_length": 0, "dominance": 2}
    assert groups(
        spark, counts, n_symbols=n_symbols, **options
    ) == brute_force_corrections(counts, **options)


def test_shared_reduced_word_does_not_generate_all_candidate_pairs(spark, monkeypatch):
    rng = random.Random(1)
    candidate_dfs = []
    original_candidates = spelling._candidates

    def candidates_spy(*args):
        candidate_dfs.append(original_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(spelling, "_candidates", candidates_spy)
    rows = groups(
        spark,
        {"".join(rng.choices("abcdefgh", k=7)): 2 for _ in range(20_000)},
        n_symbols=1,
    )
    assert 2 * candidate_dfs[0].count() == sum(row[4] for row in rows) > 0


def test_handles_very_long_words(spark):
    long_word = "".join(random.Random(3).choices("abcdef", k=30_000))
    counts = {
        long_word: 20,
        f"{long_word[:9]}z{long_word[10:]}": 2,
        "x" * 30_000: 2,
        "x" * 29_999: 20,
    }
    roots_and_degrees = Counter(
        (row[2], row[4]) for row in groups(spark, counts, n_symbols=2)
    )
    assert roots_and_degrees == {(long_word, 1): 2, ("x" * 29_999, 1): 2}


def test_extract_words_lowercases_only_ascii(spark):
    words_df = extract_words(
        corpus(spark, ["ÉCOLE d'été, No×2 Œuf", None]), min_length=2
    )
    assert [row.word for row in words_df.collect()] == ["École", "été", "no×", "uf"]


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    words_df = extract_words(create_edge_case_corpus(spark, "word", "form", "reduced"))
    expected = brute_force_corrections(Counter(row.word for row in words_df.collect()))
    assert sorted(map(tuple, group_spellings(words_df).collect())) == expected != []
    assert (
        groups(spark, {None: 5})
        == group_spellings(extract_words(corpus(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError):
        group_spellings(words_df, dominance=1)
