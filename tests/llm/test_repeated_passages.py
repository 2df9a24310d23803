"""Tests for repeated passage removal against brute force. All texts are synthetic."""

import random
from itertools import groupby

import numpy as np
import pytest

from ridgecast.llm import repeated_passages
from ridgecast.llm.difference_cover import DifferenceCover
from ridgecast.llm.frames import map_texts
from ridgecast.llm.repeated_passages import remove_repeated_passages
from ridgecast.operators import skew
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    create_df,
    create_edge_case_corpus,
    generate_text,
    split_words,
)


def brute_force_removals(texts_by_id: dict, width=20):
    seen, results = set(), {}
    for doc_id in sorted(texts_by_id):
        words, removed = split_words(texts_by_id[doc_id], lower=False), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        spans = (
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removed.__contains__
            )
            if is_removed
        )
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id] = (
            len(words),
            len(removed),
            [(span[0], span[-1] + 1) for span in spans],
            kept_text,
        )
    return results


def collect_removals(documents, *args):
    rows = remove_repeated_passages(documents, *args).collect()
    results = {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            [tuple(span) for span in row.spans],
            row.kept,
        )
        for row in rows
    }
    assert len(results) == len(rows)
    return results


@pytest.mark.parametrize("period", [1, 2, 3, 7, 13, 20, 64])
def test_difference_cover_aligns_any_two_positions_within_one_period(period):
    cover = DifferenceCover(period)
    sampled = set(cover.places(np.arange(cover.count_below(np.array(2 * period)))))
    assert sampled == {
        pos for pos in range(2 * period) if pos % period in cover.residues
    }
    for i in range(period):
        assert all(
            any({i + shift, j + shift} <= sampled for shift in range(period))
            for j in range(period)
        )
    assert len(cover.residues) <= 1.5 * period**0.5


def test_detects_minimum_length_passages_at_all_offsets_and_ignores_shorter_ones(spark):
    texts = []
    for length in (19, 20):
        for offsets in np.ndindex(13, 13):
            passage = " ".join(f"p{len(texts)}x{pos}" for pos in range(length))
            for offset in offsets:
                texts.append(
                    " ".join(
                        [*(f"d{len(texts)}x{pos}" for pos in range(offset)), passage]
                    )
                )
    results = collect_removals(corpus(spark, texts))
    assert [results[doc_id][1] for doc_id in range(len(texts))] == [0, 0] * 169 + [
        0,
        20,
    ] * 169


def test_detects_match_when_its_anchors_first_occur_in_other_documents(spark):
    words = generate_text(1, 20).split()
    texts = [
        " ".join(["pad"] * shift + fragment)
        for shift in range(13)
        for fragment in (words[:19], words[1:])
    ]
    texts = [text.replace("pad", f"pad{i}") for i, text in enumerate(texts)]
    results = collect_removals(
        corpus(spark, [*texts, " ".join(words), " ".join(["late", *words])])
    )
    assert [doc_id for doc_id, result in results.items() if result[1]] == [
        27
    ] and results[27][2:] == ([(1, 21)], "late")


@pytest.mark.parametrize(
    ("width", "period", "broadcasts"),
    [(20, 13, True), (20, 7, False), (5, 5, True), (1, 1, True)],
)
def test_removals_match_brute_force(spark, monkeypatch, width, period, broadcasts):
    monkeypatch.setattr(
        skew, "BROADCAST_LIMIT_BYTES", skew.BROADCAST_LIMIT_BYTES * broadcasts
    )
    rng = random.Random(2)
    boilerplate = generate_text(1000, 55)
    texts = [
        f"{generate_text(seed, rng.randint(0, 300))} {boilerplate} {generate_text(-seed, seed % 30)}"
        for seed in range(40)
    ]
    texts += (
        [apply_random_edits(texts[3], seed, 4) for seed in range(20)]
        + [texts[5]] * 40
        + [texts[6].upper(), *EDGE_CASE_TEXTS]
    )
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=length)) for length in range(0, 200, 7)
    ] + ["again " * 21]
    texts_by_id = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    documents = create_df(
        spark, "doc_id long, text string", list(texts_by_id.items())
    ).repartition(5)
    assert collect_removals(documents, width, period) == brute_force_removals(
        texts_by_id, width
    )


def test_hashes_only_cover_positions_and_extends_only_shared_anchors(
    spark, monkeypatch
):
    pass_outputs = []

    def map_texts_spy(*args):
        pass_outputs.append(map_texts(*args))
        return pass_outputs[-1]

    monkeypatch.setattr(repeated_passages, "map_texts", map_texts_spy)
    remove_repeated_passages(
        corpus(
            spark,
            [
                f"{generate_text(seed, 1277)} {generate_text(9, 30)}"
                for seed in range(2)
            ],
        )
    )
    assert (
        pass_outputs[0].count() == 2 * 400
        and 2 * 11 <= pass_outputs[1].count() <= 2 * 23
    )


def test_removes_repeat_within_very_long_text(spark):
    half = generate_text(3, 150_000)
    results = collect_removals(corpus(spark, [f"{half} {half}"]))
    assert results == {
        0: (300_000, 150_000, [(150_000, 300_000)], " ".join(half.split()))
    }


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    results = collect_removals(
        create_edge_case_corpus(spark, "alone", "earliest", "kept", "place")
    )
    assert results == brute_force_removals(
        dict(enumerate(EDGE_CASE_TEXTS)) | {100: generate_text(1, 40), 101: "first"}
    )
    assert collect_removals(corpus(spark, [])) == {}
    with pytest.raises(ValueError):
        remove_repeated_passages(corpus(spark, []), min_words=5)
