"""Test the blocked sampler against a sequential Gibbs sampler, and scores against the predictive distribution."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ridgecast.llm import bigrams
from ridgecast.llm.parcels import unpack_and_concat
from ridgecast.llm.perplexity import score_documents
from ridgecast.llm.pitman_yor import SamplerConfig, fit_pitman_yor
from ridgecast.llm.seating import (
    MAX_TABULATED_CUSTOMERS,
    sample_new_table_weight,
    sample_table_counts,
    log_stirling_ratio,
)
from ridgecast.llm.text import TokenizedTexts, spaced_alphabet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    create_edge_case_corpus,
    split_words,
)
from tests.support import assert_same_rows, collect_by_key

FAST_SAMPLER = SamplerConfig(burn_in=1, samples=1)


def test_blocked_sampler_matches_sequential_sampler_table_counts():
    discount = 0.7
    strength = 2.0
    customers = np.array([12, 5, 2])
    parent_probs = np.array([0.1, 0.6, 0.3])
    rng = random.Random(0)
    table_sizes = [[int(count)] for count in customers]
    sequential_samples = []
    for _ in range(60_000):
        (dish,) = rng.choices(range(3), customers)
        sizes = table_sizes[dish]
        sizes[rng.choices(range(len(sizes)), sizes)[0]] -= 1
        sizes[:] = filter(None, sizes)
        weights = [size - discount for size in sizes] + [
            (strength + discount * sum(map(len, table_sizes))) * parent_probs[dish]
        ]
        (table,) = rng.choices(range(len(weights)), weights)
        sizes[table : table + 1] = [sum(sizes[table : table + 1]) + 1]
        sequential_samples.append(list(map(len, table_sizes)))

    np_rng = np.random.default_rng(0)
    blocked_samples = [customers]
    for _ in range(4000):
        new_table_weight = sample_new_table_weight(
            blocked_samples[-1].sum(), discount, strength, np_rng
        )
        blocked_samples.append(
            sample_table_counts(
                customers, new_table_weight * parent_probs, discount, np_rng
            )
        )
    np.testing.assert_allclose(
        np.mean(blocked_samples, axis=0), np.mean(sequential_samples, axis=0), rtol=0.04
    )


@pytest.mark.parametrize("discount", [0.5, 0.8])
@pytest.mark.parametrize("appeal", [0.01, 3, 400, 1e5])
def test_large_count_approximation_matches_exact_stirling_numbers(discount, appeal):
    customers = 2 * MAX_TABULATED_CUSTOMERS
    log_stirling = np.zeros(1)
    for n in range(1, customers):
        log_stirling = np.logaddexp(
            np.append(
                log_stirling + np.log(n - discount * np.arange(1, n + 1)), -np.inf
            ),
            [-np.inf, *log_stirling],
        )
    tables = np.arange(1, customers + 1)
    log_ratios = log_stirling_ratio(
        np.full(customers - 1, customers), tables[1:], discount
    )
    np.testing.assert_allclose(log_ratios, np.diff(log_stirling), atol=0.5)
    log_weights = log_stirling + tables * math.log(appeal)
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ tables
    std = math.sqrt(probs @ (tables - mean) ** 2)
    samples = sample_table_counts(
        np.full(4000, customers),
        np.full(4000, appeal),
        discount,
        np.random.default_rng(1),
    )
    assert (samples.mean(), samples.std()) == pytest.approx((mean, std), abs=0.15 * std)


def generate_markov_text(seed, n_words):
    """Generate text in which each word depends strongly on the previous word."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(n_words):
        word = (
            (3 * word + rng.choice([1, 1, 1, 2])) % 101
            if rng.random() < 0.9
            else rng.randrange(3000)
        )
        words.append(f"W{word}")
    return " ".join(words)


def reference_scores(model, texts):
    """Yield each text's log10 predictive probability, computed per token from the model's customer and table counts."""
    ranks = {word: rank for rank, word in enumerate(model.layout.frequent)}
    bigram_stats = {
        (v, w): stats
        for v, w, *stats in unpack_and_concat(
            model.pairs.toArrow()["parcel"], 4
        ).T.tolist()
    }
    singleton_bigrams = unpack_and_concat(
        model.lone_pairs.toArrow()["parcel"], 2
    ).T.tolist()
    bigram_stats |= {(v, w): (1, len(model.parents)) for v, w in singleton_bigrams}
    n_samples, (discount, strength) = len(model.parents), (
        model.sampler.discount,
        model.sampler.strength,
    )
    vocab_stats = {
        word: stats
        for word, *stats in unpack_and_concat(
            model.words.toArrow()["parcel"], 2 + 3 * n_samples
        ).T.tolist()
    }

    def predictive_prob(v, w):
        (count, tables), total = bigram_stats.get((v, w), (0, 0)), 0
        context_stats, word_stats = (
            vocab_stats.get(key, [0] * (1 + 3 * n_samples)) for key in (v, w)
        )
        for s, parent in enumerate(model.parents):
            base_weight = (strength + discount * parent.tables) / (len(vocab_stats) + 1)
            parent_prob = (
                word_stats[2 + 3 * s] - discount * word_stats[3 + 3 * s] + base_weight
            ) / (strength + parent.customers)
            total += (
                count
                - discount * tables / n_samples
                + (strength + discount * context_stats[1 + 3 * s]) * parent_prob
            )
        return total / n_samples / (strength + context_stats[0])

    for context in (*list(vocab_stats)[:5], 0, "unseen"):
        assert sum(
            predictive_prob(context, word) for word in (*vocab_stats, "unseen")
        ) == pytest.approx(1)
    assert all(
        n_samples <= tables <= n_samples * count
        for count, tables in bigram_stats.values()
    )
    for text in texts:
        hashes = (
            (
                TokenizedTexts([text or ""], spaced_alphabet()).hashes
                | np.uint64(1 << 63)
            )
            .view(np.int64)
            .tolist()
        )
        keys = [
            ranks.get(word, word)
            for word in (bigrams.BOUNDARY_TOKEN, *hashes, bigrams.BOUNDARY_TOKEN)
        ]
        yield sum(math.log10(predictive_prob(v, w)) for v, w in zip(keys, keys[1:]))


def test_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(bigrams, "SHORT_KEYS", 50)
    train_texts = (
        [generate_markov_text(seed, 200) for seed in range(100)]
        + ["la " * 300] * 40
        + [None]
    )
    texts = [
        *(generate_markov_text(seed, 300) for seed in range(200, 210)),
        *EDGE_CASE_TEXTS,
        *train_texts,
    ]
    model = fit_pitman_yor(
        corpus(spark, train_texts),
        SamplerConfig(burn_in=2, samples=2),
        shard_tokens=3000,
    )
    assert model.loads.max() > 4 * 3000 > 4 * np.median(model.loads)

    rows = [
        row
        for _, row in sorted(
            collect_by_key(
                score_documents(corpus(spark, texts), model), "doc_id"
            ).items()
        )
    ]
    assert [row.score for row in rows] == pytest.approx(
        list(reference_scores(model, texts))
    )
    counts = Counter(
        token for text in train_texts for token in (*split_words(text), None)
    )
    for row, tokens in zip(rows, ([*split_words(text), None] for text in texts)):
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        assert row[1:4] == pytest.approx(
            (len(tokens), sum(token in counts for token in tokens), unigram_score)
        )
    assert all(
        row.perplexity < 10 ** (-row.unigram_score / row.n_tokens) / 4
        for row in rows[:10]
    )


def test_edge_case_rows_are_scored_deterministically(spark):
    documents = create_edge_case_corpus(spark, "shard", "n_tokens")
    first, second = (
        score_documents(documents, fit_pitman_yor(documents, FAST_SAMPLER)).toArrow()
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert sorted(first["doc_id"].to_pylist()) == [
        *range(len(EDGE_CASE_TEXTS)),
        100,
        101,
    ]


def test_scores_do_not_depend_on_the_partitioning(spark):
    documents = corpus(spark, [generate_markov_text(seed, 200) for seed in range(100)])

    def scores(df):
        return dict(
            score_documents(df, fit_pitman_yor(df, FAST_SAMPLER))
            .select("doc_id", "score")
            .collect()
        )

    assert scores(documents.repartition(7)) == pytest.approx(
        scores(documents.coalesce(1)), rel=1e-12
    )


def test_multi_hop_and_single_hop_shuffles_give_same_scores(spark):
    documents = corpus(
        spark,
        [generate_markov_text(seed, 200) for seed in range(60)] + ["la " * 300] * 40,
    )

    def scores(fan_out, hops):
        model = fit_pitman_yor(
            documents,
            SamplerConfig(burn_in=1, samples=2),
            shard_tokens=3000,
            fan_out=fan_out,
        )
        assert len(model.layout.route.spans) == hops
        return dict(
            score_documents(documents, model).select("doc_id", "score").collect()
        )

    assert scores(fan_out=3, hops=2) == pytest.approx(
        scores(fan_out=256, hops=1), rel=1e-12
    )


def test_vocabulary_is_serialized_only_for_the_two_corpus_passes(spark, monkeypatch):
    serialized = []
    documents = corpus(spark, ["a b a b"])
    monkeypatch.setattr(
        bigrams.Layout,
        "__getstate__",
        lambda layout: serialized.append(layout) or vars(layout),
    )
    score_documents(documents, fit_pitman_yor(documents, FAST_SAMPLER))
    assert len(serialized) == 2


def test_handles_single_document_and_empty_corpus(spark):
    single_doc = corpus(spark, ["a a"])
    assert score_documents(
        single_doc, fit_pitman_yor(single_doc, FAST_SAMPLER)
    ).first()[1:4] == pytest.approx((3, 3, math.log10(1 / 12)))
    empty_model = fit_pitman_yor(corpus(spark, []), FAST_SAMPLER)
    assert score_documents(single_doc, empty_model).first()[1:5] == (3, 0, 0, 0)
    assert score_documents(corpus(spark, []), empty_model).isEmpty()
