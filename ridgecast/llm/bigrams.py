"""Extract the bigrams of a corpus and partition them into evenly sized shards."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ridgecast.functions import aliased_columns
from ridgecast.llm.arrays import sizes_to_offsets, mix64, ranges
from ridgecast.llm.frames import (
    TextChunks,
    map_texts,
    top_k_by_count,
    columns_to_numpy,
    release,
    stored,
)
from ridgecast.llm.parcels import ShuffleRouter, rebatch_arrays
from ridgecast.llm.text import TokenizedTexts, spaced_alphabet
from ridgecast.session import observe_metrics

# Terminates every text and is the context of every first word, so each word's context count equals its token count.
BOUNDARY_TOKEN = -1
TOKENS_PER_BATCH = 1 << 21
SHORT_KEYS = 1 << 19
MIN_SHARDS = 8


def _iter_token_batches(chunks: TextChunks) -> Iterator[list[np.ndarray]]:
    """Yield batches of whole texts as token hashes, token counts per text and document ids."""

    def tokenize_chunks() -> Iterator[tuple[np.ndarray, ...]]:
        for rows, texts in chunks:
            tokenized = TokenizedTexts(texts, spaced_alphabet())
            offsets = sizes_to_offsets(tokenized.counts + 1)
            hashes = np.full(offsets[-1], BOUNDARY_TOKEN)
            hashes[ranges(offsets[:-1], tokenized.counts)] = (
                tokenized.hashes | np.uint64(1 << 63)
            ).view(np.int64)
            yield hashes, tokenized.counts + 1, *columns_to_numpy(rows, "doc_id")

    return rebatch_arrays(tokenize_chunks(), TOKENS_PER_BATCH)


def hash_pairs(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each (context, word) pair."""
    return mix64(contexts.view(np.uint64)) + words.view(np.uint64)


def count_pairs(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the distinct pairs and their total counts, sorted in ascending order for better compression."""
    (context_codes, context_values), (word_codes, word_values) = (
        pd.factorize(x, sort=True) for x in (contexts, words)
    )
    pair_codes = context_codes << 32 | word_codes
    unique_codes, totals = np.unique(pair_codes, return_counts=True)
    if counts is not None:
        repeated_indices = np.flatnonzero(counts > 1)
        np.add.at(
            totals,
            np.searchsorted(unique_codes, pair_codes[repeated_indices]),
            counts[repeated_indices] - 1,
        )
    return [
        context_values[unique_codes >> 32],
        word_values[unique_codes & 0xFFFFFFFF],
        totals,
    ]


@dataclass(frozen=True)
class Layout:
    """The word key encoding and bigram partitioning. It affects data size and shard balance but drops no words.

    The ``frequent`` words, at most ``SHORT_KEYS``, are keyed by rank, which compresses well. All others are keyed
    by their hash, which is negative. Bigrams are partitioned by context. To limit skew, a frequent context is
    salted by the following word into a number of ``parts`` proportional to its count.

    Every closure that captures a layout sends megabytes to all executors again, so only functions that read
    texts should capture it. The others should take just the ``route``.
    """

    n_tokens: int
    shard_tokens: int
    route: ShuffleRouter
    frequent: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, documents: DataFrame, shard_tokens: int, fan_out: int) -> "Layout":
        """Build the layout from exact word counts, so it does not depend on how the documents are partitioned."""

        def count_words(chunks: TextChunks) -> Iterator[dict]:
            for hashes, _, _ in _iter_token_batches(chunks):
                unique_hashes, counts = np.unique(hashes, return_counts=True)
                yield {"word": unique_hashes, "n": counts}

        counts_df = (
            map_texts(documents, count_words, "word long, n long")
            .groupBy("word")
            .agg(*aliased_columns(n="sum(n)"))
        )
        counts_df, observation = observe_metrics(
            counts_df, n_tokens="coalesce(sum(n), 0)"
        )
        repeated_df = stored(counts_df.where("n > 1"))
        n_tokens = observation.get["n_tokens"]
        top_words = top_k_by_count(repeated_df, "word", SHORT_KEYS).toArrow()
        release(repeated_df)
        frequent, frequencies = columns_to_numpy(
            top_words.sort_by([("n", "descending"), ("word", "ascending")]), "word", "n"
        )
        n_shards = max(MIN_SHARDS, -(-n_tokens // shard_tokens))
        parts = np.clip(
            np.ceil(64 * n_shards * (frequencies / max(1, n_tokens))), 1, n_shards
        )
        return cls(
            n_tokens,
            shard_tokens,
            ShuffleRouter(n_shards, fan_out),
            frequent,
            np.append(parts, 1).astype(np.uint64),
        )

    def pairs(
        self, chunks: TextChunks
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of bigrams as context keys, word keys and document ids."""
        index = pd.Index(self.frequent)
        for hashes, sizes, doc_ids in _iter_token_batches(chunks):
            ranks = index.get_indexer(hashes)
            words = np.where(ranks >= 0, ranks, hashes)
            yield np.roll(words, 1), words, np.repeat(doc_ids, sizes)

    def shards(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the shard index of each bigram."""
        salt = (mix64(words.view(np.uint64)) >> np.uint64(32)) * self.parts[
            np.maximum(contexts, -1)
        ] >> np.uint64(32)
        return (self.route.homes(contexts) + salt.view(np.int64)) % self.route.n_shards
