"""Score documents with a distributed Pitman-Yor model by shuffling tokens to the shards that store their bigrams."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridgecast.functions import derive
from ridgecast.llm.arrays import sizes_to_offsets, mix64, reduce_segments
from ridgecast.llm.bigrams import hash_pairs
from ridgecast.llm.frames import TextChunks, deduplicate_by_id, map_texts
from ridgecast.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    ShuffleRouter,
    group_by_shard,
    unpack_columns,
    unpack_and_concat,
)
from ridgecast.llm.pitman_yor import ParentTotals, PitmanYorModel, SamplerConfig
from ridgecast.operators.skew import broadcast_if_small

_TOTALS_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


class _ShardModel:
    """One shard's slice of the model: its bigrams, and word statistics for the tokens routed to it."""

    def __init__(
        self,
        blocks: pa.Table,
        sampler: SamplerConfig,
        parents: list[ParentTotals],
        n_tokens: int,
    ):
        def unpack_kind(kind: str, width: int) -> np.ndarray:
            return unpack_and_concat(
                blocks.filter(pc.field("kind") == kind)["parcel"], width
            )

        singletons, (*repeated, counts, tables) = unpack_kind(
            "lone_pairs", 2
        ), unpack_kind("pairs", 4)
        self._pairs = pd.Index(
            np.append(hash_pairs(*singletons), hash_pairs(*repeated))
        )
        discounted_counts = np.full(
            singletons.shape[1], 1 - sampler.discount
        ), counts - sampler.discount * tables / len(parents)
        self._seated = np.concatenate([*discounted_counts, [0]])

        keys, self._counts, *sample_stats = unpack_kind(
            "words", _packed_column_count(parents)
        )
        self._words = pd.Index(keys)
        self._strength = sampler.strength
        self._unigram = np.log10(
            (self._counts + 1) / (n_tokens + parents[0].n_words + 1)
        )
        self._openness = [
            sampler.strength + sampler.discount * tables for tables in sample_stats[::3]
        ]
        self._chances = [
            parent.weights(customers, tables, sampler)
            / (sampler.strength + parent.customers)
            for parent, customers, tables in zip(
                parents, sample_stats[1::3], sample_stats[2::3]
            )
        ]

    def score(
        self, contexts: np.ndarray, words: np.ndarray, doc_ids: np.ndarray
    ) -> list[np.ndarray]:
        """Return the ``_TOTALS_SCHEMA`` columns for each run of consecutive tokens from the same document."""
        context_idx = self._words.get_indexer(contexts)
        word_idx = self._words.get_indexer(words)
        backoff_mass = sum(
            weights[context_idx] * parent_probs[word_idx]
            for weights, parent_probs in zip(self._openness, self._chances)
        )
        discounted_counts = self._seated[
            self._pairs.get_indexer(hash_pairs(contexts, words))
        ]
        probs = (discounted_counts + backoff_mass / len(self._chances)) / (
            self._strength + self._counts[context_idx]
        )
        starts = np.flatnonzero(np.append(True, doc_ids[1:] != doc_ids[:-1]))
        sizes = np.diff(starts, append=len(doc_ids))
        token_metrics = (
            self._counts[word_idx] > 0,
            self._unigram[word_idx],
            np.log10(probs),
        )
        return [
            doc_ids[starts],
            sizes,
            *(reduce_segments(np.add, values, sizes) for values in token_metrics),
        ]


class _Lanes(NamedTuple):
    """Salting for skewed shards: each shard has one partition, and ``hot`` shards get extra ones with ids in ``bounds``."""

    hot: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, loads: np.ndarray, tokens_per_partition: int) -> "_Lanes":
        n_extra = np.round(loads / tokens_per_partition).astype(np.int64) - 1
        hot = np.flatnonzero(n_extra > 0)
        return cls(hot, len(loads) + sizes_to_offsets(n_extra[hot]))

    def taken_by(self, shards: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return each token's salted partition. Tokens with the same document and shard stay together."""
        partitions = shards.copy()
        hot_idx = pd.Index(self.hot).get_indexer(shards)
        hot_tokens = np.flatnonzero(hot_idx >= 0)
        start = self.bounds[hot_idx[hot_tokens]]
        stop = self.bounds[hot_idx[hot_tokens] + 1]
        salted = start + (
            (mix64(doc_ids[hot_tokens].view(np.uint64)) >> np.uint64(33)).view(np.int64)
            * (stop - start + 1)
            >> 31
        )
        partitions[hot_tokens] = np.where(salted < stop, salted, shards[hot_tokens])
        return partitions

    def copies(self, blocks_df: DataFrame) -> DataFrame:
        """Replicate each shard's blocks to all of its salted partitions."""
        if not len(self.hot):
            return blocks_df
        salt_ranges = pa.table(
            {
                "shard": self.hot.astype(np.int32),
                "low": self.bounds[:-1],
                "high": self.bounds[1:] - 1,
            }
        )
        with_ranges = blocks_df.join(
            broadcast_if_small(blocks_df.sparkSession.createDataFrame(salt_ranges)),
            "shard",
            "left",
        )
        partitions_expr = "if(low IS NULL, array(shard), array_append(sequence(int(low), int(high)), shard))"
        return derive(with_ranges, shard=f"explode({partitions_expr})").select(
            *blocks_df.columns
        )


def _packed_column_count(parents: list[ParentTotals]) -> int:
    return 2 + 3 * len(parents)


def score_documents(documents: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and three metrics.

    ``score`` is the document's log10 probability, with each token's probability averaged over the model's samples.
    ``perplexity`` is the corresponding per-token perplexity. ``unigram_score`` is a baseline log10 probability from
    a unigram model with add-one smoothing. Tokenization and handling of irregular rows follow ``fit_pitman_yor``;
    all out-of-vocabulary words are treated as a single unknown word.

    A single frequent bigram can skew a shard. Hot shards are replicated to several salted partitions, and their
    documents are distributed among them.
    """
    documents = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    layout = model.layout
    sampler = model.sampler
    parents = model.parents
    n_training_tokens = model.layout.n_tokens
    salting = _Lanes.of(
        model.loads * (documents.count() / max(1, model.n_documents)),
        layout.shard_tokens,
    )
    router = layout.route
    salted_router = ShuffleRouter(int(salting.bounds[-1]), layout.route.fan_out)

    def route_tokens(chunks: TextChunks) -> Iterator[dict]:
        for contexts, words, doc_ids in layout.pairs(chunks):
            partitions = salting.taken_by(layout.shards(contexts, words), doc_ids)
            yield salted_router.send(partitions, [contexts, words, doc_ids]).to_pydict()

    def request_word_stats(key: tuple, tokens: pa.Table) -> pa.Table:
        keys = np.sort(pd.unique(unpack_and_concat(tokens["parcel"], 3)[:2].ravel()))
        return router.send(
            router.homes(keys), [keys, np.full(len(keys), key[0].as_py())]
        )

    def look_up_word_stats(word_blocks: pa.Table, requests: pa.Table) -> pa.Table:
        word_stats, (keys, senders) = unpack_and_concat(
            word_blocks["parcel"], _packed_column_count(parents)
        ), unpack_and_concat(requests["parcel"], 2)
        with_unknown = np.pad(word_stats[1:], [(0, 0), (0, 1)])
        return salted_router.send(
            senders, [keys, *with_unknown[:, pd.Index(word_stats[0]).get_indexer(keys)]]
        )

    def score_partition(tokens: pa.Table, model_blocks: pa.Table) -> pa.Table:
        if not len(tokens):
            return tokens
        shard_model = _ShardModel(model_blocks, sampler, parents, n_training_tokens)
        block_scores = (
            shard_model.score(*unpack_columns(block.as_py(), 3))
            for block in tokens["parcel"]
        )
        columns = [np.concatenate(column) for column in zip(*block_scores)]
        return router.send(router.homes(columns[0]), columns)

    def aggregate_scores(partial_scores: pa.Table) -> pa.Table:
        doc_ids, n_tokens, n_known, unigram_scores, scores = unpack_and_concat(
            partial_scores["parcel"], 5
        )
        codes, doc_ids = pd.factorize(doc_ids)
        counts = (
            np.bincount(codes, column).astype(np.int64)
            for column in (n_tokens, n_known)
        )
        sums = (
            np.bincount(codes, column.view(float))
            for column in (unigram_scores, scores)
        )
        return pa.table(
            [doc_ids, *counts, *sums],
            [field.split()[0] for field in _TOTALS_SCHEMA.split(",")],
        )

    tokens = salted_router.delivered(
        map_texts(documents, route_tokens, PACKED_BLOCK_SCHEMA), 3
    )
    requests = router.delivered(
        tokens.applyInArrow(request_word_stats, PACKED_BLOCK_SCHEMA), 2
    )
    responses = (
        group_by_shard(model.words, router.n_shards)
        .cogroup(requests)
        .applyInArrow(look_up_word_stats, PACKED_BLOCK_SCHEMA)
    )
    bigrams = derive(model.lone_pairs, kind="'lone_pairs'").union(
        derive(model.pairs, kind="'pairs'")
    )
    model_blocks = derive(
        salted_router.relayed(responses, _packed_column_count(parents)), kind="'words'"
    ).union(salting.copies(bigrams))
    partial_scores = tokens.cogroup(
        group_by_shard(model_blocks, salted_router.n_shards)
    ).applyInArrow(score_partition, PACKED_BLOCK_SCHEMA)
    totals = router.delivered(partial_scores, 5).applyInArrow(
        aggregate_scores, _TOTALS_SCHEMA
    )
    return derive(totals, perplexity="pow(10, -score / n_tokens)")
