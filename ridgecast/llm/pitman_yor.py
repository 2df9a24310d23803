"""A hierarchical Pitman-Yor bigram language model (Teh, 2006), trained on a full corpus.

In the Chinese restaurant representation, each context word has a restaurant whose customers are the tokens
that follow it. Each table sends one customer to a parent restaurant shared by all contexts, whose base
distribution is uniform over the vocabulary plus one unknown word.

Table counts are sampled with blocked Gibbs sweeps (see ``seating``). Bigram shards resample their table counts
given each context's new-table weight and each word's parent probability; word shards then resample the parent
given the counts that the bigram shards report. The model is stored in distributed DataFrames and never broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.llm.bigrams import Layout, count_pairs
from ridgecast.llm.frames import (
    TextChunks,
    deduplicate_by_id,
    map_texts,
    columns_to_numpy,
    release,
    stored,
)
from ridgecast.llm.parcels import (
    FAN_OUT,
    PACKED_BLOCK_SCHEMA,
    ShuffleRouter,
    group_by_shard,
    pack_columns,
    build_block_table,
    unpack_and_concat,
)
from ridgecast.llm.seating import sample_new_table_weight, sample_table_counts
from ridgecast.session import create_empty_df

_SWEEP_SCHEMA = (
    f"{PACKED_BLOCK_SCHEMA}, sweep long, parent_customers long, parent_tables long"
)
# Sentinel ``parent_tables`` value that distinguishes a word shard's replies to bigram shards from its own state.
_REPLY_MARKER = -1


@dataclass(frozen=True)
class SamplerConfig:
    """The ``discount`` and ``strength`` shared by all restaurants, and the numbers of burn-in and averaged sweeps."""

    discount: float = 0.8
    strength: float = 100.0
    burn_in: int = 4
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.discount < 1
            and self.strength > 0
            and self.burn_in > 0
            and self.samples > 0
        ):
            raise ValueError(
                "The discount must lie between 0 and 1, and the other settings must be positive."
            )

    def random(self, sweep: int, level: int, shard: int = 0) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries after executor loss give the same result."""
        return np.random.default_rng([self.seed, sweep, level, shard])


class ParentTotals(NamedTuple):
    """Totals for the parent restaurant after one sweep."""

    customers: int
    tables: int
    n_words: int

    def weights(
        self, customers: np.ndarray, tables: np.ndarray, config: SamplerConfig
    ) -> np.ndarray:
        """Return each word's predictive probability given its counts, scaled by ``strength + self.customers``."""
        base_weight = (config.strength + config.discount * self.tables) / (
            self.n_words + 1
        )
        return customers - config.discount * tables + base_weight


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted Pitman-Yor bigram model.

    ``lone_pairs`` holds one packed block per shard with the context and word of each singleton bigram. ``pairs``
    holds the repeated bigrams, with their counts and their table counts summed over the samples. ``words`` holds
    one packed block per word shard: word, count, then for each sample the word's table count as a context and
    its customer and table counts in the parent. ``loads`` holds the number of training tokens per shard.
    """

    sampler: SamplerConfig
    layout: Layout
    parents: list[ParentTotals]
    n_documents: int
    loads: np.ndarray
    lone_pairs: DataFrame
    pairs: DataFrame
    words: DataFrame


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys, followed by the per-key sums of each value column."""
    codes, unique_keys = pd.factorize(keys, sort=True)
    return [
        unique_keys,
        *(
            np.bincount(codes, column, len(unique_keys)).astype(np.int64)
            for column in values
        ),
    ]


def _sum_by_context_and_word(
    contexts: np.ndarray, words: np.ndarray, *values: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct words in the bigrams, followed by each value column summed by context and by word."""
    zeros = np.zeros(len(words), np.int8)
    padded_columns = (
        np.concatenate(parts)
        for column in values
        for parts in ((column, zeros), (zeros, column))
    )
    return _sum_by_key(np.concatenate([contexts, words]), *padded_columns)


def _count_pairs(documents: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per shard: packed singleton bigrams, ``repeated`` bigrams with counts, and the token ``load``."""

    def count_chunks(chunks: TextChunks) -> Iterator[dict]:
        for contexts, words, _ in layout.pairs(chunks):
            pair_counts = count_pairs(contexts, words)
            yield layout.route.send(
                layout.shards(*pair_counts[:2]), pair_counts
            ).to_pydict()

    def merge_counts(key: tuple, partial_counts: pa.Table) -> pa.Table:
        pair_counts = np.stack(
            count_pairs(*unpack_and_concat(partial_counts["parcel"], 3))
        )
        shard_table = build_block_table(
            [key[0].as_py()],
            [pack_columns(pair_counts[:2, pair_counts[2] == 1])],
            load=pair_counts[2].sum(),
        )
        return shard_table.append_column(
            "repeated", [[pack_columns(pair_counts[:, pair_counts[2] > 1])]]
        )

    grouped_counts = layout.route.delivered(
        map_texts(documents, count_chunks, PACKED_BLOCK_SCHEMA), 3
    )
    return grouped_counts.applyInArrow(
        merge_counts, f"{PACKED_BLOCK_SCHEMA}, load long, repeated binary"
    )


def _count_words(pairs_df: DataFrame, router: ShuffleRouter) -> DataFrame:
    """Return each word shard's words, their counts, and the numbers of singleton bigrams they start and end.

    Singleton bigrams always have exactly one table, so the sweeps can skip them.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_row in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            singletons = np.pad(
                unpack_and_concat(shard_row["parcel"], 2),
                [(0, 1), (0, 0)],
                constant_values=1,
            )
            contexts, words, counts = np.hstack(
                [singletons, unpack_and_concat(shard_row["repeated"], 3)]
            )
            keys, _, *sums = _sum_by_context_and_word(
                contexts, words, counts, counts == 1
            )
            yield from router.send(router.homes(keys), [keys, *sums]).to_batches()

    def merge_counts(key: tuple, partial_counts: pa.Table) -> pa.Table:
        columns = _sum_by_key(*unpack_and_concat(partial_counts["parcel"], 4))
        return build_block_table(
            [key[0].as_py()], [pack_columns(columns)], n_words=len(columns[0])
        )

    partial_counts_df = pairs_df.select("parcel", "repeated").mapInArrow(
        emit_partial_counts, PACKED_BLOCK_SCHEMA
    )
    return router.delivered(partial_counts_df, 4).applyInArrow(
        merge_counts, f"{PACKED_BLOCK_SCHEMA}, n_words long"
    )


def _sample_pair_tables(
    pair_counts: np.ndarray,
    replies: pa.Table,
    shard: int,
    sweep: int,
    config: SamplerConfig,
) -> np.ndarray:
    """Sample table counts for a shard's repeated bigrams. The first sweep initialises them from a power law."""
    contexts, words, counts = pair_counts
    if sweep == 0:
        return np.ceil(counts**config.discount).astype(np.int64)
    keys, context_weights, parent_probs = unpack_and_concat(
        replies.filter(pc.field("sweep") == sweep - 1)["parcel"], 3
    )
    index = pd.Index(keys)
    new_table_weights = (
        context_weights.view(float)[index.get_indexer(contexts)]
        * parent_probs.view(float)[index.get_indexer(words)]
    )
    return sample_table_counts(
        counts, new_table_weights, config.discount, config.random(sweep, 2, shard)
    )


def _run_gibbs_sweep(
    repeated_pairs_df: DataFrame,
    words_df: DataFrame,
    replies_df: DataFrame,
    parent: ParentTotals,
    sweep: int,
    router: ShuffleRouter,
    config: SamplerConfig,
) -> DataFrame:
    """Resample the contexts, then the parent. Return each word shard's state and the replies for the next sweep."""
    prior = config.discount, config.strength
    parent_new_table_weight = sample_new_table_weight(
        np.array(parent.tables), *prior, config.random(sweep, 0)
    ) / (parent.n_words + 1)

    def resample_contexts(
        key: tuple, pair_blocks: pa.Table, replies: pa.Table
    ) -> pa.Table:
        pair_counts = unpack_and_concat(pair_blocks["parcel"], 3)
        shard = key[0].as_py()
        keys, *tables = _sum_by_context_and_word(
            *pair_counts[:2],
            _sample_pair_tables(pair_counts, replies, shard, sweep, config),
        )
        return router.send(
            router.homes(keys), [keys, *tables, np.full(len(keys), shard)]
        )

    def resample_parent(
        key: tuple, word_blocks: pa.Table, partial_counts: pa.Table
    ) -> pa.Table:
        keys, _, context_tables, customers = unpack_and_concat(word_blocks["parcel"], 4)
        reported_keys, tables_as_context, tables_as_word, source_shards = (
            unpack_and_concat(partial_counts["parcel"], 4)
        )
        indices = np.searchsorted(keys, reported_keys)
        rng = config.random(sweep, 1, key[0].as_py())
        np.add.at(context_tables, indices, tables_as_context)
        np.add.at(customers, indices, tables_as_word)
        tables = sample_table_counts(
            customers, np.full(len(keys), parent_new_table_weight), config.discount, rng
        )
        context_weights = sample_new_table_weight(context_tables, *prior, rng)
        parent_probs = rng.gamma(parent.weights(customers, tables, config)) / (
            config.strength + parent.customers
        )
        # Rounding to float32 zeroes about half of the bytes, which then take no space in the packed blocks.
        reply_columns = [
            reported_keys,
            *(
                draws[indices].astype(np.float32).astype(float)
                for draws in (context_weights, parent_probs)
            ),
        ]
        state = build_block_table(
            [key[0].as_py()],
            [pack_columns([context_tables, customers, tables])],
            sweep=sweep,
            parent_customers=customers.sum(),
            parent_tables=tables.sum(),
        )
        replies = router.send(
            source_shards,
            reply_columns,
            sweep=sweep,
            parent_customers=0,
            parent_tables=_REPLY_MARKER,
        )
        return pa.concat_tables([state, replies])

    n_shards = router.n_shards
    partial_counts_df = (
        group_by_shard(repeated_pairs_df, n_shards)
        .cogroup(group_by_shard(replies_df, n_shards))
        .applyInArrow(resample_contexts, PACKED_BLOCK_SCHEMA)
    )
    return (
        group_by_shard(words_df, n_shards)
        .cogroup(router.delivered(partial_counts_df, 4))
        .applyInArrow(resample_parent, _SWEEP_SCHEMA)
    )


def fit_pitman_yor(
    documents: DataFrame,
    config: SamplerConfig = SamplerConfig(),
    shard_tokens: int = 1 << 21,
    fan_out: int = FAN_OUT,
) -> PitmanYorModel:
    """Fit the model on all tokens in ``documents`` (``doc_id``, ``text``), without pruning words or bigrams.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended, so a null or
    empty text is one token. IDs must be integers; rows with a null ID are dropped and the rest are deduplicated
    by ID. Each task holds about ``shard_tokens`` tokens. For given settings the model is deterministic,
    regardless of the input order, the partitioning and the ``fan_out`` of the ``ShuffleRouter``.
    """
    documents = deduplicate_by_id(
        documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    )
    layout = Layout.of(documents, shard_tokens, fan_out)
    router = layout.route
    pairs_df = stored(_count_pairs(documents, layout))
    repeated_pairs_df = stored(pairs_df.selectExpr("shard", "repeated AS parcel"))
    words_df = stored(_count_words(pairs_df, router))

    n_words = words_df.agg(F.sum("n_words")).first()[0] or 0
    parent_totals = [ParentTotals(layout.n_tokens, n_words, n_words)]
    sweep_dfs = [stored(create_empty_df(documents.sparkSession, _SWEEP_SCHEMA))]
    is_reply = F.col("parent_tables") == _REPLY_MARKER
    retained_sweeps = range(config.burn_in, config.burn_in + config.samples)

    def get_replies(sweep: int, previous_sweep_df: DataFrame) -> DataFrame:
        return router.relayed(previous_sweep_df.where(is_reply), 3).withColumn(
            "sweep", F.lit(sweep - 1)
        )

    for sweep in range(retained_sweeps.stop):
        sweep_df = stored(
            _run_gibbs_sweep(
                repeated_pairs_df,
                words_df,
                get_replies(sweep, sweep_dfs[-1]),
                parent_totals[-1],
                sweep,
                router,
                config,
            )
        )
        customers, tables = (
            sweep_df.where(~is_reply)
            .groupBy()
            .sum("parent_customers", "parent_tables")
            .first()
        )
        parent_totals.append(ParentTotals(customers or 0, tables or 0, n_words))
        release(*sweep_dfs[: -config.samples])
        sweep_dfs = [*sweep_dfs[-config.samples :], sweep_df]

    def sum_table_counts(
        key: tuple, pair_blocks: pa.Table, replies: pa.Table
    ) -> pa.Table:
        """Sum table counts over the retained sweeps. Recomputing them from their seeds is cheaper than storing them."""
        pair_counts = unpack_and_concat(pair_blocks["parcel"], 3)
        tables = sum(
            _sample_pair_tables(pair_counts, replies, key[0].as_py(), sweep, config)
            for sweep in retained_sweeps
        )
        return build_block_table(
            [key[0].as_py()], [pack_columns([*pair_counts, tables])]
        )

    def concat_word_samples(
        key: tuple, word_blocks: pa.Table, states: pa.Table
    ) -> pa.Table:
        samples = np.split(
            unpack_and_concat(states.sort_by("sweep")["parcel"], 3),
            len(retained_sweeps),
            axis=1,
        )
        return build_block_table(
            [key[0].as_py()],
            [
                pack_columns(
                    np.concatenate(
                        [unpack_and_concat(word_blocks["parcel"], 4)[:2], *samples]
                    )
                )
            ],
        )

    def merge_samples(
        counts_df: DataFrame, samples_df: DataFrame, merge_fn
    ) -> DataFrame:
        cogrouped = group_by_shard(
            counts_df.select("shard", "parcel"), router.n_shards
        ).cogroup(group_by_shard(samples_df, router.n_shards))
        return stored(cogrouped.applyInArrow(merge_fn, PACKED_BLOCK_SCHEMA))

    model = PitmanYorModel(
        config,
        layout,
        parent_totals[-config.samples :],
        documents.count(),
        np.bincount(
            *columns_to_numpy(
                pairs_df.select("shard", "load").toArrow(), "shard", "load"
            ),
            router.n_shards,
        ),
        pairs_df.select("shard", "parcel"),
        merge_samples(
            repeated_pairs_df,
            reduce(DataFrame.union, map(get_replies, retained_sweeps, sweep_dfs)),
            sum_table_counts,
        ),
        merge_samples(
            words_df,
            reduce(DataFrame.union, sweep_dfs[1:]).where(~is_reply),
            concat_word_samples,
        ),
    )
    release(repeated_pairs_df, words_df, *sweep_dfs)
    return model
