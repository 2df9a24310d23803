"""Sharded Kneser-Ney models that are too large for one task. Probabilities match ``KneserNeyModel``.

A model is a table of entries, each an n-gram's discounted probability or a context's backoff weight. The most
frequent entries are sent to every task and cover most characters. Each text chunk looks up the rest with a join.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ridgecast.functions import derive, aliased_columns, over
from ridgecast.llm.arrays import lookup_sorted, reduce_segments
from ridgecast.llm.frames import (
    TextChunks,
    to_list_array,
    map_texts,
    top_k_by_count,
    columns_to_numpy,
    stored,
    unique_column_name,
)
from ridgecast.llm.kneser_ney import (
    OPEN_ALPHABET_SIZE,
    extract_char_ngrams,
    ngrams_to_code_points,
    ngram_keys_by_order,
)
from ridgecast.operators.skew import broadcast_if_small
from ridgecast.session import ship_package, get_task_count

# Computes output columns from the bits per character (one column per language) and each text's ``lettered_sizes``.
EntropyClassifier = Callable[[np.ndarray, np.ndarray], Sequence]
_Entries = tuple[np.ndarray, np.ndarray]

_CHUNKS_SCHEMA = """text_keys array<string>, sizes array<long>, lettered array<long>, bits array<double>,
    open_grams array<int>, open_uses array<int>, open_sizes array<long>, wanted array<long>"""


def _split_by_language(entries: pa.Table, n_languages: int) -> list[_Entries]:
    languages, keys, values = columns_to_numpy(entries, "language", "key", "value")
    sort_order = np.lexsort((keys, languages))
    split_points = np.searchsorted(languages[sort_order], np.arange(1, n_languages))
    return list(
        zip(
            np.split(keys[sort_order], split_points),
            np.split(values[sort_order], split_points),
        )
    )


def _compute_surprisals(
    keys: np.ndarray, *shards: list[_Entries]
) -> Iterator[np.ndarray]:
    """Yield n-gram surprisals in bits for each language, looking up ``ngram_keys_by_order`` keys in all shards."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    for language_shards in zip(*shards):
        values = np.full(len(unique_keys), np.nan)
        for entries in language_shards:
            values = np.fmax(values, lookup_sorted(*entries, unique_keys, np.nan))
        discounted_probs = np.nan_to_num(values, nan=0.0)
        backoff_weights = np.nan_to_num(values, nan=1.0)
        probs = np.full(keys.shape[-1], 1 / OPEN_ALPHABET_SIZE)
        for ngram_indices, context_indices in inverse.reshape(keys.shape):
            probs = (
                probs * backoff_weights[context_indices]
                + discounted_probs[ngram_indices]
            )
        yield -np.log2(probs)


def _count_ngrams_by_order(
    counts: DataFrame, languages: list[str], order: int
) -> DataFrame:
    """Return the n-grams of every ``length`` with their raw count ``uses`` and Kneser-Ney adjusted count ``n``."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = ngram_keys_by_order(
                ngrams_to_code_points(batch["gram"].to_pylist(), order)
            ).reshape(2 * order, len(batch))
            language_ids = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            )
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "keys": to_list_array(keys.T),
                    "n": batch["n"],
                    "uses": batch["n"],
                }
            )

    ship_package(counts.sparkSession)
    all_orders = current_order = counts.mapInArrow(
        add_keys, "language int, keys array<long>, n long, uses long"
    )
    for length in range(order - 1, 0, -1):
        grouped = current_order.groupBy(
            "language", *aliased_columns(keys=f"slice(keys, 1, {2 * length})")
        )
        current_order = grouped.agg(*aliased_columns(n="count(*)", uses="sum(uses)"))
        all_orders = all_orders.unionByName(current_order)
    ngram_columns = aliased_columns(
        length="size(keys) DIV 2",
        gram="element_at(keys, -2)",
        context="element_at(keys, -1)",
    )
    return all_orders.select("language", *ngram_columns, "n", "uses")


class ShardedModels(NamedTuple):
    """Per-language Kneser-Ney models backed by an ``entries`` DataFrame (``language``, ``key``, ``value``).

    ``shipped`` holds the entries sent to every task, as sorted arrays per language. A key is shipped either
    for every language that has it or for none.
    """

    order: int
    entries: DataFrame
    shipped: list[_Entries]
    alphabet_sizes: list[int]

    @classmethod
    def estimate(
        cls, counts: DataFrame, languages: list[str], order: int, max_shipped: int
    ) -> "ShardedModels":
        """Fit the models from one row per distinct ``lang`` and ``gram``, with its count ``n``."""
        ngrams = stored(_count_ngrams_by_order(counts.where("n > 0"), languages, order))
        discount_expr = (
            "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 2)"
        )
        order_stats = broadcast_if_small(
            ngrams.groupBy("language", "length").agg(
                *aliased_columns(discount=discount_expr, size="count(*)")
            )
        )
        context_aggs = aliased_columns(
            total="sum(n)", followers="count(*)", visits="sum(uses)"
        )
        contexts = (
            ngrams.groupBy("language", "length", "context")
            .agg(*context_aggs)
            .join(order_stats, ["language", "length"])
        )
        discounted_probs = ngrams.join(
            contexts, ["language", "length", "context"]
        ).selectExpr(
            "language", "gram AS key", "(n - discount) / total AS value", "uses"
        )
        backoff_weights = contexts.selectExpr(
            "language", "context", "discount * followers / total", "visits"
        )
        entries = stored(
            derive(
                discounted_probs.union(backoff_weights), n=f"sum(uses) {over(['key'])}"
            ).drop("uses")
        )
        shipped = _split_by_language(
            top_k_by_count(entries, "key", max_shipped).drop("n").toArrow(),
            len(languages),
        )
        alphabet_sizes = dict(
            order_stats.where("length = 1").select("language", "size").collect()
        )
        return cls(
            order,
            entries.drop("n"),
            shipped,
            [
                alphabet_sizes.get(language_id, 0)
                for language_id in range(len(languages))
            ],
        )

    def with_columns(
        self,
        df: DataFrame,
        classifier: EntropyClassifier,
        schema: str,
        chunk_bytes: int,
    ) -> DataFrame:
        """Score each row's full ``text`` and add the columns returned by ``classifier``. Reads ``df`` twice."""
        order, shipped = self.order, self.shipped
        fields = list(to_arrow_type(StructType.fromDDL(schema)))

        def compute_partial_scores(text_chunks: TextChunks) -> Iterator[dict]:
            shipped_keys = pd.Index(
                pd.unique(np.concatenate([keys for keys, _ in shipped]))
            )
            for batch, texts in text_chunks:
                ngrams = extract_char_ngrams(texts, order)
                keys = ngram_keys_by_order(ngrams.distinct)
                is_missing_key = (shipped_keys.get_indexer(keys.ravel()) < 0).reshape(
                    keys.shape
                )
                is_pending = is_missing_key.any(axis=(0, 1))
                resolved_bits = (
                    (bits * ~is_pending).take(ngrams.uses)
                    for bits in _compute_surprisals(keys, shipped)
                )
                is_pending_occurrence = is_pending.take(ngrams.uses)
                columns = {
                    "text_keys": batch["text_key"],
                    "sizes": ngrams.sizes,
                    "lettered": ngrams.lettered_sizes(),
                    "bits": np.column_stack(
                        [
                            reduce_segments(np.add, bits, ngrams.sizes)
                            for bits in resolved_bits
                        ]
                    ).ravel(),
                    "open_grams": ngrams.distinct[is_pending].ravel().astype(np.int32),
                    "open_uses": (np.cumsum(is_pending, dtype=np.int32) - 1)[
                        ngrams.uses[is_pending_occurrence]
                    ],
                    "open_sizes": reduce_segments(
                        np.add, is_pending_occurrence, ngrams.sizes
                    ),
                    "wanted": pd.unique(keys[is_missing_key]),
                }
                yield {
                    name: to_list_array(values, np.array([len(values)]))
                    for name, values in columns.items()
                }

        def finalise_scores(chunk: pa.Table, fetched_entries: pa.Table) -> pa.Table:
            names = (
                "sizes",
                "lettered",
                "bits",
                "open_grams",
                "open_uses",
                "open_sizes",
            )
            (
                sizes,
                lettered_sizes,
                resolved_bits,
                pending_ngrams,
                pending_indices,
                pending_sizes,
            ) = (np.asarray(pc.list_flatten(chunk[name])) for name in names)
            surprisals = _compute_surprisals(
                ngram_keys_by_order(pending_ngrams.reshape(-1, order)),
                shipped,
                _split_by_language(fetched_entries, len(shipped)),
            )
            pending_bits = np.column_stack(
                [
                    reduce_segments(np.add, bits.take(pending_indices), pending_sizes)
                    for bits in surprisals
                ]
            )
            outputs = classifier(
                (resolved_bits.reshape(pending_bits.shape) + pending_bits)
                / np.maximum(sizes, 1)[:, None],
                lettered_sizes,
            )
            columns = {
                field.name: pa.array(values, field.type)
                for values, field in zip(outputs, fields, strict=True)
            }
            return pa.table({"text_key": pc.list_flatten(chunk["text_keys"])} | columns)

        text_key = F.sha2(F.expr("coalesce(string(text), '')"), 224)
        texts = df.select(text_key.alias("text_key"), F.col("text").cast("string"))
        chunks = stored(
            derive(
                map_texts(texts, compute_partial_scores, _CHUNKS_SCHEMA, chunk_bytes),
                chunk="monotonically_increasing_id()",
            )
        )
        lookup_keys = chunks.selectExpr("chunk AS sender", "explode(wanted) AS key")
        fetched_entries = lookup_keys.join(
            self.entries.hint("merge"), "key"
        ).repartition(get_task_count(df), "sender")
        grouped_chunks = (
            chunks.drop("wanted")
            .repartition(get_task_count(df), "chunk")
            .groupBy("chunk")
        )
        results = grouped_chunks.cogroup(
            fetched_entries.groupBy("sender")
        ).applyInArrow(finalise_scores, f"text_key string, {schema}")

        join_key, *temp_columns = (
            unique_column_name(df, f"judged_{name}") for name in results.columns
        )
        results = broadcast_if_small(
            results.dropDuplicates(["text_key"]).toDF(join_key, *temp_columns)
        )
        joined = df.join(results, text_key == F.col(join_key), "left")
        return joined.withColumns(
            {field.name: F.col(name) for field, name in zip(fields, temp_columns)}
        ).drop(join_key, *temp_columns)
