"""Toxic spans and document scores from a linear-chain conditional random field."""

from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.llm.arrays import (
    mix64,
    sizes_to_segment_ids,
    ranges,
    reduce_segments,
    sigmoid,
)
from ridgecast.llm.crf import FEATURE_BITS, ChainTagger
from ridgecast.llm.frames import (
    TextChunks,
    sample_labelled_documents,
    to_list_array,
    map_texts,
    list_column_to_matrix,
    columns_to_numpy,
    with_text_columns,
)
from ridgecast.llm.lbfgs import minimise
from ridgecast.llm.text import TokenizedTexts, folded_alphabet
from ridgecast.llm.toxic_cues import (
    SPANS_SCHEMA,
    STEM_LENGTHS,
    label_spans,
    hash_word_forms,
)
from ridgecast.session import checkpoint

PASSAGE_WORDS = 16
# Marginals below this are not summed; otherwise a long clean text would accumulate a high score.
NEGLIGIBLE_THRESHOLD = 0.1
# Weights for ``_summarise_marginals``. Before calibration, the score depends only on the maximum marginal.
_DEFAULT_CALIBRATION = np.array([-5.0, 10.0, 0.0, 0.0])
# Each task emits its own hardest passages, so more tasks would only add work on a bounded sample.
_SAMPLE_TASKS = 12
# A passage's ``ease`` is -log(max error), rounded to one decimal. This value corresponds to an error of 0.5.
_MISTAKE_EASE_THRESHOLD = 0.7
_FORMS_PER_WORD = 1 + len(STEM_LENGTHS)


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    return hash_word_forms(words) & (1 << FEATURE_BITS) - 1


def _summarise_marginals(marginals: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, max marginal, and log1p of the expected toxic word count and percentage."""
    expected_count = reduce_segments(
        np.add, marginals * (marginals >= NEGLIGIBLE_THRESHOLD), word_counts
    )
    max_marginal = reduce_segments(np.maximum, marginals, word_counts)
    percentage = 100 * expected_count / np.maximum(word_counts, 1)
    return np.column_stack(
        [
            np.ones(len(word_counts)),
            max_marginal,
            np.log1p(expected_count),
            np.log1p(percentage),
        ]
    )


class ToxicityModel:
    """Tags toxic words and scores each text from a weighted summary of the word marginals.

    A word is a run of letters and digits. Its features are the word itself and its stems.
    """

    def __init__(self, tagger: ChainTagger, weights: np.ndarray = _DEFAULT_CALIBRATION):
        self.tagger, self.weights = tagger, weights

    def __reduce__(self):
        return type(self), (self.tagger, self.weights)

    @cached_property
    def _table(self) -> np.ndarray:
        return self.tagger.weight_table()

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each word is toxic."""
        return self.tagger.marginals(self._table, _hash_features(words), words.counts)

    def judge(self, texts: list[str]) -> list:
        """Return each text's score and its spans of consecutive words with a marginal of at least 0.5."""
        words = TokenizedTexts(texts, folded_alphabet())
        marginals = self.marginals(words)
        scores = sigmoid(
            (_summarise_marginals(marginals, words.counts) * self.weights).sum(axis=1)
        ) * (words.counts > 0)

        toxic_indices = np.flatnonzero(marginals >= 0.5)
        text_ids = sizes_to_segment_ids(words.counts)
        # Adding the text index prevents a span from crossing a text boundary.
        is_boundary = (
            np.diff(toxic_indices + text_ids[toxic_indices], prepend=-2, append=-2) != 1
        )
        first_words = toxic_indices[is_boundary[:-1]]
        last_words = toxic_indices[is_boundary[1:]]
        offsets = words.offsets()
        spans = pa.StructArray.from_arrays(
            [offsets[first_words], offsets[last_words] + words.lengths[last_words]],
            ["start", "end"],
        )
        return [
            scores,
            to_list_array(
                spans, np.bincount(text_ids[first_words], minlength=len(texts))
            ),
        ]


def _tags(words: TokenizedTexts, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that overlap a span in their text."""
    text_offsets = np.asarray(pc.list_parent_indices(spans)) << 32
    span_starts, span_ends = (
        np.sort(text_offsets + np.asarray(spans.flatten().field(name)))
        for name in ("start", "end")
    )
    word_starts = (sizes_to_segment_ids(words.counts) << 32) + words.offsets()
    return np.searchsorted(span_starts, word_starts + words.lengths) > np.searchsorted(
        span_ends, word_starts, side="right"
    )


def _mine_hard_passages(
    examples: DataFrame, model: ToxicityModel, seen_keys: np.ndarray, limit: int
) -> pa.Table:
    """Return the ``limit`` distinct passages with the largest tagging errors, excluding ``seen_keys``."""

    def extract_candidates(chunks: TextChunks) -> Iterator[dict]:
        top_k = np.empty(0, [("ease", float), ("key", np.int64)])
        for rows, texts in chunks:
            words = TokenizedTexts(texts, folded_alphabet())
            tags = _tags(words, rows["spans"])
            positions = ranges(0, words.counts) % PASSAGE_WORDS
            sizes = np.diff(np.flatnonzero(positions == 0), append=len(positions))
            passages = np.empty(len(sizes), top_k.dtype)
            passages["key"] = reduce_segments(
                np.add,
                mix64(words.hashes + (2 * positions + tags).view(np.uint64)),
                sizes,
            )
            errors = reduce_segments(
                np.maximum, np.abs(model.marginals(words) - tags), sizes
            )
            passages["ease"] = -np.log(errors + 1e-30).round(1)
            # A passage outside this task's running top-k cannot be in the global top-k.
            is_candidate = ~np.isin(passages["key"], seen_keys)
            if len(top_k) == limit:
                ease, key = top_k[-1]
                is_candidate &= (passages["ease"] < ease) | (
                    passages["ease"] == ease
                ) & (passages["key"] < key)
            merged = np.append(top_k, passages[is_candidate])
            merged = merged[np.lexsort((merged["key"], merged["ease"]))]
            top_k = merged[
                np.sort(np.unique(merged["key"], return_index=True)[1])[:limit]
            ]
            word_mask = np.repeat(is_candidate, sizes)
            yield {
                "key": passages["key"][is_candidate],
                "ease": passages["ease"][is_candidate],
                "features": to_list_array(
                    _hash_features(words)[:, word_mask].T.ravel(),
                    sizes[is_candidate] * _FORMS_PER_WORD,
                ),
                "tags": to_list_array(tags[word_mask], sizes[is_candidate]),
            }

    passages = map_texts(
        examples,
        extract_candidates,
        "key long, ease double, features array<int>, tags array<boolean>",
    )
    deduplicated = passages.groupBy("key").agg(
        F.min(F.struct("ease", "features", "tags")).alias("hardest")
    )
    candidates = deduplicated.select("key", "hardest.*").coalesce(_SAMPLE_TASKS // 2)
    return candidates.orderBy("ease", "key").limit(limit).toArrow()


def fit_on_spans(
    examples: DataFrame, min_sweeps: int = 3, passages_per_sweep: int = 3000
) -> ToxicityModel:
    """Train on rows of ``text`` and ``spans`` (toxic code point ranges; null means no spans).

    Uses hard example mining: each sweep tags all texts on the executors and adds the passages with the largest
    errors to the training set. Only those passages are collected to the driver. After ``min_sweeps``, training
    continues while any passage outside the training set has a mistagged word, so no example is ignored.
    """
    examples = examples.select(
        "text", F.coalesce("spans", F.array()).cast(SPANS_SCHEMA).alias("spans")
    )
    model = ToxicityModel(ChainTagger.untrained())
    mined_tables = []
    for sweep in count():
        seen_keys = np.concatenate(
            [
                np.empty(0, np.int64),
                *(np.asarray(table["key"]) for table in mined_tables),
            ]
        )
        mined_tables.append(
            _mine_hard_passages(examples, model, seen_keys, passages_per_sweep)
        )
        (ease,) = columns_to_numpy(mined_tables[-1], "ease")
        if not len(ease) or (
            sweep >= min_sweeps and ease.min() > _MISTAKE_EASE_THRESHOLD
        ):
            break
        passages = pa.concat_tables(mined_tables)
        features, tags = (
            np.asarray(pc.list_flatten(passages[name])) for name in ("features", "tags")
        )
        sizes = np.asarray(pc.list_value_length(passages["tags"]))
        model = ToxicityModel(
            model.tagger.refit(features.reshape(-1, _FORMS_PER_WORD).T, tags, sizes)
        )
    return model


def _calibrate_model(
    model: ToxicityModel, examples: DataFrame, l2: float = 0.1
) -> ToxicityModel:
    """Calibrate document scores with logistic regression on a bounded sample of ``text`` and ``label``.

    If a toxic word also has harmless uses, calibration learns that one occurrence in a long text is weak evidence.
    Each example is weighted by 1 / ``members``, so a cluster of near-duplicates counts as one text.
    """

    def summarise(texts: list[str]) -> list[pa.Array]:
        words = TokenizedTexts(texts, folded_alphabet())
        return [
            to_list_array(_summarise_marginals(model.marginals(words), words.counts))
        ]

    summarised = with_text_columns(examples, summarise, "summaries array<double>")
    table = summarised.select("summaries", "label", "members").toArrow()
    summaries, (labels, cluster_sizes) = list_column_to_matrix(
        table, "summaries", len(_DEFAULT_CALIBRATION)
    ), columns_to_numpy(table, "label", "members")

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = summaries @ weights
        delta = weights - _DEFAULT_CALIBRATION
        log_loss = np.sum((np.logaddexp(0, logits) - labels * logits) / cluster_sizes)
        return (
            log_loss + l2 / 2 * delta @ delta,
            ((sigmoid(logits) - labels) / cluster_sizes) @ summaries + l2 * delta,
        )

    return (
        ToxicityModel(model.tagger, minimise(loss_and_gradient, _DEFAULT_CALIBRATION))
        if 0 < labels.sum() < len(labels)
        else model
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train from document-level ``labels`` (``doc_id``, ``label``: 1 toxic, 0 clean).

    Samples at most ``max_examples`` labelled documents by a hash of the id and drops exact duplicates.
    ``toxic_cues`` derives the word labels. A cluster of near-duplicates counts once in that step and in calibration.
    Null labels are ignored. Without any toxic example, the model predicts nothing as toxic.
    """
    sample = sample_labelled_documents(documents, labels, max_examples).select(
        "text", "label"
    )
    sample = checkpoint(sample.distinct().repartition(_SAMPLE_TASKS, "text"))
    examples = checkpoint(label_spans(sample))
    return _calibrate_model(fit_on_spans(examples), examples)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Tag the full text of each row and add these columns:

    * ``score``: the probability that the text is toxic, based on the maximum and sum of its word marginals;
    * ``spans``: the ``start`` and exclusive ``end``, in code points, of each run of toxic words;
    * ``predicted``: 1 if the score is at least ``threshold``.

    A text that is null or contains no words gets a score of 0 and no spans.
    """
    scored = with_text_columns(
        documents, model.judge, f"score double, spans {SPANS_SCHEMA}"
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
