"""Language identification using character language models, with calibrated rejection."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridgecast.functions import aliased_columns
from ridgecast.llm.arrays import reduce_segments
from ridgecast.llm.frames import (
    TextChunks,
    map_texts,
    columns_to_numpy,
    stored,
    with_text_columns,
)
from ridgecast.llm.kneser_ney import (
    KneserNeyModel,
    extract_char_ngrams,
    ngrams_to_code_points,
)
from ridgecast.llm.sharded_kneser_ney import EntropyClassifier, ShardedModels

UNDETERMINED = "und"
CALIBRATION_FOLDS = 16
# Text length at which sampling noise and topic contribute equally to the variance of the cross-entropy.
NOISY_LENGTH = 200
_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class WholeModels:
    """Unsharded models that are small enough to send to every task."""

    order: int
    models: list[KneserNeyModel]

    @classmethod
    def estimate(
        cls, counts: pa.Table, languages: list[str], order: int
    ) -> "WholeModels":
        """Estimate one model per language from distinct (``lang``, ``gram``) rows and their count ``n``."""
        counts_by_lang = (
            counts.filter(pc.field("lang") == language) for language in languages
        )
        return cls(
            order,
            [
                KneserNeyModel(
                    ngrams_to_code_points(lang_counts["gram"].to_pylist(), order),
                    *columns_to_numpy(lang_counts, "n"),
                )
                for lang_counts in counts_by_lang
            ],
        )

    @property
    def alphabet_sizes(self) -> list[int]:
        return [model.alphabet_size for model in self.models]

    def with_columns(
        self,
        df: DataFrame,
        classifier: EntropyClassifier,
        schema: str,
        chunk_bytes: int,
    ) -> DataFrame:
        """Add the columns that ``classifier`` derives from the cross-entropies of each row's full ``text``."""

        def score_texts(texts: list[str]) -> Sequence:
            ngrams = extract_char_ngrams(texts, self.order)
            surprisals_by_model = (
                model.surprisal(ngrams.distinct).take(ngrams.uses)
                for model in self.models
            )
            total_bits = np.column_stack(
                [
                    reduce_segments(np.add, surprisals, ngrams.sizes)
                    for surprisals in surprisals_by_model
                ]
            )
            return classifier(
                total_bits / np.maximum(ngrams.sizes, 1)[:, None],
                ngrams.lettered_sizes(),
            )

        return with_text_columns(df, score_texts, schema, chunk_bytes)


@dataclass(frozen=True)
class Calibration:
    """The distribution, on held-out texts, of cross-entropy in excess of the language's mean (``usual``)."""

    usual: np.ndarray
    excesses: np.ndarray
    at_least: np.ndarray

    @staticmethod
    def _excess(
        mean_entropies: np.ndarray, entropies: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        return (entropies - mean_entropies) * np.sqrt(sizes / (sizes + NOISY_LENGTH))

    @classmethod
    def from_histogram(cls, histogram: pa.Table, n_languages: int) -> "Calibration":
        """Calibrate from a histogram. A language with no held-out texts gets an infinite mean and always passes this test."""
        lang_indices, entropies, sizes, counts = columns_to_numpy(
            histogram, "best", "entropy", "size", "count"
        )
        lang_counts = np.bincount(lang_indices, counts, n_languages)
        mean_entropies = np.where(
            lang_counts > 0,
            np.bincount(lang_indices, counts * entropies, n_languages)
            / np.maximum(lang_counts, 1),
            np.inf,
        )
        excesses = cls._excess(mean_entropies[lang_indices], entropies, sizes)
        sort_order = np.argsort(excesses)
        return cls(
            mean_entropies,
            excesses[sort_order],
            np.append(np.cumsum(counts[sort_order][::-1])[::-1], 0),
        )

    def p_values(
        self, lang_indices: np.ndarray, entropies: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return conformal p-values: the fraction of texts, including the tested one, that are at least as extreme."""
        excesses = self._excess(
            self.usual[lang_indices], entropies, np.maximum(sizes, 1)
        )
        return (1 + self.at_least[np.searchsorted(self.excesses, excesses)]) / (
            1 + self.at_least[0]
        )


@dataclass(frozen=True)
class LanguageModels:
    """One model per language, sorted by language name."""

    languages: list[str]
    models: WholeModels | ShardedModels
    calibration: Calibration


def _predict_languages(
    languages: list[str],
    alphabet_sizes: list[int],
    calibration: Calibration,
    false_rejects: float,
    entropies: np.ndarray,
    sizes: np.ndarray,
) -> list[np.ndarray]:
    """Compute the output columns of ``identify_languages``."""
    lang_indices = entropies.argmin(axis=1)
    min_entropies = entropies.min(axis=1)
    has_letters = sizes > 0
    # Neighbouring characters are strongly correlated, so scale the evidence by the square root of the length.
    confidence = 1 / np.exp2(
        (min_entropies[:, None] - entropies) * np.sqrt(sizes)[:, None]
    ).sum(axis=1)
    p_values = calibration.p_values(lang_indices, min_entropies, sizes) * has_letters
    uniform_entropies = np.log2(np.maximum(1, alphabet_sizes))
    return [
        np.where(has_letters, np.array(languages, object)[lang_indices], UNDETERMINED),
        confidence * has_letters * (uniform_entropies[lang_indices] > 0),
        np.ma.masked_array(min_entropies, ~has_letters),
        p_values,
        (p_values <= false_rejects)
        | (min_entropies >= uniform_entropies[lang_indices]),
    ]


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count n-grams by ``lang`` and ``gram``: ``n`` over all rows, and ``n_fitted`` excluding the calibration fold."""

    def count_partition(text_chunks: TextChunks) -> Iterator[dict]:
        for batch, texts in text_chunks:
            ngrams = extract_char_ngrams(texts, order)
            labels = pc.dictionary_encode(batch["lang"])
            ngram_strings = (
                np.ascontiguousarray(ngrams.distinct, "<u4").view(f"<U{order}").ravel()
            )
            group_ids = 2 * np.asarray(labels.indices) + np.asarray(batch["calibrates"])
            occurrence_group_ids = np.repeat(group_ids, ngrams.sizes)
            for group_id in np.unique(group_ids):
                counts = np.bincount(ngrams.uses[occurrence_group_ids == group_id])
                nonzero_indices = np.flatnonzero(counts)
                yield {
                    "lang": pa.repeat(
                        labels.dictionary[group_id // 2], len(nonzero_indices)
                    ),
                    "gram": ngram_strings[nonzero_indices],
                    "n": counts[nonzero_indices],
                    "n_fitted": counts[nonzero_indices] * (group_id % 2 == 0),
                }

    partial_counts = map_texts(
        labelled,
        count_partition,
        "lang string, gram string, n long, n_fitted long",
        _CHUNK_BYTES,
    )
    return partial_counts.groupBy("lang", "gram").agg(
        *aliased_columns(n="sum(n)", n_fitted="sum(n_fitted)")
    )


def fit_languages(
    documents: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModels:
    """Fit one model per language from the character n-grams of the full text of every row that has a ``lang``.

    No n-grams are pruned. ``max_grams`` limits how many are sent to every task and does not affect the
    result: larger models are estimated and stored in Spark. Rejection is calibrated on the distinct texts
    in a held-out sixteenth of the rows, using models fitted without those rows. If the labelled texts contain
    no letters, every text will be predicted as ``und``.
    """
    # Include the id in the hash so that heavily duplicated texts have the same weight in the calibration and final models.
    is_holdout_expr = (
        f"pmod(xxhash64(doc_id, text), {CALIBRATION_FOLDS}) = 0 AS calibrates"
    )
    labelled = documents.selectExpr(
        is_holdout_expr, "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    ngram_counts = stored(_count_ngrams(labelled, order))
    vocab_sizes = dict(ngram_counts.groupBy("lang").count().collect())
    languages = sorted(vocab_sizes) or [UNDETERMINED]

    def estimate_models(count_column: str) -> WholeModels | ShardedModels:
        counts = ngram_counts.selectExpr("lang", "gram", f"{count_column} AS n")
        if sum(vocab_sizes.values()) <= max_grams:
            return WholeModels.estimate(counts.toArrow(), languages, order)
        return ShardedModels.estimate(counts, languages, order, max_grams)

    def select_best_language(
        entropies: np.ndarray, sizes: np.ndarray
    ) -> list[np.ndarray]:
        return [entropies.argmin(axis=1), entropies.min(axis=1), sizes]

    calibration_models = estimate_models("n_fitted")
    holdout = labelled.filter("calibrates")
    scored = calibration_models.with_columns(
        holdout, select_best_language, "best long, bits double, n long", _CHUNK_BYTES
    )
    bin_columns = aliased_columns(
        text_key="xxhash64(text)",
        entropy="ceil(bits * 64) / 64D",
        size="pow(2, round(log2(n)))",
    )
    distinct_texts = scored.filter("n > 0").select("best", *bin_columns).distinct()
    histogram = distinct_texts.groupBy("best", "entropy", "size").count().toArrow()
    calibration = Calibration.from_histogram(histogram, len(languages))
    return LanguageModels(languages, estimate_models("n"), calibration)


def identify_languages(
    documents: DataFrame, models: LanguageModels, false_rejects: float = 0.002
) -> DataFrame:
    """Classify each row using only its full text, and add these columns:

    * ``lang_pred``: the language with the lowest ``cross_entropy`` in bits per character, with ties broken
      by name; ``und``, with a null cross-entropy, if the text is null or has no letters;
    * ``score``: the confidence in that language relative to the other trained languages, 0 for ``und``;
    * ``p_value``: the fraction of in-distribution texts that fit their language as poorly or worse;
    * ``rejected``: the p-value is at most ``false_rejects``, or the model is no better than a uniform
      distribution over its alphabet. This rejects texts in unknown languages, ``und``, and about a
      ``false_rejects`` fraction of in-distribution texts.
    """
    schema = "lang_pred string, score double, cross_entropy double, p_value double, rejected boolean"
    classifier = partial(
        _predict_languages,
        models.languages,
        models.models.alphabet_sizes,
        models.calibration,
        false_rejects,
    )
    return models.models.with_columns(documents, classifier, schema, _CHUNK_BYTES)
