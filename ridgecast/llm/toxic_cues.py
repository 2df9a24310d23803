"""Derive token labels from document labels by finding cues: word forms (words and stems) that indicate toxicity."""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns
from ridgecast.llm.arrays import sizes_to_segment_ids, reduce_segments, sort_segments
from ridgecast.llm.frames import (
    TextChunks,
    to_list_array,
    map_texts,
    columns_to_numpy,
    stored,
    with_text_columns,
)
from ridgecast.llm.parcels import rebatch_arrays
from ridgecast.llm.parity_join import find_near_duplicate_groups
from ridgecast.llm.text import TokenizedTexts, folded_alphabet
from ridgecast.operators.skew import broadcast_if_small

STEM_LENGTHS = range(3, 9)
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
# Number of cue occurrences that fully covers a text. Also caps each form's count within one text.
MAX_USES_PER_TEXT = 2
# A cue's gain, net of its occurrences in clean texts, must exceed what a single text can contribute.
MIN_GAIN = MAX_USES_PER_TEXT + 1
SIGNIFICANCE_LEVEL = 1e-7


def hash_word_forms(words: TokenizedTexts) -> np.ndarray:
    """Return one row of full-word hashes and one row per stem length, with 0 where a word has no such stem."""
    return np.stack([words.hashes, *map(words.stems, STEM_LENGTHS)]).view(np.int64)


def _extract_form_occurrences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the form hash and text index of each occurrence, capped at ``MAX_USES_PER_TEXT`` per form and text."""
    words = TokenizedTexts(texts, folded_alphabet())
    forms = hash_word_forms(words).T
    sizes = reduce_segments(np.add, (forms != 0).sum(axis=1), words.counts)
    forms = sort_segments(forms[forms != 0], sizes)
    text_indices = sizes_to_segment_ids(sizes)
    is_within_cap = np.ones(len(forms), bool)
    lag = MAX_USES_PER_TEXT
    is_within_cap[lag:] = (forms[lag:] != forms[:-lag]) | (
        text_indices[lag:] != text_indices[:-lag]
    )
    return forms[is_within_cap], text_indices[is_within_cap]


def _group_near_duplicates(examples: DataFrame) -> DataFrame:
    """Add ``family``, a group id shared by near-duplicates with the same label, and the group size ``members``."""
    examples = derive(examples, example="xxhash64(text, label)")
    components = find_near_duplicate_groups(
        examples.selectExpr("example AS doc_id", "text")
    )
    labelled_components = examples.select("example", "label").join(
        components, F.expr("example = doc_id")
    )
    groups = stored(
        labelled_components.selectExpr(
            "example", "xxhash64(component_id, label) AS family"
        )
    )
    group_sizes = F.broadcast(
        groups.groupBy("family").agg(*aliased_columns(members="count(*)"))
    )
    return examples.join(
        broadcast_if_small(groups.distinct().join(group_sizes, "family")), "example"
    ).drop("example")


def _candidates(examples: DataFrame) -> DataFrame:
    """Return each ``form`` whose ``worth`` (toxic minus clean occurrences) is at least ``MIN_GAIN``.

    ``clean`` is its total count in clean groups, and ``toxic`` lists its count in each toxic group. A form's count
    in a near-duplicate group is the maximum over the group's members.
    """

    def count_totals(text_chunks: TextChunks) -> Iterator[dict]:
        for (forms,) in rebatch_arrays(
            (_extract_form_occurrences(texts)[:1] for _, texts in text_chunks), 1 << 22
        ):
            codes, unique_forms = pd.factorize(forms)
            yield {"form": unique_forms, "clean": np.bincount(codes)}

    def count_per_text(text_chunks: TextChunks) -> Iterator[dict]:
        for batch, texts in text_chunks:
            forms, text_indices = _extract_form_occurrences(texts)
            run_starts = np.flatnonzero(
                (np.diff(forms, prepend=0) != 0)
                | (np.diff(text_indices, prepend=-1) != 0)
            )
            group_ids, labels = (
                column[text_indices[run_starts]]
                for column in columns_to_numpy(batch, "family", "label")
            )
            yield {
                "form": forms[run_starts],
                "family": group_ids,
                "label": labels,
                "n": np.diff(run_starts, append=len(forms)),
            }

    # Most texts are clean and have no near-duplicates. Only their total counts matter, so pre-aggregate them.
    is_clean_singleton = F.expr("label = 0 AND members = 1")
    singleton_counts = map_texts(
        examples.where(is_clean_singleton), count_totals, "form long, clean long"
    )
    group_counts = map_texts(
        examples.where(~is_clean_singleton),
        count_per_text,
        "form long, family long, label int, n long",
    )
    group_counts = group_counts.groupBy("form", "family", "label").agg(
        *aliased_columns(n="max(n)")
    )
    group_counts = group_counts.selectExpr(
        "form",
        "n * (1 - label) AS clean",
        "if(label = 1, struct(family, n), NULL) AS toxic",
    )
    form_aggs = aliased_columns(
        worth="sum(toxic.n) - sum(clean)",
        clean="sum(clean)",
        toxic="collect_list(toxic)",
    )
    form_counts = group_counts.unionByName(singleton_counts, allowMissingColumns=True)
    return stored(
        form_counts.groupBy("form").agg(*form_aggs).where(f"worth >= {MIN_GAIN}")
    )


class _CandidateForm(NamedTuple):
    """A candidate cue, with the indices of the toxic groups containing it (``families``) and its counts (``uses``)."""

    key: int
    worth: int
    clean: int
    families: np.ndarray
    uses: np.ndarray


def _iter_ranked_candidates(
    candidates: DataFrame, toxic_group_ids: np.ndarray
) -> Iterator[_CandidateForm]:
    """Yield candidates by descending ``worth``, fetching one partition at a time. ``toxic_group_ids`` must be sorted."""
    ranked = candidates.select(
        "form", "worth", "clean", "toxic.family", "toxic.n"
    ).orderBy(F.desc("worth"), "form")
    for key, score, clean_count, group_ids, counts in ranked.toLocalIterator():
        yield _CandidateForm(
            key,
            score,
            clean_count,
            np.searchsorted(toxic_group_ids, group_ids).astype(np.int32),
            np.array(counts, np.int8),
        )


class _CueSet:
    """The selected forms (``chosen``) and their total occurrence count in each toxic group (``uses``)."""

    def __init__(self, n_groups: int):
        self.chosen: dict[int, _CandidateForm] = {}
        self.uses = np.zeros(n_groups, np.int64)
        self._held = [set() for _ in range(n_groups)]

    def add(self, form: _CandidateForm) -> None:
        self.chosen[form.key] = form
        self.uses[form.families] += form.uses
        for group_index in form.families:
            self._held[group_index].add(form.key)

    def remove(self, form: _CandidateForm) -> None:
        del self.chosen[form.key]
        self.uses[form.families] -= form.uses
        for group_index in form.families:
            self._held[group_index].remove(form.key)

    def explained_by(self, form: _CandidateForm) -> int:
        """Return the form's marginal coverage of the toxic groups, given the other selected forms."""
        other_counts = self.uses[form.families] - form.uses * (form.key in self.chosen)
        return int(np.clip(MAX_USES_PER_TEXT - other_counts, 0, form.uses).sum())

    def apart(self, form: _CandidateForm) -> int:
        """Count the form's toxic groups that lack the selected form it most often co-occurs with."""
        cooccurrences = Counter(
            key for group_index in form.families for key in self._held[group_index]
        )
        return len(form.families) - max(cooccurrences.values(), default=0)


def _greedy_cover(forms: Iterable[_CandidateForm], n_groups: int) -> _CueSet:
    """Cover the toxic groups with lazy greedy selection, repeatedly adding the form with the highest marginal gain.

    A form's gain starts at its ``worth`` and never increases, so forms are read only once they could be the best,
    and are discarded when their gain drops below ``MIN_GAIN``.
    """
    cues, heap = _CueSet(n_groups), []

    def select_down_to(gain_threshold: int) -> None:
        while heap and -heap[0][0] >= gain_threshold:
            neg_cached_gain, rank, form = heapq.heappop(heap)
            gain = cues.explained_by(form) - form.clean
            if MIN_GAIN <= gain < -neg_cached_gain:
                heapq.heappush(heap, (-gain, rank, form))
            # A form that always co-occurs with one selected form, such as a longer stem of it, is redundant.
            elif gain == -neg_cached_gain and cues.apart(form):
                cues.add(form)

    for rank, form in enumerate(forms):
        select_down_to(form.worth)
        heapq.heappush(heap, (-form.worth, rank, form))
    select_down_to(MIN_GAIN)
    return cues


def _select_toxic_cues(
    candidates: DataFrame, toxic_group_ids: np.ndarray, base_rate: float
) -> np.ndarray:
    """Build a greedy cover, prune its redundant forms, then add forms that are independently significant.

    This excludes the rare words of a frequently quoted toxic text, which only ever co-occur with its real cues.
    """
    cues = _greedy_cover(
        _iter_ranked_candidates(candidates, toxic_group_ids), len(toxic_group_ids)
    )
    for form in sorted(cues.chosen.values(), key=lambda form: form.uses.sum()):
        if cues.explained_by(form) < MIN_GAIN:
            cues.remove(form)
    is_significant = (F.size("toxic") - F.col("clean")) * float(
        np.log(base_rate)
    ) < float(np.log(SIGNIFICANCE_LEVEL))
    for form in _iter_ranked_candidates(
        candidates.where(is_significant), toxic_group_ids
    ):
        if cues.apart(form) - form.clean > len(form.families) / 10:
            cues.add(form)
    return np.array(list(cues.chosen), np.int64)


def label_spans(examples: DataFrame) -> DataFrame:
    """Add ``spans``, the offsets of each text's toxic words, to a bounded sample of ``text`` and ``label`` rows.

    ``spans`` is empty for texts labelled 0, and for all texts if only one label occurs. Near-duplicates with the
    same label count as one text; their group id ``family`` and group size ``members`` are also added.
    """
    examples, cues = _group_near_duplicates(examples), np.empty(0, np.int64)
    group_ids, labels = columns_to_numpy(
        examples.select("family", "label").distinct().toArrow(), "family", "label"
    )
    if 0 < labels.sum() < len(labels):
        cues = _select_toxic_cues(
            _candidates(examples), np.sort(group_ids[labels == 1]), labels.mean()
        )

    def find_cue_spans(texts: list[str]) -> list[pa.Array]:
        words = TokenizedTexts(texts, folded_alphabet())
        forms = hash_word_forms(words)
        is_cue = (
            (pd.Index(cues).get_indexer(forms.ravel()) >= 0)
            .reshape(forms.shape)
            .any(axis=0)
        )
        starts = words.offsets()[is_cue]
        spans = pa.StructArray.from_arrays(
            [starts, starts + words.lengths[is_cue]], ["start", "end"]
        )
        return [to_list_array(spans, reduce_segments(np.add, is_cue, words.counts))]

    toxic_examples = with_text_columns(
        examples.where("label = 1"), find_cue_spans, f"spans {SPANS_SCHEMA}"
    )
    return toxic_examples.unionByName(
        examples.where("label = 0").withColumn("spans", F.array().cast(SPANS_SCHEMA))
    )
