"""Map rare spellings to a frequent word at edit distance 1, using reduced-alphabet neighbourhood generation.

A word has too many edit neighbours over Unicode to enumerate, so letters are hashed to a small alphabet
(Boytsov, 2011). Words at edit distance 1 stay within distance 1, and the neighbourhood of a reduced word is small.
Joining it to the reduced vocabulary links the reduced words; the original word pairs are then verified.

Any number of words may share a reduced word, so comparing all pairs across a link is avoided. Each link
records the edit position, and its words are joined on a hash of their remaining letters.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgecast.functions import derive, aliased_columns
from ridgecast.llm.arrays import mix64, sizes_to_segment_ids
from ridgecast.llm.frames import (
    TextChunks,
    map_texts,
    columns_to_numpy,
    release,
    stored,
    with_text_columns,
)
from ridgecast.llm.reduced_words import Letters
from ridgecast.llm.screen import Screen
from ridgecast.operators.skew import join_lookup
from ridgecast.session import get_task_count

LATIN_1_LETTERS = r"[A-Za-zÀ-ÿ]"


def extract_words(
    documents: DataFrame, letter_pattern: str = LATIN_1_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` ``letter_pattern`` matches.

    Only A-Z is lowercased. Null or empty texts yield no words. Duplicate rows and rows with a null id are included.
    """
    matches = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    words = documents.select("doc_id", F.explode(matches).alias("word"))
    # On ASCII words, ``lower`` is equivalent to ``translate`` and several times faster.
    ascii_lower_expr = (
        f"translate(word, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return derive(
        words,
        word=f"if(octet_length(word) = length(word), lower(word), {ascii_lower_expr})",
    )


def _build_deletion_index(vocabulary: DataFrame, n_symbols: int) -> DataFrame:
    """For each ``reduced`` word, collect the ``edits`` (``neighbour``, ``place``) whose result is in the vocabulary."""
    reduced_words = vocabulary.groupBy("reduced").agg(
        *aliased_columns(text="min(text)", n_words="count(*)")
    )
    prefilter = Screen.of(vocabulary.selectExpr("reduced AS hash"))

    def generate_neighbours(text_chunks: TextChunks) -> Iterator[dict]:
        for batch, words in text_chunks:
            letters, (n_words,) = Letters.of(words).reduced(
                n_symbols
            ), columns_to_numpy(batch, "n_words")
            for edits in letters.neighbourhood(n_symbols):
                word_indices, positions, neighbour_hashes = np.stack(edits)[
                    :, prefilter.passes(edits.result)
                ]
                columns = {
                    "reduced": letters.hashes[word_indices],
                    "neighbour": neighbour_hashes,
                    "place": positions,
                }
                has_other_word = (neighbour_hashes != letters.hashes[word_indices]) | (
                    n_words[word_indices] > 1
                )
                yield {name: column[has_other_word] for name, column in columns.items()}

    # Each word is only a few bytes but has hundreds of neighbours, so Spark must not coalesce partitions by size.
    repartitioned = reduced_words.repartition(get_task_count(reduced_words), "reduced")
    neighbours = map_texts(
        repartitioned, generate_neighbours, "reduced long, neighbour long, place int"
    )
    matched = neighbours.join(
        vocabulary.selectExpr("reduced AS neighbour").distinct(),
        "neighbour",
        "left_semi",
    )
    return matched.groupBy("reduced").agg(
        *aliased_columns(edits="collect_list((neighbour, place))")
    )


def _candidates(vocabulary: DataFrame, links: DataFrame) -> DataFrame:
    """Return candidate id pairs (``one``, ``other``) of linked words whose unedited letters have the same hash."""

    def generate_join_keys(text_chunks: TextChunks) -> Iterator[dict]:
        for batch, words in text_chunks:
            word_indices = sizes_to_segment_ids(
                np.asarray(pc.list_value_length(batch["edits"]))
            )
            neighbour_hashes, positions = map(
                np.asarray, batch["edits"].flatten().flatten()
            )
            word_ids, reduced_hashes = (
                column[word_indices]
                for column in columns_to_numpy(batch, "word_id", "reduced")
            )
            join_keys = Letters.of(words).without(word_indices, positions) + mix64(
                (reduced_hashes + neighbour_hashes).view(np.uint64)
            ).view(np.int64)
            # A self-link does not determine the edit position, so include the position in the join key.
            join_keys += positions * (reduced_hashes == neighbour_hashes)
            unique_indices = np.unique(
                join_keys + mix64(word_ids.view(np.uint64)).view(np.int64),
                return_index=True,
            )[1]
            join_side = (reduced_hashes > neighbour_hashes).astype(np.int8) - (
                reduced_hashes < neighbour_hashes
            )
            yield {
                "meeting": join_keys[unique_indices],
                "word_id": word_ids[unique_indices],
                "end": join_side[unique_indices],
            }

    linked_words = vocabulary.drop("n").join(links, "reduced")
    keyed_words = stored(
        map_texts(
            linked_words, generate_join_keys, "meeting long, word_id long, end byte"
        )
    )
    left = keyed_words.filter("end <= 0").selectExpr("meeting", "word_id AS one", "end")
    right = keyed_words.filter("end >= 0").selectExpr("meeting", "word_id AS other")
    candidates = stored(
        left.join(right, "meeting")
        .filter("end < 0 OR one < other")
        .select("one", "other")
    )
    release(keyed_words)
    return candidates


def _find_edit_neighbours(vocabulary: DataFrame, n_symbols: int) -> DataFrame:
    """Return all pairs at edit distance 1, in both directions, as ``word_id`` and ``near`` (``text``, ``n``)."""
    links = stored(_build_deletion_index(vocabulary, n_symbols))
    pairs = _candidates(vocabulary, links)
    release(links)
    for side in ("one", "other"):
        pairs = pairs.join(
            vocabulary.selectExpr(
                f"word_id AS {side}", f"struct(text, n) AS {side}_word"
            ),
            side,
        )
    verified = pairs.filter("levenshtein(one_word.text, other_word.text, 1) = 1")
    return verified.selectExpr(
        "stack(2, one, other_word, other, one_word) AS (word_id, near)"
    )


def _resolve_canonical_forms(forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a ``form`` by pointer jumping, doubling the distance per pass."""
    roots = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = stored(
            join_lookup(
                roots,
                roots.selectExpr("word AS root", "root AS next"),
                ["root"],
                "word",
                "left",
            )
        )
        roots = next_hops.selectExpr("word", "coalesce(next, root) AS root")
        if next_hops.filter("next IS NOT NULL").isEmpty():
            return roots


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    n_symbols: int = 8,
) -> DataFrame:
    """Map spelling variants to their canonical forms.

    Returns one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences:

    * ``n``: its number of occurrences;
    * ``n_near``: how many of these words differ from it by one inserted, deleted or substituted code point;
    * ``form``, ``form_n``: the most frequent such neighbour (first in code-point order on a tie) and its count;
      null unless that count is at least ``dominance`` times ``n``;
    * ``root``: the last word in the chain of ``form`` links, or the word itself if it has no ``form``.

    ``n_symbols``, the size of the reduced alphabet, does not affect the result: more symbols mean more neighbours
    and fewer false positives. Null words and other columns are ignored, duplicate rows are all counted, and empty
    input produces empty output.
    """
    if dominance <= 1 or n_symbols < 1:
        raise ValueError(
            "A form must be more frequent than its variants, and an alphabet needs a symbol."
        )
    words = occurrences.selectExpr("string(word) AS text").filter(
        F.length("text") >= min_length
    )
    word_counts = (
        words.groupBy("text")
        .agg(*aliased_columns(n="count(*)"))
        .filter(F.col("n") >= min_count)
    )
    word_counts = with_text_columns(
        word_counts,
        lambda texts: [Letters.of(texts).reduced(n_symbols).hashes],
        "reduced long",
    )
    vocabulary = stored(derive(word_counts, word_id="monotonically_increasing_id()"))

    neighbours = _find_edit_neighbours(vocabulary, n_symbols).groupBy("word_id")
    neighbours = neighbours.agg(
        *aliased_columns(
            n_near="count(*)", best="min(struct(-near.n AS rarity, near.text))"
        )
    )
    dominant_neighbour = F.when(
        -F.col("best.rarity") >= F.col("n") * dominance, F.col("best")
    )
    forms = vocabulary.join(neighbours, "word_id", "left").withColumn(
        "best", dominant_neighbour
    )
    forms = stored(
        forms.select(
            "n",
            *aliased_columns(word="text", form="best.text", form_n="-best.rarity"),
            "n_near",
        )
    )
    return forms.join(_resolve_canonical_forms(forms), "word", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )
