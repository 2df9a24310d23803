"""Tests for the array kernels and shared DataFrame helpers against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgecast.llm import parcels
from ridgecast.llm.frames import (
    deduplicate_by_id,
    sample_labelled_documents,
    top_k_by_count,
    with_text_columns,
)
from ridgecast.llm.text import TokenizedTexts, chunks, folded_alphabet, spaced_alphabet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    create_df,
    create_edge_case_corpus,
    split_words,
)
from tests.support import collect_by_key

TEXTS_STRATEGY = st.lists(st.text("abAB é\n\t\u00a0🙂\x00", max_size=30), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_only_for_equal_words(texts):
    tokenized = TokenizedTexts(texts, spaced_alphabet())
    expected = [split_words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.lengths.tolist() == [len(word) for word in all_words]
    assert (
        len(set(all_words))
        == len(set(tokenized.hashes))
        == len(set(zip(all_words, tokenized.hashes)))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingle_set_sizes_match_python_reference(texts, width):
    word_lists = [split_words(text) for text in texts]
    expected = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(1, len(words) - width + 1))
            if words
        }
        for words in word_lists
    ]
    shingles, sizes = TokenizedTexts(texts, spaced_alphabet()).shingle_sets(width)
    assert sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert len(set(shingles)) == len(set().union(*expected))


def test_case_folded_words_preserve_offsets_and_share_stems():
    tokenized = TokenizedTexts(["", "🙂 «ÉCOLES», écolier; écol"], folded_alphabet())
    assert tokenized.offsets().tolist() == [3, 12, 21]
    first, second, too_short = tokenized.stems(4)
    assert first == second != 0 == too_short


def test_chunks_preserve_whole_texts_in_order():
    text_chunks = list(chunks(pa.array(EDGE_CASE_TEXTS * 3), size=50))
    assert [text for _, texts in text_chunks for text in texts] == [
        text or "" for text in EDGE_CASE_TEXTS * 3
    ]
    assert len(text_chunks) > 3


@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))))
def test_block_round_trip_stably_sorts_entries_by_shard(entries):
    shards, values = np.array(entries, np.int64).reshape(-1, 2).T
    blocks = parcels.partition_into_blocks(shards, [shards, values])
    assert list(zip(*parcels.unpack_and_concat(blocks["parcel"], 2))) == sorted(
        entries, key=lambda entry: entry[0]
    )


def test_invalid_utf8_does_not_fail_task(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert (
        with_text_columns(df, lambda texts: [texts], "seen string")
        .select("seen")
        .first()
        .seen
        == "a\ufffdb"
    )


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    documents = create_edge_case_corpus(spark)
    deduplicated = collect_by_key(deduplicate_by_id(documents), "doc_id")
    assert set(deduplicated) == {*range(len(EDGE_CASE_TEXTS)), 100, 101}
    assert (deduplicated[101].text, deduplicated[101]["a.b c"]) == ("first", "mine")
    assert deduplicate_by_id(documents.select("text", "doc_id")).columns == [
        "text",
        "doc_id",
    ]


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    labels_df = create_df(
        spark,
        "doc_id long, label int",
        [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (3, 0), (4, 0)],
    )
    documents = corpus(spark, list("abcde"))
    assert {
        row.text: row.label
        for row in sample_labelled_documents(documents, labels_df, 9).collect()
    } == {"a": 1, "d": 0, "e": 0}
    assert sample_labelled_documents(documents, labels_df, 2).count() == 2


def test_top_k_by_count_limits_rows_per_group(spark):
    counts_df = spark.range(1, 201).selectExpr("id AS key", "id AS n", "id % 2 AS side")
    assert {
        row.key for row in top_k_by_count(counts_df, "key", 3, per=["side"]).collect()
    } == set(range(195, 201))
