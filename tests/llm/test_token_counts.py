"""Tests for token counts against the unigram encoder of the tokenizers library."""

import os
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from ridgecast.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, create_edge_case_corpus
from tests.support import collect_by_key, read_sample_table


def build_reference_encoder(scores, byte_fallback):
    """Return a token-counting function backed by the tokenizers library, which encodes each whole text in one lattice."""
    min_score = min(scores.values())
    reserved_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * byte_fallback)),
    ]
    tokenizer = Tokenizer(
        Unigram(
            [*((token, min_score) for token in reserved_tokens), *scores.items()],
            0,
            byte_fallback,
        )
    )
    return lambda text: (
        len(tokenizer.encode("▁" + text.replace(" ", "▁"))) if text else 0
    )


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -4.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("aaabb  é🙂", max_size=25),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, text
):
    assert UnigramCounter(scores, byte_fallback).count(text) == build_reference_encoder(
        scores, byte_fallback
    )(text)


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    assert (
        UnigramCounter({"▁": -1, "a": -1, "bc": -1, "▁ab": -2, "c": -1}).count("abc")
        == 3
    )


def test_memory_does_not_accumulate_across_texts_without_spaces():
    counter = UnigramCounter({"▁": -1, "漢": -2, "字": -2, "漢字": -3})
    tracemalloc.start()
    try:
        assert all(counter.count("漢字" * n) == n + 1 for n in range(5000, 5020))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 200_000


@pytest.fixture(scope="module")
def counter(spark):
    return UnigramCounter.from_sentencepiece(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def test_document_counts_match_reference_with_real_vocabulary(
    spark, small_data_dir, counter
):
    texts = [
        *read_sample_table(small_data_dir, "documents")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
        "  two  spaces   ▁ ",
    ]
    results = collect_by_key(count_tokens(corpus(spark, texts), counter), "doc_id")
    reference_count = build_reference_encoder(counter.scores, True)
    assert [results[n].n_tokens for n in range(len(texts))] == [
        reference_count(text) for text in texts
    ]


def test_handles_edge_case_rows_and_empty_input(spark, counter):
    documents = create_edge_case_corpus(spark, "n_tokens")
    counts_df = count_tokens(documents, counter)
    assert counts_df.columns == documents.columns
    assert [row.n_tokens for row in counts_df.collect()] == [
        counter.count(row.text or "") for row in documents.collect()
    ]
    assert count_tokens(corpus(spark, []), counter).isEmpty()
