"""Tests for the corpus queries on the sample tables: exact results, held-out accuracy and no leakage between folds."""

import math
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from ridgecast.llm import queries
from tests.llm.corpora import split_words
from tests.llm.test_outliers import reference_counts
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_sql,
    read_sample_table,
    write_tables,
)


def is_in_fold(doc_id, n_folds, remainder):
    return zlib.crc32(str(doc_id).encode()) % n_folds == remainder


@pytest.mark.parametrize(
    "query", [queries.jaccard_groups, queries.benchmark_leaks, queries.passage_removals]
)
def test_query_matches_reference_sql(spark, small_data_dir, query):
    expected = run_sql(queries.load_reference_sql(query.__name__), small_data_dir)
    assert len(expected) > 0
    assert_same_rows(query(spark, small_data_dir), expected)


@pytest.mark.parametrize(
    ("query", "table", "truth", "prediction", "fold"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", (5, 0)),
        (queries.toxicity_scores, "labels", "toxic", "predicted", (5, 0)),
        (queries.language_predictions, "documents", "lang", "lang_pred", (4, 2)),
    ],
)
def test_predictions_stay_accurate_when_held_out_labels_are_corrupted(
    spark, data_dir, tmp_path, query, table, truth, prediction, fold
):
    tables = {
        name: read_sample_table(data_dir, name) for name in ("documents", "labels")
    }
    rows = tables[table].to_pylist()
    held_out_labels = {
        row["doc_id"]: row[truth] for row in rows if is_in_fold(row["doc_id"], *fold)
    }
    corrupted_labels = {
        doc_id: "xx" if truth == "lang" else 1 - value
        for doc_id, value in held_out_labels.items()
    }
    corrupted_rows = [
        row | {truth: corrupted_labels.get(row["doc_id"], row[truth])} for row in rows
    ]
    input_dir = write_tables(
        tmp_path,
        **tables | {table: pa.Table.from_pylist(corrupted_rows, tables[table].schema)}
    )

    results = query(spark, input_dir).collect()
    assert len(results) == len(tables["documents"])
    assert all(
        row.held_out == is_in_fold(row.doc_id, *fold) and 0 <= row.score <= 1
        for row in results
    )
    assert sum(
        row[prediction] == held_out_labels.get(row.doc_id) for row in results
    ) > 0.95 * len(held_out_labels)


def test_queries_import_without_tokenizer_packages():
    script = "import sys; sys.modules.update(ahocorasick=None, sentencepiece=None); import ridgecast.llm.queries"
    subprocess.run(
        [sys.executable, "-c", script],
        check=True,
        cwd=Path(__file__).parents[2],
        timeout=120,
    )


def test_outlier_verdicts_match_reference_counts_and_agree_with_quality_labels(
    spark, data_dir
):
    results = collect_by_key(queries.outlier_verdicts(spark, data_dir), "doc_id")
    for document in read_sample_table(data_dir, "documents").to_pylist():
        row, counts = results[document["doc_id"]], reference_counts(document["text"])
        assert row[1:6] == counts[:5] and row.base_failed == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert (row.distance is None) == row.base_failed and not (
            row.kept and row.base_failed
        )
    labels = read_sample_table(data_dir, "labels").to_pylist()
    for quality, min_agreement in ((1, 0.98), (0, 0.85)):
        class_rows = [
            results[label["doc_id"]] for label in labels if label["quality"] == quality
        ]
        matches = [row.kept == quality for row in class_rows if not row.base_failed]
        assert sum(matches) >= min_agreement * len(matches) > 0


def test_perplexity_unigram_baseline_matches_python_reference(spark, small_data_dir):
    documents = read_sample_table(small_data_dir, "documents").to_pylist()
    tokens_by_id = {
        row["doc_id"]: [*split_words(row["text"]), None] for row in documents
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if not is_in_fold(doc_id, 7, 2)
        for token in tokens
    )
    results = collect_by_key(queries.perplexities(spark, small_data_dir), "doc_id")
    total = counts.total()
    assert results.keys() == tokens_by_id.keys()
    for doc_id, tokens in tokens_by_id.items():
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert results[doc_id][1:6] == (
            is_in_fold(doc_id, 7, 2),
            len(tokens),
            n_known,
            total,
            pytest.approx(unigram_score),
        )
