"""Tests for the DataFrame helpers shared by the corpus operators."""

from ridgecast.llm.frames import sample_labelled_documents


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    documents = spark.range(0, 100_000, 100).selectExpr(
        "id AS doc_id", "'text' AS text"
    )
    labels = spark.range(100_000).selectExpr("id AS doc_id", "id % 2 AS label")
    assert [
        sample_labelled_documents(documents, labels, limit).count()
        for limit in (2000, 300)
    ] == [1000, 300]
