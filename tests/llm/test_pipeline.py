"""End-to-end tests of the five pipeline stages on sample documents with injected cases and on edge-case rows."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    corpus,
    create_df,
    create_edge_case_corpus,
    generate_text,
    split_words,
)
from tests.support import collect_by_key, read_sample_table, write_tables


def test_each_stage_removes_its_target_documents_and_keeps_the_rest(
    spark, data_dir, tmp_path, monkeypatch
):
    tables = {
        name: read_sample_table(data_dir, name)
        for name in ("documents", "labels", "benchmark")
    }
    documents = tables["documents"].to_pylist()
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in tables["labels"].to_pylist()
    }
    base_doc, other_doc = [
        row
        for row in documents
        if quality_by_id.get(row["doc_id"]) and len(set(split_words(row["text"]))) > 250
    ][:2]
    # Derive one synthetic text per filtering stage from high-quality documents.
    injected_texts = {
        "quality": base_doc["text"].replace(" ", "### "),
        "language": base_doc["text"].translate(str.maketrans("aeinost", "аеиносф")),
        "near_duplicates": base_doc["text"] + " One more line.",
        "decontamination": f"{other_doc['text'][:700]} {tables['benchmark']['text'][0]} {other_doc['text'][-300:]}",
    }
    injected_ids = {name: 10**6 + i for i, name in enumerate(injected_texts)}
    documents += [
        base_doc | {"doc_id": injected_ids[name], "text": text, "lang": None}
        for name, text in injected_texts.items()
    ]
    tables["documents"] = pa.Table.from_pylist(documents, tables["documents"].schema)
    input_dir = write_tables(tmp_path, **tables)

    stage_input_ids = []

    def record_inputs(stage):
        def run(session, docs, sf_dir):
            assert docs.columns == tables["documents"].column_names
            stage_input_ids.append({row.doc_id for row in docs.collect()})
            return stage(session, docs, sf_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    output_rows = corpus_pipeline.run(spark, input_dir).collect()

    removed_ids = {
        name: before - after
        for name, before, after in zip(
            injected_texts, stage_input_ids, stage_input_ids[1:]
        )
    }
    assert all(injected_ids[name] in removed_ids[name] for name in injected_texts)
    assert sum(
        quality_by_id.get(doc_id, 0)
        for doc_id in removed_ids["quality"] | removed_ids["language"]
    ) <= 0.01 * len(quality_by_id)
    assert {row.doc_id for row in output_rows} <= stage_input_ids[-1]
    assert (
        len({row.position for row in output_rows})
        == len(output_rows)
        > 0.8 * len(stage_input_ids[-1])
        > 0.5 * len(documents)
    )


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_handle_edge_case_rows_and_preserve_colliding_columns(
    spark, small_data_dir, tmp_path, is_empty
):
    docs = (
        corpus(spark, [])
        if is_empty
        else create_edge_case_corpus(spark, "predicted", "rejected", "component_id")
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, small_data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns[: len(columns)] == columns
    assert {(row.Score, row.rejected) for row in docs.collect()} == (
        set() if is_empty else {("mine", "mine")}
    )


def test_language_filter_keeps_texts_when_corpus_has_no_language_labels(
    spark, small_data_dir
):
    texts = [generate_text(seed, 30) for seed in range(20)] + [None, "12 34"]
    docs = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, None, "web") for doc_id, text in enumerate(texts)],
    )
    assert set(
        collect_by_key(
            corpus_pipeline.filter_language(spark, docs, small_data_dir), "doc_id"
        )
    ) == set(range(20))
