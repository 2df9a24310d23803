"""Queries that apply each corpus operator to the full tables in a directory, as functions of ``(spark, data_dir)``.

Queries that train a model exclude one fold of the documents from training and flag it as ``held_out``, so
the output also shows how well the model generalises to unseen texts.
"""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgecast.llm.decontamination import find_benchmark_items
from ridgecast.llm.frames import in_fold
from ridgecast.llm.language import fit_languages, identify_languages
from ridgecast.llm.mixing import schedule_sources, compute_temperature_weights
from ridgecast.llm.outliers import reject_outliers
from ridgecast.llm.parity_join import find_near_duplicate_groups
from ridgecast.llm.perplexity import score_documents
from ridgecast.llm.pitman_yor import fit_pitman_yor
from ridgecast.llm.quality import fit_quality, score_quality
from ridgecast.llm.repeated_passages import remove_repeated_passages
from ridgecast.llm.tables import read_labels, read_table
from ridgecast.llm.toxicity import fit_toxicity, score_toxicity
from ridgecast.sources.folders import join_path


def load_reference_sql(name: str) -> str:
    """Return the DuckDB reference query in ``<name>.sql``, which gives the expected result but is not built to scale."""
    return files(__package__).joinpath(f"{name}.sql").read_text()


def outlier_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its robust distance within its language and source, and whether it is kept."""
    leading_columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    return reject_outliers(read_table(spark, data_dir, "documents")).select(
        *leading_columns, "distance"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a classifier trained on four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, along with the matching item."""
    return find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that weights each source by the square root of its size."""
    documents = read_table(spark, data_dir, "documents")
    return schedule_sources(documents, compute_temperature_weights(documents))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token count under a SentencePiece model, by default the one in ``TOKENIZER_DIR``."""
    # Import lazily so that the other queries work without the tokenizer packages.
    from ridgecast.llm.token_counts import UnigramCounter, count_tokens

    model_path = model_path or join_path(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    counter = UnigramCounter.from_sentencepiece(spark, model_path)
    return count_tokens(read_table(spark, data_dir, "documents"), counter).select(
        "doc_id", "n_tokens"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language from a model trained on three quarters of the documents."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions_df = identify_languages(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "p_value",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic spans from a model trained on four fifths of the labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under a language model trained on six sevenths of the corpus, and a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = fit_pitman_yor(documents.filter(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.layout.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts after deduplicating passages of 20+ words, keeping the first occurrence."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )
