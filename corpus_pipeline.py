"""Build a training mix from raw documents in five stages, materializing each stage's output as Parquet.

Every stage takes a SparkSession, the previous stage's output, and the directory containing the other
tables. All but the last preserve the input columns, regardless of their names. In every stage, null text
is treated as empty, long text is not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ridgecast.llm.decontamination import drop_contaminated
from ridgecast.llm.frames import filter_by_text
from ridgecast.llm.language import UNDETERMINED, fit_languages, identify_languages
from ridgecast.llm.mixing import mix_sources, compute_temperature_weights
from ridgecast.llm.parity_join import drop_near_duplicates
from ridgecast.llm.quality import fit_quality, score_quality
from ridgecast.llm.tables import read_labels, read_table
from ridgecast.session import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows accepted by a tree ensemble trained on the quality labels, or all rows if there are no labels.

    Predictions depend only on the text, so duplicate rows are kept or dropped together and no id is required.
    """
    quality_model = fit_quality(docs, read_labels(spark, sf_dir, "quality"))
    return filter_by_text(
        docs, lambda texts: score_quality(texts, quality_model), "predicted = 1"
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows identified as one of the corpus's languages. Texts with no letters are dropped.

    If there are no ``lang`` labels to train on, every text containing a letter is kept. Duplicate rows are
    kept or dropped together.
    """
    models = fit_languages(docs)
    keep_condition = (
        "cross_entropy IS NOT NULL"
        if models.languages == [UNDETERMINED]
        else "NOT rejected"
    )
    return filter_by_text(
        docs, lambda texts: identify_languages(texts, models), keep_condition
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Also drops null ids and deduplicates by id."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Also drops null ids and deduplicates by id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources using temperature sampling weights until one is exhausted, and add schedule columns.

    The schedule columns (``mixing.SCHEDULE_COLUMNS``) overwrite input columns with the same names. A null
    source is treated as its own source. Also drops null ids and deduplicates by id.
    """
    return mix_sources(docs, compute_temperature_weights(docs))


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Stage outputs remain in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
