"""Train the post-processing models, save them for later runs, and evaluate them on held-out data."""

import logging
from dataclasses import asdict
from datetime import date
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from ridgecast.functions import derive
from ridgecast.learning import lead_bias, rain_chance, regimes
from ridgecast.operators import normals
from ridgecast.schema import DEFAULT_RESOLUTION
from ridgecast.sources.documents import load_document, save_document
from ridgecast.sources.folders import join_path
from ridgecast.sources.reports import write_report
from ridgecast.sources.versioned import VersionedTable

Model = TypeVar("Model", rain_chance.RainModel, regimes.Regimes)


class ModelStore:
    """Versioned storage for fitted models under ``<output>/models``. Loading returns the latest version."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._folder = join_path(output, "models")
        self.lead_bias = VersionedTable(spark, join_path(self._folder, "lead_bias"))
        self.normals = VersionedTable(spark, join_path(self._folder, "normals"))

    def save(self, model: rain_chance.RainModel | regimes.Regimes) -> None:
        """Save a new version of a model."""
        save_document(
            self._spark, join_path(self._folder, type(model).__name__), asdict(model)
        )

    def load(self, model_class: type[Model]) -> Model:
        """Load the latest saved model of the given class."""
        fields = load_document(
            self._spark, join_path(self._folder, model_class.__name__)
        )
        if not fields.pop("version"):
            raise FileNotFoundError(
                f"No {model_class.__name__} is stored in {self._folder}."
            )
        return model_class(**fields)


class Trained(NamedTuple):
    """All rows with their prediction and ``is_training`` flag, and the stored scores for the held-out rows."""

    rows: DataFrame
    held_out_scores: DataFrame


def train_lead_bias(df: DataFrame, output: str, cutoff_date: date) -> Trained:
    """Fit each model's temperature bias by lead time on analyses valid before ``cutoff_date``, and correct all rows."""
    is_training = (
        f"analysis_c IS NOT NULL AND valid_time < TIMESTAMP_NTZ '{cutoff_date}'"
    )
    pairs_df = derive(lead_bias.build_temperature_pairs(df), is_training=is_training)
    bias_table = ModelStore(df.sparkSession, output).lead_bias
    bias_table.write(lead_bias.fit(pairs_df.filter("is_training")))
    corrected_df = lead_bias.apply_bias_correction(pairs_df, bias_table.read())
    scores_df = lead_bias.scores(corrected_df.filter("NOT is_training"))
    return Trained(
        corrected_df, write_report(scores_df, output, "lead_bias_scores", logging.INFO)
    )


def train_rain_chance(df: DataFrame, output: str, cutoff_date: date) -> Trained:
    """Fit the rain probability model on runs before ``cutoff_date``, and generate predictions for all rows."""
    df = rain_chance.add_wet_label(df.filter(f"h3_res = {DEFAULT_RESOLUTION}"))
    df = derive(
        df, is_training=f"is_wet IS NOT NULL AND run_date < DATE '{cutoff_date}'"
    )
    model = rain_chance.fit(df.filter("is_training"))
    ModelStore(df.sparkSession, output).save(model)
    predictions_df = rain_chance.predict(df, model)
    scores_df = rain_chance.scores(predictions_df.filter("NOT is_training"), model)
    return Trained(
        predictions_df,
        write_report(scores_df, output, "rain_chance_scores", logging.INFO),
    )


def train_regimes(df: DataFrame, output: str) -> DataFrame:
    """Fit the weather regime model on all complete rows, and label those rows with their regime."""
    df = regimes.filter_complete_rows(df.filter(f"h3_res = {DEFAULT_RESOLUTION}"))
    model = regimes.fit(df)
    ModelStore(df.sparkSession, output).save(model)
    return regimes.label(df, model)


def compare_with_normals(df: DataFrame, output: str) -> DataFrame:
    """Compute and store normals from the history before each model's latest run, and return that run's anomalies."""
    history_df, latest_df = normals.split_at_latest_run(df)
    normals_table = ModelStore(df.sparkSession, output).normals
    normals_table.write(normals.normals(history_df))
    return normals.compute_anomalies(latest_df, normals_table.read())
