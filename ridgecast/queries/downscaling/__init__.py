"""Downscaling of the ingested grid to resolution-5 cells, end to end and by individual stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridgecast.operators import chunks, grid, regrid, units
from ridgecast.operators import downscale as chain
from ridgecast.operators.derived import with_derived_measures
from ridgecast.plans.request import build_job_targets
from ridgecast.schema import (
    DEFAULT_RESOLUTION,
    GRID_KEY,
    RUN_STEP_KEY,
    VARIABLES,
    get_measure_columns,
)
from ridgecast.sources.tables import Tables


def _read_masked_grid(tables: Tables, variables: Sequence[str]) -> DataFrame:
    return grid.mask_invalid_values(
        tables["forecast_grid"].select(*GRID_KEY, *variables), tables["forecast_models"]
    )


def _read_forecast(tables: Tables, variables: Sequence[str] = VARIABLES) -> DataFrame:
    return grid.filter_to_horizon(_read_masked_grid(tables, variables))


def _read_centres(tables: Tables) -> DataFrame:
    return tables["hex_cells"].filter(f"h3_res = {DEFAULT_RESOLUTION}").drop("h3_res")


def _compute_corrected_measures(tables: Tables, variables: Sequence[str]) -> DataFrame:
    return chain.compute_corrected_measures(
        _read_forecast(tables, variables), build_job_targets(tables)
    )


def downscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 22 corrected and derived measures per run, cell and time, without rounding."""
    tables = Tables(spark, data_dir)
    return chain.downscale(_read_forecast(tables), build_job_targets(tables)).drop(
        "h3_res"
    )


def bilinear_regrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bilinearly interpolate the source variables to cell centres, filling gaps from the nearest node."""
    tables = Tables(spark, data_dir)
    return regrid.bilinear(_read_forecast(tables), _read_centres(tables))


def source_file_regrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the variables of accepted source files to cell centres directly from their chunk arrays."""
    tables = Tables(spark, data_dir)
    chunks_df = tables["source_chunks"]
    models_df = tables["forecast_models"]
    valid_df = chunks.select_valid_chunks(
        chunks_df,
        chunks.accepted(chunks.get_file_statuses(chunks_df, models_df)),
        models_df,
        chunks.ChunkSelection(),
    )
    return regrid.bilinear(regrid.ArrayGrid(valid_df, VARIABLES), _read_centres(tables))


def regrid_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the interpolated, gap-filled and missing values per run and variable."""
    tables = Tables(spark, data_dir)
    return regrid.build_fill_report(_read_forecast(tables), _read_centres(tables))


def gaussian_regrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate 2 m temperature to cell centres with a Gaussian kernel, which is smoother than bilinear."""
    tables = Tables(spark, data_dir)
    return regrid.interpolate_gaussian(
        grid.filter_to_horizon(tables["forecast_grid"]), _read_centres(tables), "t2"
    )


def unit_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six variables that need unit conversion, in published units at each grid node."""
    variables = ("t2", "t", "msl", "q", "apcp", "z")
    nodes_df = units.convert_nodes(
        grid.deduplicate_nodes(_read_masked_grid(Tables(spark, data_dir), variables))
    )
    return nodes_df.select(
        *GRID_KEY, *(units.CONVERSIONS[name].measure for name in variables)
    )


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive wind, shear, stability, moisture flux and geopotential height anomaly at each grid node."""
    nodes_df = units.convert_nodes(
        grid.deduplicate_nodes(
            _read_masked_grid(Tables(spark, data_dir), VARIABLES).drop("msl")
        )
    )
    derived_df = with_derived_measures(nodes_df).drop(
        *get_measure_columns(nodes_df.columns)
    )
    return derived_df.select(*GRID_KEY, *get_measure_columns(derived_df.columns))


def lapse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's lapse rate and flag the steps that fall back to the standard rate."""
    tables = Tables(spark, data_dir)
    return chain.compute_lapse_rates(
        _read_forecast(tables, ("t2", "t")), build_job_targets(tables)
    ).drop("h3_res")


def temperature_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2 m temperature before and after correcting for each cell's elevation."""
    corrected_df = _compute_corrected_measures(Tables(spark, data_dir), ("t2", "t"))
    return corrected_df.select(
        *RUN_STEP_KEY, "h3_index", "dz", "uncorrected_c", "temperature_2m_c"
    )


def wind_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 m wind with a speed-up factor applied to high and steep cells."""
    corrected_df = _compute_corrected_measures(Tables(spark, data_dir), ("u10", "v10"))
    return corrected_df.selectExpr(
        *RUN_STEP_KEY,
        "h3_index",
        "wind_factor AS factor",
        "wind_u_10m_ms",
        "wind_v_10m_ms",
    )


def humidity_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return specific humidity corrected for its decrease with cell elevation."""
    corrected_df = _compute_corrected_measures(Tables(spark, data_dir), ("q",))
    return corrected_df.selectExpr(
        *RUN_STEP_KEY, "h3_index", "humidity_factor AS factor", "specific_humidity_gkg"
    )


def orographic_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precipitation with orographic enhancement applied to high, steep and windward cells."""
    corrected_df = _compute_corrected_measures(
        Tables(spark, data_dir), ("u10", "v10", "apcp")
    )
    return corrected_df.selectExpr(
        *RUN_STEP_KEY, "h3_index", "rain_factor AS factor", "precipitation_mm_6hr"
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the impact of the terrain corrections by run and elevation band."""
    return chain.correction_impact(
        _compute_corrected_measures(Tables(spark, data_dir), ("t2", "u10", "v10", "t"))
    )
