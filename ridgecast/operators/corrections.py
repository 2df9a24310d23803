"""Terrain corrections for temperature, wind, humidity and precipitation.

All corrections are based on ``dz``, a cell's height above its job's reference elevation.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ridgecast.functions import derive
from ridgecast.functions.angles import angle_between, wind_direction
from ridgecast.functions.numeric import at_least, clamp, number
from ridgecast.operators.derived import STANDARD_HEIGHT_500HPA


@dataclass(frozen=True)
class PhysicsConfig:
    """Correction constants. Heights are in metres, slopes in degrees and lapse rates in degrees Celsius per metre."""

    standard_lapse_rate: float = -0.0065
    lapse_rate_limits: tuple[float, float] = (-0.0098, 0.005)
    height_850hpa: float = 1500.0
    height_500hpa: float = STANDARD_HEIGHT_500HPA

    wind_gain_per_km: float = 0.3
    least_wind_height_term: float = 0.1
    wind_slope_gain: float = 0.3
    wind_full_slope: float = 30.0

    humidity_scale_height: float = 2000.0
    humidity_limits: tuple[float, float] = (0.05, 1.5)

    rain_gain_per_500m: float = 0.15
    rain_slope_gain: float = 0.3
    rain_full_slope: float = 45.0
    rain_windward_gain: float = 0.5


def _slope_factor_expr(gain: float, saturation_slope: float) -> str:
    return (
        f"(1 + {number(gain)} * {clamp(f'slope / {number(saturation_slope)}', 0, 1)})"
    )


def with_terrain_factors(targets: DataFrame, physics: PhysicsConfig) -> DataFrame:
    """Add ``dz`` and the weather-independent factors computed from ``elev``, ``slope`` and ``z_ref``.

    A factor is null if any of its terrain inputs is null.
    """
    wind_height_term = f"1 + {number(physics.wind_gain_per_km)} * dz / 1000"
    rain_height_term = f"1 + {number(physics.rain_gain_per_500m)} * dz / 500"
    humidity_decay = f"exp(-dz / {number(physics.humidity_scale_height)})"
    wind_slope_term = _slope_factor_expr(
        physics.wind_slope_gain, physics.wind_full_slope
    )
    rain_slope_term = _slope_factor_expr(
        physics.rain_slope_gain, physics.rain_full_slope
    )
    return derive(
        derive(targets, dz="elev - z_ref"),
        wind_factor=f"{at_least(wind_height_term, physics.least_wind_height_term)} * {wind_slope_term}",
        humidity_factor=clamp(humidity_decay, *physics.humidity_limits),
        relief_factor=f"{at_least(rain_height_term, 1)} * {rain_slope_term}",
    )


def scale_for_terrain(regridded: DataFrame, physics: PhysicsConfig) -> DataFrame:
    """Scale 10 m wind and humidity, and add ``rain_factor``, which is larger on windward slopes."""
    columns = set(regridded.columns)
    factors = {"u10": "wind_factor", "v10": "wind_factor", "q": "humidity_factor"}
    scaled = {
        name: f"{name} * {factor}"
        for name, factor in factors.items()
        if name in columns
    }
    windward_factor = "1D"
    if columns >= {"u10", "v10"}:
        wind_alignment = (
            f"1 - {angle_between('aspect', wind_direction('u10', 'v10'))} / 180"
        )
        windward_factor = f"if(u10 + v10 IS NULL, 1D, 1 + {number(physics.rain_windward_gain)} * ({wind_alignment}))"
    return derive(regridded, rain_factor=f"relief_factor * {windward_factor}", **scaled)


def with_lapse_rate(steps: DataFrame, physics: PhysicsConfig) -> DataFrame:
    """Convert each step's ``mean_diff_c`` between 850 hPa and 2 m to a lapse rate.

    Falls back to the standard rate and sets ``is_default`` where the model's rate cannot be computed.
    """
    model_rate = f"try_divide(mean_diff_c, {number(physics.height_850hpa)} - z_ref)"
    clamped_rate = clamp(model_rate, *physics.lapse_rate_limits)
    return derive(
        steps,
        lapse_rate=f"coalesce({clamped_rate}, {number(physics.standard_lapse_rate)})",
        is_default=f"{model_rate} IS NULL",
    )


def apply_corrections(measures: DataFrame) -> DataFrame:
    """Apply the lapse rate to 2 m temperature, keeping the original as ``uncorrected_c``, and scale precipitation."""
    corrected = {}
    if "temperature_2m_c" in measures.columns:
        corrected["uncorrected_c"] = "temperature_2m_c"
        corrected["temperature_2m_c"] = "temperature_2m_c + dz * lapse_rate"
    if "precipitation_mm_6hr" in measures.columns:
        corrected["precipitation_mm_6hr"] = "precipitation_mm_6hr * rain_factor"
    return derive(measures, **corrected)
