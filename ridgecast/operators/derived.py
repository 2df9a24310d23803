"""Derived measures: wind, shear, stability, moisture flux and height anomaly."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from ridgecast.functions import derive
from ridgecast.functions.angles import wind_direction, length
from ridgecast.functions.numeric import number

# Height of the 500 hPa surface in the standard atmosphere, in metres.
STANDARD_HEIGHT_500HPA = 5574.0

_U10 = "wind_u_10m_ms"
_V10 = "wind_v_10m_ms"
_U850 = "wind_u_850hpa_ms"
_V850 = "wind_v_850hpa_ms"
_SHEAR = (f"{_U850} - {_U10}", f"{_V850} - {_V10}")
_FLUX = ("moisture_flux_u", "moisture_flux_v")

Formulas = dict[str, tuple[Collection[str], str]]

# Vector magnitudes and directions, each with its input columns. These cannot be averaged across cells.
VECTOR_FORMULAS: Formulas = {
    "wind_speed_10m_ms": ((_U10, _V10), length(_U10, _V10)),
    "wind_direction_10m_deg": ((_U10, _V10), wind_direction(_U10, _V10)),
    "wind_speed_850hpa_ms": ((_U850, _V850), length(_U850, _V850)),
    "wind_direction_850hpa_deg": ((_U850, _V850), wind_direction(_U850, _V850)),
    "wind_shear_magnitude_ms": ((_U10, _V10, _U850, _V850), length(*_SHEAR)),
    "wind_shear_direction_deg": ((_U10, _V10, _U850, _V850), wind_direction(*_SHEAR)),
    "moisture_flux_magnitude": (_FLUX, length(*_FLUX)),
}


def _apply_available_formulas(df: DataFrame, formulas: Formulas) -> DataFrame:
    columns = set(df.columns)
    return derive(
        df,
        **{
            name: expr
            for name, (inputs, expr) in formulas.items()
            if columns >= set(inputs)
        },
    )


def with_vector_measures(df: DataFrame) -> DataFrame:
    """Add the speeds, magnitudes and directions whose component columns are present in ``df``."""
    return _apply_available_formulas(df, VECTOR_FORMULAS)


def with_derived_measures(
    df: DataFrame, standard_height: float = STANDARD_HEIGHT_500HPA
) -> DataFrame:
    """Add every derived measure whose input columns are present in ``df``. Null inputs produce null measures."""
    humidity_col = "specific_humidity_gkg"
    height_col = "geopotential_500hpa_m"
    temperature_cols = ("temperature_850hpa_c", "temperature_2m_c")
    formulas = {
        "temp_diff_850hpa_2m_c": (temperature_cols, " - ".join(temperature_cols)),
        "moisture_flux_u": ((humidity_col, _U10), f"{humidity_col} * {_U10}"),
        "moisture_flux_v": ((humidity_col, _V10), f"{humidity_col} * {_V10}"),
        "geopotential_anomaly_500hpa_m": (
            (height_col,),
            f"{height_col} - {number(standard_height)}",
        ),
    }
    return with_vector_measures(_apply_available_formulas(df, formulas))
