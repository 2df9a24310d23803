"""Schema definitions shared by all jobs: key columns, source variables and published measures."""

from collections.abc import Iterable
from typing import NamedTuple

RUN_KEY = ("model", "init_time")
RUN_STEP_KEY = (*RUN_KEY, "step")
GRID_KEY = (*RUN_STEP_KEY, "lat", "lon")
PUBLISHED_RUN_KEY = ("model", "run_date", "run_hour")
PARTITION_COLUMNS = (*PUBLISHED_RUN_KEY, "h3_res")
ROW_KEY = (*PARTITION_COLUMNS, "h3_index", "valid_time")

# Key for matching rows across successive runs. The cell id comes first to make sorting cheap.
FORECAST_KEY = ("h3_index", "valid_time", "model", "h3_res")

STEP_HOURS = 6
MAX_STEP = 5 * 24 // STEP_HOURS
NODES_PER_DEGREE = 4
LONGITUDE_NODE_COUNT = 360 * NODES_PER_DEGREE

DEFAULT_RESOLUTION = 5
MIN_ROLLUP_RESOLUTION = 1
PUBLISHED_RESOLUTIONS = tuple(range(MIN_ROLLUP_RESOLUTION, DEFAULT_RESOLUTION + 1))
MAX_CELL_TERRAIN_RESOLUTION = 10

TERRAIN_FIELDS = ("elev", "slope", "aspect", "tri", "tpi")

# Pressure level (hPa) of each source variable; None indicates a surface variable.
VARIABLE_LEVELS = {
    "t2": None,
    "u10": None,
    "v10": None,
    "apcp": None,
    "msl": None,
    "q": 1000,
    "t": 850,
    "u": 850,
    "v": 850,
    "w": 500,
    "z": 500,
}
VARIABLES = tuple(VARIABLE_LEVELS)


class Measure(NamedTuple):
    """Rounding precision (decimal places) and required source variables of a published measure."""

    places: int
    needs: tuple[str, ...]


# Published measures, in output column order.
MEASURES = {
    "temperature_2m_c": Measure(1, ("t2",)),
    "temperature_850hpa_c": Measure(1, ("t",)),
    "temp_diff_850hpa_2m_c": Measure(1, ("t", "t2")),
    "wind_speed_10m_ms": Measure(1, ("u10", "v10")),
    "wind_direction_10m_deg": Measure(0, ("u10", "v10")),
    "wind_speed_850hpa_ms": Measure(1, ("u", "v")),
    "wind_direction_850hpa_deg": Measure(0, ("u", "v")),
    "wind_shear_magnitude_ms": Measure(1, ("u", "v", "u10", "v10")),
    "wind_shear_direction_deg": Measure(0, ("u", "v", "u10", "v10")),
    "wind_u_10m_ms": Measure(1, ("u10",)),
    "wind_v_10m_ms": Measure(1, ("v10",)),
    "wind_u_850hpa_ms": Measure(1, ("u",)),
    "wind_v_850hpa_ms": Measure(1, ("v",)),
    "specific_humidity_gkg": Measure(3, ("q",)),
    "moisture_flux_magnitude": Measure(4, ("q", "u10", "v10")),
    "moisture_flux_u": Measure(4, ("q", "u10")),
    "moisture_flux_v": Measure(4, ("q", "v10")),
    "pressure_msl_hpa": Measure(1, ("msl",)),
    "precipitation_mm_6hr": Measure(2, ("apcp",)),
    "vertical_velocity_500hpa_pas": Measure(3, ("w",)),
    "geopotential_500hpa_m": Measure(1, ("z",)),
    "geopotential_anomaly_500hpa_m": Measure(1, ("z",)),
}
DIRECTION_MEASURES = (
    "wind_direction_10m_deg",
    "wind_direction_850hpa_deg",
    "wind_shear_direction_deg",
)


def get_measure_columns(columns: Iterable[str]) -> list[str]:
    """Return the measures in ``columns``, in output column order."""
    names = set(columns)
    return [name for name in MEASURES if name in names]


def get_variable_columns(columns: Iterable[str]) -> list[str]:
    """Return the source variables in ``columns``, in grid column order."""
    names = set(columns)
    return [name for name in VARIABLES if name in names]


def get_computable_measures(missing_variables: Iterable[str]) -> tuple[str, ...]:
    """Return the measures that can be computed without ``missing_variables``."""
    missing = set(missing_variables)
    return tuple(
        name for name, measure in MEASURES.items() if missing.isdisjoint(measure.needs)
    )


def float_fields_ddl(names: Iterable[str]) -> str:
    """Build a DDL schema string with one float column per name."""
    return ", ".join(f"{name} float" for name in names)
