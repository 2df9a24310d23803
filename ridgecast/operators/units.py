"""Convert source variables to published units.

Source files carry no unit metadata, so units are inferred from the mean of the whole field. A conversion
therefore applies to either all or none of a variable's values within a run.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from ridgecast.functions import derive
from ridgecast.operators.skew import with_group_aggregates
from ridgecast.schema import RUN_KEY, get_variable_columns

KELVIN_AT_ZERO_CELSIUS = "273.15D"


class Conversion(NamedTuple):
    """A unit conversion: the output measure, the SQL arithmetic, and an optional condition on the variable's mean."""

    measure: str
    arithmetic: str = ""
    if_mean: str | None = None


CONVERSIONS = {
    "t2": Conversion(
        "temperature_2m_c", f"- {KELVIN_AT_ZERO_CELSIUS}", if_mean="> 200"
    ),
    "u10": Conversion("wind_u_10m_ms"),
    "v10": Conversion("wind_v_10m_ms"),
    "apcp": Conversion("precipitation_mm_6hr", "* 1000D"),
    "msl": Conversion("pressure_msl_hpa", "/ 100D", if_mean="> 50000"),
    "q": Conversion("specific_humidity_gkg", "* 1000D", if_mean="< 1"),
    "t": Conversion(
        "temperature_850hpa_c", f"- {KELVIN_AT_ZERO_CELSIUS}", if_mean="> 200"
    ),
    "u": Conversion("wind_u_850hpa_ms"),
    "v": Conversion("wind_v_850hpa_ms"),
    "w": Conversion("vertical_velocity_500hpa_pas"),
    "z": Conversion("geopotential_500hpa_m", "/ 9.80665D"),
}


def get_unit_inferred_variables(columns: Iterable[str]) -> list[str]:
    """Return the variables in ``columns`` whose units are inferred from their mean."""
    return [name for name in get_variable_columns(columns) if CONVERSIONS[name].if_mean]


def conversion_expr(variable: str, value_expr: str) -> str:
    """Return SQL that converts ``value_expr`` to the published unit. Unit inference requires ``mean_<variable>``."""
    _, arithmetic, mean_condition = CONVERSIONS[variable]
    converted_expr = f"({value_expr} {arithmetic})"
    return (
        f"if(mean_{variable} {mean_condition}, {converted_expr}, {value_expr})"
        if mean_condition
        else converted_expr
    )


def to_measures(df: DataFrame) -> DataFrame:
    """Replace each source variable with its converted measure. Unit inference requires the ``mean_<variable>`` columns."""
    variables = get_variable_columns(df.columns)
    measure_exprs = {
        CONVERSIONS[name].measure: conversion_expr(name, f"double({name})")
        for name in variables
    }
    return derive(df, **measure_exprs).drop(
        *variables, *(f"mean_{name}" for name in get_unit_inferred_variables(variables))
    )


def convert_nodes(nodes_df: DataFrame) -> DataFrame:
    """Convert deduplicated grid rows to published units, inferring the source units per run."""
    mean_exprs = {
        f"mean_{name}": f"avg({name})"
        for name in get_unit_inferred_variables(nodes_df.columns)
    }
    return to_measures(
        with_group_aggregates(nodes_df, RUN_KEY, "step, lat, lon", **mean_exprs)
        if mean_exprs
        else nodes_df
    )
