"""Missing values, limits, rounding and blending."""

import sys

# Multiplying by this moves a value one unit in the last place away from zero.
_ONE_PLUS_EPSILON = 1 + sys.float_info.epsilon


def number(value: float) -> str:
    """A double literal; bare SQL fractions are decimals."""
    return f"({float(value)!r}D)"


def nan_to_null(value: str) -> str:
    """``value`` in its own type, with NaN as null."""
    return f"nanvl({value}, NULL)"


def as_double(value: str) -> str:
    """``value`` as a double, with NaN as null."""
    return f"double({nan_to_null(value)})"


def finite_or_null(value: str) -> str:
    """``value`` as a double, with NaN and the infinities as null."""
    return f"if(abs({value}) < double('Infinity'), double({value}), NULL)"


def at_least(value: str, low: float) -> str:
    """``value``, raised to ``low``. Unlike ``greatest``, it leaves a null alone."""
    return f"if({value} < {number(low)}, {number(low)}, {value})"


def clamp(value: str, low: float, high: float) -> str:
    """``value`` held between two limits; null stays null."""
    return f"if({value} > {number(high)}, {number(high)}, {at_least(value, low)})"


def to_fixed_point(value: str, places: int) -> str:
    """A stored value as a whole number of its last decimal place, so that sums of it are exact."""
    return f"rint({as_double(value)} * {number(10**places)})"


def from_fixed_point(units: str, places: int) -> str:
    """Round a count of last decimal places, halves away from zero, and scale it back.

    ``rint`` sends halves to the even side, so they are nudged outwards first. That avoids ``round``,
    which builds a decimal object for every value. Adding zero removes the sign of a negative zero.
    """
    return (
        f"(rint(({units}) * {number(_ONE_PLUS_EPSILON)}) / {number(10**places)} + 0D)"
    )


def round_half_away(value: str, places: int) -> str:
    """A double rounded to ``places`` decimals, halves away from zero."""
    return from_fixed_point(f"({value}) * {number(10**places)}", places)


def lerp(start: str, end: str, share: str) -> str:
    """The value ``share`` of the way from ``start`` to ``end``; exact when the two are equal."""
    return f"({start} + ({share}) * ({end} - {start}))"
