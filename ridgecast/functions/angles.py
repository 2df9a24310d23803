"""SQL expressions for vectors, bearings and great-circle distances."""

from ridgecast.functions.numeric import number

EARTH_RADIUS_KM = 6371.0


def length(east: str, north: str) -> str:
    """Return the magnitude of a vector."""
    return f"sqrt(({east}) * ({east}) + ({north}) * ({north}))"


def wind_direction(east: str, north: str) -> str:
    """Return the direction the wind blows from, in [0, 360) degrees clockwise from north; 180 for a zero vector.

    Adding zero normalizes negative zeros, whose sign would change the result of ``atan2``.
    """
    return f"((degrees(atan2({east} + 0D, {north} + 0D)) + 180D) % 360D)"


def angle_between(bearing_a: str, bearing_b: str) -> str:
    """Return the smaller angle between two bearings, in [0, 180] degrees."""
    return f"(180D - abs(abs({bearing_a} - {bearing_b}) % 360D - 180D))"


def turn(from_bearing: str, to_bearing: str) -> str:
    """Return the signed angular difference from one bearing to another, in [-180, 180) degrees."""
    return f"(pmod({to_bearing} - {from_bearing} + 180D, 360D) - 180D)"


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return the haversine distance between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return f"({number(2 * EARTH_RADIUS_KM)} * asin(sqrt(least({haversine}, 1D))))"
