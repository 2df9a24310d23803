"""H3 cell centres, cell areas and point-to-cell lookup, computed from the grid's definition.

The grid is a hexagonal lattice on the faces of an icosahedron, mapped to the sphere by gnomonic
projection. Face-plane coordinates are complex numbers: the face's vertices lie at twice the cube
roots of unity, and each digit of an id is a progressively shorter step along those three axes.
"""

from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgecast.functions.cell_ids import BASE_CELLS, FINEST_RESOLUTION, PENTAGONS

# H3's Earth radius and its orientation in radians: the centre of the first face and the azimuth of its first axis.
AUTHALIC_RADIUS_KM = 6371.007180918475
_FIRST_FACE_LAT = 0.803582649718989942
_FIRST_FACE_LON = 1.248397419617396099
_FIRST_AXIS_AZIMUTH = 5.619958268523939882

_GOLDEN_RATIO = (1 + 5**0.5) / 2
_AXES = np.exp(2j * np.pi / 3 * np.arange(3))
_DIGIT_STEPS = (
    np.array(
        [[digit >> 2, digit >> 1 & 1, digit & 1] for digit in range(7)] + [[0, 0, 0]]
    )
    @ _AXES
)
_SPACINGS = np.cumprod(
    [1] + [1 / (3 + _AXES[1 + res % 2]) for res in range(1, FINEST_RESOLUTION + 1)]
)

# The leading digits of a pentagon's five sectors, clockwise from the sector on its home face.
_PENTAGON_SECTORS = (3, 2, 6, 4, 5)

# Upper bound on the distance from a base cell's centre to any descendant's; shrinks by sqrt(7) per resolution.
BASE_CELL_REACH_DEG = float(np.degrees(np.abs(_SPACINGS[1:]).sum() / _GOLDEN_RATIO**2))


def _rotate_points(
    points: np.ndarray, axis: np.ndarray, fifth_turns: int
) -> np.ndarray:
    angle = 2 * np.pi * fifth_turns / 5
    axial = np.multiply.outer(points @ axis, axis)
    return (
        axial
        + (points - axial) * np.cos(angle)
        + np.cross(axis, points) * np.sin(angle)
    )


def _build_icosahedron_faces() -> list[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Return each face's vertices, anticlockwise, and the IJK coordinates of the boundary base cells it owns."""
    lat, lon = _FIRST_FACE_LAT, _FIRST_FACE_LON
    centre = np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    east = np.array([-np.sin(lon), np.cos(lon), 0])
    headings = np.exp(1j * _FIRST_AXIS_AZIMUTH) / _AXES * 2 / _GOLDEN_RATIO**2
    first_face = (
        centre
        + np.outer(headings.real, np.cross(centre, east))
        + np.outer(headings.imag, east)
    )
    apex, ring_vertex, _ = first_face / np.linalg.norm(
        first_face, axis=1, keepdims=True
    )
    faces = []
    for sector in range(5):
        upper_west, upper_east = (
            _rotate_points(ring_vertex, apex, sector + step) for step in (0, 1)
        )
        lower_west, lower_east = (
            -_rotate_points(ring_vertex, apex, sector + step) for step in (3, 4)
        )
        faces += [
            (
                [apex, upper_west, upper_east],
                [(1, 1, 0), (0, 1, 1)] + [(2, 0, 0)] * (sector == 0),
            ),
            ([lower_west, upper_east, upper_west], [(1, 0, 1), (2, 0, 0)]),
            ([upper_east, lower_west, lower_east], [(1, 1, 0), (2, 0, 0)]),
            (
                [-apex, lower_east, lower_west],
                [(0, 1, 1), (1, 0, 1)] + [(2, 0, 0)] * (sector == 4),
            ),
        ]
    return [(np.array(vertices), boundary) for vertices, boundary in faces]


def _barycentric_coords(places: np.ndarray) -> np.ndarray:
    return (1 + np.multiply.outer(places, _AXES.conj()).real) / 3


def _project_to_sphere(weights: np.ndarray, vertices: np.ndarray) -> np.ndarray:
    """Convert barycentric weights to unit vectors. A negative weight folds the point onto the adjacent face."""
    overage = np.minimum(weights, 0)
    folded = (
        weights + (overage.sum(axis=-1, keepdims=True) - overage) / _GOLDEN_RATIO**2
    )
    points = np.einsum("...k,...kd->...d", folded, vertices)
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


@cache
def _build_base_cell_frames() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each base cell's origin, plus its rotation and face per leading digit, ordered north to south."""
    interior = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1)]
    base_cells = [
        (np.dot(ijk, _AXES), vertices)
        for vertices, boundary in _build_icosahedron_faces()
        for ijk in interior + boundary
    ]
    base_cells.sort(
        key=lambda cell: -_project_to_sphere(_barycentric_coords(cell[0]), cell[1])[2]
    )
    rotations = np.ones((BASE_CELLS, 8), complex)
    faces = np.array([[vertices] * 8 for _, vertices in base_cells])
    for base in PENTAGONS:
        vertices = base_cells[base][1]
        for sector, digit in enumerate(_PENTAGON_SECTORS):
            rotations[base, digit] = np.exp(1j * np.pi / 3 * sector)
            faces[base, digit] = _rotate_points(vertices, vertices[0], -sector)
    return np.array([origin for origin, _ in base_cells]), rotations, faces


def _in_plane(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cell's face-plane position, the vertices of that face, and whether the cell is a pentagon."""
    offset = np.zeros(len(ids), complex)
    leading_digit = np.zeros_like(ids)
    for res in range((ids >> 52 & 15).max(initial=0), 0, -1):
        digit = (ids >> 45 - 3 * res & 7) % 7
        offset += _DIGIT_STEPS[digit] * _SPACINGS[res]
        leading_digit = np.where(digit > 0, digit, leading_digit)
    origins, rotations, faces = _build_base_cell_frames()
    base = ids >> 45 & 127
    is_pentagon = np.isin(base, PENTAGONS) & (leading_digit == 0)
    return (
        origins[base] + offset * rotations[base, leading_digit],
        faces[base, leading_digit],
        is_pentagon,
    )


def _compute_centres(ids: pa.Array) -> pa.Array:
    """Compute cell centres, deduplicating ids first because forecast rows repeat each cell for every timestamp."""
    unique_ids, inverse_indices = np.unique(ids.to_numpy(), return_inverse=True)
    position, vertices, _ = _in_plane(unique_ids)
    x, y, z = _project_to_sphere(_barycentric_coords(position), vertices).T
    centres = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    return pa.StructArray.from_arrays(centres, ["lat", "lon"]).take(inverse_indices)


def _spherical_triangle_areas(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> np.ndarray:
    triple_product = (a * np.cross(b - a, c - a)).sum(axis=-1)
    return 2 * np.arctan2(triple_product, 1 + (a * b + b * c + c * a).sum(axis=-1))


def _compute_areas(ids: pa.Array) -> pa.Array:
    """Compute cell areas by summing one wedge per side, splitting each side where it crosses a face boundary."""
    position, vertices, is_pentagon = _in_plane(ids.to_numpy())
    radius = _SPACINGS[ids.to_numpy() >> 52 & 15] / np.sqrt(3)
    cell_centre = _project_to_sphere(_barycentric_coords(position), vertices)
    wedge_areas = []
    for side in range(6):
        start, end = (
            _barycentric_coords(
                position - radius * np.exp(1j * np.pi / 3 * (side + offset))
            )
            for offset in (-0.5, 0.5)
        )
        fraction = np.divide(
            start, start - end, out=np.zeros_like(start), where=start * end < 0
        ).max(axis=1, keepdims=True)
        first, crossing, last = (
            _project_to_sphere(weights, vertices)
            for weights in (start, start + fraction * (end - start), end)
        )
        wedge_areas.append(
            _spherical_triangle_areas(cell_centre, first, crossing)
            + _spherical_triangle_areas(cell_centre, crossing, last)
        )
    return pa.array(
        np.where(is_pentagon, 5 * wedge_areas[0], sum(wedge_areas))
        * AUTHALIC_RADIUS_KM**2
    )


def _project_to_face_plane(points: np.ndarray, vertices: np.ndarray) -> np.ndarray:
    """Convert unit vectors to face-plane positions, inverting ``_project_to_sphere``."""
    folded = np.linalg.solve(vertices.swapaxes(1, 2), points[..., None])[..., 0]
    overage = np.minimum(folded, 0)
    weights = folded - (overage.sum(axis=1, keepdims=True) - overage) / _GOLDEN_RATIO**2
    return 2 * weights @ _AXES / weights.sum(axis=1)


def _snap_to_lattice(places: np.ndarray) -> np.ndarray:
    """Round face-plane positions to the nearest lattice point, an integer number of steps along each axis."""
    steps = np.floor(places.imag / _AXES[1].imag), np.floor(
        places.real + places.imag / _AXES[1].imag / 2
    )
    candidates = (steps[0] * _AXES[1] + steps[1])[:, None] + [
        0,
        1,
        _AXES[1],
        1 + _AXES[1],
    ]
    return np.take_along_axis(
        candidates,
        np.abs(candidates - places[:, None]).argmin(axis=1, keepdims=True),
        axis=1,
    )[:, 0]


def _descendants_at(
    base: np.ndarray, offsets: np.ndarray, res: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell ids at the given offsets from their base cells, and their leading digits.

    The leading digit is -1 where the cell belongs to a different base cell.
    """
    position = _snap_to_lattice(offsets / _SPACINGS[res])
    leading_digit = np.zeros_like(base)
    ids = 1 << 59 | res << 52 | base << 45 | (1 << 45 - 3 * res) - 1
    for level in range(res, 0, -1):
        scale = _SPACINGS[level - 1] / _SPACINGS[level]
        parent = _snap_to_lattice(position / scale)
        digit = np.abs((position - parent * scale)[:, None] - _DIGIT_STEPS[:7]).argmin(
            axis=1
        )
        position = parent
        leading_digit = np.where(digit > 0, digit, leading_digit)
        ids = ids | digit << 45 - 3 * level
    return ids, np.where(np.abs(position) < 0.5, leading_digit, -1)


def _snap_to_cell_centres(points: np.ndarray, res: int) -> np.ndarray:
    """Snap unit vectors to the nearest lattice point on their containing face."""
    faces = _build_base_cell_frames()[2][:, 0]
    vertices = faces[(points @ faces.sum(axis=1).T).argmax(axis=1)]
    positions = (
        _snap_to_lattice(_project_to_face_plane(points, vertices) / _SPACINGS[res])
        * _SPACINGS[res]
    )
    return _project_to_sphere(_barycentric_coords(positions), vertices)


def _find_containing_cells(lats: np.ndarray, lons: np.ndarray, res: int) -> np.ndarray:
    """Snap points to cell centres, then resolve ids by trying the three nearest base cells and each pentagon sector."""
    (origins, rotations, faces), (lat, lon) = _build_base_cell_frames(), np.radians(
        [lats, lons]
    )
    points = _snap_to_cell_centres(
        np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        ),
        res,
    )
    nearest_bases = np.argsort(
        -points @ _project_to_sphere(_barycentric_coords(origins), faces[:, 0]).T,
        axis=1,
    )[:, :3]
    cell_ids = np.zeros(len(points), np.int64)
    for bases, sector in product(nearest_bases.T, _PENTAGON_SECTORS):
        is_pentagon = np.isin(bases, PENTAGONS)
        pending = np.flatnonzero(
            (cell_ids == 0) & (is_pentagon | (sector == _PENTAGON_SECTORS[0]))
        )
        base = bases[pending]
        offsets = (
            _project_to_face_plane(points[pending], faces[base, sector]) - origins[base]
        ) / rotations[base, sector]
        ids, leading_digit = _descendants_at(base, offsets, res)
        cell_ids[pending] = ids * np.where(
            is_pentagon[pending],
            np.isin(leading_digit, (0, sector)),
            leading_digit >= 0,
        )
    return cell_ids


def latlon_to_cell(lat: str, lon: str, res: int) -> Column:
    """Return the id of the cell containing a point given in degrees, or null if the coordinates are invalid."""

    def lookup_cells(lats: pa.Array, lons: pa.Array) -> pa.Array:
        lat_deg, lon_deg = (np.asarray(column, float) for column in (lats, lons))
        is_valid = (np.abs(lat_deg) <= 90) & np.isfinite(lon_deg)
        return pa.array(
            _find_containing_cells(*np.where(is_valid, [lat_deg, lon_deg], 0), res),
            mask=~is_valid,
        )

    return F.arrow_udf(lookup_cells, "long")(
        F.col(lat).cast("double"), F.col(lon).cast("double")
    )


def centre(cell: str) -> Column:
    """Return the cell centre as a struct of ``lat`` and ``lon`` in degrees. Requires valid cell ids."""
    return F.arrow_udf(_compute_centres, "lat double, lon double")(cell)


def area_km2(cell: str) -> Column:
    """Return the cell's spherical area in square kilometres. Requires valid cell ids."""
    return F.arrow_udf(_compute_areas, "double")(cell)
