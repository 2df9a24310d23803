"""Tests for SQL expression helpers against known values and exact arithmetic."""

import math
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgecast.box import Box
from ridgecast.functions import angles, cell_ids, numeric, object_keys, text, times
from tests.support import make_cell_id, table


def evaluate(spark, *expressions):
    return list(spark.sql(f"SELECT {', '.join(expressions)}").first())


def test_wind_direction_uses_meteorological_convention(spark):
    winds = [(0, -5), (-5, 0), (0, 5), (5, 0), (3, 4), (0, 0), (-0.0, -0.0)]
    actual = evaluate(
        spark,
        *(
            angles.wind_direction(numeric.number(u), numeric.number(v))
            for u, v in winds
        ),
    )
    assert actual == pytest.approx([0, 90, 180, 270, 216.8698976, 180, 180])


def test_angle_differences_use_shortest_arc(spark):
    turn_exprs = [
        angles.turn("350", "10"),
        angles.turn("10", "350"),
        angles.turn("0", "180"),
    ]
    assert evaluate(spark, *turn_exprs, angles.angle_between("350", "10")) == [
        20,
        -20,
        -180,
        20,
    ]


def test_clamp_preserves_nulls(spark):
    values = ["-3D", "0.5D", "3D", "double(NULL)"]
    assert evaluate(spark, *(numeric.clamp(value, 0, 1) for value in values)) == [
        0,
        0.5,
        1,
        None,
    ]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.floats(-1e5, 1e5, width=32), min_size=50, max_size=100),
    st.integers(0, 4),
)
def test_rounding_matches_decimal_arithmetic(spark, values, places):
    values = values + [
        sign * numerator / 32 for sign in (1, -1) for numerator in range(100)
    ]
    df = table(spark, "x double", [{"x": value} for value in values])
    for value, rounded in df.selectExpr(
        "x", numeric.round_half_away("x", places)
    ).collect():
        assert rounded == float(
            Decimal(value).quantize(Decimal(10) ** -places, ROUND_HALF_UP)
        )
        assert rounded != 0 or math.copysign(1, rounded) == 1


def test_ancestors_of_known_cell(spark):
    cell_expr = cell_ids.from_hex("' 085283473FFFFFFF '")
    actual = evaluate(
        spark,
        cell_expr,
        *(cell_ids.to_hex(cell_ids.ancestor(cell_expr, res)) for res in (4, 3, 0)),
    )
    assert actual == [
        599686042433355775,
        "8428347ffffffff",
        "832834fffffffff",
        "8029fffffffffff",
    ]


def test_cell_id_validation_enforces_all_rules(spark):
    valid = [
        make_cell_id(0),
        make_cell_id(121, *[6] * 15),
        make_cell_id(4, 0, 0),
        make_cell_id(4, 0, 2, 1),
        make_cell_id(4, 3),
        make_cell_id(5, 1),
    ]
    invalid = [
        make_cell_id(122),
        make_cell_id(3, 7, 0),
        make_cell_id(4, 1),
        make_cell_id(14, 0, 0, 1, 6),
        make_cell_id(3, 2) - 1,
        make_cell_id(3) | 1 << 56,
        -1,
    ]
    actual = evaluate(
        spark, *(cell_ids.is_valid_cell(f"({value}L)") for value in valid + invalid)
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("A_2024022923_f000_f240_06.nc", datetime(2024, 2, 29, 23)),
        ("A_992026092702_f0_f1_2.nc", datetime(2026, 9, 27, 2)),
        ("A_2026022900_f000_f240_06.nc", None),
        ("A_2026040124_f000_f240_06.nc", None),
        ("A_0000010100_f000_f240_06.nc", None),
        ("A_2026040100_f000_f240_06.NC", None),
        ("A_2026040100_f000_f240_06.nc\n", None),
        ("A_２０２６０４０１００_f000_f240_06.nc", None),
    ],
)
def test_parses_run_time_from_file_name(spark, name, expected):
    assert evaluate(
        spark,
        object_keys.parse_timestamp(
            object_keys.extract_trailing_timestamp(text(f"A/{name}"))
        ),
    ) == [expected]


def test_time_arithmetic_ignores_session_time_zone(spark):
    start = times.run_time("DATE '2026-09-26'", "20")
    end = times.valid_time(start, "1")
    actual = evaluate(
        spark,
        end,
        times.seconds_between(start, end),
        times.to_utc("timestamp_seconds(90)"),
    )
    assert actual == [
        datetime(2026, 9, 27, 2),
        6 * 3600,
        datetime(1970, 1, 1, 0, 1, 30),
    ]


def test_string_literal_round_trips_special_characters(spark):
    special_chars = "it's \\ ${spark.master} \\u0041 %s \n é"
    assert evaluate(spark, text(special_chars)) == [special_chars]


@pytest.mark.parametrize("bad", ["", "1,2,3", "1,2,3,4,5", "1,2,3,x", "1,2,3,nan"])
def test_box_parse_requires_four_numbers(bad):
    with pytest.raises(ValueError, match="four numbers"):
        Box.parse(bad)


@pytest.mark.parametrize(
    ("box", "kept"),
    [
        ("0,1,-5,5", [0, 7, 353, 359.75]),
        ("0,1,-30,-2", [0, 353, 359.75]),
        ("0,1,170,180", [180]),
        ("-85,85,-175,175", [0, 7, 7.25, 180, 353, 359.75]),
        ("1,0,-5,5", []),
    ],
)
def test_padded_box_filter_handles_longitude_wraparound(spark, box, kept):
    nodes_df = table(
        spark,
        "forecast_grid",
        [{"lat": 3, "lon": lon} for lon in (0, 7, 7.25, 180, 353, 359.75)],
    )
    assert (
        sorted(
            row.lon for row in nodes_df.filter(Box.parse(box).holds_node(2)).collect()
        )
        == kept
    )
