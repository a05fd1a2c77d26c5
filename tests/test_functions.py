"""Scalar functions: null tokens, numbers, dates, rounding and projections."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from precinct.functions import dates, geo, rates, text


def _one(spark, expr, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_null_tokens_and_numbers(spark):
    rows = [(v,) for v in ["N/A", "nan", "", "12", "12.0", "12.5", " 3", "-4", "1e3", "junk", None]]
    longs = _one(spark, text.parse_long(text.nullify("s")), rows, "s string")
    assert longs == [None, None, None, 12, 12, None, None, -4, None, None, None]
    doubles = _one(spark, text.parse_double(text.nullify("s")), rows, "s string")
    assert doubles == [None, None, None, 12.0, 12.0, 12.5, None, -4.0, 1000.0, None, None]


def test_strip_unicode_space(spark):
    rows = [("  Assault\t",), ("  ",), (None,)]
    assert _one(spark, text.strip("s"), rows, "s string") == ["Assault", "", None]


def test_numbers_too_large_for_a_date_give_null(spark):
    rows = spark.createDataFrame([("99999999999", "Jan", "1"), ("2020", "Jan", "99999999999"),
                                  ("4294969316", "Jan", "1"), ("2020", "Feb", "29")],
                                 "y string, m string, d string")
    got = [r[0] for r in rows.select(dates.date_from_parts("y", "m", "d")).collect()]
    assert [str(d) for d in got] == ["None", "None", "None", "2020-02-29"]


def test_date_from_parts(spark):
    rows = [("2024", "Mar", "5"), ("2024", "March", "5"), ("2023", "Feb", "30"),
            ("2024", "Mar", None), (None, "Mar", "5"), ("2019.0", "Dec", "31"),
            ("2024", "Jan", "x"), ("2024", "Jan", "0"), ("2024", "NaN", "N/A")]
    got = _one(spark, dates.date_from_parts("y", "m", "d"), rows,
               "y string, m string, d string")
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 1, 5), None, dt.date(2024, 3, 1), None,
                   dt.date(2019, 12, 31), None, None, dt.date(2024, 1, 1)]


def test_date_from_epoch_ms(spark):
    rows = [("1704067200000",), ("1704067199999",), ("1704067200000.0",), ("junk",),
            ("999999999999999999",), (None,)]
    got = _one(spark, dates.date_from_epoch_ms("v"), rows, "v string")
    assert got == [dt.date(2024, 1, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1), None,
                   None, None]


def test_date_from_text_each_row_own_format(spark):
    rows = [("2024-01-02",), ("1/3/2024 5:00:00 AM",), ("junk",), ("2023/02/30 05:00:00+00",),
            ("0000/00/00",), ("2026/04/02 23:00:00-05",), (" 2024-1-5T10:00:00Z ",),
            ("2024-01-02 junk",), ("N/A",), (None,), ("0000-01-01",), ("1/3/0000",)]
    got = _one(spark, dates.date_from_text("v"), rows, "v string")
    assert got == [dt.date(2024, 1, 2), dt.date(2024, 1, 3), None, None, None,
                   dt.date(2026, 4, 2), dt.date(2024, 1, 5), None, None, None, None, None]


def test_round_half_even_on_scaled_value(spark):
    df = spark.createDataFrame([(1.0, 16.0)], "a double, b double")
    got = df.select(rates.percent(F.col("a"), F.col("b")).alias("p"),
                    rates.round_half_even(F.lit(6.25), 1).alias("r")).first()
    assert got.p == 6.2 and got.r == 6.2


def test_rate_per_1k_unknown_population_is_zero(spark):
    df = spark.createDataFrame([(1, 87942), (3, None), (2, 0)], "n long, pop long")
    got = [r[0] for r in df.select(rates.rate_per_1k(F.col("n"), F.col("pop"))).collect()]
    assert got == [0.01, 0.0, 0.0]


# Inverse transverse Mercator anchors for UTM zone 17N.
UTM_ANCHORS = [
    (500000.0, 4850000.0, 43.80306426, -81.00000000),
    (625755.0, 4880434.0, 44.06628804, -79.42973360),
    (640699.0, 4856967.0, 43.85238381, -79.24942769),
]


def test_utm_inverse_anchors(spark):
    df = spark.createDataFrame([(x, y) for x, y, _, _ in UTM_ANCHORS], "x double, y double")
    out = geo.utm_to_lonlat(df, "x", "y").collect()
    for row, (_, _, lat, lon) in zip(out, UTM_ANCHORS):
        assert abs(row.lat - lat) < 1e-7 and abs(row.lon - lon) < 1e-7


def test_utm_round_trip(spark):
    df = spark.createDataFrame([(-79.5, 43.7), (-80.9, 44.2), (-78.1, 42.9)], "lon double, lat double")
    fwd = geo.lonlat_to_utm(df, "lon", "lat", "ux", "uy")
    back = geo.utm_to_lonlat(fwd, "ux", "uy", "lon2", "lat2").collect()
    for r in back:
        assert abs(r.lon - r.lon2) < 1e-9 and abs(r.lat - r.lat2) < 1e-9


def _lambert_inverse_python(x, y, lc=geo.STATCAN_LAMBERT):
    """Snyder's iterative inverse, written out independently for the test."""
    e = lc.e
    n, af, rho0 = lc.cone, lc.a * lc.big_f, lc.rho0
    dx, dy = x - lc.false_easting, rho0 - (y - lc.false_northing)
    rho = math.hypot(dx, dy)
    t = (rho / af) ** (1 / n)
    phi = math.pi / 2 - 2 * math.atan(t)
    for _ in range(30):
        phi = math.pi / 2 - 2 * math.atan(t * ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2))
    lam = math.atan2(dx, dy) / n
    return math.degrees(lam) + lc.lon0_deg, math.degrees(phi)


def test_lambert_inverse_matches_iteration(spark):
    pts = [(7163802.12, 887617.48), (7200000.0, 950000.0), (6900000.0, 800000.0)]
    schema = "g array<array<array<struct<x:double,y:double>>>>"
    df = spark.createDataFrame([([[[{"x": x, "y": y} for x, y in pts]]],)], schema)
    out = df.select(geo.lambert_to_lonlat_geometry(F.col("g")).alias("g")).first().g[0][0]
    for v, (x, y) in zip(out, pts):
        lon, lat = _lambert_inverse_python(x, y)
        assert abs(v.x - lon) < 1e-9 and abs(v.y - lat) < 1e-9


@pytest.mark.parametrize("geom,expected", [
    ([[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(2, 2), (3, 2), (3, 3), (2, 3), (2, 2)]]],
     (59 / 30, 59 / 30)),
    ([[[(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]], [[(4, 0), (5, 0), (5, 1), (4, 1), (4, 0)]]],
     (1.7, 0.9)),
    ([[[(0, 0), (0, 4), (4, 4), (4, 0), (0, 0)], [(2, 2), (2, 3), (3, 3), (3, 2), (2, 2)]]],
     (59 / 30, 59 / 30)),
])
def test_planar_centroid(spark, geom, expected):
    schema = "g array<array<array<struct<x:double,y:double>>>>"
    data = [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in geom]
    df = spark.createDataFrame([(data,)], schema)
    c = df.select(geo.planar_centroid(F.col("g")).alias("c")).first().c
    assert abs(c.x - expected[0]) < 1e-12 and abs(c.y - expected[1]) < 1e-12


def test_point_in_polygon_edges_and_holes(spark):
    schema = "g array<array<array<struct<x:double,y:double>>>>, px double, py double"
    square = [[{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}, {"x": 4.0, "y": 4.0},
               {"x": 0.0, "y": 4.0}, {"x": 0.0, "y": 0.0}],
              [{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 1.0}, {"x": 2.0, "y": 2.0},
               {"x": 1.0, "y": 2.0}, {"x": 1.0, "y": 1.0}]]
    cases = [(0.5, 0.5, True), (4.0, 2.0, True), (1.5, 1.5, False), (1.0, 1.5, True),
             (5.0, 5.0, False), (0.0, 0.0, True)]
    df = spark.createDataFrame([([square], x, y) for x, y, _ in cases], schema)
    got = [r[0] for r in df.select(geo.geometry_contains(F.col("g"), F.col("px"), F.col("py")))
           .collect()]
    assert got == [c[2] for c in cases]


def _plan(spark, expr):
    df = spark.createDataFrame([("x",)], "s string").select(expr.alias("v"))
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_null_tokens_are_looked_up_in_a_set(spark):
    plan = _plan(spark, text.nullify("s"))
    assert "INSET" in plan and "array_contains" not in plan


def test_text_dates_are_parsed_once(spark):
    assert _plan(spark, dates.date_from_text("s")).count("regexp_replace") == 1
    rows = [("0000-01-02",), ("1/2/0000",), ("2020-2-30",), ("2020/2/3 4:05",), ("a\n2020-02-03",), ("",)]
    assert _one(spark, dates.date_from_text("s"), rows, "s string") == [
        None, None, None, dt.date(2020, 2, 3), None, None]
