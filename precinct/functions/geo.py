"""Map projections and planar geometry as Spark column expressions.

No projection library is needed: the transverse Mercator uses the Krüger
series (Karney, "Transverse Mercator with an accuracy of a few nanometers",
2011) and the Lambert conformal conic uses Snyder's formulas ("Map
Projections: A Working Manual", 1987).  Everything is plain column
arithmetic or higher-order array functions, so vertices of a polygon are
transformed inside the JVM, row by row, without Python workers.

Geometries are ``array<array<array<struct<x:double,y:double>>>>``: polygons,
then rings (outer ring first, holes after), then vertices.
"""

from __future__ import annotations

import functools
import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid (the datum is treated as WGS84).
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101


@dataclass(frozen=True)
class TransverseMercator:
    """A transverse Mercator zone on an ellipsoid."""

    lon0_deg: float
    k0: float
    false_easting: float
    false_northing: float
    a: float = GRS80_A
    f: float = GRS80_F

    @property
    def n(self) -> float:
        return self.f / (2 - self.f)

    @property
    def e(self) -> float:
        return math.sqrt(self.f * (2 - self.f))

    @property
    def rectifying_radius(self) -> float:
        n = self.n
        return self.a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64 + n ** 6 / 256)

    @property
    def alpha(self) -> tuple[float, ...]:
        n = self.n
        return (
            n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
            13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
            61 * n ** 3 / 240 - 103 * n ** 4 / 140,
            49561 * n ** 4 / 161280,
        )

    @property
    def beta(self) -> tuple[float, ...]:
        n = self.n
        return (
            n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
            n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
            17 * n ** 3 / 480 - 37 * n ** 4 / 840,
            4397 * n ** 4 / 161280,
        )

    @property
    def delta(self) -> tuple[float, ...]:
        n = self.n
        return (
            2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45,
            7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
            56 * n ** 3 / 15 - 136 * n ** 4 / 35,
            4279 * n ** 4 / 630,
        )


# UTM zone 17N: central meridian 81° W, scale 0.9996, false easting 500 km.
UTM_17N = TransverseMercator(lon0_deg=-81.0, k0=0.9996, false_easting=500000.0,
                             false_northing=0.0)


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic with two standard parallels."""

    lat1_deg: float
    lat2_deg: float
    lat0_deg: float
    lon0_deg: float
    false_easting: float
    false_northing: float
    a: float = GRS80_A
    f: float = GRS80_F

    @property
    def e(self) -> float:
        return math.sqrt(self.f * (2 - self.f))

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - self.e ** 2 * math.sin(phi) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        return math.tan(math.pi / 4 - phi / 2) / (
            ((1 - e * math.sin(phi)) / (1 + e * math.sin(phi))) ** (e / 2))

    @property
    def cone(self) -> float:
        p1, p2 = math.radians(self.lat1_deg), math.radians(self.lat2_deg)
        return ((math.log(self._m(p1)) - math.log(self._m(p2)))
                / (math.log(self._t(p1)) - math.log(self._t(p2))))

    @property
    def big_f(self) -> float:
        p1 = math.radians(self.lat1_deg)
        return self._m(p1) / (self.cone * self._t(p1) ** self.cone)

    @property
    def rho0(self) -> float:
        return self.a * self.big_f * self._t(math.radians(self.lat0_deg)) ** self.cone

    @property
    def chi_series(self) -> tuple[float, ...]:
        """Coefficients of sin 2χ … sin 8χ turning conformal into geodetic latitude."""
        e2 = self.e ** 2
        return (
            e2 / 2 + 5 * e2 ** 2 / 24 + e2 ** 3 / 12 + 13 * e2 ** 4 / 360,
            7 * e2 ** 2 / 48 + 29 * e2 ** 3 / 240 + 811 * e2 ** 4 / 11520,
            7 * e2 ** 3 / 120 + 81 * e2 ** 4 / 1120,
            4279 * e2 ** 4 / 161280,
        )


# Statistics Canada Lambert: parallels 49° and 77° N, origin 63.390675° N
# 91.866667° W, false easting 6 200 000 m, false northing 3 000 000 m.
STATCAN_LAMBERT = LambertConic(lat1_deg=49.0, lat2_deg=77.0, lat0_deg=63.390675,
                               lon0_deg=-91.866667, false_easting=6200000.0,
                               false_northing=3000000.0)


def _series(base: Column, coeffs, trig, hyp=None, other: Column | None = None) -> Column:
    out = F.lit(0.0)
    for j, c in enumerate(coeffs, start=1):
        term = F.lit(c) * trig(F.lit(2.0 * j) * base)
        if hyp is not None:
            term = term * hyp(F.lit(2.0 * j) * other)
        out = out + term
    return out


# ---------------------------------------------------------------------------
# Transverse Mercator, staged so that each stage only reads plain fields.
# Each stage maps a struct to a struct; ``stage_points`` runs them on columns
# and ``stage_vertices`` inside array lambdas.
# ---------------------------------------------------------------------------

def _tm_inverse_stages(tm: TransverseMercator):
    ka = tm.k0 * tm.rectifying_radius

    def s1(v):
        xi = (v["y"] - F.lit(tm.false_northing)) / F.lit(ka)
        eta = (v["x"] - F.lit(tm.false_easting)) / F.lit(ka)
        return F.struct(xi.alias("xi"), eta.alias("eta"))

    def s2(v):
        xi, eta = v["xi"], v["eta"]
        xp = xi - _series(xi, tm.beta, F.sin, F.cosh, eta)
        ep = eta - _series(xi, tm.beta, F.cos, F.sinh, eta)
        return F.struct(xp.alias("xp"), ep.alias("ep"))

    def s3(v):
        chi = F.asin(F.sin(v["xp"]) / F.cosh(v["ep"]))
        lam = F.atan2(F.sinh(v["ep"]), F.cos(v["xp"]))
        return F.struct(chi.alias("chi"), lam.alias("lam"))

    def s4(v):
        chi = v["chi"]
        phi = chi + _series(chi, tm.delta, F.sin)
        lat = F.degrees(phi)
        lon = F.degrees(v["lam"]) + F.lit(tm.lon0_deg)
        return F.struct(lon.alias("x"), lat.alias("y"))

    return [s1, s2, s3, s4]


def _tm_forward_stages(tm: TransverseMercator):
    ka = tm.k0 * tm.rectifying_radius
    e = tm.e

    def s1(v):
        tau = F.tan(F.radians(v["y"]))
        lam = F.radians(v["x"] - F.lit(tm.lon0_deg))
        return F.struct(tau.alias("tau"), lam.alias("lam"))

    def s2(v):
        tau = v["tau"]
        sigma = F.sinh(F.lit(e) * F.atanh(F.lit(e) * tau / F.sqrt(F.lit(1.0) + tau * tau)))
        taup = tau * F.sqrt(F.lit(1.0) + sigma * sigma) - sigma * F.sqrt(F.lit(1.0) + tau * tau)
        return F.struct(taup.alias("taup"), v["lam"].alias("lam"))

    def s3(v):
        taup, lam = v["taup"], v["lam"]
        xp = F.atan2(taup, F.cos(lam))
        ep = F.asinh(F.sin(lam) / F.sqrt(taup * taup + F.cos(lam) * F.cos(lam)))
        return F.struct(xp.alias("xp"), ep.alias("ep"))

    def s4(v):
        xp, ep = v["xp"], v["ep"]
        xi = xp + _series(xp, tm.alpha, F.sin, F.cosh, ep)
        eta = ep + _series(xp, tm.alpha, F.cos, F.sinh, ep)
        x = F.lit(tm.false_easting) + F.lit(ka) * eta
        y = F.lit(tm.false_northing) + F.lit(ka) * xi
        return F.struct(x.alias("x"), y.alias("y"))

    return [s1, s2, s3, s4]


def _lambert_inverse_stages(lc: LambertConic):
    n, af, rho0 = lc.cone, lc.a * lc.big_f, lc.rho0

    def s1(v):
        dx = v["x"] - F.lit(lc.false_easting)
        dy = F.lit(rho0) - (v["y"] - F.lit(lc.false_northing))
        return F.struct(dx.alias("dx"), dy.alias("dy"))

    def s2(v):
        rho = F.sqrt(v["dx"] * v["dx"] + v["dy"] * v["dy"])
        theta = F.atan2(v["dx"], v["dy"])
        t = F.pow(rho / F.lit(af), F.lit(1.0 / n))
        chi = F.lit(math.pi / 2) - F.lit(2.0) * F.atan(t)
        lam = theta / F.lit(n)
        return F.struct(chi.alias("chi"), lam.alias("lam"))

    def s3(v):
        chi = v["chi"]
        phi = chi + _series(chi, lc.chi_series, F.sin)
        return F.struct((F.degrees(v["lam"]) + F.lit(lc.lon0_deg)).alias("x"),
                        F.degrees(phi).alias("y"))

    return [s1, s2, s3]


_CHAINS: dict[tuple[str, str, str], Column] = {}


def _point_chain(stages_key: str, stages_factory, x_in: str, y_in: str) -> Column:
    # The chain reads two named input columns only, so one expression built
    # per process serves every DataFrame that provides those columns.
    key = (stages_key, x_in, y_in)
    if key not in _CHAINS:
        point = F.array(F.struct(F.col(x_in).cast("double").alias("x"),
                                 F.col(y_in).cast("double").alias("y")))
        for stage in stages_factory():
            point = F.transform(point, stage)
        present = F.col(x_in).isNotNull() & F.col(y_in).isNotNull()
        _CHAINS[key] = F.when(present, point[0])
    return _CHAINS[key]


def stage_points(df, x: str, y: str, stages_factory, out_x: str, out_y: str,
                 stages_key: str, tmp: str = "_geo"):
    """Run projection stages over two columns of a DataFrame.

    Each stage runs inside an array lambda over a one-element array, so its
    inputs are bound once per row instead of being inlined (and duplicated)
    into the next stage's expression by the optimizer.  Both outputs are null
    when either input is null.
    """
    x_in, y_in = f"{tmp}_x", f"{tmp}_y"
    chain = _point_chain(stages_key, stages_factory, x_in, y_in)
    df = df.withColumns({x_in: F.col(x), y_in: F.col(y)}).withColumn(tmp, chain)
    return (df.withColumns({out_x: F.col(tmp)["x"], out_y: F.col(tmp)["y"]})
              .drop(tmp, x_in, y_in))


def _vertexwise(stage):
    """Apply one stage to every vertex of a geometry column."""
    def on_vertex(v):
        return stage(v)

    def on_ring(ring):
        return F.transform(ring, on_vertex)

    def on_polygon(poly):
        return F.transform(poly, on_ring)

    return lambda geom: F.transform(geom, on_polygon)


def stage_geometry(geom: Column, stages) -> Column:
    """Run projection stages over every vertex of a geometry column."""
    for stage in stages:
        geom = _vertexwise(stage)(geom)
    return geom


def utm_to_lonlat(df, x: str, y: str, lon: str = "lon", lat: str = "lat",
                  tm: TransverseMercator = UTM_17N):
    """Add lon and lat (degrees) from UTM easting and northing (metres)."""
    return stage_points(df, x, y, functools.partial(_tm_inverse_stages, tm), lon, lat,
                        f"tm-inverse-{tm}")


def lonlat_to_utm(df, lon: str, lat: str, x: str = "x", y: str = "y",
                  tm: TransverseMercator = UTM_17N):
    """Add UTM easting and northing (metres) from lon and lat (degrees)."""
    return stage_points(df, lon, lat, functools.partial(_tm_forward_stages, tm), x, y,
                        f"tm-forward-{tm}")


def lambert_to_lonlat_geometry(geom: Column, lc: LambertConic = STATCAN_LAMBERT) -> Column:
    """Every vertex from Lambert metres to (x = longitude, y = latitude) degrees.

    The constants of ``lc`` may be columns, where each row has its own projection.
    """
    return stage_geometry(geom, _lambert_inverse_stages(lc))


def lonlat_to_utm_geometry(geom: Column, tm: TransverseMercator = UTM_17N) -> Column:
    """Every vertex from (longitude, latitude) degrees to UTM metres."""
    out = stage_geometry(geom, _tm_forward_stages(tm))
    return out


# ---------------------------------------------------------------------------
# Planar geometry with higher-order array functions.
# ---------------------------------------------------------------------------

def planar_centroid(geom: Column) -> Column:
    """Area-weighted centroid struct(x, y) of planar polygons.

    Outer rings add and holes subtract, whatever their orientation.  The
    sums run relative to the first vertex to avoid cancellation with large
    coordinates.  Null geometry or zero area gives null.
    """
    # Bind the geometry and the origin once as lambda arguments.
    first = geom[0][0][0]
    bound = F.transform(
        F.array(F.struct(geom.alias("_g"), first["x"].alias("_ox"), first["y"].alias("_oy"))),
        lambda b: _centroid_from_bound(b))
    return F.when(geom.isNotNull() & (F.size(geom) > 0), bound[0])


def _centroid_from_bound(b: Column) -> Column:
    g = b["_g"]
    ox, oy = b["_ox"], b["_oy"]

    def ring_terms(r: Column) -> Column:
        n = F.size(r)
        idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

        def step(acc, i):
            a = r[i]
            c = r[(i + 1) % n]
            xi, yi = a["x"] - ox, a["y"] - oy
            xj, yj = c["x"] - ox, c["y"] - oy
            cross = xi * yj - xj * yi
            return F.struct((acc["a2"] + cross).alias("a2"),
                            (acc["mx"] + (xi + xj) * cross).alias("mx"),
                            (acc["my"] + (yi + yj) * cross).alias("my"))

        zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
        return F.aggregate(idx, zero, step)

    terms = F.flatten(F.transform(g, lambda p: F.transform(
        p, lambda r, k: F.struct(F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("s"),
                                 ring_terms(r).alias("t")))))

    def add(acc, q):
        sgn = q["s"] * F.signum(q["t"]["a2"])
        return F.struct((acc["nx"] + sgn * q["t"]["mx"]).alias("nx"),
                        (acc["ny"] + sgn * q["t"]["my"]).alias("ny"),
                        (acc["den"] + q["s"] * F.abs(q["t"]["a2"])).alias("den"))

    zero = F.struct(F.lit(0.0).alias("nx"), F.lit(0.0).alias("ny"), F.lit(0.0).alias("den"))
    tot = F.aggregate(terms, zero, add)
    den3 = F.lit(3.0) * tot["den"]
    ok = tot["den"] != 0
    return F.when(ok, F.struct((tot["nx"] / den3 + ox).alias("x"),
                               (tot["ny"] / den3 + oy).alias("y")))


def geometry_contains(geom: Column, px: Column, py: Column) -> Column:
    """True when the point lies in any polygon of the geometry.

    A point is in a polygon when it is inside or on the outer ring and not
    strictly inside a hole; points on a hole's edge count as inside.
    """
    return edges_contain(geometry_edges(geom), px, py)


def geometry_bbox(geom: Column) -> Column:
    """struct(min_x, min_y, max_x, max_y) over all vertices."""
    verts = F.flatten(F.flatten(geom))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return F.struct(F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
                    F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y"))


def geometry_edges(geom: Column) -> Column:
    """Polygons -> rings -> edges ``struct(x1, y1, x2, y2)``, closing each ring.

    Computing edges once per polygon keeps the per-point containment test to
    plain arithmetic over a flat array.
    """
    def ring_edges(r):
        n = F.size(r)
        idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(idx, lambda i: F.struct(
            r[i]["x"].alias("x1"), r[i]["y"].alias("y1"),
            r[(i + 1) % n]["x"].alias("x2"), r[(i + 1) % n]["y"].alias("y2")))

    return F.transform(geom, lambda poly: F.transform(poly, ring_edges))


def _edge_crossings(edges: Column, px: Column, py: Column) -> Column:
    def step(acc, e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return acc + F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))
    return F.aggregate(edges, F.lit(0), step)


def _edge_touches(edges: Column, px: Column, py: Column) -> Column:
    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
        return ((cross == 0)
                & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
                & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])))
    return F.exists(edges, on_edge)


def edges_contain(edge_geom: Column, px: Column, py: Column) -> Column:
    """``geometry_contains`` over the output of ``geometry_edges``.

    The edge (boundary) test only runs where it can change the answer: for
    points the crossing test puts outside an outer ring, or inside a hole.
    """
    def in_polygon(p):
        outer = p[0]
        in_outer = F.when((_edge_crossings(outer, px, py) % 2) == 1, F.lit(True)) \
            .otherwise(_edge_touches(outer, px, py))
        holes = F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0)))
        in_hole = F.exists(holes, lambda h: F.when((_edge_crossings(h, px, py) % 2) == 1,
                                                   ~_edge_touches(h, px, py))
                           .otherwise(F.lit(False)))
        return F.when(F.size(p) == 0, F.lit(False)).when(~in_outer, F.lit(False)) \
            .otherwise(~in_hole)

    return F.coalesce(F.exists(edge_geom, in_polygon), F.lit(False))
