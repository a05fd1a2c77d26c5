"""Distance tests between incidents and busy sites, in planar metres.

Sites are bucketed into square cells one radius wide and copied to their
3 x 3 neighbourhood, then collected into one array per cell.  Each incident
looks up only its own cell (an equi-join on the cell key, broadcast when the
cell table is proven small) and tests the few sites in that array, so the
work per incident does not grow with the number of sites and incident rows
are never multiplied.
"""

from __future__ import annotations

import functools
import math
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.operators.dimensions import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from precinct.session import materialize

_NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _cell(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(float(size))).cast("long")


def site_cells(sites: DataFrame, radius: float, name: str = "site_name",
               x: str = "x", y: str = "y") -> DataFrame:
    """One row per cell: ``(_cx, _cy, _sites array<struct<name, x, y>>)``.

    Each site appears in the nine cells around its own, so any point within
    ``radius`` of a site finds it in the point's own cell.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx, dy in _NEIGHBOURS])
    return (sites.select(F.col(name).alias("name"), F.col(x).cast("double").alias("x"),
                         F.col(y).cast("double").alias("y"))
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
            .withColumn("_o", F.explode(offsets))
            .select((_cell(F.col("x"), radius) + F.col("_o.dx")).alias("_cx"),
                    (_cell(F.col("y"), radius) + F.col("_o.dy")).alias("_cy"),
                    F.struct("name", "x", "y").alias("_s"))
            .groupBy("_cx", "_cy").agg(F.collect_list("_s").alias("_sites")))


# Cell keys for rows without coordinates: far below any real cell, spread
# over 1024 values so that, in a shuffle join, they do not all land in one
# task.  They never match a site cell.
_NO_CELL = -(2 ** 62)


def _with_cell_sites(points: DataFrame, sites: DataFrame, radius: float, x: str, y: str,
                     max_broadcast_cells: int) -> DataFrame:
    cells = bounded_broadcast(site_cells(sites, radius), max_broadcast_cells)
    located = F.col(x).isNotNull() & F.col(y).isNotNull()
    spread = F.lit(_NO_CELL) + F.pmod(F.monotonically_increasing_id(), F.lit(1024))
    keyed = (points.withColumn("_cx", F.when(located, _cell(F.col(x), radius)).otherwise(spread))
             .withColumn("_cy", F.when(located, _cell(F.col(y), radius)).otherwise(F.lit(0))))
    return keyed.join(cells, ["_cx", "_cy"], "left").drop("_cx", "_cy")


def _within(s: Column, x: Column, y: Column, radius: float) -> Column:
    dx, dy = s["x"] - x, s["y"] - y
    return dx * dx + dy * dy <= F.lit(float(radius) * float(radius))


def flag_near_sites(points: DataFrame, sites: DataFrame, radius: float = 500.0,
                    x: str = "x", y: str = "y", out: str = "near_site",
                    max_broadcast_cells: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``out``: true when (x, y) is within ``radius`` (inclusive) of any site.

    Null coordinates give false.  One output row per input row.
    """
    joined = _with_cell_sites(points, sites, radius, x, y, max_broadcast_cells)
    near = F.coalesce(F.exists("_sites", lambda s: _within(s, F.col(x), F.col(y), radius)),
                      F.lit(False))
    return joined.withColumn(out, near & F.col(x).isNotNull() & F.col(y).isNotNull()) \
        .drop("_sites")


def exclude_near_sites(flagged: DataFrame, flag: str = "near_site") -> DataFrame:
    """Rows not flagged as near a site (rows without coordinates stay)."""
    return flagged.filter(~F.col(flag))


def site_incident_counts(points: DataFrame, sites: DataFrame, radius: float = 500.0,
                         x: str = "x", y: str = "y",
                         max_broadcast_cells: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows within ``radius`` of each site, zero included; a row near two
    sites counts for both."""
    joined = _with_cell_sites(points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()),
                              sites, radius, x, y, max_broadcast_cells)
    hits = joined.select(F.explode(F.filter(
        "_sites", lambda s: _within(s, F.col(x), F.col(y), radius))).alias("_s"))
    counts = hits.groupBy(F.col("_s.name").alias("site_name")).agg(
        F.count(F.lit(1)).alias("incidents"))
    return (sites.select("site_name", "site_kind").join(counts, "site_name", "left")
            .select("site_name", "site_kind",
                    F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents")))


def nearest_site(points: DataFrame, sites: DataFrame, key: str = "row_id", x: str = "x",
                 y: str = "y", start_cell: float | None = None) -> DataFrame:
    """``(key, site_name, distance_m)``: the closest site to each located point.

    Ties go to the smaller site name.  The search runs in rounds over square
    cells.  Each point looks through the sites of its own cell and the eight
    around it, held in one array; if the nearest is closer than a cell is wide,
    no other site can be nearer and the point is done.  The rest go on to cells
    eight times wider, and after a few rounds to cells as wide as the data.  To a
    point at an infinite coordinate all sites are equally far.
    """
    located = points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(key, x, y)
    placed = sites.select("site_name", F.col("x").cast("double").alias("x"),
                          F.col("y").cast("double").alias("y")).filter(_finite("x", "y"))
    low_x, high_x, low_y, high_y, n, name = placed.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count("*"), F.min("site_name")).first()
    far = located.filter(~_finite(x, y)).select(
        key, F.lit(name).cast("string").alias("site_name"), F.lit(math.inf).alias("distance_m"))
    if not n:
        return far.limit(0)
    remaining = located.filter(_finite(x, y))
    # Cells that hold a few sites each if these are spread evenly.
    size = start_cell or max(high_x - low_x, high_y - low_y, 1.0) / math.sqrt(n) * 2
    sx, sy = F.col(x), F.col(y)
    found = [far]
    for last in (False, False, False, True):
        if last:
            reach = remaining.agg(F.max(F.greatest(F.abs(sx), F.abs(sy)))).first()[0] or 0.0
            size = 3 * max(reach, *map(abs, (low_x, high_x, low_y, high_y)), 1.0)
        near = F.array_min(F.transform("_sites", lambda s: F.struct(
            F.hypot(s["x"] - sx, s["y"] - sy).alias("d"), s["name"].alias("name"))))
        best = materialize(_with_cell_sites(remaining, placed, size, x, y, DEFAULT_BROADCAST_ROWS)
                           .select(key, x, y, near.alias("_b")), "nearest")
        done = F.coalesce(F.col("_b.d") < size, F.lit(False))
        found.append(best.filter(done).select(key, F.col("_b.name").alias("site_name"),
                                              F.col("_b.d").alias("distance_m")))
        remaining = best.filter(~done).select(key, x, y)
        if last or remaining.isEmpty():
            break
        size *= 8
    return functools.reduce(DataFrame.unionByName, found)


def _finite(*columns: str) -> Column:
    return functools.reduce(operator.and_, [F.abs(F.col(c)) < math.inf for c in columns])
