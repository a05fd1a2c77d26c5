"""Census profile pivot, boundary filtering, geometry and area joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.functions.geo import (
    UTM_17N, edges_contain, geometry_bbox, geometry_edges, lambert_to_lonlat_geometry,
    lonlat_to_utm_geometry, planar_centroid, utm_to_lonlat)
from precinct.functions.rates import rate_per_1k
from precinct.functions.text import nullify, parse_double
from precinct.session import materialize

# Census divisions of the study area (first four digits of an area code).
DIVISION_PREFIXES = ("3518", "3519", "3520", "3521", "3524")

POPULATION_NAME = "Population, 2021"
INCOME_TEXT = "Median total income in 2020 among recipients"


def metric_filter(profile: DataFrame, order: str = "CHARACTERISTIC_ID") -> DataFrame:
    """Profile rows of the population and median-income characteristics.

    ``(ALT_GEO_CODE, <order>, metric, value)``; value is the raw text.
    """
    name = F.col("CHARACTERISTIC_NAME")
    metric = (F.when(name == POPULATION_NAME, F.lit("Population"))
              .when(name.contains(INCOME_TEXT), F.lit("Median_Income")))
    return (profile.select("ALT_GEO_CODE", order, metric.alias("metric"),
                           F.col("C1_COUNT_TOTAL").alias("value"))
            .filter(F.col("metric").isNotNull()))


def pivot(filtered: DataFrame, order: str = "CHARACTERISTIC_ID") -> DataFrame:
    """Wide ``(ALT_GEO_CODE, Population, Median_Income)`` from the first
    non-null raw value (lowest ``order``) of each metric.

    One ``groupBy``: ``min_by`` skips rows whose ordering key is null, so each
    metric's ordering is only set on its own non-null rows.
    """
    value = nullify("value")

    def first_value(metric: str) -> Column:
        present = (F.col("metric") == metric) & value.isNotNull()
        return F.min_by(value, F.when(present, F.col(order)))

    wide = filtered.groupBy("ALT_GEO_CODE").agg(first_value("Population").alias("_pop"),
                                                first_value("Median_Income").alias("_inc"))
    return (wide.filter(F.col("_pop").isNotNull() | F.col("_inc").isNotNull())
            .select("ALT_GEO_CODE", parse_double("_pop").alias("Population"),
                    parse_double("_inc").alias("Median_Income")))


def prefix_filter(boundaries: DataFrame, prefixes=DIVISION_PREFIXES) -> DataFrame:
    """Areas whose DAUID starts with one of the division prefixes."""
    return boundaries.filter(F.substring("DAUID", 1, 4).isin(*prefixes))


def reproject_polygons(areas: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Replace Lambert-metre geometry by (longitude, latitude) degrees."""
    return areas.withColumn(geometry, lambert_to_lonlat_geometry(F.col(geometry)))


def with_centroids(areas: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add ``centroid_lat`` and ``centroid_lon`` from degree geometry.

    The area-weighted centroid is taken in UTM zone 17N metres (straight
    edges between projected vertices) and converted back to degrees.
    """
    utm = lonlat_to_utm_geometry(F.col(geometry), UTM_17N)
    df = areas.withColumn("_c", planar_centroid(utm))
    df = df.withColumn("_cx", F.col("_c.x")).withColumn("_cy", F.col("_c.y"))
    df = utm_to_lonlat(df, "_cx", "_cy", lon="centroid_lon", lat="centroid_lat")
    return df.drop("_c", "_cx", "_cy")


def join_census(areas: DataFrame, wide: DataFrame) -> DataFrame:
    """Inner join of areas to census values on DAUID = ALT_GEO_CODE."""
    return (areas.join(wide, areas["DAUID"] == wide["ALT_GEO_CODE"], "inner")
            .drop("ALT_GEO_CODE"))


def populated(areas: DataFrame) -> DataFrame:
    """Areas with a positive population (NaN counts as null)."""
    pop = F.col("Population")
    return areas.filter(pop.isNotNull() & ~F.isnan(pop) & (pop > 0))


def totals(areas: DataFrame) -> DataFrame:
    """Area count and total population."""
    return areas.agg(F.count(F.lit(1)).alias("areas"),
                     F.sum("Population").cast("double").alias("total_population"))


def area_cells(areas: DataFrame, cell_deg: float, geometry: str = "geometry") -> DataFrame:
    """One row per grid cell: the areas that may reach into it, sorted by DAUID,
    as ``(_cx, _cy, _areas array<struct<DAUID, bbox, edges>>)``.

    A cell has only the edges that a line from one of its points to the right can
    meet, so a large area is not copied whole into all its cells.  They are first
    divided by rows of cells, then by cells.
    """
    s = F.lit(float(cell_deg))
    box = lambda low, high: F.explode(F.sequence(F.floor(F.col(f"bb.{low}") / s),
                                                 F.floor(F.col(f"bb.{high}") / s)))
    # A cell's border belongs to it on all sides, and rounding may not lose an edge.
    slack = float(cell_deg) * 1e-6

    def meeting(keep):
        return F.filter(F.transform("edges", lambda poly: F.transform(
            poly, lambda ring: F.filter(ring, keep))), lambda poly: F.size(poly[0]) > 0)

    low_y, low_x = F.col("_cy") * s - slack, F.col("_cx") * s - slack
    in_row = lambda e: ((F.greatest(e["y1"], e["y2"]) >= low_y)
                        & (F.least(e["y1"], e["y2"]) <= low_y + s + 2 * slack))
    df = (areas.filter(F.col(geometry).isNotNull())
          .select("DAUID", geometry_bbox(F.col(geometry)).alias("bb"),
                  F.filter(geometry_edges(F.col(geometry)), lambda poly: F.size(poly) > 0).alias("edges"))
          .filter(F.col("bb.min_x").isNotNull()))
    rows = df.select("*", box("min_y", "max_y").alias("_cy")).withColumn("edges", meeting(in_row))
    cells = rows.select("*", box("min_x", "max_x").alias("_cx")).withColumn(
        "edges", meeting(lambda e: F.greatest(e["x1"], e["x2"]) >= low_x))
    return cells.filter(F.size("edges") > 0).groupBy("_cx", "_cy").agg(
        F.array_sort(F.collect_list(F.struct("DAUID", "bb", "edges"))).alias("_areas"))


def locate_points(points: DataFrame, areas: DataFrame, lon: str = "lon", lat: str = "lat",
                  cell_deg: float = 0.01) -> DataFrame:
    """Add ``DAUID``: the smallest area id whose polygon contains (lon, lat).

    Points look up only the areas of their own grid cell, skip areas whose
    bounding box misses them, and run the edge test on the rest; edges and
    vertices count as inside, holes' interiors do not.  Points in no area
    get null.  The cell table is written once, so that Spark knows its size and
    broadcasts it only where it is small.
    """
    cells = materialize(area_cells(areas, cell_deg), "area-cells")
    s = F.lit(float(cell_deg))
    keyed = (points.withColumn("_cx", F.floor(F.col(lon) / s))
             .withColumn("_cy", F.floor(F.col(lat) / s)))
    joined = keyed.join(cells, ["_cx", "_cy"], "left")
    px, py = F.col(lon), F.col(lat)

    def hit(a):
        bb = a["bb"]
        in_box = (px >= bb["min_x"]) & (px <= bb["max_x"]) & (py >= bb["min_y"]) & (py <= bb["max_y"])
        return in_box & edges_contain(a["edges"], px, py)

    first_hit = F.try_element_at(F.filter("_areas", hit), F.lit(1))
    return joined.withColumn("DAUID", first_hit["DAUID"]).drop("_cx", "_cy", "_areas")


def incidents_per_area(points: DataFrame, areas: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """``(DAUID, incidents, rate_per_1k)`` for every area, zero included.

    Identical points are counted together first (a partial aggregate), so a
    location holding many rows is tested against the polygons once.
    """
    located = (points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
               .groupBy("lon", "lat").agg(F.count(F.lit(1)).alias("_n")))
    hits = locate_points(located, areas.select("DAUID", "geometry"), cell_deg=cell_deg)
    counts = hits.filter(F.col("DAUID").isNotNull()).groupBy("DAUID").agg(
        F.sum("_n").alias("incidents"))
    return (areas.select("DAUID", "Population").join(counts, "DAUID", "left")
            .select("DAUID", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
                    rate_per_1k(F.coalesce("incidents", F.lit(0)), F.col("Population"))
                    .alias("rate_per_1k")))


def incidents_per_area_by(points: DataFrame, areas: DataFrame, keys: list[str],
                          cell_deg: float = 0.01) -> DataFrame:
    """``(DAUID, *keys, incidents, rate_per_1k)`` for each area and key value
    that has incidents (no zero rows).  Identical points with equal keys are
    counted together before the polygon test."""
    located = (points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
               .groupBy("lon", "lat", *keys).agg(F.count(F.lit(1)).alias("_n")))
    hits = locate_points(located, areas.select("DAUID", "geometry"), cell_deg=cell_deg)
    counts = hits.filter(F.col("DAUID").isNotNull()).groupBy("DAUID", *keys).agg(
        F.sum("_n").alias("incidents"))
    return (counts.join(areas.select("DAUID", "Population"), "DAUID")
            .select("DAUID", *keys, F.col("incidents").cast("long"),
                    rate_per_1k(F.col("incidents"), F.col("Population")).alias("rate_per_1k")))
