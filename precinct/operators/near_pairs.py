"""Pairs of points near each other on the sphere, without comparing all of them.

The sphere is cut into bands a few times as high as the wanted distance, and each
band into equal cells at least as many times as wide as that distance there.  Cells
therefore widen in degrees towards the poles, and the last one of a band meets the
first at the date line.  A point can only have partners in the cells that it is
within the distance of, which for most points is their own alone or one more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.session import materialize

EARTH_RADIUS = 6_371_008.8
CELL = 3            # height and least width of a cell, in wanted distances
CROWDED = 1000      # points of one cell and key that are compared in one go


def sphere_distance(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between points in degrees."""
    half = lambda a, b: F.sin(F.radians(b - a) / 2)
    chord = half(lat1, lat2) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2) ** 2
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _reach(lat: Column, angle: float) -> Column:
    """How far in degrees of longitude points within ``angle`` can lie."""
    far = F.abs(lat) + math.degrees(angle)
    return F.when(far >= 90, 180.0).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(angle)) / F.cos(F.radians(lat))))))


def pairs_within(points: DataFrame, metres: float, same: list[str], ordered: str,
                 columns: list[str]) -> DataFrame:
    """Pairs of points at most ``metres`` apart, equal in the columns ``same``, the
    first of which has the smaller ``ordered``.

    Returns ``<column>_a`` and ``<column>_b`` for each of ``columns``, the columns
    ``same`` and ``distance_m``.  Points are in ``lat`` and ``lon``, in degrees;
    those that are null or out of range, or null in ``same``, have no partner.
    """
    angle = metres / EARTH_RADIUS * (1 + 1e-9)      # rounding must not lose a pair
    near = math.degrees(angle)
    height = CELL * near
    band = lambda lat: F.floor((lat + 90) / height)
    # The widest reach of a band is at its edge nearest to a pole.
    edge = lambda b: F.greatest(F.abs(b * height - 90), F.abs((b + 1) * height - 90))
    cells = lambda b: F.greatest(F.lit(1), F.floor(
        360 / CELL / _reach(F.least(edge(b), F.lit(90.0)), angle)))
    column = lambda lon, n: F.floor((lon + 180) / 360 * n)
    key = [*same, "band", "cell"]

    points = points.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)) \
        .select(*same, "lat", "lon", *columns, F.col(ordered).alias("_order"))
    own = points.withColumn("band", band(F.col("lat"))).withColumn("n", cells(F.col("band"))) \
        .withColumn("cell", F.pmod(column(F.col("lon"), F.col("n")), F.col("n")))
    # Written first, so that Spark knows how small it is and joins it without a shuffle.
    crowded = materialize(own.groupBy(*key).count().filter(F.col("count") > CROWDED)
                          .select(*key, F.ceil(F.col("count") / CROWDED).alias("parts")), "crowded-cells")
    parts = F.coalesce("parts", F.lit(1))
    b = own.join(crowded, key, "left").withColumn("part", F.pmod(F.xxhash64(*columns), parts)) \
        .select(*key, "part", *[F.col(c).alias(f"{c}_b") for c in (*columns, "lat", "lon", "_order")])

    around = points.withColumn("band", F.explode(F.sequence(band(F.col("lat") - near), band(F.col("lat") + near)))) \
        .withColumn("n", cells(F.col("band"))).withColumn("reach", _reach(F.col("lat"), angle))
    low, high = (column(F.col("lon") + sign * F.col("reach"), F.col("n")) for sign in (-1, 1))
    adjoining = F.array_distinct(F.transform(F.sequence(low, high), lambda c: F.pmod(c, F.col("n"))))
    a = around.withColumn("cell", F.explode(adjoining)).join(crowded, key, "left") \
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))) \
        .select(*key, "part", *[F.col(c).alias(f"{c}_a") for c in (*columns, "lat", "lon", "_order")])

    distance = sphere_distance(*map(F.col, ("lat_a", "lon_a", "lat_b", "lon_b")))
    return (a.join(b, [*key, "part"])
            .filter((F.col("_order_a") < F.col("_order_b")) & (F.abs(F.col("lat_a") - F.col("lat_b")) <= near))
            .withColumn("distance_m", distance)
            .filter(F.col("distance_m") <= metres)
            .select(*same, *[f"{c}_{side}" for c in columns for side in "ab"], "distance_m"))
