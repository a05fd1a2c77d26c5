"""Local hot-spot scores of adjoining areas (the Getis-Ord Gi* statistic)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.session import materialize


def adjoining_areas(areas: DataFrame, key: str = "DAUID") -> DataFrame:
    """``a`` and ``b`` for every two areas with a vertex in common, both ways round.

    Vertices must be exactly equal; those of holes and further parts count.
    """
    corners = areas.select(key, F.explode(F.flatten(F.flatten("geometry"))).alias("v")) \
        .select(key, "v.x", "v.y").distinct()
    return corners.withColumnRenamed(key, "a").join(corners.withColumnRenamed(key, "b"), ["x", "y"]) \
        .filter("a != b").select("a", "b").distinct()


def hot_spots(rates: DataFrame, adjoining: DataFrame, key: str = "DAUID",
              rate: str = "rate_per_1k") -> DataFrame:
    """``(key, neighbourhood_areas, rate, z_score)`` for every area of ``rates``.

    An area's neighbourhood is the area itself and those of ``rates`` that adjoin
    it.  ``z_score`` says how many standard deviations the sum of its rates lies
    above what chance would give.  It is null where all rates are equal or every
    area is in the neighbourhood.
    """
    rates = materialize(rates.select(F.col(key), F.col(rate).alias("x")), "area-rates")
    around = (adjoining.join(rates.withColumnRenamed(key, "b"), "b").groupBy(F.col("a").alias(key))
              .agg(F.count("*").alias("others"), F.sum("x").alias("beside")))
    all_areas = rates.agg(F.count("*").alias("n"), F.avg("x").alias("m"), F.stddev_pop("x").alias("s"),
                          (F.min("x") < F.max("x")).alias("varied")).first()
    n, mean, deviation = all_areas.n, all_areas.m, all_areas.s
    k = F.coalesce("others", F.lit(0)) + 1
    local = F.col("x") + F.coalesce("beside", F.lit(0.0))
    z = F.lit(None).cast("double")
    if all_areas.varied:
        z = F.when(k < n, (local - mean * k) / (deviation * F.sqrt(k * (n - k) / F.lit(n - 1))))
    return rates.join(around, key, "left").select(
        key, k.cast("bigint").alias("neighbourhood_areas"), F.col("x").alias(rate), z.alias("z_score"))
