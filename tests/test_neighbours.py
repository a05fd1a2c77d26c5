"""Near pairs on the sphere and hot spots of adjoining areas, against direct computation."""

import math
import random

import pytest
from pyspark.sql import functions as F

from precinct.operators import near_pairs
from precinct.operators.hot_spots import adjoining_areas, hot_spots


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * near_pairs.EARTH_RADIUS * math.asin(math.sqrt(h))


@pytest.mark.parametrize(("metres", "crowded"), [(250.0, 1000), (250.0, 3), (400_000.0, 1000)])
def test_near_pairs_equal_all_pairs(spark, monkeypatch, metres, crowded):
    monkeypatch.setattr(near_pairs, "CROWDED", crowded)
    rng, step = random.Random(int(metres) + crowded), math.degrees(metres / near_pairs.EARTH_RADIUS)
    centres = [(43.6, -79.4), (0, 180), (0, 0), (89.999, 10), (-90, 0), (60, -180), (90 - step, 50)]
    rows = [(0, "A", 1, None, 3.0), (1, "B", 1, 91.0, 3.0), (2, "B", 1, 90.5, 3.0), (3, "A", None, 0.0, 0.0)]
    for i in range(4, 700):
        lat, lon = rng.choice(centres)
        lat = max(-90.0, min(90.0, lat + rng.uniform(-2, 2) * step))
        lon += rng.uniform(-2, 2) * step / max(math.cos(math.radians(lat)), 0.01)
        rows.append((i, rng.choice("ABC"), rng.randrange(2), lat, (lon + 180) % 360 - 180))
    points = spark.createDataFrame(rows, "id int, region string, day int, lat double, lon double")
    found = near_pairs.pairs_within(points, metres, ["day"], "region", ["id"]).collect()
    valid = [r for r in rows if r[2] is not None and r[3] is not None and abs(r[3]) <= 90]
    expected = {(a[0], b[0]): distance(a[3:], b[3:]) for a in valid for b in valid
                if a[1] < b[1] and a[2] == b[2] and distance(a[3:], b[3:]) <= metres}
    assert len(found) == len(expected) > 100
    assert {(r.id_a, r.id_b): r.distance_m for r in found} == pytest.approx(expected, abs=1e-6)


def test_only_the_pairs_themselves_need_a_large_join(spark):
    points = spark.range(20_000).selectExpr("id", "cast(id % 3 as string) as region", "id % 50 as day",
                                            "43 + id / 1e5 as lat", "-79 - id / 1e5 as lon")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        pairs = near_pairs.pairs_within(points, 250.0, ["day"], "region", ["id"])
        plan = pairs._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 1 and plan.count("BroadcastHashJoin") == 2


def square(x, y, size=1.0):
    return [[{"x": x + a * size, "y": y + b * size} for a, b in ((0, 0), (0, 1), (1, 1), (1, 0), (0, 0))]]


def test_hot_spots_equal_the_formula(spark):
    rng = random.Random(4)
    places = {f"{i}{j}": (i, j) for i in range(5) for j in range(5) if rng.random() < 0.8}
    rows = [(name, [square(float(x), float(y))]) for name, (x, y) in places.items()]
    rows += [("none", None), ("far", [square(50.0, 50.0), square(0.0, 5.0)])]
    kind = "array<array<array<struct<x:double,y:double>>>>"
    adjoining = adjoining_areas(spark.createDataFrame(rows, f"DAUID string, geometry {kind}"))
    corners = {name: {(p["x"], p["y"]) for poly in geom or [] for ring in poly for p in ring}
               for name, geom in rows}
    rates = {name: rng.randrange(40) / 4 for name, _ in rows if name != rows[0][0]}
    table = spark.createDataFrame(list(rates.items()), "DAUID string, rate_per_1k double")
    n, mean = len(rates), sum(rates.values()) / len(rates)
    s = math.sqrt(sum(x * x for x in rates.values()) / n - mean ** 2)
    for factor in (1.0, 3.0):
        scaled = table.withColumn("rate_per_1k", F.col("rate_per_1k") * factor)
        for row in hot_spots(scaled, adjoining).collect():
            around = [o for o in rates if o == row.DAUID or corners[o] & corners[row.DAUID]]
            k, local = len(around), sum(rates[o] for o in around)
            assert row.neighbourhood_areas == k
            assert row.z_score == pytest.approx((local - mean * k) / (s * math.sqrt((n * k - k * k) / (n - 1))))


def test_hot_spots_without_a_score(spark):
    pair = spark.createDataFrame([("a", "b"), ("b", "a")], "a string, b string")
    make = lambda rows: spark.createDataFrame(rows, "DAUID string, rate_per_1k double")
    for rows in ([], [("a", 1.0)], [("a", 0.1), ("b", 0.1), ("c", 0.1)], [("a", 1.0), ("b", 2.0)]):
        assert [r.z_score for r in hot_spots(make(rows), pair).collect()] == [None] * len(rows)
