"""Clusters, models, snapshots, streaming and sources, checked against
brute-force versions, exact round trips or held-out data.  All rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random
import time

from pyspark.sql import functions as F

from precinct.functions import geo
from precinct.operators import census, clusters, models, profile, snapshots
from precinct.operators.feeds import TORONTO_SNAPSHOTS, UNIFIED_COLUMNS, normalize
from precinct.streaming import ingest


def test_linked_clusters_match_union_find(spark):
    day = dt.date(2024, 5, 1)
    pts = [(1, 0.0, 0.0, day), (2, 90.0, 0.0, day), (3, 180.0, 0.0, day), (4, 400.0, 0.0, day),
           (5, 400.0, 0.0, day), (6, 0.0, 0.0, dt.date(2024, 5, 2)), (7, 1000.0, 1000.0, day),
           (8, 1070.0, 1070.0, day), (9, 100.0, 0.0, dt.date(2024, 5, 2))]
    df = spark.createDataFrame(pts, "row_id long, x double, y double, d date")
    got = {r.row_id: (r.cluster_id, r.cluster_size) for r in clusters.linked_clusters(df).collect()}
    parent = {p[0]: p[0] for p in pts}

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    for a in pts:
        for b in pts:
            if a[0] < b[0] and a[3] == b[3] and math.hypot(a[1] - b[1], a[2] - b[2]) <= 100:
                parent[find(b[0])] = find(a[0])
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    expected = {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}
    assert got == expected


def test_naive_bayes_matches_direct_formula(spark):
    tax = [("Assault With Weapon", "Assault"), ("Assault", "Assault"),
           ("Theft Under", "Theft"), ("Theft Of Bike", "Theft"), ("Robbery", "Robbery")]
    labels = ["assault theft bike", "Weapon weapon", "zzz"]
    got = {r.label: (r.guess, r.probability) for r in models.naive_bayes_guess(
        spark.createDataFrame(tax, "label string, category string"),
        spark.createDataFrame([(x,) for x in labels], "label string")).collect()}
    import re
    tok = lambda s: re.findall(r"[^\W_]+", s.lower())
    cats = sorted({c for _, c in tax})
    vocab = {t for lab, _ in tax for t in tok(lab)}
    for lab in labels:
        scores = {}
        for c in cats:
            docs = [l for l, k in tax if k == c]
            toks = [t for l in docs for t in tok(l)]
            s = math.log(len(docs) / len(tax))
            for t in tok(lab):
                if t in vocab:
                    s += math.log((toks.count(t) + 1) / (len(toks) + len(vocab)))
            scores[c] = s
        best = min(cats, key=lambda c: (-scores[c], c))
        total = sum(math.exp(v - scores[best]) for v in scores.values())
        assert got[lab][0] == best and abs(got[lab][1] - 1 / total) < 1e-12


def test_snapshot_upsert_equals_sequential_merge(spark, tiny_dir):
    from precinct.plans.cleaning import normalize_toronto_snapshots
    rows = normalize_toronto_snapshots(spark, tiny_dir)
    names = sorted(r[0] for r in rows.select("source_file_name").distinct().collect())
    current = rows.limit(0).select(*snapshots.SNAPSHOT_COLUMNS)
    for name in names:
        current = snapshots.apply_snapshot(current, rows.filter(F.col("source_file_name") == name))
        current = current.checkpoint()
    again = snapshots.apply_snapshot(current, rows.filter(F.col("source_file_name") == names[-1]))
    direct = snapshots.latest_snapshot_rows(rows)
    assert sorted(current.collect()) == sorted(direct.collect()) == sorted(again.collect())


def _land(parts, folder):
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)
    files = sorted((f for f in os.listdir(folder) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(folder, f)))
    base = time.time() - len(files)
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (base + i, base + i))


def test_streaming_ingest_resumes_without_loss_or_repeat(spark, tiny_dir, scratch):
    snaps = spark.read.parquet(f"{tiny_dir}/toronto_snapshots.parquet")
    tax = spark.read.parquet(f"{tiny_dir}/offence_taxonomy.parquet")
    names = sorted(r[0] for r in snaps.select("snapshot_file").distinct().collect())
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    half = len(names) // 2
    _land([snaps.filter(F.col("snapshot_file") == n) for n in names[:half]], landing)
    ingest.ingest_snapshots(spark, landing, snaps.schema, tax, out, ckpt)
    _land([snaps.filter(F.col("snapshot_file") == n) for n in names[half:]], landing)
    ingest.ingest_snapshots(spark, landing, snaps.schema, tax, out, ckpt)
    got = ingest.read_ingested(spark, out)
    expected = normalize(snaps, TORONTO_SNAPSHOTS, tax).select("row_id", *UNIFIED_COLUMNS)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_streaming_pairs_and_daily_counts_match_batch(spark, tiny_dir, scratch):
    snaps = spark.read.parquet(f"{tiny_dir}/toronto_snapshots.parquet")
    names = sorted(r[0] for r in snaps.select("snapshot_file").distinct().collect())
    landing = os.path.join(scratch, "snaps")
    _land([snaps.filter(F.col("snapshot_file") == n) for n in names], landing)
    out, ckpt = os.path.join(scratch, "pairs"), os.path.join(scratch, "pairs_ckpt")
    ingest.first_seen_pairs(spark, landing, snaps.schema, out, ckpt)
    got = sorted(ingest.read_first_seen_pairs(spark, out).collect())
    batch = (snaps.filter(F.col("EVENT_UNIQUE_ID").isNotNull())
             .groupBy(F.col("EVENT_UNIQUE_ID").alias("event_unique_id"),
                      F.col("CRIME_TYPE").alias("crime_type"))
             .agg(F.min("snapshot_file").alias("first_snapshot")))
    assert got == sorted(batch.collect())

    york = spark.read.parquet(f"{tiny_dir}/york_occurrences.parquet")
    landing2 = os.path.join(scratch, "york")
    _land([york.filter(F.col("row_id") % 3 == k) for k in range(3)], landing2)
    out2, ckpt2 = os.path.join(scratch, "daily"), os.path.join(scratch, "daily_ckpt")
    ingest.daily_counts(spark, landing2, york.schema, out2, ckpt2)
    from precinct.functions.dates import date_from_text
    from precinct.functions.text import nullify, strip
    batch2 = (york.select(strip(nullify("Municipality")).alias("municipality"),
                          date_from_text("Report_Date").alias("report_day"))
              .dropna().groupBy("municipality", "report_day").agg(F.count(F.lit(1)).alias("incidents")))
    assert sorted(ingest.read_daily_counts(spark, out2).collect()) == sorted(batch2.collect())


def test_locate_points_matches_direct_containment(spark):
    squares = [("A", [[[{"x": 0.0, "y": 0.0}, {"x": 0.05, "y": 0.0}, {"x": 0.05, "y": 0.05},
                        {"x": 0.0, "y": 0.05}, {"x": 0.0, "y": 0.0}]]], 100.0),
               ("B", [[[{"x": 0.05, "y": 0.0}, {"x": 0.1, "y": 0.0}, {"x": 0.1, "y": 0.05},
                        {"x": 0.05, "y": 0.05}, {"x": 0.05, "y": 0.0}]]], 50.0)]
    areas = spark.createDataFrame(squares, "DAUID string, geometry array<array<array<struct<x:double,"
                                           "y:double>>>>, Population double")
    pts = spark.createDataFrame([(0.01, 0.01), (0.05, 0.02), (0.07, 0.04), (0.2, 0.2),
                                 (0.07, 0.04)], "lon double, lat double")
    got = {(r.lon, r.lat): r.DAUID for r in census.locate_points(pts, areas, cell_deg=0.02).collect()}
    assert got == {(0.01, 0.01): "A", (0.05, 0.02): "A", (0.07, 0.04): "B", (0.2, 0.2): None}
    per_area = {r.DAUID: (r.incidents, r.rate_per_1k)
                for r in census.incidents_per_area(pts, areas, 0.02).collect()}
    assert per_area == {"A": (2, 20.0), "B": (2, 40.0)}


def test_large_area_among_small_ones(spark):
    """A jagged ring with a hole over thousands of cells, around small squares."""
    rng = random.Random(8)
    ring = [(math.cos(t / 100 * math.pi) * r, math.sin(t / 100 * math.pi) * r)
            for t in range(200) for r in [rng.uniform(0.5, 1)]]
    hole = [(-0.2, -0.2), (0.2, -0.2), (0.2, 0.2), (-0.2, 0.2)]
    small = [[(x, x), (x + 0.03, x), (x + 0.03, x + 0.03), (x, x + 0.03)] for x in (-0.1, 0.0, 0.1)]
    shapes = {"Z": [[ring, hole]], "A": [[small[0]]], "B": [[small[1]], [small[2]]]}
    rows = [(name, [[[{"x": x, "y": y} for x, y in (*r, r[0])] for r in poly] for poly in polys])
            for name, polys in shapes.items()]
    areas = spark.createDataFrame(rows, "DAUID string, geometry array<array<array<struct<x:double,y:double>>>>")
    points = [(rng.uniform(-1.1, 1.1), rng.uniform(-1.1, 1.1)) for _ in range(1500)] + ring + hole \
        + [(rng.uniform(-0.25, 0.25), rng.uniform(-0.25, 0.25)) for _ in range(500)] + small[1]
    table = spark.createDataFrame(points, "lon double, lat double")
    direct = table.join(areas, geo.geometry_contains(F.col("geometry"), F.col("lon"), F.col("lat")), "left") \
        .groupBy("lon", "lat").agg(F.min("DAUID").alias("DAUID"))
    found = census.locate_points(table, areas, cell_deg=0.02).distinct()
    assert sorted(map(tuple, found.select("lon", "lat", "DAUID").collect()), key=str) \
        == sorted(map(tuple, direct.collect()), key=str)
    cells = census.area_cells(areas, 0.02)
    edges = cells.select(F.explode("_areas").alias("a")).select(
        F.size(F.flatten(F.flatten("a.edges"))).alias("n")).agg(F.max("n"), F.avg("n")).first()
    assert edges[1] < 30 < len(ring)


def test_rollup_levels_and_rolling_sum(spark):
    rows = [("Peel", "Theft", dt.date(2024, 1, 5)), ("Peel", "Theft", None),
            ("Peel", "Fraud", dt.date(2024, 3, 5)), ("York", "Theft", dt.date(2023, 12, 1))]
    df = spark.createDataFrame(rows, "region string, mapped_crime_category string, "
                                     "occurrence_date date")
    roll = profile.category_rollup(df).collect()
    for level in range(4):
        assert sum(r.incidents for r in roll if r.grouping_level == level) == 4
    assert sum(1 for r in roll if r.grouping_level == 0 and r.year is None) == 1
    rolling = {(r.region, r.month): (r.incidents, r.rolling_12)
               for r in profile.rolling_twelve_month_counts(df).collect()}
    assert rolling[("Peel", dt.date(2024, 2, 1))] == (0, 1)
    assert rolling[("Peel", dt.date(2024, 3, 1))] == (1, 2)
    assert len([k for k in rolling if k[0] == "Peel"]) == 3


def test_rolling_sum_over_long_gaps_and_missing_values(spark):
    rows = [("Peel", dt.date(2022, 11, 30)), ("Peel", dt.date(2022, 11, 30)), ("Peel", None),
            ("Peel", dt.date(2024, 1, 1)), (None, dt.date(2024, 1, 5)), (None, dt.date(2024, 3, 5)),
            ("York", None)]
    counts = profile.rolling_twelve_month_counts(
        spark.createDataFrame(rows, "region string, occurrence_date date"))
    assert dict(counts.dtypes) == {"region": "string", "month": "date", "incidents": "bigint",
                                   "rolling_12": "bigint"}
    found = sorted(map(tuple, counts.collect()), key=str)
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(10, 25)]
    expected = [("Peel", m, {0: 2, 14: 1}.get(i, 0), 2 if i < 12 else int(i == 14))
                for i, m in enumerate(months)]
    expected += [(None, dt.date(2024, m, 1), 0, 0) for m in (1, 2, 3)]
    assert found == sorted(expected, key=str)


def test_approximate_aggregates_within_bounds(spark, tiny_dir):
    from precinct.plans import cleaning, profiling
    approx = {(r.region, r.year): r.approx_identifiers
              for r in profiling.approx_distinct_events(spark, tiny_dir).collect()}
    u = cleaning.unified(spark, tiny_dir).withColumn("year", F.year("occurrence_date"))
    exact = {(r.region, r.year): r.n for r in u.groupBy("region", "year").agg(
        F.countDistinct("source_identifier").alias("n")).collect()}
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
    q = profiling.approx_daily_count_quantiles(spark, tiny_dir).collect()
    assert all(r.p50 <= r.p90 and r.days >= 1 for r in q)


def test_daily_counts_with_late_limit_keeps_in_time_rows(spark, tiny_dir, scratch):
    york = spark.read.parquet(f"{tiny_dir}/york_occurrences.parquet")
    landing = os.path.join(scratch, "york")
    _land([york], landing)
    out, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    ingest.daily_counts(spark, landing, york.schema, out, ckpt, late_limit="36500 days")
    from precinct.functions.dates import date_from_text
    from precinct.functions.text import nullify, strip
    batch = (york.select(strip(nullify("Municipality")).alias("municipality"),
                         date_from_text("Report_Date").alias("report_day"))
             .dropna().groupBy("municipality", "report_day").agg(F.count(F.lit(1)).alias("incidents")))
    assert sorted(ingest.read_daily_counts(spark, out).collect()) == sorted(batch.collect())


def test_incidents_by_area_year_sums_to_per_area(spark, tiny_dir):
    from precinct.plans import census as census_jobs
    by_year = census_jobs.incidents_by_area_year(spark, tiny_dir)
    totals = {r.DAUID: r.n for r in by_year.groupBy("DAUID").agg(F.sum("incidents").alias("n")).collect()}
    per_area = {r.DAUID: r.incidents for r in census_jobs.incidents_per_area(spark, tiny_dir).collect()
                if r.incidents > 0}
    assert totals == per_area


def test_ingested_snapshots_deduplicate_like_the_batch_job(spark, tiny_dir, scratch):
    from precinct.operators import quality
    from precinct.operators.feeds import FEEDS, ORDER_COLUMN, TORONTO_SNAPSHOTS
    from precinct.plans import cleaning
    snaps = spark.read.parquet(f"{tiny_dir}/toronto_snapshots.parquet")
    tax = spark.read.parquet(f"{tiny_dir}/offence_taxonomy.parquet")
    names = sorted(r[0] for r in snaps.select("snapshot_file").distinct().collect())
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    _land([snaps.filter(F.col("snapshot_file") == n) for n in names], landing)
    ingest.ingest_snapshots(spark, landing, snaps.schema, tax, out, ckpt)
    ingested = ingest.read_ingested(spark, out).withColumn(ORDER_COLUMN, F.struct(
        F.lit(TORONTO_SNAPSHOTS.rank).alias("feed"), F.col("source_file_name").alias("file"),
        F.col("row_id").alias("row")))
    others = [normalize(spark.read.parquet(f"{tiny_dir}/{t}.parquet"), spec, tax)
              for t, spec in FEEDS.items() if t != "toronto_snapshots"]
    union = others[0]
    for part in others[1:] + [ingested.select(*others[0].columns)]:
        union = union.unionByName(part)
    got = cleaning.clean_from_unified(quality.filter_valid(union))
    batch = cleaning.clean_incidents(spark, tiny_dir)
    assert sorted(got.collect()) == sorted(batch.collect())


def test_streams_resume_without_double_counting(spark, tiny_dir, scratch):
    york = spark.read.parquet(f"{tiny_dir}/york_occurrences.parquet")
    landing, out, ckpt = (os.path.join(scratch, n) for n in ("york", "daily", "daily_ckpt"))
    _land([york.filter(F.col("row_id") % 2 == 0)], landing)
    ingest.daily_counts(spark, landing, york.schema, out, ckpt)
    _land([york.filter(F.col("row_id") % 2 == 1)], landing)
    ingest.daily_counts(spark, landing, york.schema, out, ckpt)
    from precinct.functions.dates import date_from_text
    from precinct.functions.text import nullify, strip
    batch = (york.select(strip(nullify("Municipality")).alias("municipality"),
                         date_from_text("Report_Date").alias("report_day"))
             .dropna().groupBy("municipality", "report_day").agg(F.count(F.lit(1)).alias("incidents")))
    assert sorted(ingest.read_daily_counts(spark, out).collect()) == sorted(batch.collect())

    snaps = spark.read.parquet(f"{tiny_dir}/toronto_snapshots.parquet")
    names = sorted(r[0] for r in snaps.select("snapshot_file").distinct().collect())
    landing2, out2, ckpt2 = (os.path.join(scratch, n) for n in ("snaps", "pairs", "pairs_ckpt"))
    half = len(names) // 2
    _land([snaps.filter(F.col("snapshot_file") == n) for n in names[:half]], landing2)
    ingest.first_seen_pairs(spark, landing2, snaps.schema, out2, ckpt2)
    _land([snaps.filter(F.col("snapshot_file") == n) for n in names[half:]], landing2)
    ingest.first_seen_pairs(spark, landing2, snaps.schema, out2, ckpt2)
    emitted = spark.read.parquet(out2)
    assert emitted.count() == emitted.select("event_unique_id", "crime_type").distinct().count()


def test_kmeans_assigns_every_located_point_to_its_nearest_centre(spark, tiny_dir):
    from precinct.functions.text import nullify, parse_double
    from precinct.plans import models as model_jobs
    rows = model_jobs.kmeans_hotspots(spark, tiny_dir).collect()
    york = spark.read.parquet(f"{tiny_dir}/york_occurrences.parquet").select(
        "row_id", parse_double(nullify("x")).alias("x"), parse_double(nullify("y")).alias("y"))
    points = {r.row_id: (r.x, r.y) for r in york.collect() if r.x is not None and r.y is not None}
    assert {r.row_id for r in rows} == set(points)
    centres = {r.cluster: (r.centre_x, r.centre_y) for r in rows}
    for r in rows:
        x, y = points[r.row_id]
        d = {c: (cx - x) ** 2 + (cy - y) ** 2 for c, (cx, cy) in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6
        assert abs(math.sqrt(d[r.cluster]) - r.distance_m) < 1e-6
    assert rows[0].iterations >= 1


def test_forecast_matches_least_squares_by_hand(spark, tiny_dir):
    import numpy as np
    from precinct.plans import models as model_jobs
    from precinct.plans.profiling import _york
    got = {r.municipality: r for r in model_jobs.monthly_count_forecast(spark, tiny_dir).collect()}
    york = _york(spark, tiny_dir).filter(F.col("municipality").isNotNull() & F.col("d").isNotNull())
    monthly = {}
    for r in york.select("municipality", F.trunc("d", "month").alias("m")).collect():
        monthly.setdefault(r.municipality, {}).setdefault(r.m, 0)
        monthly[r.municipality][r.m] += 1

    def idx(d):
        return (d.year - 1970) * 12 + d.month - 1
    for muni, counts in monthly.items():
        lo, hi = min(counts), max(m for c in monthly.values() for m in c)
        series = [(i, counts.get(dt.date(1970 + i // 12, i % 12 + 1, 1), 0))
                  for i in range(idx(lo), idx(hi) + 1)]
        xs = np.array([i for i, _ in series], dtype=float)
        ys = np.array([n for _, n in series], dtype=float)
        nxt = idx(hi) + 1
        if len(series) > 1:
            slope, intercept = np.polyfit(xs, ys, 1)
            want = max(intercept + slope * nxt, 0.0)
        else:
            want = max(ys.mean(), 0.0)
        assert abs(got[muni].forecast - round(want, 2)) <= 0.011, muni
        assert got[muni].history_months == len(series)


def test_clearance_scores_every_incident(spark, tiny_dir):
    from precinct.plans import models as model_jobs
    rows = model_jobs.clearance_classifier(spark, tiny_dir).collect()
    assert len(rows) == spark.read.parquet(f"{tiny_dir}/york_occurrences.parquet").count()
    assert all(0.0 <= r.p_solved <= 1.0 for r in rows)
    assert rows[0].test_auc is None or 0.0 <= rows[0].test_auc <= 1.0


def test_daily_count_quantiles_meet_rank_bounds(spark, tiny_dir):
    from precinct.plans import profiling
    from precinct.plans.profiling import _york
    york = _york(spark, tiny_dir).filter(F.col("municipality").isNotNull() & F.col("d").isNotNull())
    daily = {}
    for r in york.groupBy("municipality", "d").count().collect():
        daily.setdefault(r.municipality, []).append(r["count"])
    for r in profiling.approx_daily_count_quantiles(spark, tiny_dir).collect():
        counts = daily[r.municipality]
        assert r.days == len(counts)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(c < v for c in counts) / len(counts)
            at_most = sum(c <= v for c in counts) / len(counts)
            assert below <= q + 0.01 and at_most >= q - 0.01


def test_label_guesses_on_the_tables_match_direct_formula(spark, tiny_dir):
    import re
    from precinct.plans import cleaning
    from precinct.plans import models as model_jobs
    tax = [(r.label, r.category) for r in
           spark.read.parquet(f"{tiny_dir}/offence_taxonomy.parquet").collect()]
    labels = [r.label for r in cleaning.unmapped_types(spark, tiny_dir).collect()]
    got = {r.label: (r.guess, r.probability)
           for r in model_jobs.unmapped_label_category_guess(spark, tiny_dir).collect()}
    assert set(got) == set(labels)

    def tok(s):
        return re.findall(r"[^\W_]+", s.lower())
    cats = sorted({c for _, c in tax})
    vocab = {t for lab, _ in tax for t in tok(lab)}
    docs = {c: [lab for lab, k in tax if k == c] for c in cats}
    toks = {c: [t for lab in docs[c] for t in tok(lab)] for c in cats}
    for lab in labels:
        scores = {}
        for c in cats:
            s = math.log(len(docs[c]) / len(tax))
            for t in tok(lab):
                if t in vocab:
                    s += math.log((toks[c].count(t) + 1) / (len(toks[c]) + len(vocab)))
            scores[c] = s
        best = min(cats, key=lambda c: (-scores[c], c))
        total = sum(math.exp(v - scores[best]) for v in scores.values())
        assert got[lab][0] == best and abs(got[lab][1] - 1 / total) < 1e-9, lab


def test_linked_clusters_on_the_tables_match_union_find(spark, odd_dir):
    from precinct.plans import models as model_jobs
    from precinct.plans.profiling import _york
    pts = [(r.row_id, r.x, r.y, r.d) for r in _york(spark, odd_dir).collect()
           if r.x is not None and r.y is not None and r.d is not None]
    parent = {p[0]: p[0] for p in pts}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    by_day = {}
    for p in pts:
        by_day.setdefault(p[3], []).append(p)
    for day_pts in by_day.values():
        for i, a in enumerate(day_pts):
            for b in day_pts[i + 1:]:
                if (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= 100.0 ** 2:
                    ra, rb = find(a[0]), find(b[0])
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in pts:
        groups.setdefault(find(p[0]), []).append(p[0])
    expected = {m: (min(g), len(g)) for g in groups.values() if len(g) > 1 for m in g}
    got = {r.row_id: (r.cluster_id, r.cluster_size)
           for r in model_jobs.linked_incident_clusters(spark, odd_dir).collect()}
    assert got == expected


def _python_contains(polys, px, py):
    """Ray casting with edges counted as inside and hole interiors outside."""
    def on_edge(ring):
        n = len(ring)
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            if ((x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0
                    and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)):
                return True
        return False

    def odd(ring):
        n, c = len(ring), 0
        for i in range(n):
            (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
            if (y1 > py) != (y2 > py) and px < (x2 - x1) * (py - y1) / (y2 - y1) + x1:
                c += 1
        return c % 2 == 1

    for poly in polys:
        if not poly:
            continue
        if not (odd(poly[0]) or on_edge(poly[0])):
            continue
        if any(odd(h) and not on_edge(h) for h in poly[1:]):
            continue
        return True
    return False


def test_incidents_per_area_match_direct_containment(spark, tiny_dir):
    from precinct.plans import census as census_jobs
    from precinct.plans import cleaning
    areas = [(r.DAUID, [[[(v.x, v.y) for v in ring] for ring in poly] for poly in r.geometry])
             for r in census_jobs.census_areas(spark, tiny_dir).collect() if r.geometry is not None]
    areas.sort()
    counts = {}
    for r in cleaning.clean_incidents(spark, tiny_dir).select("lon", "lat").collect():
        if r.lon is None or r.lat is None:
            continue
        for dauid, polys in areas:
            if _python_contains(polys, r.lon, r.lat):
                counts[dauid] = counts.get(dauid, 0) + 1
                break
    got = {r.DAUID: r.incidents for r in census_jobs.incidents_per_area(spark, tiny_dir).collect()
           if r.incidents > 0}
    assert got == counts
