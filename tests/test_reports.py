"""Municipal reports and proximity against their reference SQL and hand cases."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pytest

from precinct.operators import proximity, reports as rep
from precinct.plans import reports

REPORT_QUERIES = {
    "prepare_occurrences": (reports.prepare_occurrences, reports.PREPARE_OCCURRENCES_SQL),
    "flag_near_sites": (reports.flag_near_sites, reports.FLAG_NEAR_SITES_SQL),
    "exclude_near_sites": (reports.exclude_near_sites, reports.EXCLUDE_NEAR_SITES_SQL),
    "incidents_by_municipality": (reports.incidents_by_municipality,
                                  reports.INCIDENTS_BY_MUNICIPALITY_SQL),
    "incidents_by_type": (reports.incidents_by_type, reports.INCIDENTS_BY_TYPE_SQL),
    "violent_counts": (reports.violent_counts, reports.VIOLENT_COUNTS_SQL),
    "shootings_by_year": (reports.shootings_by_year, reports.SHOOTINGS_BY_YEAR_SQL),
    "hate_crimes_by_year": (reports.hate_crimes_by_year, reports.HATE_CRIMES_BY_YEAR_SQL),
    "per_capita_rate": (reports.per_capita_rate, reports.PER_CAPITA_RATE_SQL),
    "violent_rate": (reports.violent_rate, reports.VIOLENT_RATE_SQL),
    "yoy_change": (reports.yoy_change, reports.YOY_CHANGE_SQL),
    "status_breakdown": (reports.status_breakdown, reports.STATUS_BREAKDOWN_SQL),
    "location_distribution": (reports.location_distribution, reports.LOCATION_DISTRIBUTION_SQL),
    "property_vs_person": (reports.property_vs_person, reports.PROPERTY_VS_PERSON_SQL),
    "near_site_summary": (reports.near_site_summary, reports.NEAR_SITE_SUMMARY_SQL),
    "site_incident_counts": (reports.site_incident_counts, reports.SITE_INCIDENT_COUNTS_SQL),
    "nearest_site_distance": (reports.nearest_site_distance, reports.NEAREST_SITE_DISTANCE_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def duck(folder):
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", sorted(REPORT_QUERIES))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_report_matches_reference_sql(spark, tiny_dir, odd_dir, name, which):
    folder = tiny_dir if which == "tiny" else odd_dir
    job, sql = REPORT_QUERIES[name]
    got = rows_of(job(spark, folder))
    expected = sorted((tuple(_norm(x) for x in r) for r in duck(folder).sql(sql).fetchall()),
                      key=repr)
    assert got == expected


def _prepared(spark, rows):
    # Made-up occurrences for the hand-worked report case.
    schema = ("row_id long, year int, municipality string, near_site boolean, status string")
    return spark.createDataFrame(rows, schema)


def test_report_hand_case(spark):
    rows = [(1, 2021, "Newmarket", False, "Solved"), (2, 2023, "Newmarket", False, "Open"),
            (3, 2023, "Newmarket", False, "Open"), (4, None, "Newmarket", False, "Open"),
            (5, 2023, "King", False, "Open"), (6, 2021, "Elsewhere", False, "Open")]
    df = _prepared(spark, rows)
    by = {(r.municipality, r.year): (r.incidents, r.total)
          for r in rep.incidents_by_municipality(df).filter("variant = 'all'").collect()}
    assert by[("Newmarket", 2021)] == (1, 3) and by[("Newmarket", 2023)] == (2, 3)
    assert by[("Elsewhere", 2023)] == (0, 1) and by[("King", 2021)] == (0, 1)
    pops = spark.createDataFrame([("Newmarket", 87942), ("King", 27333)],
                                 "municipality string, population long")
    rates = {(r.municipality, r.year): (r.rate, r.total_rate) for r in
             rep.with_rates(rep.incidents_by_municipality(df), pops).filter("variant = 'all'")
             .collect()}
    assert rates[("Newmarket", 2021)] == (0.01, 0.03) and rates[("Newmarket", 2023)] == (0.02, 0.03)
    assert rates[("King", 2023)] == (0.04, 0.04) and rates[("Elsewhere", 2021)] == (0.0, 0.0)
    yoy = {r.municipality: r.change_pct for r in
           rep.yoy_change(rep.incidents_by_municipality(df)).filter("variant = 'all'").collect()}
    assert yoy == {"Newmarket": 100.0, "Elsewhere": -100.0, "King": None}
    status = {r.municipality: r.total for r in rep.status_breakdown(df).filter("variant = 'all'")
              .collect()}
    assert status == {"Newmarket": 4, "Elsewhere": 1, "King": 1}


def test_solved_share_rounds_half_even(spark):
    rows = [(i, 2024, "Aurora", False, "Solved" if i == 0 else "Open") for i in range(16)]
    got = rep.status_breakdown(_prepared(spark, rows)).filter("variant = 'all'").first()
    assert got.solved_pct == 6.2


def test_flag_near_sites_inclusive_and_never_multiplies(spark):
    sites = spark.createDataFrame([("A", "mall", 625555.0, 4880834.0),
                                   ("B", "mall", 623000.0, 4880000.0),
                                   ("C", "mall", 623000.0, 4879200.0)],
                                  "site_name string, site_kind string, x double, y double")
    pts = spark.createDataFrame([(1, 626055.0, 4880834.0), (2, 626056.0, 4880834.0),
                                 (3, None, 4880834.0), (4, 622970.0, 4879575.0)],
                                "row_id long, x double, y double")
    flagged = {r.row_id: r.near_site for r in proximity.flag_near_sites(pts, sites).collect()}
    assert flagged == {1: True, 2: False, 3: False, 4: True}
    counts = {r.site_name: r.incidents for r in proximity.site_incident_counts(pts, sites).collect()}
    assert counts == {"A": 1, "B": 1, "C": 1}


@pytest.mark.parametrize("n_sites", [1, 3, 60, 900])
def test_nearest_site_equals_direct_search(spark, n_sites):
    sites = [(f"S{i:03d}", 600000.0 + (i * 7919) % 40000, 4840000.0 + (i * 104729) % 40000)
             for i in range(n_sites)] + [("none", None, 1.0)]
    pts = [(i, 600000.0 + (i * 3571) % 45000, 4840000.0 + (i * 2749) % 45000) for i in range(300)]
    pts += [(300, 0.0, 0.0), (301, -1e9, 5e12), (302, 1e200, 3.0)]
    odd = [(400, math.inf, 1.0), (401, None, 1.0), (402, 2.0, -math.inf)]
    table = spark.createDataFrame(pts + odd, "row_id long, x double, y double")
    got = {r.row_id: r for r in proximity.nearest_site(
        table, spark.createDataFrame(sites, "site_name string, x double, y double")).collect()}
    for i, x, y in pts:
        want = min((math.hypot(sx - x, sy - y), s) for s, sx, sy in sites[:-1])
        assert math.isclose(got[i].distance_m, want[0]) and (i > 299 or got[i].site_name == want[1])
    assert [(got[i].site_name, got[i].distance_m) for i in (400, 402)] == [("S000", math.inf)] * 2
    assert len(got) == len(pts) + 2
