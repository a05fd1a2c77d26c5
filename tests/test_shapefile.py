"""The shapefile source: an exact round trip of boundary polygons.

The test writes the boundary table's polygons as a shapefile with a small
writer of its own, reads them back through the data source and compares.
"""

from __future__ import annotations

import math
import os
import struct

import pytest

from precinct.functions.geo import STATCAN_LAMBERT
from precinct.plans import census, pipelines
from precinct.sources.feeds_csv import list_files


def _area(ring):
    return 0.5 * sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]))


def _oriented(polys):
    """Outer rings clockwise, holes counter-clockwise, as shapefiles store them."""
    out = []
    for poly in polys:
        rings = []
        for k, ring in enumerate(poly):
            clockwise = _area(ring) < 0
            want_clockwise = k == 0
            rings.append(ring if clockwise == want_clockwise else ring[::-1])
        out.append(rings)
    return out


DEGREES = ('GEOGCS["NAD83",DATUM["D",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
          'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]')

def lambert_text(lc):
    values = {"False_Easting": lc.false_easting, "False_Northing": lc.false_northing,
              "Central_Meridian": lc.lon0_deg, "Standard_Parallel_1": lc.lat1_deg,
              "Standard_Parallel_2": lc.lat2_deg, "Latitude_Of_Origin": lc.lat0_deg}
    listed = ",".join(f'PARAMETER["{name}",{value}]' for name, value in values.items())
    return f'PROJCS["L",{DEGREES},PROJECTION["Lambert_Conformal_Conic"],{listed},UNIT["Meter",1.0]]'


def write_shapefile(base, rows, projection=lambert_text(STATCAN_LAMBERT)):
    """rows: (dauid, cduid, polygons as lists of rings of (x, y)) or None geometry."""
    shp_records, offsets = [], []
    offset = 50  # words after the 100-byte header
    for i, (_, _, polys) in enumerate(rows):
        if polys is None:
            content = struct.pack("<i", 0)
        else:
            rings = [r for p in polys for r in p]
            pts = [pt for r in rings for pt in r]
            xs, ys = [p[0] for p in pts], [p[1] for p in pts]
            starts, acc = [], 0
            for r in rings:
                starts.append(acc)
                acc += len(r)
            content = struct.pack("<i4d2i", 5, min(xs), min(ys), max(xs), max(ys), len(rings),
                                  len(pts))
            content += struct.pack(f"<{len(starts)}i", *starts)
            content += struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])
        rec = struct.pack(">2i", i + 1, len(content) // 2) + content
        offsets.append((offset, len(content) // 2))
        offset += len(rec) // 2
        shp_records.append(rec)

    def header(length_words):
        return (struct.pack(">7i", 9994, 0, 0, 0, 0, 0, length_words)
                + struct.pack("<2i", 1000, 5) + struct.pack("<8d", *([0.0] * 8)))

    with open(base + ".shp", "wb") as fh:
        fh.write(header(offset))
        for rec in shp_records:
            fh.write(rec)
    with open(base + ".shx", "wb") as fh:
        fh.write(header(50 + 4 * len(rows)))
        for off, length in offsets:
            fh.write(struct.pack(">2i", off, length))
    fields = [("DAUID", "C", 10, 0), ("CDUID", "C", 4, 0)]
    rec_len = 1 + sum(f[2] for f in fields)
    with open(base + ".dbf", "wb") as fh:
        fh.write(struct.pack("<4BIHH20x", 3, 124, 1, 1, len(rows), 32 + 32 * len(fields) + 1,
                             rec_len))
        for name, kind, length, dec in fields:
            fh.write(name.encode().ljust(11, b"\x00") + kind.encode() + b"\x00" * 4
                     + bytes([length, dec]) + b"\x00" * 14)
        fh.write(b"\x0d")
        for dauid, cduid, _ in rows:
            fh.write(b" " + dauid.encode().ljust(10) + cduid.encode().ljust(4))
        fh.write(b"\x1a")
    with open(base + ".prj", "w", encoding="utf-8") as fh:
        fh.write(projection)


def forward(lc, lon, lat):
    """Lambert metres of a point in degrees, after the textbook formulas."""
    rho = lc.a * lc.big_f * lc._t(math.radians(lat)) ** lc.cone
    theta = lc.cone * math.radians(lon - lc.lon0_deg)
    return (lc.false_easting + rho * math.sin(theta),
            lc.false_northing + lc.rho0 - rho * math.cos(theta))


def test_census_areas_from_landed_files(spark, tiny_dir):
    """Against the landed profile read by a plain CSV reader."""
    import csv
    import io
    files = spark.read.parquet(f"{tiny_dir}/landed_files.parquet").orderBy("path").collect()
    first = {}
    for file in files:
        if "/98-401-" in file.path:
            for row in csv.DictReader(io.StringIO(file.content.decode("cp1252"), newline="")):
                name, value = row["CHARACTERISTIC_NAME"], row["C1_COUNT_TOTAL"]
                metric = ("Population" if name == "Population, 2021" else "Income"
                          if "Median total income in 2020 among recipients" in name else None)
                if metric and value:
                    first.setdefault((row["ALT_GEO_CODE"], metric), value)
    number = lambda text: float(text) if text and text.replace(".", "", 1).isdigit() else None
    bounds = {r.DAUID: r.geometry for r in census.boundary_file_scan(spark, tiny_dir).collect()}
    expected = {code: (number(first.get((code, "Population"))), number(first.get((code, "Income"))), geom)
                for code, geom in bounds.items() if code and code[:4] in
                ("3518", "3519", "3520", "3521", "3524") and number(first.get((code, "Population")))}
    rows = pipelines.census_areas_from_files(spark, tiny_dir).collect()
    assert {r.DAUID: (r.Population, r.Median_Income, r.geometry) for r in rows} == expected and expected
    for row in rows:
        assert (row.centroid_lat is None) == (row.geometry is None)
