"""Whole jobs with their outputs, and CSV feed routing (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from precinct.operators.taxonomy import UnmappedLabelsError
from precinct.plans import cleaning, pipelines
from precinct.sources.tables import read_table

FEEDS = ["durham_offences", "halton_offences", "peel_offences", "toronto_history",
         "toronto_snapshots", "york_occurrences"]


def test_run_cleaning_writes_clean_and_quarantine(spark, tiny_dir, scratch):
    with pytest.raises(UnmappedLabelsError):
        pipelines.run_cleaning_from_dir(spark, tiny_dir, scratch)
    assert not os.path.exists(os.path.join(scratch, "unified"))
    summary = pipelines.run_cleaning_from_dir(spark, tiny_dir, scratch, allow_failures=True)
    clean = spark.read.option("header", True).csv(os.path.join(scratch, "unified"))
    quarantine = spark.read.option("header", True).csv(os.path.join(scratch, "quarantine"))
    assert clean.count() == cleaning.clean_incidents(spark, tiny_dir).count()
    assert quarantine.count() == cleaning.quarantine_invalid(spark, tiny_dir).count()
    assert summary["dedup"]["rows_after"] == clean.count()


def test_run_cleaning_stops_on_empty_input(spark, tiny_dir, scratch):
    feeds = {n: read_table(spark, tiny_dir, n).limit(0) for n in FEEDS}
    with pytest.raises(pipelines.EmptyInputError):
        pipelines.run_cleaning(spark, feeds, read_table(spark, tiny_dir, "offence_taxonomy"),
                               scratch, allow_failures=True)


def test_export_by_year_folders(spark, tiny_dir, scratch):
    clean = cleaning.clean_incidents(spark, tiny_dir)
    pipelines.export_by_year(clean, scratch, 2020, 2027)
    years = sorted(int(p.split("=")[1]) for p in glob.glob(os.path.join(scratch, "year=*")))
    expected = sorted(r[0] for r in clean.select(F.year("occurrence_date")).distinct().collect()
                      if r[0] is not None and 2020 <= r[0] <= 2027)
    assert years == expected
    back = spark.read.option("header", True).csv(scratch)
    assert back.count() == clean.filter(F.year("occurrence_date").between(2020, 2027)).count()


def test_run_census_writes_features(spark, tiny_dir, scratch):
    out = os.path.join(scratch, "areas")
    totals = pipelines.run_census(spark, out, data_dir=tiny_dir)
    lines = [json.loads(r.value) for r in spark.read.text(out).collect()]
    assert len(lines) == totals["areas"]
    assert all(f["type"] == "Feature" for f in lines)
    assert abs(sum(f["properties"]["Population"] for f in lines) - totals["total_population"]) < 1e-6
