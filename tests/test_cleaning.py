"""Cleaning operators on small hand-built feeds (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from precinct.operators import dedup, quality, taxonomy
from precinct.operators.feeds import (DURHAM, HALTON, PEEL, YORK, ORDER_COLUMN, UNIFIED_COLUMNS,
                                      normalize, union_feeds, with_load_rank)
from precinct.operators.ranking import global_rank

TAXONOMY = [("Assault", "Assault"), ("Robbery", "Robbery"), ("Abe", "Other Thing"),
            ("Theft Under $5000", "Theft")]


def _tax(spark):
    return spark.createDataFrame(TAXONOMY, "label string, category string")


def test_map_category_rules(spark):
    labels = spark.createDataFrame([(" Assault ",), ("assault",), ("NAN",), (None,),
                                    ("Assault ",), ("Unknown",)], "raw_label string")
    got = {r.raw_label: r.category for r in taxonomy.map_labels(labels, _tax(spark)).collect()}
    assert got == {" Assault ": "Assault", "assault": "Other", "NAN": "Other", None: "Other",
                   "Assault ": "Assault", "Unknown": "Other"}


def test_unmapped_types_sorted_distinct_stripped(spark):
    rows = spark.createDataFrame([("Assault",), (" Zed ",), ("Abe",), ("  ",), (None,), ("Zed",)],
                                 "original_crime_type string")
    got = sorted(r.label for r in taxonomy.unmapped_types(rows, _tax(spark)).collect())
    assert got == ["Zed"]


def test_file_label_registry(spark):
    df = spark.createDataFrame([("Durham_Assaults",), ("Durham_Mischief",)], "source_file string")
    got = [r[0] for r in df.select(taxonomy.file_label("source_file")).collect()]
    assert got == ["Assaults", "Other"]


def _durham(spark):
    cols = ["row_id", "source_file", "event_unique_id", "occurrence_year", "occurrence_month",
            "occurrence_day", "municipality", "lat", "lon", "offence"]
    rows = [(1, "Durham_Assaults", "D1", "2024", "Mar", "5", " Ajax ", "43.9", "-78.9", None),
            (2, "Durham_Assaults", "D2", "2024", "March", None, "Whitby", "N/A", "-78.9",
             "Assault "),
            (3, "Durham_Mischief", None, None, "Mar", "5", "Oshawa", "43.9", "-78.8", "Mischief")]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'row_id' else 'string'}"
                                                 for c in cols))


def test_normalize_durham(spark):
    out = {r.row_id: r for r in normalize(_durham(spark), DURHAM, _tax(spark)).collect()}
    assert out[1].original_crime_type == "Assaults" and out[1].mapped_crime_category == "Assaults"
    assert out[1].municipality == "Ajax" and out[1].occurrence_date == dt.date(2024, 3, 5)
    assert out[2].occurrence_date == dt.date(2024, 1, 1) and out[2].lat is None
    assert out[2].original_crime_type == "Assault "
    assert out[3].mapped_crime_category == "Other" and out[3].source_identifier is None


def test_peel_uses_epoch_column_when_present(spark):
    rows = [(1, "Peel_Crime_Map_Data", "7", "2024-01-02", None, "Robbery", "Brampton", "43.7",
             "-79.7")]
    schema = ("row_id long, source_file string, OBJECTID string, OccurrenceDate string, "
              "OccDate string, Description string, Municipality string, lat string, lon string")
    out = normalize(spark.createDataFrame(rows, schema), PEEL, _tax(spark)).first()
    assert out.occurrence_date is None and out.mapped_crime_category == "Robbery"


def test_quarantine_reasons_in_schema_order(spark):
    rows = [("f", "1", "R", "Assault", "Assault", None, None, None, "M"),
            ("f", "2", "R", "Assault", "Assault", None, 0.0, 0.0, " ")]
    df = spark.createDataFrame(rows, "source_file_name string, source_identifier string, "
                               "region string, original_crime_type string, "
                               "mapped_crime_category string, occurrence_date date, lat double, "
                               "lon double, municipality string")
    q = quality.quarantine_invalid(df).collect()
    assert [r.validation_errors for r in q] == ["not_nullable on [lat]; not_nullable on [lon]"]
    assert quality.filter_valid(df).count() == 1
    summary = {r.reason: r.rows_failing for r in quality.validation_summary(df).collect()}
    assert summary == {"not_nullable on [lat]": 1, "not_nullable on [lon]": 1, "*total*": 2}


def _unified(spark, rows):
    schema = ("source_file_name string, source_identifier string, region string, "
              "original_crime_type string, mapped_crime_category string, occurrence_date date, "
              "lat double, lon double, municipality string, rank int")
    df = spark.createDataFrame(rows, schema)
    order = F.struct(F.col("rank").alias("feed"), F.col("source_file_name").alias("file"),
                     F.col("rank").alias("row"))
    return df.withColumn(ORDER_COLUMN, order).drop("rank")


def test_deduplicate_multi_offence(spark):
    d1 = dt.date(2024, 1, 1)
    rows = [("a", "X", "Halton", "Robbery", "Robbery", None, 1.0, 1.0, "M", 1),
            ("a", "X", "Halton", "Assault", "Assault", d1, 1.0, 1.0, "M", 2),
            ("a", "X", "Peel", "Assault", "Assault", d1, 1.0, 1.0, "M", 3),
            ("a", "Y", "Halton", "Assault", "Assault", d1, 1.0, 1.0, "M", 4),
            ("a", "Y", "Halton", "Assaults", "Assaults", d1, 1.0, 1.0, "M", 5),
            ("a", "Z", "Peel", "Theft", "Theft", None, 1.0, 1.0, "M", 6),
            ("a", "Z", "Peel", "Theft", "Theft", d1, 1.0, 1.0, "M", 7)]
    out = {r.source_identifier: r for r in dedup.deduplicate_incidents(_unified(spark, rows)).collect()}
    assert out["X"].original_crime_type == "Assault && Robbery"
    assert out["X"].mapped_crime_category == "MULTIPLE" and out["X"].occurrence_date is None
    assert out["Y"].original_crime_type == "Assault && Assaults"
    assert out["Z"].occurrence_date is None and out["Z"].mapped_crime_category == "Theft"
    by_region = dedup.deduplicate_incidents(_unified(spark, rows), keys=("region", "source_identifier"))
    assert by_region.count() == 4


def test_dedup_is_idempotent_without_multiple(spark):
    rows = [("a", str(i % 5), "Peel", "Theft", "Theft", None, 1.0, 1.0, "M", i) for i in range(20)]
    once = dedup.deduplicate_incidents(_unified(spark, rows))
    again = dedup.deduplicate_incidents(once.withColumn(
        ORDER_COLUMN, F.struct(F.lit(1).alias("feed"), F.col("source_file_name").alias("file"),
                               F.lit(1).alias("row"))))
    assert sorted(once.collect()) == sorted(again.collect())


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    ranked = global_rank(df, [F.col("k")], "r").orderBy("r").collect()
    assert [r.r for r in ranked] == list(range(1, 5001))
    keys = [r.k for r in ranked]
    assert keys == sorted(keys)


def test_union_and_load_rank_on_tables(spark, tiny_dir):
    from precinct.plans import cleaning
    u = cleaning.union_feeds(spark, tiny_dir)
    total = sum(spark.read.parquet(f"{tiny_dir}/{t}.parquet").count()
                for t in ["durham_offences", "halton_offences", "peel_offences",
                          "toronto_history", "toronto_snapshots", "york_occurrences"])
    ranks = sorted(r.load_rank for r in u.select("load_rank").collect())
    assert ranks == list(range(1, total + 1))
    valid = cleaning.filter_valid(spark, tiny_dir).count()
    invalid = cleaning.quarantine_invalid(spark, tiny_dir).count()
    assert valid + invalid == total


def test_clean_incidents_one_row_per_identifier(spark, odd_dir):
    from precinct.plans import cleaning
    clean = cleaning.clean_incidents(spark, odd_dir)
    assert clean.count() == clean.select("source_identifier").distinct().count()
    assert clean.columns == list(UNIFIED_COLUMNS)


def test_york_reprojection_nulls(spark):
    rows = [(1, "York_A", "Y1", "Assaults", "2024-01-02", "625755", "4880434", "King"),
            (2, "York_A", None, "Assaults", "junk", None, "4880434", "King")]
    schema = ("row_id long, source_file string, UniqueIdentifier string, Occurrence_Type string, "
              "Occurrence_Date string, x string, y string, Municipality string")
    out = {r.row_id: r for r in normalize(spark.createDataFrame(rows, schema), YORK, _tax(spark)).collect()}
    assert abs(out[1].lat - 44.06628804) < 1e-7 and abs(out[1].lon + 79.42973360) < 1e-7
    assert out[2].lat is None and out[2].lon is None and out[2].source_identifier is None


def test_halton_uses_latitude_columns(spark):
    rows = [(1, "Halton_Crime_Map_Data", "7", "1704067200000.0", " Assault ", "Milton", "43.5",
             "-79.8", "None", "None")]
    schema = ("row_id long, source_file string, OBJECTID string, DATE string, DESCRIPTION string, "
              "CITY string, Latitude string, Longitude string, lat string, lon string")
    out = normalize(spark.createDataFrame(rows, schema), HALTON, _tax(spark)).first()
    assert (out.lat, out.lon) == (43.5, -79.8)
    assert out.occurrence_date == dt.date(2024, 1, 1) and out.mapped_crime_category == "Assault"
    assert union_feeds([normalize(spark.createDataFrame(rows, schema), HALTON, _tax(spark))]).count() == 1
    assert with_load_rank(normalize(spark.createDataFrame(rows, schema), HALTON, _tax(spark))) \
        .first().load_rank == 1


def test_clean_incidents_shuffle_only_wanted_columns(spark, tiny_dir):
    from precinct.plans import cleaning
    places = cleaning.clean_incidents(spark, tiny_dir, ["lat", "lon"])
    whole = cleaning.clean_incidents(spark, tiny_dir).select("lat", "lon")
    assert sorted(places.collect()) == sorted(whole.collect())
    grouped = places._jdf.queryExecution().optimizedPlan().toString().split("Union")[0]
    assert "lat" in grouped and "municipality" not in grouped
