"""Jobs over landed map pages and the yearly export of clean incidents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from precinct.operators.feeds import UNIFIED_COLUMNS, UNIFIED_SCHEMA
from precinct.plans.cleaning import clean_incidents
from precinct.plans.pipelines import export_by_year
from precinct.session import scratch_path
from precinct.sources.geojson import flatten_feature_pages
from precinct.sources.sinks import read_csv
from precinct.sources.tables import read_table

# Properties kept from the landed crime-map pages, with their types.
PAGE_PROPERTIES = {"OBJECTID": "long", "DESCRIPTION": "string", "CITY": "string", "DATE": "long"}


def geojson_points_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per map feature with its properties and point coordinates."""
    return flatten_feature_pages(read_table(spark, data_dir, "feature_pages"), PAGE_PROPERTIES)


def year_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents of 2020 to the current year, written as one folder for
    each year and read back with the year of their folder."""
    path = scratch_path(spark, f"by-year-{uuid.uuid4().hex}")
    export_by_year(clean_incidents(spark, data_dir), path)
    return read_csv(spark, path, f"{UNIFIED_SCHEMA}, year int").select("year", *UNIFIED_COLUMNS)
