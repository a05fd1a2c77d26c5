"""Batch jobs over the Toronto year-to-date snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.operators import snapshots
from precinct.plans.cleaning import normalize_toronto_snapshots
from precinct.session import materialize, scratch_path
from precinct.sources.tables import read_table
from precinct.sources.versioned import read_versioned, update_buckets

CURRENT_SCHEMA = ("row_id bigint, source_file_name string, source_identifier string, "
                  "original_crime_type string, mapped_crime_category string, "
                  "occurrence_date date, lat double, lon double")


def upsert_snapshots(normalized: DataFrame, table_dir: str) -> list[str]:
    """Merge snapshots into the table of current offences, one at a time in
    ascending name order, and return their names.

    A snapshot replaces all rows of the events that it has; rows without an event
    id are left out.  Only the buckets of those events are written anew, and a
    reader sees the table before or after a snapshot.  Applying one again changes
    nothing.
    """
    rows = materialize(normalized.filter(F.col("source_identifier").isNotNull())
                       .select(*snapshots.SNAPSHOT_COLUMNS), "snapshots")
    names = [r[0] for r in rows.select("source_file_name").distinct()
             .orderBy("source_file_name").collect()]
    for name in names:
        update_buckets(rows.filter(F.col("source_file_name") == name), table_dir,
                       "source_identifier", snapshots.apply_snapshot)
    return names


def read_current_snapshot_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current offences as ``upsert_snapshots`` left them."""
    return read_versioned(spark, table_dir, CURRENT_SCHEMA)


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of current offences after merging every snapshot into a new one."""
    path = scratch_path(spark, f"current-{uuid.uuid4().hex}")
    upsert_snapshots(normalize_toronto_snapshots(spark, data_dir), path)
    return read_current_snapshot_table(spark, path)


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events added, removed or changed between consecutive snapshots."""
    return snapshots.change_log(read_table(spark, data_dir, "toronto_snapshots"))
