"""Successive Toronto year-to-date snapshots: merge and change log.

A snapshot republishes every offence of the year so far.  Merging applies
snapshots in name order as upserts keyed by event id; the change log
compares each snapshot's per-event content with the previous snapshot's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct.functions.text import nullify
from precinct.operators.dimensions import bounded_broadcast

SNAPSHOT_COLUMNS = ("row_id", "source_file_name", "source_identifier", "original_crime_type",
                    "mapped_crime_category", "occurrence_date", "lat", "lon")


def latest_snapshot_rows(normalized: DataFrame) -> DataFrame:
    """For each event, its rows from the latest snapshot that contains it.

    Equivalent to applying every snapshot in order as an upsert: one
    aggregate of the latest snapshot per event and a join back.
    """
    rows = normalized.filter(F.col("source_identifier").isNotNull())
    latest = rows.groupBy("source_identifier").agg(F.max("source_file_name").alias("_latest"))
    return (rows.join(latest, "source_identifier")
            .filter(F.col("source_file_name") == F.col("_latest"))
            .select(*SNAPSHOT_COLUMNS))


def apply_snapshot(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One upsert step: the snapshot's rows replace all rows of its events."""
    incoming = snapshot.filter(F.col("source_identifier").isNotNull()).select(*SNAPSHOT_COLUMNS)
    events = incoming.select("source_identifier").distinct()
    kept = current.join(events, "source_identifier", "left_anti").select(*SNAPSHOT_COLUMNS)
    return kept.unionByName(incoming)


def change_log(raw: DataFrame, file_col: str = "snapshot_file") -> DataFrame:
    """Events ``added``, ``removed`` or ``changed`` between consecutive snapshots.

    An event's content in a snapshot is the set of distinct raw
    ``(CRIME_TYPE, OCC_DATE_AGOL, LAT_WGS84, LONG_WGS84)`` tuples of its rows.
    """
    rows = raw.select(F.col(file_col).alias("snapshot_file"),
                      nullify("EVENT_UNIQUE_ID").alias("event_unique_id"),
                      F.struct("CRIME_TYPE", "OCC_DATE_AGOL", "LAT_WGS84", "LONG_WGS84").alias("t"))
    content = (rows.filter(F.col("event_unique_id").isNotNull())
               .groupBy("snapshot_file", "event_unique_id")
               .agg(F.array_sort(F.collect_set("t")).alias("content")))
    # The snapshot list is one row per landed snapshot: small and bounded.
    order = rows.select("snapshot_file").distinct()
    nxt = order.select("snapshot_file", F.lead("snapshot_file").over(
        Window.orderBy("snapshot_file")).alias("next_file"))
    prev = (content.join(bounded_broadcast(nxt), "snapshot_file")
            .filter(F.col("next_file").isNotNull())
            .select(F.col("next_file").alias("snapshot_file"), "event_unique_id",
                    F.col("content").alias("prev_content")))
    both = content.join(prev, ["snapshot_file", "event_unique_id"], "full_outer")
    change = (F.when(F.col("prev_content").isNull(), F.lit("added"))
              .when(F.col("content").isNull(), F.lit("removed"))
              .when(F.col("content") != F.col("prev_content"), F.lit("changed")))
    return (both.select("snapshot_file", "event_unique_id", change.alias("change"))
            .filter(F.col("change").isNotNull()))
