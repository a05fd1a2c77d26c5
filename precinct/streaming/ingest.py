"""Structured Streaming jobs over landed files.

Each job reads a folder of landed Parquet files as a stream, records the
files it has processed in a checkpoint, and writes one output folder per
micro-batch id with ``mode("overwrite")``, so a retried batch replaces its
own output and a restart neither loses nor repeats rows.  Files are taken
in arrival order (oldest first); ``max_files_per_trigger`` bounds a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from precinct.functions.dates import date_from_text
from precinct.functions.text import nullify, strip
from precinct.operators.feeds import TORONTO_SNAPSHOTS, UNIFIED_COLUMNS, FeedSpec, normalize
from precinct.operators.taxonomy import taxonomy_lookup


def _stream(spark: SparkSession, landing_dir: str, schema: StructType,
            max_files_per_trigger: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing_dir))


def _batch_writer(output_dir: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch)
        out.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={batch_id}")
    return write


def ingest_snapshots(spark: SparkSession, landing_dir: str, schema: StructType,
                     taxonomy: DataFrame, output_dir: str, checkpoint: str,
                     spec: FeedSpec = TORONTO_SNAPSHOTS, max_files_per_trigger: int = 1) -> None:
    """Normalise newly landed snapshot files and append them to ``output_dir``.

    Keeps no deduplication state: deduplication runs as a batch afterwards.
    Runs until every landed file is processed (``availableNow``).
    """
    lookup = taxonomy_lookup(taxonomy)

    def normalise(batch: DataFrame) -> DataFrame:
        return normalize(batch, spec, lookup).select("row_id", *UNIFIED_COLUMNS)

    query = (_stream(spark, landing_dir, schema, max_files_per_trigger)
             .writeStream.foreachBatch(_batch_writer(output_dir, normalise))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """The ingested offence table (all batches)."""
    return spark.read.parquet(output_dir).select("row_id", *UNIFIED_COLUMNS)


def daily_counts(spark: SparkSession, landing_dir: str, schema: StructType, output_dir: str,
                 checkpoint: str, max_files_per_trigger: int = 1,
                 late_limit: str | None = None) -> None:
    """Running incident counts per municipality and report day.

    Counts live in checkpointed streaming state; each batch writes the keys
    it changed.  By default there is no watermark, so rows arriving late for
    days already reported still update their counts, and state keeps one
    small row per municipality and day.  ``late_limit`` (such as
    ``"90 days"``) sets a watermark on the report day instead: state for
    older days is dropped and rows later than that limit are not counted.
    """
    rows = (_stream(spark, landing_dir, schema, max_files_per_trigger)
            .select(strip(nullify("Municipality")).alias("municipality"),
                    date_from_text("Report_Date").alias("report_day"))
            .filter(F.col("municipality").isNotNull() & F.col("report_day").isNotNull()))
    if late_limit is not None:
        rows = (rows.withColumn("_day_ts", F.col("report_day").cast("timestamp"))
                .withWatermark("_day_ts", late_limit))
        keys = ["municipality", "report_day", "_day_ts"]
    else:
        keys = ["municipality", "report_day"]
    counts = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("incidents"))
              .select("municipality", "report_day", "incidents"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(_batch_writer(output_dir, lambda b: b))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Latest count of each (municipality, report_day) across batches."""
    updates = spark.read.parquet(output_dir)
    return (updates.groupBy("municipality", "report_day")
            .agg(F.max_by("incidents", "batch_id").cast("long").alias("incidents")))


def first_seen_pairs(spark: SparkSession, landing_dir: str, schema: StructType, output_dir: str,
                     checkpoint: str, file_col: str = "snapshot_file",
                     max_files_per_trigger: int = 1) -> None:
    """Each (event, offence) pair once, with the snapshot that first carried it.

    One landed snapshot file per micro-batch, in arrival order, and the seen
    pairs are kept in checkpointed deduplication state, so a restart emits
    no pair twice.  A snapshot that landed as many files can be one batch with a
    higher ``max_files_per_trigger``, if no other snapshot waits beside it.
    """
    pairs = (_stream(spark, landing_dir, schema, max_files_per_trigger)
             .select(nullify("EVENT_UNIQUE_ID").alias("event_unique_id"),
                     F.col("CRIME_TYPE").alias("crime_type"),
                     F.col(file_col).alias("first_snapshot"))
             .filter(F.col("event_unique_id").isNotNull())
             .dropDuplicates(["event_unique_id", "crime_type"]))
    query = (pairs.writeStream.outputMode("append")
             .foreachBatch(_batch_writer(output_dir, lambda b: b))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_first_seen_pairs(spark: SparkSession, output_dir: str) -> DataFrame:
    """The emitted pairs; a pair seen in two batches keeps its first."""
    emitted = spark.read.parquet(output_dir)
    return (emitted.groupBy("event_unique_id", "crime_type")
            .agg(F.min_by("first_snapshot", "batch_id").alias("first_snapshot")))
