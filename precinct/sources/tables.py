"""Read the landed Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("durham_offences", "halton_offences", "peel_offences",
               "toronto_history", "toronto_snapshots", "york_occurrences")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
