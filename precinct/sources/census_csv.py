"""The landed census profile CSV: three columns of a large single-byte file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROFILE_COLUMNS = ("ALT_GEO_CODE", "CHARACTERISTIC_ID", "CHARACTERISTIC_NAME", "C1_COUNT_TOTAL")


def read_census_profile(spark: SparkSession, path: str, encoding: str = "iso-8859-1") -> DataFrame:
    """The profile rows as text, area codes kept as text.

    The published file is Windows-1252; its codes, numbers and the matched
    characteristic names are ASCII, so ISO-8859-1 (which Spark reads without
    extra settings) decodes them identically.  Only the needed columns are
    parsed, and the scan splits across tasks like any CSV.
    """
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("encoding", encoding).option("escape", '"').csv(path))
    return raw.select(F.col("ALT_GEO_CODE").cast("string"),
                      F.col("CHARACTERISTIC_ID").try_cast("long").alias("CHARACTERISTIC_ID"),
                      F.col("CHARACTERISTIC_NAME"), F.col("C1_COUNT_TOTAL"))
