"""Model and clustering jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.dates import date_from_text
from precinct.functions.text import nullify, parse_double, strip
from precinct.operators import clusters, models
from precinct.plans.cleaning import unmapped_types
from precinct.session import use_utc
from precinct.sources.tables import read_table


def _york(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    raw = read_table(spark, data_dir, "york_occurrences")
    hour = F.regexp_extract(nullify("Time"), r"^\s*([0-9]{1,2}):", 1)
    return raw.select(
        "row_id",
        date_from_text("Occurrence_Date").alias("d"),
        strip(nullify("Municipality")).alias("municipality"),
        nullify("Occurrence_Type").alias("occurrence_type"),
        nullify("Location_Code").alias("location_code"),
        nullify("Status").alias("status"),
        F.when(hour != "", hour.cast("int")).alias("hour"),
        parse_double(nullify("x")).alias("x"),
        parse_double(nullify("y")).alias("y"))


def unmapped_label_category_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """A suggested taxonomy category for each unmapped offence label."""
    labels = unmapped_types(spark, data_dir)
    return models.naive_bayes_guess(read_table(spark, data_dir, "offence_taxonomy"), labels)


def linked_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """York incidents linked by same day and 100 m distance, transitively."""
    pts = _york(spark, data_dir).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("d").isNotNull())
    return clusters.linked_clusters(pts, 100.0)


def kmeans_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located York incidents partitioned into spatial hotspot clusters."""
    return models.kmeans_hotspots(_york(spark, data_dir), k=8)


def clearance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each York incident is solved, from a logistic regression."""
    return models.clearance_classifier(_york(spark, data_dir))


def monthly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's incident count per municipality from its monthly history."""
    york = _york(spark, data_dir).filter(F.col("municipality").isNotNull() & F.col("d").isNotNull())
    monthly = (york.groupBy("municipality", F.trunc("d", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("incidents")))
    # Every history runs to the last month of all, so that all forecasts are for
    # the same month.
    last = monthly.agg(F.max("month")).first()[0]
    span = monthly.groupBy("municipality").agg(F.min("month").alias("_lo"),
                                                F.lit(last).cast("date").alias("_hi"))
    months = span.select("municipality", F.explode(
        F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month"))
    filled = (months.join(monthly, ["municipality", "month"], "left")
              .withColumn("incidents", F.coalesce("incidents", F.lit(0))))
    return models.monthly_forecast(filled)
