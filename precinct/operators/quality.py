"""Schema gates, row validation and quarantine.

Validation never leaves the executors: each row carries an array of failure
reasons built from column expressions, valid rows are those with an empty
array, and counts come from one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.functions.text import is_bad_double, is_bad_long

# Declared numeric columns of each feed table.
RAW_NUMERIC_COLUMNS = {
    "durham_offences": {
        "report_year": "long", "report_day": "long", "report_hour": "long",
        "occurrence_year": "long", "occurrence_day": "long", "occurrence_hour": "long",
        "ObjectId": "long", "lat": "double", "lon": "double", "x": "double", "y": "double",
    },
    "halton_offences": {
        "OBJECTID": "long", "DATE": "long", "Latitude": "double", "Longitude": "double",
        "lat": "double", "lon": "double",
    },
    "peel_offences": {
        "OBJECTID": "long", "OccDate": "long", "OccDateUTC": "long", "OccurrenceHour": "long",
        "OccYear": "long", "lat": "double", "lon": "double",
    },
    "toronto_history": {
        "OBJECTID": "long", "REPORT_YEAR": "long", "REPORT_DAY": "long", "REPORT_DOY": "long",
        "REPORT_HOUR": "long", "OCC_HOUR": "long", "UCR_CODE": "long", "UCR_EXT": "long",
        "OCC_YEAR": "double", "OCC_DAY": "double", "OCC_DOY": "double",
        "LONG_WGS84": "double", "LAT_WGS84": "double", "x": "double", "y": "double",
    },
    "toronto_snapshots": {
        "OBJECTID": "long", "HOUR": "double", "COUNT_": "double", "LONG_WGS84": "double",
        "LAT_WGS84": "double", "lat": "double", "lon": "double",
    },
    "york_occurrences": {"OBJECTID": "double", "x": "double", "y": "double"},
}

# Unified columns that must not be null, in schema order.
REQUIRED_COLUMNS = ("source_file_name", "source_identifier", "region", "original_crime_type",
                    "mapped_crime_category", "lat", "lon", "municipality")


class SchemaGateError(ValueError):
    """Raised when a landed feed has cells its declared types cannot take."""


def raw_schema_gate(raw: DataFrame, feed: str, declared: dict[str, str]) -> DataFrame:
    """Bad-cell counts per declared numeric column present in the feed.

    One aggregate over the feed; columns the feed lacks are skipped (every
    raw column is optional).  Returns ``(feed, column_name, bad_cells, passed)``.
    """
    present = [(c, t) for c, t in declared.items() if c in raw.columns]
    if not present:
        return raw.sparkSession.createDataFrame(
            [], "feed string, column_name string, bad_cells long, passed boolean")
    counts = raw.agg(*[
        F.count_if(is_bad_long(F.col(f"`{c}`")) if t == "long" else is_bad_double(F.col(f"`{c}`")))
        .alias(f"c{i}") for i, (c, t) in enumerate(present)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("bad_cells"))
                      for i, (c, _) in enumerate(present)])
    total = reduce(lambda a, b: a + b, [F.col(f"c{i}") for i in range(len(present))])
    return (counts.select(F.lit(feed).alias("feed"), F.explode(pairs).alias("p"),
                          (total == 0).alias("passed"))
            .select("feed", "p.column_name", F.col("p.bad_cells").cast("long").alias("bad_cells"),
                    "passed"))


def assert_gate(gate: DataFrame) -> None:
    """Raise SchemaGateError when any feed failed its gate."""
    failed = gate.filter(~F.col("passed") & (F.col("bad_cells") > 0)).collect()
    if failed:
        detail = ", ".join(f"{r.feed}.{r.column_name}={r.bad_cells}" for r in failed)
        raise SchemaGateError(f"raw schema gate failed: {detail}")


def with_errors(unified: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Add ``_errors``: one ``not_nullable on [<column>]`` per null required column."""
    reasons = F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(f"not_nullable on [{c}]")) for c in required]))
    return unified.withColumn("_errors", reasons)


def filter_valid(unified: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Rows with no null required column (null dates, blanks and (0, 0) pass)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return unified.filter(cond)


def quarantine_invalid(unified: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Rejected rows plus ``validation_errors`` (reasons joined by '; ')."""
    return (with_errors(unified, required)
            .filter(F.size("_errors") > 0)
            .withColumn("validation_errors", F.array_join("_errors", "; "))
            .drop("_errors"))


def validation_summary(unified: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Rows per failure reason plus a ``*total*`` row; each row repeats the
    valid and invalid row counts.  One pass, no per-row data leaves executors."""
    flagged = with_errors(unified, required)
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(required)]
    aggs += [F.count_if(F.size("_errors") == 0).alias("valid_rows"),
             F.count_if(F.size("_errors") > 0).alias("invalid_rows")]
    counts = flagged.agg(*aggs)
    per_reason = F.array(*[F.struct(F.lit(f"not_nullable on [{c}]").alias("reason"),
                                    F.col(f"n{i}").alias("rows_failing"))
                           for i, c in enumerate(required)])
    total = reduce(lambda a, b: a + b, [F.col(f"n{i}") for i in range(len(required))])
    rows = F.concat(F.filter(per_reason, lambda s: s["rows_failing"] > 0),
                    F.array(F.struct(F.lit("*total*").alias("reason"),
                                     total.alias("rows_failing"))))
    return (counts.select(F.explode(rows).alias("r"), "valid_rows", "invalid_rows")
            .select("r.reason", F.col("r.rows_failing").cast("long").alias("rows_failing"),
                    F.col("valid_rows").cast("long"), F.col("invalid_rows").cast("long")))
