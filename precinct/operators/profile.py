"""Profiling and monitoring aggregates over unified and clean incidents.

All are single aggregates (plus a small sort or window over the aggregated
rows), so their cost is one scan and at most one shuffle of partial results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct.functions.rates import percent
from precinct.functions.text import strip
from precinct.operators.dedup import MULTIPLE
from precinct.operators.dimensions import bounded_broadcast
from precinct.operators.feeds import UNIFIED_COLUMNS


def dataset_overview(clean: DataFrame, column_count: int = len(UNIFIED_COLUMNS)) -> DataFrame:
    """Row count, column count and first and last occurrence date."""
    return clean.agg(F.count(F.lit(1)).alias("row_count"),
                     F.lit(column_count).cast("int").alias("column_count"),
                     F.min("occurrence_date").alias("first_date"),
                     F.max("occurrence_date").alias("last_date"))


def null_profile(df: DataFrame, columns=UNIFIED_COLUMNS) -> DataFrame:
    """Per column with nulls: nulls, non-nulls and the null share (1 place)."""
    counts = df.agg(F.count(F.lit(1)).alias("_all"),
                    *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
                      for i, c in enumerate(columns)])
    return (counts.select(F.explode(pairs).alias("p"), "_all")
            .filter(F.col("p.nulls") > 0)
            .select(F.col("p.column_name").alias("column_name"),
                    F.col("p.nulls").cast("long").alias("nulls"),
                    (F.col("_all") - F.col("p.nulls")).cast("long").alias("non_nulls"),
                    percent(F.col("p.nulls"), F.col("_all")).alias("null_pct")))


def early_records_share(clean: DataFrame, cutoff: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """Rows dated before the cutoff and their share of all rows (2 places)."""
    early = F.count_if(F.col("occurrence_date") < F.lit(cutoff))
    return (clean.agg(early.alias("early_rows"), F.count(F.lit(1)).alias("all_rows"))
            .select(F.col("early_rows").cast("long"), F.col("all_rows").cast("long"),
                    percent(F.col("early_rows"), F.col("all_rows"), 2).alias("early_pct")))


def early_records_by(clean: DataFrame, keys: list, cutoff: dt.date = dt.date(2010, 1, 1)) -> DataFrame:
    """Rows dated before the cutoff, counted by the given keys."""
    return (clean.filter(F.col("occurrence_date") < F.lit(cutoff))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("incidents")))


def category_counts(clean: DataFrame) -> DataFrame:
    """Rows per mapped category, largest first, ties by category."""
    return (clean.groupBy("mapped_crime_category").agg(F.count(F.lit(1)).alias("incidents"))
            .orderBy(F.desc("incidents"), F.asc("mapped_crime_category")))


def multiple_by_region(clean: DataFrame) -> DataFrame:
    """Multi-offence incidents per region, largest first."""
    return (clean.filter(F.col("mapped_crime_category") == MULTIPLE)
            .groupBy("region").agg(F.count(F.lit(1)).alias("incidents"))
            .orderBy(F.desc("incidents"), F.asc("region")))


def recent_year_coverage(clean: DataFrame, region: str = "Toronto", k: int = 5) -> DataFrame:
    """The region's row counts for its k latest occurrence years, ascending."""
    per_year = (clean.filter((F.col("region") == region) & F.col("occurrence_date").isNotNull())
                .groupBy(F.year("occurrence_date").cast("int").alias("year"))
                .agg(F.count(F.lit(1)).alias("incidents")))
    return per_year.orderBy(F.desc("year")).limit(k).orderBy("year")


def cross_region_id_collisions(valid: DataFrame) -> DataFrame:
    """Identifiers found in two or more regions, with their regions and rows."""
    return (valid.groupBy("source_identifier")
            .agg(F.array_sort(F.collect_set("region")).alias("regions"),
                 F.count(F.lit(1)).alias("valid_rows"))
            .filter(F.size("regions") > 1))


def report_delay_profile(dated: DataFrame) -> DataFrame:
    """Per occurrence year: rows, rows reported 30+ days late, longest delay.

    Input columns ``occurrence_date`` and ``report_date`` (both non-null).
    """
    delay = F.datediff("report_date", "occurrence_date")
    return (dated.groupBy(F.year("occurrence_date").cast("int").alias("occurrence_year"))
            .agg(F.count(F.lit(1)).alias("offences"),
                 F.count_if(delay >= 30).alias("late_offences"),
                 F.max(delay).cast("int").alias("max_delay_days")))


def quarantine_by_feed(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per region, source file and combined reasons."""
    return (quarantined.groupBy("region", "source_file_name", "validation_errors")
            .agg(F.count(F.lit(1)).alias("rows")))


def feed_freshness(unified: DataFrame) -> DataFrame:
    """Per landed file: rows, dated rows, earliest and latest occurrence date."""
    return (unified.groupBy("region", "source_file_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("occurrence_date").alias("dated_rows"),
                 F.min("occurrence_date").alias("earliest_date"),
                 F.max("occurrence_date").alias("latest_date")))


def category_rollup(clean: DataFrame) -> DataFrame:
    """Counts at region-category-year, region-category, region and total.

    ``grouping_level`` counts the rolled-up keys, so an undated row's null
    year at level 0 stays distinct from the rolled-up null of level 1.
    """
    year = F.year("occurrence_date").cast("int").alias("year")
    rolled = (clean.select("region", "mapped_crime_category", year)
              .rollup("region", "mapped_crime_category", "year")
              .agg(F.count(F.lit(1)).alias("incidents"), F.grouping_id().alias("_gid")))
    level = F.bit_count(F.col("_gid")).cast("int")
    return rolled.select(level.alias("grouping_level"), "region", "mapped_crime_category",
                         "year", "incidents")


def monthly_category_trend(clean: DataFrame) -> DataFrame:
    """Rows per region, category and calendar month (dated rows only)."""
    month = F.trunc("occurrence_date", "month").alias("month")
    return (clean.filter(F.col("occurrence_date").isNotNull())
            .groupBy("region", "mapped_crime_category", month)
            .agg(F.count(F.lit(1)).alias("incidents")))


def rolling_twelve_month_counts(clean: DataFrame) -> DataFrame:
    """Monthly rows per region, gaps filled, with a trailing 12-month sum.

    Each month with rows is followed by the empty months up to the next one, so
    the counts are read once; the windows run over at most one row per month.
    Rows without a region have their months listed, with no incidents.
    """
    monthly = (clean.filter(F.col("occurrence_date").isNotNull())
               .groupBy("region", F.trunc("occurrence_date", "month").alias("month"))
               .agg(F.count_if(F.col("region").isNotNull()).alias("_n")))
    in_order = Window.partitionBy("region").orderBy("month")
    last = F.coalesce(F.add_months(F.lead("month").over(in_order), -1), "month")
    months = F.sequence("month", "_last", F.expr("interval 1 month"))
    filled = (monthly.withColumn("_last", last)
              .select("region", "_n", F.posexplode(months).alias("_gap", "month"))
              .select("region", "month", F.expr("if(_gap = 0, _n, 0L)").alias("incidents")))
    trailing = in_order.rowsBetween(-11, 0)
    return filled.withColumn("rolling_12", F.sum("incidents").over(trailing).cast("long"))


def approx_distinct_events(unified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and the estimated distinct identifiers per region and year.

    HyperLogLog++ sketches merge map-side, so a hot group costs one sketch.
    """
    year = F.year("occurrence_date").cast("int").alias("year")
    return (unified.groupBy("region", year)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("source_identifier", rsd).alias("approx_identifiers")))


def approx_daily_count_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days and approximate median and 90th percentile of daily counts.

    Input ``(municipality, day, n)``: one row per municipality and day.
    """
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return (daily.groupBy("municipality")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("municipality", "days", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def top_types_per_municipality(prepared: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent types per municipality (ties by type)."""
    counts = (prepared.filter(F.col("municipality").isNotNull()
                              & F.col("occurrence_type").isNotNull())
              .groupBy("municipality", "occurrence_type")
              .agg(F.count(F.lit(1)).alias("incidents")))
    w = Window.partitionBy("municipality").orderBy(F.desc("incidents"), F.asc("occurrence_type"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("municipality", "rank", "occurrence_type", "incidents"))


def hotspot_grid_cells(points: DataFrame, cell_m: float = 500.0, k: int = 20) -> DataFrame:
    """The k grid cells with the most rows (ties by cell_x, then cell_y)."""
    s = F.lit(float(cell_m))
    counts = (points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
              .groupBy(F.floor(F.col("x") / s).cast("long").alias("cell_x"),
                       F.floor(F.col("y") / s).cast("long").alias("cell_y"))
              .agg(F.count(F.lit(1)).alias("incidents")))
    top = counts.orderBy(F.desc("incidents"), "cell_x", "cell_y").limit(k)
    w = Window.orderBy(F.desc("incidents"), "cell_x", "cell_y")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cell_x", "cell_y",
                      "incidents")


def repeat_location_incidents(points: DataFrame, cell_m: float = 100.0,
                              days: int = 30) -> DataFrame:
    """Rows preceded within ``days`` days by another row in the same cell.

    Rows are first counted per cell and day; the trailing window then runs
    over at most one row per cell and day, and the result joins back to the
    rows.  Same-day rows never count.
    """
    s = F.lit(float(cell_m))
    rows = (points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()
                          & F.col("d").isNotNull())
            .select("row_id", F.floor(F.col("x") / s).cast("long").alias("cell_x"),
                    F.floor(F.col("y") / s).cast("long").alias("cell_y"),
                    F.unix_date("d").alias("_day")))
    daily = rows.groupBy("cell_x", "cell_y", "_day").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("cell_x", "cell_y").orderBy("_day").rangeBetween(-days, -1)
    prior = daily.select("cell_x", "cell_y", "_day",
                         F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long").alias("prior_30d"))
    return (rows.join(prior, ["cell_x", "cell_y", "_day"])
            .filter(F.col("prior_30d") >= 1)
            .select("row_id", "cell_x", "cell_y", "prior_30d"))


def spelling_variants(raw_values: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Raw municipality spellings with their folded form and canonical name.

    ``raw_values`` has one column ``raw_value`` (one row per source row).  Upper
    case first, so that letters such as ß fold like their capitals.
    """
    counts = raw_values.groupBy("raw_value").agg(F.count(F.lit(1)).alias("rows"))
    fold = lambda c: F.lower(F.upper(strip(c)))
    canon = municipalities.select(F.col("municipality").alias("canonical"),
                                  fold("municipality").alias("folded"))
    return (counts.withColumn("folded", fold("raw_value"))
            .join(bounded_broadcast(canon), "folded", "left")
            .select("raw_value", "folded", "canonical",
                    F.coalesce(F.col("raw_value") == F.col("canonical"), F.lit(False)).alias("exact"),
                    "rows"))


