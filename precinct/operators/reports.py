"""Municipal cross-tab reports over prepared York-shaped occurrences.

Every report is "drop null keys, count, densify the grid, add row totals",
computed for two variants: ``all`` rows and ``filtered`` rows (those not
near a busy site).  Reports are returned in long form so their schema does
not depend on the data; pivoting is a presentation step.

The input carries a weight column ``_n`` (1 per raw row), so that rows may be
counted beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.functions.rates import percent, rate_per_1k
from precinct.operators.dimensions import bounded_broadcast
from precinct.session import materialize

ALL, FILTERED = "all", "filtered"

# Offence types grouped as property or person crime (exact, unstripped).
PROPERTY_TYPES = ("Theft Under $5000", "Theft Over $5000", "Theft of Motor Vehicle",
                  "Break and Enter - Residential", "Break and Enter - Commercial", "Mischief",
                  "Arson", "Fraud", "Other Property Crime")
PERSON_TYPES = ("Assaults", "Robbery", "Sexual Violations", "Other Persons Crime",
                "Attempt Murder", "Homicide")

VIOLENT = "Violent Crime"
SHOOTING = "Shootings"
HATE_CRIME = "Hate Crime"
SOLVED = "Solved"


def offence_group(type_col: Column) -> Column:
    """``Property``, ``Person`` or ``Other`` by exact membership."""
    return (F.when(type_col.isin(*PROPERTY_TYPES), F.lit("Property"))
            .when(type_col.isin(*PERSON_TYPES), F.lit("Person"))
            .otherwise(F.lit("Other")))


def weighted(df: DataFrame) -> DataFrame:
    """Give raw rows a weight of 1 unless they already carry counts."""
    return df if "_n" in df.columns else df.withColumn("_n", F.lit(1).cast("long"))


def variant_counts(df: DataFrame, keys: list[str], where: Column | None = None,
                   variants=(ALL, FILTERED)) -> DataFrame:
    """``(variant, *keys, incidents)`` with null keys dropped per report.

    Aggregates by the keys and the near-site flag first, then derives the
    variants from those few rows.
    """
    df = weighted(df)
    if where is not None:
        df = df.filter(where)
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    base = df.groupBy(*keys, "near_site").agg(F.sum("_n").alias("_c"))
    names = F.when(F.col("near_site"), F.array(F.lit(ALL))).otherwise(
        F.array(*[F.lit(v) for v in variants]))
    tagged = base.withColumn("variant", F.explode(names)).filter(F.col("variant").isin(*variants))
    return tagged.groupBy("variant", *keys).agg(F.sum("_c").cast("long").alias("incidents"))


def densify(counts: DataFrame, group: list[str], row_keys: list[str], col_key: str,
            value: str = "incidents", total: str = "total") -> DataFrame:
    """Fill the grid of seen row keys x seen column values (per group) with 0
    and add each row key's total over the columns.

    The counts are few and are written once, so that the rows behind them are
    read once.  Each group's column values, such as years or statuses, are found
    by one aggregate and given to each of its row keys.
    """
    counts = materialize(counts, "report-counts")
    cells = counts.groupBy(*group, *row_keys).agg(
        F.map_from_entries(F.collect_list(F.struct(col_key, value))).alias("_cells"),
        F.sum(value).cast("long").alias(total))
    values = counts.groupBy(*group).agg(F.array_sort(F.collect_set(col_key)).alias("_vals"))
    return (cells.join(values, group)
            .select(*group, *row_keys, F.explode("_vals").alias(col_key), "_cells", total)
            .select(*group, *row_keys, col_key,
                    F.coalesce(F.try_element_at("_cells", F.col(col_key)), F.lit(0))
                    .cast("long").alias(value), total))


def yearly(df: DataFrame, where: Column | None = None, extra: list[str] | None = None) -> DataFrame:
    """``(variant, municipality, *extra, year, incidents, total)``."""
    extra = extra or []
    counts = variant_counts(df, ["municipality", *extra, "year"], where)
    return densify(counts, ["variant"], ["municipality", *extra], "year") \
        .select("variant", "municipality", *extra, F.col("year").cast("int"), "incidents", "total")


def incidents_by_municipality(df: DataFrame) -> DataFrame:
    """Yearly counts per municipality with row totals, both variants."""
    return yearly(df)


def incidents_by_type(df: DataFrame) -> DataFrame:
    """Yearly counts per municipality and raw occurrence type, both variants."""
    return yearly(df, extra=["occurrence_type"])


def violent_counts(df: DataFrame) -> DataFrame:
    """Yearly counts of rows grouped exactly as violent crime, both variants."""
    return yearly(df, where=F.col("special_grouping") == VIOLENT)


def shootings_by_year(df: DataFrame) -> DataFrame:
    """Yearly counts of rows flagged exactly as shootings, both variants."""
    return yearly(df, where=F.col("shooting") == SHOOTING)


def hate_crimes_by_year(df: DataFrame) -> DataFrame:
    """Yearly counts of rows flagged exactly as hate crimes, both variants."""
    return yearly(df, where=F.col("hate_crime") == HATE_CRIME)


def property_vs_person(df: DataFrame) -> DataFrame:
    """Yearly counts per municipality and offence group, both variants."""
    grouped = weighted(df).withColumn("crime_group", offence_group(F.col("occurrence_type")))
    return yearly(grouped, extra=["crime_group"])


def with_rates(counts: DataFrame, populations: DataFrame) -> DataFrame:
    """Rates per 1,000 residents for each cell and the row total.

    Populations match on the exact municipality name; unknown means 0.0.
    """
    pops = bounded_broadcast(populations.select("municipality", "population"))
    return (counts.join(pops, "municipality", "left")
            .select("variant", "municipality", "year",
                    rate_per_1k(F.col("incidents"), F.col("population")).alias("rate"),
                    rate_per_1k(F.col("total"), F.col("population")).alias("total_rate")))


def yoy_change(by_year: DataFrame) -> DataFrame:
    """Percent change between adjacent observed years of each variant."""
    w = Window.partitionBy("variant", "municipality").orderBy("year")
    prev = by_year.select("variant", "municipality", "year", "incidents",
                          F.lag("year").over(w).alias("from_year"),
                          F.lag("incidents").over(w).alias("from_count"))
    change = percent(F.col("incidents") - F.col("from_count"), F.col("from_count"))
    return (prev.filter(F.col("from_year").isNotNull())
            .select("variant", "municipality", F.col("from_year").cast("int"),
                    F.col("year").cast("int").alias("to_year"), change.alias("change_pct")))


def status_breakdown(df: DataFrame) -> DataFrame:
    """Counts per status with the solved share; undated rows count."""
    counts = variant_counts(df, ["municipality", "status"])
    return _solved_share(densify(counts, ["variant"], ["municipality"], "status"))


def location_distribution(df: DataFrame) -> DataFrame:
    """Counts per location code; undated rows count."""
    counts = variant_counts(df, ["municipality", "location_code"])
    return densify(counts, ["variant"], ["municipality"], "location_code") \
        .select("variant", "municipality", "location_code", "incidents", "total")


def near_site_summary(df: DataFrame, by_municipality: DataFrame) -> DataFrame:
    """Near-site counts per municipality and year and their share of all rows."""
    near = weighted(df).filter(F.col("near_site"))
    counts = variant_counts(near, ["municipality", "year"], variants=(ALL,))
    grid = _near_grid(counts)
    totals = (by_municipality.filter(F.col("variant") == ALL)
              .groupBy("municipality").agg(F.max("total").alias("_all_total")))
    return (grid.join(totals, "municipality", "left")
            .select("municipality", F.col("year").cast("int"), "near_incidents", "near_total",
                    percent(F.col("near_total"), F.col("_all_total")).alias("pct_of_all")))


def _near_grid(counts: DataFrame) -> DataFrame:
    grid = densify(counts, ["variant"], ["municipality"], "year")
    return grid.select("municipality", "year", F.col("incidents").alias("near_incidents"),
                       F.col("total").alias("near_total"))


def _solved_share(grid: DataFrame) -> DataFrame:
    per_muni = Window.partitionBy("variant", "municipality")
    per_variant = Window.partitionBy("variant")
    solved = F.sum(F.when(F.col("status") == SOLVED, F.col("incidents")).otherwise(0)).over(per_muni)
    has_solved = F.max((F.col("status") == SOLVED).cast("int")).over(per_variant) == 1
    return grid.select("variant", "municipality", "status", "incidents", "total",
                       F.when(has_solved, percent(solved, F.col("total"))).alias("solved_pct"))
