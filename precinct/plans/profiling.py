"""Profiling, monitoring and exploratory jobs over the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.dates import date_from_text
from precinct.functions.text import nullify, parse_double, strip
from precinct.operators import profile, quality
from precinct.operators.near_pairs import pairs_within
from precinct.plans.cleaning import clean_incidents, unified
from precinct.plans import cleaning as cleaning_sql
from precinct.plans import sqltext
from precinct.session import materialize, use_utc
from precinct.sources.tables import read_table

EARLY_CUTOFF = dt.date(2010, 1, 1)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and date range of the clean incident table."""
    return profile.dataset_overview(clean_incidents(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts and shares of the unified columns before validation."""
    return profile.null_profile(unified(spark, data_dir))


def early_records_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents dated before 2010 and their share of all rows."""
    return profile.early_records_share(clean_incidents(spark, data_dir, ["occurrence_date"]),
                                       EARLY_CUTOFF)


def early_records_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-2010 clean incidents by region and occurrence year."""
    keys = ["region", F.year("occurrence_date").cast("int").alias("year")]
    return profile.early_records_by(clean_incidents(spark, data_dir, ["region", "occurrence_date"]),
                                    keys, EARLY_CUTOFF)


def early_records_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-2010 clean incidents by source file."""
    clean = clean_incidents(spark, data_dir, ["source_file_name", "occurrence_date"])
    return profile.early_records_by(clean, ["source_file_name"], EARLY_CUTOFF)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents per mapped category, largest first."""
    return profile.category_counts(clean_incidents(spark, data_dir))


def multiple_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-offence incidents per region, largest first."""
    return profile.multiple_by_region(clean_incidents(spark, data_dir))


def recent_year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toronto's clean incident counts for its five latest occurrence years."""
    return profile.recent_year_coverage(clean_incidents(spark, data_dir), "Toronto", 5)


def cross_region_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers shared by valid rows of different regions."""
    return profile.cross_region_id_collisions(quality.filter_valid(unified(spark, data_dir)))


def cross_service_duplicates(spark: SparkSession, data_dir: str, metres: float = 250.0) -> DataFrame:
    """Clean incidents of two regions on one day and at almost the same place,
    which both services may have recorded."""
    columns = {"source_identifier": "source_identifier", "region": "region",
               "mapped_crime_category": "category"}
    clean = clean_incidents(spark, data_dir, ["occurrence_date", "lat", "lon", *columns])
    points = clean.filter("occurrence_date is not null").select(
        "occurrence_date", "lat", "lon", *[F.col(c).alias(name) for c, name in columns.items()])
    pairs = pairs_within(materialize(points, "dated-incidents"), metres, ["occurrence_date"],
                         "region", list(columns.values()))
    return pairs.select(*[f"{c}_{side}" for c in columns.values() for side in "ab"],
                        "occurrence_date", "distance_m")


def report_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting delay of Toronto offences per occurrence year."""
    raw = read_table(spark, data_dir, "toronto_history")
    dated = (raw.select(date_from_text("OCC_DATE").alias("occurrence_date"),
                        date_from_text("REPORT_DATE").alias("report_date"))
             .filter(F.col("occurrence_date").isNotNull() & F.col("report_date").isNotNull()))
    return profile.report_delay_profile(dated)


def quarantine_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per region, file and combined reasons."""
    return profile.quarantine_by_feed(quality.quarantine_invalid(unified(spark, data_dir)))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, dated rows and date range of each landed file."""
    return profile.feed_freshness(unified(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incident counts at four roll-up levels."""
    columns = ["region", "mapped_crime_category", "occurrence_date"]
    return profile.category_rollup(clean_incidents(spark, data_dir, columns))


def monthly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly clean incident counts by region and category."""
    return profile.monthly_category_trend(clean_incidents(spark, data_dir))


def rolling_twelve_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly clean incident counts per region with a trailing 12-month sum."""
    return profile.rolling_twelve_month_counts(clean_incidents(spark, data_dir))


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct identifiers per region and year over unioned rows."""
    return profile.approx_distinct_events(unified(spark, data_dir))


def _york(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    raw = read_table(spark, data_dir, "york_occurrences")
    return raw.select(
        "row_id",
        date_from_text("Occurrence_Date").alias("d"),
        strip(nullify("Municipality")).alias("municipality"),
        nullify("Occurrence_Type").alias("occurrence_type"),
        parse_double(nullify("x")).alias("x"),
        parse_double(nullify("y")).alias("y"))


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per municipality."""
    daily = (_york(spark, data_dir)
             .filter(F.col("municipality").isNotNull() & F.col("d").isNotNull())
             .groupBy("municipality", F.col("d").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    return profile.approx_daily_count_quantiles(daily)


def top_types_per_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent occurrence types of each municipality."""
    return profile.top_types_per_municipality(_york(spark, data_dir), 5)


def hotspot_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty 500-metre cells with the most York incidents."""
    return profile.hotspot_grid_cells(_york(spark, data_dir), 500.0, 20)


def repeat_location_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """York incidents preceded within 30 days in the same 100-metre cell."""
    return profile.repeat_location_incidents(_york(spark, data_dir), 100.0, 30)


def municipality_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw municipality spellings, their folded form and canonical town."""
    raw = (read_table(spark, data_dir, "york_occurrences")
           .select(nullify("Municipality").alias("raw_value"))
           .filter(F.col("raw_value").isNotNull()))
    return profile.spelling_variants(raw, read_table(spark, data_dir, "municipalities"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

_YORK_SQL = f"""york AS (
  SELECT row_id, {sqltext.date_from_text('Occurrence_Date')} AS d,
    {sqltext.strip(sqltext.nullify('Municipality'))} AS municipality,
    {sqltext.nullify('Occurrence_Type')} AS occurrence_type,
    {sqltext.parse_double(sqltext.nullify('x'))} AS x,
    {sqltext.parse_double(sqltext.nullify('y'))} AS y
  FROM york_occurrences
)"""

TOP_TYPES_PER_MUNICIPALITY_SQL = f"""WITH {_YORK_SQL},
c AS (
  SELECT municipality, occurrence_type, count(*) AS incidents FROM york
  WHERE municipality IS NOT NULL AND occurrence_type IS NOT NULL
  GROUP BY municipality, occurrence_type
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY municipality
    ORDER BY incidents DESC, occurrence_type ASC) AS INTEGER) AS rank FROM c
)
SELECT municipality, rank, occurrence_type, incidents FROM r WHERE rank <= 5"""

HOTSPOT_GRID_CELLS_SQL = f"""WITH {_YORK_SQL},
c AS (
  SELECT CAST(floor(x / 500.0) AS BIGINT) AS cell_x, CAST(floor(y / 500.0) AS BIGINT) AS cell_y,
    count(*) AS incidents
  FROM york WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY incidents DESC, cell_x, cell_y) AS INTEGER) AS rank FROM c)
SELECT rank, cell_x, cell_y, incidents FROM r WHERE rank <= 20"""

REPEAT_LOCATION_INCIDENTS_SQL = f"""WITH {_YORK_SQL},
p AS (
  SELECT row_id, CAST(floor(x / 100.0) AS BIGINT) AS cell_x, CAST(floor(y / 100.0) AS BIGINT) AS cell_y, d
  FROM york WHERE x IS NOT NULL AND y IS NOT NULL AND d IS NOT NULL
),
c AS (
  SELECT a.row_id, a.cell_x, a.cell_y, count(b.row_id) AS prior_30d
  FROM p a JOIN p b ON a.cell_x = b.cell_x AND a.cell_y = b.cell_y
   AND b.d >= a.d - INTERVAL 30 DAY AND b.d <= a.d - INTERVAL 1 DAY
  GROUP BY a.row_id, a.cell_x, a.cell_y
)
SELECT row_id, cell_x, cell_y, CAST(prior_30d AS BIGINT) AS prior_30d FROM c WHERE prior_30d >= 1"""

MUNICIPALITY_SPELLING_VARIANTS_SQL = f"""WITH r AS (
  SELECT {sqltext.nullify('Municipality')} AS raw_value FROM york_occurrences
),
c AS (SELECT raw_value, count(*) AS rows FROM r WHERE raw_value IS NOT NULL GROUP BY raw_value),
m AS (SELECT municipality AS canonical, lower({sqltext.strip('municipality')}) AS folded FROM municipalities)
SELECT c.raw_value, lower({sqltext.strip('c.raw_value')}) AS folded, m.canonical,
  COALESCE(c.raw_value = m.canonical, false) AS exact, CAST(c.rows AS BIGINT) AS rows
FROM c LEFT JOIN m ON m.folded = lower({sqltext.strip('c.raw_value')})"""

REPORT_DELAY_PROFILE_SQL = f"""WITH t AS (
  SELECT {sqltext.date_from_text('OCC_DATE')} AS o, {sqltext.date_from_text('REPORT_DATE')} AS r
  FROM toronto_history
)
SELECT CAST(year(o) AS INTEGER) AS occurrence_year, count(*) AS offences,
  count(*) FILTER (WHERE r - o >= 30) AS late_offences,
  CAST(max(r - o) AS INTEGER) AS max_delay_days
FROM t WHERE o IS NOT NULL AND r IS NOT NULL GROUP BY 1"""

SNAPSHOT_CHANGE_LOG_SQL = f"""WITH rows AS (
  SELECT snapshot_file, {sqltext.nullify('EVENT_UNIQUE_ID')} AS e,
    struct_pack(c := CRIME_TYPE, d := OCC_DATE_AGOL, la := LAT_WGS84, lo := LONG_WGS84) AS t
  FROM toronto_snapshots
),
content AS (
  SELECT snapshot_file, e, list_sort(list_distinct(list(t))) AS c FROM rows
  WHERE e IS NOT NULL GROUP BY snapshot_file, e
),
files AS (
  SELECT snapshot_file, lag(snapshot_file) OVER (ORDER BY snapshot_file) AS prev_file
  FROM (SELECT DISTINCT snapshot_file FROM toronto_snapshots)
),
cur AS (SELECT f.snapshot_file, f.prev_file, c.e, c.c FROM files f JOIN content c USING (snapshot_file)),
added_changed AS (
  SELECT cur.snapshot_file, cur.e AS event_unique_id,
    CASE WHEN p.c IS NULL THEN 'added' WHEN p.c <> cur.c THEN 'changed' END AS change
  FROM cur LEFT JOIN content p ON p.snapshot_file = cur.prev_file AND p.e = cur.e
),
removed AS (
  SELECT f.snapshot_file, p.e AS event_unique_id, 'removed' AS change
  FROM files f JOIN content p ON p.snapshot_file = f.prev_file
  WHERE NOT EXISTS (SELECT 1 FROM content c WHERE c.snapshot_file = f.snapshot_file AND c.e = p.e)
)
SELECT * FROM added_changed WHERE change IS NOT NULL
UNION ALL SELECT * FROM removed"""

_CLEAN = cleaning_sql.CLEAN_ROWS_SQL
_UNIFIED = cleaning_sql.UNIFIED_ROWS_SQL

DATASET_OVERVIEW_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count,
  min(occurrence_date) AS first_date, max(occurrence_date) AS last_date FROM {_CLEAN} c"""

CATEGORY_COUNTS_SQL = f"""SELECT mapped_crime_category, CAST(count(*) AS BIGINT) AS incidents
FROM {_CLEAN} c GROUP BY 1"""

MULTIPLE_BY_REGION_SQL = f"""SELECT region, CAST(count(*) AS BIGINT) AS incidents FROM {_CLEAN} c
WHERE mapped_crime_category = 'MULTIPLE' GROUP BY 1"""

EARLY_RECORDS_SHARE_SQL = f"""SELECT CAST(early AS BIGINT) AS early_rows, CAST(n AS BIGINT) AS all_rows,
  CASE WHEN n = 0 THEN NULL ELSE {sqltext.round_half_even('CAST(early AS DOUBLE) / n * 100', 2)} END
    AS early_pct
FROM (SELECT count(*) FILTER (WHERE occurrence_date < DATE '2010-01-01') AS early, count(*) AS n
      FROM {_CLEAN} c)"""

EARLY_RECORDS_BY_REGION_YEAR_SQL = f"""SELECT region, CAST(year(occurrence_date) AS INTEGER) AS year,
  CAST(count(*) AS BIGINT) AS incidents
FROM {_CLEAN} c WHERE occurrence_date < DATE '2010-01-01' GROUP BY 1, 2"""

EARLY_RECORDS_BY_FILE_SQL = f"""SELECT source_file_name, CAST(count(*) AS BIGINT) AS incidents
FROM {_CLEAN} c WHERE occurrence_date < DATE '2010-01-01' GROUP BY 1"""

RECENT_YEAR_COVERAGE_SQL = f"""SELECT CAST(year AS INTEGER) AS year, CAST(n AS BIGINT) AS incidents FROM (
  SELECT year(occurrence_date) AS year, count(*) AS n FROM {_CLEAN} c
  WHERE region = 'Toronto' AND occurrence_date IS NOT NULL GROUP BY 1
  ORDER BY year DESC LIMIT 5)"""

CATEGORY_ROLLUP_SQL = f"""SELECT CAST(bit_count(grouping(region, mapped_crime_category, year)) AS INTEGER)
    AS grouping_level, region, mapped_crime_category, year, CAST(count(*) AS BIGINT) AS incidents
FROM (SELECT region, mapped_crime_category, CAST(year(occurrence_date) AS INTEGER) AS year
      FROM {_CLEAN} c)
GROUP BY ROLLUP (region, mapped_crime_category, year)"""

MONTHLY_CATEGORY_TREND_SQL = f"""SELECT region, mapped_crime_category,
  CAST(date_trunc('month', occurrence_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS incidents
FROM {_CLEAN} c WHERE occurrence_date IS NOT NULL GROUP BY 1, 2, 3"""

ROLLING_TWELVE_MONTH_COUNTS_SQL = f"""WITH m AS (
  SELECT region, CAST(date_trunc('month', occurrence_date) AS DATE) AS month, count(*) AS n
  FROM {_CLEAN} c WHERE occurrence_date IS NOT NULL GROUP BY 1, 2
),
span AS (SELECT region, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
g AS (
  SELECT region, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span
),
f AS (SELECT g.region, g.month, COALESCE(m.n, 0) AS incidents FROM g LEFT JOIN m USING (region, month))
SELECT region, month, CAST(incidents AS BIGINT) AS incidents,
  CAST(sum(incidents) OVER (PARTITION BY region ORDER BY month
       ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_12
FROM f"""

QUARANTINE_BY_FEED_SQL = f"""SELECT region, source_file_name, validation_errors,
  CAST(count(*) AS BIGINT) AS rows
FROM {cleaning_sql.QUARANTINE_ROWS_SQL} q GROUP BY 1, 2, 3"""

FEED_FRESHNESS_SQL = f"""SELECT region, source_file_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(occurrence_date) AS BIGINT) AS dated_rows, min(occurrence_date) AS earliest_date,
  max(occurrence_date) AS latest_date
FROM {_UNIFIED} u GROUP BY 1, 2"""

NULL_PROFILE_SQL = "WITH u AS " + _UNIFIED + ",\nn AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(*) AS n "
    f"FROM u" for c in ("source_file_name", "source_identifier", "region", "original_crime_type",
                        "mapped_crime_category", "occurrence_date", "lat", "lon", "municipality")) + f"""
)
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, CAST(n - nulls AS BIGINT) AS non_nulls,
  {sqltext.round_half_even('CAST(nulls AS DOUBLE) / n * 100', 1)} AS null_pct
FROM n WHERE nulls > 0"""

CROSS_REGION_ID_COLLISIONS_SQL = f"""SELECT source_identifier,
  list_sort(list_distinct(list(region))) AS regions, CAST(count(*) AS BIGINT) AS valid_rows
FROM {cleaning_sql.VALID_ROWS_SQL} v GROUP BY 1 HAVING count(DISTINCT region) > 1"""
