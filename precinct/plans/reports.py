"""Municipal report jobs over the York-shaped occurrences table.

The reports read the raw York columns (not the unified table): each row gets
its occurrence year, a stripped municipality and a near-site flag, and the
reports count those rows in both variants (all rows, and rows away from busy
sites).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.dates import date_from_text
from precinct.functions.text import nullify, parse_double, strip
from precinct.operators import proximity, reports
from precinct.plans import sqltext
from precinct.session import use_utc
from precinct.sources.tables import read_table

# Busy-site radius in metres.
NEAR_SITE_RADIUS = 500.0

# Report columns and the York column each one reads.
REPORT_COLUMNS = {
    "occurrence_type": "Occurrence_Type",
    "special_grouping": "Special_Grouping",
    "shooting": "Shooting",
    "hate_crime": "Hate_Crime",
    "status": "Status",
    "location_code": "Location_Code",
}


def prepare(raw: DataFrame, sites: DataFrame, radius: float = NEAR_SITE_RADIUS,
            keep=()) -> DataFrame:
    """York rows with ``year``, stripped ``municipality``, numeric ``x``/``y``,
    the near-site flag and the report columns (null tokens read as null), and the
    columns of ``keep`` as they are."""
    cols = {k: nullify(F.col(v)) for k, v in REPORT_COLUMNS.items() if v in raw.columns}
    df = raw.select(
        "row_id", *keep,
        F.year(date_from_text("Occurrence_Date")).cast("int").alias("year"),
        strip(nullify("Municipality")).alias("municipality"),
        parse_double(nullify("x")).alias("x"),
        parse_double(nullify("y")).alias("y"),
        *[c.alias(k) for k, c in cols.items()],
    )
    return proximity.flag_near_sites(df, sites, radius)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return prepare(read_table(spark, data_dir, "york_occurrences"),
                   read_table(spark, data_dir, "sites"))


def _populations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "municipalities")


def prepare_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence year and cleaned municipality of each York row."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "york_occurrences")
    return raw.select("row_id",
                      F.year(date_from_text("Occurrence_Date")).cast("int").alias("year"),
                      strip(nullify("Municipality")).alias("municipality"))


def flag_near_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each York row with its near-site flag."""
    return _prepared(spark, data_dir).select("row_id", "near_site")


def exclude_near_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """York rows kept after removing those near busy sites."""
    return proximity.exclude_near_sites(_prepared(spark, data_dir)).select("row_id")


def incidents_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts per municipality with row totals, both variants."""
    return reports.incidents_by_municipality(_prepared(spark, data_dir))


def incidents_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts per municipality and occurrence type, both variants."""
    return reports.incidents_by_type(_prepared(spark, data_dir))


def per_capita_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per 1,000 residents for each municipality-year cell and total."""
    counts = reports.incidents_by_municipality(_prepared(spark, data_dir))
    return reports.with_rates(counts, _populations(spark, data_dir))


def violent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly violent-crime counts per municipality, both variants."""
    return reports.violent_counts(_prepared(spark, data_dir))


def violent_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violent-crime incidents per 1,000 residents, both variants."""
    counts = reports.violent_counts(_prepared(spark, data_dir))
    return reports.with_rates(counts, _populations(spark, data_dir))


def property_vs_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly property, person and other offence counts, both variants."""
    return reports.property_vs_person(_prepared(spark, data_dir))


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change between adjacent observed years, both variants."""
    return reports.yoy_change(reports.incidents_by_municipality(_prepared(spark, data_dir)))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per case status with the solved share, both variants."""
    return reports.status_breakdown(_prepared(spark, data_dir))


def location_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per location code, both variants."""
    return reports.location_distribution(_prepared(spark, data_dir))


def shootings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly shooting counts per municipality, both variants."""
    return reports.shootings_by_year(_prepared(spark, data_dir))


def hate_crimes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly hate-crime counts per municipality, both variants."""
    return reports.hate_crimes_by_year(_prepared(spark, data_dir))


def near_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-site counts per municipality and year and their share of all rows."""
    prepared = _prepared(spark, data_dir)
    return reports.near_site_summary(prepared, reports.incidents_by_municipality(prepared))


def site_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """York rows within the radius of each busy site (overlaps count for both)."""
    raw = read_table(spark, data_dir, "york_occurrences").select(
        parse_double(nullify("x")).alias("x"), parse_double(nullify("y")).alias("y"))
    return proximity.site_incident_counts(raw, read_table(spark, data_dir, "sites"),
                                          NEAR_SITE_RADIUS)


def nearest_site_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest busy site of each located York row and its distance."""
    raw = read_table(spark, data_dir, "york_occurrences").select(
        "row_id", parse_double(nullify("x")).alias("x"), parse_double(nullify("y")).alias("y"))
    return proximity.nearest_site(raw, read_table(spark, data_dir, "sites"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

PREPARE_OCCURRENCES_SQL = f"""WITH {sqltext.york_prepared(NEAR_SITE_RADIUS)}
SELECT row_id, year, municipality FROM york"""

FLAG_NEAR_SITES_SQL = f"""WITH {sqltext.york_prepared(NEAR_SITE_RADIUS)}
SELECT row_id, near_site FROM york"""

EXCLUDE_NEAR_SITES_SQL = f"""WITH {sqltext.york_prepared(NEAR_SITE_RADIUS)}
SELECT row_id FROM york WHERE NOT near_site"""


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Rows per variant with their property / person / other group.
_GROUPED_CTE = f"""vg AS (
  SELECT *, CASE WHEN occurrence_type IN ({_in_list(reports.PROPERTY_TYPES)}) THEN 'Property'
    WHEN occurrence_type IN ({_in_list(reports.PERSON_TYPES)}) THEN 'Person'
    ELSE 'Other' END AS crime_group
  FROM v
)"""


def _yearly_sql(where: str = "TRUE", extra: list[str] | None = None, pre: str = "",
                src: str = "v") -> str:
    extra = extra or []
    keys = ["municipality", *extra]
    key_list = ", ".join(keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in [*keys, "year"])
    pre = f"{pre},\n" if pre else ""
    return f"""WITH {sqltext.york_prepared(NEAR_SITE_RADIUS)},
{pre}c AS (
  SELECT variant, {key_list}, year, count(*) AS n FROM {src}
  WHERE {not_null} AND ({where})
  GROUP BY variant, {key_list}, year
),
{sqltext.crosstab('c', keys, 'year')}
SELECT variant, {key_list}, CAST(year AS INTEGER) AS year, incidents, total FROM tab"""


INCIDENTS_BY_MUNICIPALITY_SQL = _yearly_sql()
INCIDENTS_BY_TYPE_SQL = _yearly_sql(extra=["occurrence_type"])
VIOLENT_COUNTS_SQL = _yearly_sql("special_grouping = 'Violent Crime'")
SHOOTINGS_BY_YEAR_SQL = _yearly_sql("shooting = 'Shootings'")
HATE_CRIMES_BY_YEAR_SQL = _yearly_sql("hate_crime = 'Hate Crime'")


def _rate_sql(counts_sql: str) -> str:
    rate = sqltext.round_half_even("CAST(q.incidents AS DOUBLE) / p.population * 1000", 2)
    total_rate = sqltext.round_half_even("CAST(q.total AS DOUBLE) / p.population * 1000", 2)
    return f"""WITH q AS ({counts_sql})
SELECT q.variant, q.municipality, q.year,
  CASE WHEN p.population IS NULL OR p.population = 0 THEN 0.0 ELSE {rate} END AS rate,
  CASE WHEN p.population IS NULL OR p.population = 0 THEN 0.0 ELSE {total_rate} END AS total_rate
FROM q LEFT JOIN municipalities p ON p.municipality = q.municipality"""


PER_CAPITA_RATE_SQL = _rate_sql(INCIDENTS_BY_MUNICIPALITY_SQL)
VIOLENT_RATE_SQL = _rate_sql(VIOLENT_COUNTS_SQL)

YOY_CHANGE_SQL = f"""WITH q AS ({INCIDENTS_BY_MUNICIPALITY_SQL}),
l AS (
  SELECT variant, municipality, year, incidents,
    lag(year) OVER (PARTITION BY variant, municipality ORDER BY year) AS from_year,
    lag(incidents) OVER (PARTITION BY variant, municipality ORDER BY year) AS from_count
  FROM q
)
SELECT variant, municipality, CAST(from_year AS INTEGER) AS from_year, year AS to_year,
  CASE WHEN from_count = 0 THEN NULL ELSE
    {sqltext.round_half_even('CAST(incidents - from_count AS DOUBLE) / from_count * 100', 1)}
  END AS change_pct
FROM l WHERE from_year IS NOT NULL"""

STATUS_BREAKDOWN_SQL = f"""WITH {sqltext.york_prepared(NEAR_SITE_RADIUS)},
c AS (
  SELECT variant, municipality, status, count(*) AS n FROM v
  WHERE municipality IS NOT NULL AND status IS NOT NULL
  GROUP BY variant, municipality, status
),
{sqltext.crosstab('c', ['municipality'], 'status')},
s AS (
  SELECT *,
    SUM(CASE WHEN status = 'Solved' THEN incidents ELSE 0 END)
      OVER (PARTITION BY variant, municipality) AS solved,
    MAX(CASE WHEN status = 'Solved' THEN 1 ELSE 0 END) OVER (PARTITION BY variant) AS has_solved
  FROM tab
)
SELECT variant, municipality, status, incidents, total,
  CASE WHEN has_solved = 1 AND total <> 0 THEN
    {sqltext.round_half_even('CAST(solved AS DOUBLE) / total * 100', 1)} END AS solved_pct
FROM s"""

LOCATION_DISTRIBUTION_SQL = f"""WITH {sqltext.york_prepared(NEAR_SITE_RADIUS)},
c AS (
  SELECT variant, municipality, location_code, count(*) AS n FROM v
  WHERE municipality IS NOT NULL AND location_code IS NOT NULL
  GROUP BY variant, municipality, location_code
),
{sqltext.crosstab('c', ['municipality'], 'location_code')}
SELECT variant, municipality, location_code, incidents, total FROM tab"""

PROPERTY_VS_PERSON_SQL = _yearly_sql(extra=["crime_group"], pre=_GROUPED_CTE, src="vg")

NEAR_SITE_SUMMARY_SQL = f"""WITH {sqltext.york_prepared(NEAR_SITE_RADIUS)},
c AS (
  SELECT 'all' AS variant, municipality, year, count(*) AS n FROM york
  WHERE near_site AND municipality IS NOT NULL AND year IS NOT NULL
  GROUP BY municipality, year
),
{sqltext.crosstab('c', ['municipality'], 'year', value='near_incidents', total='near_total')},
alltot AS (
  SELECT municipality, count(*) AS all_total FROM york
  WHERE municipality IS NOT NULL AND year IS NOT NULL GROUP BY municipality
)
SELECT t.municipality, CAST(t.year AS INTEGER) AS year, t.near_incidents, t.near_total,
  {sqltext.round_half_even('CAST(t.near_total AS DOUBLE) / a.all_total * 100', 1)} AS pct_of_all
FROM tab t JOIN alltot a USING (municipality)"""

SITE_INCIDENT_COUNTS_SQL = f"""WITH p AS (
  SELECT {sqltext.parse_double(sqltext.nullify('x'))} AS px,
         {sqltext.parse_double(sqltext.nullify('y'))} AS py
  FROM york_occurrences
)
SELECT s.site_name, s.site_kind, CAST(count(p.px) AS BIGINT) AS incidents
FROM sites s LEFT JOIN p
  ON p.px IS NOT NULL AND p.py IS NOT NULL
 AND (CAST(s.x AS DOUBLE) - p.px) * (CAST(s.x AS DOUBLE) - p.px)
   + (CAST(s.y AS DOUBLE) - p.py) * (CAST(s.y AS DOUBLE) - p.py) <= {NEAR_SITE_RADIUS ** 2}
GROUP BY s.site_name, s.site_kind"""

NEAREST_SITE_DISTANCE_SQL = f"""WITH p AS (
  SELECT row_id, {sqltext.parse_double(sqltext.nullify('x'))} AS px,
         {sqltext.parse_double(sqltext.nullify('y'))} AS py
  FROM york_occurrences
),
d AS (
  SELECT p.row_id, s.site_name,
    (CAST(s.x AS DOUBLE) - p.px) * (CAST(s.x AS DOUBLE) - p.px)
    + (CAST(s.y AS DOUBLE) - p.py) * (CAST(s.y AS DOUBLE) - p.py) AS d2
  FROM p, sites s WHERE p.px IS NOT NULL AND p.py IS NOT NULL
)
SELECT row_id, arg_min(site_name, (d2, site_name)) AS site_name, sqrt(min(d2)) AS distance_m
FROM d GROUP BY row_id"""
