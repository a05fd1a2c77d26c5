"""Census jobs: dissemination areas with population, income and centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.rates import rate_per_1k
from precinct.operators import census
from precinct.operators.hot_spots import adjoining_areas, hot_spots
from precinct.operators.ranking import global_rank
from precinct.plans import sqltext
from precinct.plans.cleaning import clean_incidents
from precinct.sources.census_csv import PROFILE_COLUMNS
from precinct.sources.feeds_csv import file_name, read_records
from precinct.sources.shapefile import scan_boundary_files
from precinct.sources.tables import read_table

# Equal-count income bands of census areas.
INCOME_BANDS = 5


def census_metric_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows of population and median income, labelled by metric."""
    return census.metric_filter(read_table(spark, data_dir, "census_profile"))


def census_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and median income per census code."""
    return census.pivot(census_metric_filter(spark, data_dir))


def _filtered_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return census.prefix_filter(read_table(spark, data_dir, "da_boundaries"))


def boundary_prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of the five study divisions, chosen by area-code prefix."""
    return _filtered_areas(spark, data_dir).select("DAUID", "CDUID")


def reproject_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area polygons in longitude and latitude degrees."""
    return census.reproject_polygons(_filtered_areas(spark, data_dir).select("DAUID", "geometry"))


def polygon_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted centroid of each area as latitude and longitude."""
    areas = reproject_polygons(spark, data_dir)
    return census.with_centroids(areas).select("DAUID", "centroid_lat", "centroid_lon")


def census_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered areas joined to their census values."""
    joined = census.join_census(boundary_prefix_filter(spark, data_dir),
                                census_pivot(spark, data_dir))
    return joined.select("DAUID", "Population", "Median_Income")


def populated_area_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined areas with a positive population."""
    return census.populated(census_join(spark, data_dir))


def boundary_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every area of the landed shapefiles, in degrees."""
    return scan_boundary_files(read_table(spark, data_dir, "landed_files"))


def profile_from_files(files: DataFrame) -> DataFrame:
    """Population and median income per census code from landed profile files.

    Of several values, the first by path and record counts.
    """
    records = read_records(files.filter(file_name().rlike(r"^98-401-.*\.csv$")), "windows-1252",
                           PROFILE_COLUMNS)
    cells = records.select(F.struct("path", "file_id", "row_no").alias("place"),
                           *[F.try_element_at("cells", F.lit(c)).alias(c) for c in PROFILE_COLUMNS])
    return census.pivot(census.metric_filter(cells, "place"), "place")


def build_census_areas(boundaries: DataFrame, profile_wide: DataFrame,
                       in_degrees: bool = False) -> DataFrame:
    """The census job on given inputs: filter, join, keep populated areas,
    add centroids and degree geometry."""
    areas = census.prefix_filter(boundaries).select("DAUID", "geometry")
    joined = census.populated(census.join_census(areas, profile_wide))
    degrees = joined if in_degrees else census.reproject_polygons(joined)
    return census.with_centroids(degrees).select(
        "DAUID", "Population", "Median_Income", "centroid_lat", "centroid_lon", "geometry")


def census_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated areas of the study divisions with values, centroid and geometry."""
    return build_census_areas(read_table(spark, data_dir, "da_boundaries"),
                              census_pivot(spark, data_dir))


def census_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of census areas and their total population."""
    return census.totals(census_areas(spark, data_dir))


def incidents_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents per census area by point-in-polygon, with a rate."""
    return census.incidents_per_area(clean_incidents(spark, data_dir, ["lat", "lon"]),
                                     census_areas(spark, data_dir))


def area_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual the incident rate of each area and its neighbours is."""
    return hot_spots(incidents_per_area(spark, data_dir),
                     adjoining_areas(read_table(spark, data_dir, "da_boundaries")))


def incidents_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incidents per census area and occurrence year, with a rate per
    1,000 residents; only areas and years with incidents."""
    points = clean_incidents(spark, data_dir, ["lon", "lat", "occurrence_date"]).select(
        "lon", "lat", F.year("occurrence_date").cast("int").alias("year"))
    return census.incidents_per_area_by(points, census_areas(spark, data_dir), ["year"])


def area_rate_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rates of five equal-count bands of areas ordered by income."""
    per_area = incidents_per_area(spark, data_dir).select("DAUID", "incidents")
    areas = (census_areas(spark, data_dir).filter(F.col("Median_Income").isNotNull())
             .select("DAUID", "Population", "Median_Income"))
    ranked = global_rank(areas, [F.col("Median_Income"), F.col("DAUID")], "_i")
    # The area count is one row, joined to every ranked area on a constant key.
    total = areas.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    banded = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    banded = banded.withColumn(
        "band", (F.floor((F.col("_i") - 1) * INCOME_BANDS / F.col("_n")) + 1).cast("int"))
    joined = banded.join(per_area, "DAUID", "left")
    return (joined.groupBy("band")
            .agg(F.count(F.lit(1)).alias("areas"),
                 F.sum("Population").cast("double").alias("population"),
                 F.coalesce(F.sum("incidents"), F.lit(0)).cast("long").alias("incidents"),
                 F.min("Median_Income").alias("min_income"),
                 F.max("Median_Income").alias("max_income"))
            .select("band", "areas", "population", "incidents",
                    rate_per_1k(F.col("incidents"), F.col("population")).alias("rate_per_1k"),
                    "min_income", "max_income"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

CENSUS_METRIC_FILTER_SQL = f"""SELECT ALT_GEO_CODE, CHARACTERISTIC_ID,
  CASE WHEN CHARACTERISTIC_NAME = '{census.POPULATION_NAME}' THEN 'Population'
       ELSE 'Median_Income' END AS metric,
  C1_COUNT_TOTAL AS value
FROM census_profile
WHERE CHARACTERISTIC_NAME = '{census.POPULATION_NAME}'
   OR contains(CHARACTERISTIC_NAME, '{census.INCOME_TEXT}')"""

_VALUE = sqltext.nullify("value")

CENSUS_PIVOT_SQL = f"""WITH f AS ({CENSUS_METRIC_FILTER_SQL}),
w AS (
  SELECT ALT_GEO_CODE,
    arg_min({_VALUE}, CHARACTERISTIC_ID) FILTER (WHERE metric = 'Population' AND {_VALUE} IS NOT NULL) AS pop,
    arg_min({_VALUE}, CHARACTERISTIC_ID) FILTER (WHERE metric = 'Median_Income' AND {_VALUE} IS NOT NULL) AS inc
  FROM f GROUP BY ALT_GEO_CODE
)
SELECT ALT_GEO_CODE, {sqltext.parse_double('pop')} AS Population,
  {sqltext.parse_double('inc')} AS Median_Income
FROM w WHERE pop IS NOT NULL OR inc IS NOT NULL"""

_PREFIXES = ", ".join(f"'{p}'" for p in census.DIVISION_PREFIXES)

BOUNDARY_PREFIX_FILTER_SQL = f"""SELECT DAUID, CDUID FROM da_boundaries
WHERE substr(DAUID, 1, 4) IN ({_PREFIXES})"""

CENSUS_JOIN_SQL = f"""WITH p AS ({CENSUS_PIVOT_SQL})
SELECT b.DAUID, p.Population, p.Median_Income
FROM da_boundaries b JOIN p ON b.DAUID = p.ALT_GEO_CODE
WHERE substr(b.DAUID, 1, 4) IN ({_PREFIXES})"""

POPULATED_AREA_FILTER_SQL = f"""SELECT * FROM ({CENSUS_JOIN_SQL})
WHERE Population IS NOT NULL AND NOT isnan(Population) AND Population > 0"""

CENSUS_TOTALS_SQL = f"""SELECT CAST(count(*) AS BIGINT) AS areas,
  CAST(sum(Population) AS DOUBLE) AS total_population
FROM ({POPULATED_AREA_FILTER_SQL})"""
