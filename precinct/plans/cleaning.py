"""Cleaning jobs: landed feeds -> unified, validated, deduplicated incidents.

Every function here takes ``(spark, data_dir)``, reads the landed tables of
that folder and returns a lazy DataFrame.  ``clean_incidents`` is the whole
cleaning job's result; the other functions expose its stages so each can be
inspected, tested and monitored on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.dates import date_from_epoch_ms, date_from_parts, date_from_text
from precinct.functions.geo import utm_to_lonlat
from precinct.functions.text import nullify, parse_double
from precinct.operators import dedup, quality, taxonomy
from precinct.operators.feeds import (
    DURHAM, FEEDS, HALTON, PEEL, TORONTO_HISTORY, TORONTO_SNAPSHOTS, UNIFIED_COLUMNS,
    UNIFIED_SCHEMA, YORK, FeedSpec, normalize, union_feeds as union_parts, with_load_rank)
from precinct.plans import sqltext
from precinct.session import use_utc
from precinct.sources.feeds_csv import (
    FILE_NAMES, file_name, read_records, scan_landed_feeds, toronto_shape)
from precinct.sources.tables import read_table

def _taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offence_taxonomy")


def _normalized(spark: SparkSession, data_dir: str, table: str, spec: FeedSpec,
                lookup: DataFrame | None = None) -> DataFrame:
    use_utc(spark)
    if lookup is None:
        lookup = taxonomy.taxonomy_lookup(_taxonomy(spark, data_dir))
    return normalize(read_table(spark, data_dir, table), spec, lookup)


def _public(df: DataFrame) -> DataFrame:
    return df.select("row_id", *UNIFIED_COLUMNS)


def normalize_durham(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durham rows in the unified shape (file-label category, date from parts)."""
    return _public(_normalized(spark, data_dir, "durham_offences", DURHAM))


def normalize_halton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halton rows in the unified shape (taxonomy category, epoch date)."""
    return _public(_normalized(spark, data_dir, "halton_offences", HALTON))


def normalize_peel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peel rows in the unified shape (epoch date, since the feed has one)."""
    return _public(_normalized(spark, data_dir, "peel_offences", PEEL))


def normalize_toronto_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toronto historical rows in the unified shape (text date)."""
    return _public(_normalized(spark, data_dir, "toronto_history", TORONTO_HISTORY))


def normalize_toronto_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toronto year-to-date snapshot rows in the unified shape (epoch date)."""
    return _public(_normalized(spark, data_dir, "toronto_snapshots", TORONTO_SNAPSHOTS))


def normalize_york(spark: SparkSession, data_dir: str) -> DataFrame:
    """York rows in the unified shape (UTM points reprojected to degrees)."""
    return _public(_normalized(spark, data_dir, "york_occurrences", YORK))


def unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of all six normalised feeds, with the load-order struct."""
    lookup = taxonomy.taxonomy_lookup(_taxonomy(spark, data_dir))
    return union_parts([_normalized(spark, data_dir, t, s, lookup) for t, s in FEEDS.items()])


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All normalised rows, each with its dense 1-based load rank."""
    ranked = with_load_rank(unified(spark, data_dir))
    return ranked.select("load_rank", "row_id", *UNIFIED_COLUMNS)


def unify_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified rows of every feed file in the landing folder, in load order.

    Files are told apart by name and header, and each row takes its identifier,
    label and date from the columns that its own file has.
    """
    use_utc(spark)
    lookup = taxonomy.taxonomy_lookup(_taxonomy(spark, data_dir))
    feeds = scan_landed_feeds(read_table(spark, data_dir, "landed_files"))
    parts = [normalize(raw, FEEDS[name], lookup, keep=("path", "row_no"))
             for name, raw in feeds.items()]
    if not parts:
        return spark.createDataFrame([], "load_rank bigint, path string, row_no bigint, "
                                     + UNIFIED_SCHEMA)
    return union_parts(parts).select(F.col("row_id").alias("load_rank"), "path", "row_no",
                                     *UNIFIED_COLUMNS)


def feed_shape_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed Toronto file that has records, with its layout and their number.

    The header decides the layout; files of neither are left out.
    """
    files = read_table(spark, data_dir, "landed_files").filter(
        file_name().rlike(FILE_NAMES["Toronto"]))
    records = read_records(files).withColumn("shape", toronto_shape(F.col("cells")))
    return records.filter("shape is not null").groupBy("path", "file_id", "shape").agg(
        F.count("*").alias("rows"))


def _ranked_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_load_rank(unified(spark, data_dir)).select("load_rank", *UNIFIED_COLUMNS)


def raw_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad-cell counts per feed and declared numeric column."""
    parts = [quality.raw_schema_gate(read_table(spark, data_dir, t), t,
                                     quality.RAW_NUMERIC_COLUMNS[t])
             for t in FEEDS]
    return union_parts(parts)


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified rows that pass every rule of the unified schema."""
    return quality.filter_valid(_ranked_unified(spark, data_dir))


def quarantine_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected unified rows with their failure reasons."""
    return quality.quarantine_invalid(_ranked_unified(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, invalid and per-reason counts over the unified rows."""
    return quality.validation_summary(unified(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid row (lowest load rank) of each identifier."""
    valid = filter_valid(spark, data_dir)
    return dedup.dedup_keep_first(valid, order="load_rank",
                                  columns=["load_rank", *UNIFIED_COLUMNS]) \
        .select("load_rank", *UNIFIED_COLUMNS)


def multi_offence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers with two or more distinct offence labels and their joined label."""
    valid = quality.filter_valid(unified(spark, data_dir))
    return dedup.multi_offence_labels(valid)


def deduplicate_incidents(spark: SparkSession, data_dir: str,
                          columns=UNIFIED_COLUMNS) -> DataFrame:
    """One row per identifier, MULTIPLE where several offences share it."""
    valid = quality.filter_valid(unified(spark, data_dir))
    return dedup.deduplicate_incidents(valid, columns=columns)


def clean_incidents(spark: SparkSession, data_dir: str, columns=UNIFIED_COLUMNS) -> DataFrame:
    """The whole cleaning job's rows: union, validate, deduplicate.  Jobs that read
    few of the ``columns`` name them, so that no others are shuffled.

    The failing checks (raw gate, unmapped labels) are reported by
    :func:`precinct.plans.pipelines.run_cleaning`; this view lets the run go
    on, with bad cells read as null.
    """
    return deduplicate_incidents(spark, data_dir, columns)


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after deduplication and the MULTIPLE count."""
    return dedup.dedup_summary(quality.filter_valid(unified(spark, data_dir)))


def unmapped_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped offence labels of the unified rows that the taxonomy lacks."""
    return taxonomy.unmapped_types(unified(spark, data_dir), _taxonomy(spark, data_dir))


# Raw offence label column of each taxonomy-mapped feed.
LABEL_COLUMNS = {
    "halton_offences": "DESCRIPTION",
    "peel_offences": "Description",
    "toronto_history": "OFFENCE",
    "toronto_snapshots": "CRIME_TYPE",
    "york_occurrences": "Occurrence_Type",
}


def map_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw offence label (null included) with its category."""
    labels = union_parts([read_table(spark, data_dir, t).select(nullify(c).alias("raw_label"))
                          for t, c in LABEL_COLUMNS.items()])
    return taxonomy.map_labels(labels, _taxonomy(spark, data_dir)).select("raw_label", "category")


def file_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed Durham file with its registry label."""
    files = read_table(spark, data_dir, "durham_offences").select("source_file").distinct()
    return files.select("source_file", taxonomy.file_label("source_file").alias("file_label"))


def date_from_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durham occurrence dates from year, month abbreviation and day."""
    raw = read_table(spark, data_dir, "durham_offences")
    return raw.select("row_id", date_from_parts("occurrence_year", "occurrence_month",
                                                "occurrence_day").alias("occurrence_date"))


def date_from_epoch_ms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC dates of Halton's epoch-millisecond DATE text."""
    raw = read_table(spark, data_dir, "halton_offences")
    return raw.select("row_id", date_from_epoch_ms("DATE").alias("occurrence_date"))


def date_from_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient per-row parse of York's Occurrence_Date text."""
    raw = read_table(spark, data_dir, "york_occurrences")
    return raw.select("row_id", date_from_text("Occurrence_Date").alias("occurrence_date"))


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """York UTM 17N points as latitude and longitude."""
    raw = read_table(spark, data_dir, "york_occurrences").select(
        "row_id", parse_double(nullify("x")).alias("_x"), parse_double(nullify("y")).alias("_y"))
    return utm_to_lonlat(raw, "_x", "_y", lon="lon", lat="lat").select("row_id", "lat", "lon")


def clean_from_unified(parts: DataFrame) -> DataFrame:
    """Valid, deduplicated rows of an already unified table carrying load order."""
    return dedup.deduplicate_incidents(quality.filter_valid(parts))




# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# ---------------------------------------------------------------------------

def _category_sql(label: str) -> str:
    stripped = sqltext.strip(label)
    return (f"COALESCE(CASE WHEN {label} IS NULL OR {stripped} = '' OR lower({stripped}) = 'nan' "
            f"THEN NULL ELSE (SELECT t.category FROM offence_taxonomy t "
            f"WHERE t.label = {stripped}) END, 'Other')")


def _normalize_sql(table: str, file_col: str, region: str, ident: str, label: str, date: str,
                   lat: str, lon: str, municipality: str) -> str:
    lab = sqltext.nullify(label)
    return f"""SELECT row_id, {file_col} AS source_file_name,
  {sqltext.nullify(ident)} AS source_identifier, '{region}' AS region,
  {lab} AS original_crime_type, {_category_sql(lab)} AS mapped_crime_category,
  {date} AS occurrence_date,
  {sqltext.parse_double(sqltext.nullify(lat))} AS lat,
  {sqltext.parse_double(sqltext.nullify(lon))} AS lon,
  {municipality} AS municipality
FROM {table}"""


NORMALIZE_HALTON_SQL = _normalize_sql(
    "halton_offences", "source_file", "Halton", "OBJECTID", "DESCRIPTION",
    sqltext.date_from_epoch_ms("DATE"), "Latitude", "Longitude", sqltext.nullify("CITY"))
NORMALIZE_PEEL_SQL = _normalize_sql(
    "peel_offences", "source_file", "Peel", "OBJECTID", "Description",
    sqltext.date_from_epoch_ms("OccDate"), "lat", "lon", sqltext.nullify("Municipality"))
NORMALIZE_TORONTO_HISTORY_SQL = _normalize_sql(
    "toronto_history", "source_file", "Toronto", "EVENT_UNIQUE_ID", "OFFENCE",
    sqltext.date_from_text("OCC_DATE"), "LAT_WGS84", "LONG_WGS84", "'Toronto'")
NORMALIZE_TORONTO_SNAPSHOTS_SQL = _normalize_sql(
    "toronto_snapshots", "snapshot_file", "Toronto", "EVENT_UNIQUE_ID", "CRIME_TYPE",
    sqltext.date_from_epoch_ms("OCC_DATE_AGOL"), "LAT_WGS84", "LONG_WGS84", "'Toronto'")

_FILE_LABEL_SQL = ("CASE source_file " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in taxonomy.DURHAM_FILE_LABELS.items()) + " ELSE 'Other' END")

_MONTHS = ", ".join(f"'{m}'" for m in ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug",
                                       "Sep", "Oct", "Nov", "Dec"))


def _date_from_parts_sql(year: str, month: str, day: str) -> str:
    y = sqltext.parse_long(sqltext.nullify(year))
    m = (f"COALESCE(NULLIF(list_position([{_MONTHS}], {sqltext.nullify(month)}), 0), 1)")
    dn = sqltext.nullify(day)
    d = f"(CASE WHEN {dn} IS NULL THEN 1 ELSE {sqltext.parse_long(dn)} END)"
    return (f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {d} BETWEEN 1 AND 31 THEN CAST(try_strptime("
            f"printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d') AS DATE) END)")


NORMALIZE_DURHAM_SQL = f"""SELECT row_id, source_file AS source_file_name,
  {sqltext.nullify('event_unique_id')} AS source_identifier, 'Durham' AS region,
  COALESCE({sqltext.nullify('offence')}, {_FILE_LABEL_SQL}) AS original_crime_type,
  {_FILE_LABEL_SQL} AS mapped_crime_category,
  {_date_from_parts_sql('occurrence_year', 'occurrence_month', 'occurrence_day')} AS occurrence_date,
  {sqltext.parse_double(sqltext.nullify('lat'))} AS lat,
  {sqltext.parse_double(sqltext.nullify('lon'))} AS lon,
  {sqltext.strip(sqltext.nullify('municipality'))} AS municipality
FROM durham_offences"""

DATE_FROM_PARTS_SQL = f"""SELECT row_id,
  {_date_from_parts_sql('occurrence_year', 'occurrence_month', 'occurrence_day')} AS occurrence_date
FROM durham_offences"""

DATE_FROM_EPOCH_MS_SQL = f"""SELECT row_id, {sqltext.date_from_epoch_ms('DATE')} AS occurrence_date
FROM halton_offences"""

DATE_FROM_TEXT_SQL = f"""SELECT row_id, {sqltext.date_from_text('Occurrence_Date')} AS occurrence_date
FROM york_occurrences"""

FILE_CATEGORY_SQL = f"""SELECT source_file, {_FILE_LABEL_SQL} AS file_label
FROM (SELECT DISTINCT source_file FROM durham_offences)"""

MAP_CATEGORY_SQL = "WITH labels AS (\n" + "\n  UNION\n".join(
    f"  SELECT {sqltext.nullify(c)} AS raw_label FROM {t}" for t, c in LABEL_COLUMNS.items()) + \
    f"\n)\nSELECT raw_label, {_category_sql('raw_label')} AS category FROM labels"


def _gate_sql(table: str, declared: dict[str, str]) -> str:
    parts = []
    for col, typ in declared.items():
        cell = sqltext.nullify(f'"{col}"')
        parse = sqltext.parse_long(cell) if typ == "long" else sqltext.parse_double(cell)
        parts.append(f"SELECT '{table}' AS feed, '{col}' AS column_name, "
                     f"CAST(count(*) FILTER (WHERE {cell} IS NOT NULL AND {parse} IS NULL) AS BIGINT)"
                     f" AS bad_cells FROM {table}")
    return "\n  UNION ALL\n".join(parts)


RAW_SCHEMA_GATE_SQL = "WITH g AS (\n" + "\n  UNION ALL\n".join(
    _gate_sql(t, quality.RAW_NUMERIC_COLUMNS[t]) for t in FEEDS) + \
    "\n)\nSELECT feed, column_name, bad_cells, " \
    "SUM(bad_cells) OVER (PARTITION BY feed) = 0 AS passed FROM g"

# York rows for checks that only need to know whether a point exists: the
# reprojected value is not computed in SQL, only its presence (both x and y
# numeric) is kept, as lat = lon = 0.
_YORK_PRESENCE_SQL = f"""SELECT row_id, source_file AS source_file_name,
  {sqltext.nullify('UniqueIdentifier')} AS source_identifier, 'York' AS region,
  {sqltext.nullify('Occurrence_Type')} AS original_crime_type,
  {_category_sql(sqltext.nullify('Occurrence_Type'))} AS mapped_crime_category,
  {sqltext.date_from_text('Occurrence_Date')} AS occurrence_date,
  CASE WHEN {sqltext.parse_double(sqltext.nullify('x'))} IS NOT NULL
        AND {sqltext.parse_double(sqltext.nullify('y'))} IS NOT NULL THEN 0.0 END AS lat,
  CASE WHEN {sqltext.parse_double(sqltext.nullify('x'))} IS NOT NULL
        AND {sqltext.parse_double(sqltext.nullify('y'))} IS NOT NULL THEN 0.0 END AS lon,
  {sqltext.nullify('Municipality')} AS municipality
FROM york_occurrences"""

# All unified rows with their load order (feed rank, file name, row id);
# York coordinates carry presence only.
UNIFIED_ROWS_SQL = f"""(
  SELECT 1 AS feed_rank, * FROM ({NORMALIZE_DURHAM_SQL})
  UNION ALL SELECT 2, * FROM ({NORMALIZE_HALTON_SQL})
  UNION ALL SELECT 3, * FROM ({NORMALIZE_PEEL_SQL})
  UNION ALL SELECT 4, * FROM ({NORMALIZE_TORONTO_HISTORY_SQL})
  UNION ALL SELECT 4, * FROM ({NORMALIZE_TORONTO_SNAPSHOTS_SQL})
  UNION ALL SELECT 5, * FROM ({_YORK_PRESENCE_SQL})
)"""

_VALID = " AND ".join(f"{c} IS NOT NULL" for c in quality.REQUIRED_COLUMNS)

VALID_ROWS_SQL = f"(SELECT * FROM {UNIFIED_ROWS_SQL} WHERE {_VALID})"

# One row per identifier: the first valid row, relabelled for multi-offence ids.
CLEAN_ROWS_SQL = f"""(
  SELECT first.source_file_name, id AS source_identifier, first.region,
    CASE WHEN len(labels) > 1 THEN array_to_string(labels, ' && ')
         ELSE first.original_crime_type END AS original_crime_type,
    CASE WHEN len(labels) > 1 THEN 'MULTIPLE' ELSE first.mapped_crime_category END
      AS mapped_crime_category,
    first.occurrence_date, first.lat, first.lon, first.municipality
  FROM (
    SELECT source_identifier AS id,
      arg_min(struct_pack(source_file_name, region, original_crime_type, mapped_crime_category,
                          occurrence_date, lat, lon, municipality),
              struct_pack(feed_rank, source_file_name, row_id)) AS first,
      list_sort(list_distinct(list(original_crime_type))) AS labels
    FROM {VALID_ROWS_SQL} v GROUP BY source_identifier
  )
)"""

_REASONS = ", ".join(f"CASE WHEN {c} IS NULL THEN 'not_nullable on [{c}]' END"
                     for c in quality.REQUIRED_COLUMNS)

QUARANTINE_ROWS_SQL = f"""(
  SELECT *, concat_ws('; ', {_REASONS}) AS validation_errors
  FROM {UNIFIED_ROWS_SQL} WHERE NOT ({_VALID})
)"""

VALIDATION_SUMMARY_SQL = f"""WITH u AS {UNIFIED_ROWS_SQL},
counts AS (
  SELECT count(*) FILTER (WHERE {_VALID}) AS valid_rows,
         count(*) FILTER (WHERE NOT ({_VALID})) AS invalid_rows FROM u
),
reasons AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT 'not_nullable on [{c}]' AS reason, count(*) FILTER (WHERE {c} IS NULL) AS n FROM u"
    for c in quality.REQUIRED_COLUMNS) + f"""
),
rows AS (
  SELECT reason, n FROM reasons WHERE n > 0
  UNION ALL SELECT '*total*', sum(n) FROM reasons
)
SELECT reason, CAST(n AS BIGINT) AS rows_failing, CAST(valid_rows AS BIGINT) AS valid_rows,
  CAST(invalid_rows AS BIGINT) AS invalid_rows
FROM rows, counts"""

MULTI_OFFENCE_LABELS_SQL = f"""SELECT source_identifier, array_to_string(labels, ' && ') AS label
FROM (SELECT source_identifier, list_sort(list_distinct(list(original_crime_type))) AS labels
      FROM {VALID_ROWS_SQL} v GROUP BY source_identifier)
WHERE len(labels) > 1"""

DEDUP_SUMMARY_SQL = f"""SELECT CAST((SELECT count(*) FROM {VALID_ROWS_SQL} v) AS BIGINT) AS rows_before,
  CAST(count(*) AS BIGINT) AS rows_after,
  CAST((SELECT count(*) FROM {VALID_ROWS_SQL} v) - count(*) AS BIGINT) AS rows_removed,
  CAST(count(*) FILTER (WHERE mapped_crime_category = 'MULTIPLE') AS BIGINT) AS multiple
FROM {CLEAN_ROWS_SQL} c"""

UNMAPPED_TYPES_SQL = f"""SELECT DISTINCT {sqltext.strip('original_crime_type')} AS label
FROM {UNIFIED_ROWS_SQL} u
WHERE original_crime_type IS NOT NULL AND {sqltext.strip('original_crime_type')} <> ''
  AND {sqltext.strip('original_crime_type')} NOT IN (SELECT label FROM offence_taxonomy)"""
