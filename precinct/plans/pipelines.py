"""Whole jobs with their outputs: cleaning, census, reports and exports.

These functions run end to end and write files.  Each one builds a lazy
plan; where several outputs reuse one intermediate, it is written once as a
table in the shared checkpoint folder.  All per-row work stays on the
executors; only counts and small summaries reach the driver for logging.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.operators import dedup, quality, report_suite, taxonomy
from precinct.operators.feeds import FEEDS, UNIFIED_COLUMNS, UNIFIED_SCHEMA, normalize, union_feeds
from precinct.plans import census as census_jobs
from precinct.plans.reports import prepare
from precinct.session import discard, materialize, scratch_path, use_utc
from precinct.sources import feeds_csv, geojson, sinks
from precinct.sources.tables import read_table

log = logging.getLogger(__name__)

FIRST_EXPORT_YEAR = 2020


class EmptyInputError(RuntimeError):
    """Raised when every feed is empty: the cleaning job writes nothing."""


def run_cleaning(spark: SparkSession, feeds: dict[str, DataFrame], taxonomy_df: DataFrame,
                 out_dir: str, allow_failures: bool = False) -> dict:
    """The cleaning job: gate, normalise, union, check labels, quarantine,
    deduplicate, write.

    ``feeds`` maps a feed table name (``durham_offences`` …) to its raw rows.
    Unless ``allow_failures`` is set, a failed raw gate or unmapped labels
    stop the run before anything is written.  Writes ``unified`` (clean rows,
    CSV with a header) and ``quarantine`` (rejected rows with their reasons),
    both replacing earlier output, and returns the logged counts.
    """
    use_utc(spark)
    gates = [quality.raw_schema_gate(raw, name, quality.RAW_NUMERIC_COLUMNS[name])
             for name, raw in feeds.items()]
    for gate in gates:
        try:
            quality.assert_gate(gate)
        except ValueError as failure:
            log.warning("raw gate: %s", failure)
            if not allow_failures:
                raise
    lookup = taxonomy.taxonomy_lookup(taxonomy_df)
    parts = [normalize(raw, FEEDS[name], lookup) for name, raw in feeds.items()]
    # The unioned rows serve four outputs; they are written once to the
    # shared checkpoint folder so the feeds are read and normalised once.
    unified = materialize(union_feeds(parts), "unified")
    if unified.isEmpty():
        raise EmptyInputError("all feeds are empty; nothing written")
    try:
        taxonomy.verify_mappings(unified, taxonomy_df)
    except taxonomy.UnmappedLabelsError as failure:
        log.warning("taxonomy: %s", failure)
        if not allow_failures:
            raise
    sinks.write_csv(quality.quarantine_invalid(unified).select(*UNIFIED_COLUMNS,
                                                               "validation_errors"),
                    f"{out_dir.rstrip('/')}/quarantine")
    # Deduplicate once: the clean table is written to the checkpoint folder,
    # then both the CSV output and the counts read it.
    clean = materialize(dedup.deduplicate_incidents(quality.filter_valid(unified)), "clean")
    sinks.write_csv(clean, f"{out_dir.rstrip('/')}/unified")
    validation = [r.asDict() for r in quality.validation_summary(unified).collect()]
    after = clean.agg(F.count(F.lit(1)).alias("rows_after"),
                      F.count_if(F.col("mapped_crime_category") == dedup.MULTIPLE)
                      .alias("multiple")).first()
    before = validation[0]["valid_rows"] if validation else 0
    summary = {
        "validation": validation,
        "dedup": {"rows_before": before, "rows_after": after.rows_after,
                  "rows_removed": before - after.rows_after, "multiple": after.multiple},
    }
    log.info("cleaning summary: %s", summary)
    return summary


def run_cleaning_from_dir(spark: SparkSession, data_dir: str, out_dir: str,
                          allow_failures: bool = False) -> dict:
    """``run_cleaning`` over the landed tables of a folder."""
    feeds = {name: read_table(spark, data_dir, name) for name in FEEDS}
    return run_cleaning(spark, feeds, read_table(spark, data_dir, "offence_taxonomy"), out_dir,
                        allow_failures)


def run_cleaning_from_files(spark: SparkSession, files: DataFrame, taxonomy_df: DataFrame,
                            out_dir: str, allow_failures: bool = False) -> dict:
    """``run_cleaning`` over landed CSV files (``path``, ``file_id`` and
    ``content``), which may hold any of the feeds."""
    feeds = feeds_csv.scan_landed_feeds(files)
    if not feeds:
        raise EmptyInputError("no feed files; nothing written")
    return run_cleaning(spark, feeds, taxonomy_df, out_dir, allow_failures)


def clean_incidents_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident table that the cleaning job writes from the landed files.

    Each run writes to a new folder.  Failed checks are logged and do not stop
    it; without any feed file there are no rows.
    """
    out = scratch_path(spark, f"clean-{uuid.uuid4().hex}")
    try:
        run_cleaning_from_files(spark, read_table(spark, data_dir, "landed_files"),
                                read_table(spark, data_dir, "offence_taxonomy"), out,
                                allow_failures=True)
    except EmptyInputError as nothing:
        log.warning("%s", nothing)
        return spark.createDataFrame([], UNIFIED_SCHEMA)
    return sinks.read_csv(spark, f"{out}/unified", UNIFIED_SCHEMA)


def export_by_year(clean: DataFrame, out_dir: str, first: int = FIRST_EXPORT_YEAR,
                   last: int | None = None) -> None:
    """Write clean incidents as one folder per occurrence year."""
    last = dt.date.today().year if last is None else last
    sinks.write_by_year(clean, out_dir, first, last)


def run_census(spark: SparkSession, out_path: str, boundaries: DataFrame | None = None,
               profile_wide: DataFrame | None = None, data_dir: str | None = None,
               in_degrees: bool = False) -> dict:
    """The census job: areas with values, centroids and degree geometry,
    written as GeoJSON features.  Either input may be passed in prepared, with
    boundaries in national Lambert metres or ``in_degrees``; otherwise it is read
    from ``data_dir``."""
    if boundaries is None:
        boundaries = read_table(spark, data_dir, "da_boundaries")
    if profile_wide is None:
        profile_wide = census_jobs.census_pivot(spark, data_dir)
    areas = materialize(census_jobs.build_census_areas(boundaries, profile_wide, in_degrees),
                        "census-areas")
    geojson.write_features(areas, out_path)
    totals = areas.agg(F.count(F.lit(1)).alias("areas"),
                       F.sum("Population").alias("total_population")).first().asDict()
    log.info("census areas written: %s", totals)
    discard(areas)
    return totals


def census_areas_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map features that the census job writes from landed shapefiles and
    landed profile files.  Each run writes to a new folder."""
    out = scratch_path(spark, f"areas-{uuid.uuid4().hex}")
    run_census(spark, out, census_jobs.boundary_file_scan(spark, data_dir),
               census_jobs.profile_from_files(read_table(spark, data_dir, "landed_files")),
               in_degrees=True)
    return geojson.read_features(spark, out, "DAUID string, Population double, Median_Income double, "
                                             "centroid_lat double, centroid_lon double")


def run_report_suite(spark: SparkSession, occurrences: DataFrame, sites: DataFrame,
                     populations: DataFrame, out_dir: str) -> DataFrame:
    """Write every municipal report of each input file, for all incidents and for
    those away from busy sites.

    Each ``source_file`` is reported on alone and gets a folder ``results=<file>``
    with a folder ``table=<variant>_<report>`` for each report, which holds one CSV
    table.  All values are returned in long form.
    """
    use_utc(spark)
    by = ["source_file"]
    values = report_suite.report_suite(prepare(occurrences, sites, keep=by), populations, by)
    lines = report_suite.cross_tabs(values, by).withColumnRenamed("source_file", "results")
    sinks.write_tables(lines, out_dir, ["results", "table"], "position", "line")
    return values.select(*by, *report_suite.VALUE)


def _run_report_suite(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    return run_report_suite(spark, *(read_table(spark, data_dir, name) for name in
                                     ("york_occurrences", "sites", "municipalities")), out_dir)


def report_suite_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every municipal report, for each input file on its own."""
    return _run_report_suite(spark, data_dir, scratch_path(spark, f"reports-{uuid.uuid4().hex}"))


def report_suite_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the tables that the report job writes for each input file."""
    out = scratch_path(spark, f"reports-{uuid.uuid4().hex}")
    _run_report_suite(spark, data_dir, out)
    return spark.read.schema("line string, results string, table string").text(out)
