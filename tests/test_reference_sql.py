"""Cleaning, census and profiling jobs against their reference SQL."""

from __future__ import annotations

import pytest

from precinct.plans import census, cleaning, profiling
from test_reports import duck, rows_of, _norm

QUERIES = {
    "normalize_durham": (cleaning.normalize_durham, cleaning.NORMALIZE_DURHAM_SQL),
    "normalize_halton": (cleaning.normalize_halton, cleaning.NORMALIZE_HALTON_SQL),
    "normalize_peel": (cleaning.normalize_peel, cleaning.NORMALIZE_PEEL_SQL),
    "normalize_toronto_history": (cleaning.normalize_toronto_history,
                                  cleaning.NORMALIZE_TORONTO_HISTORY_SQL),
    "normalize_toronto_snapshots": (cleaning.normalize_toronto_snapshots,
                                    cleaning.NORMALIZE_TORONTO_SNAPSHOTS_SQL),
    "date_from_parts": (cleaning.date_from_parts_job, cleaning.DATE_FROM_PARTS_SQL),
    "date_from_epoch_ms": (cleaning.date_from_epoch_ms_job, cleaning.DATE_FROM_EPOCH_MS_SQL),
    "date_from_text": (cleaning.date_from_text_job, cleaning.DATE_FROM_TEXT_SQL),
    "file_category": (cleaning.file_category, cleaning.FILE_CATEGORY_SQL),
    "map_category": (cleaning.map_category, cleaning.MAP_CATEGORY_SQL),
    "raw_schema_gate": (cleaning.raw_schema_gate, cleaning.RAW_SCHEMA_GATE_SQL),
    "census_metric_filter": (census.census_metric_filter, census.CENSUS_METRIC_FILTER_SQL),
    "census_pivot": (census.census_pivot, census.CENSUS_PIVOT_SQL),
    "boundary_prefix_filter": (census.boundary_prefix_filter, census.BOUNDARY_PREFIX_FILTER_SQL),
    "census_join": (census.census_join, census.CENSUS_JOIN_SQL),
    "populated_area_filter": (census.populated_area_filter, census.POPULATED_AREA_FILTER_SQL),
    "census_totals": (census.census_totals, census.CENSUS_TOTALS_SQL),
    "top_types_per_municipality": (profiling.top_types_per_municipality,
                                   profiling.TOP_TYPES_PER_MUNICIPALITY_SQL),
    "hotspot_grid_cells": (profiling.hotspot_grid_cells, profiling.HOTSPOT_GRID_CELLS_SQL),
    "repeat_location_incidents": (profiling.repeat_location_incidents,
                                  profiling.REPEAT_LOCATION_INCIDENTS_SQL),
    "municipality_spelling_variants": (profiling.municipality_spelling_variants,
                                       profiling.MUNICIPALITY_SPELLING_VARIANTS_SQL),
    "report_delay_profile": (profiling.report_delay_profile, profiling.REPORT_DELAY_PROFILE_SQL),
    "validation_summary": (cleaning.validation_summary, cleaning.VALIDATION_SUMMARY_SQL),
    "multi_offence_labels": (cleaning.multi_offence_labels, cleaning.MULTI_OFFENCE_LABELS_SQL),
    "dedup_summary": (cleaning.dedup_summary, cleaning.DEDUP_SUMMARY_SQL),
    "unmapped_types": (cleaning.unmapped_types, cleaning.UNMAPPED_TYPES_SQL),
    "dataset_overview": (profiling.dataset_overview, profiling.DATASET_OVERVIEW_SQL),
    "category_counts": (profiling.category_counts, profiling.CATEGORY_COUNTS_SQL),
    "multiple_by_region": (profiling.multiple_by_region, profiling.MULTIPLE_BY_REGION_SQL),
    "early_records_share": (profiling.early_records_share, profiling.EARLY_RECORDS_SHARE_SQL),
    "early_records_by_region_year": (profiling.early_records_by_region_year,
                                     profiling.EARLY_RECORDS_BY_REGION_YEAR_SQL),
    "early_records_by_file": (profiling.early_records_by_file, profiling.EARLY_RECORDS_BY_FILE_SQL),
    "recent_year_coverage": (profiling.recent_year_coverage, profiling.RECENT_YEAR_COVERAGE_SQL),
    "category_rollup": (profiling.category_rollup, profiling.CATEGORY_ROLLUP_SQL),
    "monthly_category_trend": (profiling.monthly_category_trend,
                               profiling.MONTHLY_CATEGORY_TREND_SQL),
    "rolling_twelve_month_counts": (profiling.rolling_twelve_month_counts,
                                    profiling.ROLLING_TWELVE_MONTH_COUNTS_SQL),
    "quarantine_by_feed": (profiling.quarantine_by_feed, profiling.QUARANTINE_BY_FEED_SQL),
    "feed_freshness": (profiling.feed_freshness, profiling.FEED_FRESHNESS_SQL),
    "null_profile": (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    "cross_region_id_collisions": (profiling.cross_region_id_collisions,
                                   profiling.CROSS_REGION_ID_COLLISIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, tiny_dir, odd_dir, name, which):
    folder = tiny_dir if which == "tiny" else odd_dir
    job, sql = QUERIES[name]
    got = rows_of(job(spark, folder))
    expected = sorted((tuple(_norm(x) for x in r) for r in duck(folder).sql(sql).fetchall()),
                      key=repr)
    assert got == expected


def test_snapshot_change_log_matches_sql(spark, tiny_dir):
    from precinct.plans import snapshots
    got = rows_of(snapshots.snapshot_change_log(spark, tiny_dir))
    expected = sorted((tuple(r) for r in duck(tiny_dir).sql(profiling.SNAPSHOT_CHANGE_LOG_SQL)
                       .fetchall()), key=repr)
    assert got == expected
