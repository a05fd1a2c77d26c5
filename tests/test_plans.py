"""Physical plans: one shuffle for deduplication, broadcast dimension joins,
pruned scans and no Python evaluation in the core jobs."""

from __future__ import annotations

import contextlib
import io

from precinct.operators.reports import variant_counts
from precinct.plans import cleaning, profiling, reports
from precinct.sources.tables import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_deduplication_has_one_shuffle_and_no_python(spark, tiny_dir):
    plan = plan_of(cleaning.deduplicate_incidents(spark, tiny_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = plan_of(cleaning.normalize_toronto_history(spark, tiny_dir))
    scan = next(line for line in plan.splitlines() if "toronto_history" in line)
    assert "OCC_DATE" in scan and "REPORT_DOW" not in scan and "NEIGHBOURHOOD_158" not in scan


def test_site_flag_broadcasts_the_cell_table(spark, tiny_dir):
    plan = plan_of(reports.flag_near_sites(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_reports_scan_the_occurrences_once(spark, tiny_dir):
    prepared = reports.prepare(read_table(spark, tiny_dir, "york_occurrences"),
                               read_table(spark, tiny_dir, "sites"))
    plan = plan_of(variant_counts(prepared, ["municipality", "year"]))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "york_occurrences" in line]
    assert len(scans) == 1


def test_rollup_deduplicates_only_the_columns_that_it_counts(spark, tiny_dir):
    rollup = profiling.category_rollup(spark, tiny_dir)
    grouped = rollup._jdf.queryExecution().optimizedPlan().toString().split("Union")[0]
    assert "mapped_crime_category" in grouped
    assert "municipality" not in grouped and "source_file_name" not in grouped


def test_rolling_counts_read_the_incidents_once(spark, tiny_dir):
    rolling = profiling.rolling_twelve_month_counts(spark, tiny_dir)
    plan = rolling._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Union") == 1
