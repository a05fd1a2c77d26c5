"""The report job: each input file on its own, as values and as written tables."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from precinct.operators import report_suite
from precinct.plans import pipelines, reports
from precinct.sources.tables import read_table

TOTALS = {"total", "total_rate", "near_total", "pct_of_all", "solved_pct"}
ROW_KEYS = {"incidents_by_type": "occurrence_type", "property_vs_person": "crime_group",
            "status_breakdown": "status", "location_distribution": "location_code"}


@pytest.fixture(scope="module")
def suite(spark, data_root):
    out = pipelines.scratch_path(spark, "suite-under-test")
    folder = f"{data_root}/odd"
    values = pipelines._run_report_suite(spark, folder, out)
    return folder, out, [r.asDict() for r in values.collect()]


def direct_values(spark, folder, file, report):
    """The values of one report's own query over the rows of one file."""
    rows = read_table(spark, folder, "york_occurrences").filter(F.col("source_file") == file)
    path = pipelines.scratch_path(spark, f"one-file-{report}")
    rows.write.mode("overwrite").parquet(f"{path}/york_occurrences.parquet")
    for name in ("sites", "municipalities"):
        read_table(spark, folder, name).write.mode("overwrite").parquet(f"{path}/{name}.parquet")
    out = set()
    for row in getattr(reports, report)(spark, path).collect():
        row = row.asDict()
        key = row.get(ROW_KEYS.get(report))
        if report == "yoy_change":
            key = f"{row['from_year']}→{row['to_year']}"
        for measure in row.keys() - {"variant", "municipality", "year", "from_year", "to_year",
                                     *ROW_KEYS.values()}:
            once = measure in TOTALS
            if once and measure == "solved_pct" and row[measure] is None:
                continue
            out.add((row.get("variant", "all"), row["municipality"],
                     key if not once or report in ("incidents_by_type", "property_vs_person") else None,
                     None if once else row.get("year"), measure,
                     None if row[measure] is None else float(row[measure])))
    return out


@pytest.mark.parametrize("report", report_suite.TABLES)
def test_values_equal_each_report_of_one_file(spark, suite, report):
    folder, _, values = suite
    file = sorted({v["source_file"] for v in values})[-1]
    found = [tuple(v[c] for c in ("variant", "municipality", "key", "year", "measure", "value"))
             for v in values if (v["source_file"], v["report"]) == (file, report)]
    assert len(found) == len(set(found))
    assert set(found) == direct_values(spark, folder, file, report)


def test_written_tables_hold_all_values_and_add_up(spark, suite):
    _, out, values = suite
    lines = spark.read.schema("line string, results string, table string").text(out)
    tables = {}
    for row in lines.withColumn("file", F.input_file_name()).collect():
        tables.setdefault((row.results, row.table, row.file), []).append(row.line)
    assert len(tables) == len({t[:2] for t in tables})      # one file for each
    left = {(v["source_file"], v["variant"], v["report"], v["municipality"], v["key"], v["year"],
             v["measure"]): v["value"] for v in values}
    names = {name: report for report, (name, _) in report_suite.TABLES.items()}
    labels = {"Total": {"per_capita_rate": "total_rate", "violent_rate": "total_rate",
                        "near_site_summary": "near_total"}, "Solved%": {}, "% of All": {}}
    for (file, table, _), text in tables.items():
        variant, name = table.split("_", 1)
        report = names[name]
        header, *rows = csv.reader(io.StringIO("\n".join(text), newline=""))
        labelled = report_suite.TABLES[report][1] is not None
        for row in rows:
            label = row[1] if labelled else None
            cells = dict(zip(header[1 + labelled:], row[1 + labelled:], strict=True))
            for column, cell in cells.items():
                if column in labels:
                    key, year = label, None
                    measure = labels[column].get(report, {"Total": "total", "Solved%": "solved_pct",
                                                          "% of All": "pct_of_all"}[column])
                else:
                    by_text = report in ("status_breakdown", "location_distribution", "yoy_change")
                    key, year = (column, None) if by_text else (label, int(column))
                    measure = {"per_capita_rate": "rate", "violent_rate": "rate",
                               "yoy_change": "change_pct",
                               "near_site_summary": "near_incidents"}.get(report, "incidents")
                value = left.pop((file, variant, report, row[0], key, year, measure))
                assert value == (float(cell) if cell else None)
            if "Total" in cells and "rate" not in report:
                assert int(cells["Total"]) == sum(int(c) for n, c in cells.items() if n not in labels)
        if report == "incidents_by_municipality":
            totals = [int(row[-1]) for row in rows]
            assert totals == sorted(totals, reverse=True)
    assert not left
