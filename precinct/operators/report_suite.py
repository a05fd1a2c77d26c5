"""All municipal reports at once, for any number of input files.

The occurrences are counted once, by every column that a report needs.  Each
count is then exploded into the reports that it belongs to, so the whole suite
costs a handful of shuffles, and every input file (or other group named by
``by``) has its own tables, with its own years and other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from precinct.functions.rates import percent, rate_per_1k
from precinct.functions.text import csv_line
from precinct.operators.dimensions import bounded_broadcast
from precinct.operators.reports import (
    ALL, FILTERED, HATE_CRIME, SHOOTING, SOLVED, VIOLENT, densify, offence_group, weighted)
from precinct.session import materialize

#: The written name of each report, and the heading of its second row label.
TABLES = {
    "incidents_by_municipality": ("1_incidents_by_municipality", None),
    "incidents_by_type": ("2_incidents_by_municipality_crime_type", "Occurrence Type"),
    "per_capita_rate": ("3_per_capita_rate", None),
    "violent_counts": ("4a_violent_crime_counts", None),
    "violent_rate": ("4b_violent_crime_per_1k", None),
    "property_vs_person": ("5_property_vs_person", "Crime Category"),
    "yoy_change": ("6_yoy_change", None),
    "status_breakdown": ("7_status_breakdown", None),
    "location_distribution": ("8_location_type", None),
    "shootings_by_year": ("9a_shootings", None),
    "hate_crimes_by_year": ("9b_hate_crimes", None),
    "near_site_summary": ("10_anomaly_adjacent_summary", None),
}
_RATES = {"incidents_by_municipality": "per_capita_rate", "violent_counts": "violent_rate"}
_BY_TEXT = ("status_breakdown", "location_distribution")     # all others are by year
_TOTALS = {"total": "Total", "total_rate": "Total", "near_total": "Total",
           "solved_pct": "Solved%", "pct_of_all": "% of All"}
VALUE = ["report", "variant", "municipality", "key", "year", "measure", "value"]


def suite_cells(prepared: DataFrame, by: list[str]) -> DataFrame:
    """Cells of every counting report:
    ``(*by, report, variant, municipality, key, col, incidents, total)``.

    ``key`` is the second row label of reports that have one, and ``col`` the
    column as text: a year, a status or a location code.
    """
    dims = [*by, "municipality", "year", "occurrence_type", "special_grouping", "shooting",
            "hate_crime", "status", "location_code", "near_site"]
    df = weighted(prepared).filter(F.col("municipality").isNotNull()) \
        .groupBy(*dims).agg(F.sum("_n").alias("_n"))
    year, kind = F.col("year").cast("string"), F.col("occurrence_type")
    none = F.lit(None).cast("string")

    def entry(report, condition, col=year, key=none):
        return F.when(condition & col.isNotNull(), F.struct(
            F.lit(report).alias("report"), key.alias("key"), col.alias("col")))

    entries = F.array_compact(F.array(
        entry("incidents_by_municipality", F.lit(True)),
        entry("incidents_by_type", kind.isNotNull(), key=kind),
        entry("violent_counts", F.col("special_grouping") == VIOLENT),
        entry("property_vs_person", F.lit(True), key=offence_group(kind)),
        entry("shootings_by_year", F.col("shooting") == SHOOTING),
        entry("hate_crimes_by_year", F.col("hate_crime") == HATE_CRIME),
        entry("status_breakdown", F.lit(True), F.col("status")),
        entry("location_distribution", F.lit(True), F.col("location_code")),
        entry("near_site_summary", F.col("near_site"))))
    rows = df.select(*by, "municipality", "near_site", "_n", F.explode(entries).alias("e"))
    variants = F.when(F.col("near_site"), F.array(F.lit(ALL))).otherwise(
        F.array(F.lit(ALL), F.lit(FILTERED)))
    counts = (rows.select(*by, "municipality", "_n", "e.*", F.explode(variants).alias("variant"))
              .groupBy(*by, "report", "variant", "municipality", "key", "col")
              .agg(F.sum("_n").cast("long").alias("incidents")))
    return densify(counts, [*by, "report", "variant"], ["municipality", "key"], "col")


def suite_values(cells: DataFrame, populations: DataFrame, by: list[str]) -> DataFrame:
    """Every report's values in long form: ``(*by, report, variant, municipality,
    key, year, measure, value, row_total)``.

    Totals and shares of a row stand once, without a year.  A change between two
    years has both in ``key``.  ``row_total`` is the count of the table row that a
    value belongs to.
    """
    row = [*by, "variant", "municipality"]
    near = F.col("report") == "near_site_summary"

    def values(df, measure, value, key="key", year=F.lit(None), total="total"):
        at = {"key": F.col(key) if isinstance(key, str) else key, "year": year.cast("int"),
              "measure": measure, "value": value.cast("double"), "row_total": F.col(total)}
        return df.select(*row, "report", *[c.alias(n) for n, c in at.items()])

    by_text = F.col("report").isin(*_BY_TEXT)
    counts = values(cells, F.when(near, "near_incidents").otherwise("incidents"), F.col("incidents"),
                    F.when(by_text, F.col("col")).otherwise(F.col("key")),
                    F.when(~by_text, F.col("col")))
    solved = F.col("col") == SOLVED
    rows = cells.groupBy(*row, "report", "key").agg(
        F.max("total").alias("total"), F.sum(F.when(solved, F.col("incidents"))).alias("solved"))
    totals = values(rows, F.when(near, "near_total").otherwise("total"), F.col("total"))
    shares = values(rows.filter((F.col("report") == "status_breakdown") & F.col("solved").isNotNull()),
                    F.lit("solved_pct"), percent(F.col("solved"), F.col("total")))

    whole = rows.filter((F.col("report") == "incidents_by_municipality") & (F.col("variant") == ALL)) \
        .select(*row, F.col("total").alias("whole"))
    near_shares = values(rows.filter(near).join(whole, row), F.lit("pct_of_all"),
                         percent(F.col("total"), F.col("whole")))

    report = F.coalesce(*[F.when(F.col("report") == a, b) for a, b in _RATES.items()])
    rates = (counts.unionByName(totals).withColumn("report", report).filter("report is not null")
             .join(bounded_broadcast(populations.select("municipality", "population")),
                   "municipality", "left")
             .withColumn("value", rate_per_1k(F.col("value"), F.col("population")))
             .withColumn("measure", F.when(F.col("measure") == "total", "total_rate").otherwise("rate"))
             .drop("population"))

    years = Window.partitionBy(*row).orderBy("year")
    pairs = (counts.filter(F.col("report") == "incidents_by_municipality")
             .withColumn("before", F.lag(F.struct("year", "value")).over(years))
             .filter("before is not null").withColumn("report", F.lit("yoy_change")))
    changes = values(pairs, F.lit("change_pct"),
                     percent(F.col("value") - F.col("before.value"), F.col("before.value")),
                     F.concat_ws("→", "before.year", "year"), total="row_total")

    out = counts
    for part in (totals, shares, near_shares, rates, changes):
        out = out.unionByName(part)
    return out.select(*by, *VALUE, "row_total")


def cross_tabs(values: DataFrame, by: list[str]) -> DataFrame:
    """The lines of every report laid out as a table: ``(*by, table, position, line)``.

    A table has a row for each municipality (and type or group), a column for each
    year, status, location or pair of years that its values have, then the total
    and a share where there is one.  Reports on all incidents have the largest
    municipality first.
    """
    total = F.coalesce(*[F.when(F.col("measure") == m, name) for m, name in _TOTALS.items()])
    labelled = F.col("report").isin(*[r for r, (_, label) in TABLES.items() if label])
    column = F.struct(
        F.when(total.isNull(), 0).when(total == "Total", 1).otherwise(2).alias("rank"),
        F.coalesce(total, F.col("year").cast("string"), F.col("key")).alias("name"))
    whole = F.col("measure").isin("incidents", "total", "near_incidents", "near_total")
    text = F.when(whole, F.col("value").cast("bigint").cast("string")) \
        .otherwise(F.col("value").cast("string"))
    table = [*by, "report", "variant"]
    cells = values.select(*table, "municipality", F.when(labelled, F.col("key")).alias("label"),
                          "row_total", column.alias("column"), text.alias("text"))
    columns = cells.groupBy(*table).agg(F.array_sort(F.collect_set("column")).alias("columns"))
    rows = cells.groupBy(*table, "municipality", "label").agg(
        F.max("row_total").alias("row_total"),
        F.map_from_entries(F.collect_list(F.struct("column", "text"))).alias("texts"))

    heading = F.coalesce(*[F.when(F.col("report") == r, h) for r, (_, h) in TABLES.items() if h])
    names = lambda first, second, rest: csv_line(F.concat(F.array_compact(F.array(first, second)), rest))
    head = columns.select(*table, F.lit(None).alias("position"), names(
        F.lit("Municipality"), heading, F.transform("columns", lambda c: c["name"])).alias("line"))
    largest_first = F.col("report").isin("incidents_by_municipality", "per_capita_rate", "yoy_change")
    place = F.struct(
        F.when(largest_first, -F.col("row_total")).alias("size"), F.col("municipality").alias("name"),
        F.when(F.col("report") == "incidents_by_type", -F.col("row_total")).alias("type_size"),
        F.col("label").alias("label"))
    body = rows.join(columns, table).select(*table, place.alias("position"), names(
        F.col("municipality"), F.col("label"),
        F.transform("columns", lambda c: F.try_element_at("texts", c)))
        .alias("line"))
    name = F.coalesce(*[F.when(F.col("report") == r, n) for r, (n, _) in TABLES.items()])
    return body.unionByName(head.withColumn("position", F.col("position").cast(
        body.schema["position"].dataType))).select(
        *by, F.concat_ws("_", "variant", name).alias("table"), "position", "line")


def report_suite(prepared: DataFrame, populations: DataFrame, by: list[str]) -> DataFrame:
    """``suite_values`` of prepared occurrences, written once."""
    cells = materialize(suite_cells(prepared, by), "report-cells")
    return materialize(suite_values(cells, populations, by), "report-values")
