"""Properties checked on generated rows (all values made up by the generator)."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from precinct.functions.text import NULL_TOKENS, WHITE_SPACE
from precinct.operators import dedup
from precinct.operators.feeds import ORDER_COLUMN, UNIFIED_COLUMNS
from precinct.plans import reports

LABELS = ["Assault", "Assault ", "Robbery", "Theft", "theft", "Fraud"]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "d"]),              # identifier
              st.sampled_from(LABELS),                           # offence label
              st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 12, 31)))),
    min_size=1, max_size=30)


def _frame(spark, rows):
    data = [("f", ident, "R", label, label.strip(), day, 1.0, 2.0, "M", i)
            for i, (ident, label, day) in enumerate(rows)]
    df = spark.createDataFrame(data, "source_file_name string, source_identifier string, "
                                     "region string, original_crime_type string, "
                                     "mapped_crime_category string, occurrence_date date, "
                                     "lat double, lon double, municipality string, pos int")
    order = F.struct(F.lit(1).alias("feed"), F.col("source_file_name").alias("file"),
                     F.col("pos").alias("row"))
    return df.withColumn(ORDER_COLUMN, order).drop("pos")


def _expected(rows):
    out = {}
    for ident in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == ident]
        first = mine[0]
        labels = sorted({r[1] for r in mine})
        if len(labels) > 1:
            out[ident] = (" && ".join(labels), "MULTIPLE", first[2])
        else:
            out[ident] = (first[1], first[1].strip(), first[2])
    return out


@settings(max_examples=8, deadline=None)
@given(rows=rows_strategy)
def test_dedup_matches_direct_rule_and_ignores_partitioning(spark, rows):
    df = _frame(spark, rows)
    expected = _expected(rows)
    for frame in (df, df.repartition(5), df.repartition(3, "source_identifier")):
        got = {r.source_identifier: (r.original_crime_type, r.mapped_crime_category,
                                     r.occurrence_date)
               for r in dedup.deduplicate_incidents(frame).collect()}
        assert got == expected
    assert dedup.deduplicate_incidents(df).columns == list(UNIFIED_COLUMNS)


def test_all_rows_are_filtered_plus_near(spark, odd_dir):
    flags = reports.flag_near_sites(spark, odd_dir)
    kept = reports.exclude_near_sites(spark, odd_dir)
    near = flags.filter("near_site").count()
    assert flags.count() == kept.count() + near
    assert flags.count() == spark.read.parquet(f"{odd_dir}/york_occurrences.parquet").count()


def _python_date(text):
    """The text-date rule written directly in Python, for comparison."""
    import re
    if text is None or text in NULL_TOKENS:
        return None
    t = text.strip(WHITE_SPACE)
    time = r"[0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    ymd = re.fullmatch(r"([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})([ T]" + time
                       + r" ?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?", t)
    mdy = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( " + time + r"( ?[AaPp][Mm])?)?", t)
    try:
        if ymd:
            return dt.date(int(ymd.group(1)), int(ymd.group(2)), int(ymd.group(3)))
        if mdy:
            return dt.date(int(mdy.group(3)), int(mdy.group(1)), int(mdy.group(2)))
    except ValueError:
        return None
    return None


date_texts = st.one_of(
    st.builds(lambda y, m, d, sep, tail: f"{y:04d}{sep}{m}{sep}{d}{tail}",
              st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from("-/"),
              st.sampled_from(["", " 05:00:00", "T10:00:00Z", " 05:00:00+00", " 1:2", " x"])),
    st.builds(lambda m, d, y, tail: f"{m}/{d}/{y:04d}{tail}",
              st.integers(0, 13), st.integers(0, 32), st.integers(0, 9999),
              st.sampled_from(["", " 5:00:00 AM", " 23:59", "PM"])),
    st.sampled_from(["", "N/A", "junk", " 2024-01-02 ", " 2024-01-02", "2024-1-5"]),
    st.none())


@settings(max_examples=5, deadline=None)
@given(texts=st.lists(date_texts, min_size=1, max_size=40))
def test_text_dates_match_direct_python_rule(spark, texts):
    from precinct.functions.dates import date_from_text
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", date_from_text("t").alias("d")).collect()}
    expected = {}
    for i, t in enumerate(texts):
        d = _python_date(t)
        expected[i] = d if d is None or d.year >= 1 else None
    assert got == expected


numbers = st.one_of(st.integers(-10**12, 10**12).map(str), st.floats(allow_nan=False,
                    allow_infinity=False).map(repr), st.sampled_from(
                    ["1.0", "12.00", "1.5", "+3", "-0", " 3", "3 ", "1e3", ".5", "5.", "0x10",
                     "", "nan", "N/A", "1,000", "١٢"]))


@settings(max_examples=5, deadline=None)
@given(values=st.lists(numbers, min_size=1, max_size=40))
def test_number_parsing_matches_direct_python_rule(spark, values):
    import re
    from precinct.functions.text import nullify, parse_double, parse_long
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.l, r.d) for r in df.select(
        "i", parse_long(nullify("v")).alias("l"), parse_double(nullify("v")).alias("d")).collect()}
    for i, v in enumerate(values):
        present = v not in NULL_TOKENS
        long_ok = present and re.fullmatch(r"[+-]?[0-9]+(\.0+)?", v)
        dbl_ok = present and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
        want_l = int(v.split(".")[0]) if long_ok and -2**63 <= int(v.split(".")[0]) < 2**63 else None
        want_d = float(v) if dbl_ok else None
        assert got[i] == (want_l, want_d)
