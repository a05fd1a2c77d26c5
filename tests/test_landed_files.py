"""Cleaning from landed CSV files, whose columns differ within one feed."""

import csv
import io
import os

import pytest

from precinct.operators.feeds import UNIFIED_COLUMNS
from precinct.plans import cleaning, pipelines
from precinct.sources import feeds_csv


@pytest.fixture()
def land(spark, scratch):
    """Write a folder of tables that holds the given files and a taxonomy."""
    def make(files: dict[str, str]) -> str:
        rows = [(i, f"landing/{name}", bytearray(text.encode())) for i, (name, text)
                in enumerate(files.items())]
        folder = f"{scratch}/{len(os.listdir(scratch))}"
        spark.createDataFrame(rows, "file_id bigint, path string, content binary") \
            .write.parquet(f"{folder}/landed_files.parquet")
        spark.createDataFrame([("Theft", "Thefts")], "label string, category string") \
            .write.parquet(f"{folder}/offence_taxonomy.parquet")
        return folder
    return make


def test_files_are_found_by_name_and_header(spark, scratch):
    os.makedirs(f"{scratch}/more")
    files = {"Peel_Crime_Map_Data.csv": 'OBJECTID,Description\n1,"Theft, ""small"""\n2,"two\nlines"\n',
             "more/Toronto_YTD.csv": "EVENT_UNIQUE_ID,CRIME_TYPE\nE1,Assault\n",
             "Toronto_Old.csv": "OFFENCE,CRIME_TYPE\nAssault,x\n",
             "Toronto_Parks.csv": "name,area\nHigh Park,161\n", "other.csv": "a\n1\n"}
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    feeds = feeds_csv.scan_landed_feeds(feeds_csv.list_files(spark, scratch, "*.csv"))
    assert sorted(feeds) == ["peel_offences", "toronto_history", "toronto_snapshots"]
    peel = feeds["peel_offences"].select("row_no", "source_file", "OBJECTID", "Description").collect()
    assert sorted(map(tuple, peel)) == [(0, "Peel_Crime_Map_Data", "1", 'Theft, "small"'),
                                        (1, "Peel_Crime_Map_Data", "2", "two\nlines")]
    assert [r.snapshot_file for r in feeds["toronto_snapshots"].collect()] == ["Toronto_YTD"]


def test_each_file_has_its_own_fallbacks(spark, land):
    """Made-up York, Peel and Durham files; a null cell takes no other column's value."""
    folder = land({
        "York_A.csv": "UniqueIdentifier,OBJECTID,Occurrence Type,Occurrence Detail\nU1,1,Theft,x\n,2,,x\n",
        "York_B.csv": "Occurrence Detail,OBJECTID\r\nTheft,7\r\n",
        "York_C.csv": "Occurrence Type\nTheft\nTheft\n",
        "Peel_Crime_Map_Data.csv": "\ufeffOBJECTID,OccurrenceDate\n5,2021/03/04\n",
        "Durham_Robbery.csv": "event_unique_id\nD1\n"})
    rows = cleaning.unify_landed_files(spark, folder).orderBy("load_rank").collect()
    assert [(r.load_rank, r.source_file_name, r.row_no, r.source_identifier, r.original_crime_type)
            for r in rows] == [
        (1, "Durham_Robbery", 0, "D1", "Robbery"), (2, "Peel_Crime_Map_Data", 0, "5", None),
        (3, "York_A", 0, "U1", "Theft"), (4, "York_A", 1, None, None), (5, "York_B", 0, "7", "Theft"),
        (6, "York_C", 0, "0", "Theft"), (7, "York_C", 1, "1", "Theft")]
    assert str(rows[1].occurrence_date) == "2021-03-04"
    assert rows[4].mapped_crime_category == "Thefts"


def test_form_of_the_files_does_not_matter(spark, land):
    lines = [["OBJECTID", "DESCRIPTION", "CITY", "Latitude", "Longitude"],
             ["1", ' Theft "x",\n y ', "A", "43.5", "-79.5"], ["2", "Theft", " B ", "43", "-79"]]

    def text(order, end, mark):
        out = io.StringIO(newline="")
        csv.writer(out, lineterminator=end).writerows([line[i] for i in order] for line in lines)
        return mark + out.getvalue()
    name = "Halton_Crime_Map_Data.csv"
    plain = land({f"1/{name}": text([0, 1, 2, 3, 4], "\n", "")})
    other = land({f"1/{name}": text([4, 2, 0, 1, 3], "\r\n", "\ufeff"),
                  f"2/{name}": text([1, 0, 2, 4, 3], "\n", "")})
    clean = [sorted(pipelines.clean_incidents_from_files(spark, folder).collect())
             for folder in (plain, other)]
    assert clean[0] == clean[1] and len(clean[0]) == 2
    assert clean[0][0].original_crime_type == lines[1][1] and clean[0][1].municipality == " B "


def test_landed_files_equal_a_plain_csv_reader(spark, tiny_dir):
    files = spark.read.parquet(f"{tiny_dir}/landed_files.parquet").orderBy("path").collect()
    regions, expected = ["Durham", "Halton", "Peel", "Toronto", "York"], []
    for region in regions:
        for file in files:
            name = file.path.rsplit("/", 1)[-1]
            if not name.startswith(region + "_"):
                continue
            reader = csv.DictReader(io.StringIO(file.content.decode("utf-8-sig"), newline=""))
            if region != "Toronto" or {"OFFENCE", "CRIME_TYPE"} & set(reader.fieldnames):
                expected += [(file.path, i, name[:-4]) for i, _ in enumerate(reader)]
    unified = cleaning.unify_landed_files(spark, tiny_dir)
    rows = unified.orderBy("load_rank").collect()
    assert [(r.path, r.row_no, r.source_file_name) for r in rows] == expected
    assert [r.load_rank for r in rows] == list(range(1, len(rows) + 1))

    first, labels = {}, {}
    for row in rows:
        if all(row[c] is not None for c in UNIFIED_COLUMNS if c != "occurrence_date"):
            first.setdefault(row.source_identifier, row)
            labels.setdefault(row.source_identifier, set()).add(row.original_crime_type)
    clean = {r.source_identifier: r for r in
             pipelines.clean_incidents_from_files(spark, tiny_dir).collect()}
    assert clean.keys() == first.keys()
    for key, row in clean.items():
        several = len(labels[key]) > 1
        assert row.original_crime_type == " && ".join(sorted(labels[key]))
        assert row.mapped_crime_category == ("MULTIPLE" if several else first[key].mapped_crime_category)
        assert (row.source_file_name, row.occurrence_date, row.lat) == (
            first[key].source_file_name, first[key].occurrence_date, first[key].lat)


def test_nothing_landed(spark, land):
    folder = land({"notes.csv": "a\n1\n", "York_Empty.csv": ""})
    assert cleaning.unify_landed_files(spark, folder).count() == 0
    assert pipelines.clean_incidents_from_files(spark, folder).count() == 0
