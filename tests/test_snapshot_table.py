"""The table of current offences, updated in place."""

import os

import pytest

from precinct.operators import snapshots
from precinct.plans import cleaning
from precinct.plans.snapshots import (
    CURRENT_SCHEMA, read_current_snapshot_table, snapshot_upsert, upsert_snapshots)
from precinct.sources.versioned import read_versioned, update_buckets


def test_equals_the_latest_rows_of_each_event(spark, tiny_dir, scratch):
    rows = cleaning.normalize_toronto_snapshots(spark, tiny_dir)
    expected = sorted(snapshots.latest_snapshot_rows(rows).collect())
    names = upsert_snapshots(rows, scratch)
    assert names == sorted(names) and len(names) > 1
    assert sorted(read_current_snapshot_table(spark, scratch).collect()) == expected
    last = rows.filter(rows.source_file_name == names[-1])
    upsert_snapshots(last, scratch)
    assert sorted(read_current_snapshot_table(spark, scratch).collect()) == expected
    assert sorted(snapshot_upsert(spark, tiny_dir).collect()) == expected


def offence(event, name, row_id):
    return (row_id, name, event, "Assault", "Assaults", None, None, None)


def test_a_stopped_update_changes_nothing(spark, scratch):
    assert read_current_snapshot_table(spark, scratch).count() == 0
    first = spark.createDataFrame([offence(f"E{i}", "A", i) for i in range(200)], CURRENT_SCHEMA)
    upsert_snapshots(first, scratch)
    second = spark.createDataFrame([offence("E7", "B", 900), offence("E7", "B", 901),
                                    offence("new", "B", 902), offence(None, "B", 903)], CURRENT_SCHEMA)

    def stop(current, incoming):
        return current.unionByName(incoming).selectExpr(
            "* except(row_id)", "assert_true(row_id < 900) is null as row_id")
    with pytest.raises(Exception, match="900"):
        update_buckets(second.filter("source_identifier is not null"), scratch, "source_identifier", stop)
    assert sorted(read_current_snapshot_table(spark, scratch).collect()) == sorted(first.collect())

    before = {name for name in os.listdir(scratch) if name.startswith("rows-")}
    upsert_snapshots(second, scratch)
    ids = sorted(r.row_id for r in read_versioned(spark, scratch, CURRENT_SCHEMA).collect())
    assert ids == sorted({*range(200), 900, 901, 902} - {7})
    new = {name for name in os.listdir(scratch) if name.startswith("rows-")} - before
    assert len(new) == 1
    written = [name for name in os.listdir(f"{scratch}/{new.pop()}") if name.startswith("bucket=")]
    assert 1 <= len(written) <= 2       # of two events
