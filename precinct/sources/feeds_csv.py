"""Landed CSV feeds: files told apart by name and header, each read by its own header.

Files of one feed differ in their columns and in the order of these.  Every
record therefore keeps its cells together with the column names of its own
file, so that any mix of files is one scan and each record can be asked what
its file has.
"""

from __future__ import annotations

import csv
import io
import logging

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.operators.feeds import FEEDS, FILE_COLUMNS, raw_columns
from precinct.session import materialize

log = logging.getLogger(__name__)

#: Names of the files of each region.  Toronto publishes two layouts, told apart
#: by their headers.
FILE_NAMES = {"Durham": r"^Durham_.*\.csv$", "Halton": r"^Halton_Crime_Map_Data\.csv$",
              "Peel": r"^Peel_Crime_Map_Data\.csv$", "Toronto": r"^Toronto_.*\.csv$",
              "York": r"^York_.*\.csv$"}

RECORDS = "path string, file_id bigint, row_no bigint, cells map<string,string>"
_BLOCK_BYTES = 1 << 24      # of a file are parsed at a time; a record must fit


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``path``, ``file_id`` and ``content`` of the files under ``folder``, in
    any subfolder.  A file may have up to 2 GB."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(folder)
            .select("path", F.lit(0).cast("bigint").alias("file_id"), "content"))


def file_name(path: str = "path") -> Column:
    """The last part of a path."""
    return F.substring_index(path, "/", -1)


def _cells(batch: pa.RecordBatch, names: list[str]) -> pa.MapArray:
    """The cells of each record by column name."""
    rows, width = batch.num_rows, len(names)
    order = (np.arange(rows)[:, None] + rows * np.arange(width)).ravel()
    items = pa.concat_arrays(batch.columns).take(pa.array(order))
    keys = pa.array(names, pa.string()).take(pa.array(np.tile(np.arange(width), rows)))
    return pa.MapArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), keys, items)


def read_records(files: DataFrame, encoding: str = "utf-8", only=None) -> DataFrame:
    """One row for each record of the CSV files, with its number in the file,
    from 0, and its cells by column name: of all columns, or those of ``only``.

    Cells are text as landed: quotes are resolved, and line breaks, outer spaces
    and null tokens stay.  Spaces in column names become underscores.  A
    byte-order mark is not part of the first name.
    """
    def run(batches):
        for batch in batches:
            for path, file_id, content in zip(*(batch.column(c).to_pylist()
                                                for c in ("path", "file_id", "content"))):
                start = io.TextIOWrapper(io.BytesIO(content or b""), newline="",
                                         encoding="utf-8-sig" if encoding == "utf-8" else encoding)
                names = next(csv.reader(start), None)
                if not names:
                    continue
                wanted = [n for n in names if only is None or n in only]
                reader = arrow_csv.open_csv(
                    pa.BufferReader(content),
                    arrow_csv.ReadOptions(use_threads=False, encoding=encoding,
                                          block_size=_BLOCK_BYTES),
                    arrow_csv.ParseOptions(newlines_in_values=True),
                    arrow_csv.ConvertOptions(include_columns=wanted,
                                             column_types={n: pa.string() for n in wanted},
                                             strings_can_be_null=False))
                done = 0
                for block in reader:
                    n = block.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * n, pa.string()), pa.array([file_id] * n, pa.int64()),
                         pa.array(np.arange(done, done + n)),
                         _cells(block, [name.replace(" ", "_") for name in wanted])],
                        names=["path", "file_id", "row_no", "cells"])
                    done += n
    return files.select("path", "file_id", "content").mapInArrow(run, RECORDS)


def toronto_shape(cells: Column) -> Column:
    """The table that a Toronto record belongs to by its file's columns, or null."""
    return (F.when(F.map_contains_key(cells, "OFFENCE"), "toronto_history")
            .when(F.map_contains_key(cells, "CRIME_TYPE"), "toronto_snapshots"))


def read_feed_records(files: DataFrame) -> DataFrame:
    """The records of all feed files, each with its ``feed`` and ``region``.

    Other files are skipped.  ``feed`` is null for Toronto files of neither
    layout.
    """
    name = file_name()
    region = F.coalesce(*[F.when(name.rlike(p), r) for r, p in FILE_NAMES.items()])
    records = read_records(files.filter(region.isNotNull()))
    feed = F.when(region == "Toronto", toronto_shape(F.col("cells")))
    for table, spec in FEEDS.items():
        if spec.region != "Toronto":
            feed = feed.when(region == spec.region, table)
    return records.select("*", region.alias("region"), feed.alias("feed"))


def _with_load_rank(records: DataFrame) -> DataFrame:
    """Number all records from 1 by feed, path and place in the file, from the
    record counts of the files alone."""
    key = ["region", "path", "file_id"]
    # Regions load in the alphabetical order of their names.
    before = Window.orderBy(*key).rowsBetween(Window.unboundedPreceding, -1)
    files = records.groupBy(*key).agg(F.count("*").alias("n")) \
        .select(*key, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return records.join(files, key).withColumn("row_id", F.col("before") + F.col("row_no") + 1) \
        .drop("before")


def scan_landed_feeds(files: DataFrame) -> dict[str, DataFrame]:
    """The raw rows of every feed that has landed files, as text columns.

    Column names of a row's own file are in ``file_columns``; a column that its
    file lacks is null.  ``row_id`` numbers the rows of all feeds in load order.
    Toronto files of neither layout are skipped with a warning.
    """
    records = materialize(read_feed_records(files), "records")
    skipped = records.filter("feed is null").select("path").distinct()
    for row in skipped.orderBy("path").limit(100).collect():
        log.warning("skipping %s, which has neither OFFENCE nor CRIME_TYPE", row.path)
    ranked = _with_load_rank(records.filter("feed is not null"))
    found = {row.feed for row in records.select("feed").distinct().collect()}
    return {table: ranked.filter(F.col("feed") == table).select(
        "row_id", "path", "row_no", F.regexp_replace(file_name(), r"\.csv$", "").alias(spec.file_column),
        F.map_keys("cells").alias(FILE_COLUMNS),
        *[F.try_element_at("cells", F.lit(c)).alias(c) for c in raw_columns(table)])
        for table, spec in FEEDS.items() if table in found}
