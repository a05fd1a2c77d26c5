"""Count the tokens of every document in flat files of token ids.

The files have no index: documents follow each other, each ended by a separator
id.  Many tasks read a file, each a range of its bytes, and find the separators
of one block at a time with numpy.  A task knows neither where its block stands
in the file nor which bytes begin an id, and a document may reach over any number
of blocks; running sums over the blocks' sizes and counts tell all three.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.session import materialize

BLOCK_TOKENS = 1 << 22
_BLOCK = ("path string, file_bytes bigint, range bigint, block bigint, bytes bigint, "
          "counts array<bigint>, lasts array<bigint>, ends array<bigint>")


def _ends(data: bytes, separator: int, kind: np.dtype) -> np.ndarray:
    """Where separators end, whichever byte begins an id."""
    width = kind.itemsize
    found = [np.flatnonzero(np.frombuffer(data, kind, max(0, len(data) - r) // width, r)
                            == separator) * width + r + width for r in range(width)]
    return np.sort(np.concatenate(found))


def _scan(separator: int, kind: np.dtype, block_bytes: int):
    mark, width = np.array([separator], kind).tobytes(), kind.itemsize

    def find(batches):
        place, number = None, 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("path", "file_bytes", "range", "value")]
            for here, lines in groupby(zip(*columns), key=lambda row: row[:3]):
                place, number = here, number if here == place else 0
                data = mark.join([line[3] for line in lines] + [b""])
                ends = _ends(data, separator, kind)
                starts = range(0, max(1, len(data) - width), block_bytes)
                for start, stop in zip(starts, [*starts[1:], len(data)]):
                    mine = ends[(ends > start) & (ends <= stop)] - start
                    by_place = [mine[mine % width == r] for r in range(width)]
                    yield pa.RecordBatch.from_pylist([{
                        "path": here[0], "file_bytes": here[1], "range": here[2], "block": number,
                        "bytes": stop - start, "counts": [len(x) for x in by_place],
                        "lasts": [int(x[-1]) if len(x) else None for x in by_place],
                        "ends": mine.tolist()}], schema=_SCHEMA)
                    number += 1
    return find


_SCHEMA = pa.schema([("path", pa.string()), *((c, pa.int64()) for c in
                                              ("file_bytes", "range", "block", "bytes")),
                     *((c, pa.list_(pa.int64())) for c in ("counts", "lasts", "ends"))])


def _read_ranges(spark: SparkSession, path: str, mark: bytes) -> DataFrame:
    """The bytes of files between separators, in their order in each range.

    Spark's line reader cuts a file wherever the separator's bytes stand.  Where
    they can overlap themselves, as zeros do, a cut would depend on where a range
    begins, so such files are read whole.
    """
    if any(mark[:k] == mark[-k:] for k in range(1, len(mark))):
        return spark.read.format("binaryFile").load(path).select(
            "path", F.col("length").alias("file_bytes"), F.lit(0).cast("bigint").alias("range"),
            F.col("content").alias("value"))
    lines = (spark.read.option("encoding", "ISO-8859-1")
             .text(path, lineSep=mark.decode("latin-1")))
    return lines.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_size").alias("file_bytes"),
                        F.col("_metadata.file_block_start").alias("range"),
                        F.col("value").cast("binary").alias("value"))


def count_tokens(spark: SparkSession, path: str, separator: int, kind: str = "<u2",
                 block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path``, ``document`` (its number in the file, from 0), ``first_token``,
    ``n_tokens`` (without the separator) and ``ended`` for each document.

    ``kind`` is the numpy type of the ids.  What follows the last separator of a
    file is a document that has not ended, unless nothing follows it; an empty
    file has no documents; bytes after the last whole id are left out.  Files may
    have any size and a document up to 2 GB; with a separator whose bytes overlap
    themselves, such as 0, a file may have up to 2 GB.
    """
    dtype = np.dtype(kind)
    width = dtype.itemsize
    lines = _read_ranges(spark, path, np.array([separator], dtype).tobytes())
    blocks = materialize(lines.mapInArrow(_scan(separator, dtype, block_tokens * width), _BLOCK),
                         "separators")
    key = ["path", "range", "block"]
    before = Window.partitionBy("path").orderBy("range", "block") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # The line reader leaves out a byte order mark (three bytes) at a file's start, and
    # the last line counts as ended.
    surplus = F.sum("bytes").over(Window.partitionBy("path")) - F.col("file_bytes")
    places = (blocks.drop("ends")
              .withColumn("base", F.coalesce(F.sum("bytes").over(before), F.lit(0))
                          + F.when(surplus.isin(-3, width - 3), 3).otherwise(0))
              .withColumn("phase", F.pmod(-F.col("base"), F.lit(width)).cast("int"))
              .withColumn("number", F.coalesce(F.sum(F.get("counts", "phase")).over(before), F.lit(0)))
              .withColumn("open", F.coalesce(F.max(F.col("base") + F.get("lasts", "phase"))
                                             .over(before), F.lit(0)))
              .select(*key, "base", "number", "open"))
    whole = F.col("file_bytes") - F.col("file_bytes") % width
    blocks = blocks.join(places, key).withColumn("ends", F.filter(
        F.transform("ends", lambda e: e + F.col("base")),
        lambda e: (e % width == 0) & (e <= F.col("file_bytes"))))
    closed = F.size("ends")
    last = F.coalesce(F.get("ends", closed - 1), F.col("open"))
    # An end that is not one of a separator lies a separator's width behind the text.
    rest = (F.col("base") + F.col("bytes") >= F.col("file_bytes")) & (last < whole)
    stops = F.when(rest, F.concat("ends", F.array(whole + width))).otherwise(F.col("ends"))
    starts = F.slice(F.concat(F.array("open"), "ends"), F.lit(1), F.size(stops))
    spans = F.arrays_zip(starts.alias("start"), stops.alias("stop"))
    return (blocks.select("path", "number", closed.alias("closed"),
                          F.posexplode(spans).alias("i", "span"))
            .select("path", (F.col("number") + F.col("i")).alias("document"),
                    (F.col("span.start") / width).cast("bigint").alias("first_token"),
                    ((F.col("span.stop") - F.col("span.start")) / width - 1).cast("bigint")
                    .alias("n_tokens"),
                    (F.col("i") < F.col("closed")).alias("ended")))
