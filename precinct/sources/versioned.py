"""A table in buckets that is updated in place and always readable.

Rows lie in one folder for each bucket, and a small log lists the folders of
every version.  An update writes new folders for the buckets that it touches,
then adds one file to the log.  Until that file is there, readers see the
version before, so an update that stops halfway changes nothing.  One writer
updates a table at a time; folders of earlier versions stay.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.session import materialize

BUCKETS = 32
_LOG = "version bigint, bucket int, folder string"


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _latest(spark: SparkSession, path: str) -> tuple[int, dict[int, str]]:
    """The number of the last whole version and the folder of each bucket."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{path}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    rows = log.groupBy("version").agg(F.collect_list(F.struct("bucket", "folder")).alias("folders")) \
        .orderBy(F.desc("version")).limit(1).collect()
    return (rows[0].version, dict(map(tuple, rows[0].folders))) if rows else (0, {})


def _read(spark: SparkSession, path: str, folders: dict[int, str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{path}/{folder}/bucket={bucket}" for bucket, folder in folders.items()])


def read_versioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of the last whole version; none before the first."""
    return _read(spark, path, _latest(spark, path)[1], schema)


def update_buckets(incoming: DataFrame, path: str, key: str,
                   merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the buckets that hold a ``key`` of ``incoming`` by what ``merge``
    makes of their rows and the incoming ones."""
    spark = incoming.sparkSession
    incoming = materialize(incoming, "incoming")
    version, folders = _latest(spark, path)
    touched = {row.bucket for row in incoming.select(_bucket(key).alias("bucket")).distinct().collect()}
    current = _read(spark, path, {b: f for b, f in folders.items() if b in touched}, incoming.schema)
    folder = f"rows-{uuid.uuid4().hex}"
    (merge(current, incoming).withColumn("bucket", _bucket(key)).repartition("bucket")
     .write.partitionBy("bucket").parquet(f"{path}/{folder}"))
    log = [(version + 1, b, f) for b, f in (folders | dict.fromkeys(touched, folder)).items()]
    spark.createDataFrame(log, _LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
