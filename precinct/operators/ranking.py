"""Dense global row numbers without funnelling rows into one task.

``row_number()`` over an unpartitioned window sorts every row in a single
task.  Here the rows are range-partitioned and sorted by Spark, each
partition's row count is aggregated (one row per partition), and the
running offsets of those counts are joined back.  Only the per-partition
counts, bounded by the partition count, pass through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.session import materialize


def global_rank(df: DataFrame, order: list[Column | str], name: str = "rank",
                costly_input: bool = False) -> DataFrame:
    """Add ``name``: 1 for the first row in ``order``, rising by 1, no gaps.

    ``order`` must be a total order (ties make the numbering arbitrary among
    tied rows).  The sorted, tagged rows are written once to the shared
    checkpoint folder, so the counts and the numbering read the same rows
    even after a lost executor.  The sort samples its input before it
    sorts it; with ``costly_input`` the input is written once first, so the
    sample and the sort read stored rows instead of recomputing them.
    """
    if costly_input:
        df = materialize(df, "rank-input")
    tagged = materialize(df.orderBy(*order)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()), "rank")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + pos + F.lit(1))
            .drop("_pid", "_mid", "_off"))
