"""Connected groups of incidents on the same day within a link distance.

Rows are bucketed into square cells whose diagonal equals the link distance,
so all rows of one cell and day are linked to each other.  Cells of the same
day up to two cells apart are linked when any pair of their distinct points
is within the distance; that test runs inside one joined row over the two
cells' small point arrays, so no row pairs are emitted.  Each cell is named by
its smallest key, and linked cells form connected components.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.operators.components import connected_components
from precinct.session import materialize

_REACH = 2  # cells of side d/sqrt(2) within distance d are at most 2 apart


def linked_clusters(points: DataFrame, distance: float = 100.0, key: str = "row_id") -> DataFrame:
    """``(row_id, cluster_id, cluster_size)`` for rows in components of 2+ rows.

    Input columns: ``key``, ``x``, ``y`` (metres) and ``d`` (date), all non-null.
    ``key`` is a bigint; ``cluster_id`` is the smallest one of the component.
    """
    side = F.lit(distance / math.sqrt(2.0))
    rows = points.select(key, "x", "y", F.unix_date("d").alias("_day"),
                         F.floor(F.col("x") / side).cast("long").alias("_cx"),
                         F.floor(F.col("y") / side).cast("long").alias("_cy"))
    node_cols = ["_day", "_cx", "_cy"]
    nodes = materialize(rows.groupBy(*node_cols)
                        .agg(F.min(key).alias("_label"), F.count(F.lit(1)).alias("_rows"),
                             F.collect_set(F.struct("x", "y")).alias("_pts")), "cluster-nodes")

    offsets = [(dx, dy) for dx in range(-_REACH, _REACH + 1) for dy in range(-_REACH, _REACH + 1)
               if (dx, dy) > (0, 0)]
    off = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in offsets])
    a = nodes.select(*node_cols, F.col("_label").alias("a"), F.col("_pts").alias("_a"),
                     F.explode(off).alias("_o"))
    a = a.select("_day", "a", "_a",
                 (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
                 (F.col("_cy") + F.col("_o.dy")).alias("_cy"))
    b = nodes.select(*node_cols, F.col("_label").alias("b"), F.col("_pts").alias("_b"))
    d2 = F.lit(float(distance) ** 2)
    linked = F.exists("_a", lambda p: F.exists(
        "_b", lambda q: (p["x"] - q["x"]) ** 2 + (p["y"] - q["y"]) ** 2 <= d2))
    edges = a.join(b, node_cols).filter(linked).select("a", "b")
    found = connected_components(edges).select(F.col("node").alias("_label"), "component")
    labels = nodes.join(found, "_label", "left").select(
        *node_cols, "_rows", F.coalesce("component", "_label").alias("cluster_id"))
    sized = labels.groupBy("cluster_id").agg(F.sum("_rows").alias("cluster_size")) \
        .filter(F.col("cluster_size") >= 2)
    return (rows.join(labels.drop("_rows"), node_cols).join(sized, "cluster_id")
            .select(key, "cluster_id", F.col("cluster_size").cast("long")))
