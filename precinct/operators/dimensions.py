"""Joins against small dimension tables with a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables of at most this many rows and bytes are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after measuring the table.

    Above either bound the table is returned unhinted and Spark plans a shuffle
    join, so a dimension that grows with the data never floods executors.
    """
    size = dim.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(F.to_json(
        F.struct(*[F.col(f"`{c}`") for c in dim.columns])))), F.lit(0)).alias("bytes")).first()
    return F.broadcast(dim) if size.rows <= max_rows and size.bytes <= BROADCAST_BYTES else dim
