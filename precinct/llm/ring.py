"""Pair every document with the one that follows it in order of descending id."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LAST = (1 << 63) - 1


def _bucket(place: Column, starts: list[int]) -> Column:
    """The number of the last of the rising ``starts`` that is not above
    ``place``: first among every n-th start, then among the n that follow it."""
    step = math.isqrt(len(starts))
    below = lambda b: b <= place
    coarse = F.size(F.filter(F.array(*map(F.lit, starts[::step])), below)) - 1
    fine = F.size(F.filter(F.slice(F.array(*map(F.lit, starts)), coarse * step + 1, step), below))
    return coarse * step + fine - 1


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``text`` and ``next_text`` for each row of ``docs``.

    The row after the one with the smallest id is that with the largest; rows
    without an id come last, and rows of equal id are ordered by a hash of their
    text.  Null texts count as empty.  Documents are cut into ranges of ids that
    are sorted apart; the first row of a range, whose id is known from where the
    ranges were cut, is copied to the range before it.
    """
    place = F.coalesce(-F.col(id_col).cast("bigint"), F.lit(_LAST))
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"),
                       place.alias("place"))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("place", [i / ranges for i in range(ranges)], 10 * ranges),
                    F.min("place")).first()
    starts = sorted({*(cuts[0] or []), cuts[1] or 0})
    own = _bucket(F.col("place"), starts)
    first = F.array_contains(F.array(*map(F.lit, starts)), F.col("place"))
    before = F.pmod(own - 1, F.lit(len(starts)))
    copies = F.when(first, F.array(F.struct(own.alias("bucket"), F.lit(False).alias("copy")),
                                   F.struct(before.alias("bucket"), F.lit(True).alias("copy")))) \
        .otherwise(F.array(F.struct(own.alias("bucket"), F.lit(False).alias("copy"))))
    order = Window.partitionBy("bucket").orderBy("copy", "place", F.xxhash64("text"), "text")
    return (rows.select("*", F.inline(copies))
            .withColumn("next_text", F.lead("text").over(order))
            .filter("NOT copy").drop("place", "bucket", "copy"))
