"""Pairs of 64-bit fingerprints that differ in few bits, as DataFrame joins.

The bits are cut into blocks, a few more than the allowed differences.  Two
fingerprints within the radius agree in all but ``radius`` blocks, so they meet
in the table that is keyed by just those blocks.  No pair is missed, and a key
of a few blocks is shared by few distinct fingerprints.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def block_masks(radius: int, spare_blocks: int = 3) -> list[int]:
    """The bits that key each table: every choice of ``spare_blocks`` blocks."""
    n = radius + spare_blocks
    cuts = [round(i * 64 / n) for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(blocks, spare_blocks)]


def near_pairs(fingerprints: DataFrame, column: str, radius: int,
               coordinates: list[Column] = (), spare_blocks: int = 3) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct values of ``column`` that differ in at
    most ``radius`` bits, each pair once.

    ``fingerprints`` holds each value once.  ``coordinates`` are expressions
    over ``column`` that hold eight distances to reference fingerprints each, a
    byte for every distance: by the triangle inequality two values that are near
    each other have no distance that differs by more than ``radius``, which
    rules a pair out before its own distance is computed.
    """
    masks = block_masks(radius, spare_blocks)
    names = [f"c{i}" for i in range(len(coordinates))]
    keyed = (fingerprints
             .select(F.col(column).alias("fp"),
                     *[c.alias(n) for c, n in zip(coordinates, names)])
             .select("*", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m))
                                                 for m in masks])).alias("tab", "key")))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = (F.col("a.tab") == F.col("b.tab")) & (F.col("a.key") == F.col("b.key")) \
        & (F.col("a.fp") < F.col("b.fp"))
    for name in names:
        for k in range(0, 64, 8):
            far = [F.shiftrightunsigned(F.col(f"{s}.{name}"), k).bitwiseAND(F.lit(255)) for s in "ab"]
            near = near & (F.abs(far[0] - far[1]) <= radius)
    near = near & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= radius)
    # A pair that meets in several tables is reported by the first of them.
    apart = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    earliest = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(m)) == 0, F.lit(i))
                            for i, m in enumerate(masks)])
    return (a.join(b, near & (F.col("a.tab") == earliest))
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))
