"""Groups of near-duplicate texts by SimHash fingerprints of word shingles.

Distances of every fingerprint to a set of reference fingerprints (pivots) are
computed once.  Of the pairs that agree in some blocks of bits, those whose
distances to a pivot differ by more than the radius are discarded, and only the
rest is compared bit by bit.
"""

from __future__ import annotations

import functools
import operator
import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.operators.components import connected_components
from precinct.llm.hamming import near_pairs
from precinct.llm.words import add_columns
from precinct.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PIVOTS = 16
_STEP = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64 bits that are set in over half of the shingles' XXH64 hashes.

    Words are what ASCII white space separates, A-Z lower-cased; a text of fewer
    words than a shingle is one shingle, and one without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size + 1) - 1
    start = end - size
    n = min(shingle_words, len(words))
    start, end = start[:len(words) - n + 1].tolist(), end[n - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for i in range(0, len(start), _STEP):
        hashes = np.array([digest(joined[s:e], HASH_SEED)
                           for s, e in zip(start[i:i + _STEP], end[i:i + _STEP])], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(start)).tobytes())


def add_simhash(docs: DataFrame, text_col: str = "text", out_col: str = "fingerprint",
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Append the SimHash of each text as a bigint; null texts count as empty."""
    def compute():
        return lambda texts, _: [pa.array(np.array(
            [simhash(t or b"", shingle_words) for t in texts.cast(pa.binary()).to_pylist()],
            np.uint64).view(np.int64))]
    return add_columns(docs, text_col, f"`{out_col}` bigint", compute)


def pivot_distances(fingerprint: Column, pivots: int = PIVOTS, seed: int = 1) -> list[Column]:
    """Bit distances to ``pivots`` reference fingerprints, eight to a bigint."""
    rng = random.Random(seed)
    distance = [F.bit_count(fingerprint.bitwiseXOR(F.lit(rng.getrandbits(64) - (1 << 63))))
                .cast("bigint") for _ in range(pivots)]
    return [functools.reduce(operator.add, [F.shiftleft(d, 8 * k)
                                            for k, d in enumerate(distance[i:i + 8])])
            for i in range(0, pivots, 8)]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          max_bits: int = MAX_BITS,
                          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id`` for each row.

    Texts are linked when their fingerprints differ in at most ``max_bits``
    bits, and ``component_id`` is the smallest id that a row reaches over links.
    Equal fingerprints are one node, so copies cost nothing beyond their rows.
    Null and empty texts have fingerprint zero and are linked like any other;
    rows without an id get one from their group, or null if it has none.
    """
    prints = materialize(add_simhash(docs.select(F.col(id_col).alias("id"),
                                                 F.col(text_col).alias("text")),
                                     shingle_words=shingle_words).drop("text"), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
    pairs = near_pairs(nodes, "fingerprint", max_bits, pivot_distances(F.col("fingerprint")))
    linked = connected_components(pairs)
    root = F.coalesce("component", "fingerprint")
    nodes = nodes.join(linked, nodes.fingerprint == linked.node, "left") \
        .select("fingerprint", "lowest", root.alias("root"))
    groups = nodes.groupBy("root").agg(F.min("lowest").alias("component_id"))
    members = materialize(nodes.join(groups, "root").select("fingerprint", "component_id"),
                          "groups")
    return prints.join(members, "fingerprint") \
        .select(F.col("id").alias(id_col), "fingerprint", "component_id")
