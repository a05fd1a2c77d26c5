"""SimHash fingerprints of texts, and their neighbours, in DataFrame functions.

Every shingle of three words votes with the bits of its hash, for a set bit or
against it, by its weight.  Votes of two bits are counted in the halves of one
bigint, so a text takes 32 sums whatever its length.  The votes of one text fit
in a half, those of its copies together may not, so each copy is counted alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.llm.hamming import near_pairs

RADIUS = 3
_HALF = 32
_BOTH = (1 << _HALF) | 1


def text_key(text: Column) -> Column:
    """Two hashes of a text, which tell texts apart."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(text, F.lit(1)).alias("b"))


def _votes(words: Column) -> Column:
    """Hash and weight of each shingle; a shorter text is one shingle.  Long words
    are rare, so a shingle weighs as much as its middle word is long."""
    def vote(i: Column) -> Column:
        part = [F.get(words, i + k) for k in range(3)]
        return F.struct(F.xxhash64(*part).alias("hash"),
                        F.length(F.coalesce(part[1], part[0])).cast("bigint").alias("weight"))
    return F.when(F.size(words) > 0,
                  F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))), vote))


def fingerprint_texts(texts: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``fingerprint`` (bigint) of each distinct text.

    ``texts`` has the columns ``a``, ``b`` (its key) and ``text``; of a text
    that occurs often, one of the equal fingerprints is kept.  Texts without words are left out:
    their fingerprint is zero.
    """
    words = texts.select("a", "b", F.monotonically_increasing_id().alias("copy"),
                         F.filter(F.split("text", r"\s+"), lambda w: w != "").alias("words"))
    cast = words.select("a", "b", "copy", F.inline(_votes(F.col("words"))))
    sums = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(_BOTH)) * F.col("weight"))
            .alias(f"s{k}") for k in range(_HALF)]
    counted = cast.groupBy("a", "b", "copy").agg(F.sum("weight").alias("all"), *sums)
    bits = F.lit(0).cast("bigint")
    for k in range(_HALF):
        low, high = F.col(f"s{k}").bitwiseAND(F.lit((1 << _HALF) - 1)), F.shiftright(f"s{k}", _HALF)
        for half, at in ((low, k), (high, k + _HALF)):
            bit = F.lit((1 << at) - (1 << 64) if at == 63 else 1 << at)
            bits = bits.bitwiseOR(F.when(2 * half > F.col("all"), bit).otherwise(F.lit(0)))
    return counted.select("a", "b", bits.alias("fingerprint")).distinct()


def likeness(a: Column, b: Column) -> Column:
    """The cosine of the votes behind two fingerprints, as their bits tell it;
    0 for those that point apart."""
    apart = F.bit_count(a.bitwiseXOR(b))
    return F.greatest(F.lit(0.0), F.cos(apart * F.lit(3.141592653589793 / 64)))


def count_near(documents: DataFrame, column: str, radius: int = RADIUS) -> DataFrame:
    """``column`` and ``n_near``: for each fingerprint in ``documents``, how many
    other rows have one that differs in at most ``radius`` bits."""
    sizes = documents.groupBy(F.col(column).alias("fp")).agg(F.count("*").alias("n"))
    pairs = near_pairs(sizes, "fp", radius)
    links = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("here"), F.col("b").alias("there")),
                                          F.struct(F.col("b").alias("here"), F.col("a").alias("there")))))
    others = links.join(sizes, links.there == sizes.fp).groupBy("here").agg(F.sum("n").alias("m"))
    return sizes.join(others, sizes.fp == others.here, "left").select(
        F.col("fp").alias(column), (F.col("n") - 1 + F.coalesce("m", F.lit(0))).alias("n_near"))
