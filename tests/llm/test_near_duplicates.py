"""SimHash groups against plain pairwise comparison."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from precinct.llm.hamming import near_pairs
from precinct.llm.near_duplicates import near_duplicate_groups, pivot_distances


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(3, len(words))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(nodes, linked):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in linked:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_groups_equal_pairwise_comparison(spark, docs_of):
    rng = random.Random(5)
    base = [" ".join(f"w{rng.randrange(500)}" for _ in range(300)) for _ in range(25)]
    texts = [None, "", " \n", "One", "one", "One two", "Éa b c d", "same " * 90]
    for text in base:
        texts += [text] * rng.randrange(1, 4) + [text.upper()]
        for _ in range(5):
            words = text.split()
            words[rng.randrange(300)] = "new"
            texts.append(" ".join(words))
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = plain_groups(range(len(texts)), links)
    assert 25 < len(set(want.values())) < len(set(prints))
    rows = near_duplicate_groups(docs_of(texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} \
        == {i: (prints[i], want[i]) for i in want}


def test_pairs_within_radius(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(64) - 2**63 for _ in range(40)} | {0, -1}
    for v in list(values):
        for _ in range(6):
            for b in rng.sample(range(63), rng.randrange(1, 4)):
                v ^= 1 << b
            values.add(v)
    table = spark.createDataFrame([(v,) for v in values], "fp bigint")
    for radius in (0, 2, 3):
        want = {(a, b) for a in values for b in values
                if a < b and ((a ^ b) % 2**64).bit_count() <= radius}
        got = near_pairs(table, "fp", radius, pivot_distances(F.col("fp"))).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_empty_table(spark, docs_of):
    assert near_duplicate_groups(docs_of(["a"]).limit(0)).collect() == []
