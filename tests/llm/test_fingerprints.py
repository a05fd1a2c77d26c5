"""The ring of documents, fingerprints of texts and their neighbours."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from precinct.llm.fingerprints import count_near, fingerprint_texts, text_key
from precinct.llm.ring import with_next_text


def plain_fingerprint(text):
    words, votes, total = text.split(), [0] * 64, 0
    for i in range(max(1, len(words) - 2)):
        part, bits = words[i:i + 3], 42
        for word in part:
            bits = xxhash.xxh64_intdigest(word.encode(), bits)
        weight = len(part[min(1, len(part) - 1)])
        total += weight
        votes = [v + weight * (bits >> b & 1) for b, v in enumerate(votes)]
    return sum(1 << b for b, v in enumerate(votes) if 2 * v > total)


def test_next_document_in_descending_order(spark):
    rng = random.Random(1)
    ids = rng.sample(range(-500, 10**15), 300) + [2**62, 2**62 + 1]
    docs = spark.createDataFrame([(i, f"text {i}", 0) for i in ids],
                                 "doc_id bigint, text string, bucket int")
    ranked = sorted(ids, reverse=True)
    want = {i: f"text {n}" for i, n in zip(ranked, ranked[1:] + ranked[:1])}
    assert {r.doc_id: r.next_text for r in with_next_text(docs).collect()} == want


def test_ring_of_odd_rows(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "a"), (None, None), (3, None)],
                                 "doc_id bigint, text string")
    rows = [(r.doc_id, r.text, r.next_text) for r in with_next_text(docs).collect()]
    assert sorted(rows, key=str) == sorted(
        [(5, "a", "a"), (5, "a", ""), (3, "", ""), (None, "", "a")], key=str)
    one = with_next_text(docs.filter("doc_id = 3")).collect()
    assert [(r.text, r.next_text) for r in one] == [("", "")]
    assert with_next_text(docs.limit(0)).collect() == []


def test_fingerprints_follow_the_text(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"word{rng.randrange(4000)}" for _ in range(n))
    base = [text(400) for _ in range(30)]
    texts = {t: k for k, t in enumerate(base)}
    edited = {" ".join(t.split()[:360] + text(40).split()): k for t, k in texts.items()}
    table = spark.createDataFrame([(t,) for t in [*base, *base, *edited, "", " ", "one", "one two"]],
                                  "text string")
    keyed = table.select(text_key(F.col("text")).alias("k"), "text").select("k.a", "k.b", "text")
    rows = fingerprint_texts(keyed).join(keyed.distinct(), ["a", "b"]).collect()
    prints = {r.text: r.fingerprint % 2**64 for r in rows}
    assert len(rows) == len(prints) == 62       # blank texts have no votes
    apart = lambda a, b: (prints[a] ^ prints[b]).bit_count()
    assert all(prints[t] == plain_fingerprint(t) for t in [*base, "one", "one two"])
    assert sum(apart(t, base[k]) for t, k in edited.items()) / len(edited) < 13
    assert min(apart(a, b) for a in base for b in base if a != b) > 12


def test_votes_of_many_long_copies(spark):
    size = 1 << 21
    letter = F.substring(F.concat(F.lit("x"), "id"), 1, 1)      # not a constant of the plan
    copies = spark.range(2600).select(F.lit(1).alias("a"), F.lit(2).alias("b"),
                                               F.repeat(letter, F.lit(size)).alias("text"))
    row = fingerprint_texts(copies).first()     # 5.4 billion votes
    assert row.fingerprint % 2**64 == plain_fingerprint("x" * size)


def test_neighbours_are_counted_with_copies(spark):
    values = [0, 0, 1, 7, 15, -1, 255]
    want = {v: sum(((v ^ w) % 2**64).bit_count() <= 3
                   for w in values) - 1 for v in values}
    table = spark.createDataFrame([(v,) for v in values], "fp bigint")
    assert {r.fp: r.n_near for r in count_near(table, "fp").collect()} == want
