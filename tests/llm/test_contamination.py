"""Benchmark windows against a plain search of word sequences."""

from __future__ import annotations

import random
import re

from precinct.llm import contamination


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        sought = words_of(passage)
        n = min(13, len(sought))
        windows = {tuple(sought[i:i + n]) for i in range(len(sought) - n + 1)} if n else ()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


def make_case(seed=3):
    rng = random.Random(seed)
    text = lambda n, of=60: " ".join(f"w{rng.randrange(of)}" for _ in range(n))
    items = [(i, text(rng.choice([1, 4, 12, 13, 14, 40, 90]), 900)) for i in range(40)]
    items += [(50, items[6][1]), (51, "same " * 20), (52, ""), (53, None), (None, text(15, 900)),
              (54, "Émile, Zoé!"), (6, items[6][1])]
    docs = [None, "", "...", "same " * 500, "émile", "Émile? ZOé", text(3000)]
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            cut = words_of(rng.choice(items)[1])
            a = rng.randrange(len(cut) + 1)
            parts += [text(rng.randrange(30), 900), ", ".join(cut[a:a + rng.randrange(10, 30)]).upper()]
        docs.append(" ".join(parts))
    return docs, items


def test_hits_equal_plain_search(spark, docs_of, monkeypatch):
    docs, items = make_case()
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = {i: expected(t, items) for i, t in enumerate(docs)}
    assert sum(w[1] > 0 for w in want.values()) > 40
    for block in (contamination.BLOCK_BYTES, 3000, 1500):   # one block of items, and several
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
        rows = contamination.mark_contamination(docs_of(docs), benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in rows} == want
        assert all(sum(bin(b).count("1") for b in r.hit_mask) == r.n_hit for r in rows)


def test_empty_tables_and_clashing_columns(spark, docs_of):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    docs = docs_of(["a b c"]).selectExpr("*", "'x' as n_hit")
    row = contamination.mark_contamination(docs, benchmark).collect()[0]
    assert (row.n_words, row.n_hit, row.hit_items) == (3, 0, [])
    assert contamination.mark_contamination(docs.limit(0), benchmark).count() == 0
