"""Removal of repeated passages against a plain search of windows."""

from __future__ import annotations

import random
import re

from precinct.llm.repeats import remove_repeats


def expected(rows):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, words in split:
        for s in range(len(words) - 12):
            key = tuple(words[s:s + 13])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, words in split:
        gone = {k for s in range(len(words) - 12) if first[tuple(words[s:s + 13])] < i
                for k in range(s, s + 13)}
        out.append((i, len(words), len(gone),
                    " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def test_removed_words_equal_plain_search(spark, docs_of):
    rng = random.Random(4)
    text = lambda n, of: " ".join(f"w{rng.randrange(of)}" for _ in range(n))
    passages = [text(rng.choice([12, 13, 14, 30, 80]), rng.choice([2, 40, 5000]))
                for _ in range(30)] + ["one " * 40, "one " * 15 + "two " * 15]
    texts = [None, "", " \n ", "Ä b", "one " * 30, "x " + "one " * 13, "one " * 12]
    for _ in range(250):
        parts = [rng.choice([text(rng.randrange(25), 3000), rng.choice(passages)])
                 for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice([" ", "\t\n", "  "]).join(parts))
    texts += texts[50:60]
    rows = list(enumerate(texts))
    docs = docs_of(texts).selectExpr("*", "1 as kept", "2 as shared")
    # Ids in another order than the rows, and one id twice.
    docs = docs.selectExpr("(doc_id * 7) % 199 as doc_id", "text", "kept", "shared")
    want = expected([(i * 7 % 199, t) for i, t in rows])
    assert sum(w[2] > 0 for w in want) > 100
    got = sorted(map(tuple, remove_repeats(docs).collect()))
    assert got == want


def test_rows_without_id_and_empty_table(spark, docs_of):
    docs = docs_of(["a b c d e f g h i j k l m n"] * 2).selectExpr(
        "nullif(doc_id, 1) as doc_id", "text")
    assert {r.doc_id: r.n_removed for r in remove_repeats(docs).collect()} == {0: 0, None: 14}
    assert remove_repeats(docs.limit(0)).collect() == []
