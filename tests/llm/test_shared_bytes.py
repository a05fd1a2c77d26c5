import random
import re

import pyarrow as pa
import pytest

from precinct.llm import shared_bytes
from precinct.llm.shared_bytes import remove_shared_bytes


def directly(texts, size=50):
    """Kept bytes and removed stretches by a table of all strings."""
    first, out = {}, []
    data = [(t or "").encode() for t in texts]
    for i, text in enumerate(data):
        for at in range(len(text) - size + 1):
            first.setdefault(text[at:at + size], i)
    for i, text in enumerate(data):
        gone = bytearray(len(text))
        for at in range(len(text) - size + 1):
            if first[text[at:at + size]] < i:
                gone[at:at + size] = b"\1" * size
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((len(text), sum(gone), len(re.findall(b"\1+", gone)), kept))
    return out


def texts_with_copies(rng):
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(rng.randrange(9, 60)) for _ in range(6)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 300, passages[0], passages[0]]
    for _ in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else prose(rng.randrange(1, 40))
                 for _ in range(rng.randrange(1, 5))]
        text = rng.choice(["", " "]).join(parts)
        if rng.random() < 0.4:      # a near copy
            at = rng.randrange(len(text))
            text = text[:at] + word() + text[at + 3:]
        texts.append(text)
    return texts


@pytest.mark.parametrize("crowded", [shared_bytes.CROWDED, 3])
def test_equals_a_table_of_all_strings(docs_of, monkeypatch, crowded):
    monkeypatch.setattr(shared_bytes, "CROWDED", crowded)
    texts = texts_with_copies(random.Random(crowded))
    docs = docs_of(texts).withColumnRenamed("lang", "start").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in remove_shared_bytes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == directly(texts)


def test_repeated_and_missing_ids(spark, docs_of):
    text = "the same sentence stands in every one of these few documents"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)],
                                 "doc_id bigint, text string")
    rows = [(r.doc_id, r.n_removed) for r in remove_shared_bytes(docs).collect()]
    assert sorted(rows, key=str) == [(1, 0), (1, 0), (2, len(text)), (None, len(text))]
    assert remove_shared_bytes(docs_of([])).count() == 0


def test_rows_that_come_twice_lose_the_same_bytes(docs_of):
    texts = texts_with_copies(random.Random(7))
    docs = docs_of(texts)
    found = sorted((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept))
                   for r in remove_shared_bytes(docs.unionByName(docs)).collect())
    expected = [(i, *row[1:]) for i, row in enumerate(directly(texts))]
    assert found == sorted(expected * 2)


def test_neighbouring_repeated_strings_are_one_row():
    passage = bytes(range(60))
    phrases = pa.table({"id": [1, 2], "start": [0, 7], "context": [5, 5],
                        "phrase": pa.array([passage + b"x", b"y" + passage], pa.binary())})
    assert shared_bytes._later_strings(phrases).to_pylist() == [{"id": 2, "start": 8, "count": 11}]
