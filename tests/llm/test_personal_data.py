"""Strict spans against the rules in plain Python; masking; added spans."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from precinct.llm.personal_data import (SpanModel, add_spans, fit_span_model, lowest_rating,
                                        mask_spans, span_examples)

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    pairs = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 * (n > 9) for n in pairs) % 10 == 0


def expected(text):
    found = []
    for k, (kind, rule) in enumerate(RULES.items()):
        for m in re.finditer(rule, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits),
                    "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), k, m.end()))
    return sorted(found)


# Every address and number here is made up for the test.
PARTS = ["a.b@mail.example.com", "x@y", "x@y.z@w.example", "1.2.3.4", "300.1.2.3", "007.0.0.255.9",
         "4539 1488 0343 6467", "4539148803436467", "4539148803436468", "+1 (443) 555-5793",
         "+1 2", "+44 20 7946 0958 0000 1", "é", "😀", "12-34", "@@", "+", "9" * 40, "b@c.d-", "\n"]


def test_spans_equal_plain_rules(spark, docs_of):
    rng = random.Random(8)
    texts = [None, "", "a" * 5000 + "@" + "1" * 5000, "1 " * 4000]
    texts += [rng.choice(["", " ", ", "]).join(rng.choice(PARTS) for _ in range(rng.randrange(1, 9)))
              for _ in range(400)]
    docs = docs_of(texts).selectExpr("*", "1 as spans")
    rows = add_spans(docs, SpanModel((), (), ())).collect()
    assert {r.doc_id: [tuple(s) for s in r.strict] for r in rows} \
        == {i: expected(t) for i, t in enumerate(texts)}
    assert all(r.spans == r.strict for r in rows)


def test_fitted_model_keeps_strict_spans_and_leaves_prose_alone(spark, docs_of):
    rng = random.Random(9)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = ["no numbers here, only 3 words"] * 40
    texts += [f"call +1 (443) 555-{number(4)} or mail m{number(2)}@mail.example.com" for _ in range(150)]
    texts += [f"order x{number(9)}y and part {number(12)}" for _ in range(150)]
    docs = docs_of(texts)
    rows = add_spans(docs, fit_span_model(docs)).collect()
    assert all(set(map(tuple, r.strict)) <= set(map(tuple, r.spans)) for r in rows)
    assert all(r.spans == [] for r in rows if r.doc_id < 40)
    assert fit_span_model(docs.limit(0)).trees == ()


def test_every_proposal_is_an_example(spark):
    # Made-up addresses, one in three of them not a valid one.
    docs = spark.range(30_000).selectExpr("if(id % 3 = 0, 'to x@y', concat('to a', id, '@b.example')) as text")
    found = {r.label: r.n for r in span_examples(docs).groupBy("label").agg(F.sum("n").alias("n")).collect()}
    assert found == {0.0: 10_000, 1.0: 20_000}


def test_threshold_needs_confirmed_spans():
    assert lowest_rating([]) == lowest_rating([(3.0, 0.0), (2.0, 1.0)]) == float("inf")
    assert lowest_rating([(1.0, 0.0), (2.0, 1.0), (3.0, 1.0)]) == 2.0
    assert lowest_rating([(2.0, 1.0), (2.0, 0.0), (3.0, 1.0)]) == 3.0       # equal ratings go together
    assert lowest_rating([(1.0, 90.0, 100), (2.0, 99.0, 100), (3.0, 5.0, 5)]) == 2.0


def test_overlapping_spans_are_masked_once(spark):
    spans = [(2, 0, 6), (2, 2, 4), (7, 3, 8), (9, 1, 10)]
    text = spark.createDataFrame([("0123456789", spans), ("plain", [])],
                                 "text string, spans array<struct<start:int,kind:int,end:int>>")
    got = [r[0] for r in text.select(mask_spans(F.col("text"), F.col("spans"))).collect()]
    assert got == ["01[EMAIL]6[PHONE]8[IP]", "plain"]
