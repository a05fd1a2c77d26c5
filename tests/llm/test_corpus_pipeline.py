"""The whole pipeline on documents with one fault each."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_takes_effect(spark, docs_of, scratch):
    rng = random.Random(2)
    text = lambda n: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    clean = [text(200) for _ in range(120)]
    toxic = [" ".join([text(30), "vile", "awful", text(5), "vile"]) for _ in range(60)]
    passage = text(60)
    texts = clean + toxic + [clean[0], clean[1] + " ", passage + " " + text(20),
                             "write to someone@mail.example.com " + clean[2][:50], None]
    docs = docs_of(texts)
    docs.union(docs.filter("doc_id = 5")).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, int(120 <= i < 180), 1) for i in range(160)],
                          "doc_id bigint, toxic int, quality int") \
        .write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string") \
        .write.parquet(os.path.join(scratch, "benchmark.parquet"))
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(rows) == [*range(120), 183, 184]
    assert "[</w> email</w> ]</w>" in rows[183].decoded and "mail." not in rows[183].decoded
    assert rows[184].n_tokens == 0


def test_near_duplicates_without_ids(spark, docs_of, scratch):
    rng = random.Random(4)
    one, two, three = (" ".join(f"word{rng.randrange(3000)}" for _ in range(200)) for _ in range(3))
    unnamed = docs_of([one, one.upper(), two, two.upper(), two]).selectExpr(
        "cast(null as bigint) as doc_id", "text", "lang", "source", "n_chars")
    docs = unnamed.union(docs_of([two.title(), three, three.upper()], start=7))
    rows = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in rows) == [(0, one), (7, two), (8, three)]


def test_stages_keep_columns_that_have_their_names(spark, tiny_dir):
    """Made-up columns named like those that the stages add on their way."""
    names = ["toxicity", "evidence", "row_key", "n_words", "n_hit", "hit_mask", "hit_items", "_mask",
             "strict", "spans"]
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(60)
    docs = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id")).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny_dir)
        assert kept.columns == docs.columns
        rows = kept.select("doc_id", *names).collect()
        assert rows and all(row[n] == f"{n}{row.doc_id}" for row in rows for n in names)
