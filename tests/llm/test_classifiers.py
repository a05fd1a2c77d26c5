"""Held-out accuracy of the toxicity and quality scores, and odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from precinct.llm import queries, toxicity
from precinct.llm.quality import fit_quality, score_quality
from precinct.llm.toxicity import ExampleIndex, fit_toxicity, score_toxicity


def held_out(spark, data_root, query, label):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = query(spark, folder).join(labels, "doc_id").filter("held_out").toPandas()
    return rows.score.to_numpy(), rows.predicted.to_numpy(), rows[label].to_numpy()


def ranked_right(score, label):
    pairs = score[label == 1][:, None] - score[label == 0]
    return (pairs > 0).mean() + (pairs == 0).mean() / 2


def test_toxicity_of_held_out_documents(spark, data_root):
    score, predicted, label = held_out(spark, data_root, queries.document_toxicity, "toxic")
    assert ranked_right(score, label) > 0.8
    assert label[predicted == 1].mean() > 0.8


def test_quality_of_held_out_documents(spark, data_root):
    score, predicted, label = held_out(spark, data_root, queries.document_quality, "quality")
    assert ranked_right(score, label) > 0.85
    assert (predicted == label).mean() > 0.85


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(0)
    vectors = rng.random((700, 40)) * (rng.random((700, 40)) < 0.2)
    vectors /= np.maximum(np.sqrt((vectors ** 2).sum(axis=1, keepdims=True)), 1e-9)
    index = ExampleIndex(range(700), rng.integers(0, 2, 700), vectors)
    for query in vectors[:50]:
        terms = np.flatnonzero(query)
        _, cosine = index.nearest(terms, query[terms].astype(np.float32))
        best = np.sort(vectors @ query)[::-1][:toxicity.NEIGHBOURS]
        assert np.allclose(cosine, best[best > 0], atol=1e-5)


def test_scores_without_labels_and_of_odd_texts(spark, docs_of):
    docs = docs_of([None, "", "a b", "x" * 50_000]).selectExpr("*", "1 as quality", "2 as toxicity")
    labels = spark.createDataFrame([(0, None, None), (None, 1, 1)],
                                   "doc_id bigint, toxic int, quality int")
    toxic = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert [r.toxicity for r in toxic] == [0.0] * 4
    good = score_quality(docs, fit_quality(docs, labels)).collect()
    assert [r.quality for r in good] == [0.5] * 4
    assert docs.select(F.count("*")).first()[0] == 4
