"""Corpus jobs over the tables of a data folder; each returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.bpe import decode_tokens, encode_tokens
from precinct.llm.contamination import is_contaminated, mark_contamination
from precinct.llm.fingerprints import count_near, fingerprint_texts, likeness, text_key
from precinct.llm.near_duplicates import near_duplicate_groups
from precinct.llm.periodic import collapse_runs
from precinct.llm.personal_data import KINDS, add_spans, fit_span_model, kind_name
from precinct.llm.quality import fit_quality, score_quality
from precinct.llm.repeats import remove_repeats
from precinct.llm.ring import with_next_text
from precinct.llm.shared_bytes import remove_shared_bytes
from precinct.llm.toxicity import fit_toxicity, score_toxicity
from precinct.llm.whitening import fixed_point, whiten
from precinct.session import materialize
from precinct.sources.tables import read_table


def vocabulary_file(name: str) -> str:
    """A file in the folder of public vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit",
                         F.size("hit_items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                         is_contaminated().alias("contaminated"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text
    that they decode to."""
    path = vocabulary_file("word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokens = decode_tokens(encode_tokens(docs, path), path)
    return tokens.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
                         .alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def id_fold(folds: int):
    """A fold of each document that depends on its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(id_fold(3) != 1)
    return score_toxicity(docs, fit_toxicity(docs, labels)).select(
        "doc_id", F.coalesce(id_fold(3) == 1, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
        "evidence")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(id_fold(5) != 0)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", F.coalesce(id_fold(5) == 0, F.lit(False)).alias("held_out"),
        F.col("quality").alias("score"), (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell an edited copy from another document.

    The edit puts the beginning of the next document in place of the last third
    of a text.
    """
    n, third = F.col("n_chars"), F.floor(F.col("n_chars") / 3).cast("int")
    docs = with_next_text(read_table(spark, data_dir, "documents")) \
        .withColumn("n_chars", F.length("text").cast("bigint")) \
        .withColumn("edited", F.concat(F.left("text", (n - third).cast("int")),
                                       F.left("next_text", third)))
    rows = materialize(docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        text_key(F.col("text")).alias("own"), text_key(F.col("edited")).alias("edit"),
        text_key(F.col("next_text")).alias("next")), "texts")
    texts = docs.select(F.inline(F.array(*[
        F.struct(text_key(F.col(c)).alias("key"), F.col(c).alias("text"))
        for c in ("text", "edited")]))).select("key.a", "key.b", "text")
    prints = materialize(fingerprint_texts(texts), "fingerprints")
    for name in ("own", "edit", "next"):
        found = prints.select(F.struct("a", "b").alias(name), F.col("fingerprint").alias(f"{name}_fp"))
        rows = rows.join(found, name, "left").fillna({f"{name}_fp": 0})
    rows = materialize(rows.drop("own", "edit", "next"), "rows")
    # Written first, so that the join below can divide the rows of one fingerprint.
    near = materialize(count_near(rows, "own_fp"), "near")
    hexed = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    return rows.join(near, "own_fp").select(
        "doc_id", "n_chars", "edited_sha256", hexed("own_fp").alias("fingerprint"),
        hexed("edit_fp").alias("edited_fingerprint"),
        likeness(F.col("own_fp"), F.col("edit_fp")).alias("near_edited"),
        likeness(F.col("own_fp"), F.col("next_fp")).alias("near_next"), "n_near")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail, IP, card and phone numbers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = add_spans(docs, fit_span_model(docs))
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(
        ":", kind_name(s["kind"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("strict", lambda s: s["kind"] == i)).cast("bigint")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
        F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings vary most."""
    vectors = read_table(spark, data_dir, "embeddings")
    return whiten(vectors, fixed_point(F.col("embedding")))


def looped_passages(docs: DataFrame) -> DataFrame:
    """The passages of every document that repeat themselves back to back, the
    longest one by itself, and digests of all of them and of the text that keeps
    one period of each."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("short"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, period = F.col("longest.length"), -F.col("longest.short")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), length, period.alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def shared_byte_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-byte strings that an earlier one already has."""
    return remove_shared_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
