"""Clean a corpus in stages, from raw documents to tokens.

Each stage takes the documents that the one before it kept and returns the
documents that it keeps, with the same columns; the last returns their tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.llm.bpe import decode_tokens, encode_tokens
from precinct.llm.contamination import is_contaminated, mark_contamination
from precinct.llm.near_duplicates import near_duplicate_groups
from precinct.llm.personal_data import add_spans, fit_span_model, mask_spans
from precinct.llm.queries import vocabulary_file
from precinct.llm.toxicity import fit_toxicity, score_toxicity
from precinct.session import materialize
from precinct.sources.tables import read_table

TOXIC_FROM = 0.7


def _beside(docs: DataFrame, made: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step``, which adds the columns ``made`` on its way, on documents that may
    have columns of these names; returns the columns of ``docs``."""
    given = {c: f"{c} of the documents" for c in docs.columns if c.lower() in made.split()}
    done = step(docs.withColumnsRenamed(given))
    return done.select(*[F.col(f"`{given.get(c, c)}`").alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose toxicity is below ``TOXIC_FROM``."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _beside(docs, "toxicity evidence",
                   lambda d: score_toxicity(d, model).filter(F.col("toxicity") < TOXIC_FROM))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and
    one of rows that repeat its id and text.  Documents without an id come after
    all others, so that a group without any id keeps one too."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"),
                   F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("hash"))

    def keep_one(docs: DataFrame) -> DataFrame:
        keyed = docs.withColumn("row_key", key)
        chosen = near_duplicate_groups(keyed.select("row_key", "text"), id_col="row_key") \
            .filter("row_key = component_id").select(F.col("row_key").alias("kept")).distinct()
        return keyed.join(chosen, keyed.row_key == chosen.kept, "left_semi") \
            .dropDuplicates(["doc_id", "text"])
    return _beside(docs, "row_key", keep_one)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold next to nothing of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _beside(docs, "n_words n_hit hit_mask hit_items",
                   lambda d: mark_contamination(d, benchmark).filter(~is_contaminated()))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    model = fit_span_model(docs)

    def mask(docs: DataFrame) -> DataFrame:
        masked = add_spans(docs, model).withColumn("text", mask_spans(F.col("text"), F.col("spans")))
        return masked.withColumn("n_chars", F.length("text").cast("bigint"))
    return _beside(docs, "strict spans", mask)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    path = vocabulary_file("word_bpe_49k.json")
    return decode_tokens(encode_tokens(docs.select("doc_id", "text"), path), path) \
        .select("doc_id", "token_ids", F.size("token_ids").cast("bigint").alias("n_tokens"), "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing what each
    one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
