"""Deduplication of incidents that share an identifier.

Everything happens in one ``groupBy``: the first row per key (by load order)
and the sorted set of distinct offence labels are both partial aggregates,
so a hot identifier is combined map-side before the shuffle and never
gathered into one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.operators.feeds import ORDER_COLUMN, UNIFIED_COLUMNS

MULTIPLE = "MULTIPLE"
LABEL_SEPARATOR = " && "


def dedup_keep_first(df: DataFrame, keys=("source_identifier",), order: str = ORDER_COLUMN,
                     columns=None) -> DataFrame:
    """The whole first row (lowest ``order``) of each key, nulls included."""
    columns = list(columns) if columns else [c for c in df.columns if c != order]
    first = F.min_by(F.struct(*columns), F.col(order)).alias("_first")
    return df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(first) \
        .select("_first.*")


def multi_offence_labels(df: DataFrame, keys=("source_identifier",),
                         label: str = "original_crime_type") -> DataFrame:
    """Keys with two or more distinct non-null labels, joined in code-point order."""
    labels = F.array_sort(F.collect_set(label))
    return (df.groupBy(*keys).agg(labels.alias("_labels"))
            .filter(F.size("_labels") > 1)
            .select(*keys, F.array_join("_labels", LABEL_SEPARATOR).alias("label")))


def deduplicate_incidents(df: DataFrame, keys=("source_identifier",),
                          order: str = ORDER_COLUMN, columns=UNIFIED_COLUMNS) -> DataFrame:
    """One row per key: the first row, relabelled ``MULTIPLE`` with the joined
    label when the key carries several distinct offences.

    A single shuffle: both aggregates share one ``groupBy``.  It carries only the
    ``columns`` that are asked for.
    """
    first = F.min_by(F.struct(*columns), F.col(order)).alias("_first")
    labels = F.array_sort(F.collect_set("original_crime_type")).alias("_labels")
    grouped = df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(first, labels)
    multi = F.size("_labels") > 1
    out = []
    for c in columns:
        if c == "original_crime_type":
            out.append(F.when(multi, F.array_join("_labels", LABEL_SEPARATOR))
                       .otherwise(F.col("_first.original_crime_type")).alias(c))
        elif c == "mapped_crime_category":
            out.append(F.when(multi, F.lit(MULTIPLE))
                       .otherwise(F.col("_first.mapped_crime_category")).alias(c))
        else:
            out.append(F.col(f"_first.{c}").alias(c))
    return grouped.select(*out)


def dedup_summary(df: DataFrame, keys=("source_identifier",),
                  label: str = "original_crime_type") -> DataFrame:
    """Rows before and after deduplication, rows removed and the number of keys
    that become ``MULTIPLE`` (one row), from one count by key."""
    groups = df.groupBy(*keys).agg(F.count("*").alias("n"),
                                   (F.min(label) < F.max(label)).alias("several"))
    before, after = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint"), F.count("*")
    return groups.agg(before.alias("rows_before"), after.alias("rows_after"),
                      (before - after).alias("rows_removed"), F.count_if("several").alias("multiple"))
