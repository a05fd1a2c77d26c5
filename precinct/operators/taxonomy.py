"""Offence taxonomy lookups and completeness checks.

The taxonomy is a small dimension table ``(label, category)``.  Lookups strip
the raw label's outer white space and then match exactly (case and inner
spaces matter); null, blank and ``nan`` labels, and labels the taxonomy
lacks, map to ``Other``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.functions.text import is_blank_or_nan, strip
from precinct.operators.dimensions import bounded_broadcast
from precinct.session import discard, materialize

OTHER = "Other"

# Landed Durham files (stem) and the offence family each one holds.
DURHAM_FILE_LABELS = {
    "Durham_Drug_Violations": "Drug Violations",
    "Durham_Robbery": "Robbery",
    "Durham_Break_and_Enter": "Break and Enter",
    "Durham_Theft_Over_5000": "Theft Over 5000",
    "Durham_Assaults": "Assaults",
    "Durham_Auto_Theft": "Auto Theft",
    "Durham_Shootings_and_Firearm_Discharge": "Shootings and Firearm Discharge",
}


class UnmappedLabelsError(ValueError):
    """Raised when offence labels are missing from the taxonomy.

    ``total`` counts them, ``path`` holds the full list as a Parquet table and
    ``examples`` are the first few.
    """

    def __init__(self, total: int, path: str, examples: list[str]):
        super().__init__(f"{total} offence label(s) missing from the taxonomy, listed in {path}; "
                         f"the first are {examples}")
        self.total, self.path, self.examples = total, path, examples


def load_taxonomy_json(spark: SparkSession, path: str) -> DataFrame:
    """A flat JSON object ``{label: category}`` as a ``(label, category)`` table."""
    with open(path, encoding="utf-8") as fh:
        mapping = json.load(fh)
    return spark.createDataFrame(sorted(mapping.items()), "label string, category string")


def check_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """Fail fast when a label maps to two categories."""
    dupes = taxonomy.groupBy("label").count().filter("count > 1").limit(5).collect()
    if dupes:
        raise ValueError(f"taxonomy labels must be unique: {[r.label for r in dupes]}")
    return taxonomy


def taxonomy_lookup(taxonomy: DataFrame) -> DataFrame:
    """The taxonomy as a join-ready lookup, broadcast once its size is checked.

    Build it once per job and pass it to every ``with_category`` call, so the
    size check runs once rather than once per feed.
    """
    if "_tax_label" in taxonomy.columns:
        return taxonomy
    return bounded_broadcast(taxonomy.select(F.col("label").alias("_tax_label"),
                                             F.col("category").alias("_tax_category")))


def with_category(df: DataFrame, label_col: str, taxonomy: DataFrame,
                  out_col: str = "mapped_crime_category") -> DataFrame:
    """Add the taxonomy category of ``label_col`` (default ``Other``).

    ``taxonomy`` is the ``(label, category)`` table or a ``taxonomy_lookup``.
    """
    tax = taxonomy_lookup(taxonomy)
    key = F.when(~is_blank_or_nan(label_col), strip(label_col))
    return (df.withColumn("_tax_key", key)
            .join(tax, F.col("_tax_key") == F.col("_tax_label"), "left")
            .withColumn(out_col, F.coalesce(F.col("_tax_category"), F.lit(OTHER)))
            .drop("_tax_key", "_tax_label", "_tax_category"))


def map_labels(labels: DataFrame, taxonomy: DataFrame, label_col: str = "raw_label") -> DataFrame:
    """One row per distinct raw label with its category."""
    distinct = labels.select(label_col).distinct()
    return with_category(distinct, label_col, taxonomy, "category")


def file_label(stem_col: str = "source_file", registry: dict[str, str] | None = None):
    """Registry label of a landed file stem, ``Other`` when unregistered."""
    registry = DURHAM_FILE_LABELS if registry is None else registry
    pairs = []
    for k, v in registry.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, F.col(stem_col)), F.lit(OTHER))


def unmapped_types(unified: DataFrame, taxonomy: DataFrame,
                   label_col: str = "original_crime_type") -> DataFrame:
    """Distinct stripped, non-empty labels that are not taxonomy labels."""
    stripped = (unified.select(strip(label_col).alias("label"))
                .filter(F.col("label").isNotNull() & (F.col("label") != ""))
                .distinct())
    tax = bounded_broadcast(taxonomy.select("label"))
    return stripped.join(tax, "label", "left_anti")


def verify_mappings(unified: DataFrame, taxonomy: DataFrame) -> None:
    """Raise UnmappedLabelsError when any label is missing from the taxonomy.

    All missing labels are written to a table; the error names a few of them.
    """
    missing = materialize(unmapped_types(unified, taxonomy), "unmapped-labels")
    total = missing.count()
    if total:
        raise UnmappedLabelsError(total, missing.made_path,
                                  [r.label for r in missing.orderBy("label").limit(10).collect()])
    discard(missing)
