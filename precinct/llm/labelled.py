"""Choose the labelled documents that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precinct.session import materialize


def choose_examples(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``docs`` (``id``, ``text``) that have a ``label``, at most ``most`` ids.

    Ids are chosen by a hash, so that the choice does not depend on their order.
    An id with several labels gets the largest.  The chosen labels are a bounded
    table, so finding their documents takes no shuffle.
    """
    chosen = (labels.filter("id IS NOT NULL AND label IS NOT NULL")
              .groupBy("id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    return materialize(docs.join(F.broadcast(chosen), "id"), "examples")
