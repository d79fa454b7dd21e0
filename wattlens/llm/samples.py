"""Bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled documents with their texts, those whose ``doc_id`` has the smallest hash."""
    chosen = labels.filter("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # The broadcast side has at most `most` short rows.
    return documents.join(F.broadcast(chosen), "doc_id")
