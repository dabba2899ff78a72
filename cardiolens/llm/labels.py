"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with a 0/1 label, at most `size` of them, picked by a hash of the id.

    Rows without an id or label are not used; an id labelled twice counts as 1
    if any of its labels is 1. The chosen labels are few by construction, so
    they are broadcast and the documents are read in place, without a shuffle.
    Returns (id, text, label) rows; a repeated document appears as often as it
    is stored.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(id_col).alias("id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("id", F.lit(label)), "id").limit(size))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id")


def one_each(measured: DataFrame, key: str) -> DataFrame:
    """One row for every value of `key`, with the least of what was measured, so that a
    document stored many times counts once. Tasks combine their copies before the shuffle."""
    return measured.groupBy(key).agg(*(F.min(c).alias(c) for c in measured.columns if c != key))
