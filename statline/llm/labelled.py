"""Bounded training samples and held-out folds for the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``.
    A null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def training_sample(
    docs: DataFrame, labels: DataFrame, target: str, usable: Column, max_rows: int
) -> tuple[list[bytes], np.ndarray]:
    """Texts and 0/1 labels of at most ``max_rows`` labelled documents.

    ``usable`` selects the label rows that may be learned from. The sample is
    the rows whose id hashes lowest, so it is the same in every run. Rows
    without a label or a text are passed over; of an id with several labels or
    texts, one of each is taken.
    """
    chosen = (
        labels.where(usable & F.col(target).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(target).cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.col("text").cast("binary").alias("body"))
    rows = (
        texts.join(F.broadcast(chosen), "doc_id")  # at most max_rows short rows
        .groupBy("doc_id", "label")
        .agg(F.min("body").alias("body"))
        .select("doc_id", "label", "body")
        .toArrow()
        .sort_by("doc_id")
    )
    return rows["body"].to_pylist(), rows["label"].to_numpy().astype(np.int64)
