"""Text quality scores from hashed word n-grams.

Logistic regression over the words and word pairs of a text, each hashed to a
bucket, trained with follow-the-regularised-leader updates (FTRL-Proximal),
which keep a learning rate per bucket and leave most weights at exactly zero.
A score is the sparse dot product of the weights with the text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.buffers import buffers, chunks, distinct, mix, span_hashes, word_spans
from statline.llm.labelled import fold, training_sample
from statline.sources.tables import read_table

BUCKET_BITS = 20
THRESHOLD = 0.3
# Labelled documents to learn from, at most; scoring covers every document.
MAX_TRAINING_ROWS = 8000
# Stands for a word that equals the one before it, so that stuttering texts share a feature.
REPEAT = np.uint64(0x5EED)
# Length of every text's feature vector; a larger one learns faster from few texts.
LENGTH = 8.0


@dataclass(frozen=True)
class QualityModel:
    """``weights``: one for each n-gram bucket; ``bias``: log-odds of an empty text."""

    weights: np.ndarray
    bias: float


def features(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, owner, bucket)``: the distinct buckets of texts
    ``first`` to ``last - 1``, with the position of the owning text in that run."""
    shift = np.uint64(64 - BUCKET_BITS)
    for first, last, buffer, text_starts in buffers(texts):
        starts, ends = word_spans(buffer)
        words = span_hashes(buffer, starts, ends)
        owner = np.searchsorted(text_starts, starts, side="right").astype(np.uint64) - np.uint64(1)
        after = np.where(words[1:] == words[:-1], REPEAT, words[1:])
        pairs = mix(words[:-1] * np.uint64(3) + after)
        pairs[after == REPEAT] = REPEAT << np.uint64(40)
        within = owner[1:] == owner[:-1]
        keys = np.concatenate([words >> shift, pairs[within] >> shift])
        keys |= np.concatenate([owner, owner[1:][within]]) << np.uint64(BUCKET_BITS)
        keys = distinct(keys)
        yield first, last, (keys >> np.uint64(BUCKET_BITS)).astype(np.int64), keys & np.uint64((1 << BUCKET_BITS) - 1)


def train(
    texts: list[bytes],
    labels: np.ndarray,
    updates: int = 24_000,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.1,
) -> QualityModel:
    """Fit the weights one text at a time, in as many passes as ``updates`` takes; every text's feature vector has the same length.

    No text, or labels of one class only, gives a model that answers the
    (smoothed) share of label 1 for every text.
    """
    rate = (labels.sum() + 0.5) / (len(labels) + 1.0)
    bias = float(np.log(rate / (1 - rate)))
    z = np.zeros(1 << BUCKET_BITS)
    n = np.zeros(1 << BUCKET_BITS)

    def weights(at) -> np.ndarray:
        active = np.abs(z[at]) > l1
        return np.where(active, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2), 0.0)

    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), bias)
    bags = []
    for first, last, owner, bucket in features(texts):
        bags += np.split(bucket.astype(np.int64), np.searchsorted(owner, np.arange(1, last - first)))
    order = np.random.default_rng(7)
    for _ in range(-(-updates // len(bags))):
        for row in order.permutation(len(bags)):
            at = bags[row]
            if not len(at):
                continue
            w = weights(at)
            value = LENGTH / np.sqrt(len(at))
            gradient = (1 / (1 + np.exp(-(w.sum() * value + bias))) - labels[row]) * value
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient**2
    return QualityModel(weights(slice(None)).astype(np.float32), bias)


def score_texts(texts: list[bytes], model: QualityModel) -> np.ndarray:
    """Probability of good quality of each text."""
    out = np.empty(len(texts))
    for first, last, owner, bucket in features(texts):
        size = last - first
        total = np.bincount(owner, model.weights[bucket], size)
        out[first:last] = LENGTH * total / np.sqrt(np.maximum(np.bincount(owner, minlength=size), 1)) + model.bias
    return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def score(spark: SparkSession, docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with the quality of its whole ``text`` as column ``name``; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # one number per bucket, whatever the corpus

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in chunks(parts):
            yield pa.array(score_texts([t or b"" for t in part.to_pylist()], shared.value))

    scored = F.arrow_udf(run, "double").asNondeterministic()  # so that Spark never runs it twice for one row
    return docs.withColumn(name, scored(F.col("text").cast("binary")))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Model learned from labelled documents outside the held-out fold (0 of 5)."""
    usable = fold(F.col("doc_id"), 5) != 0
    return train(*training_sample(docs, labels, "quality", usable, max_rows))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn(docs, read_table(spark, sf_dir, "labels"))
    return score(spark, docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
