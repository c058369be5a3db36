"""Toxicity scores from subword embeddings.

A text is the bag of its character n-grams, repeats included. Each n-gram, hashed
to a bucket, has a small embedding; the average over the text feeds a linear softmax.
Embeddings and softmax are trained together, so an unseen misspelling scores
by the n-grams that it shares with known words.

At scoring time the average and the softmax are both linear in the embeddings,
so the model folds into one number per bucket and a text's score is a mean of
table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.buffers import IS_SPACE, buffers, chunks
from statline.llm.labelled import fold, training_sample
from statline.sources.tables import read_table

BUCKET_BITS = 18
GRAM_SIZES = (3, 4, 5, 6)
THRESHOLD = 0.3
# A toxic word is a few hundredths of a text; this scales its share up.
GAIN = np.float32(40.0)
# Neutral n-grams added to every average, so that a short text needs more than chance.
NEUTRAL = 50
# An n-gram in fewer texts than one of this many, or fewer than three, is left out.
# Rare ones would let the model learn its texts by heart.
RARE = 75
# Toxic texts are few; each counts as this many others.
POSITIVE_WEIGHT = 2
DECAY = np.float32(1e-6)
# Labelled documents to learn from, at most; scoring covers every document.
MAX_TRAINING_ROWS = 8000


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: log-odds that each n-gram bucket adds to the mean; ``bias``: log-odds of an empty text."""

    weights: np.ndarray
    bias: float


def grams(buffer: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket and validity of the n-gram at each byte, one pair for each size.

    An n-gram may start or end with the space beside a word, never hold one inside.
    """
    space = IS_SPACE[buffer]
    codes = np.where(space, np.uint8(32), buffer).astype(np.uint32)
    hashes = codes * np.uint32(0x01000193) + np.uint32(1)
    inside = np.ones(len(buffer), bool)
    for size in range(2, max(GRAM_SIZES) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) ^ codes[size - 1 :]
        if size > 2:
            inside = inside[: len(hashes)] & ~space[size - 2 : size - 2 + len(hashes)]
        if size in GRAM_SIZES:
            yield (hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS), inside


def train(texts: list[bytes], labels: np.ndarray, dim: int = 4, steps: int = 500, seed: int = 7) -> ToxicityModel:
    """Fit embeddings and softmax together with Adam on mini-batches.

    Rare n-grams say nothing and keep weight zero. No
    text, or labels of one class only, gives a model that answers the
    (smoothed) share of label 1 for every text.
    """
    rate = (labels.sum() + 0.5) / (len(labels) + 1.0)
    prior = float(np.log(rate / (1 - rate)))
    buckets = 1 << BUCKET_BITS
    weights = np.zeros(buckets, np.float32)
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(weights, prior)
    holders = np.zeros(buckets, np.int32)
    for text in texts:
        holders[_bag(text)[0]] += 1
    known = np.flatnonzero(holders >= max(3, len(texts) // RARE))
    place = np.full(buckets, -1, np.int32)
    place[known] = np.arange(len(known))
    bags, sizes = [], np.empty(len(texts))
    for row, text in enumerate(texts):  # a second time, as all bags with their rare n-grams would fill the memory
        bag, times = _bag(text)
        at, sizes[row] = place[bag], times.sum()
        # the last place stands for nothing known
        bags.append((np.append(at[at >= 0], np.int32(len(known))), np.append(times[at >= 0], np.float32(0))))

    rng = np.random.default_rng(seed)
    params = [
        rng.normal(0, 0.05, (len(known) + 1, dim)).astype(np.float32),
        rng.normal(0, 0.5, (dim, 2)).astype(np.float32),
        np.array([0.0, prior], np.float32),
    ]
    params[0][-1] = 0
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(bags), 128)
        ids = np.concatenate([bags[r][0] for r in rows])
        times = np.concatenate([bags[r][1] for r in rows])[:, None]
        lengths = np.array([len(bags[r][0]) for r in rows])
        shares = np.float32(GAIN) / (sizes[rows] + NEUTRAL).astype(np.float32)[:, None]
        means = np.add.reduceat(params[0][ids] * times, np.cumsum(lengths) - lengths) * shares
        logits = means @ params[1] + params[2]
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), labels[rows]] -= 1
        error *= np.where(labels[rows] == 1, POSITIVE_WEIGHT, 1)[:, None] / len(rows)
        spread = np.repeat((error @ params[1].T * shares).astype(np.float32), lengths, axis=0) * times
        pull = np.stack([np.bincount(ids, column, len(known) + 1) for column in spread.T], axis=1)
        pull[-1] = 0
        gradients = [
            pull.astype(np.float32) + DECAY * params[0],
            means.T @ error,
            error.sum(axis=0),
        ]
        for p, g, m, v in zip(params, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    odds = params[1][:, 1] - params[1][:, 0]
    weights[known] = params[0][:-1] @ odds * GAIN
    return ToxicityModel(weights, float(params[2][1] - params[2][0]))


def _bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text, and how often each occurs."""
    buffer = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    found, times = np.unique(np.concatenate([bucket[inside] for bucket, inside in grams(buffer)]), return_counts=True)
    return found.astype(np.int32), times.astype(np.float32)


def score_texts(texts: list[bytes], model: ToxicityModel) -> np.ndarray:
    """Probability of toxicity of each text."""
    out = np.empty(len(texts))
    for first, last, buffer, starts in buffers(texts):
        size = last - first
        total, number = np.zeros(size), np.full(size, float(NEUTRAL))
        for bucket, inside in grams(buffer):
            values = np.append(0, np.cumsum(np.where(inside, model.weights[bucket], 0), dtype=np.float64))
            counts = np.append(0, np.cumsum(inside))
            bounds = np.minimum(np.append(starts, len(buffer)) - 1, len(inside))
            total += np.diff(values[bounds])
            number += np.diff(counts[bounds])
        out[first:last] = total / number + model.bias
    return 1 / (1 + np.exp(-np.clip(out, -500, 500)))


def score(spark: SparkSession, docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of its whole ``text`` as column ``name``; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)  # one number per bucket, whatever the corpus

    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in chunks(parts):
            yield pa.array(score_texts([t.lower() if t else b"" for t in part.to_pylist()], shared.value))

    scored = F.arrow_udf(run, "double").asNondeterministic()  # so that Spark never runs it twice for one row
    return docs.withColumn(name, scored(F.col("text").cast("binary")))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Model learned from labelled documents outside the held-out fold (2 of 4)."""
    usable = fold(F.col("doc_id"), 4) != 2
    return train(*training_sample(docs, labels, "toxic", usable, max_rows))


def keep_clean(spark: SparkSession, docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; all columns stay."""
    name = "_score"
    while name in docs.columns:
        name += "_"
    return score(spark, docs, model, name).where(F.col(name) < threshold).select(*(F.col(f"`{c}`") for c in docs.columns))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from a score of 0.3)."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn(docs, read_table(spark, sf_dir, "labels"))
    return score(spark, docs.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
