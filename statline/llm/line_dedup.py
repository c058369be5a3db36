"""Removal of repeated passages, found as windows of three lines.

Every run of three consecutive non-blank lines is hashed. A window that an
earlier document also holds, or that stood earlier in the same document, marks
its lines; marked lines are merged and cut. Overlapping windows thus remove a
repeated passage whole, while single repeated lines stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.session import shared_dir
from statline.sources.tables import read_table

WINDOW = 3


def line_windows(lines: list[str]) -> Iterator[tuple[bytes, int, int]]:
    """Digest, first and last line number of each window of non-blank lines.
    White space at the ends of a line does not count."""
    full = [(at, line) for at, line in enumerate(map(str.strip, lines)) if line]
    for i in range(len(full) - WINDOW + 1):
        part = full[i : i + WINDOW]
        yield xxhash.xxh3_128_digest("\n".join(line for _, line in part)), part[0][0], part[-1][0]


def cut(text: str, repeated: set[bytes]) -> tuple[str, int]:
    """``text`` without the lines of windows in ``repeated`` or seen earlier in it, and how many lines went."""
    lines = text.split("\n")
    seen: set[bytes] = set()
    marked: set[int] = set()
    for digest, first, last in line_windows(lines):
        if digest in repeated or digest in seen:
            marked.update(range(first, last + 1))
        seen.add(digest)
    if not marked:
        return text, 0
    return "\n".join(line for at, line in enumerate(lines) if at not in marked), len(marked)


def _windows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        ids, digests = [], []
        for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
            found = {digest for digest, _, _ in line_windows((text or "").split("\n"))}
            digests += found
            ids += [doc_id] * len(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, part["doc_id"].type), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def remove_repeats(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; all rows and columns stay.

    Of the documents that share a window, the one with the smallest doc_id
    keeps it. Rows with equal ids count as one document and do not cut each
    other's lines; null ids count as one id after all others. A null text
    stays null, and a text of fewer than three lines stays as it is.
    ``removed`` names a column to add with the number of lines cut.
    """
    shared_dir(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    windows = docs.select("doc_id", "text").mapInArrow(_windows, f"doc_id {id_type}, digest binary")
    # The first owner of each window; Spark combines counts and minima before the shuffle.
    owners = (
        windows.groupBy("digest")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("owner"))
        .where("holders > 1")
        .drop("holders")
        .checkpoint(eager=True)  # so that Spark can split a crowded window in the join
    )
    repeats = (
        windows.join(owners, "digest")
        .where("doc_id > owner OR (doc_id IS NULL AND owner IS NOT NULL)")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias("digests"))
    )

    @F.arrow_udf("body string, lines int")
    def trimmed(texts: pa.Array, digests: pa.Array) -> pa.Array:
        results = [
            (None, 0) if text is None else cut(text, set(found or ()))
            for text, found in zip(texts.to_pylist(), digests.to_pylist(), strict=True)
        ]
        return pa.StructArray.from_arrays(
            [pa.array([body for body, _ in results], pa.string()), pa.array([n for _, n in results], pa.int32())],
            ["body", "lines"],
        )

    left, right = docs.alias("left"), repeats.alias("right")
    joined = left.join(right, F.col("left.doc_id").eqNullSafe(F.col("right.doc_id")), "left").select(
        F.struct("left.*").alias("doc"),
        trimmed.asNondeterministic()(F.col("left.text"), F.col("right.digests")).alias("cut"),
    )
    columns = [F.col("cut.body").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns]
    return joined.select(*columns, *([F.col("cut.lines").alias(removed)] if removed else []))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds:
    doc_id, text and lines_removed."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, "lines_removed")
