"""Near-duplicates by SimHash: exact comparison of 64-bit fingerprints in tiles.

Two fingerprints within ``radius`` bits agree wholly on at least one of
``radius + 1`` bands of bits, so comparing the distinct fingerprints that share
a band finds every link. Within a band value, rows are ordered by population
count and compared tile against tile with exclusive-or and bit counts; tile
pairs whose population counts lie further apart than the radius are skipped.
A band value with very many fingerprints is dealt out over several tasks by
population count, so none has to hold it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.components import components
from statline.session import shared_dir
from statline.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
TILE = 1024
# Fingerprints of one band value that a task compares at once.
GROUP_ROWS = 4096


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash over shingles of ``size`` words, repeats included; 0 for a text without words.
    A bit is set if more than half of the shingles' hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < size else map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of its whole ``text`` as a signed 64-bit column; a null text counts as empty."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t or b"", size) for t in texts.to_pylist()], np.uint64).view(np.int64))

    return docs.withColumn(name, run.asNondeterministic()(F.col("text").cast("binary")))


def links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges from rows of ``prints`` to the first row of their cluster.

    A cluster is what steps of at most ``radius`` bits join. There are fewer
    edges than rows, however many pairs lie within the radius.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    rows = prints[order]
    ones = np.bitwise_count(rows).astype(np.int64)
    tops = np.arange(len(rows))
    for a in range(0, len(rows), TILE):
        for b in range(a, len(rows), TILE):
            if ones[b] - ones[min(a + TILE, len(rows)) - 1] > radius:
                break  # the tiles after it lie further off still
            near = np.bitwise_count(rows[a : a + TILE, None] ^ rows[None, b : b + TILE]) <= radius
            while True:
                left, right = tops[a : a + TILE], tops[b : b + TILE]
                open_pairs = near & (left[:, None] != right)
                at = np.flatnonzero(open_pairs.any(axis=1))
                if not len(at):
                    break
                # each row's cluster takes up one further cluster; then all point at their tops again
                for x, y in zip(left[at], right[open_pairs[at].argmax(axis=1)], strict=True):
                    while tops[x] != x:
                        x = tops[x]
                    while tops[y] != y:
                        y = tops[y]
                    tops[max(x, y)] = min(x, y)
                while (up := tops[tops]).tolist() != tops.tolist():
                    tops = up
    joined = np.flatnonzero(tops != np.arange(len(rows)))
    return order[joined], order[tops[joined]]


def _near_groups(prints: np.ndarray, bounds: np.ndarray, radius: int) -> np.ndarray:
    """Groups that may hold a link: those of over 16 rows, and those where a pair lies within the radius."""
    sizes = np.diff(bounds)
    found = sizes > 16
    group = np.repeat(np.arange(len(sizes)), sizes)
    for step in range(1, 16):
        near = np.bitwise_count(prints[step:] ^ prints[:-step]) <= radius
        found[group[step:][near & (group[step:] == group[:-step])]] = True
    return np.flatnonzero(found)


def _compare(radius: int):
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            groups = part["members"]
            bounds = groups.offsets.to_numpy().astype(np.int64)
            prints = groups.values.to_numpy(zero_copy_only=False).view(np.uint64)[bounds[0] : bounds[-1]]
            bounds -= bounds[0]
            src, dst = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for g in _near_groups(prints, bounds, radius):
                members = prints[bounds[g] : bounds[g + 1]]
                left, right = links(members, radius)
                src.append(members[left])
                dst.append(members[right])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x).view(np.int64)) for x in (src, dst)], ["src", "dst"]
            )

    return run


def link_edges(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``src``, ``dst`` that connect the values of ``prints.fingerprint`` (distinct, not null)
    lying within ``radius`` bits of each other, directly or by steps."""
    cuts = [64 * b // (radius + 1) for b in range(radius + 2)]
    bands = F.array(*(
        F.struct(
            F.lit(band).alias("band"),
            F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("value"),
        )
        for band, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
    ))
    keyed = prints.select("fingerprint", F.bit_count("fingerprint").alias("ones"), F.inline(bands))
    # Band values with too many fingerprints for one task are cut into cells by population count and hash.
    crowded = (
        keyed.groupBy("band", "value")
        .count()
        .where(F.col("count") > GROUP_ROWS)
        .select("band", "value", F.ceil(F.col("count") / (8 * GROUP_ROWS)).cast("int").alias("salts"))
    )
    dealt = keyed.join(crowded, ["band", "value"], "left")
    cell = F.struct(F.col("ones"), F.pmod(F.xxhash64("fingerprint"), F.col("salts")).cast("int").alias("salt"))
    partners = F.expr(
        f"flatten(transform(sequence(ones - {radius}, ones + {radius}), o -> "
        "transform(sequence(0, salts - 1), s -> struct(o AS ones, s AS salt))))"
    )
    whole = dealt.where("salts IS NULL").select("band", "value", F.lit(None).cast("string").alias("cells"), "fingerprint")
    split = (
        dealt.where("salts IS NOT NULL")
        .select("band", "value", "fingerprint", cell.alias("own"), F.explode(partners).alias("other"))
        .select("band", "value", F.to_json(F.struct(F.least("own", "other"), F.greatest("own", "other"))).alias("cells"), "fingerprint")
    )
    return (
        whole.union(split)
        .groupBy("band", "value", "cells")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .mapInArrow(_compare(radius), "src long, dst long")
        .distinct()
    )


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row for each row of ``docs``: doc_id, text_hash (XXH64 of the text), fingerprint and cluster.

    Rows whose fingerprints are joined by steps of at most ``radius`` bits have
    the same cluster, which is one of their fingerprints. A null text counts as
    empty, and all texts without words share fingerprint zero. The rows are
    checkpointed, so that texts are read once.
    """
    shared_dir(docs.sparkSession)
    rows = (
        fingerprints(docs.select("doc_id", "text"), size)
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint")
        .checkpoint(eager=True)
    )
    tops = components(link_edges(rows.select("fingerprint").distinct(), radius))
    return rows.join(tops, F.col("fingerprint") == F.col("node"), "left").select(
        *rows.columns, F.coalesce("component", "fingerprint").alias("cluster")
    )


def keep_one(docs: DataFrame, size: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the
    smallest doc_id (nulls last), then text hash. All columns stay."""
    rows = near_duplicates(docs, size, radius)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    kept = rows.groupBy("cluster").agg(first).select("first.*")
    copies = rows.groupBy("doc_id", "text_hash").count().withColumnRenamed("count", "copies")
    same = lambda x, y: F.col(f"{x}.doc_id").eqNullSafe(F.col(f"{y}.doc_id")) & (F.col(f"{x}.text_hash") == F.col(f"{y}.text_hash"))
    chosen = kept.alias("k").join(copies.alias("c"), same("k", "c")).select("k.doc_id", "k.text_hash", "copies")
    found = (
        docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash")).alias("d")
        .join(chosen.alias("k"), same("d", "k"))
        .select("doc", "d.doc_id", "d.text_hash", "copies")
    )
    # Only rows that repeat both id and text need picking from.
    repeated = found.where("copies > 1").dropDuplicates(["doc_id", "text_hash"])
    return found.where("copies = 1").union(repeated).select("doc.*")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: doc_id, fingerprint
    (16 hexadecimal digits) and component_id, the smallest doc_id of the group."""
    rows = near_duplicates(read_table(spark, sf_dir, "documents"))
    # checkpointed, so that Spark can split a crowded cluster in the join
    smallest = rows.groupBy("cluster").agg(F.min("doc_id").alias("component_id")).checkpoint(eager=True)
    return rows.join(smallest, "cluster").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
