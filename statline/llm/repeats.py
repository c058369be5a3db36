"""Removal of repeated passages of 200 bytes or more, by a sparse suffix array.

Anchors, chosen by content, cut the work down to the places where repeats can
lie. The suffixes at equal anchors are sorted by Spark; with the common prefixes
of neighbours they form an enhanced suffix array. A scan with a stack turns it
into the tree of common-prefix intervals. In each interval the texts before the
anchors are compared as well: how far they agree gives the repeat's full length
to the left, and where they differ it can't be extended. Each interval yields
all occurrences of its repeat, not just neighbours in the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.anchors import SPAN, WIDTH, anchors, span_digests
from statline.llm.buffers import buffers, chunks
from statline.llm.hash_filter import hash_filter, holds, in_filter
from statline.session import new_work_root
from statline.sources.tables import read_table

FILTER_BITS = 26
BEFORE = WIDTH - 1  # bytes before an anchor that a repeat holding it can reach


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    differs = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (differs.bit_length() + 7) // 8


def intervals(texts: list[bytes]) -> Iterator[tuple[int, range]]:
    """The tree of common-prefix intervals of sorted texts: the length of each
    prefix that two or more share to its end, and all places that share it."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(texts) + 1):
        depth = common(texts[i - 1], texts[i]) if i < len(texts) else -1
        first = i - 1
        while stack and stack[-1][0] > depth:
            length, first = stack.pop()
            yield length, range(first, i)
        if depth >= 0 and not (stack and stack[-1][0] == depth):
            stack.append((depth, first))


def maximal_repeats(after: list[bytes], before: list[bytes]) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Repeats around one anchor: how far they reach on from it, and all
    occurrences, each with how far it and another one also agree before it.

    ``after`` has the sorted texts from the anchor on, ``before`` the reversed
    texts before it. Where the texts before differ, the repeat can't be
    extended to the left. Occurrences of less than ``SPAN`` bytes are left out.
    """
    for right, places in intervals(after):
        if right + BEFORE < SPAN:
            continue
        members = sorted(places, key=before.__getitem__)
        shared = [0, *(common(before[x], before[y]) for x, y in pairwise(members)), 0]
        found = [(m, max(pair)) for m, pair in zip(members, pairwise(shared), strict=True) if max(pair) + right >= SPAN]
        if found:
            yield right, found


def _anchors_of(part: pa.RecordBatch):
    """Row, place, anchor hash and context hash of the anchors of a batch's texts."""
    texts = [t or b"" for t in part["text"].to_pylist()]
    for first, _, buffer, starts in buffers(texts):
        ends = np.append(starts[1:] - 1, len(buffer) - 1)
        places, owner, grams = anchors(buffer, starts, ends)
        low, high = np.maximum(places - BEFORE, starts[owner]), np.minimum(places + SPAN, ends[owner])
        context = next(span_digests(buffer, low, high)) + (places - low).astype(np.uint64)
        yield first + owner, places - starts[owner], grams, context


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _keyed(docs: DataFrame) -> DataFrame:
    """doc_id, the text's XXH64 and its bytes; id and hash together name a row's text."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))


def anchor_places(texts: DataFrame) -> DataFrame:
    """Where anchors found more than once stand: doc_id, text_hash, place, anchor and context.

    ``context`` is a hash of all that a repeat around the anchor can reach. A few
    anchors found once may be among them.
    """

    def list_anchors(parts):
        for part in chunks(parts):
            for _, _, grams, _ in _anchors_of(part):
                yield pa.RecordBatch.from_arrays([_signed(grams)], ["anchor"])

    counts = texts.mapInArrow(list_anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    repeated = texts.sparkSession.sparkContext.broadcast(hash_filter(counts.select("anchor"), FILTER_BITS))

    def occurrences(parts):
        for part in chunks(parts):
            for rows, at, grams, context in _anchors_of(part):
                kept = np.flatnonzero(holds(repeated.value, grams))
                row = pa.array(rows[kept])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(row), part["text_hash"].take(row), pa.array(at[kept].astype(np.int32)),
                     _signed(grams[kept]), _signed(context[kept])],
                    ["doc_id", "text_hash", "place", "anchor", "context"],
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(occurrences, f"doc_id {id_type}, text_hash long, place int, anchor long, context long")


def surroundings(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The bytes from each anchor on and, reversed, those before it: anchor, context, after and before.

    ``chosen`` (text_hash, place, anchor, context) names one place for each
    context. Only texts with such a place are shuffled, and copies of a text once.
    """

    def cut_out(parts):
        for part in chunks(parts):
            found = part["places"].flatten()
            rows, at = pc.list_parent_indices(part["places"]).to_pylist(), found.field("place").to_pylist()
            bodies = part["text"].to_pylist()
            yield pa.RecordBatch.from_arrays(
                [found.field("anchor"), found.field("context"),
                 pa.array([bodies[r][a : a + SPAN] for r, a in zip(rows, at, strict=True)], pa.binary()),
                 pa.array([bodies[r][max(a - BEFORE, 0) : a][::-1] for r, a in zip(rows, at, strict=True)], pa.binary())],
                ["anchor", "context", "after", "before"],
            )

    wanted = chosen.groupBy("text_hash").agg(F.collect_list(F.struct("place", "anchor", "context")).alias("places"))
    listed = in_filter(chosen.select("text_hash"), FILTER_BITS)
    bodies = texts.where(listed("text_hash")).groupBy("text_hash").agg(F.first("text").alias("text"))
    rows = bodies.join(wanted.hint("merge"), "text_hash").select("text", "places")
    return rows.mapInArrow(cut_out, "anchor long, context long, after binary, before binary")


def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How far each of the surroundings agrees with another one of its anchor; they come sorted by anchor and text."""

    def spans(group):
        reach: dict[int, list[int]] = {}
        for right, occurrences in maximal_repeats([g[2] for g in group], [g[3] for g in group]):
            for m, left in occurrences:
                known = reach.setdefault(m, [0, 0])
                known[:] = max(known[0], left), max(known[1], right)
        return [(group[m][0], group[m][1], left, right) for m, (left, right) in reach.items()]

    def as_batch(rows):
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["anchor", "context", "left", "right"]
        )

    group, out = [], []
    for part in chunks(parts, 5000):
        for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
            if group and group[0][0] != row[0]:
                out += spans(group)
                group = []
            group.append(row)
        yield as_batch(out)
        out = []
    yield as_batch(spans(group) if group else [])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where texts hold stretches of ``SPAN`` bytes that also start elsewhere, in any row
    or the same one: doc_id, text_hash (XXH64 of the text) and ``spans`` of start and end byte.
    Spans may overlap. Intermediate tables go to the session's shared folder."""
    spark = docs.sparkSession
    folder = new_work_root(spark, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = _keyed(docs)
    found = stored(anchor_places(texts), "occurrences")

    # Equal surroundings are compared once, by the text of one occurrence, and only with different ones.
    one = F.min(F.struct("text_hash", "place")).alias("one")
    contexts = stored(found.groupBy("anchor", "context").agg(F.count("*").alias("copies"), one), "contexts")
    varied = contexts.groupBy("anchor").count().where("count > 1").select("anchor")
    chosen = stored(contexts.join(varied, "anchor").select("one.*", "anchor", "context"), "chosen")
    tree = (
        surroundings(texts, chosen)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "after", "context")
        .mapInArrow(compare, "anchor long, context long, left int, right int")
    )
    copied = contexts.where("copies > 1").select("anchor", "context", F.lit(BEFORE).alias("left"), F.lit(SPAN).alias("right"))
    reach = tree.union(copied).groupBy("anchor", "context").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    reach = stored(reach, "reach")  # a plain table, so that Spark can split a crowded context in the join
    span = F.struct((F.col("place") - F.col("left")).alias("start"), (F.col("place") + F.col("right")).alias("end"))
    spans = found.join(reach, ["anchor", "context"]).groupBy("doc_id", "text_hash").agg(F.collect_set(span).alias("spans"))
    return stored(spans, "spans")


def cut(text: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """``text`` without the spans, the number of bytes removed and of separate runs of them."""
    kept, at, runs, end = [], 0, 0, -1
    for span in sorted((max(s["start"], 0), min(s["end"], len(text))) for s in spans):
        if span[0] > end:
            runs += 1
            kept.append(text[max(at, 0) : span[0]])
        end = at = max(end, span[1])
    body = b"".join(kept) + text[max(at, 0) :]
    return body, len(text) - len(body), runs


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    Every occurrence of a repeated stretch goes, the first included. A null
    text counts as empty; rows that repeat id and text repeat each other.
    """

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def trimmed(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            body, removed, runs = cut(text or b"", found or [])
            rows.append((len(text or b""), removed, runs, body))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["n_bytes", "n_removed", "n_spans", "kept"]
        )

    spans = repeated_spans(docs)
    # Texts without a repeat need no partner, so they are not shuffled.
    texts = _keyed(docs).withColumn("listed", in_filter(spans.select("text_hash"), FILTER_BITS)("text_hash"))
    whole = texts.where("NOT listed").select("doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    d, s = texts.where("listed").alias("d"), spans.alias("s")
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_hash") == F.col("s.text_hash"))
    rows = whole.union(d.join(s, same, "left").select("d.doc_id", "d.text", "s.spans"))
    return rows.select("doc_id", trimmed.asNondeterministic()("text", "spans").alias("cut")).select("doc_id", "cut.*")


def repeat_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without its repeated stretches: doc_id,
    n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes."""
    rows = remove_repeats(read_table(spark, sf_dir, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
