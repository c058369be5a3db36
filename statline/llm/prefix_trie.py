"""The trie of conversation prefixes: which beginnings are shared, by how many, and what sharing saves.

Sorted by their turns, the conversations that start with the same turns stand
next to each other, and the number of turns that neighbours share (the longest
common prefix, LCP) says where such an interval ends. So no tree is built:
each prefix finds the ends of its interval on its own, by binary search over a
sparse table of range minima of the LCPs. Everything else about a node is a sum
over its interval.

Spark sorts the conversations; tasks search them in blocks. An interval that
reaches over the edge of a block is put together from its parts afterwards.
Those are few: the beginnings of the conversations at the edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.session import new_work_root, shared_dir

WORD = r"[^\x20\x09-\x0D]+"
# Conversation numbers joined into one text at a time.
LIST_SPAN = 4096

NODE = ["depth", "k1", "k2"]
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES_SCHEMA = (
    "depth long, k1 long, k2 long, up1 long, up2 long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, open boolean, parent_open boolean"
)


class RangeMinimum:
    """Sparse table: minima of all runs whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 * (half := 1 << len(self.levels) - 1) <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def extend_right(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """For each start, the end of the longest run from there with no value below ``floor``."""
        end = at.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            minima = self.levels[level]
            fits = end < len(minima)
            fits[fits] = minima[end[fits]] >= floor[fits]
            end[fits] += 1 << level
        return end

    def extend_left(self, at: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """For each end, the start of the longest run up to there with no value below ``floor``."""
        start = at.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            begin = start - (1 << level)
            fits = begin >= 0
            fits[fits] = self.levels[level][begin[fits]] >= floor[fits]
            start[fits] = begin[fits]
        return start

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minimum of each non-empty run from ``start`` to before ``end``."""
        level = np.frexp((end - start).astype(np.float64))[1] - 1
        out = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            here = level == k
            out[here] = np.minimum(self.levels[k][start[here]], self.levels[k][end[here] - (1 << k)])
        return out


def conversations(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Each conversation as one row: conv_id, and for each turn its two keys and its words.

    A turn's keys are hashes of its place, role and text. Turns are ordered by
    number, null first, then by content. ``k1`` and ``k2`` are the keys of the
    whole: the exclusive-or of its turns' keys.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id",
        F.struct(
            F.col("turn").isNotNull().alias("numbered"),
            "turn",
            F.xxhash64(F.lit("a"), role, text).alias("h1"),
            F.xxhash64(F.lit("b"), role, text).alias("h2"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        ).alias("said"),
    )
    if others is not None:
        said = said.unionByName(others.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))  # leaves out nulls
    placed = F.transform(
        "said", lambda t, i: F.struct(F.xxhash64(i, t.h1, t.h2).alias("a"), F.xxhash64(t.h2, i, t.h1).alias("b"), t.words.alias("w"))
    )
    rows = whole.select("conv_id", placed.alias("turns"))
    mix = lambda lane: F.aggregate("turns", F.lit(0).cast("long"), lambda done, t: done.bitwiseXOR(t[lane]))
    return rows.select("conv_id", "turns", F.size("turns").cast("long").alias("depth"), mix("a").alias("k1"), mix("b").alias("k2"))


class Rows:
    """Sorted, distinct conversations of one block, with all their turns in flat arrays."""

    def __init__(self, batch: pa.RecordBatch):
        column = batch["turns"]
        self.size = column.value_lengths().to_numpy().astype(np.int64)
        self.at = np.cumsum(self.size) - self.size
        self.a, self.b, words = (column.flatten().field(k).to_numpy() for k in range(3))
        self.words = np.append(0, np.cumsum(words))  # of the turns before
        self.copies, self.conv_id = batch["copies"].to_numpy(), batch["conv_id"].to_numpy()

    def said(self, row: np.ndarray | int, turns: np.ndarray | int) -> np.ndarray:
        """Words in the first ``turns`` turns of each row."""
        return self.words[self.at[row] + turns] - self.words[self.at[row]]

    def turns(self, row: int) -> np.ndarray:
        """Keys of one conversation's turns."""
        here = slice(self.at[row], self.at[row] + self.size[row])
        return np.stack([self.a[here], self.b[here]], axis=1)

    def shared(self) -> np.ndarray:
        """Turns that each row but the first shares with the one before."""
        both = np.minimum(self.size[1:], self.size[:-1])
        row, turn = ragged(both)
        here, before = self.at[row + 1] + turn, self.at[row] + turn
        differ = np.flatnonzero((self.a[here] != self.a[before]) | (self.b[here] != self.b[before]))
        lcp = both.copy()
        rows, first = np.unique(row[differ], return_index=True)
        lcp[rows] = turn[differ[first]]
        return lcp


def ragged(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every element of rows with these sizes."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def common(one: np.ndarray | None, other: np.ndarray | None) -> int:
    """Turns that two conversations share from the start; -1 if there is only one."""
    if one is None or other is None:
        return -1
    n = min(len(one), len(other))
    differ = (one[:n] != other[:n]).any(axis=1)
    return int(differ.argmax()) if differ.any() else n


def prefix_nodes(rows: Rows, before: np.ndarray | None, after: np.ndarray | None) -> pa.RecordBatch:
    """The nodes of one block's conversations, each with its sums over the block.

    ``before`` and ``after`` are the turns of the conversations next to the
    block. A node that one of them belongs to as well is marked as open.
    """
    n = len(rows.size)
    inner = rows.shared()
    first, last = common(before, rows.turns(0)), common(rows.turns(n - 1), after)
    lcp = np.append(first, inner)  # with the row before, wherever that is
    following = np.append(inner, last)
    table, convs = RangeMinimum(inner), RangeMinimum(rows.conv_id)

    # one candidate for each prefix: the first row in the block that has it
    known = np.append(-1, inner)
    row, deeper = ragged(rows.size - known)
    depth = known[row] + 1 + deeper
    end = table.extend_right(row, depth) + 1
    parent_row = table.extend_left(row, depth - 1)
    place = np.cumsum(rows.size - known) - (rows.size - known)
    parent = place[parent_row] + depth - 1 - known[parent_row] - 1
    parent[depth == 0] = -1

    new = lcp[row] < depth  # no row before the block has this prefix
    children = np.bincount(parent[new & (depth > 0)], minlength=len(row))
    total = rows.said(np.arange(n), rows.size)
    added = total - rows.said(np.arange(n), np.maximum(lcp, 0))
    sums = lambda values: np.append(0, np.cumsum(values))
    over = lambda values: (s := sums(values))[end] - s[row]
    members = over(rows.copies)
    above = rows.said(row, np.maximum(depth - 1, 0))
    once = over(added) + np.where(new, rows.said(row, np.maximum(lcp[row], 0)) - above, 0)
    saved = over(rows.copies * total) - members * above - once
    leaves = over(following < rows.size)

    k1, k2 = _prefix_keys(rows, row, depth)
    open_ = (row == 0) & (depth <= first) | (end == n) & (depth <= last)
    least = convs.least(row, end)
    top = parent < 0
    look = lambda values, missing: np.where(top, missing, values[parent])
    columns = [depth, k1, k2, look(k1, 0), look(k2, 0), least, look(least, 0), members, children, leaves, saved]
    arrays = [pa.array(np.asarray(c, np.int64)) for c in columns]
    arrays[6] = pa.array(look(least, 0), pa.int64(), mask=top)
    arrays += [pa.array(open_), pa.array(look(open_, False))]
    return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in NODES_SCHEMA.split(", ")])


def _prefix_keys(rows: Rows, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the first ``depth`` turns: the exclusive-or of the turns' keys."""
    out = []
    for lane in (rows.a, rows.b):
        running = np.append(0, np.bitwise_xor.accumulate(lane)) if len(lane) else np.zeros(1, np.int64)
        out.append(running[rows.at[row] + depth] ^ running[rows.at[row]])
    return out[0], out[1]


def prefix_trie(turns: DataFrame, others: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns two frames. The nodes have depth (turns, 0 for the root), their keys
    k1 and k2, conv_id (the smallest member), parent_conv_id (the parent's, null
    for the root), n_convs, n_children, n_leaves (childless nodes below, itself
    included) and saved_tokens: the words that need not be processed again if
    each prefix below is processed once. The members have conv_id and the node
    where the conversation ends.

    A null role or text is empty, a null turn number comes first, and repeated
    rows are turns of their own. Rows without a conv_id belong to no
    conversation; conversations without turns can be named by ``others``
    (conv_id) and end at the root. No conversations give no nodes. The turns of
    one conversation go through one task, at 24 bytes each however long the
    texts are; any number of conversations may be equal. Other columns are ignored.
    """
    spark = turns.sparkSession
    root = new_work_root(spark, "prefix_trie")
    conversations(turns, others).write.parquet(f"{root}/conversations")
    stored = spark.read.parquet(f"{root}/conversations")
    distinct = stored.groupBy("turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    shared_dir(spark)
    in_order = distinct.repartitionByRange("turns").sortWithinPartitions("turns")
    in_order = in_order.withColumn("part", F.spark_partition_id()).checkpoint()  # keeps partitions and order
    edges = in_order.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    edges = {r["part"]: (_keys(r["first"]), _keys(r["last"])) for r in edges.collect()}  # two rows for each partition

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before = max((p for p in edges if p < part), default=None)
        after = min((p for p in edges if p > part), default=None)
        last = edges[before][1] if before is not None else None
        waiting = None
        for batch in batches:
            if not len(batch):
                continue
            rows = Rows(batch)
            if waiting:
                yield prefix_nodes(waiting, last, rows.turns(0))
                last = waiting.turns(len(waiting.size) - 1)
            waiting = rows
        if waiting:
            yield prefix_nodes(waiting, last, edges[after][0] if after is not None else None)

    in_order.drop("part").mapInArrow(run, NODES_SCHEMA).write.parquet(f"{root}/nodes")
    found = spark.read.parquet(f"{root}/nodes")
    merged = found.where("open").groupBy(*NODE).agg(
        *[F.min(c).alias(c) for c in ("up1", "up2", "conv_id")], *[F.sum(c).alias(c) for c in SUMS]
    )
    parents = merged.select(
        (F.col("depth") + 1).alias("depth"), F.col("k1").alias("up1"), F.col("k2").alias("up2"), F.col("conv_id").alias("parent_conv_id")
    )
    below = found.where("parent_open AND NOT open").drop("parent_conv_id", "open", "parent_open")
    below = below.unionByName(merged).join(parents, ["depth", "up1", "up2"], "left")
    columns = [*NODE, "conv_id", "parent_conv_id", *SUMS]
    nodes = found.where("NOT parent_open AND NOT open").select(*columns).unionByName(below.select(*columns))
    return nodes, stored.select("conv_id", *NODE)


def _keys(turns: list) -> np.ndarray:
    return np.array([(t["a"], t["b"]) for t in turns], np.int64).reshape(-1, 2)


def member_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids that end at each node.

    Numbers are joined in short lists first. The lists of a node then pass
    through one task, which keeps only the running digest.
    """
    span = F.floor(F.col("conv_id") / LIST_SPAN).alias("span")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    lists = members.groupBy(*NODE, span).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"]), strict=True):
                if key == node:
                    digest.update(b"," + text.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text.encode())
            yield _digests(done)
        yield _digests([(*node, digest.hexdigest())] if node else [])

    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "span").mapInArrow(run, "depth long, k1 long, k2 long, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], [*NODE, "ends_sha256"])


def summarised(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """The trie's nodes in brief, each with a digest of the conversations that end there."""
    nodes, members = prefix_trie(turns, others)
    nothing = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(member_digests(members), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends_sha256", nothing).alias("ends_sha256")
    )
