"""Rules on text quality: repetition, length and perplexity of letters and words.

Letter perplexity comes from a modified Kneser-Ney model over runs of four
letters, counted by Spark in the whole corpus. Letters fall into 32 classes, so
this model shows the shape of a text and stays small: a sorted array of run
codes beside their log-probabilities.

Word perplexity comes from how often each word of a text stands in all other
texts. These counts grow with the corpus and tell real words from made-up ones
in any script. The few most common words are scored where the text is read; the
others are shuffled by hash and counted where their texts meet.

Text of another kind than the corpus (noise, markup, shouting) has high
perplexity, and mechanical repetition has low; each language gets its own bands,
set by the quartiles of its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.buffers import IS_SPACE, buffers, chunks, mix, span_hashes, word_spans, word_units
from statline.session import shared_dir
from statline.sources.tables import read_table

ORDER = 4
CLASS_BITS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
# A language's band reaches this many quartile distances beyond its quartiles.
BAND = 2.5
# A mean over few words strays further; a text of this many words gets a band wider by the square root of two.
SHORT_TEXT_WORDS = 100
# A word is common if it makes up this share of all letters; as a word has a letter, at most 2**22 words are.
COMMON_SHARE = 2.0**-22
# A word that no other text has counts as found this often.
UNSEEN = 0.5
# Words whose hashes a task holds at a time while it counts them.
COUNTED_WORDS = 1 << 22

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

# Letter classes: white space, a to z, digits, punctuation, other symbols, letters beyond ASCII, capitals.
CLASSES = np.full(256, 29, np.uint8)
CLASSES[list(b" \t\n\r\x0b\x0c")] = 0
CLASSES[ord("a") : ord("z") + 1] = np.arange(1, 27)
CLASSES[ord("0") : ord("9") + 1] = 27
CLASSES[list(b".,;:!?'\"()-")] = 28
CLASSES[128:] = 30
CLASSES[ord("A") : ord("Z") + 1] = 31
CONTINUES = np.zeros(256, bool)  # second and later bytes of a character
CONTINUES[0x80:0xC0] = True


@dataclass(frozen=True)
class LetterModel:
    """``runs``: sorted codes of the runs seen, ``scores``: their log-probabilities;
    a run never seen costs ``backoff`` of its first letters plus ``shorter`` of its last."""

    runs: np.ndarray
    scores: np.ndarray
    backoff: np.ndarray
    shorter: np.ndarray

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.runs):
            return self.shorter[codes & np.uint32(len(self.shorter) - 1)]
        at = np.minimum(np.searchsorted(self.runs, codes), len(self.runs) - 1)
        unseen = self.backoff[codes >> np.uint32(CLASS_BITS)] + self.shorter[codes & np.uint32(len(self.shorter) - 1)]
        return np.where(self.runs[at] == codes, self.scores[at], unseen)


def letter_runs(buffer: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code of each run of ``ORDER`` letters within a text, and the position of that text."""
    kept = np.flatnonzero(~CONTINUES[buffer])
    classes = CLASSES[buffer[kept]].astype(np.uint32)
    codes = np.zeros(max(len(kept) - ORDER + 1, 0), np.uint32)
    for step in range(ORDER):
        codes = (codes << np.uint32(CLASS_BITS)) | classes[step : step + len(codes)]
    # runs begin at the space before a text at the earliest and end at the space after it
    owner = np.searchsorted(text_starts - 1, kept, side="right") - 1
    same = owner[: len(codes)] == np.searchsorted(text_starts, kept[ORDER - 1 :], side="right") - 1
    return codes[same], owner[: len(codes)][same]


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run of letters occurs in all texts: columns ``run`` and ``count``."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << (CLASS_BITS * ORDER), np.int64)
        for part in chunks(parts):
            for _, _, buffer, starts in buffers([t or b"" for t in part["text"].to_pylist()]):
                totals += np.bincount(letter_runs(buffer, starts)[0], minlength=len(totals))
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(totals[found])], ["run", "count"])

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "run int, count long").groupBy("run").agg(F.sum("count").alias("count"))


def kneser_ney(runs: np.ndarray, counts: np.ndarray) -> LetterModel:
    """Modified Kneser-Ney model from the counts of the longest runs.

    Shorter runs count how many different letters stand before them. Each order
    has three discounts, for runs seen once, twice and more often.
    """
    size = 1 << CLASS_BITS
    order = np.argsort(runs)
    levels = [(runs[order].astype(np.int64), counts[order].astype(np.float64))]
    for length in range(ORDER - 1, 0, -1):
        shorter, before = np.unique(levels[-1][0] & (size**length - 1), return_counts=True)
        levels.append((shorter, before.astype(np.float64)))

    dense = np.full(1, 1 / size)  # below single letters, every class is alike
    for length, (codes, seen) in enumerate(reversed(levels), 1):
        n1, n2, n3, n4 = ((seen == k).sum() for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        discounts = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]) if n1 and n2 and n3 else np.array([0, 0.5, 0.75, 0.9])
        taken = np.clip(discounts, 0, [0, 1, 2, 3])[np.minimum(seen, 3).astype(int)]
        contexts = size ** (length - 1)
        total = np.bincount(codes >> CLASS_BITS, seen, contexts)
        left = np.where(total > 0, np.bincount(codes >> CLASS_BITS, taken, contexts) / np.maximum(total, 1), 1.0)
        left = np.maximum(left, 1e-9)
        below = np.tile(dense, size) if length > 1 else np.full(size, dense[0])
        if length == ORDER:
            scores = (seen - taken) / total[codes >> CLASS_BITS] + left[codes >> CLASS_BITS] * dense[codes & (len(dense) - 1)]
            return LetterModel(
                codes.astype(np.uint32), np.log(scores).astype(np.float32), np.log(left).astype(np.float32), np.log(dense).astype(np.float32)
            )
        full = np.repeat(left, size) * below
        full[codes] += (seen - taken) / total[codes >> CLASS_BITS]
        dense = full
    raise AssertionError("the longest runs return above")


def measure(texts: list[bytes], model: LetterModel) -> dict[str, np.ndarray]:
    """Counts and mean letter log-probability of each text; NaN for a text without words."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    out = {name: np.zeros(len(texts), np.int64) for name in names} | {"fluency": np.full(len(texts), np.nan)}
    for first, last, buffer, text_starts in buffers(texts):
        size, rows = last - first, slice(first, last)
        starts, ends = word_spans(buffer)
        owner = np.searchsorted(text_starts, starts, side="right") - 1
        out["n_words"][rows] = np.bincount(owner, minlength=size)
        out["word_chars"][rows] = np.add.reduceat(~IS_SPACE[buffer] & ~CONTINUES[buffer], text_starts, dtype=np.int64)
        out["n_symbols"][rows] = np.add.reduceat(SYMBOLS[buffer], text_starts, dtype=np.int64)
        out["n_repeat_words"][rows] = np.bincount(owner[_repeated(span_hashes(buffer, starts, ends), owner)], minlength=size)
        codes, of = letter_runs(buffer, text_starts)
        total = np.bincount(of, model.log_probabilities(codes), size)
        with np.errstate(invalid="ignore"):
            fluency = total / np.bincount(of, minlength=size)
        out["fluency"][rows] = np.where(out["n_words"][rows] > 0, fluency, np.nan)
    for row, text in enumerate(texts):
        lines = [line for line in text.split(b"\n") if line.strip()]
        out["n_dup_lines"][row] = len(lines) - len(set(lines))
    return out


def _repeated(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Places of the words that lie in a window found twice or more in their text."""
    count = max(len(words) - REPEAT_WINDOW + 1, 0)
    windows = words[:count] + owner[:count].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for step in range(1, REPEAT_WINDOW):
        windows = mix(windows * np.uint64(31) + words[step : step + count])
    whole = np.flatnonzero(owner[:count] == owner[REPEAT_WINDOW - 1 :])
    order = whole[np.argsort(windows[whole])]
    equal = windows[order[1:]] == windows[order[:-1]]
    twice = order[np.append(equal, False) | np.append(False, equal)] if len(order) else order
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + REPEAT_WINDOW, -1)
    return np.flatnonzero(np.cumsum(edges[:-1]) > 0)


def word_hashes(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash of every word and the position of its text, for some texts at a time.

    A character of a script without spaces counts together with the next one.
    """
    for first, _, buffer, text_starts in buffers(texts):
        starts, ends, single = word_units(buffer, *word_spans(buffer))
        pairs = np.flatnonzero(single[:-1] & single[1:] & (ends[:-1] == starts[1:]))
        ends = ends.copy()
        ends[pairs] = ends[pairs + 1]
        yield span_hashes(buffer, starts, ends), np.searchsorted(text_starts, starts, side="right") - 1 + first


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word found more than once occurs in all texts: columns ``word`` (its hash) and ``count``."""

    def total(found: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [np.zeros(0, np.uint64)], 0
        for part in chunks(parts):
            for words, _ in word_hashes([t or b"" for t in part["text"].to_pylist()]):
                held.append(words)
                size += len(words)
                if size >= COUNTED_WORDS:
                    yield total(held)
                    held, size = [np.zeros(0, np.uint64)], 0
        yield total(held)

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")).where("count > 1")


def familiarity(texts: list[bytes], common: np.ndarray, counts: np.ndarray) -> dict[str, pa.Array]:
    """What the sorted ``common`` words add to the log-counts of each text, and its other words.

    Those that a text repeats come first, and only they have an entry in ``times``.
    """
    n_units, known = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    rest, rest_times = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    n_rest, n_times = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for words, of in word_hashes(texts):
        n_units += np.bincount(of, minlength=len(texts))
        order = np.lexsort((words, of))
        words, of = words[order], of[order]
        new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (of[1:] != of[:-1])))[: len(words)]
        times = np.diff(np.append(new, len(words)))
        words, of = words[new], of[new]
        at = np.minimum(np.searchsorted(common, words), max(len(common) - 1, 0))
        is_common = common[at] == words if len(common) else np.zeros(len(words), bool)
        others = counts[at[is_common]] - times[is_common]
        known += np.bincount(of[is_common], times[is_common] * np.log(np.maximum(others, UNSEEN)), len(texts))
        words, of, times = words[~is_common], of[~is_common], times[~is_common]
        order = np.lexsort((times == 1, of))
        rest.append(words[order])
        rest_times.append(times[order][times[order] > 1].astype(np.int32))
        n_rest += np.bincount(of, minlength=len(texts))
        n_times += np.bincount(of[times > 1], minlength=len(texts))

    def lists(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), values)

    words, times = lists(n_rest, np.concatenate(rest).view(np.int64)), lists(n_times, np.concatenate(rest_times))
    return {"n_units": pa.array(n_units), "known": pa.array(known), "words": words, "times": times}


def with_rare_words(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rest`` in place of ``words`` and ``times``: what these words add to the log-counts of their text.

    All texts with a word meet in one shuffle and count it there, so the words
    are neither stored nor joined. The first word of a text takes the other
    columns along; a text without words goes by its row number.
    """
    others = [c for c in rows.columns if c not in ("row", "words", "times")]
    pairs = rows.select("row", "times", F.struct(*others).alias("text"), F.posexplode_outer("words").alias("at", "word")).select(
        "row",
        F.coalesce("word", "row").alias("word"),
        F.when(F.col("word").isNotNull(), F.coalesce(F.get("times", "at"), F.lit(1))).alias("times"),
        F.when(F.coalesce("at", F.lit(0)) == 0, F.col("text")).alias("text"),
    )
    elsewhere = F.greatest(F.sum("times").over(Window.partitionBy("word")) - F.col("times"), F.lit(UNSEEN))
    logs = F.when(F.col("times").isNotNull(), F.col("times") * F.log(elsewhere))
    texts = pairs.select("row", "text", logs.alias("log")).groupBy("row")
    return texts.agg(F.first("text", ignorenulls=True).alias("text"), F.coalesce(F.sum("log"), F.lit(0.0)).alias("rest")).select("text.*", "rest")


def with_word_fluency(rows: DataFrame) -> DataFrame:
    """``rows`` with the mean log-probability of their words, each counted in all other texts."""
    total = max(rows.agg(F.sum("n_units")).first()[0] or 0, 1)
    mean = (F.col("known") + F.col("rest")) / F.greatest("n_units", F.lit(1))
    return rows.withColumn("word_fluency", mean - F.log(F.lit(total))).drop("known", "rest", "n_units")


def measured(docs: DataFrame, model: LetterModel, common: pa.Table, *keep: Column | str) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the measures of ``text``; a null text counts as empty."""
    order = np.argsort(common["word"].to_numpy().view(np.uint64))
    words = common["word"].to_numpy().view(np.uint64)[order], common["count"].to_numpy()[order]
    shared = docs.sparkSession.sparkContext.broadcast((model, *words))  # at most 32**4 runs and 2**22 words
    counts = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, fluency double, "
        "n_units long, known double, words array<long>, times array<int>"
    )

    @F.arrow_udf(counts)
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in chunks(parts):
            texts, (letters, *words) = [t or b"" for t in part.to_pylist()], shared.value
            found = {name: pa.array(v) for name, v in measure(texts, letters).items()} | familiarity(texts, *words)
            yield pa.StructArray.from_arrays(list(found.values()), list(found))

    return docs.select(*keep, run.asNondeterministic()(F.col("text").cast("binary")).alias("_found")).select("*", "_found.*").drop("_found")


def apply_rules(docs: DataFrame, band: float = BAND) -> DataFrame:
    """One row for each document: doc_id, the measures, perplexity, base_failed and kept.

    The base rules reject texts of fewer than ``MIN_WORDS`` words and texts of
    which more than ``MAX_REPEATED_PERCENT`` percent repeats. The others are
    rejected if the perplexity of their letters or of their words lies outside
    the band of their ``lang``; a null language is one of its own.
    """
    shared_dir(docs.sparkSession)
    runs = count_runs(docs).toArrow()  # at most 32**4 rows
    model = kneser_ney(runs["run"].to_numpy(), runs["count"].to_numpy())
    n_letters = int(runs["count"].to_numpy().sum())
    common = count_words(docs).where(F.col("count") >= COMMON_SHARE * n_letters).toArrow()  # at most 2**22 rows
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = measured(docs, model, common, "doc_id", "lang", F.monotonically_increasing_id().alias("row"))
    rows = with_word_fluency(with_rare_words(rows).checkpoint(eager=True)).withColumn("base_failed", failed)
    scores = ("fluency", "word_fluency")
    quartiles = [F.percentile(F.round(s, 3), F.array(F.lit(0.25), F.lit(0.75))).alias(f"{s}_band") for s in scores]
    bands = rows.where("NOT base_failed").groupBy(F.col("lang").alias("band_lang")).agg(*quartiles)
    wider = F.sqrt(1 + SHORT_TEXT_WORDS / F.greatest("n_words", F.lit(1)))

    def inside(score: str) -> Column:
        low, high = F.col(f"{score}_band")[0], F.col(f"{score}_band")[1]
        reach = band * F.greatest(high - low, F.lit(0.01)) * wider
        return F.col(score).between(low - reach, high + reach)

    return rows.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(inside("fluency") & inside("word_fluency"), F.lit(False))).alias("kept"),
        F.exp(-F.col("fluency")).alias("perplexity"),
        F.exp(-F.col("word_fluency")).alias("word_perplexity"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_rules(read_table(spark, sf_dir, "documents"))
