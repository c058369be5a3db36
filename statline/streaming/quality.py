"""Continuous quality monitoring of the weekly feed.

Per-key counters (rows, and rows breaking each row rule) are running sums in
the aggregation state. Each micro-batch emits the keys it changed with their
full counters (update mode). The batch then:

1. reads the previous counters of just those keys from the key-statistics
   table (partitioned by season and week, so only touched weeks are read);
2. turns old and new counters into deltas of the six check counts, among
   them the change in the number of keys seen more than once;
3. writes the running totals of this batch, the previous batch's totals plus
   the deltas, once: a replayed batch finds them and reuses them;
4. replaces the changed keys' rows in the key-statistics table.

The report is the latest totals, so its cost per batch follows the batch, not
the table. Stopping and restarting at any point gives the same final report.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.operators import quality
from statline.sources import storage
from statline.streaming.common import keys_match, replace_rows, rows_in_partitions, run_until_caught_up

KEY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("season", T.LongType()),
        T.StructField("week", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("null_keys", T.LongType()),
        T.StructField("bad_season", T.LongType()),
        T.StructField("bad_week", T.LongType()),
        T.StructField("bad_total", T.LongType()),
    ]
)
COUNTERS = ["rows", "dup_keys", "null_keys", "bad_season", "bad_week", "bad_total"]
TOTALS_SCHEMA = T.StructType([T.StructField("batch", T.LongType())] + [T.StructField(c, T.LongType()) for c in COUNTERS])


def counter_deltas(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """One row of deltas of the six counters when ``new`` replaces ``old`` for
    the keys in ``new``."""
    additive = [c for c in COUNTERS if c != "dup_keys"]
    if old is None:
        joined = new.select(*[F.col(c).alias(f"n_{c}") for c in additive], *[F.lit(0).cast(T.LongType()).alias(f"o_{c}") for c in additive])
    else:
        prev = rows_in_partitions(old, new, ["season", "week"])
        j = new.alias("n").join(prev.alias("o"), keys_match(new, prev, spec.KEYS), "left")
        joined = j.select(
            *[F.col(f"n.{c}").alias(f"n_{c}") for c in additive],
            *[F.coalesce(F.col(f"o.{c}"), F.lit(0)).alias(f"o_{c}") for c in additive],
        )
    return joined.agg(
        *[F.coalesce(F.sum(F.col(f"n_{c}") - F.col(f"o_{c}")), F.lit(0)).alias(c) for c in additive],
        (F.count_if(F.col("n_rows") > 1) - F.count_if(F.col("o_rows") > 1)).alias("dup_keys"),
    )


def stream_feed_quality(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    checkpoint: str,
    schema: T.StructType,
    bounds: quality.Bounds = quality.Bounds(),
    max_files: int | None = None,
) -> None:
    """Keep ``<state_dir>/totals`` (and so :func:`read_report`) equal to the six
    checks over every feed row seen so far."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    feed = reader.parquet(source_dir)
    stats = quality.key_stats(feed, spec.KEYS, quality.raw_total_yards(feed), bounds)
    key_dir = f"{state_dir}/key_stats"
    totals_dir = f"{state_dir}/totals"

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        done = storage.read_parquet_or_none(session, totals_dir, TOTALS_SCHEMA)
        stage = f"{state_dir}/staging/changed-{batch_id}-{uuid.uuid4().hex[:8]}"
        storage.write_snapshot(batch.select(*KEY_STATS_SCHEMA.fieldNames()), stage)
        source = session.read.schema(KEY_STATS_SCHEMA).parquet(stage)
        if done is None or done.where(F.col("batch") == batch_id).limit(1).count() == 0:
            storage.finish_replacement(session, key_dir)
            old = storage.read_parquet_or_none(session, key_dir, KEY_STATS_SCHEMA)
            delta = counter_deltas(old, source).first()
            previous = None if done is None else done.where(F.col("batch") < batch_id).orderBy(F.col("batch").desc()).first()
            totals = [batch_id] + [(previous[c] if previous else 0) + delta[c] for c in COUNTERS]
            storage.write_partitioned(session.createDataFrame([tuple(totals)], TOTALS_SCHEMA), totals_dir, ["batch"])
        replace_rows(session, source, key_dir, KEY_STATS_SCHEMA, spec.KEYS, ["season", "week"])
        storage.remove_folder(session, stage)

    writer = stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    run_until_caught_up(writer)


def read_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report of the latest batch, in check order."""
    totals = storage.read_parquet_or_none(spark, f"{state_dir}/totals", TOTALS_SCHEMA)
    if totals is None:
        totals = spark.createDataFrame([(-1,) + (0,) * len(COUNTERS)], TOTALS_SCHEMA)
    return quality.report_from_totals(totals.orderBy(F.col("batch").desc()).limit(1))
