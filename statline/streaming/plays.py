"""Streams over the play-by-play feed: continuous bronze landing without
re-delivered plays, and a passer rollup kept up to date in place.

Plays may arrive any time after the game, so no watermark bounds the state:
the set of seen play keys lives in the state store (RocksDB, see
``statline.session``), which keeps it on local disk of the executors and in
the checkpoint rather than in memory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.functions.numeric import nan_to_null
from statline.sources import storage
from statline.streaming.common import replace_rows, run_until_caught_up, zero_if_null

ROLLUP_KEYS = ["passer", "season", "week"]
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("passer", T.StringType()),
        T.StructField("season", T.LongType()),
        T.StructField("week", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in spec.PASSER_MEASURES]
)


def read_play_stream(spark: SparkSession, source_dir: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Play files arriving in ``source_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def stream_play_ingest(
    spark: SparkSession,
    source_dir: str,
    bronze_dir: str,
    checkpoint: str,
    schema: T.StructType,
    max_files: int | None = None,
) -> None:
    """Land plays into bronze Parquet partitioned by season and week, each
    (game_id, play_id) once across batches and restarts. The file sink's log
    makes the output exactly-once; plays without season or week are not
    landed. A week's plays of one batch go to one task, so a batch adds one
    file to each week it has plays of."""
    plays = read_play_stream(spark, source_dir, schema, max_files)
    landed = plays.where(F.col("season").isNotNull() & F.col("week").isNotNull()).dropDuplicates(spec.PLAY_KEY)
    writer = (
        landed.repartition("season", "week")
        .writeStream.format("parquet")
        .option("path", bronze_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("season", "week")
        .outputMode("append")
    )
    run_until_caught_up(writer)


def read_play_bronze(spark: SparkSession, bronze_dir: str, schema: T.StructType) -> DataFrame:
    """The landed plays, read through the sink's log so only committed files
    count. The declared schema keeps season and week as landed."""
    return spark.read.schema(schema).parquet(bronze_dir).select(*schema.fieldNames())


def stream_passer_rollup(
    spark: SparkSession,
    source_dir: str,
    rollup_dir: str,
    checkpoint: str,
    schema: T.StructType,
    max_files: int | None = None,
) -> None:
    """Keep the per-passer weekly rollup current as plays arrive.

    Re-delivered plays are dropped against the state of seen keys; the running
    sums live in the aggregation state. Each micro-batch emits the groups it
    changed with their full totals (update mode), and those rows replace the
    table's rows for the same groups, so replaying a batch rewrites the same
    values.
    """
    plays = read_play_stream(spark, source_dir, schema, max_files)
    picked = plays.where(F.col("passer").isNotNull() & F.col("season").isNotNull() & F.col("week").isNotNull())
    once = picked.dropDuplicates(spec.PLAY_KEY)
    sums = once.groupBy(*ROLLUP_KEYS).agg(*[F.sum(nan_to_null(F.col(c))).alias(c) for c in spec.PASSER_MEASURES])
    changed = sums.select(*ROLLUP_KEYS, *[zero_if_null(c) for c in spec.PASSER_MEASURES])

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored once: each further use of the batch itself would run the stateful stages again.
        session = batch.sparkSession
        stage = f"{rollup_dir}_staging/changed-{batch_id}-{uuid.uuid4().hex[:8]}"
        storage.write_snapshot(batch, stage)
        stored = session.read.schema(ROLLUP_SCHEMA).parquet(stage)
        replace_rows(session, stored, rollup_dir, ROLLUP_SCHEMA, ROLLUP_KEYS, ["season", "week"])
        storage.remove_folder(session, stage)

    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    run_until_caught_up(writer)


def read_rollup(spark: SparkSession, rollup_dir: str) -> DataFrame:
    """The rollup table, or an empty frame before the first batch."""
    df = storage.read_parquet_or_none(spark, rollup_dir, ROLLUP_SCHEMA)
    return df if df is not None else spark.createDataFrame([], ROLLUP_SCHEMA)
