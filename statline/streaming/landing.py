"""Landing-area stream: weekly records dropped later as CSV text files are
merged into the pipeline as they arrive.

Each micro-batch keeps its lines in bronze, turns them into silver versions
published at their landing time, merges those into the touched seasons of
silver (the latest version of a player-week wins, whatever its age) and
rebuilds gold for those seasons, so a batch costs what its seasons cost. Once
the stream has caught up, gold is validated and published once for all of
the run's batches rather than copied after every batch. A publication missed
by a crash happens on the next call, since its seasons still count as unpublished.
The merge is a ``max`` over versions, so replaying a batch or reading files
in any order gives the same silver; with the file source's checkpoint every
file is read once. No watermark: corrections of any age count. A damaged line
goes to the quarantine with its reason and stops neither its file nor the stream.
"""

from __future__ import annotations

from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.operators import quality
from statline.plans import pipeline
from statline.sources import storage
from statline.streaming.common import run_until_caught_up
from statline.streaming.lines import damage

# CSV options of the landing files: NULL is \N, empty text is "", spaces and
# microseconds are kept.
LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The whole text of a line that does not fit the schema; null for the others.
DAMAGED_LINE = "_damaged_line"
LANDING_CSV_OPTIONS = {
    **storage.CSV_READ_OPTIONS,
    "timestampFormat": LANDING_TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": DAMAGED_LINE,
}
LANDING_CSV_WRITE_OPTIONS = {**storage.CSV_WRITE_OPTIONS, "timestampFormat": LANDING_TIMESTAMP_FORMAT}


def read_landing_stream(spark: SparkSession, landing_dir: str, max_files: int | None = None) -> DataFrame:
    """Landed CSV files as a stream of lines, oldest files first. A line that
    does not fit the schema comes with its text in ``_damaged_line``."""
    schema = T.StructType([*pipeline.LANDED_SCHEMA.fields, T.StructField(DAMAGED_LINE, T.StringType())])
    reader = spark.readStream.schema(schema).options(**LANDING_CSV_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.csv(landing_dir).select("*", F.col("_metadata.file_path").alias("landing_file"))


def quarantine_damaged(layout: pipeline.Layout, lines: DataFrame, batch: str) -> DataFrame:
    """Keep a batch's damaged lines in the quarantine, each with its file and the
    reason, and return the others. As with bronze, a repeated batch rewrites its
    own folder only."""
    unquoted = F.regexp_replace(DAMAGED_LINE, '"[^"]*"', "")
    reason = F.coalesce(damage(F.split(unquoted, ",", -1), len(pipeline.LANDED_SCHEMA)), F.lit("unreadable_value"))
    damaged = lines.where(F.col(DAMAGED_LINE).isNotNull()).select(
        "landing_file", F.col(DAMAGED_LINE).alias("raw_line"), reason.alias("reason"), F.lit(batch).alias("batch")
    )
    storage.write_partitioned(damaged, layout.quarantine_landed, ["batch"])
    return lines.where(F.col(DAMAGED_LINE).isNull()).drop(DAMAGED_LINE, "landing_file")


def apply_landed_batch(spark: SparkSession, layout: pipeline.Layout, lines: DataFrame, batch: str) -> None:
    """Merge one batch of landed lines into bronze, silver and gold. Bronze
    keeps them under the batch's name, which no other batch may share."""
    pipeline.append_landed(spark, layout, lines, batch)
    kept = storage.read_parquet_or_none(spark, layout.bronze_landed, pipeline.landed_store_schema())
    if kept is not None:
        batch_lines = kept.where(F.col("batch") == batch).drop("batch")
        pipeline.merge_landed_versions(spark, layout, pipeline.landed_versions(batch_lines))


def publish_merged(
    spark: SparkSession, layout: pipeline.Layout, bounds: quality.Bounds = quality.Bounds()
) -> DataFrame | None:
    """Validate and publish gold if it changed since the last
    publication; returns the check report, or ``None`` when nothing changed.
    A failed check leaves the published gold as it was and is retried on the
    next call."""
    if pipeline.unpublished_seasons(spark, layout) == []:
        return None
    return pipeline.validate_and_publish(spark, layout, pipeline.new_run_id(), bounds, on_failure="keep")


def landing_stream_refresh(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint: str,
    bounds: quality.Bounds = quality.Bounds(),
    max_files: int | None = None,
) -> DataFrame | None:
    """Process every landed file not yet seen, then validate and publish
    gold once; returns the check report, or ``None`` when no batch changed
    gold. Call again after new files land. ``root`` holds a pipeline
    built by :func:`statline.plans.pipeline.run_pipeline`."""
    layout = pipeline.Layout(root)
    pipeline.finish_stopped_jobs(spark, layout)
    lines = read_landing_stream(spark, landing_dir, max_files)
    stream: Future = Future()

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Batch numbers start again with a new checkpoint; the stream's id does not repeat.
        name = f"{stream.result()}-{batch_id}"
        apply_landed_batch(batch.sparkSession, layout, quarantine_damaged(layout, batch, name), name)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    run_until_caught_up(writer, stream)
    return publish_merged(spark, layout, bounds)
