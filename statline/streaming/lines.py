"""Landing of text drops line by line, with damaged lines set aside.

A line of a drop is the fields of a weekly record, separated by commas and
without quotes. An upload can break off in the middle of a line. Such a line
goes to a quarantine table with its reason and does not hold up the others,
which are appended to bronze with their fields as they are.
"""

from __future__ import annotations

import uuid
from concurrent.futures import Future

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.numeric import parse_number_text
from statline.plans.pipeline import LANDED_SCHEMA
from statline.sources import storage
from statline.streaming.common import run_until_caught_up

LINE_KEY = ["file_name", "line_no"]
LINE_SCHEMA = "file_name string, line_no bigint, raw_line string"
FIELDS = [f for f in LANDED_SCHEMA.fieldNames() if f not in ("landed_at", *LINE_KEY)]
BRONZE_SCHEMA = ", ".join([LINE_SCHEMA, *[f"{f} string" for f in FIELDS], "batch string"])
QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, reason string, batch string"


def damage(fields: Column, expected: int) -> Column:
    """Why a line with these fields is damaged; null if it is not."""
    return F.when(F.size(fields) < expected, "too_few_fields").when(F.size(fields) > expected, "too_many_fields")


def stream_landing_lines(
    spark: SparkSession, source_dir: str, root: str, checkpoint: str, max_files: int | None = None
) -> None:
    """Land every line of ``source_dir`` (file_name, line_no, raw_line) not seen yet.

    A line delivered again counts once, in whatever batch it comes. Each batch
    writes partitions of its own name, so a batch repeated after a stop replaces
    what it wrote before.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(source_dir).dropDuplicates(LINE_KEY)
    stream: Future = Future()

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Stored once: each further use of the batch itself would run the stateful stage again.
        session = batch.sparkSession
        stage = f"{root}/staging/lines-{batch_id}-{uuid.uuid4().hex[:8]}"
        storage.write_snapshot(batch, stage)
        fields = F.split("raw_line", ",", -1)
        stored = session.read.schema(LINE_SCHEMA).parquet(stage).select("*", fields.alias("fields"))
        tagged = stored.withColumns({"reason": damage(F.col("fields"), len(FIELDS)), "batch": F.lit(f"{stream.result()}-{batch_id}")})
        whole = [F.col("fields")[i].alias(f) for i, f in enumerate(FIELDS)]
        landed = tagged.where("reason IS NULL").select(*LINE_KEY, "raw_line", *whole, "batch")
        storage.write_partitioned(landed, f"{root}/bronze", ["batch"])
        storage.write_partitioned(tagged.where("reason IS NOT NULL").drop("fields"), f"{root}/quarantine", ["batch"])
        storage.remove_folder(session, stage)

    run_until_caught_up(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply), stream)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)


def line_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every line seen so far: landed with its player, week and total yards
    (unreadable numbers are 0), or quarantined with the reason."""
    number = lambda c: F.coalesce(parse_number_text(F.col(c)), F.lit(0).cast("long"))
    landed = _stored(spark, f"{root}/bronze", BRONZE_SCHEMA).select(
        *LINE_KEY,
        F.lit("landed").alias("outcome"),
        F.lit(None).cast("string").alias("reason"),
        "raw_line",
        "player_id",
        number("season").alias("season"),
        number("week").alias("week"),
        (number("passing_yards") + number("rushing_yards")).alias("total_yards"),
    )
    damaged = _stored(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    damaged = damaged.select(*LINE_KEY, F.lit("quarantined").alias("outcome"), "reason", "raw_line")
    return landed.unionByName(damaged, allowMissingColumns=True)
