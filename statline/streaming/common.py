"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import Future
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from statline.sources import storage


def run_until_caught_up(writer: DataStreamWriter, query_id: Future | None = None) -> None:
    """Process everything available now, in as many micro-batches as the
    source's limits give, then stop. Progress is in the checkpoint, so the
    next call resumes where this one ended. ``query_id`` receives the id that
    the stream keeps for as long as its checkpoint."""
    query = writer.trigger(availableNow=True).start()
    if query_id is not None:
        query_id.set_result(query.id)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def keys_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Null-safe equality of ``keys`` between two frames."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def rows_in_partitions(current: DataFrame, updated: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of ``current`` in the partitions ``updated`` has rows for; NULL
    partition values match NULL."""
    parts = updated.select(*partition_by).distinct()
    return current.join(parts, keys_match(current, parts, partition_by), "left_semi")


def replace_rows(
    spark: SparkSession,
    updated: DataFrame,
    table_path: str,
    schema: T.StructType,
    keys: Sequence[str],
    partition_by: Sequence[str] = ("season",),
) -> None:
    """Upsert ``updated`` into a table partitioned by ``partition_by``: rows of
    the same keys are replaced, other rows of the touched partitions stay, and
    other partitions are not read or written. ``updated`` is read several
    times, so pass stored rows. A stop loses nothing once the batch is replayed."""
    storage.finish_replacement(spark, table_path)
    partition_by = list(partition_by)
    updated = updated.select(*schema.fieldNames())
    current = storage.read_parquet_or_none(spark, table_path, schema)
    if current is None:
        merged = updated
    else:
        in_parts = rows_in_partitions(current, updated, partition_by)
        merged = in_parts.join(updated, keys_match(in_parts, updated, keys), "left_anti").unionByName(updated)
    storage.replace_partitions(merged, table_path, partition_by)


def zero_if_null(c: str) -> Column:
    """A running sum as 0.0 when its group had no value."""
    return F.coalesce(F.col(c), F.lit(0.0)).alias(c)
