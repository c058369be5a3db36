"""What changed since a time: gold's rows, for consumers who keep a copy, and
the seasons to check again.

A row published later can change its own player-week and the rolling means of
the next games of that season, and nothing else. So for the change feed only
the player-seasons with such rows are built, once as they were and once as they
are; and only their seasons are refreshed and checked.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.plans import pipeline
from statline.plans.layers import GOLD_SQL, bronze_frame, gold_frame, silver_frame
from statline.session import new_work_root
from statline.sources import storage
from statline.sources.tables import read_table

CHANGES_TABLE = "gold.player_weekly_changes"
DEFAULT_SINCE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def published_by(since: datetime) -> Column:
    """Whether a feed row was published at or before ``since``."""
    return F.coalesce(F.col("published_at") <= F.lit(since).cast(T.TimestampType()), F.lit(False))


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks (``change`` 'insert') or holds with
    another value in any column ('update'). Keys are unique in both."""
    values = [c for c in new.columns if c not in keys]
    before = old.select(*keys, F.struct(*values).alias("_before"))
    joined = new.join(before, list(keys), "left").withColumn(
        "change",
        F.when(F.col("_before").isNull(), "insert").when(~F.col("_before").eqNullSafe(F.struct(*values)), "update"),
    )
    return joined.where(F.col("change").isNotNull()).select(*new.columns, "change")


def gold_changes(feed: DataFrame, since: datetime) -> DataFrame:
    """Gold rows that feed rows published after ``since`` added or changed."""
    bronze = bronze_frame(feed)
    later = bronze.where(~published_by(since)).select("player_id", "season").distinct()
    touched = bronze.join(later, ["player_id", "season"], "left_semi")
    return table_changes(
        gold_frame(silver_frame(touched.where(published_by(since)))), gold_frame(silver_frame(touched)), spec.KEYS
    )


def apply_changes(copy: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A consumer's copy of a table brought up to date with its change feed."""
    return copy.join(changes, list(keys), "left_anti").unionByName(changes.drop("change"))


def gold_change_feed(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE, root: str | None = None
) -> DataFrame:
    """Write the gold rows added or changed since a time as the table
    ``gold.player_weekly_changes``, by season, and return them."""
    root = root or new_work_root(spark, "gold_changes")
    changes = gold_changes(read_table(spark, data_dir, "player_weeks"), since)
    path = f"{root}/gold_changes"
    storage.write_snapshot(changes, path, ["season"], sort_by=spec.FILE_ORDER)
    storage.register_table(spark, CHANGES_TABLE, path, f"{root}/catalog", changes.schema, ["season"])
    return storage.read_partitioned(spark, path, changes.schema)


def recheck_changed_seasons(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE, root: str | None = None
) -> DataFrame:
    """A weekly run as of ``since``, then a refresh of the seasons with later feed
    rows. Returns every season's check counts and whether the refresh counted
    them again; the other seasons of gold are not read for it."""
    root = root or new_work_root(spark, "recheck_seasons")
    layout = pipeline.Layout(root)
    feed = read_table(spark, data_dir, "player_weeks")
    pipeline.run_pipeline(spark, feed.where(published_by(since)), root, on_failure="keep")
    first = pipeline.last_checks(spark, layout)["check_id"]
    later = feed.where(~published_by(since) & F.col("season").isNotNull() & F.col("week").isNotNull())
    seasons = sorted(r["season"] for r in later.select("season").distinct().collect())  # bounded by the calendar
    if seasons:
        pipeline.refresh_seasons(spark, feed, root, seasons, on_failure="keep")
    return pipeline.season_checks(spark, layout).select(
        "season",
        F.col("rows").alias("gold_rows"),
        F.col("dup_keys").alias("unique_keys"),
        F.col("null_keys").alias("not_null_keys"),
        F.col("bad_season").alias("season_min"),
        F.col("bad_week").alias("week_range"),
        F.col("bad_total").alias("total_yards_non_negative"),
        (F.col("check_id") != first).alias("rechecked"),
    )


# Reference SQL (DuckDB) over the landed tables.

RECHECK_CHANGED_SEASONS_SQL = f"""
SELECT season, CAST(count(*) AS BIGINT) AS gold_rows,
       CAST(count(*) - count(DISTINCT (player_id, week)) AS BIGINT) AS unique_keys,
       CAST(count(*) FILTER (WHERE player_id IS NULL) AS BIGINT) AS not_null_keys,
       CAST(count(*) FILTER (WHERE season < 2018) AS BIGINT) AS season_min,
       CAST(count(*) FILTER (WHERE week NOT BETWEEN 1 AND 22) AS BIGINT) AS week_range,
       CAST(count(*) FILTER (WHERE total_yards < 0) AS BIGINT) AS total_yards_non_negative,
       season IN (SELECT season FROM player_weeks WHERE published_at > TIMESTAMPTZ '2024-01-01 00:00:00+00'
                  AND season IS NOT NULL AND week IS NOT NULL) AS rechecked
FROM ({GOLD_SQL}) g GROUP BY season
"""

_EARLIER_FEED = "FROM (SELECT * FROM player_weeks WHERE published_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00')"

GOLD_CHANGE_FEED_SQL = f"""
WITH new AS ({GOLD_SQL}), old AS ({GOLD_SQL.replace("FROM player_weeks", _EARLIER_FEED)}), changed AS (
  SELECT * FROM new EXCEPT SELECT * FROM old
)
SELECT c.*, CASE WHEN o.player_id IS NULL THEN 'insert' ELSE 'update' END AS change
FROM changed c LEFT JOIN old o USING (player_id, season, week)
"""
