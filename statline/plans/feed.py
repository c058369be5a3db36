"""Queries over the raw weekly feed and its versions: quality before ingest,
quarantine, version history, correction audit, the player directory and the
partitions changed since a time. Also the gold quality checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.operators import quality
from statline.operators.versions import changed_columns, latest_version, version_history
from statline.plans import pipeline
from statline.plans.layers import GOLD_SQL, bronze_frame, feed_gold
from statline.session import new_work_root
from statline.sources import storage
from statline.sources.tables import read_table


def validate_gold(spark: SparkSession, data_dir: str, bounds: quality.Bounds = quality.Bounds()) -> DataFrame:
    """The six gold checks, all of them, with each check's violations."""
    return quality.quality_report(feed_gold(spark, data_dir), bounds=bounds)


def feed_quality_report(spark: SparkSession, data_dir: str, bounds: quality.Bounds = quality.Bounds()) -> DataFrame:
    """Gold's six checks applied to the raw feed as it is; total yards is
    passing plus rushing, NULL when either is NULL or NaN."""
    feed = read_table(spark, data_dir, "player_weeks")
    return quality.quality_report(feed, total=quality.raw_total_yards(feed), bounds=bounds)


def quarantine_rows(feed: DataFrame, bounds: quality.Bounds = quality.Bounds()) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into (quarantined with ``reasons``, clean)."""
    tagged = feed.withColumn("reasons", quality.quarantine_reasons(feed, bounds))
    bad = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return bad, clean


def quarantine_feed_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Feed rows that break a row rule, each with the sorted rules it breaks.
    The quarantine is written to its own table; only clean rows are ingested
    into bronze, beside it."""
    root = root or new_work_root(spark, "quarantine")
    bad, clean = quarantine_rows(read_table(spark, data_dir, "player_weeks"))
    storage.write_snapshot(bad, f"{root}/quarantine")
    storage.write_partitioned(bronze_frame(clean), f"{root}/bronze", ["season", "week"], sort_by=spec.FILE_ORDER)
    back = spark.read.parquet(f"{root}/quarantine")
    return back.select(*spec.KEYS, "published_at", "reasons")


def account_rows(feed: DataFrame) -> DataFrame:
    """What becomes of each season's feed rows on the way to gold: without season
    or week, repeats of the same version, versions that a later one replaced,
    and those that gold is made of.

    Rows are counted by version, then by player-week, then by season. Each step
    combines map-side, so a version repeated any number of times is no burden.
    """
    versions = feed.groupBy(*spec.KEYS, "published_at").agg(F.count(F.lit(1)).alias("rows"))
    weeks = versions.groupBy(*spec.KEYS).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("versions"))
    keyed = F.col("season").isNotNull() & F.col("week").isNotNull()
    total = lambda counted: F.coalesce(F.sum(counted), F.lit(0))
    return weeks.groupBy("season").agg(
        F.sum("rows").alias("feed_rows"),
        total(F.when(~keyed, F.col("rows"))).alias("null_key_rows"),
        total(F.when(keyed, F.col("rows") - F.col("versions"))).alias("repeated_rows"),
        total(F.when(keyed, F.col("versions") - 1)).alias("superseded_rows"),
        F.count_if(keyed).alias("gold_rows"),
    )


def account_feed_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A full weekly run, which logs the rows that it writes to bronze, silver and
    gold; returns for each season which feed rows reached gold and why the
    others did not."""
    root = root or new_work_root(spark, "account_rows")
    feed = read_table(spark, data_dir, "player_weeks")
    pipeline.run_pipeline(spark, feed, root, on_failure="keep")
    return account_rows(feed)


def player_week_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct version of each player-week with its validity interval."""
    return version_history(read_table(spark, data_dir, "player_weeks"), spec.KEYS)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns changed between consecutive versions of each player-week."""
    return changed_columns(read_table(spark, data_dir, "player_weeks"), spec.KEYS)


def player_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player: name, position and team from the latest published
    row, and the span of seasons played.

    Two aggregations, both combined map-side: per (player, season, week) the
    latest row, then per player the latest of those and the season span.
    """
    feed = read_table(spark, data_dir, "player_weeks").select(
        *spec.KEYS, "published_at", "player_name", "player_display_name", "position", "recent_team"
    )
    per_week = latest_version(feed, spec.KEYS, ["published_at"])
    # Ties on the publication time go to the highest (season, week); a NULL
    # season or week sorts lowest.
    latest = F.struct("published_at", "season", "week", "player_name", "player_display_name", "position", "recent_team")
    played = F.col("season").isNotNull() & F.col("week").isNotNull()
    out = per_week.groupBy("player_id").agg(
        F.max(latest).alias("l"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.count_if(played).alias("player_weeks"),
    )
    return out.select(
        "player_id",
        "l.player_name",
        "l.player_display_name",
        "l.position",
        "l.recent_team",
        "first_season",
        "last_season",
        "player_weeks",
    )


DEFAULT_SINCE = datetime(2024, 9, 1, tzinfo=timezone.utc)


def changed_weeks_since(spark: SparkSession, data_dir: str, since: datetime = DEFAULT_SINCE) -> DataFrame:
    """Season-week partitions with feed rows published after ``since``: the
    scope of an incremental refresh. The time filter reaches the scan."""
    feed = read_table(spark, data_dir, "player_weeks").select("player_id", "season", "week", "published_at")
    recent = feed.where(
        (F.col("published_at") > F.lit(since).cast(T.TimestampType())) & F.col("season").isNotNull() & F.col("week").isNotNull()
    )
    return recent.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("player_id").cast(T.LongType()).alias("players"),
        F.max("published_at").alias("last_published_at"),
    )


# Reference SQL (DuckDB) over the landed tables.


def quality_checks_sql(source: str, total: str) -> str:
    return f"""
WITH src AS (SELECT player_id, season, week, {total} AS total FROM ({source}) s),
agg AS (
  SELECT count(*) AS n,
         (SELECT count(*) FROM (SELECT 1 FROM src GROUP BY player_id, season, week HAVING count(*) > 1) d) AS dup,
         coalesce(sum((player_id IS NULL)::INT + (season IS NULL)::INT + (week IS NULL)::INT), 0) AS nulls,
         count(*) FILTER (WHERE season IS NULL OR season < 2018) AS bad_season,
         count(*) FILTER (WHERE week IS NULL OR week < 1 OR week > 22) AS bad_week,
         count(*) FILTER (WHERE total IS NULL OR total < 0) AS bad_total
  FROM src
)
SELECT "check", CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM (
  SELECT 1 AS o, 'not_empty' AS "check", CASE WHEN n = 0 THEN 1 ELSE 0 END AS v FROM agg
  UNION ALL SELECT 2, 'unique_keys', dup FROM agg
  UNION ALL SELECT 3, 'not_null_keys', nulls FROM agg
  UNION ALL SELECT 4, 'season_min', bad_season FROM agg
  UNION ALL SELECT 5, 'week_range', bad_week FROM agg
  UNION ALL SELECT 6, 'total_yards_non_negative', bad_total FROM agg
) r ORDER BY o
"""


VALIDATE_GOLD_SQL = quality_checks_sql(GOLD_SQL, "total_yards")

FEED_QUALITY_REPORT_SQL = quality_checks_sql(
    "SELECT * FROM player_weeks",
    "CASE WHEN isnan(passing_yards) OR isnan(rushing_yards) THEN NULL ELSE passing_yards + rushing_yards END",
)

QUARANTINE_FEED_ROWS_SQL = """
SELECT player_id, season, week, published_at, list_sort(list_filter([
  CASE WHEN coalesce(passing_yards <> floor(passing_yards) AND NOT isnan(passing_yards), false)
         OR coalesce(rushing_yards <> floor(rushing_yards) AND NOT isnan(rushing_yards), false)
         OR coalesce(receiving_yards <> floor(receiving_yards) AND NOT isnan(receiving_yards), false)
       THEN 'fractional_yards' END,
  CASE WHEN coalesce(isnan(passing_yards), false) OR coalesce(isnan(passing_tds), false)
         OR coalesce(isnan(interceptions), false) OR coalesce(isnan(sacks), false)
         OR coalesce(isnan(rushing_yards), false) OR coalesce(isnan(rushing_tds), false)
         OR coalesce(isnan(fumbles_lost), false) OR coalesce(isnan(receiving_yards), false)
         OR coalesce(isnan(receiving_tds), false)
       THEN 'nan_measure' END,
  CASE WHEN season IS NULL THEN 'null_season' END,
  CASE WHEN week IS NULL THEN 'null_week' END,
  CASE WHEN season < 2018 THEN 'season_below_min' END,
  CASE WHEN week < 1 OR week > 22 THEN 'week_out_of_range' END
], lambda x: x IS NOT NULL)) AS reasons
FROM player_weeks
"""
QUARANTINE_FEED_ROWS_SQL = f"SELECT * FROM ({QUARANTINE_FEED_ROWS_SQL}) q WHERE len(reasons) > 0"

ACCOUNT_FEED_ROWS_SQL = """
WITH numbered AS (
  SELECT season, season IS NOT NULL AND week IS NOT NULL AS keyed,
         row_number() OVER (PARTITION BY player_id, season, week, published_at) AS copy,
         published_at = max(published_at) OVER (PARTITION BY player_id, season, week) AS latest
  FROM player_weeks
)
SELECT season, CAST(count(*) AS BIGINT) AS feed_rows,
       CAST(count(*) FILTER (WHERE NOT keyed) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE keyed AND copy > 1) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE keyed AND copy = 1 AND NOT latest) AS BIGINT) AS superseded_rows,
       CAST(count(*) FILTER (WHERE keyed AND copy = 1 AND latest) AS BIGINT) AS gold_rows
FROM numbered GROUP BY season
"""

PLAYER_WEEK_HISTORY_SQL = """
SELECT *, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY player_id, season, week ORDER BY published_at) AS valid_to,
       lead(published_at) OVER (PARTITION BY player_id, season, week ORDER BY published_at) IS NULL AS is_current
FROM (SELECT * FROM player_weeks
      QUALIFY row_number() OVER (PARTITION BY player_id, season, week, published_at) = 1) v
"""

CHANGED_WEEKS_SINCE_SQL = """
SELECT season, week, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT player_id) AS BIGINT) AS players,
       max(published_at) AS last_published_at
FROM player_weeks
WHERE published_at > TIMESTAMPTZ '2024-09-01 00:00:00+00' AND season IS NOT NULL AND week IS NOT NULL
GROUP BY season, week
"""

PLAYER_DIRECTORY_SQL = """
WITH latest AS (
  SELECT player_id, player_name, player_display_name, position, recent_team FROM player_weeks
  QUALIFY row_number() OVER (PARTITION BY player_id
                             ORDER BY published_at DESC, season DESC NULLS LAST, week DESC NULLS LAST) = 1
), span AS (
  SELECT player_id, min(season) AS first_season, max(season) AS last_season,
         CAST(count(DISTINCT (season, week)) FILTER (WHERE season IS NOT NULL AND week IS NOT NULL) AS BIGINT) AS player_weeks
  FROM player_weeks GROUP BY player_id
)
SELECT l.player_id, l.player_name, l.player_display_name, l.position, l.recent_team,
       s.first_season, s.last_season, s.player_weeks
FROM latest l JOIN span s USING (player_id)
"""

_AUDITED_COLUMNS = [
    "attempts", "carries", "completions", "fumbles_lost", "games", "interceptions", "opponent_team",
    "passing_tds", "passing_yards", "player_display_name", "player_name", "position", "receiving_tds",
    "receiving_yards", "receptions", "recent_team", "rushing_tds", "rushing_yards", "sacks", "targets",
]

CORRECTION_AUDIT_SQL = f"""
SELECT player_id, season, week, previous_published_at, published_at,
       list_sort(list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM p_{c} THEN '{c}' END" for c in _AUDITED_COLUMNS)}],
                   lambda x: x IS NOT NULL)) AS changed_columns
FROM (
  SELECT player_id, season, week, published_at,
         lag(published_at) OVER w AS previous_published_at,
         {", ".join(f"{c}, lag({c}) OVER w AS p_{c}" for c in _AUDITED_COLUMNS)}
  FROM (SELECT * FROM player_weeks
        QUALIFY row_number() OVER (PARTITION BY player_id, season, week, published_at) = 1) v
  WINDOW w AS (PARTITION BY player_id, season, week ORDER BY published_at)
) x WHERE previous_published_at IS NOT NULL
"""
