"""Bronze, silver and gold: the medallion layers of the weekly player feed.

``bronze_frame``, ``silver_frame`` and ``gold_frame`` are pure plan builders.
The query functions below (each taking ``spark`` and the folder holding the
landed tables) run them end to end and write the layer they name.

Plan shape: silver's deduplication is an aggregation by (player, season,
week), combined map-side; gold's rolling means are one ``Window`` node for all
three columns partitioned by (player, season). A filter on ``season`` applied
to gold passes through both and reaches the Parquet scan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.operators.filters import drop_null_keys, filter_player, filter_season
from statline.operators.normalize import (
    gold_base,
    normalize_weekly,
    resolve_column,
    select_existing,
)
from statline.operators.versions import latest_version
from statline.operators.windows import rolling_mean
from statline.session import new_work_root, shared_dir
from statline.sources import storage
from statline.sources.tables import parse_season_list, read_table, scan_weekly_feed

log = logging.getLogger(__name__)

SILVER_TABLE = "silver.player_weeks"
GOLD_TABLE = "gold.player_weekly"


def bronze_frame(
    feed: DataFrame,
    seasons: str | Iterable[int] | None = None,
    players: Sequence[str] | None = None,
) -> DataFrame:
    """The weekly feed rows to land: chosen seasons and players (exact name
    match; NULL never matches), non-NULL season and week, bronze's columns,
    values untouched. Fails when the feed has no player-name column."""
    name = resolve_column(feed, spec.NAME_CANDIDATES, required=True)
    df = filter_season(feed, parse_season_list(seasons))
    df = drop_null_keys(filter_player(df, players, name))
    return select_existing(df, [name] + spec.BRONZE_COLUMNS)


def silver_columns(df: DataFrame) -> list[str]:
    """Silver's columns for a frame, with its own name column in front."""
    name = resolve_column(df, spec.NAME_CANDIDATES)
    cols = [c for c in spec.SILVER_COLUMNS if c not in spec.NAME_CANDIDATES]
    return ([name] if name else []) + cols


SOURCE_FEED = "feed"
SOURCE_LANDED = "landed"

# Lineage silver keeps so that later versions can be merged in: the
# publication time, the source (landed records beat feed rows published at
# the same instant) and, for landed records, file name and line.
LINEAGE_COLUMNS = ["published_at", "source", "file_name", "line_no"]


def silver_lineage_schema(name_column: str = "player_display_name") -> T.StructType:
    """Schema of silver rows with their lineage columns."""
    longs = {c for c in spec.SILVER_COLUMNS if c not in ("player_display_name", "player_id", "team", "opponent_team")}
    fields = []
    for c in [name_column] + [c for c in spec.SILVER_COLUMNS if c not in spec.NAME_CANDIDATES]:
        fields.append(T.StructField(c, T.LongType() if c in longs else T.StringType()))
    fields += [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    return T.StructType(fields)


def typed_feed_versions(bronze: DataFrame) -> DataFrame:
    """Bronze feed rows normalised to silver's columns plus lineage; every
    version kept. Bronze holds no NULL season or week."""
    typed = normalize_weekly(bronze, keys_checked=True)
    if "carries" not in typed.columns:
        # carries passes through untouched, so an absent one is NULL, not 0.
        typed = typed.withColumn("carries", F.lit(None).cast(T.LongType()))
    cols = silver_columns(typed)
    return typed.select(
        *cols,
        (F.col("published_at") if "published_at" in typed.columns else F.lit(None)).cast(T.TimestampType()).alias("published_at"),
        F.lit(SOURCE_FEED).alias("source"),
        F.lit(None).cast(T.StringType()).alias("file_name"),
        F.lit(None).cast(T.LongType()).alias("line_no"),
    )


def keep_latest_versions(versions: DataFrame) -> DataFrame:
    """One row per (player, season, week): latest publication, then landed
    over feed, then greater file name and line. An aggregation, combined
    map-side, so it is also the incremental merge of new versions into
    existing silver: the winner over old winners and new rows is the winner
    over everything."""
    landed_first = (F.col("source") == F.lit(SOURCE_LANDED)).alias("landed")
    return latest_version(versions, spec.KEYS, ["published_at", landed_first, "file_name", "line_no"])


def silver_versions(bronze: DataFrame) -> DataFrame:
    """Silver rows with lineage: normalised, coerced, totals derived, then the
    latest version of each (player, season, week)."""
    return keep_latest_versions(typed_feed_versions(bronze))


def silver_frame(bronze: DataFrame) -> DataFrame:
    """Silver: one typed row per (player, season, week) with derived totals."""
    versions = silver_versions(bronze)
    return versions.select(*silver_columns(versions))


def gold_frame(silver: DataFrame) -> DataFrame:
    """Gold: defaults filled, team and opponent renamed, plus three-game
    rolling means within each player-season."""
    return rolling_mean(gold_base(silver))


def feed_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold computed from the landed weekly feed, all seasons and players."""
    return gold_frame(silver_frame(bronze_frame(read_table(spark, data_dir, "player_weeks"))))


def feed_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver computed from the landed weekly feed, all seasons and players."""
    return silver_frame(bronze_frame(read_table(spark, data_dir, "player_weeks")))


def report_partitions(bronze: DataFrame) -> None:
    """Log the rows in each season and week of stored bronze, one line for each
    partition. Parquet footers answer the counts; no data is read."""
    counts = bronze.groupBy("season", "week").agg(F.count(F.lit(1)).alias("rows"))
    for row in counts.orderBy("season", "week").collect():
        log.info("bronze season %s week %s: %s rows", *row)


def bronze_schema(feed: DataFrame) -> T.StructType:
    """Schema of the bronze frame of ``feed``."""
    return bronze_frame(feed).schema


# ---------------------------------------------------------------------------
# Queries over the landed tables
# ---------------------------------------------------------------------------

DEFAULT_SEASONS = (2024,)


def ingest_bronze(
    spark: SparkSession,
    data_dir: str,
    seasons: str | Iterable[int] | None = DEFAULT_SEASONS,
    players: Sequence[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Land the weekly feed for chosen seasons and players as bronze Parquet
    partitioned by season and week, log each partition's rows, and return the
    rows read back."""
    root = root or new_work_root(spark, "ingest_bronze")
    bronze = bronze_frame(scan_weekly_feed(spark, data_dir, seasons), players=players)
    path = f"{root}/bronze"
    storage.write_partitioned(bronze, path, ["season", "week"], sort_by=spec.FILE_ORDER)
    back = storage.read_parquet_or_none(spark, path, bronze.schema)
    if back is None:
        return spark.createDataFrame([], bronze.schema)
    report_partitions(back)
    return back


def bronze_partition_counts(
    spark: SparkSession,
    data_dir: str,
    seasons: str | Iterable[int] | None = DEFAULT_SEASONS,
    players: Sequence[str] | None = None,
) -> DataFrame:
    """Rows the bronze ingest writes into each (season, week) partition."""
    bronze = bronze_frame(read_table(spark, data_dir, "player_weeks"), seasons, players)
    return bronze.groupBy("season", "week").agg(F.count(F.lit(1)).alias("rows"))


def build_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean the whole bronze into silver, write the snapshot partitioned by
    season, publish ``silver.player_weeks`` and return its rows."""
    root = root or new_work_root(spark, "build_silver")
    silver = feed_silver(spark, data_dir)
    path = f"{root}/silver"
    storage.write_snapshot(silver, path, ["season"], sort_by=spec.FILE_ORDER)
    storage.register_table(spark, SILVER_TABLE, path, f"{root}/catalog", silver.schema, ["season"])
    return storage.read_partitioned(spark, path, silver.schema)


def build_gold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build gold from the feed, store it partitioned by season, publish
    ``gold.player_weekly``, export it as CSV and return its rows.

    Nothing is checked here. So a build without a ``root``, into a scratch
    folder, never takes the place of a table that lies anywhere else.
    """
    scratch = root is None
    root = root or new_work_root(spark, "build_gold")
    path = f"{root}/gold"
    storage.write_snapshot(feed_gold(spark, data_dir), path, ["season"], sort_by=spec.FILE_ORDER, ranges=True)
    if not scratch or storage.table_lies_in(spark, GOLD_TABLE, shared_dir(spark)):
        storage.register_table(spark, GOLD_TABLE, path, f"{root}/catalog", spec.GOLD_SCHEMA, ["season"])
    back = storage.read_partitioned(spark, path, spec.GOLD_SCHEMA)
    storage.export_csv(back, f"{root}/gold_csv")
    return back


def gold_csv_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export gold as CSV with a header and read it back with gold's declared
    schema; every value survives."""
    root = root or new_work_root(spark, "gold_csv")
    storage.export_csv(feed_gold(spark, data_dir), f"{root}/gold_csv")
    return storage.read_csv(spark, f"{root}/gold_csv", spec.GOLD_SCHEMA)


def dedupe_player_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest published version of each player-week in the raw feed;
    NULL season or week form keys of their own."""
    feed = read_table(spark, data_dir, "player_weeks")
    return latest_version(feed, spec.KEYS, ["published_at"])


def completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion percentage (NULL at zero attempts) and carries per
    player-week of silver."""
    silver = feed_silver(spark, data_dir)
    return silver.select(
        *spec.KEYS,
        "completions",
        "attempts",
        F.when(F.col("attempts") != 0, F.col("completions").cast(T.DoubleType()) * 100.0 / F.col("attempts")).alias(
            "completion_pct"
        ),
        "carries",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the landed tables, used to test the queries
# ---------------------------------------------------------------------------


def _trunc_sql(c: str) -> str:
    return f"coalesce(CAST(trunc(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS BIGINT), 0) AS {c}"


TYPED_FEED_SQL = f"""
SELECT player_display_name, player_id, season, week, team, opponent_team, games, attempts,
       completions, passing_yards, passing_tds, interceptions, carries, rushing_yards,
       rushing_tds, fumbles_lost, sacks,
       passing_yards + rushing_yards AS total_yards,
       passing_tds + rushing_tds AS total_tds,
       interceptions + fumbles_lost AS turnovers,
       published_at
FROM (
  SELECT player_display_name, player_id, season, week, recent_team AS team, opponent_team,
         coalesce(games, 0) AS games, coalesce(attempts, 0) AS attempts,
         coalesce(completions, 0) AS completions,
         {_trunc_sql("passing_yards")}, {_trunc_sql("passing_tds")}, {_trunc_sql("interceptions")},
         carries,
         {_trunc_sql("rushing_yards")}, {_trunc_sql("rushing_tds")}, {_trunc_sql("fumbles_lost")},
         {_trunc_sql("sacks")},
         published_at
  FROM player_weeks
  WHERE season IS NOT NULL AND week IS NOT NULL
) typed
"""

SILVER_SQL = f"""
SELECT * EXCLUDE (published_at) FROM ({TYPED_FEED_SQL}) t
QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY published_at DESC) = 1
"""

def gold_sql(silver_sql: str) -> str:
    """Gold over any silver-shaped SQL."""
    return f"""
SELECT *,
  avg(total_yards) OVER w AS rolling3_total_yards,
  avg(total_tds) OVER w AS rolling3_total_tds,
  avg(turnovers) OVER w AS rolling3_turnovers
FROM (
  SELECT player_id, season, week, coalesce(team, '') AS team, coalesce(opponent_team, '') AS opp,
         passing_yards, rushing_yards, passing_tds, rushing_tds, interceptions, fumbles_lost,
         total_yards, total_tds, turnovers
  FROM ({silver_sql}) silver
) base
WINDOW w AS (PARTITION BY player_id, season ORDER BY week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


GOLD_SQL = gold_sql(SILVER_SQL)

GOLD_2024_SQL = f"SELECT * FROM ({GOLD_SQL}) g WHERE season = 2024"

BRONZE_2024_SQL = """
SELECT player_display_name, player_id, season, week, recent_team, opponent_team, games, attempts,
       completions, passing_yards, passing_tds, interceptions, carries, rushing_yards, rushing_tds,
       fumbles_lost, sacks, published_at
FROM player_weeks
WHERE season IN (2024) AND season IS NOT NULL AND week IS NOT NULL
"""

BRONZE_2024_PARTITION_COUNTS_SQL = f"""
SELECT season, week, CAST(count(*) AS BIGINT) AS rows FROM ({BRONZE_2024_SQL}) b GROUP BY season, week
"""

LATEST_PLAYER_WEEKS_SQL = """
SELECT * FROM player_weeks
QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY published_at DESC) = 1
"""

COMPLETION_RATES_SQL = f"""
SELECT player_id, season, week, completions, attempts,
       CASE WHEN attempts <> 0 THEN CAST(completions AS DOUBLE) * 100.0 / attempts END AS completion_pct,
       carries
FROM ({SILVER_SQL}) silver
"""
