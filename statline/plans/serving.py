"""Queries behind the dashboard and the static report.

A dashboard reads the published gold table: :func:`player_gold`, or any function
of :mod:`statline.operators.serving` over it. The queries over landed tables
build gold from the weekly feed in the same plan, so a season or player filter
reaches the scan of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline import spec
from statline.operators import serving
from statline.operators.filters import sort_timeline
from statline.plans import layers
from statline.plans.layers import GOLD_SQL, GOLD_TABLE, feed_gold
from statline.session import new_work_root
from statline.sources import storage
from statline.sources.tables import read_table, scan_table


def player_gold(spark: SparkSession, player_id: str, table: str = GOLD_TABLE) -> DataFrame:
    """A player's rows of the published gold table, in game order.

    The files of a season each hold their own range of players, so the filter,
    which reaches the scan, leaves the data of all others unread.
    """
    mine = scan_table(spark, table).where(F.col("player_id") == F.lit(player_id))
    return sort_timeline(mine.select(*spec.GOLD_COLUMNS))


def load_player_gold(
    spark: SparkSession, data_dir: str, player_id: str = spec.FEATURED_PLAYER_ID, root: str | None = None
) -> DataFrame:
    """Publish gold from the weekly feed, then load one player's rows of all
    seasons from the published table."""
    layers.build_gold(spark, data_dir, root)
    return player_gold(spark, player_id)


def player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's seasons in gold, marking the latest."""
    return serving.player_seasons(feed_gold(spark, data_dir))


def latest_season_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows of each player's latest season."""
    return serving.latest_season_rows(feed_gold(spark, data_dir))


def last_game_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold row of each player-season's highest week."""
    return serving.last_game(feed_gold(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-game totals and rolling means per player-season."""
    return serving.kpi_summary(feed_gold(spark, data_dir))


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPI summary as dashboard label text."""
    return serving.kpi_labels(serving.kpi_summary(feed_gold(spark, data_dir)))


def trend_series(spark: SparkSession, data_dir: str, with_rolling: bool = True) -> DataFrame:
    """Four weekly metrics per player-season in long form."""
    return serving.trend_series(feed_gold(spark, data_dir), with_rolling=with_rolling)


def weekly_detail(
    spark: SparkSession, data_dir: str, player_id: str = spec.FEATURED_PLAYER_ID, season: int | None = None
) -> DataFrame:
    """One player's chosen season (default: the latest) in week order."""
    return serving.weekly_detail(feed_gold(spark, data_dir), player_id, season)


def week_breakdown(spark: SparkSession, data_dir: str, season: int = 2024, week: int = 10) -> DataFrame:
    """All players' gold rows for one season and week."""
    return serving.week_breakdown(feed_gold(spark, data_dir), season, week)


def report_dataset(spark: SparkSession, data_dir: str, as_of=None, root: str | None = None) -> DataFrame:
    """Data behind the static report for every player: latest season's
    last-game KPIs and weekly records, as of the feed's latest publication
    unless ``as_of`` is given. Also written as JSON records (NULL fields
    kept) for the page to embed."""
    if as_of is None:
        as_of = read_table(spark, data_dir, "player_weeks").agg(F.max("published_at")).first()[0]
    data = serving.report_dataset(feed_gold(spark, data_dir), as_of)
    root = root or new_work_root(spark, "report")
    storage.write_snapshot(data, f"{root}/report")  # gold is built once for the page and the caller
    data = spark.read.schema(data.schema).parquet(f"{root}/report")
    data.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{root}/report_json")
    return data


# Reference SQL (DuckDB) over the landed tables.

LOAD_PLAYER_GOLD_FEATURED_SQL = f"""
SELECT * FROM ({GOLD_SQL}) g WHERE player_id = '{spec.FEATURED_PLAYER_ID}' ORDER BY season, week
"""

PLAYER_SEASONS_SQL = f"""
SELECT player_id, season, season = max(season) OVER (PARTITION BY player_id) AS is_latest
FROM (SELECT DISTINCT player_id, season FROM ({GOLD_SQL}) g) s
"""

LATEST_SEASON_ROWS_SQL = f"""
SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(season) OVER (PARTITION BY player_id) AS latest FROM ({GOLD_SQL}) g
) x WHERE season = latest
"""

LAST_GAME_PER_SEASON_SQL = f"""
SELECT * FROM ({GOLD_SQL}) g
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY week DESC) = 1
"""

KPI_SUMMARY_SQL = f"""
SELECT player_id, season, week AS last_week, total_yards AS last_total_yards,
       total_tds AS last_total_tds, turnovers AS last_turnovers,
       rolling3_total_yards AS avg3_total_yards, rolling3_total_tds AS avg3_total_tds,
       rolling3_turnovers AS avg3_turnovers
FROM ({LAST_GAME_PER_SEASON_SQL}) last
"""

KPI_LABELS_SQL = f"""
SELECT player_id, season,
       CAST(last_total_yards AS VARCHAR) AS total_yards_label,
       CAST(last_total_tds AS VARCHAR) AS total_tds_label,
       CAST(last_turnovers AS VARCHAR) AS turnovers_label,
       CASE WHEN avg3_total_yards IS NULL THEN '—' ELSE printf('%.1f', avg3_total_yards) END AS avg3_yards_label,
       CASE WHEN avg3_total_tds IS NULL THEN '—' ELSE printf('%.2f', avg3_total_tds) END AS avg3_tds_label
FROM ({KPI_SUMMARY_SQL}) k
"""

TREND_SERIES_SQL = f"""
SELECT player_id, season, week, 'total_yards' AS metric, CAST(total_yards AS DOUBLE) AS value, rolling3_total_yards AS rolling FROM ({GOLD_SQL}) g
UNION ALL
SELECT player_id, season, week, 'passing_yards', CAST(passing_yards AS DOUBLE), CAST(NULL AS DOUBLE) FROM ({GOLD_SQL}) g
UNION ALL
SELECT player_id, season, week, 'total_tds', CAST(total_tds AS DOUBLE), rolling3_total_tds FROM ({GOLD_SQL}) g
UNION ALL
SELECT player_id, season, week, 'rushing_yards', CAST(rushing_yards AS DOUBLE), CAST(NULL AS DOUBLE) FROM ({GOLD_SQL}) g
"""

WEEKLY_DETAIL_FEATURED_SQL = f"""
SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(season) OVER () AS latest FROM ({GOLD_SQL}) g WHERE player_id = '{spec.FEATURED_PLAYER_ID}'
) x WHERE season = latest ORDER BY week
"""

WEEK_BREAKDOWN_2024_W10_SQL = f"""
SELECT * FROM ({GOLD_SQL}) g WHERE season = 2024 AND week = 10
"""
