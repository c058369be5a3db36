"""Queries over the play-by-play feed, the largest table.

Plays are delivered more than once as exact copies, so every measure is
computed over distinct ``(game_id, play_id)``. Distinct plays come from an
aggregation combined map-side, then a second aggregation, also combined
map-side, produces the report. A passer who throws a third of all passes thus
costs one partial row per map task rather than one overloaded reducer.
Only the columns each query names are read from Parquet; ``play_desc`` never
is.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.functions.numeric import sum_or_zero
from statline.operators.filters import drop_null_keys, filter_passer
from statline.operators.versions import distinct_plays
from statline.plans.layers import SILVER_SQL, feed_silver
from statline.session import new_work_root
from statline.sources import storage
from statline.sources.tables import read_table, scan_plays


def passer_plays(plays: DataFrame, passers: Sequence[str] | None = None) -> DataFrame:
    """Distinct plays of the chosen passers (exact text; all non-NULL passers
    when ``None``) with known season and week."""
    cols = spec.PLAY_KEY + ["passer", "season", "week"] + spec.PASSER_MEASURES
    return distinct_plays(filter_passer(drop_null_keys(plays.select(*cols)), passers))


def weekly_rollup(plays: DataFrame, keys: Sequence[str] = ("passer", "season", "week")) -> DataFrame:
    """Sums of the passer measures per key, skipping NULL and NaN; a group
    without any value gives 0.0."""
    return plays.groupBy(*keys).agg(*[sum_or_zero(F.col(c)).alias(c) for c in spec.PASSER_MEASURES])


def passer_weekly_rollup(
    spark: SparkSession,
    data_dir: str,
    passers: Sequence[str] | None = None,
    seasons: str | Iterable[int] | None = None,
    root: str | None = None,
) -> DataFrame:
    """Per passer, season and week: passing and rushing yards and touchdowns
    on the passer's plays, of all seasons or chosen ones, exported as CSV
    ordered by passer, season, week. Returns the exported rows."""
    rollup = weekly_rollup(passer_plays(scan_plays(spark, data_dir, seasons), passers))
    path = f"{root or new_work_root(spark, 'passer_rollup')}/passer_weekly_csv"
    storage.export_csv(rollup.orderBy("passer", "season", "week"), path)
    return storage.read_csv(spark, path, rollup.schema)


def passer_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals per passer over the whole play feed, with the number of
    weeks in which the passer has a play."""
    plays = passer_plays(read_table(spark, data_dir, "play_feed"))
    return plays.groupBy("passer", "season").agg(
        F.countDistinct("week").cast(T.LongType()).alias("weeks"),
        *[sum_or_zero(F.col(c)).alias(c) for c in spec.PASSER_MEASURES],
    )


def game_team_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and offence: play counts, yards and touchdowns."""
    plays = read_table(spark, data_dir, "play_feed").select(
        *spec.PLAY_KEY,
        "posteam",
        "season",
        "week",
        "play_type",
        "passing_yards",
        "rushing_yards",
        "pass_touchdown",
        "rush_touchdown",
        "interception",
    )
    box = distinct_plays(plays).groupBy("game_id", "posteam").agg(
        F.max("season").alias("season"),
        F.max("week").alias("week"),
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("play_type") == "pass").alias("pass_plays"),
        F.count_if(F.col("play_type") == "run").alias("run_plays"),
        sum_or_zero(F.col("passing_yards")).alias("passing_yards"),
        sum_or_zero(F.col("rushing_yards")).alias("rushing_yards"),
        sum_or_zero(F.col("pass_touchdown")).alias("pass_touchdowns"),
        sum_or_zero(F.col("rush_touchdown")).alias("rush_touchdowns"),
        sum_or_zero(F.col("interception")).alias("interceptions"),
    )
    # season and week are the game's, known from any of its plays
    game = Window.partitionBy("game_id")
    return box.withColumns({c: F.max(c).over(game) for c in ("season", "week")}).where(F.col("posteam").isNotNull())


def passer_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviated passer names linked to two or more passer ids.

    Rows are first reduced to (passer, id) pairs with counts, combined
    map-side; only the distinct ids of one name are collected, which the
    number of players bounds.
    """
    plays = read_table(spark, data_dir, "play_feed").select("passer", "passer_player_id")
    pairs = plays.where(F.col("passer").isNotNull() & F.col("passer_player_id").isNotNull()).groupBy(
        "passer", "passer_player_id"
    ).agg(F.count(F.lit(1)).alias("n"))
    names = pairs.groupBy("passer").agg(
        F.array_sort(F.collect_list("passer_player_id")).alias("player_ids"), F.sum("n").alias("plays")
    )
    return names.where(F.size("player_ids") > 1)


def duplicate_play_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and week, plays delivered more than once and their surplus
    rows."""
    plays = read_table(spark, data_dir, "play_feed").select(*spec.PLAY_KEY, "season", "week")
    per_play = plays.groupBy(*spec.PLAY_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.max("season").alias("season"), F.max("week").alias("week")
    )
    return (
        per_play.where(F.col("n") > 1)
        .groupBy("season", "week")
        .agg(F.count(F.lit(1)).alias("repeated_plays"), F.sum(F.col("n") - 1).alias("extra_rows"))
    )


MICROS_PER_DAY = 86_400_000_000


def late_arrival_report(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per season and week, plays that reached the feed more than ``days``
    after the start of game day (UTC), at each play's earliest arrival.
    Computed on epoch microseconds, so the session time zone plays no part."""
    plays = read_table(spark, data_dir, "play_feed").select(*spec.PLAY_KEY, "season", "week", "game_date", "ingested_at")
    per_play = plays.groupBy(*spec.PLAY_KEY).agg(
        F.max("season").alias("season"),
        F.max("week").alias("week"),
        F.min("game_date").alias("game_date"),
        F.min("ingested_at").alias("ingested_at"),
    )
    lateness = F.unix_micros("ingested_at") - F.unix_date("game_date").cast(T.LongType()) * F.lit(MICROS_PER_DAY)
    return (
        per_play.select("season", "week", lateness.alias("late_us"))
        .groupBy("season", "week")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("late_us") > F.lit(days * MICROS_PER_DAY)).alias("late_plays"),
            F.floor(F.max("late_us") / F.lit(MICROS_PER_DAY)).cast(T.LongType()).alias("max_lateness_days"),
        )
    )


def approx_distinct_passers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct passer ids per season and week (HyperLogLog++,
    merged map-side; repeats change nothing)."""
    plays = read_table(spark, data_dir, "play_feed").select("passer_player_id", "season", "week")
    return (
        plays.where(F.col("passer_player_id").isNotNull() & F.col("season").isNotNull() & F.col("week").isNotNull())
        .groupBy("season", "week")
        .agg(F.approx_count_distinct("passer_player_id", rsd).cast(T.DoubleType()).alias("passers_estimate"))
    )


def reconcile_plays_to_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed-pass yards in the play feed against silver's passing yards,
    per player and week, over keys present on either side. Both sides are
    aggregated by the join key first, so the full outer join reuses their
    partitioning."""
    plays = read_table(spark, data_dir, "play_feed").select(*spec.PLAY_KEY, "passer_player_id", "season", "week", "passing_yards")
    once = distinct_plays(
        plays.where(F.col("passer_player_id").isNotNull() & F.col("season").isNotNull() & F.col("week").isNotNull())
    )
    play_side = once.groupBy(F.col("passer_player_id").alias("player_id"), "season", "week").agg(
        sum_or_zero(F.col("passing_yards")).alias("play_passing_yards")
    )
    silver_side = feed_silver(spark, data_dir).select(*spec.KEYS, F.col("passing_yards").alias("silver_passing_yards"))
    joined = play_side.join(silver_side, spec.KEYS, "full_outer")
    return joined.select(
        *spec.KEYS,
        "play_passing_yards",
        "silver_passing_yards",
        (F.col("silver_passing_yards").cast(T.DoubleType()) - F.col("play_passing_yards")).alias("difference"),
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each layer of a full run, and plays with a passer.

    Bronze keeps feed rows with a season and a week; silver and gold hold one
    row per distinct (player, season, week) of bronze. All three follow from
    one aggregation of the feed by key, combined map-side.
    """
    feed = read_table(spark, data_dir, "player_weeks").select(*spec.KEYS)
    landed = F.col("season").isNotNull() & F.col("week").isNotNull()
    per_key = feed.groupBy(*spec.KEYS).agg(F.count(F.lit(1)).alias("n"))
    counts = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("feed"),
        F.coalesce(F.sum(F.when(landed, F.col("n"))), F.lit(0)).alias("bronze"),
        F.count_if(landed).alias("silver"),
    )
    passer = read_table(spark, data_dir, "play_feed").where(F.col("passer").isNotNull()).agg(
        F.count(F.lit(1)).alias("passer_plays")
    )

    def layer_rows(df: DataFrame, names: list[tuple[str, str]]) -> DataFrame:
        return df.select(
            F.inline(F.array(*[F.struct(F.lit(n).alias("layer"), F.col(c).cast(T.LongType()).alias("rows")) for n, c in names]))
        )

    layers = [("feed", "feed"), ("bronze", "bronze"), ("silver", "silver"), ("gold", "silver")]
    return layer_rows(counts, layers).unionByName(layer_rows(passer, [("passer_plays", "passer_plays")]))


# Reference SQL (DuckDB) over the landed tables.

_DISTINCT_PASSER_PLAYS_SQL = """
SELECT passer, season, week, passing_yards, pass_touchdown, rushing_yards, rush_touchdown FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, play_id) AS rn FROM play_feed
  WHERE passer IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL
) p WHERE rn = 1
"""


def _nan_sum_sql(c: str) -> str:
    return f"coalesce(sum(CASE WHEN isnan({c}) THEN NULL ELSE {c} END), 0.0)"


PASSER_WEEKLY_ROLLUP_SQL = f"""
SELECT passer, season, week,
       {_nan_sum_sql("passing_yards")} AS passing_yards, {_nan_sum_sql("pass_touchdown")} AS pass_touchdown,
       {_nan_sum_sql("rushing_yards")} AS rushing_yards, {_nan_sum_sql("rush_touchdown")} AS rush_touchdown
FROM ({_DISTINCT_PASSER_PLAYS_SQL}) p GROUP BY passer, season, week
"""

PASSER_SEASON_ROLLUP_SQL = f"""
SELECT passer, season, CAST(count(DISTINCT week) AS BIGINT) AS weeks,
       {_nan_sum_sql("passing_yards")} AS passing_yards, {_nan_sum_sql("pass_touchdown")} AS pass_touchdown,
       {_nan_sum_sql("rushing_yards")} AS rushing_yards, {_nan_sum_sql("rush_touchdown")} AS rush_touchdown
FROM ({_DISTINCT_PASSER_PLAYS_SQL}) p GROUP BY passer, season
"""

GAME_TEAM_BOX_SQL = f"""
SELECT game_id, posteam, any_value(game_season) AS season, any_value(game_week) AS week,
       CAST(count(*) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE play_type = 'pass') AS BIGINT) AS pass_plays,
       CAST(count(*) FILTER (WHERE play_type = 'run') AS BIGINT) AS run_plays,
       {_nan_sum_sql("passing_yards")} AS passing_yards, {_nan_sum_sql("rushing_yards")} AS rushing_yards,
       {_nan_sum_sql("pass_touchdown")} AS pass_touchdowns, {_nan_sum_sql("rush_touchdown")} AS rush_touchdowns,
       {_nan_sum_sql("interception")} AS interceptions
FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, play_id) AS rn, max(season) OVER (PARTITION BY game_id) AS game_season,
         max(week) OVER (PARTITION BY game_id) AS game_week
  FROM play_feed
) p WHERE rn = 1 AND posteam IS NOT NULL
GROUP BY game_id, posteam
"""

PASSER_NAME_COLLISIONS_SQL = """
SELECT passer, list_sort(list(DISTINCT passer_player_id)) AS player_ids, CAST(count(*) AS BIGINT) AS plays
FROM play_feed WHERE passer IS NOT NULL AND passer_player_id IS NOT NULL
GROUP BY passer HAVING count(DISTINCT passer_player_id) > 1
"""

DUPLICATE_PLAY_REPORT_SQL = """
SELECT season, week, CAST(count(*) AS BIGINT) AS repeated_plays, CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM (SELECT game_id, play_id, max(season) AS season, max(week) AS week, count(*) AS n
      FROM play_feed GROUP BY game_id, play_id) p
WHERE n > 1 GROUP BY season, week
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT season, week, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE late_us > 7 * 86400000000) AS BIGINT) AS late_plays,
       CAST(floor(max(late_us) / 86400000000) AS BIGINT) AS max_lateness_days
FROM (
  SELECT max(season) AS season, max(week) AS week,
         epoch_us(min(ingested_at)) - CAST(date_diff('day', DATE '1970-01-01', min(game_date)) AS BIGINT) * 86400000000 AS late_us
  FROM play_feed GROUP BY game_id, play_id
) p GROUP BY season, week
"""

RECONCILE_PLAYS_TO_WEEKS_SQL = f"""
WITH plays AS (
  SELECT passer_player_id AS player_id, season, week,
         {_nan_sum_sql("passing_yards")} AS play_passing_yards
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, play_id) AS rn FROM play_feed
        WHERE passer_player_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL) p
  WHERE rn = 1 GROUP BY passer_player_id, season, week
), silver AS (SELECT player_id, season, week, passing_yards AS silver_passing_yards FROM ({SILVER_SQL}) s)
SELECT coalesce(p.player_id, s.player_id) AS player_id, coalesce(p.season, s.season) AS season,
       coalesce(p.week, s.week) AS week, p.play_passing_yards, s.silver_passing_yards,
       CAST(s.silver_passing_yards AS DOUBLE) - p.play_passing_yards AS difference
FROM plays p FULL OUTER JOIN silver s
  ON p.player_id = s.player_id AND p.season = s.season AND p.week = s.week
"""

LAYER_ROW_COUNTS_SQL = """
SELECT 'feed' AS layer, CAST(count(*) AS BIGINT) AS rows FROM player_weeks
UNION ALL SELECT 'bronze', CAST(count(*) AS BIGINT) FROM player_weeks WHERE season IS NOT NULL AND week IS NOT NULL
UNION ALL SELECT 'silver', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT player_id, season, week FROM player_weeks WHERE season IS NOT NULL AND week IS NOT NULL) s
UNION ALL SELECT 'gold', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT player_id, season, week FROM player_weeks WHERE season IS NOT NULL AND week IS NOT NULL) s
UNION ALL SELECT 'passer_plays', CAST(count(*) AS BIGINT) FROM play_feed WHERE passer IS NOT NULL
"""
