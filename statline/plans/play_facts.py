"""Weekly facts from the play feed: players' statistics where the weekly feed
has none, and a gold table of teams.

A play counts for several players or teams: for its passer and its runner, for
the offence and the defence. Each play is dealt to all of them in one pass, so
the feed is scanned and deduplicated once, and what follows combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.functions.numeric import nan_to_null, truncate_to_long
from statline.operators import quality
from statline.operators.filters import drop_null_keys
from statline.operators.normalize import derive_totals, gold_base
from statline.operators.versions import distinct_plays
from statline.operators.windows import rolling_mean
from statline.plans.layers import SILVER_SQL, feed_silver
from statline.plans.publishing import publish_checked
from statline.session import new_work_root
from statline.sources.tables import read_table

COUNTS = ["completions", "attempts", "carries"]
# Each statistic of a player and the play measure that it sums, by role.
PASSER_SUMS = {
    "passing_yards": "passing_yards", "passing_tds": "pass_touchdown", "interceptions": "interception", "sacks": "sack"
}
RUNNER_SUMS = {"rushing_yards": "rushing_yards", "rushing_tds": "rush_touchdown"}
PLAYER_COLUMNS = [
    *spec.KEYS, "games", "completions", "attempts", "passing_yards", "passing_tds", "interceptions", "sacks", "carries",
    "rushing_yards", "rushing_tds",
]


def _is_one(flag: str) -> Column:
    return F.coalesce(F.col(flag) == 1, F.lit(False))


def player_plays(plays: DataFrame) -> DataFrame:
    """Each play once for its passer and once for its runner, with what it adds
    to that player's statistics; plays without season or week are left out."""
    measures = [*PASSER_SUMS.values(), *RUNNER_SUMS.values(), "complete_pass", "qb_scramble"]
    columns = [*spec.PLAY_KEY, *spec.PERIOD, "posteam", "defteam", "passer_player_id", "rusher_player_id", *measures]
    once = distinct_plays(drop_null_keys(plays.select(*columns)))
    passes = {"completions": _is_one("complete_pass"), "attempts": ~_is_one("sack") & ~_is_one("qb_scramble")}

    def role(player: str, counts: dict[str, Column], sums: dict[str, str]) -> Column:
        added = [counts.get(c, F.lit(False)).cast("long").alias(c) for c in COUNTS]
        for name in [*PASSER_SUMS, *RUNNER_SUMS]:
            value = nan_to_null(F.col(sums[name])) if name in sums else F.lit(None).cast("double")
            added.append(value.alias(name))
        return F.struct(F.col(player).alias("player_id"), *added)

    roles = F.array(
        role("passer_player_id", passes, PASSER_SUMS), role("rusher_player_id", {"carries": F.lit(True)}, RUNNER_SUMS)
    )
    return once.select(*spec.PLAY_KEY, *spec.PERIOD, "posteam", "defteam", F.inline(roles)).where("player_id IS NOT NULL")


def player_week_stats(plays: DataFrame) -> DataFrame:
    """One row per player, season and week with passing and rushing statistics,
    and the teams of the week's last play with the player (``team``, ``opp``)."""
    sums = [*PASSER_SUMS, *RUNNER_SUMS]
    last = F.max(F.struct(*spec.PLAY_KEY, "posteam", "defteam")).alias("last")
    games = player_plays(plays).groupBy(*spec.KEYS, "game_id").agg(*[F.sum(c).alias(c) for c in [*COUNTS, *sums]], last)
    weeks = games.groupBy(*spec.KEYS).agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum(c).alias(c) for c in COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in sums],
        F.max("last").alias("last"),
    )
    return weeks.select(*PLAYER_COLUMNS, F.col("last.posteam").alias("team"), F.col("last.defteam").alias("opp"))


def player_weeks_from_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's weekly passing and rushing statistics, from the plays alone."""
    return player_week_stats(read_table(spark, data_dir, "play_feed")).select(*PLAYER_COLUMNS)


# ---------------------------------------------------------------------------
# Player gold without gaps
# ---------------------------------------------------------------------------

FILLED_TABLE = "gold.player_weekly_filled"


def filled_gold(silver: DataFrame, play_weeks: DataFrame) -> DataFrame:
    """Gold over silver's player-weeks and those that only the plays have;
    ``source`` says which. Rolling means run over both together."""
    missing = play_weeks.join(silver, spec.KEYS, "left_anti")
    measures = ["passing_yards", "rushing_yards", "passing_tds", "rushing_tds", "interceptions"]
    filled = missing.select(
        *spec.KEYS,
        "team",
        F.col("opp").alias("opponent_team"),
        *[truncate_to_long(F.col(c), T.DoubleType()).alias(c) for c in measures],
        F.lit(0).cast("long").alias("fumbles_lost"),  # plays do not say who fumbled
    )
    base = gold_base(silver).withColumn("source", F.lit("feed"))
    both = base.unionByName(gold_base(derive_totals(filled)).withColumn("source", F.lit("plays")))
    return rolling_mean(both).select(*spec.GOLD_COLUMNS, "source")


def fill_gold_from_plays(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gold with the weeks that the weekly feed lacks filled in from the plays,
    published as ``gold.player_weekly_filled`` if the gold checks pass. The rows
    are returned either way."""
    root = root or new_work_root(spark, "filled_gold")
    gold = filled_gold(feed_silver(spark, data_dir), player_week_stats(read_table(spark, data_dir, "play_feed")))
    return publish_checked(gold, FILLED_TABLE, root, spec.KEYS, on_failure="keep")


# ---------------------------------------------------------------------------
# Team gold
# ---------------------------------------------------------------------------

TEAM_TABLE = "gold.team_weekly"
TEAM_KEYS = ["team", *spec.PERIOD]
OFFENCE = ["total_yards", "total_tds", "turnovers"]
DEFENCE = ["allowed_yards", "allowed_tds", "takeaways"]
# A team can lose more yards in a week than it gains, but not this many.
TEAM_BOUNDS = quality.Bounds(min_total_yards=-1000)


def team_gold(plays: DataFrame) -> DataFrame:
    """One row per team, season and week: yards, touchdowns and turnovers of its
    offence, the same of its opponents, and three-game rolling means of all six."""
    totals = {
        "yards": ("passing_yards", "rushing_yards"), "tds": ("pass_touchdown", "rush_touchdown"), "lost": ("interception", "fumble_lost")
    }
    columns = [*spec.PLAY_KEY, *spec.PERIOD, "posteam", "defteam", *[c for pair in totals.values() for c in pair]]
    once = distinct_plays(drop_null_keys(plays.select(*columns)))
    zero = F.lit(0.0)
    value = [F.coalesce(nan_to_null(F.col(a)), zero) + F.coalesce(nan_to_null(F.col(b)), zero) for a, b in totals.values()]

    def side(team: str, names: list[str]) -> Column:
        added = [(value[names.index(c)] if c in names else zero).alias(c) for c in OFFENCE + DEFENCE]
        return F.struct(F.col(team).alias("team"), *added)

    sides = once.select(*spec.PERIOD, F.inline(F.array(side("posteam", OFFENCE), side("defteam", DEFENCE))))
    weeks = sides.where("team IS NOT NULL AND team <> ''").groupBy(*TEAM_KEYS).agg(*[F.sum(c).alias(c) for c in OFFENCE + DEFENCE])
    return rolling_mean(weeks, OFFENCE + DEFENCE, entity=["team"])


def build_team_gold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the teams' weekly gold and publish it as ``gold.team_weekly`` once it
    passes the checks; returns its rows."""
    root = root or new_work_root(spark, "team_gold")
    return publish_checked(team_gold(read_table(spark, data_dir, "play_feed")), TEAM_TABLE, root, TEAM_KEYS, TEAM_BOUNDS)


# Reference SQL (DuckDB) over the landed tables.

_PLAYS_SQL = """
SELECT * REPLACE (CASE WHEN isnan(passing_yards) THEN NULL ELSE passing_yards END AS passing_yards,
                  CASE WHEN isnan(rushing_yards) THEN NULL ELSE rushing_yards END AS rushing_yards,
                  CASE WHEN isnan(pass_touchdown) THEN NULL ELSE pass_touchdown END AS pass_touchdown,
                  CASE WHEN isnan(rush_touchdown) THEN NULL ELSE rush_touchdown END AS rush_touchdown,
                  CASE WHEN isnan(interception) THEN NULL ELSE interception END AS interception,
                  CASE WHEN isnan(fumble_lost) THEN NULL ELSE fumble_lost END AS fumble_lost,
                  CASE WHEN isnan(sack) THEN NULL ELSE sack END AS sack)
FROM play_feed WHERE season IS NOT NULL AND week IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id, play_id) = 1
"""

_PLAYER_ROLES_SQL = f"""
SELECT *, passer_player_id AS player_id, true AS passes FROM ({_PLAYS_SQL}) a WHERE passer_player_id IS NOT NULL
UNION ALL
SELECT *, rusher_player_id, false FROM ({_PLAYS_SQL}) b WHERE rusher_player_id IS NOT NULL
"""

PLAYER_WEEKS_FROM_PLAYS_SQL = f"""
SELECT player_id, season, week, CAST(count(DISTINCT game_id) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE passes AND complete_pass = 1) AS BIGINT) AS completions,
       CAST(count(*) FILTER (WHERE passes AND sack IS DISTINCT FROM 1 AND qb_scramble IS DISTINCT FROM 1) AS BIGINT) AS attempts,
       coalesce(sum(passing_yards) FILTER (WHERE passes), 0.0) AS passing_yards,
       coalesce(sum(pass_touchdown) FILTER (WHERE passes), 0.0) AS passing_tds,
       coalesce(sum(interception) FILTER (WHERE passes), 0.0) AS interceptions,
       coalesce(sum(sack) FILTER (WHERE passes), 0.0) AS sacks,
       CAST(count(*) FILTER (WHERE NOT passes) AS BIGINT) AS carries,
       coalesce(sum(rushing_yards) FILTER (WHERE NOT passes), 0.0) AS rushing_yards,
       coalesce(sum(rush_touchdown) FILTER (WHERE NOT passes), 0.0) AS rushing_tds
FROM ({_PLAYER_ROLES_SQL}) r GROUP BY player_id, season, week
"""

FILL_GOLD_FROM_PLAYS_SQL = f"""
WITH feed AS ({SILVER_SQL}), last_play AS (
  SELECT player_id, season, week, posteam, defteam FROM ({_PLAYER_ROLES_SQL}) r
  QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY game_id DESC, play_id DESC) = 1
), base AS (
  SELECT player_id, season, week, coalesce(team, '') AS team, coalesce(opponent_team, '') AS opp, passing_yards,
         rushing_yards, passing_tds, rushing_tds, interceptions, fumbles_lost, 'feed' AS source
  FROM feed
  UNION ALL
  SELECT p.player_id, p.season, p.week, coalesce(posteam, ''), coalesce(defteam, ''),
         CAST(trunc(passing_yards) AS BIGINT), CAST(trunc(rushing_yards) AS BIGINT), CAST(trunc(passing_tds) AS BIGINT),
         CAST(trunc(rushing_tds) AS BIGINT), CAST(trunc(interceptions) AS BIGINT), CAST(0 AS BIGINT), 'plays'
  FROM ({PLAYER_WEEKS_FROM_PLAYS_SQL}) p JOIN last_play USING (player_id, season, week)
  ANTI JOIN feed USING (player_id, season, week)
), totals AS (
  SELECT * EXCLUDE (source), passing_yards + rushing_yards AS total_yards, passing_tds + rushing_tds AS total_tds,
         interceptions + fumbles_lost AS turnovers, source
  FROM base
)
SELECT * EXCLUDE (source), avg(total_yards) OVER w AS rolling3_total_yards, avg(total_tds) OVER w AS rolling3_total_tds,
       avg(turnovers) OVER w AS rolling3_turnovers, source
FROM totals WINDOW w AS (PARTITION BY player_id, season ORDER BY week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

BUILD_TEAM_GOLD_SQL = f"""
WITH sides AS (
  SELECT posteam AS team, season, week, coalesce(passing_yards, 0) + coalesce(rushing_yards, 0) AS y,
         coalesce(pass_touchdown, 0) + coalesce(rush_touchdown, 0) AS t, coalesce(interception, 0) + coalesce(fumble_lost, 0) AS l,
         true AS attacks
  FROM ({_PLAYS_SQL}) a
  UNION ALL
  SELECT defteam, season, week, coalesce(passing_yards, 0) + coalesce(rushing_yards, 0),
         coalesce(pass_touchdown, 0) + coalesce(rush_touchdown, 0), coalesce(interception, 0) + coalesce(fumble_lost, 0), false
  FROM ({_PLAYS_SQL}) b
), weeks AS (
  SELECT team, season, week,
         coalesce(sum(y) FILTER (WHERE attacks), 0.0) AS total_yards, coalesce(sum(t) FILTER (WHERE attacks), 0.0) AS total_tds,
         coalesce(sum(l) FILTER (WHERE attacks), 0.0) AS turnovers,
         coalesce(sum(y) FILTER (WHERE NOT attacks), 0.0) AS allowed_yards,
         coalesce(sum(t) FILTER (WHERE NOT attacks), 0.0) AS allowed_tds,
         coalesce(sum(l) FILTER (WHERE NOT attacks), 0.0) AS takeaways
  FROM sides WHERE team IS NOT NULL AND team <> '' GROUP BY team, season, week
)
SELECT *, {", ".join(f"avg({c}) OVER w AS rolling3_{c}" for c in OFFENCE + DEFENCE)}
FROM weeks WINDOW w AS (PARTITION BY team, season ORDER BY week ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""
