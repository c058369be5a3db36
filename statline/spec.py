"""Column lists, schemas and defaults shared by every layer.

The weekly feed is keyed by an entity (the player) plus ``season`` and
``week``. Every list here is plain data so that jobs, checks and tests agree
on one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITY = ["player_id"]
PERIOD = ["season", "week"]
KEYS = ENTITY + PERIOD

# Candidate columns that carry the player's name, in order of preference.
NAME_CANDIDATES = ["player_display_name", "player_name"]

# Numeric columns silver requires; an absent one is added as zeros.
REQUIRED_NUMERIC = [
    "passing_yards",
    "passing_tds",
    "interceptions",
    "rushing_yards",
    "rushing_tds",
    "fumbles_lost",
    "sacks",
    "attempts",
    "completions",
    "games",
    "week",
    "season",
]

# Columns silver takes from another column when its own is absent, and the
# text default used when neither exists.
ALIASES = {"team": "recent_team", "opponent_team": "opponent"}
TEXT_DEFAULTS = {"team": "", "opponent_team": ""}

# Derived totals: name -> the two coerced measures it adds.
TOTALS = {
    "total_yards": ("passing_yards", "rushing_yards"),
    "total_tds": ("passing_tds", "rushing_tds"),
    "turnovers": ("interceptions", "fumbles_lost"),
}

# Columns bronze keeps from the weekly feed, in order, after the resolved
# name column. Absent ones are skipped; the alias sources stay so that silver
# can still fill team and opponent_team from them.
BRONZE_COLUMNS = [
    "player_id",
    "season",
    "week",
    "recent_team",
    "team",
    "opponent_team",
    "opponent",
    "games",
    "attempts",
    "completions",
    "passing_yards",
    "passing_tds",
    "interceptions",
    "carries",
    "rushing_yards",
    "rushing_tds",
    "fumbles_lost",
    "sacks",
    "published_at",
]

# Silver's columns in order; the name column is whichever of
# NAME_CANDIDATES the input has.
SILVER_COLUMNS = [
    "player_display_name",
    "player_id",
    "season",
    "week",
    "team",
    "opponent_team",
    "games",
    "attempts",
    "completions",
    "passing_yards",
    "passing_tds",
    "interceptions",
    "carries",
    "rushing_yards",
    "rushing_tds",
    "fumbles_lost",
    "sacks",
    "total_yards",
    "total_tds",
    "turnovers",
]

# Gold's measures, filled with 0 where missing.
GOLD_MEASURES = [
    "passing_yards",
    "rushing_yards",
    "passing_tds",
    "rushing_tds",
    "interceptions",
    "fumbles_lost",
    "total_yards",
    "total_tds",
    "turnovers",
]

# Columns that get a three-game rolling mean named rolling3_<column>.
ROLLING_COLUMNS = ["total_yards", "total_tds", "turnovers"]
ROLLING_GAMES = 3


def rolling_name(column: str, games: int = ROLLING_GAMES) -> str:
    """Name of the rolling-mean companion of a gold column."""
    return f"rolling{games}_{column}"


GOLD_SCHEMA = T.StructType(
    [
        T.StructField("player_id", T.StringType()),
        T.StructField("season", T.LongType()),
        T.StructField("week", T.LongType()),
        T.StructField("team", T.StringType()),
        T.StructField("opp", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in GOLD_MEASURES]
    + [T.StructField(rolling_name(c), T.DoubleType()) for c in ROLLING_COLUMNS]
)

GOLD_COLUMNS = GOLD_SCHEMA.fieldNames()

# Bounds of the gold quality checks.
MIN_SEASON = 2018
MIN_WEEK = 1
MAX_WEEK = 22

# Name of the featured player's id in the play feed and weekly feed; used
# only as a default parameter of single-player views.
FEATURED_PLAYER_ID = "00-0047110"

# Order of rows inside the files of bronze, silver and gold: by player, so
# that Parquet row-group statistics on player_id let a one-player lookup
# skip most of a season.
FILE_ORDER = ["player_id", "week"]

# Play-feed measures summed by the passer rollups.
PASSER_MEASURES = ["passing_yards", "pass_touchdown", "rushing_yards", "rush_touchdown"]
PLAY_KEY = ["game_id", "play_id"]
