"""Player-seasons that resemble each other by their average week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.numeric import nan_to_null
from statline.operators.neighbours import nearest_of_others
from statline.plans.layers import dedupe_player_weeks

YARDS = ["passing_yards", "rushing_yards", "receiving_yards"]
TOUCHDOWNS = ["passing_tds", "rushing_tds", "receiving_tds"]
FEATURES = [*YARDS, "touchdowns"]


def season_profiles(weeks: DataFrame) -> DataFrame:
    """Mean weekly yards and touchdowns of each player-season, in units of each
    one's standard deviation over all player-seasons (0 where all are alike)."""
    number = lambda name: F.coalesce(nan_to_null(F.col(name).cast("double")), F.lit(0.0))
    touchdowns = sum((number(c) for c in TOUCHDOWNS), F.lit(0.0))
    means = (
        weeks.where("season IS NOT NULL AND week IS NOT NULL")
        .groupBy("player_id", "season")
        .agg(*[F.avg(number(c)).alias(c) for c in YARDS], F.avg(touchdowns).alias("touchdowns"))
    )
    alike = lambda c: F.min(c) == F.max(c)
    units = means.agg(*[F.when(~alike(c), F.stddev_pop(c)).alias(f"{c}_unit") for c in FEATURES])  # one row
    scaled = [(F.coalesce(F.col(c) / F.col(f"{c}_unit"), F.lit(0.0)) + F.lit(0.0)).alias(c) for c in FEATURES]
    return means.crossJoin(F.broadcast(units)).select("player_id", "season", *scaled)


def similar_player_seasons(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar seasons of other players for every player's season,
    nearest first, from the latest version of each week."""
    profiles = season_profiles(dedupe_player_weeks(spark, data_dir))
    return nearest_of_others(profiles, "player_id", "season", FEATURES, k).withColumnsRenamed(
        {"similar_owner": "similar_player_id", "similar_item": "similar_season"}
    )
