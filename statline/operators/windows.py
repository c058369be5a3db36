"""Per-player window computations over the gold timeline.

Every window is partitioned by the entity and ``season`` (or by the entity
alone for career figures). After deduplication a player-season holds at most
one row per distinct week, so no window partition can grow with the data
volume, and windows sharing a partitioning share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec


def _season_window(entity: Sequence[str]):
    return Window.partitionBy(*entity, "season").orderBy("week")


def rolling_mean(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    entity: Sequence[str] | None = None,
    games: int = spec.ROLLING_GAMES,
) -> DataFrame:
    """Add ``rolling{games}_<col>``: the mean over this row and up to
    ``games - 1`` earlier rows of the same entity and season in week order.
    Rows, not calendar weeks: gaps are spanned and each season restarts."""
    columns = spec.ROLLING_COLUMNS if columns is None else list(columns)
    entity = spec.ENTITY if entity is None else list(entity)
    w = _season_window(entity).rowsBetween(1 - games, Window.currentRow)
    return df.withColumns({spec.rolling_name(c, games): F.avg(c).over(w) for c in columns})


def previous_game_change(df: DataFrame, column: str = "total_yards", entity: Sequence[str] | None = None) -> DataFrame:
    """Add ``prev_week`` and the change of ``column`` from the previous game
    of the same season; both NULL for a season's first game."""
    entity = spec.ENTITY if entity is None else list(entity)
    w = _season_window(entity)
    return df.withColumns(
        {
            "prev_week": F.lag("week").over(w),
            "yards_change": F.col(column) - F.lag(column).over(w),
        }
    )


def career_running_totals(df: DataFrame, entity: Sequence[str] | None = None) -> DataFrame:
    """Running career games, total yards and touchdowns in (season, week)
    order; unlike the rolling means these do not restart each season."""
    entity = spec.ENTITY if entity is None else list(entity)
    w = Window.partitionBy(*entity).orderBy("season", "week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(
        *entity,
        "season",
        "week",
        F.count(F.lit(1)).over(w).alias("career_games"),
        F.sum("total_yards").over(w).alias("career_total_yards"),
        F.sum("total_tds").over(w).alias("career_total_tds"),
    )


def longest_streak(
    df: DataFrame,
    threshold: float = 100,
    column: str = "total_yards",
    entity: Sequence[str] | None = None,
) -> DataFrame:
    """Longest run of consecutive games (adjacent in week order) with
    ``column >= threshold`` per entity and season; the earliest run wins ties.
    Seasons without such a game report 0 and NULL weeks.

    Runs are found with the difference of two row numbers (gaps and islands),
    then reduced by aggregations that reuse the window's partitioning.
    """
    entity = spec.ENTITY if entity is None else list(entity)
    part = entity + ["season"]
    hit = F.coalesce(F.col(column) >= F.lit(threshold), F.lit(False))
    flagged = df.select(*part, "week", hit.alias("hit"))
    w_all = Window.partitionBy(*part).orderBy("week")
    w_hit = Window.partitionBy(*part, "hit").orderBy("week")
    islands = flagged.withColumn("run_id", F.row_number().over(w_all) - F.row_number().over(w_hit))
    runs = islands.groupBy(*part, "hit", "run_id").agg(
        F.count(F.lit(1)).alias("length"), F.min("week").alias("start_week"), F.max("week").alias("end_week")
    )
    run = F.struct(F.col("length"), (-F.col("start_week")).alias("neg_start"), F.col("start_week"), F.col("end_week"))
    best = runs.groupBy(*part).agg(F.max(F.when(F.col("hit"), run)).alias("b"))
    return best.select(
        *part,
        F.coalesce(F.col("b.length"), F.lit(0)).cast(T.LongType()).alias("longest_streak"),
        F.col("b.start_week").alias("start_week"),
        F.col("b.end_week").alias("end_week"),
    )


def missing_weeks(df: DataFrame, entity: Sequence[str] | None = None, chunk: int = 1024) -> DataFrame:
    """Every week strictly between an entity's first and last week of a season
    that has no row.

    A season's span is cut into runs of ``chunk`` weeks that are spread over
    tasks before they are expanded, so a far-out week value expands in
    parallel; played weeks are removed with an anti join, not a per-season
    collected set.
    """
    entity = spec.ENTITY if entity is None else list(entity)
    part = entity + ["season"]
    spans = df.groupBy(*part).agg(F.min("week").alias("first"), F.max("week").alias("last"))
    starts = spans.where(F.col("last") - F.col("first") > 1).select(
        *part,
        "last",
        F.explode(F.sequence(F.col("first") + 1, F.col("last") - 1, F.lit(chunk).cast("bigint"))).alias("start"),
    )
    candidates = starts.repartition(*part, "start").select(
        *part, F.explode(F.sequence("start", F.least(F.col("start") + (chunk - 1), F.col("last") - 1))).alias("week")
    )
    played = df.select(*[F.col(c).alias(f"__played_{c}") for c in part + ["week"]])
    same = [candidates[c].eqNullSafe(played[f"__played_{c}"]) for c in part + ["week"]]
    return candidates.join(played, same, "left_anti")


def season_zscores(
    df: DataFrame,
    column: str = "total_yards",
    min_games: int = 4,
    z_max: float = 3.0,
    entity: Sequence[str] | None = None,
) -> DataFrame:
    """z-score of ``column`` against the entity's season mean and population
    standard deviation, for seasons with at least ``min_games`` rows; NULL
    when the deviation is 0. ``flagged`` marks ``|z| >= z_max``."""
    entity = spec.ENTITY if entity is None else list(entity)
    w = Window.partitionBy(*entity, "season")
    stats = df.select(
        *entity,
        "season",
        "week",
        column,
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg(column).over(w).alias("mean"),
        F.stddev_pop(column).over(w).alias("sd"),
    ).where(F.col("n") >= min_games)
    z = F.when(F.col("sd") != 0, (F.col(column) - F.col("mean")) / F.col("sd"))
    return stats.select(
        *entity,
        "season",
        "week",
        column,
        z.alias("z"),
        F.coalesce(F.abs(z) >= F.lit(z_max), F.lit(False)).alias("flagged"),
    )
