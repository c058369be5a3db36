"""Serving datasets behind the dashboard and the static report, for every
player at once: KPIs of the last game, their labels, long-form trend series,
detail tables and season pickers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.functions.text import decimal_label, integer_label
from statline.operators.versions import latest_version


def latest_season_rows(gold: DataFrame, entity: Sequence[str] | None = None) -> DataFrame:
    """Rows of each entity's highest season only."""
    entity = spec.ENTITY if entity is None else list(entity)
    w = Window.partitionBy(*entity)
    return gold.withColumn("__latest", F.max("season").over(w)).where(F.col("season") == F.col("__latest")).drop("__latest")


def player_seasons(gold: DataFrame, entity: Sequence[str] | None = None) -> DataFrame:
    """Distinct seasons per entity, flagging the highest."""
    entity = spec.ENTITY if entity is None else list(entity)
    w = Window.partitionBy(*entity)
    seasons = gold.select(*entity, "season").distinct()
    return seasons.withColumn("is_latest", F.col("season") == F.max("season").over(w))


def last_game(gold: DataFrame, entity: Sequence[str] | None = None) -> DataFrame:
    """The row with the highest week of each entity-season, unchanged."""
    entity = spec.ENTITY if entity is None else list(entity)
    return latest_version(gold, entity + ["season"], ["week"])


def kpi_summary(gold: DataFrame, entity: Sequence[str] | None = None) -> DataFrame:
    """Last game's totals with the rolling means at that game."""
    entity = spec.ENTITY if entity is None else list(entity)
    last = last_game(gold, entity)
    return last.select(
        *entity,
        "season",
        F.col("week").alias("last_week"),
        F.col("total_yards").alias("last_total_yards"),
        F.col("total_tds").alias("last_total_tds"),
        F.col("turnovers").alias("last_turnovers"),
        F.col("rolling3_total_yards").alias("avg3_total_yards"),
        F.col("rolling3_total_tds").alias("avg3_total_tds"),
        F.col("rolling3_turnovers").alias("avg3_turnovers"),
    )


def kpi_labels(kpis: DataFrame, entity: Sequence[str] | None = None) -> DataFrame:
    """Dashboard label text: whole numbers plain, rolling yards to 1 decimal,
    rolling touchdowns to 2, and an em dash for a missing mean."""
    entity = spec.ENTITY if entity is None else list(entity)
    return kpis.select(
        *entity,
        "season",
        integer_label(F.col("last_total_yards")).alias("total_yards_label"),
        integer_label(F.col("last_total_tds")).alias("total_tds_label"),
        integer_label(F.col("last_turnovers")).alias("turnovers_label"),
        decimal_label(F.col("avg3_total_yards"), 1).alias("avg3_yards_label"),
        decimal_label(F.col("avg3_total_tds"), 2).alias("avg3_tds_label"),
    )


TREND_METRICS = ["total_yards", "passing_yards", "total_tds", "rushing_yards"]


def trend_series(
    gold: DataFrame,
    metrics: Sequence[str] = TREND_METRICS,
    with_rolling: bool = True,
    entity: Sequence[str] | None = None,
) -> DataFrame:
    """Long form: one row per gold row and metric, with the metric's rolling
    mean where gold has one. Built with ``inline`` so no shuffle is needed."""
    entity = spec.ENTITY if entity is None else list(entity)
    entries = []
    for m in metrics:
        companion = spec.rolling_name(m)
        rolling = F.col(companion) if with_rolling and companion in gold.columns else F.lit(None)
        entries.append(
            F.struct(
                F.lit(m).alias("metric"),
                F.col(m).cast(T.DoubleType()).alias("value"),
                rolling.cast(T.DoubleType()).alias("rolling"),
            )
        )
    return gold.select(*entity, "season", "week", F.inline(F.array(*entries)))


def weekly_detail(gold: DataFrame, player_id: str, season: int | None = None) -> DataFrame:
    """One player's season in week order; the season defaults to the player's
    highest. The sort is part of the result."""
    mine = gold.where(F.col("player_id") == F.lit(player_id))
    if season is None:
        mine = latest_season_rows(mine)
    else:
        mine = mine.where(F.col("season") == F.lit(season))
    return mine.orderBy("week")


def week_breakdown(gold: DataFrame, season: int, week: int) -> DataFrame:
    """All players' rows for one week; the rolling means keep earlier games
    because the filter applies after them."""
    return gold.where((F.col("season") == F.lit(season)) & (F.col("week") == F.lit(week)))


def report_dataset(gold: DataFrame, as_of, entity: Sequence[str] | None = None) -> DataFrame:
    """The static report's data for every entity: its latest season's
    last-game KPIs, all that season's weekly rows (sorted by week) as an array
    of records, and the update time ``as_of`` passed in so reruns repeat.

    One aggregation per entity-season; the collected rows of a season are
    bounded by the calendar.
    """
    entity = spec.ENTITY if entity is None else list(entity)
    latest = latest_season_rows(gold, entity)
    week_cols = [c for c in gold.columns if c not in entity and c != "season"]
    last = F.struct(*[F.col(c) for c in ["week", "total_yards", "total_tds", "turnovers"] + [spec.rolling_name(c) for c in spec.ROLLING_COLUMNS]])
    per = latest.groupBy(*entity, "season").agg(
        F.max(last).alias("last"),
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in week_cols]))).alias("weeks"),
    )
    return per.select(
        *entity,
        "season",
        F.col("last.week").alias("last_week"),
        F.col("last.total_yards").alias("last_total_yards"),
        F.col("last.total_tds").alias("last_total_tds"),
        F.col("last.turnovers").alias("last_turnovers"),
        F.col("last.rolling3_total_yards").alias("avg3_total_yards"),
        F.col("last.rolling3_total_tds").alias("avg3_total_tds"),
        F.col("last.rolling3_turnovers").alias("avg3_turnovers"),
        "weeks",
        F.lit(as_of).cast(T.TimestampType()).alias("updated_at"),
    )
