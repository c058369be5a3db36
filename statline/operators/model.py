"""Next-game total-yards model over gold.

Features use only the row itself and the same player's earlier rows: the
game's totals, its rolling means, and expanding season-to-date and
career-to-date means. The label is the next game's total yards in the same
season. A linear regression (``pyspark.ml``, trained with distributed
aggregations) is fitted on seasons up to a cut-off and scores every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = [
    "total_yards",
    "passing_yards",
    "rushing_yards",
    "total_tds",
    "rolling3_total_yards",
    "season_mean_yards",
    "season_games",
    "career_mean_yards",
    "career_games",
    "week",
]


def next_game_features(gold: DataFrame) -> DataFrame:
    """Gold rows with the label ``next_total_yards`` (NULL for a season's last
    game) and features from this and earlier rows only."""
    season_w = Window.partitionBy("player_id", "season").orderBy("week")
    season_so_far = season_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    career_so_far = Window.partitionBy("player_id").orderBy("season", "week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return gold.select(
        "player_id",
        "season",
        "week",
        F.lead("total_yards").over(season_w).alias("next_total_yards"),
        *[F.col(c).cast(T.DoubleType()).alias(c) for c in ["total_yards", "passing_yards", "rushing_yards", "total_tds"]],
        "rolling3_total_yards",
        F.avg("total_yards").over(season_so_far).alias("season_mean_yards"),
        F.count(F.lit(1)).over(season_so_far).cast(T.DoubleType()).alias("season_games"),
        F.avg("total_yards").over(career_so_far).alias("career_mean_yards"),
        F.count(F.lit(1)).over(career_so_far).cast(T.DoubleType()).alias("career_games"),
    ).withColumn("week", F.col("week").cast(T.DoubleType()))


@dataclass
class NextGameModel:
    model: LinearRegressionModel
    assembler: VectorAssembler

    def score(self, features: DataFrame) -> DataFrame:
        """Predictions for every row."""
        scored = self.model.transform(self.assembler.transform(features))
        return scored.select(
            "player_id",
            "season",
            F.col("week").cast(T.LongType()).alias("week"),
            "next_total_yards",
            F.col("prediction").alias("predicted_next_total_yards"),
            "rolling3_total_yards",
        )


def fit_next_game_model(features: DataFrame, last_training_season: int = 2023) -> NextGameModel:
    """Fit on rows of seasons up to ``last_training_season`` with a label."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="skip")
    train = assembler.transform(
        features.where((F.col("season") <= last_training_season) & F.col("next_total_yards").isNotNull())
    ).withColumn("label", F.col("next_total_yards").cast(T.DoubleType()))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0).fit(train)
    return NextGameModel(model, VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep"))


def mean_abs_errors(scored: DataFrame, season: int) -> dict[str, float]:
    """MAE of the model and of the rolling-mean baseline on one season's rows
    with a label."""
    held = scored.where((F.col("season") == season) & F.col("next_total_yards").isNotNull())
    row = held.agg(
        F.avg(F.abs(F.col("predicted_next_total_yards") - F.col("next_total_yards"))).alias("model"),
        F.avg(F.abs(F.col("rolling3_total_yards") - F.col("next_total_yards"))).alias("baseline"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    return {"model_mae": row["model"], "baseline_mae": row["baseline"], "rows": row["rows"]}
