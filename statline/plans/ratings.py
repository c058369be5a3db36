"""Team ratings by yards, adjusted for the strength of the opponents.

Gaining many yards against a weak defence says little. So every team of a
season gets an offence and a defence value that together explain the yards of
all games best, by least squares with a small pull towards 0. That is one
linear equation for each team and side, in which only opponents meet. The
equations are solved by conjugate gradients: each step is a join of the
pairings with the current values and a sum, so there may be any number of teams.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline import spec
from statline.functions.numeric import sum_or_zero
from statline.operators.versions import distinct_plays
from statline.session import shared_dir
from statline.sources.tables import scan_plays

# Each value is at most this far from the exact solution, in yards.
TOLERANCE = 0.002
UNKNOWN = ["season", "attacks", "team"]


def game_yards(plays: DataFrame) -> DataFrame:
    """Yards gained in each game by each offence against each defence."""
    columns = [*spec.PLAY_KEY, "season", "posteam", "defteam", "passing_yards", "rushing_yards"]
    known = F.col("season").isNotNull() & (F.col("posteam") != "") & (F.col("defteam") != "")
    once = distinct_plays(plays.select(*columns).where(known))
    yards = sum_or_zero(F.col("passing_yards")) + sum_or_zero(F.col("rushing_yards"))
    return once.groupBy("season", "game_id", "posteam", "defteam").agg(yards.alias("yards"))


def solve(equations: DataFrame, pairings: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Values x with ``(games + 1) * x - sum(games * x of each opponent) = target``.

    ``equations`` has the unknown's key, games and target; ``pairings`` the key,
    the opponent and their games. The smallest eigenvalue of the system is at
    least 1, so no value is further from the solution than the residual is long.
    There may be any number of teams: tables of them are joined by shuffles,
    never by a broadcast, which would pass through the driver.
    """
    shared_dir(equations.sparkSession)
    zero = F.lit(0.0)
    state = equations.select(*UNKNOWN, "games", zero.alias("x"), F.col("target").alias("r"), F.col("target").alias("p"))
    state = state.checkpoint()
    while True:
        met = state.select("season", (~F.col("attacks")).alias("attacks"), F.col("team").alias("opponent"), "p").hint("shuffle_hash")
        pulled = pairings.join(met, ["season", "attacks", "opponent"]).groupBy(*UNKNOWN).agg(F.sum(F.col("met") * F.col("p")).alias("pull"))
        image = (F.col("games") + 1) * F.col("p") - F.coalesce("pull", zero)
        state = state.join(pulled.hint("shuffle_hash"), UNKNOWN, "left").select(*UNKNOWN, "games", "x", "r", "p", image.alias("q")).checkpoint()
        products = [F.sum(F.col(a) * F.col(b)) for a, b in ("rr", "pq", "rq", "qq")]
        rr, pq, rq, qq = state.agg(*products).first()
        if not (rr or 0.0) > tolerance**2:  # also without teams, or with a NaN
            return state.select(*UNKNOWN, "x")
        step = rr / pq
        # Only the next direction uses this forecast of rr; carried on from step to step, its rounding errors would grow.
        ahead = max(rr - 2 * step * rq + step**2 * qq, 0.0)
        rest = F.col("r") - step * F.col("q")
        state = state.select(
            *UNKNOWN, "games", (F.col("x") + step * F.col("p")).alias("x"), rest.alias("r"), (rest + ahead / rr * F.col("p")).alias("p")
        )


def adjusted_ratings(games: DataFrame) -> DataFrame:
    """Offence and defence of every team and season in ``games`` (see
    :func:`game_yards`), in yards a game above the season's mean; higher is
    better in both, and a side that never played is 0."""
    shared_dir(games.sparkSession)
    games = games.checkpoint()  # plays are read once
    means = games.groupBy("season").agg(F.avg("yards").alias("mean"))
    above = games.join(means, "season").withColumn("above", F.col("yards") - F.col("mean"))
    side = lambda attacks, team, opponent, sign: F.struct(
        F.lit(attacks).alias("attacks"), F.col(team).alias("team"), F.col(opponent).alias("opponent"), (sign * F.col("above")).alias("above")
    )
    sides = above.select("season", "game_id", F.inline(F.array(side(True, "posteam", "defteam", 1), side(False, "defteam", "posteam", -1))))
    pairings = sides.groupBy(*UNKNOWN, "opponent").agg(F.count(F.lit(1)).alias("met"), F.sum("above").alias("above")).checkpoint()
    equations = pairings.groupBy(*UNKNOWN).agg(F.sum("met").alias("games"), F.sum("above").alias("target"))
    values = solve(equations, pairings)
    played = sides.select("season", "team", "game_id").distinct().groupBy("season", "team").agg(F.count(F.lit(1)).alias("games"))
    one_side = lambda attacks: F.coalesce(F.max(F.when(F.col("attacks") == attacks, F.col("x"))), F.lit(0.0))
    rated = values.groupBy("season", "team").agg(one_side(True).alias("offence"), one_side(False).alias("defence"))
    return played.join(rated.hint("shuffle_hash"), ["season", "team"])


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str, seasons: str | Iterable[int] | None = None) -> DataFrame:
    """Opponent-adjusted offence and defence of every team, per season, from the plays."""
    return adjusted_ratings(game_yards(scan_plays(spark, data_dir, seasons)))
