"""Opponent-adjusted ratings against a dense least-squares solution, on games made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from statline.plans.ratings import adjusted_ratings, game_yards


def dense_ratings(games):
    out = {}
    for season in {g[0] for g in games}:
        rows = [g for g in games if g[0] == season]
        sides = sorted({("o", g[2]) for g in rows} | {("d", g[3]) for g in rows})
        y = np.array([g[4] for g in rows])
        a = np.zeros((len(rows), len(sides)))
        for i, g in enumerate(rows):
            a[i, sides.index(("o", g[2]))] = 1
            a[i, sides.index(("d", g[3]))] -= 1
        x = np.linalg.solve(a.T @ a + np.eye(len(sides)), a.T @ (y - y.mean()))
        for team in {t for _, t in sides}:
            played = len({g[1] for g in rows if team in g[2:4]})
            out[season, team] = played, *(x[sides.index((s, team))] if (s, team) in sides else 0.0 for s in "od")
    return out


def test_ratings_equal_dense_least_squares(spark):
    rng = random.Random(6)
    teams = [f"T{i}" for i in range(9)]
    games = []
    for n in range(70):
        home, away = rng.sample(teams, 2)
        games.append((2023 + n % 2, f"g{n}", home, away, float(rng.randint(150, 500))))
        if n % 5:
            games.append((2023 + n % 2, f"g{n}", away, home, float(rng.randint(150, 500))))
    games += [(2025, "h1", "A", "B", 300.0), (2025, "h2", "C", "D", 100.0), (2025, "h3", "E", "E", 100.0)]  # teams that never meet
    found = adjusted_ratings(spark.createDataFrame(games, "season bigint, game_id string, posteam string, defteam string, yards double"))
    got = {(r.season, r.team): (r.games, r.offence, r.defence) for r in found.collect()}
    expected = dense_ratings(games)
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(expected[k], abs=0.005) for k in expected)


def test_large_values_are_solved_in_few_steps(spark, monkeypatch):
    rng = random.Random(6)
    teams = [f"T{i:02}" for i in range(12)]
    games = [(2024, f"g{n}", *rng.sample(teams, 2), 1000.0 * rng.randint(150, 500)) for n in range(72)]
    frame = spark.createDataFrame(games, "season bigint, game_id string, posteam string, defteam string, yards double")
    written = []
    checkpoint = type(frame).checkpoint

    def counted(self, *args, **kwargs):
        written.append(1)
        assert len(written) < 40, "the solution does not settle"
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(type(frame), "checkpoint", counted)
    got = {(r.season, r.team): (r.games, r.offence, r.defence) for r in adjusted_ratings(frame).collect()}
    expected = dense_ratings(games)
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(expected[k], abs=0.005) for k in expected)


def test_no_plays_give_no_ratings(spark):
    schema = "game_id string, play_id bigint, season bigint, posteam string, defteam string, passing_yards double, rushing_yards double"
    plays = spark.createDataFrame([("g", 1, 2024, "", "B", 1.0, 2.0), ("g", 2, None, "A", "B", 1.0, 2.0)], schema)
    assert adjusted_ratings(game_yards(plays)).count() == 0
