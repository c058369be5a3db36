"""Nearest player-seasons against a comparison of all pairs, on rows made up for the test."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from statline.operators import neighbours
from statline.plans.similar import FEATURES, season_profiles, similar_player_seasons

SCHEMA = "player_id string, season long, a double, b double"


def all_pairs(rows, k):
    """Distances of the k nearest rows of other players."""
    return {r[:2]: sorted(math.dist(r[2:], o[2:]) for o in rows if o[0] != r[0])[:k] for r in rows}


def check(found, expected, places):
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        me, other = (r[0], r[1]), (r[3], r[4])
        assert me[0] != other[0]
        assert r["distance"] == pytest.approx(math.dist(places[me], places[other]), abs=1e-9)
        got.setdefault(me, []).append((r["rank"], other, r["distance"]))
    for me, distances in expected.items():
        mine = got.get(me, [])
        assert [n for n, _, _ in mine] == list(range(1, len(distances) + 1))
        assert len({other for _, other, _ in mine}) == len(mine)
        assert [d for _, _, d in mine] == pytest.approx(distances, abs=1e-9)


@pytest.mark.parametrize("sample", [10**6, 100])
def test_neighbours_equal_all_pairs(spark, monkeypatch, sample):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 12)
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", sample)
    rng = random.Random(5)
    rows = [(f"p{i % 70}", 2000 + i // 70, rng.gauss(0, 1), rng.choice([0.0, 0.0, rng.random()])) for i in range(210)]
    rows += [(f"z{i}", 2000 + s, 0.0, 0.0) for i in range(30) for s in range(3)]  # a crowded place
    rows += [("alone", s, 50.0, 50.0) for s in range(20)] + [(None, 1, 0.0, 0.1), (None, 2, 0.0, 0.1)]
    found = neighbours.nearest_of_others(spark.createDataFrame(rows, SCHEMA), "player_id", "season", ["a", "b"], 4).collect()
    check(found, all_pairs(rows, 4), {r[:2]: r[2:] for r in rows})


@pytest.mark.parametrize("rows", [[], [("a", 1, 0.0, 0.0), ("a", 2, 0.0, 1.0)], [("a", 1, 0.0, 0.0), ("b", 1, 3.0, 4.0)]])
def test_fewer_rows_than_asked_for(spark, rows):
    found = neighbours.nearest_of_others(spark.createDataFrame(rows, SCHEMA), "player_id", "season", ["a", "b"], 5).collect()
    check(found, all_pairs(rows, 5), {r[:2]: r[2:] for r in rows})
    assert len(found) == sum(map(len, all_pairs(rows, 5).values()))


def test_profiles_count_missing_values_as_zero(spark):
    schema = "player_id string, season long, week long, " + ", ".join(
        f"{c} double" for c in ("passing_yards", "rushing_yards", "receiving_yards", "passing_tds", "rushing_tds", "receiving_tds")
    )
    weeks = [("a", 1, 1, 10.0, None, 7.0, 1.0, None, 1.0), ("a", 1, 2, math.nan, 0.0, 7.0, 0.0, 0.0, 0.0),
             ("b", 1, 1, 1.0, 0.0, 7.0, 0.0, 0.0, 3.0), ("b", 1, None, 99.0, 9.0, 9.0, 9.0, 9.0, 9.0)]
    found = {r.player_id: [r[c] for c in FEATURES] for r in season_profiles(spark.createDataFrame(weeks, schema)).collect()}
    assert found["a"] == pytest.approx([5 / 2, 0, 0, 1 / 1])
    assert found["b"] == pytest.approx([1 / 2, 0, 0, 3 / 1])


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_similar_seasons_of_the_tables(spark, request, folder):
    from statline.plans.layers import dedupe_player_weeks

    path = request.getfixturevalue(folder)
    rows = [tuple(r) for r in season_profiles(dedupe_player_weeks(spark, path)).collect()]
    assert np.isfinite([r[2:] for r in rows]).all()
    check(similar_player_seasons(spark, path).collect(), all_pairs(rows, 5), {r[:2]: r[2:] for r in rows})
