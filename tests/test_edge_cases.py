"""Small edge cases of the scans, the passer rollup and completion rates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statline.functions import text
from statline.plans import layers, plays
from statline.sources.tables import parse_season_list

T0 = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)


def test_season_list_trims_and_skips_blanks():
    assert parse_season_list(" 2023, ,2024,") == [2023, 2024]
    assert parse_season_list([2024, "2023"]) == [2024, 2023]
    assert parse_season_list(None) is None
    with pytest.raises(ValueError):
        parse_season_list("2024;2023")


def test_rollup_of_null_and_nan_groups(spark):
    schema = (
        "game_id string, play_id bigint, season bigint, week bigint, passer string, passing_yards double, "
        "pass_touchdown double, rushing_yards double, rush_touchdown double"
    )
    rows = [
        ("g1", 1, 2024, 1, "A.B", None, None, None, None),
        ("g1", 2, 2024, 2, "A.B", float("nan"), 0.0, None, 0.0),
        ("g1", 3, 2024, 2, "A.B", 3.0, 1.0, None, 0.0),
        ("g1", 4, 2024, None, "A.B", 50.0, 1.0, None, 0.0),
        ("g1", 5, 2024, 2, None, 70.0, 1.0, None, 0.0),
    ]
    got = sorted(tuple(r) for r in plays.weekly_rollup(plays.passer_plays(spark.createDataFrame(rows, schema))).collect())
    # A group of only NULLs sums to 0.0; NaN is skipped; NULL week and passer rows are left out.
    assert got == [("A.B", 2024, 1, 0.0, 0.0, 0.0, 0.0), ("A.B", 2024, 2, 3.0, 1.0, 0.0, 0.0)]


def test_completion_rates(spark, tmp_root):
    schema = (
        "player_display_name string, player_id string, season bigint, week bigint, completions bigint, "
        "attempts bigint, carries bigint, published_at timestamp"
    )
    rows = [("Ann Lee", "p1", 2024, 1, 15, 20, 4, T0), ("Ann Lee", "p1", 2024, 2, 0, 0, None, T0)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_root}/player_weeks.parquet")
    got = {r["week"]: (r["completion_pct"], r["carries"]) for r in layers.completion_rates(spark, tmp_root).collect()}
    assert got == {1: (75.0, 4), 2: (None, None)}


def test_a_season_too_large_for_a_number_marks_only_its_own_request_invalid(spark):
    df = spark.createDataFrame([("99999999999999999999",), ("2023, 2024",)], "years string")
    rows = df.select(text.parse_seasons(F.col("years")), text.seasons_valid(F.col("years"))).collect()
    assert [tuple(r) for r in rows] == [(None, False), ([2023, 2024], True)]
