"""Landed text records: stacking with the typed feed and the schema report."""

from __future__ import annotations

import datetime as dt

from statline.plans import landed

T0 = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)


def test_union_keeps_every_row_and_renders_numbers_as_text(spark):
    typed = spark.createDataFrame(
        [("p1", "A.B", 2024, 3, 12.0, float("nan"), 7, T0), ("p1", "A.B", 2024, 3, 12.0, float("nan"), 7, T0)],
        "player_id string, player_name string, season bigint, week bigint, passing_yards double, rushing_yards double, "
        "carries bigint, published_at timestamp",
    )
    # Made-up landed lines typed by hand.
    text = spark.createDataFrame(
        [(T0, "landing/x.csv", 1, "Ann B", "p1", "2023.0", " 4", "12", "-3.5", None, "X")],
        "landed_at timestamp, file_name string, line_no bigint, player_name string, player_id string, season string, "
        "week string, passing_yards string, rushing_yards string, carries string, opponent string",
    )
    out = landed.union_generations(typed, text)
    assert out.columns == [
        "player_id", "player_name", "season", "week", "passing_yards", "rushing_yards", "carries", "published_at",
        "landed_at", "file_name", "line_no", "opponent",
    ]
    rows = out.collect()
    assert len(rows) == 3
    assert (rows[0]["season"], rows[0]["passing_yards"], rows[0]["rushing_yards"], rows[0]["carries"]) == ("2024", "12.0", "NaN", "7")
    assert (rows[2]["season"], rows[2]["week"], rows[2]["player_name"], rows[2]["published_at"]) == ("2023.0", " 4", "Ann B", None)


def test_defaulted_columns(spark, sf001):
    got = {(r["source"], r["column_name"]): (r["how"], r["from_column"]) for r in landed.defaulted_columns(spark, sf001).collect()}
    assert len(got) == 28
    assert got[("player_weeks", "team")] == ("aliased", "recent_team")
    assert got[("player_weeks", "opponent_team")] == ("present", None)
    assert got[("landed_weeks", "team")] == ("empty", None)
    assert got[("landed_weeks", "opponent_team")] == ("aliased", "opponent")
    assert got[("landed_weeks", "sacks")] == ("zero", None)
    assert got[("landed_weeks", "season")] == ("present", None)


def test_parse_request_seasons(spark):
    requests = spark.createDataFrame(
        [(1, " 2023, ,2024,"), (2, "all"), (3, ""), (4, None), (5, "2024 , 2025"), (6, "20 24"), (7, "2024;2023"), (8, "+2024,2024")],
        "request_id bigint, years string",
    )
    from statline.functions.text import parse_seasons, seasons_valid
    from pyspark.sql import functions as F

    got = {r[0]: (r[1], r[2]) for r in requests.select("request_id", parse_seasons(F.col("years")), seasons_valid(F.col("years"))).collect()}
    assert got == {
        1: ([2023, 2024], True), 2: (None, False), 3: ([], True), 4: (None, False),
        5: ([2024, 2025], True), 6: (None, False), 7: (None, False), 8: ([2024, 2024], True),
    }
