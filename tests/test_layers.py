"""Unit tests of normalisation, deduplication and the gold rolling means,
on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.functions.numeric import parse_number_text
from statline.operators.normalize import MissingNameColumn, alias_columns, coerce_ints, column_origins, derive_totals
from statline.plans.layers import bronze_frame, gold_frame, silver_frame

# The golden season: week, passing yards, rushing yards, passing and rushing
# touchdowns, interceptions. There is no week 14.
GOLDEN = [
    (1, 273, 122, 1, 0, 0), (2, 247, 45, 1, 0, 1), (3, 182, 87, 1, 1, 0), (4, 156, 54, 2, 1, 0),
    (5, 348, 55, 4, 0, 0), (6, 323, 40, 1, 0, 1), (7, 281, 52, 5, 0, 0), (8, 289, 46, 2, 0, 0),
    (9, 280, 4, 3, 0, 0), (10, 290, 33, 4, 0, 0), (11, 207, 46, 1, 0, 1), (12, 177, 15, 2, 1, 0),
    (13, 237, 79, 2, 0, 0), (15, 290, 65, 5, 0, 0), (16, 207, 22, 3, 0, 1), (17, 168, 87, 2, 1, 0),
    (18, 217, 63, 2, 0, 0), (19, 175, 81, 2, 0, 0), (20, 254, 39, 2, 0, 1),
]

FEED_SCHEMA = (
    "player_display_name string, player_id string, season bigint, week bigint, passing_yards double, "
    "rushing_yards double, passing_tds double, rushing_tds double, interceptions double, published_at timestamp"
)
T0 = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)


def golden_feed(spark):
    rows = [("A Player", "p1", 2024, w, float(py), float(ry), float(pt), float(rt), float(i), T0) for w, py, ry, pt, rt, i in GOLDEN]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_golden_season(spark):
    gold = gold_frame(silver_frame(bronze_frame(golden_feed(spark))))
    assert gold.columns == spec.GOLD_COLUMNS
    rows = {r["week"]: r for r in gold.collect()}
    assert len(rows) == 19
    expected = {
        1: (395, 395.0, 1.0, 0.0),
        2: (292, 343.5, 1.0, 0.5),
        3: (269, 318.6666666666667, 1.3333333333333333, 0.3333333333333333),
        4: (210, 257.0, 2.0, 0.3333333333333333),
        15: (355, 287.6666666666667, 3.3333333333333335, 0.0),
        20: (293, 276.3333333333333, 2.0, 0.3333333333333333),
    }
    for week, (ty, ry, rt, rto) in expected.items():
        r = rows[week]
        assert (r["total_yards"], r["rolling3_total_yards"], r["rolling3_total_tds"], r["rolling3_turnovers"]) == (ty, ry, rt, rto)
    # Absent team and fumbles come out as '' and 0.
    assert all(r["team"] == "" and r["fumbles_lost"] == 0 for r in rows.values())


def test_rolling_restarts_per_season_and_player(spark):
    rows = [
        ("a", 2023, 21, 10.0), ("a", 2023, 22, 20.0),
        ("a", 2024, 1, 100.0), ("a", 2024, 2, 201.0), ("a", 2024, 5, 0.0), ("a", 2024, 6, -3.0),
        ("b", 2024, 2, 7.0),
    ]
    feed = spark.createDataFrame(
        [(f"n{p}", p, s, w, y, T0) for p, s, w, y in rows],
        "player_display_name string, player_id string, season bigint, week bigint, passing_yards double, published_at timestamp",
    )
    gold = gold_frame(silver_frame(bronze_frame(feed)))
    got = {(r["player_id"], r["season"], r["week"]): r["rolling3_total_yards"] for r in gold.collect()}
    assert got[("a", 2023, 21)] == 10.0 and got[("a", 2023, 22)] == 15.0
    assert [got[("a", 2024, w)] for w in (1, 2, 5, 6)] == [100.0, 150.5, 100.33333333333333, 66.0]
    assert got[("b", 2024, 2)] == 7.0


@pytest.mark.parametrize(
    "text, expected",
    [("12", 12), ("12.9", 12), ("-1.9", -1), (" 7 ", 7), ("1e3", 1000), ("1e1", 10), ("2023.0", 2023),
     ("abc", None), ("", None), ("1,200", None), ("1d", None), ("2f", None), ("—", None), (None, None), ("n/a", None)],
)
def test_parse_number_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_number_text(F.col("s")).alias("v")).first()["v"] == expected


def test_coerce_and_totals_use_truncated_values(spark):
    df = spark.createDataFrame(
        [(10.6, 10.6, float("nan"), None)], "passing_yards double, rushing_yards double, passing_tds double, rushing_tds double"
    )
    out = derive_totals(coerce_ints(df, ["passing_yards", "rushing_yards", "passing_tds", "rushing_tds"]),
                        {"total_yards": ("passing_yards", "rushing_yards"), "total_tds": ("passing_tds", "rushing_tds")}).first()
    assert (out["passing_yards"], out["total_yards"], out["passing_tds"], out["total_tds"]) == (10, 20, 0, 0)


def test_alias_columns_existing_column_wins(spark):
    both = spark.createDataFrame([(None, "T1")], "team string, recent_team string")
    assert alias_columns(both).first()["team"] is None
    only_recent = spark.createDataFrame([("T1",)], "recent_team string")
    assert alias_columns(only_recent).first()["team"] == "T1"
    neither = spark.createDataFrame([(1,)], "x int")
    row = alias_columns(neither).first()
    assert row["team"] == "" and row["opponent_team"] == ""


def test_bronze_name_column_resolution(spark):
    both = spark.createDataFrame([("Full", "F.Ull", "p", 2024, 1)], "player_display_name string, player_name string, player_id string, season bigint, week bigint")
    assert bronze_frame(both).columns[0] == "player_display_name"
    only_short = spark.createDataFrame([("F.Ull", "p", 2024, 1)], "player_name string, player_id string, season bigint, week bigint")
    assert bronze_frame(only_short).columns[0] == "player_name"
    neither = spark.createDataFrame([("p", 2024, 1)], "player_id string, season bigint, week bigint")
    with pytest.raises(MissingNameColumn):
        bronze_frame(neither)


def test_bronze_filters_exact_names_and_null_keys(spark):
    rows = [("Ann", "p1", 2024, 1), ("ann", "p1", 2024, 2), ("Ann ", "p1", 2024, 3), (None, "p2", 2024, 1),
            ("Ann", "p1", 2024, None), ("Ann", "p1", None, 4), ("Ann", "p1", 2023, 5)]
    feed = spark.createDataFrame(rows, "player_display_name string, player_id string, season bigint, week bigint")
    got = sorted(r["week"] for r in bronze_frame(feed, " 2024, ,", ["Ann"]).collect())
    assert got == [1]


def test_silver_keeps_latest_version_and_unparsable_week_is_zero(spark):
    later = T0 + dt.timedelta(days=1)
    feed = spark.createDataFrame(
        [("A", "p", 2024, 3, 300.0, T0), ("A", "p", 2024, 3, 100.0, later), ("A", "p", 2024, 3, 100.0, later)],
        "player_display_name string, player_id string, season bigint, week bigint, passing_yards double, published_at timestamp",
    )
    silver = silver_frame(bronze_frame(feed)).collect()
    assert len(silver) == 1 and silver[0]["passing_yards"] == 100
    text_weeks = spark.createDataFrame(
        [("A", "p", "2024", "x", T0), ("A", "p", "2024", "y", later)],
        "player_name string, player_id string, season string, week string, published_at timestamp",
    )
    rows = silver_frame(text_weeks).collect()
    assert [(r["season"], r["week"]) for r in rows] == [(2024, 0)]


def test_column_origins():
    got = {c: (how, src) for c, how, src in column_origins(["recent_team", "opponent", "season", "week", "passing_yards"])}
    assert got["team"] == ("aliased", "recent_team")
    assert got["opponent_team"] == ("aliased", "opponent")
    assert got["games"] == ("zero", None)
    assert got["season"] == ("present", None)
    assert column_origins(["x"])[0] == ("team", "empty", None)


def test_silver_schema_types(spark):
    silver = silver_frame(bronze_frame(golden_feed(spark)))
    types = {f.name: f.dataType for f in silver.schema.fields}
    for c in spec.REQUIRED_NUMERIC + list(spec.TOTALS):
        assert types[c] == T.LongType(), c


def test_gold_schema_types_computed_and_stored(spark, tmp_root):
    from statline.plans import pipeline

    want = [(f.name, f.dataType) for f in spec.GOLD_SCHEMA.fields]
    gold = gold_frame(silver_frame(bronze_frame(golden_feed(spark))))
    assert [(f.name, f.dataType) for f in gold.schema.fields] == want
    pipeline.run_pipeline(spark, golden_feed(spark), tmp_root)
    stored = spark.table("gold.player_weekly")
    assert sorted((f.name, f.dataType.simpleString()) for f in stored.schema.fields) == sorted(
        (n, t.simpleString()) for n, t in want
    )
