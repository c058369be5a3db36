"""Serving datasets on the golden season and hand-built gold rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from statline.operators import serving
from statline.plans.layers import bronze_frame, gold_frame, silver_frame
from tests.test_layers import golden_feed


def golden_gold(spark):
    return gold_frame(silver_frame(bronze_frame(golden_feed(spark))))


def test_golden_kpis_and_labels(spark):
    kpis = serving.kpi_summary(golden_gold(spark))
    row = kpis.first()
    assert (row["last_week"], row["last_total_yards"], row["last_total_tds"], row["last_turnovers"]) == (20, 293, 2, 1)
    assert row["avg3_total_yards"] == 276.3333333333333 and row["avg3_total_tds"] == 2.0
    labels = serving.kpi_labels(kpis).first()
    assert (labels["total_yards_label"], labels["total_tds_label"], labels["turnovers_label"]) == ("293", "2", "1")
    assert (labels["avg3_yards_label"], labels["avg3_tds_label"]) == ("276.3", "2.00")


def test_labels_for_missing_and_negative_values(spark):
    kpis = spark.createDataFrame(
        [("p", 2024, -3, 0, 0, None, -0.3333333333333333)],
        "player_id string, season bigint, last_total_yards bigint, last_total_tds bigint, last_turnovers bigint, "
        "avg3_total_yards double, avg3_total_tds double",
    )
    row = serving.kpi_labels(kpis).first()
    assert row["total_yards_label"] == "-3" and row["avg3_yards_label"] == "—" and row["avg3_tds_label"] == "-0.33"


def test_trend_series_one_row(spark):
    gold = golden_gold(spark).where("week = 1")
    rows = {r["metric"]: r for r in serving.trend_series(gold).collect()}
    assert set(rows) == {"total_yards", "passing_yards", "total_tds", "rushing_yards"}
    assert rows["total_yards"]["value"] == 395.0 and rows["total_yards"]["rolling"] == 395.0
    assert rows["passing_yards"]["rolling"] is None and rows["rushing_yards"]["rolling"] is None
    off = {r["metric"]: r["rolling"] for r in serving.trend_series(gold, with_rolling=False).collect()}
    assert all(v is None for v in off.values())


def test_latest_season_and_breakdown(spark):
    gold = golden_gold(spark)
    assert serving.latest_season_rows(gold).count() == 19
    week15 = serving.week_breakdown(gold, 2024, 15).first()
    # The filter applies after the means: week 15 still averages weeks 12, 13 and 15.
    assert week15["rolling3_total_yards"] == 287.6666666666667
    detail = [r["week"] for r in serving.weekly_detail(gold, "p1").collect()]
    assert detail == sorted(detail) and len(detail) == 19
    assert serving.weekly_detail(gold, "nobody").count() == 0


def test_player_seasons_flags_latest(spark):
    gold = spark.createDataFrame(
        [("a", 2023, 1), ("a", 2024, 1), ("a", 2024, 2), ("b", 2022, 5)], "player_id string, season bigint, week bigint"
    )
    got = sorted(tuple(r) for r in serving.player_seasons(gold).collect())
    assert got == [("a", 2023, False), ("a", 2024, True), ("b", 2022, True)]


def test_report_dataset_matches_latest_season_rows(spark, sf001):
    from statline.plans import layers
    from statline.plans import serving as plans_serving

    gold = layers.feed_gold(spark, sf001)
    report = plans_serving.report_dataset(spark, sf001)
    flat = report.select("player_id", "season", F.inline("weeks")).select(*gold.columns)
    latest = serving.latest_season_rows(gold)
    assert sorted(tuple(r) for r in flat.collect()) == sorted(tuple(r) for r in latest.collect())
    kpis = {(r["player_id"], r["season"]): r for r in serving.kpi_summary(latest).collect()}
    for r in report.collect():
        k = kpis[(r["player_id"], r["season"])]
        assert (r["last_week"], r["last_total_yards"], r["avg3_total_yards"]) == (k["last_week"], k["last_total_yards"], k["avg3_total_yards"])
        assert [w["week"] for w in r["weeks"]] == sorted(w["week"] for w in r["weeks"])
    assert report.select("updated_at").distinct().count() == 1
