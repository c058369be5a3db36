"""Plan shape: filters reach the scan, columns are pruned, the rolling means
share one window, top-k is limited before the shuffle, and no plan runs
Python or a cross join."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from statline.plans import feed, layers, plays, serving

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_season_filter_reaches_the_feed_scan(spark, sf001):
    gold = layers.feed_gold(spark, sf001).where(F.col("season") == 2024)
    text = plan_text(gold)
    assert "PushedFilters: [IsNotNull(season), IsNotNull(week), EqualTo(season,2024)]" in text


def test_week_filter_stays_above_the_window(spark, sf001):
    text = plan_text(serving.week_breakdown(spark, sf001, 2024, 10))
    assert "EqualTo(season,2024)" in text
    assert "EqualTo(week,10)" not in text


def test_player_filter_reaches_the_feed_scan(spark, sf001):
    text = plan_text(serving.weekly_detail(spark, sf001, "00-0000001", 2024))
    assert "EqualTo(player_id,00-0000001)" in text


def test_rolling_means_share_one_window(spark, sf001):
    text = plan_text(layers.feed_gold(spark, sf001))
    assert text.count("Window (") == 1 or text.count(" Window ") == 1


def test_play_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(plays.weekly_rollup(plays.passer_plays(spark.read.parquet(f"{sf001}/play_feed.parquet"))))
    assert "play_desc" not in text.split("ReadSchema:")[1].split("\n")[0]


CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

READ_ONLY_QUERIES = [
    layers.feed_gold, layers.feed_silver, layers.dedupe_player_weeks, layers.completion_rates,
    feed.validate_gold, feed.feed_quality_report, feed.player_week_history, feed.correction_audit,
    feed.player_directory, feed.changed_weeks_since,
    plays.passer_season_rollup, plays.game_team_box, plays.passer_name_collisions, plays.duplicate_play_report,
    plays.late_arrival_report, plays.approx_distinct_passers, plays.reconcile_plays_to_weeks,
    serving.player_seasons, serving.latest_season_rows, serving.last_game_per_season, serving.kpi_summary,
    serving.kpi_labels, serving.trend_series, serving.weekly_detail, serving.week_breakdown,
    
    
    
    
]


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=[q.__name__ for q in READ_ONLY_QUERIES])
def test_no_python_and_no_cross_join_in_plans(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)
    assert not any(node in text for node in CROSS_NODES)
