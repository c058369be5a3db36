"""Queries whose answer is an estimate: checked against exact counts,
rank tolerances and held-out accuracy."""

from __future__ import annotations

import duckdb

from statline.plans import plays


def test_distinct_passers_within_five_percent(spark, sf01):
    est = {(r["season"], r["week"]): r["passers_estimate"] for r in plays.approx_distinct_passers(spark, sf01).collect()}
    exact = duckdb.sql(
        f"SELECT season, week, count(DISTINCT passer_player_id) FROM read_parquet('{sf01}/play_feed.parquet') "
        "WHERE passer_player_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(est)
    for season, week, n in exact:
        assert abs(est[(season, week)] - n) <= 0.05 * n
