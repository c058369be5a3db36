"""Each query equals its reference SQL, run by DuckDB over the same landed
tables, at the smallest scale and on the copy with nulls, repeated rows and
repeated keys."""

from __future__ import annotations

import os

import pytest

from statline.plans import changes, feed, landed, layers, pipeline, serving
from tests.oracle import assert_same

JOB_CASES = [
    (pipeline.weekly_refresh_run, feed.VALIDATE_GOLD_SQL),
    (pipeline.refresh_seasons_query, layers.GOLD_2024_SQL),
    (pipeline.refresh_from_requests_query, pipeline.REFRESH_FROM_REQUESTS_SQL),
    (feed.account_feed_rows, feed.ACCOUNT_FEED_ROWS_SQL),
    (changes.recheck_changed_seasons, changes.RECHECK_CHANGED_SEASONS_SQL),
    (pipeline.upsert_silver_corrections, pipeline.UPSERT_SILVER_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("query, sql", JOB_CASES, ids=[q.__name__ for q, _ in JOB_CASES])
def test_job_matches_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)


def test_player_gold_is_ordered(spark, sf001):
    assert_same(serving.load_player_gold(spark, sf001), serving.LOAD_PLAYER_GOLD_FEATURED_SQL, sf001, ordered=True)


def test_weekly_detail_is_ordered(spark, sf001):
    assert_same(serving.weekly_detail(spark, sf001), serving.WEEKLY_DETAIL_FEATURED_SQL, sf001, ordered=True)
