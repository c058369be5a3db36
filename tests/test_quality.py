"""Every check passes on clean rows and fails on the rows built to break it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statline.operators import quality

SCHEMA = "player_id string, season bigint, week bigint, total_yards bigint"


def report(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["check"]: (r["violations"], r["passed"]) for r in quality.quality_report(df).collect()}


def test_clean_rows_pass(spark):
    got = report(spark, [("a", 2018, 1, 0), ("a", 2018, 22, 5), ("b", 2024, 1, 10)])
    assert all(passed for _, passed in got.values()) and len(got) == 6


def test_empty_table(spark):
    got = report(spark, [])
    assert got["not_empty"] == (1, False)
    assert all(v == (0, True) for k, v in got.items() if k != "not_empty")


def test_duplicate_keys_count_keys_not_rows(spark):
    assert report(spark, [("a", 2020, 1, 0)] * 3)["unique_keys"] == (1, False)


def test_null_cells_count_each(spark):
    got = report(spark, [("a", None, None, 0)])
    assert got["not_null_keys"] == (2, False)


def test_bounds(spark):
    got = report(spark, [("a", 2017, 1, 0), ("b", 2018, 0, 0), ("c", None, 1, 0), ("d", 2019, 23, 0), ("e", 2019, 22, -1)])
    assert got["season_min"] == (2, False)
    assert got["week_range"] == (2, False)
    assert got["total_yards_non_negative"] == (1, False)


def test_check_order_and_gate(spark):
    df = spark.createDataFrame([("a", 2017, 1, 0)], SCHEMA)
    rep = quality.quality_report(df)
    assert [r["check"] for r in rep.collect()] == quality.CHECKS
    with pytest.raises(quality.QualityGateError) as err:
        quality.gate(rep)
    assert err.value.failed == ["season_min"]


def test_quarantine_reasons(spark):
    rows = [
        (None, 5, 1.5, 0.0, 0.0),
        (2017, 30, float("nan"), 2.5, 0.0),
        (2020, 3, 10.0, 0.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "season bigint, week bigint, passing_yards double, rushing_yards double, receiving_yards double")
    got = [r["reasons"] for r in df.select(quality.quarantine_reasons(df).alias("reasons")).collect()]
    assert got[0] == ["fractional_yards", "null_season"]
    assert got[1] == ["fractional_yards", "nan_measure", "season_below_min", "week_out_of_range"]
    assert got[2] == []


def test_raw_total_is_null_on_nan(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (2.0, 3.0)], "passing_yards double, rushing_yards double")
    assert [r[0] for r in df.select(quality.raw_total_yards(df)).collect()] == [None, 5.0]
    assert df.select(F.lit(1)).count() == 2
