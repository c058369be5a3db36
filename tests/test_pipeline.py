"""Jobs: the validation gate, partition-scoped refreshes, logged requests
and reruns, on small feeds built here."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from statline.operators.quality import QualityGateError
from statline.plans import pipeline
from statline.plans.layers import bronze_frame, gold_frame, silver_frame
from statline.sources import storage

SCHEMA = (
    "player_display_name string, player_id string, season bigint, week bigint, passing_yards double, "
    "rushing_yards double, published_at timestamp"
)
T0 = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)


def at(days):
    return T0 + dt.timedelta(days=days)


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


CLEAN = [
    ("Ann Lee", "p1", 2023, 1, 100.0, 5.0, at(0)),
    ("Ann Lee", "p1", 2023, 2, 150.0, 5.0, at(1)),
    ("Ann Lee", "p1", 2024, 1, 200.0, 5.0, at(2)),
    ("Bo Ray", "p2", 2024, 1, 10.0, 50.0, at(2)),
    ("Bo Ray", "p2", 2024, 2, 20.0, 60.0, at(3)),
]


def rows_of(df, cols=("player_id", "season", "week", "total_yards", "rolling3_total_yards")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_gate_publishes_only_passing_gold(spark, tmp_root):
    report = pipeline.run_pipeline(spark, feed(spark, CLEAN), tmp_root)
    assert all(r["passed"] for r in report.collect())
    layout = pipeline.Layout(tmp_root)
    version = pipeline.published_version(spark, layout)
    published = rows_of(spark.table("gold.player_weekly"))
    bad = CLEAN + [("Cy Dee", "p3", 2024, 1, -50.0, 0.0, at(4))]
    with pytest.raises(QualityGateError) as err:
        pipeline.run_pipeline(spark, feed(spark, bad), tmp_root)
    assert err.value.failed == ["total_yards_non_negative"]
    # The published gold and its pointer are unchanged; the working gold moved on.
    assert pipeline.published_version(spark, layout) == version
    assert rows_of(spark.read.parquet(layout.published_gold(version))) == published
    assert pipeline.read_gold(spark, layout).where("player_id = 'p3'").count() == 1


def test_rerun_changes_nothing(spark, tmp_root):
    src = feed(spark, CLEAN)
    pipeline.run_pipeline(spark, src, tmp_root)
    first = rows_of(pipeline.read_gold(spark, pipeline.Layout(tmp_root)))
    pipeline.run_pipeline(spark, src, tmp_root)
    assert rows_of(pipeline.read_gold(spark, pipeline.Layout(tmp_root))) == first


def test_refresh_one_player_leaves_others(spark, tmp_root):
    pipeline.run_pipeline(spark, feed(spark, CLEAN), tmp_root)
    layout = pipeline.Layout(tmp_root)
    before_p2 = rows_of(pipeline.read_gold(spark, layout).where("player_id = 'p2'"))
    corrected = CLEAN + [
        ("Ann Lee", "p1", 2024, 1, 300.0, 0.0, at(10)),
        ("Bo Ray", "p2", 2024, 1, 99.0, 0.0, at(10)),
        ("Ann Lee", "p1", 2024, 3, 50.0, 0.0, at(11)),
    ]
    got = pipeline.refresh_seasons(spark, feed(spark, corrected), tmp_root, [2024], ["Ann Lee"])
    assert rows_of(got) == [("p1", 2024, 1, 300, 300.0), ("p1", 2024, 3, 50, 175.0)]
    assert rows_of(pipeline.read_gold(spark, layout).where("player_id = 'p2'")) == before_p2
    # Silver and gold equal a full build over the resulting bronze.
    bronze = pipeline.read_bronze(spark, layout, bronze_frame(feed(spark, CLEAN)).schema)
    assert rows_of(gold_frame(silver_frame(bronze))) == rows_of(pipeline.read_gold(spark, layout))


def test_requests_equal_applying_them_one_by_one(spark, tmp_root):
    rows = CLEAN + [
        ("Ann Lee ", "p1", 2024, 1, 111.0, 0.0, at(5)),
        ("ann lee", "p1", 2023, 2, 7.0, 0.0, at(6)),
        ("Bo Ray", "p2", 2024, 2, 30.0, 0.0, at(7)),
    ]
    src = feed(spark, rows)
    requests = spark.createDataFrame(
        [
            (1, at(20), "2024", "Ann Lee ", "button"),
            (2, at(21), " 2023, ,2024,", "Ann Lee", "api"),
            (3, at(22), "all", "Bo Ray", "button"),
            (4, at(23), "", "Bo Ray", "api"),
            (5, at(24), "2024;2023", "Bo Ray", "api"),
            (6, at(25), "2024", None, "schedule"),
            (7, at(26), "2024, 2024", "Bo Ray", "schedule"),
            (8, at(27), "2025", "Nobody", "button"),
            (9, at(28), None, "Ann Lee", "button"),
        ],
        "request_id bigint, requested_at timestamp, years string, player string, trigger string",
    )
    # Set-based application into a bronze that starts from the full feed.
    pipeline.run_pipeline(spark, src, f"{tmp_root}/set", on_failure="keep")
    out = {r["request_id"]: r for r in pipeline.refresh_from_requests(spark, src, requests, f"{tmp_root}/set").collect()}
    assert [out[i]["status"] for i in range(1, 10)] == [
        "applied", "applied", "invalid_years", "no_seasons", "invalid_years", "no_rows", "applied", "no_rows", "invalid_years",
    ]
    assert out[2]["seasons"] == [2023, 2024] and out[7]["seasons"] == [2024]
    assert (out[1]["rows_ingested"], out[2]["rows_ingested"], out[7]["rows_ingested"]) == (1, 3, 3)
    # Brute force: one refresh per applicable request, in order.
    pipeline.run_pipeline(spark, src, f"{tmp_root}/seq", on_failure="keep")
    for seasons, player in [([2024], "Ann Lee "), ([2023, 2024], "Ann Lee"), ([2024], "Bo Ray")]:
        pipeline.refresh_seasons(spark, src, f"{tmp_root}/seq", seasons, [player], on_failure="keep")
    schema = bronze_frame(src).schema
    cols = ("player_display_name", "player_id", "season", "week", "passing_yards", "published_at")
    set_bronze = rows_of(pipeline.read_bronze(spark, pipeline.Layout(f"{tmp_root}/set"), schema), cols)
    seq_bronze = rows_of(pipeline.read_bronze(spark, pipeline.Layout(f"{tmp_root}/seq"), schema), cols)
    assert set_bronze == seq_bronze
    assert rows_of(pipeline.read_gold(spark, pipeline.Layout(f"{tmp_root}/set"))) == rows_of(
        pipeline.read_gold(spark, pipeline.Layout(f"{tmp_root}/seq"))
    )


def test_upsert_is_idempotent_and_landed_wins_ties(spark, tmp_root):
    pipeline.run_pipeline(spark, feed(spark, CLEAN), tmp_root)
    layout = pipeline.Layout(tmp_root)
    # Made-up landed text lines: a correction at the same instant as a feed
    # row, an older one, and a new key.
    lines = spark.createDataFrame(
        [
            (at(2), "landing/a.csv", 1, "Ann Lee", "p1", "2024", "1", "X", "250", "1", "0", None, " 7 ", "0", "0"),
            (at(-5), "landing/a.csv", 2, "Bo Ray", "p2", "2024", "2", "X", "1", "0", "0", "", "0", "0", "0"),
            (at(9), "landing/b.csv", 1, "Di Fox", "p4", "2024.0", " 3", None, "1,200", "n/a", "DNP", "5", "1e1", "0", "0"),
        ],
        pipeline.LANDED_SCHEMA,
    )
    versions = pipeline.landed_versions(lines)
    for _ in range(2):
        pipeline.upsert_silver(spark, layout, versions, [2024])
    silver = {(r["player_id"], r["week"]): r for r in pipeline.read_silver(spark, layout, [2024]).collect()}
    assert silver[("p1", 1)]["source"] == "landed" and silver[("p1", 1)]["total_yards"] == 257
    assert silver[("p2", 2)]["source"] == "feed"
    assert silver[("p4", 3)]["passing_yards"] == 0 and silver[("p4", 3)]["rushing_yards"] == 10
    assert silver[("p4", 3)]["carries"] == 5
    assert len(silver) == 4
    assert pipeline.read_silver(spark, layout).where(F.col("season") == 2023).count() == 2


class Stopped(Exception):
    """Raised by a test in place of a job's end."""


@pytest.mark.parametrize(("layer", "partition"), [("bronze", "season=2024/week=1"), ("silver", "season=2024")])
def test_a_stopped_merge_loses_no_other_players(spark, tmp_root, monkeypatch, layer, partition):
    pipeline.run_pipeline(spark, feed(spark, CLEAN), tmp_root)
    layout = pipeline.Layout(tmp_root)
    live = getattr(layout, layer)
    write = storage.write_partitioned

    def stop_midway(df, path, *args, **kwargs):
        if path == live:  # the old partition is gone, the new one not yet there
            shutil.rmtree(f"{live}/{partition}")
            raise Stopped
        write(df, path, *args, **kwargs)

    # Made-up corrections of one player, as a feed row and as a landed line.
    corrected = feed(spark, [("Ann Lee", "p1", 2024, 1, 300.0, 0.0, at(10))])
    line = (at(10), "a.csv", 1, "Ann Lee", "p1", "2024", "1", "X", "300", "0", "0", None, "0", "0", "0")
    lines = spark.createDataFrame([line], pipeline.LANDED_SCHEMA)

    def job():
        if layer == "bronze":
            pipeline.refresh_seasons(spark, corrected, tmp_root, [2024], ["Ann Lee"])
        else:
            pipeline.merge_landed(spark, lines, tmp_root)

    with monkeypatch.context() as patched:
        patched.setattr(storage, "write_partitioned", stop_midway)
        with pytest.raises(Stopped):
            job()
    job()
    got = {r[:4] for r in rows_of(pipeline.read_gold(spark, layout))}
    assert got == {("p1", 2023, 1, 105), ("p1", 2023, 2, 155), ("p1", 2024, 1, 300), ("p2", 2024, 1, 60), ("p2", 2024, 2, 80)}


def test_a_stopped_rebuild_is_finished_by_the_next_job(spark, tmp_root, monkeypatch):
    pipeline.run_pipeline(spark, feed(spark, CLEAN), tmp_root)
    layout = pipeline.Layout(tmp_root)
    before = rows_of(pipeline.read_gold(spark, layout))

    def stop(*args, **kwargs):
        shutil.rmtree(layout.gold)
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(pipeline, "rebuild_gold", stop)
        with pytest.raises(Stopped):
            pipeline.run_pipeline(spark, feed(spark, CLEAN), tmp_root)
    pipeline.refresh_seasons(spark, feed(spark, CLEAN), tmp_root, [2023])
    assert rows_of(pipeline.read_gold(spark, layout)) == before


def test_landed_corrections_survive_the_next_weekly_run(spark, tmp_root):
    pipeline.run_pipeline(spark, feed(spark, CLEAN), tmp_root)
    layout = pipeline.Layout(tmp_root)
    # Made-up landed lines: a correction, the same line again, and one without a player.
    line = (at(9), "a.csv", 1, "Ann Lee", "p1", "2024", "1", "X", "250", "1", "0", None, "0", "0", "0")
    lines = spark.createDataFrame([line, line, (at(9), "a.csv", 2, "?", None, *line[5:])], pipeline.LANDED_SCHEMA)
    for _ in range(2):
        pipeline.merge_landed(spark, lines, tmp_root)
    assert spark.read.parquet(layout.bronze_landed).count() == 1
    pipeline.run_pipeline(spark, feed(spark, CLEAN), tmp_root)
    silver = pipeline.read_silver(spark, layout)
    assert [r["total_yards"] for r in silver.where("source = 'landed'").collect()] == [250]
    outcomes = pipeline.landed_outcomes(spark, lines, tmp_root, bronze_frame(feed(spark, CLEAN)).schema)
    assert sorted((r["line_no"], r["outcome"], r["feed_total_yards"], r["total_yards"]) for r in outcomes.collect()) == [
        (1, "applied", 205, 250), (2, "rejected", None, None),
    ]


def test_a_refresh_publishes_only_changed_seasons(spark, tmp_root):
    pipeline.run_pipeline(spark, feed(spark, CLEAN), tmp_root)
    layout = pipeline.Layout(tmp_root)
    first = pipeline.published_version(spark, layout)
    corrected = [("Ann Lee", "p1", 2024, 1, 300.0, 0.0, at(10))]
    pipeline.refresh_seasons(spark, feed(spark, corrected), tmp_root, [2024], ["Ann Lee"])
    second = pipeline.published_version(spark, layout)
    assert pipeline.published_manifest(spark, layout)["seasons"] == {2023: first, 2024: second}
    assert spark.read.parquet(layout.published_gold(second)).select("season").distinct().count() == 1
    assert rows_of(spark.table("gold.player_weekly")) == rows_of(pipeline.read_gold(spark, layout))
    # A failed check publishes nothing; what it held back is published with the next change.
    bad = feed(spark, [("Bo Ray", "p2", 2023, 1, -9.0, 0.0, at(11))])
    with pytest.raises(QualityGateError):
        pipeline.refresh_seasons(spark, bad, tmp_root, [2023])
    assert pipeline.published_version(spark, layout) == second
    good = feed(spark, [("Bo Ray", "p2", 2023, 1, 9.0, 0.0, at(11))])
    pipeline.refresh_seasons(spark, good, tmp_root, [2023])
    assert rows_of(spark.table("gold.player_weekly")) == rows_of(pipeline.read_gold(spark, layout))
