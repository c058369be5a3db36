"""Streaming jobs over small folders of files: many micro-batches and a
restart give the batch answer."""

from __future__ import annotations

import datetime as dt
import os

from statline.operators import quality
from statline.plans import plays as batch_plays
from statline.plans import pipeline
from statline.streaming import landing, lines, plays, quality as stream_quality

T0 = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
FEED_SCHEMA = "player_id string, season bigint, week bigint, passing_yards double, rushing_yards double, published_at timestamp"


def write_files(spark, rows, schema, folder, files):
    for i in range(files):
        part = [r for j, r in enumerate(rows) if j % files == i]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)


def test_feed_quality_stream_equals_batch_report(spark, tmp_root):
    rows = [
        ("a", 2024, 1, 10.0, 1.0, T0), ("a", 2024, 1, 12.0, 1.0, T0), ("a", 2024, 1, 12.0, 1.0, T0),
        ("b", None, 3, float("nan"), 0.0, T0), ("b", 2017, 0, -5.0, 0.0, T0), ("c", 2024, 23, None, 2.0, T0),
        ("c", 2024, 2, 1.0, 1.0, T0), ("a", 2024, 1, 3.0, 3.0, T0), ("b", None, 3, 1.0, 0.0, T0),
    ]
    src, state, ckpt = f"{tmp_root}/src", f"{tmp_root}/state", f"{tmp_root}/ckpt"
    schema = spark.createDataFrame([], FEED_SCHEMA).schema
    write_files(spark, rows[:5], FEED_SCHEMA, src, 3)
    stream_quality.stream_feed_quality(spark, src, state, ckpt, schema, max_files=1)
    write_files(spark, rows[5:], FEED_SCHEMA, src, 2)
    stream_quality.stream_feed_quality(spark, src, state, ckpt, schema, max_files=1)
    got = [tuple(r) for r in stream_quality.read_report(spark, state).collect()]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    want = [tuple(r) for r in quality.quality_report(feed, total=quality.raw_total_yards(feed)).collect()]
    assert got == want
    assert dict((c, v) for c, v, _ in got)["unique_keys"] == 2


def test_passer_rollup_stream_drops_redelivered_plays(spark, tmp_root):
    schema = (
        "game_id string, play_id bigint, season bigint, week bigint, passer string, passing_yards double, "
        "pass_touchdown double, rushing_yards double, rush_touchdown double"
    )
    rows = [
        ("g1", 1, 2024, 1, "A.B", 10.0, 0.0, None, 0.0), ("g1", 2, 2024, 1, "A.B", float("nan"), 1.0, 3.0, 0.0),
        ("g1", 1, 2024, 1, "A.B", 10.0, 0.0, None, 0.0), ("g2", 1, 2024, 2, "C.D", None, None, None, None),
        ("g2", 2, None, 2, "C.D", 5.0, 0.0, 0.0, 0.0), ("g1", 2, 2024, 1, "A.B", float("nan"), 1.0, 3.0, 0.0),
    ]
    src, table, ckpt = f"{tmp_root}/src", f"{tmp_root}/rollup", f"{tmp_root}/ckpt"
    plays_schema = spark.createDataFrame([], schema).schema
    write_files(spark, rows[:3], schema, src, 3)
    plays.stream_passer_rollup(spark, src, table, ckpt, plays_schema, max_files=1)
    write_files(spark, rows[3:], schema, src, 3)
    plays.stream_passer_rollup(spark, src, table, ckpt, plays_schema, max_files=1)
    got = sorted(tuple(r) for r in plays.read_rollup(spark, table).collect())
    batch = batch_plays.weekly_rollup(batch_plays.passer_plays(spark.createDataFrame(rows, schema)))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert got == [("A.B", 2024, 1, 10.0, 1.0, 3.0, 0.0), ("C.D", 2024, 2, 0.0, 0.0, 0.0, 0.0)]


def test_landing_stream_publishes_once_per_run_and_recovers(spark, tmp_root):
    from statline.plans import pipeline
    from statline.streaming import landing

    schema = (
        "player_display_name string, player_id string, season bigint, week bigint, passing_yards double, "
        "rushing_yards double, published_at timestamp"
    )
    feed = spark.createDataFrame(
        [("Ann Lee", "p1", 2024, 1, 100.0, 5.0, T0), ("Ann Lee", "p1", 2024, 2, 150.0, 5.0, T0), ("Bo Ray", "p2", 2023, 1, 10.0, 50.0, T0)],
        schema,
    )
    root, landing_dir, ckpt = f"{tmp_root}/lake", f"{tmp_root}/landing", f"{tmp_root}/ckpt"
    layout = pipeline.Layout(root)
    pipeline.run_pipeline(spark, feed, root)
    first = pipeline.published_version(spark, layout)

    def land(rows, files):
        for i in range(files):
            part = [r for j, r in enumerate(rows) if j % files == i]
            spark.createDataFrame(part, pipeline.LANDED_SCHEMA).coalesce(1).write.mode("append").options(
                **landing.LANDING_CSV_WRITE_OPTIONS
            ).csv(landing_dir)

    later = T0 + dt.timedelta(days=3)
    # Made-up landed lines: a correction of week 1 and a new week 3, in two files.
    land(
        [
            (later, "a.csv", 1, "Ann Lee", "p1", "2024", "1", "X", "300", "0", "0", None, "0", "0", "0"),
            (later, "b.csv", 1, "Ann Lee", "p1", "2024", "3", "Y", "90", "1", "0", "4", "10", "0", "0"),
        ],
        2,
    )
    report = landing.landing_stream_refresh(spark, landing_dir, root, ckpt, max_files=1)
    assert report is not None and all(r["passed"] for r in report.collect())
    second = pipeline.published_version(spark, layout)
    assert second != first
    published = sorted((r["season"], r["week"], r["total_yards"]) for r in spark.read.parquet(layout.published_gold(second)).where("player_id = 'p1'").collect())
    assert published == [(2024, 1, 300), (2024, 2, 155), (2024, 3, 100)]
    # Two batches ran but gold was published once: one version after the first.
    versions = spark.read.format("binaryFile").load(f"{root}/published/gold").select("path").collect()
    assert len({p["path"].split("/v=")[1].split("/")[0] for p in versions}) == 2

    # Nothing new: no publication.
    assert landing.landing_stream_refresh(spark, landing_dir, root, ckpt) is None
    assert pipeline.published_version(spark, layout) == second

    # A batch merged without its publication (as after a crash) is published
    # by the next call even when no file is new.
    extra = spark.createDataFrame(
        [(later, "c.csv", 1, "Bo Ray", "p2", "2023", "2", "Z", "5", "0", "0", None, "5", "0", "0")], pipeline.LANDED_SCHEMA
    )
    landing.apply_landed_batch(spark, layout, extra, "by hand")
    assert pipeline.published_version(spark, layout) == second
    assert landing.landing_stream_refresh(spark, landing_dir, root, ckpt) is not None
    third = pipeline.published_version(spark, layout)
    assert third != second
    assert spark.read.parquet(layout.published_gold(third)).where("player_id = 'p2'").count() == 2


def test_landing_stream_keeps_published_gold_when_a_check_fails(spark, tmp_root):
    from statline.plans import pipeline
    from statline.streaming import landing

    schema = "player_display_name string, player_id string, season bigint, week bigint, passing_yards double, published_at timestamp"
    feed = spark.createDataFrame([("Ann Lee", "p1", 2024, 1, 100.0, T0)], schema)
    root, landing_dir, ckpt = f"{tmp_root}/lake", f"{tmp_root}/landing", f"{tmp_root}/ckpt"
    layout = pipeline.Layout(root)
    pipeline.run_pipeline(spark, feed, root)
    first = pipeline.published_version(spark, layout)
    # A made-up landed line with negative yards breaks total_yards_non_negative.
    bad = [(T0 + dt.timedelta(days=1), "a.csv", 1, "Ann Lee", "p1", "2024", "2", "X", "-40", "0", "0", None, "0", "0", "0")]
    spark.createDataFrame(bad, pipeline.LANDED_SCHEMA).coalesce(1).write.options(**landing.LANDING_CSV_WRITE_OPTIONS).csv(landing_dir)
    for _ in range(2):
        report = landing.landing_stream_refresh(spark, landing_dir, root, ckpt)
        assert report is not None
        assert [r["check"] for r in report.collect() if not r["passed"]] == ["total_yards_non_negative"]
        assert pipeline.published_version(spark, layout) == first
    assert pipeline.read_gold(spark, layout).where("week = 2").count() == 1


def test_damaged_landing_lines_do_not_stop_the_stream(spark, tmp_root):
    """A file with made-up damage: the other lines reach gold, the damaged ones are kept with their reason."""
    feed = "player_display_name string, player_id string, season bigint, week bigint, passing_yards double, rushing_yards double, published_at timestamp"
    pipeline.run_pipeline(spark, spark.createDataFrame([("Al Bo", "p1", 2024, 1, 10.0, 1.0, T0)], feed), f"{tmp_root}/lake")
    header = ",".join(pipeline.LANDED_SCHEMA.fieldNames())
    good = '2024-10-01T00:00:00.000000Z,f,{},Al Bo,p1,2024,{},"BB,BB",20,0,0,1,DNP,0,0'
    broken = ["2024-10-01T00:00:00.000000Z,f,2,Al", "at noon" + good.format(3, 3)[27:], good.format(4, 4) + ",7,8"]
    folder = tmp_root + "/drops"
    os.makedirs(folder)
    with open(f"{folder}/drop.csv", "w", encoding="utf-8") as file:
        file.write("\n".join([header, good.format(1, 2), *broken, good.format(5, 5)]) + "\n")
    report = landing.landing_stream_refresh(spark, folder, f"{tmp_root}/lake", f"{tmp_root}/checkpoint")
    assert all(r.passed for r in report.collect())
    layout = pipeline.Layout(f"{tmp_root}/lake")
    assert {(r.week, r.total_yards) for r in pipeline.read_gold(spark, layout).collect()} == {(1, 11), (2, 20), (5, 20)}
    kept = {r.raw_line: r.reason for r in spark.read.parquet(layout.quarantine_landed).collect()}
    assert kept == dict(zip(broken, ["too_few_fields", "unreadable_value", "too_many_fields"], strict=True))


def test_lines_land_once_across_restarts(spark, tmp_root):
    """Made-up lines, one of them broken off; a repeated delivery changes nothing."""
    whole = "Al Bo,p1,2024, 3 ,BBBB,12.9,0,0,1,-2,0,n/a"
    rows = [("a", 1, whole), ("a", 2, whole[:20]), ("a", 3, whole + ","), ("a", 4, "," * 11)]
    src, root, ckpt = f"{tmp_root}/src", f"{tmp_root}/landed", f"{tmp_root}/ckpt"
    for part in (rows[:2], rows[1:], rows):
        write_files(spark, part, lines.LINE_SCHEMA, src, 2)
        lines.stream_landing_lines(spark, src, root, ckpt, max_files=1)
    found = [(r.line_no, r.reason, r.player_id, r.week, r.total_yards) for r in lines.line_outcomes(spark, root).orderBy("line_no").collect()]
    assert found == [
        (1, None, "p1", 3, 10), (2, "too_few_fields", None, None, None), (3, "too_many_fields", None, None, None), (4, None, "", 0, 0)
    ]
