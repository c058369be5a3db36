"""Change feed, name matching, published tables and incremental checks, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from statline import spec
from statline.operators.quality import Bounds, QualityGateError, quality_report
from statline.plans import changes, layers, names, pipeline, play_facts, publishing
from statline.sources import storage

FEED = (
    "player_display_name string, player_id string, season bigint, week bigint, passing_yards double, "
    "rushing_yards double, published_at timestamp"
)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def rows_of(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.mark.parametrize("seed", range(4))
def test_old_gold_with_its_changes_is_new_gold(spark, seed):
    rng = random.Random(seed)
    rows = [
        (None, f"p{rng.randint(1, 4)}", rng.choice([2023, 2024, None]), rng.choice([1, 2, 3, 5, 8, 9, None]), float(rng.randint(-5, 90)), 1.0,
         T0 + dt.timedelta(days=day))
        for day in range(90)
    ]
    feed = spark.createDataFrame(rows + rows[:9], FEED)
    since = T0 + dt.timedelta(days=rng.randint(-1, 95))
    build = lambda f: layers.gold_frame(layers.silver_frame(layers.bronze_frame(f)))
    old, new = build(feed.where(changes.published_by(since))), build(feed)
    found = changes.gold_changes(feed, since)
    assert rows_of(changes.apply_changes(old, found, spec.KEYS)) == rows_of(new)
    assert found.where("change = 'insert'").count() == new.count() - old.count()
    same = found.drop("change").join(old, new.columns, "left_semi")
    assert same.count() == 0  # nothing that stayed the same is listed


def test_names_match_in_any_case_spacing_and_unicode_form(spark):
    typed = ["José Núñez", " josé núñez\t", "JOSÉ NÚÑEZ", "Jose Nunez", "Al  Bo", "", "ΣΑΣ"]
    roster = [("José Núñez", "p1"), ("José núñez ", "p2"), ("José Núñez", "p1"), ("Al Bo", "p3"), (None, "p4"), ("σασ", "p5")]
    found = names.resolve_names(spark.createDataFrame([(t,) for t in typed], "typed_name string"), spark.createDataFrame(roster, "name string, player_id string"))
    got = {r.typed_name: (r.player_ids, r.status) for r in found.collect()}
    assert [got[t] for t in typed] == [(["p1", "p2"], "ambiguous")] * 3 + [([], "unknown")] * 3 + [(["p5"], "unique")]


def test_one_play_counts_for_both_players_and_both_teams(spark):
    columns = (
        "game_id string, play_id bigint, season bigint, week bigint, posteam string, defteam string, passer_player_id string, "
        "rusher_player_id string, passing_yards double, rushing_yards double, pass_touchdown double, rush_touchdown double, "
        "interception double, fumble_lost double, sack double, complete_pass double, qb_scramble double"
    )
    scramble = ("g1", 1, 2024, 1, "AAAA", "BBBB", "p1", "p1", None, 7.0, 0.0, 1.0, 0.0, 1.0, 0.0, 0.0, 1.0)
    throw = ("g1", 2, 2024, 1, "AAAA", "", "p1", None, 12.0, float("nan"), 1.0, None, 0.0, 0.0, 0.0, 1.0, None)
    keyless = ("g1", 3, None, 1, "AAAA", "BBBB", "p1", None, 50.0, None, 1.0, None, 0.0, 0.0, 0.0, 1.0, None)
    plays = spark.createDataFrame([scramble, throw, throw, keyless], columns)
    (player,) = play_facts.player_week_stats(plays).collect()
    assert (player.games, player.attempts, player.completions, player.carries) == (1, 1, 1, 1)
    assert (player.passing_yards, player.rushing_yards, player.rushing_tds, player.team, player.opp) == (12.0, 7.0, 1.0, "AAAA", "")
    teams = {r.team: (r.total_yards, r.total_tds, r.turnovers, r.allowed_yards, r.takeaways) for r in play_facts.team_gold(plays).collect()}
    assert teams == {"AAAA": (19.0, 2.0, 1.0, 0.0, 0.0), "BBBB": (0.0, 0.0, 0.0, 7.0, 1.0)}


def test_a_table_shows_only_checked_versions(spark, tmp_root):
    schema = "team string, season bigint, week bigint, total_yards double"
    good = spark.createDataFrame([("AAAA", 2024, 1, 5.0)], schema)
    bad = spark.createDataFrame([("AAAA", 2024, 1, 5.0), ("AAAA", 2024, 1, 6.0)], schema)
    keys = ["team", "season", "week"]
    publishing.publish_checked(good, "gold.tried", tmp_root, keys)
    with pytest.raises(QualityGateError, match="unique_keys"):
        publishing.publish_checked(bad, "gold.tried", tmp_root, keys)
    assert publishing.publish_checked(bad, "gold.tried", tmp_root, keys, on_failure="keep").count() == 2
    assert rows_of(spark.table("gold.tried")) == rows_of(good)


def test_a_refresh_checks_its_season_alone(spark, tmp_root):
    rows = [("Al Bo", "p1", season, week, yards, 0.0, T0) for season in (2022, 2023, 2024) for week, yards in ((1, 10.0), (2, -3.0))]
    pipeline.run_pipeline(spark, spark.createDataFrame(rows, FEED), tmp_root, on_failure="keep")
    layout = pipeline.Layout(tmp_root)
    first = pipeline.last_checks(spark, layout)["check_id"]
    # gold of a season that was not refreshed is not read again: rows added there behind its back stay unseen
    extra = pipeline.read_gold(spark, layout).where("season = 2022").withColumn("week", F.lit(99).cast("long"))
    storage.write_partitioned(extra, layout.gold, ["season"], mode="append")
    fixed = rows[:-1] + [("Al Bo", "p1", 2024, 2, 30.0, 0.0, T0)]
    pipeline.refresh_seasons(spark, spark.createDataFrame(fixed, FEED), tmp_root, [2024], on_failure="keep")
    counts = {r.season: (r.check_id == first, r.rows, r.bad_week, r.bad_total) for r in pipeline.season_checks(spark, layout).collect()}
    assert counts == {2022: (True, 2, 0, 1), 2023: (True, 2, 0, 1), 2024: (False, 2, 0, 0)}
    # other bounds need a full check, which gives the same report as checking gold directly
    bounds = Bounds(max_week=50)
    report = pipeline.check_gold(spark, layout, "again", bounds)
    assert rows_of(report) == rows_of(quality_report(pipeline.read_gold(spark, layout), bounds=bounds))
    assert {r.check_id for r in pipeline.season_checks(spark, layout).collect()} == {"again"}


def test_rows_are_counted_as_they_are_written(spark, tmp_root):
    some = spark.range(7).withColumn("part", F.col("id") % 2)
    assert storage.write_counted(storage.write_partitioned, some, f"{tmp_root}/some", ["part"]) == 7
    assert storage.write_counted(storage.write_snapshot, some.where("id < 0"), f"{tmp_root}/none", ["part"]) == 0
