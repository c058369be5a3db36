"""Properties of the layers on random small feeds: silver and gold equal a
plain-Python brute force; input order, partitioning and per-player runs do
not change the result."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from statline.plans.layers import bronze_frame, gold_frame, silver_frame
from tests.test_plans import plan_text

SCHEMA = (
    "player_display_name string, player_id string, season bigint, week bigint, passing_yards double, "
    "rushing_yards double, passing_tds double, interceptions double, published_at timestamp"
)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

measure = st.one_of(st.none(), st.just(float("nan")), st.integers(-20, 400).map(float), st.floats(-5, 50).map(lambda x: round(x, 1)))
row = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.sampled_from([2023, 2024, None]),
    st.integers(0, 8) | st.none(),
    measure,
    measure,
    st.integers(0, 4).map(float),
    st.integers(0, 2).map(float),
    st.integers(0, 5),
)


def to_feed_rows(rows):
    out = []
    for pid, season, week, py, ry, td, ints, t in rows:
        out.append((f"name {pid}", pid, season, week, py, ry, td, ints, T0 + dt.timedelta(hours=t)))
    # Exact repeats of the first rows.
    return out + out[:2]


def trunc0(v):
    return 0 if v is None or (isinstance(v, float) and math.isnan(v)) else int(v)


def brute_gold(rows):
    """Latest version per key (copies tie), truncation, totals and a
    three-row mean per player-season in week order."""
    latest = {}
    for name, pid, season, week, py, ry, td, ints, t in rows:
        if season is None or week is None:
            continue
        key = (pid, season, week)
        if key not in latest or t > latest[key][0]:
            latest[key] = (t, trunc0(py) + trunc0(ry), trunc0(td), trunc0(ints))
    out = {}
    for (pid, season) in {(k[0], k[1]) for k in latest}:
        weeks = sorted(k[2] for k in latest if k[0] == pid and k[1] == season)
        totals = [latest[(pid, season, w)][1] for w in weeks]
        for i, w in enumerate(weeks):
            window = totals[max(0, i - 2): i + 1]
            out[(pid, season, w)] = (totals[i], sum(window) / len(window))
    return out


def spark_gold(feed):
    return {
        (r["player_id"], r["season"], r["week"]): (r["total_yards"], r["rolling3_total_yards"])
        for r in gold_frame(silver_frame(bronze_frame(feed))).collect()
    }


def distinct_times(rows):
    """Keep one row per (player, season, week, time) so that rows tied on the
    publication time are copies, as the feed promises."""
    seen, out = set(), []
    for r in rows:
        k = (r[0], r[1], r[2], r[7])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25).map(distinct_times))
def test_gold_equals_brute_force(spark, rows):
    feed_rows = to_feed_rows(rows)
    got = spark_gold(spark.createDataFrame(feed_rows, SCHEMA))
    want = brute_gold(feed_rows)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert math.isclose(got[k][1], want[k][1], rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25).map(distinct_times), st.integers(1, 7))
def test_order_partitioning_and_per_player_runs_do_not_matter(spark, rows, parts):
    feed_rows = to_feed_rows(rows)
    whole = spark_gold(spark.createDataFrame(feed_rows, SCHEMA))
    shuffled = spark_gold(spark.createDataFrame(list(reversed(feed_rows)), SCHEMA).repartition(parts))
    assert shuffled == whole
    per_player = {}
    for pid in {r[1] for r in feed_rows}:
        per_player.update(spark_gold(spark.createDataFrame([r for r in feed_rows if r[1] == pid], SCHEMA)))
    assert per_player == whole


def test_deduplication_combines_before_the_shuffle(spark, sf001):
    # The simple plan prints the tree top-down: the partial aggregate sits
    # below (after) the exchange it feeds.
    lines = plan_text(silver_frame(bronze_frame(spark.read.parquet(f"{sf001}/player_weeks.parquet"))), "simple").splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    final = next(i for i, line in enumerate(lines) if "max(struct" in line and "partial_max" not in line)
    partial = next(i for i, line in enumerate(lines) if "partial_max(struct" in line)
    assert final < exchange < partial
