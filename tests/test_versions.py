"""Version history, change audit and neighbouring rows against plain-Python
builds, with one key holding most of the versions so that it spans several
partitions, and on random versions over random partition counts."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statline.operators.versions import adjacent_rows, changed_columns, version_history
from tests.test_plans import plan_text

KEYS = ["player_id", "season", "week"]
SCHEMA = "player_id string, season bigint, week bigint, published_at timestamp, yards double, team string"
T0 = dt.datetime(2024, 9, 1)


def feed_rows():
    rows = []
    # The hot key: 600 versions, each yards value changes every third version.
    for i in range(600):
        rows.append(("hot", 2024, 1, T0 + dt.timedelta(minutes=i), float(i // 3), "BAL" if i % 5 else "NYJ"))
    # Ordinary keys, a NULL player, a NULL week, NaN and NULL values, copies.
    rows += [
        ("a", 2023, 2, T0, 10.0, "KC"),
        ("a", 2023, 2, T0 + dt.timedelta(hours=1), float("nan"), "KC"),
        ("a", 2023, 2, T0 + dt.timedelta(hours=2), float("nan"), None),
        ("a", 2023, 2, T0 + dt.timedelta(hours=2), float("nan"), None),
        ("b", 2024, 3, T0, None, "SF"),
        (None, 2024, 3, T0, 1.0, "SF"),
        (None, 2024, 3, T0 + dt.timedelta(days=1), 2.0, "SF"),
        ("c", 2024, None, T0, 5.0, "LV"),
        ("c", 2024, None, T0 + dt.timedelta(days=2), 5.0, "LV"),
    ]
    return rows


def same(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) and math.isnan(x):
        return isinstance(y, float) and math.isnan(y)
    return x == y


def brute_versions(rows):
    by_key = {}
    for r in set(rows):
        by_key.setdefault(r[:3], {})[r[3]] = r
    return {k: [v[t] for t in sorted(v)] for k, v in by_key.items()}


def test_history_and_audit_match_brute_force(spark):
    rows = feed_rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)

    got = {(r["player_id"], r["season"], r["week"], r["published_at"]): r["valid_to"] for r in version_history(df, KEYS).collect()}
    want = {}
    for key, vs in brute_versions(rows).items():
        for i, v in enumerate(vs):
            want[key + (v[3],)] = vs[i + 1][3] if i + 1 < len(vs) else None
    assert got == want

    got_changes = {
        (r["player_id"], r["season"], r["week"], r["published_at"]): (r["previous_published_at"], list(r["changed_columns"]))
        for r in changed_columns(df, KEYS).collect()
    }
    want_changes = {}
    for key, vs in brute_versions(rows).items():
        for prev, cur in zip(vs, vs[1:]):
            changed = sorted(name for name, i in (("team", 5), ("yards", 4)) if not same(prev[i], cur[i]))
            want_changes[key + (cur[3],)] = (prev[3], changed)
    assert got_changes == want_changes


def test_hot_key_spans_several_partitions(spark):
    df = spark.createDataFrame(feed_rows(), SCHEMA)
    order = [F.col(k).asc_nulls_first() for k in KEYS] + [F.col("published_at")]
    parts = df.repartitionByRange(8, *order).where(F.col("player_id") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
    out = adjacent_rows(df.dropDuplicates(KEYS + ["published_at"]), KEYS, "published_at", ["yards"], "__prev_")
    assert out.where(F.col("player_id") == "hot").where(F.col("__prev_published_at").isNull()).count() == 1


def test_no_window_is_partitioned_by_the_key(spark):
    df = spark.createDataFrame(feed_rows(), SCHEMA)
    text = plan_text(changed_columns(df, KEYS), "simple")
    assert "hashpartitioning(player_id" not in text
    assert "Window" in text


key_value = st.one_of(st.none(), st.sampled_from(["a", "b", "hot"]))
version = st.tuples(key_value, st.sampled_from([1, 2]), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 3)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(version, max_size=60), parts=st.integers(1, 9), following=st.booleans())
def test_adjacent_rows_match_brute_force(spark, rows, parts, following):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        df = spark.createDataFrame(
            [(k, w, T0 + dt.timedelta(minutes=m), v) for k, w, m, v in rows], "k string, w bigint, t timestamp, v bigint"
        ).dropDuplicates(["k", "w", "t"])
        out = adjacent_rows(df, ["k", "w"], "t", ["v"], "__n_", following=following)
        got = {(r["k"], r["w"], r["t"]): (r["__n_t"], r["__n_v"]) for r in out.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    first = {}
    for k, w, m, v in rows:
        first.setdefault((k, w, T0 + dt.timedelta(minutes=m)), v)
    by_key = {}
    for (k, w, t) in first:
        by_key.setdefault((k, w), []).append(t)
    want = {}
    for (k, w), times in by_key.items():
        times.sort(reverse=following)
        for i, t in enumerate(times):
            nt = times[i - 1] if i > 0 else None
            want[(k, w, t)] = (nt, None if nt is None else first[(k, w, nt)])
    # Which copy of a (k, w, t) survives deduplication is arbitrary, so only
    # compare values where every copy agrees.
    agreed = {key for key in first if len({v for k, w, m, v in rows if (k, w, T0 + dt.timedelta(minutes=m)) == key}) == 1}
    assert set(got) == set(want)
    for key, (nt, nv) in want.items():
        assert got[key][0] == nt
        if nt is not None and (key[0], key[1], nt) in agreed:
            assert got[key][1] == nv
