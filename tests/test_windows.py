"""Window and range operators against plain-Python builds."""

from __future__ import annotations

from statline.operators.windows import missing_weeks

SCHEMA = "player_id string, season bigint, week bigint"


def test_missing_weeks_over_long_and_short_spans(spark):
    # A far-out week (5000) makes a span of several chunks; NULL players form
    # a group of their own; a one-week gap and a season with no gap.
    rows = [
        ("a", 2024, 1), ("a", 2024, 3), ("a", 2024, 7), ("a", 2024, 5000),
        ("b", 2024, 2), ("b", 2024, 3),
        (None, 2023, 4), (None, 2023, 6),
        ("c", 2023, 9),
    ]
    got = sorted((tuple(r) for r in missing_weeks(spark.createDataFrame(rows, SCHEMA), chunk=64).collect()), key=repr)
    played = {}
    for p, s, w in rows:
        played.setdefault((p, s), set()).add(w)
    want = sorted(
        ((p, s, w) for (p, s), weeks in played.items() for w in range(min(weeks) + 1, max(weeks)) if w not in weeks),
        key=repr,
    )
    assert len(want) == (4999 - 2 + 1) - 2 + 1
    assert got == want
