"""Data-quality checks over keyed weekly tables.

All six checks run in one job: rows are grouped by key once (combined
map-side, so a hot key costs one row per map task), every per-row rule is
counted inside the same groups, and a final global aggregation yields the
six counts. Each report row is ``(check, violations, passed)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec

# The counts a report is made of. They add up over any split by key columns.
COUNTS = ["rows", "dup_keys", "null_keys", "bad_season", "bad_week", "bad_total"]

CHECKS = [
    "not_empty",
    "unique_keys",
    "not_null_keys",
    "season_min",
    "week_range",
    "total_yards_non_negative",
]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


class QualityGateError(RuntimeError):
    """Raised by a gate when at least one check failed; carries the report."""

    def __init__(self, report: DataFrame, failed: list[str]):
        super().__init__(f"quality checks failed: {', '.join(failed)}")
        self.report = report
        self.failed = failed


@dataclass(frozen=True)
class Bounds:
    min_season: int = spec.MIN_SEASON
    min_week: int = spec.MIN_WEEK
    max_week: int = spec.MAX_WEEK
    min_total_yards: int = 0


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def key_stats(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    total: Column | str = "total_yards",
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Per key: its row count and the per-row violation counts of its rows.

    Summing these over keys gives the report; keeping them lets a stream add
    batches key by key.
    """
    keys = spec.KEYS if keys is None else list(keys)
    total_col = F.col(total) if isinstance(total, str) else total
    season, week = F.col("season"), F.col("week")
    return df.select(
        *keys,
        total_col.alias("__total"),
    ).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.col("__total").isNull() | (F.col("__total") < F.lit(bounds.min_total_yards))).alias("bad_total"),
    ).select(
        *keys,
        "rows",
        (F.col("rows") * sum(F.col(k).isNull().cast(T.LongType()) for k in keys)).alias("null_keys"),
        F.when(season.isNull() | (season < F.lit(bounds.min_season)), F.col("rows")).otherwise(0).alias("bad_season"),
        F.when(~F.coalesce(week.between(bounds.min_week, bounds.max_week), F.lit(False)), F.col("rows"))
        .otherwise(0)
        .alias("bad_week"),
        "bad_total",
    )


def totals_from_key_stats(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The six counts: rows, keys seen more than once, NULL key cells and rows
    breaking each bound. One row in all, or one for each value of the key
    columns ``by``."""
    return stats.groupBy(*by).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.count_if(F.col("rows") > 1).alias("dup_keys"),
        F.coalesce(F.sum("null_keys"), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum("bad_season"), F.lit(0)).alias("bad_season"),
        F.coalesce(F.sum("bad_week"), F.lit(0)).alias("bad_week"),
        F.coalesce(F.sum("bad_total"), F.lit(0)).alias("bad_total"),
    )


def report_from_totals(totals: DataFrame) -> DataFrame:
    """The six-row report, in check order, from one row of counts."""
    counts = [
        F.when(F.col("rows") == 0, 1).otherwise(0),
        F.col("dup_keys"),
        F.col("null_keys"),
        F.col("bad_season"),
        F.col("bad_week"),
        F.col("bad_total"),
    ]
    rows = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(name).alias("check"), c.cast(T.LongType()).alias("violations"))
            for i, (name, c) in enumerate(zip(CHECKS, counts))
        ]
    )
    return (
        totals.select(F.inline(rows))
        .select("ord", "check", "violations", (F.col("violations") == 0).alias("passed"))
        .orderBy("ord")
        .drop("ord")
    )


def report_from_key_stats(stats: DataFrame) -> DataFrame:
    """Reduce per-key statistics to the six-row report, in check order."""
    return report_from_totals(totals_from_key_stats(stats))


def quality_report(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    total: Column | str = "total_yards",
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """The six checks on ``df``, always all of them: not_empty, unique_keys
    (keys occurring more than once), not_null_keys (NULL key cells),
    season_min, week_range and total_yards_non_negative (a NULL fails)."""
    return report_from_key_stats(key_stats(df, keys, total, bounds))


def failed_checks(report: DataFrame) -> list[str]:
    """Names of the failed checks; the report is at most six rows."""
    return [r["check"] for r in report.where(~F.col("passed")).select("check").collect()]


def gate(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityGateError` if any check failed, else return the
    report."""
    failed = failed_checks(report)
    if failed:
        raise QualityGateError(report, failed)
    return report


def raw_total_yards(df: DataFrame) -> Column:
    """Passing plus rushing yards of a raw feed row; NULL when either is NULL
    or NaN."""
    p, r = F.col("passing_yards").cast(T.DoubleType()), F.col("rushing_yards").cast(T.DoubleType())
    return F.when(F.isnan(p) | F.isnan(r), F.lit(None).cast(T.DoubleType())).otherwise(p + r)


def quarantine_reasons(df: DataFrame, bounds: Bounds = Bounds()) -> Column:
    """Sorted names of the row rules a raw weekly feed row breaks."""
    double_measures = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    season, week = F.col("season"), F.col("week")
    nan_any = F.lit(False)
    for c in double_measures:
        nan_any = nan_any | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    fractional = F.lit(False)
    for c in ("passing_yards", "rushing_yards", "receiving_yards"):
        if c in df.columns:
            v = F.col(c)
            fractional = fractional | F.coalesce(~F.isnan(v) & (v != F.floor(v)), F.lit(False))
    rules = [
        ("fractional_yards", fractional),
        ("nan_measure", nan_any),
        ("null_season", season.isNull()),
        ("null_week", week.isNull()),
        ("season_below_min", season.isNotNull() & (season < bounds.min_season)),
        ("week_out_of_range", week.isNotNull() & ~week.between(bounds.min_week, bounds.max_week)),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
