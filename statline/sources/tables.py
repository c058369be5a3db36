"""Scans of the landed feeds.

Scans are plain ``spark.read.parquet`` calls; filters written on the
returned frames reach the Parquet reader as pushed filters, and only the
columns a query uses are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.numeric import INTEGER_TEXT

FEED_TABLES = ("play_feed", "player_weeks", "landed_weeks", "refresh_requests")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def parse_season_list(seasons: str | Iterable[int | str] | None) -> list[int] | None:
    """Seasons from a comma-separated string or an iterable; items are trimmed
    and blank items skipped. ``None`` means every season."""
    if seasons is None:
        return None
    items = seasons.split(",") if isinstance(seasons, str) else list(seasons)
    out = []
    for item in items:
        text = str(item).strip()
        if not text:
            continue
        if not re.match(INTEGER_TEXT, text):
            raise ValueError(f"not a season: {item!r}")
        out.append(int(text))
    return out


def scan_weekly_feed(spark: SparkSession, data_dir: str, seasons=None) -> DataFrame:
    """The weekly player feed, optionally limited to a list of seasons."""
    df = read_table(spark, data_dir, "player_weeks")
    chosen = parse_season_list(seasons)
    return df if chosen is None else df.where(F.col("season").isin(chosen))


def scan_plays(spark: SparkSession, data_dir: str, seasons=None) -> DataFrame:
    """The play-by-play feed, optionally limited to a list of seasons."""
    df = read_table(spark, data_dir, "play_feed")
    chosen = parse_season_list(seasons)
    return df if chosen is None else df.where(F.col("season").isin(chosen))


class NoBronzeData(FileNotFoundError):
    """Bronze has no data yet; run the ingest first."""


def scan_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Every ``season=*/week=*`` partition of a bronze folder, with the schema
    merged across files. Fails clearly when nothing has been landed."""
    try:
        df = spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as err:
        raise NoBronzeData(f"no bronze data in {path}; run the bronze ingest first") from err
    if not df.columns:
        raise NoBronzeData(f"no bronze data in {path}; run the bronze ingest first")
    return df


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A published catalog table, such as ``gold.player_weekly``."""
    return spark.table(name)
