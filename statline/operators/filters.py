"""Row filters and output ordering of the weekly tables.

Each is a plain ``where`` or ``orderBy`` so that Catalyst pushes it as far
down as it can: player and season filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline import spec


def filter_player(df: DataFrame, players: Sequence[str] | None, name_column: str) -> DataFrame:
    """Rows whose name equals a listed name exactly (case, spaces and Unicode
    form count; NULL never matches). ``None`` keeps every player."""
    return df if players is None else df.where(F.col(name_column).isin(list(players)))


def filter_passer(plays: DataFrame, passers: Sequence[str] | None) -> DataFrame:
    """Plays of the listed abbreviated passer names, or of any passer when
    ``None``; a missing passer never matches."""
    if passers is None:
        return plays.where(F.col("passer").isNotNull())
    return plays.where(F.col("passer").isin(list(passers)))


def filter_season(df: DataFrame, seasons: Sequence[int] | None) -> DataFrame:
    """Rows of the listed seasons; ``None`` keeps every season."""
    return df if seasons is None else df.where(F.col("season").isin(list(seasons)))


def drop_null_keys(df: DataFrame, keys: Sequence[str] = spec.PERIOD) -> DataFrame:
    """Rows whose keys are all present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def sort_timeline(df: DataFrame, entity: Sequence[str] | None = None) -> DataFrame:
    """Entity, then season, then week, ascending with NULLs last; applied only
    to final output."""
    entity = spec.ENTITY if entity is None else list(entity)
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in entity + spec.PERIOD])
