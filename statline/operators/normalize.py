"""Schema normalisation of weekly player records.

Each function is a ``DataFrame -> DataFrame`` transformation that only adds
projections to the plan, so a chain of them collapses into one ``Project``.
Which columns exist is decided from the schema while the plan is built,
never from the data.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.functions.numeric import coerce_long

log = logging.getLogger(__name__)


class MissingNameColumn(ValueError):
    """The feed has none of the player-name columns."""


def resolve_column(df: DataFrame, candidates: Sequence[str], required: bool = False) -> str | None:
    """The first of ``candidates`` present in ``df``; chosen by schema, not by
    value. Raises when ``required`` and none is present."""
    for name in candidates:
        if name in df.columns:
            return name
    if required:
        raise MissingNameColumn(f"none of {list(candidates)} in columns {df.columns}")
    return None


def select_existing(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Project the wanted columns that exist, in the wanted order."""
    present = [c for c in wanted if c in df.columns]
    return df.select(*present)


def alias_columns(
    df: DataFrame,
    aliases: dict[str, str] | None = None,
    defaults: dict[str, str] | None = None,
) -> DataFrame:
    """Add each absent column from its alias source, else from a text default.

    A column that already exists wins even where its value is NULL; the alias
    is a schema fallback, not a ``coalesce``.
    """
    aliases = spec.ALIASES if aliases is None else aliases
    defaults = spec.TEXT_DEFAULTS if defaults is None else defaults
    added: dict[str, Column] = {}
    for target, source in aliases.items():
        if target in df.columns:
            continue
        if source in df.columns:
            added[target] = F.col(source)
        elif target in defaults:
            added[target] = F.lit(defaults[target])
    return df.withColumns(added) if added else df


def column_origins(columns: Sequence[str], required: Sequence[str] | None = None) -> list[tuple[str, str, str | None]]:
    """How each required column is obtained from a source with ``columns``:
    ``(column, how, from_column)`` where how is present, aliased, zero or
    empty."""
    required = list(required) if required is not None else [
        "team",
        "opponent_team",
        "games",
        "attempts",
        "completions",
        "passing_yards",
        "passing_tds",
        "interceptions",
        "sacks",
        "rushing_yards",
        "rushing_tds",
        "fumbles_lost",
        "season",
        "week",
    ]
    out = []
    for name in required:
        if name in columns:
            out.append((name, "present", None))
        elif name in spec.ALIASES and spec.ALIASES[name] in columns:
            out.append((name, "aliased", spec.ALIASES[name]))
        elif name in spec.TEXT_DEFAULTS:
            out.append((name, "empty", None))
        else:
            out.append((name, "zero", None))
    return out


def ensure_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add each absent required numeric column as bigint zeros, and log which
    were added."""
    columns = spec.REQUIRED_NUMERIC if columns is None else columns
    missing = [c for c in columns if c not in df.columns]
    if missing:
        log.info("defaulted absent columns to 0: %s", ", ".join(missing))
        return df.withColumns({c: F.lit(0).cast(T.LongType()) for c in missing})
    return df


def coerce_ints(df: DataFrame, columns: Sequence[str] | None = None, keep_integral: Sequence[str] = ()) -> DataFrame:
    """Turn the columns into bigint: truncated toward zero; NULL, NaN and
    unparsable text become 0. Text is parsed only when it is a decimal number
    after trimming.

    Columns in ``keep_integral`` that are already bigint are left as they are;
    callers pass keys whose NULLs were filtered out upstream, so the result is
    the same and a filter on the key still reaches the Parquet scan.
    """
    columns = spec.REQUIRED_NUMERIC if columns is None else columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = {}
    for c in columns:
        if c not in types:
            continue
        if c in keep_integral and isinstance(types[c], T.LongType):
            continue
        out[c] = coerce_long(F.col(c), types[c])
    return df.withColumns(out)


def derive_totals(df: DataFrame, totals: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add each total as the sum of its two (already coerced) measures."""
    totals = spec.TOTALS if totals is None else totals
    return df.withColumns({name: F.col(a) + F.col(b) for name, (a, b) in totals.items()})


def normalize_weekly(df: DataFrame, keys_checked: bool = False) -> DataFrame:
    """Aliases, defaults, integer coercion and totals, in that order. With
    ``keys_checked`` (rows with a NULL season or week already removed, as in
    bronze) integer keys pass through unchanged."""
    keep = spec.PERIOD if keys_checked else ()
    return (
        df.transform(alias_columns)
        .transform(ensure_columns)
        .transform(lambda d: coerce_ints(d, keep_integral=keep))
        .transform(derive_totals)
    )


def gold_base(silver: DataFrame, entity: Sequence[str] | None = None) -> DataFrame:
    """Gold's base columns: team and opp default to '', measures and totals to
    0; keys pass unchanged."""
    entity = spec.ENTITY if entity is None else list(entity)
    measures = [F.coalesce(F.col(c), F.lit(0).cast(T.LongType())).cast(T.LongType()).alias(c) for c in spec.GOLD_MEASURES]
    return silver.select(
        *entity,
        "season",
        "week",
        F.coalesce(F.col("team"), F.lit("")).alias("team"),
        F.coalesce(F.col("opponent_team"), F.lit("")).alias("opp"),
        *measures,
    )
