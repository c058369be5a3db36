"""Record versions: keep the latest, list them, and audit what changed.

Keeping the latest version is an aggregation (``max`` of a struct led by the
ordering columns), not a ``row_number`` window: the aggregation combines rows
map-side before the shuffle, so a key repeated millions of times still sends
one row per map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statline.session import shared_dir

_ORDER_PREFIX = "__order_"


def latest_version(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the whole row that is greatest by ``order_by``.

    Rows tied on every ordering column must be copies for the result to be
    defined; remaining columns then only break ties between equal rows.
    NULL keys form groups of their own.
    """
    keys = list(keys)
    order_cols = [(F.col(o) if isinstance(o, str) else o).alias(f"{_ORDER_PREFIX}{i}") for i, o in enumerate(order_by)]
    others = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*order_cols, *[F.col(c) for c in others])).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, "__best.*").select(*df.columns)


def distinct_plays(plays: DataFrame) -> DataFrame:
    """Each play once, for rows that hold the play's key. Repeated deliveries
    are exact copies, so whole rows are compared: a hash aggregation, where
    keeping the first row of each key would sort."""
    return plays.distinct()


def adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    prefix: str,
    following: bool = False,
) -> DataFrame:
    """Each row of ``df`` with ``columns`` of the key's previous row in
    ``time_col`` order (``following=True``: the next row), as ``prefix`` +
    name; NULL where the key has no such row. ``df`` must be distinct on
    ``keys`` and ``time_col``; NULL keys form groups of their own.

    No key is gathered into one task. The rows are range-partitioned on
    (keys, time), so a key with millions of versions spans several
    partitions; each partition is ordered on its own, and the neighbour of a
    partition's first row comes from a table of each partition's last row
    (one row per partition). The range-partitioned rows are checkpointed so
    that every use sees the same partition numbers.
    """
    keys = list(keys)
    carried = list(dict.fromkeys(keys + [time_col] + list(columns)))
    time_order = F.col(time_col).desc_nulls_last() if following else F.col(time_col).asc_nulls_first()
    order = [F.col(k).asc_nulls_first() for k in keys] + [time_order]
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)

    in_part = Window.partitionBy("__part").orderBy(*order)
    local = ranged.select(
        "*",
        F.row_number().over(in_part).alias("__pos"),
        *[F.lag(c).over(in_part).alias(f"__lag_{c}") for c in carried],
    )
    last_in_part = local.groupBy("__part").agg(
        F.max_by(F.struct(*[F.col(c) for c in carried]), "__pos").alias("__last")
    )
    # One row per partition of the range sort, so this window and the
    # broadcast below are bounded by the partition count, not the data.
    before = last_in_part.select(
        "__part", F.lag("__last").over(Window.orderBy("__part")).alias("__before")
    )
    stitched = local.join(F.broadcast(before), "__part", "left")
    first = F.col("__pos") == 1
    neighbour = {c: F.when(first, F.col(f"__before.{c}")).otherwise(F.col(f"__lag_{c}")) for c in carried}
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & neighbour[k].eqNullSafe(F.col(k))
    same_key = same_key & neighbour[time_col].isNotNull()
    return stitched.select(
        *df.columns,
        *[F.when(same_key, neighbour[c]).alias(f"{prefix}{c}") for c in carried if c not in keys],
    )


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str = "published_at",
) -> DataFrame:
    """Every distinct version with the interval in which it was current.

    Rows equal in ``keys`` and ``time_col`` are copies and count once.
    ``valid_to`` is the next version's time, NULL for the latest.
    """
    keys = list(keys)
    versions = df.dropDuplicates(keys + [time_col])
    nxt = adjacent_rows(versions, keys, time_col, [], "__next_", following=True)
    return (
        nxt.withColumn("valid_from", F.col(time_col))
        .withColumn("valid_to", F.col(f"__next_{time_col}"))
        .withColumn("is_current", F.col("valid_to").isNull())
        .drop(f"__next_{time_col}")
    )


def changed_columns(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str = "published_at",
) -> DataFrame:
    """One row per pair of consecutive versions of a key, with the sorted
    names of the columns whose values differ. NULL against a value is a
    change; NULL against NULL and NaN against NaN are not."""
    keys = list(keys)
    compared = sorted(c for c in df.columns if c not in keys and c != time_col)
    versions = df.dropDuplicates(keys + [time_col])
    with_prev = adjacent_rows(versions, keys, time_col, compared, "__prev_")
    diffs = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__prev_{c}")), F.lit(c)) for c in compared])
    return with_prev.where(F.col(f"__prev_{time_col}").isNotNull()).select(
        *keys,
        F.col(f"__prev_{time_col}").alias(f"previous_{time_col}"),
        F.col(time_col),
        F.array_sort(F.array_compact(diffs)).alias("changed_columns"),
    )
