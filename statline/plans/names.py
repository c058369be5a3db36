"""Player names as people type them, matched to player ids.

Names in refresh requests and landed files differ from the feed's in case,
surrounding space and Unicode form. Both sides get a common key. Spark has no
function for Unicode forms, so the key is made in Python, over Arrow batches
of distinct names only: a name on a million rows is normalised once.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.sources.tables import read_table


def normal_name(name: str) -> str:
    """A name composed (NFC), without surrounding white space and in lower case,
    letter by letter: a final sigma has no form of its own."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).strip().replace("Σ", "σ").lower())


def name_key(name: Column) -> Column:
    """:func:`normal_name` of a text column; null stays null."""

    @F.arrow_udf("string")
    def run(names: pa.Array) -> pa.Array:
        return pa.array([None if n is None else normal_name(n) for n in names.to_pylist()], pa.string())

    return run(name)


def resolve_names(typed: DataFrame, roster: DataFrame) -> DataFrame:
    """``typed`` (typed_name, and any columns of its own) with the sorted ids of
    the players in ``roster`` (name, player_id) of that name, and whether it is
    'unique', 'ambiguous' or 'unknown'. Each typed_name should come once."""
    known = roster.where("name IS NOT NULL AND player_id IS NOT NULL").select("name", "player_id").distinct()
    by_key = known.select(name_key(F.col("name")).alias("_key"), "player_id").groupBy("_key").agg(
        F.array_sort(F.collect_set("player_id")).alias("player_ids")
    )
    matched = typed.withColumn("_key", name_key(F.col("typed_name"))).join(by_key, "_key", "left").drop("_key")
    ids = F.coalesce("player_ids", F.array().cast("array<string>"))
    status = F.when(F.size(ids) == 0, "unknown").when(F.size(ids) == 1, "unique").otherwise("ambiguous")
    return matched.withColumns({"player_ids": ids, "status": status})


def resolve_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name typed in refresh requests or landed files with the players it
    stands for, and how often either has it."""
    requests = read_table(spark, data_dir, "refresh_requests").select(F.col("player").alias("typed_name"), F.lit(1).alias("r"))
    landed = read_table(spark, data_dir, "landed_weeks").select(F.col("player_name").alias("typed_name"), F.lit(0).alias("r"))
    typed = requests.unionByName(landed).where("typed_name IS NOT NULL").groupBy("typed_name").agg(
        F.sum("r").alias("requests"), F.sum(1 - F.col("r")).alias("landed_lines")
    )
    roster = read_table(spark, data_dir, "player_weeks").select(F.col("player_display_name").alias("name"), "player_id")
    return resolve_names(typed, roster).select("typed_name", "player_ids", "status", "requests", "landed_lines")


# Reference SQL (DuckDB) over the landed tables.


def _key_sql(name: str) -> str:
    return f"nfc_normalize(lower(regexp_replace(nfc_normalize({name}), '^\\s+|\\s+$', '', 'g')))"


RESOLVE_PLAYER_NAMES_SQL = f"""
WITH typed AS (
  SELECT typed_name, CAST(sum(r) AS BIGINT) AS requests, CAST(sum(1 - r) AS BIGINT) AS landed_lines
  FROM (SELECT player AS typed_name, 1 AS r FROM refresh_requests
        UNION ALL SELECT player_name, 0 FROM landed_weeks) t
  WHERE typed_name IS NOT NULL GROUP BY typed_name
), known AS (
  SELECT {_key_sql("player_display_name")} AS name_key, list_sort(list(DISTINCT player_id)) AS player_ids
  FROM player_weeks WHERE player_display_name IS NOT NULL GROUP BY 1
)
SELECT typed_name, coalesce(player_ids, []) AS player_ids,
       CASE coalesce(len(player_ids), 0) WHEN 0 THEN 'unknown' WHEN 1 THEN 'unique' ELSE 'ambiguous' END AS status,
       requests, landed_lines
FROM typed LEFT JOIN known ON {_key_sql("typed_name")} = name_key
"""
