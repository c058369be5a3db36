"""Landed text records (an older, all-text generation of the weekly feed) and
logged refresh requests: normalising, stacking, schema reports and season-list
parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.functions.numeric import parse_number_text
from statline.functions.text import parse_seasons, seasons_valid
from statline.operators.normalize import column_origins, derive_totals
from statline.sources.tables import read_table

# Measures the landed records carry as text.
LANDED_MEASURES = ["passing_yards", "passing_tds", "interceptions", "rushing_yards", "rushing_tds", "fumbles_lost"]
# Required numerics the landed records lack; silver fills them with 0.
LANDED_ABSENT = ["games", "attempts", "completions", "sacks"]

LANDED_COLUMNS = [
    "file_name",
    "line_no",
    "published_at",
] + spec.SILVER_COLUMNS


def coerce_landed(landed: DataFrame) -> DataFrame:
    """Landed lines with a season and week as silver-shaped typed rows: text
    numbers truncated toward zero, anything unparsable 0 (``carries`` stays
    NULL), team '', and ``published_at`` the landing time."""
    zero = F.lit(0).cast(T.LongType())
    typed = landed.where(F.col("season").isNotNull() & F.col("week").isNotNull()).select(
        "file_name",
        "line_no",
        F.col("landed_at").alias("published_at"),
        F.col("player_name").alias("player_display_name"),
        "player_id",
        F.coalesce(parse_number_text(F.col("season")), zero).alias("season"),
        F.coalesce(parse_number_text(F.col("week")), zero).alias("week"),
        F.lit("").alias("team"),
        F.col("opponent").alias("opponent_team"),
        *[zero.alias(c) for c in ["games", "attempts", "completions"]],
        *[F.coalesce(parse_number_text(F.col(c)), zero).alias(c) for c in ["passing_yards", "passing_tds", "interceptions"]],
        parse_number_text(F.col("carries")).alias("carries"),
        *[F.coalesce(parse_number_text(F.col(c)), zero).alias(c) for c in ["rushing_yards", "rushing_tds", "fumbles_lost"]],
        zero.alias("sacks"),
    )
    return derive_totals(typed)


def coerce_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed text records normalised to silver's typed columns."""
    return coerce_landed(read_table(spark, data_dir, "landed_weeks"))


def _as_text(c: str, data_type: T.DataType):
    """A value as text: integers in plain digits, doubles with at least one
    decimal ('12.0', 'NaN'), text unchanged."""
    if isinstance(data_type, T.StringType):
        return F.col(c)
    return F.col(c).cast(T.StringType())


def union_generations(typed: DataFrame, landed: DataFrame) -> DataFrame:
    """Stack two generations of the weekly feed by column name. Columns typed
    differently become text so that no value is parsed or lost; a column
    missing from one side is NULL in its rows."""
    left_types = {f.name: f.dataType for f in typed.schema.fields}
    right_types = {f.name: f.dataType for f in landed.schema.fields}
    conflicts = {c for c in left_types if c in right_types and left_types[c] != right_types[c]}
    left = typed.select(*[(_as_text(c, left_types[c]) if c in conflicts else F.col(c)).alias(c) for c in typed.columns])
    right = landed.select(*[(_as_text(c, right_types[c]) if c in conflicts else F.col(c)).alias(c) for c in landed.columns])
    return left.unionByName(right, allowMissingColumns=True)


def union_feed_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed weekly feed and the landed text records in one frame."""
    return union_generations(read_table(spark, data_dir, "player_weeks"), read_table(spark, data_dir, "landed_weeks"))


def defaulted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each column silver requires is obtained from each weekly source:
    present, aliased (with the source column), zero or empty. Depends on the
    schemas only; no data is scanned."""
    rows = []
    for source in ("player_weeks", "landed_weeks"):
        columns = read_table(spark, data_dir, source).columns
        rows += [(source, name, how, origin) for name, how, origin in column_origins(columns)]
    schema = "source string, column_name string, how string, from_column string"
    return spark.createDataFrame(rows, schema)


def parse_request_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refresh request's typed season list as an array of seasons."""
    requests = read_table(spark, data_dir, "refresh_requests")
    return requests.select("request_id", parse_seasons(F.col("years")).alias("seasons"), seasons_valid(F.col("years")).alias("valid"))


# Reference SQL (DuckDB) over the landed tables.


def _num_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
        f"THEN CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) "
        f"ELSE CAST(trunc(CAST({t} AS DOUBLE)) AS BIGINT) END END"
    )


COERCE_LANDED_RECORDS_SQL = f"""
SELECT file_name, line_no, published_at, player_display_name, player_id, season, week, team, opponent_team,
       games, attempts, completions, passing_yards, passing_tds, interceptions, carries, rushing_yards,
       rushing_tds, fumbles_lost, sacks,
       passing_yards + rushing_yards AS total_yards, passing_tds + rushing_tds AS total_tds,
       interceptions + fumbles_lost AS turnovers
FROM (
  SELECT file_name, line_no, landed_at AS published_at, player_name AS player_display_name, player_id,
         coalesce({_num_sql("season")}, 0) AS season, coalesce({_num_sql("week")}, 0) AS week,
         '' AS team, opponent AS opponent_team, CAST(0 AS BIGINT) AS games, CAST(0 AS BIGINT) AS attempts,
         CAST(0 AS BIGINT) AS completions,
         coalesce({_num_sql("passing_yards")}, 0) AS passing_yards,
         coalesce({_num_sql("passing_tds")}, 0) AS passing_tds,
         coalesce({_num_sql("interceptions")}, 0) AS interceptions,
         {_num_sql("carries")} AS carries,
         coalesce({_num_sql("rushing_yards")}, 0) AS rushing_yards,
         coalesce({_num_sql("rushing_tds")}, 0) AS rushing_tds,
         coalesce({_num_sql("fumbles_lost")}, 0) AS fumbles_lost,
         CAST(0 AS BIGINT) AS sacks
  FROM landed_weeks WHERE season IS NOT NULL AND week IS NOT NULL
) t
"""

PARSE_REQUEST_SEASONS_SQL = """
WITH items AS (
  SELECT request_id, years,
         list_filter(list_transform(string_split(years, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') AS it
  FROM refresh_requests
)
SELECT request_id,
       CASE WHEN years IS NOT NULL AND list_bool_and(list_transform(it, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))) IS NOT FALSE
            THEN list_transform(it, lambda x: CAST(x AS BIGINT)) END AS seasons,
       years IS NOT NULL AND coalesce(list_bool_and(list_transform(it, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))), true) AS valid
FROM items
"""
