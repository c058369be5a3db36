"""Sinks: partitioned Parquet, snapshots, catalog tables and CSV exports.

Every write is safe to repeat: partitioned writes use dynamic partition
overwrite, so a rerun replaces exactly the partitions it has rows for and
leaves the rest. Partitioned writes go through a rebalance so that adaptive
execution splits a skewed partition over several files and merges small ones.

Rows computed from a table's own partitions go back through
:func:`replace_partitions`. Overwriting removes a partition before the new one
is in place, so the new rows are staged and marked as pending first; after a
stop, :func:`finish_replacement` puts the staged copy in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep every value: empty strings stay quoted "" and are read
# back as empty strings, NULL is written as \N, surrounding spaces are kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_counted(write: Callable[..., None], df: DataFrame, *args, **options) -> int:
    """Write ``df`` with one of this module's functions and return its number of
    rows, which is counted on the way."""
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")), *args, **options)
    try:
        return seen.get["rows"]
    except Py4JJavaError:  # adaptive execution drops the count together with a plan that turns out empty
        return 0


def write_partitioned(
    df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite", sort_by: Sequence[str] = ()
) -> None:
    """Write Parquet partitioned by ``by``. In overwrite mode only the
    partitions that receive rows are replaced; empty input changes nothing.
    With ``sort_by``, rows inside each file are ordered by those columns, so
    Parquet row-group statistics let a filter on them skip most of a file."""
    out = df.hint("rebalance", *by)
    sort_by = [c for c in sort_by if c not in by and c in df.columns]
    if sort_by:
        # Partition columns lead, so the writer keeps this order instead of
        # sorting again by the partition columns alone.
        out = out.sortWithinPartitions(*by, *sort_by)
    out.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


PENDING_SCHEMA = "stage string, columns string, partition_by array<string>, sort_by array<string>"


def write_mark(spark: SparkSession, path: str, values: tuple | None, schema: str) -> None:
    """Keep one small record at ``path``, or none when ``values`` is ``None``."""
    spark.createDataFrame([values] if values else [], schema).coalesce(1).write.mode("overwrite").parquet(path)


def read_mark(spark: SparkSession, path: str, schema: str) -> Row | None:
    """The record last kept at ``path``, if any."""
    return spark.read.schema(schema).parquet(path).first() if exists(spark, path) else None


def _folder(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written at ``path``."""
    files, folder = _folder(spark, path)
    return files.exists(folder)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate rows that the calling job wrote itself."""
    files, folder = _folder(spark, path)
    files.delete(folder, True)


def replace_partitions(df: DataFrame, path: str, by: Sequence[str], sort_by: Sequence[str] = ()) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for.
    ``df`` may read the table itself. A stop at any point loses no row, as long
    as the next job calls :func:`finish_replacement` before it reads the table."""
    spark = df.sparkSession
    stage = f"{path}_staging/{uuid.uuid4().hex}"
    write_partitioned(df, stage, by, sort_by=sort_by)
    write_mark(spark, f"{path}_pending", (stage, df.schema.json(), list(by), list(sort_by)), PENDING_SCHEMA)
    finish_replacement(spark, path)
    remove_folder(spark, stage)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put staged partitions in place that a stopped job left pending."""
    pending = read_mark(spark, f"{path}_pending", PENDING_SCHEMA)
    if pending is None:
        return
    staged = read_parquet_or_none(spark, pending["stage"], T.StructType.fromJson(json.loads(pending["columns"])))
    if staged is not None:
        write_partitioned(staged, path, pending["partition_by"], sort_by=pending["sort_by"])
    write_mark(spark, f"{path}_pending", None, PENDING_SCHEMA)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet folder with declared column types, partition
    columns included, in the schema's column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_snapshot(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (), ranges: bool = False
) -> None:
    """Replace a whole Parquet dataset; ``sort_by`` as in
    :func:`write_partitioned`. With ``ranges``, each file of a partition also
    holds its own range of the sort columns, so a lookup reads few files; the
    input is scanned twice for that."""
    sort_by = [c for c in sort_by if c not in partition_by and c in df.columns]
    if ranges:
        out = df.repartitionByRange(*partition_by, *sort_by)
    else:
        out = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_by:
        out = out.sortWithinPartitions(*partition_by, *sort_by)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _sql_text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the catalog namespace if it is missing."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION {_sql_text(location)}")


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    namespace_root: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Point catalog table ``namespace.table`` at the Parquet data in ``path``
    with the declared column types, replacing an earlier definition, register
    its partitions and refresh cached metadata. Declaring the schema keeps
    partition columns at their own type (discovery would read ``season=2024``
    as an int)."""
    qualified = _declare_table(spark, name, path, namespace_root, schema, partition_by)
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {qualified} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def register_locations(
    spark: SparkSession,
    name: str,
    path: str,
    namespace_root: str,
    schema: T.StructType,
    column: str,
    locations: Mapping[int, str],
) -> None:
    """Point each partition of catalog table ``name``, partitioned by the
    number ``column``, at its own folder; partitions not named are dropped from
    the catalog. Folders are left as they are."""
    qualified = _declare_table(spark, name, path, namespace_root, schema, [column])
    known = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {qualified}").collect()}
    for value, folder in locations.items():
        at = f"PARTITION (`{column}` = {value})"
        change = f"{at} SET LOCATION" if f"{column}={value}" in known else f"ADD {at} LOCATION"
        spark.sql(f"ALTER TABLE {qualified} {change} {_sql_text(folder)}")
    for gone in known - {f"{column}={value}" for value in locations}:
        spark.sql(f"ALTER TABLE {qualified} DROP PARTITION (`{column}` = {gone.split('=')[1]})")
    spark.catalog.refreshTable(name)


def _declare_table(
    spark: SparkSession, name: str, path: str, namespace_root: str, schema: T.StructType, partition_by: Sequence[str]
) -> str:
    """Create the table unless it is already declared this way; returns its
    quoted name. An earlier definition of another kind is replaced."""
    namespace, _, table = name.partition(".")
    ensure_namespace(spark, namespace, f"{namespace_root.rstrip('/')}/{namespace}.db")
    qualified = f"`{namespace}`.`{table}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitioned = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    declaration = f"({columns}){partitioned} at {path}"
    if spark.catalog.tableExists(name):
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {qualified}").collect()}
        if properties.get("declaration") == declaration:
            return qualified
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(
        f"CREATE TABLE {qualified} ({columns}) USING parquet{partitioned} LOCATION {_sql_text(path)} "
        f"TBLPROPERTIES ('declaration' = {_sql_text(declaration)})"
    )
    return qualified


def table_lies_in(spark: SparkSession, name: str, folder: str) -> bool:
    """Whether a catalog table's data lies below ``folder``; also true if there is no such table."""
    if not spark.catalog.tableExists(name):
        return True
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return urlparse(described["data_type"]).path.startswith(urlparse(folder).path.rstrip("/") + "/")


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet dataset at ``path`` with declared types, or ``None`` when
    nothing has been written there yet."""
    return read_partitioned(spark, path, schema) if exists(spark, path) else None


# Text in exports: a backslash, line feed or carriage return is written as one of
# these pairs, so that a line of the file is a row and \\N means only NULL.
CSV_ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r"}


def _text_columns(schema: T.StructType, change) -> dict[str, Column]:
    return {f.name: change(F.col(f"`{f.name}`")) for f in schema.fields if isinstance(f.dataType, T.StringType)}


def _escaped(text: Column) -> Column:
    for plain, pair in CSV_ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(pair))
    return text


def _unescaped(text: Column) -> Column:
    for plain, pair in reversed(CSV_ESCAPES.items()):
        text = F.replace(text, F.lit(pair), F.lit(plain))
    return text


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Comma-separated export with a header that loses no value. One file only
    on request, since that funnels the whole table through one task."""
    out = df.withColumns(_text_columns(df.schema, _escaped))
    out = out.coalesce(1) if single_file else out
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an :func:`export_csv` folder back with declared names and types."""
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return rows.withColumns(_text_columns(schema, _unescaped))
