"""Sinks keep values and types and replace only what they should."""

from __future__ import annotations

from statline import spec
from statline.sources import storage


def test_dynamic_partition_overwrite(spark, tmp_root):
    path = f"{tmp_root}/parts"
    schema = "season bigint, week bigint, v string"
    storage.write_partitioned(spark.createDataFrame([(2024, 1, "old1"), (2024, 2, "old2")], schema), path, ["season", "week"])
    storage.write_partitioned(spark.createDataFrame([(2024, 2, "new2")], schema), path, ["season", "week"])
    storage.write_partitioned(spark.createDataFrame([], schema), path, ["season", "week"])
    back = storage.read_partitioned(spark, path, spark.createDataFrame([], schema).schema)
    assert sorted(tuple(r) for r in back.collect()) == [(2024, 1, "old1"), (2024, 2, "new2")]


def test_csv_round_trip_keeps_every_value(spark, tmp_root):
    # Made-up gold rows with an empty team, padded text and long doubles.
    rows = [
        ("p1", 2024, 3, "", " x ", 12000000, 0, 0, 0, 0, 0, 12000000, 0, 0, 318.6666666666667, 1.3333333333333333, 0.1),
        ("p,2", 2024, 4, 'a"b', "", -5, 0, 0, 0, 0, 0, -5, 0, 0, -2.5, 0.0, 1e-7),
    ]
    gold = spark.createDataFrame(rows, spec.GOLD_SCHEMA)
    storage.export_csv(gold, f"{tmp_root}/csv")
    back = storage.read_csv(spark, f"{tmp_root}/csv", spec.GOLD_SCHEMA)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in gold.collect())
    text = "".join(spark.read.text(f"{tmp_root}/csv").toPandas()["value"])
    # Integers are written in plain digits, never in exponent form.
    assert "12000000" in text and "1.2E7" not in text


def test_register_table(spark, tmp_root):
    gold = spark.createDataFrame([("p", 2024, 1, "", "", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0)], spec.GOLD_SCHEMA)
    storage.write_snapshot(gold, f"{tmp_root}/gold", ["season"])
    storage.register_table(spark, "gold.player_weekly", f"{tmp_root}/gold", f"{tmp_root}/catalog", spec.GOLD_SCHEMA, ["season"])
    table = spark.table("gold.player_weekly")
    assert table.count() == 1
    assert dict((f.name, f.dataType) for f in table.schema.fields) == dict((f.name, f.dataType) for f in spec.GOLD_SCHEMA.fields)


def test_scan_bronze_fails_clearly_when_empty(spark, tmp_root):
    import os

    import pytest

    from statline.sources.tables import NoBronzeData, scan_bronze

    with pytest.raises(NoBronzeData):
        scan_bronze(spark, f"{tmp_root}/missing")
    os.makedirs(f"{tmp_root}/empty")
    with pytest.raises(NoBronzeData):
        scan_bronze(spark, f"{tmp_root}/empty")
    schema = "player_id string, v bigint, season bigint, week bigint"
    storage.write_partitioned(spark.createDataFrame([("p", 1, 2024, 1)], schema), f"{tmp_root}/b", ["season", "week"])
    assert scan_bronze(spark, f"{tmp_root}/b").count() == 1


def test_filters_and_timeline(spark):
    from statline.operators import filters

    df = spark.createDataFrame(
        [("b", 2024, 2, "Bo"), ("a", 2024, None, "Al"), ("a", 2023, 5, None), ("a", 2024, 1, "Al ")],
        "player_id string, season bigint, week bigint, name string",
    )
    assert [r["week"] for r in filters.sort_timeline(df).collect()] == [5, 1, None, 2]
    assert filters.drop_null_keys(df).count() == 3
    assert filters.filter_player(df, ["Al"], "name").count() == 1


def test_sorted_write_orders_rows_inside_each_file(spark, tmp_root):
    import glob

    import pyarrow.parquet as pq

    rows = [(f"p{(i * 7919) % 500:03d}", 2024 - i % 2, 1 + i % 5, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "player_id string, season bigint, week bigint, yards bigint").repartition(4)
    storage.write_partitioned(df, f"{tmp_root}/t", ["season"], sort_by=["player_id", "week", "season"])
    files = glob.glob(f"{tmp_root}/t/season=*/*.parquet")
    assert files
    for path in files:
        t = pq.read_table(path).to_pylist()
        keys = [(r["player_id"], r["week"]) for r in t]
        assert keys == sorted(keys)
    back = spark.read.parquet(f"{tmp_root}/t")
    assert back.count() == 3000
    assert sorted(tuple(r) for r in back.select("player_id", "season", "week", "yards").collect()) == sorted(rows)


def test_register_table_at_a_path_with_a_quote(spark, tmp_root):
    gold = spark.createDataFrame([("p", 2023, 2, "", "", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0)], spec.GOLD_SCHEMA)
    path = f"{tmp_root}/it's gold"
    storage.write_snapshot(gold, path, ["season"])
    storage.register_table(spark, "gold.quoted", path, f"{tmp_root}/cat'alog", spec.GOLD_SCHEMA, ["season"])
    assert [tuple(r) for r in spark.table("gold.quoted").select("player_id", "season").collect()] == [("p", 2023)]


def test_csv_keeps_line_breaks_and_backslashes(spark, tmp_root):
    # Made-up text with every character that CSV files treat specially.
    texts = ["a\nb", "c\r\nd", "\\N", "\\n", "\\", "\\\\b", 'say "x", y', " pad ", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    storage.export_csv(df, f"{tmp_root}/csv")
    back = storage.read_csv(spark, f"{tmp_root}/csv", df.schema)
    assert [r["text"] for r in back.orderBy("id").collect()] == texts
