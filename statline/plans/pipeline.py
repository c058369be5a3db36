"""Pipeline jobs: the scheduled weekly run, partition-scoped season refreshes,
logged refresh requests and silver upserts.

Storage under one root folder (on shared storage):

- ``bronze/``         weekly feed rows as landed, partitioned by season and week
- ``bronze_landed/``  landed text records, kept for good, one folder per batch
- ``quarantine_landed/``  damaged lines of landed files, one folder per batch
- ``silver/``         one row per (player, season, week) with lineage, by season
- ``gold/``           the current gold build, by season
- ``published/``      validated gold and its CSV export. A version's folder
                      holds the seasons that changed since the version before;
                      the catalog table ``gold.player_weekly`` points each
                      season at its latest
- ``checked/``        the check counts of each season of gold, and which seasons
                      were rebuilt since
- ``reports/``        each run's check report
- ``*_staging/``      merged rows written before they replace a partition

Every job is safe to stop and rerun. Merges go through staged copies, rebuilds
are marked until they are complete, and each job first finishes what a stopped
one left open. A failed check leaves the published gold and its CSV untouched.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline import spec
from statline.functions.text import parse_seasons, seasons_valid
from statline.operators import quality
from statline.operators.normalize import resolve_column
from statline.plans.landed import COERCE_LANDED_RECORDS_SQL, PARSE_REQUEST_SEASONS_SQL, coerce_landed
from statline.plans.layers import (
    GOLD_TABLE,
    TYPED_FEED_SQL,
    gold_sql,
    SILVER_SQL,
    SILVER_TABLE,
    SOURCE_LANDED,
    bronze_frame,
    gold_frame,
    keep_latest_versions,
    report_partitions,
    silver_columns,
    silver_lineage_schema,
    typed_feed_versions,
)
from statline.session import new_work_root
from statline.sources import storage
from statline.sources.tables import parse_season_list, read_table

log = logging.getLogger(__name__)


def new_run_id() -> str:
    """Sortable, unique id of one job run."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:6]


@dataclass(frozen=True)
class Layout:
    """Folders of one pipeline root."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def bronze_landed(self) -> str:
        return f"{self.root}/bronze_landed"

    @property
    def quarantine_landed(self) -> str:
        return f"{self.root}/quarantine_landed"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def manifest(self) -> str:
        return f"{self.root}/published/manifest"

    @property
    def rebuilding(self) -> str:
        return f"{self.root}/rebuilding"

    def gold_changes(self, version: str | None) -> str:
        return f"{self.root}/gold_changes/after={version}"

    @property
    def checked(self) -> str:
        return f"{self.root}/checked/counts"

    def unchecked(self, check_id: str | None) -> str:
        return f"{self.root}/checked/changes/after={check_id}"

    @property
    def catalog(self) -> str:
        return f"{self.root}/catalog"

    def published_gold(self, version: str) -> str:
        return f"{self.root}/published/gold/v={version}"

    def published_csv(self, version: str) -> str:
        return f"{self.root}/published/gold_csv/v={version}"

    def report(self, run_id: str) -> str:
        return f"{self.root}/reports/run={run_id}"

    def staging(self, label: str) -> str:
        return f"{self.root}/staging/{label}-{new_run_id()}"


# ---------------------------------------------------------------------------
# Layer steps
# ---------------------------------------------------------------------------


def _in_seasons(df: DataFrame, seasons: Sequence[int] | None) -> DataFrame:
    return df if seasons is None else df.where(F.col("season").isin(list(seasons)))


def read_bronze(spark: SparkSession, layout: Layout, schema: T.StructType, seasons: Sequence[int] | None = None) -> DataFrame | None:
    df = storage.read_parquet_or_none(spark, layout.bronze, schema)
    return None if df is None else _in_seasons(df, seasons)


def merge_into_bronze(
    spark: SparkSession, layout: Layout, new: DataFrame, seasons: Sequence[int] | None = None
) -> None:
    """Replace every bronze row sharing a (player, season, week) with ``new``'s
    rows, keep other players' rows in the same partitions, and touch only the
    partitions ``new`` has rows for."""
    storage.finish_replacement(spark, layout.bronze)
    old = read_bronze(spark, layout, new.schema, seasons)
    if old is None:
        merged = new
    else:
        parts = new.select("season", "week").distinct()
        in_parts = old.join(parts, ["season", "week"], "left_semi")
        kept = in_parts.join(new.select(*spec.KEYS).distinct(), spec.KEYS, "left_anti")
        merged = kept.unionByName(new)
    storage.replace_partitions(merged, layout.bronze, ["season", "week"], sort_by=spec.FILE_ORDER)
    report_bronze(spark, layout, new.schema, seasons)


def report_bronze(
    spark: SparkSession, layout: Layout, schema: T.StructType, seasons: Sequence[int] | None = None
) -> None:
    """Log the rows of each stored season and week, of ``seasons`` only when set."""
    bronze = read_bronze(spark, layout, schema, seasons)
    if bronze is not None:
        report_partitions(bronze)


def landed_versions(landed_rows: DataFrame) -> DataFrame:
    """Coerced landed records as silver versions with lineage; records
    without a player id are dropped."""
    coerced = coerce_landed(landed_rows).where(F.col("player_id").isNotNull())
    return coerced.select(
        *silver_columns(coerced),
        "published_at",
        F.lit(SOURCE_LANDED).alias("source"),
        "file_name",
        "line_no",
    )


def rebuild_silver(
    spark: SparkSession, layout: Layout, bronze_schema: T.StructType, seasons: Sequence[int] | None = None
) -> None:
    """Recompute silver from all of bronze (feed rows and landed records), for
    the given seasons only when ``seasons`` is set, and publish the table."""
    bronze = read_bronze(spark, layout, bronze_schema, seasons)
    versions = typed_feed_versions(bronze) if bronze is not None else None
    landed = storage.read_parquet_or_none(spark, layout.bronze_landed, landed_store_schema())
    if landed is not None:
        extra = _in_seasons(landed_versions(landed.drop("batch")), seasons)
        versions = extra if versions is None else versions.unionByName(extra)
    if versions is None:
        return
    silver = keep_latest_versions(versions)
    write = storage.write_snapshot if seasons is None else storage.write_partitioned
    rows = storage.write_counted(write, silver, layout.silver, ["season"], sort_by=spec.FILE_ORDER)
    log.info("silver: wrote %s rows", rows)
    storage.register_table(spark, SILVER_TABLE, layout.silver, layout.catalog, silver.schema, ["season"])


def read_silver(spark: SparkSession, layout: Layout, seasons: Sequence[int] | None = None) -> DataFrame | None:
    df = storage.read_parquet_or_none(spark, layout.silver, silver_lineage_schema())
    return None if df is None else _in_seasons(df, seasons)


def upsert_silver(spark: SparkSession, layout: Layout, versions: DataFrame, seasons: Sequence[int]) -> None:
    """Merge new versions into silver: per key the latest version wins, keys
    only in silver stay, new keys are inserted. Only ``seasons`` are read
    and rewritten, through a staged copy."""
    storage.finish_replacement(spark, layout.silver)
    current = read_silver(spark, layout, seasons)
    incoming = _in_seasons(versions, seasons)
    rows = incoming if current is None else current.unionByName(incoming)
    merged = keep_latest_versions(rows)
    storage.replace_partitions(merged, layout.silver, ["season"], sort_by=spec.FILE_ORDER)
    storage.register_table(spark, SILVER_TABLE, layout.silver, layout.catalog, merged.schema, ["season"])


CHANGES_SCHEMA = "season bigint"
REBUILD_SCHEMA = "seasons array<bigint>, bronze_columns string"


def rebuild(
    spark: SparkSession, layout: Layout, bronze_schema: T.StructType | None, seasons: Sequence[int] | None = None
) -> None:
    """Recompute silver and gold from bronze (gold alone without
    ``bronze_schema``), marked until complete: a stop leaves seasons missing,
    and :func:`finish_stopped_jobs` then repeats the rebuild."""
    columns = bronze_schema.json() if bronze_schema is not None else None
    wanted = list(seasons) if seasons is not None else None
    storage.write_mark(spark, layout.rebuilding, (wanted, columns), REBUILD_SCHEMA)
    if bronze_schema is not None:
        rebuild_silver(spark, layout, bronze_schema, seasons)
    rebuild_gold(spark, layout, seasons)
    storage.write_mark(spark, layout.rebuilding, None, REBUILD_SCHEMA)


def finish_stopped_jobs(spark: SparkSession, layout: Layout) -> None:
    """Complete the merges and the rebuild that a stopped job left open."""
    storage.finish_replacement(spark, layout.bronze)
    storage.finish_replacement(spark, layout.silver)
    left = storage.read_mark(spark, layout.rebuilding, REBUILD_SCHEMA)
    if left is not None:
        columns = left["bronze_columns"]
        rebuild(spark, layout, T.StructType.fromJson(json.loads(columns)) if columns else None, left["seasons"])


def rebuild_gold(spark: SparkSession, layout: Layout, seasons: Sequence[int] | None = None) -> None:
    """Recompute gold from silver, for the given seasons only when set. Rolling
    means never cross seasons, so a season is rebuilt alone."""
    changed = [(None,)] if seasons is None else [(season,) for season in seasons]
    changed = spark.createDataFrame(changed, CHANGES_SCHEMA).coalesce(1)
    changed.write.mode("append").json(layout.gold_changes(published_version(spark, layout)))
    checks = last_checks(spark, layout)
    changed.write.mode("append").json(layout.unchecked(checks and checks["check_id"]))
    silver = read_silver(spark, layout, seasons)
    if silver is None:
        return
    gold = gold_frame(silver.select(*silver_columns(silver)))
    write = storage.write_snapshot if seasons is None else storage.write_partitioned
    rows = storage.write_counted(write, gold, layout.gold, ["season"], sort_by=spec.FILE_ORDER)
    log.info("gold: wrote %s rows", rows)


def read_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    df = storage.read_parquet_or_none(spark, layout.gold, spec.GOLD_SCHEMA)
    return df if df is not None else spark.createDataFrame([], spec.GOLD_SCHEMA)


MANIFEST_SCHEMA = "version string, seasons map<bigint, string>"


def published_manifest(spark: SparkSession, layout: Layout) -> Row | None:
    """The latest published version, and for each season the version whose
    folder holds it. The last two manifests lie in two folders written in
    turn, so one is whole at any time."""
    found = [storage.read_mark(spark, f"{layout.manifest}/{slot}", MANIFEST_SCHEMA) for slot in (0, 1)]
    return max((m for m in found if m is not None), key=lambda m: m["version"], default=None)


def published_version(spark: SparkSession, layout: Layout) -> str | None:
    """The latest version of the published gold, if any."""
    manifest = published_manifest(spark, layout)
    return manifest["version"] if manifest else None


def unpublished_seasons(spark: SparkSession, layout: Layout) -> list[int] | None:
    """Seasons of gold rebuilt since the last publication; ``None`` means all."""
    version = published_version(spark, layout)
    changed = _noted_seasons(spark, layout.gold_changes(version))
    return None if version is None and changed != [] else changed


def _noted_seasons(spark: SparkSession, path: str) -> list[int] | None:
    """Seasons noted as rebuilt at ``path``; ``None`` means all."""
    if not storage.exists(spark, path):
        return []
    seasons = {r["season"] for r in spark.read.schema(CHANGES_SCHEMA).json(path).distinct().collect()}
    return None if None in seasons else sorted(seasons)


def publish_gold(spark: SparkSession, layout: Layout, version: str) -> None:
    """Copy the seasons of gold that changed since the last publication to a
    new version with its CSV export, then point the catalog table at them.
    Files of other seasons are neither read nor written."""
    before = published_manifest(spark, layout)
    changed = unpublished_seasons(spark, layout)
    gold = _in_seasons(read_gold(spark, layout), changed)
    storage.write_snapshot(gold, layout.published_gold(version), ["season"], sort_by=spec.FILE_ORDER, ranges=True)
    published = storage.read_partitioned(spark, layout.published_gold(version), spec.GOLD_SCHEMA)
    storage.export_csv(published, layout.published_csv(version))
    seasons = {} if changed is None else {s: v for s, v in before["seasons"].items() if s not in changed}
    seasons |= {r["season"]: version for r in published.select("season").distinct().collect()}  # one per folder
    slot = int(before is not None and before == storage.read_mark(spark, f"{layout.manifest}/0", MANIFEST_SCHEMA))
    storage.write_mark(spark, f"{layout.manifest}/{slot}", (version, seasons), MANIFEST_SCHEMA)
    register_gold(spark, layout)


def register_gold(spark: SparkSession, layout: Layout) -> None:
    """Point the catalog table at the published seasons."""
    manifest = published_manifest(spark, layout)
    folders = {s: f"{layout.published_gold(v)}/season={s}" for s, v in manifest["seasons"].items()}
    unpartitioned = f"{layout.root}/published/gold"
    storage.register_locations(spark, GOLD_TABLE, unpartitioned, layout.catalog, spec.GOLD_SCHEMA, "season", folders)


SEASON_COUNTS = ", ".join(["season bigint", "check_id string"] + [f"{c} bigint" for c in quality.COUNTS])
CHECKS_SCHEMA = f"check_id string, bounds array<bigint>, seasons array<struct<{SEASON_COUNTS}>>"


def last_checks(spark: SparkSession, layout: Layout) -> Row | None:
    """The last check's id and bounds, and the counts of every season of gold."""
    return storage.read_mark(spark, layout.checked, CHECKS_SCHEMA)


def check_gold(spark: SparkSession, layout: Layout, check_id: str, bounds: quality.Bounds = quality.Bounds()) -> DataFrame:
    """Bring the stored check counts up to date and return the report of all gold.

    Keys never cross seasons, so counts add up. Only seasons rebuilt since the
    last check are read, or all if its counts are missing or had other bounds.
    """
    last, limits = last_checks(spark, layout), list(asdict(bounds).values())
    changed = _noted_seasons(spark, layout.unchecked(last["check_id"])) if last and last["bounds"] == limits else None
    stats = quality.key_stats(_in_seasons(read_gold(spark, layout), changed), bounds=bounds)
    fresh = quality.totals_from_key_stats(stats, ["season"]).select("season", F.lit(check_id).alias("check_id"), *quality.COUNTS)
    kept = [] if changed is None else [tuple(s) for s in last["seasons"] if s["season"] not in changed]
    seasons = kept + [tuple(r) for r in fresh.collect()]  # one row for each season
    storage.write_mark(spark, layout.checked, (check_id, limits, seasons), CHECKS_SCHEMA)
    log.info("checked seasons of gold: %s", "all" if changed is None else changed)
    return quality.report_from_totals(season_checks(spark, layout).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in quality.COUNTS]))


def season_checks(spark: SparkSession, layout: Layout) -> DataFrame:
    """Each season's stored check counts, and the id of the check that counted them."""
    checks = last_checks(spark, layout)
    return spark.createDataFrame(checks["seasons"] if checks else [], SEASON_COUNTS)


def validate_and_publish(
    spark: SparkSession,
    layout: Layout,
    run_id: str,
    bounds: quality.Bounds = quality.Bounds(),
    on_failure: str = "raise",
) -> DataFrame:
    """Check the current gold, write the report, and publish only if every
    check passed. On failure the published gold stays as it was; with
    ``on_failure='raise'`` the run then ends with :class:`QualityGateError`."""
    report = check_gold(spark, layout, run_id, bounds)
    storage.write_snapshot(report.coalesce(1), layout.report(run_id))
    report = spark.read.schema(quality.REPORT_SCHEMA).parquet(layout.report(run_id))
    order = F.array_position(F.array(*[F.lit(c) for c in quality.CHECKS]), F.col("check"))
    report = report.orderBy(order)
    failed = quality.failed_checks(report)
    if not failed:
        publish_gold(spark, layout, run_id)
        return report
    log.warning("gold not published: checks failed: %s", ", ".join(failed))
    if on_failure == "raise":
        raise quality.QualityGateError(report, failed)
    return report


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def run_pipeline(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    seasons: str | Iterable[int] | None = None,
    bounds: quality.Bounds = quality.Bounds(),
    on_failure: str = "raise",
) -> DataFrame:
    """The scheduled run: bronze for the chosen seasons and all players, silver
    and gold over the whole bronze, then the checks; gold is published only
    when every check passes. Returns the check report."""
    layout = Layout(root)
    run_id = new_run_id()
    storage.finish_replacement(spark, layout.bronze)
    storage.finish_replacement(spark, layout.silver)
    bronze = bronze_frame(feed, seasons)
    written = storage.write_counted(
        storage.write_partitioned, bronze, layout.bronze, ["season", "week"], sort_by=spec.FILE_ORDER
    )
    log.info("bronze: wrote %s rows", written)
    report_bronze(spark, layout, bronze.schema, parse_season_list(seasons))
    rebuild(spark, layout, bronze.schema)
    return validate_and_publish(spark, layout, run_id, bounds, on_failure)


def refresh_seasons(
    spark: SparkSession,
    feed: DataFrame,
    root: str,
    seasons: str | Iterable[int] | None,
    players: Sequence[str] | None = None,
    bounds: quality.Bounds = quality.Bounds(),
    on_failure: str = "raise",
) -> DataFrame:
    """Re-ingest chosen seasons for chosen players into an existing bronze,
    rebuild silver and gold for those seasons, validate and publish. Returns
    the recomputed gold rows of those seasons for the refreshed players."""
    layout = Layout(root)
    chosen = parse_season_list(seasons)
    finish_stopped_jobs(spark, layout)
    new = bronze_frame(feed, chosen, players)
    merge_into_bronze(spark, layout, new, chosen)
    rebuild(spark, layout, new.schema, chosen)
    validate_and_publish(spark, layout, new_run_id(), bounds, on_failure)
    ids = new.select("player_id").distinct()
    return _in_seasons(read_gold(spark, layout), chosen).join(ids, "player_id", "left_semi")


REQUEST_OUTCOME_SCHEMA = "request_id bigint, status string, seasons array<bigint>, rows_ingested bigint"


def request_outcomes(feed: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcome of each refresh request, and the bronze rows the requests leave
    for the keys they touch.

    Requests are applied in ``request_id`` order, each replacing every bronze
    row of a (player, season, week) it re-ingests. The final rows of a touched
    key are therefore those of the last request touching it; that is computed
    set-wise with joins and aggregations instead of one job per request.
    """
    name = resolve_column(feed, spec.NAME_CANDIDATES, required=True)
    parsed = requests.select(
        "request_id",
        "player",
        parse_seasons(F.col("years")).alias("seasons"),
        seasons_valid(F.col("years")).alias("valid"),
    )
    wanted = parsed.where(F.col("valid") & F.col("player").isNotNull()).select(
        "request_id", "player", F.explode(F.array_distinct("seasons")).alias("season")
    )
    landed = bronze_frame(feed)
    by_name = landed.groupBy("season", F.col(name).alias("player")).agg(F.count(F.lit(1)).alias("rows"))
    matched = wanted.join(by_name, ["season", "player"])
    per_request = matched.groupBy("request_id").agg(F.sum("rows").alias("rows"))
    sorted_seasons = F.array_sort(F.array_distinct("seasons"))
    status = (
        F.when(~F.col("valid"), "invalid_years")
        .when(F.size("seasons") == 0, "no_seasons")
        .when(F.col("player").isNull() | (F.coalesce(F.col("rows"), F.lit(0)) == 0), "no_rows")
        .otherwise("applied")
    )
    outcomes = parsed.join(per_request, "request_id", "left").select(
        "request_id",
        status.alias("status"),
        F.when(F.col("valid"), sorted_seasons).alias("seasons"),
        F.when(status == "applied", F.col("rows")).otherwise(0).cast(T.LongType()).alias("rows_ingested"),
    )
    last = matched.groupBy("season", "player").agg(F.max("request_id").alias("req"))
    tagged = landed.join(last, (landed["season"] == last["season"]) & (landed[name] == last["player"])).select(
        landed["*"], last["req"]
    )
    winner = tagged.groupBy(*spec.KEYS).agg(F.max("req").alias("req"))
    rows = tagged.join(winner, spec.KEYS + ["req"], "left_semi").drop("req")
    return outcomes, rows


def refresh_from_requests(
    spark: SparkSession,
    feed: DataFrame,
    requests: DataFrame,
    root: str,
    bounds: quality.Bounds = quality.Bounds(),
    on_failure: str = "raise",
) -> DataFrame:
    """Apply logged refresh requests in order: merge into bronze, rebuild the
    touched seasons of silver and gold, validate and publish. Returns each
    request's outcome."""
    layout = Layout(root)
    finish_stopped_jobs(spark, layout)
    outcomes, rows = request_outcomes(feed, requests)
    stage = layout.staging("requested")
    storage.write_snapshot(rows, stage)
    staged = spark.read.schema(rows.schema).parquet(stage)
    # The touched seasons are a handful of values, bounded by the calendar.
    seasons = sorted(r["season"] for r in staged.select("season").distinct().collect())
    if seasons:
        merge_into_bronze(spark, layout, staged, seasons)
        rebuild(spark, layout, staged.schema, seasons)
        validate_and_publish(spark, layout, new_run_id(), bounds, on_failure)
    storage.remove_folder(spark, stage)
    return outcomes


def landed_store_schema() -> T.StructType:
    """Schema of landed lines kept in bronze, with the name of their batch."""
    text = ["player_name", "player_id", "season", "week", "opponent", "passing_yards", "passing_tds", "interceptions",
            "carries", "rushing_yards", "rushing_tds", "fumbles_lost"]
    return T.StructType(
        [
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.LongType()),
        ]
        + [T.StructField(c, T.StringType()) for c in text]
        + [T.StructField("batch", T.StringType())]
    )


LANDED_SCHEMA = T.StructType([f for f in landed_store_schema().fields if f.name != "batch"])


def append_landed(spark: SparkSession, layout: Layout, lines: DataFrame, batch: str) -> None:
    """Keep landed lines in bronze, one folder per batch. A name must stand for
    the same lines for good: a replayed batch rewrites its own folder only."""
    storage.write_partitioned(lines.select(*LANDED_SCHEMA.fieldNames()).withColumn("batch", F.lit(batch)),
                              layout.bronze_landed, ["batch"])


def merge_landed_versions(spark: SparkSession, layout: Layout, versions: DataFrame) -> None:
    """Merge landed versions, already kept in bronze, into silver and rebuild
    gold for their seasons."""
    # One value for each season folder of silver that the merge writes.
    seasons = sorted(r["season"] for r in versions.select("season").distinct().collect())
    if seasons:
        upsert_silver(spark, layout, versions, seasons)
        rebuild(spark, layout, None, seasons)


def merge_landed(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    bounds: quality.Bounds = quality.Bounds(),
    on_failure: str = "raise",
) -> None:
    """Keep landed lines in bronze for good, merge them into silver and gold,
    validate and publish. Lines without player, season or week are left out.
    Lines that bronze already has, by file and number, are not stored again."""
    layout = Layout(root)
    finish_stopped_jobs(spark, layout)
    usable = lines.select(*LANDED_SCHEMA.fieldNames()).dropna(subset=spec.KEYS).distinct()
    stored = storage.read_parquet_or_none(spark, layout.bronze_landed, landed_store_schema())
    fresh = usable if stored is None else usable.join(stored, ["file_name", "line_no"], "left_anti")
    append_landed(spark, layout, fresh, new_run_id())
    merge_landed_versions(spark, layout, landed_versions(usable))
    validate_and_publish(spark, layout, new_run_id(), bounds, on_failure)


def landed_outcomes(spark: SparkSession, lines: DataFrame, root: str, bronze_schema: T.StructType) -> DataFrame:
    """What became of each landed line: ``applied`` if silver holds its
    version, ``superseded`` if a later one, ``rejected`` without a key; with the
    player-week's total yards from the feed alone and with all corrections."""
    layout = Layout(root)
    once = lines.select(*LANDED_SCHEMA.fieldNames()).distinct()
    rejected = once.where(F.greatest(*[F.col(c).isNull() for c in spec.KEYS]))
    merged = landed_versions(once).select("file_name", "line_no", *spec.KEYS)
    bronze = read_bronze(spark, layout, bronze_schema)
    feed = keep_latest_versions(typed_feed_versions(bronze)).select(*spec.KEYS, F.col("total_yards").alias("feed_total_yards"))
    silver = read_silver(spark, layout).select(
        *spec.KEYS, "total_yards", F.col("file_name").alias("kept_file"), F.col("line_no").alias("kept_line")
    )
    kept = F.col("file_name").eqNullSafe(F.col("kept_file")) & F.col("line_no").eqNullSafe(F.col("kept_line"))
    outcomes = merged.join(silver, spec.KEYS, "left").join(feed, spec.KEYS, "left").select(
        "file_name", "line_no", *spec.KEYS, F.when(kept, "applied").otherwise("superseded").alias("outcome"),
        "feed_total_yards", "total_yards",
    )
    absent = F.lit(None).cast(T.LongType())
    return outcomes.unionByName(
        rejected.select(
            "file_name", "line_no", "player_id", absent.alias("season"), absent.alias("week"),
            F.lit("rejected").alias("outcome"), absent.alias("feed_total_yards"), absent.alias("total_yards"),
        )
    )


# ---------------------------------------------------------------------------
# Queries over the landed tables
# ---------------------------------------------------------------------------


def weekly_refresh_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The scheduled run over the whole feed; returns the check report. On the
    raw feed some checks fail, so gold is not published; the report is still
    returned."""
    root = root or new_work_root(spark, "weekly_run")
    try:
        return run_pipeline(spark, read_table(spark, data_dir, "player_weeks"), root)
    except quality.QualityGateError as err:
        return err.report


def refresh_seasons_query(
    spark: SparkSession,
    data_dir: str,
    seasons: Iterable[int] = (2024,),
    players: Sequence[str] | None = None,
    root: str | None = None,
) -> DataFrame:
    """A full weekly run, then a refresh of ``seasons`` for ``players`` (all
    when ``None``); returns the refreshed gold rows."""
    root = root or new_work_root(spark, "refresh_seasons")
    feed = read_table(spark, data_dir, "player_weeks")
    run_pipeline(spark, feed, root, on_failure="keep")
    return refresh_seasons(spark, feed, root, seasons, players, on_failure="keep")


def refresh_from_requests_query(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A full weekly run, then every logged refresh request merged into it;
    returns the outcome of each request."""
    root = root or new_work_root(spark, "refresh_requests")
    feed = read_table(spark, data_dir, "player_weeks")
    run_pipeline(spark, feed, root, on_failure="keep")
    return refresh_from_requests(
        spark,
        feed,
        read_table(spark, data_dir, "refresh_requests"),
        root,
        on_failure="keep",
    )


def upsert_silver_corrections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build silver from the weekly feed, then merge the landed records into
    it by player-week and rebuild gold for the changed seasons. Returns silver
    with each row's publication time and source."""
    root = root or new_work_root(spark, "upsert_silver")
    run_pipeline(spark, read_table(spark, data_dir, "player_weeks"), root, on_failure="keep")
    merge_landed(spark, read_table(spark, data_dir, "landed_weeks"), root, on_failure="keep")
    silver = read_silver(spark, Layout(root))
    return silver.select(*silver_columns(silver), "published_at", "source")


def merge_landed_corrections(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """A weekly run, then all landed records merged for good; returns what
    became of each landed line."""
    root = root or new_work_root(spark, "landed_corrections")
    feed, lines = read_table(spark, data_dir, "player_weeks"), read_table(spark, data_dir, "landed_weeks")
    run_pipeline(spark, feed, root, on_failure="keep")
    merge_landed(spark, lines, root, on_failure="keep")
    return landed_outcomes(spark, lines, root, bronze_frame(feed).schema)


# Reference SQL (DuckDB) over the landed tables.

REFRESH_FROM_REQUESTS_SQL = f"""
WITH p AS (
  SELECT r.request_id, r.player, s.seasons, s.valid
  FROM refresh_requests r JOIN ({PARSE_REQUEST_SEASONS_SQL}) s USING (request_id)
), cnt AS (
  SELECT p.request_id, count(*) AS n
  FROM p JOIN player_weeks w ON w.player_display_name = p.player AND list_contains(p.seasons, w.season)
  WHERE p.valid AND w.season IS NOT NULL AND w.week IS NOT NULL
  GROUP BY p.request_id
), o AS (
  SELECT p.request_id,
         CASE WHEN NOT p.valid THEN 'invalid_years'
              WHEN len(p.seasons) = 0 THEN 'no_seasons'
              WHEN p.player IS NULL OR coalesce(cnt.n, 0) = 0 THEN 'no_rows'
              ELSE 'applied' END AS status,
         CASE WHEN p.valid THEN list_sort(list_distinct(p.seasons)) END AS seasons,
         cnt.n
  FROM p LEFT JOIN cnt USING (request_id)
)
SELECT request_id, status, seasons, CAST(CASE WHEN status = 'applied' THEN n ELSE 0 END AS BIGINT) AS rows_ingested
FROM o
"""

CORRECTED_SILVER_SQL = f"""
SELECT * FROM (
  SELECT *, 'feed' AS source, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no
  FROM ({TYPED_FEED_SQL}) f
  UNION ALL BY NAME
  SELECT * EXCLUDE (file_name, line_no), 'landed' AS source, file_name, line_no
  FROM ({COERCE_LANDED_RECORDS_SQL}) l WHERE player_id IS NOT NULL
) v
QUALIFY row_number() OVER (PARTITION BY player_id, season, week
                           ORDER BY published_at DESC, source = 'landed' DESC,
                                    file_name DESC NULLS LAST, line_no DESC NULLS LAST) = 1
"""

UPSERT_SILVER_CORRECTIONS_SQL = f"SELECT * EXCLUDE (file_name, line_no) FROM ({CORRECTED_SILVER_SQL}) kept"

MERGE_LANDED_CORRECTIONS_SQL = f"""
SELECT l.file_name, l.line_no, l.player_id, l.season, l.week,
       CASE WHEN s.file_name = l.file_name AND s.line_no = l.line_no THEN 'applied' ELSE 'superseded' END AS outcome,
       f.total_yards AS feed_total_yards, s.total_yards
FROM (SELECT DISTINCT file_name, line_no, player_id, season, week
      FROM ({COERCE_LANDED_RECORDS_SQL}) c WHERE player_id IS NOT NULL) l
LEFT JOIN ({CORRECTED_SILVER_SQL}) s USING (player_id, season, week)
LEFT JOIN ({SILVER_SQL}) f USING (player_id, season, week)
UNION ALL
SELECT DISTINCT file_name, line_no, player_id, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), 'rejected',
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
FROM landed_weeks WHERE player_id IS NULL OR season IS NULL OR week IS NULL
"""

LANDED_GOLD_SQL = gold_sql(f"SELECT * EXCLUDE (published_at, source) FROM ({UPSERT_SILVER_CORRECTIONS_SQL}) s")
