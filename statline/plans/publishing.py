"""Publication of further gold tables, each checked before readers see it."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from statline.operators import quality
from statline.plans.pipeline import new_run_id
from statline.sources import storage

log = logging.getLogger(__name__)


def publish_checked(
    rows: DataFrame,
    table: str,
    root: str,
    keys: Sequence[str],
    bounds: quality.Bounds = quality.Bounds(),
    on_failure: str = "raise",
) -> DataFrame:
    """Store ``rows`` as a new version of catalog table ``table`` and return them.

    ``keys`` start with the entity, then season and week. Rows are stored by
    season, and each file holds its own range of entities. The six gold checks
    run on what was stored, and only if all pass does the table point at it;
    until then, and after a failure, it shows the version before. A failure
    raises, or with ``on_failure='keep'`` is logged.
    """
    spark = rows.sparkSession
    path = f"{root}/published/{table.replace('.', '/')}/v={new_run_id()}"
    storage.write_snapshot(rows, path, ["season"], sort_by=[c for c in keys if c != "season"], ranges=True)
    stored = storage.read_partitioned(spark, path, rows.schema)
    report = quality.quality_report(stored, keys, bounds=bounds).cache()  # six rows, read twice
    failed = quality.failed_checks(report)
    if not failed:
        storage.register_table(spark, table, path, f"{root}/catalog", rows.schema, ["season"])
    elif on_failure == "raise":
        raise quality.QualityGateError(report, failed)
    else:
        log.warning("%s not published: checks failed: %s", table, ", ".join(failed))
    return stored
