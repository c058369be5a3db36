"""Command line for the pipeline jobs.

    python -m statline weekly-run --data DIR --root ROOT [--seasons 2023,2024]
    python -m statline refresh --data DIR --root ROOT --seasons 2024 --player "Full Name"
    python -m statline requests --data DIR --root ROOT
    python -m statline corrections --data DIR --root ROOT
    python -m statline landing --landing DIR --root ROOT --checkpoint DIR

``--data`` is the folder of landed Parquet tables; ``--root`` the pipeline's
storage root on shared storage. Runs end with a non-zero status when a
quality check fails (gold is then left as it was).
"""

from __future__ import annotations

import argparse
import logging
import sys

from statline.operators.quality import QualityGateError, failed_checks
from statline.plans import pipeline
from statline.session import build_session
from statline.sources.tables import read_table
from statline.streaming import landing


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statline")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("weekly-run", help="bronze, silver, gold and checks; publish gold if all pass")
    run.add_argument("--data", required=True)
    run.add_argument("--root", required=True)
    run.add_argument("--seasons", default=None, help="comma-separated seasons; all when omitted")
    ref = sub.add_parser("refresh", help="re-ingest seasons for players and rebuild those seasons")
    ref.add_argument("--data", required=True)
    ref.add_argument("--root", required=True)
    ref.add_argument("--seasons", required=True)
    ref.add_argument("--player", action="append", default=None, help="full name, exactly as in the feed; repeatable")
    req = sub.add_parser("requests", help="apply the logged refresh requests in order")
    req.add_argument("--data", required=True)
    req.add_argument("--root", required=True)
    fix = sub.add_parser("corrections", help="keep the landed records for good and merge them into silver and gold")
    fix.add_argument("--data", required=True)
    fix.add_argument("--root", required=True)
    land = sub.add_parser("landing", help="merge newly landed record files, publish gold once if it changed, then stop")
    land.add_argument("--landing", required=True)
    land.add_argument("--root", required=True)
    land.add_argument("--checkpoint", required=True)
    land.add_argument("--max-files", type=int, default=None)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("statline").setLevel(logging.INFO)

    spark = build_session()
    try:
        if args.command == "weekly-run":
            report = pipeline.run_pipeline(spark, read_table(spark, args.data, "player_weeks"), args.root, args.seasons)
            report.show(truncate=False)
        elif args.command == "refresh":
            rows = pipeline.refresh_seasons(
                spark, read_table(spark, args.data, "player_weeks"), args.root, args.seasons, args.player
            )
            print(f"refreshed gold rows: {rows.count()}")
        elif args.command == "requests":
            outcomes = pipeline.refresh_from_requests(
                spark,
                read_table(spark, args.data, "player_weeks"),
                read_table(spark, args.data, "refresh_requests"),
                args.root,
            )
            outcomes.orderBy("request_id").show(truncate=False)
        elif args.command == "corrections":
            pipeline.merge_landed(spark, read_table(spark, args.data, "landed_weeks"), args.root)
        elif args.command == "landing":
            report = landing.landing_stream_refresh(
                spark, args.landing, args.root, args.checkpoint, max_files=args.max_files
            )
            if report is not None:
                report.show(truncate=False)
                if failed_checks(report):
                    return 2
    except QualityGateError as err:
        err.report.show(truncate=False)
        print(str(err), file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
