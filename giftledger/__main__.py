"""Command line: ``python -m giftledger <stage> ...``.

Stages read and write Parquet tables under folders given as arguments; run
them with ``spark-submit`` on a cluster or plain ``python`` for a local run.
"""

from __future__ import annotations

import argparse
import glob
import json
import sys

from giftledger.session import build_session


def _landing_paths(patterns):
    paths = []
    for p in patterns or ():
        found = sorted(glob.glob(p))
        paths.extend(found or [p])
    return paths


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="giftledger", description=__doc__)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="stage", required=True)

    p = sub.add_parser("pipeline", help="landing files → raw → star → names → summaries → compliance")
    p.add_argument("--out", required=True, help="output root folder")
    p.add_argument("--landing", nargs="*", help="landing CSV files or globs")
    p.add_argument("--raw", help="folder holding an already loaded filing_rows table")
    p.add_argument("--keep-going", action="store_true",
                   help="log failed quality checks but do not stop the run")
    p.add_argument("--unicode-names", action="store_true",
                   help="keep letters of every script in donor name clean-up")

    p = sub.add_parser("ingest", help="load landing CSV files into the raw table")
    p.add_argument("--landing", nargs="+", required=True)
    p.add_argument("--out", required=True, help="path of the raw table")

    for name, text in (("star", "raw table → star schema"), ("summaries", "star → summary tables"),
                       ("compliance", "star → compliance flags"), ("dashboard", "star → dashboard datasets")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--src", required=True, help="folder holding the input tables")
        p.add_argument("--out", required=True, help="output root folder")
        if name == "dashboard":
            p.add_argument("--years", nargs="*", type=int, help="fiscal years to keep")

    args = parser.parse_args(argv)
    spark = build_session(args.master)

    from giftledger.plans.common import QUALITY_LOG, read_raw, read_star
    from giftledger.sources.tables import table_path

    if args.stage == "pipeline":
        from giftledger.plans.pipeline import run_pipeline, stage_report

        raw = read_raw(spark, args.raw) if args.raw else None
        result = run_pipeline(spark, args.out, landing_paths=_landing_paths(args.landing), raw=raw,
                              stop_on_failed_checks=not args.keep_going,
                              unicode_names=args.unicode_names)
        stage_report(spark, result).show(truncate=False)
        return 1 if result.failed_stage else 0
    if args.stage == "ingest":
        from giftledger.sources.landing import ingest_landing

        print(json.dumps(ingest_landing(spark, _landing_paths(args.landing), args.out)))
        return 0
    if args.stage == "star":
        from giftledger.plans.star import build_star_schema_tables

        print(json.dumps(build_star_schema_tables(read_raw(spark, args.src), args.out)))
        return 0
    log_path = table_path(args.out, QUALITY_LOG)
    if args.stage == "summaries":
        from giftledger.plans.gold import run_gold_stage

        run_gold_stage(read_star(spark, args.src), args.out, log_path).show(truncate=False)
    elif args.stage == "compliance":
        from giftledger.plans.compliance import run_compliance_stage

        run_compliance_stage(read_star(spark, args.src), args.out, log_path).show(truncate=False)
    elif args.stage == "dashboard":
        from giftledger.plans.dashboard import refresh_dashboard

        refresh_dashboard(read_star(spark, args.src), args.out, args.years).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
