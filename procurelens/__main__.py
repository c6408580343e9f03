"""Command line for the scheduled jobs.

    python -m procurelens refresh --source <inputs> --target <shared folder>
    python -m procurelens monthly --source <inputs> --target <shared folder> [--tag 2026-07]
    spark-submit --py-files procurelens.zip procurelens/__main__.py refresh --source ... --target ...

Under spark-submit the session settings come from spark-submit;
``spark.checkpoint.dir`` must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse

from procurelens.plans import runs
from procurelens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="procurelens")
    parser.add_argument("job", choices=["refresh", "monthly", "ingest", "backfill", "merge"])
    parser.add_argument("--source", required=True, help="folder with <table>.parquet or <table>.csv inputs, or an ingest's target")
    parser.add_argument("--target", required=True, help="shared folder for the stored outputs")
    parser.add_argument("--tag", default=None, help="snapshot tag of a monthly run (default: this month)")
    parser.add_argument("--batch-unit", default="day", choices=["year", "month", "week", "day"])
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "refresh":
        result = runs.scorecard_refresh(spark, args.source, target=args.target)
    elif args.job == "monthly":
        result = runs.monthly_refresh_alerts(spark, args.source, tag=args.tag, target=args.target)
    elif args.job == "ingest":
        result = runs.raw_ingest(spark, args.source, target=args.target)
    elif args.job == "backfill":
        result = runs.snapshot_backfill(spark, args.source, target=args.target)
    else:
        result = runs.incremental_order_merge(spark, args.source, batch_unit=args.batch_unit, target=args.target)
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
