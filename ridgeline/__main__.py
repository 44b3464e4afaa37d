"""Command line: refresh a warehouse from landing files, or run one job.

    python -m ridgeline refresh --landing /shared/landing --warehouse /shared/warehouse --run-id 2026-01-01
    python -m ridgeline run customer_report --source-dir /data/extract --output /shared/out/customer_report

``refresh`` reads the landing CSV files (``source_crm/...`` and ``source_erp/...``),
loads bronze, silver and gold into the warehouse and prints the row count of every
table.  ``run`` evaluates one ``*_job`` over a folder of ``<table>.parquet`` files
and writes the result as Parquet (or shows it when no output is given).
Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from pyspark.sql import SparkSession


def _jobs() -> dict:
    from ridgeline.plans import (checks, declared_tables, gold, golden_records, mining, pipeline, recommendations,
                                 reconciliation, reports, repurchase, silver)
    from ridgeline.streaming import sales
    found = {}
    for module in (silver, gold, checks, reports, mining, pipeline, declared_tables, reconciliation, golden_records,
                   recommendations, repurchase, sales):
        for name in dir(module):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[:-4]] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridgeline", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="landing CSV files to bronze, silver and gold")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--run-id", required=True)
    refresh.add_argument("--as-of", type=datetime.fromisoformat,
                         help="run time stamped on silver rows (default: now); repeat it when resuming a run")
    refresh.add_argument("--allow-missing-files", action="store_true",
                         help="load also if a source lacks files that the others delivered")
    run = sub.add_parser("run", help="run one job over a folder of source tables")
    run.add_argument("job", choices=sorted(_jobs()))
    run.add_argument("--source-dir", required=True)
    run.add_argument("--output")
    run.add_argument("--as-of", type=datetime.fromisoformat, help="run time, for the jobs whose result depends on it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ridgeline-{args.command}").getOrCreate()
    if args.command == "refresh":
        from ridgeline.plans import pipeline
        from ridgeline.sources.landing import landing_folder
        from ridgeline.sources.warehouse import Warehouse
        report = pipeline.warehouse_refresh(
            spark, landing_folder(spark, args.landing), Warehouse(spark, args.warehouse), args.run_id,
            args.as_of or datetime.now(), complete=not args.allow_missing_files)
        report.show(truncate=False)
    else:
        job = _jobs()[args.job]
        if args.as_of and "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} does not depend on the run time")
        result = job(spark, args.source_dir, **({"as_of": args.as_of} if args.as_of else {}))
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
