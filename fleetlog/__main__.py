"""Command line: run a query over a folder of input tables.

    python -m fleetlog list
    python -m fleetlog run latest_positions --tables /data/telemetry --show 20
    python -m fleetlog run history_ingest --tables /data/telemetry --output /data/out/history

``--output`` writes the result as Parquet to a folder that must not exist
yet; without it the first ``--show`` rows are printed.  Jobs that keep tables write them
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from fleetlog.plans.catalog import batch_queries
from fleetlog.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="fleetlog")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query", choices=sorted(batch_queries()))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet (a new folder)")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(batch_queries().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    spark = build_session(f"fleetlog-{args.query}", args.master)
    df = batch_queries()[args.query](spark, args.tables)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
