"""Command-line entry for the pipeline stages, for ``spark-submit`` or ``python -m txsieve``.

    python -m txsieve run    --landing LINES --root ROOT [--full-refresh] [--as-of DATE] [--run-ts TS]
    python -m txsieve bronze --landing LINES --root ROOT [--run-ts TS]
    python -m txsieve silver --root ROOT [--as-of DATE] [--run-ts TS]
    python -m txsieve gold   --root ROOT

LINES is a Parquet table of landing lines (file_name, line_no, line); ROOT holds the
pipeline tables (bronze, silver, quarantine, dq_metrics, gold/...). ``run`` loads,
validates and reports, and refuses to load into a bronze that holds data unless
``--full-refresh`` is given. Every command prints a one-line summary.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from txsieve.plans.stages import Layout, build_gold, full_run, ingest, promote, run_summary_of
from txsieve.session import DEFAULT_AS_OF, build_session
from txsieve.sources import tables


def _timestamp(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=timezone.utc)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txsieve", description="Run the transaction pipeline stages.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run", "bronze", "silver", "gold"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--root", required=True, help="folder of the pipeline tables")
        if name in ("run", "bronze"):
            cmd.add_argument("--landing", required=True, help="Parquet table of landing lines")
        if name in ("run", "silver"):
            cmd.add_argument("--as-of", type=date.fromisoformat, default=DEFAULT_AS_OF)
        if name != "gold":
            cmd.add_argument("--run-ts", type=_timestamp, default=None, help="audit time (default: now, UTC)")
        if name == "run":
            cmd.add_argument("--full-refresh", action="store_true", help="replace a bronze that holds data")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> str:
    """Run one command and return its summary line."""
    args = _parser().parse_args(argv)
    spark = spark or build_session(app=f"txsieve-{args.command}")
    layout = Layout(args.root)
    run_ts = getattr(args, "run_ts", None) or datetime.now(timezone.utc)
    if args.command == "run":
        lines = spark.read.parquet(args.landing)
        full_run(lines, layout, full_refresh=args.full_refresh, as_of=args.as_of, run_ts=run_ts)
        counts = {r.metric: r.value for r in run_summary_of(spark, layout, run_ts).collect()}
        summary = ", ".join(f"{k}={v}" for k, v in counts.items())
    elif args.command == "bronze":
        appended = ingest(spark.read.parquet(args.landing), layout.bronze, run_ts).count()
        summary = f"rows_appended={appended}"
    elif args.command == "silver":
        promote(tables.read_table(spark, layout.bronze), layout, args.as_of, run_ts)
        silver = tables.read_table(spark, layout.silver).count()
        quarantined = tables.read_table(spark, layout.quarantine).count()
        summary = f"clean_rows={silver}, quarantined_rows={quarantined}"
    else:
        build_gold(spark, layout)
        daily = tables.read_table(spark, layout.daily_revenue).count()
        reasons = tables.read_table(spark, layout.quarantine_metrics).count()
        summary = f"daily_revenue_rows={daily}, quarantine_metrics_rows={reasons}"
    print(summary)
    return summary


if __name__ == "__main__":
    try:
        main()
    except Exception as err:  # report the refusal or failure as one line, with a non-zero exit
        print(f"txsieve: {err}", file=sys.stderr)
        sys.exit(1)
