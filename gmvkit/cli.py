"""Command-line entry points for the scheduled jobs.

    python -m gmvkit.cli daily-run --data-dir DIR --table NAME --location PATH \\
        [--day YYYY-MM-DD] [--stamp "YYYY-MM-DD HH:MM:SS"] [--mode restate|slice]
    python -m gmvkit.cli catch-up  --data-dir DIR --table NAME --location PATH [--through DAY]
    python -m gmvkit.cli backfill  --data-dir DIR --table NAME --location PATH [--through DAY]
    python -m gmvkit.cli publish   --data-dir DIR --warehouse PATH

``--data-dir`` holds the change logs as ``<name>.parquet``.  ``publish``
stores them as named tables under the warehouse folder; the other commands
then take ``--warehouse PATH`` instead of the first three options and read
the logs and write the fact by their names (see ``sinks.warehouse``), and a
restating daily run reads only its day's arrivals (``plans.kept_totals``).  The day
defaults to yesterday and the stamp to now, both read once per run;
``--through`` defaults to the last arrival day in the logs.  Any
failure propagates, so the process exits with a non-zero status.
"""

from __future__ import annotations

import argparse
import logging
import sys

from gmvkit.functions.clock import calculation_clock, processing_date
from gmvkit.plans import restatement as RS
from gmvkit.plans.kept_totals import KeptTotals, restate_day
from gmvkit.session import build_session
from gmvkit.sinks.fact_table import FactTable
from gmvkit.sinks.warehouse import Warehouse
from gmvkit.sources import schemas as S
from gmvkit.sources.tables import read_table


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gmvkit")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("daily-run", "catch-up", "backfill", "publish"):
        cmd = commands.add_parser(name)
        cmd.add_argument("--data-dir")
        cmd.add_argument("--warehouse")
        cmd.add_argument("--master", default=None)
        if name == "publish":
            continue
        cmd.add_argument("--table")
        cmd.add_argument("--location")
        if name == "daily-run":
            cmd.add_argument("--day", default=None)
            cmd.add_argument("--stamp", default=None)
            cmd.add_argument("--mode", choices=["restate", "slice"], default="restate")
        else:
            cmd.add_argument("--through", default=None)
    return parser


def main(argv: list[str] | None = None) -> int:
    logging.basicConfig(level=logging.INFO, stream=sys.stdout,
                        format="%(asctime)s | %(levelname)s | %(message)s")
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "publish":
        if not (args.data_dir and args.warehouse):
            parser.error("publish needs --data-dir and --warehouse")
    elif not args.warehouse and not (args.data_dir and args.table and args.location):
        parser.error("give --warehouse, or --data-dir, --table and --location")
    spark = build_session("gmvkit-" + args.command, master=args.master)
    try:
        if args.warehouse:
            warehouse = Warehouse(spark, args.warehouse).attach()
            if args.command == "publish":
                warehouse.publish_logs(*[read_table(spark, args.data_dir, name)
                                         for name in (S.PURCHASE, S.PRODUCT_ITEM, S.PURCHASE_EXTRA_INFO)])
                return 0
            purchase, extra = warehouse.logs[S.PURCHASE].read(), warehouse.logs[S.PURCHASE_EXTRA_INFO].read()
            table = warehouse.fact
        else:
            purchase, extra = (read_table(spark, args.data_dir, name) for name in (S.PURCHASE, S.PURCHASE_EXTRA_INFO))
            table = FactTable(spark, args.table, args.location)
        if args.command == "daily-run":
            day = args.day or processing_date(spark)
            stamp = args.stamp or calculation_clock(spark)
            if args.warehouse and args.mode == "restate":
                added = restate_day(table, KeptTotals(spark, f"{warehouse.root}/silver/gmv_totals"), purchase, extra, day, stamp)
            else:
                added = RS.run_daily(table, purchase, extra, day, stamp, args.mode)
        elif args.command == "catch-up":
            added = RS.catch_up(table, purchase, extra, args.through)
        else:
            history = RS.history_backfill(purchase, extra, args.through)
            added = history.count() if table.create_from(history) else 0
        logging.getLogger("gmvkit").info("%s finished: %d versions added", args.command, added)
        return 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
