"""Command-line jobs that compute a report over a data folder and write it out.

    python -m chainbook.plans.run daily-balances --data DIR --out PATH [--start D] [--end D] [--as-of D]
    python -m chainbook.plans.run ledger --data DIR --out PATH [--end D]

Daily balances are written partitioned by date and the ledger partitioned by
day, both as Parquet.  The Spark session comes from the environment
(``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from chainbook.operators.balances import DEFAULT_START, daily_balances, write_daily_balances
from chainbook.operators.ledger import ledger_postings, write_ledger
from chainbook.plans.queries import day_after_newest_block
from chainbook.sources.tables import eth_sources


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="chainbook.plans.run")
    parser.add_argument("job", choices=["daily-balances", "ledger"])
    parser.add_argument("--data", required=True, help="folder holding eth_traces, eth_transactions, eth_blocks")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--start", default=DEFAULT_START.isoformat())
    parser.add_argument("--end", default=None, help="inclusive cutoff date; all history when absent")
    parser.add_argument("--as-of", default=None, help="report date; the day after the newest block when absent")
    parser.add_argument("--unique", action="store_true", help="inputs are ingested tables without copies")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"chainbook-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    sources = eth_sources(spark, args.data, unique=args.unique)
    if args.job == "daily-balances":
        as_of = args.as_of or day_after_newest_block(sources.blocks.df)
        write_daily_balances(daily_balances(sources, args.start, args.end, as_of), args.out)
    else:
        write_ledger(ledger_postings(sources, args.end), args.out)


if __name__ == "__main__":
    main()
