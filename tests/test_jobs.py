"""The command-line jobs write partitioned tables that read back as the reports."""

from __future__ import annotations

import os
import tempfile

from chainbook.plans import queries, run
from tests.compare import assert_same_rows


def test_daily_balances_job_writes_date_partitions(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "daily")
    run.main(["daily-balances", "--data", sf001, "--out", out])
    assert any(name.startswith("date=") for name in os.listdir(out))
    written = spark.read.parquet(out).select("address", "date", "balance")
    assert_same_rows([tuple(r) for r in written.collect()], [tuple(r) for r in queries.daily_balances(spark, sf001).collect()])


def test_ledger_job_writes_day_partitions(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "ledger")
    run.main(["ledger", "--data", sf001, "--out", out])
    written = spark.read.parquet(out).select("address", "value", "block_timestamp")
    assert_same_rows([tuple(r) for r in written.collect()], [tuple(r) for r in queries.ledger_postings(spark, sf001).collect()])
