"""Network activity reports: the fee market, contract creation, address funding and returning addresses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainbook.functions.columns import WEI, effective_trace, fee_wei, utc_day, wei_to_ether
from chainbook.operators.balances import DEFAULT_START
from chainbook.operators.ledger import ledger_amounts
from chainbook.sources.tables import EthSources, SourceTable

# Rank accuracy of the gas price quantiles: the returned value's rank is within
# 1 / QUANTILE_ACCURACY of the requested one.
QUANTILE_ACCURACY = 10_000


def daily_fee_market(transactions: SourceTable, end=None) -> DataFrame:
    """Per UTC day: transactions, total fees in ether, and the median and 90th percentile gas price.

    The quantiles come from ``percentile_approx``, a mergeable sketch per day,
    so a busy day is never gathered in one task; each returned gas price is an
    observed value whose rank is within 0.01% of the requested rank.
    """
    tx = transactions.rows(["block_timestamp", "gas_price", fee_wei().alias("fee")], end=end)
    quantiles = F.percentile_approx("gas_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return tx.groupBy(utc_day("block_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        wei_to_ether(F.sum("fee").cast(WEI)).alias("fees_eth"),
        quantiles.alias("_q"),
    ).select(
        "date",
        "transactions",
        "fees_eth",
        F.col("_q")[0].alias("median_gas_price"),
        F.col("_q")[1].alias("p90_gas_price"),
    )


def contract_creations_daily(traces: SourceTable, end=None) -> DataFrame:
    """Contracts created per UTC day by create traces that took effect, and distinct creators."""
    created = traces.rows(
        ["block_timestamp", "from_address", "to_address"],
        where=(F.col("trace_type") == "create") & effective_trace(),
        end=end,
    )
    return created.groupBy(utc_day("block_timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_distinct("from_address").alias("creators"),
    )


def address_first_funding(traces: SourceTable, end=None) -> DataFrame:
    """The first ether an address received: time, payer and amount of its earliest inflow.

    Inflows are the payee legs of effective traces that carry ether.  Ties in time are broken by
    trace id.  ``min_by`` keeps one candidate per address and task before the
    shuffle, so an address receiving millions of transfers costs one row per task.
    """
    inflows = traces.rows(
        ["trace_id", "block_timestamp", "from_address", "to_address", F.col("value").cast(WEI).alias("value")],
        where=effective_trace() & F.col("to_address").isNotNull() & (F.col("value") > 0),
        end=end,
    )
    first = inflows.groupBy(F.col("to_address").alias("address")).agg(
        F.min_by(
            F.struct("block_timestamp", "trace_id", "from_address", "value"),
            F.struct("block_timestamp", "trace_id"),
        ).alias("first")
    )
    return first.select(
        "address",
        F.col("first.block_timestamp").alias("funded_at"),
        F.col("first.from_address").alias("funder"),
        wei_to_ether("first.value").alias("amount_eth"),
    )


def daily_address_sketches(sources: EthSources, end=None, log_entries: int = 15) -> DataFrame:
    """``date, sketch``: a theta sketch of the addresses with ledger postings on each day.

    A sketch holds at most about ``2 ** (log_entries + 1)`` hashes, however busy the day, and
    merges across tasks.
    """
    # Copies of a row add no address, so they need not be removed.
    stored = EthSources(*[replace(table, key=None) for table in (sources.traces, sources.transactions, sources.blocks)])
    active = ledger_amounts(stored, end).where(F.col("address").isNotNull())
    return active.groupBy(utc_day("block_timestamp").alias("date")).agg(F.theta_sketch_agg("address", log_entries).alias("sketch"))


def returning_addresses(sketches: DataFrame, days: int = 7, log_entries: int = 15) -> DataFrame:
    """Addresses that come back or are lost between periods of ``days`` days: ``period_start, active, returned, lost``.

    Everything comes from the daily ``sketches``: their union is a period, its
    intersection with the period before gives those who returned and its
    difference those who were lost.  Figures are exact for up to about ``2 ** log_entries``
    addresses in two periods; beyond that they are off by about 0.6% of them
    (one standard error).  Periods count from ``DEFAULT_START`` and have no gaps.
    """
    first_day = F.lit(DEFAULT_START)
    number = F.floor(F.datediff("date", first_day) / days).cast("int")
    periods = sketches.groupBy(number.alias("number")).agg(F.theta_union_agg("sketch", log_entries).alias("sketch"))
    span = periods.agg(F.min("number").alias("first"), F.max("number").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last")).alias("number")).join(periods, "number", "left")
    # One row per period: the calendar bounds this window.
    both = every.withColumn("before", F.lag("sketch").over(Window.orderBy("number")))

    def count(sketch) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    return both.select(
        F.date_add(first_day, F.col("number") * days).alias("period_start"),
        count("sketch").alias("active"),
        count(F.theta_intersection("sketch", "before")).alias("returned"),
        F.when(F.col("sketch").isNull(), count("before")).otherwise(count(F.theta_difference("before", "sketch"))).alias("lost"),
    )
