"""Ready-to-run queries: each opens the tables under a data folder and returns a DataFrame.

Every function takes ``(spark, data_dir)`` plus keyword parameters with the
defaults below, reads the whole tables (no sampling, no row caps) and leaves
execution to Spark.  Source tables may hold repeated rows; they count once.

Date parameters follow the original views: ``start`` opens the calendar,
``end`` is an inclusive cutoff (``None`` reads all history) and ``as_of``
replaces the wall clock.  Unless given, ``as_of`` is the day after the newest
block, so a report ends with its data instead of running on to today.  That
day comes from one aggregate over the block timestamps, returned to the driver
as a single date; a concrete date also bounds the calendar up front.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.columns import utc_day, wei_to_ether
from chainbook.operators import activity as act
from chainbook.operators import balances as bal
from chainbook.operators import chains as chn
from chainbook.operators import flows as flo
from chainbook.operators import graph as grf
from chainbook.operators import ledger as led
from chainbook.operators import quality as qual
from chainbook.operators import circles, cores, twins
from chainbook.streaming import unmatched_fees
from chainbook.sources.tables import CHAIN_TABLES, DAY_FOLDER, chain_block_sources, eth_sources, read_table, table_path

DEFAULT_START = bal.DEFAULT_START
# Cutoff of the block scan example: seven days after the first day, inclusive.
BOUNDED_SCAN_END = _dt.date(2015, 8, 6)
# Day of the balance snapshot example: fifty days after the first day.
SNAPSHOT_DAY = _dt.date(2015, 9, 18)


def day_after_newest_block(blocks: DataFrame, time_col: str = "timestamp") -> _dt.date:
    """The UTC day after the newest block (today when there are no blocks)."""
    newest = blocks.agg(F.max(utc_day(time_col))).first()[0]
    return _dt.date.today() if newest is None else newest + _dt.timedelta(days=1)


def _as_of(spark: SparkSession, data_dir: str, as_of) -> Column | _dt.date:
    if as_of is not None:
        return as_of
    return day_after_newest_block(read_table(spark, data_dir, "eth_blocks").df)


# Ledger stages ---------------------------------------------------------------


def bounded_scan(spark: SparkSession, data_dir: str, end=BOUNDED_SCAN_END) -> DataFrame:
    """Blocks whose UTC day is at most ``end``, all columns, repeated rows kept as stored."""
    return read_table(spark, data_dir, "eth_blocks").dated(end).drop(DAY_FOLDER)


def inflow_postings(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return led.inflow_postings(eth_sources(spark, data_dir).traces, end)


def outflow_postings(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return led.outflow_postings(eth_sources(spark, data_dir).traces, end)


def miner_fee_postings(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    src = eth_sources(spark, data_dir)
    return led.miner_fee_postings(src.transactions, src.blocks, end)


def sender_fee_postings(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return led.sender_fee_postings(eth_sources(spark, data_dir).transactions, end)


def ledger_postings(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return led.ledger_postings(eth_sources(spark, data_dir), end)


def daily_net_flow(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return led.daily_net_flow(led.ledger_amounts(eth_sources(spark, data_dir), end))


def balance_intervals(spark: SparkSession, data_dir: str, end=None, as_of=None) -> DataFrame:
    return bal.ledger_intervals(eth_sources(spark, data_dir), end, _as_of(spark, data_dir, as_of))


def forward_filled_balances(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=None, as_of=None
) -> DataFrame:
    return bal.forward_filled_balances(eth_sources(spark, data_dir), start, end, _as_of(spark, data_dir, as_of))


# Balance reports ---------------------------------------------------------------


def daily_balances(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=None, as_of=None) -> DataFrame:
    return bal.daily_balances(eth_sources(spark, data_dir), start, end, _as_of(spark, data_dir, as_of))


def negative_balance_report(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=None, as_of=None
) -> DataFrame:
    return bal.negative_balance_report(eth_sources(spark, data_dir), start, end, _as_of(spark, data_dir, as_of))


def dormant_balance_report(
    spark: SparkSession, data_dir: str, idle_days: int = 30, start=DEFAULT_START, end=None, as_of=None
) -> DataFrame:
    return bal.dormant_balance_report(
        eth_sources(spark, data_dir), idle_days, start, end, _as_of(spark, data_dir, as_of)
    )


def address_age_distribution(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=None, as_of=None
) -> DataFrame:
    return bal.address_age_distribution(eth_sources(spark, data_dir), start, end, _as_of(spark, data_dir, as_of))


def address_balance_bands(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=None, as_of=None
) -> DataFrame:
    return bal.address_balance_bands(eth_sources(spark, data_dir), start, end, _as_of(spark, data_dir, as_of))


def rich_list(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return bal.rich_list(eth_sources(spark, data_dir), end)


def balances_on_date(spark: SparkSession, data_dir: str, day=SNAPSHOT_DAY) -> DataFrame:
    return bal.balances_on_date(eth_sources(spark, data_dir), day)


def top_holders(spark: SparkSession, data_dir: str, end=None, k: int = 100) -> DataFrame:
    return bal.top_holders(eth_sources(spark, data_dir), end, k)


def address_activity_span(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return bal.address_activity_span(eth_sources(spark, data_dir), end)


def daily_active_addresses_approx(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    # Repeated rows add no address, so they need not be removed first.
    return bal.daily_active_addresses_approx(eth_sources(spark, data_dir, unique=True), end)


# Inequality --------------------------------------------------------------------


# Supply ------------------------------------------------------------------------


# Mining ------------------------------------------------------------------------


# Transfer graph ----------------------------------------------------------------


def transfer_graph_components(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return grf.transfer_graph_components(eth_sources(spark, data_dir).transactions, end)


def transfer_graph_pagerank(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return grf.transfer_graph_pagerank(eth_sources(spark, data_dir).transactions, end)


def transfer_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    return circles.transfer_circles(eth_sources(spark, data_dir).transactions)


def transfer_graph_core(spark: SparkSession, data_dir: str) -> DataFrame:
    return cores.transfer_graph_core(eth_sources(spark, data_dir).transactions)


def counterparty_twins(
    spark: SparkSession, data_dir: str, min_counterparties: int = 3, min_similarity: float = 0.5
) -> DataFrame:
    return twins.counterparty_twins(eth_sources(spark, data_dir).transactions, min_counterparties, min_similarity)


# Cross-chain -------------------------------------------------------------------


def _chain_as_of(spark: SparkSession, data_dir: str, as_of):
    if as_of is not None:
        return as_of
    days = None
    for name in CHAIN_TABLES.values():
        table = read_table(spark, data_dir, name)
        day = table.df.select(F.col(table.time_col).alias("timestamp"))
        days = day if days is None else days.unionByName(day)
    return day_after_newest_block(days)


def chain_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return chn.chain_daily_counts(chain_block_sources(spark, data_dir))


def chain_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return chn.chain_alignment(chain_block_sources(spark, data_dir))


def chain_daily_transactions(spark: SparkSession, data_dir: str, as_of=None, lookback_days: int = 50) -> DataFrame:
    return chn.chain_daily_transactions(
        chain_block_sources(spark, data_dir), _chain_as_of(spark, data_dir, as_of), lookback_days
    )


# Data quality ------------------------------------------------------------------


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["eth_blocks", "eth_transactions", "eth_traces"] + [n for n in CHAIN_TABLES.values() if n != "eth_blocks"]
    return qual.duplicate_rows({name: read_table(spark, data_dir, name).df for name in names})


def block_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.block_continuity_check(eth_sources(spark, data_dir).blocks)


def unmatched_fee_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    src = eth_sources(spark, data_dir)
    return qual.unmatched_fee_transactions(src.transactions, src.blocks)


def load_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.load_completeness_daily(eth_sources(spark, data_dir))


# Where ether goes ----------------------------------------------------------------


def fund_flow_trace(spark: SparkSession, data_dir: str, addresses: list[str] | None = None) -> DataFrame:
    """Who can have received ether from ``addresses``, by default from the genesis allocations."""
    sources = None if addresses is None else spark.createDataFrame([(a,) for a in addresses], "address string")
    return flo.fund_flow_trace(eth_sources(spark, data_dir).traces, sources)


def spent_ether_age(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return flo.spent_ether_age(eth_sources(spark, data_dir), end)


def wealth_flow_daily(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return flo.wealth_flow_daily(eth_sources(spark, data_dir), end)


# Network report ------------------------------------------------------------------


# Ingestion ---------------------------------------------------------------------


# Continuously maintained reports ----------------------------------------------


def daily_balances_float_order(
    spark: SparkSession, data_dir: str, start=DEFAULT_START, end=None, as_of=None
) -> DataFrame:
    """Daily balances summed in doubles posting by posting, as the original views do."""
    return bal.daily_balances_float_order(eth_sources(spark, data_dir), start, end, _as_of(spark, data_dir, as_of))


# Network activity ---------------------------------------------------------------


def daily_fee_market(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return act.daily_fee_market(eth_sources(spark, data_dir).transactions, end)


def contract_creations_daily(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return act.contract_creations_daily(eth_sources(spark, data_dir).traces, end)


def address_first_funding(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    return act.address_first_funding(eth_sources(spark, data_dir).traces, end)
