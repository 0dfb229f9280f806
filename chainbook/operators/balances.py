"""Balances: running sums over the daily net flows, kept as validity intervals.

The dense "every address on every day" table grows as addresses x days, so the
working form is the sparse interval table: one row per address and active day
with the balance that holds from that day up to (not including) the next active
day.  Dense rows are produced last, by exploding each interval over the days it
covers; no range join and no nested-loop join is ever planned.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainbook.functions.columns import WEI, as_date, utc_day, wei_to_ether
from chainbook.operators.ledger import daily_net_flow, ledger_amounts, ledger_postings
from chainbook.sources.tables import EthSources

DEFAULT_START = _dt.date(2015, 7, 30)


def resolve_as_of(as_of) -> Column:
    """``as_of`` as a date column; ``None`` means today, as the original views used.

    A Column is taken as it is, for instance a scalar subquery over the data.
    """
    if isinstance(as_of, Column):
        return as_of
    day = as_date(as_of)
    return F.current_date() if day is None else F.lit(day)


def balance_intervals(flows: DataFrame, as_of=None) -> DataFrame:
    """Running wei balance per address from each active day to its next one.

    ``next_date`` is the address's next active day, or ``as_of`` after its last.
    The window partitions by address; after the daily aggregation even the
    busiest address holds one row per active day, so no partition is unbounded.
    """
    w = Window.partitionBy("address").orderBy("date")
    return flows.select(
        "address",
        "date",
        F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(WEI).alias("balance"),
        F.coalesce(F.lead("date").over(w), resolve_as_of(as_of)).alias("next_date"),
    )


def window_last_day(end=None, as_of=None) -> Column:
    """Last calendar day reported: the earlier of ``end`` and the day before ``as_of``."""
    before_as_of = F.date_sub(resolve_as_of(as_of), 1)
    end = as_date(end)
    return before_as_of if end is None else F.least(F.lit(end), before_as_of)


def forward_fill(intervals: DataFrame, start=DEFAULT_START, end=None, as_of=None) -> DataFrame:
    """One row per address and calendar day covered by an interval, clipped to the window.

    Each interval ``[date, next_date)`` is clipped to ``[start, last day]`` and
    exploded with ``sequence``; empty clips produce nothing.
    """
    start = as_date(start) or DEFAULT_START
    lo = F.greatest(F.col("date"), F.lit(start))
    hi = F.least(F.date_sub(F.col("next_date"), 1), window_last_day(end, as_of))
    days = F.when(lo <= hi, F.sequence(lo, hi))
    return intervals.select("address", F.explode(days).alias("date"), "balance")


def ledger_intervals(sources: EthSources, end=None, as_of=None) -> DataFrame:
    """Balance intervals of every address straight from the source tables."""
    return balance_intervals(daily_net_flow(ledger_amounts(sources, end)), as_of)


def forward_filled_balances(sources: EthSources, start=DEFAULT_START, end=None, as_of=None) -> DataFrame:
    """Wei balance of every address on every window day from its first posting on, any sign."""
    return forward_fill(ledger_intervals(sources, end, as_of), start, end, as_of)


def daily_balances_wei(sources: EthSources, start=DEFAULT_START, end=None, as_of=None) -> DataFrame:
    """Non-negative wei balances per address and day.

    The sign filter runs on the intervals, before they are exploded, so
    negative spells never become dense rows.
    """
    intervals = ledger_intervals(sources, end, as_of).where(F.col("balance") >= 0)
    return forward_fill(intervals, start, end, as_of)


def daily_balances(sources: EthSources, start=DEFAULT_START, end=None, as_of=None) -> DataFrame:
    """End-of-day ether balance of every address on each window day, negatives dropped."""
    return daily_balances_wei(sources, start, end, as_of).select(
        "address", "date", wei_to_ether("balance").alias("balance")
    )


def write_daily_balances(balances: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write daily balances as Parquet partitioned by date.

    Rows are clustered by date first, and a heavy day is spread over several
    tasks, so every folder gets few, large files.  Dynamic partition overwrite replaces
    only the dates present in ``balances``.
    """
    spark = balances.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        balances.hint("rebalance", "date").write.mode(mode).partitionBy("date").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def negative_balance_report(sources: EthSources, start=DEFAULT_START, end=None, as_of=None) -> DataFrame:
    """Address-days with a negative running balance, which the daily balances drop."""
    intervals = ledger_intervals(sources, end, as_of).where(F.col("balance") < 0)
    return forward_fill(intervals, start, end, as_of)


def final_balances_wei(sources: EthSources, end=None) -> DataFrame:
    """Exact sum of all postings per address, null address included."""
    return ledger_amounts(sources, end).groupBy("address").agg(F.sum("value").cast(WEI).alias("balance"))


def rich_list(sources: EthSources, end=None) -> DataFrame:
    """Final ether balance of every address with a posting, richest first.

    No limit and no sign filter.  The global sort range-partitions the result;
    ties are broken by address so the order is deterministic.
    """
    return (
        final_balances_wei(sources, end)
        .orderBy(F.desc_nulls_last("balance"), F.asc_nulls_first("address"))
        .select("address", wei_to_ether("balance").alias("balance"))
    )


def balances_on_date(sources: EthSources, day) -> DataFrame:
    """Non-negative ether balance of every address at the end of ``day``."""
    return (
        final_balances_wei(sources, end=as_date(day))
        .where(F.col("balance") >= 0)
        .select("address", wei_to_ether("balance").alias("balance"))
    )


def top_holders(sources: EthSources, end=None, k: int = 100) -> DataFrame:
    """The ``k`` richest addresses with their share of all positive balances.

    ``k`` is the size of the report, so the top-k is the feature: Spark plans it
    as ``TakeOrderedAndProject``, keeping at most ``k`` rows per task.  The
    positive total is a scalar subquery over the same balances.
    """
    balances = final_balances_wei(sources, end).where(F.col("address").isNotNull() & F.col("balance").isNotNull())
    positive_total = balances.where(F.col("balance") > 0).agg(F.sum("balance").cast("double")).scalar()
    top = balances.orderBy(F.desc("balance"), F.asc("address")).limit(k)
    # The window sees at most k rows: the top-k has already been taken.
    position = F.row_number().over(Window.orderBy(F.desc("balance"), F.asc("address"))).cast("long")
    return top.select(
        position.alias("position"),
        "address",
        wei_to_ether("balance").alias("balance"),
        F.try_divide(F.col("balance").cast("double"), positive_total).alias("share"),
    )


def address_activity_span(sources: EthSources, end=None) -> DataFrame:
    """First and last posting day, posting count and active-day count per address."""
    daily = (
        ledger_postings(sources, end)
        .groupBy("address", utc_day("block_timestamp").alias("date"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return daily.groupBy("address").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("postings").cast("long").alias("postings"),
        F.count(F.lit(1)).cast("long").alias("active_days"),
    )


def daily_active_addresses_approx(sources: EthSources, end=None, log_entries: int = 16) -> DataFrame:
    """Estimated distinct non-null posting addresses per day.

    Every day gets one theta sketch of at most ``2 ** log_entries`` hashes.
    Sketches merge across tasks, count exactly while a day has fewer addresses
    than entries, and are otherwise off by about 0.4% (one standard error).
    """
    postings = ledger_amounts(sources, end).select(utc_day("block_timestamp").alias("date"), "address")
    sketches = postings.groupBy("date").agg(F.theta_sketch_agg("address", log_entries).alias("sketch"))
    return sketches.select("date", F.theta_sketch_estimate("sketch").cast("long").alias("active_addresses"))


def daily_balances_float_order(sources: EthSources, start=DEFAULT_START, end=None, as_of=None) -> DataFrame:
    """Daily balances with the floating-point arithmetic of the original views.

    Each posting is scaled to ether as a double before anything is summed, the
    daily sums and the running sum are double sums, and the sign filter sees
    the rounded result, so an emptied account can end a hair below zero and
    drop out.  Use :func:`daily_balances` for exact figures; this variant exists
    to reproduce numbers produced the original way.  Double sums depend on the
    order Spark adds partial sums in, so the last bits can differ run to run.
    """
    postings = ledger_amounts(sources, end).select(
        "address", "block_timestamp", wei_to_ether("value").alias("value")
    )
    flows = postings.groupBy("address", utc_day("block_timestamp").alias("date")).agg(F.sum("value").alias("value"))
    intervals = balance_intervals_float(flows, as_of).where(F.col("balance") >= 0)
    return forward_fill(intervals, start, end, as_of).select("address", "date", "balance")


def balance_intervals_float(flows: DataFrame, as_of=None) -> DataFrame:
    """:func:`balance_intervals` over double amounts, without the exact decimal cast."""
    w = Window.partitionBy("address").orderBy("date")
    return flows.select(
        "address",
        "date",
        F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.coalesce(F.lead("date").over(w), resolve_as_of(as_of)).alias("next_date"),
    )



def span_totals(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and day: how many ``[lo, hi]`` spans cover the day and their total ``balance`` in wei.

    Each span adds one and its balance on ``lo`` and removes them on the day
    after ``hi``.  The changes are summed per key and day (a table bounded by
    the calendar times the keys) and run over the days, so no row per span and
    day is ever formed.  Rows ``*keys, date, spans, wei`` on days with at
    least one span.
    """
    marks = spans.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("lo").alias("day"), F.lit(1).cast("long").alias("n"), F.col("balance").alias("b")),
                F.struct(
                    F.date_add(F.col("hi"), 1).alias("day"),
                    F.lit(-1).cast("long").alias("n"),
                    (-F.col("balance")).cast(WEI).alias("b"),
                ),
            )
        ).alias("m"),
    )
    changes = marks.groupBy(*keys, F.col("m.day").alias("day")).agg(
        F.sum("m.n").alias("n"), F.sum("m.b").cast(WEI).alias("b")
    )
    # One row per key and change day: the calendar and the key list bound each window.
    by_day = (Window.partitionBy(*keys) if keys else Window).orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.select(
        *keys,
        "day",
        F.sum("n").over(upto).cast("long").alias("spans"),
        F.sum("b").over(upto).cast(WEI).alias("wei"),
        F.lead("day").over(by_day).alias("next_day"),
    ).where(F.col("spans") > 0)
    return running.select(
        *keys,
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("date"),
        "spans",
        "wei",
    )


def dormant_balance_report(
    sources: EthSources, idle_days: int = 30, start=DEFAULT_START, end=None, as_of=None
) -> DataFrame:
    """Per day, how many addresses with a non-negative balance have had no posting for ``idle_days`` days or more.

    An address's balance interval ``[date, next_date)`` starts on its last
    active day, so on day ``d`` of the interval the address has been idle for
    ``d - date`` days: it is dormant on ``[date + idle_days, next_date)``,
    clipped to the report window.  :func:`span_totals` turns these spans into
    daily totals.  Rows: ``date, dormant_addresses, dormant_eth``, by date, on
    days with at least one dormant address.
    """
    start = as_date(start) or DEFAULT_START
    intervals = ledger_intervals(sources, end, as_of).where(F.col("balance") >= 0)
    lo = F.greatest(F.date_add(F.col("date"), idle_days), F.lit(start))
    hi = F.least(F.date_sub(F.col("next_date"), 1), window_last_day(end, as_of))
    spans = intervals.select("balance", lo.alias("lo"), hi.alias("hi")).where(F.col("lo") <= F.col("hi"))
    return span_totals(spans, []).select(
        "date", F.col("spans").alias("dormant_addresses"), wei_to_ether("wei").alias("dormant_eth")
    ).orderBy("date")


# Age bands in days since an address's first ledger day: [lower, upper), upper None = open.
AGE_BANDS = ((0, 30), (30, 180), (180, 365), (365, 730), (730, None))


def address_age_distribution(
    sources: EthSources, start=DEFAULT_START, end=None, as_of=None, bands=AGE_BANDS
) -> DataFrame:
    """Per day and age band: holders with a non-negative balance and the ether they hold.

    An address's age on day ``d`` is ``d`` minus its first active day.  Its
    balance interval ``[date, next_date)`` meets each band ``[lower, upper)``
    on one contiguous span of days, ``[first + lower, first + upper)``
    clipped to the interval and the window, so each interval yields at most one
    span per band; :func:`span_totals` turns the spans into daily totals.
    Rows: ``date, age_band, holders, ether``, on days where the band has
    holders.
    """
    start = as_date(start) or DEFAULT_START
    intervals = ledger_intervals(sources, end, as_of)
    first = Window.partitionBy("address")
    aged = intervals.withColumn("first_date", F.min("date").over(first)).where(F.col("balance") >= 0)
    band_rows = F.array(*[
        F.struct(
            F.lit(f"{lower}-{upper}d" if upper is not None else f"{lower}d+").alias("age_band"),
            F.lit(lower).alias("lower"),
            F.lit(upper).cast("int").alias("upper"),
        )
        for lower, upper in bands
    ])
    banded = aged.select("balance", "date", "next_date", "first_date", F.explode(band_rows).alias("band"))
    lo = F.greatest(F.col("date"), F.date_add(F.col("first_date"), F.col("band.lower")), F.lit(start))
    band_end = F.date_sub(F.date_add(F.col("first_date"), F.col("band.upper")), 1)
    hi = F.least(F.date_sub(F.col("next_date"), 1), window_last_day(end, as_of))
    hi = F.when(F.col("band.upper").isNull(), hi).otherwise(F.least(hi, band_end))
    spans = banded.select(F.col("band.age_band").alias("age_band"), "balance", lo.alias("lo"), hi.alias("hi")).where(
        F.col("lo") <= F.col("hi")
    )
    return span_totals(spans, ["age_band"]).select(
        "date", "age_band", F.col("spans").alias("holders"), wei_to_ether("wei").alias("ether")
    )


def balance_band(balance) -> Column:
    """Power-of-ten band of a non-negative wei balance in ether: ``0``, ``<0.001``, ``0.001-0.01``, ... ``>=1000000``.

    Exact decimal comparisons against ten to the power ``k`` ether in wei.
    """
    col = F.col(balance) if isinstance(balance, str) else balance
    edges = [(-3 + k, format(Decimal(10) ** (-3 + k), "f")) for k in range(10)]
    def wei(exponent):
        return F.lit(str(10 ** exponent)).cast(WEI)

    expr = F.when(col == 0, F.lit("0")).when(col < wei(15), F.lit("<0.001"))
    for (power, label), (_, upper_label) in zip(edges, edges[1:]):
        expr = expr.when(col < wei(18 + power + 1), F.lit(f"{label}-{upper_label}"))
    return expr.otherwise(F.lit(f">={edges[-1][1]}"))


def address_balance_bands(sources: EthSources, start=DEFAULT_START, end=None, as_of=None) -> DataFrame:
    """Per day and balance band (powers of ten of ether): holders with a non-negative balance and their ether.

    A balance is constant over its interval, so each interval lies in one band
    for its whole clipped span; :func:`span_totals` turns the spans into daily
    totals.  Rows: ``date, balance_band, holders, ether``, on days where the
    band has holders.
    """
    start = as_date(start) or DEFAULT_START
    intervals = ledger_intervals(sources, end, as_of).where(F.col("balance") >= 0)
    lo = F.greatest(F.col("date"), F.lit(start))
    hi = F.least(F.date_sub(F.col("next_date"), 1), window_last_day(end, as_of))
    spans = intervals.select(
        balance_band("balance").alias("balance_band"), "balance", lo.alias("lo"), hi.alias("hi")
    ).where(F.col("lo") <= F.col("hi"))
    return span_totals(spans, ["balance_band"]).select(
        "date", "balance_band", F.col("spans").alias("holders"), wei_to_ether("wei").alias("ether")
    )
