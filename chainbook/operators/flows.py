"""Where ether goes: trails from given addresses, its age when it moves, and moves between rich and poor."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainbook.functions.columns import WEI, effective_trace, utc_day, wei_to_ether
from chainbook.operators.ledger import daily_net_flow, ledger_amounts
from chainbook.operators.ranking import checkpoint_reliably
from chainbook.sources.files import stored
from chainbook.sources.tables import EthSources, SourceTable

# Up to so many addresses (about 50 MB) are sent to every task rather than joined by a shuffle.
BROADCAST_ADDRESSES = 500_000
# Bits of a position that hold the transaction's index in its block.
INDEX_BITS = 24


def _moves_ether() -> Column:
    both = F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
    return effective_trace() & (F.col("value") > 0) & both & (F.col("from_address") != F.col("to_address"))


def genesis_addresses(traces: SourceTable) -> DataFrame:
    """Addresses that the genesis allocations name."""
    named = traces.df.where((F.col("trace_type") == "genesis") & F.col("to_address").isNotNull())
    return named.select(F.col("to_address").alias("address")).distinct()


def fund_flow_trace(traces: SourceTable, sources: DataFrame | None = None) -> DataFrame:
    """Everyone whom ether from ``sources(address)`` can have reached: ``address, hops, first_block``.

    A trail follows transfers from payee to payer without going back in time;
    within one transaction any order counts.  ``hops`` is the fewest transfers of
    any trail to an address and ``first_block`` the earliest block in which one
    arrives, null for the sources themselves.  Amounts play no part.

    Round ``k`` knows the earliest arrival over at most ``k`` transfers.  An
    address whose arrival got earlier passes on only the transfers between its
    new and its old arrival; the later ones were followed before.  So every
    transfer is followed once, however many rounds run.
    """
    position = F.shiftleft("block_number", INDEX_BITS) + F.coalesce(F.col("transaction_index") + 1, F.lit(0))
    # Copies of a transfer change nothing, so they are merged with equal ones rather than removed first.
    moves = replace(traces, key=None).rows(["from_address", "to_address", position.alias("position")], where=_moves_ether())
    transfers = stored(moves.distinct())
    start = (genesis_addresses(traces) if sources is None else sources).select("address").distinct()
    reached = stored(
        start.select(
            "address",
            F.lit(0).cast("long").alias("hops"),
            F.lit(-1).cast("long").alias("arrival"),
            F.lit(None).cast("long").alias("before"),
            F.lit(True).alias("moved"),
        )
    )
    hops = 0
    while earlier := reached.where("moved").count():
        hops += 1
        carriers = reached.where("moved").select(F.col("address").alias("from_address"), "arrival", "before")
        if earlier <= BROADCAST_ADDRESSES:
            carriers = F.broadcast(carriers)
        usable = (F.col("position") >= F.col("arrival")) & (F.col("before").isNull() | (F.col("position") < F.col("before")))
        offers = (
            transfers.join(carriers, "from_address")
            .where(usable)
            .groupBy(F.col("to_address").alias("address"))
            .agg(F.min("position").alias("offer"))
        )
        reached = stored(
            reached.join(offers, "address", "full_outer").select(
                "address",
                F.coalesce("hops", F.lit(hops).cast("long")).alias("hops"),
                F.least("arrival", "offer").alias("arrival"),
                F.col("arrival").alias("before"),
                (F.col("offer").isNotNull() & (F.col("arrival").isNull() | (F.col("offer") < F.col("arrival")))).alias("moved"),
            )
        )
    return reached.select(
        "address", "hops", F.when(F.col("hops") > 0, F.shiftright("arrival", INDEX_BITS)).alias("first_block")
    )


def spent_ether_age(sources: EthSources, end=None) -> DataFrame:
    """Per day, the ether given out and how long it had lain: ``date, spent_eth, ether_days, mean_age_days``.

    Each address gives out first what it took in first.  Its intake fills a line
    of wei, one stretch per day with a positive net flow, and its outflow takes
    from the same line.  With ``G(x)`` the sum of the intake days of the first
    ``x`` wei, the wei ``a`` to ``b`` given out on day ``d`` have an age of
    ``d * (b - a) - (G(b) - G(a))`` in total.  Both ends are cut at what has
    been taken in by day ``d``: wei given out before their intake have age 0.
    An address has at most one row per active day in its window.
    """
    flows = daily_net_flow(ledger_amounts(sources, end)).where(F.col("value") != 0)
    by_day = Window.partitionBy("address").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.unix_date("date").cast(WEI)
    taken_in, given_out = F.greatest("value", F.lit(0).cast(WEI)), F.greatest(-F.col("value"), F.lit(0).cast(WEI))
    lines = flows.select(
        "address",
        "date",
        day.alias("day"),
        taken_in.alias("taken_in"),
        given_out.alias("given_out"),
        F.sum(taken_in).over(by_day).cast(WEI).alias("in_end"),
        F.sum(given_out).over(by_day).cast(WEI).alias("out_end"),
        F.sum((taken_in * day).cast(WEI)).over(by_day).cast(WEI).alias("in_days"),
    )

    def mark(at: Column, sign: int) -> Column:
        return F.struct(F.least(at, F.col("in_end")).cast(WEI).alias("at"), F.lit(sign).alias("sign"))

    # A day of intake stands at the end of its stretch, a day of outflow at both ends of its own.
    marks = F.when(F.col("taken_in") > 0, F.array(mark(F.col("in_end"), 0))).otherwise(
        F.array(mark(F.col("out_end") - F.col("given_out"), -1), mark(F.col("out_end"), 1))
    )
    # Read backwards, the last intake passed is the stretch that holds the mark.
    backwards = Window.partitionBy("address").orderBy(F.desc("mark.at"), F.abs("mark.sign")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intake = F.when(
        F.col("mark.sign") == 0,
        F.struct("day", (F.col("in_end") - F.col("taken_in")).cast(WEI).alias("start"),
                 (F.col("in_days") - F.col("taken_in") * F.col("day")).cast(WEI).alias("days_before")),
    )
    placed = lines.withColumn("mark", F.explode(marks)).withColumn("intake", F.last(intake, ignorenulls=True).over(backwards))
    at = F.col("mark.at")
    days_up_to = F.col("intake.days_before") + F.col("intake.day") * (at - F.col("intake.start"))
    age = F.coalesce((at * F.col("day") - days_up_to).cast(WEI), F.lit(0).cast(WEI)) * F.col("mark.sign")
    spent = placed.where(F.col("mark.sign") != 0).groupBy("date").agg(
        wei_to_ether(F.sum(F.when(F.col("mark.sign") == 1, F.col("given_out")))).alias("spent_eth"),
        wei_to_ether(F.sum(age.cast(WEI))).alias("ether_days"),
    )
    return spent.select("date", "spent_eth", "ether_days", (F.col("ether_days") / F.col("spent_eth")).alias("mean_age_days"))


def opening_balances(flows: DataFrame) -> DataFrame:
    """Wei balance of every address at the start of each day on which it has postings: ``address, date, opening``."""
    earlier = Window.partitionBy("address").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("value").over(earlier), F.lit(0)).cast(WEI)
    return flows.select("address", "date", before.alias("opening"))


def wealth_flow_daily(sources: EthSources, end=None) -> DataFrame:
    """Ether that moves to richer, poorer and equally rich addresses per day.

    Payer and payee are compared by their exact balances at the end of the day
    before.  A transfer posts on both of them, so each has a row in that day's
    opening balances: two equality joins find them, whatever the day of their
    last posting was.  Transfers are first added up by day and pair.
    """
    openings = checkpoint_reliably(
        opening_balances(daily_net_flow(ledger_amounts(sources, end))).where(F.col("address").isNotNull())
    )
    transfers = sources.traces.rows(
        ["from_address", "to_address", F.col("value").cast(WEI).alias("value"), utc_day("block_timestamp").alias("date")],
        where=_moves_ether(),
        end=end,
    )
    pairs = checkpoint_reliably(
        transfers.groupBy("date", "from_address", "to_address").agg(
            F.count(F.lit(1)).alias("transfers"), F.sum("value").cast(WEI).alias("value")
        )
    )
    payers = openings.select("date", F.col("address").alias("from_address"), F.col("opening").alias("payer"))
    payees = openings.select("date", F.col("address").alias("to_address"), F.col("opening").alias("payee"))
    compared = pairs.join(payers, ["date", "from_address"]).join(payees, ["date", "to_address"])

    def moved(which: Column) -> Column:
        return wei_to_ether(F.sum(F.when(which, F.col("value")).otherwise(F.lit(0).cast(WEI))))

    return compared.groupBy("date").agg(
        F.sum("transfers").cast("long").alias("transfers"),
        moved(F.col("payee") > F.col("payer")).alias("to_richer_eth"),
        moved(F.col("payee") < F.col("payer")).alias("to_poorer_eth"),
        moved(F.col("payee") == F.col("payer")).alias("to_equal_eth"),
    )
