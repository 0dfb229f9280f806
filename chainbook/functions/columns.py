"""Column expressions shared by every ledger analytic.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python at run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact amount type: wei need 38 digits (a long holds only about 9.2 ether).
WEI = "decimal(38,0)"
# One factor of a fee product; decimal(19,0) x decimal(19,0) is decimal(38,0).
FEE_FACTOR = "decimal(19,0)"
MICROS_PER_DAY = 86_400_000_000

# Call types that run code in the caller's context and move no ether of their own.
VALUELESS_CALL_TYPES = ("delegatecall", "callcode", "staticcall")
# Trace types that issue new ether.
ISSUANCE_TRACE_TYPES = ("genesis", "reward")


def as_date(value) -> _dt.date | None:
    """Accept a ``date``, ``datetime`` or ISO string; ``None`` stays ``None``."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    whole_days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(whole_days)


def utc_midnight(day) -> Column:
    """Timestamp of 00:00 UTC on a date column."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def midnight_literal(day: _dt.date) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``."""
    return F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))


def dated_up_to(ts, end) -> Column | None:
    """Rows whose UTC day is at most ``end`` (inclusive); ``None`` when unbounded.

    Written as ``ts < next midnight`` so the bound reaches the Parquet scan as a
    pushed filter and prunes row groups.
    """
    end = as_date(end)
    if end is None:
        return None
    return _col(ts) < midnight_literal(end + _dt.timedelta(days=1))


def effective_trace() -> Column:
    """A trace moves ether when it succeeded and is not a context-borrowing call.

    A null status is not effective (the comparison is null and filters out).
    """
    call_type = F.col("call_type")
    return (F.col("status") == 1) & (call_type.isNull() | ~call_type.isin(*VALUELESS_CALL_TYPES))


def issuance_trace() -> Column:
    """Genesis allocations and block or uncle rewards, whatever their status."""
    return F.col("trace_type").isin(*ISSUANCE_TRACE_TYPES)


def fee_wei(gas_used="receipt_gas_used", gas_price="gas_price") -> Column:
    """Exact fee ``gas_used * gas_price`` in wei; the product can exceed 64 bits."""
    return (_col(gas_used).cast(FEE_FACTOR) * _col(gas_price).cast(FEE_FACTOR)).cast(WEI)


def wei_to_ether(wei) -> Column:
    """Ether as a double: the exact wei amount times 1e-18."""
    return _col(wei).cast("double") * F.lit(1e-18)


def sample_bucket(address) -> Column:
    """Stable pseudo-random bucket in [0, 10^8) for an address; null for null.

    The first 15 hex digits of the MD5 digest (60 bits) taken modulo 10^8.  The
    value depends on the address alone, so an address is either in or out of a
    sample on every day with the same threshold.
    """
    digits = F.substring(F.md5(_col(address).cast("string")), 1, 15)
    return F.pmod(F.conv(digits, 16, 10).cast("long"), F.lit(100_000_000))
