"""Reusable column expressions: units, UTC days, trace predicates and hashing."""

from chainbook.functions.columns import (
    FEE_FACTOR,
    ISSUANCE_TRACE_TYPES,
    MICROS_PER_DAY,
    VALUELESS_CALL_TYPES,
    WEI,
    as_date,
    dated_up_to,
    effective_trace,
    fee_wei,
    issuance_trace,
    midnight_literal,
    sample_bucket,
    utc_day,
    utc_midnight,
    wei_to_ether,
)

__all__ = [
    "FEE_FACTOR",
    "ISSUANCE_TRACE_TYPES",
    "MICROS_PER_DAY",
    "VALUELESS_CALL_TYPES",
    "WEI",
    "as_date",
    "dated_up_to",
    "effective_trace",
    "fee_wei",
    "issuance_trace",
    "midnight_literal",
    "sample_bucket",
    "utc_day",
    "utc_midnight",
    "wei_to_ether",
]
