"""Column expressions shared by the operators (all built-in Spark functions)."""

from tradeflow.functions.keys import stable_uuid
from tradeflow.functions.parsing import (
    blank_to_null,
    canonical_security_type,
    canonical_trade_type,
    is_strict_decimal,
    is_strict_timestamp,
    is_uuid,
    strict_decimal,
    strict_timestamp,
    timestamp_literal,
    utc_date,
)

__all__ = [
    "blank_to_null",
    "canonical_security_type",
    "canonical_trade_type",
    "is_strict_decimal",
    "is_strict_timestamp",
    "is_uuid",
    "stable_uuid",
    "strict_decimal",
    "strict_timestamp",
    "timestamp_literal",
    "utc_date",
]
