"""Strict, clock-independent parsing of the text fields of a trade line.

Spark's lenient casts accept values such as ``now`` or ``2025`` as times and
``1e16`` as a number; the feed needs exact formats instead. Every function here
returns a Column built from JVM-side built-ins, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.schemas import DEC_SQL

# Trade times: yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction.
# Text that fits needs no format to be read by: a cast takes a fraction of the time and still
# refuses dates that don't exist.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Output format for text sinks: the fraction is written only when non-zero.
TIMESTAMP_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Plain decimal literals: optional sign, up to 15 integer digits, up to 5 decimals.
DECIMAL_PATTERN = r"^[+-]?[0-9]{1,15}(\.[0-9]{0,5})?$"

# 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

# Canonical spellings of the two categorical fields, keyed by lower case.
SECURITY_TYPES = {"stock": "stock", "bond": "bond", "etf": "ETF"}
TRADE_TYPES = {"buy": "buy", "sell": "sell"}

EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim surrounding blanks; an empty result becomes NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != "", trimmed)


def is_strict_timestamp(c: Column | str) -> Column:
    """True when the text is a real calendar time in the exact trade-time format."""
    c = _col(c)
    return c.rlike(TIMESTAMP_PATTERN) & c.try_cast("timestamp").isNotNull()


def strict_timestamp(c: Column | str) -> Column:
    """Parse a trade time (UTC session) or return NULL; never depends on the clock."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp"))


def is_strict_decimal(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def strict_decimal(c: Column | str) -> Column:
    """Parse a plain decimal literal into decimal(20,5), else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(DEC_SQL))


def is_uuid(c: Column | str) -> Column:
    return _col(c).rlike(UUID_PATTERN)


def _canonical(c: Column | str, mapping: dict[str, str]) -> Column:
    key = F.lower(F.trim(_col(c)))
    expr = None
    for low, canonical in mapping.items():
        expr = F.when(key == low, F.lit(canonical)) if expr is None else expr.when(key == low, F.lit(canonical))
    return expr


def canonical_security_type(c: Column | str) -> Column:
    """Map a security type, ignoring case and blanks, to stock, bond or ETF; else NULL."""
    return _canonical(c, SECURITY_TYPES)


def canonical_trade_type(c: Column | str) -> Column:
    """Map a trade side, ignoring case and blanks, to buy or sell; else NULL."""
    return _canonical(c, TRADE_TYPES)


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp; the jobs pin the session time zone to UTC."""
    return F.to_date(_col(c))


def timestamp_literal(value) -> Column:
    """A UTC timestamp literal from a ``datetime`` (naive means UTC) or ISO text."""
    import datetime as dt

    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_timestamp(F.lit(str(value)))
