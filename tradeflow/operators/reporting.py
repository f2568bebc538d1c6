"""Daily reporting aggregates over clean trades.

All of them are ``groupBy().agg()`` with decomposable aggregates, so Spark
pre-aggregates on the map side and a hot security or region only adds partial
rows, never a single oversized task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions import timestamp_literal, utc_date
from tradeflow.operators.dimensions import enrich, with_region_name
from tradeflow.schemas import DEC_SQL

# Sums are exact decimals; the warehouse stores them as decimal(20,5).
SUM_SQL = "decimal(30,5)"


def _exact_sum(col: str) -> F.Column:
    return F.sum(F.col(col).cast(SUM_SQL)).cast(DEC_SQL)


def transaction_summary(trades: DataFrame, regions: DataFrame) -> DataFrame:
    """Total volume and value per UTC trade date, security type and region name."""
    named = with_region_name(trades, regions)
    return (
        named.groupBy(
            utc_date("transaction_date").alias("transaction_date"), "security_type", "region_name"
        ).agg(
            _exact_sum("trade_volume").alias("total_trade_volume"),
            _exact_sum("trade_value").alias("total_trade_value"),
        )
    )


def restated_totals(versions: DataFrame, regions: DataFrame, published_at: dt.datetime) -> DataFrame:
    """Groups of the daily summary whose totals now differ from those known at ``published_at``.

    Both states come from one aggregation over the trade versions: a version counts on the side of
    the published totals if it was open at that time, and on that of the current ones if it still is.
    Trades from ``published_at`` on don't count, and a side without trades has totals of 0.
    """
    at = timestamp_literal(published_at)
    published = (F.col("transaction_from") <= at) & (F.col("transaction_to").isNull() | (at < F.col("transaction_to")))
    sides = {"published": published, "current": F.col("transaction_to").isNull()}
    counted = versions.where((F.col("transaction_date") < at) & (published | sides["current"]))

    def total(col: str, side: str) -> F.Column:
        return F.sum(F.when(sides[side], F.coalesce(F.col(col), F.lit(0))).otherwise(0).cast(SUM_SQL)).cast(DEC_SQL)

    totals = {f"{side}_{name}": total(f"trade_{name}", side) for name in ("volume", "value") for side in sides}
    return (
        with_region_name(counted, regions)
        .groupBy(utc_date("transaction_date").alias("transaction_date"), "security_type", "region_name")
        .agg(*(value.alias(name) for name, value in totals.items()))
        .where("published_volume <> current_volume OR published_value <> current_value")
    )


def price_bars(trades: DataFrame) -> DataFrame:
    """Daily open, high, low and close per security.

    Open is the price of the earliest trade (ties: smallest id), close of the
    latest (ties: largest id). ``min_by``/``max_by`` keep this one aggregation.
    """
    order = F.struct("transaction_date", "transaction_id")
    return (
        trades.filter(F.col("security_id").isNotNull())
        .groupBy("security_id", utc_date("transaction_date").alias("date"))
        .agg(
            F.max_by("price_per_unit", order).alias("closing_price"),
            F.min_by("price_per_unit", order).alias("open_price"),
            F.max("price_per_unit").alias("high_price"),
            F.min("price_per_unit").alias("low_price"),
        )
    )


def volume_metrics(trades: DataFrame) -> DataFrame:
    """Average, maximum and sample deviation of volume per security, region and day.

    The mean is exact, rounded half-up to 5 places once: the sum is counted in units
    of the last place and divided with a remainder.
    """
    grouped = (
        trades.filter(F.col("security_id").isNotNull())
        .groupBy("security_id", "region_id", utc_date("transaction_date").alias("date"))
        .agg(
            F.sum(F.col("trade_volume").cast("decimal(25,5)")).alias("_sum"),
            F.count(F.lit(1)).alias("trades"),
            F.max("trade_volume").alias("max_trade_volume"),
            F.stddev_samp(F.col("trade_volume").cast("double")).alias("trade_volume_std_dev"),
        )
    )
    units = F.abs(F.col("_sum") * 100_000).cast("decimal(33,0)")
    count = F.col("trades").cast("decimal(20,0)")
    rest = units % count
    rounded = ((units - rest) / count).cast("decimal(30,0)") + F.when(2 * rest >= count, 1).otherwise(0)
    mean = (F.signum(F.col("_sum")).cast("decimal(1,0)") * rounded.cast("decimal(25,0)") / 100_000).cast(DEC_SQL)
    return grouped.select(
        "security_id",
        "region_id",
        "date",
        mean.alias("average_trade_volume"),
        "max_trade_volume",
        "trade_volume_std_dev",
        "trades",
    )


def summary_by_sector_and_country(trades: DataFrame, securities: DataFrame, regions: DataFrame) -> DataFrame:
    """Daily trade count, volume and value per sector and country."""
    enriched = enrich(trades, securities, regions)
    return enriched.groupBy(
        utc_date("transaction_date").alias("transaction_date"),
        F.trim("sector").alias("sector"),
        F.trim("country").alias("country"),
    ).agg(
        F.count(F.lit(1)).alias("trades"),
        _exact_sum("trade_volume").alias("total_trade_volume"),
        _exact_sum("trade_value").alias("total_trade_value"),
    )


def late_trades(trades_with_message: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per trade date: trades, how many arrived later than ``late_after``, worst delay.

    ``trades_with_message`` carries the delivery time of the kept message as
    ``message_timestamp``. Delays are in whole seconds, rounded down.
    """
    delay_us = F.unix_micros("message_timestamp") - F.unix_micros("transaction_date")
    return trades_with_message.groupBy(utc_date("transaction_date").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(delay_us > F.lit(late_after_seconds * 1_000_000)).alias("late_trades"),
        F.max(delay_us).alias("_max_us"),
    ).select(
        "trade_date",
        "trades",
        "late_trades",
        # whole seconds rounded down, exact in integer arithmetic (negative delays too)
        ((F.col("_max_us") - F.pmod("_max_us", F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"),
    )
