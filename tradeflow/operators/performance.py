"""Returns, rolling measures and per-period performance of each security.

Inputs are daily price bars (one row per security and observed date), which
stay small relative to the trades: windows are partitioned by security, and a
security's partition holds at most one row per calendar day, however heavily
it trades. Gaps are not filled; only observed dates count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions import stable_uuid, timestamp_literal

PERIODS = {"month": "month", "week": "week"}


def _by_security() -> Window:
    return Window.partitionBy("security_id").orderBy("date")


def _ratio_return(new: Column, old: Column) -> Column:
    """new / old - 1 in double; NULL when ``old`` is NULL or zero."""
    return F.when(old != 0, new.cast("double") / old.cast("double") - F.lit(1.0))


def period_start(date_col: Column | str, period: str) -> Column:
    """First day of the calendar month, or the Monday of the week, of a date."""
    unit = PERIODS[period]
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.to_date(F.date_trunc(unit, c.cast("timestamp")))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Return between consecutive observed closes of each security."""
    w = _by_security()
    prev_close = F.lag("closing_price").over(w)
    return bars.select(
        "security_id",
        "date",
        F.lag("date").over(w).alias("previous_date"),
        _ratio_return(F.col("closing_price"), prev_close).alias("daily_return"),
    )


def weekly_returns(bars: DataFrame) -> DataFrame:
    """Return from the last close of each Monday-start week to the next observed week's."""
    weeks = bars.groupBy("security_id", period_start("date", "week").alias("week_start")).agg(
        F.max_by("closing_price", "date").alias("week_close")
    )
    w = Window.partitionBy("security_id").orderBy("week_start")
    return weeks.select(
        "security_id",
        "week_start",
        "week_close",
        _ratio_return(F.col("week_close"), F.lag("week_close").over(w)).alias("weekly_return"),
    )


def rolling_roi(bars: DataFrame, n: int = 7) -> DataFrame:
    """close / close of the bar n-1 observed bars earlier - 1; NULL with fewer than n bars."""
    w = _by_security()
    return bars.select(
        "security_id",
        "date",
        _ratio_return(F.col("closing_price"), F.lag("closing_price", n - 1).over(w)).alias("rolling_roi"),
    )


def rolling_volatility(returns: DataFrame, n: int = 7) -> DataFrame:
    """Sample deviation of the n-1 returns ending at each bar; NULL unless all exist."""
    w = _by_security().rowsBetween(-(n - 2), 0)
    r = F.col("daily_return")
    return returns.select(
        "security_id",
        "date",
        F.when(F.count(r).over(w) == n - 1, F.stddev_samp(r).over(w)).alias("rolling_volatility"),
    )


def _in_period_returns(bars: DataFrame, period: str) -> DataFrame:
    """Daily returns tagged with their period; a return counts only when both dates share it."""
    rets = daily_returns(bars)
    start = period_start("date", period)
    same = start == period_start("previous_date", period)
    return rets.select(
        "security_id",
        "date",
        start.alias("period_start"),
        F.when(same, F.col("daily_return")).alias("r"),
    )


def period_roi(bars: DataFrame, period: str = "month") -> DataFrame:
    """ROI from the first to the last close in each period, per security."""
    grouped = bars.groupBy("security_id", period_start("date", period).alias("period_start")).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.min_by("closing_price", "date").alias("_first"),
        F.max_by("closing_price", "date").alias("_last"),
    )
    return grouped.select(
        "security_id",
        "period_start",
        "start_date",
        "end_date",
        _ratio_return(F.col("_last"), F.col("_first")).alias("roi"),
    )


def period_volatility(bars: DataFrame, period: str = "month") -> DataFrame:
    """Count and sample deviation of the daily returns inside each period."""
    return (
        _in_period_returns(bars, period)
        .groupBy("security_id", "period_start")
        .agg(F.count("r").alias("returns"), F.stddev_samp("r").alias("volatility"))
    )


def sharpe_ratio(bars: DataFrame, period: str = "month", risk_free: float = 0.0) -> DataFrame:
    """(mean return - risk_free) / sample deviation of the returns inside each period."""
    stats = (
        _in_period_returns(bars, period)
        .groupBy("security_id", "period_start")
        .agg(F.count("r").alias("n"), F.avg("r").alias("mean"), F.stddev_samp("r").alias("sd"))
    )
    value = F.when((F.col("n") >= 2) & (F.col("sd") != 0), (F.col("mean") - F.lit(risk_free)) / F.col("sd"))
    return stats.select("security_id", "period_start", value.alias("sharpe_ratio"))


def realized_roi(trades: DataFrame, period: str = "month") -> DataFrame:
    """Volume-weighted sell price against volume-weighted buy price, per security and period."""
    vol = F.col("trade_volume").cast("double")
    notional = vol * F.col("price_per_unit").cast("double")
    side = F.col("trade_type")
    grouped = (
        trades.filter(F.col("security_id").isNotNull())
        .groupBy("security_id", period_start(F.to_date("transaction_date"), period).alias("period_start"))
        .agg(
            F.sum(F.when(side == "buy", notional)).alias("_bn"),
            F.sum(F.when(side == "buy", vol)).alias("_bv"),
            F.sum(F.when(side == "sell", notional)).alias("_sn"),
            F.sum(F.when(side == "sell", vol)).alias("_sv"),
        )
    )
    buy = F.when(F.col("_bv") != 0, F.col("_bn") / F.col("_bv"))
    sell = F.when(F.col("_sv") != 0, F.col("_sn") / F.col("_sv"))
    out = grouped.select("security_id", "period_start", buy.alias("buy_price"), sell.alias("sell_price"))
    roi = F.when(F.col("buy_price") != 0, (F.col("sell_price") - F.col("buy_price")) / F.col("buy_price"))
    return out.withColumn("roi", roi)


def performance_table(bars: DataFrame, recorded_at: dt.datetime, period: str = "month", id_namespace: str | None = None) -> DataFrame:
    """The bitemporal performance table: ROI, volatility and Sharpe per security and period.

    Valid time runs from the first bar date to the day after the last one;
    transaction time starts at ``recorded_at`` and is open.
    """
    namespace = id_namespace or ("perf" if period == "month" else f"perf-{period}")
    keys = ["security_id", "period_start"]
    roi = period_roi(bars, period)
    vol = period_volatility(bars, period).select(*keys, "volatility")
    sharpe = sharpe_ratio(bars, period).select(*keys, "sharpe_ratio")
    joined = roi.join(vol, keys, "left").join(sharpe, keys, "left")
    return joined.select(
        stable_uuid(namespace, F.col("security_id"), F.date_format("period_start", "yyyy-MM-dd")).alias("performance_id"),
        "security_id",
        "start_date",
        "end_date",
        "roi",
        "volatility",
        "sharpe_ratio",
        F.col("start_date").cast("timestamp").alias("valid_from"),
        F.date_add("end_date", 1).cast("timestamp").alias("valid_to"),
        timestamp_literal(recorded_at).alias("transaction_from"),
        F.lit(None).cast("timestamp").alias("transaction_to"),
    )


def sector_performance(roi: DataFrame, securities: DataFrame) -> DataFrame:
    """Average period ROI and number of traded securities per sector."""
    from tradeflow.operators.joins import dimension_join

    sec = securities.select("security_id", F.trim("sector").alias("sector")).dropDuplicates(["security_id"])
    joined = dimension_join(roi, sec, "security_id", "left")
    return joined.groupBy("sector", "period_start").agg(
        F.count_distinct("security_id").alias("securities"), F.avg("roi").alias("avg_roi")
    )
