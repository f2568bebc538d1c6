"""Returns and performance jobs over daily price bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradeflow.operators import lots, performance, records, reporting
from tradeflow.session import materialize
from tradeflow.sources.tables import read_messages, read_securities

# Transaction time at which a performance build is recorded.
RECORDED_AT = dt.datetime(2025, 4, 10)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.price_bars(records.clean_trades(read_messages(spark, data_dir)))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return between consecutive observed closes of each security."""
    return performance.daily_returns(_bars(spark, data_dir))


def weekly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return between the last closes of consecutive observed weeks."""
    return performance.weekly_returns(_bars(spark, data_dir))


def rolling_roi_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return over the last seven observed closes."""
    return performance.rolling_roi(_bars(spark, data_dir), 7)


def rolling_volatility_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation of the six returns between the last seven observed closes."""
    return performance.rolling_volatility(performance.daily_returns(_bars(spark, data_dir)), 7)


def period_roi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.period_roi(_bars(spark, data_dir), "month")


def period_roi_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.period_roi(_bars(spark, data_dir), "week")


def realized_roi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted sell against buy price per security and month."""
    return performance.realized_roi(records.clean_trades(read_messages(spark, data_dir)), "month")


def period_volatility_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.period_volatility(_bars(spark, data_dir), "month")


def period_volatility_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.period_volatility(_bars(spark, data_dir), "week")


def sharpe_ratio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.sharpe_ratio(_bars(spark, data_dir), "month", 0.0)


def performance_metrics_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bitemporal performance table per security and Monday-start week."""
    return performance.performance_table(materialize(_bars(spark, data_dir)), RECORDED_AT, "week")


def sector_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average monthly ROI and number of traded securities per sector."""
    roi = performance.period_roi(_bars(spark, data_dir), "month")
    return performance.sector_performance(roi, read_securities(spark, data_dir))


def match_sales_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale matched to the purchases it sells off, oldest first, with the gain and ROI realized on each."""
    return lots.match_sales(records.clean_trades(read_messages(spark, data_dir)))


def value_daily_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is held of each security at the end of every trading day, what it cost and what it is worth."""
    trades = materialize(records.clean_trades(read_messages(spark, data_dir)))
    return lots.daily_holdings(trades, reporting.price_bars(trades))
