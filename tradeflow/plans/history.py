"""Bitemporal history jobs: amendments, as-of views and restated tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions import timestamp_literal
from tradeflow.operators import bitemporal, performance, records, reporting
from tradeflow.operators.dimensions import normalized_amendments
from tradeflow.operators.security_history import with_security_at_trade_time
from tradeflow.plans.detection import anomaly_table_from_trades
from tradeflow.session import materialize, work_dir
from tradeflow.sinks.security_history import SecurityHistory
from tradeflow.sinks.warehouse import Warehouse
from tradeflow.sources.tables import read_amendments, read_messages, read_regions, read_security_lists

# Transaction times of the two performance and anomaly builds, and the
# delivery time that separates the first build's input from late data.
FIRST_BUILD_AT = dt.datetime(2025, 3, 1)
SECOND_BUILD_AT = dt.datetime(2025, 4, 10)
FIRST_BUILD_CUTOFF = dt.datetime(2025, 3, 1)

# When the daily summary was published whose figures may have changed since.
PUBLISHED_AT = dt.datetime(2025, 3, 1)

PERFORMANCE_VALUES = ["security_id", "start_date", "end_date", "roi", "volatility", "sharpe_ratio", "valid_from", "valid_to"]
ANOMALY_VALUES = ["security_id", "region_id", "date", "anomaly_type", "anomaly_score", "valid_from", "valid_to"]


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = records.clean_trades(read_messages(spark, data_dir))
    return bitemporal.apply_amendments(bitemporal.initial_versions(trades), read_amendments(spark, data_dir))


def amend_transactions(wh: Warehouse, amendments: DataFrame) -> None:
    """Apply amendments to the warehouse transactions, rewriting only the partitions they touch.

    Only the partitions holding an amended trade are read (the amended ids are
    semi-joined to the table, which prunes partitions at runtime), amended and
    written back with dynamic partition overwrite. Amendments already applied
    find their trade changed or closed and have no effect, so replaying a feed
    of amendments leaves the table as it is. Partitions are replaced when the
    write commits, so they can be read until then.
    """
    carry = ["trade_date", "ingest_batch"]
    history = wh.read("transactions", keep_storage=True).select(*bitemporal.VERSION_COLUMNS, *carry)
    amended_ids = normalized_amendments(amendments).select("transaction_id").distinct()
    touched = history.join(amended_ids, "transaction_id", "left_semi").select(*carry).distinct()
    # as many as there are dates and batches, however many trades are amended
    scope = history.join(F.broadcast(touched), carry, "left_semi")
    wh.overwrite_partitions("transactions", bitemporal.apply_amendments(scope, amendments, carry=carry))


def apply_trade_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean trades as version 1, apply the amendment feed, return every version."""
    wh = Warehouse(spark, work_dir(spark, "amended-transactions"))
    trades = records.clean_trades(read_messages(spark, data_dir))
    wh.overwrite("transactions", bitemporal.initial_versions(trades))
    amend_transactions(wh, read_amendments(spark, data_dir))
    return wh.read("transactions").select(*bitemporal.VERSION_COLUMNS)


def trades_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades valid on 2025-02-14 12:00 as known on 2025-03-01."""
    return bitemporal.as_of(_versions(spark, data_dir), valid_at=dt.datetime(2025, 2, 14, 12), known_at=dt.datetime(2025, 3, 1))


def current_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The open version of every trade after all amendments."""
    return bitemporal.current(_versions(spark, data_dir))


def trade_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each trade was entered, modified and deleted."""
    return bitemporal.version_history(_versions(spark, data_dir))


def amended_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary over trades as currently amended."""
    live = bitemporal.current(_versions(spark, data_dir))
    return reporting.transaction_summary(live, read_regions(spark, data_dir))


def _two_builds(spark: SparkSession, data_dir: str, build, table: str, key: str, values: list[str]) -> Warehouse:
    """Build a table from the early messages, then restate it from all messages."""
    wh = Warehouse(spark, work_dir(spark, f"restated-{table}"))
    msgs = read_messages(spark, data_dir)
    early = msgs.filter(F.col("timestamp") < timestamp_literal(FIRST_BUILD_CUTOFF))
    wh.restate(table, build(materialize(records.clean_trades(early)), FIRST_BUILD_AT), key, values, FIRST_BUILD_AT)
    wh.restate(table, build(materialize(records.clean_trades(msgs)), SECOND_BUILD_AT), key, values, SECOND_BUILD_AT)
    return wh


def _performance(trades: DataFrame, recorded_at) -> DataFrame:
    return performance.performance_table(materialize(reporting.price_bars(trades)), recorded_at, "month")


def restate_performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The performance table after a build on early data and a restatement on all data."""
    wh = _two_builds(spark, data_dir, _performance, "performance_metrics", "performance_id", PERFORMANCE_VALUES)
    return wh.read_unrounded("performance_metrics")


def restate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomalies table after a build on early data and a restatement on all data."""
    wh = _two_builds(spark, data_dir, anomaly_table_from_trades, "anomalies", "anomaly_id", ANOMALY_VALUES)
    return wh.read_unrounded("anomalies")


def performance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restated performance valid on 2025-02-10 12:00 as known on 2025-03-15."""
    table = restate_performance_metrics(spark, data_dir)
    return bitemporal.as_of(table, valid_at=dt.datetime(2025, 2, 10, 12), known_at=dt.datetime(2025, 3, 15))


def performance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ROI, volatility and Sharpe ratio per security, written as the bitemporal table."""
    wh = Warehouse(spark, work_dir(spark, "performance"))
    snapshot = _performance(records.clean_trades(read_messages(spark, data_dir)), SECOND_BUILD_AT)
    wh.restate("performance_metrics", snapshot, "performance_id", PERFORMANCE_VALUES, SECOND_BUILD_AT)
    return wh.read_unrounded("performance_metrics")


def anomalies_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistical anomaly findings, written as the bitemporal anomalies table."""
    wh = Warehouse(spark, work_dir(spark, "anomalies"))
    trades = materialize(records.clean_trades(read_messages(spark, data_dir)))
    snapshot = anomaly_table_from_trades(trades, SECOND_BUILD_AT)
    wh.restate("anomalies", snapshot, "anomaly_id", ANOMALY_VALUES, SECOND_BUILD_AT)
    return wh.read_unrounded("anomalies")


def amended_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low and close over trades as currently amended.

    Cancelled trades drop out and corrected prices replace the originals, so
    the price history reflects what the books say now.
    """
    return reporting.price_bars(bitemporal.current(_versions(spark, data_dir)))


def security_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each reference list said about each security, by valid time and by when it was known."""
    history = SecurityHistory(spark, work_dir(spark, "security-history"))
    history.load(read_security_lists(spark, data_dir))
    return history.read()


def trades_with_security_at_trade_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean trade with the name, type and sector that its security had when it was traded."""
    trades = records.clean_trades(read_messages(spark, data_dir))
    trades = trades.select("transaction_id", "transaction_date", "security_id", "trade_volume", "trade_value")
    return with_security_at_trade_time(trades, security_dimension_history(spark, data_dir))


def explain_restated_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the daily summary published on 2025-03-01 that late trades and amendments changed since."""
    return reporting.restated_totals(_versions(spark, data_dir), read_regions(spark, data_dir), PUBLISHED_AT)
