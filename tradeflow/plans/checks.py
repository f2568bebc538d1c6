"""Data-quality and monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import monitoring, quality, records
from tradeflow.operators.dimensions import normalized_amendments
from tradeflow.operators.profiling import profile_fields
from tradeflow.plans.feed import parse_trade_fields
from tradeflow.session import materialize
from tradeflow.sources.tables import (
    read_amendments,
    read_consumer_lag,
    read_messages,
    read_regions,
    read_securities,
)


def _present_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed fields of the messages that carry a payload (a blank line gives an empty id)."""
    msgs = read_messages(spark, data_dir).filter(F.col("value").isNotNull())
    decoded = records.decode_payload(msgs, key_col=None)
    return records.parse_fields(decoded, keep=["topic", "partition", "offset"])


def expect_trade_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required trade columns checked on the parsed feed and on the raw message frame."""
    parsed = parse_trade_fields(spark, data_dir)
    raw = read_messages(spark, data_dir)
    rows = [("parsed", c, ok) for c, ok in quality.expect_columns(parsed)]
    rows += [("raw", c, ok) for c, ok in quality.expect_columns(raw)]
    return spark.createDataFrame(rows, "frame string, column string, success boolean")


def expect_trade_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids look like UUIDs, trade times like datetimes, trade values like decimals."""
    rules = [quality.uuid_rule(), quality.datetime_rule(), quality.decimal_rule()]
    return quality.evaluate_value_rules(_present_payloads(spark, data_dir), rules)


def expect_unique_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expect_unique(_present_payloads(spark, data_dir), "transaction_id")


def expect_trade_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.evaluate_value_rules(_present_payloads(spark, data_dir), [quality.in_set_rule()])


def validate_trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole suite on the parsed feed, every rule reported, plus the overall result."""
    return quality.validate(_present_payloads(spark, data_dir))


def expect_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared foreign keys of trades and amendments, with the rows breaking them."""
    trades = materialize(records.clean_trades(read_messages(spark, data_dir)))
    amendments = normalized_amendments(read_amendments(spark, data_dir)).select("amendment_id", "transaction_id")
    checks = [
        quality.foreign_key_check(trades, "clean_trades.security_id", read_securities(spark, data_dir),
                                  "securities.security_id", "security_id"),
        quality.foreign_key_check(trades, "clean_trades.region_id", read_regions(spark, data_dir),
                                  "regions.region_id", "region_id"),
        quality.foreign_key_check(amendments, "trade_amendments.transaction_id", trades,
                                  "clean_trades.transaction_id", "transaction_id"),
    ]
    return checks[0].unionByName(checks[1]).unionByName(checks[2])


def consumer_lag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A critical alert per episode of lag above 1000 lasting 5 minutes."""
    return monitoring.sustained_lag_alerts(read_consumer_lag(spark, data_dir))


def profile_trade_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What producers really send in each field of the feed: filled, missing, invalid, different and most frequent values."""
    return profile_fields(read_messages(spark, data_dir))
