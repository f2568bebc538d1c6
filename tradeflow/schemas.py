"""Schemas of the feed, the trade record and the eight warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(20, 5)
DEC_SQL = "decimal(20,5)"

# The 13 positional fields of one trade line, in wire order.
TRADE_FIELDS = [
    "transaction_id",
    "transaction_date",
    "security_id",
    "region_id",
    "trade_volume",
    "trade_value",
    "security_type",
    "trade_type",
    "price_per_unit",
    "valid_from",
    "valid_to",
    "transaction_from",
    "transaction_to",
]

TIME_FIELDS = ["transaction_date", "valid_from", "valid_to", "transaction_from", "transaction_to"]
NUMBER_FIELDS = ["trade_volume", "trade_value", "price_per_unit"]
ID_FIELDS = ["transaction_id", "security_id", "region_id"]
BITEMPORAL = ["valid_from", "valid_to", "transaction_from", "transaction_to"]

# Columns that identify one message of the feed.
MESSAGE_KEY = ["topic", "partition", "offset"]

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def _field_type(name: str) -> T.DataType:
    if name in TIME_FIELDS:
        return T.TimestampType()
    if name in NUMBER_FIELDS:
        return DEC
    return T.StringType()


RAW_TRADE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TRADE_FIELDS])
TRADE_SCHEMA = T.StructType([T.StructField(f, _field_type(f)) for f in TRADE_FIELDS])


def _struct(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in spec])


_TS = T.TimestampType()
_BITEMPORAL_SPEC = [(c, _TS) for c in BITEMPORAL]

WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "securities": _struct(
        [
            ("security_id", T.StringType()),
            ("security_name", T.StringType()),
            ("security_type", T.StringType()),
            ("sector", T.StringType()),
        ]
    ),
    "regions": _struct(
        [("region_id", T.StringType()), ("region_name", T.StringType()), ("country", T.StringType())]
    ),
    "transactions": TRADE_SCHEMA,
    "transaction_summary": _struct(
        [
            ("transaction_date", T.DateType()),
            ("security_type", T.StringType()),
            ("region_name", T.StringType()),
            ("total_trade_volume", DEC),
            ("total_trade_value", DEC),
        ]
    ),
    "historical_prices": _struct(
        [
            ("security_id", T.StringType()),
            ("date", T.DateType()),
            ("closing_price", DEC),
            ("open_price", DEC),
            ("high_price", DEC),
            ("low_price", DEC),
        ]
    ),
    "performance_metrics": _struct(
        [
            ("performance_id", T.StringType()),
            ("security_id", T.StringType()),
            ("start_date", T.DateType()),
            ("end_date", T.DateType()),
            ("roi", DEC),
            ("volatility", DEC),
            ("sharpe_ratio", DEC),
        ]
        + _BITEMPORAL_SPEC
    ),
    "transaction_metrics": _struct(
        [
            ("security_id", T.StringType()),
            ("region_id", T.StringType()),
            ("date", T.DateType()),
            ("average_trade_volume", DEC),
            ("max_trade_volume", DEC),
            ("trade_volume_std_dev", DEC),
        ]
    ),
    "anomalies": _struct(
        [
            ("anomaly_id", T.StringType()),
            ("security_id", T.StringType()),
            ("region_id", T.StringType()),
            ("date", T.DateType()),
            ("anomaly_type", T.StringType()),
            ("anomaly_score", DEC),
            ("description", T.StringType()),
        ]
        + _BITEMPORAL_SPEC
    ),
}
