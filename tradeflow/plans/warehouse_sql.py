"""Expected results of the warehouse and archive jobs, stated in DuckDB SQL for the tests."""

from tradeflow.plans.analytics_sql import PERFORMANCE_METRICS_SQL
from tradeflow.plans.detection_sql import ANOMALIES_TABLE_SQL
from tradeflow.plans.feed_sql import CLEAN_TRADES_SQL
from tradeflow.plans.reports_sql import (
    DAILY_PRICE_BARS_SQL,
    DAILY_TRANSACTION_SUMMARY_SQL,
    DAILY_VOLUME_METRICS_SQL,
)
from tradeflow.schemas import WAREHOUSE_TABLES

REFRESH_SECURITY_DIMENSION_SQL = """
SELECT DISTINCT security_id, trim(security_name) AS security_name,
       CASE lower(trim(security_type)) WHEN 'stock' THEN 'stock' WHEN 'bond' THEN 'bond' WHEN 'etf' THEN 'ETF' END
         AS security_type,
       sector
FROM securities
"""

REFRESH_REGION_DIMENSION_SQL = """
SELECT region_id, trim(region_name) AS region_name, trim(country) AS country FROM regions
"""

ARCHIVE_RAW_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", decode(key) AS key_text, decode(value) AS value_text
FROM trade_messages
"""

# The eight tables and their columns, in declared order.
PROVISION_WAREHOUSE_SQL = "SELECT * FROM (VALUES\n" + ",\n".join(
    f"  ('{table}', {pos}, '{field.name}', '{field.dataType.simpleString()}')"
    for table, schema in WAREHOUSE_TABLES.items()
    for pos, field in enumerate(schema.fields, start=1)
) + "\n) AS t(table_name, column_position, column_name, data_type)"


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


NIGHTLY_WAREHOUSE_BUILD_SQL = f"""
SELECT * FROM (VALUES
  ('transactions', {_count(CLEAN_TRADES_SQL)}),
  ('transaction_summary', {_count(DAILY_TRANSACTION_SUMMARY_SQL)}),
  ('historical_prices', {_count(DAILY_PRICE_BARS_SQL)}),
  ('transaction_metrics', {_count(DAILY_VOLUME_METRICS_SQL)}),
  ('performance_metrics', {_count(PERFORMANCE_METRICS_SQL)}),
  ('anomalies', {_count(ANOMALIES_TABLE_SQL)}),
  ('securities', (SELECT count(DISTINCT security_id) FROM securities)),
  ('regions', (SELECT count(*) FROM regions))
) AS t(table_name, row_count)
"""
