"""Expected results of the quality and monitoring jobs, stated in DuckDB SQL for the tests."""

from tradeflow.plans.feed_sql import CLEAN_TRADES_CTE

_PRESENT = """
WITH s AS (SELECT string_split(decode(value), ',') AS a FROM trade_messages WHERE value IS NOT NULL),
p AS (SELECT a[1] AS transaction_id, a[2] AS transaction_date, a[6] AS trade_value, a[8] AS trade_type FROM s)"""

_DT = ("regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?') "
       "AND coalesce(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S.%f'), try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S')) IS NOT NULL")

EXPECT_TRADE_FIELD_TYPES_SQL = f"""{_PRESENT},
r AS (
  SELECT 'uuid' AS rule, 'transaction_id' AS "column", count(transaction_id) AS checked,
         count(*) FILTER (WHERE transaction_id IS NOT NULL AND NOT regexp_full_match(transaction_id,
           '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')) AS unexpected FROM p
  UNION ALL
  SELECT 'datetime', 'transaction_date', count(transaction_date),
         count(*) FILTER (WHERE transaction_date IS NOT NULL AND NOT ({_DT})) FROM p
  UNION ALL
  SELECT 'decimal', 'trade_value', count(trade_value),
         count(*) FILTER (WHERE trade_value IS NOT NULL AND NOT regexp_full_match(trade_value, '[+-]?[0-9]{{1,15}}(\\.[0-9]{{0,5}})?')) FROM p
)
SELECT rule, "column", unexpected = 0 AS success, checked, unexpected FROM r
"""

EXPECT_UNIQUE_TRANSACTION_IDS_SQL = f"""{_PRESENT},
g AS (SELECT transaction_id, count(*) AS n FROM p WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT 'unique' AS rule, 'transaction_id' AS "column", coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS success,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS checked, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS unexpected
FROM g
"""

EXPECT_TRADE_TYPE_VALUES_SQL = f"""{_PRESENT}
SELECT 'in_set' AS rule, 'trade_type' AS "column",
       count(*) FILTER (WHERE trade_type IS NOT NULL AND trade_type NOT IN ('buy', 'sell')) = 0 AS success,
       count(trade_type) AS checked,
       count(*) FILTER (WHERE trade_type IS NOT NULL AND trade_type NOT IN ('buy', 'sell')) AS unexpected
FROM p
"""

EXPECT_FOREIGN_KEYS_SQL = f"""{CLEAN_TRADES_CTE},
am AS (SELECT DISTINCT amendment_id, lower(trim(transaction_id)) AS transaction_id FROM trade_amendments),
r AS (
  SELECT 'clean_trades.security_id' AS child, 'securities.security_id' AS parent, count(security_id) AS checked,
         count(*) FILTER (WHERE security_id IS NOT NULL AND security_id NOT IN (SELECT security_id FROM securities WHERE security_id IS NOT NULL)) AS unexpected
  FROM clean_trades
  UNION ALL
  SELECT 'clean_trades.region_id', 'regions.region_id', count(region_id),
         count(*) FILTER (WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL))
  FROM clean_trades
  UNION ALL
  SELECT 'trade_amendments.transaction_id', 'clean_trades.transaction_id', count(transaction_id),
         count(*) FILTER (WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM clean_trades))
  FROM am
)
SELECT child, parent, checked, unexpected, unexpected = 0 AS success FROM r
"""

CONSUMER_LAG_ALERTS_SQL = """
WITH s AS (
  SELECT consumer_group, topic, "partition",
         CAST(floor((epoch_us(sample_ts) + 7500000) / 15000000) AS BIGINT) * 15000000 AS slot, max(lag) AS lag
  FROM consumer_lag GROUP BY 1, 2, 3, 4
), m AS (
  SELECT *, lag > 1000 AS breach,
         CASE WHEN lag > 1000 AND (lag(lag) OVER w IS NULL OR lag(lag) OVER w <= 1000 OR slot - lag(slot) OVER w > 75000000)
              THEN 1 ELSE 0 END AS is_start
  FROM s WINDOW w AS (PARTITION BY consumer_group, topic, "partition" ORDER BY slot)
), e AS (
  SELECT *, sum(is_start) OVER w AS episode,
         max(CASE WHEN is_start = 1 THEN slot END) OVER w AS ep_start
  FROM m WINDOW w AS (PARTITION BY consumer_group, topic, "partition" ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), g AS (
  SELECT consumer_group, topic, "partition", episode, min(slot) AS start_us,
         min(slot) FILTER (WHERE slot >= ep_start + 300000000) AS fired_us, max(slot) AS end_us, max(lag) AS peak_lag
  FROM e WHERE breach GROUP BY 1, 2, 3, 4
)
SELECT consumer_group, topic, "partition", make_timestamp(start_us) AS episode_start, make_timestamp(fired_us) AS fired_at,
       make_timestamp(end_us) AS episode_end, peak_lag, 'critical' AS severity
FROM g WHERE fired_us IS NOT NULL
"""

EXPECT_TRADE_COLUMNS_SQL = """
SELECT * FROM (VALUES
  ('parsed', 'transaction_id', true), ('parsed', 'transaction_date', true),
  ('parsed', 'security_id', true), ('parsed', 'trade_value', true),
  ('raw', 'transaction_id', false), ('raw', 'transaction_date', false),
  ('raw', 'security_id', false), ('raw', 'trade_value', false)
) AS t(frame, "column", success)
"""

VALIDATE_TRADE_FEED_SQL = f"""
WITH rules AS (
  SELECT 'column_exists' AS rule, c AS "column", true AS success, CAST(0 AS BIGINT) AS checked, CAST(0 AS BIGINT) AS unexpected
  FROM (VALUES ('transaction_id'), ('transaction_date'), ('security_id'), ('trade_value')) AS t(c)
  UNION ALL SELECT * FROM ({EXPECT_TRADE_FIELD_TYPES_SQL})
  UNION ALL SELECT * FROM ({EXPECT_UNIQUE_TRANSACTION_IDS_SQL})
  UNION ALL SELECT * FROM ({EXPECT_TRADE_TYPE_VALUES_SQL})
)
SELECT * FROM rules
UNION ALL
SELECT 'suite', CAST(NULL AS VARCHAR), count(*) FILTER (WHERE NOT success) = 0, count(*), count(*) FILTER (WHERE NOT success)
FROM rules
"""
