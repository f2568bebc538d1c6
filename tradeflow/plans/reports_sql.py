"""Expected results of the reporting jobs, stated in DuckDB SQL for the tests."""

from tradeflow.plans.feed_sql import CLEAN_TRADES_CTE

# Region id -> reporting name: trimmed, case-insensitive groups, majority spelling.
REGION_NAMES_CTE = """
region_spellings AS (
  SELECT lower(trim(region_name)) AS k, trim(region_name) AS name, count(*) AS n
  FROM regions WHERE region_name IS NOT NULL GROUP BY 1, 2
),
region_best AS (
  SELECT k, arg_min(name, (-n, name)) AS region_name FROM region_spellings GROUP BY k
),
region_names AS (
  SELECT r.region_id, b.region_name FROM regions r LEFT JOIN region_best b ON lower(trim(r.region_name)) = b.k
)"""

DAILY_TRANSACTION_SUMMARY_SQL = f"""{CLEAN_TRADES_CTE},{REGION_NAMES_CTE}
SELECT CAST(t.transaction_date AS DATE) AS transaction_date, t.security_type, n.region_name,
       CAST(sum(t.trade_volume) AS DECIMAL(20,5)) AS total_trade_volume,
       CAST(sum(t.trade_value) AS DECIMAL(20,5)) AS total_trade_value
FROM clean_trades t LEFT JOIN region_names n ON t.region_id = n.region_id
GROUP BY 1, 2, 3
"""

DAILY_PRICE_BARS_SQL = f"""{CLEAN_TRADES_CTE}
SELECT security_id, CAST(transaction_date AS DATE) AS date,
       arg_max(price_per_unit, (transaction_date, transaction_id)) AS closing_price,
       arg_min(price_per_unit, (transaction_date, transaction_id)) AS open_price,
       max(price_per_unit) AS high_price, min(price_per_unit) AS low_price
FROM clean_trades WHERE security_id IS NOT NULL GROUP BY 1, 2
"""

DAILY_VOLUME_METRICS_SQL = f"""{CLEAN_TRADES_CTE}
SELECT security_id, region_id, CAST(transaction_date AS DATE) AS date,
       CAST(round(CAST(sum(trade_volume) AS DECIMAL(38,5)) * 1.000000000000 / count(*), 5) AS DECIMAL(20,5)) AS average_trade_volume,
       max(trade_volume) AS max_trade_volume,
       stddev_samp(CAST(trade_volume AS DOUBLE)) AS trade_volume_std_dev,
       count(*) AS trades
FROM clean_trades WHERE security_id IS NOT NULL GROUP BY 1, 2, 3
"""

ENRICH_TRADES_SQL = f"""{CLEAN_TRADES_CTE},
sec AS (SELECT DISTINCT security_id, trim(security_name) AS security_name, sector FROM securities),
reg AS (SELECT region_id, trim(region_name) AS region_name, trim(country) AS country FROM regions)
SELECT t.*, s.security_name, s.sector, r.region_name, r.country
FROM (SELECT * EXCLUDE (message_timestamp) FROM clean_trades) t
LEFT JOIN sec s ON t.security_id = s.security_id
LEFT JOIN reg r ON t.region_id = r.region_id
"""

FIND_ORPHAN_TRADES_SQL = f"""{CLEAN_TRADES_CTE}
SELECT transaction_id, 'security_id' AS foreign_key, security_id AS missing_value FROM clean_trades
WHERE security_id IS NOT NULL AND security_id NOT IN (SELECT security_id FROM securities WHERE security_id IS NOT NULL)
UNION ALL
SELECT transaction_id, 'region_id', region_id FROM clean_trades
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM regions WHERE region_id IS NOT NULL)
"""

ORPHAN_AMENDMENTS_SQL = f"""{CLEAN_TRADES_CTE}
SELECT DISTINCT amendment_id, lower(trim(transaction_id)) AS transaction_id FROM trade_amendments
WHERE lower(trim(transaction_id)) NOT IN (SELECT transaction_id FROM clean_trades)
"""

SUMMARY_BY_SECTOR_AND_COUNTRY_SQL = f"""{CLEAN_TRADES_CTE},
sec AS (SELECT DISTINCT security_id, sector FROM securities),
reg AS (SELECT region_id, country FROM regions)
SELECT CAST(t.transaction_date AS DATE) AS transaction_date, trim(s.sector) AS sector, trim(r.country) AS country,
       count(*) AS trades,
       CAST(sum(t.trade_volume) AS DECIMAL(20,5)) AS total_trade_volume,
       CAST(sum(t.trade_value) AS DECIMAL(20,5)) AS total_trade_value
FROM clean_trades t LEFT JOIN sec s ON t.security_id = s.security_id LEFT JOIN reg r ON t.region_id = r.region_id
GROUP BY 1, 2, 3
"""

DETERMINISTIC_REGION_KEYS_SQL = """
SELECT region_id, country,
  CASE WHEN country IS NOT NULL THEN
    substr(md5('reg:' || trim(country)), 1, 8) || '-' || substr(md5('reg:' || trim(country)), 9, 4) || '-' ||
    substr(md5('reg:' || trim(country)), 13, 4) || '-' || substr(md5('reg:' || trim(country)), 17, 4) || '-' ||
    substr(md5('reg:' || trim(country)), 21, 12) END AS region_key
FROM regions
"""
