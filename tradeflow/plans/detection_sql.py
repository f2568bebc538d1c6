"""Expected results of the statistical anomaly jobs, stated in DuckDB SQL for the tests."""

from tradeflow.plans.analytics_sql import BARS_CTE, _uuid
from tradeflow.plans.reports_sql import REGION_NAMES_CTE

METRICS_CTE = f"""{BARS_CTE},
metrics AS (
  SELECT security_id, region_id, CAST(transaction_date AS DATE) AS date,
         CAST(sum(trade_volume) AS DOUBLE) / count(*) AS x
  FROM clean_trades WHERE security_id IS NOT NULL GROUP BY 1, 2, 3
),
zs AS (
  SELECT security_id, region_id, date, x,
         count(x) OVER w14 AS n14, avg(x) OVER w14 AS m14, stddev_samp(x) OVER w14 AS s14,
         count(x) OVER w7 AS n7, avg(x) OVER w7 AS m7
  FROM metrics
  WINDOW w14 AS (PARTITION BY security_id, region_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
         w7 AS (PARTITION BY security_id, region_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
zscore AS (
  SELECT security_id, region_id, date,
         CASE WHEN (x - m14) / s14 > 0 THEN 'high volume' ELSE 'low volume' END AS anomaly_type,
         (x - m14) / s14 AS zscore, m14 AS baseline_mean, s14 AS baseline_std
  FROM zs WHERE n14 >= 5 AND s14 > 0 AND abs((x - m14) / s14) > 3
),
moving AS (
  SELECT security_id, region_id, date, 'high volume' AS anomaly_type, x / m7 AS score, m7 AS baseline_mean
  FROM zs WHERE n7 >= 5 AND m7 > 0 AND x > 2 * m7
),
rs AS (
  SELECT security_id, date, daily_return,
         count(daily_return) OVER w AS n, avg(daily_return) OVER w AS m, stddev_samp(daily_return) OVER w AS s
  FROM rets WHERE daily_return IS NOT NULL
  WINDOW w AS (PARTITION BY security_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
),
spikes AS (
  SELECT security_id, CAST(NULL AS VARCHAR) AS region_id, date, 'price spike' AS anomaly_type, daily_return,
         (daily_return - m) / s AS zscore
  FROM rs WHERE n >= 5 AND s > 0 AND abs((daily_return - m) / s) > 3
),
found AS (
  SELECT security_id, region_id, date, anomaly_type, 'zscore' AS method, abs(zscore) AS anomaly_score FROM zscore
  UNION ALL SELECT security_id, region_id, date, anomaly_type, 'moving_average', score FROM moving
  UNION ALL SELECT security_id, region_id, date, anomaly_type, 'price_spike', abs(zscore) FROM spikes
),
anomalies AS (
  SELECT {_uuid("'anom:' || method || ':' || security_id || ':' || coalesce(region_id, '') || ':' || strftime(date, '%Y-%m-%d')")} AS anomaly_id,
         security_id, region_id, date, anomaly_type, anomaly_score,
         CAST(date AS TIMESTAMP) AS valid_from, CAST(date + INTERVAL 1 DAY AS TIMESTAMP) AS valid_to,
         TIMESTAMP '2025-04-10 00:00:00' AS transaction_from, CAST(NULL AS TIMESTAMP) AS transaction_to
  FROM found
)"""

ZSCORE_VOLUME_ANOMALIES_SQL = f"{METRICS_CTE}\nSELECT * FROM zscore"
MOVING_AVERAGE_VOLUME_ANOMALIES_SQL = f"{METRICS_CTE}\nSELECT * FROM moving"
PRICE_SPIKE_ANOMALIES_SQL = f"{METRICS_CTE}\nSELECT * FROM spikes"
ANOMALIES_TABLE_SQL = f"{METRICS_CTE}\nSELECT * FROM anomalies"

REGIONAL_ANOMALY_COUNTS_SQL = f"""{METRICS_CTE},{REGION_NAMES_CTE}
SELECT a.date, n.region_name, a.anomaly_type, count(*) AS anomalies
FROM anomalies a LEFT JOIN region_names n ON a.region_id = n.region_id GROUP BY 1, 2, 3
"""
