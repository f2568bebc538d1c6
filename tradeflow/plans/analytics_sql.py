"""Expected results of the returns and performance jobs, stated in DuckDB SQL for the tests."""

from tradeflow.plans.feed_sql import CLEAN_TRADES_CTE

BARS_CTE = f"""{CLEAN_TRADES_CTE},
bars AS (
  SELECT security_id, CAST(transaction_date AS DATE) AS date,
         arg_max(price_per_unit, (transaction_date, transaction_id)) AS closing_price
  FROM clean_trades WHERE security_id IS NOT NULL GROUP BY 1, 2
),
rets AS (
  SELECT security_id, date,
         lag(date) OVER w AS previous_date,
         CASE WHEN lag(closing_price) OVER w <> 0
              THEN CAST(closing_price AS DOUBLE) / CAST(lag(closing_price) OVER w AS DOUBLE) - 1 END AS daily_return
  FROM bars WINDOW w AS (PARTITION BY security_id ORDER BY date)
)"""

DAILY_RETURNS_SQL = f"{BARS_CTE}\nSELECT security_id, date, previous_date, daily_return FROM rets"

WEEKLY_RETURNS_SQL = f"""{BARS_CTE},
wk AS (SELECT security_id, CAST(date_trunc('week', date) AS DATE) AS week_start,
              arg_max(closing_price, date) AS week_close FROM bars GROUP BY 1, 2)
SELECT security_id, week_start, week_close,
       CASE WHEN lag(week_close) OVER w <> 0
            THEN CAST(week_close AS DOUBLE) / CAST(lag(week_close) OVER w AS DOUBLE) - 1 END AS weekly_return
FROM wk WINDOW w AS (PARTITION BY security_id ORDER BY week_start)
"""

ROLLING_ROI_7_SQL = f"""{BARS_CTE}
SELECT security_id, date,
       CASE WHEN lag(closing_price, 6) OVER w <> 0
            THEN CAST(closing_price AS DOUBLE) / CAST(lag(closing_price, 6) OVER w AS DOUBLE) - 1 END AS rolling_roi
FROM bars WINDOW w AS (PARTITION BY security_id ORDER BY date)
"""

ROLLING_VOLATILITY_7_SQL = f"""{BARS_CTE}
SELECT security_id, date,
       CASE WHEN count(daily_return) OVER w = 6 THEN stddev_samp(daily_return) OVER w END AS rolling_volatility
FROM rets WINDOW w AS (PARTITION BY security_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""


def _period_roi(unit: str) -> str:
    return f"""{BARS_CTE}
SELECT security_id, CAST(date_trunc('{unit}', date) AS DATE) AS period_start, min(date) AS start_date, max(date) AS end_date,
       CASE WHEN arg_min(closing_price, date) <> 0
            THEN CAST(arg_max(closing_price, date) AS DOUBLE) / CAST(arg_min(closing_price, date) AS DOUBLE) - 1 END AS roi
FROM bars GROUP BY 1, 2
"""


PERIOD_ROI_MONTHLY_SQL = _period_roi("month")
PERIOD_ROI_WEEKLY_SQL = _period_roi("week")


def _period_returns(unit: str) -> str:
    return f"""{BARS_CTE},
pr AS (
  SELECT security_id, CAST(date_trunc('{unit}', date) AS DATE) AS period_start,
         CASE WHEN date_trunc('{unit}', date) = date_trunc('{unit}', previous_date) THEN daily_return END AS r
  FROM rets
)"""


def _period_volatility(unit: str) -> str:
    return f"""{_period_returns(unit)}
SELECT security_id, period_start, count(r) AS returns, stddev_samp(r) AS volatility FROM pr GROUP BY 1, 2
"""


PERIOD_VOLATILITY_MONTHLY_SQL = _period_volatility("month")
PERIOD_VOLATILITY_WEEKLY_SQL = _period_volatility("week")

SHARPE_RATIO_MONTHLY_SQL = f"""{_period_returns("month")}
SELECT security_id, period_start,
       CASE WHEN count(r) >= 2 AND stddev_samp(r) <> 0 THEN avg(r) / stddev_samp(r) END AS sharpe_ratio
FROM pr GROUP BY 1, 2
"""

REALIZED_ROI_MONTHLY_SQL = f"""{CLEAN_TRADES_CTE},
g AS (
  SELECT security_id, CAST(date_trunc('month', transaction_date) AS DATE) AS period_start,
    sum(CAST(trade_volume AS DOUBLE) * CAST(price_per_unit AS DOUBLE)) FILTER (WHERE trade_type = 'buy') AS bn,
    sum(CAST(trade_volume AS DOUBLE)) FILTER (WHERE trade_type = 'buy') AS bv,
    sum(CAST(trade_volume AS DOUBLE) * CAST(price_per_unit AS DOUBLE)) FILTER (WHERE trade_type = 'sell') AS sn,
    sum(CAST(trade_volume AS DOUBLE)) FILTER (WHERE trade_type = 'sell') AS sv
  FROM clean_trades WHERE security_id IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT security_id, period_start, CASE WHEN bv <> 0 THEN bn / bv END AS buy_price,
         CASE WHEN sv <> 0 THEN sn / sv END AS sell_price FROM g
)
SELECT *, CASE WHEN buy_price <> 0 THEN (sell_price - buy_price) / buy_price END AS roi FROM p
"""

SECTOR_MONTHLY_PERFORMANCE_SQL = f"""{BARS_CTE},
roi AS (
  SELECT security_id, CAST(date_trunc('month', date) AS DATE) AS period_start,
         CASE WHEN arg_min(closing_price, date) <> 0
              THEN CAST(arg_max(closing_price, date) AS DOUBLE) / CAST(arg_min(closing_price, date) AS DOUBLE) - 1 END AS roi
  FROM bars GROUP BY 1, 2
), sec AS (SELECT DISTINCT security_id, trim(sector) AS sector FROM securities)
SELECT s.sector, r.period_start, count(DISTINCT r.security_id) AS securities, avg(r.roi) AS avg_roi
FROM roi r LEFT JOIN sec s ON r.security_id = s.security_id GROUP BY 1, 2
"""


def _uuid(expr: str) -> str:
    h = f"md5({expr})"
    return (f"substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' || "
            f"substr({h}, 17, 4) || '-' || substr({h}, 21, 12)")


def performance_table_sql(unit: str, namespace: str, recorded_at: str = "2025-04-10 00:00:00") -> str:
    return f"""{_period_returns(unit)},
roi AS (
  SELECT security_id, CAST(date_trunc('{unit}', date) AS DATE) AS period_start, min(date) AS start_date, max(date) AS end_date,
         CASE WHEN arg_min(closing_price, date) <> 0
              THEN CAST(arg_max(closing_price, date) AS DOUBLE) / CAST(arg_min(closing_price, date) AS DOUBLE) - 1 END AS roi
  FROM bars GROUP BY 1, 2
), st AS (
  SELECT security_id, period_start, stddev_samp(r) AS volatility,
         CASE WHEN count(r) >= 2 AND stddev_samp(r) <> 0 THEN avg(r) / stddev_samp(r) END AS sharpe_ratio
  FROM pr GROUP BY 1, 2
)
SELECT {_uuid(f"'{namespace}:' || roi.security_id || ':' || strftime(roi.period_start, '%Y-%m-%d')")} AS performance_id,
       roi.security_id, start_date, end_date, roi, volatility, sharpe_ratio,
       CAST(start_date AS TIMESTAMP) AS valid_from, CAST(end_date + INTERVAL 1 DAY AS TIMESTAMP) AS valid_to,
       TIMESTAMP '{recorded_at}' AS transaction_from, CAST(NULL AS TIMESTAMP) AS transaction_to
FROM roi LEFT JOIN st USING (security_id, period_start)
"""


PERFORMANCE_METRICS_SQL = performance_table_sql("month", "perf")
PERFORMANCE_METRICS_WEEKLY_SQL = performance_table_sql("week", "perf-week")
