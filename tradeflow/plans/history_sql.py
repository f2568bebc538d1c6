"""Expected results of the amendment and history jobs, stated in DuckDB SQL for the tests."""

from tradeflow.plans.feed_sql import CLEAN_TRADES_CTE
from tradeflow.plans.reports_sql import REGION_NAMES_CTE

_REST = ("transaction_date, security_id, region_id, trade_volume, trade_value, security_type, trade_type, "
         "price_per_unit, valid_from, valid_to")

VERSIONS_CTE = f"""{CLEAN_TRADES_CTE},
am AS (
  SELECT DISTINCT amendment_id, lower(trim(transaction_id)) AS transaction_id, lower(trim(action)) AS action,
         CAST(recorded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS recorded_at, trade_volume, price_per_unit, trade_type
  FROM trade_amendments WHERE lower(trim(action)) IN ('update', 'delete')
),
v1 AS (
  SELECT transaction_id, 1 AS version, {_REST},
         coalesce(transaction_from, transaction_date) AS transaction_from, transaction_to
  FROM clean_trades
),
cand AS (
  SELECT a.*, v.transaction_from AS f1, v.transaction_to AS t1 FROM am a JOIN v1 v USING (transaction_id)
  QUALIFY row_number() OVER (PARTITION BY a.transaction_id, a.recorded_at ORDER BY a.amendment_id) = 1
),
started AS (
  SELECT *, min(CASE WHEN recorded_at > f1 AND (t1 IS NULL OR t1 > recorded_at) THEN recorded_at END)
              OVER (PARTITION BY transaction_id) AS first_applied
  FROM cand
),
until_delete AS (
  SELECT *, min(CASE WHEN action = 'delete' THEN recorded_at END) OVER (PARTITION BY transaction_id) AS first_delete
  FROM started WHERE first_applied IS NOT NULL AND recorded_at >= first_applied
),
applied AS (
  SELECT *, lead(recorded_at) OVER w AS next_at,
         sum(CASE WHEN action = 'update' THEN 1 ELSE 0 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS updates
  FROM until_delete WHERE first_delete IS NULL OR recorded_at <= first_delete
  WINDOW w AS (PARTITION BY transaction_id ORDER BY recorded_at)
),
closes AS (SELECT transaction_id, min(recorded_at) AS closed_at FROM applied GROUP BY 1),
versions AS (
  SELECT v.transaction_id, v.version, {", ".join("v." + c.strip() for c in _REST.split(","))},
         v.transaction_from, coalesce(c.closed_at, v.transaction_to) AS transaction_to
  FROM v1 v LEFT JOIN closes c USING (transaction_id)
  UNION ALL
  SELECT a.transaction_id, CAST(1 + a.updates AS INTEGER), v.transaction_date, v.security_id, v.region_id,
         a.trade_volume, CAST(a.trade_volume * a.price_per_unit AS DECIMAL(20,5)), v.security_type,
         CASE lower(trim(a.trade_type)) WHEN 'buy' THEN 'buy' WHEN 'sell' THEN 'sell' END,
         a.price_per_unit, v.valid_from, v.valid_to, a.recorded_at, a.next_at
  FROM applied a JOIN v1 v USING (transaction_id) WHERE a.action = 'update'
)"""

APPLY_TRADE_AMENDMENTS_SQL = f"{VERSIONS_CTE}\nSELECT * FROM versions"

CURRENT_TRADES_SQL = f"{VERSIONS_CTE}\nSELECT * FROM versions WHERE transaction_to IS NULL"

TRADES_AS_OF_SQL = f"""{VERSIONS_CTE}
SELECT * FROM versions
WHERE valid_from <= TIMESTAMP '2025-02-14 12:00:00' AND (valid_to IS NULL OR TIMESTAMP '2025-02-14 12:00:00' < valid_to)
  AND transaction_from <= TIMESTAMP '2025-03-01 00:00:00'
  AND (transaction_to IS NULL OR TIMESTAMP '2025-03-01 00:00:00' < transaction_to)
"""

TRADE_VERSION_HISTORY_SQL = f"""{VERSIONS_CTE}
SELECT transaction_id, CASE WHEN version = 1 THEN 'entered' ELSE 'modified' END AS event, transaction_from AS event_at
FROM versions
UNION ALL
SELECT v.transaction_id, 'deleted', v.transaction_to FROM versions v
WHERE v.transaction_to IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM versions w WHERE w.transaction_id = v.transaction_id AND w.transaction_from = v.transaction_to)
"""

AMENDED_DAILY_SUMMARY_SQL = f"""{VERSIONS_CTE},{REGION_NAMES_CTE}
SELECT CAST(t.transaction_date AS DATE) AS transaction_date, t.security_type, n.region_name,
       CAST(sum(t.trade_volume) AS DECIMAL(20,5)) AS total_trade_volume,
       CAST(sum(t.trade_value) AS DECIMAL(20,5)) AS total_trade_value
FROM versions t LEFT JOIN region_names n ON t.region_id = n.region_id
WHERE t.transaction_to IS NULL
GROUP BY 1, 2, 3
"""

AMENDED_PRICE_BARS_SQL = f"""{VERSIONS_CTE}
SELECT security_id, CAST(transaction_date AS DATE) AS date,
       arg_max_null(price_per_unit, (transaction_date, transaction_id)) AS closing_price,
       arg_min_null(price_per_unit, (transaction_date, transaction_id)) AS open_price,
       max(price_per_unit) AS high_price, min(price_per_unit) AS low_price
FROM versions WHERE transaction_to IS NULL AND security_id IS NOT NULL GROUP BY 1, 2
"""


def _restated_performance() -> str:
    from tradeflow.plans.analytics_sql import performance_table_sql

    early_feed = """(SELECT * FROM trade_messages WHERE "timestamp" < TIMESTAMPTZ '2025-03-01 00:00:00+00')"""
    first = performance_table_sql("month", "perf", "2025-03-01 00:00:00").replace(
        "FROM trade_messages", f"FROM {early_feed}", 1
    )
    second = performance_table_sql("month", "perf", "2025-04-10 00:00:00")

    def near(c: str) -> str:
        return (f"((r1.{c} IS NULL AND r2.{c} IS NULL) OR (r1.{c} IS NOT NULL AND r2.{c} IS NOT NULL "
                f"AND abs(r1.{c} - r2.{c}) <= 1e-9 * greatest(abs(r1.{c}), abs(r2.{c}))))")

    same = " AND ".join(
        [f"r1.{c} IS NOT DISTINCT FROM r2.{c}" for c in ("security_id", "start_date", "end_date", "valid_from", "valid_to")]
        + [near(c) for c in ("roi", "volatility", "sharpe_ratio")]
    )
    return f"""
WITH r1 AS (SELECT * FROM ({first})), r2 AS (SELECT * FROM ({second})),
cmp AS (
  SELECT r1.performance_id, r2.performance_id IS NOT NULL AND {same} AS same
  FROM r1 LEFT JOIN r2 ON r1.performance_id = r2.performance_id
),
restated AS (
  SELECT r1.* EXCLUDE (transaction_to),
         CASE WHEN cmp.same THEN CAST(NULL AS TIMESTAMP) ELSE TIMESTAMP '2025-04-10 00:00:00' END AS transaction_to
  FROM r1 JOIN cmp USING (performance_id)
  UNION ALL
  SELECT r2.* FROM r2 LEFT JOIN cmp USING (performance_id) WHERE cmp.same IS NULL OR NOT cmp.same
)"""


RESTATE_PERFORMANCE_METRICS_SQL = _restated_performance() + "\nSELECT * FROM restated"

PERFORMANCE_AS_OF_SQL = _restated_performance() + """
SELECT * FROM restated
WHERE valid_from <= TIMESTAMP '2025-02-10 12:00:00' AND (valid_to IS NULL OR TIMESTAMP '2025-02-10 12:00:00' < valid_to)
  AND transaction_from <= TIMESTAMP '2025-03-15 00:00:00'
  AND (transaction_to IS NULL OR TIMESTAMP '2025-03-15 00:00:00' < transaction_to)
"""

EXPLAIN_RESTATED_SUMMARY_SQL = f"""{VERSIONS_CTE},{REGION_NAMES_CTE},
counted AS (
  SELECT CAST(t.transaction_date AS DATE) AS d, t.security_type AS s, n.region_name AS r, t.*
  FROM versions t LEFT JOIN region_names n ON t.region_id = n.region_id
  WHERE t.transaction_date < TIMESTAMP '2025-03-01 00:00:00'
),
published AS (
  SELECT d, s, r, coalesce(sum(trade_volume), 0) AS v, coalesce(sum(trade_value), 0) AS x FROM counted
  WHERE transaction_from <= TIMESTAMP '2025-03-01 00:00:00' AND (transaction_to IS NULL OR transaction_to > TIMESTAMP '2025-03-01 00:00:00')
  GROUP BY ALL
),
live AS (
  SELECT d, s, r, coalesce(sum(trade_volume), 0) AS v, coalesce(sum(trade_value), 0) AS x FROM counted
  WHERE transaction_to IS NULL GROUP BY ALL
)
SELECT coalesce(p.d, l.d) AS transaction_date, coalesce(p.s, l.s) AS security_type, coalesce(p.r, l.r) AS region_name,
       CAST(coalesce(p.v, 0) AS DECIMAL(20,5)) AS published_volume, CAST(coalesce(l.v, 0) AS DECIMAL(20,5)) AS current_volume,
       CAST(coalesce(p.x, 0) AS DECIMAL(20,5)) AS published_value, CAST(coalesce(l.x, 0) AS DECIMAL(20,5)) AS current_value
FROM published p FULL JOIN live l ON p.d = l.d AND p.s IS NOT DISTINCT FROM l.s AND p.r IS NOT DISTINCT FROM l.r
WHERE coalesce(p.v, 0) <> coalesce(l.v, 0) OR coalesce(p.x, 0) <> coalesce(l.x, 0)
"""
