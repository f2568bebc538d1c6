"""Expected results of the feed jobs, stated in DuckDB SQL for the tests.

Each constant states what the job of the same name returns, over views named
like the input tables. ``CLEAN_TRADES_CTE`` is the shared definition of a clean
trade that the other statements build on.
"""

_TIME = (
    "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
    "THEN coalesce(try_strptime({x}, '%Y-%m-%d %H:%M:%S.%f'), try_strptime({x}, '%Y-%m-%d %H:%M:%S')) END"
)
_NUM = (
    "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]{{1,15}}(\\.[0-9]{{0,5}})?') "
    "THEN TRY_CAST({x} AS DECIMAL(20,5)) END"
)

_FIELDS = [
    "transaction_id", "transaction_date", "security_id", "region_id", "trade_volume", "trade_value",
    "security_type", "trade_type", "price_per_unit", "valid_from", "valid_to", "transaction_from",
    "transaction_to",
]


def _piece(i: int) -> str:
    return f"nullif(trim(a[{i + 1}]), '')"


def _normalized(name: str, i: int) -> str:
    x = _piece(i)
    if name in ("transaction_id", "security_id", "region_id"):
        return f"lower({x}) AS {name}"
    if name in ("transaction_date", "valid_from", "valid_to", "transaction_from", "transaction_to"):
        return _TIME.format(x=x) + f" AS {name}"
    if name in ("trade_volume", "trade_value", "price_per_unit"):
        return _NUM.format(x=x) + f" AS {name}"
    if name == "security_type":
        return f"CASE lower({x}) WHEN 'stock' THEN 'stock' WHEN 'bond' THEN 'bond' WHEN 'etf' THEN 'ETF' END AS {name}"
    if name == "trade_type":
        return f"CASE lower({x}) WHEN 'buy' THEN 'buy' WHEN 'sell' THEN 'sell' END AS {name}"
    return f"{x} AS {name}"


_COLS = ", ".join(_FIELDS)

PARSED_MESSAGES_CTE = f"""
split_messages AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS value_text,
         string_split(decode(value), ',') AS a
  FROM trade_messages
),
parsed_messages AS (
  SELECT topic, "partition", "offset", "timestamp", value_text,
         {", ".join(_normalized(n, i) for i, n in enumerate(_FIELDS))}
  FROM split_messages
),
valid_messages AS (
  SELECT * FROM parsed_messages
  WHERE value_text IS NOT NULL AND trim(value_text) <> ''
    AND transaction_id IS NOT NULL AND transaction_date IS NOT NULL
    AND trade_volume IS NOT NULL AND trade_value IS NOT NULL AND price_per_unit IS NOT NULL
),
ranked_messages AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY "timestamp", "partition", "offset", topic) AS copy_rank
  FROM valid_messages
),
clean_trades AS (
  SELECT {_COLS}, "timestamp" AS message_timestamp FROM ranked_messages WHERE copy_rank = 1
)"""

CLEAN_TRADES_CTE = "WITH " + PARSED_MESSAGES_CTE.strip()

CLEAN_TRADES_SQL = f"{CLEAN_TRADES_CTE}\nSELECT {_COLS} FROM clean_trades"

DECODE_MESSAGES_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key_text, decode(value) AS value_text
FROM trade_messages
"""

PARSE_TRADE_FIELDS_SQL = f"""
WITH s AS (SELECT topic, "partition", "offset", string_split(decode(value), ',') AS a FROM trade_messages)
SELECT topic, "partition", "offset", {", ".join(f"a[{i + 1}] AS {n}" for i, n in enumerate(_FIELDS))}
FROM s
"""

TRADE_TIME_WITH_DEFAULT_SQL = f"""
WITH s AS (SELECT topic, "partition", "offset", string_split(decode(value), ',')[2] AS x FROM trade_messages)
SELECT topic, "partition", "offset",
       coalesce({_TIME.format(x="x")}, TIMESTAMP '1970-01-01 00:00:00') AS transaction_date
FROM s
"""

DROP_BLANK_TRADE_IDS_SQL = """
WITH s AS (SELECT topic, "partition", "offset", string_split(decode(value), ',')[1] AS transaction_id FROM trade_messages)
SELECT topic, "partition", "offset", transaction_id FROM s
WHERE transaction_id IS NOT NULL AND trim(transaction_id) <> ''
"""

DEDUPLICATE_TRADES_SQL = """
WITH s AS (
  SELECT topic, "partition", "offset", "timestamp",
         lower(trim(string_split(decode(value), ',')[1])) AS transaction_id
  FROM trade_messages
), k AS (SELECT * FROM s WHERE transaction_id IS NOT NULL AND transaction_id <> '')
SELECT transaction_id, arg_min(topic, ("timestamp", "partition", "offset", topic)) AS topic,
       arg_min("partition", ("timestamp", "partition", "offset", topic)) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset", topic)) AS "offset",
       count(*) AS copies
FROM k GROUP BY transaction_id
"""

_OUTCOME = f"""{CLEAN_TRADES_CTE},
outcomes AS (
  SELECT p.topic, p."partition", p."offset", p.value_text,
    CASE WHEN p.value_text IS NULL OR trim(p.value_text) = '' THEN 'empty_payload'
         WHEN p.transaction_id IS NULL THEN 'blank_id'
         WHEN p.transaction_date IS NULL THEN 'bad_trade_time'
         WHEN p.trade_volume IS NULL OR p.trade_value IS NULL OR p.price_per_unit IS NULL THEN 'bad_number'
         WHEN r.copy_rank > 1 THEN 'duplicate'
         ELSE 'loaded' END AS outcome
  FROM parsed_messages p
  LEFT JOIN ranked_messages r USING (topic, "partition", "offset")
)"""

QUARANTINE_REJECTED_MESSAGES_SQL = f"""{_OUTCOME}
SELECT topic, "partition", "offset", value_text, outcome AS reason FROM outcomes WHERE outcome <> 'loaded'
"""

INGEST_RECONCILIATION_SQL = f"""{_OUTCOME}
SELECT o.outcome, CAST(count(x.outcome) AS BIGINT) AS messages
FROM (VALUES ('loaded'), ('duplicate'), ('empty_payload'), ('blank_id'), ('bad_trade_time'), ('bad_number')) o(outcome)
LEFT JOIN outcomes x ON x.outcome = o.outcome
GROUP BY o.outcome
"""

CONFORM_TRADE_TYPES_SQL = f"""
WITH s AS (SELECT topic, "partition", "offset", string_split(decode(value), ',') AS a FROM trade_messages),
t AS (
  SELECT topic, "partition", "offset",
  {", ".join(
      (f"a[{i + 1}] AS raw_{n}, " + (
          _TIME.format(x=f"a[{i + 1}]") if n in ("transaction_date", "valid_from", "valid_to", "transaction_from", "transaction_to")
          else _NUM.format(x=f"a[{i + 1}]") if n in ("trade_volume", "trade_value", "price_per_unit")
          else f"nullif(a[{i + 1}], '')") + f" AS {n}")
      for i, n in enumerate(_FIELDS))}
  FROM s
)
SELECT topic, "partition", "offset", {_COLS},
  list_filter([{", ".join(
      f"CASE WHEN raw_{n} <> '' AND {n} IS NULL THEN '{n}' END"
      for n in _FIELDS if n in ("transaction_date", "valid_from", "valid_to", "transaction_from", "transaction_to",
                                "trade_volume", "trade_value", "price_per_unit"))}], lambda x: x IS NOT NULL) AS errors
FROM t
"""

FEED_TRADE_VERSIONS_SQL = f"""{CLEAN_TRADES_CTE},
per_version AS (
  SELECT * FROM valid_messages
  QUALIFY row_number() OVER (PARTITION BY transaction_id, transaction_from
                             ORDER BY "timestamp", "partition", "offset", topic) = 1
)
SELECT transaction_id,
       CAST(row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_from ASC NULLS FIRST) AS INTEGER) AS version,
       {", ".join(n for n in _FIELDS if n != "transaction_id")}
FROM per_version
"""

LATE_TRADE_REPORT_SQL = f"""{CLEAN_TRADES_CTE}
SELECT CAST(transaction_date AS DATE) AS trade_date, count(*) AS trades,
       count(*) FILTER (WHERE epoch_us(message_timestamp) - epoch_us(transaction_date) > 3600000000) AS late_trades,
       CAST(floor(max(epoch_us(message_timestamp) - epoch_us(transaction_date)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM clean_trades GROUP BY 1
"""

QUARANTINE_DAILY_REPORT_SQL = f"""{_OUTCOME},
delivered AS (
  SELECT o.outcome, CAST(m."timestamp" AT TIME ZONE 'UTC' AS DATE) AS delivery_date
  FROM outcomes o JOIN trade_messages m USING (topic, "partition", "offset")
)
SELECT delivery_date, outcome AS reason, count(*) AS messages FROM delivered WHERE outcome <> 'loaded' GROUP BY 1, 2
"""


def _text(name: str) -> str:
    """A clean trade field as message text: times with a fraction only when non-zero, 5-place decimals."""
    if name in ("transaction_date", "valid_from", "valid_to", "transaction_from", "transaction_to"):
        return (f"strftime({name}, '%Y-%m-%d %H:%M:%S') || "
                f"CASE WHEN epoch_us({name}) % 1000000 <> 0 "
                f"THEN '.' || lpad(CAST(epoch_us({name}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")
    return f"CAST({name} AS VARCHAR)"


def _quoted(expr: str) -> str:
    return (f"coalesce(CASE WHEN ({expr}) LIKE '%,%' OR ({expr}) LIKE '%\"%' OR ({expr}) LIKE '%' || chr(10) || '%' "
            f"OR ({expr}) LIKE '%' || chr(13) || '%' "
            f"THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE {expr} END, '')")


PUBLISH_TRADE_MESSAGES_SQL = f"""{CLEAN_TRADES_CTE}
SELECT transaction_id, CAST(NULL AS VARCHAR) AS key_text,
       {" || ',' || ".join(_quoted(_text(n)) for n in _FIELDS)} AS value_text
FROM clean_trades
"""

ALERT_MISPRICED_TRADES_SQL = f"""{CLEAN_TRADES_CTE},
priced AS (
  SELECT transaction_id, security_id, "timestamp" AS delivered_at, price_per_unit,
         count(*) OVER recent AS n, sum(price_per_unit) OVER recent AS total
  FROM ranked_messages WHERE copy_rank = 1 AND security_id IS NOT NULL
  WINDOW recent AS (PARTITION BY security_id ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT transaction_id, security_id, delivered_at, price_per_unit, total::DOUBLE / n AS expected_price,
       price_per_unit::DOUBLE / (total::DOUBLE / n) - 1 AS deviation
FROM priced WHERE n >= 5 AND total > 0 AND 5 * abs(n * price_per_unit - total) > total"""
