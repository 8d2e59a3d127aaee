"""Reference SQL (DuckDB dialect) stating what the order jobs return, over tables registered as views."""

from __future__ import annotations

from tidepool.functions.orders import FILL_SEED, ORDER_TYPE_NAMES

_NAMES = "[" + ", ".join(f"'{n}'" for n in ORDER_TYPE_NAMES) + "]"
_PRICE = "round(try_cast(CAST(execution_price AS VARCHAR) AS DECIMAL(38, 20)), 2)"
PRICE = f"CASE WHEN abs({_PRICE}) <= 999.99 THEN CAST({_PRICE} AS DECIMAL(5, 2)) END"

CHECKED_REQUESTS = f"""
checked AS (
  SELECT *, CASE
      WHEN order_type IS NULL OR order_type NOT BETWEEN 0 AND 4 THEN 'bad_order_type'
      WHEN quantity IS NULL OR quantity < 3 THEN 'bad_quantity'
      WHEN execution_price IS NOT NULL AND ({PRICE}) IS NULL THEN 'bad_price'
      WHEN symbol IS NOT NULL AND length(symbol) > 10 THEN 'bad_symbol'
    END AS reason
  FROM order_requests
),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY received_at, request_id) AS BIGINT) AS order_id, * FROM valid
),
order_rows AS (
  SELECT order_id, execution_date, {_NAMES}[order_type + 1] AS order_type, quantity,
         {PRICE} AS execution_price, symbol, user_id, CAST(NULL AS DATE) AS complete_batch_date
  FROM numbered
),
stored_max AS (SELECT coalesce(max(order_id), 0) AS m FROM order_log)
"""


def _with(body: str) -> str:
    return "WITH " + CHECKED_REQUESTS.strip() + "\n" + body


VALIDATE_ORDERS_SQL = _with("SELECT request_id, received_at, reason FROM checked WHERE reason IS NOT NULL")

ORDER_TYPE_NAME_SQL = f"""
SELECT request_id, order_type,
       CASE WHEN order_type BETWEEN 0 AND 4 THEN {_NAMES}[order_type + 1] END AS order_type_name
FROM order_requests"""

TO_PRICE_SQL = f"SELECT request_id, execution_price, {PRICE} AS price FROM order_requests"

ASSIGN_ORDER_IDS_SQL = _with("SELECT order_id, request_id, received_at FROM numbered")

TO_ORDER_LOG_SQL = _with("SELECT * FROM order_rows")

TO_EXECUTION_REQUESTS_SQL = _with("SELECT order_id, quantity FROM numbered")

ASSIGN_EXECUTION_IDS_SQL = _with("""
SELECT order_id, CAST(f AS INTEGER) AS fill_no, (order_id - 1) * 3 + f + 1 AS execution_id
FROM numbered, range(3) t(f)""")

WRITE_ORDER_LOG_SQL = TO_ORDER_LOG_SQL

TAKE_ORDERS_SQL = _with("SELECT * FROM order_rows WHERE order_id <= 100")

ORDER_PROCESSING_SQL = _with("""
SELECT order_id + (SELECT m FROM stored_max) AS order_id, execution_date, order_type, quantity, execution_price,
       symbol, user_id, complete_batch_date
FROM order_rows""")

UPSERT_ORDER_LOG_SQL = _with("""
SELECT * FROM order_log
UNION ALL
SELECT order_id + (SELECT m FROM stored_max), execution_date, order_type, quantity, execution_price, symbol, user_id,
       complete_batch_date
FROM order_rows""")

ORDER_FILL_COUNT_SQL = _with("SELECT count(*) AS orders, 3 * count(*) AS fills FROM valid")

ORDER_STAGE_METRICS_SQL = _with("""
SELECT count(*) AS requests,
       count(*) FILTER (WHERE reason = 'bad_order_type') AS bad_order_type,
       count(*) FILTER (WHERE reason = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (WHERE reason = 'bad_price') AS bad_price,
       count(*) FILTER (WHERE reason = 'bad_symbol') AS bad_symbol,
       count(*) FILTER (WHERE reason IS NULL) AS numbered,
       3 * count(*) FILTER (WHERE reason IS NULL) AS fills
FROM checked""")

FAN_OUT_SQL = _with("""
SELECT 'order_log' AS branch, count(*) AS rows FROM valid
UNION ALL SELECT 'fills', 3 * count(*) FROM valid""")

ORDER_TRADED_QUANTITY_SQL = _with(f"""
SELECT CAST(coalesce(sum(('0x' || substr(md5(concat_ws(':', {FILL_SEED}, order_id + (SELECT m FROM stored_max), f)), 1, 8))::BIGINT
                     % (quantity // 3)), 0) AS BIGINT) AS traded_quantity
FROM numbered, range(3) t(f)""")

FILTER_EVEN_SQL = "SELECT request_id, quantity FROM order_requests WHERE quantity IS NOT NULL AND quantity % 2 = 0"

EVEN_SUM_SQL = """
SELECT count(quantity) AS even_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS even_sum
FROM order_requests WHERE quantity % 2 = 0"""

SUM_VALUES_SQL = "SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total FROM order_log"

_ORIGINALS = """
tagged AS (
  SELECT *, min(execution_id) OVER (PARTITION BY order_id, execution_date, quantity) AS original_execution_id
  FROM order_executions
),
dedup AS (SELECT * FROM tagged WHERE execution_id = original_execution_id),
per_order AS (
  SELECT order_id, count(*) AS fills, CAST(sum(quantity) AS BIGINT) AS filled_quantity FROM dedup GROUP BY order_id
)
"""

REPLAYED_EXECUTIONS_SQL = "WITH " + _ORIGINALS.strip() + """
SELECT execution_id, order_id, original_execution_id FROM tagged WHERE execution_id <> original_execution_id"""

FILLS_PER_ORDER_SQL = "WITH " + _ORIGINALS.strip() + """
SELECT order_id, count(*) AS fills, count(*) FILTER (WHERE execution_id = original_execution_id) AS distinct_fills
FROM tagged GROUP BY order_id"""

TRADED_QUANTITY_DEDUPLICATED_SQL = "WITH " + _ORIGINALS.strip() + """
SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS traded_quantity, count(*) AS fills FROM dedup"""

INCOMPLETE_ORDERS_SQL = "WITH " + _ORIGINALS.strip() + """
SELECT l.order_id, coalesce(p.fills, 0) AS stored_fills
FROM order_log l LEFT JOIN per_order p USING (order_id) WHERE coalesce(p.fills, 0) < 3"""

ORDER_FILL_STATUS_SQL = "WITH " + _ORIGINALS.strip() + """
SELECT l.order_id, l.quantity, coalesce(p.fills, 0) AS fills, coalesce(p.filled_quantity, 0) AS filled_quantity,
       CASE WHEN l.quantity IS NOT NULL THEN coalesce(p.filled_quantity, 0) = l.quantity END AS complete
FROM order_log l LEFT JOIN per_order p USING (order_id)"""

TRADED_QUANTITY_BY_SYMBOL_SQL = "WITH " + _ORIGINALS.strip() + """
SELECT l.symbol, CAST(coalesce(sum(p.fills), 0) AS BIGINT) AS fills,
       CAST(coalesce(sum(p.filled_quantity), 0) AS BIGINT) AS traded_quantity
FROM order_log l LEFT JOIN per_order p USING (order_id) GROUP BY l.symbol"""

ORDER_TOTALS_BY_USER_SQL = "WITH " + _ORIGINALS.strip() + """
SELECT l.user_id, count(*) AS orders, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS ordered_quantity,
       CAST(coalesce(sum(p.filled_quantity), 0) AS BIGINT) AS traded_quantity
FROM order_log l LEFT JOIN per_order p USING (order_id) GROUP BY l.user_id"""

ORPHAN_EXECUTIONS_SQL = """
SELECT e.execution_id, e.order_id FROM order_executions e
WHERE NOT EXISTS (SELECT 1 FROM order_log l WHERE l.order_id = e.order_id)"""

ORDER_ID_GAPS_SQL = """
SELECT order_id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - order_id - 1 AS missing
FROM (SELECT order_id, lead(order_id) OVER (ORDER BY order_id) AS next_id FROM order_log) t
WHERE next_id > order_id + 1"""

TRADED_QUANTITY_SQL = "SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS traded_quantity FROM order_executions"

TOTAL_FILL_COUNT_SQL = "SELECT count(*) AS fills FROM order_executions"

RUNNING_TRADED_QUANTITY_SQL = """
SELECT count(*) AS fills, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS traded_quantity FROM order_executions"""

MERGE_STREAMS_SQL = """
SELECT 'sample' AS kind, current_time, next_float, CAST(NULL AS VARCHAR) AS text FROM tick_samples
UNION ALL
SELECT 'status', CAST(NULL AS BIGINT), CAST(NULL AS FLOAT), text FROM status_messages"""

READ_ORDER_REQUESTS_SQL = """
SELECT request_id, received_at, execution_date, order_type, execution_price, symbol, user_id, quantity
FROM order_requests"""

SYMBOL_PRICE_BARS_SQL = "WITH " + _ORIGINALS.strip() + """
SELECT symbol, date_trunc('hour', d.execution_date) AS bar_start,
       first(execution_price ORDER BY d.execution_date, execution_id) AS open, max(execution_price) AS high, min(execution_price) AS low,
       last(execution_price ORDER BY d.execution_date, execution_id) AS close, count(*) AS trades, CAST(sum(d.quantity) AS BIGINT) AS volume,
       CAST(sum(execution_price * d.quantity) AS DOUBLE) / sum(d.quantity) AS vwap
FROM dedup d JOIN order_log l USING (order_id)
WHERE d.quantity > 0 AND d.execution_date IS NOT NULL AND execution_price IS NOT NULL AND symbol IS NOT NULL
GROUP BY ALL"""

RESUBMITTED_ORDERS_SQL = """
WITH once AS (SELECT DISTINCT ON (request_id) * FROM order_requests),
tagged AS (
  SELECT *, first_value(request_id) OVER w AS original_request_id, first_value(received_at) OVER w AS original_at FROM once
  WINDOW w AS (PARTITION BY execution_date, order_type, execution_price, symbol, user_id, quantity ORDER BY received_at, request_id)
)
SELECT request_id, original_request_id, user_id, epoch_ms(received_at) - epoch_ms(original_at) AS delay_ms
FROM tagged WHERE request_id != original_request_id"""

ORDER_MARKET_PRICE_SQL = "WITH " + _ORIGINALS.strip() + """,
trades AS (
  SELECT symbol, d.execution_date AS traded_at, arg_max(execution_price, execution_id) AS market_price
  FROM dedup d JOIN order_log l USING (order_id)
  WHERE d.quantity > 0 AND d.execution_date IS NOT NULL AND execution_price IS NOT NULL AND symbol IS NOT NULL
  GROUP BY ALL
)
SELECT order_id, market_price, traded_at, execution_price - market_price AS difference
FROM order_log l ASOF LEFT JOIN trades t ON l.symbol = t.symbol AND l.execution_date > t.traded_at
WHERE execution_date IS NOT NULL AND execution_price IS NOT NULL AND l.symbol IS NOT NULL"""

TRADE_TAPE_SQL = """
SELECT f.*, symbol, execution_price AS price
FROM (SELECT DISTINCT order_id, execution_date, quantity FROM order_executions) f JOIN (SELECT DISTINCT ON (order_id) * FROM order_log) USING (order_id)"""
