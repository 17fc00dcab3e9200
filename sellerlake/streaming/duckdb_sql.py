"""DuckDB reference queries for the streaming jobs' final results. See :mod:`sellerlake.duckdb_terms`."""

from __future__ import annotations

from sellerlake import duckdb_terms as terms
from sellerlake.duckdb_terms import CHATS, LATEST_FIRST, number, text

STREAM_HOURLY_SALES = f"""
    SELECT account_id, date_trunc('hour', created_at) AS hour_start, count(*) AS lines,
        sum(units)::BIGINT AS units, sum(amount) AS amount
    FROM (SELECT DISTINCT account_id, order_id, sku, created_at, units, amount
        FROM {terms.TIKTOK_ORDER_ROWS})
    GROUP BY 1, 2"""

STREAM_ORDER_STATUS = f"""
    SELECT order_id, first(order_status ORDER BY {LATEST_FIRST}) AS order_status,
        first(file_name ORDER BY {LATEST_FIRST}) AS file_name, max(exported_at) AS exported_at,
        last(order_status ORDER BY {LATEST_FIRST}) AS first_status, count(*) AS rows_seen
    FROM shopee_order_lines
    WHERE {text("order_id")} IS NOT NULL AND {text("order_status")} IS NOT NULL GROUP BY order_id"""

STREAM_UNIT_COLLAPSE = f"""
    SELECT file_name, order_id, sku, count(*) OVER line AS quantity, created_at,
        {number("paid_price")} AS paid_price, {text("status")} AS status
    FROM {terms.LAZADA_UNITS} WINDOW line AS (PARTITION BY file_name, order_id, sku)
    QUALIFY row_number() OVER (line ORDER BY created_at NULLS LAST, row_no) = 1"""

STREAM_CHAT_ORDER_MATCH = f"""
    SELECT chat.file_name AS chat_file_name, chat.row_no AS chat_row_no,
        line.file_name AS order_file_name, line.row_no AS order_row_no, sender, chat_at, order_id,
        sku, created_at, amount
    FROM {CHATS} chat JOIN {terms.SHOPEE_ORDER_ROWS} line
        ON buyer = sender AND created_at BETWEEN chat_at AND chat_at + INTERVAL 24 HOURS"""

STREAM_CHAT_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, coalesce(chat_at - lag(chat_at) OVER (PARTITION BY sender ORDER BY chat_at)
            > INTERVAL 30 MINUTES, true) AS is_start
        FROM {CHATS} WHERE sender IS NOT NULL AND chat_at IS NOT NULL),
    placed AS (
        SELECT *, max(if(is_start, chat_at, NULL)) OVER (PARTITION BY sender ORDER BY chat_at)
            AS session_start
        FROM gaps)
    SELECT sender, session_start, max(chat_at) AS session_end, count(*) AS replies,
        max(reply_minutes) AS slowest_reply_minutes
    FROM placed GROUP BY 1, 2"""
