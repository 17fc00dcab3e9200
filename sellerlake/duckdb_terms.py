"""DuckDB SQL reference implementation of the parsing rules for cells, files and order rows.

The ``duckdb_sql`` module for each group of jobs uses these fragments to define the expected output,
querying views named after the landing tables. The tests compare the Spark and DuckDB results. This
SQL deliberately shares no code or column lists with the Spark implementation, and no job uses it.
"""

from __future__ import annotations

# Strings that are treated as null.
_MISSING_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_PERIOD_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)\d{4}"
# Stop words removed from chat messages.
_STOP_WORDS = (
    "1 2 a about an and are as ask assist at be but by can chat check content do don''t for from "
    "has have hello help hi how i if in into is it let may me message my no not now of on or our "
    "please really shopee so soon sorry such supported take tell that the their then there these "
    "they this to today try type us waiting was we what when where which will with ya yes yet you "
    "your"
)
WHITE_SPACE = r"[\s\v\x{85}\p{Z}]+"

PERIOD = (
    f"try_strptime(regexp_extract(file_name, '_({_PERIOD_PATTERN})', 1), '%b%Y')::DATE"
)
REPORT = f"regexp_extract_all(file_name, '^(.*?)_{_PERIOD_PATTERN}', 1)[1]"
LATEST_FIRST = "exported_at DESC, file_name DESC, row_no DESC"


def text(cell: str) -> str:
    """Replace missing-value tokens with null."""
    return f"CASE WHEN {cell} NOT IN ({_MISSING_TOKENS}) THEN {cell} END"


def number(cell: str) -> str:
    """Parse a finite number."""
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    value = f"try_cast(trim({cell}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') AND isfinite({value}) THEN {value} END"


def integer(cell: str) -> str:
    """Parse a 64-bit integer."""
    return (
        f"CASE WHEN ({number(cell)}) % 1 = 0 THEN try_cast(trim({cell}) AS BIGINT) END"
    )


def sgd_amount(cell: str) -> str:
    """Parse a number after stripping any leading S, G, D and space characters."""
    return number(f"ltrim({cell}, 'SGD ')")


def parse_timestamp(cell: str, pattern: str, *formats: str) -> str:
    """Parse a timestamp that matches the regex ``pattern`` and one of the ``strptime`` formats."""
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN try_strptime({cell}, {list(formats)}) END"


def timestamp(cell: str) -> str:
    """Parse a timestamp in any of the four common formats."""
    date_pattern = (
        r"\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d? [A-Za-z]{3} \d{4}|\d\d?/\d\d?/\d{4}"
    )
    formats = [
        date_format + time_format
        for date_format in ("%Y-%m-%d", "%Y/%m/%d", "%d %b %Y", "%m/%d/%Y")
        for time_format in ("", " %H:%M", " %H:%M:%S")
    ]
    return parse_timestamp(cell, rf"({date_pattern})( \d\d?:\d\d(:\d\d)?)?", *formats)


def tiktok_timestamp(cell: str) -> str:
    """Parse a day-first timestamp from the first 19 characters."""
    return parse_timestamp(
        f"left({cell}, 19)", r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", "%d/%m/%Y %H:%M:%S"
    )


def iso_date(cell: str) -> str:
    """Parse a year-first date."""
    return "(" + parse_timestamp(cell, r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d") + ")::DATE"


def day(cell: str) -> str:
    """Parse a year-first or day-first date."""
    day_first = parse_timestamp(cell, r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y")
    return f"coalesce({iso_date(cell)}, ({day_first})::DATE)"


def duration(cell: str) -> str:
    """Convert an ``H:M:S`` duration to minutes."""
    hours, minutes, seconds = (
        f"try_cast(split_part({cell}, ':', {n}) AS DOUBLE)" for n in (1, 2, 3)
    )
    return rf"CASE WHEN regexp_full_match({cell}, '\d+:\d+:\d+') THEN {hours} * 60 + {minutes} + {seconds} / 60 END"


def header_key(header: str) -> str:
    """Normalize a header into the key used for matching."""
    without_currency = f"replace(replace(lower({header}), '(sgd)', ''), '(s$)', '')"
    return f"regexp_replace({without_currency}, '[^a-z0-9]', '', 'g')"


def cell_by_header(header: str, array_column: str = "cells") -> str:
    """Look up a cell by header in rows from :func:`data_rows` or ``CSV_ROWS``."""
    return f"{array_column}[list_position(keys, {header_key(repr(header))})]"


def data_rows(
    reports: str, header_row: int = 0, where: str = "sheet_no = 0", blank: str = ""
) -> str:
    """Select the data rows of the space-separated ``reports`` from sheet rows matching ``where``."""
    return f"""(
        WITH sheet AS (
            SELECT *, {REPORT} AS report, {PERIOD} AS period FROM sheet_rows
            WHERE list_contains({reports.split()}, report) AND {where})
        SELECT body.* REPLACE (list_transform(body.cells, lambda c: nullif(c, '{blank}')) AS cells),
            list_transform(head.cells, lambda c: {header_key("c")}) AS keys, top.cells[1] AS banner
        FROM sheet body
        JOIN sheet head ON head.file_name = body.file_name AND head.row_no = {header_row}
        LEFT JOIN sheet top ON top.file_name = body.file_name AND top.row_no = 0
        WHERE body.row_no > {header_row})"""


# All CSV records split into fields; the header is record 0.
CSV_RECORDS = rf"""(
    WITH files AS (
        SELECT file_name,
            regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
        FROM csv_exports),
    records AS (
        SELECT file_name, generate_subscripts(records, 1) - 1 AS row_no, unnest(records) AS record
        FROM files)
    SELECT file_name, row_no, {PERIOD} AS period,
        list_transform(regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM records)"""

CSV_ROWS = f"""(
    WITH records AS {CSV_RECORDS}
    SELECT body.file_name, body.row_no, body.period,
        list_transform(body.fields, lambda f: replace(f, chr(9), '')) AS cells,
        list_transform(head.fields, lambda f: {header_key("f")}) AS keys
    FROM records body JOIN records head ON head.file_name = body.file_name AND head.row_no = 0
    WHERE body.row_no > 0)"""

_IS_VALID_ORDER_ROW = (
    "COLUMNS(['order_id', 'sku', 'created_at', 'units', 'amount']) IS NOT NULL"
)

SHOPEE_ORDER_ROWS = f"""(FROM (
    SELECT * REPLACE ({text("order_id")} AS order_id, {text("sku")} AS sku), 'Shopee' AS channel,
        {text("username")} AS buyer, {timestamp("order_creation_date")} AS created_at,
        {integer("quantity")} AS units, {number("product_subtotal")} AS amount,
        coalesce(order_status = 'Cancelled', false) AS cancelled
    FROM shopee_order_lines) WHERE {_IS_VALID_ORDER_ROW})"""

LAZADA_UNITS = f"""(FROM (
    SELECT *, {text("order_number")} AS order_id, {text("seller_sku")} AS sku,
        {timestamp("create_time")} AS created_at, {PERIOD} AS period,
        CASE WHEN {REPORT} = 'Laz_Mall_Order' THEN 'Laz_Mall_Order' ELSE 'Laz_Order' END AS report
    FROM lazada_order_units) WHERE order_id IS NOT NULL AND sku IS NOT NULL)"""

LAZADA_ORDER_ROWS = f"""(FROM (
    SELECT *, CASE WHEN report = 'Laz_Mall_Order' THEN 'Lazada Mall' ELSE 'Lazada' END AS channel,
        {text("customer_name")} AS buyer, 1::BIGINT AS units, {number("paid_price")} AS amount,
        coalesce(status = 'canceled', false) AS cancelled
    FROM {LAZADA_UNITS}) WHERE {_IS_VALID_ORDER_ROW})"""

TIKTOK_ORDER_ROWS = f"""(FROM (
    SELECT * REPLACE ({text("order_id")} AS order_id), {text("seller_sku")} AS sku,
        'TikTok' AS channel, {text("buyer_username")} AS buyer,
        {tiktok_timestamp("created_time")} AS created_at, {integer("quantity")} AS units,
        {sgd_amount("sku_subtotal_after_discount")} AS amount,
        coalesce(order_status = 'Canceled', false) AS cancelled
    FROM tiktok_order_lines) WHERE {_IS_VALID_ORDER_ROW})"""

ORDER_ROWS = f"""(
    SELECT file_name, row_no, account_id, exported_at, channel, order_id, sku, buyer, created_at,
        units, amount, cancelled, date_trunc('month', created_at)::DATE AS month
    FROM ({SHOPEE_ORDER_ROWS} UNION ALL BY NAME {LAZADA_ORDER_ROWS}
        UNION ALL BY NAME {TIKTOK_ORDER_ROWS}))"""

SOLD_ROWS = f"(FROM {ORDER_ROWS} WHERE NOT cancelled)"

_CHAT_TIME = parse_timestamp(
    "responded_timestamp", r"\d\d?-\d\d?-\d{4} \d\d?:\d\d", "%d-%m-%Y %H:%M"
)

CHATS = f"""(
    SELECT file_name, row_no, account_id, {PERIOD} AS period, {text("sender")} AS sender,
        {_CHAT_TIME} AS chat_at,
        {duration("response_time")} AS reply_minutes,
        list_filter(
            regexp_split_to_array(
                regexp_replace(lower({text("responded_message")}), '[[:punct:]]', '', 'g'),
                '{WHITE_SPACE}'),
            lambda w: w <> '' AND NOT list_contains(string_split('{_STOP_WORDS}', ' '), w)) AS words,
        CASE WHEN reply_minutes < 5 THEN 'Within 5 minutes' ELSE 'More than 5 minutes'
            END AS reply_5minutes,
        CASE WHEN chat_at::TIME BETWEEN TIME '10:00' AND TIME '19:00' THEN 'Office Hours'
            ELSE 'Outside of Working Hours' END AS office_hour
    FROM chat_replies)"""


def latest_snapshot(table: str) -> str:
    """Select the rows from the latest period of a master data table."""
    return f"(FROM {table} WHERE {PERIOD} = (SELECT max({PERIOD}) FROM {table}))"
