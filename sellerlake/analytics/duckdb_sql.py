"""DuckDB reference queries for the analytics reports. See :mod:`sellerlake.duckdb_terms`."""

from __future__ import annotations

from sellerlake import duckdb_terms as terms
from sellerlake.duckdb_terms import (
    CHATS,
    LATEST_FIRST,
    ORDER_ROWS,
    PERIOD,
    REPORT,
    SHOPEE_ORDER_ROWS,
    SOLD_ROWS,
    data_rows,
    integer,
    number,
    text,
    cell_by_header,
)
from sellerlake.plans.duckdb_sql import (
    DIM_COMBO_OVERWRITE,
    FULFILMENT_OUTBOUND_LOAD,
    LAZADA_RETURN_LOAD,
    SHOPEE_RETURN_LOAD,
    TIKTOK_ACCOUNT_VIDEO_LOAD,
    TIKTOK_RETURN_LOAD,
)


def _sum_or_zero(value: str) -> str:
    return f"coalesce(sum({value}), 0)"


def _filter_latest_file(rows: str, order: str) -> str:
    latest_file = (
        f"first(file_name) OVER (PARTITION BY {order} ORDER BY {LATEST_FIRST})"
    )
    return f"(FROM {rows} QUALIFY file_name = {latest_file})"


def _to_cents(amount: str) -> str:
    return f"round({amount}::VARCHAR::DECIMAL(30, 10) * 100)"


_LISTINGS = f"""(
    SELECT sku, {text("product_name")} AS product_name, {number("sale_price")} AS list_price
    FROM {terms.latest_snapshot("price_list")} WHERE {text("sku")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY file_name, row_no) = 1)"""

_SLOTS = f"""(FROM (
    SELECT sku_combo, unnest([sku1, sku2, sku3, sku4, sku5, sku6]) AS component
    FROM (FROM ({DIM_COMBO_OVERWRITE}) WHERE sku_combo IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY sku_combo ORDER BY file_name, row_no) = 1))
    WHERE component IS NOT NULL)"""

_SHOPEE_ORDERS = f"""(FROM {SHOPEE_ORDER_ROWS}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_FIRST}) = 1)"""

_RETURNS = f"""(
    SELECT 'Shopee' AS channel, {text(cell_by_header("Order ID"))} AS order_id, {text(cell_by_header("SKU"))} AS sku,
        {integer(cell_by_header("Return Quantity"))} AS units, {text(cell_by_header("Return Reason"))} AS reason,
        {terms.timestamp(cell_by_header("Return Creation Time"))} AS requested_at,
        {terms.timestamp(cell_by_header("Refund Completed Time"))} AS refunded_at
    FROM {data_rows("Shopee_Return_Refund", blank="-")}
    UNION ALL
    SELECT if(report = 'Laz_Return_Refund', 'Lazada', 'Lazada Mall'), {text(cell_by_header("Order ID"))},
        {text(cell_by_header("Seller SKU ID"))}, 1, {text(cell_by_header("Return Reason"))}, NULL, NULL
    FROM {data_rows("Laz_Return_Refund Laz_Mall_Return_Refund")}
    UNION ALL
    SELECT 'TikTok', {text(cell_by_header("Order ID"))}, {text(cell_by_header("Seller SKU"))},
        {integer(cell_by_header("Return Quantity"))}, {text(cell_by_header("Return Reason"))},
        {terms.tiktok_timestamp(cell_by_header("Time Requested"))},
        {terms.tiktok_timestamp(cell_by_header("Refund Time"))}
    FROM {terms.CSV_ROWS})"""

_HEADER_ROWS = f"""(
    SELECT file_name, {REPORT} AS report, cells FROM sheet_rows
    WHERE CASE report WHEN 'Shopee_Chat' THEN sheet_name = 'Metric Trends'
            WHEN 'Shopee_Traffic' THEN sheet_name = 'All' ELSE sheet_no = 0 END
        AND row_no = CASE
            WHEN report IN ('Dim_Product', 'Shopee_Return_Refund', 'Laz_Return_Refund',
                'Laz_Mall_Return_Refund', 'Shopee_Chat', 'Shopee_Product') THEN 0
            WHEN report IN ('TikTok_Linked_Account', 'TikTok_Affiliate_Account',
                'TikTok_Product_Video', 'TikTok_Affiliate_Video') THEN 2
            WHEN report IN ('Shopee_Key_Metrics', 'Shopee_Sales_Overview', 'Shopee_Traffic') THEN 3
            WHEN report = 'TikTok_Key_Metrics' THEN 4
            WHEN regexp_full_match(report, 'Laz_(Mall_)?(Key_Metrics|Chat|Product)') THEN 5 END)"""

_VIDEO_WEEKS = f"""(FROM ({TIKTOK_ACCOUNT_VIDEO_LOAD})
    QUALIFY row_number() OVER (PARTITION BY table_name, video_id, recorded_date
        ORDER BY file_name DESC, row_no DESC) = 1)"""

OMNICHANNEL_ORDER_LINES = f"""
    SELECT channel, order_id, sku, first(account_id ORDER BY {LATEST_FIRST}) AS account_id,
        first(buyer ORDER BY {LATEST_FIRST}) AS buyer, min(created_at) AS created_at,
        sum(units)::BIGINT AS units, sum(amount) AS amount,
        sum(if(cancelled, units, 0))::BIGINT AS cancelled_units, product_name
    FROM {_filter_latest_file(ORDER_ROWS, "channel, order_id")} LEFT JOIN {_LISTINGS} USING (sku)
    GROUP BY channel, order_id, sku, product_name"""

ORDER_LIFECYCLE_FACTS = f"""
    WITH placed AS (
        SELECT channel, order_id, upper(split_part(channel, ' ', 1)) AS code, min(created_at)::DATE AS created_date,
            sum(if(cancelled, 0, {_to_cents("amount")}))::BIGINT AS sold_cents
        FROM {_filter_latest_file(ORDER_ROWS, "channel, order_id")} GROUP BY ALL
    ), shipped AS (
        SELECT sales_channel_code AS code, partner_or_code AS order_id, min(created_date) AS shipped_date
        FROM ({FULFILMENT_OUTBOUND_LOAD}) GROUP BY ALL
    ), returned AS (
        SELECT channel, order_id, min(date) AS return_date, sum(cents)::BIGINT AS refunds FROM (
            SELECT 'Shopee' AS channel, order_id, return_creation_date AS date, {_to_cents("refund_total_amount")} AS cents
            FROM ({SHOPEE_RETURN_LOAD})
            UNION ALL SELECT if(contains(table_name, 'Mall'), 'Lazada Mall', 'Lazada'), order_id, return_order_date,
                {_to_cents("refund_amount")} FROM ({LAZADA_RETURN_LOAD})
            UNION ALL SELECT 'TikTok', order_id, day_requested, {_to_cents("return_unit_price")} * return_quantity
            FROM ({TIKTOK_RETURN_LOAD})) GROUP BY ALL)
    SELECT channel, order_id, created_date, shipped_date, return_date, sold_cents,
        coalesce(refunds, 0) AS refund_cents, sold_cents - coalesce(refunds, 0) AS net_cents
    FROM placed LEFT JOIN shipped USING (code, order_id) LEFT JOIN returned USING (channel, order_id)"""

LAZADA_UNIT_NUMBERING = f"""
    SELECT file_name, row_no, order_id, sku, created_at,
        row_number() OVER (line ORDER BY created_at NULLS LAST, row_no) AS unit_no,
        count(*) OVER line AS quantity
    FROM {terms.LAZADA_UNITS} WINDOW line AS (PARTITION BY file_name, order_id, sku)"""

DAILY_CHANNEL_SALES = f"""
    WITH days AS (
        SELECT account_id, channel, created_at::DATE AS date,
            count(DISTINCT order_id) FILTER (NOT cancelled) AS orders,
            sum(if(cancelled, 0, units))::BIGINT AS units, sum(if(cancelled, 0, amount)) AS amount,
            sum(if(cancelled, amount, 0)) AS cancelled_amount
        FROM {ORDER_ROWS} GROUP BY ALL)
    SELECT *, sum(amount) OVER (PARTITION BY account_id, channel ORDER BY date
        RANGE INTERVAL 6 DAYS PRECEDING) AS amount_7d
    FROM days"""

MONTHLY_TOP_SKUS = f"""
    WITH sales AS (
        SELECT channel, month, sku, sum(units)::BIGINT AS units, sum(amount) AS amount
        FROM {SOLD_ROWS} GROUP BY ALL),
    ranked AS (
        SELECT channel, month, row_number() OVER (shop ORDER BY units DESC, sku) AS place, sku,
            units, amount, units / nullif(sum(units) OVER shop, 0) AS unit_share
        FROM sales WINDOW shop AS (PARTITION BY channel, month))
    SELECT this.*, earlier.place AS previous_place
    FROM ranked this LEFT JOIN ranked earlier ON earlier.channel = this.channel
        AND earlier.sku = this.sku AND earlier.month = this.month - INTERVAL 1 MONTH
    WHERE this.place <= 10"""

SKU_ABC_CLASSES = f"""
    WITH skus AS (
        SELECT sku, sum({_to_cents("amount")})::BIGINT AS revenue_cents FROM {SOLD_ROWS}
        GROUP BY sku HAVING revenue_cents > 0),
    ranked AS (
        SELECT *, row_number() OVER best AS place, sum(revenue_cents) OVER best AS earned,
            sum(revenue_cents) OVER () AS overall
        FROM skus WINDOW best AS (ORDER BY revenue_cents DESC, sku))
    SELECT sku, revenue_cents, place, earned / overall AS cumulative_share,
        CASE WHEN (earned - revenue_cents) * 100 < overall * 80 THEN 'A'
            WHEN (earned - revenue_cents) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""

CAMPAIGN_DAY_UPLIFT = f"""
    SELECT channel, make_date(year(month), month(month), month(month)) AS campaign_date,
        sum(if(day(created_at) = month(month), amount, 0)) AS campaign_amount,
        sum(if(day(created_at) = month(month), 0, amount)) / (day(last_day(month)) - 1)
            AS ordinary_day_amount,
        if(ordinary_day_amount > 0, campaign_amount / ordinary_day_amount, NULL) AS uplift
    FROM {SOLD_ROWS} GROUP BY channel, month"""

_SHOP_DAYS = " UNION ALL ".join(
    f"""SELECT '{channel}' AS channel, account_id, {terms.day(cell_by_header("Date"))} AS date,
        {integer(cell_by_header("Visitors"))} AS visitors, {integer(cell_by_header("Page Views"))} AS page_views,
        {integer(cell_by_header("Buyers"))} AS buyers, {integer(cell_by_header("Orders"))} AS orders,
        {number(cell_by_header(revenue_header))} AS revenue FROM {data_rows(report, header_row, predicate)}"""
    for channel, report, header_row, predicate, revenue_header in (
        ("Shopee", "Shopee_Key_Metrics", 3, "sheet_no = 0", "Sales"),
        (
            "Lazada",
            "Laz_Key_Metrics",
            5,
            "sheet_no = 0 AND row_no NOT IN (6, 7)",
            "Revenue",
        ),
        (
            "Lazada Mall",
            "Laz_Mall_Key_Metrics",
            5,
            "sheet_no = 0 AND row_no NOT IN (6, 7)",
            "Revenue",
        ),
        ("TikTok", "TikTok_Key_Metrics", 4, "sheet_no = 0", "GMV"),
    )
)

CHANNEL_CONVERSION_FUNNEL = f"""
    SELECT channel, date_trunc('month', date)::DATE AS month,
        count(DISTINCT account_id) AS accounts,
        {_sum_or_zero("COLUMNS('visitors|page_views|buyers|orders')")}::BIGINT, {_sum_or_zero("revenue")} AS revenue,
        {_sum_or_zero("orders")} / nullif(sum(visitors), 0) AS conversion_rate,
        {_sum_or_zero("revenue")} / nullif(sum(orders), 0) AS revenue_per_order
    FROM ({_SHOP_DAYS}) WHERE date IS NOT NULL GROUP BY channel, month"""

BUNDLE_COMPONENT_DEMAND = f"""
    SELECT month, coalesce(component, sold.sku) AS sku,
        sum(if(component IS NULL, units, 0))::BIGINT AS direct_units,
        sum(if(component IS NULL, 0, units))::BIGINT AS bundle_units,
        sum(units)::BIGINT AS total_units
    FROM {SOLD_ROWS} sold LEFT JOIN {_SLOTS} ON sold.sku = sku_combo GROUP BY 1, 2"""

NESTED_BUNDLE_EXPANSION = f"""
    WITH RECURSIVE slots AS {_SLOTS},
    reach AS (
        FROM slots UNION
        SELECT reach.sku_combo, slots.component
        FROM reach JOIN slots ON reach.component = slots.sku_combo),
    cyclic AS (
        SELECT DISTINCT sku_combo FROM reach
        WHERE component IN (SELECT sku_combo FROM reach WHERE sku_combo = component)),
    paths AS (
        SELECT *, 1::BIGINT AS depth FROM slots ANTI JOIN cyclic USING (sku_combo) UNION ALL
        SELECT paths.sku_combo, slots.component, depth + 1
        FROM paths JOIN slots ON paths.component = slots.sku_combo)
    SELECT sku_combo, component AS component_sku, count(*) AS units, max(depth) AS depth,
        false AS is_cyclic
    FROM paths WHERE component NOT IN (SELECT sku_combo FROM slots) GROUP BY 1, 2
    UNION ALL SELECT sku_combo, sku_combo, NULL, NULL, true FROM cyclic"""

LIST_PRICE_REALIZATION = f"""
    WITH sales AS (
        SELECT channel, sku, sum(units)::BIGINT AS units, sum(amount) AS amount
        FROM {SOLD_ROWS} GROUP BY ALL)
    SELECT sales.*, amount / nullif(units, 0) AS average_price, listed.sku IS NOT NULL AS is_listed,
        list_price, if(list_price > 0, average_price / list_price, NULL) AS realization
    FROM sales LEFT JOIN {_LISTINGS} listed ON listed.sku = sales.sku"""

SKU_PRICE_RESPONSE = f"""
    WITH points AS (
        SELECT sku, ln(sum(amount) / sum(units)) AS x, ln(sum(units)) AS y FROM {SOLD_ROWS}
        GROUP BY sku, month HAVING sum(amount) > 0 AND sum(units) > 0)
    SELECT sku, count(*) AS months,
        if(abs(regr_slope(y, x)) <= 1e-9, 0, regr_slope(y, x)) AS elasticity,
        if(abs(regr_intercept(y, x)) <= 1e-9, 0, regr_intercept(y, x)) AS intercept
    FROM points GROUP BY sku HAVING count(*) >= 6 AND stddev_pop(x) > 0.01"""

SKUS_BOUGHT_TOGETHER = f"""
    WITH members AS (
        SELECT channel, order_id, sku, count(*) OVER (PARTITION BY sku) AS own
        FROM (SELECT DISTINCT channel, order_id, sku FROM {SOLD_ROWS}))
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets, a.own AS baskets_a,
        b.own AS baskets_b, count(*) / a.own AS confidence,
        count(*) * (SELECT count(DISTINCT (channel, order_id)) FROM members) / (a.own * b.own) AS lift
    FROM members a JOIN members b USING (channel, order_id) WHERE a.sku < b.sku
    GROUP BY a.sku, b.sku, a.own, b.own HAVING count(*) >= 3"""

SKU_ALIAS_GROUPS = f"""
    WITH RECURSIVE code_rows AS (
        SELECT [{text("sku")}, {text("partner_sku")}, {text("variant_sku")}] AS codes
        FROM price_list
        UNION SELECT [{text("sku")}, {text("partner_sku")}] FROM outbound_lines),
    links AS (
        SELECT DISTINCT a, b FROM code_rows, unnest(codes) one(a), unnest(codes) other(b)
        WHERE a IS NOT NULL AND b IS NOT NULL),
    reach AS (FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
    SELECT a AS code, min(b) AS group_code, count(*) OVER (PARTITION BY min(b)) AS group_size
    FROM reach GROUP BY a"""

MISSING_SKU_NAME_MATCH = rf"""
    WITH listed AS (
        SELECT sku, list_distinct(regexp_extract_all(lower(product_name), '[\pL\pN]+')) AS known
        FROM {_LISTINGS}),
    lines AS (
        SELECT file_name, row_no, list_distinct(regexp_extract_all(
            lower(concat_ws(' ', product_name, {text("variation_name")})), '[\pL\pN]+')) AS tokens
        FROM shopee_order_lines ANTI JOIN listed USING (sku)
        WHERE {text("product_name")} IS NOT NULL)
    SELECT file_name, row_no, sku AS suggested_sku,
        len(list_intersect(tokens, known)) / nullif(len(list_distinct(tokens || known)), 0)
            AS similarity
    FROM lines JOIN listed ON list_has_any(tokens, known) WHERE similarity >= 0.7
    QUALIFY row_number() OVER (PARTITION BY file_name, row_no ORDER BY similarity DESC, sku) = 1"""

SHOPEE_FEE_BREAKDOWN = f"""
    WITH months AS (
        SELECT account_id, date_trunc('month', created_at)::DATE AS month, count(*) AS orders,
            {_sum_or_zero(number("total_amount"))} AS total_amount,
            {_sum_or_zero(number("transaction_fee"))} AS transaction_fee,
            {_sum_or_zero(number("commission_fee"))} AS commission_fee,
            {_sum_or_zero(number("service_fee"))} AS service_fee,
            {_sum_or_zero(number("grand_total"))} AS grand_total
        FROM {_SHOPEE_ORDERS} WHERE NOT cancelled GROUP BY 1, 2)
    SELECT *, (transaction_fee + commission_fee + service_fee) / nullif(total_amount, 0) AS fee_rate
    FROM months"""

VOUCHER_USAGE = f"""
    WITH standing AS (
        SELECT *, buyer IS NOT NULL
            AND row_number() OVER (PARTITION BY buyer ORDER BY created_at, order_id) = 1 AS is_first
        FROM {_SHOPEE_ORDERS} WHERE NOT cancelled)
    SELECT voucher_code, count(*) AS orders, count(DISTINCT buyer) AS buyers,
        count(*) FILTER (is_first) AS first_orders, {_sum_or_zero(number("seller_voucher"))} AS voucher_cost,
        {_sum_or_zero(number("total_amount"))} AS total_amount
    FROM standing WHERE {text("voucher_code")} IS NOT NULL GROUP BY voucher_code"""

SKU_RETURN_RATES = f"""
    WITH sold AS {SOLD_ROWS},
    returned AS (FROM {_RETURNS} WHERE COLUMNS(['order_id', 'sku', 'units']) IS NOT NULL),
    sales AS (SELECT channel, sku, sum(units) AS n FROM sold GROUP BY ALL),
    claims AS (SELECT channel, sku, sum(units) AS n FROM returned GROUP BY ALL),
    matches AS (
        SELECT channel, sku, sum(units) AS n
        FROM returned SEMI JOIN sold USING (channel, order_id, sku) GROUP BY ALL),
    reasons AS (
        SELECT channel, sku, reason FROM returned WHERE reason IS NOT NULL
        GROUP BY channel, sku, reason
        QUALIFY row_number() OVER (PARTITION BY channel, sku ORDER BY count(*) DESC, reason) = 1)
    SELECT channel, sku, coalesce(sales.n, 0)::BIGINT AS sold_units,
        coalesce(claims.n, 0)::BIGINT AS returned_units,
        coalesce(matches.n, 0)::BIGINT AS matched_units,
        matched_units / nullif(sold_units, 0) AS return_rate, reason AS top_reason
    FROM sales FULL JOIN claims USING (channel, sku) LEFT JOIN matches USING (channel, sku)
    LEFT JOIN reasons USING (channel, sku)"""

REFUND_TURNAROUND = f"""
    WITH waits AS (
        SELECT channel, date_trunc('month', requested_at)::DATE AS month,
            coalesce(reason, 'Unknown') AS reason, count(*) AS "returns",
            coalesce(list_sort(list(epoch(refunded_at - requested_at) / 3600)
                FILTER (refunded_at >= requested_at)), []) AS hours
        FROM {_RETURNS} WHERE requested_at IS NOT NULL GROUP BY 1, 2, 3)
    SELECT * EXCLUDE (hours), len(hours) AS refunded, hours[(refunded + 1) // 2] AS median_hours,
        hours[(9 * refunded + 9) // 10] AS p90_hours
    FROM waits"""

FULFILMENT_RECONCILIATION = f"""
    WITH shipped AS (
        SELECT sales_channel_code AS channel_code, partner_or_code AS order_id, sku,
            sum({integer("order_qty")}) AS n
        FROM outbound_lines
        WHERE channel_code IN ('SHOPEE', 'LAZADA', 'TIKTOK') AND {text("order_id")} IS NOT NULL
            AND {text("sku")} IS NOT NULL
        GROUP BY ALL HAVING n IS NOT NULL),
    coded AS (SELECT *, upper(split_part(channel, ' ', 1)) AS channel_code FROM {ORDER_ROWS}),
    ordered AS (
        SELECT channel_code, order_id, sku, sum(if(cancelled, 0, units)) AS n
        FROM {_filter_latest_file("coded", "channel_code, order_id")}
        SEMI JOIN shipped USING (channel_code, order_id) GROUP BY ALL)
    SELECT channel_code, order_id, sku, coalesce(shipped.n, 0)::BIGINT AS shipped_units,
        coalesce(ordered.n, 0)::BIGINT AS ordered_units,
        CASE WHEN count(ordered.n) OVER (PARTITION BY channel_code, order_id) = 0
            THEN 'unknown_order' WHEN shipped_units = ordered_units THEN 'matched'
            WHEN shipped_units > ordered_units THEN 'over_shipped' ELSE 'under_shipped' END AS status
    FROM shipped FULL JOIN ordered USING (channel_code, order_id, sku)"""

REPORTED_SALES_RECONCILIATION = f"""
    WITH reported AS (
        SELECT account_id, {terms.day(cell_by_header("Date"))} AS date,
            {integer(cell_by_header("Orders"))} AS reported_orders, {number(cell_by_header("Sales"))} AS reported_sales
        FROM {data_rows("Shopee_Key_Metrics", 3)}
        WHERE date IS NOT NULL AND reported_orders IS NOT NULL AND reported_sales IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY account_id, date ORDER BY {LATEST_FIRST}) = 1),
    counted AS (
        SELECT account_id, created_at::DATE AS date, count(DISTINCT order_id) AS orders,
            sum(amount) AS sales
        FROM {_filter_latest_file(SHOPEE_ORDER_ROWS, "order_id")} GROUP BY ALL)
    SELECT reported.*, coalesce(orders, 0) AS counted_orders, coalesce(sales, 0) AS counted_sales,
        reported_orders = counted_orders AND abs(reported_sales - counted_sales) < 0.005 AS agrees
    FROM reported LEFT JOIN counted USING (account_id, date)"""

CHAT_CONVERSION_BY_REPLY_SPEED = f"""
    WITH sold AS (SELECT *, {PERIOD} AS period FROM {SHOPEE_ORDER_ROWS} WHERE NOT cancelled),
    judged AS (
        SELECT *, EXISTS (FROM sold WHERE buyer = chat.sender AND sold.period = chat.period
            AND created_at::DATE >= chat.chat_at::DATE) AS is_converted
        FROM {CHATS} chat WHERE period IS NOT NULL AND sender IS NOT NULL AND chat_at IS NOT NULL)
    SELECT period, reply_5minutes, office_hour, count(*) AS chats,
        count(*) FILTER (is_converted) AS converted, converted / chats AS conversion_rate,
        avg(reply_minutes) AS mean_reply_minutes
    FROM judged GROUP BY 1, 2, 3"""

CHAT_KEYWORD_COUNTS = f"""
    SELECT period, word, count(*) AS occurrences, count(DISTINCT (file_name, row_no)) AS messages,
        count(DISTINCT sender) AS senders
    FROM (SELECT *, unnest(words) AS word FROM {CHATS}) WHERE period IS NOT NULL GROUP BY ALL"""

ORDER_LAST_CHAT = f"""
    SELECT order_id, buyer, created_at, chat.file_name AS chat_file_name,
        chat.row_no AS chat_row_no, chat_at,
        date_sub('minute', chat_at, created_at) AS minutes_to_order
    FROM {_SHOPEE_ORDERS} LEFT JOIN {CHATS} chat
        ON sender = buyer AND chat_at BETWEEN created_at - INTERVAL 168 HOURS AND created_at
    QUALIFY row_number() OVER (PARTITION BY order_id
        ORDER BY chat_at DESC, chat.file_name DESC, chat.row_no DESC) = 1"""

UNPARSED_REPLY_COUNT = f"""
    SELECT period, count(DISTINCT (file_name, row_no)) AS chats,
        count(DISTINCT (file_name, row_no)) FILTER (reply_minutes IS NULL) AS unparsed_chats,
        count(*) AS joined_rows, count(*) FILTER (reply_minutes IS NULL) AS unparsed_joined_rows
    FROM {CHATS} LEFT JOIN (SELECT {PERIOD} AS period, username AS sender FROM shopee_order_lines)
        USING (period, sender)
    GROUP BY period"""

BUYER_COHORT_RETENTION = f"""
    WITH members AS (
        SELECT *, min(month) OVER (PARTITION BY channel, buyer) AS cohort_month
        FROM {SOLD_ROWS} WHERE buyer IS NOT NULL),
    sized AS (
        SELECT *, count(DISTINCT buyer) OVER (PARTITION BY channel, cohort_month) AS cohort_size
        FROM members)
    SELECT channel, cohort_month, date_diff('month', cohort_month, month) AS months_since,
        count(DISTINCT buyer) AS active_buyers, cohort_size,
        active_buyers / cohort_size AS retention, sum(amount) AS amount
    FROM sized GROUP BY channel, cohort_month, months_since, cohort_size"""

VIDEO_WEEKLY_GROWTH = f"""
    WITH weeks AS {_VIDEO_WEEKS}
    SELECT this.table_name, this.video_id, this.recorded_date, this.views,
        earlier.views AS previous_views, this.views / nullif(earlier.views, 0) AS growth_factor,
        sum(coalesce(this.views, 0)) OVER (PARTITION BY this.table_name, this.video_id
            ORDER BY this.recorded_date)::BIGINT AS cumulative_views
    FROM weeks this LEFT JOIN weeks earlier ON earlier.table_name = this.table_name
        AND earlier.video_id = this.video_id AND earlier.recorded_date = this.recorded_date - 7"""

CREATOR_LEADERBOARD = f"""
    WITH creators AS (
        SELECT date_trunc('month', recorded_date)::DATE AS month, creator_id,
            count(DISTINCT video_id) AS videos, {_sum_or_zero("views")}::BIGINT AS views,
            {_sum_or_zero("product_clicks")}::BIGINT AS product_clicks, {_sum_or_zero("orders")}::BIGINT AS orders,
            {_sum_or_zero(_to_cents("gmv"))}::BIGINT AS gmv_cents
        FROM {_VIDEO_WEEKS} GROUP BY 1, 2)
    SELECT *, orders / nullif(product_clicks, 0) AS orders_per_click,
        row_number() OVER (PARTITION BY month ORDER BY gmv_cents DESC, creator_id) AS place
    FROM creators"""

HEADER_NORMALIZATION = f"""
    SELECT report, header, count(DISTINCT file_name) AS files,
        regexp_replace(regexp_replace(header, '[ -]', '_', 'g'), '[()]', '', 'g') AS underscored,
        coalesce(array_to_string([upper(word[1]) || word[2:]
            FOR word IN regexp_split_to_array(replace(header, '.', ''), '{terms.WHITE_SPACE}')
            IF word <> ''], '_'), '') AS capitalized
    FROM (SELECT *, unnest(cells) AS header FROM {_HEADER_ROWS}) WHERE header <> ''
    GROUP BY report, header"""

HEADER_DRIFT_REPORT = f"""
    WITH files AS (
        SELECT file_name, report, list_distinct([{terms.header_key("c")} FOR c IN cells]) AS keys,
            count(*) OVER (PARTITION BY report) AS covered
        FROM {_HEADER_ROWS}),
    counts AS (
        SELECT report, header_key, count(*) AS files_with_header
        FROM (SELECT report, unnest(keys) AS header_key FROM files) WHERE header_key <> ''
        GROUP BY ALL)
    SELECT file_name, header_key, report,
        if(list_contains(keys, header_key), 'extra', 'missing') AS drift, files_with_header
    FROM files JOIN counts USING (report)
    WHERE list_contains(keys, header_key) <> (files_with_header > covered / 2)"""

REPORT_PERIOD_COVERAGE = f"""
    WITH dated AS (
        SELECT *, {REPORT} AS report, {PERIOD} AS period FROM sheet_rows WHERE period IS NOT NULL),
    months AS (
        SELECT report,
            unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
        FROM dated GROUP BY report)
    SELECT account_id, report, period, count(DISTINCT file_name) AS files,
        count(file_name) AS row_count, max(exported_at) AS last_exported_at,
        CASE WHEN files = 0 THEN 'missing'
            WHEN last_exported_at >= period + INTERVAL 1 MONTH + INTERVAL 7 DAYS THEN 'late'
            ELSE 'on_time' END AS status
    FROM (SELECT DISTINCT account_id, report FROM dated) JOIN months USING (report)
    LEFT JOIN dated USING (account_id, report, period) GROUP BY 1, 2, 3"""

DUPLICATE_DOWNLOAD_REPORT = f"""
    WITH files AS (
        SELECT account_id, file_name, count(*) AS row_count,
            list((sheet_no, row_no, cells) ORDER BY sheet_no, row_no) AS content
        FROM sheet_rows GROUP BY ALL)
    SELECT account_id, file_name,
        min(file_name) OVER (PARTITION BY account_id, {REPORT}, {PERIOD}, content) AS copy_of, row_count
    FROM files QUALIFY file_name <> copy_of"""

ORDER_CELL_PROFILE = f"""
    WITH cells AS (
        SELECT {PERIOD} AS period, column_name, {text("raw")} AS cell,
            if(column_name IN ('quantity', 'returned_quantity', 'no_of_product_in_order'),
                ({integer("raw")})::DOUBLE, {number("raw")}) AS value
        FROM shopee_order_lines UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
            quantity, returned_quantity, no_of_product_in_order, original_price, deal_price,
            product_subtotal, seller_rebate, seller_discount, shopee_rebate, sku_total_weight,
            shopee_bundle_discount, seller_bundle_discount, reverse_shipping_fee,
            order_total_weight, seller_voucher, seller_absorbed_coin_cashback, shopee_voucher,
            shopee_coins_offset, credit_card_discount_total, total_amount, buyer_paid_shipping_fee,
            shipping_rebate_estimate, transaction_fee, commission_fee, service_fee, grand_total,
            estimated_shipping_fee)))
    SELECT period, column_name, count(*) FILTER (cell IS NULL) AS missing,
        count(cell) FILTER (value IS NULL) AS unreadable, count(value) AS readable,
        min(value) AS min_value, max(value) AS max_value
    FROM cells GROUP BY ALL"""

CSV_UNION_BY_NAME = f"""
    WITH records AS {terms.CSV_RECORDS},
    places AS (
        SELECT file_name, lower(name) AS header, min(place) AS place
        FROM (SELECT file_name, unnest(fields) AS name, generate_subscripts(fields, 1) AS place
            FROM records WHERE row_no = 0)
        WHERE name <> '' GROUP BY ALL)
    SELECT header, count(DISTINCT places.file_name) AS files,
        count(nullif(fields[place], '')) AS filled,
        (SELECT count(*) FROM records WHERE row_no > 0) - filled AS nulls,
        count(DISTINCT nullif(fields[place], '')) AS distinct_values
    FROM places LEFT JOIN records ON records.file_name = places.file_name AND row_no > 0
    GROUP BY header"""
