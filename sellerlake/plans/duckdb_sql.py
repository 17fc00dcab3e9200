"""DuckDB reference queries for the expected output of each load. See :mod:`sellerlake.duckdb_terms`."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from sellerlake import duckdb_terms as terms
from sellerlake.duckdb_terms import (
    PERIOD,
    REPORT,
    data_rows,
    integer,
    number,
    text,
    cell_by_header,
)


def _rate(cell: str) -> str:
    percent = number(f"replace({cell}, '%', '')")
    return f"CASE WHEN {cell}_is_number THEN {number(cell)} ELSE {percent} / 100 END"


def _percent_or_number(cell: str) -> str:
    percent = number(f"{cell}[:-2]")
    return (
        f"CASE WHEN ends_with({cell}, '%') THEN {percent} / 100 ELSE {number(cell)} END"
    )


def _time_part(cell: str) -> str:
    return f"(string_split({cell}, ' ')[2] || ':00')"


def _valid_time_part(cell: str) -> str:
    time = _time_part(cell)
    return f"if(regexp_full_match({time}, '([01][0-9]|2[0-3]):[0-5][0-9]:00'), {time}, NULL)"


def _date_time_parsers(
    name: str, parse: Callable[[str], str]
) -> dict[str, Callable[[str], str]]:
    return {
        f"{name}_date": lambda cell: f"({parse(cell)})::DATE",
        f"{name}_time": lambda cell: f"strftime({parse(cell)}, '%H:%M:%S')",
    }


_FORMS = {
    "": lambda cell: cell,
    "num": number,
    "int": integer,
    "rate": _rate,
    "marked_rate": _percent_or_number,
    "num_text": lambda cell: f"CASE WHEN {number(cell)} IS NOT NULL THEN {cell} END",
    "sgd": terms.sgd_amount,
    "dollars": lambda cell: number(f"ltrim({cell}, 'S$')"),
    "any_dollars": lambda cell: number(f"replace(replace({cell}, 'S$', ''), ',', '')"),
    "day": terms.day,
    "minutes": terms.duration,
    "date_piece": lambda cell: terms.iso_date(f"split_part({cell}, ' ', 1)"),
    "time_piece": _time_part,
    "clock_piece": _valid_time_part,
    "week_end": lambda cell: terms.iso_date(
        "trim(string_split(banner, ' ~ ')[2], chr(10))"
    ),
    **_date_time_parsers("any", terms.timestamp),
    **_date_time_parsers("tiktok", terms.tiktok_timestamp),
    **_date_time_parsers(
        "iso",
        lambda cell: terms.parse_timestamp(
            cell, r"\d{4}-\d\d?-\d\d? \d\d?:\d\d", "%Y-%m-%d %H:%M"
        ),
    ),
    **_date_time_parsers(
        "named",
        lambda cell: terms.parse_timestamp(
            cell, r"\d\d? \pL{3} \d{4} \d\d?:\d\d", "%d %b %Y %H:%M"
        ),
    ),
}


def _load(
    rows: str,
    leading: str,
    column_specs: str,
    source_columns: Mapping[str, str] | None = None,
    *,
    trailing: str = "",
    lenient: str = "",
    numeric_cell: Callable[[str, str], str] = lambda name, cell: cell,
    keep: str = "true",
    also_bad: str = "false",
    max_bad: str = "10",
) -> str:
    """Build a query that parses and validates a report and returns the accepted rows.

    ``column_specs`` lists ``name:format`` entries, with a ``!`` suffix for required columns.
    ``source_columns`` maps an output column to its header or input column when the names differ.
    ``numeric_cell`` preprocesses a numeric column's raw value before parsing.
    """
    cell_exprs = []
    value_exprs = []
    invalid_conditions = [also_bad]
    output_exprs = []
    for spec in column_specs.split():
        name, _, format_name = spec.rstrip("!").partition(":")
        source = (source_columns or {}).get(name, name)
        cell = f"{name}_cell"
        value = f"{name}_value"
        has_headers = " AS keys" in rows
        raw = text(cell_by_header(source) if has_headers else source)
        cell_exprs.append(
            f"{numeric_cell(name, raw) if format_name in ('num', 'int', 'rate') else raw} AS {cell}"
        )
        if format_name == "rate":
            cell_exprs.append(
                f"{cell_by_header(source, 'is_number')} AS {cell}_is_number"
            )
        value_exprs.append(f"{_FORMS[format_name](cell)} AS {value}")
        output_exprs.append(f'{value} AS "{name}"')
        if format_name == "day":
            keep += f" AND ({cell} IS NULL OR {value} IS NOT NULL)"
        if spec.endswith("!"):
            invalid_conditions.append(f"{value} IS NULL")
        elif name not in lenient.split():
            invalid_conditions.append(f"({cell} IS NOT NULL AND {value} IS NULL)")
    return f"""
        WITH picked AS (SELECT *, {", ".join(cell_exprs)} FROM {rows}),
        typed AS (SELECT *, {", ".join(value_exprs)} FROM picked),
        judged AS (SELECT *, {" OR ".join(invalid_conditions)} AS is_bad FROM typed WHERE {keep})
        SELECT {leading}, {", ".join(output_exprs)}, {trailing} FROM judged
        QUALIFY NOT is_bad AND count_if(is_bad) OVER (PARTITION BY file_name) <= {max_bad}"""


def _with_period(table: str) -> str:
    return f"(SELECT *, {PERIOD} AS period FROM {table})"


def _reply_time_bucket(minutes: str, middle_bucket_condition: str) -> str:
    return f"""CASE WHEN {minutes} < 60 THEN 'Less than 1 hour'
        WHEN {minutes} {middle_bucket_condition} THEN '1-2 hours' ELSE 'More than 2 hours' END AS time_reply"""


_ROW = "file_name, row_no"
_DATED_ROW = "file_name, row_no, period"
_ANY_NUMBER = "'infinity'::DOUBLE"
_LAZADA_DAYS = "sheet_no = 0 AND row_no NOT IN (6, 7)"

_SHOPEE_ORDER = """
    order_id! order_status! cancel_reason return_refund_status shipping_option! {creation}
    product_name! sku! variation_name original_price:num! deal_price:num! quantity:int!
    returned_quantity:int product_subtotal:num! seller_rebate:num! seller_discount:num!
    shopee_rebate:num! sku_total_weight:num! no_of_product_in_order:int! order_total_weight:num!
    voucher_code seller_voucher:num! seller_absorbed_coin_cashback:num! shopee_voucher:num!
    bundle_deal_indicator! shopee_bundle_discount:num! seller_bundle_discount:num!
    shopee_coins_offset:num! credit_card_discount_total:num! total_amount:num!
    buyer_paid_shipping_fee:num! shipping_rebate_estimate:num! reverse_shipping_fee:num!
    transaction_fee:num! commission_fee:num! service_fee:num! grand_total:num!
    estimated_shipping_fee:num! username"""

SHOPEE_ORDER_LOAD = _load(
    _with_period("shopee_order_lines"),
    _DATED_ROW,
    _SHOPEE_ORDER.format(creation="created_date:date_piece!"),
    {"created_date": "order_creation_date"},
    numeric_cell=lambda name, cell: (
        f"coalesce({cell}, '0')" if "returned" in name else cell
    ),
)

SHOPEE_ORDER_TIMED_LOAD = _load(
    _with_period("shopee_order_lines"),
    _DATED_ROW,
    _SHOPEE_ORDER.format(creation="creation_date:iso_date! creation_time:iso_time!"),
    {"creation_date": "order_creation_date", "creation_time": "order_creation_date"},
)

SHOPEE_RETURN_LOAD = _load(
    data_rows("Shopee_Return_Refund", blank="-"),
    _DATED_ROW,
    """return_id! order_id! order_creation_date:date_piece! order_creation_time:clock_piece!
    product_name! parent_sku variation_name sku unit_price:num! return_creation_date:date_piece!
    return_creation_time:clock_piece! return_refund_status! return_type! return_quantity:int!
    return_refund_solution! return_reason! buyer_return_remarks refund_total_amount:num!
    refund_completed_date:date_piece refund_completed_time:time_piece return_to_shopee_warehouse!
    return_shipping_option zip_code! compensation_status compensation_amount:num
    order_total_amount:num! payment_method buyer_remark_for_order""",
    {
        "order_creation_time": "Order Creation Date",
        "return_creation_date": "Return Creation Time",
        "refund_completed_date": "Refund Completed Time",
        "compensation_status": "never exported",
    },
    lenient="refund_completed_time",
)

SHOPEE_CHAT_METRICS_LOAD = _load(
    data_rows("Shopee_Chat", where="sheet_name = 'Metric Trends'"),
    _DATED_ROW,
    """date:day! visitors:int! chat_enquired:int! visitors_enquired:int! enquiry_rate:rate!
    responded_chats:int! non_responded_chats:int! response_time!
    conversion_rate_enquire_to_response:rate! chat_response_rate:marked_rate! buyers:int!
    orders:int! units:int! sales:num! conversion_rate_respond_to_placed:rate!
    reply_minutes:minutes!""",
    {"reply_minutes": "Response Time"},
    trailing=_reply_time_bucket("reply_minutes_value", "< 120"),
)

SHOPEE_KEY_METRICS_LOAD = _load(
    data_rows("Shopee_Key_Metrics", 3),
    _DATED_ROW,
    """date:day! sales:num! orders:int! sales_per_order:num! page_views:int! visitors:int!
    conversion_rate_paid_order:marked_rate! cancelled_orders:int! cancelled_sales:num!
    returned_refunded_orders:int! returned_refunded_sales:num! num_of_buyers:int!
    num_of_new_buyers:int! num_of_existing_buyers:int! num_of_potential_buyers:int!
    repeat_purchase_rate:marked_rate!""",
    {
        "conversion_rate_paid_order": "Conversion Rate (by paid order)",
        "num_of_buyers": "# of buyers",
        "num_of_new_buyers": "# of new buyers",
        "num_of_existing_buyers": "# of existing buyers",
        "num_of_potential_buyers": "# of potential buyers",
    },
)

SHOPEE_SALES_OVERVIEW_LOAD = _load(
    data_rows("Shopee_Sales_Overview", 3),
    _DATED_ROW,
    """date:day! visitors_visit:int buyers_placed_orders:int units_placed_orders:int
    orders_placed_orders:int sales_placed_orders:num conversion_rate_visitor_placed_order:rate
    buyers_paid_orders:int units_paid_orders:int orders_paid_orders:int sales_paid_orders:num
    sales_per_buyer_paid_orders:num conversion_rate:rate conversion_rate_placed_to_paid:rate""",
    {"conversion_rate_visitor_placed_order": "Conversion Rate (Visit to Placed)"},
)

SHOPEE_TRAFFIC_LOAD = _load(
    data_rows("Shopee_Traffic", 3, "sheet_name = 'All'"),
    _DATED_ROW,
    """date:day! page_views:int avg_page_views:num avg_time_spent:minutes bounce_rate:rate
    visitors:int new_visitors:int existing_visitors:int new_followers:int""",
)

_SHOPEE_PRODUCTS = _load(
    data_rows("Shopee_Product", blank="-"),
    _ROW,
    """item_id! product! current_item_status! variation_id variation_name current_variation_status
    sku product_visitors_visit:int product_page_views:int product_bounce_visitors:int
    product_bounce_rate:rate search_clicks:int likes:int product_visitors_add_to_cart:int
    units_add_to_cart:int conversion_rate_add_to_cart:rate buyers_placed_order:int
    units_placed_order:int sales_placed_order:num conversion_rate_placed_order:rate
    buyers_paid_order:int units_paid_order:int sales_paid_order:num conversion_rate_paid_order:rate
    repeat_order_rate_paid_order:rate average_days_to_repeat_order_paid_order:num parent_sku""",
    trailing='period AS "date"',
    numeric_cell=lambda name, cell: f"replace({cell}, ',', '')",
    keep="current_variation_status_value IS DISTINCT FROM 'Deleted'",
)

SHOPEE_PRODUCT_LOAD = f"""
    SELECT * EXCLUDE (parent_sku) REPLACE (coalesce(sku, parent_sku) AS sku)
    FROM ({_SHOPEE_PRODUCTS})"""

SHOPEE_CHAT_DETAIL_LOAD = f"""
    WITH lines AS (
        SELECT {PERIOD} AS period, {text("username")} AS sender, {text("order_id")} AS order_id,
            {text("order_status")} AS order_status, {text("product_name")} AS product_name,
            {text("sku")} AS sku, {integer("quantity")} AS quantity,
            {number("total_amount")} AS total_amount,
            {integer("no_of_product_in_order")} AS no_of_product_in_order,
            ({terms.timestamp("order_creation_date")})::DATE AS order_creation_date
        FROM shopee_order_lines)
    SELECT period, sender,
        CASE WHEN len(words) = 0 THEN '' ELSE array_to_string(words, ' ') END AS responded_message,
        order_id, order_status, product_name, sku, quantity, total_amount, no_of_product_in_order,
        strftime(chat_at, '%H:%M:%S') AS responded_timestamp_time,
        chat_at::DATE AS responded_timestamp, reply_minutes, order_creation_date,
        {_reply_time_bucket("reply_minutes", "<= 119")},
        CASE WHEN order_creation_date IS NULL THEN 'Haven''t ordered'
            WHEN order_creation_date >= chat_at::DATE THEN 'Order After Chat'
            ELSE 'Order Before Chat' END AS order_response_check,
        office_hour, reply_5minutes
    FROM {terms.CHATS} LEFT JOIN lines USING (period, sender) WHERE sender IS NOT NULL"""


def _lazada_lines(time_format: str) -> str:
    created_at = f"({_FORMS[time_format + '_date']('create_time')} + {_FORMS[time_format + '_time']('create_time')}::TIME)"
    return f"""(
        SELECT *, count(*) OVER line AS quantity,
            bool_or({text("create_time")} IS NOT NULL AND {created_at} IS NULL)
                OVER (PARTITION BY file_name) AS has_bad_time
        FROM {terms.LAZADA_UNITS}
        WINDOW line AS (PARTITION BY file_name, order_id, sku)
        QUALIFY row_number() OVER (line ORDER BY {created_at} NULLS LAST, row_no) = 1)"""


_LAZADA_ORDER = """
    delivery_type! creation_date:{form}_date! creation_time:{form}_time! customer_name pay_method
    paid_price:num! unit_price:num! seller_discount_total:num shipping_fee:num! item_name! status!
    bfd_return_initiator bfd_reason"""

LAZADA_ORDER_LOAD = _load(
    _lazada_lines("any"),
    "report AS table_name, file_name, period, order_id, sku",
    _LAZADA_ORDER.format(form="any"),
    {"creation_date": "create_time", "creation_time": "create_time"},
    trailing="quantity",
)

LAZADA_ORDER_STRICT_LOAD = _load(
    _lazada_lines("named"),
    "report AS table_name, file_name, period, order_id, sku",
    _LAZADA_ORDER.format(form="named").replace("!", ""),
    {"creation_date": "create_time", "creation_time": "create_time"},
    trailing="quantity",
    also_bad="has_bad_time",
    max_bad="0",
)

LAZADA_RETURN_LOAD = _load(
    data_rows("Laz_Return_Refund Laz_Mall_Return_Refund"),
    f"report AS table_name, {_DATED_ROW}",
    """order_id! order_date:any_date! return_order_date:any_date! seller_sku_id! item_name!
    paid_price_shipping_fee:num_text refund_amount:num! return_reason! status!""",
)

LAZADA_KEY_METRICS_LOAD = _load(
    data_rows("Laz_Key_Metrics Laz_Mall_Key_Metrics", 5, _LAZADA_DAYS, "-"),
    f"report AS table_name, {_DATED_ROW}",
    """date:day! revenue:num! visitors:int! buyers:int! orders:int! page_views:int! units_sold:int!
    conversion_rate:rate! revenue_per_buyer:num! visitor_value:num! add_to_cart_users:int!
    add_to_cart_units:int! wishlists:int! wishlist_users:int! average_order_value:num!
    average_basket_size:num! cancelled_amount:num! return_refund_amount:num!""",
)

LAZADA_CHAT_COMBINED_LOAD = _load(
    data_rows("Laz_Chat Laz_Mall_Chat", 5, _LAZADA_DAYS),
    _DATED_ROW,
    """date:day! visitors:int response_rate_holiday_mode:rate enquiry_rate:rate
    received_conversations:int responded_conversations:int average_response_time:num
    customers_enquired:int response_rate:rate responded_customers:int guided_buyers:int
    guided_revenue:num conversion_rate:rate guided_orders:int non_responded_customers:int
    estimated_lost_revenue:num""",
    trailing=f"""{_reply_time_bucket("average_response_time_value", "< 120")},
        CASE report WHEN 'Laz_Chat' THEN 'Lazada' ELSE 'Lazada Mall' END AS source""",
    numeric_cell=lambda name, cell: f"""CASE WHEN {cell} = '-' AND '{name}' <> 'visitors'
        THEN '{int(name.startswith("response_rate"))}00' ELSE {cell} END""",
)

LAZADA_PRODUCT_LOAD = _load(
    data_rows("Laz_Product Laz_Mall_Product", 5),
    f"report AS table_name, {_ROW}",
    """product_name! product_id! seller_sku! sku_id! add_to_cart_users:int add_to_cart_units:int
    wishlist_users:int wishlists:int buyers:int orders:int units_sold:int revenue:num
    revenue_per_buyer:num revenue_share:rate""",
    trailing='period AS "date"',
    numeric_cell=lambda name, cell: f"""CASE WHEN {cell} = '-' AND starts_with('{name}', 'revenue_')
        THEN '0' ELSE {cell} END""",
)

TIKTOK_ORDER_LOAD = _load(
    _with_period("tiktok_order_lines"),
    _DATED_ROW,
    """order_id! order_status! sku! product_name! variation quantity:int!
    sku_quantity_of_return:int! sku_unit_original_price:sgd! sku_subtotal_before_discount:sgd!
    sku_platform_discount:sgd! sku_seller_discount:sgd! sku_subtotal_after_discount:sgd!
    shipping_fee_after_discount:sgd! original_shipping_fee:sgd! shipping_fee_seller_discount:sgd!
    shipping_fee_platform_discount:sgd! taxes:sgd! order_amount:sgd! order_refund_amount:sgd
    cancel_by cancel_reason buyer_username payment_method created_date:tiktok_date!
    created_time:tiktok_time!""",
    {"sku": "seller_sku", "created_date": "created_time"},
)

TIKTOK_RETURN_LOAD = _load(
    terms.CSV_ROWS,
    _DATED_ROW,
    """return_order_id! order_id! order_amount:dollars! order_status order_substatus payment_method
    sku_id! seller_sku! product_name! sku_name! buyer_username! return_type return_reason
    return_unit_price:dollars! return_quantity:int! return_status return_sub_status
    refund_date:tiktok_date refund_time:tiktok_time day_requested:tiktok_date!
    time_requested:tiktok_time!""",
    {"refund_date": "Refund Time", "day_requested": "Time Requested"},
    also_bad="len(cells) > len(keys)",
)

_TIKTOK_ACCOUNT_DAYS = _load(
    data_rows("TikTok_Key_Metrics", 4),
    "period",
    """date:day! gmv:num refunds:num gross_revenue:num items_sold:int buyers:int page_views:int
    visitors:int sku_orders:int orders:int""",
    {"gross_revenue": "Gross Revenue (with platform product subsidy)"},
    numeric_cell=lambda name, cell: f"coalesce({cell}, '0')",
    max_bad=_ANY_NUMBER,
)

TIKTOK_KEY_METRICS_LOAD = f"""
    SELECT period, date, sum(COLUMNS('gmv|refunds|gross_revenue')),
        sum(COLUMNS('items_sold|buyers|page_views|visitors|orders'))::BIGINT,
        round_even(sum(orders)::DOUBLE / sum(visitors) * 100 * 100, 0) / 100 AS conversion_rate
    FROM ({_TIKTOK_ACCOUNT_DAYS}) GROUP BY period, date HAVING sum(visitors) <> 0"""

TIKTOK_ACCOUNT_VIDEO_LOAD = _load(
    data_rows("TikTok_Linked_Account TikTok_Affiliate_Account", 2, blank="--"),
    f"report AS table_name, {_ROW}",
    """creator_name! creator_id! video_id! products views:int likes:int comments:int shares:int
    new_followers:int vtol_clicks:int product_impressions:int product_clicks:int buyers:int
    orders:int unit_sales:int video_revenue:num gpm:num gmv:num ctr:rate vtol_rate:rate
    video_finish_rate:rate ctor:rate created_date:any_date recorded_date:week_end!""",
    {"views": "VV", "gmv": "Shoppable video attributed GMV", "created_date": "Time"},
)

TIKTOK_PRODUCT_VIDEO_LOAD = _load(
    data_rows("TikTok_Product_Video", 2, blank="--"),
    _ROW,
    """id! product! gmv:any_dollars units_sold:int orders:int video_gmv:any_dollars
    video_units_sold:int video_impressions:int page_views_from_video:int
    video_unique_product_buyers:int video_clickthrough_rate:rate video_conversion_rate:rate
    recorded_date:week_end!""",
    lenient="gmv video_gmv",
)

TIKTOK_AFFILIATE_VIDEO_LOAD = _load(
    data_rows("TikTok_Affiliate_Video", 2),
    _ROW,
    """video_name! creator_username! affiliate_ctr:rate shoppable_video_gpm:num
    affiliate_shoppable_video_gmv:num affiliate_items_sold:int shoppable_video_impressions:int
    shoppable_video_likes:int shoppable_video_comments:int gmv:num affiliate_orders:int
    affiliate_items_refunded:int affiliate_refunded_gmv:num est_commission:num
    shoppable_video_avg_order_value:num avg_affiliate_customers:num created_date:any_date
    recorded_date:week_end!""",
    {"created_date": "Video post date"},
    numeric_cell=lambda name, cell: f"coalesce({cell}, '0')",
)

_OUTBOUND = _load(
    _with_period("outbound_lines"),
    _DATED_ROW,
    """created_date:any_date or_code partner_or_code sales_channel_code or_status sku partner_sku
    order_quantity:int product_name category discount_amount:num payment_amount:num pakage_no
    bill_of_lading""",
    {"order_quantity": "order_qty", "pakage_no": "package_no"},
    lenient="created_date",
)

FULFILMENT_OUTBOUND_LOAD = f"""
    SELECT * REPLACE (coalesce(sales_channel_code, 'INSTORE') AS sales_channel_code)
    FROM ({_OUTBOUND})"""

DIM_PRODUCT_LOAD = f"""
    SELECT period, {text(cell_by_header("SKU"))} AS sku, {text(cell_by_header("Product Name"))} AS product_name, {_ROW}
    FROM {data_rows("Dim_Product")}
    QUALIFY row_number() OVER (PARTITION BY period, sku ORDER BY {_ROW}) = 1
        AND product_name IS NOT NULL"""

PRICE_LIST_OVERWRITE = _load(
    terms.latest_snapshot("price_list"),
    _ROW,
    "sku partner_sku variant_sku product_name sale_price:num discounted_price:num",
    max_bad=_ANY_NUMBER,
)

DIM_COMBO_OVERWRITE = _load(
    terms.latest_snapshot("bundle_rows"),
    _ROW,
    "barcode_combo sku_combo sku1 sku2 sku3 sku4 sku5 sku6",
    keep="sheet_name = 'Sheet chuẩn '",
)

DIM_CALENDAR_BUILD = f"""
    WITH days AS (
        SELECT unnest(generate_series(make_date(min(year(created_at)), 1, 1),
            make_date(max(year(created_at)), 12, 31), INTERVAL 1 DAY))::DATE AS date
        FROM {terms.ORDER_ROWS})
    SELECT date, year(date)::DOUBLE AS year, month(date)::DOUBLE AS month,
        monthname(date) AS month_name, isodow(date)::DOUBLE AS day_of_week,
        dayname(date) AS day_name, if(isodow(date) > 5, 'Weekend', 'Weekday') AS is_weekend,
        strftime(date, '%Y-%m-01') AS start_of_month, strftime(date, '%Y%m')::DOUBLE AS year_month,
        if(month(date) >= 9, 'Peak Month', 'Normal Month') AS month_type,
        if(day(date) = month(date), 'Campaign Day', 'Normal Day') AS campaign_day
    FROM days"""

# The table name and period of every loaded row, across all monthly tables.
_MONTHLY_ROWS = " UNION ALL ".join(
    f"SELECT {table} AS table_name, {period} AS period FROM ({query})"
    for table, period, query in (
        ("'Shopee_Order'", "period", SHOPEE_ORDER_LOAD),
        ("'Shopee_Return_Refund'", "period", SHOPEE_RETURN_LOAD),
        ("'Shopee_Details_Chat'", "period", SHOPEE_CHAT_DETAIL_LOAD),
        ("'Shopee_Chat'", "period", SHOPEE_CHAT_METRICS_LOAD),
        ("'Shopee_Key_Metrics'", "period", SHOPEE_KEY_METRICS_LOAD),
        ("'Shopee_Sales_Overview'", "period", SHOPEE_SALES_OVERVIEW_LOAD),
        ("'Shopee_Traffic'", "period", SHOPEE_TRAFFIC_LOAD),
        ("'Shopee_Product'", "date", SHOPEE_PRODUCT_LOAD),
        ("table_name", "period", LAZADA_ORDER_LOAD),
        ("table_name", "period", LAZADA_RETURN_LOAD),
        ("table_name", "period", LAZADA_KEY_METRICS_LOAD),
        ("table_name", "date", LAZADA_PRODUCT_LOAD),
        ("'Combined_Laz_Chat'", "period", LAZADA_CHAT_COMBINED_LOAD),
        ("'TikTok_Order'", "period", TIKTOK_ORDER_LOAD),
        ("'TikTok_Return_Refund'", "period", TIKTOK_RETURN_LOAD),
        ("'TikTok_Key_Metrics'", "period", TIKTOK_KEY_METRICS_LOAD),
        ("'Dim_Product'", "period", DIM_PRODUCT_LOAD),
    )
)

MONTHLY_LOAD_RUN = f"""
    WITH files AS (
        SELECT 'Shopee_Order' AS table_name, file_name FROM shopee_order_lines
        UNION SELECT 'Shopee_Details_Chat', file_name FROM chat_replies
        UNION SELECT 'TikTok_Order', file_name FROM tiktok_order_lines
        UNION SELECT 'TikTok_Return_Refund', file_name FROM csv_exports
        UNION SELECT if({REPORT} = 'Laz_Mall_Order', 'Laz_Mall_Order', 'Laz_Order'), file_name
            FROM lazada_order_units
        UNION SELECT 'Combined_Laz_Chat', file_name FROM sheet_rows
            WHERE {REPORT} IN ('Laz_Chat', 'Laz_Mall_Chat')
        UNION SELECT {REPORT} AS report, file_name FROM sheet_rows
            WHERE regexp_full_match(report, '(Shopee|Laz|Laz_Mall)_(Return_Refund|Key_Metrics|Product)')
                OR report IN ('Shopee_Chat', 'Shopee_Sales_Overview', 'Shopee_Traffic',
                    'TikTok_Key_Metrics', 'Dim_Product')),
    loaded AS (SELECT table_name, period, count(*) AS n FROM ({_MONTHLY_ROWS}) GROUP BY ALL)
    SELECT table_name, period, if(n > 0, 'loaded', 'empty') AS status, coalesce(n, 0) AS rows_loaded
    FROM (SELECT DISTINCT table_name, {PERIOD} AS period FROM files WHERE period IS NOT NULL)
    LEFT JOIN loaded USING (table_name, period)"""

ORDER_BACKFILL_RESUME = f"""
    SELECT table_name, period, count(*) AS row_count, count(DISTINCT order_id) AS orders,
        sum(quantity)::BIGINT AS units
    FROM (SELECT table_name, period, order_id, quantity FROM ({LAZADA_ORDER_LOAD})
        UNION ALL SELECT 'Shopee_Order', period, order_id, quantity FROM ({SHOPEE_ORDER_LOAD})
        UNION ALL SELECT 'TikTok_Order', period, order_id, quantity FROM ({TIKTOK_ORDER_LOAD}))
    WHERE period IS NOT NULL GROUP BY ALL"""

ORDER_LINE_UPSERT = f"""
    WITH kept AS (
        FROM {terms.SHOPEE_ORDER_ROWS}
        QUALIFY file_name = first(file_name) OVER (PARTITION BY order_id ORDER BY {terms.LATEST_FIRST}))
    SELECT order_id, sku, first({text("order_status")} ORDER BY {terms.LATEST_FIRST}) AS order_status,
        sum(units)::BIGINT AS units, sum(amount) AS amount, file_name
    FROM kept GROUP BY order_id, sku, file_name"""

PRODUCT_NAME_HISTORY = f"""
    WITH versions AS (
        SELECT sku, period AS valid_from, product_name FROM ({DIM_PRODUCT_LOAD})
        WHERE sku IS NOT NULL
        QUALIFY lag(product_name) OVER (PARTITION BY sku ORDER BY period)
            IS DISTINCT FROM product_name)
    SELECT *, lead(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) AS valid_to,
        valid_to IS NULL AS is_current
    FROM versions"""

SORTED_ORDER_EXPORT = f"""
    WITH lines AS (
        SELECT {PERIOD} AS period, {text("order_id")} AS order_id, {text("seller_sku")} AS sku,
            {text("product_name")} AS product_name,
            {terms.sgd_amount("order_amount")} AS order_amount, {_ROW}
        FROM tiktok_order_lines WHERE period IS NOT NULL)
    SELECT period,
        row_number() OVER (PARTITION BY period ORDER BY
            if(regexp_full_match(order_id, '[0-9]{{1,38}}'), try_cast(order_id AS HUGEINT), NULL) NULLS LAST,
            if(regexp_full_match(order_id, '[0-9]{{1,38}}'), '', order_id) NULLS LAST, {_ROW}) AS position,
        * EXCLUDE (period)
    FROM lines"""
