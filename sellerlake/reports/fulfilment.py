"""Parser for the fulfilment provider's outbound shipment report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sellerlake.functions.cells import integer, number
from sellerlake.functions.dates import timestamp_date
from sellerlake.reports.fields import optional, parse_export

OUTBOUND_FIELDS = (
    optional("created_date", timestamp_date, lenient=True),
    optional("or_code"),
    optional("partner_or_code"),
    optional("sales_channel_code", default="INSTORE"),
    optional("or_status"),
    optional("sku"),
    optional("partner_sku"),
    optional("order_quantity", integer, "order_qty"),
    optional("product_name"),
    optional("category"),
    optional("discount_amount", number),
    optional("payment_amount", number),
    # Downstream consumers of the export depend on this misspelling.
    optional("pakage_no", source="package_no"),
    optional("bill_of_lading"),
)


def outbound(outbound_lines: DataFrame) -> DataFrame:
    """Parse outbound shipment lines. A missing sales channel defaults to in-store."""
    return parse_export(outbound_lines, OUTBOUND_FIELDS)
