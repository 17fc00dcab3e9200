"""Source headers in row-based marketplace exports, for both loaded and deliberately dropped columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlake.functions.arrays import bind_once
from sellerlake.functions.text import header_key
from sellerlake.sources.landing import RAW_COLUMNS

# Header aliases for landing columns whose names do not match the source header.
HEADERS: Mapping[str, Mapping[str, Sequence[str]]] = {
    "shopee_order_lines": {
        "sku": ["SKU Reference No."],
        "voucher_code": ["Voucher Code From Seller", "Voucher Code"],
        "transaction_fee": ["Transaction Fee (Incl. GST)"],
        "commission_fee": ["Commission Fee (Incl. GST)"],
        "service_fee": ["Service Fee (Incl. GST)"],
        "username": ["Username (Buyer)"],
    },
    "lazada_order_units": {
        "bfd_return_initiator": ["buyerFailedDeliveryReturnInitiator"],
        "bfd_reason": ["buyerFailedDeliveryReason"],
    },
}

# Known order export columns that no table needs.
DROPPED_HEADERS: Mapping[str, Sequence[str]] = {
    "shopee_order_lines": (
        "Tracking Number*",
        "Shipment Method",
        "Estimated Ship Out Date",
        "Ship Time",
        "Order Paid Time",
        "Parent SKU Reference No.",
        "Receiver Name",
        "Phone Number",
        "Delivery Address",
        "Town",
        "District",
        "City",
        "Province",
        "Country",
        "Zip Code",
        "Remark from buyer",
        "Order Complete Time",
        "Note",
    ),
    "lazada_order_units": ("shippingAddress",),
    "tiktok_order_lines": (
        "Order Substatus",
        "Cancelation/Return Type",
        "SKU ID",
        "Normal or Pre-order",
        "Paid Time",
        "RTS Time",
        "Shipped Time",
        "Delivered Time",
        "Cancelled Time",
        "Fulfillment Type",
        "Warehouse Name",
        "Tracking ID",
        "Delivery Option",
        "Shipping Provider Name",
        "Buyer Message",
        "Recipient",
        "Phone #",
        "Country",
        "Zipcode",
        "Detail Address",
        "Unit/floor",
        "Additional address information",
        "Weight(kg)",
        "Product Category",
        "Package ID",
        "Seller Note",
        "Checked Status",
        "Checked Marked by",
    ),
}

# Undeclared columns whose headers match this pattern are reported, but their values are not stored.
_PII_HEADER_PATTERN = (
    "addr|phone|mobile|email|zip|postcode|postal|city|street|recipient|receiver|billing|shippingname|"
    "firstname|lastname|fullname|buyername|registration|taxcode|remark|message"
)


def get_header_aliases(table: str, column: str) -> Sequence[str]:
    """Return the source headers accepted for a landing column."""
    return HEADERS.get(table, {}).get(column, [column])


def get_table_headers(table: str) -> list[str]:
    """Return the source headers for all columns of a landing table."""
    return [
        header
        for column in RAW_COLUMNS[table]
        for header in get_header_aliases(table, column)
    ]


def undeclared_headers(header_cells: Column, table: str) -> Column:
    """Return a file's columns that are neither loaded nor dropped, as ``(place, header, is_personal)`` structs."""
    keys = F.transform(
        F.lit([*get_table_headers(table), *DROPPED_HEADERS[table]]), header_key
    )

    def describe_if_unknown(header: Column, index: Column, known: Column) -> Column:
        is_unknown = (F.trim(header) != "") & ~F.array_contains(
            known, header_key(header)
        )
        is_pii = header_key(header).rlike(_PII_HEADER_PATTERN).alias("is_personal")
        return F.when(
            is_unknown, F.struct(index.alias("place"), header.alias("header"), is_pii)
        )

    entries = bind_once(
        keys,
        lambda known: F.transform(
            header_cells, lambda x, i: describe_if_unknown(x, i, known)
        ),
    )
    return F.array_compact(entries)
