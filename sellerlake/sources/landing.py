"""The landing zone: one Parquet table of raw, untyped values per export type."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.file_names import is_period, is_report
from sellerlake.storage import has_files

# String columns read from each row-based export.
RAW_COLUMNS = {
    "shopee_order_lines": """
        order_id order_status cancel_reason return_refund_status shipping_option
        order_creation_date product_name sku variation_name original_price deal_price quantity
        returned_quantity product_subtotal seller_rebate seller_discount shopee_rebate
        sku_total_weight no_of_product_in_order order_total_weight voucher_code seller_voucher
        seller_absorbed_coin_cashback shopee_voucher bundle_deal_indicator shopee_bundle_discount
        seller_bundle_discount shopee_coins_offset credit_card_discount_total total_amount
        buyer_paid_shipping_fee shipping_rebate_estimate reverse_shipping_fee transaction_fee
        commission_fee service_fee grand_total estimated_shipping_fee username
    """.split(),
    "lazada_order_units": """
        order_number seller_sku delivery_type create_time customer_name pay_method paid_price
        unit_price seller_discount_total shipping_fee item_name status bfd_return_initiator
        bfd_reason
    """.split(),
    "tiktok_order_lines": """
        order_id order_status seller_sku product_name variation quantity sku_quantity_of_return
        sku_unit_original_price sku_subtotal_before_discount sku_platform_discount
        sku_seller_discount sku_subtotal_after_discount shipping_fee_after_discount
        original_shipping_fee shipping_fee_seller_discount shipping_fee_platform_discount taxes
        order_amount order_refund_amount created_time cancel_by cancel_reason buyer_username
        payment_method
    """.split(),
    "chat_replies": "sender responded_timestamp response_time responded_message".split(),
    "outbound_lines": """
        created_date or_code partner_or_code sales_channel_code or_status sku partner_sku order_qty
        product_name category discount_amount payment_amount package_no bill_of_lading
    """.split(),
    "price_list": "sku partner_sku variant_sku product_name sale_price discounted_price".split(),
    "bundle_rows": "barcode_combo sku_combo sku1 sku2 sku3 sku4 sku5 sku6".split(),
}

# Personal delivery details (PII). They are excluded from every declared schema, so they are never read.
PII_COLUMNS = {
    "shopee_order_lines": [
        "receiver_name",
        "phone_number",
        "delivery_address",
        "remark_from_buyer",
    ],
    "lazada_order_units": ["shipping_address"],
    "tiktok_order_lines": ["recipient", "phone", "buyer_message"],
}

_NAMED_COLUMNS = 50
_FILE_LINEAGE_SCHEMA = "file_name string, account_id bigint, exported_at timestamp_ntz"
_ACCOUNT_LINEAGE_SCHEMA = (
    "file_name string, row_no bigint, account_id bigint, exported_at timestamp_ntz"
)
_MASTER_LINEAGE_SCHEMA = "file_name string, row_no bigint, exported_at timestamp_ntz"
_LINEAGE_SCHEMAS = {
    "price_list": _MASTER_LINEAGE_SCHEMA,
    "bundle_rows": f"{_MASTER_LINEAGE_SCHEMA}, sheet_name string",
    # A CSV record with more fields than its header is flagged and stored without its misaligned values.
    "tiktok_order_lines": f"{_ACCOUNT_LINEAGE_SCHEMA}, overlong boolean",
}

SCHEMAS = {
    **{
        table: ", ".join(
            [
                _LINEAGE_SCHEMAS.get(table, _ACCOUNT_LINEAGE_SCHEMA),
                *(f"{name} string" for name in columns),
            ]
        )
        for table, columns in RAW_COLUMNS.items()
    },
    "sheet_rows": (
        f"{_ACCOUNT_LINEAGE_SCHEMA}, sheet_no bigint, sheet_name string, "
        "cells array<string>, is_number array<boolean>"
    ),
    "csv_exports": f"{_FILE_LINEAGE_SCHEMA}, content string",
    "workbook_files": f"{_FILE_LINEAGE_SCHEMA}, content binary",
    "staged_files": (
        "upload_id bigint, file_name string, account_id bigint, uploaded_at timestamp_ntz, "
        "content string"
    ),
    "ingested_files": f"upload_id bigint, {_FILE_LINEAGE_SCHEMA}, content_hash string, undeclared_columns array<string>",
    "undeclared_cells": "file_name string, row_no bigint, header string, value string",
    "table_catalog": (
        "table_name string, table_no bigint, file_format string, "
        "column_specs array<struct<name: string, type: string, mode: string>>"
    ),
}


@dataclass(frozen=True)
class Landing:
    """Reader for the tables under ``folder``, optionally filtered to files from the given ``periods``."""

    spark: SparkSession
    folder: str
    periods: Collection[dt.date] | None = None

    def location(self, name: str) -> str:
        """Return the table's path, which may be a single Parquet file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def has_table(self, name: str) -> bool:
        """Return whether any files exist for the table."""
        return has_files(self.spark, self.location(name))

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))
        if self.periods is None or "file_name" not in df.columns:
            return df
        return df.filter(is_period(self.periods))

    def unknown_columns(self, name: str, reports: Collection[str]) -> list[str]:
        """Return columns of the stored table or raw ``reports`` that are neither read nor deliberately dropped.

        The result is only used in a warning, so the number of raw report columns fetched is capped.
        The full list is in the ``ingested_files`` table.
        """
        known = {*self.table(name).columns, *PII_COLUMNS.get(name, ())}
        unknown = [
            column
            for column in self.spark.read.parquet(self.location(name)).columns
            if column not in known
        ]
        if self.has_table("ingested_files"):
            headers_df = (
                self.table("ingested_files")
                .filter(is_report(reports))
                .select(F.explode("undeclared_columns"))
            )
            unknown += [
                row.col
                for row in headers_df.distinct().orderBy("col").take(_NAMED_COLUMNS)
            ]
        return unknown
