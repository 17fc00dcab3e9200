"""Product analytics: bundles, pricing, SKU aliases and market basket analysis."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.cells import present, total
from sellerlake.functions.dates import truncate_to_month
from sellerlake.functions.text import name_tokens
from sellerlake.operators.graphs import connected_components, paths_to_leaves
from sellerlake.operators.joins import Lookup
from sellerlake.operators.pairs import frequent_pairs, most_similar_sets
from sellerlake.operators.rows import INPUT_ORDER, union_by_name
from sellerlake.reports.dimensions import get_current_listings, get_bundle_components
from sellerlake.reports.orders import aggregate_sales, read_sold_rows
from sellerlake.sources.landing import Landing
from sellerlake.storage import checkpoint

MIN_SHARED_BASKETS = 3
MIN_NAME_SIMILARITY = Fraction(7, 10)
# Thresholds for fitting price elasticity: months of sales and standard deviation of log price.
MIN_MONTHS, MIN_PRICE_SPREAD = 6, 0.01
CODE_COLUMNS = {
    "price_list": ("sku", "partner_sku", "variant_sku"),
    "outbound_lines": ("sku", "partner_sku"),
}


def bundle_component_demand(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute monthly unit demand per SKU, exploding sold bundles into their direct components.

    The result is the stock required. A bundle's units are attributed to each component entry, not to
    the bundle itself. Only one level is expanded; see :func:`nested_bundle_expansion` for all levels.
    """
    landing = Landing(spark, landing_dir)
    sales = aggregate_sales(
        landing, truncate_to_month("created_at").alias("month"), "sku"
    )
    units = F.col("units")
    is_bundle = F.col("components").isNotNull()
    return (
        sales.join(
            get_bundle_components(landing.table("bundle_rows")),
            F.col("sku") == F.col("sku_combo"),
            "left",
        )
        .withColumn("sku", F.explode(F.coalesce("components", F.array("sku"))))
        .groupBy("month", "sku")
        .agg(
            total(F.when(~is_bundle, units)).alias("direct_units"),
            total(F.when(is_bundle, units)).alias("bundle_units"),
            total(units).alias("total_units"),
        )
    )


def nested_bundle_expansion(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Expand nested bundles into leaf products, and flag circular definitions.

    Returns one row per bundle and leaf product, with the product's ``units`` and maximum nesting
    ``depth``. A bundle that contains or reaches a cycle has one row, with itself as the component.
    """
    edges = get_bundle_components(
        Landing(spark, landing_dir).table("bundle_rows")
    ).select(F.col("sku_combo").alias("parent"), F.explode("components").alias("child"))
    return paths_to_leaves(checkpoint(edges)).select(
        F.col("parent").alias("sku_combo"),
        F.coalesce("leaf", "parent").alias("component_sku"),
        F.col("paths").alias("units"),
        "depth",
        F.col("leaf").isNull().alias("is_cyclic"),
    )


def list_price_realization(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare each SKU's average selling price per channel with its current list price.

    ``realization`` is the average price divided by the list price. ``is_listed`` is false for SKUs that
    are sold but missing from the price list.
    """
    landing = Landing(spark, landing_dir)
    sales = aggregate_sales(landing, "channel", "sku")
    listings = get_current_listings(landing.table("price_list")).withColumn(
        "is_listed", F.lit(True)
    )
    average_price = F.try_divide("amount", "units")
    list_price = F.col("list_price")
    return sales.join(listings, "sku", "left").select(
        "channel",
        "sku",
        "units",
        "amount",
        average_price.alias("average_price"),
        F.col("is_listed").isNotNull().alias("is_listed"),
        list_price,
        F.when(list_price > 0, average_price / list_price).alias("realization"),
    )


def sku_price_response(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate each SKU's price elasticity as the least-squares slope of monthly log units on log price.

    Only SKUs with enough months of sales and enough price variation between months are returned.
    """

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) <= 1e-9, 0.0).otherwise(value)

    observations = (
        aggregate_sales(
            Landing(spark, landing_dir), "sku", truncate_to_month("created_at")
        )
        .filter("units > 0 AND amount > 0")
        .selectExpr("sku", "ln(amount / units) AS x", "ln(units) AS y")
    )
    regressions = observations.groupBy("sku").agg(
        F.count("*").alias("months"),
        snap_to_zero(F.regr_slope("y", "x")).alias("elasticity"),
        snap_to_zero(F.regr_intercept("y", "x")).alias("intercept"),
        F.stddev_pop("x").alias("spread"),
    )
    return regressions.filter(
        (F.col("months") >= MIN_MONTHS) & (F.col("spread") > MIN_PRICE_SPREAD)
    ).drop("spread")


def skus_bought_together(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find SKU pairs that co-occur in at least three orders, as candidates for new bundles.

    ``confidence`` is the share of orders with ``sku_a`` that also contain ``sku_b``. ``lift`` is the
    ratio of that share to the share expected if the SKUs were independent.
    """
    basket_items = checkpoint(
        read_sold_rows(Landing(spark, landing_dir))
        .select(
            F.concat_ws("/", "channel", "order_id").alias("basket"),
            F.col("sku").alias("item"),
        )
        .distinct()
    )
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("baskets") / F.col("baskets_a")
    return frequent_pairs(basket_items, MIN_SHARED_BASKETS).select(
        F.col("item_a").alias("sku_a"),
        F.col("item_b").alias("sku_b"),
        "baskets",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * total_baskets / F.col("baskets_b")).alias("lift"),
    )


def sku_alias_groups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Group each product's seller, partner and variant codes using connected components.

    Codes are linked when they appear in the same price list or shipment row. Every code is returned
    with the minimum code in its group and the group's size.
    """
    landing = Landing(spark, landing_dir)
    code_arrays = checkpoint(
        union_by_name(
            landing.table(table)
            .select(*columns)
            .distinct()
            .select(F.array_compact(F.array(*map(present, columns))).alias("codes"))
            for table, columns in CODE_COLUMNS.items()
        )
    )
    edges = code_arrays.select(
        F.array_min("codes").alias("a"), F.explode("codes").alias("b")
    )
    groups = checkpoint(
        union_by_name(
            [connected_components(edges), edges.selectExpr("a AS node", "a AS root")]
        )
        .groupBy(F.col("node").alias("code"))
        .agg(F.min("root").alias("group_code"))
    )
    group_sizes = Lookup(
        groups.groupBy("group_code").agg(F.count("*").alias("group_size")),
        ["group_code"],
    )
    return group_sizes.join(groups).select("code", "group_code", "group_size")


def missing_sku_name_match(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Suggest the listed SKU with the most similar name for Shopee lines without a known SKU.

    Names are compared as token sets, including the line's variation name. A line gets a suggestion only
    if the Jaccard similarity is at least 0.7.
    """
    landing = Landing(spark, landing_dir)
    listings = Lookup(
        get_current_listings(landing.table("price_list")).select("sku", "product_name"),
        ["sku"],
    )
    lines = landing.table("shopee_order_lines").filter(
        present("product_name").isNotNull()
    )
    full_name = F.concat_ws(" ", "product_name", present("variation_name"))
    unmatched_lines = checkpoint(
        listings.join(
            lines.select(*INPUT_ORDER, "sku", full_name.alias("name")), "left_anti"
        ).select(*INPUT_ORDER, name_tokens(F.col("name")).alias("tokens"))
    )
    candidates = listings.rows.groupBy(
        name_tokens(F.col("product_name")).alias("tokens")
    ).agg(F.min("sku").alias("label"))
    matches = most_similar_sets(
        unmatched_lines.select("tokens").distinct(), candidates, MIN_NAME_SIMILARITY
    )
    return (
        Lookup(matches, ["tokens"])
        .join(unmatched_lines)
        .select(*INPUT_ORDER, F.col("label").alias("suggested_sku"), "similarity")
    )
