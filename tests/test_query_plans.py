"""Tests for physical plan properties that could regress without affecting query results."""

import re

import pytest

from sellerlake.reports import chats, lazada, orders, shopee, tiktok
from sellerlake.sources.landing import Landing
from sellerlake.staged.jobs import read_staged
from sellerlake.staged.records import validate_records, repair_dates, split_records


@pytest.fixture
def sample(spark, data_dir):
    return Landing(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_lazada_units_are_partially_aggregated_before_single_shuffle(sample, plan_of):
    operators = steps(plan_of(lazada.orders(sample.table("lazada_order_units"))))
    assert operators.count("Exchange") == 1 and "Window" not in operators
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_sales_columns_are_pruned_and_parsed_once(sample, plan_of):
    plan = plan_of(orders.read_shopee_order_rows(sample).groupBy("sku").sum("amount"))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "order_id",
        "order_creation_date",
        "sku",
        "quantity",
        "product_subtotal",
    ]
    assert not re.search(r"Condition : .*RLIKE", plan)


def test_report_file_and_row_filters_are_pushed_down(sample, plan_of):
    [pushed_filters] = re.findall(
        r"PushedFilters: (.*)", plan_of(shopee.traffic(sample.table("sheet_rows")))
    )
    assert "StringStartsWith(file_name,Shopee_Traffic)" in pushed_filters
    assert "GreaterThan(row_no,3)" in pushed_filters


def test_json_lines_are_parsed_once_for_all_tables(sample, plan_of):
    uploads_df, catalog = read_staged(sample)
    plan = plan_of(
        validate_records(
            repair_dates(split_records(catalog.route(uploads_df))), catalog
        )
    )
    assert plan.count("regexp_replace(line") == 1
    assert "Python" not in plan


def test_csv_and_chat_parsing_use_no_python_udfs(sample, plan_of):
    for df in (
        tiktok.returns(sample.table("csv_exports")),
        chats.labelled_chats(sample.table("chat_replies")),
    ):
        assert not re.search("Python|Arrow|Pandas", plan_of(df))
