"""Cell readers at their boundaries. The corrupted texts and messages are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from sellerlake.functions import cells, dates, file_names, json_lines, labels, text
from tests.support.dirt import DIRTY_JSON_VALUES, DIRTY_JSON_LINES
from tests.support.staged import Fields, Written, parse

SEP_5 = dt.date(2024, 9, 5)
AFTERNOON = dt.datetime(2024, 9, 5, 14, 3)


def unreadable(*invalid_inputs):
    return dict.fromkeys([None, *invalid_inputs])


def evaluate_column_function(spark, column_fn, inputs, data_type="string"):
    df = spark.range(1).select(
        F.explode(F.lit(list(inputs)).cast(f"array<{data_type}>")).alias("file_name")
    )
    return dict(
        zip(
            inputs,
            (row[0] for row in df.select(column_fn(F.col("file_name"))).collect()),
        )
    )


PARSER_CASES = {
    cells.number: {
        "12": 12,
        " -1.5 ": -1.5,
        ".5": 0.5,
        "5.": 5,
        "+1e3": 1000,
        "1.7e308": 1.7e308,
    }
    | unreadable(
        "",
        ".",
        "1,234",
        "12d",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "5\n",
        "\t5",
        "١٢",
    ),
    cells.integer: {
        "12": 12,
        "12.0": 12,
        " -007 ": -7,
        "1.2e1": 12,
        ".0": 0,
        "9007199254740993.0": 2**53 + 1,
    }
    | {"9223372036854775807": 2**63 - 1, "-9223372036854775808": -(2**63)}
    | unreadable(
        "12.5",
        "9223372036854775808",
        "1e19",
        "1e-30",
        "1e-999999999",
        "1.00000000000000000001",
    ),
    cells.marked_rate: {"80%": 0.8, "0.8": 0.8, "5": 5} | unreadable("%5", "5% ", "-"),
    cells.sgd_amount: {"SGD 12.50": 12.5, " DGS-1": -1, "3": 3}
    | unreadable("SGD 1,200.00", "S$1", "SGD"),
    cells.dollar_amount: {"S$12.50": 12.5, "$$S 4": 4} | unreadable("S$1,200", "SGD 1"),
    cells.grouped_dollar_amount: {"S$1,234.50": 1234.5, "-S$2": -2}
    | unreadable("abc", "$5"),
    dates.timestamp: dict.fromkeys(
        [
            "2024-9-5 14:03",
            "2024/09/05 14:03:00",
            "05 Sep 2024 14:03",
            "5 sEP 2024 14:03",
            "9/5/2024 14:03",
        ],
        AFTERNOON,
    )
    | {
        "2024-09-05": dt.datetime(2024, 9, 5),
        "2024-03-10 2:30": dt.datetime(2024, 3, 10, 2, 30),
    }
    | unreadable(
        "2024-02-30",
        "2024-09-05 24:00",
        "2024-09-05 1:5",
        " 2024-09-05",
        "0000-01-01",
        "5 Sap 2024",
    ),
    dates.iso_minute: {"2024-9-5 14:03": AFTERNOON}
    | unreadable("2024-09-05", "2024-09-05 14:03:00"),
    dates.named_month_minute: {"5 Sep 2024 14:03": AFTERNOON}
    | unreadable("5 Sep 2024", "2024-9-5 14:03"),
    dates.day_first_minute: {"5-9-2024 14:03": AFTERNOON}
    | unreadable("05-09-2024", "2024-09-05 14:03"),
    dates.day_first_second: {"05/09/2024 14:03:00\t": AFTERNOON}
    | unreadable("5/9/2024 14:03:00", "05/09/2024"),
    dates.day: dict.fromkeys(["2024-09-05", "05-09-2024", "5-9-2024"], SEP_5)
    | unreadable("05/09/2024", "31-02-2024", "2024-09-05 10:00"),
    dates.date_piece: {"2024-09-05 whatever": SEP_5, "2024-9-5": SEP_5}
    | unreadable(" 2024-09-05"),
    dates.time_piece: {"2024-09-05 9:03": "9:03:00"} | unreadable("2024-09-05"),
    dates.clock_piece: {"2024-09-05 14:03": "14:03:00"}
    | unreadable("2024-09-05 9:03", "2024-09-05 14:03:09"),
    dates.duration_minutes: {"01:30:30": 90.5, "26:0:120": 1562}
    | unreadable("10:30", "-", "1:-1:0"),
    dates.banner_end_date: {"2024-09-02 ~ 2024-09-05\n": SEP_5}
    | unreadable("2024-09-02~2024-09-05", "a ~ b"),
    text.message_words: {
        "Hi, I don't want whey... WHEY!": ["dont", "want", "whey", "whey"],
        "Hello!": [],
        "Café\u00a0ouvert…\n😊": ["café", "ouvert…", "😊"],
    }
    | unreadable(),
    text.name_tokens: {"Day/Night 轻盈 day_2": ["2", "day", "night", "轻盈"]},
    text.header_key: {
        "Sales (sgd)": "sales",
        "GMV (S$)": "gmv",
        "# of buyers": "ofbuyers",
    },
    text.underscored: {"Non-Responded (Holiday Mode)": "Non_Responded_Holiday_Mode"},
    text.capitalized: {
        "Est.  commission ": "Est_Commission",
        "affiliate CTR": "Affiliate_CTR",
    },
    labels.office_hours: dict.fromkeys(["10:00:00", "19:00:00"], "Office Hours")
    | dict.fromkeys(["09:59:00", "19:01:00", None], "Outside of Working Hours"),
}

NUMERIC_INPUT_CASES = {
    labels.average_reply_band: {
        59.9: "Less than 1 hour",
        119.5: "1-2 hours",
        120.0: "More than 2 hours",
    },
    labels.single_reply_band: dict.fromkeys([60.0, 119.0], "1-2 hours")
    | dict.fromkeys([119.5, None], "More than 2 hours"),
    labels.quick_reply: {
        4.99: "Within 5 minutes",
        5.0: "More than 5 minutes",
        None: "More than 5 minutes",
    },
    cells.cents: {1.005: 101, -0.125: -13, 19.9: 1990},
}


@pytest.mark.parametrize("reader", PARSER_CASES, ids=lambda reader: reader.__name__)
def test_parser_with_string_input(spark, reader):
    assert (
        evaluate_column_function(spark, reader, PARSER_CASES[reader])
        == PARSER_CASES[reader]
    )


@pytest.mark.parametrize(
    "function", NUMERIC_INPUT_CASES, ids=lambda function: function.__name__
)
def test_function_with_numeric_input(spark, function):
    assert (
        evaluate_column_function(
            spark, function, NUMERIC_INPUT_CASES[function], "double"
        )
        == NUMERIC_INPUT_CASES[function]
    )


def test_cents_raises_on_int64_overflow(spark):
    with pytest.raises(ArithmeticException):
        evaluate_column_function(spark, cells.cents, [9.3e18], "double")


def test_null_tokens_require_exact_match(spark):
    expected = {
        "N/A": None,
        "": None,
        "null": None,
        "N/A ": "N/A ",
        "Null": "Null",
        "-": "-",
    }
    assert (
        evaluate_column_function(spark, lambda _: cells.present("file_name"), expected)
        == expected
    )


def test_rate_parsing_depends_on_cell_type(spark):
    assert evaluate_column_function(
        spark, lambda cell: cells.rate(cell, F.lit(False)), ["12.5%", "5"]
    ) == {"12.5%": 0.125, "5": 0.05}
    assert evaluate_column_function(
        spark, lambda cell: cells.rate(cell, F.lit(True)), ["0.3"]
    ) == {"0.3": 0.3}


def test_percent_ratio_rounds_half_to_even(spark):
    ratios = [
        cells.percent_ratio(F.lit(numerator), F.lit(denominator))
        for numerator, denominator in ((1, 32), (23, 4000), (1, 0))
    ]
    assert tuple(spark.range(1).select(*ratios).first()) == (3.12, 0.57, None)


def test_file_name_is_split_at_first_period_token(spark):
    expected = {
        "Laz_Mall_Order_Sep2024_Jan2023.xlsx": ("Laz_Mall_Order", dt.date(2024, 9, 1)),
        "_Dec20245.csv": ("", dt.date(2024, 12, 1)),
        "Laz_Order_sep2024.xlsx": (None, None),
    }
    report_and_period = F.struct(file_names.file_report(), file_names.file_period())
    assert (
        evaluate_column_function(spark, lambda _: report_and_period, expected)
        == expected
    )


def test_period_tokens():
    assert (
        file_names.format_period_token(file_names.parse_period("Sep2024")) == "Sep2024"
    )
    with pytest.raises(ValueError):
        file_names.parse_period("2024-09")


def test_json_lines_match_strict_parser_on_fuzzed_input(spark):
    rng = random.Random(1)
    lines = set(DIRTY_JSON_LINES)
    for _ in range(3000):
        members = (
            f"{json.dumps(rng.choice('aAb='))}: {rng.choice(DIRTY_JSON_VALUES)}"
            for _ in range(rng.randrange(4))
        )
        line = "{" + ",".join(members) + "}"
        position = rng.randrange(len(line) + 1)
        injected_char = rng.choice(['"', "\\", ",", "}", "]", "1", " ", "\t", ""])
        lines |= {
            line,
            line[:position] + injected_char + line[position + rng.randrange(2) :],
        }

    def tag_with_types(value):
        if isinstance(value, list | tuple):
            return type(value), [tag_with_types(item) for item in value]
        return isinstance(value, Written), value

    fields = json_lines.parse_object_fields(F.col("line"))
    serialized = json_lines.serialize_object(F.map_keys(fields), F.map_values(fields))
    for line, result in (
        spark.createDataFrame(zip(lines), "line string")
        .select("line", serialized)
        .collect()
    ):
        if isinstance(parse(line), Fields):
            assert tag_with_types(parse(result)) == tag_with_types(parse(line)), line
        else:
            assert result is None, line
