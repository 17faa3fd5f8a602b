"""Tests comparing trimming, parsing and hashing with plain Python. Invalid input is synthetic."""

import hashlib
import re
import sys
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.rows import index_by_key, create_df, make_record
from tillhouse.functions.parsing import has_more_decimals, parse, strip
from tillhouse.operators.records import (
    get_parse_errors,
    parse_records,
    filter_valid_sales,
)
from tillhouse.tables import BIGINT, INT, PRICE, RAW_RECORDS, TIME

NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def apply_to_texts(spark, texts, func, *args) -> dict:
    df = spark.createDataFrame([(text,) for text in set(texts)], "text string")
    return index_by_key(
        df.withColumn("value", func(col("text"), *args)), "text", "value"
    )


def number_like_texts() -> list[str]:
    rng = Random(1)
    fuzz_cases = [
        "".join(rng.choices("00159.e+-", k=rng.randint(0, 7))) for _ in range(4000)
    ]
    edge_cases = [
        "99999999.99994",
        "99999999.99995",
        "-0.00005",
        "0.000049999",
        "1e-999999999",
        "0e99",
    ]
    long_cases = [
        "0" * 60 + "1.5",
        "1." + "0" * 60,
        "1.00004" + "9" * 60,
        "1" + "0" * 50 + "e-48",
    ]
    return [
        *fuzz_cases,
        *edge_cases,
        *long_cases,
        "1_0",
        "NaN",
        "Infinity",
        "1d",
        "0x1",
        "٣",
        "1 0",
        "1\n",
    ]


def reference_parse_price(text: str) -> Decimal | None:
    if not NUMBER_PATTERN.fullmatch(text) or Decimal(text).copy_abs() >= 10**9:
        return None
    rounded = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else None


def test_strip_matches_python_str_strip(spark):
    code_points = [*range(0x300), 0x180E, 0x200B, 0xFEFF, 0x1F3EC]
    code_points += [
        code_point for code_point in range(sys.maxunicode) if chr(code_point).isspace()
    ]
    templates = ("{0}", "{0}a", "a{0}", "{0} é{0}b {0}")
    texts = [
        "",
        *(
            template.format(chr(code_point))
            for code_point in code_points
            for template in templates
        ),
    ]
    assert apply_to_texts(spark, texts, strip) == {text: text.strip() for text in texts}


def test_decimals_round_half_away_from_zero_and_overflow_to_null(spark):
    texts = number_like_texts()
    assert apply_to_texts(spark, texts, parse, PRICE) == {
        text: reference_parse_price(text) for text in texts
    }


def test_detects_precision_loss_at_any_decimal_place(spark):
    texts = [
        text for text in number_like_texts() if reference_parse_price(text) is not None
    ]
    with localcontext(prec=200):
        expected = {
            text: Decimal(text) != reference_parse_price(text) for text in texts
        }
    assert apply_to_texts(spark, texts, has_more_decimals, 4) == expected


@pytest.mark.parametrize("kind, bits", [(INT, 31), (BIGINT, 63)])
def test_integer_parsing_validates_format_and_range(spark, kind, bits):
    valid = {"007": 7, "+3": 3, "-0": 0, "0" * 40 + "1": 1}
    valid |= {str(limit): limit for limit in (2**bits - 1, -(2**bits))}
    invalid = dict.fromkeys(
        ["", "7.0", "1e3", "+", "1_0", "٣", str(2**bits), str(-(2**bits) - 1)]
    )
    assert apply_to_texts(spark, valid | invalid, parse, kind) == valid | invalid


def test_timestamps_are_validated_without_timezone_or_calendar_shifts(spark):
    def reference_parse_timestamp(text):
        try:
            return datetime.strptime(text, "%m/%d/%Y %H:%M")
        except ValueError:
            return None

    field_values = (
        ["0", "2", "03", "10", "13"],
        ["0", "1", "10", "29", "31"],
        ["0000", "0001", "1582", "1900", "2024", "9999", "24"],
        ["0", "02", "23", "24"],
        ["5", "30", "60", "30:00"],
    )
    texts = ["{}/{}/{} {}:{}".format(*fields) for fields in product(*field_values)]
    assert apply_to_texts(spark, texts, parse, TIME) == {
        text: reference_parse_timestamp(text) for text in texts
    }


def test_row_hash_ignores_only_padding_and_date_format(spark):
    variants = {
        1: {},
        2: {"transaction_date": "03/05/2024 09:7", "price": "\t10.50\xa0"},
        3: {"price": "10.5"},
        4: {"quantity": "+2"},
        5: {"payment_method": "cash"},
        6: {"payment_method": " "},
    }
    records_df = create_df(
        spark, RAW_RECORDS, [make_record(record_no=n, **v) for n, v in variants.items()]
    )
    hashes = index_by_key(parse_records(records_df), "record_no", "row_hash")
    hash_input_prefix = "1001||A||2||10.50||2024-03-05 09:07:00||||1 Main St, Springfield, IL 62701||Books"
    assert hashes[1] == hashes[2] == "16c0cef5500d9fc2e408b2d806d376f8"
    assert (
        hashes[6]
        == hashlib.md5(f"{hash_input_prefix}||5.0||19.95".encode()).hexdigest()
    )
    assert len(set(hashes.values())) == 5


def test_each_record_is_valid_or_reports_its_first_parse_error(spark):
    duplicate_record = make_record(
        record_no=4, quantity=" 3000000000 ", total_amount=""
    )
    records = [
        make_record(record_no=1),
        make_record(record_no=2, product_id=None, price="free"),
        make_record(record_no=3, transaction_date="2/30/2024 9:07"),
        duplicate_record,
        duplicate_record,
    ]
    parsed_df = parse_records(create_df(spark, RAW_RECORDS, records))
    error_columns = ("field_name", "raw_value", "reason", "faulty_fields")
    assert [sale.record_no for sale in filter_valid_sales(parsed_df).collect()] == [1]
    assert index_by_key(get_parse_errors(parsed_df), "record_no", *error_columns) == {
        2: ("product_id", None, "missing", 2),
        3: ("transaction_date", "2/30/2024 9:07", "malformed", 1),
        4: ("quantity", " 3000000000 ", "overflow", 2),
    }
