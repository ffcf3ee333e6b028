"""Tests comparing column expressions with plain Python. Malformed values are synthetic."""

import json
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from storeline.functions import urns
from storeline.functions.documents import IS_VALID_JSON, with_parsed_json
from storeline.functions.money import decode_cents, exact_ratio, parse_money
from storeline.functions.text import NameFilter, quote_sql_literal
from storeline.functions.times import (
    bucket_start,
    parse_instant,
    parse_timestamp,
    sliding_window_ends,
    utc_date,
)
from storeline.sources.files import create_literal_df
from tests.rows import encode_cents
from tests.support import assert_rows, collect_tuples


def create_text_df(spark, values):
    return create_literal_df(spark, [(value,) for value in values], "text string")


def assert_maps(spark, column, expected: dict):
    assert_rows(
        create_text_df(spark, expected).select("text", column), expected.items()
    )


def test_parse_money(spark):
    valid = ["0", "12.5", "-3.07", "007.10", "99999999.99"]
    invalid = [
        None,
        "",
        " 1",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1.234",
        "1e2",
        "12,50",
        "NaN",
        "١٢",
    ]
    expected = {text: Decimal(text) for text in valid} | dict.fromkeys(invalid)
    assert_maps(
        spark, parse_money("text", "decimal(10,2)"), expected | {"100000000": None}
    )


def test_parse_timestamp(spark):
    noon = datetime(2025, 6, 30, 12)
    valid = {
        "2025-06-30T12:00:00Z": noon,
        "2025-06-30 12:00:00": noon,
        "2025-06-30T14:00:00+02:00": noon,
        "2025-06-30T05:00:00.25-07:00": noon.replace(microsecond=250_000),
        "1751284800": noon,
    }
    invalid = [
        None,
        "",
        "2025",
        "2025-06-30",
        "infinity",
        "0000-00-00 00:00:00",
        "2025-02-30T00:00:00Z",
        "2025-06-30T24:00:00Z",
        "2025-06-30T12:00:00.1234567Z",
        "2025-06-30T12:00:00Z\n",
        "175128480",
    ]
    assert_maps(spark, parse_timestamp("text"), valid | dict.fromkeys(invalid))


def test_cents_encoding_round_trip(spark):
    rng = random.Random(1)
    amounts = [0, 1, -1, 127, 128, -128, -129, 255, 10**12 - 1, 1 - 10**12]
    amounts += [rng.randrange(-(10**digits), 10**digits) for digits in range(1, 12)]
    expected = {
        encode_cents(amount, size): Decimal(amount) / 100
        for amount in amounts
        for size in (None, 8, 20)
    }
    invalid = [
        None,
        "",
        "not base64!",
        encode_cents(10**12),
        encode_cents(2**64 + 5),
        encode_cents(-(2**70)),
    ]
    invalid += ["n/a", "+1", "AA=", "A===", "AA A", "AAAA\n"]
    assert_maps(
        spark, decode_cents("text", "decimal(12,2)"), expected | dict.fromkeys(invalid)
    )


def test_exact_ratio_rounds_once_half_away_from_zero(spark):
    pairs = [
        ("0.05", 2),
        ("-0.05", 2),
        ("0.05", -2),
        ("49999.99", 10_000_000),
        ("1.00", 3),
    ]
    expected = [
        (
            Decimal(total),
            n,
            (Decimal(total) / n).quantize(Decimal("0.01"), ROUND_HALF_UP),
        )
        for total, n in pairs
    ]
    expected += [(Decimal(1), 0, None), (None, 3, None)]
    df = create_literal_df(
        spark, [row[:2] for row in expected], "total decimal(38,2), n bigint"
    )
    assert_rows(df.select("*", exact_ratio("total", "n", 12, 2)), expected)


def test_dates_and_buckets_are_utc_and_epoch_aligned(spark):
    df = create_text_df(spark, ["2025-06-30T23:59:59.9Z", "1969-12-31T23:59:59Z"])
    df = df.select(parse_timestamp("text").alias("at"))
    assert_rows(
        df.select(utc_date("at"), bucket_start("at", 7)),
        [
            (date(2025, 6, 30), datetime.fromtimestamp(1751327999 // 7 * 7, UTC)),
            (date(1969, 12, 31), datetime(1969, 12, 31, 23, 59, 53)),
        ],
    )


def test_sliding_window_end_is_inclusive(spark):
    df = create_text_df(spark, ["2025-06-30T12:00:00Z", "2025-06-30T12:00:00.000001Z"])
    window_ends_df = df.select(parse_timestamp("text").alias("at")).select(
        sliding_window_ends("at", 120, 60)
    )
    assert [
        [end.minute for end in ends] for (ends,) in collect_tuples(window_ends_df)
    ] == [[0, 1], [1, 2]]
    with pytest.raises(ValueError):
        sliding_window_ends("at", 90, 60)


def test_parse_instant_defaults_to_utc():
    assert parse_instant("2025-06-30 15:00") == parse_instant("2025-06-30T17:00+02:00")
    assert abs(parse_instant("now") - datetime.now(UTC)).total_seconds() < 60


def test_json_must_be_exactly_one_value(spark):
    valid = ["{}", " null ", '"text"', "[1, 2]", '{"a": 1, "a": 2}', json.dumps("é\0")]
    invalid = [
        None,
        "",
        "{} x",
        "1,2",
        "1]",
        "[1",
        '{"a": "cut',
        "{'a': 1}",
        "NaN",
        "01",
    ]
    validated_df = with_parsed_json(
        create_text_df(spark, valid + invalid), "text"
    ).selectExpr("text", IS_VALID_JSON)
    assert_rows(validated_df, [(text, text in valid) for text in valid + invalid])


def test_quote_sql_literal_round_trip(spark):
    for text in ["it's", "back\\slash\\", "${env:HOME}", "größe\n", ""]:
        assert spark.range(1).selectExpr(quote_sql_literal(text)).first()[0] == text


def test_name_filter_matches_prefix_and_deny_takes_precedence(spark):
    name_filter = NameFilter(allow=["sales", "öl"], deny=[".*draft"])
    expected = {
        "Sales EU": True,
        "ÖL": True,
        "EU sales": False,
        "sales DRAFT": False,
        None: True,
    }
    assert_maps(spark, name_filter.allows(F.col("text")), expected)
    with pytest.raises(ValueError):
        NameFilter(deny="draft")


def test_dataset_urn_is_split_on_first_comma(spark):
    parts = F.array(
        urns.dataset_platform(F.col("text")), urns.dataset_name(F.col("text"))
    )
    expected = {
        "urn:li:dataset:(urn:li:dataPlatform:s3,a,b,PROD)": ["s3", "a,b"],
        "urn:li:dataset:(urn:li:dataPlatform:s3,a,DEV)": [None, None],
        "urn:li:dataset:a.b": [None, None],
    }
    assert_maps(spark, parts, expected)
