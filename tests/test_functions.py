"""Tests comparing column functions with Python's parsers on exhaustive and randomized synthetic input."""

import itertools
import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, size, when

from meterworks.errors import InvalidArgument
from meterworks.functions import amounts, csv_fields, text, times
from meterworks.operators.deliveries import split_content_lines
from meterworks.operators.providers import classify_providers
from meterworks.plans.stored_query import to_export_lines
from tests import brute_force

LINE = "line"


def evaluate(spark, lines, *columns) -> dict:
    rows = (
        spark.createDataFrame([(line,) for line in lines], "line string")
        .select(LINE, *columns)
        .collect()
    )
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def test_csv_parsing_matches_python_on_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('ab",', repeat=length)
    ]
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "a",
        "b",
        "ab",
        '"ab"',
        '",ab,',
        '",b,',
        "\\",
        " ",
        "\n",
        "\r",
        "😀",
        "\u2028",
        "$1",
    ]
    lines += ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(10_000)]
    line_col = col(LINE)
    results = evaluate(
        spark,
        lines,
        csv_fields.split_fields(line_col),
        csv_fields.field_at(line_col, 3),
        when(
            csv_fields.quotes_closed(line_col), csv_fields.field_after(line_col, "ab")
        ),
        when(
            csv_fields.quotes_closed(line_col),
            csv_fields.has_fields(line_col, ["ab", "b"]),
        ),
    )
    for raw_line, actual in results.items():
        fields = brute_force.parse_csv_fields(raw_line)
        if fields is None:
            assert actual == (None, None, None, None), raw_line
            continue
        padded = [*fields, None, None]
        next_field = padded[fields.index("ab") + 1] if "ab" in fields else None
        assert actual == (
            fields,
            padded[2],
            next_field,
            "ab" in fields and "b" in fields,
        ), raw_line


def test_very_long_lines_are_parsed_without_truncation(spark):
    many_fields = ",".join(['"a,""b"', "c"] * 100_000) + ",SERVER,last"
    many_quotes = '"' + '""' * 200_000 + '",SERVER,last'
    line_col = col(LINE)
    columns = size(csv_fields.split_fields(line_col)), csv_fields.field_after(
        line_col, "SERVER"
    )
    assert sorted(evaluate(spark, [many_fields, many_quotes], *columns).values()) == [
        (3, "last"),
        (200_002, "last"),
    ]


def test_field_after_rejects_tag_name_that_requires_quoting(spark):
    with pytest.raises(InvalidArgument):
        csv_fields.field_after(col(LINE), "a,b")


def test_malformed_json_parsing_matches_python(spark):
    valid_json = '{"a": [1.5e3, -0, true, null, {"b": "x\\n\\u00e9"}], "provider_name": "n\\u005fnova", "c": {"d": {}}}'
    rng = random.Random(0)
    tokens = [
        *"{}[]\",:\\ \t\n\f0-+.e'/",
        "NaN",
        "/**/",
        '"provider_name": 1,',
        '"_seal": [],',
        "\x00",
        "\ufeff",
        "}]}",
    ]
    lines = {
        valid_json,
        "[]",
        "null",
        '{"provider_name": "a"}]}',
        '{"provider_name": {"k": 1, "k": 2}}',
        '{"unreadable": 1}',
    }
    lines |= {
        '{"provider_name": 1e999}',
        '{"provider_name": 1' + "0" * 50 + "}",
        '{"provider_name": ""}',
        '"", {}',
    }
    for offset in range(len(valid_json) + 1):
        lines |= {
            valid_json[:offset],
            valid_json[offset:],
            valid_json[:offset] + valid_json[offset + 1 :],
        }
        lines |= {
            valid_json[:offset] + token + valid_json[offset + rng.randrange(2) :]
            for token in tokens
        }
    providers_df = classify_providers(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    for row in providers_df.collect():
        expected_error = brute_force.get_provider_error(row.line)
        expected_name = (
            None if expected_error else json.loads(row.line)["provider_name"]
        )
        assert (row.parse_error, row.provider_name) == (
            expected_error,
            expected_name,
        ), row.line


@pytest.mark.parametrize("more", [0, 100])
@pytest.mark.parametrize(
    "odd",
    [
        ["ab", "abc", "abca", "b_c", "%"],
        ["a.b", "^]-\\", "😀a"],
        ["", "\x01a"],
        [""],
        [],
    ],
)
def test_names_match_as_literal_substrings(spark, odd, more):
    rng = random.Random(0)
    names = [*odd, *(f"c{i}" for i in range(more))]
    tokens = [*names, *"abc_.%x,\x01\n😀"]
    lines = ["".join(rng.choices(tokens, k=rng.randrange(8))) for _ in range(2_000)]
    results = evaluate(
        spark,
        lines,
        text.find_contained_names(col(LINE), names),
        text.contains_any(col(LINE), names),
    )
    for line, actual in results.items():
        expected_names = sorted(name for name in names if name in line)
        assert actual == (expected_names, bool(expected_names)), line


def test_content_splits_at_lf_and_crlf_only(spark):
    expected = {
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\nb\n": ["a", "b"],
        "a\n\n": ["a", ""],
        "a\r\r\nb\r": ["a\r", "b\r"],
    }
    assert evaluate(spark, expected, split_content_lines(col(LINE))) == expected


def test_daily_file_date_is_null_for_invalid_file_names(spark):
    invalid_names = [
        "20180231.txt",
        "20183112.txt",
        "00000101.txt",
        "20240201.TXT",
        "20240201.txt\n",
        "2024021.txt",
        "20240201_txt",
    ]
    expected = dict.fromkeys(invalid_names) | {"20240229.txt": date(2024, 2, 29)}
    assert evaluate(spark, expected, times.daily_file_date(col(LINE))) == expected


def test_seconds_between_floors_positive_and_negative_intervals(spark):
    expected = {
        "2024-01-01 00:00:01.999999": 1,
        "2023-12-31 23:59:59.999999": -1,
        "2023-12-31 23:59:59": -1,
    }
    seconds_col = times.seconds_between(
        times.timestamp_literal(datetime(2024, 1, 1)), col(LINE).cast("timestamp_ntz")
    )
    assert evaluate(spark, expected, seconds_col) == expected


def test_amounts_are_truncated_toward_zero(spark):
    expected = {"12.509": "12.50", "-1.239": "-1.23", "-0.0099": "0.00", "0.5": "0.50"}
    assert (
        evaluate(
            spark,
            expected,
            amounts.round_to_scale(col(LINE).cast("decimal(28,4)"), 2).cast("string"),
        )
        == expected
    )


def test_mean_rate_preserves_precision_at_decimal_limit(spark):
    max_rate = Decimal("9999999999.99999999")
    rates_df = spark.createDataFrame(
        [(-max_rate,), (-max_rate,), (Decimal("1e-8") - max_rate,), (None,)],
        "rate decimal(18,8)",
    )
    assert (
        rates_df.agg(amounts.mean_rate(col("rate"))).first()[0]
        == Decimal("1e-8") - max_rate
    )


@pytest.mark.parametrize(
    ("steps", "nearest"),
    [([1, 2], 2), ([-1, -2], -2), ([1, 1, 2], 1), ([-1, -2, -2], -2), ([0], 0)],
)
def test_mean_rate_supports_half_up_rounding(spark, steps, nearest):
    rates_df = spark.createDataFrame(
        [(step * Decimal("1e-8"),) for step in steps], "rate decimal(18,8)"
    )
    assert rates_df.agg(amounts.mean_rate(col("rate"), half_up=True)).first()[
        0
    ] == nearest * Decimal("1e-8")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_export_formats_values_by_column_type(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    df = spark.sql("""
        SELECT NULL AS a, '' AS a, 'x,"y' AS `b.c`, DATE '2018-02-01', TIMESTAMP_NTZ '2018-02-01 03:00:00',
               TIMESTAMP '2018-02-01 03:00:00.5', CAST(0 AS DECIMAL(18,8)), CAST(-1234567.00000001 AS DECIMAL(18,8)),
               CAST(-0.5 AS DECIMAL(18,4)), 12345678901, true
        """)
    assert to_export_lines(df).first().line == (
        'None,,x,"y,20180201,2018-02-01 03:00:00,2018-02-01 03:00:00.500000,'
        "0.00000000,-1234567.00000001,-0.5000,12345678901,True"
    )
