"""Test scalar expressions on hand-picked and fuzzed inputs."""

import random
from datetime import date

import pyarrow as pa
import pytest

from afterbell.functions import csv_text, dates, measures
from afterbell.functions.numbers import number, whole_number
from afterbell.functions.text import (
    sql_literal,
    matching_prefix,
    trimmed,
    equals_trimmed,
)
from tests import brute_force

FUZZ_CHARACTERS = "0123456789.-+eEdDfxpT_,: \t\n\x00\x01\x1f\x7f\x85\xa0 ​　٣éN~"


@pytest.fixture(autouse=True, params=[True, False], ids=["ansi", "lenient"])
def either_mode(settings, request):
    settings("spark.sql.ansi.enabled", request.param)


def evaluate_expression(spark, expression: str, values: list) -> list:
    df = spark.createDataFrame(pa.table({"n": range(len(values)), "x": values}))
    # The shuffle makes Spark compile the expression instead of constant-folding it during planning.
    return [
        row[1]
        for row in sorted(df.repartition(2).selectExpr("n", expression).collect())
    ]


def assert_expression_results(spark, expression: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, list(cases)))) == cases
    )


def generate_fuzzed_strings(*seeds: str, count: int = 20_000) -> list[str]:
    """Return the seed strings plus `count` synthetic, deliberately corrupted copies."""
    rng, texts = random.Random(1), list(seeds)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *FUZZ_CHARACTERS])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.append(text)
    return texts


FUZZED_NUMBERS = generate_fuzzed_strings(
    *(
        "12.50",
        "   7.05",
        "-3",
        ".5",
        "5.",
        "1250E-2",
        "1e308",
        "1e999",
        "-1e999",
        "9" * 400,
    ),
    *("NaN", "inf", "Infinity", "0x1p3", "12d", "1,234.50", "-", "", "9" * 18),
)


@pytest.mark.parametrize(
    ("function", "rule"),
    [
        (number, brute_force.number),
        (whole_number, brute_force.whole_number),
        (trimmed, brute_force.trimmed),
    ],
)
def test_value_parsing_matches_reference(spark, function, rule):
    assert_expression_results(
        spark, function("x"), {text: rule(text) for text in [*FUZZED_NUMBERS, None]}
    )


def test_file_date_parsing_matches_reference(spark):
    names = generate_fuzzed_strings(
        "Pd290224.csv",
        "Pd110125.csv",
        "pd10012025.CSV",
        "PE_260325.csv",
        "PR010425.zip",
    )
    names += [
        "Pd290225.csv",
        "pd01010000.csv",
        "2024-01-01",
        "010124.csv",
        "Pd010124.csv\n",
    ]
    expected = {
        name: day and str(day)
        for name in names
        for day in [brute_force.file_date(name)]
    }
    assert_expression_results(spark, f"string({dates.parse_file_date('x')})", expected)


def test_series_match_ignores_surrounding_whitespace(spark):
    cases = {"EQ": True, "\xa0EQ\t": True, "eq": False, "EQ1": False, "E Q": False}
    assert_expression_results(spark, equals_trimmed("x", "EQ"), cases)


def test_prefix_match_is_case_insensitive(spark):
    cases = {"MCAP1.csv": "mcap", "pE_1.csv": "pe", "xpe.csv": None}
    assert_expression_results(spark, matching_prefix("x", "mcap", "pe"), cases)


def test_sql_literal_escapes_quotes_and_backslashes(spark):
    assert_expression_results(
        spark, "x = " + sql_literal("it's a\\n"), {"it's a\\n": True, "it's a\n": False}
    )


def test_parses_both_export_date_formats(spark):
    day = date(2026, 4, 16)
    invalid_dates = [
        "2026-4-16",
        "31-02-2026",
        "2026-04-16 00:00",
        "2026",
        "0000-01-01",
        "NaT",
        None,
    ]
    cases = {"2026-04-16": day, "\t16-04-2026\xa0": day, **dict.fromkeys(invalid_dates)}
    assert_expression_results(spark, dates.parse_export_date("x"), cases)


def test_month_name_parsing_is_case_insensitive(spark):
    day = date(2025, 9, 8)
    invalid_dates = [
        "8-Sep-2025",
        "08-Sept-2025",
        "31-Feb-2025",
        "08/09/2025",
        "08-Xyz-2025",
        "",
    ]
    cases = {"08-Sep-2025": day, " 08-SEP-2025 ": day, "08-sep-2025": day}
    assert_expression_results(
        spark, dates.parse_month_name_date("x"), cases | dict.fromkeys(invalid_dates)
    )


def test_builds_canonical_price_file_names(spark):
    cases = {
        "pd03042025.csv": "Pd030425.csv",
        "PD030425.CSV": "Pd030425.csv",
        "pd": "Pd",
    }
    assert_expression_results(spark, dates.canonical_price_file_name("x"), cases)


def test_formats_change_labels(spark):
    cases = {
        0.015: "+1.5 % ▲",
        -0.02: "-2.0 % ▼",
        0.01234: "+1.23 % ▲",
        0.00125: "+0.12 % ▲",
        0.00375: "+0.38 % ▲",
        0.0: "0.0 % ▼",
        0.00001: "+0.0 % ▲",
        -0.00001: "0.0 % ▼",
        1e6: "+100000000.0 % ▲",
        None: None,
    }
    assert_expression_results(spark, measures.format_change_label("x"), cases)


def test_fractional_change_is_null_for_zero_base(spark):
    assert_expression_results(
        spark, measures.fractional_change("3D", "x"), {2.0: 0.5, 0.0: None, None: None}
    )


def test_splits_csv_fields(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '5" pipe, "x",a""b': ['5" pipe', ' "x"', 'a""b'],
        '"a"b,c': ["ab", "c"],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
    }
    assert_expression_results(spark, csv_text.split_fields("x"), cases)
    assert_expression_results(
        spark, csv_text.has_unclosed_quote("x"), dict.fromkeys(cases, False)
    )


def test_detects_unclosed_quotes(spark):
    assert_expression_results(
        spark,
        csv_text.has_unclosed_quote("x"),
        dict.fromkeys(['"', 'a,"b,c', '"a""'], True),
    )


def test_headers_are_normalised(spark):
    cases = {
        '﻿" Trade Date ",Market Cap(Rs.)\xa0\r\n1,2': ["trade_date", "market_cap(rs.)"],
        "\r\na,b": [],
        "": [],
        None: [],
    }
    assert_expression_results(spark, csv_text.header_names("x"), cases)


def test_data_line_count_excludes_header_and_empty_lines(spark):
    cases = {"": 0, "h": 0, "h\r\n": 0, "h\n\r\n\na\r\n \nb": 3, "\na\n": 1}
    assert_expression_results(spark, csv_text.data_line_count("x"), cases)
