"""Test column expressions against pure-Python references. Inputs are synthetic, and most are deliberately malformed."""

import itertools
import math
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallydock.functions.csv_text import (
    field_value,
    header_line,
    split_csv_line,
    text_lines,
)
from tallydock.functions.parsing import (
    flag_from_text,
    readable_number,
    strict_flag,
    whole_number,
)
from tallydock.functions.periods import month_start
from tallydock.functions.ratios import exact_ratio, rate
from tallydock.operators.columns import parse_columns
from tests import odd_rows


def evaluate_on_texts(spark, texts, column_fn) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def generate_mutations(texts, alphabet):
    """Return every single-character insertion, substitution and deletion of each input string."""
    return {
        text[:i] + char + text[i + skip :]
        for text in texts
        for i in range(len(text) + 1)
        for char in ["", *alphabet]
        for skip in (0, 1)
    }


def round_half_away_from_zero(value: Fraction) -> Decimal:
    return Decimal(
        math.floor(abs(value) * 10000 + Fraction(1, 2)) * (1 if value > 0 else -1)
    ).scaleb(-4)


def parse_reference_date(text):
    match = re.fullmatch(r"(\d\d?)-(\d\d?)-([1-9]\d{3})", text or "", re.ASCII)
    try:
        return match and date(*map(int, reversed(match.groups())))
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_parsing_requires_exact_format(spark, with_settings, ansi):
    texts = generate_mutations(
        ["29-02-2024", "5-3-1999", "31-12-2034"], "019 -+/T\u0663"
    ) | {*odd_rows.EDGE_CASE_DATES}
    with with_settings({"spark.sql.ansi.enabled": ansi}):
        parsed_df = parse_columns(
            spark.createDataFrame([(text,) for text in texts], "text string"),
            dates=["text"],
        )
        assert dict(parsed_df.collect()) == {
            text: parse_reference_date(text) for text in texts
        }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_requires_exact_format(spark, with_settings, ansi):
    texts = generate_mutations(
        ["12", "-0", "123456789", "-123456789.1234", " 1.5 "], "07 +-.,eDL\t\n\0\uff15"
    )
    number_pattern = re.compile(r"[+-]?\d{1,9}(\.\d{1,4})?", re.ASCII)
    expected = {
        text: Decimal(text) if number_pattern.fullmatch(text.strip(" ")) else None
        for text in texts
    }
    with with_settings({"spark.sql.ansi.enabled": ansi}):
        assert evaluate_on_texts(spark, texts, readable_number) == expected


def test_id_parsing_strips_only_spaces_and_leading_zeros(spark):
    expected = {
        " 007 ": 7,
        "9" * 18: 10**18 - 1,
        "0" * 19: None,
        "+7": None,
        "7.0": None,
        "\t7": None,
        "": None,
    }
    assert evaluate_on_texts(spark, expected, whole_number) == expected


def test_reported_flags_are_case_insensitive_and_strict_flags_require_exact_match(
    spark,
):
    expected_reported = {
        "tRuE": True,
        "Y": True,
        "1": True,
        "No": False,
        "f": False,
        " y": None,
        "1.0": None,
        None: None,
    }
    assert (
        evaluate_on_texts(spark, expected_reported, flag_from_text) == expected_reported
    )
    expected_strict = {
        "t": True,
        "T": False,
        "true": False,
        "1": False,
        "t ": False,
        None: False,
    }
    assert evaluate_on_texts(spark, expected_strict, strict_flag) == expected_strict


def test_rates_round_half_away_from_zero(spark):
    counts = [
        (hits, total) for total in (3, 7, 32, 160, 800) for hits in range(total + 1)
    ] + [(10**13 // 3, 10**13)]
    df = spark.createDataFrame([*counts, (0, 0)], "hits long, total long").withColumn(
        "rate", rate("hits", "total")
    )
    for hits, total, result in df.collect():
        assert result == (
            round_half_away_from_zero(Fraction(hits, total)) if total else None
        )


def test_decimal_ratios_are_exact_for_any_sign_and_null_on_overflow(spark):
    magnitudes = [
        "0",
        "0.0001",
        "57",
        "800",
        "19999999999",
        "20000",
        "1999999.9998",
        "2",
        "123456789012345678901234.5678",
    ]
    values = [sign * Decimal(magnitude) for magnitude in magnitudes for sign in (1, -1)]
    df = spark.createDataFrame(
        list(itertools.product(values, values)), "a decimal(28,4), b decimal(28,4)"
    )
    for a, b, result in df.withColumn("ratio", exact_ratio("a", "b")).collect():
        expected = round_half_away_from_zero(Fraction(a) / Fraction(b)) if b else None
        assert result == (expected if b and abs(expected) < 10**6 else None), (a, b)


def parse_reference_csv_fields(text):
    """Parse a CSV line by joining comma-separated tokens until their quotes balance. Return None if malformed."""
    fields = []
    for token in text.split(","):
        if fields and fields[-1].count('"') % 2:
            fields[-1] += "," + token
        else:
            fields.append(token)
    values = [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]
    is_valid = all(
        '"' not in f or f == '"' + v.replace('"', '""') + '"'
        for f, v in zip(fields, values)
    )
    return [value or None for value in values] if is_valid else None


def test_every_short_csv_line_is_split_or_rejected_correctly(spark):
    texts = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a",', repeat=length)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string").withColumn(
        "fields", split_csv_line("text")
    )
    values = F.slice(
        F.array(*(field_value("fields", str(i)) for i in range(1, 9))),
        1,
        F.array_size("fields"),
    )
    assert dict(df.select("text", values).collect()) == {
        text: parse_reference_csv_fields(text) for text in texts
    }


def test_very_long_csv_lines_are_split_without_truncation(spark):
    long_field = '"' + 'a"",' * 100_000 + '",b'
    many_fields = ",".join(['"a"'] * 100_000)
    field_counts = evaluate_on_texts(
        spark,
        [long_field, many_fields],
        lambda column: F.array_size(split_csv_line(column)),
    )
    assert field_counts == {long_field: 2, many_fields: 100_000}


def test_line_endings_empty_lines_and_leading_bom_are_skipped(spark):
    text = "\ufeff\r\n\nID,\u212aey\r\n\r\n \n1,\ufeff2"
    assert evaluate_on_texts(spark, [text], text_lines) == {
        text: ["ID,\u212aey", " ", "1,\ufeff2"]
    }
    assert evaluate_on_texts(spark, [text, "\n", None], header_line) == {
        text: "id,\u212aey",
        "\n": "",
        None: "",
    }


def test_month_start_offsets_cross_year_boundaries():
    assert [month_start(date(2025, 12, 15), offset) for offset in (0, 1, -23)] == [
        date(2025, 12, 1),
        date(2026, 1, 1),
        date(2024, 1, 1),
    ]
