"""Tests comparing the column expressions with pure Python reference results."""

import math
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from skyweave.functions import aggregates, numbers, text
from skyweave.functions.draws import weighted_draw
from skyweave.model import DEFAULT_MISSING_TOKENS
from tests.builders import make_df, settings
from tests.comparing import as_tuples

# Synthetic numeric strings, many of them deliberately malformed.
NUMERIC_STRINGS = [
    *(
        "12",
        "-1",
        "+12",
        "0012",
        "12.0",
        "12.",
        "1e3",
        "1E-3",
        ".5",
        "12.5",
        "120e-1",
        "-0",
        "0e999999999",
        "0.0e-9",
    ),
    *(
        "1d",
        "1f",
        "0x10",
        "12,5",
        "inf",
        "Infinity",
        "NaN",
        "",
        " ",
        ".",
        "e1",
        "1e",
        "--1",
        "1 2",
        "１２",
        "\x1c12",
    ),
    *(
        "\t12\n",
        "\xa012　",
        "1e400",
        "1e-400",
        "1e-999999999",
        "1e999999999",
        "1." + "0" * 50,
        "0" * 50 + "7",
    ),
    *(
        "1." + "0" * 30 + "1",
        "0." + "0" * 40 + "5e41",
        "5" + "0" * 45 + "e-45",
        "9007199254740993.0",
    ),
    *(
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "9.223372036854775807e18",
    ),
]


def evaluate(spark, column_fn, values, sql_type="string"):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values]).coalesce(1)
    return [value for (value,) in as_tuples(df.select(column_fn("value")))]


def exact_value(spelling):
    stripped = spelling.strip(text.WHITESPACE_CHARS)
    return (
        Decimal(stripped)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped, re.ASCII)
        else None
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def spellings(request, spark):
    rng = random.Random(1)
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield NUMERIC_STRINGS + [
            "".join(rng.choices("0000123459..e-+ ", k=rng.randint(1, 9)))
            for _ in range(3000)
        ]


def test_as_integer_parses_only_whole_numbers_in_int64_range(spark, spellings):
    values = map(exact_value, spellings)
    expected = [
        (
            int(v)
            if v is not None and -(2**63) <= v < 2**63 and v == v.to_integral()
            else None
        )
        for v in values
    ]
    assert dict(zip(spellings, evaluate(spark, numbers.as_integer, spellings))) == dict(
        zip(spellings, expected)
    )


def test_as_number_parses_only_finite_ascii_decimals(spark, spellings):
    expected = [
        float(v) if v is not None and math.isfinite(v) else None
        for v in map(exact_value, spellings)
    ]
    assert dict(zip(spellings, evaluate(spark, numbers.as_number, spellings))) == dict(
        zip(spellings, expected)
    )


def test_percentage_rounds_half_up(spark):
    df = make_df(
        spark,
        "part bigint, whole bigint",
        [(1, 32), (23, 4000), (5, 5), (0, 0), (10**12 - 1, 32 * 10**12)],
    )
    actual = [
        str(value)
        for (value,) in as_tuples(df.select(numbers.percentage("part", "whole")))
    ]
    assert actual == ["3.13", "0.58", "100.00", "None", "3.12"]


def test_whitespace_chars_match_unicode_white_space_property(spark):
    characters_df = spark.range(0xD800).selectExpr(
        "decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE') AS character"
    )
    whitespace_df = characters_df.filter(col("character").rlike(r"\p{IsWhite_Space}"))
    assert sorted(as_tuples(whitespace_df)) == [
        (character,) for character in text.WHITESPACE_CHARS
    ]


def test_text_is_trimmed_and_codes_are_uppercased(spark):
    values = ["\t a b\xa0", " ", "straße", "​x", None]
    assert evaluate(spark, text.as_text, values) == ["a b", "", "straße", "​x", None]
    assert evaluate(spark, text.as_code, values) == ["A B", "", "STRASSE", "​X", None]
    assert evaluate(spark, text.as_codes, values) == [
        ["A", "B"],
        [],
        ["STRASSE"],
        ["​X"],
        None,
    ]


def test_missing_to_null_requires_exact_untrimmed_match(spark):
    tokens = (*DEFAULT_MISSING_TOKENS, "it's")
    values = ["\\N", "NA", "it's", "na", " NA", "N", "\\\\N"]
    assert (
        evaluate(spark, lambda col_name: text.missing_to_null(col_name, tokens), values)
        == [None] * 3 + values[3:]
    )


def test_blank_to_null_converts_only_empty_and_all_space_strings(spark):
    assert evaluate(spark, text.blank_to_null, ["", "  ", "\t", "A "]) == [
        None,
        None,
        "\t",
        "A ",
    ]


def test_leader_breaks_ties_and_only_value_ignores_nulls(spark):
    df = make_df(
        spark,
        "name string, score int, same int",
        [("c", 5, 1), ("b", 5, None), ("a", 4, 1)],
    )
    actual = df.agg(
        aggregates.leader("name", "score"),
        *map(aggregates.only_value, ("same", "score")),
    )
    assert as_tuples(actual) == [("b", 1, None)]


def test_weighted_draw_samples_in_proportion_to_weight(spark):
    high_weight_key, low_weight_key = (
        weighted_draw(lit(weight), "id", lit(weight)) for weight in (3, 1)
    )
    assert spark.range(20_000).filter(
        high_weight_key < low_weight_key
    ).count() == pytest.approx(15_000, abs=300)
