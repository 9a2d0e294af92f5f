import datetime
import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException

from adprism.functions import arrays, dates, money, numbers, payloads, text
from adprism.functions.sql import literal
from tests.support import evaluate_expression, table


def assert_maps(spark, expression, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, list(cases), data_type),
                strict=True,
            )
        )
        == cases
    )


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's \\d ${spark.app.name} \n 🙏 %_",
        0.1,
        -1e-300,
        2**40,
        True,
        None,
        datetime.date(2026, 1, 2),
        [1, 2],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_to_number_accepts_only_decimal_strings(spark):
    valid = {" 1.50 ": 1.5, "-3": -3.0, "1.20e+03": 1200.0, ".5": 0.5, "+5.": 5.0}
    invalid = [
        "",
        "n/a",
        "NaN",
        "inf",
        "1e400",
        "1,200.00",
        "₹5",
        "1d",
        "2f",
        "0x1p3",
        "१२",
        "1\n",
        "1 2",
        "e",
        None,
    ]
    assert_maps(spark, numbers.to_number("x"), {**valid, **dict.fromkeys(invalid)})


def test_digits_to_integer_parses_unicode_digits(spark):
    assert_maps(
        spark,
        numbers.digits_to_integer("x"),
        {"007": 7, "१२": 12, "𝟐3": 23, "": None, "9" * 19: None},
    )


def test_round_ratio_rounds_half_to_even(spark):
    ratios = [
        (numerator, denominator)
        for numerator in range(-12, 13)
        for denominator in (-4, -3, 2, 8)
    ] + [(10**17 + 1, 2 * 10**17)]
    expected = {**{pair: round(Fraction(*pair)) for pair in ratios}, (1, 0): None}
    assert_maps(spark, numbers.round_ratio("x[0]", "x[1]"), expected, "array<bigint>")


@pytest.mark.parametrize("gap", [0.2, 0.9])
def test_max_below_margin_is_bit_exact(spark, gap):
    rng = random.Random(1)
    values = [0.0, 0.01, -0.008, 5e-10] + [
        rng.uniform(-1, 1) * 10 ** rng.randint(-6, 6) for _ in range(300)
    ]

    def meets_margin(a, b):
        return abs(a - b) >= gap * max(abs(a), abs(b), 1e-9)

    bounds = evaluate_expression(
        spark, numbers.max_below_margin("x", gap, 1e-9), values, "double"
    )
    for value, bound in zip(values, bounds, strict=True):
        assert bound < value
        assert meets_margin(value, bound)
        assert not meets_margin(value, math.nextafter(bound, math.inf))


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0.1] * 10_000, 1000.0),
        ([1e300, 1e300], 2e300),
        ([1e-9, None], 1e-9),
        ([None], 0.0),
    ],
)
def test_sum_money_is_exact(spark, amounts, expected):
    df = table(spark, "x double", [[amount] for amount in amounts])
    assert df.selectExpr(money.sum_money("x")).first()[0] == expected


def test_text_functions_handle_all_unicode_whitespace(spark):
    texts = [
        f"{text.WHITESPACE_CHARACTERS}a  b{text.WHITESPACE_CHARACTERS}",
        "​x",
        "\x1c　",
        "",
    ]
    assert_maps(spark, text.strip("x"), {value: value.strip() for value in texts})
    assert_maps(
        spark,
        text.has_text("x"),
        {**{value: bool(value.strip()) for value in texts}, None: False},
    )
    whitespace = text.WHITESPACE_CHARACTERS
    assert_maps(
        spark,
        text.count_characters("x", text.WHITESPACE_CLASS),
        {whitespace + "​a": len(whitespace)},
    )


def test_keyword_search_matches_case_insensitive_regex(spark):
    pattern = r"vip|don.t miss|[a|b]{3}|\d+\s*(log|people)|x\|y"
    texts = [
        "VİP",
        "vıp",
        "DON'T MIſS",
        "don\nt miss",
        "don\rt miss",
        "a|b",
        "५ Log",
        "people",
        "x|y",
        "y",
    ]
    expected = {
        value: re.search(pattern, value, re.IGNORECASE) is not None for value in texts
    }
    assert_maps(spark, text.matches(text.fold_case("x"), pattern), expected)


def test_character_ngrams_stay_within_padded_words(spark):
    texts = ["A bc \n Déf🙏🙏g", "🙏", "पूजा " + "x" * 3000, " ", ""]
    for value, actual in zip(
        texts,
        evaluate_expression(spark, text.character_ngrams("x"), texts),
        strict=True,
    ):
        padded = [f" {word} " for word in value.lower().split()]
        expected = [
            word[start : start + size]
            for word in padded
            for size in (3, 4, 5)
            for start in range(len(word) - size + 1)
        ]
        assert sorted(actual) == sorted(expected)


def test_parse_date_prefix_is_strict_and_does_not_convert_time_zone(spark):
    invalid = dict.fromkeys(
        ["2026-02-30", "2026-1-5", "0000-01-01", " 2026-01-01", "pending", "", None]
    )
    assert_maps(
        spark,
        dates.parse_date_prefix("x"),
        {"2026-01-01T01:00:00+0530": datetime.date(2026, 1, 1), **invalid},
    )


def test_parse_object_requires_well_formed_json_object(spark):
    # Synthetic payloads, most of them intentionally malformed.
    valid = ["{}", ' {"a": 1} ', '{"a": "x", "b": "not an array"}']
    invalid = [
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        "null",
        '"a"',
        "",
        None,
    ]
    invalid += ['{"a": 1},"x":1', '{"a": 1},{}', '{"a": 1},{"_seal":"0"}]', '{"a": 1}]']
    parsed = payloads.parse_object("x", "a string, b array<string>")
    assert_maps(
        spark,
        f"{parsed} IS NOT NULL",
        {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)},
    )
    assert_maps(spark, f"{parsed}.a", {valid[-1]: "x"})


def test_parse_array_requires_well_formed_array_and_distinguishes_strings_from_objects(
    spark,
):
    # Synthetic arrays, some intentionally malformed.
    object_flags = {
        "[]": [],
        r'[{"a": "{"}, "{}", "\u007b}", " {}", 5, [{}]]': [True, *[False] * 5],
        "[null]": [None],
    }
    invalid = [
        '[{}],"x":1',
        "[{}],[]",
        '[{}],["0"]]',
        "[{}",
        "{}",
        '"[]"',
        "null",
        "",
        None,
    ]
    assert_maps(
        spark,
        f"{payloads.parse_array('x')}.is_object",
        object_flags | dict.fromkeys(invalid),
    )


def test_to_bigint_raises_on_overflow(spark):
    expression = numbers.to_bigint("CAST(x AS decimal(38, 0))")
    assert_maps(spark, expression, {str(2**63 - 1): 2**63 - 1, None: None})
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        evaluate_expression(spark, expression, [str(2**63)])


def test_array_median_mode_and_argmax(spark):
    assert_maps(
        spark,
        arrays.array_median("x"),
        {(): None, (3.0,): 3.0, (9.0, 1.0, 2.0, 4.0): 3.0},
        "array<double>",
    )
    modes = {(): None, ("b", "a"): "a", tuple("cbcab"): "b", tuple("acbcc"): "c"}
    assert_maps(spark, arrays.array_mode("x"), modes, "array<string>")
    assert_maps(
        spark,
        arrays.array_argmax("x"),
        {(0.1, 0.3, 0.1 + 0.2): 1, None: None},
        "array<double>",
    )
