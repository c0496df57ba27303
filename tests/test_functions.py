"""Tests for column functions. The malformed numbers, times and JSON are synthetic."""

import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiermill.functions.custom import apply_pandas_udf, apply_udf, assert_column_equals
from tiermill.functions.documents import (
    get_json_field,
    get_json_value_by_key,
    parse_json_object,
)
from tiermill.functions.numbers import (
    bucketize,
    money_sum,
    percent,
    round_half_up,
    rounded_mean,
    unit_price,
)
from tiermill.functions.parsing import (
    parse_decimal_comma,
    parse_minute_of_day,
    parse_as,
)
from tiermill.functions.predicates import in_range, is_false_or_null
from tiermill.functions.text import split_distinct, split_literal
from tiermill.functions.times import (
    try_make_date,
    month_label,
    seconds_between,
    epoch_to_utc_date,
    epoch_to_utc_hour,
)


@pytest.fixture
def check(spark):
    """Assert that an expression of the column ``x`` maps each key of a dict to its value."""

    def assert_maps(expression, input_type, expected):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"x {input_type}"
        )
        actual = [row[0] for row in input_df.select(expression).collect()]
        assert dict(zip(expected, actual)) == expected

    return assert_maps


def round_half_away_from_zero(value: Fraction, decimals: int) -> float:
    units = math.floor(abs(value) * 10**decimals + Fraction(1, 2))
    return math.copysign(units, value) / 10**decimals


def test_round_half_up_ignores_float_representation_error(check):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        0.125: 0.13,
        1.00499999: 1.0,
        None: None,
    }
    check(round_half_up("x", 2), "double", cases)
    check(
        round_half_up("x", 2).cast("string"),
        "double",
        {-0.001: "0.0", 1e300: "1.0E300"},
    )


def test_round_half_up_matches_decimal_arithmetic(spark):
    hundredths = F.col("id")
    actual = round_half_up(hundredths / 100 * 1.60934, 2)
    expected = F.round(hundredths.cast("decimal(12,0)") * F.expr("0.0160934"), 2).cast(
        "double"
    )
    assert spark.range(-500_000, 500_000).where(actual != expected).isEmpty()


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**5), 10**5), st.integers(1, 10**5)), min_size=200
    )
)
def test_unit_price_is_exact_at_and_near_rounding_ties(spark, pairs):
    cents = [
        ((2 * k + 1) * q + offset, 200 * q) for k, q in pairs for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(
        [(a / 100, q / 100) for a, q in cents], "a double, q double"
    )
    actual = [row[0] for row in df.select(unit_price("a", "q", 2)).collect()]
    assert actual == [round_half_away_from_zero(Fraction(a, q), 2) for a, q in cents]


def test_ratios_are_null_for_invalid_divisors(check):
    check(
        unit_price(F.lit(10.0), "x"),
        "double",
        {4.0: 2.5, 0.0: None, -1.0: None, None: None},
    )
    check(percent(F.lit(1), "x"), "int", {4: 25.0, -4: -25.0, 0: None, None: None})


def test_money_is_summed_and_averaged_to_the_cent(spark):
    amounts = spark.range(100_000).select((0.1 + F.col("id") % 2 / 100).alias("x"))
    assert amounts.agg(money_sum("x"), rounded_mean("x")).first() == (10_500.0, 0.11)
    assert amounts.limit(0).agg(money_sum("x"), rounded_mean("x")).first() == (
        None,
        None,
    )


def test_bucketize_uses_first_match_and_default_label_for_null(check):
    labels = bucketize("x", {"short": 2, "medium": 8}, otherwise="long")
    check(labels, "double", {1.99: "short", 2.0: "medium", 8.0: "long", None: "long"})


@pytest.mark.parametrize(
    ("closed", "inside"),
    [("both", {1, 2, 3}), ("left", {1, 2}), ("right", {2, 3}), ("neither", {2})],
)
def test_in_range_includes_closed_bounds(check, closed, inside):
    check(
        in_range("x", 1, 3, closed),
        "int",
        {None: None} | {n: n in inside for n in range(5)},
    )


def test_is_false_or_null_matches_false_and_null_predicates(check):
    check(is_false_or_null(F.col("x") > 0), "int", {1: False, 0: True, None: True})


def test_timestamp_ntz_functions_ignore_daylight_saving(check):
    start = F.lit("2024-03-10 01:30:00").cast("timestamp_ntz")
    end = F.col("x").cast("timestamp_ntz")
    durations = {"2024-03-10 02:30:00": 3600, "2024-03-10 03:30:00": 7200, None: None}
    check(seconds_between(start, end), "string", durations)
    check(month_label(end), "string", {"2024-01-31 23:59:59": "2024-01", None: None})


def test_epoch_seconds_are_converted_in_utc(check):
    check(
        epoch_to_utc_date("x"),
        "bigint",
        {0: date(1970, 1, 1), -1: date(1969, 12, 31), 2**62: None},
    )
    check(epoch_to_utc_hour("x"), "bigint", {0: 0, 3599: 0, 3600: 1, -1: 23})


def test_try_make_date_returns_null_for_invalid_dates(check):
    invalid_dates = [(2023, 2, 29), (2023, 13, 1), (2023, 1, 0)]
    invalid_dates += [(0, 1, 1), (10_000, 1, 1), (None, 1, 1)]
    cases = {
        (2024, 2, 29): date(2024, 2, 29),
        (1, 1, 1): date.min,
        **dict.fromkeys(invalid_dates),
    }
    check(try_make_date("x.y", "x.m", "x.d"), "struct<y int, m int, d int>", cases)


def test_number_and_date_parsing_is_strict(check):
    invalid_numbers = dict.fromkeys(
        ["", " 1", "1\n", "1e3", "1,5", "1.", "NaN", "1d", "١", None]
    )
    check(
        parse_as("x", "double"),
        "string",
        {"+1.50": 1.5, "-007": -7.0, **invalid_numbers},
    )
    check(
        parse_as("x", "int"),
        "string",
        {"+3": 3, "3.0": None, "2147483648": None, **invalid_numbers},
    )
    invalid_dates = dict.fromkeys(
        ["2023-02-30", "2023-2-3", "2023", "0000-01-01", "2023-02-03T00"]
    )
    check(
        parse_as("x", "date"),
        "string",
        {"2023-02-03": date(2023, 2, 3), **invalid_dates},
    )
    check(
        parse_decimal_comma("x"),
        "string",
        {" -2,5 ": -2.5, "3.25": 3.25, "-": None, "1,2,3": None},
    )


def test_parse_minute_of_day(check):
    invalid_times = dict.fromkeys(
        ["24:00", "12:75", "7:05", "75", "00705", "midi", "", None]
    )
    check(
        parse_minute_of_day("x"),
        "string",
        {"07:05": 425, "705": 425, "5": 5, "0": 0, **invalid_times},
    )


def test_split_treats_separator_as_literal(check):
    check(
        split_literal("x"),
        "string",
        {"a  b ": ["a", "", "b", ""], "": [""], "a\tb": ["a\tb"]},
    )
    check(
        split_distinct("x", "|"), "string", {"b||a|b|": ["b", "a"], "": [], None: None}
    )


def test_parse_json_object_accepts_only_well_formed_objects(check):
    invalid = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1}]',
        '{"a": 1} x',
        '{"a": 1},{"a": 1}',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": 1, "b": NaN}',
        '{"a": 1, "b": tru}',
        '{"a": 1,}',
        '[{"a": 1}]',
        "",
        None,
    ]
    invalid += [
        '{"a": 1}],"x":[1',
        '{"a": 1}],"closed":true} junk',
        '{"a": 1},{}]} junk',
    ]
    valid = {
        ' {"a" : 1}\n': 1,
        '{"b": [{}], "a": 2}': 2,
        '{"a": 0, "a": 3}': 3,
        '{"A": 1}': None,
    }
    check(
        parse_json_object("x", "struct<a int>")["a"],
        "string",
        {**valid, **dict.fromkeys(invalid)},
    )


def test_json_type_mismatch_nulls_only_the_affected_value(check):
    numbers = parse_json_object("x", "struct<items array<struct<n int>>>")["items"]["n"]
    check(
        numbers, "string", {'{"items": [{"n": "n/a"}, 5, {"n": 2}]}': [None, None, 2]}
    )
    check(
        numbers,
        "string",
        {'{"t": 1, "t": 1, "items": [{"n": "n/a"}, {"n": 2}]}': [None, 2]},
    )


def test_json_values_are_extracted_from_objects_and_arrays(check):
    cases = {
        '{"k": 1}': 1,
        '[{"other": 0}, 7, {"k": 2}, {"k": 3}]': 2,
        '[{"k": null}, {"k": 3}]': None,
        '{"k": "n/a"}': None,
        '{"k": "4"}': 4,
        '"k"': None,
    }
    check(get_json_value_by_key("x", "k", "int"), "string", cases)
    duplicate_keys = {
        '{"k": 1, "k": 1}': 1,
        '[5, {"j": 1, "j": 2}, {"k": 3}]': 3,
        '{"j":1,"j":1}': None,
    }
    check(get_json_value_by_key("x", "k", "int"), "string", duplicate_keys)
    check(
        get_json_field("x", "$.a[1].b", "int"),
        "string",
        {'{"a": [0, {"b": 4}]}': 4, "{": None},
    )


def test_udfs_are_not_called_on_nulls(check):
    lengths = {"ab": 2, None: None, "": 0}
    check(apply_udf("x", len, "int"), "string", lengths)
    check(
        apply_pandas_udf("x", lambda series: series.map(len), "int"), "string", lengths
    )


def test_assert_column_equals_raises_on_mismatch(check):
    with pytest.raises(Exception, match="mine gave a instead of A"):
        check(
            assert_column_equals(F.lower("x"), F.upper("x"), "mine"),
            "string",
            {"a": "A"},
        )
