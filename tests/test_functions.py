"""Test column expressions against Python arithmetic and manually computed results.

The malformed numbers, dates, JSON and HTML are synthetic.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from moodtape.functions import bands, dates, html, json, numbers, prices
from moodtape.functions.formatting import format_display_number, plain_decimal
from moodtape.functions.lookup import lookup
from moodtape.functions.rounding import round_exact, round_scaled
from tests.landing import at, day

finite_double_lists = st.lists(
    st.floats(allow_nan=False, allow_infinity=False), min_size=100, max_size=200
)
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate_column_function(spark, column_fn, values) -> list:
    df = spark.createDataFrame(pa.table({"x": list(values)}))
    return df.select(column_fn(col("x"))).toArrow().column(0).to_pylist()


def assert_function_outputs(spark, column_fn, cases: dict) -> None:
    assert dict(zip(cases, evaluate_column_function(spark, column_fn, cases))) == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid_cases = {
        "1": 1.0,
        " -2.50\t\r\n": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E-3": 0.001,
        "0": 0.0,
    }
    invalid_inputs = [
        "",
        "-",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,000",
        "1 2",
        "٣",
        "\v1",
    ]
    invalid_inputs.append(None)
    assert_function_outputs(
        spark, numbers.parse_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_whole_number(spark):
    valid_cases = {
        "68.0": 68,
        "1e2": 100,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    assert_function_outputs(
        spark,
        numbers.parse_whole_number,
        valid_cases | dict.fromkeys(["41.5", "2147483648", "1e999"]),
    )


def test_require_number_raises_on_non_numeric_text(spark):
    assert_function_outputs(spark, numbers.require_number, {"1.5": 1.5, None: None})
    with pytest.raises(SparkRuntimeException, match="not a number: n/a"):
        spark.range(1).select(numbers.require_number(lit("n/a"))).collect()


def test_parses_numeric_prefixes(spark):
    float_cases = {
        "12.5 est": 12.5,
        "1e3x": 1000.0,
        "1e": 1.0,
        "-.5%": -0.5,
        "0": 0.0,
        "x1": None,
    }
    assert_function_outputs(spark, numbers.leading_number, float_cases)
    integer_cases = {"44.9": 44, "12abc": 12, "+007": 7, "0": 0}
    integer_cases |= dict.fromkeys([".5", "99999999999", ""])
    assert_function_outputs(spark, numbers.leading_integer, integer_cases)


def test_localized_numbers(spark):
    assert_function_outputs(
        spark, numbers.parse_localized_number, {" 1,417.00 ": 1417.0, ",": None}
    )
    assert_function_outputs(
        spark,
        numbers.first_number_text,
        {"up -193,025.29/1g": "193,025.29", "none": ""},
    )


def test_round_scaled_and_round_exact_differ_near_ties(spark):
    assert_function_outputs(
        spark,
        lambda x: round_scaled(x, 2),
        {2.675: 2.68, 2.665: 2.66, 1.015: 1.01, 0.125: 0.12},
    )
    assert_function_outputs(
        spark,
        lambda x: round_exact(x, 2),
        {2.675: 2.67, 2.665: 2.67, 1.015: 1.01, 0.125: 0.12},
    )


@pytest.mark.parametrize("decimals", [0, 2, 4])
def test_rounding_matches_python_and_numpy_on_ties(spark, decimals):
    rng = random.Random(decimals)
    prefixes = [
        *range(-5_000, 5_000),
        *(rng.getrandbits(rng.randint(20, 56)) for _ in range(5_000)),
    ]
    ties = [float(f"{prefix}5e-{decimals + 1}") for prefix in prefixes]
    exact = evaluate_column_function(spark, lambda x: round_exact(x, decimals), ties)
    scaled = evaluate_column_function(spark, lambda x: round_scaled(x, decimals), ties)
    assert exact == [round(tie, decimals) for tie in ties]
    assert scaled == np.round(ties, decimals).tolist()


@few_examples
@given(values=finite_double_lists)
def test_round_exact_matches_python_at_any_magnitude(spark, values):
    assert evaluate_column_function(spark, lambda x: round_exact(x, 4), values) == [
        round(x, 4) for x in values
    ]


@pytest.mark.parametrize("rounding", [round_exact, round_scaled])
def test_rounding_normalizes_negative_zero(spark, rounding):
    assert (
        str(evaluate_column_function(spark, lambda x: rounding(x, 2), [-0.001, None]))
        == "[0.0, None]"
    )


@few_examples
@given(values=finite_double_lists)
def test_plain_decimal_round_trips_exactly(spark, values):
    formatted = evaluate_column_function(spark, plain_decimal, values)
    assert [float(text) for text in formatted] == values
    assert set("".join(formatted)) <= set("-.0123456789")


def test_plain_decimal_formatting(spark):
    cases = {
        1.6828e8: "168280000.0",
        1e7: "10000000.0",
        -1e-5: "-0.00001",
        2.5: "2.5",
        None: None,
    }
    assert_function_outputs(spark, plain_decimal, cases | {12345678.9: "12345678.9"})


@pytest.mark.parametrize("decimals", [0, 2, 4])
def test_format_display_number_rounds_decimal_repr_half_up(spark, decimals):
    rng = random.Random(decimals)
    values = [
        float(f"{rng.randint(-9999, 9999)}5e{rng.randint(-9, 9)}") for _ in range(3_000)
    ]

    def format_expected(value: float) -> str:
        rounded = Decimal(repr(value)).quantize(Decimal(10) ** -decimals, ROUND_HALF_UP)
        return f"${rounded + 0:,f}%"

    formatted = evaluate_column_function(
        spark, lambda x: format_display_number(x, decimals, "$", "%"), values
    )
    assert formatted == [format_expected(value) for value in values]


def test_format_display_number_uses_shortest_repr_for_large_values(spark):
    values = [2e23, -1e23, 2.0**53, 2.0**63, 8.41e21, 1.7976931348623157e308]
    cases = {value: f"{int(Decimal(repr(value))):,}.00" for value in values}
    assert_function_outputs(spark, lambda x: format_display_number(x, 2), cases)
    assert_function_outputs(
        spark,
        lambda x: format_display_number(x, 0),
        {2e23: "200,000,000,000,000,000,000,000"},
    )


def test_parse_date(spark):
    leap_day = dt.date(2024, 2, 29)
    valid_cases = dict.fromkeys(
        ["2024-02-29", " 2024-02-29 23:59:59\r", "2024-02-29T00:00:00"], leap_day
    )
    invalid_inputs = [
        "2025-02-29",
        "2024-2-29",
        "2024",
        "2024-02-29T1",
        "2024-02-29Z",
        "0000-01-01",
        "",
        None,
    ]
    assert_function_outputs(
        spark, dates.parse_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_dotted_date(spark):
    valid_cases = dict.fromkeys(["2024.01.05", " 2024.1.5\n"], day(5))
    invalid_inputs = ["2024.2.30", "24.1.5", "2024-01-05"]
    assert_function_outputs(
        spark, dates.parse_dotted_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_epoch_day_accepts_only_years_1970_to_9999(spark):
    cases = {
        "0": dt.date(1970, 1, 1),
        "86399999.9": dt.date(1970, 1, 1),
        "1.7605728E12": dt.date(2025, 10, 16),
        "253402300799999": dt.date(9999, 12, 31),
        "253402300800000": None,
        "-1": None,
    }
    assert_function_outputs(
        spark, lambda x: dates.parse_epoch_day(x, dates.MILLIS_PER_DAY), cases
    )


def test_date_conversions_use_utc(spark):
    before_1970 = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, dt.UTC)
    cases = {at(1, 0): day(1), at(1, 23.999): day(1), before_1970: before_1970.date()}
    assert_function_outputs(spark, dates.utc_day, cases)
    assert_function_outputs(
        spark, dates.midnight_epoch_ms, {dt.date(2025, 10, 16): 1_760_572_800_000}
    )


@pytest.mark.parametrize(("hour", "dates_inside"), [(12, 30), (0, 31)])
def test_trailing_window_includes_extra_date_at_midnight(spark, hour, dates_inside):
    now = lit(at(50, hour))
    in_window = evaluate_column_function(
        spark, lambda x: dates.in_trailing_days(x, now, 30), map(day, range(60))
    )
    assert sum(in_window) == dates_inside


def test_date_range_is_null_when_start_is_after_end(spark):
    cases = {day(1): [day(1), day(2)], day(2): [day(2)], day(3): None}
    assert_function_outputs(spark, lambda x: dates.date_range(x, lit(day(2))), cases)


def test_format_date(spark):
    assert_function_outputs(spark, dates.format_date, {day(5): "2024-01-05"})
    assert_function_outputs(
        spark, lambda x: dates.format_date(x, ""), {day(5): "20240105"}
    )


def test_premiums(spark):
    def make_premium_fn(local_price: float, unit_factor: float):
        quote, rate = lit(local_price), lit(1417.0)
        return lambda x: round_exact(
            prices.premium_percent(quote, x, rate, unit_factor), 2
        )

    assert_function_outputs(
        spark, make_premium_fn(168_280_000.0, 1.0), {111_166.01: 6.83, 0.0: None}
    )
    assert_function_outputs(
        spark,
        make_premium_fn(193_025.29, prices.GRAMS_PER_OUNCE),
        {4260.7998046875: -0.56},
    )


def test_bands_truncate_fractions_and_accept_out_of_range_scores(spark):
    scores_by_label = {
        "Extreme Fear": [-1e300, 0.0, 24.9],
        "Fear": [25.0, 44.9],
        "Neutral": [45.0, 55.9],
        "Greed": [56.0, 75.9],
        "Extreme Greed": [76.0, 101.0],
        None: [None],
    }
    assert_function_outputs(
        spark,
        bands.band_label,
        {score: label for label in scores_by_label for score in scores_by_label[label]},
    )
    assert_function_outputs(
        spark,
        bands.band_color,
        {24: "#dc2626", 50: "#ca8a04", 76: "#15803d", None: None},
    )
    assert_function_outputs(
        spark, lambda x: bands.band_label(x, korean=True), {50: "중립"}
    )
    assert_function_outputs(
        spark, bands.whole_score, {44.9: 44.0, -3.9: -3.0, 1e300: 1e300}
    )


def test_lookup(spark):
    assert_function_outputs(
        spark, lambda x: lookup(x, {"a": 1}), {"a": 1, "A": None, None: None}
    )
    assert_function_outputs(
        spark, lambda x: lookup(x, {"a": 1}, default=0), {"a": 1, "A": 0, None: 0}
    )


def test_is_valid_json_requires_exactly_one_complete_value(spark):
    valid_inputs = ['{"a": 1}', " [1]\n", "null", "7"]
    invalid_inputs = [
        '{"a": 1',
        '{"a": 1} x',
        "[1]]",
        "1,2",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        "[01]",
        "",
        None,
    ]
    invalid_inputs += ['{"price":1},"end of document"]<html>', "1,0]", "1,null]"]
    cases = dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False)
    assert_function_outputs(
        spark, lambda x: json.is_valid_json(json.parse_document(x)), cases
    )


def test_first_element_matches_exact_class_name(spark):
    cases = {
        '<p class="quote">1</p><p class="quote">2</p>': "1",
        "<P id=a CLASS = 'big\tquote up'>\n1</P >": "\n1",
        "<p class=quote>1</p>": "1",
        '<p title="a > b" class="quote">1</p>': "1",
        '<p class="quote-old">1</p><p class="Quote">2</p><pre class="quote">3</pre>': "",
        """<p data-class="quote">1</p><p title=' class="quote"'>2</p>""": "",
    }
    assert_function_outputs(spark, lambda x: html.first_element(x, "p", "quote"), cases)


def test_labelled_cell_searches_only_row_of_first_matching_header(spark):
    cases = {
        "<tr><td>0</td><th>the rate</th>\n<TD class=a>1</td><td>2</td></tr>": "1",
        "<tr><th><b>ra</b>te</th><th>other</th><td>1</td></tr>": "1",
        '<thead><tr><th title="rate">x</th><td>0</td></tr><tr><th>rate</th><td>1</td></tr>': "1",
        "<tr><th>rate</th></tr><tr><th>rate</th><td>2</td></tr>": "",
        "<tr><th>x</th><td>rate</td><td>2</td></tr>": "",
        f"<tr><th>{'<i>long</i> ' * 20_000}rate</th><td>1</td></tr>": "1",
    }
    assert_function_outputs(spark, lambda x: html.labelled_cell(x, "rate"), cases)


def test_element_text_strips_tags_and_attributes(spark):
    cases = {
        '\n<em title="3 > 2"><span class="no1">1</span>,5</em> ': "1,5",
        "1 < 2": "1 < 2",
    }
    assert_function_outputs(spark, html.element_text, cases)
