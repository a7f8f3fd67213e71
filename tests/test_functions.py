"""Test row-level expressions on hand-picked values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starforge.functions import dates, keys, money, text, urls
from starforge.functions.ordering import unpack_struct, min_row
from starforge.plans.staging import with_unit_price
from tests.helpers import make_df, collect_tuples
from tests.odd_tables import (
    RIGHT_TO_LEFT_MARK,
    MAX_INT64,
    NO_BREAK_SPACE,
    ARABIC_DECIMAL_SEPARATOR,
    IDEOGRAPHIC_SPACE,
    YEN,
)


def assert_expression_results(
    spark, expression: str, cases: dict, data_type: str = "string"
) -> None:
    df = make_df(spark, f"x {data_type}", [(value,) for value in cases])
    assert dict(collect_tuples(df.selectExpr("x", expression))) == cases


def test_strip_removes_unicode_whitespace_but_not_direction_marks(spark):
    cases = {
        f"\t a b{NO_BREAK_SPACE}{IDEOGRAPHIC_SPACE}\n": "a b",
        f" kr{RIGHT_TO_LEFT_MARK}": f"kr{RIGHT_TO_LEFT_MARK}",
        NO_BREAK_SPACE: None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, text.strip_to_null("x"), cases)


def test_blank_values_become_null_and_others_keep_their_padding(spark):
    assert_expression_results(
        spark,
        text.null_if_blank("x"),
        {" 1": " 1", f"\t{NO_BREAK_SPACE}": None, None: None},
    )


def test_quoting_escapes_quotes_and_backslashes(spark):
    value = "it's a \\n, not a '' \\"
    assert_expression_results(spark, text.quoted(value), {"": value})


def test_remove_suffix_removes_only_one_trailing_occurrence(spark):
    cases = {
        "71.0": "71",
        "710": "710",
        "71.00": "71.00",
        "71.0.0": "71.0",
        "7.0\n": "7.0\n",
    }
    assert_expression_results(spark, text.remove_suffix("x", ".0"), cases)


def test_null_if_contains_matches_case_insensitive_substrings(spark):
    cases = {"address missing": None, "Terror Bay": None, "-": "-", "": "", None: None}
    assert_expression_results(
        spark, text.null_if_contains("x", ["MISSING", "error"]), cases
    )


def test_parses_five_price_formats_and_returns_null_otherwise(spark):
    cases = [
        ("2.450,10", "€", "comma", "2450.10"),
        ("2,450.10", "£", "point", "2450.10"),
        ("2'450.10", "CHF", "swiss", "2450.10"),
        (f"2450{ARABIC_DECIMAL_SEPARATOR}10", None, "arabic", "2450.10"),
        ("48,300", YEN, "yen", "48300"),
        ("48,300.00", YEN, "yen", "48300"),
        (f"{NO_BREAK_SPACE}-5,25\n", "€", "comma", "-5.25"),
        ("48,300", "€", None, None),
        ("980", YEN, None, None),
        ("12.5", "€", None, None),
        ("", "€", None, None),
        (None, "€", None, None),
        ("1 234,50", "€", "comma", None),
        ("1e3.00", "€", "point", None),
        ("10000000000000000.00", "€", "point", None),
    ]
    items = make_df(
        spark, "product_price string, product_currency string", [c[:2] for c in cases]
    )
    expected = [(*case[:3], case[3] and Decimal(case[3])) for case in cases]
    assert collect_tuples(with_unit_price(items)) == expected


def test_sums_are_exact_and_null_on_overflow(spark):
    quantities = make_df(spark, "q long", [(MAX_INT64,), (MAX_INT64,), (-MAX_INT64,)])
    assert collect_tuples(quantities.selectExpr(money.total_quantity("q"))) == [
        (MAX_INT64,)
    ]
    assert collect_tuples(
        quantities.filter("q > 0").selectExpr(money.total_quantity("q"))
    ) == [(None,)]
    assert collect_tuples(
        quantities.selectExpr(money.total_amount("q", "99999.99"))
    ) == [(None,)]


def test_mean_price_is_rounded_only_once(spark):
    """The mean is 0.00000786549995, which double rounding would incorrectly round up."""
    prices = spark.range(10_171).selectExpr(
        f"CAST(if(id = 0, 0.08, 0) AS {money.PRICE_TYPE}) AS p"
    )
    means = prices.selectExpr(
        *(money.mean_price(f"sum({p})", "count(p)") for p in ("p", "-p"))
    )
    assert collect_tuples(means) == [(Decimal("0.000007865"), Decimal("-0.000007865"))]


def test_extract_host_handles_malformed_urls(spark):
    cases = {
        "https://dev.shop.example/a?b=1": "dev.shop.example",
        "http://qa@Test_1.shop.example:8443/a b": "Test_1.shop.example",
        " //shop.example#top": "shop.example",
        "shop.example/a?next=http://me@other.example": "shop.example",
        "http://[::1]:80": "[::1]",
        "file://server/a.html": None,
        "http:///a": None,
        None: None,
    }
    assert_expression_results(spark, urls.extract_host("x"), cases)


def test_dates_and_formatted_timestamps_use_utc_in_any_session_time_zone(spark):
    cases = {
        -1: "1969-12-31 23:59:59",
        1_586_044_799: "2020-04-04 23:59:59",
        dates.MIN_EPOCH_SECOND: "0001-01-01 00:00:00",
        dates.MAX_EPOCH_SECOND: "9999-12-31 23:59:59",
        dates.MAX_EPOCH_SECOND + 1: None,
        -MAX_INT64: None,
    }
    timestamp = dates.from_epoch_seconds("x")
    assert_expression_results(
        spark, dates.format_utc_timestamp(timestamp), cases, "long"
    )
    date_cases = {
        seconds: formatted and date.fromisoformat(formatted[:10])
        for seconds, formatted in cases.items()
    }
    assert_expression_results(spark, dates.utc_day(timestamp), date_cases, "long")


def test_parses_only_valid_month_day_year_dates(spark):
    invalid_cases = dict.fromkeys(
        ["2020-05", "2/30/2020", "003/1/2020", "3/1/20", "", None]
    )
    cases = {
        "3/31/2020": date(2020, 3, 31),
        " 02/09/2020 ": date(2020, 2, 9),
        **invalid_cases,
    }
    assert_expression_results(spark, dates.parse_month_day_year("x"), cases)


def test_timestamp_literal_requires_time_zone():
    with pytest.raises(ValueError, match="no time zone"):
        dates.timestamp_literal(datetime(2020, 1, 1))


def test_surrogate_keys_distinguish_column_boundaries(spark):
    natural_keys = [
        ("a|b", "c"),
        ("a", "b|c"),
        ("", "x"),
        ("x", ""),
        ("a", None),
        (None, "a"),
    ]
    hashed_df = make_df(spark, "a string, b string", natural_keys).selectExpr(
        keys.surrogate_key("a", "b")
    )
    values = [value for (value,) in collect_tuples(hashed_df)]
    assert len(set(values[:4])) == 4 and min(values[:4]) >= 0
    assert values[4:] == [None, None]


def test_min_row_selects_whole_row_with_nulls_last(spark):
    df = make_df(spark, "a int, b string", [(None, "a"), (2, "a"), (1, None), (1, "z")])
    min_row_df = df.selectExpr(f"{min_row('a', 'b')} AS row").selectExpr(
        *unpack_struct("row", "a", "b")
    )
    assert collect_tuples(min_row_df) == [(1, "z")]
