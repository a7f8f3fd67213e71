"""Test the data models on small hand-written inputs. Emails and IP addresses are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from starforge import Models, Period, Sources
from starforge.plain_sql import build_standalone_sql
from starforge.plans import live
from starforge.plans.calendar import DEFAULT_CALENDAR, dim_date
from tests.helpers import (
    APRIL_FIRST,
    NO_BROADCASTS,
    assert_same_rows,
    checkout,
    item,
    collect_tuples,
    with_settings,
    write_sources,
)

CURRENCY_RULES = [
    {"rule_no": 1, "symbol": "€", "currency_code": "EUR"},
    {"rule_no": 2, "symbol": "£", "currency_code": "GBP"},
    {"rule_no": 4, "symbol": "$", "url_text": "shop.hk", "currency_code": "HKD"},
    {"rule_no": 3, "symbol": "$", "url_text": "/us/", "currency_code": "USD"},
]
EXCHANGE_RATES = [
    {"currency_code": "EUR", "rate_to_usd": Decimal("1.1"), "rate_date": "3/31/2020"},
    {"currency_code": "CHF", "rate_to_usd": Decimal("1.04"), "rate_date": "2020-05"},
]


@pytest.fixture
def models_of(spark, tmp_path):
    def make_models(events, calendar=DEFAULT_CALENDAR, **overrides) -> Models:
        tables = {
            "currency_rules": CURRENCY_RULES,
            "exchange_rates": EXCHANGE_RATES,
            **overrides,
        }
        return Models(
            write_sources(spark, tmp_path, raw_events=events, **tables), calendar
        )

    return make_models


def test_only_items_of_successful_checkouts_become_lines(models_of):
    events = [
        checkout("1.0", APRIL_FIRST, item("a"), None),
        checkout("2", cart_products=[]),
        checkout("3", cart_products=None),
        checkout("4", collection="checkout"),
    ]
    lines_df = models_of(events).stg_checkout_lines.select(
        "order_id", "cart_index", "product_id"
    )
    assert_same_rows(lines_df, [("1", 0, "a"), ("1", 1, None)])


def test_currency_code_uses_symbol_fallback_and_first_matching_rule(models_of):
    cases = {
        "item": ("€", "https://shop.uk/?a", "EUR"),
        "whole url": (" ", "https://shop.uk/?a", "GBP"),
        "event": ("", "https://SHOP.hk/", "HKD"),
        "lower rule number": (None, "https://shop.hk/us/", "USD"),
        "no url": ("$", None, None),
        "no second try": ("EUR", "https://shop.uk/?a", None),
    }
    events = [
        checkout(
            case, APRIL_FIRST, item(currency=symbol), current_url=url, currency="$"
        )
        for case, (symbol, url, _) in cases.items()
    ]
    url_currencies = [{"current_url": "https://shop.uk/?a", "product_currency": " £"}]
    lines_df = models_of(events, url_currency=url_currencies).checkout_lines
    expected = [(case, code) for case, (_, _, code) in cases.items()]
    assert_same_rows(lines_df.select("order_id", "currency_code"), expected)


def test_lines_are_aggregated_by_order_and_product_across_events(models_of):
    events = [
        checkout("1", APRIL_FIRST + 9, item(amount=1, price="10.00"), ip="later"),
        checkout(
            "1.0", APRIL_FIRST, item(amount=3, price="20,00"), item(amount=2, price="?")
        ),
    ]
    fact_df = models_of(events).fact_sales
    aggregated_df = fact_df.select(
        "ip_address", "order_qty", "unit_price", "sales_amount", "sales_usd_price"
    )
    assert collect_tuples(aggregated_df) == [
        (None, 6, Decimal(15), Decimal(70), Decimal(77))
    ]


def test_sales_reference_customer_version_valid_at_order_time(models_of):
    emails = ["a@x.example", "a@x.example", "b@x.example", None, "a@x.example"]
    events = [
        checkout(str(n), 10 * n, user_id_db="u", email_address=email)
        for n, email in enumerate(emails, 1)
    ]
    models = models_of(
        [*events, checkout("guest", 30), checkout("untimed", None, user_id_db="u")]
    )
    versions_df = models.fact_sales.join(
        models.dim_customer, "customer_key"
    ).selectExpr("order_id", "email_address", "unix_seconds(start_date)", "is_current")
    unknown_member = ("UNKNOWN", -2_208_988_800, True)
    assert_same_rows(
        versions_df,
        [
            ("1", "a@x.example", 10, False),
            ("2", "a@x.example", 10, False),
            ("3", "b@x.example", 30, False),
            ("4", None, 40, False),
            ("5", "a@x.example", 50, True),
            ("guest", *unknown_member),
            ("untimed", *unknown_member),
        ],
    )


def test_duplicate_lookup_keys_do_not_fan_out_sales(models_of):
    models = models_of(
        [
            checkout("located", ip="1"),
            checkout("empty", ip="2"),
            checkout("unmatched", ip="3"),
        ],
        raw_products=[
            {"candidate_product_id": "p1", "name": name} for name in (None, "b", "a")
        ],
        raw_ip_locations=[
            {"ip": "1", "country_code": "B", "country_name": "Other"},
            {"ip": "1", "country_code": "A", "country_name": "Aland", "city_name": ""},
            {"ip": "9", "country_code": "A", "country_name": "Alande"},
            {"ip": "2", "country_code": "INVALID IP", "country_name": "missing"},
        ],
    )
    assert_same_rows(
        models.mart_sales.select("order_id", "product_name", "country_name"),
        [
            ("located", "a", "Alande"),
            ("empty", "a", None),
            ("unmatched", "a", "Undefined"),
        ],
    )


def test_rates_without_valid_date_or_sales_have_null_keys(models_of):
    rates_df = models_of([checkout()]).fact_exchange_rate
    keys_df = rates_df.selectExpr("currency_code", "date_key", "currency_key IS NULL")
    assert_same_rows(keys_df, [("EUR", 20200331, False), ("CHF", None, True)])


def test_only_sales_within_calendar_range_get_date_attributes(models_of):
    new_year = int(datetime.fromisoformat("2021-01-01T00:00:00+00:00").timestamp())
    events = [checkout("old", new_year - 1), checkout("new", new_year)]
    models = models_of(events, Period(date(2021, 1, 1), date(2021, 1, 31)))
    days_df = models.mart_sales.select("order_id", "day_name")
    assert_same_rows(days_df, [("old", None), ("new", "Friday")])


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before it starts"):
        Period(date(2020, 2, 1), date(2020, 1, 1))


def test_date_dimension_matches_reference_sql(spark, odd_sql):
    dates_df = dim_date(spark, DEFAULT_CALENDAR)
    assert_same_rows(
        dates_df, odd_sql.sql(build_standalone_sql("dim_date")).to_arrow_table()
    )


def test_live_mart_matches_star_schema_mart(spark, odd_dir):
    models = Models(Sources(spark, odd_dir))
    mart_df = models.mart_sales.drop("fact_pk")
    live_df = live.mart(models, products=True, places=True, currency_names=True)
    assert_same_rows(live_df.select(mart_df.columns), mart_df)


def test_fact_and_mart_match_with_and_without_broadcast_joins(spark, odd_dir):
    def collect_tables() -> list[list[tuple]]:
        models = Models(Sources(spark, odd_dir))
        return [
            collect_tuples(models.fact_sales),
            collect_tuples(live.mart(models, products=True, places=True)),
        ]

    with with_settings(spark, NO_BROADCASTS):
        shuffle_join_results = collect_tables()
    for actual, expected in zip(shuffle_join_results, collect_tables()):
        assert_same_rows(actual, expected)


def test_small_batch_gets_same_keys_when_lookups_exceed_broadcast_limit(
    spark, data_dir
):
    models = Models(Sources(spark, data_dir / "sf0.01"))
    batch_df = models.order_lines.filter(
        "order_timestamp > TIMESTAMP '2020-06-03 00:00:00Z'"
    )
    with with_settings(spark, {"spark.starforge.broadcastBytes": "5000"}):
        actual = collect_tuples(models.fact_rows_of(batch_df))
    assert len(actual) > 100
    assert_same_rows(actual, models.fact_rows_of(batch_df))
