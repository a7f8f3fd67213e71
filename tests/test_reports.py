"""Edge-case tests for reports and data quality work lists, with hand-computed expected results.

Each item costs 10 EUR (20 USD). Emails and hosts are synthetic.
"""

from datetime import date, datetime

import pytest

from starforge.behaviour import queries as behaviour
from starforge.quality import queries as quality
from starforge.reports import queries as reports
from starforge.warehouse import queries as warehouse_jobs
from tests.helpers import (
    APRIL_FIRST,
    DAY,
    assert_same_rows,
    checkout,
    to_utc_datetime,
    item,
    write_sources,
)


def make_sale(order_id, day: int, amount=1, product_id="p1", **overrides) -> dict:
    """Build a sale at 00:00:00 on the given April day. Out-of-range days roll into other months."""
    return checkout(
        order_id, APRIL_FIRST + (day - 1) * DAY, item(product_id, amount), **overrides
    )


def april(day: int) -> date:
    return date(2020, 4, day)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, events, **tables):
        return query(
            spark, write_sources(spark, tmp_path, raw_events=events, **tables).folder
        )

    return run_query


def test_revenue_spike_exceeds_five_times_lower_median(run):
    baseline = [
        make_sale(str(day), day, amount)
        for day, amount in enumerate([1, 1, 2, 3, 10], start=1)
    ]
    spike = [
        make_sale("b", 6, 4),
        make_sale("a", 6, 1),
        make_sale("a", 6, 3, "p2"),
        make_sale(None, 6, 4),
    ]
    expected = [("s1", april(6), 240, 40, "a", 80, 4)]
    assert_same_rows(run(reports.revenue_spikes, baseline + spike), expected)


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    events = [
        checkout("1", APRIL_FIRST - 1),
        make_sale("1", 1, 2, "p2"),
        checkout(None, None),
    ]
    catalog = [{"candidate_product_id": "p1"}]
    assert_same_rows(
        run(reports.revenue_rollup, events, raw_products=catalog),
        [
            (0, None, None, None, None, 80, 3, 1),
            (1, 2020, None, None, None, 60, 2, 1),
            (2, 2020, 1, None, None, 20, 1, 1),
            (2, 2020, 2, None, None, 40, 1, 1),
            (3, 2020, 1, 3, None, 20, 1, 1),
            (3, 2020, 2, 4, None, 40, 1, 1),
            (4, 2020, 1, 3, None, 20, 1, 1),
            (4, 2020, 2, 4, "Undefined", 40, 1, 1),
            *((level, None, None, None, None, 20, 1, 0) for level in (1, 2, 3, 4)),
        ],
    )


def test_revenue_by_domain_reports_full_and_allocated_store_revenue(run):
    events = [
        make_sale("1", 1, current_url="https://a.example/"),
        make_sale("2", 1, current_url="https://b.example/"),
        make_sale("3", 1, current_url="file:///saved.html"),
        make_sale("4", 1, None, store_id="unpriced", current_url="https://b.example/"),
        make_sale("5", 1, store_id="hostless"),
    ]
    expected = [("a.example", 1, 60, 30.0), ("b.example", 2, 60, 30.0)]
    assert_same_rows(run(reports.revenue_by_domain, events), expected)


def test_rolling_weekly_sum_excludes_sale_on_eighth_day(run):
    trend_df = run(
        reports.store_revenue_trend,
        [make_sale("1", 1), make_sale("2", 8, 2, store_id="s2")],
    )
    expected = [
        ("s1", april(day), 20 * (day == 1), 20 * (day < 8), 20) for day in range(1, 9)
    ]
    expected += [("s2", april(day), *[40 * (day == 8)] * 3) for day in range(1, 9)]
    assert_same_rows(trend_df, expected)


def test_cohort_week_ends_on_saturday(run):
    saturday_night = APRIL_FIRST + 4 * DAY - 1
    events = [
        checkout(user_id, saturday_night, user_id_db=user_id)
        for user_id in ("back", "once", " ")
    ]
    events += [
        make_sale(f"{user_id} on Sunday", 5, user_id_db=user_id)
        for user_id in ("back", "new")
    ]
    assert_same_rows(
        run(reports.customer_cohorts, events),
        [
            (date(2020, 3, 29), 0, 2, 2, 1.0, 40),
            (date(2020, 3, 29), 1, 1, 2, 0.5, 20),
            (april(5), 0, 1, 1, 1.0, 20),
        ],
    )


def test_sales_calendar_covers_exactly_the_calendar_range(run):
    calendar_df = run(
        reports.sales_calendar,
        [make_sale("1", 1), make_sale("1", 1, 2, "p2"), make_sale("2", 400)],
    )
    assert calendar_df.count() == 366
    sales_days_df = calendar_df.filter("order_count > 0 OR revenue_usd != 0")
    assert_same_rows(
        sales_days_df.select("full_date", "order_count", "revenue_usd"),
        [(april(1), 1, 60)],
    )


def test_guest_orders_are_attributed_to_smallest_matching_identity(run):
    events = [
        make_sale("torn", 1, email_address=" ANN@x.example"),
        make_sale("torn", 1, None, device_id="tablet"),
        make_sale("stranger", 1, 2, email_address="tablet"),
        make_sale("signed in later", 1),
        make_sale("signed in later", 2, user_id_db="c", email_address="ann@x.example"),
        *(
            make_sale(
                None, 3, user_id_db=user_id, device_id="tablet", collection="search"
            )
            for user_id in "ab"
        ),
    ]
    expected = [("torn", 2, "a", 2, 20), ("stranger", 0, None, None, 40)]
    assert_same_rows(run(behaviour.guest_order_attribution, events), expected)


def test_drift_begins_one_second_before_high_water_mark(run):
    received_in_may = {"received_at": to_utc_datetime(APRIL_FIRST + 30 * DAY)}
    events = [
        make_sale("spanning", 1),
        make_sale("mark", 5),
        make_sale("at the mark", 5, **received_in_may),
    ]
    events += [
        checkout("late", APRIL_FIRST + 4 * DAY - 1, **received_in_may),
        make_sale("spanning", 6, 2, **received_in_may),
    ]
    assert_same_rows(
        run(warehouse_jobs.high_water_drift, events).drop("source_product_id"),
        [
            (
                "late",
                "missing",
                None,
                datetime(2020, 4, 4, 23, 59, 59),
                None,
                1,
                None,
                20,
            ),
            (
                "spanning",
                "changed",
                datetime(2020, 4, 6),
                datetime(2020, 4, 1),
                2,
                3,
                40,
                60,
            ),
        ],
    )


def test_partition_pruning_scans_only_target_month(run):
    events = [make_sale(str(n), day) for n, day in enumerate([0, 1, 30, 30, 31])] + [
        checkout("x", None)
    ]
    scans_df = run(warehouse_jobs.partition_pruning_gain, events).drop(
        "file_count", "size_bytes"
    )
    assert_same_rows(scans_df, [("whole_table", 5, 6), ("pruned", 2, 3)])


def test_order_conflicts_ignore_blank_values(run):
    duplicate = make_sale("mixed", 1, user_id_db="u")
    events = [
        duplicate,
        duplicate,
        make_sale("mixed", 1, user_id_db="u "),
        make_sale("calm", 1, user_id_db="u"),
    ]
    events.append(make_sale("calm", 1, user_id_db="\t", store_id=""))
    assert_same_rows(
        run(quality.order_conflicts, events), [("mixed", "p1", 3, 2, 1, 1, 2, "EUR")]
    )


def test_url_currency_uses_most_frequent_symbol_and_smallest_on_tie(run):
    symbols_by_url = {
        "tie": ["€", "$", " "],
        "padded": [" kr", "kr", "$"],
        "fresh": ["£"],
        "mute": [None],
    }
    events = [
        checkout(
            "1",
            APRIL_FIRST,
            *(item(currency=symbol) for symbol in symbols),
            current_url=url,
        )
        for url, symbols in symbols_by_url.items()
    ]
    existing_mappings = [
        {"current_url": url, "product_currency": "kr "} for url in ("tie", "padded")
    ]
    assert_same_rows(
        run(quality.derive_url_currency, events, url_currency=existing_mappings),
        [
            ("tie", "$", 1, 1, 1, "differs"),
            ("padded", "kr", 2, 1, 0, "agrees"),
            ("fresh", "£", 1, 0, 0, "new"),
        ],
    )


def test_email_leak_scan_matches_only_literal_buyer_email(run):
    cases = {
        "query": (" Ann@x.example ", "https://Shop/done?to=ANN%40x.example#top"),
        "path": ("ann@x.example", "https://shop/ann@x.example/?a=1"),
        "dot": ("ann@x.example", "https://shop/?to=ann@xxexample"),
        "no address": ("shop", "https://shop/"),
    }
    events = [
        checkout(_id=event_id, email_address=email, current_url=url)
        for event_id, (email, url) in cases.items()
    ]
    expected = [("query", "s1", "https://Shop/done"), ("path", "s1", None)]
    assert_same_rows(run(quality.email_leak_scan, events * 2), expected)


def test_distinguishes_duplicate_events_from_page_reloads(run):
    original = make_sale("1", 1)
    events = [
        original,
        original,
        make_sale("1", 9, 3),
        make_sale(None, 2),
        make_sale(None, 2),
    ]
    expected = [(april(1), 1, 100, 80, 20), (april(2), 2, 40, 40, 40)]
    assert_same_rows(run(quality.repeated_checkout_revenue, events), expected)


def test_unparseable_prices_are_grouped_by_pattern(run):
    cart = [
        item(price=raw_price)
        for raw_price in ("12.5", "10.5", "10.50", "on request", None)
    ]
    assert_same_rows(
        run(quality.unreadable_price_shapes, [checkout("1", APRIL_FIRST, *cart)]),
        [("99.9", "€", 2, "10.5"), ("a a", "€", 1, "on request"), (None, "€", 1, None)],
    )


def test_currency_gaps_identify_failed_lookup(run):
    cart = [item(currency=symbol) for symbol in ("€", "£", "£", "?", " ")]
    rules = [
        {"rule_no": rule_no, "symbol": symbol, "currency_code": code}
        for rule_no, (symbol, code) in enumerate([("€", "EUR"), ("£", "GBP")])
    ]
    assert_same_rows(
        run(
            quality.currency_gaps,
            [checkout("1", APRIL_FIRST, *cart)],
            currency_rules=rules,
        ),
        [
            ("no_rate", "£", "GBP", 2, 20),
            ("no_rule", "?", None, 1, 10),
            ("no_symbol", None, None, 1, 10),
        ],
    )
