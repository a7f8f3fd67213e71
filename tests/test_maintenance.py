"""Test that table maintenance jobs rewrite only the affected data and are idempotent."""

from datetime import date
from decimal import Decimal

import pytest

from starforge import Models, Period
from starforge.operators import privacy
from starforge.operators.audit import LoadMetadata
from starforge.warehouse import access, maintenance, queries
from tests.helpers import (
    APRIL_FIRST,
    DAY,
    SimulatedCrash,
    assert_same_rows,
    checkout,
    list_data_files,
    get_documented_columns,
    to_utc_datetime,
    item,
    stop_while_publishing,
    collect_tuples,
    write_sources,
)

APRIL = Period(date(2020, 4, 1), date(2020, 4, 30))


def page(product_id: str, price: float | None, crawled_at: int = 0) -> dict:
    return {
        "candidate_product_id": product_id,
        "price": price,
        "crawled_at": to_utc_datetime(crawled_at),
    }


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> Models:
    # The email and IP address are synthetic test data.
    buyer = {"user_id_db": "u", "email_address": "ann@x.example", "ip": "192.0.2.1"}
    return Models(
        write_sources(
            spark,
            tmp_path_factory.mktemp("sources"),
            raw_events=[
                checkout("march", APRIL_FIRST - 1, item("same"), **buyer),
                checkout("no daily rate", APRIL_FIRST, item("never found")),
                checkout(
                    "april", APRIL_FIRST + 5 * DAY, item("new"), item("same", price="?")
                ),
                checkout("may", APRIL_FIRST + 30 * DAY, item("same")),
            ],
            raw_products=[page("same", 1.0), page("changed", 1.0), page("left", 1.0)],
            product_recrawls=[
                page("same", 1.0),
                page("changed", None, crawled_at=2),
                page("changed", 5.0, crawled_at=1),
                page("new", 3.0),
            ],
            exchange_rate_history=[
                {
                    "currency_code": "EUR",
                    "rate_to_usd": Decimal(3),
                    "rate_date": "4/2/2020",
                }
            ],
        )
    )


def get_rewritten_partitions(warehouse, files_before: set[str]) -> set[str]:
    files_after = list_data_files(warehouse.table("fact_sales").path)
    return {
        name.split("/")[0].removeprefix("order_day=")
        for name in files_after ^ files_before
    }


def test_catalog_merge_uses_latest_crawl_and_is_idempotent(warehouse, models):
    warehouse.publish("dim_product", models.dim_product)
    recrawls_df = models.sources["product_recrawls"]
    merged_df = maintenance.merge_catalog(warehouse, recrawls_df, LoadMetadata())
    assert_same_rows(
        merged_df.select("product_id", "action", "price"),
        [
            ("same", "unchanged", 1.0),
            ("changed", "updated", None),
            ("left", "kept", 1.0),
            ("new", "inserted", 3.0),
            ("UNKNOWN", "kept", None),
        ],
    )
    rows_before_rerun = collect_tuples(warehouse.read("dim_product"))
    maintenance.merge_catalog(warehouse, recrawls_df, LoadMetadata())
    assert_same_rows(warehouse.read("dim_product"), rows_before_rerun)


def test_sales_of_late_arriving_product_are_rekeyed_once(warehouse, models):
    warehouse.publish("fact_sales", models.fact_sales)
    warehouse.publish("dim_product", models.dim_product)
    maintenance.merge_catalog(
        warehouse, models.sources["product_recrawls"], LoadMetadata()
    )

    files_before = list_data_files(warehouse.table("fact_sales").path)
    maintenance.rekey_unknown_products(warehouse, LoadMetadata(by="repair"))
    assert get_rewritten_partitions(warehouse, files_before) == {"2020-04-06"}
    repaired_df = warehouse.read("fact_sales").filter("updated_by = 'repair'")
    joined_df = repaired_df.join(warehouse.read("dim_product"), "product_key")
    assert collect_tuples(joined_df.select("order_id", "product_id")) == [
        ("april", "new")
    ]

    files_before = list_data_files(warehouse.table("fact_sales").path)
    maintenance.rekey_unknown_products(warehouse, LoadMetadata(by="again"))
    assert get_rewritten_partitions(warehouse, files_before) == set()


def test_repairs_stale_keys_after_late_event_or_lookup_update(
    spark, tmp_path, warehouse
):
    def make_order(day_offset, order_id, **overrides):
        return checkout(order_id, APRIL_FIRST + day_offset * DAY, **overrides)

    sources = write_sources(
        spark,
        tmp_path / "sources",
        raw_events=[
            make_order(1, "sound", user_id_db="v", ip="still"),
            make_order(2, "moved", ip="mobile"),
            make_order(3, "orphaned", user_id_db="u"),
            make_order(4, "mark"),
            make_order(
                0,
                "late",
                user_id_db="u",
                received_at=to_utc_datetime(APRIL_FIRST + 40 * DAY),
            ),
        ],
        raw_ip_locations=[{"ip": ip, "city_name": "Old"} for ip in ("still", "mobile")],
        ip_location_updates=[
            {"ip": "mobile", "city_name": city, "looked_up_at": to_utc_datetime(ts)}
            for city, ts in [("Between", 1), ("Tied", 2), ("New", 2)]
        ],
    )
    repaired_df = queries.stale_fact_keys(spark, sources.folder, warehouse.folder)
    assert repaired_df.dtypes == get_documented_columns("stale_fact_keys")
    assert_same_rows(
        repaired_df.drop("source_product_id", "country_code", "region_name"),
        [
            ("moved", False, True, False, "UNKNOWN", "1900-01-01 00:00:00", "New"),
            ("orphaned", True, False, True, "u", "2020-04-01 00:00:00", "Undefined"),
        ],
    )
    fact_df = warehouse.read("fact_sales")
    assert (
        fact_df.join(warehouse.read("dim_customer"), "customer_key").count()
        == fact_df.count()
        == 4
    )

    # Relative to the original IP lookups, the relocated address has a stale key again.
    files_before = list_data_files(warehouse.table("fact_sales").path)
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        maintenance.repair_stale_keys(warehouse, Models(sources), LoadMetadata())
    assert maintenance.repair_stale_keys(
        warehouse, Models(sources), LoadMetadata()
    ).isEmpty()
    assert get_rewritten_partitions(warehouse, files_before) == {"2020-04-03"}


def test_restatement_is_limited_to_period_and_recovers_after_crash(warehouse, models):
    warehouse.publish("fact_sales", models.fact_sales, LoadMetadata(by="build"))
    files_before = list_data_files(warehouse.table("fact_sales").path)
    rate_history_df = models.sources["exchange_rate_history"]
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        maintenance.restate_rates(
            warehouse, rate_history_df, APRIL, LoadMetadata(by="restatement")
        )
    maintenance.restate_rates(
        warehouse, rate_history_df, APRIL, LoadMetadata(by="again")
    )

    assert get_rewritten_partitions(warehouse, files_before) == {
        "2020-04-01",
        "2020-04-06",
    }
    assert_same_rows(
        warehouse.read("fact_sales").select(
            "order_id", "sales_usd_price", "updated_by"
        ),
        [
            ("march", 20, "build"),
            ("no daily rate", 20, "build"),
            ("april", 30, "restatement"),
            ("april", None, "restatement"),
            ("may", 20, "build"),
        ],
    )


def test_each_line_is_accepted_or_quarantined_once_across_reruns(warehouse, models):
    for _ in range(2):
        maintenance.quarantine_lines(warehouse, models.checkout_lines)
    assert warehouse.read("accepted_lines").count() == 4
    rejected_df = warehouse.read("quarantined_lines").select("order_id", "reasons")
    assert collect_tuples(rejected_df) == [("april", "no_price")]


def test_pii_tags_persist_and_control_column_masking(spark, warehouse, models):
    table_names = ("dim_customer", "fact_sales", "mart_sales")
    for name in table_names:
        warehouse.publish(name, models[name])
    tables = {name: warehouse.read(name) for name in table_names}
    assert [privacy.get_tagged_columns(df) for df in tables.values()] == [
        {"email_address": privacy.EMAIL},
        {"ip_address": privacy.IP},
        {},
    ]

    views = access.publish_masked_views(tables, [privacy.EMAIL], "_for_support")
    assert all(views[name].dtypes == tables[name].dtypes for name in table_names)
    emails_df = spark.sql("SELECT email_address FROM dim_customer_for_support")
    assert_same_rows(emails_df, [("ann@x.example",), ("UNKNOWN",)])
    assert (
        collect_tuples(spark.sql("SELECT ip_address FROM fact_sales_for_support"))
        == [(None,)] * 5
    )
