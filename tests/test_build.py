"""End-to-end tests for building, resuming, refreshing and testing a warehouse via API and CLI."""

from pathlib import Path
from unittest.mock import patch

import pytest

from starforge import Models, Warehouse, attach, build, refresh
from starforge.cli import main
from starforge.operators.audit import AUDIT_COLUMNS
from starforge.operators.rows import union_all
from starforge.plans.models import CORE_TABLES, STAGING_VIEWS, TABLES
from starforge.quality import suite
from starforge.warehouse import queries
from starforge.warehouse.build import RESULTS_TABLE, load_stored_models
from starforge.warehouse.journal import BuildJournal
from tests.helpers import (
    APRIL_FIRST,
    DAY,
    SimulatedCrash,
    assert_same_rows,
    checkout,
    list_data_files,
    get_documented_columns,
    stop_while_publishing,
    collect_tuples,
    write_sources,
)

# The email and IP address are synthetic.
BUYER = {"user_id_db": "u", "email_address": "ann@x.example", "ip": "192.0.2.1"}
CLEAN_SOURCES = {
    "raw_events": [
        checkout("1", APRIL_FIRST, current_url="https://shop.example/", **BUYER),
        checkout("2", APRIL_FIRST + DAY),
    ],
    "raw_products": [
        {"candidate_product_id": "p1", "min_price": 1.0, "max_price": 2.0}
    ],
    "raw_ip_locations": [
        {"ip": "192.0.2.1", "country_code": "AA", "country_name": "Aland"}
    ],
}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    return write_sources(spark, tmp_path_factory.mktemp("sources"), **CLEAN_SOURCES)


@pytest.fixture(scope="module")
def built(spark, sources, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    assert main(["build", sources.folder, warehouse.folder], spark) == 0
    return warehouse


def test_build_publishes_views_audited_tables_and_test_results(spark, built):
    assert all(spark.catalog.tableExists(view) for view in STAGING_VIEWS)
    audit_df = union_all(
        built.read(name).select(*AUDIT_COLUMNS) for name in CORE_TABLES
    )
    assert audit_df.distinct().count() == 1
    assert not {"email_address", "ip_address"} & set(built.read("mart_sales").columns)
    assert collect_tuples(built.read(RESULTS_TABLE).groupBy("passed").count()) == [
        (True, 58)
    ]


def test_cli_test_command_is_read_only_and_exits_nonzero_on_failure(
    spark, built, tmp_path
):
    duplicate_ip_tables = CLEAN_SOURCES | {
        "raw_ip_locations": CLEAN_SOURCES["raw_ip_locations"] * 2
    }
    invalid_sources = write_sources(spark, tmp_path, **duplicate_ip_tables)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(built.folder).rglob("*")
    }
    assert main(["test", invalid_sources.folder, built.folder], spark) == 1
    assert {
        path: path.stat().st_mtime_ns for path in Path(built.folder).rglob("*")
    } == mtimes_before


def test_cli_dashboard_command_prints_tiles(spark, built, capsys):
    assert main(["dashboard", built.folder], spark) == 0
    (revenue_line,) = (
        line for line in capsys.readouterr().out.splitlines() if "total_revenue" in line
    )
    assert "40.00000000" in revenue_line


def test_missing_warehouse_is_not_reported_as_assertion_failure(
    spark, sources, warehouse
):
    assert main(["test", sources.folder, warehouse.folder], spark) == 2


def test_each_assertion_kind_detects_injected_violations(sources, built):
    models = load_stored_models(sources, built)

    def override_columns(name, **overrides):
        df = models[name]
        models[name] = df.selectExpr(
            *(f"{overrides.get(c, c)} AS {c}" for c in df.columns)
        )

    override_columns(
        "fact_sales", order_id="string(NULL)", store_key="-1L", order_qty="bigint(NULL)"
    )
    override_columns("dim_product", min_price="3d")
    override_columns("dim_currency", currency_code="'EURO'")
    override_columns("dim_customer", end_date="start_date", customer_id="'u'")
    override_columns(
        "dim_location",
        country_name="'Twin'",
        region_name="string(NULL)",
        city_name="''",
    )
    override_columns(
        "dim_date", month_number="if(date_key = 20200229, 13, month_number)"
    )
    models["dim_store"] = union_all([models.dim_store] * 2)

    failed_df = union_all(suite.results_by_kind(models)).filter("NOT passed")
    assert {
        (kind, name): failures for kind, name, failures, _ in collect_tuples(failed_df)
    } == {
        ("not_null", "fact_sales.order_id"): 2,
        ("unique", "dim_store.store_key"): 1,
        ("unique", "dim_store.store_id"): 1,
        ("unique", "dim_location.place"): 1,
        ("relationship", "fact_sales.store_key"): 2,
        ("rule", "dim_product.price_order"): 1,
        ("rule", "dim_currency.code_length"): 1,
        ("rule", "dim_customer.period"): 2,
        ("rule", "dim_customer.single_current"): 1,
        ("range", "core_ranges"): 3,
    }


def test_resumed_build_writes_only_unfinished_tables(spark, sources, warehouse):
    build(sources, warehouse, run_tests=False)
    failing_df = Models(sources).fact_sales.selectExpr(
        "*", "int(raise_error('lost')) AS poison"
    )
    with patch.object(Models, "fact_sales", failing_df), pytest.raises(
        Exception, match="lost"
    ):
        build(sources, warehouse, run_tests=False)
    assert BuildJournal(warehouse).written_by_run("fact_sales") is None
    files_before = list_data_files(warehouse.folder)

    reopened = Warehouse(spark, warehouse.folder)
    build(sources, reopened, resume=True, run_tests=False)

    unfinished_tables = {"fact_sales", "mart_sales"}
    assert {
        name.split("/")[0] for name in list_data_files(warehouse.folder) ^ files_before
    } == unfinished_tables
    run_ids = {name: BuildJournal(reopened).written_by_run(name) for name in TABLES}
    assert run_ids == {name: 2 if name in unfinished_tables else 1 for name in TABLES}
    assert reopened.read("mart_sales").count() == 2


def test_only_changed_keys_refresh_loads_late_arriving_sales(
    spark, sources, warehouse, tmp_path
):
    def get_mart_order_ids():
        return sorted(
            order_id
            for (order_id,) in collect_tuples(
                warehouse.read("mart_sales").select("order_id")
            )
        )

    new_events = [
        checkout("late", APRIL_FIRST + 5),
        checkout("new", APRIL_FIRST + 2 * DAY),
    ]
    updated_tables = CLEAN_SOURCES | {
        "raw_events": CLEAN_SOURCES["raw_events"] + new_events
    }
    updated_sources = write_sources(spark, tmp_path / "later", **updated_tables)
    refresh(sources, warehouse, run_tests=False)
    refresh(updated_sources, warehouse, run_tests=False)
    assert get_mart_order_ids() == ["1", "2", "new"]
    assert (
        main(
            [
                "refresh",
                "--strategy=changed_keys",
                updated_sources.folder,
                warehouse.folder,
            ],
            spark,
        )
        == 0
    )
    assert get_mart_order_ids() == ["1", "2", "late", "new"]


def test_resumed_refresh_does_not_reload_from_advanced_high_water_mark(
    spark, sources, warehouse, tmp_path
):
    new_events = [
        checkout(order_id, APRIL_FIRST + day * DAY)
        for order_id, day in zip("aba", (2, 3, 4))
    ]
    updated_tables = CLEAN_SOURCES | {
        "raw_events": CLEAN_SOURCES["raw_events"] + new_events
    }
    updated_sources = write_sources(spark, tmp_path / "later", **updated_tables)
    refresh(sources, warehouse, run_tests=False)
    with stop_while_publishing(), pytest.raises(SimulatedCrash):
        refresh(updated_sources, warehouse, run_tests=False)
    refresh(updated_sources, warehouse, resume=True)
    quantities = warehouse.read("mart_sales").select("order_id", "order_qty")
    assert sorted(collect_tuples(quantities)) == [
        ("1", 1),
        ("2", 1),
        ("a", 2),
        ("b", 1),
    ]


@pytest.mark.parametrize(
    "first_job",
    [
        queries.fact_sales,
        queries.fact_sales_high_water_load,
        queries.fact_sales_changed_keys_load,
    ],
)
def test_refresh_loads_into_fact_table_created_by_any_job(
    spark, sources, warehouse, tmp_path, first_job
):
    first_job(spark, sources.folder, warehouse.folder)
    updated_tables = CLEAN_SOURCES | {
        "raw_events": [
            *CLEAN_SOURCES["raw_events"],
            checkout("new", APRIL_FIRST + 2 * DAY),
        ]
    }
    refresh(
        write_sources(spark, tmp_path / "later", **updated_tables),
        warehouse,
        run_tests=False,
    )
    quantities = warehouse.read("mart_sales").select("order_id", "order_qty")
    assert sorted(collect_tuples(quantities)) == [("1", 1), ("2", 1), ("new", 1)]


def test_full_rebuild_changes_only_audit_timestamps(spark, sources, built, warehouse):
    queries.refresh_warehouse(spark, sources.folder, warehouse.folder)
    assert warehouse.read(RESULTS_TABLE).count() == 58
    build(sources, warehouse, run_tests=False)
    assert warehouse.read(RESULTS_TABLE).isEmpty()
    for name in TABLES:
        dfs = (
            wh.read(name).drop("inserted_date", "updated_date")
            for wh in (warehouse, built)
        )
        assert_same_rows(*(df.selectExpr("to_json(struct(*))") for df in dfs))


def test_attach_requires_only_folder_and_masks_pii_by_default(spark, built, capsys):
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(built.folder).rglob("*")
    }
    guest_session = spark.newSession()
    support_session = spark.newSession()
    assert list(attach(guest_session, built.folder)) == [*STAGING_VIEWS, *TABLES]
    statement = "SELECT max(email_address), max(ip_address) FROM stg_checkout_lines"
    assert (
        main(
            ["sql", built.folder, statement, "--cleared-for", "email"], support_session
        )
        == 0
    )

    assert capsys.readouterr().out.endswith("ann@x.example\tNULL\n")
    assert collect_tuples(guest_session.sql(statement)) == [(None, None)]
    assert all(
        guest_session.table(name).dtypes == built.read(name).dtypes for name in TABLES
    )
    assert {
        path: path.stat().st_mtime_ns for path in Path(built.folder).rglob("*")
    } == mtimes_before


def test_each_clearance_sees_all_rows_and_only_authorized_columns(spark, sources):
    report = queries.attach_warehouse(spark, sources.folder)
    assert report.dtypes == get_documented_columns("attach_warehouse")
    assert (
        report.count() == 56
        and report.drop("reader", "visible_rows").distinct().count() == 14
    )
    assert_same_rows(
        report.filter("visible_rows IS NOT NULL"),
        [
            row
            for reader in ("none", "email", "ip", "both")
            for row in [
                (reader, "dim_customer", 2, None, 2 * (reader in ("email", "both"))),
                (reader, "fact_sales", 2, 40, int(reader in ("ip", "both"))),
                (reader, "stg_ip_locations", 1, None, int(reader in ("ip", "both"))),
            ]
        ],
    )


def test_data_dictionary_matches_exact_counts(spark, odd_dir, warehouse):
    data_dictionary = queries.warehouse_catalog(spark, odd_dir, warehouse.folder)
    assert data_dictionary.dtypes == get_documented_columns("warehouse_catalog")
    entries = collect_tuples(data_dictionary)
    assert {entry[:2] + entry[3:4] for entry in entries if entry[3]} == {
        ("dim_customer", "email_address", "email"),
        ("fact_sales", "ip_address", "ip"),
    }
    assert [e[1:3] for e in entries if e[0] == "fact_sales"] == get_documented_columns(
        "fact_sales"
    )

    stored_tables = {name: warehouse.read(name).toArrow() for name in TABLES}
    for table, column, _, _, row_count, null_count, distinct_estimate in entries:
        values = [
            value for (value,) in collect_tuples(stored_tables[table].select([column]))
        ]
        distinct_count = len({repr(value) for value in values if value is not None})
        assert (row_count, null_count) == (len(values), values.count(None))
        assert distinct_estimate == pytest.approx(distinct_count, rel=0.02, abs=1)
