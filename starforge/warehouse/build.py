"""Build, refresh and validate the whole warehouse."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from starforge.concurrency import run_concurrently
from starforge.operators.audit import LoadMetadata
from starforge.operators.rows import union_all
from starforge.plans.calendar import DEFAULT_CALENDAR, Period
from starforge.plans.models import (
    DIMENSIONS,
    LINK_TABLES,
    STAGING_VIEWS,
    TABLES,
    Models,
)
from starforge.quality import suite
from starforge.sources.raw import Sources
from starforge.sources.scratch import materialize, scratch_scope
from starforge.warehouse.journal import BuildJournal
from starforge.warehouse.loads import (
    load_from_high_water,
    load_in_full,
    load_new_arrivals,
)
from starforge.warehouse.store import Warehouse

INPUT_TABLES = (
    "raw_events",
    "raw_products",
    "raw_ip_locations",
    "url_currency",
    "exchange_rates",
    "currency_rules",
    "currency_names",
)
RESULTS_TABLE = "test_results"
FACT_LOAD_STRATEGIES = {
    "full": load_in_full,
    "high_water": load_from_high_water,
    "changed_keys": load_new_arrivals,
}


class ValidationResult(NamedTuple):
    """The result of each data quality check, and whether all of them passed."""

    results: DataFrame
    passed: bool


def build(
    sources: Sources,
    warehouse: Warehouse,
    *,
    strategy: str = "full",
    resume: bool = False,
    run_tests: bool = True,
    calendar: Period = DEFAULT_CALENDAR,
) -> Models:
    """Publish the staging views, write the ten tables, and return the published models.

    ``strategy`` is a key of ``FACT_LOAD_STRATEGIES`` and applies to the fact table; all other tables
    are always rebuilt. ``resume`` continues the latest build and writes only its unfinished tables.
    Failed data quality checks are recorded in ``test_results`` and do not fail the build. If
    ``run_tests`` is false, results from an earlier build are cleared because they would be stale.
    """
    if strategy not in FACT_LOAD_STRATEGIES:
        raise ValueError(
            f"strategy must be one of {', '.join(FACT_LOAD_STRATEGIES)}, not {strategy!r}"
        )
    spark = sources.spark
    run_concurrently(spark, sources.verify, INPUT_TABLES)
    published_models = Models(sources, calendar)
    journal = BuildJournal(warehouse)
    previous_progress = (
        {} if strategy == "full" else warehouse.table("fact_sales").progress()
    )
    load_metadata = journal.begin(
        published_models, LoadMetadata(previous_progress.get("load_no", 0) + 1), resume
    )
    for view in STAGING_VIEWS:
        published_models.publish_view(view)

    with scratch_scope(spark):
        models = published_models.with_shared_lines()

        def build_table(name: str) -> None:
            if journal.written_by_run(name) is None:
                if name == "dim_customer" and strategy == "full":
                    models.share_customer_history()
                if name == "fact_sales":
                    FACT_LOAD_STRATEGIES[strategy](warehouse, models, load_metadata)
                else:
                    warehouse.publish(name, models[name], load_metadata)
                journal.record(name)
            published_models[name] = models[name] = warehouse.read(name)

        run_concurrently(spark, build_table, DIMENSIONS)
        run_concurrently(spark, build_table, (*LINK_TABLES, "fact_sales"))
        if run_tests:
            # No quality check reads the mart, so the two steps can run concurrently.
            steps = (
                partial(build_table, "mart_sales"),
                partial(_run_quality_checks, models),
            )
            _, results_df = run_concurrently(spark, lambda step: step(), steps)
            warehouse.publish(RESULTS_TABLE, results_df)
        else:
            build_table("mart_sales")
            if warehouse.table(RESULTS_TABLE).is_complete():
                warehouse.publish(RESULTS_TABLE, warehouse.read(RESULTS_TABLE).limit(0))
    return published_models


def refresh(
    sources: Sources,
    warehouse: Warehouse,
    *,
    strategy: str = "high_water",
    resume: bool = False,
    run_tests: bool = True,
    calendar: Period = DEFAULT_CALENDAR,
) -> Models:
    """Run a routine build that loads the fact table incrementally, or in full if it is missing."""
    return build(
        sources,
        warehouse,
        strategy=strategy,
        resume=resume,
        run_tests=run_tests,
        calendar=calendar,
    )


def load_stored_models(sources: Sources, warehouse: Warehouse) -> Models:
    """Load a built warehouse's models: its stored tables and the staging views over its sources."""
    models = Models(sources)
    for name in TABLES:
        models[name] = warehouse.read(name)
    return models


def check(sources: Sources, warehouse: Warehouse) -> ValidationResult:
    """Run all data quality checks on a stored warehouse without modifying it."""
    results_df = _run_quality_checks(load_stored_models(sources, warehouse))
    return ValidationResult(
        results_df, passed=results_df.filter("NOT passed").isEmpty()
    )


def summarize_models(models: Models, model_names: tuple[str, ...]) -> DataFrame:
    """Return the layer, row count and, where applicable, USD revenue of each given model."""

    def summarize_model(name: str) -> DataFrame:
        df = models[name]
        layer = (
            "staging"
            if name in STAGING_VIEWS
            else "mart" if name == "mart_sales" else "core"
        )
        revenue_expr = (
            "sum(sales_usd_price)" if "sales_usd_price" in df.columns else "NULL"
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"'{layer}' AS layer",
            "count(*) AS row_count",
            f"CAST({revenue_expr} AS DECIMAL(38, 8)) AS revenue_usd",
        )

    return union_all(map(summarize_model, model_names))


def _run_quality_checks(models: Models) -> DataFrame:
    return union_all(
        run_concurrently(models.spark, materialize, suite.results_by_kind(models))
    )
