"""Data quality assertions for the warehouse models."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.keys import UNKNOWN_KEY
from starforge.operators import assertions
from starforge.operators.rows import labels, union_all
from starforge.plans.models import Models


class BusinessRule(NamedTuple):
    """A row-level condition on a model and the column that identifies violating rows."""

    model: str
    condition: str
    subject: str


class RangeCheck(NamedTuple):
    """A column's allowed range and the columns that identify violating rows."""

    model: str
    column: str
    allowed: str
    subject: str
    product: str = "NULL"


DIMENSION_BY_KEY = {
    "customer_key": "dim_customer",
    "date_key": "dim_date",
    "product_key": "dim_product",
    "store_key": "dim_store",
    "currency_key": "dim_currency",
    "location_key": "dim_location",
}

NOT_NULL_COLUMNS = {
    "stg_checkout_lines": ("order_id", "order_timestamp", "product_id", "cart_index"),
    "stg_products": ("product_id",),
    "stg_ip_locations": ("ip_address", "location_key"),
    "dim_date": ("date_key",),
    "dim_currency": ("currency_key", "currency_code", "currency_name"),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_store": ("store_key", "store_id"),
    "dim_location": ("location_key",),
    "bridge_store_domain": ("store_key", "domain"),
    "fact_exchange_rate": ("exchange_rate_key", "currency_key", "rate_to_usd"),
    "fact_sales": ("fact_pk", "order_id", *DIMENSION_BY_KEY),
}

UNIQUE_COLUMNS = {
    "stg_ip_locations": ("ip_address",),
    "dim_date": ("date_key",),
    "dim_currency": ("currency_key", "currency_code"),
    "dim_customer": ("customer_key",),
    "dim_product": ("product_key", "product_id"),
    "dim_store": ("store_key", "store_id"),
    "dim_location": ("location_key",),
    "fact_exchange_rate": ("exchange_rate_key",),
    "fact_sales": ("fact_pk",),
}
COMPOSITE_UNIQUE_KEYS = {
    "dim_location.place": (
        "dim_location",
        ("country_name", "region_name", "city_name"),
    ),
}

FOREIGN_KEYS = {
    "stg_ip_locations": ("location_key",),
    "bridge_store_domain": ("store_key",),
    "fact_exchange_rate": ("currency_key",),
    "fact_sales": tuple(DIMENSION_BY_KEY),
}

RULES = {
    "dim_currency.code_length": BusinessRule(
        "dim_currency", "length(currency_code) = 3", "currency_code"
    ),
    "dim_customer.period": BusinessRule(
        "dim_customer", "end_date > start_date", "customer_id"
    ),
    "dim_product.price_order": BusinessRule(
        "dim_product",
        f"product_key = {UNKNOWN_KEY} OR min_price <= max_price",
        "product_id",
    ),
}
SINGLE_CURRENT_TEST_NAME = "dim_customer.single_current"

RANGE_CHECKS = (
    RangeCheck("dim_date", "day_of_week", "BETWEEN 1 AND 7", "date_key"),
    RangeCheck("dim_date", "month_number", "BETWEEN 1 AND 12", "date_key"),
    RangeCheck("dim_date", "quarter_number", "BETWEEN 1 AND 4", "date_key"),
    RangeCheck("fact_exchange_rate", "rate_to_usd", "> 0", "currency_code"),
    RangeCheck("fact_sales", "order_qty", "> 0", "order_id", "source_product_id"),
)
RANGE_TEST_NAME = "core_ranges"

_UNIQUE_TESTS = {
    f"{model}.{column}": (model, (column,))
    for model in UNIQUE_COLUMNS
    for column in UNIQUE_COLUMNS[model]
} | COMPOSITE_UNIQUE_KEYS


def null_counts(models: Models) -> DataFrame:
    """Count the nulls in each required column."""
    return union_all(
        assertions.count_nulls(model, models[model], columns)
        for model, columns in NOT_NULL_COLUMNS.items()
    )


def find_duplicates(models: Models) -> DataFrame:
    """Find values that violate a uniqueness constraint."""
    return assertions.find_duplicate_values(
        {
            name: models[model].selectExpr(*columns)
            for name, (model, columns) in _UNIQUE_TESTS.items()
        }
    )


def orphan_counts(models: Models) -> DataFrame:
    """Count rows with no matching dimension row for each foreign key."""
    return assertions.count_orphans(
        {
            model: models[model].selectExpr(*keys)
            for model, keys in FOREIGN_KEYS.items()
        },
        {key: models[dimension] for key, dimension in DIMENSION_BY_KEY.items()},
    )


def rule_violations(models: Models) -> DataFrame:
    """Find products, customers and currencies that violate a business rule. Nulls pass."""
    violations = {
        name: assertions.find_rule_violations(
            models[rule.model], rule.condition
        ).selectExpr(rule.subject)
        for name, rule in RULES.items()
    }
    current_customers = models.dim_customer.filter("is_current")
    violations[SINGLE_CURRENT_TEST_NAME] = assertions.find_duplicate_keys(
        current_customers, "customer_id"
    )
    return union_all(
        subject_ids.toDF("subject_id").selectExpr(
            f"'{name}' AS test_name", "subject_id"
        )
        for name, subject_ids in violations.items()
    )


def find_range_violations(models: Models) -> DataFrame:
    """Find rows with out-of-range or null values."""

    def run_check(check: RangeCheck) -> DataFrame:
        in_range = f"{check.column} {check.allowed}"
        return assertions.find_rule_violations(
            models[check.model], in_range, null_fails=True
        ).selectExpr(
            f"'{check.model}.{check.column}' AS test_name",
            f"CAST({check.subject} AS STRING) AS subject_id",
            f"CAST({check.product} AS STRING) AS source_product_id",
            f"CAST({check.column} AS DECIMAL(25, 6)) AS bad_value",
        )

    return union_all(map(run_check, RANGE_CHECKS))


def results_by_kind(models: Models) -> list[DataFrame]:
    """Return one DataFrame per assertion type with test_kind, test_name, failures and passed."""

    def count_failures(violations: DataFrame, test_names: list[str]) -> DataFrame:
        zero_counts = labels(models.spark, "test_name", test_names).selectExpr(
            "*", "0 AS failures"
        )
        failures = violations.selectExpr("test_name", "1 AS failures")
        return (
            failures.union(zero_counts)
            .groupBy("test_name")
            .agg(expr("sum(failures) AS failures"))
        )

    range_violations = find_range_violations(models).selectExpr(
        f"'{RANGE_TEST_NAME}' AS test_name"
    )
    failures_by_kind = {
        "not_null": null_counts(models).withColumnRenamed("null_rows", "failures"),
        "unique": count_failures(find_duplicates(models), list(_UNIQUE_TESTS)),
        "relationship": orphan_counts(models).withColumnRenamed(
            "orphan_rows", "failures"
        ),
        "rule": count_failures(
            rule_violations(models), [*RULES, SINGLE_CURRENT_TEST_NAME]
        ),
        "range": count_failures(range_violations, [RANGE_TEST_NAME]),
    }
    return [
        failure_counts.selectExpr(
            f"'{kind}' AS test_kind", "test_name", "failures", "failures = 0 AS passed"
        )
        for kind, failure_counts in failures_by_kind.items()
    ]
