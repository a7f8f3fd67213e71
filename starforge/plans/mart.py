"""The denormalized sales mart used for reporting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starforge.operators.joins import is_small, join_lookup
from starforge.operators.privacy import drop_personal_data

# Join key and attribute columns for each mart dimension. The customer dimension is excluded.
DIMENSION_JOINS = {
    "dim_date": (
        "date_key",
        (
            "full_date",
            "year_number",
            "quarter_number",
            "month_number",
            "month_name",
            "day_name",
            "is_weekend",
        ),
    ),
    "dim_product": (
        "product_key",
        ("product_id", "product_name", "category_name", "gender"),
    ),
    "dim_location": ("location_key", ("country_name", "city_name")),
    "dim_store": ("store_key", ("store_id",)),
    "dim_currency": ("currency_key", ("currency_code", "currency_name")),
}
MEASURES = ("order_qty", "unit_price", "sales_amount", "rate_to_usd", "sales_usd_price")


def mart_sales(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Add date, product, location, store and currency attributes to the fact, and drop PII."""
    dimension_columns = [
        column for _, attributes in DIMENSION_JOINS.values() for column in attributes
    ]
    df = drop_personal_data(fact).drop(*dimension_columns)
    lookups = {
        key: dimensions[name].selectExpr(key, *attributes)
        for name, (key, attributes) in DIMENSION_JOINS.items()
    }
    # Join broadcast dimensions last to avoid shuffling their string columns.
    for key in sorted(
        lookups, key=lambda key: (is_small(lookups[key]), len(lookups[key].columns))
    ):
        df = join_lookup(df, lookups[key], [key], keys_like=fact)
    return df.selectExpr(
        "fact_pk", "order_id", "order_timestamp", *dimension_columns, *MEASURES
    )
