"""Sales dashboard metrics. Each function takes a sales mart DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from starforge.functions.money import REVENUE_TYPE
from starforge.operators.ranking import top_k
from starforge.operators.rows import union_all
from starforge.plans.dimensions import UNKNOWN


def build_scorecard(mart: DataFrame) -> DataFrame:
    """Compute total revenue, distinct order count and row count."""
    return mart.selectExpr(
        "sum(sales_usd_price) AS revenue_usd",
        "count(DISTINCT order_id) AS order_count",
        "count(*) AS row_count",
    )


def revenue_by(mart: DataFrame, *columns: str) -> DataFrame:
    """Compute revenue and row count per group. Null keys are kept so groups sum to the total."""
    return mart.groupBy(*columns).agg(
        expr("sum(sales_usd_price) AS revenue_usd"), expr("count(*) AS row_count")
    )


def revenue_by_day(mart: DataFrame) -> DataFrame:
    """Return daily revenue sorted by date, with nulls last."""
    return revenue_by(mart, "full_date").orderBy(asc_nulls_last("full_date"))


def top_products(mart: DataFrame, k: int = 10, per: tuple[str, ...] = ()) -> DataFrame:
    """Return the top ``k`` catalog products by revenue, overall or per group."""
    catalog_sales = mart.filter(
        f"product_id != {UNKNOWN} AND sales_usd_price IS NOT NULL"
    )
    totals = revenue_by(catalog_sales, *per, "product_id", "product_name")
    return top_k(totals, "revenue_usd", "product_id", k, per).selectExpr(
        *per, "position", "product_id", "product_name", "revenue_usd"
    )


def build_tiles(mart: DataFrame) -> DataFrame:
    """Combine all six dashboard tiles into a long-format table of tile, label and amount."""
    tile_specs = {
        "total_revenue": (build_scorecard(mart), "NULL", "revenue_usd"),
        "total_orders": (build_scorecard(mart), "NULL", "order_count"),
        "revenue_by_currency": (
            revenue_by(mart, "currency_code"),
            "currency_code",
            "revenue_usd",
        ),
        "revenue_by_country": (
            revenue_by(mart, "country_name"),
            "country_name",
            "revenue_usd",
        ),
        "revenue_by_day": (revenue_by(mart, "full_date"), "full_date", "revenue_usd"),
        "top_products": (top_products(mart), "product_id", "revenue_usd"),
    }
    return union_all(
        df.selectExpr(
            f"'{tile}' AS tile",
            f"CAST({label_expr} AS STRING) AS label",
            f"CAST({amount_col} AS {REVENUE_TYPE}) AS amount",
        )
        for tile, (df, label_expr, amount_col) in tile_specs.items()
    )
