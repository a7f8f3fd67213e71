"""Reports of data issues to fix upstream in the lookups, the crawler or the storefront."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.keys import UNKNOWN_KEY
from starforge.functions.money import total_amount
from starforge.functions.text import normalize_email, strip_whitespace, strip_to_null
from starforge.functions.urls import contains_email, strip_query
from starforge.operators.joins import broadcast_if_small
from starforge.plans.staging import IS_CHECKOUT

REJECTION_RULES = {
    "no_order_id": "order_id IS NULL",
    "no_timestamp": "order_timestamp IS NULL",
    "no_product_id": "product_id IS NULL",
    "bad_quantity": "order_qty IS NULL OR order_qty <= 0",
    "no_price": "unit_price IS NULL",
    "no_currency": "currency_code IS NULL",
}


def with_rejection_reasons(lines: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated rejection reasons, empty for valid lines."""
    reason_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in REJECTION_RULES.items()
    )
    return lines.selectExpr("*", f"concat_ws(',', {reason_exprs}) AS reasons")


def propose_url_currencies(items: DataFrame, url_currency: DataFrame) -> DataFrame:
    """Propose each checkout URL's most frequent currency symbol and compare it with the lookup."""
    symbol_counts = (
        items.filter("current_url IS NOT NULL")
        .groupBy(
            "current_url", expr(f"{strip_to_null('raw_product_currency')} AS symbol")
        )
        .agg(expr("count(*) AS lines"))
    )
    url_stats = symbol_counts.groupBy("current_url").agg(
        expr(
            "min(if(symbol IS NULL, NULL, struct(-lines AS rank, symbol, lines))) AS best"
        ),
        expr("sum(if(symbol IS NULL, 0, lines)) AS marked_lines"),
        expr("sum(if(symbol IS NULL, lines, 0)) AS blank_lines"),
    )
    existing_lookup = url_currency.selectExpr(
        "current_url",
        "true AS listed",
        f"{strip_whitespace('product_currency')} AS kept_symbol",
    )
    status_expr = """CASE
        WHEN listed IS NULL THEN 'new' WHEN kept_symbol = best.symbol THEN 'agrees' ELSE 'differs'
    END"""
    return (
        url_stats.filter("best IS NOT NULL")
        .join(broadcast_if_small(existing_lookup), "current_url", "left")
        .selectExpr(
            "current_url",
            "best.symbol AS proposed_symbol",
            "best.lines AS supporting_lines",
            "marked_lines - best.lines AS other_lines",
            "blank_lines",
            f"{status_expr} AS status",
        )
    )


def find_unparseable_prices(lines: DataFrame) -> DataFrame:
    """Group unparseable prices by symbol and pattern, masking digits as 9 and words as ``a``."""
    pattern_expr = (
        r"regexp_replace(regexp_replace(product_price, '[0-9]', '9'), r'\p{L}+', 'a')"
    )
    return (
        lines.filter("unit_price IS NULL")
        .groupBy(expr(f"{pattern_expr} AS price_shape"), "product_currency")
        .agg(expr("count(*) AS line_count"), expr("min(product_price) AS example"))
    )


def find_currency_gaps(lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Find currency symbols and codes that cannot be converted to USD, and which lookup failed."""
    currencies_with_rates = exchange_rates.filter("rate_to_usd IS NOT NULL").selectExpr(
        "currency_code"
    )
    problem_expr = """CASE
        WHEN product_currency IS NULL THEN 'no_symbol'
        WHEN currency_code IS NULL THEN 'no_rule'
        ELSE 'no_rate'
    END"""
    return (
        lines.groupBy("product_currency", "currency_code")
        .agg(
            expr("count(*) AS line_count"),
            expr(
                f"{total_amount('order_qty', 'unit_price', 'DECIMAL(38, 2)')} AS local_amount"
            ),
        )
        .join(broadcast_if_small(currencies_with_rates), "currency_code", "left_anti")
        .selectExpr(
            f"{problem_expr} AS problem",
            "product_currency",
            "* EXCEPT (product_currency)",
        )
    )


def find_catalog_gaps(
    sales: DataFrame, products: DataFrame, staged_recrawls: DataFrame
) -> DataFrame:
    """Find sold products missing from the product dimension and flag those found by a recrawl."""
    product_sales = (
        sales.filter("source_product_id IS NOT NULL")
        .groupBy("source_product_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(sales_usd_price) AS revenue_usd"),
            expr("min(order_timestamp) AS first_sold"),
            expr("max(order_timestamp) AS last_sold"),
        )
    )
    join_key_expr = "product_id AS source_product_id"
    catalog_ids = products.filter(f"product_key != {UNKNOWN_KEY}").selectExpr(
        join_key_expr
    )
    recrawled_ids = staged_recrawls.selectExpr(
        join_key_expr, "true AS found_later"
    ).distinct()
    return (
        product_sales.join(catalog_ids, "source_product_id", "left_anti")
        .join(recrawled_ids, "source_product_id", "left")
        .fillna({"found_later": False})
    )


def find_email_leaks(events: DataFrame) -> DataFrame:
    """Return checkouts whose URL contains the customer's email, each with a sanitized URL."""
    return (
        events.filter(IS_CHECKOUT)
        .filter("contains(current_url, '@') OR contains(current_url, '%40')")
        .selectExpr(
            "*",
            f"{normalize_email('email_address')} AS email",
            f"{strip_query('current_url')} AS page",
        )
        .filter(f"contains(email, '@') AND {contains_email('current_url', 'email')}")
        .selectExpr(
            "_id AS event_id",
            "store_id",
            f"if({contains_email('page', 'email')}, NULL, page) AS safe_url",
        )
        .distinct()
    )
