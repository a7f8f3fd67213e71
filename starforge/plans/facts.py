"""Transformations that build the sales and exchange rate fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.dates import date_key, parse_month_day_year
from starforge.functions.keys import key_or_unknown, surrogate_key
from starforge.functions.money import AMOUNT_TYPE, line_amount, mean_price
from starforge.functions.ordering import unpack_struct, min_row
from starforge.functions.text import null_if_blank
from starforge.operators import privacy
from starforge.operators.joins import broadcast_if_small, join_lookup
from starforge.plans.calendar import Period
from starforge.plans.dimensions import UNKNOWN_CUSTOMER
from starforge.sources.scratch import materialize

LINE_KEY = ("order_id", "product_id")
FACT_KEY = ("order_id", "source_product_id")

# Attributes taken from an order line's first cart line, listed in sort priority. Omitting the
# last two does not affect the others and halves the shuffle size.
SALE_ATTRIBUTES = ("order_timestamp", "user_id_db", "store_id", "currency_code")
LINE_ATTRIBUTES = (*SALE_ATTRIBUTES, "ip_address", "current_url")
LINE_COLUMNS = (*LINE_KEY, *LINE_ATTRIBUTES, "order_qty", "unit_price")

# Dimension keys that require a lookup, mapped to their join columns in the order lines.
LOOKUP_JOIN_KEYS = {
    "product_key": ("product_id",),
    "location_key": ("ip_address",),
    "customer_key": ("user_id_db", "order_timestamp"),
}

FACT_COLUMNS = (
    "fact_pk",
    "order_id",
    "source_product_id",
    "product_key",
    "customer_key",
    "date_key",
    "store_key",
    "currency_key",
    "location_key",
    "order_timestamp",
    "ip_address",
    "current_url",
    "currency_code",
    "order_qty",
    "unit_price",
    "sales_amount",
    "rate_to_usd",
    "unit_price_usd",
    "sales_usd_price",
)
# Extra columns stored in the fact so new cart lines can be merged without rereading old ones.
MERGE_COLUMNS = ("user_id_db", "store_id", "line_count", "totals")

# Exact sums used to derive the measures, as (per-line expression, data type of the sum).
_TOTALS = {
    "lines": ("1", "BIGINT"),
    "quantity": ("CAST(order_qty AS DECIMAL(19, 0))", "DECIMAL(29, 0)"),
    "priced": ("int(unit_price IS NOT NULL)", "BIGINT"),
    "prices": ("unit_price", "DECIMAL(27, 2)"),
    "billed": ("int(unit_price IS NOT NULL AND order_qty IS NOT NULL)", "BIGINT"),
    "amount": (line_amount("order_qty", "unit_price"), "DECIMAL(38, 2)"),
}
# Order line measures, all derived from the totals struct.
_MEASURES = {
    "line_count": "totals.lines",
    "order_qty": "try_cast(totals.quantity AS BIGINT)",
    "unit_price": mean_price("totals.prices", "totals.priced"),
    "sales_amount": f"try_cast(totals.amount AS {AMOUNT_TYPE})",
}


def aggregate_order_lines(
    cart_lines: DataFrame, attributes: tuple[str, ...] = LINE_ATTRIBUTES
) -> DataFrame:
    """Aggregate cart lines, including repeated checkouts, to one row per order and product.

    The amount is the sum of each line's quantity times price, so it may differ from the total
    quantity times the mean price.
    """
    return build_mergeable_order_lines(cart_lines, attributes).drop("totals")


def build_mergeable_order_lines(
    cart_lines: DataFrame, attributes: tuple[str, ...] = LINE_ATTRIBUTES
) -> DataFrame:
    """Aggregate like ``aggregate_order_lines``, keeping ``totals`` for ``merge_order_lines``."""
    sum_exprs = {
        name: f"try_sum({line_expr})" for name, (line_expr, _) in _TOTALS.items()
    }
    return _aggregate_by_line_key(cart_lines, attributes, sum_exprs)


def merge_order_lines(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine mergeable order lines as if their cart lines had been aggregated together."""
    columns = (*LINE_KEY, *LINE_ATTRIBUTES, "totals")
    sum_exprs = {name: f"try_sum(totals.{name})" for name in _TOTALS}
    has_overflow = "bool_or(totals.billed > 0 AND totals.amount IS NULL)"
    sum_exprs["amount"] = f"if({has_overflow}, NULL, {sum_exprs['amount']})"
    combined = existing.selectExpr(*columns).union(incoming.selectExpr(*columns))
    return _aggregate_by_line_key(combined, LINE_ATTRIBUTES, sum_exprs)


def _aggregate_by_line_key(
    df: DataFrame, attributes: tuple[str, ...], sum_exprs: dict[str, str]
) -> DataFrame:
    total_exprs = (
        f"try_cast({sum_exprs[name]} AS {dtype}) AS {name}"
        for name, (_, dtype) in _TOTALS.items()
    )
    line_count, *other_measures = _MEASURES
    return (
        df.groupBy(*LINE_KEY)
        .agg(expr(f"{min_row(*attributes)} AS first_line"), *map(expr, total_exprs))
        .selectExpr(
            *LINE_KEY,
            *unpack_struct("first_line", *attributes),
            f"struct({', '.join(_TOTALS)}) AS totals",
        )
        .transform(with_measures)
        .select(*LINE_KEY, line_count, *attributes, *other_measures, "totals")
    )


def with_measures(order_lines: DataFrame) -> DataFrame:
    """Compute the measures of order lines from their ``totals``."""
    return order_lines.withColumns({name: expr(sql) for name, sql in _MEASURES.items()})


def materialize_order_lines(order_lines: DataFrame) -> DataFrame:
    """Materialize mergeable order lines without their derived measures."""
    return materialize(order_lines.drop(*_MEASURES), compact=True)


def with_usd_measures(order_lines: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Join each currency's fixed exchange rate, ignoring its date, and add the USD measures."""
    rates = broadcast_if_small(
        exchange_rates.selectExpr("currency_code", "rate_to_usd")
    )
    return convert_to_usd(order_lines.join(rates, "currency_code", "left"))


def convert_to_usd(df: DataFrame) -> DataFrame:
    """Compute unrounded USD measures from ``rate_to_usd``. They are null if the rate is missing."""
    return df.withColumns(
        {
            "unit_price_usd": expr("unit_price * rate_to_usd"),
            "sales_usd_price": expr("sales_amount * rate_to_usd"),
        }
    )


def with_customer(
    order_lines: DataFrame, versions: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Join order lines to ``customer_versions_at_purchase``, defaulting to the unknown member."""
    fallback_exprs = {
        name: expr(f"if(customer_id IS NULL, {UNKNOWN_CUSTOMER[name]}, {name})")
        for name in versions.columns
        if name in UNKNOWN_CUSTOMER
    }
    joined = join_lookup(
        order_lines, versions, LOOKUP_JOIN_KEYS["customer_key"], keys_like=keys_like
    )
    return joined.withColumns(fallback_exprs)


def with_surrogate_keys(
    order_lines: DataFrame, lookups: Mapping[str, DataFrame], calendar: Period
) -> DataFrame:
    """Add the fact's primary key and dimension keys, using -1 for unknown members.

    ``lookups`` maps keys in ``LOOKUP_JOIN_KEYS`` to tables with one row per natural key. The other
    keys need no join: the store and currency dimensions cover every value in the sales, and the
    date dimension covers the whole calendar. Each lookup may cause one extra scan of
    ``order_lines``.
    """
    df = order_lines
    for key, lookup in lookups.items():
        df = join_lookup(df, lookup, LOOKUP_JOIN_KEYS[key], keys_like=order_lines)
    with_keys = df.selectExpr(
        "*", f"{calendar.day_of('order_timestamp')} AS full_date"
    ).selectExpr(
        f"* EXCEPT (product_id, full_date, {', '.join(lookups)})",
        "product_id AS source_product_id",
        f"{surrogate_key('product_id', 'order_id')} AS fact_pk",
        *(f"{key_or_unknown(key)} AS {key}" for key in lookups),
        f"{key_or_unknown(date_key('full_date'))} AS date_key",
        f"{key_or_unknown(surrogate_key(null_if_blank('store_id')))} AS store_key",
        f"{key_or_unknown(surrogate_key(null_if_blank('currency_code')))} AS currency_key",
    )
    return privacy.tag_column(with_keys, "ip_address", privacy.IP)


def fact_exchange_rate(
    exchange_rates: DataFrame, currencies: DataFrame, calendar: Period
) -> DataFrame:
    """Build one row per fixed exchange rate. Unmatched date and currency keys are null, not -1."""
    currency_keys = currencies.selectExpr("currency_code", "currency_key")
    return (
        exchange_rates.join(broadcast_if_small(currency_keys), "currency_code", "left")
        .selectExpr("*", f"{parse_month_day_year('rate_date')} AS rate_day")
        .selectExpr(
            f"{surrogate_key('currency_code', 'rate_date')} AS exchange_rate_key",
            f"if({calendar.holds('rate_day')}, {date_key('rate_day')}, NULL) AS date_key",
            "currency_key",
            "currency_code",
            "rate_date",
            "rate_to_usd",
        )
    )
