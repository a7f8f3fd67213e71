"""Market basket analysis of products that are frequently bought together."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.text import has_text
from starforge.operators.baskets import find_frequent_pairs
from starforge.operators.joins import join_lookup
from starforge.sources.scratch import materialize


def find_product_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items = materialize(
        items.filter(f"{has_text('order_id')} AND {has_text('product_id')}")
        .selectExpr("order_id AS basket", "product_id AS item")
        .distinct()
    )
    order_counts = basket_items.groupBy("item").agg(expr("count(*) AS orders"))
    frequent_items = materialize(order_counts.filter(f"orders >= {min_orders}"))
    pairs = find_frequent_pairs(
        join_lookup(basket_items, frequent_items, ["item"], "left_semi"), min_orders
    )
    for side in "ab":
        side_counts = frequent_items.selectExpr(
            f"item AS item_{side}", f"orders AS orders_{side}"
        )
        side_keys = basket_items.selectExpr(f"item AS item_{side}")
        pairs = join_lookup(pairs, side_counts, [f"item_{side}"], keys_like=side_keys)
    total_orders = basket_items.selectExpr(
        "CAST(count(DISTINCT basket) AS DOUBLE)"
    ).scalar()
    return pairs.withColumn("all_orders", total_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "support AS pair_orders",
        "orders_a",
        "orders_b",
        "support * all_orders / (CAST(orders_a AS DOUBLE) * orders_b) AS lift",
    )
