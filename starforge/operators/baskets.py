"""Exact support counts for frequent item pairs, without enumerating all pairs in large baskets.

Uses prefix filtering, as in set-similarity joins. For each item, up to ``min_support - 1`` of its
largest baskets above the size threshold are deferred (excluded from candidate generation). If two
items share ``min_support`` baskets, neither can defer the smallest, so every frequent pair is still
a candidate. Deferred baskets are then only probed to complete the candidates' counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.operators.joins import join_lookup
from starforge.operators.ranking import top_k
from starforge.sources.scratch import materialize

LARGE_BASKET_THRESHOLD = 32


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``(item_a < item_b, support)`` that share at least ``min_support`` baskets.

    ``basket_items`` must hold distinct non-null ``(basket, item)`` rows and is read several times.
    """
    basket_sizes = basket_items.groupBy("basket").agg(expr("count(*) AS size"))
    large_baskets = materialize(basket_sizes.filter(f"size > {large_basket}"))
    small_basket_items = join_lookup(
        basket_items, large_baskets, ["basket"], "left_anti"
    )
    large_basket_items = materialize(
        join_lookup(basket_items, large_baskets, ["basket"], "inner")
    )
    deferred = materialize(
        top_k(large_basket_items, "size", "basket", min_support - 1, per=["item"])
        .groupBy("item")
        .agg(expr("collect_list(basket) AS held"))
    )
    prefix_items = small_basket_items.selectExpr(
        "basket", "item", "1L AS blocks"
    ).union(
        _exclude_deferred_items(large_basket_items, deferred, block_size=large_basket)
    )
    candidates = (
        _generate_pairs_by_tile(prefix_items).groupBy("item_a", "item_b").count()
    )
    for side in "ab":
        candidates = join_lookup(
            candidates,
            deferred.selectExpr(f"item AS item_{side}", f"held AS held_{side}"),
            [f"item_{side}"],
            keys_like=basket_items.selectExpr(f"item AS item_{side}"),
        )
    return _add_deferred_support(candidates, large_basket_items, min_support)


def _exclude_deferred_items(
    large_basket_items: DataFrame, deferred: DataFrame, block_size: int
) -> DataFrame:
    """Drop deferred items from large baskets and add each basket's block count."""
    remaining = join_lookup(large_basket_items, deferred, ["item"]).filter(
        "array_contains(held, basket) IS NOT TRUE"
    )
    block_counts = materialize(
        remaining.groupBy("basket").agg(
            expr(f"ceil(count(*) / {block_size}) AS blocks")
        )
    )
    return join_lookup(remaining, block_counts, ["basket"]).selectExpr(
        "basket", "item", "blocks"
    )


def _generate_pairs_by_tile(prefix_items: DataFrame) -> DataFrame:
    """Generate each basket's item pairs, distributing pairs of blocks across tasks."""
    blocks = prefix_items.groupBy(
        "basket", "blocks", expr("pmod(xxhash64(item), blocks) AS block")
    ).agg(expr("collect_list(item) AS items"))
    same_block_tiles = blocks.selectExpr(
        "items AS these", "items AS those", "true AS same_block"
    )
    cross_block_tiles = (
        blocks.selectExpr(
            "*", "explode(array_remove(sequence(0, blocks - 1), block)) AS other"
        )
        .groupBy("basket", expr("least(block, other)"), expr("greatest(block, other)"))
        .agg(expr("collect_list(items) AS sides"))
        .selectExpr(
            "get(sides, 0) AS these", "get(sides, 1) AS those", "false AS same_block"
        )
    )
    return (
        same_block_tiles.unionByName(cross_block_tiles)
        .selectExpr("explode(these) AS this", "those", "same_block")
        .selectExpr("this", "explode(those) AS that", "same_block")
        .filter("this < that OR NOT same_block")
        .selectExpr("least(this, that) AS item_a", "greatest(this, that) AS item_b")
    )


def _add_deferred_support(
    candidates: DataFrame, large_basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Complete the support counts by probing each item's deferred baskets for the other item."""
    probes_sql = """concat(
        transform(held_a, basket -> struct(basket, item_b AS item)),
        transform(array_except(held_b, held_a), basket -> struct(basket, item_a AS item))
    )"""
    probes = materialize(
        candidates.withColumns(
            {c: expr(f"coalesce({c}, array())") for c in ("held_a", "held_b")}
        )
        .selectExpr("item_a", "item_b", "count", f"{probes_sql} AS questions")
        .filter(f"count + size(questions) >= {min_support}")
        .selectExpr("item_a", "item_b", "count", "inline_outer(questions)")
    )
    return (
        join_lookup(probes, large_basket_items, ["basket", "item"])
        .groupBy("item_a", "item_b")
        .agg(expr("max(count) + count(size) AS support"))
        .filter(f"support >= {min_support}")
    )
