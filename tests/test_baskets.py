"""Compare frequent pair mining with a brute-force count of every pair in every basket."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starforge.operators.baskets import find_frequent_pairs
from tests.helpers import assert_same_rows, make_df


@pytest.mark.parametrize("min_support", [1, 2, 3, 5])
def test_pairs_match_brute_force_with_many_large_baskets(spark, min_support):
    rng = random.Random(min_support)
    items = [f"i{n}" for n in range(40)]
    sizes = [1, 2, 3, 4] * 15 + [5, 9, 9, 20, 33, 40]
    baskets = [sorted(rng.sample(items, size)) for size in sizes]
    support = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = [
        (f"b{n}", name) for n, basket in enumerate(baskets) for name in basket
    ]

    pairs = find_frequent_pairs(
        make_df(spark, "basket string, item string", basket_items),
        min_support,
        large_basket=4,
    )
    assert_same_rows(
        pairs, [(*pair, n) for pair, n in support.items() if n >= min_support]
    )


def test_counts_large_baskets_without_enumerating_all_pairs(spark):
    large_df = spark.range(200_000).selectExpr(
        "string(id % 2) AS basket", "string(id div 2) AS item"
    )
    small_df = make_df(
        spark, "basket string, item string", [("small", "7"), ("small", "8")]
    )
    assert_same_rows(
        find_frequent_pairs(large_df.union(small_df), min_support=3), [("7", "8", 3)]
    )
