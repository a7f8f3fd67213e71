"""Histogram-based anomaly scoring for orders."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.operators.joins import join_lookup
from starforge.sources.scratch import materialize


class AnomalyFeature(NamedTuple):
    """SQL expressions for a sale's peer group and its bin in that group's histogram."""

    peers: str
    label: str
    doublings: str = "NULL"


def _numeric_feature(peer_group: str, value_expr: str) -> AnomalyFeature:
    """Build a feature that bins a number by its sign and, if positive, by its rounded log2."""
    return AnomalyFeature(
        peer_group, f"string(sign({value_expr}))", f"round(log2({value_expr}))"
    )


ANOMALY_FEATURES = {
    "quantity": _numeric_feature("NULL", "order_qty"),
    "price": _numeric_feature(
        "string(list_price IS NULL)", "unit_price_usd / coalesce(list_price, 1)"
    ),
    "currency": AnomalyFeature("store_id", "currency_code"),
    "place": AnomalyFeature("store_id", "country_name"),
}

_BIN_COLUMNS = ("trait", *AnomalyFeature._fields)
_REQUIRED_COLUMNS = (
    "order_id",
    "source_product_id",
    "order_qty",
    "unit_price_usd",
    "sales_usd_price",
    "store_id",
    "currency_code",
    "country_name",
)


def score_orders(mart: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order's revenue, per-feature scores, overall anomaly score and top feature.

    A feature's score is the maximum over the order's lines. The overall score is the L2 norm of the
    feature scores, so one extreme feature outweighs several mild ones. Prices are scored relative to
    list prices.
    """
    sales = materialize(
        mart.filter("order_id IS NOT NULL").selectExpr(*_REQUIRED_COLUMNS)
    )
    list_prices = products.filter(
        "price >= 0.01 AND price < double('infinity')"
    ).selectExpr("product_id AS source_product_id", "price AS list_price")
    stack_args = ", ".join(
        f"'{name}', {', '.join(feature)}" for name, feature in ANOMALY_FEATURES.items()
    )
    features = join_lookup(sales, list_prices, ["source_product_id"]).selectExpr(
        "order_id",
        "sales_usd_price",
        f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS ({', '.join(_BIN_COLUMNS)})",
    )
    sum_of_squares = " + ".join(f"pow({name}_score, 2)" for name in ANOMALY_FEATURES)
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS trait)" for name in ANOMALY_FEATURES
    )
    return (
        join_lookup(
            features, materialize(_score_bins(features)), _BIN_COLUMNS, null_safe=True
        )
        .groupBy("order_id")
        .agg(
            expr("sum(sales_usd_price) FILTER (WHERE trait = 'price') AS revenue_usd"),
            *(
                expr(f"max(if(trait = '{name}', score, 0)) AS {name}_score")
                for name in ANOMALY_FEATURES
            ),
        )
        .selectExpr(
            "*",
            f"sqrt({sum_of_squares}) AS anomaly_score",
            f"greatest({score_structs}).trait AS main_reason",
        )
    )


def _score_bins(features: DataFrame) -> DataFrame:
    """Score each bin as -log2 of its peer group share plus its log2-scale distance from the mean."""
    peer_window = "OVER (PARTITION BY trait, peers)"
    rarity = f"log2(sum(count) {peer_window} / count)"
    mean = (
        f"sum(doublings * count) {peer_window} "
        f"/ sum(if(doublings IS NULL, NULL, count)) {peer_window}"
    )
    bins = features.groupBy(*_BIN_COLUMNS).count()
    return bins.selectExpr(
        *_BIN_COLUMNS, f"{rarity} + coalesce(abs(doublings - {mean}), 0) AS score"
    )
