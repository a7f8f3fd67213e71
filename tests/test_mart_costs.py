"""Test the shuffle cost of the sales mart's dimension joins."""

from starforge.operators.joins import BROADCAST_LIMIT_SETTING
from starforge.plans.mart import MEASURES, DIMENSION_JOINS, mart_sales
from tests.helpers import NO_BROADCASTS, explain_plan, with_settings


def test_small_dimension_attributes_are_not_shuffled(spark):
    def make_range_df(row_count, *columns):
        return spark.range(row_count).selectExpr(
            *(f"id + 1 AS {name}" for name in columns)
        )

    join_keys = [key for key, _ in DIMENSION_JOINS.values()]
    fact_df = make_range_df(
        100, "fact_pk", "order_id", "order_timestamp", *join_keys, *MEASURES
    )
    dimensions = {
        name: make_range_df(5000 if name == "dim_product" else 5, key, *attributes)
        for name, (key, attributes) in DIMENSION_JOINS.items()
    }
    with with_settings(spark, NO_BROADCASTS | {BROADCAST_LIMIT_SETTING: "2000"}):
        mart_df = mart_sales(fact_df, dimensions)
        shuffles = [
            node
            for node in explain_plan(mart_df).split("\n\n")
            if ") Exchange\n" in node
        ]
        assert mart_df.selectExpr("count(product_name)", "count(day_name)").first() == (
            100,
            5,
        )
    assert shuffles and not any("day_name" in node for node in shuffles)
