"""Check which columns the sales fact joins shuffle."""

from starforge import Models
from tests.helpers import (
    APRIL_FIRST,
    checkout,
    item,
    explain_plan,
    collect_tuples,
    write_sources,
)


def test_measures_are_derived_after_key_lookups(spark, tmp_path, no_broadcasts):
    events = [checkout("1", APRIL_FIRST, item(amount=2), item(price="20.00"))]
    fact = Models(write_sources(spark, tmp_path, raw_events=events)).fact_sales
    shuffles = [
        node for node in explain_plan(fact).split("\n\n") if ") Exchange\n" in node
    ]
    lookup_shuffles = [node for node in shuffles if "_salt" in node]
    assert lookup_shuffles and not any(
        "sales_amount" in node for node in lookup_shuffles
    )
    measures = fact.select("line_count", "order_qty", "unit_price", "sales_amount")
    assert collect_tuples(measures) == [(2, 3, 15, 40)]
