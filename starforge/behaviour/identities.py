"""Identity resolution and grouping of stores by shared host, using connected components.

Each node id is a value with a one-letter type prefix, so equal values of different types never
collide.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.text import has_text, normalize_email, null_if_blank
from starforge.operators.components import connected_components
from starforge.operators.joins import join_lookup
from starforge.sources.scratch import materialize

_ACCOUNT_NODE = f"concat('a', {null_if_blank('user_id_db')})"
_EMAIL_NODE = f"concat('e', {normalize_email('email_address')})"
_DEVICE_NODE = f"concat('d', {null_if_blank('device_id')})"


def resolve_identities(events: DataFrame) -> DataFrame:
    """Return each account, email and device as a ``node``, with its identity's id and member counts.

    Identifiers that appear in the same event are linked. The identity id is the lowest account id in
    the component, or null if the component has no account.
    """
    nodes_expr = f"array_compact(array({_ACCOUNT_NODE}, {_EMAIL_NODE}, {_DEVICE_NODE}))"
    edges = (
        events.selectExpr("user_id_db", "email_address", "device_id")
        .distinct()
        .selectExpr(f"{nodes_expr} AS nodes")
        .selectExpr(
            "get(nodes, 0) AS a",
            "explode_outer(nodes) AS b",
            "size(nodes) = 1 AS alone",
        )
        .filter("a != b OR alone")
    )
    return _aggregate_components(
        edges,
        "min(if(sort = 'a', value, NULL)) AS identity_id",
        "count_if(sort = 'a') AS account_count",
        "count_if(sort = 'e') AS email_count",
        "count_if(sort = 'd') AS device_count",
    )


def get_customer_identities(identity_nodes: DataFrame) -> DataFrame:
    """Return each account with its resolved identity."""
    return identity_nodes.filter("sort = 'a'").selectExpr(
        "value AS customer_id",
        "identity_id",
        "account_count",
        "email_count",
        "device_count",
    )


def attribute_guest_orders(
    purchases: DataFrame, sales: DataFrame, identity_nodes: DataFrame
) -> DataFrame:
    """Match each order that has no account to candidate identities by email or device."""
    valid_purchases = purchases.filter("order_id IS NOT NULL")
    guest_orders = (
        valid_purchases.groupBy("order_id")
        .agg(expr(f"bool_or({has_text('user_id_db')}) AS identified"))
        .filter("NOT identified")
    )
    guest_nodes = valid_purchases.filter(f"NOT {has_text('user_id_db')}").selectExpr(
        "order_id", f"explode(array({_EMAIL_NODE}, {_DEVICE_NODE})) AS node"
    )
    identity_lookup = identity_nodes.filter(
        "sort != 'a' AND identity_id IS NOT NULL"
    ).selectExpr("node", "struct(identity_id, account_count) AS identity")
    candidates = (
        join_lookup(guest_nodes, materialize(identity_lookup), ["node"], "inner")
        .groupBy("order_id")
        .agg(
            expr("count(DISTINCT identity) AS candidates"),
            expr("min(identity) AS identity"),
        )
    )
    revenue = sales.groupBy("order_id").agg(expr("sum(sales_usd_price) AS revenue_usd"))
    return (
        guest_orders.join(candidates, "order_id", "left")
        .join(revenue, "order_id", "left")
        .selectExpr(
            "order_id",
            "coalesce(candidates, 0) AS candidate_count",
            "identity.*",
            "revenue_usd",
        )
    )


def group_stores_by_host(stores: DataFrame, store_hosts: DataFrame) -> DataFrame:
    """Assign each store to a group of stores that are transitively linked by shared hosts."""
    store_node = "concat('s', store_id)"
    host_edges = store_hosts.selectExpr(
        f"{store_node} AS a", "concat('h', domain) AS b"
    )
    edges = host_edges.union(
        stores.selectExpr(f"{store_node} AS a", f"{store_node} AS b")
    )
    nodes = _aggregate_components(
        edges,
        "min(if(sort = 's', value, NULL)) AS group_id",
        "count_if(sort = 's') AS store_count",
        "count_if(sort = 'h') AS domain_count",
    )
    return nodes.filter("sort = 's'").selectExpr(
        "value AS store_id", "group_id", "store_count", "domain_count"
    )


def _aggregate_components(edges: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return each node with its type (``sort``), its ``value`` and its component's aggregates."""
    nodes = materialize(connected_components(edges)).selectExpr(
        "*", "left(node, 1) AS sort", "substr(node, 2) AS value"
    )
    components = materialize(nodes.groupBy("component").agg(*map(expr, agg_exprs)))
    return join_lookup(nodes, components, ["component"])
