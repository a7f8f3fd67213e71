"""Product recommendations based on similar customers' purchases and overall popularity.

Label propagation on the customer-product graph groups products into clusters (``family``) and
assigns each customer a favourite cluster. Each iteration uses every purchase at linear cost,
whereas generating product pairs for a shared account would be quadratic. Recommendations are the
exact top k under the model and require no cross join of customers and products.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.text import has_text
from starforge.operators.joins import join_lookup
from starforge.operators.ranking import top_k, with_rank
from starforge.sources.scratch import materialize

NUM_ITERATIONS = 6
# A cluster must be this many times as frequent in a purchase history as it is overall to score
# positively. This prevents best sellers from collapsing all products into one cluster.
RESOLUTION = 8
# Weight of a product's own purchase in the vote for its current cluster.
INERTIA = 0.2
# Pseudocount added to each cluster's customer count, so one chance purchase does not score highly.
SHRINKAGE = 10

# Sentinel for the cluster containing all customers. It cannot collide, as no product id is blank.
_GLOBAL_CLUSTER = "''"


def recommend(items: DataFrame, k: int = 5, piece: int = 1000) -> DataFrame:
    """Return the top k unpurchased products for each customer in the cart items.

    A product's score is its purchase rate among customers with the same favourite cluster, or
    among all customers if that is higher. Candidates for long purchase histories are generated in
    chunks of size ``piece``, which does not affect the result.
    """
    purchases = materialize(
        items.filter(f"{has_text('user_id_db')} AND {has_text('product_id')}")
        .selectExpr("user_id_db AS customer_id", "product_id")
        .distinct()
    )
    customers = materialize(
        purchases.groupBy("customer_id").agg(expr("count(*) AS products"))
    )
    products = materialize(
        purchases.groupBy("product_id").agg(expr("count(*) AS buyers"))
    )
    purchases = materialize(join_lookup(purchases, customers, ["customer_id"]))

    baseline_sql = f"{RESOLUTION} * volume / {max(purchases.count(), 1)}"
    clusters = products.selectExpr("*", "product_id AS family")
    favourites = _find_favourite_clusters(purchases, clusters, baseline_sql)
    for _ in range(NUM_ITERATIONS):
        clusters = _reassign_product_clusters(
            purchases, clusters, favourites, baseline_sql
        )
        favourites = _find_favourite_clusters(purchases, clusters, baseline_sql)

    audience_sizes = materialize(
        favourites.groupBy("favourite").agg(expr("count(*) AS fans"))
    )
    grouped = join_lookup(purchases, favourites, ["customer_id"]).groupBy(
        "favourite", "product_id"
    )
    cluster_rates = join_lookup(
        grouped.count(), audience_sizes, ["favourite"], keys_like=favourites
    ).selectExpr(
        "favourite AS family", "product_id", f"count / (fans + {SHRINKAGE}) AS share"
    )
    num_customers = max(customers.count(), 1)
    global_rates = products.selectExpr(
        _GLOBAL_CLUSTER, "product_id", f"buyers / {num_customers}"
    )
    audiences = favourites.selectExpr(
        "customer_id",
        "products",
        f"explode(array(favourite, {_GLOBAL_CLUSTER})) AS family",
    )
    candidates = (
        _get_top_candidates(audiences, cluster_rates.union(global_rates), k, piece)
        .groupBy("customer_id", "product_id")
        .agg(expr("max(share) AS score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    return top_k(candidates, "score", "product_id", k, per=["customer_id"]).selectExpr(
        "customer_id", "position", "product_id", "score"
    )


def _find_favourite_clusters(
    purchases: DataFrame, clusters: DataFrame, baseline_sql: str
) -> DataFrame:
    """Return each customer's ``favourite`` cluster, its ``volume`` and their purchase count in it."""
    volumes = materialize(clusters.groupBy("family").agg(expr("sum(buyers) AS volume")))
    purchase_counts = (
        join_lookup(purchases, clusters, ["product_id"])
        .groupBy("customer_id", "products", "family")
        .agg(expr("count(*) AS hold"))
    )
    # Among equally overrepresented clusters, prefer the larger: others are more likely to share it.
    affinity_sql = f"(hold / products - {baseline_sql}) * log1p(volume)"
    return materialize(
        join_lookup(purchase_counts, volumes, ["family"])
        .groupBy("customer_id", "products")
        .agg(
            expr(
                f"max(struct({affinity_sql}, xxhash64(family), family, volume, hold)) AS best"
            )
        )
        .selectExpr(
            "* EXCEPT (best)", "best.family AS favourite", "best.volume", "best.hold"
        )
    )


def _reassign_product_clusters(
    purchases: DataFrame, clusters: DataFrame, favourites: DataFrame, baseline_sql: str
) -> DataFrame:
    """Reassign each product to the cluster its buyers favour, ignoring single-product customers."""
    labelled = join_lookup(purchases.filter("products > 1"), clusters, ["product_id"])
    adjusted_count_sql = f"hold - if(favourite = family, 1 - {INERTIA}D, 0)"
    votes = materialize(
        join_lookup(
            labelled, favourites.drop("products"), ["customer_id"], keys_like=purchases
        ).groupBy("product_id", "favourite", "volume")
        # Round so that floating-point summation order cannot affect tie-breaking.
        .agg(expr(f"round(sum(({adjusted_count_sql}) / products), 9) AS vote"))
    )
    vote_totals = votes.groupBy("product_id").agg(
        expr("round(sum(vote), 9) AS turnout")
    )
    sort_key = (
        f"struct(vote - turnout * {baseline_sql}, xxhash64(favourite), favourite)"
    )
    votes_by_product = join_lookup(votes, vote_totals, ["product_id"]).groupBy(
        "product_id"
    )
    assignments = votes_by_product.agg(expr(f"max({sort_key}).favourite AS chosen"))
    joined = clusters.join(assignments, "product_id", "left")
    return materialize(
        joined.withColumn("family", expr("coalesce(chosen, family)")).drop("chosen")
    )


def _get_top_candidates(
    audiences: DataFrame, scores: DataFrame, k: int, piece: int
) -> DataFrame:
    """Return enough top products per customer and cluster to leave k after excluding purchases.

    Each cluster is contiguous in one global ranking, so its top products form a range of ranks.
    """
    keyed_scores = materialize(
        scores.selectExpr("*", "struct(family, share) AS standing")
    )
    ranked = materialize(
        with_rank(keyed_scores, "standing", "place", tie_breaker="product_id")
    )
    bounds = ranked.groupBy("family").agg(
        expr("min(place) AS first"), expr("max(place) AS last")
    )
    candidate_ranks = (
        join_lookup(audiences, materialize(bounds), ["family"])
        .withColumn("last", expr(f"least(last, first + products + {k - 1})"))
        .selectExpr("*", f"explode(sequence(first, last, {piece})) AS start")
        .repartition("customer_id", "start")
        .selectExpr(
            "*", f"explode(sequence(start, least(start + {piece - 1}, last))) AS place"
        )
    )
    return join_lookup(
        candidate_ranks, ranked.select("place", "product_id", "share"), ["place"]
    )
