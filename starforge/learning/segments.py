"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_RFM_COLUMNS = ("recency_days", "order_count", "revenue_usd")


def segment_customers(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a zero-based k-means cluster id.

    Features are log-transformed and standardized so that neither revenue nor a few very large
    accounts dominate the clustering. The cluster count is capped at the number of distinct points.
    """
    customers = customers.selectExpr("customer_id", *_RFM_COLUMNS)
    log_features = ", ".join(
        f"log1p(greatest(CAST({name} AS DOUBLE), 0))" for name in _RFM_COLUMNS
    )
    (num_distinct,) = customers.selectExpr(
        f"approx_count_distinct(xxhash64({log_features}))"
    ).first()
    if num_distinct < 2:
        return customers.selectExpr("*", "0 AS segment")
    points = customers.withColumn(
        "point", array_to_vector(expr(f"array({log_features})"))
    )
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=min(num_segments, num_distinct),
            seed=seed,
            tol=0.01,
            predictionCol="segment",
        ),
    ]
    return (
        Pipeline(stages=stages).fit(points).transform(points).drop("point", "features")
    )
