"""Queries that train and apply machine learning models on a directory of raw tables."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starforge.functions.dates import timestamp_literal
from starforge.learning import (
    anomalies,
    categories,
    forecast,
    recommendations,
    segments,
)
from starforge.plans import live, staging
from starforge.plans.models import Models
from starforge.reports.customers import compute_rfm
from starforge.sources.raw import Sources

# By default, the final weeks of sales are held out for evaluation.
TRAIN_BEFORE = datetime(2020, 5, 22, tzinfo=timezone.utc)
FORECAST_FROM = date(2020, 5, 29)


def predict_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's predicted category, crawled category and train/test split."""
    return categories.predict_categories(Models(Sources(spark, source_dir)).dim_product)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each identified customer's RFM metrics and assign one of five segments."""
    sales = live.build_customer_sales(Models(Sources(spark, source_dir)))
    return segments.segment_customers(compute_rfm(sales))


def product_recommendations(
    spark: SparkSession, source_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Return five ranked recommendations per customer, excluding products already purchased."""
    items = staging.cart_items(Sources(spark, source_dir)["raw_events"])
    train_df = items.filter(f"order_timestamp < {timestamp_literal(train_before)}")
    return recommendations.recommend(train_df)


def forecast_store_revenue(
    spark: SparkSession, source_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast a week of daily revenue per store, alongside actual and prior-week revenue."""
    return forecast.forecast_week(
        live.mart(Models(Sources(spark, source_dir))), first_day
    )


def order_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each order for quantity, price, currency and location anomalies, for manual review."""
    models = Models(Sources(spark, source_dir))
    return anomalies.score_orders(live.mart(models, places=True), models.dim_product)
