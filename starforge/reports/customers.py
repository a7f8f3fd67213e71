"""Value and retention reports for identified customers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starforge.functions.dates import week_start
from starforge.functions.money import revenue_or_zero
from starforge.operators.ranking import with_rank
from starforge.sources.scratch import materialize


def compute_rfm(customer_sales: DataFrame) -> DataFrame:
    """Compute each customer's first and last order dates, recency, distinct orders and revenue.

    Recency is measured in days, relative to the latest order date across all customers.
    """
    customers = materialize(
        customer_sales.groupBy("customer_id").agg(
            expr("min(full_date) AS first_day"),
            expr("max(full_date) AS last_day"),
            expr("count(DISTINCT order_id) AS order_count"),
            expr(f"{revenue_or_zero('sum(sales_usd_price)')} AS revenue_usd"),
        )
    )
    return customers.withColumn(
        "today", customers.selectExpr("max(last_day)").scalar()
    ).selectExpr(
        "customer_id",
        "first_day",
        "last_day",
        "CAST(datediff(today, last_day) AS BIGINT) AS recency_days",
        "order_count",
        "revenue_usd",
    )


def rank_by_revenue(customer_sales: DataFrame) -> DataFrame:
    """Return each customer's RFM metrics and revenue rank. Ties share a rank."""
    return with_rank(compute_rfm(customer_sales), "revenue_usd", "revenue_rank")


def build_weekly_cohorts(customer_sales: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts defined by first order week."""
    weekly_spend = customer_sales.groupBy(
        "customer_id", expr(f"{week_start('full_date')} AS week")
    ).agg(expr("sum(sales_usd_price) AS spent"))
    return (
        weekly_spend.selectExpr(
            "*", "min(week) OVER (PARTITION BY customer_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week", expr("datediff(week, cohort_week) div 7 AS weeks_later")
        )
        .agg(expr("count(*) AS active_customers"), expr("sum(spent) AS revenue_usd"))
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_week) AS cohort_size"
        )
        .selectExpr(
            "cohort_week",
            "weeks_later",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "revenue_usd",
        )
    )
