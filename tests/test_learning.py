"""Evaluate the machine learning models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from starforge import Models, Sources
from starforge.learning import forecast, queries, recommendations
from starforge.plain_sql import build_standalone_sql
from starforge.plans import live
from tests.helpers import (
    APRIL_FIRST,
    assert_same_rows,
    checkout,
    get_documented_columns,
    make_df,
    item,
    create_sql_connection,
    collect_tuples,
    write_sources,
)

QUERIES = [
    queries.predict_product_category,
    queries.customer_segments,
    queries.product_recommendations,
    queries.forecast_store_revenue,
    queries.order_anomaly_scores,
]


@pytest.fixture(scope="module")
def shop_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize("query", QUERIES)
def test_edge_case_rows_get_valid_predictions(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    assert result_df.dtypes == get_documented_columns(query.__name__)
    predictions = [row[-1] for row in collect_tuples(result_df)]
    assert predictions and None not in predictions
    assert all(
        math.isfinite(p) and p >= 0 for p in predictions if not isinstance(p, str)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert collect_tuples(query(spark, write_sources(spark, tmp_path).folder)) == []


def test_category_classifier_meets_holdout_accuracy_threshold(spark, shop_dir):
    products = collect_tuples(queries.predict_product_category(spark, shop_dir))
    split_counts = Counter(split for _, _, split, _ in products)
    correct_count = sum(
        actual == predicted
        for _, actual, split, predicted in products
        if split == "test"
    )
    assert split_counts["test"] / (
        split_counts["test"] + split_counts["train"]
    ) == pytest.approx(0.2, abs=0.05)
    assert correct_count / split_counts["test"] >= 0.6
    train_labels = {actual for _, actual, split, _ in products if split == "train"}
    assert {predicted for *_, predicted in products} <= train_labels


@pytest.mark.parametrize("label", [None, "Rings"])
def test_category_classifier_handles_no_features_and_at_most_one_label(
    spark, tmp_path, label
):
    catalog = [
        {"candidate_product_id": str(n), "category_name": label} for n in range(6)
    ]
    source_dir = write_sources(spark, tmp_path, raw_products=catalog).folder
    predictions_df = queries.predict_product_category(spark, source_dir).select(
        "predicted_category"
    )
    assert collect_tuples(predictions_df) == [(label,)] * 6


def test_segments_form_compact_clusters(spark, shop_dir):
    customers = collect_tuples(queries.customer_segments(spark, shop_dir))
    features = np.log1p(np.array([row[1:4] for row in customers], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in customers])
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    assert ((features - centroids[segments]) ** 2).sum() <= (features**2).sum() / 2


@pytest.mark.parametrize("amounts", [[1], [1, 1, 1], [1, 5], [1, 5, 5, 9]])
def test_small_input_gets_one_segment_per_distinct_feature_vector(
    spark, tmp_path, amounts
):
    events = [
        checkout(str(n), APRIL_FIRST, item(amount=amount), user_id_db=str(n))
        for n, amount in enumerate(amounts)
    ]
    source_dir = write_sources(spark, tmp_path, raw_events=events).folder
    assignments = collect_tuples(
        queries.customer_segments(spark, source_dir).select("revenue_usd", "segment")
    )
    assert len(assignments) == len(amounts)
    assert sorted(segment for _, segment in set(assignments)) == list(
        range(len(set(amounts)))
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, shop_dir
):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    lines = create_sql_connection(shop_dir).sql(
        build_standalone_sql("stg_checkout_lines")
    )
    purchases = lines.select("user_id_db", "product_id", "order_timestamp").fetchall()
    for customer, product, ts in purchases:
        if ts and (customer or "").strip() and (product or "").strip():
            is_train = ts < queries.TRAIN_BEFORE.replace(tzinfo=None)
            (train_purchases if is_train else test_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_customer = defaultdict(list)
    for customer, *rec in sorted(
        collect_tuples(queries.product_recommendations(spark, shop_dir))
    ):
        recs_by_customer[customer].append(rec)
    assert recs_by_customer.keys() == train_purchases.keys()

    hits = best_seller_hits = 0
    for customer, purchased in train_purchases.items():
        positions, products, scores = zip(*recs_by_customer[customer])
        assert positions == (1, 2, 3, 4, 5) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(products) & (buyer_counts.keys() - purchased)) == 5
        hits += not test_purchases[customer].isdisjoint(products)
        best_sellers = islice(
            (product for product in ranked_products if product not in purchased), 5
        )
        best_seller_hits += not test_purchases[customer].isdisjoint(best_sellers)
    assert hits > 1.5 * best_seller_hits


def test_recommends_remaining_products_to_customer_who_bought_nearly_all(
    spark, tmp_path
):
    events = [
        checkout(
            "1",
            APRIL_FIRST,
            *(item(f"a{n}") for n in range(2500)),
            user_id_db="showroom",
        ),
        checkout("2", APRIL_FIRST, item("y"), item("z"), user_id_db="other"),
    ]
    source_dir = write_sources(spark, tmp_path, raw_events=events).folder
    recs_df = queries.product_recommendations(spark, source_dir).filter(
        "customer_id = 'showroom'"
    )
    assert_same_rows(recs_df.select("position", "product_id"), [(1, "y"), (2, "z")])


def test_chunk_size_does_not_affect_recommendations(spark):
    purchases = [("showroom", f"p{n}") for n in range(1500) if n % 50]
    purchases += [
        (f"c{n}", f"p{n * 3 + offset}") for n in range(500) for offset in range(7)
    ]
    purchases_df = make_df(spark, "user_id_db string, product_id string", purchases)
    unchunked_df, chunked_df = (
        recommendations.recommend(purchases_df, piece=size) for size in (10**6, 7)
    )
    assert unchunked_df.count() == 501 * 5
    assert_same_rows(chunked_df, unchunked_df)


def test_forecast_includes_oldest_week(spark):
    start = date(2020, 12, 1)

    def get_forecast_total(oldest_usd: int) -> float:
        schema = "store_id string, full_date date, order_qty long, sales_usd_price long"
        daily_sales = [
            ("s1", start - timedelta(weeks=n), 1, usd)
            for n, usd in [(40, oldest_usd), (1, 100)]
        ]
        forecast_df = forecast.forecast_week(make_df(spark, schema, daily_sales), start)
        return forecast_df.selectExpr("sum(forecast_usd)").first()[0]

    assert (get_forecast_total(100), get_forecast_total(50)) == (100, 75)


def test_forecast_beats_seasonal_naive_baseline(spark, shop_dir):
    errors_df = queries.forecast_store_revenue(spark, shop_dir).selectExpr(
        "sum(abs(forecast_usd - actual_usd))",
        "double(sum(abs(last_week_usd - actual_usd)))",
    )
    forecast_error, last_week_error = errors_df.first()
    assert forecast_error < last_week_error


def test_forecast_does_not_leak_future_data(spark, shop_dir):
    mart_df = live.mart(Models(Sources(spark, shop_dir)))
    with_future_df, without_future_df = (
        forecast.forecast_week(df, date(2020, 5, 1)).drop("actual_usd")
        for df in (mart_df, mart_df.filter("full_date < DATE '2020-05-01'"))
    )
    assert_same_rows(with_future_df, without_future_df)


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    def make_order(order_id, ip="home", **overrides):
        return checkout(order_id, APRIL_FIRST, item(**overrides), ip=ip)

    normal_orders = [
        make_order(str(n), amount=1 + n % 2, price=f"{9 + n % 3}.00")
        for n in range(200)
    ]
    anomalous_orders = [
        make_order("quantity", amount=9999),
        make_order("price", price="0.01"),
        make_order("currency", currency="£"),
        make_order("place", ip="abroad"),
    ]
    sources = write_sources(
        spark,
        tmp_path,
        raw_events=normal_orders + anomalous_orders,
        raw_products=[{"candidate_product_id": "p1", "price": 20.0}],
        raw_ip_locations=[
            {"ip": location, "country_code": location, "country_name": location}
            for location in ("home", "abroad")
        ],
        currency_rules=[
            {"rule_no": rule_no, "symbol": symbol, "currency_code": symbol}
            for rule_no, symbol in enumerate("€£")
        ],
        exchange_rates=[{"currency_code": symbol, "rate_to_usd": 2} for symbol in "€£"],
    )
    scores_df = queries.order_anomaly_scores(spark, sources.folder)
    top_scores_df = scores_df.orderBy("anomaly_score", ascending=False).limit(4)
    expected = [(event["order_id"],) * 2 for event in anomalous_orders]
    assert_same_rows(top_scores_df.select("order_id", "main_reason"), expected)
