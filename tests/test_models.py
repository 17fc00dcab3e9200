"""Tests that evaluate the models on held-out months and check that they handle very small datasets."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sellerlake.duckdb_terms import CHATS, SHOPEE_ORDER_ROWS, SOLD_ROWS
from sellerlake.models import clusters
from sellerlake.models.cancellation import order_cancellation_model
from sellerlake.models.demand import daily_demand_forecast
from sellerlake.models.recommendations import (
    ANYONE,
    association_rules,
    buyer_recommendations,
    recommend,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    query_landing,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def unexplained_variance_ratio(points, labels):
    def sum_of_squares(members):
        return ((members - members.mean(axis=0)) ** 2).sum()

    return sum(
        sum_of_squares(points[labels == label]) for label in set(labels)
    ) / sum_of_squares(points)


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, large):
    scored_pdf = order_cancellation_model(spark, large).toPandas()
    positives = scored_pdf.cancelled.sum()
    negatives = (~scored_pdf.cancelled).sum()
    rank_sum = scored_pdf.cancel_probability.rank()[scored_pdf.cancelled].sum()
    assert (rank_sum - positives * (positives + 1) / 2) / (positives * negatives) >= 0.7
    assert scored_pdf.cancel_probability.mean() == pytest.approx(
        scored_pdf.cancelled.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    "earlier",
    [
        [],
        [{}],
        [{"order_status": "Canceled"}, {"order_id": "2", "payment_method": None}],
    ],
)
def test_cancellation_model_has_no_target_leakage(spark, landing, earlier):
    holdout_order = {
        "created_time": "01/10/2024 00:00:00",
        "payment_method": "New wallet",
        "order_amount": "-",
    }
    outcome = {
        "order_status": "Canceled",
        "cancel_by": "User",
        "order_refund_amount": "9",
    }
    order_pair = [
        holdout_order | {"order_id": "a"},
        holdout_order | outcome | {"order_id": "b", "sku_quantity_of_return": "3"},
    ]
    landing.export("tiktok_order_lines", "a.csv", earlier + order_pair)
    not_cancelled, cancelled = collect_sorted_rows(
        order_cancellation_model(spark, landing.folder)
    )
    assert (not_cancelled[:2], cancelled[:2]) == (("a", False), ("b", True))
    assert 0 <= not_cancelled[2] == cancelled[2] <= 1


def test_forecast_beats_previous_month_mean_baseline(spark, large):
    november_mean_sql = f"SELECT channel, sum(units) / 30 FROM {SOLD_ROWS} WHERE month = '2024-11-01' GROUP BY 1"
    forecast_pdf = daily_demand_forecast(spark, large).toPandas()
    baseline = forecast_pdf.channel.map(
        dict(query_landing(large, november_mean_sql).fetchall())
    )
    assert len(forecast_pdf) == 4 * 31
    assert (
        forecast_pdf.forecast_units - forecast_pdf.actual_units
    ).abs().sum() <= 0.8 * (baseline - forecast_pdf.actual_units).abs().sum()


def test_forecast_excludes_holdout_month_from_training(spark, landing):
    landing.export(
        "shopee_order_lines",
        "a.xlsx",
        [{"order_creation_date": "2024-11-30", "quantity": "4"}],
    )
    landing.export(
        "shopee_order_lines",
        "b.xlsx",
        [{"order_creation_date": "2024-12-02", "quantity": "500"}],
    )
    landing.export("lazada_order_units", "a.xlsx", [{"create_time": "2024-12-01"}])
    landing.export("tiktok_order_lines", "a.csv", [{"order_status": "Canceled"}])
    expected = [
        ("Shopee", dt.date(2024, 12, day), 500 if day == 2 else 0, 4.0)
        for day in range(1, 32)
    ]
    assert_rows(daily_demand_forecast(spark, landing.folder), expected)


def test_forecast_uses_multi_year_history(spark, landing):
    def forecast_december_12(*sales):
        landing.export(
            "shopee_order_lines",
            "a.xlsx",
            [{"order_creation_date": day, "quantity": units} for day, units in sales],
        )
        return collect_sorted_rows(
            daily_demand_forecast(spark, landing.folder).where("date = '2024-12-12'"),
            "forecast_units",
        )[0][0]

    landing.export("lazada_order_units", "a.xlsx", [{"status": "canceled"}])
    landing.export("tiktok_order_lines", "a.csv", [{"order_status": "Canceled"}])
    constant_sales = [
        (str(dt.date(2022, 1, 1) + dt.timedelta(day)), "10") for day in range(1065)
    ]
    assert forecast_december_12(*constant_sales) == pytest.approx(10)
    assert forecast_december_12(("2022-11-11", "5000")) > 15


def test_two_dense_clusters_still_yield_five_segments(spark, landing):
    amounts = [
        f"{base + cents / 100:.2f}" for base in (100, 5000) for cents in range(125)
    ]
    landing.export(
        "shopee_order_lines",
        "a.xlsx",
        [{"username": amount, "product_subtotal": amount} for amount in amounts],
    )
    landing.export("lazada_order_units", "a.xlsx", [{"status": "canceled"}])
    landing.export("tiktok_order_lines", "a.csv", [{"order_status": "Canceled"}])
    assert collect_sorted_rows(
        clusters.buyer_segments(spark, landing.folder).select("segment").distinct()
    ) == list(zip(range(5)))


def test_empty_clusters_are_reseeded_from_distant_points(spark):
    weight = F.when(F.col("id") < 2, 10**15).otherwise(1).alias("weight")
    points_df = spark.range(7).select(
        array_to_vector(F.array(F.pow(1e-9, "id"))).alias("features"), weight
    )
    assert (
        len({tuple(centroid) for centroid in clusters.fit_centroids(points_df, 5)}) == 5
    )


def test_buyer_segments_have_low_within_cluster_variance(spark, dirty_dir):
    segments_df = clusters.buyer_segments(spark, dirty_dir)
    rfm_sql = f"""
        SELECT channel, buyer, max(max(created_at::DATE)) OVER () - max(created_at::DATE) AS recency_days,
            count(DISTINCT order_id) AS orders, sum(amount) AS amount
        FROM {SOLD_ROWS} GROUP BY 1, 2 QUALIFY buyer IS NOT NULL"""
    assert_matches_sql(segments_df.drop("segment"), dirty_dir, rfm_sql)
    buyers_pdf = segments_df.toPandas()
    log_features = np.log1p(
        buyers_pdf[["recency_days", "orders", "amount"]].clip(lower=0).to_numpy()
    )
    assert set(buyers_pdf.segment) == set(range(5))
    assert (
        unexplained_variance_ratio(
            log_features / log_features.std(axis=0), buyers_pdf.segment.to_numpy()
        )
        <= 0.4
    )


def test_buyer_segments_recover_synthetic_groups(spark, landing):
    profiles = {
        "new": (12, 1, 5),
        "gone": (1, 1, 5),
        "loyal": (12, 9, 50),
        "big": (6, 1, 9000),
        "owed": (11, 3, -20),
    }
    sales = [
        {
            "username": f"{profile} {buyer}",
            "order_id": str(order),
            "product_subtotal": str(amount + buyer % 2),
        }
        | {"order_creation_date": f"2024-{month}-1"}
        for profile, (month, order_count, amount) in profiles.items()
        for buyer in range(6)
        for order in range(order_count)
    ]
    landing.export("shopee_order_lines", "a.xlsx", sales)
    landing.export("lazada_order_units", "a.xlsx", [{"customer_name": "N/A"}])
    landing.export("tiktok_order_lines", "a.csv", [{"quantity": "some"}])

    segments = collect_sorted_rows(
        clusters.buyer_segments(spark, landing.folder), "buyer", "segment"
    )

    assert sorted(
        segment
        for _, segment in {(buyer.split()[0], segment) for buyer, segment in segments}
    ) == [*range(5)]


def test_chat_topics_have_low_within_cluster_variance(spark, large, warehouse):
    sql = f"SELECT file_name, row_no, words FROM {CHATS} WHERE len(words) > 0 ORDER BY 1, 2"
    messages = query_landing(large, sql).fetchall()
    topics = collect_sorted_rows(clusters.chat_topics(spark, large, warehouse.folder))
    assert [row[:3] for row in topics] == [
        (name, row_no, len(words)) for name, row_no, words in messages
    ]

    doc_freq = Counter(word for *_, words in messages for word in set(words))
    vocabulary = [
        word for word, count in doc_freq.items() if count >= 0.005 * len(messages)
    ]
    vectors = np.array(
        [[word in words for word in vocabulary] for *_, words in messages], float
    )
    nonzero_mask = vectors.any(axis=1)
    points = vectors[nonzero_mask]
    labels = np.array([row[3] for row in topics])[nonzero_mask]
    assert set(labels) == set(range(6))
    assert (
        unexplained_variance_ratio(
            points / np.linalg.norm(points, axis=1, keepdims=True), labels
        )
        <= 0.8
    )
    assert warehouse.read(clusters.TOPIC_WORDS_TABLE).count() == 60


def test_equivalent_messages_share_topic_in_small_corpus(spark, landing):
    # Synthetic messages.
    texts = ["Parcel sent", "PARCEL, sent!", "Hello!", None]
    landing.export(
        "chat_replies", "a.xlsx", [{"responded_message": text} for text in texts]
    )
    assert collect_sorted_rows(
        clusters.chat_topics(spark, landing.folder), "row_no", "topic"
    ) == [(1, 0), (2, 0)]


def test_recommendations_beat_popularity_baseline(spark, large):
    sales_sql = f"""
        SELECT buyer, sku, created_at < '2024-11-01' FROM {SHOPEE_ORDER_ROWS}
        WHERE NOT cancelled AND buyer IS NOT NULL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    for buyer, sku, is_history in query_landing(large, sales_sql).fetchall():
        (history if is_history else holdout)[buyer].add(sku)
    for buyer, rank, sku in collect_sorted_rows(buyer_recommendations(spark, large)):
        recommendations[buyer][sku] = rank
    popular_skus = [
        sku
        for sku, _ in Counter(
            sorted(sku for skus in history.values() for sku in skus)
        ).most_common()
    ]

    assert recommendations.keys() == history.keys()
    assert all(
        sorted(recommendations[buyer].values()) == list(range(1, 11))
        for buyer in history
    )
    assert all(
        purchased.isdisjoint(recommendations[buyer])
        for buyer, purchased in history.items()
    )
    hits = sum(
        not holdout[buyer].isdisjoint(recommendations[buyer]) for buyer in history
    )
    baseline_hits = sum(
        not holdout[buyer].isdisjoint(
            islice((sku for sku in popular_skus if sku not in purchased), 10)
        )
        for buyer, purchased in history.items()
    )
    assert hits > 1.1 * baseline_hits


def test_recommends_unpurchased_skus_from_small_catalog(spark, landing):
    baskets = {"ana": "aab", "bo": "ac", "cy": "abc"}
    sales = [
        {"username": buyer, "sku": sku}
        for buyer, skus in baskets.items()
        for sku in skus
    ]
    excluded_sales = [
        {"order_status": "Cancelled"},
        {"order_creation_date": "2024-11-01"},
        {"username": None},
    ]
    landing.export("shopee_order_lines", "a.xlsx", sales + excluded_sales)
    assert collect_sorted_rows(buyer_recommendations(spark, landing.folder)) == [
        ("ana", 1, "c"),
        ("bo", 1, "b"),
    ]


def test_association_rules_pair_all_buyer_purchases_regardless_of_gap(spark, any_scale):
    purchases_df = spark.range(30 * 8).selectExpr(
        "string(id div 8) AS buyer", "char(97 + id % 8) AS sku", "id % 8 + 1 AS step"
    )
    rules_df = association_rules(purchases_df).where(F.col("trigger") != ANYONE)
    assert_rows(
        rules_df,
        [(antecedent, sku, 28 / 50) for antecedent, sku in permutations("abcdefgh", 2)],
    )


def test_rule_pruning_preserves_recommendations(spark, any_scale):
    rng = np.random.default_rng(2)
    skus = [f"s{number:02d}" for number in range(70)]
    rules = [
        (antecedent, sku, float(rng.random()))
        for antecedent in [ANYONE, *skus[:5]]
        for sku in skus
    ]
    # The fourth buyer matches only the fallback rules and has already purchased the top 40 SKUs in this slice.
    top_skus = [sku for _, sku, _ in sorted(rules[5:70], key=lambda rule: -rule[2])][
        :40
    ]
    skus_by_buyer = {"one": skus[:1], "most": skus[:66], "all": skus, "keen": top_skus}
    purchases, expected = [], []
    for buyer, purchased in skus_by_buyer.items():
        antecedents = {ANYONE, *purchased}
        candidates = sorted(
            (-score, sku)
            for antecedent, sku, score in rules
            if antecedent in antecedents and sku not in purchased
        )
        expected += [
            (buyer, *ranked_sku)
            for ranked_sku in zip(
                range(1, 11), dict.fromkeys(sku for _, sku in candidates)
            )
        ]
        purchases += [
            (buyer, sku, step, len(purchased)) for step, sku in enumerate(purchased, 1)
        ]
    recommendations_df = recommend(
        spark.createDataFrame(
            purchases, "buyer string, sku string, step long, step_total long"
        ),
        spark.createDataFrame(rules, "trigger string, sku string, confidence double"),
    )
    assert_rows(recommendations_df, expected)
