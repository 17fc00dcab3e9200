"""K-means clustering for buyer segments and chat topics."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerlake.functions.arrays import bind_once
from sellerlake.operators.rows import (
    INPUT_ORDER,
    create_small_df,
    repartition_small_scan,
    filter_without_pushdown,
)
from sellerlake.reports.chats import parse_replies
from sellerlake.reports.orders import read_sold_rows
from sellerlake.session import run_concurrently
from sellerlake.sinks.warehouse import Warehouse
from sellerlake.sources.landing import Landing
from sellerlake.storage import cached, checkpoint

Centroids = list[list[float]]

SEGMENTS = 5
TOPICS = 6
TOPIC_WORDS_TABLE = "Chat_Topic_Words"
TYPICAL_WORDS = 10
# Minimum document frequency: a word must occur in at least one in this many messages. This caps the
# vocabulary at this multiple of the average words per message, regardless of the message count.
MESSAGES_PER_USE = 200
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
SEEDS = (1, 2, 3)


def buyer_segments(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cluster the buyers of all channels by recency, frequency and monetary value (RFM).

    The three features are log-transformed and standardised. Segment ids are not ordinal.
    """
    totals_df = checkpoint(
        read_sold_rows(Landing(spark, landing_dir))
        .groupBy("channel", "buyer")
        .agg(
            F.max(F.to_date("created_at")).alias("last_date"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("amount").alias("amount"),
        )
    )
    [as_of_date] = totals_df.agg(F.max("last_date")).first()
    recency = (
        F.datediff(F.lit(as_of_date), "last_date").cast("long").alias("recency_days")
    )
    buyers_df = totals_df.dropna(subset="buyer").select(
        "channel", "buyer", recency, "orders", "amount"
    )
    if buyers_df.isEmpty():
        return _with_cluster(buyers_df, [], "segment")

    log_features = (
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("recency_days", "orders", "amount")
    )
    points_df = buyers_df.withColumn("logs", array_to_vector(F.array(*log_features)))
    scaled_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(points_df)
        .transform(points_df)
    )
    weighted_df = scaled_df.groupBy("features").agg(F.count("*").alias("weight"))
    return _with_cluster(
        scaled_df, fit_centroids(weighted_df, SEGMENTS), "segment"
    ).select(*buyers_df.columns, "segment")


def chat_topics(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster chat messages into topics by the frequent words they contain.

    Writes the top words of each topic to ``Chat_Topic_Words``.
    """
    chats_df = parse_replies(
        repartition_small_scan(
            Landing(spark, landing_dir).table("chat_replies"), *INPUT_ORDER
        )
    )
    messages_df = checkpoint(
        filter_without_pushdown(chats_df, F.size("words") > 0).select(
            *INPUT_ORDER,
            F.size("words").cast("long").alias("word_count"),
            F.array_distinct("words").alias("words"),
        )
    )
    doc_freq_df = (
        messages_df.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    frequent_words_df = doc_freq_df.filter(
        F.col("count") * MESSAGES_PER_USE >= messages_df.agg(F.count("*")).scalar()
    )
    vocabulary = sorted(row.word for row in frequent_words_df.collect())
    if not vocabulary:
        return _with_cluster(messages_df, [], "topic").drop("words")

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "words", "presence", binary=True
    )
    vectors_df = Normalizer(inputCol="presence", outputCol="features").transform(
        vectorizer.transform(messages_df)
    )
    # Canned replies make most vectors duplicates, so deduplicate them and weight by count.
    points_df = vectors_df.groupBy("features").agg(F.count("*").alias("weight"))
    has_frequent_word = F.array_max(vector_to_array(F.col("features"))) > 0
    centroids = fit_centroids(
        filter_without_pushdown(points_df, has_frequent_word), TOPICS
    )
    if centroids:
        top_terms = _top_cluster_terms(np.array(centroids), vocabulary)
        topic_words_df = create_small_df(
            spark, "topic bigint, place bigint, word string", top_terms
        )
        Warehouse(spark, warehouse_dir).overwrite(TOPIC_WORDS_TABLE, topic_words_df)
    return _with_cluster(vectors_df, centroids, "topic").select(
        *INPUT_ORDER, "word_count", "topic"
    )


def fit_centroids(points_df: DataFrame, n_clusters: int) -> Centroids:
    """Return the centroids of the lowest-cost k-means run over weighted ``features``.

    Empty clusters are reseeded at the point furthest from its nearest centroid, so every cluster has
    members if there are enough distinct points. Returns an empty list if there are fewer than two.
    """
    with cached(checkpoint(points_df.select("features", "weight"))) as train_df:
        [has_variance] = train_df.agg(F.min("features") != F.max("features")).first()
        if not has_variance:
            return []

        def fit(seed: int) -> KMeansModel:
            return KMeans(k=n_clusters, seed=seed, weightCol="weight", tol=0.01).fit(
                train_df
            )

        best_model = min(
            run_concurrently(points_df.sparkSession, fit, SEEDS),
            key=lambda model: model.summary.trainingCost,
        )
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
        while True:
            assigned_df = train_df.select(
                vector_to_array(F.col("features")).alias("point"),
                _nearest_centroid(centroids).alias("nearest"),
            )
            outliers = (
                assigned_df.groupBy("nearest.cluster")
                .agg(F.max(F.struct("nearest.distance", "point")))
                .collect()
            )
            centroids = [centroids[cluster] for cluster, _ in sorted(outliers)]
            distance, furthest_point = max(outlier for _, outlier in outliers)
            if len(centroids) == n_clusters or not distance > 0:
                return centroids
            centroids.append(furthest_point)


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` index."""

    def find_nearest(point: Column) -> Column:
        def distance_to(centroid: Column, cluster: Column) -> Column:
            squared_diffs = F.zip_with(point, centroid, lambda a, b: (a - b) * (a - b))
            distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
            return F.struct(distance.alias("distance"), cluster.alias("cluster"))

        return F.array_min(
            F.transform(
                F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
                distance_to,
            )
        )

    return bind_once(vector_to_array(F.col("features")), find_nearest)


def _with_cluster(points_df: DataFrame, centroids: Centroids, name: str) -> DataFrame:
    return points_df.withColumn(
        name,
        (_nearest_centroid(centroids)["cluster"] if centroids else F.lit(0)).cast(
            "long"
        ),
    )


def _top_cluster_terms(
    centroids: np.ndarray, vocabulary: list[str]
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(topic, rank, word)`` for the words where each centroid most exceeds the mean centroid."""
    for topic, word_indices in enumerate(
        np.argsort(centroids.mean(axis=0) - centroids, kind="stable")
    ):
        for rank, word_idx in enumerate(word_indices[:TYPICAL_WORDS], start=1):
            yield topic, rank, vocabulary[word_idx]
