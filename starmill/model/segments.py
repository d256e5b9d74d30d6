"""Customer segmentation by k-means clustering of latent factors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from starmill.model.factors import FactorModel
from starmill.operators.joins import look_up
from starmill.operators.ordering import top_n_rows


def cluster_customers(
    model: FactorModel, n_segments: int = 8, max_iterations: int = 20
) -> DataFrame:
    """Assign each customer a k-means `segment`, numbered from 1 by descending cluster size."""
    customers = model.customers
    if customers.isEmpty():
        return customers.withColumn("segment", lit(1))
    kmeans = KMeans(
        predictionCol="cluster",
        k=n_segments,
        maxIter=max_iterations,
        seed=model.settings.seed,
        # The block solver fails when there are fewer distinct vectors than segments.
        solver="row",
    )
    features = customers.withColumn("features", array_to_vector(col("factors")))
    assignments = kmeans.fit(features).transform(features)
    clusters = assignments.groupBy("cluster").agg(
        count("*").alias("size"), F.min("customer_id").alias("first_member")
    )
    ranked_clusters = top_n_rows(clusters, [desc("size"), "first_member"], n_segments)
    segments = ranked_clusters.select("cluster", col("rank").alias("segment"))
    return look_up(assignments, segments, "cluster").select(
        *customers.columns, "segment"
    )
