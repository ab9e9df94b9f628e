"""Grouping sites by the shape of their monthly history.

Each site's monthly amounts (0 for a month without rows) are divided by
the site's mean absolute monthly amount, so the shape and not the size
decides the group; k-means (Spark ML) clusters those vectors.  Each
cluster then gets a suggested threshold: the chosen quantile of its
members' absolute month-over-month percent changes.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftcheck.functions.change import exact_percent_change


def site_shapes(series: DataFrame, key: str) -> DataFrame:
    """Per key: the scale-free monthly vector, months with rows and mean monthly amount."""
    grouped = series.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("idx", "amount"))).alias("_s"),
        F.avg(F.abs("amount")).alias("_scale"),
        F.count_if(F.col("amount") != 0).alias("months_active"),
        F.avg("amount").alias("mean_amount"),
    )
    usable = grouped.where(F.col("_scale") > 0)
    shape = F.transform("_s", lambda x: x["amount"] / F.col("_scale"))
    return usable.select(key, "months_active", "mean_amount", array_to_vector(shape).alias("features"))


def cluster_shapes(shapes: DataFrame, k: int, seed: int) -> DataFrame:
    """Adds ``cluster`` (0..k-1) with k-means on the shape vectors."""
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(shapes)
    return model.transform(shapes).drop("features")


def cluster_thresholds(series: DataFrame, assigned: DataFrame, key: str, quantile: float) -> DataFrame:
    """Per cluster: member count and the ``quantile`` of absolute month-over-month percent changes, rounded up."""
    w = Window.partitionBy(key).orderBy("idx")
    changes = series.select(
        key,
        exact_percent_change(F.col("amount").cast("decimal(28,2)"), F.lag("amount").over(w).cast("decimal(28,2)")).alias("_pct"),
        F.lag("idx").over(w).alias("_prev_idx"),
    ).where(F.col("_prev_idx").isNotNull() & F.col("_pct").isNotNull())
    with_cluster = changes.join(assigned.select(key, "cluster"), key)
    return with_cluster.groupBy("cluster").agg(
        F.ceil(F.percentile_approx(F.abs(F.col("_pct")).cast("double"), quantile, 10_000)).cast("int").alias("cluster_threshold")
    ).join(assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_sites")), "cluster")
