"""K-means customer segmentation by payment frequency, volume and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    stddev_pop,
)

from payment_insights.functions.money import money_sum_or_zero
from payment_insights.functions.times import day_of
from payment_insights.models.predictors import (
    feature_vector,
    repartition_deterministically,
    log1p_clipped,
)
from payment_insights.plans.payments.senders import filter_dated
from payment_insights.sources.scratch import stage_and_count

_FEATURE_COLUMNS = ("payments", "volume", "idle_days")


def customer_clusters(
    payments: DataFrame, as_of: date, num_clusters: int = 5
) -> DataFrame:
    """Return each paying customer's features and `cluster_id`, numbered from least to most active.

    Features are log-transformed and standardized so that none dominates because of its scale.
    """
    idle_days = datediff(lit(as_of), F.max(day_of("transaction_date")))
    customers, row_count = stage_and_count(
        filter_dated(payments)
        .groupBy("user_id")
        .agg(
            count("*").alias("payments"),
            money_sum_or_zero("amount").alias("volume"),
            greatest(idle_days, lit(0)).alias("idle_days"),
        )
    )
    feature_stats = customers.agg(
        *(
            array(avg(log1p_clipped(name)), stddev_pop(log1p_clipped(name)))
            for name in _FEATURE_COLUMNS
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return customers.withColumn("cluster_id", lit(0))

    standardized = {
        name: (log1p_clipped(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, feature_stats)
    }
    features_df = customers.withColumn("features", feature_vector(standardized))
    model = KMeans(k=num_clusters, seed=0, tol=0.01).fit(
        repartition_deterministically(features_df, ["user_id"], row_count)
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *customers.columns, cluster_ids[col("prediction")].alias("cluster_id")
    )
