"""Clustering of contracts by usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    when,
)

from chaintally.analyses.transactions import aggregate_received
from chaintally.functions.amounts import BASE_UNITS_PER_COIN, ratio
from chaintally.functions.columns import all_not_null
from chaintally.functions.text import is_address
from chaintally.storage.scratch import materialize_with_metric


def usage_segments(
    txns: DataFrame,
    contracts: DataFrame,
    segments: int = 6,
    seed: int = 0,
    max_iterations: int = 500,
) -> DataFrame:
    """Return four usage metrics and a k-means ``segment`` for each contract with at least one call.

    The metrics span many orders of magnitude, so they are log-transformed and standardized before clustering.
    Raises ``RuntimeError`` if k-means doesn't converge within ``max_iterations``.
    """
    usage = aggregate_received(
        txns.filter(all_not_null("value", "gas")),
        contracts,
        ["from_address", "value", "gas"],
        count("*").alias("call_count"),
        count_distinct(when(is_address("from_address"), col("from_address"))).alias(
            "sender_count"
        ),
        ratio(F.sum("gas"), count("*")).alias("avg_gas"),
        F.sum("value").alias("total_value"),
    ).filter("call_count > 0")
    features = [
        *map(
            log1p,
            (
                "call_count",
                "sender_count",
                "avg_gas",
                col("total_value") / BASE_UNITS_PER_COIN,
            ),
        )
    ]
    usage, feature_stats = materialize_with_metric(
        usage,
        array(*(array(avg(feature), stddev_pop(feature)) for feature in features)),
    )
    if not any(stddev for _, stddev in feature_stats):
        return usage.withColumn("segment", lit(0))

    standardized = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats)
        if stddev
    ]
    dataset = usage.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(
        k=segments, seed=seed, maxIter=max_iterations, tol=1e-2, predictionCol="segment"
    ).fit(dataset)
    if model.summary.numIter >= max_iterations:
        raise RuntimeError(f"k-means has not converged in {max_iterations} iterations")
    return model.transform(dataset).drop("features")
