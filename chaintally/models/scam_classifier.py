"""Classifier that scores recipients by how closely their activity resembles that of known scam addresses."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log1p,
    signum,
    substring,
    when,
)

from chaintally.analyses.addresses import explode_by_direction
from chaintally.analyses.transactions import TIME, distinct_addresses, once
from chaintally.functions.amounts import BASE_UNITS_PER_COIN, zero_if_null, ratio
from chaintally.functions.calendar import SECONDS_PER_DAY
from chaintally.storage.scratch import materialize_with_metric

# Addresses with these suffixes are held out from training for evaluation.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")
NEWTON_STEPS = 25


def score_recipients(
    txns: DataFrame, scams: DataFrame, max_iterations: int = 100
) -> DataFrame:
    """Return a scam ``score`` from 0 to 1 for each recipient. Unlisted addresses with high scores warrant review.

    The model is a logistic regression on incoming and outgoing activity. No feature uses the scam list, so holdout
    labels can't leak into the scores. Raises ``RuntimeError`` if the fit doesn't converge within ``max_iterations``.
    """
    scam_addresses = distinct_addresses(scams).withColumn("listed", lit(True))
    labelled = (
        _aggregate_address_activity(txns)
        .join(scam_addresses, "address", "left")
        .select(
            "address",
            col("listed").isNotNull().alias("listed"),
            substring("address", -1, 1).isin(*HOLDOUT_SUFFIXES).alias("held_out"),
            array(
                *(zero_if_null(feature).cast("double") for feature in _features())
            ).alias("features"),
        )
    )
    label = col("listed").cast("double")
    recipients, positive_rate = materialize_with_metric(
        labelled, avg(when(~col("held_out"), label))
    )
    if positive_rate in (None, 0, 1):
        # Training requires examples of both classes, so fall back to a constant score.
        return recipients.select(
            "address", "listed", "held_out", lit(positive_rate or 0.0).alias("score")
        )

    dataset = recipients.withColumns(
        {"features": array_to_vector("features"), "label": label}
    )
    return _fit_and_score(dataset, max_iterations).select(
        "address", "listed", "held_out", "score"
    )


def _fit_and_score(dataset: DataFrame, max_iterations: int) -> DataFrame:
    """Fit and score with IRLS, falling back to L-BFGS if it doesn't converge.

    IRLS (Newton's method) needs the fewest passes with so few features, but doesn't converge on separable classes.
    """
    train_df = dataset.filter("NOT held_out")
    irls_max_iter = min(NEWTON_STEPS, max_iterations)
    glm = GeneralizedLinearRegression(
        family="binomial", regParam=1e-2, tol=1e-3, maxIter=irls_max_iter
    ).fit(train_df)
    if glm.summary.numIterations < irls_max_iter:
        return glm.transform(dataset).withColumnRenamed("prediction", "score")
    fallback_model = LogisticRegression(regParam=1e-2, maxIter=max_iterations).fit(
        train_df
    )
    if fallback_model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the scam classifier has not converged in {max_iterations} iterations"
        )
    return fallback_model.transform(dataset).withColumn(
        "score", vector_to_array("probability")[1]
    )


def _aggregate_address_activity(txns: DataFrame) -> DataFrame:
    """Aggregate incoming (``in_*``) and outgoing (``out_*``) transaction metrics per recipient."""
    coins = col("value") / BASE_UNITS_PER_COIN
    pair_stats = (
        once(txns, "from_address", "to_address", "value", "gas", TIME)
        .groupBy("from_address", "to_address")
        .agg(
            lit(1).alias("partners"),
            count("*").alias("txns"),
            count_if(col("value") > 0).alias("payments"),
            F.sum("value").alias("value"),
            F.sum(log1p(coins)).alias("log_coins"),
            F.sum(log1p("gas")).alias("log_gas"),
            F.min(TIME).alias("first"),
            F.max(TIME).alias("last"),
        )
    )
    sum_aggs = dict.fromkeys(
        ("partners", "txns", "payments", "value", "log_coins", "log_gas"), F.sum
    )
    agg_exprs = [
        agg_func(when(condition, col(name))).alias(f"{direction}_{name}")
        for direction, condition in (("in", col("incoming")), ("out", ~col("incoming")))
        for name, agg_func in {**sum_aggs, "first": F.min, "last": F.max}.items()
    ]
    return (
        explode_by_direction(pair_stats)
        .groupBy("address")
        .agg(*agg_exprs)
        .filter("in_txns > 0")
    )


def _features() -> list[Column]:
    """Build features for the typical scam: many senders in a short time, then most funds sent to a few addresses."""

    def signed_log_days(start_col: str, end_col: str) -> Column:
        days = (col(end_col) - col(start_col)) / SECONDS_PER_DAY
        return signum(days) * log1p(F.abs(days))

    log_senders = log1p("in_partners")
    log_lifetime = signed_log_days("in_first", "in_last")
    outflow_ratio = ratio(
        zero_if_null("out_value"),
        col("in_value").cast("double") + zero_if_null("out_value"),
    )
    return [
        log_senders,
        log_senders * log_senders,
        log_lifetime,
        log_lifetime * log_lifetime,
        log_senders * log_lifetime,
        ratio("in_partners", "in_txns"),
        ratio("in_payments", "in_txns"),
        ratio("in_log_coins", "in_txns"),
        ratio("in_log_gas", "in_txns"),
        col("out_txns").isNull().cast("int"),
        log1p("out_txns"),
        log1p("out_partners"),
        ratio("out_payments", "out_txns"),
        ratio("out_log_coins", "out_txns"),
        outflow_ratio,
        F.abs(outflow_ratio - 0.5),
        signed_log_days("in_first", "out_first"),
        F.abs(signed_log_days("in_last", "out_last")),
        signed_log_days("out_first", "out_last"),
    ]
