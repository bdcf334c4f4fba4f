"""Anomaly scoring of transactions based on value, gas and gas price.

The three measures are log-transformed. Their mean and variance are estimated per month, separately for contract and
non-contract recipients, and serve as a prior for each recipient's mean and covariance. Recipient statistics are
leave-one-out, so an outlier can't mask itself by skewing its own baseline.
"""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    var_pop,
)

from chaintally.analyses.transactions import (
    MEASURES,
    TIME,
    GAS_COLUMNS,
    distinct_addresses,
    once,
)
from chaintally.functions.calendar import month_label, month_start
from chaintally.functions.columns import all_not_null
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import materialize

# Smallest meaningful difference per measure: 0.001 coin, 1 gas, and 1e-9 coin per gas.
UNITS = {"value": 1e15, "gas": 1.0, "gas_price": 1e9}
# Weight of the monthly prior, as an equivalent number of the recipient's own transactions.
PRIOR_TXNS = 4.0
# Added to variances so that even a constant measure tolerates deviations of about 10%.
MIN_VARIANCE = 0.01

_MEASURE_PAIRS = list(combinations_with_replacement(MEASURES, 2))


def compute_anomaly_scores(
    txns: DataFrame, contracts: DataFrame, review_threshold: float = 5.0
) -> DataFrame:
    """Return the anomaly ``score`` and ``most_unusual`` measure of each transaction with no null numeric fields.

    The score is the Mahalanobis distance from the baseline, so it can be read as a number of standard deviations. It
    also detects unusual combinations of individually normal values.
    """
    valid_txns = txns.filter(all_not_null(*GAS_COLUMNS)).withColumn(
        "recipient", coalesce("to_address", lit(""))
    )
    contract_flags = distinct_addresses(contracts, "recipient").withColumn(
        "is_contract", lit(True)
    )
    unique_txns = once(
        valid_txns,
        "to_address",
        "recipient",
        month_start(TIME).alias("month"),
        *MEASURES,
    )
    unique_txns = lookup_join(
        unique_txns, contract_flags, "recipient", "left", like=valid_txns
    )
    deviations = _add_recipient_deviations(
        _add_monthly_deviations(materialize(unique_txns.fillna(False, "is_contract")))
    )

    squared_z_scores = [
        struct(
            col(f"{name}_off") ** 2 / _covariance(name, name), lit(name).alias("name")
        )
        for name in MEASURES
    ]
    return deviations.select(
        "hash",
        "to_address",
        "is_contract",
        month_label("month").alias("month"),
        *MEASURES,
        _mahalanobis().alias("score"),
        greatest(*squared_z_scores)["name"].alias("most_unusual"),
    ).withColumn("needs_review", col("score") >= review_threshold)


def _add_monthly_deviations(txns: DataFrame) -> DataFrame:
    """Add each log measure's deviation from the monthly mean (``*_off``) and its monthly variance (``*_variance``)."""
    logs = {name: log1p(col(name) / unit) for name, unit in UNITS.items()}
    monthly_stats = materialize(
        txns.groupBy("month", "is_contract").agg(
            *(avg(log).alias(f"{name}_mean") for name, log in logs.items()),
            *(
                (var_pop(log) + MIN_VARIANCE).alias(f"{name}_variance")
                for name, log in logs.items()
            ),
        )
    )
    joined = lookup_join(txns, monthly_stats, ["month", "is_contract"])
    return joined.withColumns(
        {f"{name}_off": log - col(f"{name}_mean") for name, log in logs.items()}
    )


def _add_recipient_deviations(txns: DataFrame) -> DataFrame:
    """Center ``*_off`` on the recipient's leave-one-out mean and add the leave-one-out covariances."""
    deviations = {name: col(f"{name}_off") for name in MEASURES}
    recipient_stats = txns.groupBy("recipient").agg(
        count("*").alias("txns"),
        *(F.sum(deviations[name]).alias(f"{name}_sum") for name in MEASURES),
        *(
            F.sum(deviations[a] * deviations[b]).alias(f"{a}_by_{b}_sum")
            for a, b in _MEASURE_PAIRS
        ),
    )
    weight = col("txns") - 1 + PRIOR_TXNS
    means = {
        name: (col(f"{name}_sum") - deviations[name]) / weight for name in MEASURES
    }

    def covariance(a: str, b: str) -> Column:
        prior = PRIOR_TXNS * col(f"{a}_variance") if a == b else 0
        return (
            col(f"{a}_by_{b}_sum") - deviations[a] * deviations[b] + prior
        ) / weight - means[a] * means[b]

    return (
        lookup_join(txns, materialize(recipient_stats), "recipient")
        .withColumns({f"{a}_with_{b}": covariance(a, b) for a, b in _MEASURE_PAIRS})
        .withColumns(
            {f"{name}_off": deviations[name] - means[name] for name in MEASURES}
        )
    )


def _covariance(a: str, b: str) -> Column:
    return col(f"{a}_with_{b}") + (MIN_VARIANCE if a == b else 0)


def _mahalanobis() -> Column:
    """Compute the Mahalanobis distance by Gaussian elimination, conditioning each measure on the preceding ones."""
    residuals = {name: col(f"{name}_off") for name in MEASURES}
    covariance = {(a, b): _covariance(a, b) for a, b in _MEASURE_PAIRS}
    squared_distance = lit(0.0)
    for index, name in enumerate(MEASURES):
        squared_distance += residuals[name] ** 2 / covariance[name, name]
        remaining = MEASURES[index + 1 :]
        slope = {
            other: covariance[name, other] / covariance[name, name]
            for other in remaining
        }
        for other in remaining:
            residuals[other] -= slope[other] * residuals[name]
        for a, b in combinations_with_replacement(remaining, 2):
            covariance[a, b] -= slope[a] * covariance[name, b]
    return sqrt(squared_distance)
