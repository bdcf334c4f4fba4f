"""Gas limit prediction for contract calls."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log

from chaintally.analyses.transactions import TIME, filter_sent_to
from chaintally.functions.amounts import zero_if_null
from chaintally.functions.calendar import SECONDS_PER_DAY
from chaintally.functions.text import method_selector
from chaintally.operators.joins import lookup_join
from chaintally.storage.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metric,
)
from chaintally.storage.tables import StoredTable

# Grouping keys of the effects fitted after the global intercept, from general to specific.
LEVELS = {
    "method": ["selector"],
    "contract": ["to_address"],
    "contract_method": ["to_address", "selector"],
}
# Pseudo-count of calls used to shrink each effect toward zero.
PRIOR_CALLS = 1.0

_SCHEMA = "to_address string, selector string, effect double, level string"


@dataclass(frozen=True)
class GasModel:
    """Additive effects model of a call's log gas. Unseen methods and contracts have an effect of zero.

    Every contract has its own effect, so the model is stored as a table and uses joins to fit and predict.
    """

    effects: DataFrame

    @classmethod
    def fit(cls, calls: DataFrame) -> GasModel:
        """Fit on calls with ``to_address``, ``selector`` and positive ``gas``. Each level is fitted to residuals."""
        groups = calls.groupBy("to_address", "selector").agg(
            count("*").alias("calls"), avg(log("gas")).alias("rest")
        )
        resid_sum = F.sum(col("rest") * col("calls"))
        materialized, intercept = materialize_with_metric(
            groups, resid_sum / F.sum("calls")
        )
        effects = calls.sparkSession.range(1).select(
            lit(intercept).cast("double").alias("effect"), lit("overall").alias("level")
        )
        groups = materialized.withColumn("rest", col("rest") - lit(intercept))
        for level, key in LEVELS.items():
            fitted = materialize(
                groups.groupBy(*key).agg(
                    (resid_sum / (F.sum("calls") + PRIOR_CALLS)).alias("effect")
                )
            )
            effects = effects.unionByName(
                fitted.withColumn("level", lit(level)), allowMissingColumns=True
            )
            groups = (
                lookup_join(groups, fitted, key)
                .withColumn("rest", col("rest") - col("effect"))
                .drop("effect")
            )
        drop_materialized(materialized)
        return cls(effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GasModel:
        return cls(StoredTable(spark, path, _SCHEMA).read())

    def save(self, path: str) -> None:
        StoredTable(
            self.effects.sparkSession, path, _SCHEMA, partition_by=["level"]
        ).replace(self.effects)

    def predict(self, calls: DataFrame) -> DataFrame:
        """Add ``predicted_gas`` to calls with ``to_address`` and ``selector``; null if the training set was empty."""
        scored = calls.withColumn("log_gas", lit(0.0))
        for level, key in LEVELS.items():
            scored = lookup_join(
                scored,
                self._level(level).select(*key, "effect"),
                key,
                "left",
                like=calls,
            )
            scored = scored.withColumn(
                "log_gas", col("log_gas") + zero_if_null("effect")
            ).drop("effect")
        intercept = self._level("overall").select("effect").scalar()
        return scored.select(
            *calls.columns, exp(intercept + col("log_gas")).alias("predicted_gas")
        )

    def _level(self, level: str) -> DataFrame:
        return self.effects.filter(col("level") == level)


def backtest(
    txns: DataFrame, contracts: DataFrame, model_path: str, holdout_days: int = 90
) -> DataFrame:
    """Train on calls before the holdout period, save to ``model_path``, and predict the holdout with that model."""
    valid_txns = txns.filter(col(TIME).isNotNull() & (col("gas") > 0))
    calls, max_timestamp = materialize_with_metric(
        filter_sent_to(
            valid_txns,
            contracts,
            method_selector("input").alias("selector"),
            "gas",
            TIME,
        ),
        F.max(TIME),
    )
    is_holdout = col(TIME) > (max_timestamp or 0) - holdout_days * SECONDS_PER_DAY
    GasModel.fit(calls.filter(~is_holdout)).save(model_path)
    predictions = GasModel.load(txns.sparkSession, model_path).predict(
        calls.filter(is_holdout)
    )
    return predictions.select("hash", "to_address", "gas", "predicted_gas").dropna(
        subset="predicted_gas"
    )
