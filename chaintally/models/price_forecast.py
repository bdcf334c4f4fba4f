"""One-day-ahead forecasting of the daily geometric mean gas price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    dayofweek,
    desc,
    exp,
    get,
    lag,
    least,
    lit,
    log,
    struct,
)

from chaintally.analyses.transactions import TIME, once
from chaintally.functions.amounts import zero_if_null
from chaintally.functions.calendar import utc_day

# Candidate decay factors for exponential smoothing: the weight of a day relative to the following day.
DECAYS = (0.1, 0.3, 0.45, 0.6, 0.75, 0.9)
SMOOTHED_DAYS = 28
# The forecast uses the decay factor with the lowest absolute error over this trailing window.
ERROR_WINDOW_DAYS = 180
# Pseudo-count of weeks used to shrink each weekday effect toward zero.
PRIOR_WEEKS = 4


def forecast_prices(txns: DataFrame, num_days: int = 90) -> DataFrame:
    """Return the actual, previous-day and forecast geometric mean gas price for the last ``num_days`` observed days.

    The forecast is an exponentially smoothed level plus a weekday effect. Both components and the decay factor are
    re-estimated for each day using only earlier days. All windows operate on one row per day.
    """
    valid_txns = txns.filter(col(TIME).isNotNull() & (col("gas_price") > 0))
    log_prices = once(
        valid_txns, utc_day(TIME).alias("day"), log("gas_price").alias("price")
    )
    daily_prices = log_prices.groupBy("day").agg(avg("price").alias("price"))

    by_day = Window.orderBy("day")
    by_weekday = (
        Window.partitionBy(dayofweek("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    weekday_effect = zero_if_null(F.sum("swing").over(by_weekday)) / (
        count("swing").over(by_weekday) + PRIOR_WEEKS
    )
    levels = collect_list(col("price") - col("weekday_effect")).over(
        by_day.rowsBetween(-SMOOTHED_DAYS, -1)
    )
    candidates = {
        f"guess_{n}": _exponential_smoothing("levels", decay) + col("weekday_effect")
        for n, decay in enumerate(DECAYS)
    }

    def with_trailing_error(name: str) -> Column:
        error = F.sum(F.abs(col(name) - col("price"))).over(
            by_day.rowsBetween(-ERROR_WINDOW_DAYS, -1)
        )
        return struct(
            F.round(error, 9).alias("error"),
            lit(name).alias("name"),
            col(name).alias("guess"),
        )

    forecasts = (
        daily_prices.withColumn(
            "swing", col("price") - avg("price").over(by_day.rowsBetween(-7, -1))
        )
        .withColumn("weekday_effect", weekday_effect)
        .withColumn("levels", levels)
        .withColumns(candidates)
        .select(
            "day",
            exp("price").alias("actual_price"),
            exp(lag("price").over(by_day)).alias("previous_price"),
            exp(least(*map(with_trailing_error, candidates))["guess"]).alias(
                "forecast_price"
            ),
        )
    )
    return (
        forecasts.dropna(subset="previous_price")
        .orderBy(desc("day"))
        .limit(num_days)
        .orderBy("day")
    )


def _exponential_smoothing(array_col: str, decay: float) -> Column:
    """Apply exponential smoothing to a time-ordered array, initializing the level with its first value."""
    return aggregate(
        array_col,
        get(array_col, 0),
        lambda level, value: decay * level + (1 - decay) * value,
    )
