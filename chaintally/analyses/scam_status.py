"""Scam status history across feed snapshots, and point-in-time attribution of revenue to each status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)

from chaintally.analyses.transactions import (
    TIME,
    VALUE_TIME_COLUMNS,
    recipient,
    filter_sent_to,
)
from chaintally.functions.calendar import SECONDS_PER_DAY, month_label, month_start
from chaintally.functions.columns import all_not_null
from chaintally.operators.as_of import with_latest_event
from chaintally.operators.joins import fan_out, lookup_join
from chaintally.operators.running import (
    preceding_max,
    group_sum,
    preceding_min,
    running_row_number,
    running_sum,
    with_running_aggregates,
)
from chaintally.sources.feeds import explode_feed_records, parse_feeds
from chaintally.storage.scratch import materialize_with_metric

# Maximum number of scams that an individual payment is fanned out to.
SMALL_SCAM_COUNT = 16


def status_history(feeds: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per scam and status interval. Current rows have a null ``valid_to``."""
    observations = (
        _reported_statuses(feeds)
        .groupBy("id", "fetched_at")
        .agg(F.max(struct("feed_id", "status"))["status"].alias("status"))
    )
    interval_starts = with_running_aggregates(
        observations,
        by=["id"],
        order=["fetched_at"],
        previous=preceding_max(struct("fetched_at", "status")),
        position=running_row_number(),
        last_position=group_sum(lit(1)),
    ).filter("status IS DISTINCT FROM previous.status")
    intervals = with_running_aggregates(
        interval_starts.drop("previous"),
        by=["id"],
        order=[desc("fetched_at")],
        next=preceding_min(struct("fetched_at", "position")),
    )
    return intervals.select(
        "id",
        col("fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        "status",
        (coalesce("next.position", col("last_position") + 1) - col("position")).alias(
            "sightings"
        ),
    )


def value_by_status_at_payment(
    txns: DataFrame, scams: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Aggregate monthly scam revenue by status as of the payment time (null before the scam is first observed).

    A payment counts toward every scam that lists its recipient. To limit fan-out, addresses shared by many scams are
    pre-aggregated by month and attributed to each scam's status at the start of that month. Each status change then
    adds adjustments that reassign the month's remaining payments from the old status to the new one.
    """
    listings = scams.select("id", "address").distinct()
    fan_out_flags = listings.groupBy("address").agg(
        (count("*") > SMALL_SCAM_COUNT).alias("crowded")
    )
    per_second = (
        filter_sent_to(
            txns.filter(all_not_null(*VALUE_TIME_COLUMNS)), scams, *VALUE_TIME_COLUMNS
        )
        .groupBy(recipient(), month_start(TIME).alias("month"), col(TIME).alias("time"))
        .agg(count("*").alias("payments"), F.sum("value").alias("value"))
    )
    per_second = lookup_join(
        per_second, fan_out_flags, "address", like=txns.select(recipient())
    )
    per_second, has_high_fan_out = materialize_with_metric(
        per_second, bool_or("crowded")
    )
    changes = _status_changes(feeds)

    sum_exprs = [F.sum(name).alias(name) for name in ("payments", "value")]
    prev_month_end = unix_date("month").cast("bigint") * SECONDS_PER_DAY - 1
    per_month = (
        per_second.filter("crowded")
        .groupBy("address", "month", prev_month_end.alias("time"))
        .agg(*sum_exprs)
    )
    amounts = fan_out(
        per_second.filter("NOT crowded").drop("crowded").unionByName(per_month),
        listings,
        "address",
    )
    attributed = with_latest_event(
        amounts, changes.drop("old_status"), ["id"], "time"
    ).select("id", "month", "event.status", "payments", "value")
    if has_high_fan_out:
        high_fan_out_listings = lookup_join(
            listings, fan_out_flags.filter("crowded"), "address", "left_semi"
        )
        high_fan_out_changes = fan_out(changes, high_fan_out_listings, "id").withColumn(
            "month", month_start("time")
        )
        attributed = attributed.unionByName(
            _status_adjustments(per_second.filter("crowded"), high_fan_out_changes)
        )

    per_scam = (
        attributed.groupBy("month", "status", "id")
        .agg(*sum_exprs)
        .filter("payments > 0")
    )
    totals = per_scam.groupBy("month", "status").agg(
        F.sum("payments").alias("payment_count"),
        count("*").alias("scam_count"),
        F.sum("value").alias("total_value"),
    )
    return totals.withColumn("month", month_label("month"))


def _reported_statuses(feeds: DataFrame) -> DataFrame:
    return explode_feed_records(parse_feeds(feeds)).filter(all_not_null("id", "status"))


def _status_changes(feeds: DataFrame) -> DataFrame:
    """Return each scam's changes from ``old_status`` to ``status``, with fetch times rounded up to whole seconds."""
    effective_second = ceil(
        unix_micros("fetched_at").cast("decimal(19,0)") / 1_000_000
    ).cast("bigint")
    observations = (
        _reported_statuses(feeds)
        .groupBy("id", effective_second.alias("time"))
        .agg(F.max(struct("fetched_at", "feed_id", "status"))["status"].alias("status"))
    )
    return (
        with_running_aggregates(
            observations,
            by=["id"],
            order=["time"],
            previous=preceding_max(struct("time", "status")),
        )
        .select("id", "time", "status", col("previous.status").alias("old_status"))
        .filter("status IS DISTINCT FROM old_status")
    )


def _status_adjustments(per_second: DataFrame, changes: DataFrame) -> DataFrame:
    """For each change, add the month's remaining payments to the new status and subtract them from the old one."""
    remaining_totals = with_running_aggregates(
        per_second.unionByName(changes, allowMissingColumns=True),
        by=["address", "month"],
        order=[desc("time"), asc_nulls_first("id")],
        rest_payments=running_sum("payments"),
        rest_value=running_sum("value"),
    ).filter(all_not_null("id", "rest_payments"))
    adjustments = remaining_totals.withColumn("sign", explode(lit([1, -1])))
    return adjustments.select(
        "id",
        "month",
        when(col("sign") > 0, col("status"))
        .otherwise(col("old_status"))
        .alias("status"),
        (col("sign") * col("rest_payments")).alias("payments"),
        (col("sign") * col("rest_value")).alias("value"),
    )
