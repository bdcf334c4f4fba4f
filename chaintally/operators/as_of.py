"""As-of joins that match each row to the nearest preceding or following event with the same key.

Rows and events are unioned into one timeline and scanned in ordered slices. Each row matches at most one event, and
hot keys are distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, struct

from chaintally.operators.running import (
    preceding_max,
    preceding_min,
    with_running_aggregates,
)


def with_latest_event(
    rows: DataFrame, events: DataFrame, by: Sequence[str], time: str
) -> DataFrame:
    """Add an ``event`` struct with the latest event at or before the row's time, or null if there is none.

    Ties are broken by taking the maximum over the event's remaining columns.
    """
    return _join_nearest_event(rows, events, by, time, forward=False)


def with_next_event(
    rows: DataFrame, events: DataFrame, by: Sequence[str], time: str
) -> DataFrame:
    """Add an ``event`` struct with the earliest event at or after the row's time, or null if there is none.

    Ties are broken by taking the minimum over the event's remaining columns.
    """
    return _join_nearest_event(rows, events, by, time, forward=True)


def _join_nearest_event(
    rows: DataFrame, events: DataFrame, by: Sequence[str], time: str, forward: bool
) -> DataFrame:
    payload_cols = [name for name in events.columns if name not in (*by, time)]
    event_structs = events.select(
        *by, time, struct(time, *payload_cols).alias("_event")
    )
    timeline = rows.unionByName(event_structs, allowMissingColumns=True)
    # Events sort before rows with the same timestamp. The hash lets a hot timestamp be split across slices.
    timeline = timeline.withColumns(
        {"_is_row": col("_event").isNull(), "_spread": F.hash(*timeline.columns)}
    )
    scanned = with_running_aggregates(
        timeline,
        by=by,
        order=[desc(time) if forward else asc(time), "_is_row", "_spread"],
        event=preceding_min("_event") if forward else preceding_max("_event"),
    )
    return scanned.filter("_is_row").select(*rows.columns, "event")
