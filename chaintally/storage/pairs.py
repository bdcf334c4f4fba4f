"""Read and write reports as a single JSON document of the form ``[[key, value], ...]``, for charting tools.

Multi-column keys and values are nested lists. Each document is one file, written and read by a single task,
so the format is meant for aggregated reports. Use stored tables for row-level results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    desc,
    from_json,
    get,
    lead,
    lit,
    posexplode,
    row_number,
    to_json,
    when,
)

from chaintally.functions.amounts import AMOUNT
from chaintally.storage.files import HadoopPath


@dataclass(frozen=True)
class PairLayout:
    """The names and types of a report's key and value columns.

    A ``ranked`` report is sorted by its first value column, descending. Other reports are sorted by key.
    """

    key: Mapping[str, str]
    value: Mapping[str, str]
    ranked: bool = False

    def order(self) -> list[Column]:
        value_order = [desc(next(iter(self.value)))] if self.ranked else []
        return [*value_order, *map(asc, self.key)]


def save_pairs(
    report: DataFrame,
    location: str,
    layout: PairLayout,
    order: Sequence[Column | str] | None = None,
) -> None:
    """Write the report to the file ``location``, replacing any existing file only after the write completes."""
    window = Window.orderBy(*(order or layout.order()))
    pair_json = to_json(array(_pack(layout.key), _pack(layout.value)))
    prefix = when(row_number().over(window) == 1, "[").otherwise(" ")
    suffix = when(lead(lit(True)).over(window), ",").otherwise("]")

    target = HadoopPath(report.sparkSession, location)
    staging_dir = target.parent / f"_staging-{uuid4().hex}"
    try:
        report.select(concat(prefix, pair_json, suffix)).write.option(
            "maxRecordsPerFile", 0
        ).text(staging_dir.location, compression="none")
        (part_file,) = (staging_dir / "part-*").matches()
        if part_file.size() == 0:
            part_file.write_text("[]\n")
        part_file.publish_as(target)
    finally:
        staging_dir.remove()


def load_pairs(spark: SparkSession, location: str, layout: PairLayout) -> DataFrame:
    """Read a saved report as flat columns, with each pair's 1-based ``position``. Malformed JSON raises an error."""
    pairs = from_json("value", "array<array<string>>", {"mode": "FAILFAST"})
    return (
        spark.read.text(location, wholetext=True)
        .select(posexplode(pairs).alias("index", "pair"))
        .select(
            (col("index") + 1).alias("position"),
            *_unpack(get("pair", 0), layout.key),
            *_unpack(get("pair", 1), layout.value),
        )
    )


def _pack(columns: Mapping[str, str]) -> Column:
    # Cast to variant so that one JSON array can hold both strings and numbers.
    items = [col(name).cast("variant") for name in columns]
    return items[0] if len(items) == 1 else array(*items).cast("variant")


def _unpack(text: Column, columns: Mapping[str, str]) -> list[Column]:
    items = (
        array(text)
        if len(columns) == 1
        else from_json(text, "array<string>", {"mode": "FAILFAST"})
    )
    return [
        _cast_value(get(items, index), dtype).alias(name)
        for index, (name, dtype) in enumerate(columns.items())
    ]


def _cast_value(text: Column, dtype: str) -> Column:
    # Other tools write integers as 17453393724.0 or 8.4e+25, which must be cast to decimal first.
    return text.cast(AMOUNT).cast(dtype) if dtype == "bigint" else text.cast(dtype)
