"""Jobs that build and update the scam list from downloaded scam report feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    lit,
    struct,
)

from chaintally.operators.joins import lookup_join
from chaintally.sources.feeds import (
    explode_feed_records,
    flatten_reports,
    parse_feeds,
    unreadable,
)
from chaintally.sources.layouts import SCAMS
from chaintally.storage.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from chaintally.storage.tables import (
    AUXILIARY_COLUMN,
    StoredTable,
    VersionedFolder,
    resolve_current_paths,
    store,
    drop_auxiliary_data,
)

logger = logging.getLogger(__name__)

LIST_SCHEMA = "id string, address string, category string, status string, origin string"

# Standard CSV: quote only when needed, escape quotes by doubling, preserve whitespace, write null as an empty field.
_CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def convert_feeds(feeds: DataFrame, output: str) -> DataFrame:
    """Write one line per reported address to ``<output>/scams.csv``, and return those rows with their ``feed_id``."""
    reports = flatten_reports(_read_documents(feeds, output))
    write_scam_csv(reports, f"{output}/scams.csv")
    return reports


def write_scam_csv(scams: DataFrame, location: str) -> None:
    """Overwrite the scam CSV, a folder of part files that each have a header. The scam job can read it directly."""
    renamed = scams.select(*SCAMS.fields).toDF(*SCAMS.titles)
    VersionedFolder(scams.sparkSession, location).publish(
        renamed.write.format("csv").options(**_CSV_FORMAT)
    )


def read_scam_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a scam CSV. Unlike the report jobs, this handles quoted fields, so labels containing commas are preserved."""
    schema = ", ".join(f"{column_name} string" for column_name in SCAMS.titles)
    reader = spark.read.schema(schema).options(**_CSV_FORMAT, multiLine=True)
    return reader.csv(resolve_current_paths(spark, location)).toDF(*SCAMS.fields)


@scratch_scope()
def merge_feeds(
    feeds: DataFrame, output: str, initial: DataFrame | None = None
) -> DataFrame:
    """Merge feeds into the scam list at ``<output>/list`` and return the updated list.

    A scam's latest record replaces all its listings, so an empty address list deletes the scam. Scams absent from the
    feeds are unchanged. If the list doesn't exist yet, it is seeded from ``initial``.

    An auxiliary row tracks the latest record applied for every reported scam, including deleted ones. An older feed
    therefore can't overwrite newer data, even if it arrives out of order.
    """
    table_schema = f"{LIST_SCHEMA}, {AUXILIARY_COLUMN} boolean, _source struct<fetched_at: timestamp, feed_id: bigint, key: string>"
    table = StoredTable(feeds.sparkSession, f"{output}/list", table_schema)
    current = table.read()
    if table.version() < 0 and initial is not None:
        initial_listings = initial.select(
            *SCAMS.fields, lit("list").alias("origin")
        ).distinct()
        current = current.unionByName(initial_listings, allowMissingColumns=True)

    record = struct(
        struct("fetched_at", "feed_id", "key").alias("source"),
        "addresses",
        "category",
        "status",
    )
    updates = materialize(
        explode_feed_records(_read_documents(feeds, output))
        .dropna(subset=["id", "addresses"])
        .groupBy("id")
        .agg(F.max(record).alias("record"))
        .join(current.filter(AUXILIARY_COLUMN).select("id", "_source"), "id", "left")
        .filter("_source IS NULL OR record.source > _source")
        .select("id", "record.*")
    )
    address = explode(array_distinct(array_compact("addresses"))).alias("address")
    listings = updates.select(
        "id", address, "category", "status", lit("feed").alias("origin")
    )
    source_markers = updates.select(
        "id", lit(True).alias(AUXILIARY_COLUMN), col("source").alias("_source")
    )
    unchanged = lookup_join(current, updates.select("id"), "id", "left_anti")
    table.replace(
        unchanged.unionByName(
            listings.unionByName(source_markers, allowMissingColumns=True)
        )
    )
    return drop_auxiliary_data(table.read())


def _read_documents(feeds: DataFrame, output: str) -> DataFrame:
    """Parse and materialize the feeds, recording parse failures in the table ``<output>/unreadable``."""
    documents, unreadable_count = materialize_with_metric(
        parse_feeds(feeds), count("problem")
    )
    store(unreadable(documents), f"{output}/unreadable")
    if unreadable_count:
        logger.warning(
            "%d downloads can't be read; they are listed in %s/unreadable",
            unreadable_count,
            output,
        )
    return documents
