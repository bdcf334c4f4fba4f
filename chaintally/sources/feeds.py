"""Read and parse scam report feeds: downloaded JSON documents whose ``result`` field maps keys to records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    json_object_keys,
    lit,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from chaintally.functions.columns import with_column_computed_once
from chaintally.sources.exports import is_table

FEED_SCHEMA = "feed_id bigint, fetched_at timestamp, body string"

_RECORD_SCHEMA = (
    "struct<id: string, addresses: array<string>, category: string, status: string>"
)
_ENVELOPE_SCHEMA = f"documents array<struct<result: map<string, {_RECORD_SCHEMA}>>>, seal bigint, error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def read_feeds(spark: SparkSession, location: str) -> DataFrame:
    """Read feeds with :data:`FEED_SCHEMA` from a table ending in ``.parquet`` or from JSON files.

    Each file is one feed, with its modification time as ``fetched_at`` and a hash of its path as ``feed_id``.
    """
    if is_table(location):
        return spark.read.schema(FEED_SCHEMA).parquet(location)
    return spark.read.text(location, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("feed_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Parse each feed's JSON body, returning either its ``result`` or the failure reason in ``problem``."""
    # Spark stops parsing after the first JSON value and ignores trailing content. To detect it, wrap the body in an
    # envelope that ends with the body's checksum, which the body can't forge, and that must contain nothing else.
    checksum = xxhash64("body")
    envelope_json = concat(
        lit('{"documents": ['),
        "body",
        lit('], "seal": '),
        checksum.cast("string"),
        lit("}"),
    )
    is_envelope_valid = col("envelope.seal").eqNullSafe(checksum) & array_size(
        json_object_keys(envelope_json)
    ).eqNullSafe(2)
    is_single_value = is_envelope_valid & (
        coalesce(array_size("envelope.documents"), lit(1)) == 1
    )
    # Spark also keeps parsing after an error. Re-parsing as a variant distinguishes syntax errors from type mismatches
    # (which become null), and recovers a document's remaining records when one of them isn't an object.
    fallback_variant = when(
        col("envelope.error").isNotNull(), try_parse_json(envelope_json)
    )
    has_syntax_error = col("envelope.error").isNotNull() & fallback_variant.isNull()
    result = coalesce(
        get("envelope.documents", 0)["result"],
        try_variant_get(
            fallback_variant, "$.documents[0].result", f"map<string, {_RECORD_SCHEMA}>"
        ),
    )
    failure_reason = (
        when(col("body").isNull(), "no_body")
        .when(~is_single_value | has_syntax_error, "invalid_json")
        .when(result.isNull(), "no_result")
    )
    return with_column_computed_once(
        feeds,
        "envelope",
        from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
    ).select(
        "feed_id",
        "fetched_at",
        when(failure_reason.isNull(), result).alias("result"),
        failure_reason.alias("problem"),
    )


def explode_feed_records(documents: DataFrame) -> DataFrame:
    """Explode the documents into one row per record, with ``feed_id, fetched_at, key`` and the record's fields."""
    entries = documents.select("feed_id", "fetched_at", explode("result"))
    return entries.select("feed_id", "fetched_at", "key", "value.*")


def flatten_reports(documents: DataFrame) -> DataFrame:
    """Return one row per address in each record. Duplicates are kept, and missing fields are null."""
    address = explode("addresses").alias("address")
    return explode_feed_records(documents).select(
        "feed_id", address, "id", "category", "status"
    )


def unreadable(documents: DataFrame) -> DataFrame:
    """Return the feeds that produced no records because they failed to parse."""
    return documents.filter(col("problem").isNotNull()).drop("result")
