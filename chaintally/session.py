"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "chaintally", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to the cluster configuration.

    The library itself doesn't depend on any of these settings and works in any session.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        # Capturing the Python call site of every expression takes longer than many short jobs do.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
