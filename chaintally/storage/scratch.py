"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor, and tells Spark its true size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from chaintally.storage.files import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Cleanup only deletes the directories tracked here, each created with a unique name by this process.
_application_folders: dict[str, HadoopPath] = {}
_table_folders: WeakKeyDictionary[DataFrame, HadoopPath] = WeakKeyDictionary()
_scope_folders: ContextVar[list[HadoopPath]] = ContextVar("scope_folders")
_creation_lock = Lock()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Its contents are deleted when the Spark application exits."""
    app_id = spark.sparkContext.applicationId
    with _creation_lock:
        if app_id not in _application_folders:
            app_dir = (
                HadoopPath(spark, _get_scratch_root(spark))
                / f"chaintally-{uuid4().hex}"
            )
            app_dir.create_temporary()
            _application_folders[app_id] = app_dir
    return (_application_folders[app_id] / f"{prefix}-{uuid4().hex}").location


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a scratch table and return a scan of that table."""
    spark = frame.sparkSession
    location = scratch_folder(spark, "table")
    frame.write.parquet(location)
    materialized_df = spark.read.schema(frame.schema).parquet(location)
    _table_folders[materialized_df] = HadoopPath(spark, location)
    _scope_folders.get([]).append(_table_folders[materialized_df])
    return materialized_df


def materialize_with_metric(frame: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the value of the aggregate expression ``metric``."""
    # An Observation would avoid this short scan, but in Spark 4.1 it leaves the session unable to apply ML models.
    materialized_df = materialize(frame)
    return materialized_df, materialized_df.agg(metric).first()[0]


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    return materialize_with_metric(frame, count("*"))


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if df in _table_folders:
            _table_folders.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in this block on exit. Results needed afterwards must be written elsewhere."""
    token = _scope_folders.set(table_dirs := [])
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for table_dir in table_dirs:
            table_dir.remove()


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``compute`` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, compute())


def release_scratch(spark: SparkSession) -> None:
    """Delete the application's scratch data early. Results that depend on it become unreadable."""
    if app_dir := _application_folders.pop(spark.sparkContext.applicationId, None):
        app_dir.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
