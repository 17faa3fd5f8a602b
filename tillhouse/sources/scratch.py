"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillhouse.sources.files import HadoopFileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on one machine may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not folder and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    folder = f"{get_checkpoint_dir(spark)}/{purpose}-{uuid4().hex}"
    HadoopFileSystem(spark, folder).make_folder(folder)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, remove only the folders that `scratch_folder` created within this context.

    DataFrames created within the context must not be used after it exits.
    """
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            HadoopFileSystem(spark, folder).remove_folder(folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the named aggregates in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return checkpoint(rows), observation.get


def write_scratch_table(
    rows: DataFrame,
    purpose: str,
    folder_per: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Materialize `rows` as Parquet, for large results that downstream steps only partly read."""
    folder = f"{scratch_folder(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(folder, partitionBy=folder_per, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def write_scratch_table_with_metrics(
    rows: DataFrame, purpose: str, codec: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` as Parquet and compute the named aggregates in the same pass.

    This gives Spark accurate size statistics for deciding whether to broadcast the table.
    """
    rows, observation = observe_metrics(rows, **aggregates)
    return write_scratch_table(rows, purpose, codec=codec), observation.get


def observe_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an `Observation` holding the aggregates after an action.

    Do not shuffle the result: Spark counts each row exactly once only in a job's final stage.
    """
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return rows.observe(observation, *metrics), observation
