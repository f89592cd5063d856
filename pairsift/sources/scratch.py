"""Intermediate results stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pairsift.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that `spark.checkpoint.dir` names."""
    return files.make_unique_path(
        _scratch_scope.get() or _get_checkpoint_dir(spark), prefix
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary directory that is deleted on exit.

    DataFrames created inside the block must not be used after it exits.
    """
    with files.temporary_folder(spark, _get_checkpoint_dir(spark), "scope") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable cleanup of shuffle files as soon as each job in the block finishes.

    Otherwise they remain until the next garbage collection. Use this around jobs that write out their results.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_table(table: DataFrame, folder: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads the written files."""
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def write_with_metrics(
    table: DataFrame, folder: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `write_table`, but also return the `rows` count and the given aggregates, observed in the same pass."""
    observation = Observation()
    metric_cols = [
        expr.alias(name) for name, expr in {"rows": F.count("*"), **aggregates}.items()
    ]
    return (
        write_table(table.observe(observation, *metric_cols), folder),
        observation.get,
    )


def materialize(table: DataFrame) -> DataFrame:
    """Compute a table once into scratch space, truncating its lineage and giving the planner its actual size."""
    return write_table(table, new_scratch_path(table.sparkSession, "table"))


def materialize_with_metrics(
    table: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the `rows` count and the given aggregates, observed in the same pass."""
    return write_with_metrics(
        table, new_scratch_path(table.sparkSession, "table"), **aggregates
    )


def materialize_with_count(table: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    materialized, metrics = materialize_with_metrics(table)
    return materialized, metrics["rows"]


def checkpoint_partitions(table: DataFrame) -> DataFrame:
    """Checkpoint a table. Unlike `materialize`, this preserves partitioning and row order within partitions."""
    sc = table.sparkSession.sparkContext
    checkpoint_dir = _get_checkpoint_dir(table.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return table.checkpoint()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pairsift-"))
    return sc.getCheckpointDir()
