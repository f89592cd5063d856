"""SparkSession setup and helpers that operators use to choose parallelism and join strategies."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Results do not depend on these settings, so the library also works with an externally built session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Cap on automatically chosen task counts, unless the session's shuffle partition count is higher.
MAX_AUTO_TASKS = 10_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("pairsift").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of a DataFrame without join hints is within the auto-broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def choose_task_count(
    spark: SparkSession, work_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose a task count: one per core if each gets `min_per_task` units, more if they would exceed `max_per_task`."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, work_units // min_per_task
    )
    required_tasks = min(
        math.ceil(work_units / max_per_task),
        max(MAX_AUTO_TASKS, get_shuffle_partitions(spark)),
    )
    return max(1, usable_cores, required_tasks)


def repartition_to_all_cores(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan only if it has fewer partitions than cores. Use before expensive per-row work."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(cores)
        if scan_df.rdd.getNumPartitions() < cores
        else scan_df
    )
