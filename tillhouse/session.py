"""Helpers to create Spark sessions, read their configuration and run jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Results do not depend on these settings, so jobs can also run in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics arrive as listener events, which a full queue would drop in very wide stages.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    # A run consists of many short queries. These reduce per-query planning and compilation time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

LOCAL_MODE_SETTINGS = {
    "spark.driver.host": "127.0.0.1",
    "spark.driver.bindAddress": "127.0.0.1",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    # Listing local files on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # The default file system writes a checksum sidecar per file and spawns a process for each.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session in local mode if `cores` is set, otherwise use the spark-submit master."""
    builder = SparkSession.builder.appName("tillhouse").config(map=SETTINGS)
    if cores:
        builder = (
            builder.master(f"local[{cores}]")
            .config("spark.sql.shuffle.partitions", cores)
            .config(map=LOCAL_MODE_SETTINGS)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Clone the session with config overrides that are isolated from other jobs."""
    session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited, **settings}.items():
        session.conf.set(key, value)
    return session


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size (see `explain("cost")`) fits the broadcast threshold."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return float(str(size)) <= get_broadcast_threshold(df.sparkSession)


def side_by_side(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(task)) for task in tasks
        ]
        return [future.result() for future in futures]
