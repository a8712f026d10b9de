"""SparkSession configuration tuned for these jobs.

The settings do not affect results; the library works in any session.
"""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Most joins match wide rows to narrow ones. When runtime statistics show that the narrow side's
    # partitions are small, a shuffled hash join avoids sorting the wide side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Refreshes and streams run the same plans repeatedly, so cache their generated code and
    # share it across sessions.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every Column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode, file system overhead outweighs compute for tables with many small partitions.
LOCAL_SETTINGS = {
    # Listing local files on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    # Opening a local file is cheap, so split even small files at row group boundaries.
    "spark.sql.files.openCostInBytes": "1m",
    # Avoid writing a checksum file for every data file.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Without its native library, Hadoop spawns a `chmod` process for every file that it creates.
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC",
}

# In an unpartitioned history, each date's rows are contiguous. With Spark's default of one split
# per core, a single task would read a whole snapshot.
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` under `spark-submit`, which supplies it."""
    builder = SparkSession.builder.appName("rollbook").config(map=SETTINGS)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local") and sys.platform == "linux":
            builder = builder.config(map=LOCAL_SETTINGS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(
            _MIN_PARTITIONS_KEY,
            _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    return spark
