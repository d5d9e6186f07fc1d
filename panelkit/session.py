"""SparkSession setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Suppress the warning Spark logs for every daily file with missing or reordered columns.
    "spark.log.level": "ERROR",
    # Optimize skewed joins even when that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Panels are already partitioned by location, which suffices for a join on location and date.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Reports are highly compressible, so even a few megabytes justify several tasks.
    "spark.sql.files.openCostInBytes": str(256 << 10),
    # Sketches are small, so a task can hold one per country and week without a sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A single micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Late rows are never dropped, so streaming state is unbounded and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Let Spark clean up its checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results are independent of its configuration and time zone.

    `DEFAULT_SPARK_CONF` applies only to keys not already set by ``extra_conf``, ``spark-submit``
    or the cluster.
    """
    overrides = list((extra_conf or {}).items())
    # External configuration can only be read once the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides).setAppName("panelkit")
    if master:
        conf.setMaster(master)
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
