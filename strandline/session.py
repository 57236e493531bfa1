"""SparkSession factory and the default configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sequence processing is CPU-intensive per byte, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A mapping job generates several hundred classes; the default cache size of 100 causes repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # AQE regenerates the plan description after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Recording a Python call site for every column operation costs seconds on wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CLUSTER_SETTINGS = {
    # Keyed streaming state grows with the number of runs and hourly windows, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
LOCAL_SETTINGS = {
    # Local mode runs batch jobs in a single JVM, so favour throughput over short GC pauses.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g",
}


def create_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    defaults = SETTINGS | (
        LOCAL_SETTINGS if (master or "").startswith("local") else CLUSTER_SETTINGS
    )
    builder = SparkSession.builder.appName("strandline").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
