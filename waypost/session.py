"""Spark session configuration tuned for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These two only take effect in a new session. Both reduce per-query overhead and are safe to disable: the jobs ship no
# code to executors, and their tracebacks already identify the failing line.
STARTUP_SETTINGS = {
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so skipping whole-stage codegen is much faster above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Sketches and sets are grouped by city or month; the default of 128 groups would force sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming deduplication state grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_session(
    app_name: str = "waypost", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the startup settings and any recommended settings that the cluster leaves unset.

    ``settings`` override both. None of them affect results, so the library also runs in an externally created session.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
