"""Spark session builders for the CLI and for local runs.

The jobs also run with Spark's default configuration; none of these settings affect correctness.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_CONF = {
    "spark.ui.showConsoleProgress": "false",
    # Local files are faster to list on the driver than in a Spark job, and need no checksum files.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # Reuse generated code across queries and micro-batches to avoid recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def create_cluster_session(app_name: str = "ledgerloom") -> SparkSession:
    """Get or create a session whose master and resources are set by ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_COMMON_CONF).getOrCreate()


def create_local_session(
    cores: int, extra_conf: Mapping[str, str] | None = None, memory: str = "4g"
) -> SparkSession:
    """Get or create a local session with ``cores`` threads and any ``extra_conf`` overrides."""
    resource_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    conf = {**_COMMON_CONF, **_LOCAL_CONF, **resource_conf, **(extra_conf or {})}
    builder = SparkSession.builder.appName("ledgerloom").master(f"local[{cores}]")
    return builder.config(map=conf).getOrCreate()
