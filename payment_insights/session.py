"""SparkSession tuned for the jobs. Any session with adaptive query execution (AQE) also works."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Joins on hot wallet or user keys rely on AQE to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Window functions over decimals are CPU-intensive, so keep even small partitions parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Streaming and iterative jobs reuse more plans than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding the defaults."""
    conf = SparkConf().setAppName("payment-insights")
    if master:
        conf.setMaster(master)
    conf.setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
