"""SparkSession factory tuned for these jobs. Job results do not depend on the tuning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONF = {
    # Iterative and streaming jobs rerun the same stages, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_DEFAULT_CONF = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that let readers skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state has one row per issue, which is too much to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str = "leadline", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `conf` and the cluster configuration override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_CONF, **(conf or {})})
        .getOrCreate()
    )
    configured_keys = {*(conf or {}), *dict(spark.sparkContext.getConf().getAll())}
    for key in _DEFAULT_CONF.keys() - configured_keys:
        spark.conf.set(key, _DEFAULT_CONF[key])
    return spark
