"""SparkSession creation and default configuration."""

from __future__ import annotations

from pyspark import SparkConf
from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike Spark's default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(app_name: str = "partkin") -> SparkSession:
    """Get or create a session, applying library defaults for settings the cluster leaves unset."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    submitted_conf = SparkConf()
    for key, value in _DEFAULT_CONF.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode rather than on a cluster."""
    return spark.sparkContext.master.split("[")[0] == "local"
