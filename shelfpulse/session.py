"""SparkSession setup for the CLI. The library itself works with any session."""

import os

import pyspark
from pyspark.sql import SparkSession

# Optimize skewed joins even when that requires an extra shuffle.
_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Settings for jobs launched directly from a shell, with no external Spark configuration.
_SHELL_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"


def get_shell_settings(uses_kafka: bool) -> dict[str, str]:
    """Return the Spark settings for a shell launch, including the Kafka connector if needed."""
    return _SHELL_SETTINGS | (
        {"spark.jars.packages": KAFKA_CONNECTOR} if uses_kafka else {}
    )


def build_session(job_name: str, uses_kafka: bool = False) -> SparkSession:
    """Get or create a SparkSession for a job; ``spark-submit`` settings take precedence."""
    builder = SparkSession.builder.appName(f"shelfpulse {job_name}")
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if not is_spark_submit:
        builder = builder.config(map=get_shell_settings(uses_kafka))
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    for key, value in _DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
