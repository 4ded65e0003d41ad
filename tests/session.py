"""Shared Spark session for the test suite."""

from pathlib import Path

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    # A half-hour UTC offset and DST expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Tests run thousands of tiny jobs, so startup time matters more than peak throughput.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Write an uncompressed event log so the shuffles fixture can read task metrics.
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.includeTaskMetricsAccumulators": "false",
    "spark.eventLog.excludedPatterns": (
        "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart,"
        "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate"
    ),
}


def start_session(event_log_dir: Path) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("shelfpulse tests")
        .config(map=SPARK_CONF | {"spark.eventLog.dir": str(event_log_dir)})
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
