"""SparkSession setup with the configuration used to tune the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Duplicate keys are valid JSON (the last value wins), but by default Spark would reject the whole page. This is the
# only setting that affects results.
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

DEFAULT_SPARK_CONF = {
    ALLOW_DUPLICATE_JSON_KEYS: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Other tools read Spark's legacy INT96 timestamps as local time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The reports together generate more classes than the default cache holds, and streams reuse theirs every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("vacancylens").config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
