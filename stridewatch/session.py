"""SparkSession setup with defaults tuned for the jobs. Jobs also accept any caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # JSON compresses 10x in Parquet, so even small files benefit from parallel parsing.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    # Split skewed join partitions early; sorting a hot account costs more than its size suggests.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def build_session(
    name: str = "stridewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit --conf`` override the library defaults."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    apply_config_defaults(spark, _DEFAULTS)
    if is_local(spark):
        apply_config_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def release_memory(spark: SparkSession) -> None:
    """Release memory held by completed queries, between phases of a long-running application.

    Spark only cleans up broadcasts and shuffle files after a garbage collection. Query compilation also
    leaves hundreds of megabytes in the native heap until it is trimmed, which not every JVM supports.
    Executor heaps stay at their peak size until they are collected too, so one task per core is
    submitted to request a GC. Executors that are busy with other jobs may be missed.
    """
    jvm = spark._jvm
    jvm.System.gc()
    with suppress(Py4JError):
        arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServer"
        ).getDeclaredMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    if not is_local(spark):
        num_cores = spark.sparkContext.defaultParallelism
        spark.range(num_cores, numPartitions=num_cores).select(
            F.java_method(F.lit("java.lang.System"), F.lit("gc"))
        ).collect()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    applied_keys = apply_config_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def apply_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply ``defaults`` for config keys that are not already set, and return those keys."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
