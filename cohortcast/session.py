"""A SparkSession with the settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Adaptive execution re-plans joins from measured sizes, splits skewed
# partitions and coalesces small ones; ANSI mode makes bad casts fail instead
# of turning into NULL; times are wall-clock and stamped in UTC.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "cohortcast", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Creates (or returns) the session. ``shuffle_partitions`` should give
    partitions of about 200 MB at the data size; adaptive execution coalesces
    them when they turn out smaller."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k.replace("__", "."): str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def input_bytes(spark: SparkSession, paths) -> int:
    """Total size in bytes of the files under ``paths`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = jpath.getFileSystem(conf)
        if fs.exists(jpath):
            total += fs.getContentSummary(jpath).getLength()
    return int(total)


def shuffle_partitions_for(total_bytes: int, target_bytes: int = 256 << 20,
                           minimum: int = 8) -> int:
    """Shuffle partitions that give about ``target_bytes`` each when a job
    shuffles as much as it reads; adaptive execution merges smaller ones."""
    return max(minimum, -(-int(total_bytes) // int(target_bytes)))
