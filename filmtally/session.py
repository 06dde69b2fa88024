"""Session settings the jobs are designed for.

Callers normally own their ``SparkSession``; ``configure`` applies the
settings the jobs rely on to an existing one, and ``local_session`` builds a
small local session for trying the jobs out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans are designed around: adaptive execution re-plans joins
# from run-time sizes (broadcasting a side only when it is measured small) and
# splits partitions of hot keys, also where an
# aggregate on the same key follows; times are UTC; ANSI mode makes a narrowing
# cast that overflows fail instead of wrapping.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Settings for a large cluster, to merge into a session's config.

    Shuffles start with about three partitions per core and adaptive
    execution coalesces them to ~256 MB each, so a stage neither spills from
    huge partitions nor drowns in tiny tasks; input splits are 256 MB;
    streaming state (the de-duplication keys of the clean sink grow with the
    distinct ratings) lives in RocksDB on local disk, checkpointed to the
    shared checkpoint folder."""
    return {
        **RECOMMENDED,
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def configure(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app: str = "filmtally") -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
