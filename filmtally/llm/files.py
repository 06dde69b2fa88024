"""Files that tasks write and read themselves, and tables written between steps."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from filmtally.sources.store import new_run_dir


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder in the shared work folder and read back,
    so that later steps, and tasks repeated after a lost executor, start from
    files instead of recomputing it."""
    path = posixpath.join(new_run_dir(spark, name), "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unique_name(stem: str, suffix: str) -> str:
    """A file name that no other task attempt uses."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


def write_file(folder: str, name: str, data: bytes) -> str:
    """Writes a file from within a task to a shared folder (local path, HDFS, S3 or GCS)."""
    from pyarrow.fs import FileSystem

    system, root = FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    with system.open_output_stream(posixpath.join(root, name), compression=None) as out:
        out.write(data)
    return posixpath.join(folder, name)


def open_file(path: str):
    """Opens a shared file for reads at any offset."""
    from pyarrow.fs import FileSystem

    system, inner = FileSystem.from_uri(path)
    return system.open_input_file(inner)


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Deals a small table of work items out to as many tasks as a shuffle has."""
    return df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def per_batch(work: Callable) -> Callable[[Iterator], Iterator]:
    """Turns a function of one pandas batch into one for ``mapInPandas``."""

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            if len(batch):
                yield work(batch)

    return run
