"""A keyed result store on a shared file system, and its wide-column variant.

Each table is a folder of versions, and its rows are split into buckets by a
hash of their key. A write never touches the version being read: the buckets
that it changes go to a new version folder, and a marker file written after
Spark commits the job names, for every bucket, the version that holds it. A
write therefore costs as much as the buckets it touches. One that stops
part-way leaves a folder without a marker, which readers ignore, so stored
rows are never lost.

Replaced and deleted rows stay in the files of older versions until ``purge``
removes those that this store object wrote itself. Readers need only what the
newest marker names; the rest of what others wrote may be removed as well once
no reader uses it.

``upsert`` gives the semantics of a key-value store with primary keys (an
append replaces the stored row with the same key): stored rows whose key is
not in the new rows stay, the rest are replaced. Rerunning it with the same
rows leaves the same table.

When a Spark connector for an external keyed store is on the classpath, pass
its ``format`` and ``options``: appends then go straight to that store, whose
own primary keys give the same upsert.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = re.compile(r"^v-(\d{6})$")
_MARKER = "_COMMITTED"
_META = "_table.json"
_BUCKET = "key_bucket"


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stores below it, so that every
    executor sees them and they outlive a lost executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Points ``SparkContext`` checkpoints (``DataFrame.checkpoint``, MLlib's
    iterative checkpoints) at the shared work folder when none is set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_work_dir(spark))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh folder, unique to this run, under the shared work folder."""
    return posixpath.join(shared_work_dir(spark).rstrip("/"), f"{prefix}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at ``path`` and returns it as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class _Files:
    """Thin access to the Hadoop file system of a path (HDFS, S3, local)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self.fs = self._root.getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def remove(self, p: str) -> None:
        self.fs.delete(self.path(p), True)

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class KeyedStore:
    """Tables with a primary key under ``root``, written by upsert."""

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet",
                 options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = format
        self.options = dict(options or {})
        self._files = _Files(spark, self.root) if format == "parquet" else None
        self._declared: dict[str, tuple[T.StructType, tuple[str, ...]]] = {}  # tables of an external store
        self._made: dict[str, list[int]] = {}  # versions that this object wrote

    # Catalogue ---------------------------------------------------------
    def _table_dir(self, name: str) -> str:
        return posixpath.join(self.root, name)

    def _versions(self, name: str) -> list[int]:
        out = []
        for child in self._files.children(self._table_dir(name)):
            m = _VERSION.match(child)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def _committed(self, name: str) -> list[int]:
        base = self._table_dir(name)
        floor = self._meta(name).get("dropped_after", -1)
        return [v for v in self._versions(name)
                if v > floor and self._files.exists(posixpath.join(base, f"v-{v:06d}", _MARKER))]

    def _meta(self, name: str) -> dict:
        meta = posixpath.join(self._table_dir(name), _META)
        return json.loads(self._files.read_text(meta)) if self._files.exists(meta) else {}

    def exists(self, name: str) -> bool:
        """True once the table has been created, until it is dropped."""
        if self._files is None:
            return True
        meta = posixpath.join(self._table_dir(name), _META)
        return self._files.exists(meta) and not json.loads(self._files.read_text(meta)).get("dropped")

    def drop(self, name: str) -> None:
        """Drops a table if present. The drop is recorded in the table's
        metadata; its files stay until they are purged, and creating the
        table again starts from an empty table."""
        if self._files is None or not self.exists(name):
            return
        meta = posixpath.join(self._table_dir(name), _META)
        info = json.loads(self._files.read_text(meta))
        info["dropped"] = True
        info["dropped_after"] = max(self._versions(name), default=-1)
        self._files.write_text(meta, json.dumps(info))

    def tables(self) -> list[str]:
        """Names of the created tables."""
        if self._files is None:
            return []
        return sorted(n for n in self._files.children(self.root) if self.exists(n))

    def key(self, name: str) -> tuple[str, ...]:
        return self._declared[name][1] if self._files is None else tuple(self._meta(name)["key"])

    def schema(self, name: str) -> T.StructType:
        return self._declared[name][0] if self._files is None else T.StructType.fromJson(self._meta(name)["schema"])

    def _stored_buckets(self, name: str) -> dict[str, int]:
        """The version that holds each bucket of a table."""
        return self._newest(name).get("buckets", {})

    def last_batch(self, name: str) -> int:
        """The last numbered batch that a table holds, or -1."""
        return self._newest(name).get("batch", -1)

    def _newest(self, name: str) -> dict:
        committed = self._committed(name)
        return json.loads(self._files.read_text(
            posixpath.join(self._version_dir(name, committed[-1]), _MARKER))) if committed else {}

    def _version_dir(self, name: str, version: int) -> str:
        return posixpath.join(self._table_dir(name), f"v-{version:06d}")

    def _bucket_paths(self, name: str, buckets: dict[str, int]) -> list[str]:
        return [posixpath.join(self._version_dir(name, version), "rows", f"{_BUCKET}={bucket}")
                for bucket, version in buckets.items()]

    def create(self, name: str, schema: T.StructType, key: Sequence[str], period: tuple[str, int] | None = None) -> None:
        """Creates an empty table unless it already exists (idempotent). Only
        the key, the schema and the number of buckets (that of the session's
        shuffle partitions) are recorded; a table with no committed version
        reads as empty. With ``period``, a key column and a length, each such
        stretch of the column has buckets of its own, so that writes about
        recent times leave older rows alone. An external store has its tables
        already, and rows are converted to the schema given here before they are sent."""
        if self._files is None:
            self._declared[name] = (schema, tuple(key))
            return
        if self.exists(name):
            return
        # A table created again after a drop ignores the versions before it.
        floor = self._meta(name).get("dropped_after", -1)
        self._files.write_text(
            posixpath.join(self._table_dir(name), _META),
            json.dumps({
                "key": list(key), "schema": json.loads(schema.json()), "dropped_after": floor,
                "buckets": int(self.spark.conf.get("spark.sql.shuffle.partitions")), "period": period,
            }),
        )

    # Reads and writes --------------------------------------------------
    def read(self, name: str) -> DataFrame:
        """The current version of a table."""
        if self._files is None:
            return self.spark.read.format(self.format).options(
                table=name, **self.options).load()
        if not self.exists(name):
            raise FileNotFoundError(f"no table {name} under {self.root}")
        return self._read_buckets(name, self._stored_buckets(name))

    def _read_buckets(self, name: str, buckets: dict[str, int]) -> DataFrame:
        if not buckets:
            return self.spark.createDataFrame([], self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(*self._bucket_paths(name, buckets))

    def stored_schema(self, name: str) -> T.StructType:
        """Column names and types found in a table's stored files, whatever
        schema it was created with."""
        if self._files is None:
            return self.read(name).schema
        paths = self._bucket_paths(name, self._stored_buckets(name))
        return self.spark.read.parquet(*paths).schema if paths else self.schema(name)

    def upsert(self, name: str, rows: DataFrame, gone: DataFrame | None = None, batch: int | None = None) -> None:
        """Writes ``rows`` so that each replaces the stored row with the same
        key; stored rows with other keys stay. Null keys are rejected. When a
        key repeats within ``rows``, the row that sorts last by its other
        columns is kept, so the table stays unique by key.

        Stored rows whose keys are in ``gone`` go in the same step, unless
        ``rows`` have them. With a ``batch`` number, ``last_batch`` tells from
        then on that the table holds this batch."""
        checked = self._checked(name, rows)
        key, schema = self.key(name), self.schema(name)
        names = [f.name for f in schema]
        others = [c for c in names if c not in key]
        if self._files is None:
            latest = checked.groupBy(*key).agg(F.max(F.struct(*others)).alias("_row")).select(*key, "_row.*")
            latest.select(*names).write.format(self.format).mode("append").options(
                table=name, **self.options).save()
            return

        version = self._next_version(name)
        bucket = self._bucket(name).alias(_BUCKET)
        tagged = checked.select(*names, F.lit(2).alias("_src"), bucket)
        if gone is not None:
            empty = [F.lit(None).cast(schema[c].dataType).alias(c) for c in others]
            tagged = tagged.unionByName(gone.select(*key, *empty).select(*names, F.lit(1).alias("_src"), bucket))
        stored = self._stored_buckets(name)
        touched = set(stored)
        if stored:
            # The new rows are written first: they are needed twice, to find
            # the buckets they touch and to merge them.
            tagged = write_table(tagged, posixpath.join(self._version_dir(name, version), "new"))
            touched = {str(r[0]) for r in tagged.select(_BUCKET).distinct().collect()}  # at most all buckets
            old = self._read_buckets(name, {b: v for b, v in stored.items() if b in touched})
            tagged = tagged.unionByName(old.select(*names, F.lit(0).alias("_src"), bucket))
        # One shuffle, by bucket, serves both the merge and the files.
        merged = tagged.repartition(_BUCKET).groupBy(_BUCKET, *key).agg(
            F.max(F.struct("_src", *others)).alias("_row")).where("_row._src <> 1")
        self._commit(name, version, stored, touched, merged.select(
            _BUCKET, *[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in names]), batch)

    def _checked(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` in the table's types; a null key fails the write."""
        no_null_key = reduce(and_, [F.col(k).isNotNull() for k in self.key(name)])
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(name)]).where(
            F.when(no_null_key, F.lit(True)).otherwise(F.raise_error(F.lit(f"null key in rows written to {name}"))))

    def delete(self, name: str, rows: DataFrame) -> None:
        """Deletes the stored rows that agree with one of ``rows`` in all its
        columns, which may be any of the table's. Only buckets with such rows
        are written again; without any, the table stays as it is."""
        stored, on = self._stored_buckets(name), rows.columns
        found = self._read_buckets(name, stored).join(rows, on, "left_semi").select(self._bucket(name).alias("b"))
        touched = {str(r.b) for r in found.distinct().collect()}  # at most all buckets
        if touched:
            old = self._read_buckets(name, {b: v for b, v in stored.items() if b in touched})
            kept = old.join(rows, on, "left_anti").select(self._bucket(name).alias(_BUCKET), *self.schema(name).names)
            self._commit(name, self._next_version(name), stored, touched, kept.repartition(_BUCKET))

    def replace(self, name: str, rows: DataFrame) -> None:
        """Makes a table hold exactly ``rows``, which have no key twice. Stored rows are not read."""
        stored = self._stored_buckets(name)
        dealt = self._checked(name, rows).select(self._bucket(name).alias(_BUCKET), "*").repartition(_BUCKET)
        self._commit(name, self._next_version(name), stored, set(stored), dealt)

    def _bucket(self, name: str) -> Column:
        info = self._meta(name)
        bucket = F.pmod(F.xxhash64(*info["key"]), F.lit(info["buckets"]))
        if not info.get("period"):
            return bucket
        column, length = info["period"]
        return F.concat_ws("-", F.floor(F.col(column) / length), bucket)

    def _next_version(self, name: str) -> int:
        version = max(self._versions(name), default=-1) + 1
        self._made.setdefault(name, []).append(version)
        return version

    def _commit(self, name: str, version: int, stored: dict[str, int], touched: set[str], rows: DataFrame,
                batch: int | None = None) -> None:
        """Writes the touched buckets as a new version, then the marker that makes it count."""
        folder = self._version_dir(name, version)
        rows.write.partitionBy(_BUCKET).parquet(posixpath.join(folder, "rows"))
        written = [c.partition("=")[2] for c in self._files.children(posixpath.join(folder, "rows"))
                   if c.startswith(f"{_BUCKET}=")]
        left = {b: v for b, v in stored.items() if b not in touched}
        self._files.write_text(posixpath.join(folder, _MARKER), json.dumps({
            "buckets": left | dict.fromkeys(written, version), "batch": self.last_batch(name) if batch is None else batch}))

    def purge(self, name: str) -> list[str]:
        """Removes the files of replaced and deleted rows that this object
        wrote, and returns the version folders that others wrote and that may
        still hold such rows, for their owner to remove. To be called when
        nobody reads an older version."""
        current = self._stored_buckets(name)
        others = []
        for version in self._versions(name):
            folder, used = self._version_dir(name, version), {b for b, v in current.items() if v == version}
            held = [c for c in self._files.children(posixpath.join(folder, "rows")) if c.startswith(f"{_BUCKET}=")]
            stale = [posixpath.join(folder, "rows", c) for c in held if c.partition("=")[2] not in used]
            stale += [posixpath.join(folder, c) for c in self._files.children(folder) if c == "new"]
            if version in self._made.get(name, []):
                for path in stale:
                    self._files.remove(path)
            elif stale:
                others.append(folder)
        return others


WIDE_KEY = ("row_key", "family", "qualifier")
