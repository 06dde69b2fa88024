"""Stable shard numbers by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, without a
table of ring positions. When a shard is appended, each key either stays or
moves to the new shard, and only the fraction that must move does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The generator of the published algorithm: key * MULTIPLIER + 1 modulo 2^64,
# of which the upper 31 bits decide the next jump.
MULTIPLIER = 2862933555777941757
MODULUS = 1 << 64
#: Parts in which the rows of a shard are numbered, each by a task of its own.
NUMBERING_PARTS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards - 1`` of a 64-bit integer key; null counts as 0.

    The generator works in decimals, since its products exceed 64 bits."""
    wide = lambda c: c.cast("decimal(20,0)")
    number = lambda n: F.lit(str(n)).cast(f"decimal({len(str(n))},0)")
    state = lambda key, shard, jump: F.struct(
        wide(key).alias("key"), shard.cast("long").alias("shard"), jump.cast("long").alias("jump"))

    def step(s: Column, _: Column) -> Column:
        drawn = wide((s["key"] * number(MULTIPLIER) + number(1)) % number(MODULUS))
        upper = F.floor(drawn / number(1 << 33)).cast("double")
        jump = F.floor((s["jump"] + 1).cast("double") * (F.lit(float(1 << 31)) / (upper + 1)))
        return F.when(s["jump"] < shards, state(drawn, s["jump"], jump)).otherwise(s)

    unsigned = F.pmod(wide(F.coalesce(key, F.lit(0))) + number(MODULUS), number(MODULUS))
    # Each step jumps forward at least one shard, so this many steps always end it.
    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, state(unsigned, F.lit(-1), F.lit(0)), step, lambda s: s["shard"].cast("int"))


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's gapless place from 0 in its shard.

    A shard's rows are numbered in ``NUMBERING_PARTS`` parts, so no task holds
    a whole shard; rows with equal keys share a part and an arbitrary order.
    Columns of these names that ``rows`` already have are replaced. An empty
    table gives an empty result."""
    rows = rows.drop(*{"shard", "slot"} - {key})
    placed = rows.withColumn("shard", jump_shard(F.col(key), shards))
    placed = placed.withColumn("_part", F.pmod(F.xxhash64(key), F.lit(NUMBERING_PARTS)))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("shard", "_part").count()
              .select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key))
    return (placed.withColumn("_within", within).join(before, ["shard", "_part"])
            .withColumn("slot", F.col("_before") + F.col("_within") - 1)
            .select(*rows.columns, "shard", "slot"))


def write_shards(rows: DataFrame, shards: int, path: str, key: str = "doc_id") -> None:
    """Writes ``rows`` as Parquet with one folder per shard."""
    placed = rows.withColumn("shard", jump_shard(F.col(key), shards))
    placed.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16, its size and check sum, and its shard
    after a seventeenth is added."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(sizes, 16).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        jump_shard(F.col("doc_id"), 17).alias("grown_shard"),
    )
