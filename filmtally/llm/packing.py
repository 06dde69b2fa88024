"""Packing documents into fixed-length training sequences by sum of squares.

Each piece goes where the squared counts of open sequences per remaining gap
become smallest. That keeps many different gaps open, so that later pieces
find one they fill exactly.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmtally.llm.files import written
from filmtally.llm.tokens import encoder, tokenizer_file

SEQUENCE_LENGTH = 4096
#: Pieces packed together in one task; the few sequences it leaves open are its only loss.
GROUP_PIECES = 100_000
#: Texts whose tokens a task holds before it passes them on.
TEXTS_AT_ONCE = 256


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Change of the sum of squares, halved: the gap h loses a sequence, h - size gains one.
        change = np.where(counts[size:] > 0, counts[:capacity + 1 - size] - counts[size:] + 1.0, np.inf)
        change[0] -= 0.5 if counts[size] else 0  # a filled sequence is no longer open
        gap = int(change.argmin()) + size
        if counts[capacity - size] + 0.5 < change[gap - size] or size == capacity:
            gap, number, made = capacity, made, made + 1
        else:
            counts[gap] -= 1
            number = open_at[gap].pop()
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_at[gap - size].append(number)
    return sequence, offset


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_LENGTH, ids: bool = False) -> DataFrame:
    """Token ids of ``docs (doc_id, text)``, each document ended by ``end_id``
    and cut only where it exceeds ``capacity``: ``doc_id, piece, start,
    length, ids_crc32``, and with ``ids`` these too. A null or empty text is
    one piece with the end id."""
    end = struct.pack("<I", end_id)
    columns = T.StructType.fromDDL(
        "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids)

    def encoded(batches: Iterator) -> Iterator:
        import pandas as pd

        encode = encoder(vocabulary).ids
        for part in (batch[at:at + TEXTS_AT_ONCE] for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(cut) // 4, zlib.crc32(cut), np.frombuffer(cut, "<i4"))[:len(columns)])
            yield pd.DataFrame(rows, columns=columns.names)

    return docs.select("doc_id", "text").mapInPandas(encoded, columns)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to written ``pieces`` (``doc_id,
    piece, length`` and more columns).

    Only these short rows are dealt out, in groups of about ``GROUP_PIECES``,
    each packed on its own; equal lengths are packed in order of their
    document. An empty table gives an empty result."""
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    places = [T.StructField(name, T.LongType()) for name in ("sequence_id", "offset")]

    def fill(batches: Iterator) -> Iterator:
        import pandas as pd
        from pyspark import TaskContext

        parts = list(batches)
        if parts:
            group = pd.concat(parts).sort_values(["doc_id", "piece"], kind="stable")
            number, group["offset"] = place(group["length"].to_numpy(), capacity)
            group["sequence_id"] = number + (TaskContext.get().partitionId() << 32)
            yield group

    return pieces.repartition(groups).mapInPandas(fill, T.StructType([*pieces.schema, *places]))


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encodes, cuts and packs ``docs``; the encoded pieces are written first,
    so that a repeated packing task does not encode texts again."""
    pieces = token_pieces(docs, vocabulary, end_id, capacity)
    return pack(written(docs.sparkSession, pieces, "token-pieces"), capacity)


def training_sequences(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The packed sequences of ``docs`` as a model reads them: ``sequence_id``,
    at most ``capacity`` token ``ids``, and the ``doc_ids`` of the pieces in it
    with the ``offsets`` where they begin. A document without an id has a null there.

    Pieces are placed by their lengths alone; then their tokens move to their sequence."""
    spark = docs.sparkSession
    pieces = token_pieces(docs, vocabulary, end_id, capacity, ids=True).withColumn("place", F.monotonically_increasing_id())
    pieces = written(spark, pieces, "token-pieces")
    places = written(spark, pack(pieces.select("place", "doc_id", "piece", "length"), capacity), "piece-places")
    found = pieces.select("place", "ids").join(places, "place").groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("found"))
    each = lambda column: F.transform("found", lambda piece: piece[column])
    return found.select("sequence_id", F.flatten(each("ids")).alias("ids"), each("doc_id").alias("doc_ids"),
                        each("offset").alias("offsets"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 4096 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file(), end_id=1)
