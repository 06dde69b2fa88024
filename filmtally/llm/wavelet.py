"""Token-id files: one wavelet matrix per shard, readable without unpacking it.

A shard file holds the ids of consecutive documents as bit planes, from the
highest bit of an id to the lowest. After each plane the ids are split, in
order, into those with a 0 and those with a 1 there. Each plane is cut into
blocks that are compressed on their own, and a directory keeps every block's
place and the ones before it. Reading an id, counting an id before a position
and finding its k-th occurrence therefore unpack one or a few blocks a plane.

Layout (little-endian): ``WVM1``; planes, ids, documents, blocks a plane as
four 64-bit numbers; document ids; document ends; zeros of each plane; ones
before each block; block ends within the data; the blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmtally.llm.files import open_file, spread, unique_name, write_file, written
from filmtally.llm.tokens import encoder
from filmtally.sources.store import new_run_dir

MAGIC = b"WVM1"
#: Bits of a plane in one compressed block.
BLOCK_BITS = 1 << 17
#: Ids after which a shard is closed; a longer document makes a longer shard.
SHARD_IDS = 4_000_000


def pack_shard(doc_ids: list[int], documents: list[bytes]) -> bytes:
    """One shard file from each document's ids (little-endian 32-bit)."""
    import zstandard

    ids = np.frombuffer(b"".join(documents), "<u4")
    ends = np.cumsum([len(d) // 4 for d in documents], dtype="<i8")
    planes = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    left = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    pack = zstandard.ZstdCompressor(level=1).compress
    zeros, before, blocks = [], [], []
    for plane in reversed(range(planes)):
        bits = (left >> plane) & 1 != 0
        packed = np.packbits(bits).tobytes()
        cut = [packed[i:i + BLOCK_BITS // 8] for i in range(0, len(packed), BLOCK_BITS // 8)]
        ones = [int(np.bitwise_count(np.frombuffer(c, np.uint8)).sum()) for c in cut]
        before += [0, *np.cumsum(ones)[:-1].tolist()] if cut else []
        blocks += [pack(c) for c in cut]
        zeros.append(len(ids) - sum(ones))
        left = np.concatenate((left.take(np.flatnonzero(~bits)), left.take(np.flatnonzero(bits))))
    return b"".join([
        MAGIC,
        struct.pack("<4q", planes, len(ids), len(doc_ids), len(blocks) // planes),
        np.array(doc_ids, "<i8").tobytes(),
        ends.tobytes(),
        np.array(zeros, "<i8").tobytes(),
        np.array(before, "<i8").tobytes(),
        np.cumsum([len(b) for b in blocks], dtype="<i8").tobytes(),
        *blocks,
    ])


class Shard:
    """Reads a shard from an open file, fetching only the blocks it needs."""

    def __init__(self, file):
        import zstandard

        self._file = file
        self._unpack = zstandard.ZstdDecompressor().decompress
        if file.read(4) != MAGIC:
            raise ValueError("not a token-id shard")
        self.planes, self.n_ids, n_docs, self._per_plane = struct.unpack("<4q", file.read(32))
        numbers = lambda n: np.frombuffer(file.read(8 * n), "<i8")
        self.doc_ids, self.doc_ends = numbers(n_docs), numbers(n_docs)
        self._zeros = numbers(self.planes)
        self._before = numbers(self.planes * self._per_plane)
        self._ends = numbers(self.planes * self._per_plane)
        self._data = file.tell()

    def _block(self, row: int, block: int) -> np.ndarray:
        """Bits of one block of the row-th plane, counted from the highest."""
        at = row * self._per_plane + block
        start = int(self._ends[at - 1]) if at else 0
        self._file.seek(self._data + start)
        packed = self._unpack(self._file.read(int(self._ends[at]) - start))
        return np.unpackbits(np.frombuffer(packed, np.uint8))

    def _ones(self, row: int, position: int) -> int:
        """Ones of a plane before a position."""
        if position >= self.n_ids:
            return self.n_ids - int(self._zeros[row])
        block, rest = divmod(position, BLOCK_BITS)
        before = int(self._before[row * self._per_plane + block])
        return before + int(self._block(row, block)[:rest].sum()) if rest else before

    def _range(self, token: int, position: int) -> tuple[int, int]:
        """Where the token's occurrences before a position lie below the last plane."""
        low, high = 0, min(position, self.n_ids)
        for row in range(self.planes):
            a, b = self._ones(row, low), self._ones(row, high)
            if token >> (self.planes - 1 - row) & 1:
                low, high = int(self._zeros[row]) + a, int(self._zeros[row]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.n_ids:
            raise IndexError(position)
        token = 0
        for row in range(self.planes):
            block, rest = divmod(position, BLOCK_BITS)
            bits = self._block(row, block)
            ones = int(self._before[row * self._per_plane + block]) + int(bits[:rest].sum())
            token = token << 1 | int(bits[rest])
            position = int(self._zeros[row]) + ones if bits[rest] else position - ones
        return token

    def rank(self, token: int, position: int) -> int:
        """How often an id occurs before a position."""
        if token >> self.planes:
            return 0
        low, high = self._range(token, position)
        return high - low

    def count(self, token: int) -> int:
        return self.rank(token, self.n_ids)

    def select(self, token: int, k: int) -> int:
        """Position of an id's k-th occurrence, counted from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        low, high = 0, self.n_ids
        while high - low > 1:  # the last position with at most k occurrences before it
            middle = (low + high) // 2
            low, high = (middle, high) if self.rank(token, middle) <= k else (low, middle)
        return low

    def ids(self) -> np.ndarray:
        """All ids in order, undoing the planes' splits from the lowest upwards."""
        kind = np.uint16 if self.planes <= 16 else np.uint32
        below = np.zeros(self.n_ids, kind)
        for row in reversed(range(self.planes)):
            blocks = [self._block(row, b) for b in range(self._per_plane)]
            bits = np.concatenate(blocks)[:self.n_ids].view(bool) if blocks else np.zeros(0, bool)
            zeros, above = int(self._zeros[row]), np.empty(self.n_ids, kind)
            above[np.flatnonzero(~bits)] = below[:zeros]
            above[np.flatnonzero(bits)] = below[zeros:] | kind(1 << (self.planes - 1 - row))
            below = above
        return below.astype("<u4")


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Encodes ``text`` of ``docs (doc_id, text)``, ends each document with
    ``end_id`` and writes shard files in ascending ``doc_id`` order.

    Returns one row per shard: ``file``, ``first_doc``, ``n_ids`` and
    ``start``, the ids in all shards before it. A null text has only the end
    id, and an empty table gives no shard. Documents are dealt out by ranges
    of ``doc_id``, so a task holds one shard's ids at a time. A file counts
    only once its row is committed, so repeated tasks leave no double entry."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "token-ids")
    end = struct.pack("<I", end_id)

    def write(batches: Iterator) -> Iterator:
        import pandas as pd

        encode = encoder(vocabulary).ids
        doc_ids, ids, size = [], [], 0

        def close():
            path = write_file(folder, unique_name("ids", ".wvm"), pack_shard(doc_ids, ids))
            return pd.DataFrame({"file": [path], "first_doc": [doc_ids[0]], "n_ids": [size]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id)
                ids.append(encode(text) + end)
                size += len(ids[-1]) // 4
                if size >= SHARD_IDS:
                    yield close()
                    doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = written(spark, ordered.mapInPandas(write, "file string, first_doc long, n_ids long"), "token-shards")
    # One row per shard of millions of ids, so one task can add them up.
    earlier = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(shards: DataFrame) -> DataFrame:
    """Reads shard files back: per document ``doc_id``, ``start`` (ids before
    it in all shards), ``n_tokens`` and ``ids_crc32`` (of its ids as
    little-endian 32-bit integers)."""

    def read(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for path, start in zip(batch["file"], batch["start"]):
                with open_file(path) as file:
                    shard = Shard(file)
                    data = memoryview(shard.ids().tobytes())
                starts = np.concatenate(([0], shard.doc_ends[:-1]))
                yield pd.DataFrame({
                    "doc_id": shard.doc_ids,
                    "start": starts + start,
                    "n_tokens": shard.doc_ends - starts,
                    "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, shard.doc_ends)],
                })

    return spread(shards.select("file", "start"), shards.sparkSession).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written as shard files and read back."""
    from filmtally.llm.tokens import tokenizer_file

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, tokenizer_file(), end_id=2))
