"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set if it is set in most of the hashes of a
text's word shingles. Texts are linked if their fingerprints differ in at most
``MAX_DISTANCE`` bits. Such a pair agrees in at least five of the eight byte
positions. The inverted index therefore lists fingerprints by the values of
five positions at a time, so that every entry two fingerprints share already
proves the guaranteed minimum of matches; only those pairs are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.llm.components import forest
from filmtally.llm.files import written
from filmtally.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Fingerprints of one index entry up to which every pair is compared. In a
#: longer entry, each fingerprint looks up all others within the distance.
PAIRWISE = 100_000


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included.

    Words are split at ASCII white space and only A-Z are lower-cased. A text
    with fewer words is one shingle, and one without words has fingerprint 0."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = min(words_each, len(words))
    starts = [0, *ends[:len(words) - n].tolist()]
    hashes = [xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[n - 1:].tolist())]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a signed integer) of each document."""

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            found = np.array([fingerprint(t, words_each) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": found.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fingerprint long")


def _neighbours(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of sorted distinct fingerprints within a distance, by looking up
    each with every choice of that many changed bits among those that vary."""
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << i for i in range(64) if varying >> i & 1]
    for k in range(1, distance + 1):
        for chosen in combinations(bits, k):
            other = prints ^ np.uint64(sum(chosen))
            at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
            found = np.flatnonzero((prints[at] == other) & (other > prints))
            yield prints[found], other[found]


def _close_pairs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the distance among fingerprints that share a key; rows are
    sorted by key and fingerprint."""
    bounds = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
    a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]

    def keep(x, y):
        a.append(x)
        b.append(y)
        if sum(map(len, a)) > 4_000_000:
            x, y = forest(np.concatenate(a), np.concatenate(b))
            a[:], b[:] = [x], [y]

    sizes = np.diff(bounds)
    for i in np.flatnonzero(sizes > PAIRWISE):
        for x, y in _neighbours(np.unique(prints[bounds[i]:bounds[i + 1]]), distance):
            keep(x, y)
    ends = np.repeat(np.where(sizes > PAIRWISE, bounds[:-1], bounds[1:]), sizes)
    first = np.arange(len(keys))
    step = 1
    while len(first := first[first + step < ends[first]]):  # pairs of rows this many places apart
        x, y = prints[first], prints[first + step]
        near = np.bitwise_count(x ^ y) <= distance
        keep(x[near], y[near])
        step += 1
    return forest(np.concatenate(a), np.concatenate(b))


def close_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within the
    distance into the same components as all such pairs would.

    An entry's fingerprints agree in all but ``distance`` bytes, which bounds
    their number however many documents there are."""
    spark = prints.sparkSession
    masks = [sum(255 << 8 * i for i in kept) for kept in combinations(range(8), 8 - distance)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    entries = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(mask)).cast("long")))
                        for i, mask in enumerate(masks)])
    index = prints.select(F.explode(entries).alias("key"), "fingerprint")

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        def links(keys, found):
            a, b = _close_pairs(keys, found.view(np.uint64), distance)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        waiting: list = []
        for batch in batches:
            keys, found = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if cut or (waiting and waiting[-1][0][-1] != keys[0]):
                waiting.append((keys[:cut], found[:cut]))
                yield links(*map(np.concatenate, zip(*waiting)))
                waiting = []
            waiting.append((keys[cut:], found[cut:]))
        if waiting:
            yield links(*map(np.concatenate, zip(*waiting)))

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (index.repartition(tasks, "key").sortWithinPartitions("key", "fingerprint")
            .mapInPandas(run, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` that links lead to, of every document.

    Equal fingerprints are linked and compared once. Null texts count as
    empty, and all empty texts form one group. An empty table gives an empty
    result."""
    spark = docs.sparkSession
    prints = written(spark, fingerprints(docs, words_each), "simhashes")
    distinct = written(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-simhashes")
    groups = connected_components(close_fingerprints(distinct, distance))
    known = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written first, so that the rows of a fingerprint with very many copies can be split.
    labels = written(spark, known.join(smallest, "component").select("fingerprint", "component_id"), "simhash-groups")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest ``doc_id`` of each group only.

    Documents without a ``doc_id`` are in no group and all stay."""
    named = docs.where("doc_id is not null")
    first = near_duplicates(named).where("doc_id = component_id").select("doc_id")
    return named.join(first, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
