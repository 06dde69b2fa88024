"""Removes long byte strings that an earlier document already holds.

A byte goes if it lies in a ``window``-byte string that also starts in a
document with a smaller ``doc_id``. Strings are judged on the input.

1. Every document is cut into overlapping strings by content (see
   ``anchors``), and the anchors that several documents have are counted out.
2. Only strings with such an anchor are dealt out by it. A task sends each
   different string once, for its smallest document there; in that task's
   other documents the whole string is known to go. Strings of a crowded
   anchor, one that very many strings have, are sent as single windows and
   dealt out by these, so that no task gets them all.
3. Each shard sorts the suffixes of its different strings by induced sorting.
   Suffixes that share ``window`` bytes stand together in the suffix array,
   and all but those of the smallest document are covered.
4. What is covered is united per document and taken out.

Between the steps, numbers and strings travel as packed, compressed columns,
one row per pair of tasks, so a document's many strings cost few rows and
little disk.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmtally.llm.anchors import cut, stretches
from filmtally.llm.suffixes import common_prefixes, suffix_array

WINDOW = 50
#: Bytes of text that a task holds at a time. More text makes more parts, not larger ones.
PART_BYTES = 32_000_000
#: Bytes of strings in one suffix array, which is fastest while it fits a processor's cache.
ARRAY_BYTES = 250_000
#: Turns in which a task compares its strings, so that it remembers only a share of them at a time.
TURNS = 8
#: Strings up to which an anchor is not crowded; they about fill one suffix array.
CROWD = 4000


def _dealt(parts: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """Groups rows of several columns by part and packs each column's bytes."""
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    columns = {name: values[order] for name, values in columns.items()}
    bounds = np.concatenate(([0], np.flatnonzero(parts[1:] != parts[:-1]) + 1, [len(parts)])) if len(parts) else [0]
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield {"part": int(parts[a])} | {name: values[a:b].tobytes() for name, values in columns.items()}


def packed(data: bytes) -> bytes:
    """``data`` compressed, after its length."""
    from pyarrow import compress

    return len(data).to_bytes(8, "little") + compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    from pyarrow import decompress

    return decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def _column(frame, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in frame[name] if x is not None), kind)


def _encoded(texts) -> list[bytes]:
    return [(t or "").encode() for t in texts]


def _names(anchors: np.ndarray, parts: int) -> np.ndarray:
    """What anchors are told apart by: 32 of their bits above the part that collects them."""
    return anchors >> np.uint64(32) << np.uint64(32) | anchors % np.uint64(parts)


def _anchor_lists(docs: DataFrame, parts: int, window: int) -> DataFrame:
    """The different anchors of each part's documents, dealt out by their value:
    whether ``several`` documents of the part have one, and in how many ``strings``.

    However many documents share an anchor, each part sends it once."""

    def run(key, frame):
        import pandas as pd

        doc_ids = frame["doc_id"].to_numpy(np.int64)
        names, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for data, texts, _, ends in stretches(_encoded(frame["text"]), window):
            anchor, piece, _, _ = cut(data, ends, window)
            names.append(_names(anchor, parts))
            docs.append(doc_ids[texts[piece]])
        name, doc = np.concatenate(names), np.concatenate(docs)
        order = np.argsort(name, kind="stable")
        name, doc = name[order], doc[order]
        starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(name)), bool), name[1:] != name[:-1])))
        several = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts) if len(starts) else np.zeros(0, bool)
        name, strings = name[starts], np.diff(np.append(starts, len(name)))
        rows = pd.DataFrame(_dealt(name.astype(np.uint32).astype(np.int64), {
            "anchors": (name >> np.uint64(32)).astype(np.uint32), "several": several,
            "strings": np.minimum(strings, 2**16 - 1).astype(np.uint16)}), columns=["part", "anchors", "several", "strings"])
        return rows.assign(home=key[0])

    return docs.groupBy("part").applyInPandas(run, "part int, anchors binary, several binary, strings binary, home int")


def _shared_anchors(lists: DataFrame) -> DataFrame:
    """The anchors that at least two documents have, dealt out to the parts of
    those documents, and in ``crowded`` whether each has over ``CROWD`` strings."""
    crowd = CROWD

    def run(key, frame):
        import pandas as pd

        anchors, several = _column(frame, "anchors", "<u4"), _column(frame, "several", "?")
        strings = _column(frame, "strings", "<u2").astype(np.int64)
        homes = np.repeat(frame["home"].to_numpy(np.int64), [len(a) // 4 for a in frame["anchors"]])
        order = np.argsort(anchors, kind="stable")
        anchors, several, strings, homes = anchors[order], several[order], strings[order], homes[order]
        starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(anchors)), bool), anchors[1:] != anchors[:-1])))
        sizes = np.diff(np.append(starts, len(anchors)))
        if len(starts):  # a document is in one part, so an anchor of two parts is in two documents
            several = np.repeat((sizes > 1) | np.logical_or.reduceat(several, starts), sizes)
            strings = np.repeat(np.add.reduceat(strings, starts), sizes)
        rows = pd.DataFrame(_dealt(homes[several], {"anchors": anchors[several], "crowded": strings[several] > crowd}),
                            columns=["part", "anchors", "crowded"])
        return rows.assign(bin=key[0])

    return lists.groupBy("part").applyInPandas(run, "part int, anchors binary, crowded binary, bin int")


def _windows(texts: list[bytes], docs: np.ndarray, starts: np.ndarray, window: int) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The different windows of strings, and the number, document and start of each window in them."""
    seen: dict[bytes, int] = {}
    numbers = [seen.setdefault(t[i:i + window], len(seen)) for t in texts for i in range(len(t) - window + 1)]
    counts = np.array([len(t) - window + 1 for t in texts])
    offsets = np.arange(len(numbers)) - np.repeat(np.cumsum(counts) - counts, counts)
    return list(seen), np.array(numbers, np.int64), np.repeat(docs, counts), np.repeat(starts, counts) + offsets


def _in_smallest(strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each place of a string is in the smallest document that has it."""
    smallest = np.full(int(strings.max(initial=-1)) + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, strings, docs)
    return docs == smallest[strings]


STRINGS = "part int, home int, anchors binary, docs binary, starts binary, sizes binary, text binary"
#: Columns of strings that travel compressed, and take most of the disk that a run needs.
PACKED = ("docs", "starts", "sizes", "text")


def _shared_strings(docs: DataFrame, shared: DataFrame, parts: int, window: int) -> DataFrame:
    """Strings with a shared anchor, dealt out by it. Rows without text list
    stretches that are already known to go."""

    def run(key, texts, wanted):
        import pandas as pd

        known, order = np.unique(np.concatenate([np.zeros(0, np.uint64), *[
            np.frombuffer(a, "<u4").astype(np.uint64) << np.uint64(32) | np.uint64(b)
            for a, b in zip(wanted["anchors"], wanted["bin"])]]), return_index=True)
        crowded = _column(wanted, "crowded", "?")[order]
        if not len(texts) or not len(known):
            return pd.DataFrame(columns=[c.split()[0] for c in STRINGS.split(", ")])
        doc_ids = texts["doc_id"].to_numpy(np.int64)
        found = []
        for data, numbers, begins, ends in stretches(_encoded(texts["text"]), window):
            anchor, piece, first, last = cut(data, ends, window)
            name = _names(anchor, parts)
            at = np.minimum(np.searchsorted(known, name), len(known) - 1)
            kept = np.flatnonzero(known[at] == name)
            first, size, piece = first[kept], last[kept] + window - first[kept], piece[kept]
            part_starts = np.concatenate(([0], ends[:-1]))[piece]
            found.append((data.tobytes(), first, anchor[kept], crowded[at[kept]], doc_ids[numbers[piece]],
                          begins[piece] + first - part_starts, size))
        rows, gone = [], []
        for turn in range(TURNS):  # equal strings have equal anchors, so they come in the same turn
            seen: dict[bytes, int] = {}
            columns = []
            for whole, first, *values in found:
                now = np.flatnonzero(values[0] % np.uint64(parts) % np.uint64(TURNS) == turn)
                begin, values = first[now], [v[now] for v in values]
                strings = [seen.setdefault(whole[a:b], len(seen)) for a, b in zip(begin.tolist(), (begin + values[-1]).tolist())]
                columns.append((np.array(strings, np.int64), *values))
            string, anchor, many, doc, start, size = map(np.concatenate, zip(*columns))
            first_doc = _in_smallest(string, doc)
            gone.append((doc[~first_doc], start[~first_doc], size[~first_doc]))
            different = list(seen)
            one, many = first_doc & ~many, first_doc & many
            sent = [((anchor[one] % np.uint64(parts)).astype(np.int64), (anchor[one] >> np.uint64(32)).astype(np.uint32),
                     doc[one], start[one], size[one], string[one])]
            if many.any():
                windows, string, doc, start = _windows([different[i] for i in string[many].tolist()], doc[many], start[many], window)
                first_doc, size = _in_smallest(string, doc), np.full(len(doc), window)
                gone.append((doc[~first_doc], start[~first_doc], size[~first_doc]))
                name = np.array([zlib.crc32(w) for w in windows], np.uint32)[string[first_doc]]
                sent.append((name.astype(np.int64) % parts, name, doc[first_doc], start[first_doc], size[first_doc],
                             string[first_doc] + len(different)))
                different += windows
            part, name, doc, start, size, string = map(np.concatenate, zip(*sent))
            for row in _dealt(part, {"anchors": name, "docs": doc, "starts": start.astype(np.int32),
                                     "sizes": size.astype(np.int32), "text": string}):
                row["text"] = b"".join([different[i] for i in np.frombuffer(row["text"], np.int64)])
                rows.append(row | {"home": key[0]} | {name: packed(row[name]) for name in PACKED})
        doc, start, size = joined(*map(np.concatenate, zip(*gone)))
        if len(doc):
            rows.append({"part": key[0], "home": key[0], "anchors": b"", "docs": packed(doc.tobytes()), "text": None,
                         "starts": packed(start.astype(np.int32).tobytes()), "sizes": packed(size.astype(np.int32).tobytes())})
        return pd.DataFrame(rows, columns=[c.split()[0] for c in STRINGS.split(", ")])

    return docs.groupBy("part").cogroup(shared.groupBy("part")).applyInPandas(run, STRINGS)


def joined(doc: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring stretches of one document that touch or overlap as one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], (start + size)[order]
    # Stretches come from windows of one length, so later ones also end later.
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(doc)), bool), (doc[1:] != doc[:-1]) | (start[1:] > end[:-1]))))
    last = np.append(new[1:], len(doc))[:len(new)] - 1
    return doc[new], start[new], end[last] - start[new]


def covered(texts: list[bytes], docs: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """String number, start and end of what is covered in different strings,
    given each one's smallest document.

    Covered are windows that also start in a string of a smaller document."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    array = suffix_array(data)
    prefixes = common_prefixes(data, array, window)
    owner = np.repeat(np.arange(len(texts)), sizes)
    begins = np.cumsum(sizes) - sizes
    whole = np.arange(len(data)) - begins[owner] <= sizes[owner] - window  # a window fits from here
    group = np.cumsum(prefixes[array] < window)
    chosen = whole[array]
    places, group = array[chosen], group[chosen]
    if not len(places):
        return
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    smallest = np.repeat(np.minimum.reduceat(docs[owner[places]], starts), np.diff(np.append(starts, len(places))))
    hit = np.sort(places[smallest < docs[owner[places]]])
    if len(hit):
        split = np.flatnonzero(np.concatenate(([True], (np.diff(hit) > window) | (np.diff(owner[hit]) > 0), [True])))
        for a, b in zip(split[:-1], split[1:]):
            string = int(owner[hit[a]])
            yield string, int(hit[a] - begins[string]), int(hit[b - 1] - begins[string]) + window


def _covered_stretches(strings: DataFrame, window: int) -> DataFrame:
    """Covered stretches of every document, dealt out to the documents' parts."""

    def run(frame):
        import pandas as pd

        frame = frame.assign(**{name: [unpacked(x) for x in frame[name]] for name in PACKED if name != "text"})

        def stretch(rows):
            homes = np.repeat(rows["home"].to_numpy(np.int32), [len(x) // 8 for x in rows["docs"]])
            return (homes, _column(rows, "docs", "<i8"), _column(rows, "starts", "<i4").astype(np.int64),
                    _column(rows, "sizes", "<i4").astype(np.int64))

        out = [stretch(frame[frame["text"].isna()])]
        rest = frame[frame["text"].notna()]
        homes, docs, starts, sizes = stretch(rest)
        anchors = _column(rest, "anchors", "<u4")
        text = b"".join(map(unpacked, rest["text"]))
        ends = np.cumsum(sizes)
        seen: dict[bytes, int] = {}
        string = np.array([seen.setdefault(text[b - n:b], len(seen)) for b, n in zip(ends.tolist(), sizes.tolist())], np.int64)
        smallest = np.full(len(seen), np.iinfo(np.int64).max)
        np.minimum.at(smallest, string, docs)
        later = docs > smallest[string]
        out.append((homes[later], docs[later], starts[later], sizes[later]))
        # Only strings that share their anchor with another one can share a window with it.
        first = np.zeros(len(seen), np.int64)
        first[string[::-1]] = np.arange(len(string))[::-1]
        order = np.argsort(anchors[first], kind="stable")
        anchor = anchors[first][order]
        same = anchor[1:] == anchor[:-1]
        alone = ~(np.append(same, False) | np.append(False, same)) if len(anchor) else np.zeros(0, bool)
        order, anchor = order[~alone], anchor[~alone]
        texts = list(seen)
        rows_of = np.argsort(string, kind="stable")
        rows_at = np.searchsorted(string[rows_of], np.arange(len(seen) + 1))
        found, a = [], 0
        filled = np.cumsum([len(texts[i]) for i in order.tolist()])
        while a < len(order):
            b = int(np.searchsorted(filled, (filled[a - 1] if a else 0) + ARRAY_BYTES))
            b = int(np.searchsorted(anchor, anchor[min(b, len(order) - 1)], side="right"))
            chosen = order[a:b]
            for k, start, end in covered([texts[i] for i in chosen], smallest[chosen], window):
                i = int(chosen[k])
                for row in rows_of[rows_at[i]:rows_at[i + 1]]:
                    if not later[row]:
                        found.append((homes[row], docs[row], starts[row] + start, end - start))
            a = b
        if found:
            out.append(tuple(np.array(found, np.int64).T))
        home, doc, start, size = map(np.concatenate, zip(*out))
        return pd.DataFrame(_dealt(home.astype(np.int64), {
            "docs": doc.astype(np.int64), "starts": start.astype(np.int64), "sizes": size.astype(np.int32)}),
            columns=["part", "docs", "starts", "sizes"])

    return strings.groupBy("part").applyInPandas(run, "part int, docs binary, starts binary, sizes binary")


def united(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Overlapping or touching stretches as maximal ones, in order."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    last = np.append(np.flatnonzero(new)[1:] - 1, len(starts) - 1)
    return list(zip(starts[new].tolist(), reach[last].tolist()))


def remove_repeats(docs: DataFrame, window: int = WINDOW, whole_characters: bool = False) -> DataFrame:
    """``kept`` (the bytes that stay), ``n_bytes``, ``spans`` (start and end of
    each removed stretch) and ``document`` (all columns but the text) for each
    row of ``docs (doc_id, text, ...)``.

    Texts are taken as UTF-8; a null text counts as empty. Texts shorter than a
    window stay whole, and of texts with equal ``doc_id`` none is earlier. An
    empty table gives an empty result. Kept bytes may begin or end inside a
    character, since windows are counted in bytes; with ``whole_characters``,
    the bytes of characters that were cut apart go too."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document")
    docs = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part"), rest)
    # All uses of the grouped documents share one shuffle.
    strings = _shared_strings(docs, _shared_anchors(_anchor_lists(docs, parts, window)), parts, window)

    def run(key, texts, gone):
        import pandas as pd

        doc, start = _column(gone, "docs", "<i8"), _column(gone, "starts", "<i8")
        end = start + _column(gone, "sizes", "<i4")
        order = np.argsort(doc, kind="stable")
        doc, start, end = doc[order], start[order], end[order]
        rows = []
        for doc_id, text, document in zip(texts["doc_id"], _encoded(texts["text"]), texts["document"]):
            a, b = np.searchsorted(doc, [doc_id, doc_id + 1])
            spans = united(start[a:b], end[a:b])
            cuts = [0, *[x for span in spans for x in span], len(text)]
            kept = b"".join(text[x:y] for x, y in zip(cuts[::2], cuts[1::2]))
            if whole_characters and spans:
                kept = kept.decode("utf-8", "ignore").encode()
            rows.append((document, kept, len(text), [{"start": x, "end": y} for x, y in spans]))
        return pd.DataFrame(rows, columns=["document", "kept", "n_bytes", "spans"])

    added = T.StructType.fromDDL("kept binary, n_bytes long, spans array<struct<start: long, end: long>>")
    return docs.groupBy("part").cogroup(_covered_stretches(strings, window).groupBy("part")).applyInPandas(
        run, T.StructType([docs.schema["document"], *added]))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text`` and ``n_chars``, if
    there, counted anew. Bytes of characters that were cut apart go too. A
    document that only repeats others stays with an empty text. One without a
    ``doc_id`` is neither earlier nor later than others and stays as it is."""
    kept = remove_repeats(docs.where("doc_id is not null"), window, whole_characters=True).select("document.*", F.col("kept").cast("string").alias("_kept"))
    cleaned = kept.select(*[F.col("_kept").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.union(docs.where("doc_id is null"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once repeats of 50 bytes are removed."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return kept.select("document.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
