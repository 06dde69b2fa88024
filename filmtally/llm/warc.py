"""Web archives (WARC) with a two-level capture index.

Pages are written as compressed WARC records. Every record gets an index line,
sorted by its reversed-host URL key and packed into compressed blocks. Each
index file ends with a sparse directory of its blocks, and a small table lists
the index files with their first keys. A look-up searches both levels by
halving, then reads one block and one record by their byte ranges.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally.llm.files import open_file, spread, unique_name, write_file, written
from filmtally.sources.store import new_run_dir

#: Compressed size after which a task starts another archive file.
ARCHIVE_BYTES = 64 << 20
#: Index lines in one compressed block.
BLOCK_LINES = 1000
ENTRY = "key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's labels reversed, then port, path and query.

    Scheme and letter case of the host do not count; a URL that cannot be
    split is its own key, and a null URL has an empty one."""
    url = url or ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    return (",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")"
            + (parts.path or "/") + (f"?{parts.query}" if parts.query else ""))


def digest(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def record(page_id: int, url: str | None, payload: bytes, payload_digest: str, refers_to: int | None,
           captured: str) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names an earlier response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {captured}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest}",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe='%:/?#[]@!$&()*+,;=~-._' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> dict:
    """Headers and payload of one compressed record; a revisit's payload is None."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">")) if name in fields else None
    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(sizes["Content-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": page("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def write_archives(pages: DataFrame, captured: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row of ``pages (page_id, url, html)`` and returns
    the written entries ``(key, page_id, file, offset, length)``.

    Of equal payloads, the one with the smallest ``page_id`` is stored and the
    others refer to it; null and empty payloads are equal. Only payloads that
    repeat are listed, in a written table, so a payload shared by very many
    pages is joined in parts."""
    spark = pages.sparkSession
    folder = new_run_dir(spark, "archive")
    html = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    stored = hashed.groupBy("sha1").agg(F.min("page_id").alias("stored"), F.count("*").alias("pages"))
    stored = written(spark, stored.where("pages > 1").select("sha1", "stored"), "repeated-payloads")

    def write(batches: Iterator) -> Iterator:
        import pandas as pd

        packed, rows, size = [], [], 0

        def close():
            path = write_file(folder, unique_name("pages", ".warc.gz"), b"".join(packed))
            return pd.DataFrame([(k, p, path, o, n) for k, p, o, n in rows],
                                columns=["key", "page_id", "file", "offset", "length"])

        for batch in batches:
            for page_id, url, payload, sha1, first in batch.itertuples(index=False):
                refers_to = None if first == page_id else first
                packed.append(record(page_id, url, payload, digest(sha1), refers_to, captured))
                rows.append((url_key(url), page_id, size, len(packed[-1])))
                size += len(packed[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    packed, rows, size = [], [], 0
        if rows:
            yield close()

    joined = hashed.join(stored, "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.coalesce("stored", "page_id").alias("stored"))
    return written(spark, joined.mapInPandas(write, ENTRY), "archive-entries")


def write_index(entries: DataFrame) -> DataFrame:
    """Sorts written entries by key into index files and returns the top level:
    ``first_key, last_key, file, directory`` (offset of the file's directory)."""
    spark = entries.sparkSession
    folder = new_run_dir(spark, "capture-index")

    def write(batches: Iterator) -> Iterator:
        import pandas as pd

        blocks, directory, lines = [], [], []
        first = last = None

        def close():
            data = zlib.compress("\n".join(json.dumps(line) for line in lines).encode(), 6)
            at = sum(directory[-1][1:]) if directory else 0
            directory.append((lines[0][0], at, len(data)))
            blocks.append(data)

        for batch in batches:
            for line in batch.itertuples(index=False, name=None):
                first, last = line[0] if first is None else first, line[0]
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    close()
                    lines = []
        if lines:
            close()
        if blocks:
            data = b"".join(blocks)
            path = write_file(folder, unique_name("index", ".idx"), data + zlib.compress(json.dumps(directory).encode()))
            yield pd.DataFrame({"first_key": [first], "last_key": [last], "file": [path], "directory": [len(data)]})

    ordered = entries.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return written(spark, ordered.mapInPandas(
        write, "first_key string, last_key string, file string, directory long"), "index-files")


def read_directory(file, at: int) -> list[tuple[str, int, int]]:
    """First key, offset and length of each block of an index file."""
    size = file.size()
    file.seek(at)
    return [tuple(entry) for entry in json.loads(zlib.decompress(file.read(size - at)))]


def read_block(file, offset: int, length: int) -> list[list]:
    file.seek(offset)
    return [json.loads(line) for line in zlib.decompress(file.read(length)).split(b"\n")]


def find_captures(index: DataFrame, url: str) -> list[dict]:
    """All captures of one URL, read from the archives by byte range."""
    key, found = url_key(url), []
    for file_row in index.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).orderBy("first_key").collect():
        with open_file(file_row.file) as file:
            directory = read_directory(file, file_row.directory)
            # The key's lines may begin in the block before the first that starts with it.
            at = max(0, bisect_left(directory, (key,)) - 1)
            while at < len(directory) and directory[at][0] <= key:
                found += [line for line in read_block(file, *directory[at][1:]) if line[0] == key]
                at += 1
    return [parse_record(_read_range(path, offset, length)) for _, _, path, offset, length in found]


def _read_range(path: str, offset: int, length: int) -> bytes:
    with open_file(path) as file:
        file.seek(offset)
        return file.read(length)


def read_archives(index: DataFrame) -> DataFrame:
    """Reads every indexed record back: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to, url``. Sizes and digests of stored
    payloads are taken anew from the payload."""

    def entries(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for path, at in zip(batch["file"], batch["directory"]):
                with open_file(path) as file:
                    for _, offset, length in read_directory(file, at):
                        yield pd.DataFrame(read_block(file, offset, length),
                                           columns=["key", "page_id", "file", "offset", "length"])

    def records(batches: Iterator) -> Iterator:
        import pandas as pd

        path = file = None
        for batch in batches:
            rows = []
            for name, offset, length in zip(batch["file"], batch["offset"], batch["length"]):
                if name != path:
                    if file:
                        file.close()
                    path, file = name, open_file(name)
                file.seek(offset)
                row = parse_record(file.read(length))
                payload = row.pop("payload")
                if payload is not None:
                    row["payload_bytes"] = len(payload)
                    row["payload_digest"] = digest(hashlib.sha1(payload).hexdigest())
                rows.append(row)
            out = pd.DataFrame(rows)
            out["refers_to"] = out["refers_to"].astype("Int64")
            yield out[["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]]
        if file:
            file.close()

    spark = index.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = spread(index.select("file", "directory"), spark).mapInPandas(entries, ENTRY)
    # A file's records are read in order, by as many tasks as it has stretches of 8 MB.
    stretch = F.floor(F.col("offset") / (8 << 20))
    return (lines.repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset")
            .mapInPandas(records, "page_id long, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long, url string"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives, indexed, and read back by the index."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_index(write_archives(pages)))
