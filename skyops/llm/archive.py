"""Web archives of stored pages: WARC records in ZIP packages, written and range-read.

A package is a ZIP file with two members stored as they are: the records, each
gzipped alone, and an index of where each record lies. A reader parses the
central directory at the file's end (with its 64-bit form, if there is one),
finds the members, and reads just the ranges of records it wants.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyops.llm.store import deal_by_bytes, file_system, stage, write_file
from skyops.session import run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/records.idx"
#: An index entry: page id, offset and size of the record; pages without an id have the smallest number there.
ENTRY, NO_ID = "<qQQ", -2 ** 63
#: Payloads from this size on are stored once.
LEAST_REPEATED = 100
#: Bytes of records that one read takes.
RANGE_BYTES = 1 << 20


def _header_text(value: str) -> str:
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, place: str = "") -> bytes:
    """A gzipped WARC record: the page's response, or a revisit that names the response with its payload.

    The record of a page without an id is named after its ``place``, which no other record has.
    """
    name = f"page:{page_id}" if page_id is not None else f"uuid:{uuid.uuid5(uuid.NAMESPACE_URL, place)}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:{name}>"), ("WARC-Date", "1970-01-01T00:00:00Z")]
    if url is not None:
        fields.append(("WARC-Target-URI", _header_text(url)))
    fields.append(("WARC-Payload-Digest", f"sha256:{digest}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(raw: bytes) -> dict:
    """Page id, url, kind, payload size and digest, and page referred to, of an unzipped record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    size = int(dict(line.partition(": ")[::2] for line in http.decode().split("\r\n"))["Content-Length"])
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    kind, refers_to = fields["warc-type"], fields.get("warc-refers-to")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['warc-record-id']}")
    page = lambda uri: int(uri.removeprefix("<urn:page:").removesuffix(">")) if uri.startswith("<urn:page:") else None
    return {"page_id": page(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": kind,
            "payload_bytes": size, "payload_digest": digest, "refers_to": refers_to and page(refers_to),
            "payload": payload if kind == "response" else None}


def members(source) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member of a ZIP file lies: name -> offset, size.

    ``source`` needs ``size()`` and ``read_at(size, offset)``; only the file's
    end, the directory and the members' own headers are read.
    """
    size = source.size()
    tail = source.read_at(min(size, 65557), size - min(size, 65557))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail.rfind(b"PK\x06\x07", 0, end)
    if locator >= 0 and locator == end - 20:
        at, = struct.unpack_from("<Q", tail, locator + 8)
        length, start = struct.unpack_from("<QQ", source.read_at(56, at), 40)
    directory, at, found = source.read_at(length, start), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        where, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:  # the 64-bit form has those values that do not fit, in this order
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{own // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                where = next(wide) if where == 0xFFFFFFFF else where
            extra = extra[4 + own:]
        if method == 0:
            names, extras = struct.unpack_from("<HH", source.read_at(30, where), 26)
            found[name] = where + 30 + names + extras, packed
        at += 46 + name_size + extra_size + note_size
    return found


def write_archives(pages: DataFrame, folder: str | None = None, page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> DataFrame:
    """Write one WARC record for each page, its html in UTF-8 (null: empty), to ZIP packages.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest id is a response and the others are revisits of it; if none has an
    id, all are responses. A null id reads back as null. Other columns are left
    out. Returns the packages (``file``). Without a ``folder`` they go
    to the cluster's shared one.
    """
    folder = folder or run_dir(pages.sparkSession, "archives")
    plain = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                         F.encode(F.coalesce(html, F.lit("")), "UTF-8").alias("payload"))
    digests = plain.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size"))
    repeated = stage(digests.where(F.col("size") >= LEAST_REPEATED).groupBy("digest")
                     .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    rows = (plain.withColumn("digest", F.sha2("payload", 256)).join(repeated, "digest", "left")
            .select("page_id", "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        file = f"{folder}/part-{TaskContext.get().partitionId():06d}.zip"

        def to(out) -> None:
            index, at = bytearray(), 0
            with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(RECORDS, "w", force_zip64=True) as data:
                    for batch in ([first], batches):
                        for row in (r for b in batch for r in zip(*(c.to_pylist() for c in b.columns))):
                            made = record(*row, f"{file}#{at}")
                            data.write(made)
                            index += struct.pack(ENTRY, NO_ID if row[0] is None else row[0], at, len(made))
                            at += len(made)
                with package.open(INDEX, "w", force_zip64=True) as data:
                    data.write(index)

        write_file(file, to)
        yield pa.RecordBatch.from_arrays([pa.array([file])], ["file"])

    return stage(rows.mapInArrow(write, "file string"), "packages")


def read_archives(packages: DataFrame) -> DataFrame:
    """The records of ZIP packages (``file``), read by ranges found in their indexes.

    Columns: ``page_id``, ``url``, ``record_type`` (``response`` or ``revisit``),
    ``payload_bytes`` and ``payload_digest`` (SHA-256 in hex) of the full payload,
    ``refers_to`` (the response's page, for revisits) and ``payload`` (null for
    revisits).
    """
    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for b in batches for f in b.column(0).to_pylist()):
            system, path = file_system(file)
            with system.open_input_file(path) as source:
                found = members(source)
                (start, _), (at, size) = found[RECORDS], found[INDEX]
                entries = list(struct.iter_unpack(ENTRY, source.read_at(size, at)))
            ranges: list[tuple[int, list[int]]] = []
            for _, offset, length in entries:
                if not ranges or sum(ranges[-1][1]) + length > RANGE_BYTES:
                    ranges.append((start + offset, []))
                ranges[-1][1].append(length)
            yield pa.RecordBatch.from_arrays([pa.array([file] * len(ranges)), *(pa.array(c) for c in zip(*ranges))],
                                             ["file", "offset", "sizes"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, offset, sizes in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            system, path = file_system(file)
            with system.open_input_file(path) as source:
                raw = memoryview(source.read_at(sum(sizes), offset))
            ends = list(accumulate(sizes))
            records = [parse_record(zlib.decompress(raw[end - size:end], 31)) for size, end in zip(sizes, ends)]
            yield pa.RecordBatch.from_pylist(records, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary())])
    ranges = stage(packages.repartition("file").mapInArrow(locate, "file string, offset long, sizes array<long>"), "ranges")
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    return deal_by_bytes(ranges, size, "file", "offset").mapInArrow(read, (
        "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
        "refers_to long, payload binary"))

