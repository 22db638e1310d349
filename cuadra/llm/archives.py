"""Crawl archives of the old ARC format turned into WARC, with repeated payloads stored once.

An ARC file opens with a version block, which names the fields of the lines
before each record; version 1 has five, version 2 ten.  The last field is the
record's length.  Every ARC file is read twice: first for the digests, which
tell what repeats across all files, then to write the WARC file.  Payloads
never leave the task that reads them.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from io import BufferedReader
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of payload handed to Spark at once.
BATCH = 16 << 20
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class Capture(NamedTuple):
    """One record of an ARC file; ``http`` holds the header lines of the server's answer, if it has any."""
    place: int
    fields: dict[str, str]
    http: bytes
    payload: bytes


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def opened(path: str) -> BinaryIO:
    store, name = store_of(path)
    raw = BufferedReader(store.open_input_stream(name, compression=None))
    return gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """Header lines and payload of a server's answer; any other content is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    head, gap, body = content.partition(b"\r\n\r\n")
    return head + gap, body


def read_arc(f: BinaryIO) -> Iterator[Capture]:
    """The records of an open ARC file after its version block, which comes first, at place 0.

    Lengths are taken as declared.  A record that breaks off, or a line with
    another number of fields than the version block names, is an error.
    """
    names, place = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"], 0
    while True:
        while (line := f.readline()) in (b"\n", b"\r\n"):  # records are set apart by empty lines
            pass
        if not line:
            return
        # an address may hold spaces, the fields after it don't
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", (5 if not place else len(names)) - 1)
        if len(values) != (5 if not place else len(names)) or not values[-1].isdigit():
            raise ValueError(f"record {place}: no ARC header line: {line[:200]!r}")
        content = f.read(int(values[-1]))
        if len(content) != int(values[-1]):
            raise ValueError(f"record {place}: {len(content)} bytes of {values[-1]}")
        if not place:
            yield Capture(0, dict(zip(names, values)), b"", content)
            names = content.decode("utf-8", "replace").splitlines()[1].split()
        else:
            yield Capture(place, dict(zip(names, values)), *split_http(content))
        place += 1


def record_id(path: str, place: int) -> str:
    """The same for a record in every run: where it lies decides."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{place}')}>"


def iso_date(digits: str) -> str:
    """An ARC date (``yyyyMMddhhmmss``, or its first digits) as WARC writes it."""
    d = digits + "00000101000000"[len(digits):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def base32(hex_digest: str) -> str:
    return "sha1:" + b32encode(bytes.fromhex(hex_digest)).decode()


def warc_record(path: str, capture: Capture, refers: dict | None) -> bytes:
    """``capture`` as a WARC record of type warcinfo, response, resource or, if it ``refers`` to an earlier payload, revisit."""
    kind = "warcinfo" if not capture.place else "revisit" if refers else "response" if capture.http else "resource"
    block = capture.http if refers else capture.http + capture.payload
    lines = {"WARC-Type": kind, "WARC-Record-ID": record_id(path, capture.place), "WARC-Date": iso_date(capture.fields["Archive-date"]),
             "WARC-Block-Digest": base32(sha1(block).hexdigest())}
    if capture.place:
        lines |= {"WARC-Target-URI": capture.fields["URL"], "WARC-IP-Address": capture.fields["IP-address"],
                  "WARC-Payload-Digest": base32(sha1(capture.payload).hexdigest())}
    if refers:
        lines |= {"WARC-Profile": REVISIT, "WARC-Refers-To": refers["record_id"], "WARC-Refers-To-Target-URI": refers["url"],
                  "WARC-Refers-To-Date": iso_date(refers["captured"])}
    lines |= {"Content-Type": "application/http; msgtype=response" if capture.http else capture.fields["Content-type"],
              "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items())
    return b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def arc_index(archives: DataFrame) -> DataFrame:
    """Every capture of the ARC files in ``archives`` (column ``path``): address, date, header lines, size and digest of the payload."""
    schema = pa.schema([("path", pa.string()), ("place", pa.int64()), ("record_id", pa.string()), ("url", pa.string()), ("captured", pa.string()),
                        ("http", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            with opened(path) as f:
                rows = [(path, c.place, record_id(path, c.place), c.fields["URL"], c.fields["Archive-date"], c.http.decode("utf-8", "replace"),
                         len(c.payload), sha1(c.payload).hexdigest()) for c in read_arc(f) if c.place]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)

    return archives.select("path").mapInArrow(index, "path string, place long, record_id string, url string, captured string, http string, "
                                                     "payload_bytes long, payload_digest string")


def convert_archives(archives: DataFrame, folder: str, prefer: Column | None = None, least: int = 1000) -> DataFrame:
    """Write a WARC file into ``folder`` for each ARC file in ``archives`` (column ``path``); return where they are.

    Of equal payloads of at least ``least`` bytes, that with the greatest
    ``prefer`` (a column over those of ``arc_index``; the date of capture, if
    left out) stays, and the other captures become revisits of it; ties go to
    the greatest record identifier.  The files of a repeated task have names
    of their own, and only those of the task that ended well are returned.
    """
    spark = archives.sparkSession
    n_files = max(1, archives.count())
    files = archives.select("path").repartition(n_files)
    arc_index(files).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    kept = F.struct((F.col("captured") if prefer is None else prefer).alias("prefer"), "record_id", "url", "captured")
    repeated = index.filter(F.col("payload_bytes") >= least).groupBy("payload_digest", "payload_bytes").agg(
        F.count(F.lit(1)).alias("_n"), F.max(kept).alias("_kept")).filter("_n > 1")
    revisits = index.join(repeated, ["payload_digest", "payload_bytes"]).filter("record_id != _kept.record_id").groupBy("path").agg(
        F.collect_list(F.struct("place", "_kept.record_id", "_kept.url", "_kept.captured")).alias("revisits"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            refers = {r["place"]: r for r in row["revisits"] or ()}
            name = f"{folder}/files/{uuid.uuid4().hex}.warc.gz"
            store, target = store_of(name)
            store.create_dir(target.rpartition("/")[0], recursive=True)
            n = 0
            with opened(row["path"]) as f, store.open_output_stream(target, compression=None) as out:
                for n, capture in enumerate(read_arc(f), 1):
                    # each record is compressed on its own, so that readers can start at any
                    out.write(gzip.compress(warc_record(row["path"], capture, refers.get(capture.place)), 3, mtime=0))
            yield pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([n], pa.int64())})

    files.join(revisits, "path", "left").repartition(n_files).mapInArrow(write, "path string, records long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_warc(archives: DataFrame) -> DataFrame:
    """The records of the WARC files in ``archives`` (column ``path``), but for warcinfo.

    ``payload_digest`` and ``refers_to`` are as stored, the digest in
    hexadecimal digits.  ``payload`` is null for revisits.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("date", pa.string()), ("http", pa.string()),
                        ("payload_digest", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary())])

    def records(f: BinaryIO) -> Iterator[tuple]:
        while f.readline():
            head = {}
            while line := f.readline().rstrip(b"\r\n"):
                name, _, value = line.partition(b":")
                head[name.decode().lower()] = value.strip().decode("utf-8", "replace")
            http, payload = split_http(f.read(int(head["content-length"])))
            f.read(4)
            if head["warc-type"] != "warcinfo":
                digest = b16encode(b32decode(head["warc-payload-digest"].removeprefix("sha1:"))).decode().lower()
                yield (head["warc-record-id"], head["warc-type"], head["warc-target-uri"], head["warc-date"], http.decode("utf-8", "replace"),
                       digest, head.get("warc-refers-to"), None if head["warc-type"] == "revisit" else payload)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            with opened(path) as f:
                for row in records(f):
                    rows.append(dict(zip(schema.names, row)))
                    size += len(row[-1] or b"") + 500
                    if size > BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.repartition(max(1, archives.count())).select("path").mapInArrow(
        read, "record_id string, record_type string, url string, date string, http string, payload_digest string, refers_to string, payload binary")
