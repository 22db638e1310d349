"""Conversion of made-up ARC files, and what the WARC files made from them give back."""

import gzip
from base64 import b32encode
from hashlib import sha1
from io import BytesIO

import pytest

from cuadra.llm import archives

VERSIONS = {1: "URL IP-address Archive-date Content-type Archive-length",
            2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}
HTTP = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"
LONG = b"p" * 1000


def arc(version, captures):
    """An ARC file of (address, date, content)."""
    about = f"{version} 0 test\n{VERSIONS[version]}\n\n".encode()
    out = f"filedesc://x 0.0.0.0 1996 text/plain {len(about)}\n".encode() + about + b"\n"
    more = "" if version == 1 else " 200 - - 0 -"
    for url, date, content in captures:
        out += f"{url} 192.0.2.1 {date} text/html{more} {len(content)}\n".encode() + content + b"\n"
    return out


def folder_of(spark, tmp_path, files):
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    return spark.createDataFrame([(str(tmp_path / name), 1) for name in files], "path string, records int")


def test_both_versions(spark, tmp_path):
    """Types, dates, addresses and payloads survive; long payloads that repeat are stored with the newest capture."""
    files = {"a.arc": arc(1, [("http://a/x y", "19970102030405", HTTP + LONG), ("dns:a", "199701", b"a 192.0.2.1"), ("http://a/", "2001", HTTP)]),
             "b.arc.gz": gzip.compress(arc(2, [("http://b/", "20010102030405", HTTP + LONG), ("http://b/2", "20010102030405", HTTP + LONG[1:]),
                                               ("http://b/3", "20010102030405", HTTP + LONG[1:]), ("http://b/", "20010102030405", b"\r\n\n URL 1\n")]))}
    made = archives.convert_archives(folder_of(spark, tmp_path, files), str(tmp_path / "warc"))
    assert sorted(r.records for r in made.collect()) == [4, 5]
    found = archives.read_warc(made).collect()
    newest = next(r.record_id for r in found if r.url == "http://b/")
    digest = lambda payload: sha1(payload).hexdigest()
    assert sorted(((r.url, r.record_type, r.date, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in found), key=lambda r: (r[0], r[1])) == sorted([
        ("http://a/x y", "revisit", "1997-01-02T03:04:05Z", digest(LONG), newest, None),
        ("dns:a", "resource", "1997-01-01T00:00:00Z", digest(b"a 192.0.2.1"), None, b"a 192.0.2.1"),
        ("http://a/", "response", "2001-01-01T00:00:00Z", digest(b""), None, b""),
        ("http://b/", "response", "2001-01-02T03:04:05Z", digest(LONG), None, LONG),
        ("http://b/", "resource", "2001-01-02T03:04:05Z", digest(b"\r\n\n URL 1\n"), None, b"\r\n\n URL 1\n"),
        ("http://b/2", "response", "2001-01-02T03:04:05Z", digest(LONG[1:]), None, LONG[1:]),
        ("http://b/3", "response", "2001-01-02T03:04:05Z", digest(LONG[1:]), None, LONG[1:])], key=lambda r: (r[0], r[1]))
    assert len({r.record_id for r in found}) == 7


def test_records_as_written():
    """A record's lengths and digests are those of its block, and a revisit has the header lines alone."""
    capture = archives.Capture(3, {"URL": "http://a/", "IP-address": "192.0.2.1", "Archive-date": "2001", "Content-type": "text/html"}, HTTP, LONG)
    for refers, block in ((None, HTTP + LONG), ({"record_id": "<urn:uuid:1>", "url": "http://b/", "captured": "2000"}, HTTP)):
        head, _, rest = archives.warc_record("a.arc", capture, refers).partition(b"\r\n\r\n")
        assert rest == block + b"\r\n\r\n" and f"Content-Length: {len(block)}".encode() in head
        assert b"WARC-Block-Digest: sha1:" + b32encode(sha1(block).digest()) in head
        assert b"WARC-Payload-Digest: sha1:" + b32encode(sha1(LONG).digest()) in head


@pytest.mark.parametrize("damage", [lambda x: x[:-5], lambda x: x.replace(b"http://a/ ", b"http://a/")])
def test_broken_files_are_errors(damage):
    with pytest.raises(ValueError, match="record 1"):
        list(archives.read_arc(BytesIO(damage(arc(1, [("http://a/", "2001", HTTP + LONG)])))))


def test_no_files(spark, tmp_path):
    made = archives.convert_archives(spark.createDataFrame([], "path string"), str(tmp_path / "warc"))
    assert archives.read_warc(made).count() == 0
