"""Archives read back as written."""

import io
import struct
import uuid

import zstandard

from laborlens.llm.warc import DICTIONARY_FRAME, payload_digest, read_archives, read_archive, record, write_archive, write_archives
from laborlens.sources.workspace import work_path


def test_archive_layout():
    records = [record(i, "http://a/", b"<p>text</p>" * i, None, "2024-01-01T00:00:00Z") for i in range(50)]
    out = io.BytesIO()
    assert write_archive(out, iter(records)) == 50
    data = out.getvalue()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == DICTIONARY_FRAME
    dictionary = zstandard.ZstdCompressionDict(data[8:8 + size])
    first = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
    assert first.decompress(data[8 + size:]) == records[0] and first.unused_data
    assert [len(block.partition(b"\r\n\r\n")[2]) for _, block in read_archive(io.BytesIO(data))] == [
        11 * i for i in range(50)]


def test_pages_round_trip(spark):
    big = 1 << 60
    rows = [(1, "http://a/\r\nX: y", "same", 0), (big + 1, None, "same", 0), (3, "u", None, 0), (4, "u", "", 0),
            (5, "ü", "é\r\n\r\nWARC/1.1" * 30_000, 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    folder = work_path(spark, "test_warc", uuid.uuid4().hex)
    got = {r.page_id: r for r in read_archives(write_archives(pages, folder)).collect()}
    keeps = {1: big + 1, 3: 4}
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        row = got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), payload_digest(payload))
        assert (row.record_type, row.refers_to) == (("revisit", keeps[page]) if page in keeps else ("response", None))
        assert row.payload is None if page in keeps else bytes(row.payload) == payload
    assert got[1].url == "http://a/%0D%0AX: y" and got[big + 1].url is None
    assert all(r.refers_to is None for r in read_archives(write_archives(pages, folder, min_bytes=5)).collect())
    assert read_archives(write_archives(pages.limit(0), folder)).count() == 0
