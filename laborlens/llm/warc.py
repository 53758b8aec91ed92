"""WARC archives compressed with a Zstandard dictionary made from their own records.

Each archive is one ``.warc.zst`` file: a skippable frame that holds the dictionary,
then one Zstandard frame per record, so a record can be read without those before it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.sources.workspace import materialize, work_path

# Magic number of the skippable frame that holds a WARC dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:x-page:"
# Records from the start of an archive that its dictionary is made from, in bytes.
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
# A new archive begins after this many compressed bytes.
ARCHIVE_BYTES = 1 << 30


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_value(text: str) -> str:
    """A value that can't end its header line: control characters are percent-encoded."""
    return "".join(c if c.isprintable() else "".join(f"%{b:02X}" for b in c.encode()) for c in text)


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit that leaves the payload out."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{ID_PREFIX}{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <{ID_PREFIX}{refers_to}>"]
    lines += [f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
              "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples' own start where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write records until the archive is full or none are left; returns their number."""
    samples, size = [], 0
    for data in records:
        samples.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    dictionary = make_dictionary(samples)
    raw = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    count, written = 0, 0
    for data in chain(samples, records):
        frame = compressor.compress(data)
        out.write(frame)
        count, written = count + 1, written + len(frame)
        if count >= len(samples) and written >= ARCHIVE_BYTES:
            break
    return count


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with its dictionary")
    raw = source.read(size)
    trained = raw[:4] == b"\x37\xa4\x30\xec"
    dictionary = zstandard.ZstdCompressionDict(
        raw, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary)
                               .stream_reader(source, read_across_frames=True), 1 << 20)
    while stream.readline():
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]) or stream.read(4) != b"\r\n\r\n":
            raise ValueError("the archive ends inside a record")
        yield headers, block


def _open(uri: str, write: bool):
    files, path = fs.FileSystem.from_uri(uri)
    if write:
        files.create_dir(path.rpartition("/")[0], recursive=True)
        return files.open_output_stream(path)
    return files.open_input_stream(path)


def with_repeats(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: the page that keeps an equal payload.

    Of pages with equal payloads of at least ``min_bytes`` bytes the largest id keeps
    it (``refers_to`` null). Digests are counted first; only those found more than once
    are joined back.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    kept = (rows.filter(F.length("payload") >= min_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1")
            .select("digest", "kept"))
    return (rows.join(kept, "digest", "left")
            .select("page_id", "url", "payload",
                    F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   min_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the files.

    A null html is an empty payload; other columns are ignored. Each task writes files
    of its own. File names are new for every attempt, and only attempts that succeeded
    are in the returned list (``file``, ``n_records``), so a lost executor leaves no
    record out or twice.
    """
    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (record(p.page_id, p.url, p.payload, None if p.refers_to is None else int(p.refers_to), date)
                   for batch in batches for p in batch.itertuples())
        for first in records:
            uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            with _open(uri, write=True) as out:
                count = write_archive(out, chain([first], records))
            yield pd.DataFrame({"file": [uri], "n_records": [count]})

    # As text, since a column of ids and nulls would reach Python as inexact floats.
    rows = with_repeats(pages, min_bytes).withColumn("refers_to", F.col("refers_to").cast("string"))
    return materialize(rows.mapInPandas(write, "file string, n_records long"), "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """One row per record of the archives named in ``file``, payload digests verified.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for a
    revisit; ``payload`` is null there.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

        def table(rows: list[tuple]) -> pd.DataFrame:
            # Ids stay whole numbers beside nulls.
            return pd.DataFrame({name: pd.array([r[i] for r in rows], "Int64")
                                 if name == "refers_to" else [r[i] for r in rows] for i, name in enumerate(columns)})

        for uri in (uri for batch in batches for uri in batch["file"]):
            with _open(uri, write=False) as source:
                rows, size = [], 0
                for headers, block in read_archive(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    whole = headers["warc-type"] == "response"
                    if whole and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {headers['warc-record-id']}")
                    page, kept = (int(headers[h].strip("<>").removeprefix(ID_PREFIX)) if h in headers else None
                                  for h in ("warc-record-id", "warc-refers-to"))
                    rows.append((page, headers.get("warc-target-uri"), int(http.rpartition(b":")[2]), digest,
                                 headers["warc-type"], kept, payload if whole else None))
                    size += len(payload)
                    if size > SAMPLE_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    # One task per archive.
    dealt = files.select("file").repartitionByRange(max(1, files.count()), "file")
    return dealt.mapInPandas(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list its records as read back from the archives."""
    folder = work_path(spark, "warc", uuid.uuid4().hex)
    files = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(files).drop("payload", "url")
