"""Web archives (WARC): write pages as records, make whole-file gzip archives seekable, read them.

Crawlers often deliver an archive as one gzip stream, which can only be read from its beginning.
:func:`normalise_archives` inflates such a stream once, writes every record as a gzip member of its
own and keeps an index of their offsets beside the archives, so that any record can be read alone.

Archives are written by the tasks themselves into a folder that all executors share, under names that
no other attempt uses.  Only the tables that Spark commits name them, so a repeated task leaves at most
a file that nobody reads.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflat.llm.small_sides import small_side
from docflat.session import read_table, work_dir

#: Payloads below this many bytes are always stored, as a reference to another record saves nothing.
MIN_SHARED_BYTES = 100
#: An archive is closed once it holds this many bytes before compression.
ARCHIVE_BYTES = 256 << 20
#: Bytes that are inflated or read at a time.
PIECE = 1 << 20
#: Pages with equal payloads are spread over this many groups when they look up their first page.
SPREAD = 16
LEVEL = 6
#: Profile of records that repeat the payload of another, as the WARC standard names it.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "archive string, offset long, length long"
_PAGE_ID = re.compile(r"<urn:page:(-?\d+)>")


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    found = _PAGE_ID.fullmatch(urn or "")
    return int(found[1]) if found else None


def page_record(page_id: int | None, url: str | None, payload: bytes, digest: str,
                refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or only its headers if another page has its payload.

    Characters of the url that would break the header are percent-encoded.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: {_page_urn(page_id)}", f"WARC-Date: {date}",
              f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url)
        fields.append(f"WARC-Target-URI: {safe}")
    if refers_to is not None:
        fields += [f"WARC-Refers-To: {_page_urn(refers_to)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _with_first_page(pages: DataFrame) -> DataFrame:
    """Add ``payload``, ``digest`` and ``refers_to``, the smallest page with an equal payload if another."""
    spark, path = pages.sparkSession, work_dir(pages.sparkSession, "shared-payloads")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (pages.where(F.length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
     .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
     .select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
     .write.parquet(path))
    firsts = small_side(spark.read.parquet(path), 96)
    spread = F.pmod(F.xxhash64("page_id"), F.lit(SPREAD)).cast("int")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return (pages.withColumn("spread", spread).join(firsts, ["digest", "spread"], "left")
            .select("page_id", "url", "payload", "digest", other.alias("refers_to")))


def write_archives(pages: DataFrame, root: str, date: dt.datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as archives of one gzip stream each.

    The archives lie in ``root/streams``; the table ``root/written`` names them.  A page whose payload
    has at least ``MIN_SHARED_BYTES`` and equals that of a smaller page_id becomes a revisit record.
    Null html is an empty payload.  Rows that repeat the smallest page_id are all written in full.
    """
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(f"{root}/streams")
        store.create_dir(folder)
        rows = (row for batch in batches for at in range(0, batch.num_rows, 200)
                for row in batch.slice(at, 200).to_pylist())
        row = next(rows, None)
        while row is not None:
            name, size = f"{uuid.uuid4().hex}.warc.gz", 0
            stream = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
            with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
                while row is not None and size < ARCHIVE_BYTES:
                    record = page_record(row["page_id"], row["url"], row["payload"], row["digest"],
                                         row["refers_to"], stamp)
                    out.write(stream.compress(record))
                    size += len(record)
                    row = next(rows, None)
                out.write(stream.flush())
            yield pa.RecordBatch.from_pydict({"archive": [name], "bytes": [size]})

    _with_first_page(pages).mapInArrow(run, "archive string, bytes long").write.parquet(f"{root}/written")


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header, as it stands and by lower-cased field name; None at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    lines = [line]
    while (line := stream.readline()).rstrip(b"\r\n"):
        lines.append(line)
    if not line:
        raise EOFError("the archive ends within a header")
    fields = (x.decode().partition(":") for x in lines[1:])
    return b"".join(lines) + line, {name.strip().lower(): value.strip(" \t\r\n") for name, _, value in fields}


def normalise_stream(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int]]:
    """Copy an archive so that every record is its own gzip member; yields their offsets and lengths.

    ``source`` may hold one gzip stream or any number of members.  It is inflated once, a piece at a
    time, so that neither archives nor records need to fit in memory.
    """
    offset = 0
    with gzip.GzipFile(fileobj=source) as stream:
        while (header := read_header(stream)) is not None:
            member = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
            length = target.write(member.compress(header[0]))
            left = int(header[1]["content-length"])
            while left:
                piece = stream.read(min(left, PIECE))
                if not piece:
                    raise EOFError("the archive ends within a record")
                left -= len(piece)
                length += target.write(member.compress(piece))
            length += target.write(member.compress(b"\r\n\r\n") + member.flush())
            yield offset, length
            offset += length


def normalise_archives(spark: SparkSession, source: str, root: str) -> None:
    """Rewrite the archives of ``source`` (see :func:`write_archives`) with one gzip member a record.

    The new archives lie in ``root/members``, and ``root/index`` holds the offset and length of every
    record.  Each archive is one task, as a gzip stream can only be inflated from its beginning.
    """
    names = spark.read.parquet(f"{source}/written").select("archive")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, streams = FileSystem.from_uri(f"{source}/streams")
        _, members = FileSystem.from_uri(f"{root}/members")
        store.create_dir(members)
        for name in (name for batch in batches for name in batch["archive"].to_pylist()):
            new = f"{uuid.uuid4().hex}.warc.gz"
            with (store.open_input_stream(f"{streams}/{name}", compression=None) as old,
                  store.open_output_stream(f"{members}/{new}", compression=None) as out):
                found = list(normalise_stream(old, out))
            offsets, lengths = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([new] * len(found), pa.string()), pa.array(offsets, pa.int64()),
                 pa.array(lengths, pa.int64())], names=["archive", "offset", "length"])

    (names.repartition(max(names.count(), 1)).mapInArrow(run, _INDEX_SCHEMA).write.parquet(f"{root}/index"))


def _runs(rows: list[dict]) -> Iterator[list[dict]]:
    """Neighbouring records of one archive that are read together."""
    run: list[dict] = []
    for row in rows:
        if run and (row["archive"] != run[-1]["archive"] or row["offset"] != run[-1]["offset"] + run[-1]["length"]
                    or row["offset"] - run[0]["offset"] > PIECE):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def parse_record(member: bytes, with_payload: bool) -> tuple:
    """Page, url, payload size and digest, type, first page and payload of a record written by this module.

    A payload that doesn't match its digest raises an error.
    """
    record = gzip.decompress(member)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip(" \t") for name, _, value in
              (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
    digest = fields["warc-payload-digest"].partition(":")[2]
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its digest")
    return (_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), size, digest, kind,
            _page_id(fields.get("warc-refers-to")), payload if with_payload and kind == "response" else None)


def read_archives(spark: SparkSession, root: str, with_payload: bool = True) -> DataFrame:
    """Read every record of :func:`normalise_archives` through the index.

    Returns page_id, url, payload_bytes, payload_digest (hexadecimal SHA-256), record_type, refers_to
    and payload; the payload is null for revisits, and for all records without ``with_payload``.
    """
    index = spark.read.parquet(f"{root}/index")
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // (16 * PIECE) + 1
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = FileSystem.from_uri(f"{root}/members")
        for rows in (r for batch in batches for r in _runs(batch.to_pylist())):
            start, end = rows[0]["offset"], rows[-1]["offset"] + rows[-1]["length"]
            with store.open_input_file(f"{folder}/{rows[0]['archive']}") as archive:
                data = archive.read_at(end - start, start)
            found = [parse_record(data[r["offset"] - start:r["offset"] - start + r["length"]], with_payload)
                     for r in rows]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    return (index.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, "
                             "record_type string, refers_to long, payload binary"))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and describe every record read back from them."""
    root = work_dir(spark, "web-archives")
    write_archives(read_table(spark, sf_dir, "pages"), f"{root}/delivered")
    normalise_archives(spark, f"{root}/delivered", f"{root}/seekable")
    return read_archives(spark, f"{root}/seekable", with_payload=False).drop("url", "payload")
