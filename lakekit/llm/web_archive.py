"""Writes web pages to WARC files and reads WARC files back, damaged ones included.

Pages with equal content are stored once: the first is a response record, the others are revisit
records that refer to it.  The reader checks every record.  Where a check fails, it searches for the
next compressed member or version line that starts a valid record, goes on from there, and reports
the bytes in between as a gap.  Within a member of several records, it searches the unpacked bytes.

Files are read and written through pyarrow's file systems: local or mounted paths, hdfs, s3 and gs.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import new_run_dir

VERSION = b"WARC/1.1"
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/[0-9]")
_VERSION_LINE = re.compile(rb"WARC/[0-9]")
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A file is closed once it has this many bytes.
FILE_BYTES = 64 << 20
READ_BYTES = 1 << 20
#: Compressed bytes that are unpacked at once.
PIECE_BYTES = 1 << 16
#: Contents shorter than this are stored every time.
LEAST_SHARED_BYTES = 0


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record as a compressed member."""
    headers = headers | {"WARC-Block-Digest": f"sha1:{sha1_base32(block)}", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(VERSION + b"\r\n" + lines.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _page_record(page_id: str | None, url: str | None, html: bytes, first: str | None, date: str) -> bytes:
    """The record of a page; first: the page with the same content that it refers to."""
    digest = sha1_base32(html)
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": url or "",
        "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Payload-Length": str(len(html)),
    }
    headers |= {} if page_id is None else {"Page-ID": page_id}
    if first is not None:
        return record(headers | {"WARC-Profile": _PROFILE, "Refers-To-Page": first}, _HTTP)
    return record(headers, _HTTP + html)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row of page_id, url and html, and returns file, records and bytes of each file.

    Of pages with equal content, those with the smallest page_id are responses.  Nulls in url and html
    count as empty; a page without page_id never is what others refer to.  A lost task writes its
    files anew under other names; only files in the returned table count.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.encode("html", "utf-8"), F.lit(b"")).alias("html")).withColumn("digest", F.sha1("html"))
    several = F.count("*") > 1
    firsts = pages.where(F.length("html") >= LEAST_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"), several.alias("several"))
    first = F.when(F.col("first").eqNullSafe(F.col("page_id")), None).otherwise(F.col("first")).cast("string")
    stored = pages.join(firsts.where("several"), "digest", "left").select(F.col("page_id").cast("string"), "url", "html", first.alias("first"))

    def write(batches):
        system, root = open_path(folder)
        task = TaskContext.get()
        name, number, out, done = f"{root}/pages-{task.partitionId():05d}-{task.taskAttemptId()}", 0, None, []
        for batch in batches:
            for page_id, url, html, first in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    file, records = f"{name}-{number}.warc.gz", 0
                    out, number = system.open_output_stream(file, compression=None), number + 1
                out.write(_page_record(page_id, url, html, first, date))
                records += 1
                if out.tell() >= FILE_BYTES:
                    done.append((file, records, out.tell()))
                    out = out.close()
        if out is not None:
            done.append((file, records, out.tell()))
            out.close()
        files, records, sizes = zip(*done, strict=True) if done else ((), (), ())
        files = [f"{folder}/{file.rpartition('/')[2]}" for file in files]
        yield pa.RecordBatch.from_pydict({"file": pa.array(files, pa.string()), "records": pa.array(records, pa.int64()), "bytes": pa.array(sizes, pa.int64())})

    system, root = open_path(folder)
    system.create_dir(root)
    stored.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/files")
    return pages.sparkSession.read.parquet(f"{folder}/files")


class Damaged(Exception):
    """A record fails a check."""


class _Window:
    """The bytes of a stream from a moving place on."""

    def __init__(self, stream):
        self.stream, self.data, self.at, self.ended = stream, bytearray(), 0, False

    def fill(self, size: int) -> bool:
        """Reads until ``size`` bytes are held; False if the stream ends before."""
        while len(self.data) < size and not self.ended:
            more = self.stream.read(READ_BYTES)
            self.data += more
            self.ended = not more
        return len(self.data) >= size

    def skip(self, size: int) -> None:
        del self.data[:size]
        self.at += size


def _plain_record(window: _Window) -> tuple[dict[str, str], bytes, int]:
    """Headers, block and length of the uncompressed record at the start of a window."""
    size = 1 << 12
    while (end := window.data.find(b"\r\n\r\n", 0, size)) < 0:
        if size > 1 << 20 or not window.fill(size := 2 * size) and window.data.find(b"\r\n\r\n", 0, size) < 0:
            raise Damaged("headers don't end")
    version, *lines = bytes(window.data[:end]).decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/\d\.\d+", version):
        raise Damaged("no version line")
    headers = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    if not re.fullmatch("[0-9]{1,15}", headers.get("content-length", "")):
        raise Damaged("no length")
    start, length = end + 4, int(headers["content-length"])
    if not window.fill(start + length + 4) or window.data[start + length : start + length + 4] != b"\r\n\r\n":
        raise Damaged("the block doesn't end where it should")
    block = bytes(window.data[start : start + length])
    digest = headers.get("warc-block-digest", "")
    if digest.lower().startswith("sha1:") and digest[5:].upper() != sha1_base32(block):
        raise Damaged("the block digest differs")
    return headers, block, start + length + 4


class _Member:
    """The compressed member at the start of a window, unpacked as its records are read."""

    def __init__(self, window: _Window):
        self.window, self.unpack, self.used = window, zlib.decompressobj(wbits=31), 0
        self.problem, self.found = "", False

    def read(self, size: int) -> bytes:
        """The next unpacked bytes; none at the end or where the member can't be unpacked further."""
        while not self.unpack.eof and not self.problem:
            piece = self.unpack.unconsumed_tail
            if not piece:
                if self.found and self.used > 2 * PIECE_BYTES:  # it is a member: only its last bytes may hide another's start
                    self.window.skip(self.used - PIECE_BYTES)
                    self.used = PIECE_BYTES
                self.window.fill(self.used + PIECE_BYTES)
                piece = bytes(self.window.data[self.used : self.used + PIECE_BYTES])
                self.used += len(piece)
            if not piece:
                self.problem = "the member is cut off"
                break
            before = self.unpack.copy()
            try:
                if found := self.unpack.decompress(piece, PIECE_BYTES):
                    return found
            except zlib.error:
                self.problem = "the member can't be unpacked"
                return self._until_damage(before, piece)
        return b""

    @staticmethod
    def _until_damage(unpack, piece: bytes) -> bytes:
        """What can still be unpacked of a piece with damage in it, fed byte by byte."""
        found = bytearray()
        try:
            for i in range(len(piece)):
                found += unpack.decompress(piece[i : i + 1])
        except zlib.error:
            pass
        return bytes(found)

    def records(self) -> Iterator[tuple[dict[str, str], bytes, int]]:
        """Headers, block and unpacked length of all valid records, those behind damaged ones included."""
        inner, damage = _Window(self), ""
        while inner.fill(1):
            try:
                headers, block, size = _plain_record(inner)
            except Damaged as error:
                damage = damage or str(error)
                _search(inner, _VERSION_LINE)
                continue
            self.found = True
            yield headers, block, size
            inner.skip(size)
        self.problem = self.problem or damage

    def end(self) -> int | None:
        """Where the member ends in the window, if it could be unpacked to its end."""
        return self.used - len(self.unpack.unused_data) if self.unpack.eof else None


def _search(window: _Window, start: re.Pattern) -> None:
    """Moves a window by one byte at least, to the next place where a record may start, or to the end."""
    window.skip(1)
    while not (found := start.search(window.data)):
        window.skip(max(0, len(window.data) - 5))  # a start may lie across two reads
        if not window.fill(len(window.data) + 1):
            window.skip(len(window.data))
            return
    window.skip(found.start())


def _payload(headers: dict[str, str], block: bytes) -> bytes | None:
    """The content of a record after its HTTP headers; None for a revisit."""
    if headers.get("warc-type") == "revisit":
        return None
    return block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block


def read_records(stream) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | str]]:
    """Yields offset, length, headers and block of all valid records of a stream, compressed or not.

    Offsets are those in the stream; records of one compressed member share its offset, and their length is
    the unpacked one.  A record is handed over as soon as it is checked, so that memory holds one at a
    time.  A gap has no headers, and the reason of the first failed check in place of the block.  A member
    of which records were lost is a gap too, after those recovered from it.
    """
    window, gap, reason = _Window(stream), None, ""
    while window.fill(1):
        window.fill(8)
        start, end, problem = window.at, None, "no record starts here"
        member = _Member(window) if window.data.startswith(_MEMBER) else None
        try:
            found = member.records() if member else [_plain_record(window)] if window.data.startswith(b"WARC/") else []
            for headers, block, size in found:
                if gap is not None:
                    yield gap, start - gap, None, reason
                    gap = None
                yield start, size, headers, block
                end, problem = size, ""
            if member:
                end, problem = member.end(), member.problem
        except Damaged as error:
            problem = str(error)
        if problem and gap is None:
            gap, reason = start, problem
        if end is None:
            _search(window, _START)
            continue
        window.skip(end)
        if problem:
            yield gap, window.at - gap, None, reason
            gap = None
    if gap is not None:
        yield gap, window.at - gap, None, reason


_FIELDS = {
    "record_type": "warc-type", "url": "warc-target-uri", "page_id": "page-id", "payload_digest": "warc-payload-digest",
    "payload_bytes": "payload-length", "refers_to": "refers-to-page",
}


def read_archives(files: DataFrame) -> DataFrame:
    """Reads the WARC files named in a column ``file``, each in one pass and one record at a time.

    Returns a row for every record and every gap: file, offset, length, gap_reason (null for
    records), record_type, url, page_id, payload_digest, payload_bytes, refers_to (text, null where a
    record lacks them; digest and size of contents are those read) and payload, the content after the HTTP headers, null for revisits and gaps.
    """

    def read(batches):
        for batch in batches:
            for file in batch["file"].to_pylist():
                system, path = open_path(file)
                with system.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for offset, length, headers, block in read_records(stream):
                        row = {"file": file, "offset": offset, "length": length, "gap_reason": block if headers is None else None}
                        if headers is not None:
                            row |= {name: headers.get(header) for name, header in _FIELDS.items()}
                            row["payload"] = payload = _payload(headers, block)
                            if payload is not None:  # as read, whatever the headers state
                                row |= {"payload_digest": f"sha1:{sha1_base32(payload)}", "payload_bytes": str(len(payload))}
                            size += len(block)
                        rows.append(row)
                        if size > READ_BYTES or len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("gap_reason", pa.string()), *((n, pa.string()) for n in _FIELDS), ("payload", pa.binary())])
    texts = "".join(f", {name} string" for name in _FIELDS)
    names = files.select("file").repartition(max(1, files.count()))  # a task each: names are small, files are not
    return names.mapInArrow(read, f"file string, offset long, length long, gap_reason string{texts}, payload binary")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes pages to archives in a folder and returns what reading them back gives for each page.

    Columns: page_id, payload_bytes, payload_digest, record_type and refers_to.  Revisits state size and
    digest of the content that they refer to.
    """
    found = read_archives(write_archives(pages, folder)).where("gap_reason is null")
    kind = pages.schema["page_id"].dataType
    return found.select(
        F.col("page_id").cast(kind), F.col("payload_bytes").cast("long"), F.substring("payload_digest", 6, 32).alias("payload_digest"),
        "record_type", F.col("refers_to").cast(kind),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all pages in the shared folder and lists the records read back."""
    return archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), new_run_dir(spark, "archive"))
