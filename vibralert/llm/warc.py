"""Web archives (WARC) that can be read from any place.

Records are grouped into independent Zstandard frames of about a megabyte.  A
bundle is a file of such frames; a footer lists their sizes (the seek table of the
Zstandard seekable format), so ordinary tools unpack a bundle whole, while a
reader that knows a record's frame unpacks that one alone.  An index table maps
each record's identifier to its bundle, its frame and its offset in the unpacked frame.

A page whose payload another page has too is written as a short ``revisit``
record that refers to the other.  Each task writes bundles of its own under new
names, and only the index, saved when all tasks are done, makes them count: what a
lost executor leaves behind is never read.
"""

from __future__ import annotations

import base64
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vibralert.llm.hot_keys import join_counted
from vibralert.llm.row_keys import staged
from vibralert.sources.tables import table_path
from vibralert.workers import ship_library
from vibralert.workspace import new_work_dir

#: Unpacked bytes after which a frame is closed, packed bytes after which a bundle is, and frames that one task reads.
FRAME, BUNDLE, FRAMES_PER_TASK = 1 << 20, 1 << 30, 128
#: Payloads below this size are always written in full.
MIN_COPY = 1000
PREFIX = "urn:page:"

#: Seek table: a skippable frame of (packed size, unpacked size) and a footer of frame count, flags and this number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PAIR, FOOTER = "<II", "<IBI"
END = b"\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "record_id string, archive string, frame int, offset long"
RECORDS = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or absolute path; ``file:/x`` is how Hadoop writes ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def _lines(*fields: tuple[str, object]) -> bytes:
    """Header lines of the fields that have a value; spaces and control characters are percent-encoded in addresses."""
    return "\r\n".join(f"{name}: {value}" for name, value in fields if value is not None).encode()


def _address(text: str | None) -> str | None:
    return None if text is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", text)


def record_of(record_id: str, url: str | None, digest: bytes, refers_to: str | None, payload: bytes, date: str) -> bytes:
    """One record.  A revisit keeps the HTTP header with the payload's length, but not the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))) + END
    block = http if refers_to else http + payload
    fields = _lines(
        ("WARC-Type", "revisit" if refers_to else "response"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", _address(url)),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(digest).decode()),
        ("WARC-Refers-To", f"<{refers_to}>" if refers_to else None),
        ("WARC-Profile", REVISIT if refers_to else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    )
    return b"WARC/1.1\r\n" + fields + END + block + END


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parsed(frame: bytes, offset: int) -> tuple[tuple, int]:
    """The record at ``offset`` of an unpacked frame, and where the next one starts."""
    start = frame.index(END, offset) + len(END)
    head = _fields(frame[offset:start - len(END)])
    end = start + int(head["Content-Length"])
    body = frame.index(END, start) + len(END)
    revisit = head["WARC-Type"] == "revisit"
    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    refers_to = head["WARC-Refers-To"][1:-1] if revisit else None
    length = int(_fields(frame[start:body - len(END)])["Content-Length"])
    record = (head["WARC-Record-ID"][1:-1], head["WARC-Type"], head.get("WARC-Target-URI"), refers_to, digest, length, None if revisit else frame[body:end])
    return record, end + len(END)


class Bundle:
    """A new file of frames under ``folder``."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        system, path = _located(self.uri)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = system.open_output_stream(path, compression=None)  # not packed again for its name
        self.sizes: list[tuple[int, int]] = []

    def add(self, frame: bytes) -> None:
        packed = zstandard.ZstdCompressor(write_checksum=True).compress(frame)
        self.out.write(packed)
        self.sizes.append((len(packed), len(frame)))

    def close(self) -> None:
        table = b"".join(struct.pack(PAIR, *sizes) for sizes in self.sizes) + struct.pack(FOOTER, len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack(PAIR, SKIPPABLE, len(table)) + table)
        self.out.close()


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """(first byte, packed size) of every frame, from the footer alone."""
    end = file.size() - struct.calcsize(FOOTER)
    file.seek(end)
    count, _, magic = struct.unpack(FOOTER, file.read())
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    length = count * struct.calcsize(PAIR)
    file.seek(end - length)
    places, start = [], 0
    for packed, _ in struct.iter_unpack(PAIR, file.read(length)):
        places.append((start, packed))
        start += packed
    return places


def _written(folder: str, date: str):
    schema = pa.schema([("record_id", pa.string()), ("archive", pa.string()), ("frame", pa.int32()), ("offset", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, frame, ids, offsets = None, bytearray(), [], []

        def closed() -> pa.RecordBatch:
            bundle.add(bytes(frame))
            rows = [ids, [bundle.uri] * len(ids), [len(bundle.sizes) - 1] * len(ids), offsets]
            done = pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(rows, schema)], schema=schema)
            frame.clear(), ids.clear(), offsets.clear()
            return done

        for batch in batches:
            for row in zip(*batch.columns):
                bundle = bundle or Bundle(folder)
                record_id, url, digest, refers_to, payload = (value.as_py() for value in row)
                ids.append(record_id)
                offsets.append(len(frame))
                frame += record_of(record_id, url, digest, refers_to, payload, date)
                if len(frame) >= FRAME:
                    yield closed()
                    if sum(packed for packed, _ in bundle.sizes) >= BUNDLE:
                        bundle.close()
                        bundle = None
        if ids:
            yield closed()
        if bundle:
            bundle.close()

    return run


def write_archives(pages: DataFrame, folder: str | None = None, min_copy: int = MIN_COPY) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as bundles and return the saved index.

    The index has ``record_id``, ``archive``, ``frame`` and ``offset``.  The payload is
    the HTML in UTF-8, null being empty.  Of pages with equal payloads of at least
    ``min_copy`` bytes, the one with the largest id is a ``response``, and so are
    repeated rows of it; the others are ``revisit`` records.  Shorter payloads are always responses.  A null id is
    smaller than all others, a null address is left out, and other columns are not written.
    """
    spark = pages.sparkSession
    ship_library(spark)
    folder = folder or new_work_dir(spark, "web-archive")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"))
    digest = F.unhex(F.sha1("payload"))
    large = F.length("payload") >= min_copy
    groups = rows.where(large).groupBy(digest.alias("key")).agg(F.count(F.lit(1)).alias("held"), F.max("page_id").alias("latest"))
    shared = staged(groups.where("held > 1"), "repeated-payloads")
    rows = join_counted(rows, shared, F.when(large, digest), F.col("page_id"))
    name = lambda page_id: F.concat(F.lit(PREFIX), F.coalesce(page_id.cast("string"), F.lit("")))
    latest = F.col("fact.latest")
    refers_to = F.when(latest.isNotNull() & ~latest.eqNullSafe(F.col("page_id")), name(latest))
    records = rows.select(name(F.col("page_id")), "url", digest, refers_to, "payload").toDF("record_id", "url", "digest", "refers_to", "payload")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return staged(records.mapInArrow(_written(f"{folder}/bundles", date), INDEX), "archive-index")


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column(0).to_pylist():
            system, path = _located(archive)
            with system.open_input_file(path) as file:
                starts, sizes = zip(*frame_places(file))
            count = len(starts)
            yield pa.RecordBatch.from_pydict({"archive": [archive] * count, "frame": pa.array(range(count), pa.int32()), "start": starts, "size": sizes})


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of each frame: those at ``offsets``, or all where that is null."""
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    for batch in batches:
        for row in batch.to_pylist():
            system, path = _located(row["archive"])
            with system.open_input_file(path) as file:
                file.seek(row["start"])
                frame = zstandard.ZstdDecompressor().decompress(file.read(row["size"]))
            records, at = [], 0
            if row["offsets"] is not None:
                records = [parsed(frame, offset)[0] for offset in row["offsets"]]
            while row["offsets"] is None and at < len(frame):
                record, at = parsed(frame, at)
                records.append(record)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*records), types)], names=names)


def _frames(archives: DataFrame) -> DataFrame:
    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("archive").distinct().repartition(tasks).mapInArrow(_footers, "archive string, frame int, start long, size long")


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the bundles named in the column ``archive``, frame by frame over all tasks.

    A revisit has no payload, but the digest and length of the one it refers to.
    """
    ship_library(archives.sparkSession)
    frames = staged(_frames(archives), "archive-frames")
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, frames.count() // FRAMES_PER_TASK)
    return frames.withColumn("offsets", F.lit(None).cast("array<long>")).repartition(tasks).mapInArrow(_opened, RECORDS)


def fetch_records(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The records whose ``record_id`` is in ``wanted``; only the frames that hold them are read."""
    ship_library(index.sparkSession)
    places = index.join(wanted.select("record_id").distinct(), "record_id", "left_semi")
    frames = places.groupBy("archive", "frame").agg(F.collect_list("offset").alias("offsets"))
    return frames.join(_frames(places), ["archive", "frame"]).mapInArrow(_opened, RECORDS)


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored page as read back from its archive: size and digest of its payload, and the page it repeats."""
    index = write_archives(spark.read.parquet(table_path(folder, "pages")))
    records = read_archives(index)
    number = lambda name: F.expr(f"try_cast(substring({name}, {len(PREFIX) + 1}) as long)")
    return records.select(
        number("record_id").alias("page_id"), F.coalesce(F.length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"),
    )
