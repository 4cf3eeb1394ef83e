import hashlib
from collections import Counter

import pytest
import zstandard
from pyspark.sql import functions as F

from vibralert.llm import warc

#: Made-up pages: copies, short copies, nulls, blank lines within a payload and an address with a line break.
PAGES = [(i, f"https://example.org/{i}", f"<p>{i}</p>" * (i * 7), 1) for i in range(60)]
PAGES += [(100 + i, "https://example.org/same", "\r\n\r\nWARC/1.1\r\n é" * 90, 1) for i in range(30)]
PAGES += [(200, None, "short", 1), (201, "a b\r\nWARC-Type: x", "short", 1), (202, "", None, 1), (203, "x", "", 1)]
PAGES += [(300, "twice", "t" * 2000, 1), (300, "twice", "t" * 2000, 1), (299, "once", "t" * 2000, 1), (None, "no id", "t" * 2000, 1)]
PAGES += [(400, "long", "0123456789" * 300_000, 1)]
SCHEMA = "page_id long, url string, html string, frame int"


def expected():
    groups = {}
    for page_id, _, html, _ in PAGES:
        groups.setdefault((html or "").encode(), []).append(page_id)
    rows = Counter()
    for payload, ids in groups.items():
        latest = max(i for i in ids if i is not None)
        for page_id in ids:
            copy = len(payload) >= 1000 and page_id != latest
            name = lambda i: "urn:page:" + ("" if i is None else str(i))
            rows[name(page_id), "revisit" if copy else "response", name(latest) if copy else None, hashlib.sha1(payload).hexdigest(), len(payload), None if copy else payload] += 1
    return rows


@pytest.fixture(params=[1 << 14, warc.FRAME])
def index(request, spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FRAME", request.param)
    monkeypatch.setattr(warc, "BUNDLE", 1 << 13)
    return warc.write_archives(spark.createDataFrame(PAGES, SCHEMA).repartition(3), scratch)


def found(records):
    names = ["record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    return Counter((*row[:5], None if row[5] is None else bytes(row[5])) for row in records.select(*names).collect())


def test_archives_read_back_as_written(index):
    records = warc.read_archives(index)
    assert found(records) == expected()
    addresses = {row.record_id: row.target_uri for row in records.collect()}
    assert addresses["urn:page:200"] is None and addresses["urn:page:201"] == "a%20b%0D%0AWARC-Type:%20x"


def test_single_records_are_fetched_by_the_index(spark, index):
    wanted = ["urn:page:7", "urn:page:129", "urn:page:110", "urn:page:299", "absent"]
    records = warc.fetch_records(index, spark.createDataFrame([(name,) for name in wanted], "record_id string"))
    assert found(records) == Counter({row: n for row, n in expected().items() if row[0] in wanted})


def test_ordinary_tools_unpack_a_bundle_whole(index):
    for row in index.groupBy("archive").agg(F.count(F.lit(1)).alias("n")).collect():
        system, path = warc._located(row.archive)
        with system.open_input_stream(path, compression=None) as file:
            whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
        assert whole.count(b"\r\n\r\nWARC/1.1\r\nWARC-Type: ") == row.n - 1


def test_a_file_without_seek_table_is_refused(scratch):
    import pyarrow as pa

    with open(f"{scratch}/plain", "wb") as file:
        file.write(b"no archive at all")
    with pytest.raises(ValueError):
        warc.frame_places(pa.OSFile(f"{scratch}/plain"))


def test_no_pages(spark, scratch):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), scratch)
    assert warc.read_archives(index).count() == 0
