import gzip
import hashlib
import os

import pytest

from corpora import frame, prose
from tessera.llm import warc
from tessera.session import scratch_path

SCHEMA = "page_id long, url string, html string"


def test_chunked_coding_is_undone():
    for size in (0, 1, warc.CHUNK_BYTES, warc.CHUNK_BYTES + 1, 50_000):
        payload = bytes(k % 251 for k in range(size))
        assert warc.unchunked(warc.chunked(payload)) == payload
    assert warc.unchunked(b"3;name=x\r\na\r\n\r\n0\r\nTrailer: 1\r\n\r\n") == b"a\r\n"
    with pytest.raises(ValueError):
        warc.unchunked(b"2\r\nabc\r\n0\r\n\r\n")


@pytest.mark.parametrize("segment_bytes", [1 << 16, 150])
def test_pages_come_back_whole(spark, segment_bytes):
    page = prose(1, 60)
    rows = [(3, "http://a.example/x y", page), (1, None, page), (2, "u\r\nX: y", page), (4, "u", None), (5, "u", ""), (6, "u", "short"),
            (7, "u", "short"), (8, "u", "é😀\r\n\r\nWARC/1.1\r\n" * 40), (9, "u", prose(2, 50_000))]
    path = scratch_path(spark, "test-archives")
    warc.write_archives(frame(spark, rows, SCHEMA), path, segment_bytes=segment_bytes)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows) and len({r.record_id for r in got.values()}) == len(rows)
    for number, url, html in rows:
        record, payload = got[str(number)], (html or "").encode()
        revisit = number in (2, 3)
        assert (record.record_type, record.refers_to) == (("revisit", got["1"].record_id) if revisit else ("response", None))
        assert record.payload == (None if revisit else payload) and record.payload_digest == hashlib.sha256(payload).hexdigest()
        assert record.target_uri == (url and url.replace("\r\n", ""))


def test_files_compressed_by_record_and_missing_segments(spark, tmp_path):
    page = {"record_id": "urn:page:1", "id": "1", "date": "2020-01-01T00:00:00Z", "uri": "u", "digest": "0", "refers_to": None, "payload": b"x" * 500}
    records = [r + b"\r\n\r\n" for r in warc.page_records(page, 200)]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(map(gzip.compress, reversed(records))))
    assert [r.payload for r in warc.read_archives(spark, str(tmp_path)).collect()] == [b"x" * 500]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(records[:1] + records[2:]))
    with pytest.raises(Exception, match="incomplete segments"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_repeated_and_null_ids(spark, tmp_path):
    large, page = prose(3, 60_000), prose(4, 60)
    rows = [(5, "u", large), (5, "u", large), (7, "v", large), (None, "w", large), (2, "u", page), (2, "u", page), (2, "u", "other"), (9, None, page), (None, None, None), (None, None, "x")]
    frame(spark, rows, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    got = sorted((tuple(r) for r in warc.run_warc_round_trip(spark, str(tmp_path)).collect()), key=repr)
    digest = lambda html: (len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest())
    want = [(5, *digest(large), "response", None), *[(n, *digest(large), "revisit", 5) for n in (5, 7, None)], (2, *digest(page), "response", None),
            (2, *digest(page), "revisit", 2), (2, *digest("other"), "response", None), (9, *digest(page), "revisit", 2),
            (None, *digest(""), "response", None), (None, *digest("x"), "response", None)]
    assert got == sorted(want, key=repr)


def test_empty_table(spark):
    path = scratch_path(spark, "test-archives")
    warc.write_archives(frame(spark, [], SCHEMA), path)
    assert warc.read_archives(spark, path).collect() == []


def test_description_of_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()}
    first = {}
    for number in sorted(pages):
        first.setdefault(pages[number], number)
    got = {r.page_id: tuple(r)[1:] for r in warc.run_warc_round_trip(spark, folder).collect()}
    assert set(got) == set(pages)
    for number, html in pages.items():
        revisit = len(html) >= 100 and first[html] != number
        assert got[number] == (len(html), hashlib.sha256(html).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None)
