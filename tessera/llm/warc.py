"""Web archives: writing pages as WARC files and reading them back.

Spark's own text writer writes the archives, with the blank line that ends a WARC record as
its line separator, so they land on any store that Spark can write to. A record whose block is
longer than ``SEGMENT_BYTES`` is split into continuation records; with ``FILE_RECORDS`` records
a file at most, that bounds the size of a file, which is read back in one piece.

Reading puts segments together by the identifier of their first record, in the order of their
numbers, checks the total length and undoes the chunked transfer coding. Records in one piece,
which is nearly all of them, are not shuffled for that.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.hot_keys import join_facts
from tessera.llm.storage import numbered, read_corpus, shuffle_files_freed, stored
from tessera.session import scratch_path

RECORD_END = "\r\n\r\n"
SEGMENT_BYTES = 1 << 16
FILE_RECORDS = 4000
CHUNK_BYTES = 1 << 14
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, page_id string, target_uri string, refers_to string, payload_digest string, "
          "origin_id string, segment int, total_length long, block binary")


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP's chunked transfer coding."""
    parts = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding; extensions and trailers are dropped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its size says")
        parts.append(body[line + 2 : at])
        at += 2


def record_text(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the blank line that ends it. Fields that are None are left out."""
    lines = [f"{name}: {str(value).translate({10: None, 13: None})}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(page: dict, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it takes."""
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{page['record_id']}>", "WARC-Date": page["date"], "Page-ID": page["id"],
              "WARC-Target-URI": page["uri"], "WARC-Payload-Digest": f"sha256:{page['digest']}",
              "Content-Type": "application/http; msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if page["refers_to"] is not None:
        yield record_text(fields | {"WARC-Type": "revisit", "WARC-Profile": PROFILE, "WARC-Refers-To": f"<{page['refers_to']}>"}, head)
        return
    block = head + chunked(page["payload"])
    if len(block) <= segment_bytes:
        yield record_text(fields, block)
        return
    yield record_text(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, at in enumerate(range(segment_bytes, len(block), segment_bytes), start=2):
        last = at + segment_bytes >= len(block)
        yield record_text({"WARC-Type": "continuation", "WARC-Record-ID": f"<{page['record_id']}:segment:{number}>", "WARC-Date": page["date"],
                           "WARC-Segment-Origin-ID": f"<{page['record_id']}>", "WARC-Segment-Number": number,
                           "WARC-Segment-Total-Length": len(block) if last else None}, block[at : at + segment_bytes])


def mark_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` (row, id, payload, ...) with ``digest`` and ``first``, the row that an equal payload before it is in.

    Of rows with equal payloads of ``least_bytes`` or more, that with the least id comes first; null ids are last.
    """
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    large = F.octet_length("payload") >= least_bytes
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = pages.where(large).groupBy("digest").agg(F.min(order)["row"].alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return pages.join(first, "digest", "left").withColumn("first", F.when(F.col("first") != F.col("row"), F.col("first")))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_revisit_bytes: int = 100, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write every page as a WARC record, compressed, to files below ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the least id is a
    response and the others revisit it. A null payload is empty; a null address or id leaves its field
    out. Ids may repeat: every row is a record of its own, named by its place in ``pages``, which are read
    twice and so should come from a stored table.
    """
    name = lambda column: F.concat(F.lit("urn:row:"), F.col(column).cast("string"))
    rows, row = numbered(pages)
    marked = mark_revisits(rows.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.col(url_col).alias("uri"),
                                        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload")), least_revisit_bytes)
    named = marked.select(name("row").alias("record_id"), name("first").alias("refers_to"), F.col("id").cast("string").alias("id"), "uri", "digest",
                          F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
                          F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                records = [r for page in batch.slice(at, 500).to_pylist() for r in page_records(page, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["value"])

    with shuffle_files_freed(pages.sparkSession):
        (named.mapInArrow(build, "value binary").select(F.col("value").cast("string")).write.option("lineSep", RECORD_END)
         .option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of one archive file, compressed as a whole, by record, or not at all."""
    whole = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        whole.append(member.decompress(data))
        data = member.unused_data
    data, at = b"".join(whole) or data, 0
    while at < len(data):
        stop = data.index(b"\r\n\r\n", at)
        lines = data[at:stop].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        at = stop + 4 + int(fields["content-length"])
        if data[at : at + 4] != b"\r\n\r\n":
            raise ValueError(f"the record before byte {at} does not end where its length says")
        bare = lambda name: fields[name].strip("<>") if name in fields else None
        number = lambda name: int(fields[name]) if name in fields else None
        yield {"record_id": bare("warc-record-id"), "record_type": fields["warc-type"], "page_id": fields.get("page-id"), "target_uri": fields.get("warc-target-uri"),
               "refers_to": bare("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
               "origin_id": bare("warc-segment-origin-id"), "segment": number("warc-segment-number"),
               "total_length": number("warc-segment-total-length"), "block": data[stop + 4 : at]}
        at += 4


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (field.split() for field in RECORD.split(", "))])
    for batch in batches:
        for content in batch["content"]:
            held = []
            for record in parse_archive(content.as_py()):
                held.append(record)
                if len(held) == 500:
                    yield pa.RecordBatch.from_pylist(held, schema)
                    held = []
            yield pa.RecordBatch.from_pylist(held, schema)


def http_payload(block: Column) -> Column:
    """The payload of an HTTP response, its transfer coding undone; null for null."""
    @F.pandas_udf("binary")
    def payload(blocks: pd.Series) -> pd.Series:
        def read(block: bytes) -> bytes:
            head, _, body = bytes(block).partition(b"\r\n\r\n")
            return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body

        return pd.Series([None if block is None else read(block) for block in blocks], dtype=object)

    return payload(block)


def reassembled(segments: DataFrame) -> DataFrame:
    """Whole records from their segments; a missing segment or a wrong total length is an error."""
    whole = segments.groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in ("record_type", "page_id", "target_uri", "refers_to", "payload_digest")],
        F.max("total_length").alias("total_length"), F.expr("listagg(block) WITHIN GROUP (ORDER BY segment)").alias("block"))
    right = F.coalesce((F.octet_length("block") == F.col("total_length")) & F.col("record_type").isNotNull(), F.lit(False))
    return whole.withColumn("block", F.when(right, F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("incomplete segments of record "), "record_id")))).drop("total_length")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All page records of the archives below ``path``.

    Returns ``record_id``, ``record_type`` (response or revisit), ``page_id`` (null in archives of
    others), ``target_uri``, ``refers_to`` (a ``record_id``), ``payload_digest`` and ``payload``, which is null for revisits.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORD)
    columns = ["record_id", "record_type", "page_id", "target_uri", "refers_to", "payload_digest", "block"]
    pages = records.where("segment is null").select(columns).unionByName(reassembled(records.where("segment is not null")).select(columns))
    pages = pages.where(F.col("record_type").isin("response", "revisit"))
    return pages.withColumn("payload", http_payload(F.when(F.col("record_type") == "response", F.col("block")))).drop("block")


def describe_pages(records: DataFrame) -> DataFrame:
    """Each record of ``read_archives`` with the size of its payload; for a revisit, also that of the response and its page.

    One response may have any number of revisits.
    """
    sizes = stored(records.select("record_id", "page_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
                                  F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest")), "archived-pages")
    visits = sizes.where("refers_to is not null").groupBy("refers_to").agg(F.count("*").alias("visits"))
    first = sizes.where("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("first_page"), F.col("payload_bytes").alias("first_bytes"))
    return join_facts(sizes, stored(visits.join(first, "refers_to"), "visited-pages"), "refers_to", "visits").select(
        "page_id", F.coalesce("payload_bytes", "first_bytes").alias("payload_bytes"), "payload_digest", "record_type", F.col("first_page").alias("refers_to"))


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record and payload."""
    path = scratch_path(spark, "archives")
    write_archives(read_corpus(spark, folder, "pages"), path)
    return describe_pages(read_archives(spark, path)).withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
