"""Removal of passages that occur more than once in a corpus, word for word.

Fixed-block anchors: each text is laid out in blocks of consecutive, non-overlapping words,
and every rolling window of a block's length is looked up among the blocks. A passage of
``window`` words holds at least one whole block wherever it begins, so every repeat leaves a
hit in each of its copies. Hits are then extended: all windows of ``window`` words around a
hit are compared by 64-bit hashes, and neighbouring repeated windows join into maximal repeats.

Texts are dealt into chunks by row, windows into buckets by their own hash. A
chunk sends a bucket each distinct window once, however many of its texts hold it, so a
passage in a third of all texts costs a bucket one entry a chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import numbered, read_corpus, shuffle_partitions, stored
from tessera.llm.words import joined_words, window_hashes, word_chunks

SENT = "bucket int, chunk int, codes binary, marks binary"
FOUND = "chunk int, bucket int, codes binary"
IS_ANCHOR, IS_REPEATED = 1, 2


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each hash, rising with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def short_codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and lower half of each hash: unique enough for finding candidates."""
    return (buckets_of(hashes, buckets) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _distinct(hashes: np.ndarray, anchors: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes with their marks."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else order
    marks = np.where(np.diff(np.append(heads, len(hashes))) > 1, IS_REPEATED, 0).astype(np.uint8)
    if anchors is not None and len(heads):
        marks |= np.logical_or.reduceat(anchors[order], heads).astype(np.uint8) * IS_ANCHOR
    return hashes[heads], marks


def _rows_by_bucket(chunk: int, hashes: np.ndarray, marks: np.ndarray, buckets: int, width: type) -> pa.Table:
    """One row for each bucket: the sorted hashes that fall in it, cut to ``width``."""
    edges = np.searchsorted(buckets_of(hashes, buckets), np.arange(buckets + 1, dtype=np.uint64))
    used = [b for b in range(buckets) if edges[b] < edges[b + 1]]
    codes = hashes.astype(width)
    return pa.table({
        "bucket": pa.array(used, pa.int32()),
        "chunk": pa.array([chunk] * len(used), pa.int32()),
        "codes": pa.array([codes[edges[b] : edges[b + 1]].tobytes() for b in used], pa.binary()),
        "marks": pa.array([marks[edges[b] : edges[b + 1]].tobytes() for b in used], pa.binary()),
    })


def _anchor_sender(block: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    def send(texts: pa.Table) -> pa.Table:
        hashes, anchors = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for _, words in word_chunks(texts["text"]):
            starts = words.window_starts(block)
            place = starts - np.repeat(words.first[:-1], np.diff(words.first))[starts]
            hashes.append(window_hashes(words.hashes(), starts, block))
            anchors.append(place % block == 0)
        return _rows_by_bucket(texts["chunk"][0].as_py(), *_distinct(np.concatenate(hashes), np.concatenate(anchors)),
                               buckets, np.uint32)

    return send


def _matcher(width: type, needs_anchor: bool) -> Callable[[pa.Table], pa.Table]:
    """Keeps, of one bucket, the codes that occur at least twice in the corpus."""
    def match(sent: pa.Table) -> pa.Table:
        codes = [np.frombuffer(x.as_py(), width) for x in sent["codes"]]
        marks = [np.frombuffer(x.as_py(), np.uint8) for x in sent["marks"]]
        known = np.unique(np.concatenate([c[m & IS_ANCHOR > 0] if needs_anchor else c for c, m in zip(codes, marks)]))
        places, counts = [], np.zeros(len(known), np.int64)
        for c, m in zip(codes, marks):
            at = np.minimum(np.searchsorted(known, c), max(len(known) - 1, 0))
            hit = known[at] == c if len(known) else np.zeros(len(c), bool)
            np.add.at(counts, at[hit], np.where(m[hit] & IS_REPEATED, 2, 1))
            places.append((hit, at))
        found = [c[hit][counts[at[hit]] > 1] for c, (hit, at) in zip(codes, places)]
        kept = [i for i, c in enumerate(found) if len(c)]
        return pa.table({
            "chunk": sent["chunk"].take(pa.array(kept, pa.int64())).combine_chunks(),
            "bucket": sent["bucket"].take(pa.array(kept, pa.int64())).combine_chunks(),
            "codes": pa.array([found[i].tobytes() for i in kept], pa.binary()),
        })

    return match


def _members(hashes: np.ndarray, found: np.ndarray) -> np.ndarray:
    if not len(found):
        return np.zeros(len(hashes), bool)
    return found[np.minimum(np.searchsorted(found, hashes), len(found) - 1)] == hashes


def _covered(starts: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Which of n positions lie from ``before`` places before a start to ``after`` behind it."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.maximum(starts - before, 0), 1)
    np.add.at(steps, np.minimum(starts + after, n), -1)
    return np.cumsum(steps[:-1]) > 0


def _extender(window: int, block: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def extend(texts: pa.Table, hits: pa.Table) -> pa.Table:
        if not len(texts) or not len(hits):
            return pa.table({"bucket": pa.array([], pa.int32()), "chunk": pa.array([], pa.int32()),
                             "codes": pa.array([], pa.binary()), "marks": pa.array([], pa.binary())})
        found = np.sort(np.concatenate([
            np.frombuffer(c.as_py(), np.uint32).astype(np.uint64) | np.uint64(b.as_py() << 32)
            for b, c in zip(hits["bucket"], hits["codes"])]))
        hashes = [np.zeros(0, np.uint64)]
        for _, words in word_chunks(texts["text"]):
            own, starts = words.hashes(), words.window_starts(block)
            hit = starts[_members(short_codes(window_hashes(own, starts, block), buckets), found)]
            near = _covered(hit, window - block, 1, len(own))
            starts = words.window_starts(window)
            hashes.append(window_hashes(own, starts[near[starts]], window))
        return _rows_by_bucket(texts["chunk"][0].as_py(), *_distinct(np.concatenate(hashes), None), buckets, np.uint64)

    return extend


def _cutter(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([np.zeros(0, np.uint64)] + [np.frombuffer(c.as_py(), np.uint64) for c in repeats["codes"]]))
        out = []
        for row, words in word_chunks(texts["text"]):
            own, starts = words.hashes(), words.window_starts(window)
            gone = _covered(starts[_members(window_hashes(own, starts, window), found)], 0, window, len(own))
            removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
            out.append(pa.table({
                "id": texts["id"].slice(row, len(words.first) - 1).combine_chunks(),
                "text": joined_words(words, ~gone),
                "n_words": np.diff(words.first), "n_removed": np.diff(removed)}))
        return pa.concat_tables(out) if out else pa.table({
            "id": texts["id"], "text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()),
            "n_removed": pa.array([], pa.int64())})

    return cut


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """Cut every word that lies in a ``window``-word sequence found anywhere else in ``docs``.

    Returns the id, ``text`` (the words left, joined by one space), ``n_words`` and
    ``n_removed``. All copies of a passage go, the first included, and a repeat within one
    text counts. A null text has no words; texts under ``window`` words are never cut; other
    columns of ``docs`` are ignored. Every row is a text of its own: ids may repeat or be null. ``docs`` is
    read several times and is to come from files.
    """
    block = (window + 1) // 2
    n = shuffle_partitions(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    rows, row = numbered(docs)
    texts = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.pmod(F.xxhash64(row), F.lit(n)).cast("int").alias("chunk"))
    by_chunk = texts.groupBy("chunk")
    hits = stored(by_chunk.applyInArrow(_anchor_sender(block, n), SENT)
                  .groupBy("bucket").applyInArrow(_matcher(np.uint32, True), FOUND), "anchor-hits")
    repeats = stored(by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(_extender(window, block, n), SENT)
                     .groupBy("bucket").applyInArrow(_matcher(np.uint64, False), FOUND), "repeats")
    return by_chunk.cogroup(repeats.groupBy("chunk")).applyInArrow(
        _cutter(window), f"id {id_type}, text string, n_words long, n_removed long").withColumnRenamed("id", id_col)


def run_substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of every document before and after the cut, and a digest of what is left."""
    cut = remove_repeated_passages(read_corpus(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
