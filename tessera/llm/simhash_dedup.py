"""Near-duplicate groups of texts by SimHash fingerprints.

A fingerprint holds, for each of 64 bits, the majority among the hashes of a text's word
shingles, so similar texts differ in few bits. Pairs within the allowed distance are found by
meeting in the middle: every distinct fingerprint emits all variants within half the radius,
and two fingerprints that are close enough emit a variant in common. An odd radius leaves one
difference over; each variant then also blanks one of four blocks of bits, which takes it up.
Fingerprints that share a variant are compared bit by bit before they are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_groups
from tessera.llm.storage import read_corpus, shuffle_partitions, stored
from tessera.llm.words import Words, find_words, joined_words, text_bytes, word_chunks

BITS = 64
SEED = 42


def _shingle_bits(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash bits of all shingles and how many shingles each text has."""
    words = find_words(*text_bytes(joined_words(words, np.ones(len(words.starts), bool))))
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.sort(np.concatenate([words.window_starts(size), words.first[short]]))
    texts = np.searchsorted(words.first, starts, side="right") - 1
    lasts = np.minimum(starts + size, words.first[texts + 1]) - 1
    data, digest = words.data.tobytes(), xxhash.xxh64_digest
    hashes = b"".join([digest(data[a:b], SEED) for a, b in zip(words.starts[starts].tolist(), words.ends[lasts].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
    return bits, np.bincount(texts, minlength=len(counts))


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """The SimHash of each text over its lower-cased word shingles, as a signed 64-bit number."""
    out = []
    for _, words in word_chunks(texts, lower=True):
        bits, counts = _shingle_bits(words, size)
        ones = np.zeros((len(counts), BITS), np.int64)
        filled = counts > 0
        if filled.any():
            heads = (np.cumsum(counts) - counts)[filled]
            ones[filled] = np.add.reduceat(bits, heads, axis=0, dtype=np.int32)
        out.append(np.packbits(2 * ones > counts[:, None], axis=1).view(">i8")[:, 0])
    return np.concatenate(out).astype(np.int64) if out else np.zeros(0, np.int64)


def fingerprint_column(text: Column, size: int) -> Column:
    """The SimHash of a text column over shingles of ``size`` words; zero for a text without words."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(pa.array(texts, pa.string(), from_pandas=True), size))

    return simhash(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def variant_masks(radius: int) -> list[tuple[int, int]]:
    """Masks to keep and to flip, one pair for each variant that a fingerprint emits."""
    blanks = [0] if radius % 2 == 0 else [0xFFFF << shift for shift in range(0, BITS, 16)]
    full = (1 << BITS) - 1
    return [(_signed(full ^ blank), _signed(sum(1 << bit for bit in flips)))
            for blank in blanks
            for n in range(radius // 2 + 1)
            for flips in combinations([bit for bit in range(BITS) if not blank >> bit & 1], n)]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits; counted unsigned, as NumPy counts those of the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _spanning_links(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all members within ``radius`` bits of each other, directly or in steps."""
    while len(members):
        reached, members = [members[0]], members[1:]
        while reached and len(members):
            at = reached.pop()
            near = _distances(members, at) <= radius
            reached.extend(members[near])
            yield from ((at, other) for other in members[near])
            members = members[~near]


def _verifier(radius: int):
    """Compares the fingerprints that share a variant; rows come sorted by variant."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.stack([batch["variant"].to_numpy(), batch["fingerprint"].to_numpy()])
                rows = np.concatenate([held, rows], axis=1)
                cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
                rows, held = rows[:, :cut], rows[:, cut:]
            else:
                rows = held
            if rows.shape[1] < 2:
                continue
            heads = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
            sizes = np.diff(np.append(heads, rows.shape[1]))
            two = heads[sizes == 2]
            a, b = rows[1, two], rows[1, two + 1]
            near = _distances(a, b) <= radius
            links = [np.stack([a[near], b[near]], axis=1)]
            crowds = {np.sort(rows[1, at : at + n]).tobytes() for at, n in zip(heads[sizes > 2], sizes[sizes > 2])}
            for crowd in crowds:
                found = list(_spanning_links(np.frombuffer(crowd, np.int64), radius))
                links.append(np.array(found, np.int64).reshape(-1, 2))
            links = np.unique(np.concatenate(links), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return verify


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def close_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values at most ``radius`` bits apart.

    Crowded variants give links that connect their members rather than all pairs.
    """
    spread = shuffle_partitions(prints.sparkSession)
    masks = F.array(*[F.struct(F.lit(keep).alias("keep"), F.lit(flip).alias("flip")) for keep, flip in variant_masks(radius)])
    variants = prints.select("fingerprint").distinct().repartition(spread).select("fingerprint", F.explode(masks).alias("mask")).select(
        F.col("fingerprint").bitwiseAND(F.col("mask.keep")).bitwiseXOR(F.col("mask.flip")).alias("variant"), "fingerprint")
    return (variants.repartition(spread, "variant").sortWithinPartitions("variant")
            .mapInArrow(_verifier(radius), "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, radius: int = 3) -> DataFrame:
    """Id, ``fingerprint`` (signed 64-bit) and ``component_id`` of every text in ``docs``.

    ``component_id`` is the least id reachable over links between fingerprints that differ in
    at most ``radius`` bits, the text's own id included. Null texts and texts without words
    have fingerprint zero and are linked like any other; null ids are kept and never name a
    group with other ids in it. Other columns are ignored.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle).alias("fingerprint")),
                    "fingerprints")
    groups = connected_groups(close_fingerprints(prints, radius), "a", "b")
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("id")).join(
        groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    roots = least.groupBy("root").agg(F.min("id").alias("component_id"))
    named = least.join(roots, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(read_corpus(spark, folder, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
