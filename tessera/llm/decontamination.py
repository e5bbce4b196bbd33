"""Search of a training corpus for benchmark items, edited copies included.

Every few-word sequence of an item is a seed unless it is an everyday phrase: one that many texts
hold which have little else of the item. Copies of the item do not count against its sequences,
however many there are and whatever edits they carry. Where a text holds a seed, the passage around it is aligned with the item by the
Smith-Waterman recurrence over words, so substitutions, insertions and omissions cost a little
instead of hiding the copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import read_corpus
from tessera.llm.words import IS_SIGN, window_hashes, word_chunks

#: Items are searched in blocks of about so many words, so what a task holds is bounded.
BLOCK_WORDS = 2_000_000
#: A text with less than this share of an item's sequences holds them by chance.
CHANCE_SHARE = 0.2
#: Sequences that more than this share of the texts hold by chance are everyday phrases.
EVERYDAY_SHARE = 1e-3
#: Word pairs compared at once.
ALIGN_CELLS = 1 << 20


class Seeds(NamedTuple):
    """Word sequences of the items, sorted by hash, and where they stand."""

    grams: np.ndarray
    items: np.ndarray
    places: np.ndarray


class Items(NamedTuple):
    """Items as word hashes: item i has the words ``first[i]`` to ``first[i + 1]``."""

    ids: pa.Array
    words: np.ndarray
    first: np.ndarray


def read_items(items: pa.Table, size: int) -> tuple[Items, Seeds]:
    hashes, counts, seeds, row = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], [], 0
    for _, words in word_chunks(items["text"], lower=True, breaks=IS_SIGN):
        own, starts = words.hashes(), words.window_starts(size)
        texts = np.searchsorted(words.first, starts, side="right") - 1
        seeds.append((window_hashes(own, starts, size), texts + row, starts - words.first[texts]))
        hashes.append(own)
        counts.append(np.diff(words.first))
        row += len(words.first) - 1
    grams, owners, places = (np.concatenate(x) for x in zip(*seeds)) if seeds else (np.zeros(0, np.uint64),) * 3
    order = np.argsort(grams, kind="stable")
    return (Items(items["id"].combine_chunks(), np.concatenate(hashes), np.cumsum(np.concatenate(counts))),
            Seeds(grams[order], owners[order].astype(np.int64), places[order].astype(np.int64)))


def _found(grams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Indices of the ``hashes`` that are among the sorted ``grams``."""
    if not len(grams):
        return np.zeros(0, np.int64)
    shelf = np.zeros(1 << 20, bool)
    shelf[grams >> np.uint64(44)] = True
    maybe = np.flatnonzero(shelf[hashes >> np.uint64(44)])
    return maybe[grams[np.minimum(np.searchsorted(grams, hashes[maybe]), len(grams) - 1)] == hashes[maybe]]


def _seeds_at(seeds: Seeds, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds with each of the ``hashes``, one hash after the other, and how many each has."""
    begin, end = (np.searchsorted(seeds.grams, hashes, side=side) for side in ("left", "right"))
    copies = end - begin
    return np.repeat(begin, copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies), copies


def _chance_counter(seeds: Seeds, size: int):
    """Counts, for every item sequence, the texts that hold it by chance; ``seed`` -1 has the number of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, sizes = np.unique(seeds.grams), np.bincount(seeds.items)
        by_chance, texts = np.zeros(len(seeds.grams), np.int64), 0
        for batch in batches:
            texts += len(batch)
            for _, words in word_chunks(batch["text"], lower=True, breaks=IS_SIGN):
                starts = words.window_starts(size)
                hashes = window_hashes(words.hashes(), starts, size)
                at = _found(grams, hashes)
                if not len(at):
                    continue
                owners = np.searchsorted(words.first, starts[at], side="right") - 1
                owners, held = np.unique(np.stack([owners, np.searchsorted(grams, hashes[at])]), axis=1)
                seed, copies = _seeds_at(seeds, grams[held])
                pair = np.repeat(owners, copies) * len(sizes) + seeds.items[seed]
                _, which, together = np.unique(pair, return_inverse=True, return_counts=True)
                by_chance += np.bincount(seed[together[which] < CHANCE_SHARE * sizes[seeds.items[seed]]], minlength=len(by_chance))
        seen = np.flatnonzero(by_chance)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(by_chance[seen], texts))], ["seed", "texts"])

    return count


def telling_seeds(seeds: Seeds, by_chance: np.ndarray, texts: int) -> Seeds:
    """The sequences that are no everyday phrases, and at least the rarer half of each item's; ties with the last one stay."""
    if not len(seeds.grams):
        return seeds
    order = np.lexsort([by_chance, seeds.items])
    items, counts = seeds.items[order], by_chance[order]
    heads = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
    sizes = np.diff(np.append(heads, len(items)))
    limit = np.repeat(counts[heads + (sizes - 1) // 2], sizes)
    kept = np.sort(order[counts <= np.maximum(limit, EVERYDAY_SHARE * texts)])
    return Seeds(*(x[kept] for x in seeds))


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment score of each passage with its item, both rows of word hashes.

    A matching word gives one point; a substituted, added or missing word costs one.
    """
    place = np.arange(passages.shape[1] + 1, dtype=np.int32)
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for k in range(items.shape[1]):
        step = np.where(passages == items[:, k : k + 1], 1, -1)
        new = np.maximum(row - 1, 0)
        np.maximum(new[:, 1:], row[:, :-1] + step, out=new[:, 1:])
        row = np.maximum.accumulate(new + place, axis=1) - place
        np.maximum(best, row.max(axis=1), out=best)
    return best


def _cut_out(words: np.ndarray, starts: np.ndarray, stops: np.ndarray, blank: int) -> np.ndarray:
    """Rows of words from ``starts`` to ``stops``, filled up with ``blank``."""
    at = starts[:, None] + np.arange(int((stops - starts).max()))
    return np.where(at < stops[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(blank))


def _scores(words: np.ndarray, first: np.ndarray, last: np.ndarray, items: Items, which: np.ndarray) -> np.ndarray:
    """Alignment scores of passages of a text with items, in batches of bounded size."""
    sizes = items.first[which + 1] - items.first[which]
    order, out, at = np.argsort(sizes, kind="stable"), np.zeros(len(which), np.int32), 0
    while at < len(order):
        count = 1
        while at + count < len(order) and (count + 1) * 3 * sizes[order[at + count]] <= ALIGN_CELLS // 8:
            count += 1
        some = order[at : at + count]
        out[some] = align(_cut_out(words, first[some], last[some], 0),
                          _cut_out(items.words, items.first[which[some]], items.first[which[some] + 1], 1))
        at += count
    return out


def _searcher(items: Items, seeds: Seeds, size: int, share: float, least: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.unique(seeds.grams)
        for batch in batches:
            for row, words in word_chunks(batch["text"], lower=True, breaks=IS_SIGN):
                own, starts = words.hashes(), words.window_starts(size)
                hashes = window_hashes(own, starts, size)
                at = _found(grams, hashes)
                seed, copies = _seeds_at(seeds, hashes[at])
                if not len(seed):
                    continue
                which, where = seeds.items[seed], np.repeat(starts[at], copies)
                text = np.searchsorted(words.first, where, side="right") - 1
                length = items.first[which + 1] - items.first[which]
                slack = length // 2 + 1
                shift = (where - seeds.places[seed] - words.first[text]) // slack
                text, which, shift = np.unique(np.stack([text, which, shift]), axis=1)
                length = items.first[which + 1] - items.first[which]
                slack = length // 2 + 1
                start = words.first[text] + shift * slack
                score = _scores(own, np.maximum(start - slack, words.first[text]),
                                np.minimum(start + length + 2 * slack, words.first[text + 1]), items, which)
                hit = score >= np.maximum(share * length, np.minimum(length, least))
                if not hit.any():
                    continue
                found = pa.table({"text": text[hit] + row, "item": which[hit], "score": score[hit] / length[hit]})
                found = found.group_by(["text", "item"]).aggregate([("score", "max")]).combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(found["text"].combine_chunks()), items.ids.take(found["item"].combine_chunks()),
                     found["score_max"].combine_chunks()], ["id", "item", "score"])

    return search


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", seed_words: int = 3,
                         share: float = 0.5, least: int = 8) -> DataFrame:
    """Texts that hold a copy of a benchmark item: the text's id, the item's id and ``score``.

    ``score`` is the alignment score over the item's length, 1 for a word-for-word copy. A copy
    counts from ``share`` on and with at least ``least`` points, or all words of a shorter item.
    Case and punctuation are ignored. Null or empty texts and items under ``seed_words`` words
    match nothing. The benchmark is taken in blocks of bounded size, each against all texts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    words = items.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    blocks = -(-words // BLOCK_WORDS) or 1
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, item {benchmark.schema[item_col].dataType.simpleString()}, score double"
    found = None
    for block in range(blocks):
        own, seeds = read_items(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow(), seed_words)
        by_chance = np.zeros(len(seeds.grams) + 1, np.int64)
        counted = texts.select("text").mapInArrow(_chance_counter(seeds, seed_words), "seed long, texts long")
        for seed, n in counted.groupBy("seed").agg(F.sum("texts")).toArrow().to_pandas().itertuples(index=False):
            by_chance[seed] = n
        telling = telling_seeds(seeds, by_chance[:-1], by_chance[-1])
        part = texts.mapInArrow(_searcher(own, telling, seed_words, share, least), schema)
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def run_benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment score."""
    return find_benchmark_items(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
