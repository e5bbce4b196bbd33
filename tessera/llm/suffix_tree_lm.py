"""Scoring texts with a probabilistic suffix tree.

A text is spelled as its lower-cased words with one space between them and an end sign. The
tree's states are contexts of one to five bytes. A context is considered when it makes up at
least ``MIN_SHARE`` of the training text, which bounds the tree whatever the corpus' size, and
retained when the bytes that follow it diverge from those that follow its next shorter suffix
by more than chance explains. Each byte is scored by the longest retained state that ends
before it; a state's distribution is smoothed towards that of its suffix. The probability of a
whole word so spelled is averaged with its share of the training words, which knows long words
better than any short context does. What these shares leave to words not seen in training is divided
among all spellings by the tree, so the probabilities of all texts add up to 1 at most.

Beside the model's score, each text gets the score of single words alone, with one added to
every count. Counts of frequent words, of which there are at most ``1 / WORD_SHARE``, are sent to
every task; those of the many rare words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import read_corpus, stored
from tessera.llm.words import Words, joined_words, text_bytes, word_chunks

DEPTH = 5
MIN_SHARE = 5e-6
WORD_SHARE = 1e-6
SMOOTHING = 4.0
END_WORD = np.uint64(0)
SPACE, END = 32, 0


class Tree(NamedTuple):
    """``symbol[byte]``: the byte's column in the other two; bytes not seen in training share one.

    ``child[state, symbol]``: the state that also knows the byte before, or -1.
    ``log10[state, symbol]``: the probability of a byte after the state.
    """

    symbol: np.ndarray
    child: np.ndarray
    log10: np.ndarray


def spelled(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts with end signs between them, and each text's first and last scored place."""
    data, offsets = text_bytes(joined_words(words, np.ones(len(words.starts), bool)))
    texts = np.arange(len(offsets) - 1)
    out = np.zeros(len(data) + DEPTH * len(offsets), np.uint8)
    first = offsets[:-1] + DEPTH * (texts + 1)
    out[np.arange(len(data)) + np.repeat(first - offsets[:-1], np.diff(offsets))] = np.maximum(data, END + 1)
    return out, first, first + np.diff(offsets)


def _scored(size: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The places from each text's first byte to its end sign."""
    steps = np.zeros(size + 1, np.int8)
    steps[first] += 1
    steps[last + 1] -= 1
    return np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[heads], np.add.reduceat(counts[order], heads) if len(heads) else counts[:0]


def _added(held: list[tuple[np.ndarray, np.ndarray]], more: tuple[np.ndarray, np.ndarray]) -> None:
    """Append counts, adding up what is held whenever that has doubled."""
    held.append(more)
    if sum(len(keys) for keys, _ in held[1:]) > max(len(held[0][0]), 1 << 19):
        held[:] = [_summed(*(np.concatenate(x) for x in zip(*held)))]


def count_corpus(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (``kind`` 0) and of byte sequences of a context and its next byte (``kind`` 1)."""
    for batch in batches:
        parts: tuple[list, list] = ([], [])
        for _, words in word_chunks(batch["text"], lower=True):
            _added(parts[0], np.unique(np.concatenate([words.hashes(), np.full(len(words.first) - 1, END_WORD)]), return_counts=True))
            data, first, last = spelled(words)
            codes = np.zeros(len(data), np.uint64)
            for back in range(DEPTH + 1):
                codes[DEPTH:] |= data[DEPTH - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
            _added(parts[1], np.unique(codes[_scored(len(data), first, last)], return_counts=True))
        for kind, part in enumerate(parts):
            if part:
                keys, counts = _summed(*(np.concatenate(x) for x in zip(*part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                    ["kind", "key", "n"])


def considered_contexts(grams: DataFrame, min_share: float) -> DataFrame:
    """``depth``, ``context``, ``next`` and ``n`` for the contexts frequent enough to be states."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    levels = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), F.col("key").bitwiseAND((1 << 8 * (d + 1)) - 1).alias("gram"))
                                 for d in range(DEPTH + 1)])).alias("level")
    counts = grams.select(levels, "n").groupBy("level.depth", "level.gram").agg(F.sum("n").alias("n")).select(
        "depth", F.shiftright("gram", 8).alias("context"), F.col("gram").bitwiseAND(255).alias("next"), "n")
    frequent = counts.groupBy("depth", "context").agg(F.sum("n").alias("all")).where(F.col("all") >= max(1.0, min_share * total))
    return counts.join(frequent, ["depth", "context"]).drop("all")


def _suffix(depth: int, context: int) -> tuple[int, int]:
    """The context without its first byte."""
    return depth - 1, context & ((1 << 8 * (depth - 1)) - 1)


def grow_tree(counts: pa.Table) -> Tree:
    """Keep the contexts whose next bytes diverge from those of their suffix, and smooth them."""
    table = counts.to_pandas()
    used = np.unique(table["next"]).astype(np.int64)
    symbol = np.zeros(256, np.int64)
    symbol[used] = np.arange(len(used)) + 1
    following = {(0, 0): np.zeros(len(used) + 1)}
    for (depth, context), rows in table.groupby(["depth", "context"]):
        following[int(depth), int(context)] = np.bincount(symbol[rows["next"]], rows["n"], len(used) + 1)
    kept = set()
    for depth, context in sorted(following, reverse=True):
        if not depth:
            continue
        row, shorter = following[depth, context], following[_suffix(depth, context)]
        seen = row > 0
        gain = row[seen] @ np.log2((row[seen] / row.sum()) / (shorter[seen] / shorter.sum()))
        if (depth, context) in kept or gain > seen.sum() * np.log2(row.sum() + 1) / 2:
            kept |= {(depth, context), _suffix(depth, context)}
    states = {place: state for state, place in enumerate(sorted(kept | {(0, 0)}))}
    child, share = np.full((len(states), len(used) + 1), -1, np.int32), np.zeros((len(states), len(used) + 1))
    for (depth, context), state in states.items():
        row = following[depth, context]
        if depth:
            parent = states[_suffix(depth, context)]
            child[parent, symbol[context >> 8 * (depth - 1)]] = state
            share[state] = (row + SMOOTHING * share[parent]) / (row.sum() + SMOOTHING)
        else:
            share[state] = (row + 1) / (row.sum() + 256)
    return Tree(symbol, child, np.log10(share).astype(np.float32))


def spelled_scores(tree: Tree, words: Words) -> np.ndarray:
    """Base-10 log probability of each word with the space or end sign behind it.

    A text without words gives one score, that of its end sign.
    """
    data, first, last = spelled(words)
    places, symbols = _scored(len(data), first, last), tree.symbol[data]
    state, reach = np.zeros(len(places), np.int32), np.arange(len(places))
    for back in range(1, DEPTH + 1):
        longer = tree.child[state[reach], symbols[places[reach] - back]]
        reach, longer = reach[longer >= 0], longer[longer >= 0]
        state[reach] = longer
    stops = np.flatnonzero((data[places] == SPACE) | (data[places] == END))
    return np.add.reduceat(tree.log10[state, symbols[places]], np.concatenate([[0], stops[:-1] + 1]), dtype=np.float64)


def _text_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[first])


def _scorer(tree: Tree, frequent: np.ndarray, counts: np.ndarray, every: int, seen: int, ends: int):
    """``seen`` of ``every`` share belong to words of the training texts. Gives what each text's scores owe to its frequent words, and its rare words with their spelled probability."""
    frequent, counts = np.append(frequent, np.uint64(2**64 - 1)), np.append(counts, 0)
    unseen = 1 - seen / every
    last_share = (ends + 1) / (every + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in word_chunks(batch["text"], lower=True):
                own, spelled_logs = words.hashes(), spelled_scores(tree, words)
                texts = np.diff(words.first)
                events = np.cumsum(np.maximum(texts, 1))
                ending = np.zeros(len(own))
                ending[words.first[1:][texts > 0] - 1] = 1
                behind = np.where(ending > 0, last_share, 1 - last_share)
                empty_ends = np.zeros(len(texts))
                empty_ends[texts == 0] = spelled_logs[events[texts == 0] - 1] - np.log10(2)
                spelled_share = 10 ** np.delete(spelled_logs, events[texts == 0] - 1) / behind
                at = np.searchsorted(frequent, own)
                known = frequent[at] == own
                logs = np.log10(behind) + np.where(known, np.log10((counts[at] / every + (1 + unseen) * spelled_share) / 2), 0)
                rare = np.concatenate([[0], np.cumsum(~known)])[words.first]
                pairs = pa.StructArray.from_arrays([pa.array(own[~known].view(np.int64)), pa.array(spelled_share[~known])], ["key", "spelled"])
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(row, len(texts)) for c in ("id", "held_out")), pa.array(texts + 1),
                     pa.array(_text_sums(logs, words.first) + empty_ends),
                     pa.array(_text_sums(np.where(known, np.log10(counts[at] + 1.0), 0), words.first)),
                     pa.array(_text_sums(known.astype(np.int64), words.first)),
                     pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)), pairs)],
                    ["id", "held_out", "n_tokens", "score", "base_logs", "n_known", "rare"])

    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                min_share: float = MIN_SHARE, word_share: float = WORD_SHARE) -> DataFrame:
    """Score every text with a model learned from the texts that are not ``held_out``.

    Returns the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words) and ``score`` (the model), both
    base-10 log probabilities. A null text is an empty one: its end alone is scored. Ids may
    repeat or be null. Without training texts every byte is equally likely.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(texts.where("not held_out").select("text").mapInArrow(count_corpus, "kind int, key long, n long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n")), "corpus-counts")
    words = counts.where("kind = 0")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tree = grow_tree(considered_contexts(counts.where("kind = 1"), min_share).toArrow())
    is_frequent = (F.col("n") >= word_share * total) | (F.col("key") == 0)
    frequent = words.where(is_frequent).select("key", "n").toArrow()
    keys, n = frequent["key"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    order = np.argsort(keys)
    ends = int(n[keys == END_WORD].sum())
    every = total + distinct + 1
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, held_out boolean, n_tokens long, score double, base_logs double, "
              "n_known long, rare array<struct<key: long, spelled: double>>")
    scored = stored(texts.mapInArrow(_scorer(tree, keys[order], n[order], every, total - ends, ends), schema)
                    .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).select("row", "word.*").join(
        words.where(~is_frequent).select("key", "n"), "key", "left").groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) / every + (2 - (total - ends) / every) * F.col("spelled")) / 2)).alias("rare_score"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_logs"), F.count("n").alias("rare_known"))
    end_log, every_log = float(np.log10(ends + 1)), float(np.log10(every))
    return scored.drop("rare").join(rare, "row", "left").na.fill(0, ["rare_score", "rare_logs", "rare_known"]).select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_logs") + F.col("rare_logs") + end_log - F.col("n_tokens") * every_log).alias("base_score"),
        (F.col("score") + F.col("rare_score")).alias("score"))


def run_suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; about a seventh of them, by a checksum of the id, is held out."""
    docs = read_corpus(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
