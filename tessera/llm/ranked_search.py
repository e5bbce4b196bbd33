"""Best documents for each of a set of queries, ranked by the terms they share.

The search runs the other way round: the queries' terms form an inverted index that is sent to every
task, and the documents stream through it. Each document's counts of indexed terms add up to its score
for every query that holds them, and a heap for each query keeps the best documents of the task. Last,
the heaps of all tasks are merged. Documents are never shuffled, and a task sends ``k`` rows a query at
most.

The index holds at most ``INDEX_BYTES`` of query text; more queries are searched in several blocks, each
with a pass over the documents of its own.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
They are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import read_corpus, stored
from tessera.llm.words import IS_SIGN, Words, word_chunks

INDEX_BYTES = 4 << 20
#: Scores that are added up at once.
CELLS = 1 << 22
#: Rows of the corpus statistics that count documents and all terms, beside those of single terms.
DOCUMENTS, TERMS = -1, -2

RANKED_SEARCH_SQL = r"""
WITH terms AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents),
sizes AS (SELECT doc_id, count(*)::bigint AS n FROM terms GROUP BY doc_id),
corpus AS (SELECT count(*)::bigint AS every, sum(n)::bigint AS total FROM sizes),
wanted AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark),
counts AS (SELECT doc_id, term, count(*)::bigint AS tf FROM terms WHERE term IN (SELECT term FROM wanted) GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(every) + 2) / (2 * count(*) + 1)))::bigint AS w FROM counts, corpus GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * every) // total))))::bigint AS score
    FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::int AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""


class TermIndex(NamedTuple):
    """The sorted hashes of all ``terms``; term i is held ``times[j]`` times by query ``queries[j]``, j from ``first[i]`` to ``first[i + 1]``."""

    terms: np.ndarray
    first: np.ndarray
    queries: np.ndarray
    times: np.ndarray


def index_terms(texts: pa.ChunkedArray) -> TermIndex:
    """The inverted index of the query ``texts``, which are numbered from 0."""
    hashes, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row, words in word_chunks(texts, lower=True, breaks=IS_SIGN):
        hashes.append(words.hashes())
        owners.append(row + np.repeat(np.arange(len(words.first) - 1), np.diff(words.first)))
    terms, at = np.unique(np.concatenate(hashes), return_inverse=True)
    pairs, times = np.unique(np.stack([at, np.concatenate(owners)]), axis=1, return_counts=True)
    return TermIndex(terms, np.searchsorted(pairs[0], np.arange(len(terms) + 1)), pairs[1], times)


def term_counts(index: TermIndex, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, indexed term and number of occurrences, in the order of texts."""
    hashes = words.hashes()
    at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[at] == hashes
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    pairs, times = np.unique(texts[known] * len(index.terms) + at[known], return_counts=True)
    return *np.divmod(pairs, len(index.terms)), times


def _statistics(index: TermIndex):
    """Number of documents with a term, of all their terms, and of the documents that hold each indexed term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, terms = np.zeros(len(index.terms), np.int64), 0, 0
        for batch in batches:
            for _, words in word_chunks(batch["text"], lower=True, breaks=IS_SIGN):
                documents += int(np.count_nonzero(np.diff(words.first)))
                terms += len(words.starts)
                holders += np.bincount(term_counts(index, words)[1], minlength=len(holders))
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([held, [DOCUMENTS, TERMS]])),
                                          pa.array(np.concatenate([holders[held], [documents, terms]]))], ["term", "n"])

    return count


def _blocks(texts: np.ndarray, sizes: np.ndarray, queries: int) -> Iterator[slice]:
    """Runs of whole texts whose postings and scores stay within ``CELLS``, or a single text."""
    at, added = 0, np.concatenate([[0], np.cumsum(sizes)])
    while at < len(texts):
        stop = min(np.searchsorted(added, added[at] + CELLS, side="right") - 1, np.searchsorted(texts, texts[at] + max(1, CELLS // queries)))
        stop = len(texts) if stop >= len(texts) else np.searchsorted(texts, texts[stop])
        stop = max(stop, np.searchsorted(texts, texts[at], side="right"))
        yield slice(at, stop)
        at = stop


def _searcher(index: TermIndex, weights: np.ndarray, documents: int, terms: int, queries: int, k: int):
    """The best ``k`` documents of each query among those of a task."""
    postings = np.diff(index.first)

    def better(held: pa.Table | None, found: pa.Table) -> pa.Table:
        table = found if held is None else pa.concat_tables([held, found])
        table = table.sort_by([("query", "ascending"), ("score", "descending"), ("id", "ascending")])
        query = table["query"].to_numpy()
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return table.filter(pa.array(place < k))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, least = None, np.ones(queries, np.int64)
        for batch in batches:
            for row, words in word_chunks(batch["text"], lower=True, breaks=IS_SIGN):
                texts, term, times = term_counts(index, words)
                length = 25 + 75 * np.diff(words.first).astype(np.int64) * documents // max(terms, 1)
                gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length[texts]))
                for part in _blocks(texts, postings[term], queries):
                    low, sizes = texts[part.start], postings[term[part]]
                    scores = np.zeros((texts[part.stop - 1] - low + 1) * queries, np.int64)
                    place = np.arange(sizes.sum()) + np.repeat(index.first[term[part]] - np.cumsum(sizes) + sizes, sizes)
                    np.add.at(scores, np.repeat((texts[part] - low) * queries, sizes) + index.queries[place], np.repeat(gain[part], sizes) * index.times[place])
                    found = np.flatnonzero(scores.reshape(-1, queries) >= least)
                    if len(found):
                        text, query = np.divmod(found, queries)
                        held = better(held, pa.table({"query": query, "id": batch["id"].take(pa.array(row + low + text)), "score": scores[found]}))
                        full = np.bincount(held["query"].to_numpy(), minlength=queries) == k
                        last = np.searchsorted(held["query"].to_numpy(), np.arange(queries), side="right") - 1
                        least[full] = held["score"].to_numpy()[last[full]]
        if held is not None:
            yield from held.combine_chunks().to_batches()

    return search


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each row of ``items``.

    Returns the item's id, ``rank`` from 1, the document's id and ``score``. Equal scores rank by ascending
    document id, a null id last. A null text has no terms and is neither found nor finds anything; repeated
    rows of either table are found, or searched for, once each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = stored(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")), "searched-items").withColumn(
        "row", F.monotonically_increasing_id())
    blocks = max(1, ceil((wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / index_bytes))
    ids = f"query long, id {texts.schema['id'].dataType.simpleString()}, score long"
    found = spark.createDataFrame([], f"item {wanted.schema['item'].dataType.simpleString()}, {ids}, block int")
    for block in range(blocks):
        queries = wanted.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).drop("row").toArrow()
        index = index_terms(queries["text"])
        if not len(index.terms):
            continue
        counts = dict(texts.select("text").mapInArrow(_statistics(index), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        documents = counts.get(DOCUMENTS, 0)
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(index.terms))])
        best = texts.mapInArrow(_searcher(index, weights, documents, counts.get(TERMS, 0), len(queries), k), ids)
        names = spark.createDataFrame(queries.select(["item"]).append_column("query", pa.array(np.arange(len(queries)))))
        found = found.unionByName(best.join(F.broadcast(names), "query").withColumn("block", F.lit(block)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
