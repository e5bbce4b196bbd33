import os
import random

import numpy as np
import pytest

from corpora import frame, prose
from tessera.llm import decontamination


def smith_waterman(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a)):
        for j in range(len(b)):
            rows[i + 1][j + 1] = max(0, rows[i][j] + (1 if a[i] == b[j] else -1), rows[i][j + 1] - 1, rows[i + 1][j] - 1)
    return max(map(max, rows))


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(3)
    a, b = rng.integers(0, 4, (80, 23)).astype(np.uint64), rng.integers(0, 4, (80, 11)).astype(np.uint64)
    assert decontamination.align(a, b).tolist() == [smith_waterman(x.tolist(), y.tolist()) for x, y in zip(a, b)]


def edited(text, changes, seed):
    rng = random.Random(seed)
    words = text.split()
    for k in range(changes):
        at = int((k + rng.random()) * len(words) / changes) % len(words)
        words[at:at + 1] = rng.choice([["zzz"], [], [words[at], "yyy"]])
    return " ".join(words).upper()


@pytest.mark.parametrize("block_words", [2_000_000, 100])
def test_exact_and_edited_copies_are_found_and_clean_texts_are_not(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = [(k, prose(900 + k, 20 + 3 * k)) for k in range(12)] + [(50, None), (51, ""), (52, "one two"), (None, prose(950, 30))]
    docs, expected = [], set()
    for k, text in items[:12]:
        for copy, changes in enumerate([0, 1, len(text.split()) // 9]):
            doc = 10 * k + copy
            docs.append((doc, prose(doc, 200) + "\n" + (edited(text, changes, doc) if changes else text) + " " + prose(doc + 5000, 90)))
            expected.add((doc, k))
    docs += [(1000 + k, prose(7000 + k, 300)) for k in range(60)] + [(2000, None), (2001, ""), (2002, "one two"), (2003, items[15][1])]
    docs += [(3000 + k, items[3][1]) for k in range(100)] + [(4000, prose(1, 40_000) + items[4][1])]
    expected |= {(2003, None), (4000, 4)} | {(3000 + k, 3) for k in range(100)}
    found = decontamination.find_benchmark_items(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert all(r.score == 1 for r in found if r.doc_id % 10 == 0 and r.doc_id < 120)


@pytest.mark.parametrize("verbatim", [0, 30])
def test_copies_with_up_to_a_quarter_of_their_words_replaced_are_found(spark, verbatim):
    items, docs, expected = [], [], set()
    for k, (size, places) in enumerate([(20, (3, 9, 15)), (40, range(3, 40, 6)), (40, (2, 3, 4, 14, 15, 16, 26, 27, 28, 38))]):
        words = prose(300 + k, size, 4000).split()
        items.append((k, " ".join(words)))
        docs += [(100 * k + n, items[k][1]) for n in range(1, verbatim + 1)]
        docs.append((100 * k, prose(k, 100) + " " + " ".join("zzz" if n in places else word for n, word in enumerate(words))))
        expected |= {(100 * k + n, k) for n in range(verbatim + 1)}
    docs += [(1000 + k, prose(7000 + k, 300)) for k in range(20)]
    found = decontamination.find_benchmark_items(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_empty_tables_and_extra_columns(spark):
    find = decontamination.find_benchmark_items
    text = prose(1, 40)
    docs, items = frame(spark, [(1, text, 5, 6)], "doc_id long, text string, id int, item int"), frame(spark, [(7, text)], "item_id long, text string")
    assert find(docs, items.limit(0)).collect() == [] and find(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in find(docs, items).collect()] == [(1, 7, 1.0)]


def test_every_document_with_an_item_of_the_tables_is_found(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs, items = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")).collect() for t in ("documents", "benchmark"))
    copies = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
    found = {(r.doc_id, r.item_id) for r in decontamination.run_benchmark_decontamination(spark, folder).collect()}
    assert copies and copies <= found
