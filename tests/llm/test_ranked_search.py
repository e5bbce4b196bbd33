import os
from collections import Counter
from math import floor, log

import duckdb

from corpora import frame, prose
from tessera.llm import ranked_search

ITEMS = "item_id long, text string"


def terms(text):
    out, word = [], ""
    for c in (text or "") + " ":
        if ord(c) > 127 or c.isalnum():
            word += c.lower() if ord(c) < 128 else c
        elif word:
            out.append(word)
            word = ""
    return out


def plain_search(docs, items, k):
    counts = [(number, Counter(terms(text))) for number, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    every, total = sum(n > 0 for n in sizes), sum(sizes)
    out = []
    for item, text in items:
        scores = []
        for (number, count), n in zip(counts, sizes):
            score = sum(floor(1000 * log((2 * every + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                        * (1000000000 * count[t] // (1000 * count[t] + 8 * (25 + 75 * n * every // total))) for t in terms(text) if count[t])
            scores += [(-score, number is None, number or 0)] if score > 0 else []
        out += [(item, rank, None if gone else number, -score) for rank, (score, gone, number) in enumerate(sorted(scores)[:k], 1)]
    return out


def in_order(rows):
    return sorted(map(tuple, rows), key=repr)


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    docs = [(k, prose(k, 5 + 7 * k % 90, 60)) for k in range(80)] + [(500, None), (501, ""), (502, "--"), (None, prose(3, 40, 60)), (7, prose(7, 54, 60))]
    docs += [(900 + k, "Éclair éclair same_text B2") for k in range(8)]
    items = [(k, prose(100 + k, 12, 60)) for k in range(6)] + [(1, prose(7, 30, 60)), (None, "Éclair b2"), (20, None), (21, "nothing-of-it"), (22, "same same")]
    want = in_order(plain_search(docs, items, 5))
    got = ranked_search.rank_documents(frame(spark, docs).repartition(5), frame(spark, items, ITEMS), 5)
    assert in_order(got.collect()) == want
    blocks = ranked_search.rank_documents(frame(spark, docs), frame(spark, items, ITEMS), 5, index_bytes=200)
    assert in_order(blocks.collect()) == want


def test_scores_are_added_up_in_bounded_blocks(monkeypatch):
    import numpy as np
    monkeypatch.setattr(ranked_search, "CELLS", 10)
    texts, sizes = np.array([0, 0, 1, 1, 1, 4, 5, 9]), np.array([3, 3, 20, 1, 1, 2, 2, 9])
    parts = list(ranked_search._blocks(texts, sizes, 3))
    assert [i for part in parts for i in range(part.start, part.stop)] == list(range(8))
    for part in parts:
        mine = texts[part]
        assert len(set(mine)) == 1 or (sizes[part].sum() <= 10 and (mine[-1] - mine[0] + 1) * 3 <= 10)
        assert part.stop == 8 or texts[part.stop] != mine[-1]


def test_tables_match_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    db = duckdb.connect()
    for name in ("documents", "benchmark"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    got = ranked_search.run_ranked_search(spark, folder)
    want = db.sql(ranked_search.RANKED_SEARCH_SQL)
    assert got.columns == want.columns and sorted(map(tuple, got.collect())) == sorted(want.fetchall())


def test_empty_tables(spark):
    docs, items = frame(spark, [(1, "a b")]), frame(spark, [(1, "a b")], ITEMS)
    assert ranked_search.rank_documents(docs.limit(0), items).collect() == []
    assert ranked_search.rank_documents(docs, items.limit(0)).collect() == []
