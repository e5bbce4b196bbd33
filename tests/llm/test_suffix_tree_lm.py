import math
import os
import zlib
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpora import WORD, frame, prose
from tessera.llm import suffix_tree_lm
from tessera.llm.words import find_words, text_bytes


def lowered(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def base(rows):
    """Single-word scores of (id, text, held out) rows, counted plainly."""
    tokens = [[w for w in WORD.findall("".join(c.lower() if c < "\x80" else c for c in t or ""))] + [None] for _, t, _ in rows]
    seen = Counter(w for words, row in zip(tokens, rows) if not row[2] for w in words)
    every = sum(seen.values()) + len(seen) + 1
    return {r[0]: (r[2], len(w), sum(x in seen for x in w), sum(seen.values()), pytest.approx(sum(math.log10((seen[x] + 1) / every) for x in w)))
            for w, r in zip(tokens, rows)}


def test_word_scores_equal_plain_counts_and_the_tree_beats_them(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    rows = [(r.doc_id, r.text, zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in docs]
    got = suffix_tree_lm.run_suffix_tree_scores(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {k: v for k, v in base(rows).items()}
    # Single words alone, their share for unseen ones dealt evenly to all spellings: a probability as well.
    texts, seen = {r.doc_id: WORD.findall(lowered(r.text)) for r in docs}, set()
    for number, _, held in rows:
        seen.update(() if held else texts[number])
    letters = math.log10(len({c for word in seen for c in word.encode()}) + 1)
    spelling = lambda r: sum(letters * (len(word.encode()) + 1) for word in texts[r.doc_id] if word not in seen)
    held = [r for r in got if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score - spelling(r) for r in held)


@pytest.mark.parametrize("word_share", [1e-6, 0.01, 1.0])
def test_odd_rows_and_any_bound_on_frequent_words(spark, word_share):
    rows = [(1, None, False), (2, "", True), (3, "One one ONE two", False), (4, "two three É é", True), (5, prose(1, 30_000), False)]
    rows += [(10 + k, prose(k % 7, 60), k % 3 == 0) for k in range(40)]
    docs = frame(spark, rows, "doc_id long, text string, held boolean")
    got = suffix_tree_lm.score_texts(docs, F.col("held"), word_share=word_share).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == base(rows)
    assert all(r.score < 0 for r in got)


def test_probabilities_of_all_texts_add_up_to_one_at_most(spark):
    trained = ["a b", "ab a", "b", "", "a a ab"]
    texts = sorted({" ".join("".join(t).split()) for n in range(8) for t in product("ab ", repeat=n)})
    rows = [(k, t, False) for k, t in enumerate(trained)] + [(100 + k, t, True) for k, t in enumerate(texts)]
    docs = frame(spark, rows, "doc_id long, text string, held boolean")
    for word_share in (1e-6, 1.0):
        got = {r.doc_id: 10 ** r.score for r in suffix_tree_lm.score_texts(docs, F.col("held"), word_share=word_share).collect()}
        assert 0.1 < sum(p for number, p in got.items() if number >= 100) < 1
    longer = suffix_tree_lm.score_texts(frame(spark, [(1, "a b c"), (2, "qq"), (3, "q" * 50)]), F.col("doc_id") > 1).collect()
    scores = {r.doc_id: r.score for r in longer}
    assert scores[3] < 10 * scores[2]


def test_repeated_ids_empty_tables_and_no_training_texts(spark):
    score = suffix_tree_lm.score_texts
    assert score(frame(spark, []), F.lit(False)).collect() == []
    rows = frame(spark, [(1, "a b", 1), (1, "a b", 1), (None, "c", 1)], "doc_id long, text string, row int")
    assert sorted(r.n_known for r in score(rows, F.lit(False)).collect()) == [2, 3, 3]
    assert [r.n_known for r in score(rows, F.lit(True)).collect()] == [0, 0, 0]


def test_next_byte_probabilities_add_up_to_one():
    texts = pa.array([prose(k, 400) for k in range(5)])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    grams = Counter()
    for part in suffix_tree_lm.count_corpus(iter([batch])):
        for kind, key, n in zip(*(part[c].to_pylist() for c in ("kind", "key", "n"))):
            if kind == 1:
                for depth in range(suffix_tree_lm.DEPTH + 1):
                    gram = key & (1 << 8 * (depth + 1)) - 1
                    grams[depth, gram >> 8, gram & 255] += n
    table = pa.table(dict(zip(("depth", "context", "next"), zip(*grams)), n=list(grams.values())))
    tree = suffix_tree_lm.grow_tree(table)
    assert len(tree.child) > 20
    share = 10.0 ** tree.log10.astype(float)
    unseen = 256 - (tree.symbol > 0).sum()
    assert share[:, 1:].sum(axis=1) + unseen * share[:, 0] == pytest.approx(1, abs=1e-4)
    one, both = (suffix_tree_lm.spelled_scores(tree, find_words(*text_bytes(pa.array(t)))) for t in (["ba na"], ["x y z", "ba na"]))
    assert one == pytest.approx(both[3:]) and len(both) == 5
