import os
import re
from collections import Counter

import numpy as np

from corpora import WORD, frame, prose
from tessera.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string"
BASE = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def statistics(number, text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = Counter(runs)
    repeated = len({p for k, run in enumerate(runs) if seen[run] > 1 for p in range(k, k + 3)})
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (number, len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
            len(words) < 50 or 100 * repeated > 50 * len(words))


def junk(text):
    return " ".join(w + "$$$" for w in text.split())


def test_statistics_equal_plain_counts(spark):
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x y z w x y z", "é 😀 #|\n\n b\r\nb\n é 😀 #|", "\x0b a \x0c b\x1c"]
    texts += [prose(k, 300, 12) for k in range(6)] + [prose(9, 30_000), "la " * 30_000, "a b\n" * 5000]
    rows = [(k, text, "xx", "s") for k, text in enumerate(texts)]
    got = quality_rules.add_statistics(frame(spark, rows, SCHEMA)).select(BASE).collect()
    assert sorted(tuple(r) for r in got) == [statistics(k, t) for k, t in enumerate(texts)]


def test_junk_goes_and_clean_texts_stay(spark):
    rows = [(k, prose(k, 60 + 7 * k), ["aa", "bb", None][k % 3], f"s{k % 2}") for k in range(240)]
    rows += [(1000 + k, junk(prose(k, 200)), "aa", "s0") for k in range(12)] + [(2000, None, None, None), (2001, prose(1, 90), "cc", "s9")]
    got = {r.doc_id: r.kept for r in quality_rules.mark_kept(quality_rules.add_statistics(frame(spark, rows, SCHEMA))).collect()}
    assert {k for k, kept in got.items() if not kept} == {1000 + k for k in range(12)} | {2000}


def test_centres_withstand_a_fifth_of_outliers(spark):
    rng = np.random.default_rng(2)
    good, bad = rng.normal([5, 0.2, 0.1, 0.1], [0.5, 0.3, 0.2, 0.2], (800, 4)), rng.normal(9, 0.3, (200, 4))
    rows = [("g", *map(float, row)) for row in np.concatenate([good, bad])]
    found = quality_rules.robust_groups(spark.createDataFrame(rows, ["peers", *quality_rules.MEASURES])).first()
    assert np.allclose([found[f"centre_{i}"] for i in range(4)], good.mean(axis=0), atol=0.08)
    spread = np.sqrt(0.5**2 + quality_rules.MEASURES["word_length"] ** 2)
    assert abs(found.factor_0_0 - spread) < 0.2 * spread


def test_empty_table_and_clashing_columns(spark):
    rate = lambda d: quality_rules.mark_kept(quality_rules.add_statistics(d))
    assert rate(frame(spark, [], SCHEMA)).collect() == []
    got = rate(frame(spark, [(1, prose(1, 80), "a", "b", 7, 8)] * 2, SCHEMA + ", kept int, n_words int")).collect()
    assert [(r.doc_id, r.kept, r.n_words) for r in got] == [(1, True, 80)] * 2


def test_statistics_of_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    got = quality_rules.run_quality_rules(spark, folder).collect()
    assert {tuple(r)[:7] for r in got} == {statistics(*d) for d in docs}
    assert 0.8 < np.mean([r.kept for r in got]) < 0.9 and not any(r.kept and r.base_failed for r in got)
