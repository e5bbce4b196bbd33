import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpora import frame, prose
from tessera.llm import language_id


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    lang = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang").collect()}
    got = [r for r in language_id.run_language_id(spark, folder).collect()]
    assert len(got) == len(lang) and all(0 <= r.score <= 1 for r in got)
    held = [r.lang_pred == lang[r.doc_id] for r in got if r.held_out and lang[r.doc_id] is not None]
    assert len(held) > 200 and np.mean(held) > 0.97


def test_windows_hold_every_byte():
    texts = ["Ab", None, "", "é" * 300, "x" * language_id.WINDOW]
    windows, first = language_id.cut_windows(pa.array(texts))
    assert first.tolist() == [0, 1, 1, 1, 4, 5]
    for k, text in enumerate(texts):
        assert windows[first[k]:first[k + 1]].tobytes().rstrip(b"\0") == (text or "").lower().encode()


def test_gradients_lower_the_error_and_one_batch_equals_many():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 123, (300, language_id.WINDOW)).astype(np.uint8)
    labels = np.arange(300) % 3
    for row, label in zip(windows, labels):
        row[rng.integers(0, 250)] = 48 + label
    network = language_id.train(windows, labels, ["a", "b", "c"], epochs=20)
    found = language_id.probabilities(network, windows)
    assert (found.argmax(axis=1) == labels).mean() > 0.95
    assert np.allclose(found[-5:], language_id.probabilities(network, windows[-5:]), atol=1e-5)


def test_odd_texts_and_tables(spark):
    rows = [(1, prose(1, 80), "aa", 1), (2, "шщ ждю " * 40, "bb", 1), (3, None, "aa", 1), (4, "", None, 1), (5, "12 !?", "bb", 1),
            (6, "шщ ждю " * 20_000, None, 1), (None, prose(3, 50), None, 1)]
    docs = frame(spark, rows, "doc_id long, text string, lang string, score int")
    network = language_id.fit_language_network(docs)
    predict = lambda d, n: {r[0]: tuple(r[1]) for r in d.select("doc_id", language_id.predict_language(F.col("text"), n)).collect()}
    got = predict(docs, network)
    assert {k: v[0] for k, v in got.items()} == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und", 6: "bb", None: "aa"}
    assert got[3] == got[5] == ("und", 0)
    nothing = language_id.fit_language_network(docs.limit(0))
    assert set(predict(docs, nothing).values()) == {("und", 0)} and predict(docs.limit(0), network) == {}
