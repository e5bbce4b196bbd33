import os
import sys

from corpora import frame, prose

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def document(number, text):
    return number, text, "xx", "s1", len(text or "")


def one_line(seed, words):
    return prose(seed, words).replace("\n", " ")


def test_each_stage_acts_and_clean_documents_stay(spark, tmp_path):
    clean = {k: one_line(k, 150 + k) for k in range(60)}
    item, more = one_line(800, 40), one_line(904, 100)
    # Documents that share an id, or have none, are judged each by itself.
    others = [(5, one_line(905, 130)), (None, one_line(903, 120)), (None, one_line(906, 110))]
    rows = [document(k, text) for k, text in [*clean.items(), *others]] + [
        document(100, clean[7].replace(" ", "  ") + " a"), document(101, prose(900, 200) + " " + item + " " + prose(901, 50)), document(102, "too short"),
        document(103, " ".join(w + "$$$" for w in prose(902, 200).split())), document(104, None), document(None, prose(907, 90) + " " + item),
        document(6, clean[6]), (105, clean[9] + "\n" + more, None, None, None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    frame(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = [(r.doc_id, r.text) for r in got if r.text]
    assert {*[(k, text) for k, text in clean.items() if k not in (7, 9)], *others} <= set(texts) and len(set(texts)) == len(texts)
    assert {101, 102, 103, 104}.isdisjoint(r.doc_id for r in got) and not any(item in text for _, text in texts)
    # One copy stays of what two documents hold, and with it whatever else they hold.
    assert sum(clean[7] in " ".join(text.split()) for _, text in texts) == sum(clean[9] in text for _, text in texts) == sum(more in text for _, text in texts) == 1
    assert all(r.n_chars == len(r.text) and r.restored and r.n_tokens > 0 for r in got if r.text)


def test_stages_keep_columns_and_take_empty_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = frame(spark, [], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns and out.collect() == []
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect() == []
