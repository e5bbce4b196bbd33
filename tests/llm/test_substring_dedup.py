import hashlib
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpora import WORD, frame, prose
from tessera.llm import substring_dedup
from tessera.llm.words import find_words, text_bytes


def reference(rows, window):
    words = {i: WORD.findall(t or "") for i, t in rows}
    seen = Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    out = {}
    for i, w in words.items():
        gone = {p for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for p in range(k, k + window)}
        out[i] = (" ".join(x for p, x in enumerate(w) if p not in gone), len(w), len(gone))
    return out


def odd_rows():
    shared = prose(1, 60)
    rows = [(1, prose(2, 90) + " " + shared + "\t" + prose(3, 25)), (2, shared), (3, shared + "\n" + prose(4, 300)),
            (4, None), (5, ""), (6, " \n\t "), (7, "word"), (8, "a " * 200), (9, " ".join(shared.split()[7:41])),
            (10, "x " + " ".join(shared.split()[7:42]) + " é ü"), (11, prose(5, 40000)), (12, prose(6, 50) + "\n" + prose(6, 50))]
    return rows + [(20 + i, prose(7, 80)) for i in range(40)]


@pytest.mark.parametrize("window", [35, 6])
def test_cut_equals_comparison_of_all_windows(spark, window):
    rows = odd_rows()
    got = substring_dedup.remove_repeated_passages(frame(spark, rows), window=window).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == reference(rows, window)


def test_empty_table_and_extra_columns(spark):
    cut = substring_dedup.remove_repeated_passages
    assert cut(frame(spark, [])).collect() == []
    rows = [(None, "a b", 1, 2, "x"), (3, None, 1, 2, "x")]
    got = cut(frame(spark, rows, "doc_id long, text string, id int, chunk int, codes string")).collect()
    assert {(r.doc_id, r.text) for r in got} == {(None, "a b"), (3, "")}


def test_digest_over_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    expected = reference([tuple(r) for r in docs], 35)
    got = substring_dedup.run_substring_dedup(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {
        i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, (text, n, gone) in expected.items()}


def test_words_are_found_at_text_edges():
    texts = pa.array(["ab", "cd e", None, "", " f", "g "])
    words = find_words(*text_bytes(texts[1:]))
    assert [bytes(words.data[a:b]) for a, b in zip(words.starts, words.ends)] == [b"cd", b"e", b"f", b"g"]
    assert words.first.tolist() == [0, 2, 2, 2, 3, 4]
    hashes = find_words(*text_bytes(pa.array(["one two", "two one"]))).hashes().tolist()
    assert hashes == [hashes[0], hashes[1], hashes[1], hashes[0]] and hashes[0] != hashes[1]


def test_windows_of_one_chunk_with_the_same_code_all_count():
    codes, marks = np.array([5, 5], np.uint32), np.array([substring_dedup.IS_ANCHOR | substring_dedup.IS_REPEATED, substring_dedup.IS_ANCHOR], np.uint8)
    sent = pa.table({"bucket": pa.array([0], pa.int32()), "chunk": pa.array([0], pa.int32()), "codes": [codes.tobytes()], "marks": [marks.tobytes()]})
    assert substring_dedup._matcher(np.uint32, True)(sent)["codes"].to_pylist() == [codes.tobytes()]
