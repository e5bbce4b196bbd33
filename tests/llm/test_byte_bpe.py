import hashlib
import os
import random

import numpy as np
import pytest

from corpora import frame, prose
from tessera.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    with open(byte_bpe.default_rank_file(), "rb") as file:
        return file.read()


def test_pieces_encode_like_the_whole_text(ranks):
    rng = random.Random(1)
    whole = byte_bpe.encoding(ranks).encode_ordinary
    signs = ["a", "Bé", "9", " ", "  ", "\n", "\t", "'s", "'ll", "—", "_", "日本", " ", " ", "😀", "<|endoftext|>", ".", "\x85", "\x1c"]
    for _ in range(300):
        text = "".join(rng.choices(signs, k=60))
        pieces = list(byte_bpe.safe_pieces(text, rng.randrange(1, 12)))
        assert "".join(pieces) == text
        assert [t for piece in pieces for t in whole(piece)] == whole(text)


def test_round_trip_of_odd_texts(spark, ranks):
    texts = [None, "", " ", "<|endoftext|> it's", "x" * 300_000, " " * 50_000 + "a", "\n" * 70_000, prose(1, 60_000), "é日本😀"] * 2
    coded = byte_bpe.encode_and_decode(frame(spark, list(enumerate(texts)) + [(None, "a")])).collect()
    assert [r.decoded.decode() for r in coded] == [t or "" for t in texts] + ["a"]
    plain = byte_bpe.encoding(ranks).encode_ordinary
    for row in coded[:4] + coded[7:9]:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == plain(row.text or "")


def test_empty_table_and_clashing_names(spark):
    assert byte_bpe.encode_and_decode(frame(spark, [])).collect() == []
    row = byte_bpe.encode_and_decode(frame(spark, [("hello", 1, 2)], "text string, token_ids int, decoded int")).first()
    assert row.decoded == b"hello"


def test_digests_over_the_tables(spark, data_dir, ranks):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.run_byte_bpe(spark, folder).collect()}
    for row in docs:
        ids = byte_bpe.encoding(ranks).encode_ordinary(row.text or "")
        assert got[row.doc_id] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                   hashlib.sha256((row.text or "").encode()).hexdigest())
