"""Byte-level BPE: texts to token ids and back to bytes.

Token ids are stored as packed little-endian unsigned 32-bit integers, the usual form of
token shards, so no array of boxed numbers crosses between Python and the JVM.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import read_corpus

#: How the vocabulary's texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No match of the split pattern spans the place between a word character and a space behind it.
SAFE_BOUNDARY = re.compile(r"(?<=\w)(?=[ \n])")
PIECE_CHARS = 1 << 16


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: lines of a base64 token and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters that encode as the whole does."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_BOUNDARY.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(ranks: bytes, text: str) -> bytes:
    """Packed token ids of one text; strings of special tokens count as ordinary text."""
    encode = encoding(ranks).encode_to_numpy
    return b"".join(encode(piece, disallowed_special=()).astype("<u4").tobytes() for piece in safe_pieces(text))


def read_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file (a megabyte or so, whatever the data), sent once to every executor."""
    with open(path or default_rank_file(), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def token_ids(text: Column, ranks: Broadcast) -> Column:
    """Packed token ids of a text column; a null text has none."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_text(ranks.value, text or "") for text in texts], dtype=object)

    return encode(text)


def token_bytes(ids: Column, ranks: Broadcast) -> Column:
    """The bytes that packed token ids stand for; tokens may end inside a character."""
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        decode_ids = encoding(ranks.value).decode_bytes
        return pd.Series([decode_ids(np.frombuffer(x, "<u4").tolist()) for x in ids], dtype=object)

    return decode(ids)


def encode_and_decode(docs: DataFrame, text_col: str = "text", rank_file: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` (packed) and ``decoded`` (bytes) of each whole text.

    A null text counts as empty. Columns of ``docs`` with these two names are replaced.
    """
    ranks = read_ranks(docs.sparkSession, rank_file)
    return docs.withColumn("token_ids", token_ids(F.col(text_col), ranks)).withColumn(
        "decoded", token_bytes(F.col("token_ids"), ranks))


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document and digests of its token ids and of the decoded bytes."""
    coded = encode_and_decode(read_corpus(spark, folder, "documents").select("doc_id", "text"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
