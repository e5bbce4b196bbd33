"""From raw documents to token shards: five stages, each written as Parquet and read by the next.

``STAGES`` names them in order. A stage takes the session, the documents that the one before has
kept and the folder of the tables, and returns documents with the same columns; the last one adds
their tokens. Stages judge each row by itself: ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_bpe import encode_and_decode
from tessera.llm.decontamination import find_benchmark_items
from tessera.llm.line_dedup import remove_repeated_lines
from tessera.llm.quality_rules import add_statistics, mark_kept
from tessera.llm.simhash_dedup import near_duplicate_groups
from tessera.llm.storage import numbered, read_corpus, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a limit or are outliers of their language and source."""
    return mark_kept(add_statistics(docs)).where("kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that occur before in the corpus; every document stays, if with less text."""
    rows, row = numbered(docs)
    return remove_repeated_lines(rows, id_col=row).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    rows, row = numbered(docs)
    groups = near_duplicate_groups(rows, id_col=row, shingle=3, radius=3)
    return rows.join(groups.where(F.col(row) != F.col("component_id")).select(row), row, "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows, row = numbered(docs)
    found = find_benchmark_items(rows, read_corpus(spark, folder, "benchmark"), id_col=row)
    return rows.join(stored(found.select(row).distinct(), "leaked-documents"), row, "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and ``restored``: whether the tokens decode to the text."""
    coded = encode_and_decode(docs)
    return coded.select(*docs.columns, "token_ids", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("restored"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read_corpus(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
