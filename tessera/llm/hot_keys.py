"""Joining facts to rows when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if it holds more than this share of all rows, so there are fewer than its inverse.
HOT_SHARE = 1e-3


def join_facts(rows: DataFrame, facts: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined with ``facts`` on the string column ``key``, without its column ``size``.

    ``facts`` has one row a key, not null, and says in ``size`` how many rows hold it. Facts of hot keys,
    fewer than a thousand at any size of the data, are sent to every task. The others are joined by
    shuffling, in which rows with hot keys are dealt evenly.
    """
    values = [c for c in facts.columns if c not in (key, size)]
    limit = HOT_SHARE * (facts.agg(F.sum(size)).first()[0] or 0)
    packed = facts.select(F.col(key).alias("_key"), F.col(size).alias("_size"), F.struct(*values).alias("_facts"))
    hot = packed.where(F.col("_size") > limit).select(F.col("_key").alias("_hot_key"), F.col("_facts").alias("_hot"))
    cold = packed.where(F.col("_size") <= limit).select("_key", "_facts")
    # No key begins with two line ends, and a row's own values keep its place if a task is repeated.
    evenly = F.concat(F.lit("\n\n"), F.xxhash64(*rows.columns).cast("string"))
    met = rows.join(F.broadcast(hot), F.col(key) == F.col("_hot_key"), "left").withColumn(
        "_met", F.when(F.col("_hot_key").isNull() & F.col(key).isNotNull(), F.col(key)).otherwise(evenly))
    return met.join(cold, F.col("_met") == F.col("_key"), "left").withColumn("_facts", F.coalesce("_hot", "_facts")).select(
        *rows.columns, *[F.col("_facts")[c].alias(c) for c in values])
