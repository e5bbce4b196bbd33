"""Secrets in texts, told apart from examples by who has them.

Patterns find assignments to password-like names, access keys and long hexadecimal strings;
these always count. Strings that merely look random are credentials or harmless, which no
pattern decides. The corpus does: each value's hash is counted over distinct repositories and
owners. A value that many owners share was copied from documentation; one that belongs to few is
treated as live, and its places are reported too. Everything runs as built-in expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import read_corpus, stored


class Kind(NamedTuple):
    """A pattern, the group whose length counts, the least length, and a quick test for any match long enough."""

    name: str
    pattern: str
    group: int
    least: int
    hint: str


ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = (
    Kind("assign", ASSIGN, 2, 6, ASSIGN),
    Kind("access", "AKIA[A-Z0-9]+", 0, 20, "AKIA[A-Z0-9]{16}"),
    Kind("hex", "[0-9a-f]{24,}", 0, 24, "[0-9a-f]{24}"),
)
#: Twenty or more signs of a token, with a digit, a capital and a small letter among them.
RANDOM = Kind("random", r"(?<![\w-])(?=[a-zA-Z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20,}", 0, 20,
              r"(?<![\w-])(?=[a-zA-Z_-]*[0-9])(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]{20}")
#: Distinct owners from which on a value counts as a copied example.
SHARED_BY = 4


def _matches(text: Column, kind: Kind, order: int) -> Column:
    """All matches of one kind in their order, each with the length of the text since the one before."""
    found = F.zip_with(F.split(text, kind.pattern), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                       lambda before, value: F.struct(F.length(before).alias("gap"), value.alias("value")))
    placed = F.transform(found, lambda hit, at: F.struct(
        F.lit(order).alias("kind"), at.alias("at"), hit["gap"].alias("gap"), hit["value"].alias("value")))
    return F.when(text.rlike(kind.hint), F.filter(placed, lambda hit: hit["value"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:int,at:int,gap:int,value:string>>"))


def _secret() -> Column:
    """The secret within a match, or null if it is shorter than its kind asks for."""
    secret = F.lit(None).cast("string")
    for order, kind in enumerate([*KINDS, RANDOM]):
        part = F.regexp_extract("value", kind.pattern, kind.group) if kind.group else F.col("value")
        secret = F.when(F.col("kind") == order, F.when(F.length(part) >= kind.least, part)).otherwise(secret)
    return secret


def find_secrets(docs: DataFrame, text_col: str = "text", repository_col: str = "doc_id", owner_col: str = "source",
                 shared_by: int = SHARED_BY) -> DataFrame:
    """``docs`` without their text, with ``secrets``: an array of the places of secrets in each text.

    Each has ``start`` and ``end`` in characters, ``kind`` (0 assignment, 1 access key, 2
    hexadecimal, 3 random-looking), ``value`` (the secret alone), ``repositories`` and ``owners`` that hold the value,
    and ``live``, true for a value of fewer than ``shared_by`` owners. Random-looking strings are
    given only where they are live and outside the other kinds. A null text counts as empty, null
    repositories and owners count as none. A column ``secrets`` of ``docs`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    others = [c for c in docs.columns if c not in (text_col, "secrets")]
    scanned = stored(docs.select(
        F.struct(*others).alias("doc"), F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"),
        F.concat(*[_matches(text, kind, order) for order, kind in enumerate([*KINDS, RANDOM])]).alias("hits"))
        .withColumn("row", F.monotonically_increasing_id()), "scanned-texts")
    hits = scanned.select("row", "repository", "owner", F.explode("hits").alias("hit")).select("row", "repository", "owner", "hit.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at")
    placed = hits.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(so_far)).withColumn(
        "start", F.col("end") - F.length("value")).withColumn("value", _secret()).where("value is not null").withColumn(
        "hash", F.sha2("value", 256))
    placed = stored(placed.drop("at", "gap"), "secret-places")
    held = placed.groupBy("hash").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    known = placed.join(held, "hash").withColumn("live", F.col("owners") < shared_by)
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(1, Window.unboundedFollowing)
    certain = F.col("kind") < len(KINDS)
    apart = known.withColumn("reached", F.max(F.when(certain, F.col("end"))).over(before)).withColumn(
        "next", F.min(F.when(certain, F.col("start"))).over(after)).where(
        certain | (F.col("live") & (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("next", "end") >= F.col("end"))))
    secrets = apart.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end", "value", "repositories", "owners", "live"))).alias("secrets"))
    return scanned.select("row", "doc").join(secrets, "row", "left").select(
        "doc.*", F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType)).alias("secrets"))


def written_out(secrets: Column) -> Column:
    """Places as ``kind:start:end``, by start and kind, joined by commas."""
    names = F.array(*[F.lit(kind.name) for kind in [*KINDS, RANDOM]])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    found = find_secrets(read_corpus(spark, folder, "documents").select("doc_id", "source", "text"))
    secrets = F.col("secrets")
    of_kind = lambda order: F.size(F.filter(secrets, lambda s: s["kind"] == order)).cast("long")
    return found.select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(written_out(F.filter(secrets, lambda s: s["kind"] < len(KINDS))), 256).alias("base_sha256"), written_out(secrets).alias("spans"),
        F.size(F.filter(secrets, lambda s: s["live"])).cast("long").alias("n_live"))
