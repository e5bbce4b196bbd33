"""How text filters that run one after another interact, in every order they could run in.

A text is described by the set of filters that it fails. In a given order, the first of them removes
it. Numbered in lexicographic order, the orders in which a set's text goes at a given step form a few
intervals: all orders that begin alike are neighbours. So each set adds its count of texts where an
interval begins and takes it off where the interval ends, and running sums over the order numbers
give what every step of every order removes. Texts are read once and counted by set; the work after
that does not depend on their number.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import read_corpus, stored

SPACES = r"[\x20\x09-\x0D]+"

FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
firsts AS (SELECT text, min(doc_id) AS first_id FROM texts GROUP BY text),
flagged AS (
    SELECT part, coalesce(quality = 1, false)::int AS good, coalesce(toxic = 1, false)::int AS bad, list_filter([
        CASE WHEN len(words) < 100 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 10 * length(text) THEN 'C' END,
        CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > first_id THEN 'E' END], lambda f: f IS NOT NULL) AS failing
    FROM texts JOIN firsts USING (text) LEFT JOIN labels USING (doc_id)),
cells AS (SELECT part, failing, count(*) AS n, sum(good) AS good, sum(bad) AS bad FROM flagged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
steps AS (
    SELECT part, filter_order, step, filter_order[step] AS f, n, good, bad, list_contains(failing, filter_order[step]) AS fails,
           len(failing) = 1 AS alone, len(list_filter(failing, lambda g: strpos(filter_order, g) < step)) > 0 AS gone
    FROM cells, orders, range(1, 6) AS s(step)),
totals AS (
    SELECT part, filter_order, step::int AS step, f, sum(n) FILTER (NOT gone AND NOT fails) AS kept, sum(n) FILTER (NOT gone AND fails) AS removed,
           sum(n) FILTER (gone AND fails) AS redundant, sum(n) FILTER (fails AND alone) AS unique_fails,
           sum(good) FILTER (NOT gone AND fails) AS good_lost, sum(bad) FILTER (NOT gone AND fails) AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT part, filter_order, step, coalesce(kept, 0)::bigint AS kept, coalesce(removed, 0)::bigint AS removed,
       coalesce(redundant, 0)::bigint AS redundant, coalesce(unique_fails, 0)::bigint AS unique_fails,
       coalesce(good_lost, 0)::bigint AS good_lost, coalesce(toxic_lost, 0)::bigint AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, f), 0)::bigint AS shapley
FROM totals
"""


def interval_ends(n: int) -> list[tuple[int, int, int, int]]:
    """``(fails, step, rank, sign)``: where the intervals of orders begin (1) and end (-1).

    ``fails`` has a bit for each of ``n`` filters. Its texts are removed at ``step`` by the orders, ranked
    from 0 in lexicographic order, from a begin up to the next end. Intervals that touch are one.
    """
    ends: dict[tuple[int, int, int], int] = {}
    for step in range(1, n + 1):
        width = factorial(n - step)
        for place, (*before, last) in enumerate(permutations(range(n), step)):
            earlier = sum(1 << f for f in before)
            for fails in range(1 << n):
                if fails >> last & 1 and not fails & earlier:
                    for rank, sign in ((place * width, 1), (place * width + width, -1)):
                        ends[fails, step, rank] = ends.get((fails, step, rank), 0) + sign
    return [(*place, sign) for place, sign in ends.items() if sign]


def audit_filters(docs: DataFrame, fails: dict[str, Column], part: Column, lost: dict[str, Column]) -> DataFrame:
    """What each filter removes from ``docs`` at each step of every order of the filters.

    ``fails`` gives the condition under which a text fails each filter, named by a letter; ``lost`` names
    conditions whose texts are counted where they are removed. Null conditions are false. Returns a row
    for each value of ``part`` (null: an empty string), order and step: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing no
    other filter), the counts of ``lost``, and ``shapley``, what its filter removes in all orders together.
    Every row of ``docs`` counts; an empty table gives no rows. The result has n! * n rows a part, so
    use it for a handful of filters.
    """
    spark, names, n = docs.sparkSession, sorted(fails), len(fails)
    true = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    mask = sum((F.shiftleft(true(fails[name]), bit) for bit, name in enumerate(names)), F.lit(0).cast("long"))
    cells = stored(docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.cast("int").alias("fails"), *[true(c).alias(k) for k, c in lost.items()])
                   .groupBy("part", "fails").agg(F.count("*").alias("removed"), *[F.sum(k).alias(k) for k in lost]), "failing-sets")
    counts = ["removed", *lost]

    ends = F.broadcast(spark.createDataFrame(interval_ends(n), "fails int, step int, rank int, sign int"))
    orders = F.broadcast(spark.createDataFrame(
        [(rank, step, order[step - 1], "".join(order)) for rank, order in enumerate(permutations(names)) for step in range(1, n + 1)],
        "rank int, step int, filter string, filter_order string"))
    changes = cells.join(ends, "fails").select("part", "step", "rank", *[(F.col("sign") * F.col(c)).alias(c) for c in counts])
    places = cells.select("part").distinct().select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in counts])
    up_to_rank = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    steps = changes.unionByName(places).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "part", "step", "rank", *[F.sum(c).over(up_to_rank).alias(c) for c in counts]).join(orders, ["rank", "step"])

    failing = F.explode(F.array(*[F.struct(F.lit(name).alias("filter"), F.shiftright("fails", bit).bitwiseAND(1).alias("fails"),
                                           (F.col("fails") == 1 << bit).cast("long").alias("alone")) for bit, name in enumerate(names)]))
    alone = cells.select("part", "removed", failing.alias("one")).groupBy("part", "one.filter").agg(
        F.sum("removed").alias("texts"), F.sum(F.col("removed") * F.col("one.fails")).alias("failing"),
        F.sum(F.col("removed") * F.col("one.alone")).alias("unique_fails"))
    up_to_step = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return steps.join(alone, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("texts") - F.sum("removed").over(up_to_step)).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", *lost,
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def text_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the texts, but with whether each fails filters ``A`` to ``E``.

    A: under 100 words. B: fewer than 80% of the words are distinct. C: more than 10% capital letters A-Z.
    D: holds one of ``#$%&*|``. E: equals the text of a smaller id. A null text is an empty one. Rows
    without an id are no copies, nor is anything a copy of them. The rows are stored once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.withColumn("_text", text).withColumn("_words", F.array_remove(F.split("_text", SPACES), "")).withColumns({
        "A": F.size("_words") < 100,
        "B": 100 * F.size(F.array_distinct("_words")) < 80 * F.size("_words"),
        "C": 100 * F.regexp_count("_text", F.lit("[A-Z]")).cast("long") > 10 * F.length("_text").cast("long"),
        "D": F.col("_text").rlike("[#$%&*|]"),
        "_digest": F.unhex(F.md5("_text"))})
    rows = stored(rows.drop("_text", "_words", text_col), "text-failures")
    firsts = rows.where(F.col(id_col).isNotNull()).groupBy("_digest").agg(F.min(id_col).alias("_first")).withColumn("_is_first", F.lit(True))
    met = (F.col(id_col) == F.col("_first")) & (rows["_digest"] == firsts["_digest"])
    return rows.join(firsts, met, "left").withColumn("E", F.col(id_col).isNotNull() & F.col("_is_first").isNull()).select(
        *[c for c in docs.columns if c != text_col], *"ABCDE")


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of five filters on all documents by language, with the labelled texts that they lose."""
    docs = text_failures(read_corpus(spark, folder, "documents").select("doc_id", "text", "lang"))
    labels = read_corpus(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(docs.join(labels, "doc_id", "left"), {name: F.col(name) for name in "ABCDE"}, F.col("lang"),
                         {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
