"""Removal of lines that a corpus repeats word for word or nearly so.

Lines are normalised to lower-case letters and digits. The longer words of a line are dealt into blocks by
their hashes. An edit touches the blocks of the words that it takes away and adds, so similar lines keep
some blocks in common (the pigeonhole principle), and meet where two blocks agree: one alone may hold nothing
but common words. Short lines meet on what is left of them without one of their words. Edit similarity verifies those that meet, and similar lines form connected
groups, of which one occurrence stays.

Blocks of words stand in for a SimHash: one replaced word changes about a seventh of the SimHash of a line
of ten words, so lines with a single edit would mostly not meet on blocks of its bits.

First each line is compared with the one that most of its blocks point to. After that, only lines in
different groups are compared: no link between groups is lost, and a crowd of copies does not cost its
square. All steps are joins, windows, aggregates and built-in functions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_groups
from tessera.llm.storage import read_corpus, shuffle_partitions, stored

#: Blocks that the words of a line are dealt into, by ranges of their hashes; shorter lines have half as many.
BLOCKS = 12
BOUNDS = [-(1 << 63) + i * (1 << 64) // BLOCKS for i in range(BLOCKS)] + [(1 << 63) - 1]
#: Words from this length on go into blocks. Two blocks need so many of them to be a meeting, in shorter and longer lines.
LONG_WORD, FEW_WORDS, MORE_WORDS = 4, 2, 3
#: Lines of up to so many distinct words also meet without one word, if that makes up little of the line.
SHORT_LINE, WORD_SHARE = 8, 0.3
#: Long words up to which a line has half the blocks, each paired with every other; in longer lines neighbours are paired.
HALVED = 20
#: Keys of lines that meet others (8 bytes each) that are sent to every task; more are joined by shuffling.
BROADCAST_KEYS = 2_000_000


def normalised(line: Column) -> Column:
    """Lower-case letters and digits, anything else as single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def with_meetings(lines: DataFrame) -> DataFrame:
    """``lines`` with ``meetings``: numbers of which similar lines are likely to have some in common."""
    long_words = F.transform(F.filter(F.split("line", " "), lambda w: F.length(w) >= LONG_WORD), lambda w: F.xxhash64(w))
    # Between the places of two bounds among the sorted hashes lie the words of a block.
    placed = F.sort_array(F.concat("_hashes", F.lit(BOUNDS)))
    places = F.transform(F.lit(BOUNDS), lambda bound: F.array_position("_placed", bound).cast("int"))
    n, none = F.size("_hashes"), F.array().cast("array<bigint>")
    # Only lines with few long words can have few words in all.
    words = F.when(n <= SHORT_LINE, F.array_distinct(F.split("line", " ")))

    def block(i: Column | int, width: Column | int) -> tuple[Column, Column]:
        """Hash and number of the words in ``width`` blocks from ``i`` on."""
        start, end = (F.get("_places", at if isinstance(at, Column) else F.lit(at)) for at in (i, i + width))
        return F.xxhash64(F.slice("_placed", start + 1, end - start - 1)), end - start - width

    def neighbours(i: Column) -> Column:
        code, size = block(i, 2)
        return F.when(size >= MORE_WORDS, code)

    def pair(ij: Column) -> Column:
        one, other = (F.get("_large", F.get(ij, F.lit(k))) for k in (0, 1))
        return F.when(one["n"] + other["n"] >= FEW_WORDS, F.xxhash64(one["code"], other["code"]))

    # Loops over blocks keep the plan and the code compiled for it small.
    large = F.transform(F.lit(list(range(0, BLOCKS, 2))), lambda i: F.struct(*[c.alias(name) for c, name in zip(block(i, 2), ("code", "n"))]))
    halved = F.transform(F.lit([list(ij) for ij in combinations(range(BLOCKS // 2), 2)]), pair)
    (last, n_last), (first, n_first) = block(BLOCKS - 1, 1), block(0, 1)
    whole = F.concat(F.transform(F.lit(list(range(BLOCKS - 1))), neighbours), F.array(F.when(n_last + n_first >= MORE_WORDS, F.xxhash64(last, first))))
    every = F.aggregate("_words", F.lit(0).cast("long"), lambda code, w: code.bitwiseXOR(F.xxhash64(w)))
    spare = F.filter("_words", lambda w: F.length(w) <= WORD_SHARE * F.length("line"))
    rests = F.concat(F.array("_every"), F.transform(spare, lambda w: F.xxhash64(w).bitwiseXOR(F.col("_every"))))
    # Lines about the limit have both kinds of pairs, as an edit may move them across it.
    is_halved = (n <= HALVED + 1) & F.coalesce(F.size("_words") > SHORT_LINE - 2, F.lit(True))
    parts = F.when(F.col("_large").isNotNull(), halved), F.when(n >= HALVED, whole), F.when(F.col("_every").isNotNull(), rests)
    return (lines.withColumn("_hashes", F.array_distinct(long_words)).withColumn("_placed", placed).withColumn("_places", places)
            .withColumn("_words", words).withColumn("_large", F.when(is_halved, large))
            .withColumn("_every", F.when(F.size("_words") <= SHORT_LINE, every))
            .withColumn("meetings", F.array_compact(F.concat(*[F.coalesce(part, none) for part in parts])))
            .drop("_words", "_hashes", "_placed", "_places", "_large", "_every"))


def line_meetings(lines: DataFrame) -> DataFrame:
    """``meeting``, ``key`` and ``first``, the meeting's least key, of the ``lines`` that meet others."""
    together = Window.partitionBy("meeting")
    # An inner explode would push a filter on the meetings into every step that makes them.
    rows = with_meetings(lines).select("key", F.explode_outer("meetings").alias("meeting")).where("meeting is not null")
    return rows.repartition(shuffle_partitions(rows.sparkSession), "meeting").withColumns(
        {"first": F.min("key").over(together), "last": F.max("key").over(together)}).where("first < last").drop("last").dropDuplicates(["meeting", "key"])


def allowed_edits(a: Column, b: Column, share: float) -> Column:
    """Edits up to which lines of the lengths ``a`` and ``b`` have an edit similarity of at least ``share``."""
    return F.floor((1 - share) * F.greatest(a, b) + 1e-9).cast("int")


def replaced_characters(a: Column, b: Column) -> Column:
    """Edits that turn the words ``a`` into the words ``b`` place by place: the least number or more."""
    def edits(v: Column, w: Column) -> Column:
        # Words that only one text has also take the space next to them.
        return F.when(v == w, 0).otherwise(F.greatest(F.length(v), F.length(w)) + F.when(v.isNull() | w.isNull(), 1).otherwise(0))

    return F.aggregate(F.zip_with(a, b, edits), F.lit(0), lambda total, n: total + n)


def within_edits(a: Column, b: Column, most: Column) -> Column:
    """Whether at most ``most`` edits turn the text ``a`` into ``b``.

    Words compared place by place, from the start or from the end, settle most copies; the others take the exact distance.
    """
    one, other = F.split(a, " "), F.split(b, " ")
    return (F.when(F.abs(F.length(a) - F.length(b)) > most, False).when(replaced_characters(one, other) <= most, True)
            .when(replaced_characters(F.reverse(one), F.reverse(other)) <= most, True)
            .otherwise(F.call_function("levenshtein", a, b, most) >= 0))


def similar(share: float) -> Column:
    """Whether ``line_a`` and ``line_b`` have an edit similarity of at least ``share``."""
    return within_edits(F.col("line_a"), F.col("line_b"), allowed_edits(F.length("line_a"), F.length("line_b"), share))


def pairs_between(members: DataFrame, share: float) -> DataFrame:
    """Pairs ``a``, ``b`` of ``members`` that meet, near enough in length, and their different groups ``low`` and ``high``.

    The members of a meeting's largest group are not held against each other, so a crowd of copies
    costs its size times the number of strangers in it.
    """
    largest = members.groupBy("meeting", "group").agg(F.count("*").alias("n")).groupBy("meeting").agg(
        F.max(F.struct("n", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    mixed = members.join(largest.select("meeting", F.col("largest.group").alias("largest")), "meeting")
    one, other = mixed.where("group != largest").alias("one"), mixed.alias("other")
    lengths = F.col("one.length"), F.col("other.length")
    # Two lines outside the largest group would come up from both sides.
    once = (F.col("other.group") == F.col("other.largest")) | (F.col("one.group") < F.col("other.group"))
    near = F.abs(lengths[0] - lengths[1]) <= allowed_edits(*lengths, share)
    pairs = one.join(other, (F.col("one.meeting") == F.col("other.meeting")) & (F.col("one.group") != F.col("other.group")) & once & near)
    return pairs.select(*[side(f"one.{column}", f"other.{column}").alias(name) for side, column, name in (
        (F.least, "key", "a"), (F.greatest, "key", "b"), (F.least, "group", "low"), (F.greatest, "group", "high"))]).distinct()


def verified(pairs: DataFrame, texts: DataFrame, share: float) -> DataFrame:
    """The ``pairs`` of keys ``a``, ``b`` whose lines are similar."""
    one, other = (texts.select(F.col("key").alias(k), F.col("line").alias(f"line_{k}")) for k in "ab")
    return pairs.join(one, "a").join(other, "b").where(similar(share)).select(*pairs.columns)


def similar_lines(lines: DataFrame, share: float) -> DataFrame:
    """Links ``a``, ``b`` that connect the keys of all ``lines`` (``key``, ``line``) that meet and are similar.

    Lines are compared only where that can still join two groups: each with the line that most of its
    meetings begin with at first, then one pair for every two groups that meet,
    then all lines that meet and are still in different groups.
    """
    met = stored(line_meetings(lines), "line-meetings")
    wanted = stored(met.select("key").distinct(), "met-lines")
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    texts = stored(lines.select("key", "line").join(wanted, "key", "left_semi").dropDuplicates(["key"]), "met-line-texts")
    lengths = texts.select("key", F.length("line").alias("length"))

    def members(groups: DataFrame) -> DataFrame:
        grouped = lengths.join(groups.withColumnRenamed("node", "key"), "key", "left")
        return met.select("meeting", "key").join(grouped.select("key", "length", F.coalesce("root", "key").alias("group")), "key")

    def grown(groups: DataFrame, links: DataFrame) -> DataFrame:
        return groups.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(links)

    closest = met.where("key != first").groupBy("key", "first").agg(F.count("*").alias("n")).groupBy("key").agg(F.max(F.struct("n", "first")).alias("best"))
    tried = stored(closest.select(F.least("key", "best.first").alias("a"), F.greatest("key", "best.first").alias("b")).distinct(), "closest-pairs")
    groups = connected_groups(verified(tried, texts, share), "a", "b")
    least = members(groups).groupBy("meeting", "group").agg(F.min(F.struct("key", "length")).alias("least")).select("meeting", "group", "least.*")
    between = pairs_between(least, share).join(tried, ["a", "b"], "left_anti")
    single = stored(between.groupBy("low", "high").agg(F.min(F.struct("a", "b")).alias("pair")).select("pair.*"), "single-pairs")
    groups = connected_groups(grown(groups, verified(single, texts, share)), "a", "b")
    left = pairs_between(members(groups), share).select("a", "b").join(tried, ["a", "b"], "left_anti").join(single, ["a", "b"], "left_anti")
    return grown(groups, verified(stored(left, "pairs-left"), texts, share))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.8) -> DataFrame:
    """``docs`` with all but one occurrence of every group of similar lines cut from their texts.

    Adds ``n_lines`` and ``n_removed_lines``. The occurrence in the text with the least id stays, the
    first one there. Lines without a letter or digit always stay, null texts stay null, and a text may
    end up empty. Rows that share an id count as one text; those without one lose no lines.
    """
    lines = stored(docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("at", "raw"))
                   .where(F.col("raw").rlike(r"[\p{L}\p{N}]")).select("id", "at", normalised(F.col("raw")).alias("line"))
                   .withColumn("key", F.xxhash64("line")), "lines")
    groups = connected_groups(similar_lines(lines, share), "a", "b")
    places = lines.select("id", "at", "key").join(groups.withColumnRenamed("node", "key"), "key", "left").select(
        "id", "at", F.coalesce("root", "key").alias("group"))
    least = places.groupBy("group").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    repeated = places.join(least.drop("n"), "group")
    kept = repeated.where("id = first_id").groupBy("group").agg(F.min("at").alias("first_at"))
    gone = repeated.join(kept, "group").where("id != first_id or at != first_at").groupBy("id").agg(F.collect_set("at").alias("_gone"))
    whole = docs.drop("n_lines", "n_removed_lines").join(gone.withColumnRenamed("id", "_id"), F.col(id_col) == F.col("_id"), "left").drop("_id")
    parts = F.split(text_col, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col("_gone"))
    return whole.withColumn("_lines", parts).withColumns({
        "n_lines": F.coalesce(F.size("_lines"), F.lit(0)), "n_removed_lines": F.coalesce(F.size("_gone"), F.lit(0)),
        text_col: F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(
            F.array_join(F.transform(left, lambda at: F.get("_lines", at)), "\n"))}).drop("_lines", "_gone")


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its repeated lines removed."""
    return remove_repeated_lines(read_corpus(spark, folder, "documents").select("doc_id", "text"))
