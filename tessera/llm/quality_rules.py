"""Quality rules for texts: plain limits, and outliers among texts of the same language and source.

Each text gets statistics of its words, signs and repeats. Within a language and source, the
centre and spread of these statistics are estimated from the most concentrated three quarters of
the texts (minimum covariance determinant), so that junk does not widen the norm it is held
against. A text is rejected when its Mahalanobis distance from the centre is beyond what good
texts reach. Everything runs as built-in expressions and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import read_corpus, stored

SPACES = r"[\x20\x09-\x0D]+"
#: The measures that are compared, each with the spread below which texts do not count as different.
MEASURES = {"word_length": 0.35, "signs": 0.15, "repeated_lines": 0.1, "repeated_words": 0.1}
KEPT_SHARE = 0.75
#: Makes the covariance of the inner three quarters of normal data in four dimensions that of all of it.
CONSISTENCY = 1.487
#: Squared distance that one in ten thousand normal vectors of four dimensions exceeds.
CUT = 23.5
STEPS, STARTS = 4, 3
#: Groups up to this number (100 bytes or so each) are sent to every task; more are joined by shuffling.
BROADCAST_GROUPS = 200_000


def _count_repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the ``_words`` in a run of three found twice or more, the first included.

    Each step is a column of its own, which Spark computes once; texts without a repeat skip the sorting.
    """
    runs = F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
                   1, F.greatest(F.size("_words") - 2, F.lit(0)))
    placed = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    twins = F.zip_with("_placed", F.slice("_placed", 2, F.greatest(F.size("_placed") - 1, F.lit(0))),
                       lambda one, other: F.when(one["run"] == other["run"], F.array(one["at"], other["at"])))
    following = F.slice("_places", 2, F.greatest(F.size("_places") - 1, F.lit(0)))
    added = F.zip_with("_places", following, lambda at, after: F.coalesce(F.least(after - at, F.lit(3)), F.lit(3)))
    return (texts.withColumn("_runs", runs)
            .withColumn("_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed))
            .withColumn("_places", F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda pair: pair.isNotNull())))))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0)))
            .drop("_runs", "_placed", "_places"))


def add_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` and ``base_failed``.

    ``base_failed`` marks texts under 50 words or with more than half of their words repeated.
    A null text has no words. Columns with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = _count_repeated_words(docs.withColumns({"_words": words, "_lines": lines})).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
    }).drop("_words", "_lines")
    return counted.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def _measures() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {"word_length": F.col("word_chars") / words, "signs": F.log1p(F.col("n_symbols") / words),
            "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), "repeated_words": F.col("n_repeat_words") / words}


def _factored(groups: DataFrame) -> DataFrame:
    """``groups`` with the Cholesky factor of each covariance, least spreads added, as ``factor_i_j``."""
    floors = list(MEASURES.values())
    for i in range(len(floors)):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}") - sum((F.col(f"factor_{i}_{k}") * F.col(f"factor_{j}_{k}") for k in range(j)), F.lit(0.0))
            groups = groups.withColumn(f"factor_{i}_{j}", F.sqrt(rest + floors[i] ** 2) if i == j else rest / F.col(f"factor_{j}_{j}"))
    return groups.select("peers", *[f"centre_{i}" for i in range(len(floors))],
                         *[f"factor_{i}_{j}" for i in range(len(floors)) for j in range(i + 1)])


def _with_distance(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """``texts`` with ``distance``, the squared Mahalanobis distance from the centre of their group."""
    columns = texts.columns
    joined = texts.join(groups, "peers", "left")
    for i, measure in enumerate(MEASURES):
        solved = sum((F.col(f"factor_{i}_{k}") * F.col(f"_part_{k}") for k in range(i)), F.lit(0.0))
        joined = joined.withColumn(f"_part_{i}", (F.col(measure) - F.col(f"centre_{i}") - solved) / F.col(f"factor_{i}_{i}"))
    return joined.select(*columns, sum((F.col(f"_part_{i}") ** 2 for i in range(len(MEASURES))), F.lit(0.0)).alias("distance"))


def _moments(texts: DataFrame, scale: float) -> DataFrame:
    names = list(MEASURES)
    return texts.groupBy("peers").agg(
        *[F.avg(n).alias(f"centre_{i}") for i, n in enumerate(names)],
        *[(scale * F.covar_pop(names[i], names[j])).alias(f"cov_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])


def _sent(groups: DataFrame) -> DataFrame:
    """``groups``, marked to be sent to every task if they are few, so that a large group's texts stay spread."""
    return F.broadcast(groups) if groups.count() <= BROADCAST_GROUPS else groups


def robust_groups(measured: DataFrame) -> DataFrame:
    """Robust centre and spread of each group of ``peers``.

    Repeatedly keeps the three quarters of a group that are closest to its centre and estimates anew,
    which never raises the determinant of the covariance. This ends in a local least, so it is done from
    several starts, the group's medians and two random tenths of it, and the least determinant stands.
    """
    names = list(MEASURES)
    drawn = F.pmod(F.xxhash64(*names), F.lit(10))
    rows = measured.withColumn("start", F.explode(F.array(*[F.lit(k) for k in range(STARTS)]))).withColumn(
        "peers", F.concat(F.col("start").cast("string"), F.col("peers")))
    medians = rows.where("start = 0").groupBy("peers").agg(
        *[F.percentile_approx(n, 0.5).alias(f"centre_{i}") for i, n in enumerate(names)],
        *[F.lit(0.0).alias(f"cov_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])
    groups = stored(_factored(medians.unionByName(_moments(rows.where((F.col("start") > 0) & (drawn == F.col("start"))), 1.0))), "robust-groups")
    for _ in range(STEPS):
        placed = _with_distance(rows, _sent(groups)).where("distance is not null")
        limits = stored(placed.groupBy("peers").agg(F.percentile_approx("distance", KEPT_SHARE).alias("limit")), "distance-limits")
        inner = placed.join(_sent(limits), "peers").where("distance <= limit")
        groups = stored(_factored(_moments(inner, CONSISTENCY)), "robust-groups")
    size = reduce(Column.__mul__, [F.col(f"factor_{i}_{i}") for i in range(len(names))])
    values = [c for c in groups.columns if c != "peers"]
    least = groups.groupBy(F.expr("substring(peers, 2)").alias("peers")).agg(F.min(F.struct(size.alias("size"), *values)).alias("best"))
    return stored(least.select("peers", *[F.col("best")[c].alias(c) for c in values]), "robust-groups")


def mark_kept(rated: DataFrame, lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``rated``, from ``add_statistics``, with ``kept``: false for texts that fail a limit or are outliers.

    Null languages and sources form groups of their own. Only texts within the limits shape a
    group's norm. The rows are stored once, as several passes read their statistics.
    """
    columns = [c for c in rated.columns if c != "kept"]
    table = stored(rated.withColumns({"peers": F.to_json(F.struct(lang_col, source_col)), **_measures()}), "rated-texts")
    groups = robust_groups(table.where("not base_failed").select("peers", *MEASURES))
    return _with_distance(table, _sent(groups)).select(
        *columns, (~F.col("base_failed") & F.coalesce(F.col("distance") <= CUT, F.lit(True))).alias("kept"))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    rated = add_statistics(read_corpus(spark, folder, "documents").select("doc_id", "text", "lang", "source")).drop("text")
    return mark_kept(rated).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
