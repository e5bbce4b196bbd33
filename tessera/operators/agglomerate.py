"""Exact agglomerative trees for lots too large for one task, as distributed rounds.

The lot's distances live in a pair table ``(lot_id, x, y, d, nx, ny)`` with ``x < y`` the
ids of two current clusters (a cluster's id is its smallest sample id) and ``nx, ny`` their
sizes. Each round is a few Spark joins and grouped aggregates over that table:

1. Every cluster's nearest pair is a ``min`` of ``(d, x, y)`` over the pairs touching it
   (partial aggregation map-side). The lot's least pair is the next merge of the sequential
   algorithm, so it is always merged.
2. For the reducible rules (ward.D, ward.D2, single, complete, average, mcquitty) a
   mutual-nearest pair whose distance occurs only once in the lot is merged too: nothing
   merged later can come nearer to either side, so the sequential algorithm makes the same
   merge at the same height. The median and centroid rules are not reducible (heights can
   fall), so they merge only the least pair per round.
3. Distances to merged clusters follow the Lance-Williams update, applied per side in two
   grouped passes whose groups hold at most two rows, so a cluster merged on both ends of a
   pair gets both updates. The new pair table is written to the checkpoint folder and read
   back (the previous round's copy is then deleted), and each round's merges are appended
   to a table there, partitioned by round.

Steps are numbered by (height, round, ids) for the reducible rules and by round for the
others, which is the order of the sequential algorithm. The pair table holds n(n-1)/2 rows
per lot, so the total is checked against a budget before the first round.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import remove_own_folder, scratch_path, write_and_read

REDUCIBLE_METHODS = ("ward.D", "ward.D2", "single", "complete", "average", "mcquitty")

# Largest number of distance pairs, over all lots, that the rounds plan will hold.
PAIR_BUDGET = 20_000_000_000

PAIR_COLUMNS = ["lot_id", "x", "y", "d", "nx", "ny"]


def lance_williams_column(method: str, a: Column, b: Column, c: Column,
                          ni: Column, nj: Column, nm: Column) -> Column:
    """Distance from the merged cluster i+j to a cluster m, as a Spark expression."""
    if method in ("ward.D", "ward.D2"):
        return ((ni + nm) * a + (nj + nm) * b - nm * c) / (ni + nj + nm)
    if method == "single":
        return F.least(a, b)
    if method == "complete":
        return F.greatest(a, b)
    if method == "average":
        return (ni * a + nj * b) / (ni + nj)
    if method == "mcquitty":
        return (a + b) / F.lit(2.0)
    if method == "median":
        return (a + b) / F.lit(2.0) - c / F.lit(4.0)
    if method == "centroid":
        return (ni * a + nj * b) / (ni + nj) - ni * nj * c / ((ni + nj) * (ni + nj))
    raise ValueError(f"unknown linkage method {method!r}")


def initial_pairs(distances: DataFrame, method: str) -> DataFrame:
    """Pair table of single rows from ``(lot_id, id_a, id_b, distance)`` with ``id_a < id_b``."""
    d = F.col("distance") * F.col("distance") if method == "ward.D2" else F.col("distance")
    return distances.select("lot_id", F.col("id_a").alias("x"), F.col("id_b").alias("y"), d.alias("d"),
                            F.lit(1.0).alias("nx"), F.lit(1.0).alias("ny"))


def select_merges(pairs: DataFrame, method: str) -> DataFrame:
    """This round's merges ``(lot_id, x, y, d, nx, ny)``: disjoint pairs, at least one per lot."""
    key = F.struct("d", "x", "y", "nx", "ny")
    ends = (pairs.select("lot_id", F.col("x").alias("cid"), key.alias("k"))
            .unionByName(pairs.select("lot_id", F.col("y").alias("cid"), key.alias("k"))))
    best = ends.groupBy("lot_id", "cid").agg(F.min("k").alias("k"))
    least = best.groupBy("lot_id").agg(F.min("k").alias("k")).select("lot_id", "k.*")
    if method not in REDUCIBLE_METHODS:
        return least
    low = best.where(F.col("cid") == F.col("k.x")).select("lot_id", "k.*")
    high = best.where(F.col("cid") == F.col("k.y")).select("lot_id", F.col("k.x").alias("x"),
                                                           F.col("k.y").alias("y"))
    mutual = low.join(high, ["lot_id", "x", "y"])
    heights = mutual.select("lot_id", "d").distinct()
    unique = (pairs.select("lot_id", "d").join(heights, ["lot_id", "d"])
              .groupBy("lot_id", "d").agg(F.count(F.lit(1)).alias("_times"))
              .where(F.col("_times") == 1).drop("_times"))
    return mutual.join(unique, ["lot_id", "d"]).select(*PAIR_COLUMNS).unionByName(least).distinct()


def apply_merges(pairs: DataFrame, merges: DataFrame, method: str) -> DataFrame:
    """The pair table after merging every ``(x, y)`` of ``merges`` into cluster ``x``."""
    info = merges.select("lot_id", "x", "y", F.col("d").alias("c"), F.col("nx").alias("na"),
                         F.col("ny").alias("nb"))
    ends = (info.select("lot_id", F.col("x").alias("cid"), F.col("x").alias("rep"), "c", "na", "nb")
            .unionByName(info.select("lot_id", F.col("y").alias("cid"), F.col("x").alias("rep"), "c", "na", "nb")))

    def side(tag: str) -> DataFrame:
        return ends.select("lot_id", F.col("cid").alias(tag),
                           *[F.col(c).alias(f"{c}_{tag}") for c in ("rep", "c", "na", "nb")])

    p = pairs.join(side("x"), ["lot_id", "x"], "left").join(side("y"), ["lot_id", "y"], "left")
    p = p.where(F.col("rep_x").isNull() | F.col("rep_y").isNull() | (F.col("rep_x") != F.col("rep_y")))
    untouched = p.where(F.col("rep_x").isNull() & F.col("rep_y").isNull()).select(*PAIR_COLUMNS)
    touched = p.where(F.col("rep_x").isNotNull() | F.col("rep_y").isNotNull())

    # Orient each touched pair so v is the side merged into the larger id; u is unmerged or
    # merged into a smaller id. Groups below then hold at most two rows.
    v_is_y = F.coalesce(F.col("rep_y"), F.lit(-1)) > F.coalesce(F.col("rep_x"), F.lit(-1))

    def pick(on_y: str, on_x: str) -> Column:
        return F.when(v_is_y, F.col(on_y)).otherwise(F.col(on_x))

    oriented = touched.select(
        "lot_id", "d",
        pick("x", "y").alias("u"), pick("nx", "ny").alias("nu"),
        pick("rep_x", "rep_y").alias("rep_u"), pick("c_x", "c_y").alias("c_u"),
        pick("na_x", "na_y").alias("na_u"), pick("nb_x", "nb_y").alias("nb_u"),
        pick("y", "x").alias("v"), pick("rep_y", "rep_x").alias("rep_v"), pick("c_y", "c_x").alias("c_v"),
        pick("na_y", "na_x").alias("na_v"), pick("nb_y", "nb_x").alias("nb_v"))

    first = (oriented.groupBy("lot_id", "u", "rep_v")
             .agg(F.max(F.when(F.col("v") == F.col("rep_v"), F.col("d"))).alias("da"),
                  F.max(F.when(F.col("v") != F.col("rep_v"), F.col("d"))).alias("db"),
                  *[F.first(c).alias(c) for c in ("c_v", "na_v", "nb_v", "nu", "rep_u", "c_u", "na_u", "nb_u")]))
    first = first.select(
        "lot_id", "u", F.col("rep_v").alias("v"), "nu", "rep_u", "c_u", "na_u", "nb_u",
        lance_williams_column(method, F.col("da"), F.col("db"), F.col("c_v"), F.col("na_v"), F.col("nb_v"),
                              F.col("nu")).alias("d"),
        (F.col("na_v") + F.col("nb_v")).alias("nv"))

    plain = first.where(F.col("rep_u").isNull()).select("lot_id", "u", "v", "d", "nu", "nv")
    second = (first.where(F.col("rep_u").isNotNull())
              .groupBy("lot_id", "rep_u", "v")
              .agg(F.max(F.when(F.col("u") == F.col("rep_u"), F.col("d"))).alias("da"),
                   F.max(F.when(F.col("u") != F.col("rep_u"), F.col("d"))).alias("db"),
                   *[F.first(c).alias(c) for c in ("c_u", "na_u", "nb_u", "nv")]))
    second = second.select(
        "lot_id", F.col("rep_u").alias("u"), "v",
        lance_williams_column(method, F.col("da"), F.col("db"), F.col("c_u"), F.col("na_u"), F.col("nb_u"),
                              F.col("nv")).alias("d"),
        (F.col("na_u") + F.col("nb_u")).alias("nu"), "nv")
    updated = plain.unionByName(second)
    low_first = F.col("u") < F.col("v")
    updated = updated.select(
        "lot_id",
        F.when(low_first, F.col("u")).otherwise(F.col("v")).alias("x"),
        F.when(low_first, F.col("v")).otherwise(F.col("u")).alias("y"),
        "d",
        F.when(low_first, F.col("nu")).otherwise(F.col("nv")).alias("nx"),
        F.when(low_first, F.col("nv")).otherwise(F.col("nu")).alias("ny"))
    return untouched.unionByName(updated)


def check_pair_budget(distances_or_sizes: DataFrame, budget: int = PAIR_BUDGET) -> int:
    """Pairs the rounds plan would hold for lots of the given ``(lot_id, _n)`` sizes."""
    total = distances_or_sizes.select(
        F.sum(F.col("_n") * (F.col("_n") - 1) / 2).alias("pairs")).first()["pairs"] or 0
    if total > budget:
        raise ValueError(f"the lots need {int(total)} distance pairs, above the budget of {budget}; "
                         "split the lots or raise the budget")
    return int(total)


MERGE_ROUND_SCHEMA = "lot_id long, x long, y long, d double, nx double, ny double, round int"


def merge_rounds(distances: DataFrame, method: str) -> DataFrame:
    """Merge table ``(lot_id, step, left_id, right_id, height, size)`` by distributed rounds.

    ``distances`` holds every unordered pair of a lot's rows, ``(lot_id, id_a, id_b,
    distance)`` with ``id_a < id_b``. Step numbers come from a window over each lot's n - 1
    merges, which is linear in the lot where the pair table is quadratic.
    """
    spark = distances.sparkSession
    base = scratch_path(spark, "merge-rounds")
    merges_dir = os.path.join(base, "merges")
    pairs = write_and_read(initial_pairs(distances, method), os.path.join(base, "pairs-0"))
    rounds = 0
    while True:
        rounds += 1
        (select_merges(pairs, method).withColumn("round", F.lit(rounds))
         .write.mode("append").partitionBy("round").parquet(merges_dir))
        merges = (spark.read.schema(MERGE_ROUND_SCHEMA).parquet(merges_dir)
                  .where(F.col("round") == rounds).drop("round"))
        if merges.isEmpty():
            break
        pairs = write_and_read(apply_merges(pairs, merges, method), os.path.join(base, f"pairs-{rounds}"))
        remove_own_folder(spark, os.path.join(base, f"pairs-{rounds - 1}"))
    done = spark.read.schema(MERGE_ROUND_SCHEMA).parquet(merges_dir)
    height = F.sqrt(F.greatest(F.col("d"), F.lit(0.0))) if method == "ward.D2" else F.col("d")
    order = (["d", "round", "x", "y"] if method in REDUCIBLE_METHODS else ["round", "x", "y"])
    w = Window.partitionBy("lot_id").orderBy(*order)
    return done.select(
        "lot_id", F.row_number().over(w).cast("int").alias("step"),
        F.col("x").alias("left_id"), F.col("y").alias("right_id"), height.alias("height"),
        (F.col("nx") + F.col("ny")).cast("long").alias("size"))


def cut_merge_table(samples: DataFrame, merges: DataFrame, k: int) -> DataFrame:
    """``(lot_id, sample_id, cluster)`` after undoing each lot's last ``k - 1`` merges by step.

    Kept merges link the right id to the left id; pointer jumping finds every sample's
    root (its cluster's smallest id) in O(log depth) joins. Roots are numbered 1..k per lot
    in ascending order.
    """
    sizes = samples.groupBy("lot_id").agg(F.count(F.lit(1)).alias("_n"))
    kept = (merges.join(sizes, "lot_id").where(F.col("step") <= F.col("_n") - F.lit(k))
            .select("lot_id", F.col("right_id").alias("sample_id"), F.col("left_id").alias("parent")))
    ptr = (samples.select("lot_id", "sample_id").join(kept, ["lot_id", "sample_id"], "left")
           .select("lot_id", "sample_id", F.coalesce("parent", "sample_id").alias("parent")))
    spark = samples.sparkSession
    base = scratch_path(spark, "cut-pointers")
    ptr = write_and_read(ptr, os.path.join(base, "0"))
    jumps = 0
    while True:
        jumps += 1
        up = ptr.select("lot_id", F.col("sample_id").alias("parent"), F.col("parent").alias("grand"))
        nxt = write_and_read(ptr.join(up, ["lot_id", "parent"])
                             .select("lot_id", "sample_id", F.col("grand").alias("parent"),
                                     (F.col("grand") != F.col("parent")).alias("_moved")),
                             os.path.join(base, str(jumps)))
        remove_own_folder(spark, os.path.join(base, str(jumps - 1)))
        ptr = nxt.drop("_moved")
        if nxt.where("_moved").isEmpty():
            break
    roots = ptr.select("lot_id", "parent").distinct()
    numbered = roots.withColumn("cluster", F.row_number().over(
        Window.partitionBy("lot_id").orderBy("parent")).cast("int"))
    return ptr.join(numbered, ["lot_id", "parent"]).select("lot_id", "sample_id", "cluster")
