"""How well clusters are separated, and which accuracy changes are more than chance.

The silhouette needs the distance of every point to every other of its run. Points are dealt into blocks
of bounded size, and each pair of blocks is compared in a group of its own, which returns only sums of
distances by point and cluster: neither pairs of points nor whole runs ever stand in one place.
"""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import KERNEL_FEATURES, correct_flag
from tessera.operators.metrics import baseline_job, load_latest_predictions
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

#: Points in a block; a comparison of two blocks holds the square of it in memory.
BLOCK_POINTS = 1500


def distance_sums(points: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """``point``, ``cluster``, ``total`` and ``n``: summed distances of each point to the clusters of its run.

    ``points`` has ``run_id``, ``point`` (unique), ``cluster`` and ``features``. A point's distance to itself, 0, is counted.
    """
    blocks = points.groupBy("run_id").agg(F.ceil(F.count("*") / block_points).cast("int").alias("blocks"))
    dealt = points.join(blocks, "run_id").withColumn("block", F.pmod(F.xxhash64("point"), F.col("blocks")).cast("int"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "run_id", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "point", "cluster", "features")

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        sides = [pdf[pdf["block"] == block] for block in pdf[["one", "two"]].iloc[0]]
        same = pdf["one"].iloc[0] == pdf["two"].iloc[0]
        parts = []
        for mine, others in [sides] if same else [sides, sides[::-1]]:
            if mine.empty or others.empty:
                continue
            a, b = np.vstack(mine["features"].to_numpy()), np.vstack(others["features"].to_numpy())
            squares = np.zeros((len(a), len(b)))
            for feature in range(a.shape[1]):
                squares += (a[:, feature, None] - b[None, :, feature]) ** 2
            clusters, at = np.unique(others["cluster"].to_numpy(), return_inverse=True)
            sums = np.sqrt(squares) @ np.eye(len(clusters))[at]
            parts.append(pd.DataFrame({"point": np.repeat(mine["point"].to_numpy(), len(clusters)), "cluster": np.tile(clusters, len(a)),
                                       "total": sums.ravel(), "n": np.tile(np.bincount(at), len(a))}))
        return pd.concat(parts) if parts else pd.DataFrame({"point": [], "cluster": [], "total": [], "n": []})

    sums = paired.groupBy("run_id", "one", "two").applyInPandas(compare, "point long, cluster int, total double, n long")
    return sums.groupBy("point", "cluster").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def run_silhouette(assignments: DataFrame, kernels: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """``method``, ``n``, ``clusters`` and mean ``silhouette`` of each logged run, null with fewer than two clusters.

    Rows without a cluster or without seven finite measurements are ignored; repeated rows are points of their own.
    """
    finite = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in KERNEL_FEATURES]
    measured = kernels.select("sample_id", F.when(F.array_min(F.array(*finite)), F.array(*KERNEL_FEATURES)).alias("features"))
    points = cut_lineage(assignments.where("cluster is not null").join(measured.where("features is not null"), "sample_id").select(
        "run_id", "cluster", "features")).withColumn("point", F.monotonically_increasing_id())
    placed = distance_sums(points, block_points).join(points.select("run_id", "point", F.col("cluster").alias("own")), "point")
    values = placed.groupBy("run_id", "point", "own").agg(
        F.max(F.when((F.col("cluster") == F.col("own")) & (F.col("n") > 1), F.col("total") / (F.col("n") - 1))).alias("a"),
        F.min(F.when(F.col("cluster") != F.col("own"), F.col("total") / F.col("n"))).alias("b"))
    value = F.when(F.col("a").isNull() | (F.greatest("a", "b") == 0), 0.0).otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b"))
    scored = values.groupBy("run_id").agg(F.count("*").alias("n"), F.count_distinct("own").cast("int").alias("clusters"), F.avg(value).alias("silhouette"))
    runs = assignments.groupBy("run_id").agg(F.min(F.regexp_replace("method", r"^\s+|\s+$", "")).alias("method"))
    return runs.join(scored, "run_id", "left").select(
        "run_id", "method", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("clusters", F.lit(0)).alias("clusters"),
        F.when(F.col("clusters") > 1, F.col("silhouette")).alias("silhouette"))


def run_run_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    return run_silhouette(read_table(spark, folder, "cluster_assignments", ["run_id", "method", "sample_id", "cluster"]),
                          read_table(spark, folder, "kernel_samples", ["sample_id", *KERNEL_FEATURES]))


# ---------------------------------------------------------------- sign test

def sign_test(gained: int, lost: int) -> float:
    """Twice the chance of at most ``min(gained, lost)`` heads in ``gained + lost`` fair tosses, at most 1.

    The most likely count is taken in logarithms and the others as multiples of it, from the largest down
    until they add nothing, so a billion tosses take neither long nor out of the number range.
    """
    tosses, heads = gained + lost, min(gained, lost)
    if gained == lost:
        return 1.0
    total, last, at = 1.0, 1.0, heads
    while at > 0 and last > 1e-18 * total:
        counts = np.arange(at, max(at - 10_000, 0), -1, dtype=np.float64)
        terms = last * np.cumprod(counts / (tosses - counts + 1))
        total, last, at = total + terms.sum(), terms[-1], at - len(counts)
    first = lgamma(tosses + 1) - lgamma(heads + 1) - lgamma(tosses - heads + 1) - tosses * log(2)
    return float(min(1.0, np.exp(first + log(2 * total))))


def _sign_tests(gained: Column, lost: Column) -> Column:
    @F.pandas_udf("double")
    def test(gained: pd.Series, lost: pd.Series) -> pd.Series:
        return pd.Series([sign_test(int(g), int(n)) for g, n in zip(gained, lost)], dtype="float64")

    return test(gained, lost)


def delta_significance(latest: DataFrame, jobs: DataFrame) -> DataFrame:
    """Accuracy changes of each job and classifier against the baseline job, on images that both scored.

    ``gained`` and ``lost`` count the images that only one of the two got right; ``p_value`` is the exact
    two-sided sign test on them. Without a baseline job there are no rows.
    """
    base = jobs.transform(baseline_job).first()[0]
    right = latest.select("job_id", "classifier", "image_id", correct_flag().alias("right"))
    before = right.where(F.col("job_id") == F.lit(base).cast("long")).select("classifier", "image_id", F.col("right").alias("before"))
    pairs = right.where(F.col("job_id") != F.lit(base).cast("long")).join(before, ["classifier", "image_id"])
    counts = pairs.groupBy("job_id", "classifier").agg(
        F.count("*").alias("n"), F.count_if(F.col("right") > F.col("before")).alias("gained"), F.count_if(F.col("right") < F.col("before")).alias("lost"))
    return counts.withColumns({"delta": (F.col("gained") - F.col("lost")) / F.col("n"), "p_value": _sign_tests(F.col("gained"), F.col("lost"))})


def run_delta_significance(spark: SparkSession, folder: str) -> DataFrame:
    return delta_significance(load_latest_predictions(spark, folder), read_table(spark, folder, "experiment_jobs", ["job_id", "reducer"]))
