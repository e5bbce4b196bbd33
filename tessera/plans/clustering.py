"""Kernel clustering jobs: cut trees and k-means matched to varieties, scored per lot.

Each job composes the clustering operators with the one-to-one label matching of
``tessera.operators.metrics``: a (lot, method, cluster, label) contingency aggregate, then
the best mapping per (lot, method) computed from that small table alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import LINKAGE_METHODS
from tessera.operators.cluster import cut_trees, hclust, hclust_cut, kmeans_by_lot
from tessera.operators.metrics import match_from_contingency
from tessera.operators.prep import load_clean_kernels
from tessera.operators.views import bin_expr
from tessera.session import scratch_path, write_and_read


def matched_labels(assignment: DataFrame, kernels: DataFrame, keys: list[str]) -> DataFrame:
    """Assignment rows with ``mapped`` (their cluster's matched label) and true ``label``."""
    rows = assignment.join(kernels.select("sample_id", "label"), "sample_id")
    contingency = (rows.where(F.col("label").isNotNull())
                   .groupBy(*keys, "cluster", "label").agg(F.count(F.lit(1)).alias("n")))
    mapping = match_from_contingency(contingency, keys).select(*keys, "cluster", F.col("label").alias("mapped"))
    return rows.join(mapping, [*keys, "cluster"], "left")


def matched_accuracy(matched: DataFrame, keys: list[str], base: DataFrame) -> DataFrame:
    """``n`` (rows with a label) and accuracy per key; ``base`` lists every key to report."""
    scored = (matched.where(F.col("label").isNotNull())
              .groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.when(F.col("mapped") == F.col("label"), 1).otherwise(0)).alias("hits")))
    return (base.join(scored, keys, "left")
            .select(*keys, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.when(F.col("n") > 0, F.col("hits") / F.col("n")).alias("accuracy")))


def confusion_counts(matched: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of mapped against true label per key (rows with a label)."""
    return (matched.where(F.col("label").isNotNull())
            .groupBy(*keys, "mapped", "label").agg(F.count(F.lit(1)).alias("n")))


def compare_linkages(kernels: DataFrame, k: int = 3, methods: tuple[str, ...] = LINKAGE_METHODS) -> DataFrame:
    # Stored, as several steps read the cuts and would each make the trees again.
    cuts = write_and_read(hclust_cut(kernels, k, methods), scratch_path(kernels.sparkSession, "linkage-cuts"))
    matched = matched_labels(cuts, kernels, ["lot_id", "method"])
    base = cuts.select("lot_id", "method").distinct()
    return matched_accuracy(matched, ["lot_id", "method"], base)


def run_compare_linkages(spark: SparkSession, folder: str) -> DataFrame:
    return compare_linkages(load_clean_kernels(spark, folder))


def kmeans_report(kernels: DataFrame, out_dir: str | None = None, k: int = 3, seed: int = 1990) -> DataFrame:
    """Per lot: n and matched accuracy of k-means; confusion counts go to ``out_dir``."""
    assignment = kmeans_by_lot(kernels, k, seed=seed)
    matched = matched_labels(assignment, kernels, ["lot_id"])
    if out_dir:
        confusion_counts(matched, ["lot_id"]).write.mode("overwrite").parquet(os.path.join(out_dir, "confusion"))
    return matched_accuracy(matched, ["lot_id"], assignment.select("lot_id").distinct())


def run_kmeans_report(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_report(load_clean_kernels(spark, folder), scratch_path(spark, "kmeans-report"))


def kernel_clustering_study(kernels: DataFrame, out_dir: str, k: int = 3, seed: int = 1990) -> DataFrame:
    """k-means and all eight linkages per lot, matched and scored; trees, assignments,
    confusion counts and the accuracy table are written under ``out_dir``."""
    trees = write_and_read(hclust(kernels, LINKAGE_METHODS), os.path.join(out_dir, "trees"))
    cuts = cut_trees(kernels, trees, k, LINKAGE_METHODS)
    km = kmeans_by_lot(kernels, k, seed=seed).withColumn("method", F.lit("kmeans"))
    assignment = cuts.unionByName(km.select("lot_id", "method", "sample_id", "cluster"))
    assignment.write.mode("overwrite").parquet(os.path.join(out_dir, "assignments"))
    stored = assignment.sparkSession.read.parquet(os.path.join(out_dir, "assignments"))
    matched = matched_labels(stored, kernels, ["lot_id", "method"])
    confusion_counts(matched, ["lot_id", "method"]).write.mode("overwrite").parquet(
        os.path.join(out_dir, "confusion"))
    result = matched_accuracy(matched, ["lot_id", "method"], stored.select("lot_id", "method").distinct())
    result.write.mode("overwrite").parquet(os.path.join(out_dir, "accuracy"))
    return assignment.sparkSession.read.parquet(os.path.join(out_dir, "accuracy"))


def run_kernel_clustering_study(spark: SparkSession, folder: str) -> DataFrame:
    return kernel_clustering_study(load_clean_kernels(spark, folder), scratch_path(spark, "kernel-clustering"))


def cluster_vs_label(kernels: DataFrame, fx: str = "area", fy: str = "asymmetric_coefficient",
                     bins: int = 20, k: int = 3) -> DataFrame:
    """Two features binned per lot, coloured once by matched average-linkage cluster and
    once by true label."""
    cuts = hclust_cut(kernels, k, ("average",))
    matched = matched_labels(cuts, kernels, ["lot_id", "method"])
    ranges = kernels.groupBy("lot_id").agg(F.min(fx).alias("lx"), F.max(fx).alias("hx"),
                                           F.min(fy).alias("ly"), F.max(fy).alias("hy"))
    rows = (matched.join(kernels.select("sample_id", fx, fy), "sample_id").join(ranges, "lot_id")
            .withColumn("bin_x", bin_expr(F.col(fx), F.col("lx"), F.col("hx"), bins))
            .withColumn("bin_y", bin_expr(F.col(fy), F.col("ly"), F.col("hy"), bins)))
    coloured = rows.select("lot_id", "bin_x", "bin_y", F.explode(F.array(
        F.struct(F.lit("cluster").alias("colouring"),
                 F.coalesce(F.col("mapped"), F.col("cluster").cast("string")).alias("colour")),
        F.struct(F.lit("label").alias("colouring"), F.col("label").alias("colour")))).alias("c"))
    return (coloured.select("lot_id", "c.colouring", "c.colour", "bin_x", "bin_y")
            .groupBy("lot_id", "colouring", "colour", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("n")))


def run_cluster_vs_label(spark: SparkSession, folder: str) -> DataFrame:
    return cluster_vs_label(load_clean_kernels(spark, folder))
