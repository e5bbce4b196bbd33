"""Classification experiments: split, reduce, shuffle, fit the four classifiers, score.

A split holds at most (num_train + num_test) rows per label whatever the table size (the
per-label head is limited before the shuffle), and it is materialised once and shared by
every reducer and classifier that uses it. Decompositions are shared as well: one PCA fit
at the largest requested size serves every smaller size (its scores are prefixes), and one
ICA whitening basis at the largest size serves every FastICA run.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cleaning import IMAGE_SIZE, normalise_text
from tessera.operators import ica as ica_ops
from tessera.operators.classify import naive_bayes, random_forest, svm_rbf
from tessera.operators.neighbors import knn_classify
from tessera.operators.pca import fit_by_group, project_by_group
from tessera.operators.prep import load_clean_images, seeded_shuffle, stratified_split
from tessera.session import cut_lineage, scratch_path
from tessera.sources.tables import read_table

CLASSIFIERS = ("random_forest", "knn", "naive_bayes", "svm")
GRID_SIZES = (10, 25, 50, 100)

RESULT_SCHEMA = T.StructType([
    T.StructField("classifier", T.StringType()), T.StructField("n_test", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
])


def _classifier(name: str) -> Callable[[DataFrame, DataFrame, str, int], DataFrame]:
    if name == "random_forest":
        return lambda tr, te, col, d: random_forest(tr, te, col)
    if name == "knn":
        return lambda tr, te, col, d: knn_classify(te, tr, 7, col, d).select("image_id", "actual", "predicted")
    if name == "naive_bayes":
        return lambda tr, te, col, d: naive_bayes(tr, te, col, d)
    if name == "svm":
        return lambda tr, te, col, d: svm_rbf(tr, te, col, d)
    raise ValueError(f"unknown classifier {name!r}")


def prepared_split(clean: DataFrame, num_train: int, num_test: int, seed: int) -> DataFrame:
    """Per-label split with a seeded shuffle rank, materialised (bounded rows)."""
    split = seeded_shuffle(stratified_split(clean, num_train, num_test), seed)
    return cut_lineage(split.select("image_id", "label", "pixels", "split", "shuffle_rank"))


def compare_on(features: DataFrame, vec_col: str, d: int,
               classifiers: tuple[str, ...] = CLASSIFIERS) -> DataFrame:
    """Fit each classifier on the training rows (in shuffled order) and score the test rows."""
    base = features.select(F.col("image_id").alias("_id"), F.col("label").alias("_label"),
                           "split", "shuffle_rank", vec_col)
    # A sort of all rows would leave a small split in one partition, and every classifier in one task.
    spread = base.repartition(base.sparkSession.sparkContext.defaultParallelism, "_id").sortWithinPartitions("shuffle_rank")
    train, test = (spread.where(F.col("split") == part) for part in ("train", "test"))
    spark = features.sparkSession
    n_test = test.count()
    rows = []
    for name in classifiers:
        if n_test == 0:
            rows.append((name, 0, None))
            continue
        preds = _classifier(name)(train, test, vec_col, d)
        r = preds.agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.when(F.col("predicted") == F.col("actual"), 1).otherwise(0)).alias("hits")).first()
        rows.append((name, int(r["n"]), (r["hits"] or 0) / r["n"] if r["n"] else None))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def pca_features(split: DataFrame, k: int, model: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scores on the first k uncentred loadings fitted on the training rows only."""
    fitted = model if model is not None else fit_by_group(split.where(F.col("split") == "train"), None)
    scored = project_by_group(split, fitted, ["image_id", "label", "split", "shuffle_rank"], k=k,
                              group_col=None, out_col="features")
    return scored, fitted


def ica_features(split: DataFrame, k: int, seed: int, basis: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Mixing coefficients from sources fitted on training and test rows together."""
    whitened = basis if basis is not None else ica_ops.ica_whiten(split, k)
    sources = ica_ops.ica_fit(whitened.where(F.col("component") <= k), seed)
    coeffs = ica_ops.ica_transform(split, sources, ["image_id", "label", "split", "shuffle_rank"],
                                   out_col="features")
    return coeffs, whitened


def _tag(result: DataFrame, reducer: str, n_comp: int | None) -> DataFrame:
    return result.select(F.lit(reducer).alias("reducer"), F.lit(n_comp).cast("int").alias("n_comp"),
                         "classifier", "n_test", "accuracy")


def experiment_raw(clean: DataFrame, num_train: int = 300, num_test: int = 100, seed: int = 1990) -> DataFrame:
    split = prepared_split(clean, num_train, num_test, seed)
    return _tag(compare_on(split, "pixels", IMAGE_SIZE), "none", None)


def experiment_pca(clean: DataFrame, k: int = 50, num_train: int = 300, num_test: int = 100,
                   seed: int = 1990) -> DataFrame:
    split = prepared_split(clean, num_train, num_test, seed)
    feats, _ = pca_features(split, k)
    return _tag(compare_on(cut_lineage(feats), "features", k), "pca", k)


def experiment_ica(clean: DataFrame, k: int = 50, num_train: int = 0, num_test: int = 0,
                   seed: int = 1990) -> DataFrame:
    split = prepared_split(clean, num_train or ica_ops.PRESET_TRAIN, num_test or ica_ops.PRESET_TEST, seed)
    feats, _ = ica_features(split, k, seed)
    return _tag(compare_on(cut_lineage(feats), "features", k), "ica", k)


def run_compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    split = prepared_split(load_clean_images(spark, folder), 300, 100, 1990)
    return compare_on(split, "pixels", IMAGE_SIZE)


def run_experiment_raw(spark: SparkSession, folder: str) -> DataFrame:
    return experiment_raw(load_clean_images(spark, folder))


def run_experiment_pca(spark: SparkSession, folder: str) -> DataFrame:
    return experiment_pca(load_clean_images(spark, folder))


def run_experiment_ica(spark: SparkSession, folder: str) -> DataFrame:
    return experiment_ica(load_clean_images(spark, folder))


def with_delta_and_rank(results: DataFrame) -> DataFrame:
    """Delta against the same classifier's raw-feature accuracy; rank 1 = best, ties share."""
    base = results.where(F.col("reducer") == "none").select("classifier", F.col("accuracy").alias("_base"))
    w = Window.orderBy(F.desc("accuracy"))
    return (results.join(base, "classifier", "left")
            .withColumn("delta", F.col("accuracy") - F.col("_base"))
            .withColumn("rank", F.rank().over(w).cast("int"))
            .select("reducer", "n_comp", "classifier", "accuracy", "delta", "rank"))


def experiment_grid(clean: DataFrame, sizes: tuple[int, ...] = GRID_SIZES, num_train: int = 300,
                    num_test: int = 100, seed: int = 1990) -> DataFrame:
    """Raw baseline plus PCA and ICA at every size: 4 x (1 + 2 x len(sizes)) results."""
    split = prepared_split(clean, num_train, num_test, seed)
    parts = [_tag(compare_on(split, "pixels", IMAGE_SIZE), "none", None)]
    top = max(sizes)
    model = fit_by_group(split.where(F.col("split") == "train"), None)
    basis = ica_ops.ica_whiten(split, top)
    for k in sizes:
        feats, _ = pca_features(split, k, model)
        parts.append(_tag(compare_on(cut_lineage(feats), "features", k), "pca", k))
    for k in sizes:
        feats, _ = ica_features(split, k, seed, basis)
        parts.append(_tag(compare_on(cut_lineage(feats), "features", k), "ica", k))
    results = parts[0]
    for extra in parts[1:]:
        results = results.unionByName(extra)
    return with_delta_and_rank(results)


def run_experiment_grid(spark: SparkSession, folder: str) -> DataFrame:
    return experiment_grid(load_clean_images(spark, folder))


# ---------------------------------------------------------------- experiment list

def validate_jobs(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the experiment list into valid jobs and rejected ``(job_id, reason)`` rows."""
    reducer = normalise_text("reducer")
    n = F.col("n_comp")
    reason = (F.when(~reducer.isin("none", "pca", "ica") | reducer.isNull(), F.lit("unknown reducer"))
              .when((reducer == "none") & n.isNotNull(), F.lit("n_comp given for raw features"))
              .when((reducer != "none") & n.isNull(), F.lit("missing n_comp"))
              .when((reducer != "none") & ((n < 1) | (n > IMAGE_SIZE)), F.lit("n_comp out of range"))
              .when(F.col("num_train").isNull() | F.col("num_test").isNull()
                    | (F.least("num_train", "num_test") < F.when(reducer == "ica", 0).otherwise(1)), F.lit("bad split size")))
    marked = jobs.withColumn("reducer", reducer).withColumn("reason", reason)
    return (marked.where(F.col("reason").isNull()).drop("reason"),
            marked.where(F.col("reason").isNotNull()).select("job_id", "reason"))


def split_sizes(job: Row) -> tuple[int, int, int]:
    """Training rows, test rows and seed of a job; zero sizes of an ICA job stand for its preset."""
    train, test = int(job["num_train"]), int(job["num_test"])
    if job["reducer"] == "ica":
        train, test = train or ica_ops.PRESET_TRAIN, test or ica_ops.PRESET_TEST
    return train, test, int(job["seed"])


def classification_study(spark: SparkSession, clean: DataFrame, jobs: DataFrame, out_dir: str) -> DataFrame:
    """Run every valid job; write rejected jobs and the result table under ``out_dir``.

    The job list is a small configuration table; each job is one Spark job. Splits and
    decompositions are shared between jobs with the same split settings.
    """
    valid, rejected = validate_jobs(jobs)
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_jobs"))
    job_rows = valid.orderBy("job_id").collect()
    splits: dict[tuple, DataFrame] = {}
    models: dict[tuple, DataFrame] = {}
    bases: dict[tuple, DataFrame] = {}
    parts = []
    for job in job_rows:
        key = split_sizes(job)
        if key not in splits:
            splits[key] = prepared_split(clean, *key)
        split = splits[key]
        reducer, k = job["reducer"], job["n_comp"]
        if reducer == "none":
            res = compare_on(split, "pixels", IMAGE_SIZE)
        elif reducer == "pca":
            if key not in models:
                models[key] = fit_by_group(split.where(F.col("split") == "train"), None)
            feats, _ = pca_features(split, int(k), models[key])
            res = compare_on(cut_lineage(feats), "features", int(k))
        else:
            if key not in bases:
                top = max(int(r["n_comp"]) for r in job_rows
                          if r["reducer"] == "ica" and split_sizes(r) == key)
                bases[key] = ica_ops.ica_whiten(split, top)
            feats, _ = ica_features(split, int(k), key[2], bases[key])
            res = compare_on(cut_lineage(feats), "features", int(k))
        parts.append(res.select(F.lit(int(job["job_id"])).cast("long").alias("job_id"),
                                F.lit(reducer).alias("reducer"), F.lit(k).cast("int").alias("n_comp"),
                                "classifier", "accuracy"))
    schema = T.StructType([T.StructField("job_id", T.LongType()), T.StructField("reducer", T.StringType()),
                           T.StructField("n_comp", T.IntegerType()), T.StructField("classifier", T.StringType()),
                           T.StructField("accuracy", T.DoubleType())])
    results = spark.createDataFrame([], schema)
    for p in parts:
        results = results.unionByName(p)
    results = cut_lineage(results)
    base_job = results.where(F.col("reducer") == "none").agg(F.min("job_id").alias("_bj"))
    base = (results.join(base_job, results["job_id"] == base_job["_bj"])
            .select("classifier", F.col("accuracy").alias("_base")))
    table = (results.join(base, "classifier", "left")
             .select("job_id", "reducer", "n_comp", "classifier", "accuracy",
                     (F.col("accuracy") - F.col("_base")).alias("delta")))
    table.write.mode("overwrite").parquet(os.path.join(out_dir, "results"))
    return spark.read.parquet(os.path.join(out_dir, "results"))


def run_classification_study(spark: SparkSession, folder: str) -> DataFrame:
    jobs = read_table(spark, folder, "experiment_jobs",
                      ["job_id", "reducer", "n_comp", "num_train", "num_test", "seed"])
    return classification_study(spark, load_clean_images(spark, folder), jobs,
                                scratch_path(spark, "classification-study"))
