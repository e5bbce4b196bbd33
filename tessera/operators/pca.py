"""Uncentred principal components of labelled vectors, fitted per label or pooled.

A fit is one scan: per-task partial ``X'X`` folded map-side, summed over (label, row) keys,
and decomposed per label in its own task (see ``tessera.functions.linalg``). The model
table ``(label, component, eigenvalue, sdev, loading, n)`` has at most d rows per label.
Projections and rebuilds broadcast that bounded model and run map-only over the rows.

The fit does not centre the data, so "variance" here is the uncentred second moment
``eigenvalue / (n - 1)``; ``pca_reconstruct_restored`` is the one centred variant.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import IMAGE_SIZE
from tessera.functions.linalg import SUM_ROW, apply_model_by_group, eigen_by_group, gram_by_group
from tessera.operators.prep import class_mean_vector, load_clean_images, stratified_split
from tessera.session import cut_lineage

SWEEP_COMPONENTS = (1, 2, 3, 5, 15, 30, 75, 150, 256)


def fit_by_group(rows: DataFrame, group_col: str | None = "label", vec_col: str = "pixels",
                 d: int = IMAGE_SIZE, centered: bool = False) -> DataFrame:
    """Model table per group; without a group column the group is a constant ``_group``.

    The fit is materialised once (at most d rows per group), so projecting, sizing and
    summarising the model never rescan the input rows.
    """
    gram = gram_by_group(rows, vec_col, d, group_col)
    return cut_lineage(eigen_by_group(gram, d, centered=centered))


def group_centres(rows: DataFrame, group_col: str = "label", vec_col: str = "pixels",
                  d: int = IMAGE_SIZE) -> DataFrame:
    """Column means per group: ``(group, component=0, centre)``, one row per group."""
    from tessera.operators.prep import position_stats, stats_vectors

    return (stats_vectors(position_stats(rows, [group_col], vec_col), [group_col])
            .select(group_col, F.col("mean").alias("centre"), F.lit(0).alias("component")))


def pca_fit_by_group(clean: DataFrame) -> DataFrame:
    return fit_by_group(clean).select("label", "component", "sdev", "loading")


def run_pca_fit_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return pca_fit_by_group(load_clean_images(spark, folder))


def pca_fit(train_rows: DataFrame) -> DataFrame:
    """One uncentred model over all training rows pooled: ``component, sdev, loading``."""
    return fit_by_group(train_rows, None).select("component", "sdev", "loading")


def run_pca_fit(spark: SparkSession, folder: str, num_train: int = 300, num_test: int = 100) -> DataFrame:
    split = stratified_split(load_clean_images(spark, folder), num_train, num_test)
    return pca_fit(split.where(F.col("split") == "train"))


def pca_spectrum(model: DataFrame, top: int = 10) -> DataFrame:
    """Variance (sdev squared) of the first ``top`` components of each label."""
    return model.where(F.col("component") <= top).select(
        "label", "component", (F.col("sdev") * F.col("sdev")).alias("variance"))


def run_pca_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    return pca_spectrum(fit_by_group(load_clean_images(spark, folder)))


def pca_loadings(model: DataFrame, top: int = 40) -> DataFrame:
    """Long table ``(label, component, pos, value)`` of the first ``top`` loadings."""
    return (model.where(F.col("component") <= top)
            .select("label", "component", F.posexplode("loading").alias("pos", "value"))
            .select("label", "component", F.col("pos").cast("int"), "value"))


def run_pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    return pca_loadings(fit_by_group(load_clean_images(spark, folder)))


def cumulative_variance(model: DataFrame, group_col: str = "label") -> DataFrame:
    """Running share of ``sdev^2`` by component; the model has at most d rows per label."""
    run = Window.partitionBy(group_col).orderBy("component").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(group_col)
    eig = F.greatest(F.col("eigenvalue"), F.lit(0.0))
    return model.select(group_col, "component",
                        (F.sum(eig).over(run) / F.sum(eig).over(total)).alias("share"))


def run_cumulative_variance(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_variance(fit_by_group(load_clean_images(spark, folder)))


def components_for_variance(model: DataFrame, threshold: float = 0.95, group_col: str = "label") -> DataFrame:
    """Fewest components whose cumulative share reaches ``threshold``, with that share."""
    shares = cumulative_variance(model, group_col)
    first = (shares.where(F.col("share") >= threshold)
             .groupBy(group_col)
             .agg(F.min_by(F.struct("component", "share"), "component").alias("best")))
    return first.select(group_col, F.col("best.component").alias("components"),
                        F.col("best.share").alias("share"))


def run_components_for_variance(spark: SparkSession, folder: str) -> DataFrame:
    return components_for_variance(fit_by_group(load_clean_images(spark, folder)))


# ---------------------------------------------------------------- projections

def _project(_key, x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return x @ basis.T


def project_by_group(rows: DataFrame, model: DataFrame, keep_cols: list[str], k: int | None = None,
                     group_col: str | None = "label", vec_col: str = "pixels",
                     out_col: str = "scores", d: int = IMAGE_SIZE) -> DataFrame:
    """Scores ``x . v_j`` for components 1..k (all when k is None) of each row's group."""
    m = model if k is None else model.where(F.col("component") <= k)
    return apply_model_by_group(rows, m, group_col, "component", "loading", vec_col, d,
                                _project, out_col, keep_cols)


def pca_transform_by_group(clean: DataFrame, model: DataFrame) -> DataFrame:
    return project_by_group(clean, model, ["image_id", "label"])


def run_pca_transform_by_group(spark: SparkSession, folder: str) -> DataFrame:
    clean = load_clean_images(spark, folder)
    return pca_transform_by_group(clean, fit_by_group(clean))


def pca_transform(split_rows: DataFrame, k: int = 50) -> DataFrame:
    """Project train and test rows on the first k loadings fitted on training rows only."""
    model = fit_by_group(split_rows.where(F.col("split") == "train"), None)
    return project_by_group(split_rows, model, ["image_id", "label", "split"], k=k, group_col=None)


def run_pca_transform(spark: SparkSession, folder: str, num_train: int = 300, num_test: int = 100,
                      k: int = 50) -> DataFrame:
    split = stratified_split(load_clean_images(spark, folder), num_train, num_test)
    return pca_transform(split, k)


# ---------------------------------------------------------------- reconstructions

def _rebuild(_key, x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return (x @ basis.T) @ basis


def rescale_by_group_peak(rows: DataFrame, group_cols: list[str], vec_col: str = "pixels") -> DataFrame:
    """Divide each vector by its group's largest absolute value (unchanged when that is 0).

    The peaks, one number a group, are broadcast, so the vectors stay where they are.
    """
    peak = rows.groupBy(*group_cols).agg(
        F.max(F.array_max(F.transform(vec_col, lambda v: F.abs(v)))).alias("_peak"))
    return (rows.join(F.broadcast(peak), group_cols)
            .withColumn(vec_col, F.when((F.col("_peak") == 0) | F.col("_peak").isNull(), F.col(vec_col))
                        .otherwise(F.transform(vec_col, lambda v: v / F.col("_peak"))))
            .drop("_peak"))


def pca_reconstruct(clean: DataFrame, model: DataFrame, components: list[int] | None = None) -> DataFrame:
    """Rebuild each row from the chosen components of its label, then rescale per label."""
    comps = list(components) if components is not None else list(range(1, 31))
    sub = model.where(F.col("component").isin(comps))
    rebuilt = apply_model_by_group(clean, sub, "label", "component", "loading", "pixels",
                                   IMAGE_SIZE, _rebuild, "pixels", ["image_id", "label"])
    return rescale_by_group_peak(rebuilt, ["label"]).select("image_id", "label", "pixels")


def run_pca_reconstruct(spark: SparkSession, folder: str) -> DataFrame:
    clean = load_clean_images(spark, folder)
    return pca_reconstruct(clean, fit_by_group(clean))


def pca_reconstruct_restored(clean: DataFrame, components: list[int] | None = None,
                             d: int = IMAGE_SIZE) -> DataFrame:
    """Rebuild from centred per-label components plus ``(d - max(R)) / d`` of the centre.

    The centred fit reuses the same one-scan ``X'X`` and column sums. The rebuilt values
    of each label are then divided by that label's largest magnitude.
    """
    comps = list(components) if components is not None else list(range(1, 31))
    top = max(comps)
    model = cut_lineage(eigen_by_group(gram_by_group(clean, "pixels", d, "label"), d, centered=True))
    sub = model.where(F.col("component").isin(comps)).select("label", "component", "loading")
    centres = group_centres(clean).select("label", "component", F.col("centre").alias("loading"))
    both = sub.unionByName(centres)
    weight = (d - top) / d

    def restore(_key, x: np.ndarray, mat: np.ndarray) -> np.ndarray:
        centre, basis = mat[0], mat[1:]
        xc = x - centre
        return (xc @ basis.T) @ basis + weight * centre

    rebuilt = apply_model_by_group(clean, both, "label", "component", "loading", "pixels",
                                   d, restore, "pixels", ["image_id", "label"])
    return rescale_by_group_peak(rebuilt, ["label"]).select("image_id", "label", "pixels")


def run_pca_reconstruct_restored(spark: SparkSession, folder: str) -> DataFrame:
    return pca_reconstruct_restored(load_clean_images(spark, folder))


def pca_reconstruction_sweep(clean: DataFrame, model: DataFrame,
                             ks: tuple[int, ...] = SWEEP_COMPONENTS, d: int = IMAGE_SIZE) -> DataFrame:
    """Originals (k = 0) and rebuilds from the first k components for each k in ``ks``.

    One pass emits every k for a row: the scores are computed once and truncated per k.
    Rebuilds are rescaled per (label, k); originals are left as they are.
    """
    top = max(ks)
    sub = model.where(F.col("component") <= top)
    klist = [int(k) for k in ks]

    def sweep(_key, x: np.ndarray, basis: np.ndarray) -> np.ndarray:
        scores = x @ basis.T
        parts = []
        for k in klist:
            kk = min(k, basis.shape[0])
            parts.append(scores[:, :kk] @ basis[:kk])
        return np.hstack(parts)

    wide = apply_model_by_group(clean, sub, "label", "component", "loading", "pixels", d,
                                sweep, "_all", ["image_id", "label", "pixels"])
    per_k = wide.select("image_id", "label", F.posexplode(F.array(*[
        F.slice("_all", i * d + 1, d) for i in range(len(klist))])).alias("_ki", "pixels"))
    k_values = F.array(*[F.lit(k) for k in klist])
    rebuilt = per_k.select("image_id", "label", F.element_at(k_values, F.col("_ki") + 1).alias("k"), "pixels")
    rebuilt = rescale_by_group_peak(rebuilt, ["label", "k"])
    originals = clean.select("image_id", "label", F.lit(0).alias("k"), "pixels")
    return originals.unionByName(rebuilt.select("image_id", "label", "k", "pixels"))


def run_pca_reconstruction_sweep(spark: SparkSession, folder: str) -> DataFrame:
    clean = load_clean_images(spark, folder)
    return pca_reconstruction_sweep(clean, fit_by_group(clean))


def pca_component_walk(clean: DataFrame, model: DataFrame, components: tuple[int, ...] = (1, 2),
                       steps: int = 7) -> DataFrame:
    """Label mean plus t times a unit loading, t = -steps..steps, for each chosen component."""
    means = class_mean_vector(clean).select("label", "mean")
    loads = model.where(F.col("component").isin(list(components))).select("label", "component", "loading")
    walk = (loads.join(means, "label")
            .withColumn("t", F.explode(F.sequence(F.lit(-steps), F.lit(steps))))
            .select("label", "component", F.col("t").cast("int"),
                    F.zip_with("mean", "loading", lambda m, v: m + F.col("t") * v).alias("pixels")))
    return walk


def run_pca_component_walk(spark: SparkSession, folder: str) -> DataFrame:
    clean = load_clean_images(spark, folder)
    return pca_component_walk(clean, fit_by_group(clean))


# ---------------------------------------------------------------- approximate spectrum

def _sketch_pass(rows: DataFrame, bases: dict, d: int, q: int) -> dict:
    """One scan computing ``X'X Q`` per label for the broadcast d x q matrices ``bases``.

    Each task folds its rows into a d x q partial per label; the partials are summed over
    (label, row) keys, so a pass shuffles d x q numbers per label and task instead of d x d.
    """
    import pyarrow as pa
    from pyspark.sql import types as T

    from tessera.functions.linalg import numpy_to_vectors, vectors_to_numpy

    shared = rows.sparkSession.sparkContext.broadcast(bases)
    schema = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("i", T.IntegerType()),
                           T.StructField("row", T.ArrayType(T.DoubleType())), T.StructField("n", T.LongType())])

    def partials(batches):
        qs = shared.value
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            labels = np.asarray(batch.column(0).to_pylist())
            x = vectors_to_numpy(batch.column(1), d)
            for lab in np.unique(labels):
                xs = x[labels == lab]
                slot = acc.setdefault(int(lab), [np.zeros((d, q)), 0])
                slot[0] += xs.T @ (xs @ qs[int(lab)])
                slot[1] += len(xs)
        for lab, (mat, count) in acc.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lab] * d, pa.int32()), pa.array(np.arange(d, dtype=np.int32)),
                 numpy_to_vectors(mat), pa.array([count] + [0] * (d - 1), pa.int64())],
                names=["label", "i", "row", "n"])

    from tessera.functions.linalg import sum_vectors

    src = rows.select("label", "pixels")
    tasks = 2 * rows.sparkSession.sparkContext.defaultParallelism
    summed = sum_vectors(src.coalesce(tasks).mapInArrow(partials, schema), ["label", "i"], "row", q)
    out: dict = {}
    for r in summed.toLocalIterator():
        slot = out.setdefault(r["label"], [np.zeros((d, q)), 0])
        slot[0][r["i"]] = r["row"]
        slot[1] += r["n"]
    return out


def pca_spectrum_approx(clean: DataFrame, top: int = 10, oversample: int = 30, power: int = 4,
                        seed: int = 1990, d: int = IMAGE_SIZE) -> DataFrame:
    """Leading per-label variances by randomized subspace iteration (power + 1 scans)."""
    from pyspark import StorageLevel

    q = min(d, top + oversample)
    # Every pass reads the same cleaned rows: keep them (memory, spilling to disk) for the loop.
    rows = clean.select("label", "pixels").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = [r["label"] for r in rows.select("label").distinct().collect()]
        rng = np.random.RandomState(seed)
        bases = {lab: np.linalg.qr(rng.standard_normal((d, q)))[0] for lab in sorted(labels)}
        products = {}
        for turn in range(power + 1):
            products = _sketch_pass(rows, bases, d, q)
            if turn < power:
                bases = {lab: np.linalg.qr(y)[0] for lab, (y, _n) in products.items()}
    finally:
        rows.unpersist()
    rows = []
    for lab, (y, n) in products.items():
        b = bases[lab].T @ y
        vals = np.sort(np.linalg.eigvalsh((b + b.T) / 2))[::-1][:min(top, n, d)]
        for j, v in enumerate(vals, start=1):
            rows.append((int(lab), j, float(max(v, 0.0)) / (n - 1) if n > 1 else None))
    return clean.sparkSession.createDataFrame(rows, "label int, component int, variance double")


def run_pca_spectrum_approx(spark: SparkSession, folder: str) -> DataFrame:
    return pca_spectrum_approx(load_clean_images(spark, folder))
