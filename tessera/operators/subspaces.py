"""What the principal components of each label say about its images.

Everything follows from one table: the per-label ``X'X`` and column sums of a single scan. Scaling
pixels, centring rows or adding up squared errors are then small matrix products, so neither another
scan nor rebuilt images are needed for them. Only results that have a row per image read the images
again, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cleaning import IMAGE_SIZE, finite_vector
from tessera.functions.linalg import (BROADCAST_BUDGET_BYTES, apply_model_by_group, collect_matrices, eigen_by_group,
                                      eigen_from_gram, gram_by_group, model_size_chunks, sum_vectors, vectors_to_numpy)
from tessera.operators import ica, pca
from tessera.operators.prep import load_clean_images
from tessera.session import cut_lineage, spread_groups
from tessera.sources.tables import read_table

#: Below this share of a pixel's sum of squares, its variation is rounding, and the pixel counts as constant.
CONSTANT = 1e-12


def _gram_parts(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """``X'X``, column sums and number of rows of one group of a ``gram_by_group`` table."""
    pdf = pdf.sort_values("i")
    rows = np.vstack(pdf["row"].to_numpy())
    return rows[1:], rows[0], int(pdf["n"].max())


def scaled_rebuild_matrix(gram: np.ndarray, sums: np.ndarray, n: int, components: list[int]) -> np.ndarray:
    """The matrix M (d + 1 rows) with which ``x @ M[:d] + M[d]`` rebuilds an image from scaled components.

    Pixels are centred and divided by their sample deviation (1 for constant ones), projected on the chosen
    eigenvectors of ``Z'Z``, and scaled back; ``(d - max(components)) / d`` of the mean is added.
    """
    d, centre = len(sums), sums / n
    scatter = gram - np.outer(sums, sums) / n
    varies = np.diag(scatter) > CONSTANT * np.diag(gram)
    deviation = np.where(varies, np.sqrt(np.where(varies, np.diag(scatter), 1.0) / max(n - 1, 1)), 1.0)
    scatter = np.where(np.outer(varies, varies), scatter, 0.0)
    _, loadings = eigen_from_gram(scatter / np.outer(deviation, deviation), n)
    chosen = loadings[:, [c - 1 for c in components if c <= loadings.shape[1]]]
    back = (chosen / deviation[:, None]) @ (chosen * deviation[:, None]).T
    return np.vstack([back, (d - max(components)) / d * centre - centre @ back])


def pca_reconstruct_scaled(clean: DataFrame, components: list[int] | None = None, d: int = IMAGE_SIZE) -> DataFrame:
    """Rebuild each image from its label's components of centred and scaled pixels, then rescale by label."""
    chosen = list(components) if components is not None else list(range(1, 31))
    schema = T.StructType([clean.schema["label"], T.StructField("i", T.IntegerType()), T.StructField("row", T.ArrayType(T.DoubleType()))])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = scaled_rebuild_matrix(*_gram_parts(pdf), chosen)
        return pd.DataFrame({"label": pdf["label"].iloc[0], "i": np.arange(len(matrix)), "row": list(matrix)})

    model = cut_lineage(spread_groups(gram_by_group(clean, "pixels", d, "label"), "label").groupBy("label").applyInPandas(fit, schema))
    rebuilt = apply_model_by_group(clean, model, "label", "i", "row", "pixels", d, lambda _, x, m: x @ m[:d] + m[d], "pixels", ["image_id", "label"])
    return pca.rescale_by_group_peak(cut_lineage(rebuilt), ["label"]).select("image_id", "label", "pixels")


def run_pca_reconstruct_scaled(spark: SparkSession, folder: str) -> DataFrame:
    return pca_reconstruct_scaled(load_clean_images(spark, folder))


# ---------------------------------------------------------------- errors by number of components

ERROR_SCHEMA = "reducer string, n_comp int, label int, n long, error double"


def reconstruction_error(clean: DataFrame, pca_counts: tuple[int, ...] = pca.SWEEP_COMPONENTS,
                         ica_counts: tuple[int, ...] = ica.SWEEP_COMPONENTS, d: int = IMAGE_SIZE) -> DataFrame:
    """Mean squared error per pixel of images rebuilt from their first components, by label and number.

    ``pca`` uses each label's own components. ``ica`` uses those of all images together, less each image's
    mean; independent components span the same space as the principal ones they are rotated from. What k
    components leave of a label's squared length is its trace less what lies along them, so the errors
    come from the label's ``X'X`` alone. Errors are rounded to nine decimals.
    """
    gram = cut_lineage(gram_by_group(clean, "pixels", d, "label"))
    pooled = sum_vectors(gram, ["i"], "row", d).toPandas()
    if pooled.empty:
        return clean.sparkSession.createDataFrame([], ERROR_SCHEMA)
    less_mean = np.eye(d) - 1.0 / d
    total, _, every = _gram_parts(pooled)
    _, shared = eigen_from_gram(less_mean @ total @ less_mean, every)

    def errors(pdf: pd.DataFrame) -> pd.DataFrame:
        own, _, n = _gram_parts(pdf)
        centred = less_mean @ own @ less_mean
        along = {"pca": (own, eigen_from_gram(own, n)[0], pca_counts), "ica": (centred, np.einsum("ij,ik,kj->j", shared, centred, shared, optimize=True), ica_counts)}
        rows = [(reducer, k, int(pdf["label"].iloc[0]), n, round(max(float(np.trace(matrix) - kept[:k].sum()), 0.0) / (n * d), 9))
                for reducer, (matrix, kept, counts) in along.items() for k in counts]
        return pd.DataFrame(rows, columns=["reducer", "n_comp", "label", "n", "error"])

    return spread_groups(gram, "label").groupBy("label").applyInPandas(errors, ERROR_SCHEMA)


def run_reconstruction_error(spark: SparkSession, folder: str) -> DataFrame:
    return reconstruction_error(load_clean_images(spark, folder))


# ---------------------------------------------------------------- doubtful labels

def label_subspaces(labelled: DataFrame, share: float = 0.95, d: int = IMAGE_SIZE) -> DataFrame:
    """``label``, ``component`` and ``loading``: the fewest leading components that hold ``share`` of a label's squared length.

    A label whose images are all zero has one loading of zeros.
    """
    before = Window.partitionBy("label").orderBy("component").rowsBetween(Window.unboundedPreceding, -1)
    length = F.greatest("eigenvalue", F.lit(0.0))
    model = eigen_by_group(gram_by_group(labelled, "pixels", d, "label"), d).withColumns({
        "_before": F.coalesce(F.sum(length).over(before), F.lit(0.0)), "_total": F.sum(length).over(Window.partitionBy("label"))})
    return cut_lineage(model.where((F.col("component") == 1) | (F.col("_before") < share * F.col("_total"))).select(
        "label", "component", F.when(F.col("_total") > 0, F.col("loading")).otherwise(F.array_repeat(F.lit(0.0), d)).alias("loading")))


def _closer_labels(bases: dict[int, np.ndarray], d: int):
    """Update each image's nearest label so far, and the error of its own, with the labels in ``bases``."""
    labels = sorted(bases)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = vectors_to_numpy(batch["pixels"], d)
            own_label = batch["label"].to_numpy(zero_copy_only=False)
            nearest, least, own = (np.array(batch[c].to_numpy(zero_copy_only=False), dtype=np.float64) for c in ("nearest", "least", "own"))
            for label in labels:
                basis = bases[label]
                left = x - (x @ basis.T) @ basis
                error = np.round((left * left).sum(axis=1), 6)
                own = np.where(own_label == label, error, own)
                closer = ~(least <= error)
                nearest, least = np.where(closer, label, nearest), np.where(closer, error, least)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("image_id", "label", "pixels")),
                                              *(pa.array(v, pa.float64(), from_pandas=True) for v in (nearest, least, own))],
                                             ["image_id", "label", "pixels", "nearest", "least", "own"])

    return compare


def label_audit(images: DataFrame, share: float = 0.95, d: int = IMAGE_SIZE, budget_bytes: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Images without a label, or nearer to another label's components than to those of their own.

    ``images`` may lack labels; such images shape no label's components. Returns ``suggested``, the label
    with the least squared distance (ties: the image's own, then the smallest), and both distances. The
    images are read once more; where the components of all labels exceed ``budget_bytes``, they pass
    through several groups of labels in turn.
    """
    model = label_subspaces(images.where(F.col("label").isNotNull()), share, d)
    nothing = F.lit(None).cast("double")
    judged = images.select("image_id", "label", "pixels", nothing.alias("nearest"), nothing.alias("least"), nothing.alias("own"))
    for labels in model_size_chunks(model, "label", "loading", budget_bytes):
        bases = collect_matrices(model.where(F.col("label").isin(labels)), "label", "component", "loading", budget_bytes)
        judged = judged.mapInArrow(_closer_labels(bases, d), judged.schema)
    suggested = F.when(F.col("own") <= F.col("least"), F.col("label")).otherwise(F.col("nearest").cast("int"))
    return judged.withColumn("suggested", suggested).where("label is null or label != suggested").select(
        "image_id", "label", "suggested", F.col("own").alias("label_error"), F.col("least").alias("suggested_error"))


def run_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    images = read_table(spark, folder, "image_vectors", ["image_id", "label", "pixels"])
    return label_audit(images.where(finite_vector("pixels")))
