"""Row validation and normalisation shared by all jobs.

These are column expressions, so they run inside whole-stage code generation and are
pushed towards the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

IMAGE_SIZE = 256
IMAGE_WIDTH = 16

# Kernel measurements, in the order they form a feature vector.
KERNEL_FEATURES = (
    "area",
    "perimeter",
    "compactness",
    "kernel_length",
    "kernel_width",
    "asymmetric_coefficient",
    "kernel_groove_length",
)

# The eight agglomerative linkage rules, in report order.
LINKAGE_METHODS = ("ward.D", "ward.D2", "single", "complete", "average", "mcquitty",
                   "median", "centroid")


def finite_vector(col: Column | str, size: int = IMAGE_SIZE) -> Column:
    """True when the array is non-null, has ``size`` entries and every entry is finite."""
    c = F.col(col) if isinstance(col, str) else col
    return (c.isNotNull() & (F.size(c) == size)
            & F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x)
                       & (x < F.lit(float("inf"))) & (x > F.lit(float("-inf")))))


def clean_images(images: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """Images usable for fitting: a label and exactly ``size`` finite pixel values.

    Returns ``image_id, label, position, pixels`` (plus ``writer_id`` when present).
    Repeated content is kept: each row is an observation.
    """
    cols = ["image_id", "label", "position", "pixels"]
    if "writer_id" in images.columns:
        cols.append("writer_id")
    return images.select(*cols).where(F.col("label").isNotNull() & finite_vector("pixels", size))


def normalise_text(col: Column | str) -> Column:
    """Trim surrounding white space (tabs included) and lower-case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def clean_kernels(kernels: DataFrame) -> DataFrame:
    """Kernel samples with all seven measurements present.

    Returns ``sample_id, lot_id, label, features`` plus the seven measurement columns; the
    label is the variety trimmed and lower-cased (null stays null). Repeated rows stay.
    """
    present = F.lit(True)
    for name in KERNEL_FEATURES:
        present = present & F.col(name).isNotNull()
    return (kernels.where(present)
            .select("sample_id", "lot_id",
                    normalise_text("variety").alias("label"),
                    F.array(*[F.col(n).cast("double") for n in KERNEL_FEATURES]).alias("features"),
                    *[F.col(n).cast("double").alias(n) for n in KERNEL_FEATURES]))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """One row per (job_id, classifier, image_id): the latest scored row.

    The classifier name is trimmed and lower-cased first. Latest means greatest
    ``scored_at``, then greatest ``prediction_id``. This is a ``max_by`` over a struct,
    which Spark aggregates partially on the map side before the shuffle, so a heavily
    re-scored key never gathers its raw rows in one task.
    """
    norm = predictions.withColumn("classifier", normalise_text("classifier"))
    payload = F.struct("scored_at", "prediction_id", "actual", "predicted", "score")
    latest = (norm.groupBy("job_id", "classifier", "image_id")
              .agg(F.max(payload).alias("p")))
    return latest.select("job_id", "classifier", "image_id",
                         F.col("p.prediction_id").alias("prediction_id"),
                         F.col("p.actual").alias("actual"),
                         F.col("p.predicted").alias("predicted"),
                         F.col("p.score").alias("score"),
                         F.col("p.scored_at").alias("scored_at"))


def correct_flag(predicted: str = "predicted", actual: str = "actual") -> Column:
    """1 when the prediction equals the truth; a missing prediction counts as wrong."""
    return F.when(F.col(predicted).isNotNull() & (F.col(predicted) == F.col(actual)), 1).otherwise(0)


def rank_desc(order_cols: list[Column]) -> Window:
    return Window.orderBy(*order_cols)
