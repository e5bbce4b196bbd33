"""Plot data as tables: rasters, grey levels, contact sheets and binned scatter counts.

These replace drawing code: each returns the numbers a plot would show, computed over the
whole table with explode, arithmetic and grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.cleaning import IMAGE_WIDTH, KERNEL_FEATURES
from tessera.functions.ranking import blocked_row_number
from tessera.operators.prep import CLEAN_IMAGES_SQL, load_clean_images, load_clean_kernels
from tessera.sources.tables import read_table


def vector_to_raster(clean: DataFrame, width_col: str | None = "width", width: int = IMAGE_WIDTH) -> DataFrame:
    """``(image_id, x, y, value)``: x = p mod width, y = p div width, y = 0 the top row."""
    w = F.col(width_col) if width_col else F.lit(width)
    exploded = clean.select("image_id", w.alias("_w"), F.posexplode("pixels").alias("pos", "value"))
    return exploded.select("image_id", F.pmod("pos", "_w").cast("int").alias("x"),
                           F.floor(F.col("pos") / F.col("_w")).cast("int").alias("y"), "value")


def run_vector_to_raster(spark: SparkSession, folder: str) -> DataFrame:
    images = read_table(spark, folder, "image_vectors", ["image_id", "label", "position", "pixels", "width"])
    clean = images.join(load_clean_images(spark, folder).select("image_id"), "image_id", "left_semi")
    return vector_to_raster(clean)


VECTOR_TO_RASTER_SQL = "WITH " + CLEAN_IMAGES_SQL + """
SELECT image_id, ((generate_subscripts(pixels, 1) - 1) % width)::INTEGER AS x,
       ((generate_subscripts(pixels, 1) - 1) // width)::INTEGER AS y, unnest(pixels) AS value
FROM clean
"""


def gray_level_expr(v: Column, lo: Column, hi: Column) -> Column:
    """255 - min(255, floor(256 (v - lo) / (hi - lo))); a constant image is all 255 (white)."""
    return (F.when(hi == lo, F.lit(255))
            .otherwise(F.lit(255) - F.least(F.lit(255), F.floor(F.lit(256.0) * (v - lo) / (hi - lo)).cast("int")))
            .cast("int"))


def with_gray_levels(clean: DataFrame, out_col: str = "levels") -> DataFrame:
    lo, hi = F.array_min("pixels"), F.array_max("pixels")
    return clean.withColumn(out_col, F.transform("pixels", lambda v: gray_level_expr(v, lo, hi)))


def gray_levels(clean: DataFrame) -> DataFrame:
    """One row per (image, position). The range is taken per row before the explode, so the
    level is a plain code-generated expression on each exploded value."""
    exploded = clean.select("image_id", F.array_min("pixels").alias("_lo"), F.array_max("pixels").alias("_hi"),
                            F.posexplode("pixels").alias("pos", "v"))
    return exploded.select("image_id", F.col("pos").cast("int"),
                           gray_level_expr(F.col("v"), F.col("_lo"), F.col("_hi")).alias("level"))


def run_gray_levels(spark: SparkSession, folder: str) -> DataFrame:
    return gray_levels(load_clean_images(spark, folder))


GRAY_LEVELS_SQL = "WITH " + CLEAN_IMAGES_SQL + """,
cells AS (SELECT image_id, list_min(pixels) AS lo, list_max(pixels) AS hi,
                 unnest(pixels) AS v, generate_subscripts(pixels, 1) - 1 AS pos FROM clean)
SELECT image_id, pos::INTEGER AS pos,
       (CASE WHEN hi = lo THEN 255 ELSE 255 - least(255, floor(256 * (v - lo) / (hi - lo))) END)::INTEGER AS level
FROM cells
"""


def image_mosaic(clean: DataFrame, per_row: int = 10, per_sheet: int = 100,
                 width: int = IMAGE_WIDTH) -> DataFrame:
    """Tile images in (label, position, image_id) order into sheets of ``per_sheet`` images.

    The global image index is numbered in bounded blocks (no single-task global window).
    """
    indexed = blocked_row_number(clean, [], "position", ["position", "image_id"],
                                 out_col="_i", lead_cols=["label"])
    idx = F.col("_i") - 1
    slot = F.pmod(idx, F.lit(per_sheet))
    placed = indexed.select("image_id",
                            F.floor(idx / per_sheet).cast("int").alias("sheet"),
                            F.pmod(slot, F.lit(per_row)).alias("_col"),
                            F.floor(slot / per_row).alias("_row"),
                            F.array_min("pixels").alias("_lo"), F.array_max("pixels").alias("_hi"),
                            F.posexplode("pixels").alias("pos", "v"))
    return placed.select(
        "sheet",
        (F.lit(width) * F.col("_col") + F.pmod("pos", F.lit(width))).cast("int").alias("sheet_x"),
        (F.lit(width) * F.col("_row") + F.floor(F.col("pos") / width)).cast("int").alias("sheet_y"),
        gray_level_expr(F.col("v"), F.col("_lo"), F.col("_hi")).alias("level"), "image_id")


def run_image_mosaic(spark: SparkSession, folder: str) -> DataFrame:
    return image_mosaic(load_clean_images(spark, folder))


IMAGE_MOSAIC_SQL = "WITH " + CLEAN_IMAGES_SQL + """,
idx AS (SELECT *, row_number() OVER (ORDER BY label, position, image_id) - 1 AS i FROM clean),
cells AS (SELECT image_id, i, list_min(pixels) AS lo, list_max(pixels) AS hi,
                 unnest(pixels) AS v, generate_subscripts(pixels, 1) - 1 AS pos FROM idx)
SELECT (i // 100)::INTEGER AS sheet,
       (16 * ((i % 100) % 10) + pos % 16)::INTEGER AS sheet_x,
       (16 * ((i % 100) // 10) + pos // 16)::INTEGER AS sheet_y,
       (CASE WHEN hi = lo THEN 255 ELSE 255 - least(255, floor(256 * (v - lo) / (hi - lo))) END)::INTEGER AS level,
       image_id
FROM cells
"""


def bin_expr(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of v over [lo, hi]; the maximum lands in the last bin."""
    return (F.when(hi == lo, F.lit(1))
            .otherwise(F.least(F.lit(bins), F.floor((v - lo) / (hi - lo) * F.lit(bins)).cast("int") + 1))
            .cast("int"))


def scatter_matrix(kernels: DataFrame, bins: int = 20, features: tuple[str, ...] = KERNEL_FEATURES) -> DataFrame:
    """Binned counts of every ordered feature pair (x before y) by label.

    Ranges come from one global min/max aggregate (two numbers per feature, used as
    literals); the pairs are exploded per row and counted by a grouped aggregate that
    combines map-side.
    """
    ranges = kernels.agg(*[F.min(f).alias(f"lo_{f}") for f in features],
                         *[F.max(f).alias(f"hi_{f}") for f in features]).first()
    binned = kernels.select("label", *[
        bin_expr(F.col(f), F.lit(ranges[f"lo_{f}"]), F.lit(ranges[f"hi_{f}"]), bins).alias(f"b_{f}")
        for f in features])
    pairs = [F.struct(F.lit(fx).alias("feature_x"), F.lit(fy).alias("feature_y"),
                      F.col(f"b_{fx}").alias("bin_x"), F.col(f"b_{fy}").alias("bin_y"))
             for i, fx in enumerate(features) for fy in features[i + 1:]]
    exploded = binned.select("label", F.explode(F.array(*pairs)).alias("p")).select("label", "p.*")
    return (exploded.groupBy("feature_x", "feature_y", "bin_x", "bin_y", "label")
            .agg(F.count(F.lit(1)).alias("n")))


def run_scatter_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return scatter_matrix(load_clean_kernels(spark, folder)).select(
        "feature_x", "feature_y", "bin_x", "bin_y", "label", "n")


def _scatter_sql() -> str:
    feats = list(KERNEL_FEATURES)
    nonnull = " AND ".join(f"{f} IS NOT NULL" for f in feats)
    bins = ", ".join(
        f"(CASE WHEN r.hi_{f} = r.lo_{f} THEN 1 ELSE least(20, floor(({f} - r.lo_{f}) / (r.hi_{f} - r.lo_{f}) * 20)::INTEGER + 1) END)::INTEGER AS b_{f}"
        for f in feats)
    ranges = ", ".join(f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in feats)
    pairs = " UNION ALL ".join(
        f"SELECT '{fx}' AS feature_x, '{fy}' AS feature_y, b_{fx} AS bin_x, b_{fy} AS bin_y, label FROM b"
        for i, fx in enumerate(feats) for fy in feats[i + 1:])
    return f"""
WITH k AS (SELECT *, lower(regexp_replace(variety, '^\\s+|\\s+$', '', 'g')) AS label FROM kernel_samples WHERE {nonnull}),
r AS (SELECT {ranges} FROM k),
b AS (SELECT label, {bins} FROM k, r),
p AS ({pairs})
SELECT feature_x, feature_y, bin_x, bin_y, label, count(*) AS n FROM p GROUP BY ALL
"""


SCATTER_MATRIX_SQL = _scatter_sql()
