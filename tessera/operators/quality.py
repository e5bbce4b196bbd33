"""Data-quality reports: repeated content and late-arriving file lines.

Duplicate detection first counts a 64-bit content hash per row (a shuffle of a few bytes
per row); only rows whose hash occurs more than once are then grouped by their full
content, so the wide vectors of unique rows never cross the network.

Late lines compare each line with the earliest arrival among higher-numbered lines of its
file. That suffix minimum is computed inside bounded blocks of line numbers plus a running
minimum over the small per-block table, so a file holding a large share of lines is still
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import KERNEL_FEATURES, clean_images, normalise_text, utc_date
from tessera.sources.tables import read_table

LATE_BLOCK = 4096


def duplicate_groups(rows: DataFrame, id_col: str, key_cols: list[Column]) -> DataFrame:
    """Groups of two or more rows with equal keys: ``first_id, n, ids`` (ids ascending)."""
    keyed = rows.select(F.col(id_col).alias("_id"), *[k.alias(f"_k{i}") for i, k in enumerate(key_cols)])
    kcols = [f"_k{i}" for i in range(len(key_cols))]
    keyed = keyed.withColumn("_h", F.xxhash64(*kcols))
    repeated = keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1).select("_h")
    candidates = keyed.join(repeated, "_h", "left_semi")
    groups = (candidates.groupBy("_h", *kcols)
              .agg(F.min("_id").alias("first_id"), F.count(F.lit(1)).alias("n"),
                   F.sort_array(F.collect_list("_id")).alias("ids")))
    return groups.where(F.col("n") > 1).select("first_id", "n", "ids")


def duplicate_images(clean: DataFrame) -> DataFrame:
    """Clean images with equal label and pixel values (0 and -0 equal)."""
    pixels = F.transform("pixels", lambda x: x + F.lit(0.0))
    return duplicate_groups(clean, "image_id", [F.col("label"), pixels])


def run_duplicate_images(spark: SparkSession, folder: str) -> DataFrame:
    images = read_table(spark, folder, "image_vectors", ["image_id", "label", "position", "pixels"])
    return duplicate_images(clean_images(images))


DUPLICATE_IMAGES_SQL = """
WITH clean AS (
  SELECT * FROM image_vectors
  WHERE label IS NOT NULL AND pixels IS NOT NULL AND len(pixels) = 256
    AND list_bool_and(list_transform(pixels, lambda x: x IS NOT NULL AND isfinite(x)))
)
SELECT min(image_id) AS first_id, count(*) AS n, list(image_id ORDER BY image_id) AS ids
FROM clean GROUP BY label, list_transform(pixels, lambda x: x + 0.0) HAVING count(*) > 1
"""


def duplicate_kernels(kernels: DataFrame) -> DataFrame:
    """Samples with equal measurements, measurement time and normalised variety (nulls equal)."""
    keys = [F.col(c) + F.lit(0.0) for c in KERNEL_FEATURES] + [F.col("measured_at"), normalise_text("variety")]
    return duplicate_groups(kernels, "sample_id", keys)


def run_duplicate_kernels(spark: SparkSession, folder: str) -> DataFrame:
    kernels = read_table(spark, folder, "kernel_samples",
                         ["sample_id", "variety", "measured_at", *KERNEL_FEATURES])
    return duplicate_kernels(kernels)


DUPLICATE_KERNELS_SQL = """
SELECT min(sample_id) AS first_id, count(*) AS n, list(sample_id ORDER BY sample_id) AS ids
FROM kernel_samples
GROUP BY area, perimeter, compactness, kernel_length, kernel_width, asymmetric_coefficient,
         kernel_groove_length, measured_at, lower(regexp_replace(variety, '^\\s+|\\s+$', '', 'g'))
HAVING count(*) > 1
"""


def late_lines(lines: DataFrame, block_size: int = LATE_BLOCK) -> DataFrame:
    """Each line with ``later_min``: earliest arrival among higher-numbered lines of its file."""
    blk = F.floor(F.col("line_no") / F.lit(block_size)).cast("long")
    rows = lines.select("file_name", "line_no", "loaded_at").withColumn("_blk", blk)
    inner = (Window.partitionBy("file_name", "_blk").orderBy(F.col("line_no").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_in_block", F.min("loaded_at").over(inner))
    blocks = rows.groupBy("file_name", "_blk").agg(F.min("loaded_at").alias("_bmin"))
    after = (Window.partitionBy("file_name").orderBy(F.col("_blk").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_after", F.min("_bmin").over(after)).drop("_bmin")
    joined = rows.join(blocks, ["file_name", "_blk"])
    later = F.least(F.col("_in_block"), F.col("_after"))
    return joined.withColumn("later_min", later).drop("_blk", "_in_block", "_after")


def late_digit_lines(lines: DataFrame) -> DataFrame:
    """Per UTC arrival day: lines, late lines and the largest lateness in seconds."""
    marked = late_lines(lines)
    is_late = F.col("later_min").isNotNull() & (F.col("later_min") < F.col("loaded_at"))
    delay = F.when(is_late, F.floor((F.unix_micros("loaded_at") - F.unix_micros("later_min")) / F.lit(1_000_000))
                   .cast("long"))
    return (marked.withColumn("day", utc_date("loaded_at"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_late).alias("late"),
                 F.max(delay).alias("max_delay")))


def run_late_digit_lines(spark: SparkSession, folder: str) -> DataFrame:
    return late_digit_lines(read_table(spark, folder, "image_lines", ["file_name", "line_no", "loaded_at"]))


LATE_DIGIT_LINES_SQL = """
WITH x AS (
  SELECT a.file_name, a.line_no, a.loaded_at,
         (SELECT min(b.loaded_at) FROM image_lines b
          WHERE b.file_name = a.file_name AND b.line_no > a.line_no) AS later_min
  FROM image_lines a
)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE later_min < loaded_at) AS late,
       max(CASE WHEN later_min < loaded_at THEN (epoch_us(loaded_at) - epoch_us(later_min)) // 1000000 END) AS max_delay
FROM x GROUP BY 1
"""
