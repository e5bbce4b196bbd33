"""Preparation operators over digit images and kernel samples.

Profiles, means, rescaling, standardisation, feature selection, transposition, label
encoding, splits and shuffles. All are DataFrame expressions: per-row array work uses
built-in higher-order functions, per-group statistics are aggregates that combine
map-side, and small per-group results are joined back (AQE broadcasts them when small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import (IMAGE_SIZE, KERNEL_FEATURES, clean_images, clean_kernels,
                                        finite_vector, normalise_text)
from tessera.functions.ranking import head_per_group
from tessera.sources.tables import read_table

IMAGE_COLUMNS = ["image_id", "label", "position", "writer_id", "pixels", "width", "height"]


def load_clean_images(spark: SparkSession, folder: str) -> DataFrame:
    images = read_table(spark, folder, "image_vectors", ["image_id", "label", "position", "pixels"])
    return clean_images(images)


def load_clean_kernels(spark: SparkSession, folder: str) -> DataFrame:
    kernels = read_table(spark, folder, "kernel_samples",
                         ["sample_id", "lot_id", "variety", *KERNEL_FEATURES])
    return clean_kernels(kernels)


# ---------------------------------------------------------------- profiles and statistics

def class_profile(images: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """Per label (null label as its own row): all rows, clean rows and the longest vector."""
    return (images.groupBy("label")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(finite_vector("pixels", size)).alias("clean"),
                 F.max(F.when(F.col("pixels").isNotNull(), F.size("pixels"))).cast("int").alias("max_len")))


CLASS_PROFILE_SQL = """
SELECT label, count(*) AS rows,
       count(*) FILTER (WHERE pixels IS NOT NULL AND len(pixels) = 256
                        AND list_bool_and(list_transform(pixels, lambda x: x IS NOT NULL AND isfinite(x)))) AS clean,
       max(CASE WHEN pixels IS NOT NULL THEN len(pixels) END)::INTEGER AS max_len
FROM image_vectors GROUP BY label
"""


def run_class_profile(spark: SparkSession, folder: str) -> DataFrame:
    images = read_table(spark, folder, "image_vectors", ["label", "pixels"])
    return class_profile(images)


def position_stats(rows: DataFrame, keys: list[str], vec_col: str = "pixels") -> DataFrame:
    """Per key and position: count, mean and sample standard deviation of the values.

    The vectors are exploded to (key, pos, value) inside the scan stage and aggregated with
    three built-in aggregates that combine map-side, so each task ships one partial per
    (key, position) and the code stays small whatever the vector length.
    """
    cells = rows.select(*keys, F.posexplode(vec_col).alias("pos", "_v"))
    return (cells.groupBy(*keys, "pos")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("sd")))


def stats_vectors(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Re-assemble per-position statistics into ``n``, ``mean`` and ``sd`` vectors per key (d entries each)."""
    packed = stats.groupBy(*keys).agg(
        F.max("n").alias("n"),
        F.array_sort(F.collect_list(F.struct("pos", "mean", "sd"))).alias("_s"))
    return packed.select(*keys, "n", F.col("_s.mean").alias("mean"), F.col("_s.sd").alias("sd"))


def class_mean_vector(clean: DataFrame, d: int = IMAGE_SIZE) -> DataFrame:
    """Element-wise mean vector of each label."""
    return stats_vectors(position_stats(clean, ["label"]), ["label"]).select("label", "n", "mean")


CLEAN_IMAGES_SQL = """
clean AS (
  SELECT * FROM image_vectors
  WHERE label IS NOT NULL AND pixels IS NOT NULL AND len(pixels) = 256
    AND list_bool_and(list_transform(pixels, lambda x: x IS NOT NULL AND isfinite(x)))
)"""

CLASS_MEAN_VECTOR_SQL = "WITH " + CLEAN_IMAGES_SQL + """,
cells AS (
  SELECT label, image_id, unnest(pixels) AS v, generate_subscripts(pixels, 1) AS pos FROM clean
),
means AS (SELECT label, pos, avg(v) AS m FROM cells GROUP BY label, pos)
SELECT c.label, c.n, m.mean FROM
  (SELECT label, count(*) AS n FROM clean GROUP BY label) c
  JOIN (SELECT label, list(m ORDER BY pos) AS mean FROM means GROUP BY label) m USING (label)
"""


def run_class_mean_vector(spark: SparkSession, folder: str) -> DataFrame:
    return class_mean_vector(load_clean_images(spark, folder))


def max_abs_rescale(clean: DataFrame, group_col: str = "label", vec_col: str = "pixels") -> DataFrame:
    """Divide every vector of a group by that group's one largest absolute value.

    Not a per-column scaling. A group whose largest magnitude is 0 is left unchanged.
    The peaks, one number a group, are broadcast, so the vectors stay where they are.
    """
    peak = (clean.groupBy(group_col)
            .agg(F.max(F.array_max(F.transform(vec_col, lambda x: F.abs(x)))).alias("_peak")))
    return (clean.join(F.broadcast(peak), group_col)
            .withColumn(vec_col, F.when(F.col("_peak") == 0, F.col(vec_col))
                        .otherwise(F.transform(vec_col, lambda x: x / F.col("_peak"))))
            .drop("_peak"))


MAX_ABS_RESCALE_SQL = "WITH " + CLEAN_IMAGES_SQL + """,
peak AS (SELECT label, max(list_max(list_transform(pixels, lambda x: abs(x)))) AS m FROM clean GROUP BY label)
SELECT image_id, label,
       CASE WHEN m = 0 THEN pixels ELSE list_transform(pixels, lambda x: x / m) END AS pixels
FROM clean JOIN peak USING (label)
"""


def run_max_abs_rescale(spark: SparkSession, folder: str) -> DataFrame:
    return max_abs_rescale(load_clean_images(spark, folder)).select("image_id", "label", "pixels")


def column_stats(clean: DataFrame, vec_col: str = "pixels", d: int = IMAGE_SIZE) -> tuple[list, list]:
    """Per-position mean and sample standard deviation over all rows (one global aggregate).

    The result has 2 x d numbers whatever the row count; it is returned to the caller as
    lists to be used as literals in later expressions.
    """
    stats = {r["pos"]: r for r in position_stats(clean.withColumn("_all", F.lit(0)), ["_all"], vec_col).collect()}
    means = [float(stats[j]["mean"]) if j in stats and stats[j]["mean"] is not None else 0.0 for j in range(d)]
    sds = [float(stats[j]["sd"]) if j in stats and stats[j]["sd"] is not None else None for j in range(d)]
    return means, sds


def standardize(clean: DataFrame, means: list, sds: list, vec_col: str = "pixels",
                inverse: bool = False) -> DataFrame:
    """``(x - mean) / sd`` per position (0 where sd is 0 or undefined), or its inverse."""
    mean_arr = F.array(*[F.lit(float(m)) for m in means])
    scale = [float(s) if (s is not None and s == s and s != 0.0) else 0.0 for s in sds]
    sd_arr = F.array(*[F.lit(s) for s in scale])
    if inverse:
        expr = F.transform(vec_col, lambda x, i: x * F.element_at(sd_arr, i + 1) + F.element_at(mean_arr, i + 1))
    else:
        expr = F.transform(vec_col, lambda x, i: F.when(F.element_at(sd_arr, i + 1) == 0, F.lit(0.0))
                           .otherwise((x - F.element_at(mean_arr, i + 1)) / F.element_at(sd_arr, i + 1)))
    return clean.withColumn(vec_col, expr)


STANDARDIZE_SQL = "WITH " + CLEAN_IMAGES_SQL + """,
cells AS (SELECT image_id, label, unnest(pixels) AS v, generate_subscripts(pixels, 1) AS pos FROM clean),
stats AS (SELECT pos, avg(v) AS m, stddev_samp(v) AS s FROM cells GROUP BY pos)
SELECT image_id, label,
       list(CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE (v - m) / s END ORDER BY pos) AS pixels
FROM cells JOIN stats USING (pos) GROUP BY image_id, label
"""


def run_standardize(spark: SparkSession, folder: str) -> DataFrame:
    clean = load_clean_images(spark, folder)
    means, sds = column_stats(clean)
    return standardize(clean, means, sds).select("image_id", "label", "pixels")


def select_features(clean: DataFrame, positions: list[int], vec_col: str = "pixels",
                    out_col: str = "features") -> DataFrame:
    """Keep the listed 0-based positions of each vector, in list order."""
    return clean.withColumn(out_col, F.array(*[F.col(vec_col)[int(p)] for p in positions]))


SELECT_FEATURES_SQL = "WITH " + CLEAN_IMAGES_SQL + """
SELECT image_id, label, pixels[1:64] AS features FROM clean
"""


def run_select_features(spark: SparkSession, folder: str) -> DataFrame:
    clean = load_clean_images(spark, folder)
    return select_features(clean, list(range(64))).select("image_id", "label", "features")


def transpose_vectors(clean: DataFrame, vec_col: str = "pixels") -> DataFrame:
    """Long table ``(pos, image_id, value)``: grouped by pos it reads as each pixel's vector."""
    return clean.select("image_id", F.posexplode(vec_col).alias("pos", "value")).select(
        F.col("pos").cast("int"), "image_id", "value")


TRANSPOSE_VECTORS_SQL = "WITH " + CLEAN_IMAGES_SQL + """
SELECT (generate_subscripts(pixels, 1) - 1)::INTEGER AS pos, image_id, unnest(pixels) AS value FROM clean
"""


def run_transpose_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return transpose_vectors(load_clean_images(spark, folder))


# ---------------------------------------------------------------- labels and features

def encode_labels(kernels: DataFrame) -> DataFrame:
    """Codes 1..L for the distinct normalised variety names, in code-point order.

    The distinct names form a table of L rows; only that small table is ranked.
    """
    named = kernels.select("sample_id", normalise_text("variety").alias("variety")).where(
        F.col("variety").isNotNull())
    codes = (named.select("variety").distinct()
             .withColumn("code", F.dense_rank().over(Window.orderBy(F.col("variety").cast("binary")))
                         .cast("int")))
    return named.join(codes, "variety").select("sample_id", "variety", "code")


ENCODE_LABELS_SQL = """
WITH named AS (
  SELECT sample_id, lower(regexp_replace(variety, '^\\s+|\\s+$', '', 'g')) AS variety
  FROM kernel_samples WHERE variety IS NOT NULL
)
SELECT sample_id, variety, (dense_rank() OVER (ORDER BY variety COLLATE "C"))::INTEGER AS code FROM named
"""


def run_encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return encode_labels(read_table(spark, folder, "kernel_samples", ["sample_id", "variety"]))


def assemble_features(clean_kernel_rows: DataFrame) -> DataFrame:
    """``sample_id, label, features``: the seven measurements as one vector, unscaled."""
    return clean_kernel_rows.select("sample_id", "label", "features")


ASSEMBLE_FEATURES_SQL = """
SELECT sample_id, lower(regexp_replace(variety, '^\\s+|\\s+$', '', 'g')) AS label,
       [area, perimeter, compactness, kernel_length, kernel_width, asymmetric_coefficient,
        kernel_groove_length]::DOUBLE[] AS features
FROM kernel_samples
WHERE area IS NOT NULL AND perimeter IS NOT NULL AND compactness IS NOT NULL
  AND kernel_length IS NOT NULL AND kernel_width IS NOT NULL
  AND asymmetric_coefficient IS NOT NULL AND kernel_groove_length IS NOT NULL
"""


def run_assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return assemble_features(load_clean_kernels(spark, folder))


# ---------------------------------------------------------------- splits and order

def balanced_head(clean: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` images of every label by (position, image_id), ranked from 1."""
    return head_per_group(clean, ["label"], ["position", "image_id"], n).withColumn(
        "rank", F.col("rank").cast("int"))


BALANCED_HEAD_SQL = "WITH " + CLEAN_IMAGES_SQL + """
SELECT image_id, label, rank FROM (
  SELECT image_id, label, (row_number() OVER (PARTITION BY label ORDER BY position, image_id))::INTEGER AS rank
  FROM clean) WHERE rank <= 100
"""


def run_balanced_head(spark: SparkSession, folder: str) -> DataFrame:
    return balanced_head(load_clean_images(spark, folder)).select("image_id", "label", "rank")


def stratified_split(clean: DataFrame, num_train: int = 300, num_test: int = 100) -> DataFrame:
    """Per label, ranks 1..num_train train and the next num_test test; the rest dropped.

    Keeps every input column and adds ``rank`` and ``split``. Only the first
    ``num_train + num_test`` rows of each label leave each task.
    """
    ranked = head_per_group(clean, ["label"], ["position", "image_id"], num_train + num_test)
    return (ranked.withColumn("rank", F.col("rank").cast("int"))
            .withColumn("split", F.when(F.col("rank") <= num_train, F.lit("train")).otherwise(F.lit("test"))))


STRATIFIED_SPLIT_SQL = "WITH " + CLEAN_IMAGES_SQL + """
SELECT image_id, label, rank, CASE WHEN rank <= 300 THEN 'train' ELSE 'test' END AS split FROM (
  SELECT image_id, label, (row_number() OVER (PARTITION BY label ORDER BY position, image_id))::INTEGER AS rank
  FROM clean) WHERE rank <= 400
"""


def run_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return stratified_split(load_clean_images(spark, folder)).select("image_id", "label", "rank", "split")


def seeded_shuffle(split_rows: DataFrame, seed: int = 1990) -> DataFrame:
    """Reproducible permutation 1..n within each split.

    The order key is a hash of (seed, image_id), so the permutation depends only on the
    seed and the ids, never on partitioning or input order. The split holds at most
    (num_train + num_test) rows per label.
    """
    key = F.xxhash64(F.lit(int(seed)), F.col("image_id"))
    w = Window.partitionBy("split").orderBy(key, F.col("image_id"))
    return split_rows.withColumn("shuffle_rank", F.row_number().over(w).cast("long"))


def run_seeded_shuffle(spark: SparkSession, folder: str) -> DataFrame:
    split = stratified_split(load_clean_images(spark, folder))
    return seeded_shuffle(split).select("image_id", "split", "shuffle_rank")


def union_labelled(file_rows: DataFrame, clean: DataFrame) -> DataFrame:
    """Parsed file rows and stored clean images in one table, tagged by source; duplicates stay."""
    files = file_rows.select(F.lit("files").alias("source"), F.col("line_id").alias("id"), "label", "features")
    vectors = clean.select(F.lit("vectors").alias("source"), F.col("image_id").alias("id"), "label",
                           F.col("pixels").alias("features"))
    return vectors.unionByName(files)


def run_union_labelled(spark: SparkSession, folder: str) -> DataFrame:
    from tessera.sources.digit_files import LINE_COLUMNS, parse_digit_lines, valid_digit_rows

    lines = read_table(spark, folder, "image_lines", LINE_COLUMNS)
    return union_labelled(valid_digit_rows(parse_digit_lines(lines)), load_clean_images(spark, folder))
