"""Distances between rows: all pairs within a lot, and nearest training rows of test rows.

``pairwise_distances`` is a self-join on (lot, block pair): each lot's rows are hashed into
about ``n / block_rows`` blocks and every unordered block pair is one join key, so a lot
with most of the rows spreads its quadratic work over many tasks instead of one.

``knn_join`` is exact. A training set whose size is within the broadcast budget is
broadcast and each test batch computes its distances in NumPy; a larger one is cut into
budget-sized blocks and joined block by block (test blocks x training blocks, one cogroup
task per pair). Either way a task keeps only the k nearest (with ties) of each test row,
and a window per test row merges the block candidates. Only O(k) candidate pairs per test
row and block ever leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cleaning import IMAGE_SIZE, KERNEL_FEATURES
from tessera.functions.linalg import vectors_to_numpy
from tessera.operators.prep import load_clean_images, load_clean_kernels, stratified_split

PAIR_BLOCK_ROWS = 2048


def pairwise_distances(kernels: DataFrame, block_rows: int = PAIR_BLOCK_ROWS,
                       features: tuple[str, ...] = KERNEL_FEATURES) -> DataFrame:
    """Every unordered pair of distinct rows within a lot with its Euclidean distance."""
    sizes = kernels.groupBy("lot_id").agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int")
    rows = (kernels.select("lot_id", "sample_id", *features).join(sizes, "lot_id")
            .withColumn("_nb", blocks)
            .withColumn("_b", F.pmod(F.xxhash64("sample_id"), F.col("_nb")).cast("int")))
    left = rows.select("lot_id", F.col("_b").alias("_k1"),
                       F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1)).alias("_k2"),
                       F.col("sample_id").alias("_ia"), *[F.col(f).alias(f"a_{f}") for f in features])
    right = rows.select("lot_id", F.explode(F.sequence(F.lit(0), F.col("_b"))).alias("_k1"),
                        F.col("_b").alias("_k2"),
                        F.col("sample_id").alias("_ib"), *[F.col(f).alias(f"b_{f}") for f in features])
    joined = left.join(right, ["lot_id", "_k1", "_k2"]).where(
        (F.col("_k1") != F.col("_k2")) | (F.col("_ia") < F.col("_ib")))
    sq = None
    for f in features:
        term = (F.col(f"a_{f}") - F.col(f"b_{f}")) * (F.col(f"a_{f}") - F.col(f"b_{f}"))
        sq = term if sq is None else sq + term
    return joined.select("lot_id", F.least("_ia", "_ib").alias("id_a"), F.greatest("_ia", "_ib").alias("id_b"),
                         F.sqrt(sq).alias("distance"))


def run_pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    return pairwise_distances(load_clean_kernels(spark, folder))


PAIRWISE_DISTANCES_SQL = """
WITH k AS (SELECT * FROM kernel_samples
           WHERE area IS NOT NULL AND perimeter IS NOT NULL AND compactness IS NOT NULL
             AND kernel_length IS NOT NULL AND kernel_width IS NOT NULL
             AND asymmetric_coefficient IS NOT NULL AND kernel_groove_length IS NOT NULL)
SELECT a.lot_id, a.sample_id AS id_a, b.sample_id AS id_b,
       sqrt((a.area - b.area) * (a.area - b.area) + (a.perimeter - b.perimeter) * (a.perimeter - b.perimeter)
            + (a.compactness - b.compactness) * (a.compactness - b.compactness)
            + (a.kernel_length - b.kernel_length) * (a.kernel_length - b.kernel_length)
            + (a.kernel_width - b.kernel_width) * (a.kernel_width - b.kernel_width)
            + (a.asymmetric_coefficient - b.asymmetric_coefficient) * (a.asymmetric_coefficient - b.asymmetric_coefficient)
            + (a.kernel_groove_length - b.kernel_groove_length) * (a.kernel_groove_length - b.kernel_groove_length)) AS distance
FROM k a JOIN k b ON a.lot_id = b.lot_id AND a.sample_id < b.sample_id
"""


# ---------------------------------------------------------------- nearest neighbours

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("test_id", T.LongType()), T.StructField("train_id", T.LongType()),
    T.StructField("train_label", T.IntegerType()), T.StructField("distance", T.DoubleType()),
])


#: Distances that a task holds at once (8 bytes each).
PASS_DISTANCES = 4_000_000
#: Bytes of training or test rows in a block; a task holds one block of each.
BLOCK_BYTES = 64 << 20


def _nearest_in_chunk(x: np.ndarray, tmat: np.ndarray, k: int):
    """For each row of x: indices and distances of the k nearest rows of tmat, ties kept.

    Matrix products give every distance up to rounding. Rows that rounding could put among the nearest
    are measured again from their differences, so the distances and ties are exact.
    """
    if len(tmat) == 0:
        return
    sizes = (tmat * tmat).sum(axis=1)
    largest = sizes.max()
    rows_per_pass = max(1, PASS_DISTANCES // len(tmat))
    for start in range(0, len(x), rows_per_pass):
        block = x[start:start + rows_per_pass]
        rough = block @ tmat.T
        rough *= -2.0
        rough += sizes
        slack = 16 * (x.shape[1] + 8) * np.finfo(np.float64).eps * ((block * block).sum(axis=1) + largest)
        for r, row in enumerate(block):
            near = np.arange(len(tmat))
            if len(tmat) > k:
                near = np.nonzero(rough[r] <= np.partition(rough[r], k - 1)[k - 1] + slack[r])[0]
            diff = tmat[near] - row
            dist = np.sqrt((diff * diff).sum(axis=1))
            if len(dist) > k:
                keep = dist <= np.partition(dist, k - 1)[k - 1]
                near, dist = near[keep], dist[keep]
            yield start + r, near, dist


def _candidates_frame(test_ids, x, tids, tlabels, tmat, k):
    out_t, out_i, out_l, out_d = [], [], [], []
    for r, keep, dist in _nearest_in_chunk(x, tmat, k):
        out_t.append(np.full(len(keep), test_ids[r], dtype=np.int64))
        out_i.append(tids[keep])
        out_l.append(tlabels[keep])
        out_d.append(dist)
    if not out_t:
        return None
    return (np.concatenate(out_t), np.concatenate(out_i), np.concatenate(out_l).astype(np.int32),
            np.concatenate(out_d))


def _broadcast_candidates(test: DataFrame, train: DataFrame, k: int, vec_col: str, d: int) -> DataFrame:
    """Training rows (checked to fit the budget) broadcast to a map-only pass over the test rows."""
    rows = train.select(F.col("_id").cast("long"), F.col("_label").cast("int"), vec_col).toArrow()
    ids, labels = (rows.column(i).to_numpy() for i in (0, 1))
    shared = test.sparkSession.sparkContext.broadcast((ids, labels, vectors_to_numpy(rows.column(2), d)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tids, tlabels, tmat = shared.value
        for batch in batches:
            if batch.num_rows == 0 or len(tids) == 0:
                continue
            got = _candidates_frame(batch.column(0).to_numpy(zero_copy_only=False),
                                    vectors_to_numpy(batch.column(1), d), tids, tlabels, tmat, k)
            if got is not None:
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in got], names=CANDIDATE_SCHEMA.fieldNames())

    return test.select("_id", vec_col).mapInArrow(run, CANDIDATE_SCHEMA)


def _block_candidates(test: DataFrame, train: DataFrame, k: int, vec_col: str, d: int,
                      train_blocks: int, test_blocks: int) -> DataFrame:
    """Block nested-loop join: every (test block, training block) pair is one cogroup task.

    Both block sizes are bounded, so no task holds more than one block of each side, and
    each task emits only the k nearest (with ties) of its test rows within its block.
    """
    tb = F.pmod(F.xxhash64("_id"), F.lit(test_blocks)).cast("int")
    cb = F.pmod(F.xxhash64("_id"), F.lit(train_blocks)).cast("int")
    # Both sides may come from one frame, whose columns a cogroup tells apart only under new names.
    left = (test.select(F.col("_id").cast("long").alias("test_id"), F.col(vec_col).alias("test_vector"), tb.alias("_tb"))
            .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(train_blocks - 1)))))
    right = (train.select(F.col("_id").cast("long").alias("train_id"), F.col("_label").cast("int").alias("train_label"),
                          F.col(vec_col).alias("train_vector"), cb.alias("_cb"))
             .withColumn("_tb", F.explode(F.sequence(F.lit(0), F.lit(test_blocks - 1)))))

    def pair(tests: pa.Table, trains: pa.Table) -> pa.Table:
        got = None
        if tests.num_rows and trains.num_rows:
            got = _candidates_frame(tests["test_id"].to_numpy(), vectors_to_numpy(tests["test_vector"], d), trains["train_id"].to_numpy(),
                                    trains["train_label"].to_numpy(), vectors_to_numpy(trains["train_vector"], d), k)
        types = (pa.int64(), pa.int64(), pa.int32(), pa.float64())
        return pa.Table.from_arrays([pa.array(a, t) for a, t in zip(got or ([], [], [], []), types)], names=CANDIDATE_SCHEMA.fieldNames())

    # Adaptive execution would pack these costly groups into few tasks by their bytes.
    parts = 2 * train_blocks * test_blocks
    left, right = (side.repartition(parts, "_tb", "_cb").groupBy("_tb", "_cb") for side in (left, right))
    return left.cogroup(right).applyInArrow(pair, CANDIDATE_SCHEMA)


def knn_candidates(test: DataFrame, train: DataFrame, k: int, vec_col: str = "pixels", d: int = IMAGE_SIZE,
                   budget_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per test row, the k nearest rows of each training block (ties kept).

    A training set within the broadcast budget is broadcast (one block, no shuffle of the
    test rows); a larger one is cut into budget-sized blocks joined block by block.
    """
    n_train = train.count()
    need = n_train * (d * 8 + 16)
    if need <= budget_bytes:
        return _broadcast_candidates(test, train, k, vec_col, d)
    train_blocks = int(np.ceil(need / budget_bytes))
    cores = train.sparkSession.sparkContext.defaultParallelism
    test_blocks = int(max(1, np.ceil(test.count() * (d * 8 + 16) / BLOCK_BYTES), np.ceil(2 * cores / train_blocks)))
    return _block_candidates(test, train, k, vec_col, d, train_blocks, test_blocks)


def knn_join(test: DataFrame, train: DataFrame, k: int = 7, vec_col: str = "pixels", d: int = IMAGE_SIZE,
             budget_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(test_id, train_id, train_label, distance, rank)`` for all training rows within
    each test row's k-th smallest distance; rank = 1 + rows strictly nearer.

    ``test`` and ``train`` carry ``_id``, ``_label`` and the vector column.
    """
    cands = knn_candidates(test, train, k, vec_col, d, budget_bytes)
    w = Window.partitionBy("test_id").orderBy("distance")
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (cands.withColumn("rank", F.rank().over(w).cast("int"))
              .withColumn("_kth", F.coalesce(F.nth_value("distance", k).over(full),
                                             F.max("distance").over(full))))
    return ranked.where(F.col("distance") <= F.col("_kth")).drop("_kth")


def _split_frames(split: DataFrame, vec_col: str = "pixels") -> tuple[DataFrame, DataFrame]:
    base = split.select(F.col("image_id").alias("_id"), F.col("label").alias("_label"), "split", vec_col)
    return base.where(F.col("split") == "train"), base.where(F.col("split") == "test")


def run_knn_join(spark: SparkSession, folder: str, num_train: int = 300, num_test: int = 100,
                 k: int = 7) -> DataFrame:
    train, test = _split_frames(stratified_split(load_clean_images(spark, folder), num_train, num_test))
    return knn_join(test, train, k)


def vote(neighbours: DataFrame) -> DataFrame:
    """Unweighted vote per test row; tied votes go to the smallest label."""
    counts = neighbours.groupBy("test_id", "train_label").agg(F.count(F.lit(1)).alias("_votes"))
    return (counts.groupBy("test_id")
            .agg(F.max_by("train_label", F.struct("_votes", -F.col("train_label"))).alias("predicted"),
                 F.sum("_votes").cast("int").alias("voters")))


def knn_classify(test: DataFrame, train: DataFrame, k: int = 7, vec_col: str = "pixels",
                 d: int = IMAGE_SIZE) -> DataFrame:
    """``(image_id, actual, predicted, voters)`` for every test row."""
    votes = vote(knn_join(test, train, k, vec_col, d))
    return (test.select(F.col("_id").alias("image_id"), F.col("_label").alias("actual"))
            .join(votes.withColumnRenamed("test_id", "image_id"), "image_id", "left")
            .select("image_id", "actual", "predicted", "voters"))


def run_knn_classify(spark: SparkSession, folder: str, num_train: int = 300, num_test: int = 100,
                     k: int = 7) -> DataFrame:
    train, test = _split_frames(stratified_split(load_clean_images(spark, folder), num_train, num_test))
    return knn_classify(test, train, k)


SPLIT_SQL = """
clean AS (
  SELECT * FROM image_vectors
  WHERE label IS NOT NULL AND pixels IS NOT NULL AND len(pixels) = 256
    AND list_bool_and(list_transform(pixels, lambda x: x IS NOT NULL AND isfinite(x)))
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY position, image_id) AS rk FROM clean),
train AS (SELECT image_id, label, pixels FROM ranked WHERE rk <= 300),
test AS (SELECT image_id, label, pixels FROM ranked WHERE rk > 300 AND rk <= 400)"""

KNN_JOIN_SQL = "WITH " + SPLIT_SQL + """,
d AS (
  SELECT t.image_id AS test_id, r.image_id AS train_id, r.label AS train_label,
         sqrt(list_sum(list_transform(list_zip(t.pixels, r.pixels), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
  FROM test t, train r
),
k AS (SELECT *, rank() OVER (PARTITION BY test_id ORDER BY distance) AS rank,
             row_number() OVER (PARTITION BY test_id ORDER BY distance) AS rn FROM d),
kth AS (SELECT test_id, max(distance) FILTER (WHERE rn <= 7) AS kd FROM k GROUP BY test_id)
SELECT test_id, train_id, train_label, distance, rank::INTEGER AS rank FROM k JOIN kth USING (test_id)
WHERE distance <= kd
"""

KNN_CLASSIFY_SQL = "WITH " + SPLIT_SQL + """,
d AS (
  SELECT t.image_id AS test_id, r.label AS train_label,
         sqrt(list_sum(list_transform(list_zip(t.pixels, r.pixels), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
  FROM test t, train r
),
k AS (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY distance) AS rn FROM d),
kth AS (SELECT test_id, max(distance) FILTER (WHERE rn <= 7) AS kd FROM k GROUP BY test_id),
v AS (SELECT test_id, train_label, count(*) AS votes FROM k JOIN kth USING (test_id)
      WHERE distance <= kd GROUP BY test_id, train_label),
p AS (SELECT test_id, arg_max(train_label, votes * 100 - train_label) AS predicted, sum(votes)::INTEGER AS voters
      FROM v GROUP BY test_id)
SELECT t.image_id, t.label AS actual, p.predicted, p.voters FROM test t JOIN p ON p.test_id = t.image_id
"""


def knn_classify_approx(test: DataFrame, train: DataFrame, k: int = 7, cells: int | None = None,
                        probes: int = 3, vec_col: str = "pixels", d: int = IMAGE_SIZE, seed: int = 1990) -> DataFrame:
    """Approximate 7-neighbour vote by an inverted-file search.

    Training rows are grouped into cells by k-means (MLlib) on their vectors; each test
    row is compared only with the training rows of its ``probes`` nearest cells (an
    equi-join on cell id), using true Euclidean distances. Work per test row is about
    ``probes / cells`` of exact search.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    n_train = train.count()
    n_cells = cells or max(1, int(np.sqrt(max(n_train, 1)) / 2))
    vecs = train.select("_id", "_label", vec_col, array_to_vector(vec_col).alias("_v"))
    model = KMeans(k=n_cells, seed=seed, featuresCol="_v", predictionCol="_cell", maxIter=10).fit(vecs)
    centres = [np.asarray(c, dtype=np.float64) for c in model.clusterCenters()]
    cells_df = model.transform(vecs).select("_id", "_label", vec_col, "_cell")
    cmat = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    probe_count = min(probes, len(centres))
    dist_to = F.transform(cmat, lambda c, i: F.struct(
        F.aggregate(F.zip_with(F.col(vec_col), c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                    lambda s, v: s + v).alias("d"), i.alias("cell")))
    probed = (test.select("_id", "_label", vec_col)
              .withColumn("_near", F.slice(F.array_sort(dist_to), 1, probe_count))
              .select("_id", "_label", vec_col, F.explode("_near.cell").alias("_cell")))
    pairs = probed.alias("t").join(cells_df.alias("r"), "_cell").select(
        F.col("t._id").alias("test_id"), F.col("r._id").alias("train_id"),
        F.col("r._label").alias("train_label"),
        F.sqrt(F.aggregate(F.zip_with(F.col(f"t.{vec_col}"), F.col(f"r.{vec_col}"), lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda s, v: s + v)).alias("distance"))
    w = Window.partitionBy("test_id").orderBy("distance")
    full = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    near = (pairs.withColumn("_kth", F.coalesce(F.nth_value("distance", k).over(full),
                                                F.max("distance").over(full)))
            .where(F.col("distance") <= F.col("_kth")))
    votes = vote(near)
    return (test.select(F.col("_id").alias("image_id"), F.col("_label").alias("actual"))
            .join(votes.withColumnRenamed("test_id", "image_id"), "image_id", "left")
            .select("image_id", "actual", "predicted"))


def run_knn_classify_approx(spark: SparkSession, folder: str, num_train: int = 300, num_test: int = 100,
                            k: int = 7) -> DataFrame:
    train, test = _split_frames(stratified_split(load_clean_images(spark, folder), num_train, num_test))
    return knn_classify_approx(test, train, k)
