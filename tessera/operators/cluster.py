"""Clustering of kernel samples per lot: k-means and agglomerative linkage trees.

k-means runs as Spark rounds over the whole table: every round joins each row to its
lot's current centres (one small row per lot), picks the nearest with array expressions,
and recomputes centres with a grouped average that combines map-side. Rows never leave
their partitions except as partial sums, so a lot holding most rows costs no more than many
small lots. The centre table (lots x k rows) is checkpointed each round to cut lineage.
Lloyd rounds run until no centre moves; then single-row transfer rounds apply the
exact Hartigan criterion, so a finished run is a local optimum of the within-cluster sum
of squares.

Linkage trees use the Lance-Williams update on the lot's distances, exactly. A lot of at
most ``IN_TASK_LOT_ROWS`` kernels is merged in sequence in one task (``applyInPandas``),
whose n x n matrix is then bounded; the tree, the cut at k clusters and the dendrogram
layout come from that one task so the distances are computed once per lot and method.
Larger lots are merged by distributed rounds over their pair table
(``tessera.operators.agglomerate``), and their cuts found by pointer jumping.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cleaning import KERNEL_FEATURES, LINKAGE_METHODS
from tessera.functions.ranking import head_per_group
from tessera.operators.agglomerate import check_pair_budget, cut_merge_table, merge_rounds
from tessera.operators.neighbors import pairwise_distances
from tessera.operators.prep import load_clean_kernels
from tessera.operators.tree_layout import layout_merge_table
from tessera.session import cut_lineage, spread_groups

# ---------------------------------------------------------------- linkage trees

# Largest lot merged in one task: its n x n float64 distances (and one working copy) stay
# within about 256 MB. Larger lots take the distributed rounds.
IN_TASK_LOT_ROWS = 4000


def lance_williams(method: str, a: np.ndarray, b: np.ndarray, c: float,
                   ni: float, nj: float, nm: np.ndarray) -> np.ndarray:
    """Distance from the merged cluster i+j to every other cluster m."""
    if method in ("ward.D", "ward.D2"):
        return ((ni + nm) * a + (nj + nm) * b - nm * c) / (ni + nj + nm)
    if method == "single":
        return np.minimum(a, b)
    if method == "complete":
        return np.maximum(a, b)
    if method == "average":
        return (ni * a + nj * b) / (ni + nj)
    if method == "mcquitty":
        return (a + b) / 2.0
    if method == "median":
        return (a + b) / 2.0 - c / 4.0
    if method == "centroid":
        return (ni * a + nj * b) / (ni + nj) - ni * nj * c / (ni + nj) ** 2
    raise ValueError(f"unknown linkage method {method!r}")


def distance_matrix(x: np.ndarray) -> np.ndarray:
    """Euclidean distances (exact zeros for equal rows), filled in blocks of rows."""
    n = len(x)
    out = np.empty((n, n))
    step = max(1, 2_000_000 // max(1, n * max(1, x.shape[1])))
    for start in range(0, n, step):
        diff = x[start:start + step, None, :] - x[None, :, :]
        out[start:start + step] = np.sqrt((diff * diff).sum(axis=2))
    return out


def linkage_tree(ids: np.ndarray, dist: np.ndarray, method: str) -> list[tuple[int, int, int, float, int]]:
    """Sequential agglomeration. ``ids`` ascending; returns (step, left, right, height, size).

    The nearest pair is chosen by value, then the least (smaller id, larger id). A cached
    nearest neighbour per row keeps each step O(n) except for rows whose neighbour merged.
    """
    n = len(ids)
    if n < 2:
        return []
    d = dist.copy() ** 2 if method == "ward.D2" else dist.copy()
    np.fill_diagonal(d, np.inf)
    size = np.ones(n)
    active = np.ones(n, dtype=bool)
    rowmin = d.min(axis=1)
    rowarg = d.argmin(axis=1)
    merges = []
    for step in range(1, n):
        r = int(np.argmin(rowmin))
        c_ = int(rowarg[r])
        i, j = (r, c_) if r < c_ else (c_, r)
        cval = float(d[i, j])
        others = active.copy()
        others[[i, j]] = False
        new = np.full(n, np.inf)
        idx = np.flatnonzero(others)
        new[idx] = lance_williams(method, d[i, idx], d[j, idx], cval, size[i], size[j], size[idx])
        height = float(np.sqrt(max(cval, 0.0))) if method == "ward.D2" else cval
        merges.append((step, int(ids[i]), int(ids[j]), height, int(size[i] + size[j])))
        size[i] += size[j]
        active[j] = False
        d[i, :] = new
        d[:, i] = new
        d[j, :] = np.inf
        d[:, j] = np.inf
        rowmin[j] = np.inf
        # Rows whose cached neighbour was i or j are rescanned; others may only improve via i.
        lost = (rowarg == i) | (rowarg == j)
        stale = np.flatnonzero(others & lost)
        if len(stale):
            rows = d[stale]
            rowarg[stale] = nearest = rows.argmin(axis=1)
            rowmin[stale] = rows[np.arange(len(stale)), nearest]
        better = others & ~lost & ((new < rowmin) | ((new == rowmin) & (i < rowarg)))
        rowmin[better] = new[better]
        rowarg[better] = i
        if len(idx):
            rowarg[i] = nearest = int(new.argmin())
            rowmin[i] = new[nearest]
        else:
            rowmin[i] = np.inf
    return merges


def cut_merges(ids: np.ndarray, merges: list, k: int) -> dict[int, int]:
    """Assignment after undoing the last k - 1 merges; clusters 1..k by smallest id."""
    parent = {int(v): int(v) for v in ids}

    def find(v: int) -> int:
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    keep = max(0, len(ids) - k)
    for _step, left, right, _h, _s in merges[:keep]:
        a, b = find(left), find(right)
        parent[max(a, b)] = min(a, b)
    roots = sorted({find(int(v)) for v in ids})
    number = {root: pos + 1 for pos, root in enumerate(roots)}
    return {int(v): number[find(int(v))] for v in ids}


def dendrogram(ids: np.ndarray, labels: list, merges: list) -> list[tuple[int, float, float, object]]:
    """Nodes (node, x, height, label): leaves are sample ids, merges are -step."""
    if len(ids) == 0:
        return []
    if not merges:
        return [(int(ids[0]), 1.0, 0.0, labels[0])]
    node_of = {int(v): int(v) for v in ids}
    children: dict[int, tuple[int, int]] = {}
    heights: dict[int, float] = {}
    for step, left, right, height, _size in merges:
        children[-step] = (node_of[left], node_of[right])
        heights[-step] = height
        node_of[left] = -step
    root = -merges[-1][0]
    order: list[int] = []
    stack = [root]
    while stack:
        node = stack.pop()
        if node in children:
            left, right = children[node]
            stack.append(right)
            stack.append(left)
        else:
            order.append(node)
    x = {leaf: float(pos + 1) for pos, leaf in enumerate(order)}
    for step, _l, _r, _h, _s in merges:
        a, b = children[-step]
        x[-step] = (x[a] + x[b]) / 2.0
    label_of = {int(v): lab for v, lab in zip(ids, labels)}
    rows = [(leaf, x[leaf], 0.0, label_of[leaf]) for leaf in order]
    rows += [(-step, x[-step], heights[-step], None) for step, *_ in merges]
    return rows


def _lot_arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list]:
    pdf = pdf.sort_values("sample_id", kind="stable")
    ids = pdf["sample_id"].to_numpy(dtype=np.int64)
    x = np.vstack(pdf["features"].to_numpy()) if len(pdf) else np.zeros((0, len(KERNEL_FEATURES)))
    return ids, x.astype(np.float64), list(pdf["label"])


MERGE_SCHEMA = T.StructType([
    T.StructField("lot_id", T.LongType()), T.StructField("method", T.StringType()),
    T.StructField("step", T.IntegerType()), T.StructField("left_id", T.LongType()),
    T.StructField("right_id", T.LongType()), T.StructField("height", T.DoubleType()),
    T.StructField("size", T.LongType()),
])

CUT_SCHEMA = T.StructType([
    T.StructField("lot_id", T.LongType()), T.StructField("method", T.StringType()),
    T.StructField("sample_id", T.LongType()), T.StructField("cluster", T.IntegerType()),
])

LAYOUT_SCHEMA = T.StructType([
    T.StructField("lot_id", T.LongType()), T.StructField("node", T.LongType()),
    T.StructField("x", T.DoubleType()), T.StructField("height", T.DoubleType()),
    T.StructField("label", T.StringType()),
])


def _lots(kernels: DataFrame) -> DataFrame:
    """Lot rows spread over the shuffle partitions: a lot's work is quadratic in its rows."""
    return spread_groups(kernels.select("lot_id", "sample_id", "label", "features"), "lot_id")


def _large_lots(kernels: DataFrame, in_task_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Kernels of lots merged in one task, and ``(lot_id, _n)`` of larger lots (or None)."""
    sizes = kernels.groupBy("lot_id").agg(F.count(F.lit(1)).alias("_n"))
    large = sizes.where(F.col("_n") > F.lit(in_task_rows))
    if large.isEmpty():
        return kernels, None
    small = kernels.join(sizes.where(F.col("_n") <= F.lit(in_task_rows)).select("lot_id"), "lot_id", "left_semi")
    return small, cut_lineage(large)


def _rounds_distances(kernels: DataFrame, large: DataFrame) -> tuple[DataFrame, DataFrame]:
    check_pair_budget(large)
    rows = kernels.join(large.select("lot_id"), "lot_id", "left_semi")
    return rows, cut_lineage(pairwise_distances(rows.select(
        "lot_id", "sample_id", *[F.col("features")[j].alias(f) for j, f in enumerate(KERNEL_FEATURES)])))


def hclust(kernels: DataFrame, methods: tuple[str, ...] = ("average",),
           in_task_rows: int = IN_TASK_LOT_ROWS) -> DataFrame:
    """Merge tables ``(lot_id, method, step, left_id, right_id, height, size)`` per lot."""
    small, large = _large_lots(kernels, in_task_rows)
    trees = _hclust_in_task(small, methods)
    if large is not None:
        _rows, distances = _rounds_distances(kernels, large)
        for method in methods:
            trees = trees.unionByName(merge_rounds(distances, method).withColumn("method", F.lit(method))
                                      .select(*MERGE_SCHEMA.fieldNames()))
    return trees


def _hclust_in_task(kernels: DataFrame, methods: tuple[str, ...]) -> DataFrame:
    wanted = list(methods)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lot = int(pdf["lot_id"].iloc[0])
        ids, x, _labels = _lot_arrays(pdf)
        dist = distance_matrix(x)
        out = []
        for method in wanted:
            for step, left, right, height, size in linkage_tree(ids, dist, method):
                out.append((lot, method, step, left, right, height, size))
        return pd.DataFrame(out, columns=MERGE_SCHEMA.fieldNames())

    return _lots(kernels).groupBy("lot_id").applyInPandas(run, MERGE_SCHEMA)


def hclust_cut(kernels: DataFrame, k: int = 3, methods: tuple[str, ...] = ("average",),
               in_task_rows: int = IN_TASK_LOT_ROWS) -> DataFrame:
    """``(lot_id, method, sample_id, cluster)`` after cutting each method's tree at k."""
    small, large = _large_lots(kernels, in_task_rows)
    cuts = _hclust_cut_in_task(small, k, methods)
    if large is not None:
        rows, distances = _rounds_distances(kernels, large)
        for method in methods:
            merges = cut_lineage(merge_rounds(distances, method))
            cuts = cuts.unionByName(cut_merge_table(rows, merges, k).withColumn("method", F.lit(method))
                                    .select(*CUT_SCHEMA.fieldNames()))
    return cuts


def _hclust_cut_in_task(kernels: DataFrame, k: int, methods: tuple[str, ...]) -> DataFrame:
    wanted = list(methods)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lot = int(pdf["lot_id"].iloc[0])
        ids, x, _labels = _lot_arrays(pdf)
        dist = distance_matrix(x)
        out = []
        for method in wanted:
            assignment = cut_merges(ids, linkage_tree(ids, dist, method), k)
            out.extend((lot, method, int(v), assignment[int(v)]) for v in ids)
        return pd.DataFrame(out, columns=CUT_SCHEMA.fieldNames())

    return _lots(kernels).groupBy("lot_id").applyInPandas(run, CUT_SCHEMA)


def cut_trees(kernels: DataFrame, trees: DataFrame, k: int = 3, methods: tuple[str, ...] = ("average",),
              in_task_rows: int = IN_TASK_LOT_ROWS) -> DataFrame:
    """The same as ``hclust_cut``, from the merge tables that ``hclust`` made of the ``kernels``."""
    def run(lot: pd.DataFrame, merges: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(lot["sample_id"].to_numpy())
        steps = {method: list(rows.sort_values("step")[["step", "left_id", "right_id", "height", "size"]].itertuples(index=False, name=None))
                 for method, rows in merges.groupby("method")}
        out = []
        for method in methods:
            assignment = cut_merges(ids, steps.get(method, []), k)
            out.extend((int(lot["lot_id"].iloc[0]), method, int(v), assignment[int(v)]) for v in ids)
        return pd.DataFrame(out, columns=CUT_SCHEMA.fieldNames())

    small, large = _large_lots(kernels, in_task_rows)
    in_task = trees if large is None else trees.join(large.select("lot_id"), "lot_id", "left_anti")
    cuts = (spread_groups(small.select("lot_id", "sample_id"), "lot_id").groupBy("lot_id")
            .cogroup(spread_groups(in_task, "lot_id").groupBy("lot_id")).applyInPandas(run, CUT_SCHEMA))
    if large is not None:
        rows = kernels.join(large.select("lot_id"), "lot_id", "left_semi")
        merges = cut_lineage(trees.join(large.select("lot_id"), "lot_id", "left_semi"))
        for method in methods:
            cuts = cuts.unionByName(cut_merge_table(rows, merges.where(F.col("method") == method).drop("method"), k)
                                    .withColumn("method", F.lit(method)).select(*CUT_SCHEMA.fieldNames()))
    return cuts


def dendrogram_layout(kernels: DataFrame, method: str = "average", in_task_rows: int = IN_TASK_LOT_ROWS) -> DataFrame:
    """Place, height and label of every node of each lot's tree, as for drawing it."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lot = int(pdf["lot_id"].iloc[0])
        ids, x, labels = _lot_arrays(pdf)
        rows = dendrogram(ids, labels, linkage_tree(ids, distance_matrix(x), method))
        return pd.DataFrame([(lot, *r) for r in rows], columns=LAYOUT_SCHEMA.fieldNames())

    small, large = _large_lots(kernels, in_task_rows)
    layout = _lots(small).groupBy("lot_id").applyInPandas(run, LAYOUT_SCHEMA)
    if large is not None:
        rows, distances = _rounds_distances(kernels, large)
        layout = layout.unionByName(layout_merge_table(rows, cut_lineage(merge_rounds(distances, method))))
    return layout


def _merge_runner(method: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return hclust(load_clean_kernels(spark, folder), (method,)).drop("method")
    run.__name__ = "run_hclust_" + method.replace(".", "_").lower()
    run.__doc__ = f"Merge table of the {method} linkage for every lot."
    return run


run_hclust_ward_d = _merge_runner("ward.D")
run_hclust_ward_d2 = _merge_runner("ward.D2")
run_hclust_single = _merge_runner("single")
run_hclust_complete = _merge_runner("complete")
run_hclust_average = _merge_runner("average")
run_hclust_mcquitty = _merge_runner("mcquitty")
run_hclust_median = _merge_runner("median")
run_hclust_centroid = _merge_runner("centroid")


def run_cut_tree(spark: SparkSession, folder: str) -> DataFrame:
    return hclust_cut(load_clean_kernels(spark, folder), 3, ("average",)).select("lot_id", "sample_id", "cluster")


def run_dendrogram_layout(spark: SparkSession, folder: str) -> DataFrame:
    return dendrogram_layout(load_clean_kernels(spark, folder))


# ---------------------------------------------------------------- k-means

def _sq_dist(x: Column, c: Column) -> Column:
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)


def initial_centres(points: DataFrame, k: int, seed: int) -> DataFrame:
    """k distinct points per group, chosen by a seeded hash of their smallest id."""
    distinct = points.groupBy("lot_id", "features").agg(F.min("sample_id").alias("_rep"))
    picked = head_per_group(distinct, ["lot_id"], [F.xxhash64(F.lit(int(seed)), F.col("_rep")), F.col("_rep")],
                            k, rank_col="cluster")
    return picked.select("lot_id", F.col("cluster").cast("int"), F.col("features").alias("centre"))


def _centre_lists(centres: DataFrame) -> DataFrame:
    return centres.groupBy("lot_id").agg(
        F.collect_list(F.struct("cluster", "centre", "n")).alias("_cs"))


def _centres_from(assigned: DataFrame, d: int) -> DataFrame:
    return (assigned.groupBy("lot_id", "cluster")
            .agg(F.array(*[F.avg(F.col("features")[j]) for j in range(d)]).alias("centre"),
                 F.count(F.lit(1)).alias("n")))


def transfer_rows(lot: pd.DataFrame, k: int, passes: int) -> pd.DataFrame:
    """Move single rows of one lot to the cluster that lowers the sum of squares most.

    A pass visits every row once and updates the two means after each move; it ends when a pass
    moves nothing, which is a local optimum under single moves. A lot's seven numbers a row are
    held in one task, which takes time in proportion to its rows for each pass.
    """
    lot = lot.sort_values("sample_id")
    rows, cluster = np.stack(lot["features"].to_numpy()), lot["cluster"].to_numpy() - 1
    sizes = np.bincount(cluster, minlength=k).astype(float)
    sums = np.stack([rows[cluster == c].sum(axis=0) for c in range(k)])
    for _ in range(passes):
        moved = False
        for i, row in enumerate(rows):
            own = cluster[i]
            if sizes[own] < 2:
                continue
            far = ((row - sums / np.maximum(sizes, 1)[:, None]) ** 2).sum(axis=1)
            cost = far * sizes / (sizes + 1)
            cost[own] = far[own] * sizes[own] / (sizes[own] - 1)
            to = int(cost.argmin())
            if cost[own] - cost[to] > 1e-12:
                sums[own] -= row
                sums[to] += row
                sizes[own] -= 1
                sizes[to] += 1
                cluster[i], moved = to, True
        if not moved:
            break
    return lot[["lot_id", "sample_id"]].assign(cluster=(cluster + 1).astype("int32"))


def kmeans_by_lot(points: DataFrame, k: int = 3, max_iter: int = 20, seed: int = 1990) -> DataFrame:
    """``(lot_id, sample_id, cluster)`` for every row, clusters renumbered 1..k by smallest id."""
    d = len(KERNEL_FEATURES)
    pts = cut_lineage(points.select("lot_id", "sample_id", "features"))
    centres = initial_centres(pts, k, seed).withColumn("n", F.lit(1).cast("long"))
    centres = cut_lineage(centres)
    assigned = None
    rounds = 0
    # Lloyd rounds: nearest centre, then means; an emptied cluster keeps its old centre.
    # Half of the rounds are left for transfers of single rows.
    while rounds < max(1, max_iter // 2):
        rounds += 1
        cur = _centre_lists(centres)
        nearest = F.array_min(F.transform("_cs", lambda c: F.struct(_sq_dist(F.col("features"), c["centre"]).alias("d"),
                                                                     c["cluster"].alias("cl"))))
        assigned = pts.join(cur, "lot_id").select("lot_id", "sample_id", "features",
                                                  nearest["cl"].alias("cluster"))
        moved = _centres_from(assigned, d)
        new = (centres.alias("o").join(moved.alias("m"), ["lot_id", "cluster"], "left")
               .select("lot_id", "cluster", F.coalesce(F.col("m.centre"), F.col("o.centre")).alias("centre"),
                       F.coalesce(F.col("m.n"), F.lit(0)).cast("long").alias("n"),
                       F.col("o.centre").alias("_old")))
        new = cut_lineage(new)
        changed = new.where(F.col("centre") != F.col("_old")).count()
        centres = new.drop("_old")
        if changed == 0:
            break
    passes = max_iter - rounds
    schema = "lot_id long, sample_id long, cluster int"
    assignment = cut_lineage(spread_groups(assigned.select("lot_id", "sample_id", "features", "cluster"), "lot_id")
                             .groupBy("lot_id").applyInPandas(lambda lot: transfer_rows(lot, k, passes), schema))
    first = assignment.groupBy("lot_id", "cluster").agg(F.min("sample_id").alias("_first"))
    order = Window.partitionBy("lot_id").orderBy("_first")
    numbered = first.withColumn("_num", F.row_number().over(order).cast("int"))
    return (assignment.join(numbered, ["lot_id", "cluster"])
            .select("lot_id", "sample_id", F.col("_num").alias("cluster")))


def run_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return kmeans_by_lot(load_clean_kernels(spark, folder))
