import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.cleaning import KERNEL_FEATURES, LINKAGE_METHODS
from tessera.operators import cluster
from tessera.operators.metrics import match_from_contingency


#: Distance of cluster m to the union of i and j: a and b are its distances to them, c is theirs, i, j and m are sizes.
UNION_DISTANCES = {
    "ward.D": lambda a, b, c, i, j, m: ((i + m) * a + (j + m) * b - m * c) / (i + j + m),
    "ward.D2": lambda a, b, c, i, j, m: ((i + m) * a + (j + m) * b - m * c) / (i + j + m),
    "single": lambda a, b, c, i, j, m: min(a, b),
    "complete": lambda a, b, c, i, j, m: max(a, b),
    "average": lambda a, b, c, i, j, m: (i * a + j * b) / (i + j),
    "mcquitty": lambda a, b, c, i, j, m: (a + b) / 2,
    "median": lambda a, b, c, i, j, m: (a + b) / 2 - c / 4,
    "centroid": lambda a, b, c, i, j, m: (i * a + j * b) / (i + j) - i * j * c / (i + j) ** 2,
}


def naive_tree(ids, x, method):
    """Textbook agglomeration with a full scan each step (slow, obviously right)."""
    clusters = {int(i): [k] for k, i in enumerate(ids)}
    diff = x[:, None, :] - x[None, :, :]
    base = np.sqrt((diff * diff).sum(2))
    d = {}
    for a, b in itertools.combinations(sorted(clusters), 2):
        v = base[clusters[a][0], clusters[b][0]]
        d[(a, b)] = v * v if method == "ward.D2" else v
    merges = []
    step = 0
    while len(clusters) > 1:
        step += 1
        (a, b), c = min(d.items(), key=lambda kv: (kv[1], kv[0]))
        na, nb = len(clusters[a]), len(clusters[b])
        for m in clusters:
            if m in (a, b):
                continue
            da = d[tuple(sorted((a, m)))]
            db = d[tuple(sorted((b, m)))]
            nm = len(clusters[m])
            d[tuple(sorted((a, m)))] = UNION_DISTANCES[method](da, db, c, na, nb, nm)
        for key in [k for k in d if b in k]:
            del d[key]
        clusters[a] += clusters.pop(b)
        height = np.sqrt(c) if method == "ward.D2" else c
        merges.append((step, a, b, height, na + nb))
    return merges


@pytest.mark.parametrize("method", LINKAGE_METHODS)
def test_tree_matches_naive_with_duplicates(method):
    rng = np.random.RandomState(7)
    x = rng.standard_normal((25, 3)).round(1)
    x[5] = x[2]      # repeated rows give exact ties at distance 0
    x[9] = x[2]
    ids = np.arange(100, 125)
    got = cluster.linkage_tree(ids, cluster.distance_matrix(x), method)
    want = naive_tree(ids, x, method)
    assert [m[:3] for m in got] == [m[:3] for m in want]
    assert np.allclose([m[3] for m in got], [m[3] for m in want])


def test_cut_and_layout():
    x = np.array([[0.0], [0.1], [5.0], [5.1], [10.0]])
    ids = np.array([1, 2, 3, 4, 5])
    merges = cluster.linkage_tree(ids, cluster.distance_matrix(x), "average")
    assert cluster.cut_merges(ids, merges, 3) == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3}
    assert cluster.cut_merges(ids[:2], merges[:0], 3) == {1: 1, 2: 2}
    nodes = cluster.dendrogram(ids, list("aabbc"), merges)
    leaves = [n for n in nodes if n[0] > 0]
    assert [n[0] for n in leaves] == [1, 2, 3, 4, 5]
    assert len(nodes) == 9


def test_median_heights_can_fall():
    # near-equilateral triangle: the second merge is lower than the first
    x = np.array([[0.0, 0.0], [1.0, 0.0], [0.5, 0.9]])
    merges = cluster.linkage_tree(np.array([1, 2, 3]), cluster.distance_matrix(x), "median")
    assert merges[1][3] < merges[0][3]


def test_clusters_are_matched_among_many_labels(spark):
    # Cluster c agrees most with label c * 7 mod 25, and a little with the next one.
    cells = [(run, c, f"v{(c * 7 + more) % 25:02d}", 9 - 5 * more) for run in (1, 2) for c in range(25) for more in (0, 1)]
    got = match_from_contingency(spark.createDataFrame(cells, "run_id long, cluster int, label string, n long")).collect()
    assert {tuple(r) for r in got} == {(run, c, f"v{c * 7 % 25:02d}", 9) for run in (1, 2) for c in range(25)}
    few = spark.createDataFrame([(1, 1, "a", 3), (1, 2, "a", 3), (1, 3, "b", 1)], "run_id long, cluster int, label string, n long")
    assert {tuple(r) for r in match_from_contingency(few).collect()} == {(1, 1, "a", 3), (1, 2, None, 0), (1, 3, "b", 1)}


def _blobs(spark, lots=(1, 2), n=30, seed=5):
    rng = np.random.RandomState(seed)
    rows = []
    sid = 0
    centres = np.array([[0.0] * 7, [8.0] * 7, [-8.0] + [0.0] * 6])
    for lot in lots:
        for c, name in enumerate(["amber", "russet", "pale"]):
            for _ in range(n):
                v = centres[c] + rng.standard_normal(7)
                rows.append((sid, lot, name, v.tolist(), *v.tolist()))
                sid += 1
    schema = "sample_id long, lot_id long, label string, features array<double>, " + ", ".join(
        f"{f} double" for f in KERNEL_FEATURES)
    return spark.createDataFrame(rows, schema)


def test_kmeans_is_local_optimum(spark):
    df = _blobs(spark)
    out = cluster.kmeans_by_lot(df).join(df.select("sample_id", "features"), "sample_id").collect()
    for lot in (1, 2):
        rows = [r for r in out if r["lot_id"] == lot]
        x = np.array([r["features"] for r in rows])
        lab = np.array([r["cluster"] for r in rows])
        assert set(lab) == {1, 2, 3}
        cents = {c: x[lab == c].mean(0) for c in (1, 2, 3)}
        sizes = {c: (lab == c).sum() for c in (1, 2, 3)}
        for xi, li in zip(x, lab):
            remove = sizes[li] / (sizes[li] - 1) * ((xi - cents[li]) ** 2).sum() if sizes[li] > 1 else np.inf
            for c in (1, 2, 3):
                if c != li:
                    assert sizes[c] / (sizes[c] + 1) * ((xi - cents[c]) ** 2).sum() >= remove - 1e-9


def test_compare_linkages_on_blobs(spark):
    from tessera.plans.clustering import compare_linkages

    df = _blobs(spark)
    res = compare_linkages(df).collect()
    assert len(res) == 2 * len(LINKAGE_METHODS)
    best = {r["method"]: r["accuracy"] for r in res if r["lot_id"] == 1}
    assert best["average"] == 1.0 and best["ward.D2"] == 1.0


def test_kmeans_is_a_local_optimum_in_every_lot(spark, data_dir):
    kernels = cluster.load_clean_kernels(spark, os.path.join(data_dir, "sf0.1"))
    found = cluster.kmeans_by_lot(kernels).join(kernels.select("lot_id", "sample_id", "features"), ["lot_id", "sample_id"]).toPandas()
    for lot, rows in found.groupby("lot_id"):
        x, own = np.stack(rows["features"]), rows["cluster"].to_numpy() - 1
        size = np.bincount(own, minlength=3)
        centres = np.stack([x[own == c].mean(axis=0) for c in range(size.size) if size[c]])
        far = ((x[:, None] - centres) ** 2).sum(axis=2)
        away = far[np.arange(len(x)), own] * size[own] / np.maximum(size[own] - 1, 1)
        gain = away[:, None] - far * size / (size + 1)
        gain[np.arange(len(x)), own] = 0
        assert gain[size[own] > 1].max() <= 1e-9, lot
