import os
import tracemalloc

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.cleaning import KERNEL_FEATURES
from tessera.functions.ranking import blocked_row_number
from tessera.operators import neighbors


def test_blocked_row_number_equals_window(spark):
    rng = np.random.RandomState(2)
    rows = [(int(i), int(rng.choice([1, 1, 1, 2, 3])), int(rng.randint(0, 50))) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, grp int, pos long")
    got = blocked_row_number(df, ["grp"], "pos", ["pos", "id"], out_col="rn", block_size=7)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("grp").orderBy("pos", "id")))
    assert sorted(got.select("id", "rn").collect()) == sorted(want.select("id", F.col("rn").cast("long")).collect())
    glob = blocked_row_number(df, [], "pos", ["pos", "id"], out_col="rn", lead_cols=["grp"], block_size=5)
    gwant = df.withColumn("rn", F.row_number().over(Window.orderBy("grp", "pos", "id")))
    assert sorted(glob.select("id", "rn").collect()) == sorted(gwant.select("id", F.col("rn").cast("long")).collect())


def test_pairwise_distances_hot_lot_blocks(spark):
    rng = np.random.RandomState(4)
    rows = []
    for i in range(60):
        lot = 1 if i < 45 else 2           # one lot holds most rows
        v = rng.standard_normal(7).round(2).tolist()
        rows.append((i, lot, *v))
    rows.append((60, 1, *rows[3][2:]))     # repeated measurements: distance 0
    df = spark.createDataFrame(rows, "sample_id long, lot_id long, " + ", ".join(f"{f} double" for f in KERNEL_FEATURES))
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in neighbors.pairwise_distances(df, block_rows=8).collect()}
    x = {r[0]: (r[1], np.array(r[2:])) for r in rows}
    want = {}
    for a in x:
        for b in x:
            if a < b and x[a][0] == x[b][0]:
                want[(a, b)] = float(np.sqrt(((x[a][1] - x[b][1]) ** 2).sum()))
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    assert got[(3, 60)] == 0.0


def _frames(spark, train, test):
    schema = "_id long, _label int, pixels array<double>"
    return (spark.createDataFrame(train, schema), spark.createDataFrame(test, schema))


def test_knn_keeps_ties_across_chunks(spark):
    rng = np.random.RandomState(9)
    base = rng.standard_normal((30, 256))
    train = [(i, i % 3, base[i].tolist()) for i in range(30)]
    train += [(100 + i, 2, base[i].tolist()) for i in range(5)]   # exact copies tie with their originals
    test = [(1000 + i, 0, (base[i] + 0.01).tolist()) for i in range(6)]
    tr, te = _frames(spark, train, test)
    small_budget = 10 * 256 * 8                                  # forces several broadcast chunks
    got = neighbors.knn_join(te, tr, k=3, budget_bytes=small_budget).collect()
    tx = np.array([t[2] for t in train])
    for t in test:
        d = np.sqrt(((tx - np.array(t[2])) ** 2).sum(1))
        kth = np.sort(d)[2]
        want = {train[j][0] for j in np.nonzero(d <= kth)[0]}
        mine = {r["train_id"]: r for r in got if r["test_id"] == t[0]}
        assert set(mine) == want
        for tid, r in mine.items():
            j = [row[0] for row in train].index(tid)
            assert r["rank"] == 1 + int((d < d[j]).sum())


def test_knn_by_blocks_of_one_frame(spark):
    x = np.random.RandomState(4).standard_normal((40, 8))
    rows = spark.createDataFrame([(i, i % 3, v.tolist()) for i, v in enumerate(x)], "_id long, _label int, pixels array<double>")
    got = neighbors.knn_join(rows.where("_id >= 30"), rows.where("_id < 30"), 4, d=8, budget_bytes=500).collect()
    want = {(i, int(j)) for i in range(30, 40) for j in np.argsort(((x[:30] - x[i]) ** 2).sum(axis=1))[:4]}
    assert {(r.test_id, r.train_id) for r in got} == want and len(got) == 40


def test_nearest_rows_take_bounded_memory():
    x = np.random.RandomState(5).standard_normal((20_000, 256))
    tracemalloc.start()
    found = list(neighbors._nearest_in_chunk(x[:300], x, 7))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [near[dist == 0].tolist() for _, near, dist in found] == [[i] for i in range(300)]
    assert peak < 200 << 20


def test_knn_vote_ties_to_smallest_label(spark):
    from tessera.operators.neighbors import vote

    rows = [(1, 5, 0.1), (1, 3, 0.1), (1, 5, 0.2), (1, 3, 0.2), (2, 4, 0.1)]
    out = {r["test_id"]: r for r in vote(spark.createDataFrame(rows, "test_id long, train_label int, distance double")).collect()}
    assert out[1]["predicted"] == 3 and out[1]["voters"] == 4
    assert out[2]["predicted"] == 4


def test_approximate_knn_agrees_with_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    exact = {r.image_id: r.predicted for r in neighbors.run_knn_classify(spark, folder).collect()}
    approx = {r.image_id: r.predicted for r in neighbors.run_knn_classify_approx(spark, folder).collect()}
    assert exact and set(approx) == set(exact)
    assert sum(approx[i] == p for i, p in exact.items()) >= 0.95 * len(exact)
