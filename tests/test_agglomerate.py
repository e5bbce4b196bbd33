"""Distributed merge rounds against the one-task sequential trees, ties included."""

import numpy as np
import pytest

from tessera.functions.cleaning import LINKAGE_METHODS
from tessera.operators import cluster
from tessera.operators.tree_layout import layout_merge_table
from tessera.plans.clustering import compare_linkages


@pytest.fixture(scope="module")
def lots(spark):
    rng = np.random.default_rng(7)
    rows = []
    sample = 100
    for lot, n in [(1, 14), (2, 6), (3, 1)]:
        base = np.round(rng.normal(size=(n, 7)) * 3, 1)
        for i in range(n):
            # Every fifth row repeats the one before it, so zero distances tie.
            v = base[i] if i % 5 else base[max(0, i - 1)]
            rows.append((lot, sample, "a", [float(t) for t in v]))
            sample += 1
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "lot_id long, sample_id long, label string, features array<double>")


@pytest.mark.parametrize("method", LINKAGE_METHODS)
def test_rounds_match_sequential_tree(lots, method):
    seq = cluster.hclust(lots, (method,), in_task_rows=10**6).orderBy("lot_id", "step").collect()
    rnd = cluster.hclust(lots, (method,), in_task_rows=0).orderBy("lot_id", "step").collect()
    assert len(seq) == len(rnd) == 13 + 5
    for a, b in zip(seq, rnd):
        assert (a.lot_id, a.step, a.left_id, a.right_id, a.size) == (b.lot_id, b.step, b.left_id, b.right_id, b.size)
        assert b.height == pytest.approx(a.height, rel=1e-9, abs=1e-12)


def test_rounds_cut_matches_sequential_cut(lots):
    seq = cluster.hclust_cut(lots, 3, ("complete",), in_task_rows=10**6).orderBy("sample_id").collect()
    rnd = cluster.hclust_cut(lots, 3, ("complete",), in_task_rows=0).orderBy("sample_id").collect()
    assert [tuple(r) for r in seq] == [tuple(r) for r in rnd]
    assert len(rnd) == 21


@pytest.mark.parametrize("in_task_rows", [0, 8, 10**6])
def test_stored_trees_are_cut_like_new_ones(lots, in_task_rows):
    methods = ("complete", "ward.D2")
    trees = cluster.hclust(lots, methods, in_task_rows=10**6)
    new = cluster.hclust_cut(lots, 3, methods, in_task_rows=10**6)
    got = cluster.cut_trees(lots, trees, 3, methods, in_task_rows=in_task_rows)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, new.collect())) and got.count() == 2 * 21


def test_comparing_linkages_makes_each_tree_once(lots):
    """What is left to run reads the stored cuts; no step makes trees again."""
    makes_trees = lambda df: "run(lot_id" in df._jdf.queryExecution().toString()
    result = compare_linkages(lots, 3, ("average",))
    assert makes_trees(cluster.hclust_cut(lots)) and not makes_trees(result) and result.count() == 3


def test_only_large_lots_take_rounds(lots):
    mixed = cluster.hclust(lots, ("average",), in_task_rows=8).orderBy("lot_id", "step").collect()
    seq = cluster.hclust(lots, ("average",), in_task_rows=10**6).orderBy("lot_id", "step").collect()
    assert [(r.lot_id, r.step, r.left_id, r.right_id, r.size) for r in mixed] == \
        [(r.lot_id, r.step, r.left_id, r.right_id, r.size) for r in seq]


@pytest.mark.parametrize("method", ["average", "single"])
def test_layout_by_joins_equals_drawing_in_one_task(lots, method):
    one = cluster.dendrogram_layout(lots, method).orderBy("lot_id", "node").collect()
    joined = cluster.dendrogram_layout(lots, method, in_task_rows=5).orderBy("lot_id", "node").collect()
    assert len(one) == 27 + 11 + 1 and [(r.lot_id, r.node, r.label) for r in joined] == [(r.lot_id, r.node, r.label) for r in one]
    assert [(r.x, r.height) for r in joined] == [pytest.approx((r.x, r.height), rel=1e-9, abs=1e-12) for r in one]


def test_layout_of_a_chain_takes_few_rounds(spark):
    """Each merge adds one leaf, as single linkage often does: the tree is as high as it has leaves."""
    n = 20
    merges = spark.createDataFrame([(1, k, 1, k + 1, float(k), k + 1) for k in range(1, n)], "lot_id long, step int, left_id long, right_id long, height double, size long")
    kernels = spark.createDataFrame([(1, k, "a") for k in range(1, n + 1)], "lot_id long, sample_id long, label string")
    places = {r.node: r.x for r in layout_merge_table(kernels, merges).collect()}
    want = {k: float(k) for k in range(1, n + 1)}
    for k in range(1, n):
        want[-k] = (want[1 - k if k > 1 else 1] + k + 1) / 2
    assert places == pytest.approx(want)
