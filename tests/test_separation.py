import os
from fractions import Fraction
from math import comb, dist

import duckdb
import pytest

from tessera.operators import separation
from tessera.operators.metrics import LATEST_PREDICTIONS_SQL

FEATURES = ("area", "perimeter", "compactness", "kernel_length", "kernel_width", "asymmetric_coefficient", "kernel_groove_length")


def silhouette(points):
    clusters = sorted({c for c, _ in points})
    if len(clusters) < 2:
        return None
    values = []
    for i, (own, x) in enumerate(points):
        mean = {}
        for c in clusters:
            away = [dist(x, y) for j, (k, y) in enumerate(points) if k == c and j != i]
            mean[c] = sum(away) / len(away) if away else None
        a, b = mean[own], min(mean[c] for c in clusters if c != own)
        values.append(0 if a is None or max(a, b) == 0 else (b - a) / max(a, b))
    return sum(values) / len(values)


def test_silhouette_equals_plain_python_with_runs_larger_than_a_block(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = [spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("cluster_assignments", "kernel_samples")]
    kernels = {r.sample_id: tuple(r[f] for f in FEATURES) for r in tables[1].collect()}
    runs = {}
    for r in tables[0].collect():
        run = runs.setdefault(r.run_id, ([], set()))
        run[1].add(r.method.strip())
        x = kernels.get(r.sample_id)
        if r.cluster is not None and x and None not in x:
            run[0].append((r.cluster, x))
    for block in (separation.BLOCK_POINTS, 40):
        got = {r.run_id: tuple(r)[1:] for r in separation.run_silhouette(*tables, block_points=block).collect()}
        assert set(got) == set(runs)
        for number, (points, methods) in runs.items():
            assert got[number][:3] == (min(methods), len(points), len({c for c, _ in points}))
            assert got[number][3] == pytest.approx(silhouette(points))


def test_odd_clusterings(spark):
    kernels = spark.createDataFrame([(k, *[float(k // 2)] * 7) for k in range(6)] + [(9, None, *[1.0] * 6), (10, float("nan"), *[1.0] * 6)],
                                    "sample_id long, " + ", ".join(f"{f} double" for f in FEATURES))
    rows = [(1, " a\t", 0, 1), (1, "a", 1, 1), (1, "a", 4, 2), (2, "b", 0, 1), (2, "b", 1, 2), (3, "c", 9, 1), (3, "c", 10, 2), (3, "c", 0, None), (4, "d", 2, 3), (4, "d", 2, 3)]
    got = separation.run_silhouette(spark.createDataFrame(rows, "run_id long, method string, sample_id long, cluster int"), kernels)
    assert {tuple(r) for r in got.collect()} == {(1, "a", 3, 2, 2 / 3), (2, "b", 2, 2, 0.0), (3, "c", 0, 0, None), (4, "d", 2, 1, None)}


def test_sign_test_equals_exact_fractions_and_stays_finite():
    for gained in range(0, 40, 3):
        for lost in range(0, 60, 7):
            n, m = gained + lost, min(gained, lost)
            want = min(Fraction(1), 2 * sum(Fraction(comb(n, i), 2**n) for i in range(m + 1)))
            assert separation.sign_test(gained, lost) == pytest.approx(float(want), rel=1e-9) == separation.sign_test(lost, gained)
    assert separation.sign_test(500_000, 500_000) == 1 and separation.sign_test(0, 1_000_000) == 0
    # Two standard deviations from even.
    assert separation.sign_test(501_000, 499_000) == pytest.approx(0.0455, abs=2e-4)
    assert separation.sign_test(5_000_100_000, 4_999_900_000) == pytest.approx(0.0455, abs=2e-4)


def test_significance_of_the_logged_predictions(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    db = duckdb.connect()
    for name in ("predictions", "experiment_jobs"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = db.sql("WITH " + LATEST_PREDICTIONS_SQL + r""",
        scored AS (SELECT job_id, classifier, image_id, coalesce(predicted = actual, false)::int AS ok FROM latest),
        base AS (SELECT * FROM scored WHERE job_id = (SELECT min(job_id) FROM experiment_jobs WHERE lower(regexp_replace(reducer, '^\s+|\s+$', '', 'g')) = 'none'))
        SELECT s.job_id, classifier, count(*), count(*) FILTER (s.ok > b.ok), count(*) FILTER (s.ok < b.ok) FROM scored s JOIN base b USING (classifier, image_id)
        WHERE s.job_id != b.job_id GROUP BY ALL""").fetchall()
    got = separation.run_delta_significance(spark, folder).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want) and want
    assert all(r.delta == (r.gained - r.lost) / r.n and r.p_value == separation.sign_test(r.gained, r.lost) for r in got)
    none = spark.createDataFrame([(1, "pca")], "job_id long, reducer string")
    assert separation.delta_significance(separation.load_latest_predictions(spark, folder), none).collect() == []
