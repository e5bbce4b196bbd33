import os

import numpy as np
import pytest

from tessera.operators import subspaces
from tessera.operators.prep import load_clean_images
from tessera.session import cut_lineage

SCHEMA = "image_id long, label int, pixels array<double>"


@pytest.fixture(scope="module")
def images(spark, data_dir):
    rows = cut_lineage(load_clean_images(spark, os.path.join(data_dir, "sf0.001")))
    data = rows.collect()
    labels = np.array([r.label for r in data])
    return rows, np.array([r.image_id for r in data]), labels, np.array([r.pixels for r in data])


def leading(matrix):
    values, vectors = np.linalg.eigh(matrix)
    return values[::-1], vectors[:, ::-1]


def test_scaled_rebuild_equals_numpy(images):
    rows, ids, labels, x = images
    got = {r.image_id: np.array(r.pixels) for r in subspaces.pca_reconstruct_scaled(rows, [1, 2, 5]).collect()}
    assert set(got) == set(ids)
    for label in set(labels):
        own = x[labels == label]
        centre, scale = own.mean(axis=0), own.std(axis=0, ddof=1) if len(own) > 1 else np.ones(256)
        scale = np.where(np.ptp(own, axis=0) == 0, 1.0, scale)
        z = (own - centre) / scale
        v = leading(z.T @ z)[1][:, [0, 1, 4]]
        want = scale * (z @ v @ v.T) + 251 / 256 * centre
        want /= np.abs(want).max()
        assert np.allclose([got[i] for i in ids[labels == label]], want, atol=1e-6)


def test_scaled_rebuild_with_constant_pixels_and_a_lone_image(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(9, 4)) * [1, 5, 0, 0] + [0, 1, 0.3, 0]
    rows = spark.createDataFrame([(k, int(k == 8), v.tolist()) for k, v in enumerate(x)], SCHEMA)
    got = {r.image_id: r.pixels for r in subspaces.pca_reconstruct_scaled(rows, [1, 2], d=4).collect()}
    want = x[:8] - x[:8].mean(axis=0) + x[:8].mean(axis=0) * 2 / 4
    assert np.allclose([got[k] for k in range(8)], want / np.abs(want).max(), atol=1e-9)
    assert np.allclose(got[8], x[8] / np.abs(x[8]).max())


def test_errors_equal_those_of_rebuilt_images(images):
    rows, _, labels, x = images
    got = {(r.reducer, r.n_comp, r.label): (r.n, r.error) for r in subspaces.reconstruction_error(rows).collect()}
    centred = x - x.mean(axis=1, keepdims=True)
    shared = leading(centred.T @ centred)[1]
    for label in set(labels):
        own, less_mean = x[labels == label], centred[labels == label]
        loadings = leading(own.T @ own)[1]
        for reducer, rows_, basis, counts in (("pca", own, loadings, (1, 2, 3, 5, 15, 30, 75, 150, 256)), ("ica", less_mean, shared, (1, 2, 3, 5, 15, 30, 75, 150, 255))):
            for k in counts:
                rebuilt = rows_ @ basis[:, :k] @ basis[:, :k].T
                n, error = got.pop((reducer, k, label))
                assert n == len(own) and error == pytest.approx(((rows_ - rebuilt) ** 2).mean(), abs=2e-9)
            assert error == 0
    assert not got


def test_planted_wrong_labels_are_found(spark):
    rng = np.random.default_rng(2)
    bases = rng.normal(size=(3, 2, 12))
    rows = [(k, k % 3, (rng.normal(size=2) @ bases[k % 3]).tolist()) for k in range(120)]
    wrong = {6: 1, 7: 2, 20: None}
    rows = [(k, wrong.get(k, label), v) for k, label, v in rows] + [(500, 2, [0.0] * 12)]
    images = spark.createDataFrame(rows, SCHEMA)
    model = images.where("image_id not in (6, 7)")
    for budget in (1 << 20, 12 * 8 * 2):
        audit = subspaces.label_audit(images, share=0.9, d=12, budget_bytes=budget).collect()
        assert {r.image_id: (r.label, r.suggested) for r in audit}[20] == (None, 2)
        assert {6, 7, 20} <= {r.image_id for r in audit} and 500 not in {r.image_id for r in audit}
    clean = subspaces.label_audit(model, share=0.9999999, d=12).collect()
    assert [(r.image_id, r.suggested, r.label_error, r.suggested_error) for r in clean] == [(20, 2, None, 0.0)]


def test_audit_equals_numpy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(os.path.join(folder, "image_vectors.parquet")).collect()
    rows = [r for r in raw if r.pixels is not None and len(r.pixels) == 256 and np.isfinite(np.array(r.pixels, float)).all()]
    x, labels = np.array([r.pixels for r in rows]), [r.label for r in rows]
    errors = {}
    for label in sorted({v for v in labels if v is not None}):
        own = x[[v == label for v in labels]]
        values, vectors = leading(own.T @ own)
        k = int(np.searchsorted(np.cumsum(values), 0.95 * values.sum())) + 1
        errors[label] = np.round(((x - x @ vectors[:, :k] @ vectors[:, :k].T) ** 2).sum(axis=1), 6)
    want = {}
    for i, r in enumerate(rows):
        suggested = min(errors, key=lambda label: (errors[label][i], label != r.label, label))
        if r.label != suggested:
            want[r.image_id] = (r.label, suggested, errors[r.label][i] if r.label is not None else None, errors[suggested][i])
    got = {r.image_id: tuple(r)[1:] for r in subspaces.run_label_audit(spark, folder).collect()}
    assert set(got) == set(want) and got
    for number, row in want.items():
        assert got[number][:2] == row[:2] and got[number][2:] == pytest.approx(row[2:], abs=2e-6)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert subspaces.reconstruction_error(none).collect() == subspaces.label_audit(none).collect() == subspaces.pca_reconstruct_scaled(none).collect() == []
