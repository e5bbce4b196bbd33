import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import pca


def _offset_low_rank(spark, n_per=40, labels=(0, 1), seed=3):
    rng = np.random.RandomState(seed)
    rows = []
    rid = 0
    for lab in labels:
        basis = rng.standard_normal((3, 256))
        for _ in range(n_per):
            x = rng.standard_normal(3) @ basis + 5.0 + 0.01 * rng.standard_normal(256)
            rows.append((rid, lab, rid, x.tolist()))
            rid += 1
    return spark.createDataFrame(rows, "image_id long, label int, position long, pixels array<double>")


def _numpy_fit(x):
    vals, vecs = np.linalg.eigh(x.T @ x)
    order = np.argsort(-vals)
    return vals[order][:min(x.shape)], vecs[:, order][:, :min(x.shape)]


def test_uncentred_fit_matches_numpy(spark):
    df = _offset_low_rank(spark)
    model = pca.fit_by_group(df).orderBy("label", "component").collect()
    for lab in (0, 1):
        x = np.array([r["pixels"] for r in df.where(F.col("label") == lab).collect()])
        vals, vecs = _numpy_fit(x)
        got = [r for r in model if r["label"] == lab]
        assert len(got) == min(x.shape)
        assert np.allclose([r["eigenvalue"] for r in got[:5]], vals[:5], rtol=1e-9)
        for j in range(3):
            v = np.array(got[j]["loading"])
            assert abs(abs(v @ vecs[:, j]) - 1) < 1e-8
            assert v[np.argmax(np.abs(v))] > 0
        assert np.isclose(got[0]["sdev"], np.sqrt(vals[0] / (len(x) - 1)))


def test_loadings_orthonormal_and_full_rebuild_exact(spark):
    df = _offset_low_rank(spark, n_per=300, labels=(0,))
    model = pca.fit_by_group(df)
    v = np.array([r["loading"] for r in model.orderBy("component").collect()])
    assert np.allclose(v @ v.T, np.eye(len(v)), atol=1e-8)
    scores = pca.pca_transform_by_group(df, model).orderBy("image_id").collect()
    x = np.array([r["pixels"] for r in df.orderBy("image_id").collect()])
    rebuilt = np.array([r["scores"] for r in scores]) @ v
    assert np.allclose(rebuilt, x, atol=1e-8)


def test_centred_and_uncentred_differ(spark):
    df = _offset_low_rank(spark, n_per=60, labels=(0,))
    plain = pca.fit_by_group(df).where("component = 1").first()["eigenvalue"]
    centred = pca.fit_by_group(df, centered=True).where("component = 1").first()["eigenvalue"]
    assert plain > 10 * centred


def test_components_for_variance_and_error_decreasing(spark):
    df = _offset_low_rank(spark, n_per=50, labels=(0,))
    model = pca.fit_by_group(df)
    x = np.array([r["pixels"] for r in df.collect()])
    vals, _ = _numpy_fit(x)
    share = np.cumsum(vals) / vals.sum()
    want = int(np.argmax(share >= 0.95) + 1)
    got = pca.components_for_variance(model).first()
    assert got["components"] == want
    sweep = pca.pca_reconstruction_sweep(df, model, ks=(1, 2, 3)).where("k > 0")
    ids, errors = [r["image_id"] for r in df.collect()], []
    _, vecs = _numpy_fit(x)
    for k in (1, 2, 3):
        rebuilt = x @ vecs[:, :k] @ vecs[:, :k].T
        rows = {r["image_id"]: r["pixels"] for r in sweep.where(F.col("k") == k).collect()}
        peak = np.abs(rebuilt).max()
        assert np.allclose([rows[i] for i in ids], rebuilt / peak, atol=1e-8)
        errors.append(((np.array([rows[i] for i in ids]) * peak - x) ** 2).sum())
    assert errors[0] > errors[1] > errors[2]


def test_approximate_spectrum_within_one_percent(spark, data_dir):
    from tessera.operators.prep import load_clean_images

    clean = load_clean_images(spark, f"{data_dir}/sf0.01")
    exact = {(r["label"], r["component"]): r["variance"] for r in pca.pca_spectrum(pca.fit_by_group(clean)).collect()}
    approx = {(r["label"], r["component"]): r["variance"] for r in pca.pca_spectrum_approx(clean).collect()}
    assert set(exact) == set(approx)
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.01 * value
