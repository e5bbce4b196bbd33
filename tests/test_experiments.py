import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from plain_classifiers import bayes
from tessera.operators.prep import load_clean_images, stratified_split
from tessera.plans import experiments

TRAIN, TEST = 14, 5


@pytest.fixture(scope="module")
def clean(spark, data_dir):
    return load_clean_images(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def arrays(clean):
    rows = stratified_split(clean, TRAIN, TEST).collect()
    part = lambda name: (np.array([r.pixels for r in rows if r.split == name]), np.array([r.label for r in rows if r.split == name]))
    return *part("train"), *part("test")


def leading(x, k):
    return np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :k]


def test_small_splits_are_classified_by_several_tasks(clean, monkeypatch):
    parts = []

    def classifier(name):
        def predict(train, test, column, d):
            parts.extend(rows.rdd.getNumPartitions() for rows in (train, test))
            return test.select(F.col("_label").alias("actual"), F.col("_label").alias("predicted"))
        return predict

    monkeypatch.setattr(experiments, "_classifier", classifier)
    split = experiments.prepared_split(clean, TRAIN, TEST, 1990)
    assert [r.accuracy for r in experiments.compare_on(split, "pixels", 256, ("any",)).collect()] == [1.0]
    assert min(parts) > 1
