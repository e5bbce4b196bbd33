"""Scoring of logged predictions and cluster assignments.

Prediction logs are first reduced to the latest row per (job, classifier, image) with a
partial ``max`` aggregate (see ``latest_predictions``); every metric is then an aggregate
that combines map-side, so a hot writer or job never gathers its raw rows in one task.

Cluster-to-label matching counts one small contingency table per run with a Spark
aggregate, then picks each run's best one-to-one mapping in a per-run task that only sees
that table (clusters x labels cells), never the assignment rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.assignment import best_assignment
from tessera.functions.cleaning import correct_flag, latest_predictions, normalise_text
from tessera.sources.tables import read_table

PREDICTION_COLUMNS = ["prediction_id", "job_id", "classifier", "image_id", "actual", "predicted",
                      "score", "scored_at"]

LATEST_PREDICTIONS_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT job_id, lower(regexp_replace(classifier, '^\\s+|\\s+$', '', 'g')) AS classifier, image_id,
           prediction_id, actual, predicted, score, scored_at,
           row_number() OVER (PARTITION BY job_id, lower(regexp_replace(classifier, '^\\s+|\\s+$', '', 'g')), image_id
                              ORDER BY scored_at DESC, prediction_id DESC) AS rn
    FROM predictions) WHERE rn = 1
)"""


def load_latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return latest_predictions(read_table(spark, folder, "predictions", PREDICTION_COLUMNS))


def accuracy(latest: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``n``, ``correct`` and ``accuracy`` per group (default job and classifier)."""
    keys = group_cols or ["job_id", "classifier"]
    return (latest.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(correct_flag()).cast("long").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


ACCURACY_SQL = "WITH " + LATEST_PREDICTIONS_SQL + """
SELECT job_id, classifier, count(*) AS n,
       sum(CASE WHEN predicted IS NOT NULL AND predicted = actual THEN 1 ELSE 0 END)::BIGINT AS correct,
       sum(CASE WHEN predicted IS NOT NULL AND predicted = actual THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM latest GROUP BY job_id, classifier
"""


def run_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return accuracy(load_latest_predictions(spark, folder))


def accuracy_by_writer(latest: DataFrame, images: DataFrame) -> DataFrame:
    """Accuracy per (writer, classifier); predictions of unknown images are dropped."""
    joined = latest.join(images.select("image_id", "writer_id"), "image_id")
    return accuracy(joined, ["writer_id", "classifier"])


ACCURACY_BY_WRITER_SQL = "WITH " + LATEST_PREDICTIONS_SQL + """
SELECT writer_id, classifier, count(*) AS n,
       sum(CASE WHEN predicted IS NOT NULL AND predicted = actual THEN 1 ELSE 0 END)::BIGINT AS correct,
       sum(CASE WHEN predicted IS NOT NULL AND predicted = actual THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM latest JOIN image_vectors USING (image_id) GROUP BY writer_id, classifier
"""


def run_accuracy_by_writer(spark: SparkSession, folder: str) -> DataFrame:
    images = read_table(spark, folder, "image_vectors", ["image_id", "writer_id"])
    return accuracy_by_writer(load_latest_predictions(spark, folder), images)


def confusion_matrix(latest: DataFrame, labels: list[int] | None = None) -> DataFrame:
    """Counts of (predicted, actual) per job and classifier over the full label grid.

    Zero cells are included; rows with no prediction add one (predicted null, actual) cell.
    The grid is built from the distinct (job, classifier) pairs, not from the rows.
    """
    grid_labels = labels if labels is not None else list(range(10))
    arr = F.array(*[F.lit(int(v)) for v in grid_labels])
    counts = (latest.groupBy("job_id", "classifier", "predicted", "actual")
              .agg(F.count(F.lit(1)).alias("n")))
    pairs = latest.select("job_id", "classifier").distinct()
    grid = (pairs.withColumn("predicted", F.explode(arr))
            .withColumn("actual", F.explode(arr)))
    filled = (grid.join(counts.where(F.col("predicted").isNotNull()),
                        ["job_id", "classifier", "predicted", "actual"], "left")
              .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long")))
    missing = counts.where(F.col("predicted").isNull())
    cols = ["job_id", "classifier", "predicted", "actual", "n"]
    return filled.select(*cols).unionByName(missing.select(*cols))


CONFUSION_MATRIX_SQL = "WITH " + LATEST_PREDICTIONS_SQL + """,
pairs AS (SELECT DISTINCT job_id, classifier FROM latest),
grid AS (SELECT job_id, classifier, p.predicted::INTEGER AS predicted, a.actual::INTEGER AS actual
         FROM pairs, range(10) p(predicted), range(10) a(actual)),
counts AS (SELECT job_id, classifier, predicted, actual, count(*) AS n FROM latest
           GROUP BY job_id, classifier, predicted, actual)
SELECT g.job_id, g.classifier, g.predicted, g.actual, coalesce(c.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN counts c USING (job_id, classifier, predicted, actual)
UNION ALL
SELECT job_id, classifier, predicted, actual, n FROM counts WHERE predicted IS NULL
"""


def run_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_matrix(load_latest_predictions(spark, folder))


def baseline_job(jobs: DataFrame) -> DataFrame:
    """The smallest job_id whose reducer is 'none' after trimming and lower-casing."""
    return (jobs.where(normalise_text("reducer") == "none")
            .agg(F.min("job_id").alias("baseline_job")))


def baseline_delta(acc: DataFrame, jobs: DataFrame) -> DataFrame:
    """Accuracy minus the baseline job's accuracy for the same classifier.

    0 on the baseline's own rows; null when the baseline lacks that classifier.
    """
    base_id = baseline_job(jobs)
    base = (acc.join(base_id, acc["job_id"] == base_id["baseline_job"])
            .select("classifier", F.col("accuracy").alias("_base")))
    return acc.join(base, "classifier", "left").select("job_id", "classifier", "accuracy",
                      (F.col("accuracy") - F.col("_base")).alias("delta"))


BASELINE_DELTA_SQL = "WITH " + LATEST_PREDICTIONS_SQL + """,
acc AS (SELECT job_id, classifier,
               sum(CASE WHEN predicted IS NOT NULL AND predicted = actual THEN 1 ELSE 0 END) / count(*) AS accuracy
        FROM latest GROUP BY job_id, classifier),
base_job AS (SELECT min(job_id) AS job_id FROM experiment_jobs
             WHERE lower(regexp_replace(reducer, '^\\s+|\\s+$', '', 'g')) = 'none'),
base AS (SELECT classifier, accuracy AS b FROM acc JOIN base_job USING (job_id))
SELECT job_id, classifier, accuracy, accuracy - b AS delta FROM acc LEFT JOIN base USING (classifier)
"""


def run_baseline_delta(spark: SparkSession, folder: str) -> DataFrame:
    jobs = read_table(spark, folder, "experiment_jobs", ["job_id", "reducer"])
    return baseline_delta(accuracy(load_latest_predictions(spark, folder)), jobs)


def leaderboard(acc: DataFrame) -> DataFrame:
    """Distinct ranks by accuracy (descending), then job_id, then classifier.

    The input has one row per (job, classifier), a small table, so one ordered window is fine.
    """
    w = Window.orderBy(F.desc("accuracy"), "job_id", "classifier")
    return acc.select(F.row_number().over(w).cast("int").alias("rank"), "job_id", "classifier", "accuracy")


LEADERBOARD_SQL = "WITH " + LATEST_PREDICTIONS_SQL + """,
acc AS (SELECT job_id, classifier,
               sum(CASE WHEN predicted IS NOT NULL AND predicted = actual THEN 1 ELSE 0 END) / count(*) AS accuracy
        FROM latest GROUP BY job_id, classifier)
SELECT (row_number() OVER (ORDER BY accuracy DESC, job_id, classifier))::INTEGER AS rank, job_id, classifier, accuracy
FROM acc
"""


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboard(accuracy(load_latest_predictions(spark, folder)))


def round_significant(col: str, digits: int = 3) -> F.Column:
    """Round to ``digits`` significant digits (0 stays 0)."""
    c = F.col(col)
    scale = F.lit(digits - 1) - F.floor(F.log10(F.abs(c)))
    factor = F.pow(F.lit(10.0), scale)
    return F.when(c.isNull() | (c == 0), c).otherwise(F.round(c * factor) / factor)


# ---------------------------------------------------------------- cluster label matching

MATCH_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("label", T.StringType()),
    T.StructField("agree", T.LongType()),
])


def match_from_contingency(contingency: DataFrame, run_col: str | list[str] = "run_id") -> DataFrame:
    """Best mapping per run from a ``(run..., cluster, label, n)`` contingency table.

    ``run_col`` may name several key columns (for example lot and method).
    """
    keys = [run_col] if isinstance(run_col, str) else list(run_col)
    schema = T.StructType([T.StructField(k, contingency.schema[k].dataType) for k in keys]
                          + MATCH_SCHEMA.fields[1:])

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        clusters, labels = sorted({int(c) for c in pdf["cluster"]}), sorted({str(lab) for lab in pdf["label"]})
        counts = np.zeros((len(clusters), len(labels)), np.int64)
        np.add.at(counts, (np.searchsorted(clusters, pdf["cluster"]), [labels.index(str(lab)) for lab in pdf["label"]]), pdf["n"])
        mapping = best_assignment(counts)
        out = {k: [pdf[k].iloc[0]] * len(clusters) for k in keys}
        out.update({
            "cluster": clusters,
            "label": [None if m is None else labels[m] for m in mapping],
            "agree": [0 if m is None else counts[c, m] for c, m in enumerate(mapping)],
        })
        return pd.DataFrame(out)

    return contingency.groupBy(*keys).applyInPandas(choose, schema).withColumn(
        "cluster", F.col("cluster").cast("int"))


def labelled_assignments(assignments: DataFrame, kernels: DataFrame) -> DataFrame:
    """Assignments joined to their sample's normalised variety (inner join on sample_id)."""
    labels = kernels.select("sample_id", normalise_text("variety").alias("label"))
    return assignments.join(labels, "sample_id")


def assignment_contingency(labelled: DataFrame, run_col: str = "run_id") -> DataFrame:
    """``(run, cluster, label, n)`` over rows with a cluster and a label."""
    return (labelled.where(F.col("cluster").isNotNull() & F.col("label").isNotNull())
            .groupBy(run_col, "cluster", "label").agg(F.count(F.lit(1)).alias("n")))


def match_cluster_labels(assignments: DataFrame, kernels: DataFrame) -> DataFrame:
    return match_from_contingency(assignment_contingency(labelled_assignments(assignments, kernels)))


def _load_assignments(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    assignments = read_table(spark, folder, "cluster_assignments",
                             ["assignment_id", "run_id", "method", "sample_id", "cluster"])
    kernels = read_table(spark, folder, "kernel_samples", ["sample_id", "variety"])
    return assignments, kernels


def run_match_cluster_labels(spark: SparkSession, folder: str) -> DataFrame:
    return match_cluster_labels(*_load_assignments(spark, folder))


def relabel_clusters(assignments: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every assignment row with its run's mapped label (null when unmapped)."""
    return (assignments.join(mapping.select("run_id", "cluster", "label"), ["run_id", "cluster"], "left")
            .select("assignment_id", "run_id", "sample_id", "cluster", "label"))


def run_relabel_clusters(spark: SparkSession, folder: str) -> DataFrame:
    assignments, kernels = _load_assignments(spark, folder)
    return relabel_clusters(assignments, match_cluster_labels(assignments, kernels))


def run_agreement(assignments: DataFrame, kernels: DataFrame) -> DataFrame:
    """Matched accuracy per run; runs without usable rows have n 0 and null accuracy."""
    labelled = labelled_assignments(assignments, kernels)
    mapping = match_from_contingency(assignment_contingency(labelled))
    usable = labelled.where(F.col("cluster").isNotNull() & F.col("label").isNotNull())
    scored = (usable.join(mapping.select("run_id", "cluster", F.col("label").alias("_mapped")),
                          ["run_id", "cluster"], "left")
              .groupBy("run_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.sum(F.when(F.col("_mapped") == F.col("label"), 1).otherwise(0)).alias("hits")))
    runs = assignments.groupBy("run_id").agg(F.min(F.regexp_replace("method", r"^\s+|\s+$", "")).alias("method"))
    return (runs.join(scored, "run_id", "left")
            .select("run_id", "method", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.when(F.col("n") > 0, F.col("hits") / F.col("n")).alias("accuracy")))


def run_run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return run_agreement(*_load_assignments(spark, folder))
