"""Language identification with a byte-level convolutional network.

The network reads windows of ``WINDOW`` bytes. Filters two, three and four bytes wide respond to
short byte sequences, each filter's strongest response in the window is kept, and a softmax layer
turns these into a probability for each language. As the input is one byte out of 256, a filter is
a table of one weight for each byte and place. It is trained with NumPy on a bounded sample of
labelled texts; whole texts are classified window by window and their probabilities averaged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.storage import read_corpus
from tessera.llm.words import LOWER, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
#: Windows classified at once, so that responses stay in the processor's cache.
TOGETHER = 128
#: Labelled texts that training takes from each language at most.
SAMPLE = 500
UNKNOWN = "und"


class Network(NamedTuple):
    """``filters[w][k, byte]``: the weights of place k of the filters of the w-th width."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def _responses(filters: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Responses of the filters of one width at every place of every window."""
    places = windows.shape[1] - len(filters) + 1
    out = filters[0][windows[:, :places]]
    for k in range(1, len(filters)):
        out += filters[k][windows[:, k : k + places]]
    return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """The probability of each language for each window."""
    out = [np.zeros((0, len(network.languages)), np.float32)]
    for at in range(0, len(windows), TOGETHER):
        some = windows[at : at + TOGETHER]
        pooled = [np.maximum(_responses(f, some).max(axis=1), 0) for f in network.filters]
        out.append(_softmax(np.concatenate(pooled, axis=1) @ network.weights + network.bias))
    return np.concatenate(out)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 12, batch: int = 64,
          rate: float = 0.01, seed: int = 1) -> Network:
    """Fit the network by Adam on cross-entropy. Max pooling passes a gradient to one place a filter."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
    values = [*filters, rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            inputs, rows = windows[some], np.arange(len(some))
            responses = [_responses(f, inputs) for f in values[:-2]]
            strongest = [r.argmax(axis=1) for r in responses]
            pooled = np.concatenate([np.maximum(r.max(axis=1), 0) for r in responses], axis=1)
            error = _softmax(pooled @ values[-2] + values[-1])
            error[rows, labels[some]] -= 1
            error /= len(some)
            back = (error @ values[-2].T) * (pooled > 0)
            slopes = [np.zeros_like(v) for v in values[:-2]] + [pooled.T @ error, error.sum(axis=0)]
            for w, place in enumerate(strongest):
                for k in range(WIDTHS[w]):
                    np.add.at(slopes[w][k], (inputs[rows[:, None], place + k], np.arange(FILTERS)), back[:, w * FILTERS : (w + 1) * FILTERS])
            step += 1
            for value, mean, square, slope in zip(values, means, squares, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Network(languages, values[:-2], values[-2], values[-1])


def cut_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in windows, the last of each text filled up with zeros, and each text's first window."""
    data, offsets = text_bytes(texts)
    counts = -(-np.diff(offsets) // WINDOW)
    first = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(first[-1] * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], np.diff(offsets))] = LOWER[data]
    return out.reshape(-1, WINDOW), first


def fit_language_network(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         sample: int = SAMPLE) -> Network:
    """Train on one window from each of at most ``sample`` texts of every language.

    The count of texts, one row a language, is sent to every task. Texts are picked by a hash of
    their id, from about twice as many as are needed, so that few
    rows of a common language meet in one task. Rows without a label, a text or a letter
    are left out; without any row left the network knows no language.
    """
    text = F.col(text_col)
    start = F.pmod(F.xxhash64(text, F.lit(1)), F.greatest(F.length(text) - WINDOW, F.lit(1))) + 1
    usable = labelled.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}"))
    sizes = usable.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("texts"))
    excerpts = usable.select(F.col(lang_col).alias("lang"), text.substr(start.cast("int"), F.lit(WINDOW)).alias("excerpt"),
                             F.shiftrightunsigned(F.xxhash64(id_col), 1).alias("pick"))
    some = excerpts.join(F.broadcast(sizes), "lang").where(F.col("pick") * F.col("texts").cast("double") <= 2.0 * (sample + 50) * 2**63)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "excerpt"))
    rows = some.withColumn("rank", rank).where(F.col("rank") <= sample).select("lang", "excerpt").toArrow()
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    windows, first = cut_windows(rows["excerpt"].combine_chunks())
    return train(windows[first[:-1]], np.array([languages.index(n) for n in names], np.int64), languages)


def predict_language(text: Column, network: Network) -> Column:
    """``lang`` and ``score`` of a text column; ``und`` and 0 for a null text or one without a letter."""
    if not network.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = np.zeros((len(texts), len(network.languages)))
        for at in range(0, len(texts), 100):
            windows, first = cut_windows(pa.array(texts[at : at + 100], pa.string(), from_pandas=True))
            sums = np.concatenate([np.zeros((1, len(network.languages))), np.cumsum(probabilities(network, windows), axis=0, dtype=np.float64)])
            known[at : at + 100] = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]
        return pd.DataFrame({"lang": np.array(network.languages, dtype=object)[known.argmax(axis=1)], "score": np.clip(known.max(axis=1), 0, 1)})

    found = predict(F.when(text.rlike(r"\p{L}"), text))
    some = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(some, found["lang"]).otherwise(UNKNOWN).alias("lang"), F.when(some, found["score"]).otherwise(0.0).alias("score"))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; about a third, by a checksum of the id, is kept out of training."""
    docs = read_corpus(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    network = fit_language_network(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
