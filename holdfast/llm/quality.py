"""A text quality classifier: logistic regression on hashed word n-grams.

Words, and runs of other signs between them, are hashed singly and in pairs
into a fixed number of weights. The weights are fitted by follow-the-
regularised-leader updates, one document after another, on a bounded sample. A
text's score is a sparse dot product: the mean weight of all its n-grams.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.near_duplicates import mix
from holdfast.llm.sampling import labelled_sample

WEIGHTS = 1 << 18           # hashed n-grams share this many weights; the last is the intercept's
SAMPLE_ROWS = 6_000         # labelled documents that the model is fitted on
EPOCHS = 2
RATE, SMOOTHING, L1, L2 = 2.0, 1.0, 1e-4, 1e-5
TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")


def ngram_places(text: bytes) -> np.ndarray:
    """The weight of each word and each pair of words of a UTF-8 text; one place stands for all doubled words."""
    tokens = TOKEN.findall(text)
    single = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    pairs = mix(mix(single[:-1], 1) + single[1:], 2)
    pairs[single[:-1] == single[1:]] = 0
    return (np.concatenate([single, pairs]) % np.uint64(WEIGHTS - 1)).astype(np.int64)


def fit_ftrl(texts: list[bytes], labels: list[int]) -> np.ndarray:
    """Weights from ``EPOCHS`` passes over the documents in the given order."""
    rows = []
    for text in texts:
        places, counts = np.unique(ngram_places(text), return_counts=True)
        rows.append((np.append(places, WEIGHTS - 1), np.append(10.0 * counts / max(1, counts.sum()), 1.0)))
    z, n, w = np.zeros((3, WEIGHTS))
    for _ in range(EPOCHS):
        for (places, values), label in zip(rows, labels):
            rest, squares = z[places], n[places]
            now = np.where(np.abs(rest) <= L1, 0.0,
                           (np.sign(rest) * L1 - rest) / ((SMOOTHING + np.sqrt(squares)) / RATE + L2))
            step = (1 / (1 + np.exp(-np.clip(now @ values, -35, 35))) - label) * values
            n[places] = squares + step ** 2
            z[places] = rest + step - (np.sqrt(n[places]) - np.sqrt(squares)) / RATE * now
    np.divide(np.where(np.abs(z) <= L1, 0.0, np.sign(z) * L1 - z), (SMOOTHING + np.sqrt(n)) / RATE + L2, out=w)
    return w.astype(np.float32)


def score_text(weights: np.ndarray, text: bytes | None) -> float:
    """Probability that a text is good; an empty or NULL text has the intercept alone."""
    places = ngram_places(text or b"")
    total = float(weights[-1]) + (10.0 * float(weights[places].mean(dtype=np.float64)) if len(places) else 0.0)
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fitted weights. ``docs`` has ``id, text``, ``labels`` has ``id, label`` (0 or 1; other values are ignored).

    The fit runs in one task on at most ``rows`` documents. Without labels all weights are 0.
    """
    sample = labelled_sample(docs, labels.where("label IN (0, 1)"), rows)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            data = pd.concat(parts)
            order = mix(data["id"].to_numpy().astype(np.int64).view(np.uint64), 7)
            data = data.iloc[np.lexsort((data["text"], order))]
            yield pd.DataFrame({"weights": [fit_ftrl(data["text"].tolist(), data["label"].tolist()).tobytes()]})

    binary = sample.select("id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), "label")
    found = binary.repartition(1).mapInPandas(fit, "weights binary").collect()
    return np.frombuffer(found[0][0], np.float32) if found else np.zeros(WEIGHTS, np.float32)


def quality_score(docs: DataFrame, weights: np.ndarray, text: Column) -> Column:
    """The score of ``text`` as a column of ``docs``; the weights (1 MB) are broadcast once."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: score_text(sent.value, t)).astype("float64")

    return score(F.coalesce(text, F.lit("")).cast("binary"))
