"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics: character classes, repetition, word and line lengths.
Each quality class has its own mean and covariance, shrunk towards the common one and its diagonal.  The score of a
text is the probability that follows from the difference of the two log densities, whose Mahalanobis distances use
Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.llm.labelled import id_remainder, labelled_texts
from tablemine.sources.tables import load

MAX_TRAINING_ROWS = 20_000
TO_COMMON, TO_DIAGONAL = 0.05, 0.05
THRESHOLD = 0.3
LOWER, UPPER, DIGIT, SPACE, SHOUT, SYMBOL, POINT, OTHER = range(8)


def character_classes() -> np.ndarray:
    """Class of every code point of the basic plane."""
    def kind(c: str) -> int:
        if c.isalpha():
            return UPPER if c.isupper() else LOWER
        return DIGIT if c.isdigit() else SPACE if c.isspace() else SHOUT if c in "!?" else SYMBOL if c in "#*$%&|<>@^~=+_\\/{}[]" else POINT if c.isascii() else OTHER

    return np.array([kind(chr(c)) for c in range(0x10000)], dtype=np.uint8)


def text_statistics(text: str, classes: np.ndarray) -> list[float]:
    """Statistics of one text on scales where good texts are roughly normally distributed."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.bincount(classes[np.minimum(codes, 0xFFFF)], minlength=8)
    size = len(codes) + 1.0
    words = text.split()
    n, lines = len(words) + 1.0, [line for line in text.split("\n") if line]
    shares = np.sqrt(counts / size)
    return [
        np.log(n), *shares[[UPPER, DIGIT, SPACE, SHOUT, SYMBOL, POINT, OTHER]],
        np.log((size - counts[SPACE]) / n), np.log(n / (len(lines) + 1.0)),
        np.log((len(set(words)) + 1.0) / n) / np.log(n + 1),                                # variety of words
        np.sqrt(sum(map(str.__eq__, words, words[1:])) / n),                                # words said twice in a row
        np.sqrt(1 - (len(set(zip(words, words[1:], words[2:]))) + 3.0) / (n + 2) if n > 3 else 0.0),  # repeated phrases
        np.sqrt(1 - len(set(lines)) / len(lines)) if lines else 0.0,                        # repeated lines
    ]


def fit_discriminant(rows: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """``(mean, inverse Cholesky factor, constant)`` of the log density of class 0 and of class 1."""
    members = [rows[labels == c] for c in (0, 1)]
    centred = [m - m.mean(axis=0) for m in members]
    common = sum(c.T @ c for c in centred) / len(rows)
    spread = np.diag(common.diagonal() + 1e-6)
    model = []
    for own, from_mean in zip(members, centred):
        covariance = from_mean.T @ from_mean / len(own)
        # A class with few rows leans on the common covariance.
        lean = TO_COMMON + (1 - TO_COMMON) * rows.shape[1] / (rows.shape[1] + len(own))
        covariance = (1 - lean) * covariance + lean * common
        covariance = (1 - TO_DIAGONAL) * covariance + TO_DIAGONAL * spread
        factor = np.linalg.cholesky(covariance)
        model.append((own.mean(axis=0), np.linalg.inv(factor), np.log(len(own) / len(rows)) - np.log(factor.diagonal()).sum()))
    return model


def discriminant_scores(rows: np.ndarray, model: list[tuple]) -> np.ndarray:
    """Probability of class 1."""
    other, good = (constant - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, constant in model)
    return 1 / (1 + np.exp(np.clip(other - good, -30, 30)))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(id_col, score)`` per row of ``docs``, the score from 0 to 1.

    The model learns from at most about ``max_rows`` of the documents that ``labels`` marks.  Null texts are scored as
    empty ones; rows that repeat an id are scored each.  Other columns are not read.  If the labels hold only one class,
    or none, every score is the share of good labels (0 without labels).  An empty table gives an empty result.
    """
    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = character_classes()
        for frame in frames:
            yield pd.DataFrame({"row": [text_statistics(t, classes) for t in frame["text"]], "label": frame["label"]})

    known = labelled_texts(docs, labels, label_col, max_rows, id_col, text_col).mapInPandas(measure, "row array<double>, label int").toPandas()
    truth = (known["label"].to_numpy(dtype=int) > 0).astype(int)
    if len(set(truth)) < 2:
        return docs.select(id_col, F.lit(float(truth.mean()) if len(truth) else 0.0).alias("score"))
    model = fit_discriminant(np.stack(known["row"]), truth)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = character_classes()
        for frame in frames:
            rows = np.array([text_statistics(t or "", classes) for t in frame["text"]]).reshape(len(frame), -1)
            yield pd.DataFrame({"id": frame["id"], "score": discriminant_scores(rows, model) if len(frame) else []})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, f"id {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels with remainder 0 of 5 are held out from training."""
    labels = load(spark, data_dir, "labels").where(id_remainder("doc_id", 5) != 0)
    scores = score_quality(load(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
