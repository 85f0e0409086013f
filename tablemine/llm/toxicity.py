"""Toxicity scores by weak supervision.

Many simple voters judge a text: lexicon voters look for certain words or words with a certain beginning, pattern
voters look at how many there are and at the typography.  The lexicon is learned: whole words and word beginnings of
every length that occur in toxic documents far more than in others.
A generative label model estimates how often each voter votes for toxic and for other texts and how the voters
depend on each other, and gives every training document a posterior probability.  A linear classifier trained on
these posteriors scores all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemine.llm.labelled import id_remainder, labelled_texts
from tablemine.sources.tables import load

MAX_TRAINING_ROWS = 20_000
# Letters of the shortest and the longest word beginning; text without spaces can be one word of any length.
BEGINNINGS = (4, 40)
# Different terms that a task counts before it passes the counts on.
TERMS_AT_A_TIME = 500_000
# Rows whose votes are turned into floating-point numbers at a time.
BLOCK_ROWS = 1000
# Log likelihood ratio from which a word beginning is more than one of many chance finds.
MIN_EVIDENCE = 10
MIN_PRECISION = 0.6
THRESHOLD = 0.3


def split_words(text: str) -> list[str]:
    return "".join(c if c.isalpha() else " " for c in text.lower()).split()


def word_terms(text: str) -> set[str]:
    """The words of a text, each ended by a space, and their beginnings."""
    words, (shortest, longest) = set(split_words(text)), BEGINNINGS
    return {word + " " for word in words} | {word[:n] for word in words for n in range(shortest, min(len(word), longest) + 1)}


def learn_lexicon(texts: DataFrame) -> list[str]:
    """Words (ended by a space) and word beginnings that mark toxic documents, strongest first, from ``(text, label)`` rows.

    Every term with enough evidence is found, however many there are; of terms that begin with one another the strongest stays.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter(), Counter()
        for frame in frames:
            for text, label in zip(frame["text"], frame["label"]):
                found[int(label > 0)].update(word_terms(text))
                if len(found[0]) + len(found[1]) > TERMS_AT_A_TIME:
                    yield table(*found)
                    found = Counter(), Counter()
        yield table(*found)

    def table(other: Counter, toxic: Counter) -> pd.DataFrame:
        return pd.DataFrame([(term, toxic[term], other[term]) for term in other.keys() | toxic.keys()], columns=["term", "toxic", "other"])

    base = texts.agg(F.avg((F.col("label") > 0).cast("int"))).first()[0]
    if not base or base == 1:
        return []
    toxic, other = F.col("toxic"), F.col("other")
    precision = toxic / (toxic + other + 1)
    evidence = toxic * F.log(precision / base) + other * F.log((1 - precision) / (1 - base))
    terms = (texts.mapInPandas(count, "term string, toxic long, other long").groupBy("term")
             .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(toxic > 1)
             .withColumn("evidence", evidence).where((precision >= MIN_PRECISION) & (F.col("evidence") >= MIN_EVIDENCE))
             .orderBy(F.desc("evidence"), F.length("term"), "term").select("term").collect())
    lexicon: dict[str, None] = {}
    covered: set[str] = set()
    for term, in terms:
        beginnings = [term[:n] for n in range(1, len(term) + 1)]
        if term not in covered and lexicon.keys().isdisjoint(beginnings):
            lexicon[term] = None
            covered.update(beginnings)
    return list(lexicon)


class Voters:
    """Votes of a lexicon and of typographic patterns: 1 for toxic, -1 for not toxic, 0 for no vote."""

    PATTERNS = 8

    def __init__(self, lexicon: list[str]):
        import ahocorasick

        self.lexicon, self.finder = lexicon, ahocorasick.Automaton()
        for k, term in enumerate(lexicon):
            self.finder.add_word(term, k)
        if lexicon:
            self.finder.make_automaton()

    def votes(self, text: str) -> np.ndarray:
        votes = np.zeros(len(self.lexicon) + self.PATTERNS, dtype=np.int8)
        words = split_words(text)
        spaced, marked = f" {' '.join(words)} ", 0
        for end, k in self.finder.iter(spaced) if self.lexicon else ():
            if spaced[end - len(self.lexicon[k])] == " ":
                votes[k] = 1
                marked += 1
        size = max(1, len(text))
        hits = int(votes.sum())
        votes[-self.PATTERNS:] = (
            1 if hits else -1,                                    # any marked word
            1 if hits > 1 else 0,                                 # several different marked words
            1 if marked > 1 else 0,                               # marked words again and again
            1 if marked > 2 else 0,
            1 if marked > 0.01 * len(words) else 0,               # marked words in close order
            1 if text.count("!") > 0.02 * size else 0,            # shouting by punctuation
            1 if text.isupper() else 0,                           # shouting by capitals
            -1 if size > 200 and "!" not in text else 0,          # longer calm prose
        )
        return votes


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Posterior probability of toxic per row, by a generative model of the votes.

    The model has a rate of each vote for either class.  It starts from the given labels and is refined by
    expectation maximisation, with the labels kept as one more, imperfect voter.  Voters that agree beyond what the
    class explains are not independent evidence: each voter's weight is divided by its summed correlation with all
    voters within the classes.  A voter that abstains says nothing.
    """
    blocks = [slice(i, i + BLOCK_ROWS) for i in range(0, len(votes), BLOCK_ROWS)]
    posterior = np.where(labels > 0, 0.95, 0.05)
    for _ in range(rounds):
        share = posterior.mean()
        rates = [[(sum((votes[b] == v).T @ p[b] for b in blocks) + 0.5) / (p.sum() + 1.5) for v in (-1, 1)] for p in (1 - posterior, posterior)]
        correlation = np.zeros((votes.shape[1], votes.shape[1]))
        for b in blocks:
            centred = votes[b] - (np.outer(posterior[b], rates[1][1] - rates[1][0]) + np.outer(1 - posterior[b], rates[0][1] - rates[0][0]))
            correlation += centred.T @ centred
        scale = np.sqrt(np.diag(correlation) / len(votes)) + 1e-6
        correlation = np.abs(correlation / len(votes) / scale / scale[:, None])
        correlation[correlation < 3 / np.sqrt(len(votes))] = 0  # indistinguishable from none
        np.fill_diagonal(correlation, 1)
        weight = 1 / correlation.sum(axis=1)
        worth = [weight * (np.log(yes) - np.log(no)) for no, yes in zip(*rates)]
        evidence = np.concatenate([sum((votes[b] == v) @ w for v, w in zip((-1, 1), worth)) for b in blocks])
        evidence += np.where(labels > 0, 1, -1) * np.log(0.95 / 0.05) + np.log(share / (1 - share))
        new = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
    return posterior


def fit_linear(rows: np.ndarray, targets: np.ndarray, penalty: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Logistic regression on probabilities, by Newton steps; the last weight is the constant."""
    size = rows.shape[1] + 1
    weights, ridge = np.zeros(size), np.full(size, penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        curvature, slope = np.diag(ridge), -ridge * weights
        for i in range(0, len(rows), BLOCK_ROWS):
            block = np.column_stack([rows[i:i + BLOCK_ROWS], np.ones(len(rows[i:i + BLOCK_ROWS]))])
            p = 1 / (1 + np.exp(-np.clip(block @ weights, -30, 30)))
            curvature += (block * (p * (1 - p))[:, None]).T @ block
            slope += block.T @ (targets[i:i + BLOCK_ROWS] - p)
        step = np.linalg.solve(curvature, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(id_col, score)`` per row of ``docs``, the score from 0 to 1.

    The model learns from at most about ``max_rows`` of the documents that ``labels`` marks.  Null and empty texts
    are scored like texts without any marked word; rows that repeat an id are scored each.  Other columns are not
    read.  If the labels hold only one class, or none, every score is the share of toxic labels (0 without labels).
    An empty table gives an empty result.
    """
    texts = labelled_texts(docs, labels, label_col, max_rows, id_col, text_col)
    lexicon = learn_lexicon(texts)

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(lexicon)
        for frame in frames:
            yield pd.DataFrame({"votes": [voters.votes(t).tobytes() for t in frame["text"]], "label": frame["label"]})

    known = texts.mapInPandas(vote, "votes binary, label int").toPandas()
    truth = known["label"].to_numpy(dtype=int)
    if len(set(truth > 0)) < 2:
        share = float((truth > 0).mean()) if len(truth) else 0.0
        return docs.select(id_col, F.lit(share).alias("score"))
    votes = np.frombuffer(b"".join(known["votes"]), dtype=np.int8).reshape(len(known), -1)
    weights = fit_linear(votes, label_posteriors(votes, truth))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(lexicon)
        for frame in frames:
            logits = np.array([voters.votes(t or "") @ weights[:-1] for t in frame["text"]], dtype=float) + weights[-1]
            yield pd.DataFrame({"id": frame["id"], "score": 1 / (1 + np.exp(-np.clip(logits, -30, 30)))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(score, f"id {docs.schema[id_col].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels with remainder 2 of 4 are held out from training."""
    labels = load(spark, data_dir, "labels").where(id_remainder("doc_id", 4) != 2)
    scores = score_toxicity(load(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
