"""Toxicity and quality scores on held-out rows of the stored tables and on made-up ones."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemine.llm import quality_model, toxicity

LABELS = "doc_id long, toxic int, quality int"


def held_out(scores, spark, folder, label):
    rows = scores.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select(label, "score", "predicted").collect()
    bad, good = ([r["score"] for r in rows if r[label] == k] for k in (0, 1))
    order = sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))
    return order, sum(r["predicted"] == r[label] for r in rows) / len(rows)


def test_quality_of_stored_documents(spark, sf_dir):
    order, right = held_out(quality_model.document_scores(spark, sf_dir), spark, sf_dir, "quality")
    assert order > 0.95 and right > 0.95


def test_toxicity_of_stored_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    order, right = held_out(toxicity.document_toxicity(spark, folder), spark, folder, "toxic")
    assert order > 0.8 and right > 0.94


def test_toxic_documents_are_found_in_every_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = (toxicity.document_toxicity(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
            .groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect())
    assert len(rows) == 8 and all(r["share"] > 0.75 if r["toxic"] else r["share"] < 0.05 for r in rows)


def test_marked_words_that_begin_like_clean_ones(spark, documents, words):
    # Made-up texts; the marked words stand for insults, the others begin alike.
    ends = {True: " zzgrundling zzy", False: " zzgrundlage zzyx"}
    rows = [(i, words(i, 60) + ends[i % 5 == 0], None) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0), None) for i in range(200)], LABELS)
    docs = documents(rows)
    lexicon = toxicity.learn_lexicon(toxicity.labelled_texts(docs, labels, "toxic", 1000))
    assert {"zzy ", "zzgrundli"} <= set(lexicon)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(200, 300))


def test_marked_words_are_learned(spark, documents, words):
    # Made-up texts; the marked word stands for an insult.
    rows = [(i, words(i, 60) + " zzinsult" * (i % 5 == 0), None) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0), None) for i in range(200)], LABELS)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(documents(rows + [(900, None, None), (901, "", None)]), labels).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 5 == 0) for i in range(200, 300))
    assert scores[900] == scores[901] < toxicity.THRESHOLD


def test_the_lexicon_holds_every_marked_word(spark):
    # Made-up texts; each marked word stands for an insult and is in ten of the toxic texts.
    toxic = [(" ".join(f"{chr(97 + k // 26)}{chr(97 + k % 26)}xyz" for k in range(i % 40, 400, 40)) + " plain", 1) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(toxic + [("plain words", 0)] * 4000, "text string, label int"))
    assert len(lexicon) == 400 and len({term[:4] for term in lexicon}) == 400


def test_posteriors_equal_the_plain_formula_for_independent_voters():
    votes = np.array([[1, 0], [1, 1], [0, 1], [-1, 0], [-1, -1], [0, 0]] * 3, dtype=np.int8)
    labels = np.array([1, 1, 0, 0, 0, 0] * 3)
    start, expected = [0.95 if label else 0.05 for label in labels], []
    for row, label in zip(votes, labels):
        odds = math.log(0.95 / 0.05) * (1 if label else -1) + math.log(sum(start) / (len(start) - sum(start)))
        for voter, vote in enumerate(row):
            if vote:
                yes = sum(p for p, other in zip(start, votes) if other[voter] == vote) + 0.5
                no = sum(1 - p for p, other in zip(start, votes) if other[voter] == vote) + 0.5
                odds += math.log(yes / (sum(start) + 1.5)) - math.log(no / (len(start) - sum(start) + 1.5))
        expected.append(1 / (1 + math.exp(-odds)))
    assert toxicity.label_posteriors(votes, labels, rounds=1) == pytest.approx(expected)


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality_model.score_quality])
def test_odd_labels_and_tables(spark, documents, words, score):
    docs = documents([(1, words(1, 30), None), (1, None, None), (None, "", None)])
    none = spark.createDataFrame([], LABELS)
    one = spark.createDataFrame([(1, 1, 1), (2, None, None)], LABELS)
    assert [r["score"] for r in score(docs, none).collect()] == [0.0] * 3
    assert [r["score"] for r in score(docs, one).collect()] == [1.0] * 3
    both = spark.createDataFrame([(1, 1, 1), (1, 0, 0)], LABELS)
    assert score(docs, both).where(F.col("score").between(0, 1)).count() == 3
    assert score(documents([]), both).count() == 0
