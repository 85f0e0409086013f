"""The corpus pipeline as a whole, and what its stages do to planted rows."""

import corpus_pipeline
import pytest


def test_repeated_passages_of_over_50_words_go(spark, documents, words):
    passages = [words(1000 + n, n) for n in range(51, 151, 3)]
    rows = [(3 * i + k, f"{words(9 * i + k, 60)}\n{passage}\n{words(5000 + 9 * i + k, 60)}", "web") for i, passage in enumerate(passages) for k in range(3)]
    left = {r["doc_id"]: r["text"] for r in corpus_pipeline.remove_repeated_passages(spark, documents(rows), "").collect()}
    for doc_id, text, _ in rows:
        first, passage, last = text.split("\n")
        # A few letters beside the passage may be equal by chance.
        assert first[:-8] in left[doc_id] and last[8:] in left[doc_id]
        assert passage[20:-20] not in left[doc_id]


@pytest.mark.parametrize("empty", [False, True])
def test_run_on_odd_rows(spark, documents, words, tmp_path, empty):
    good = [(i, words(i, 200), ["web", "books", None][i % 3]) for i in range(30)]
    odd = [(None, None, None), (None, words(90, 150), "web"), (5, words(5, 200), "books"), (40, "", "web"), (41, words(91, 60_000), None), *good[:3]]
    documents([] if empty else good + odd).write.parquet(str(tmp_path / "documents.parquet"))
    before = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == before
    assert not pieces if empty else {r["doc_id"] for r in pieces} <= {None, 41, *range(30)} and len({r["doc_id"] for r in pieces}) > 15
    for sequence in {r["sequence_id"] for r in pieces}:
        own = sorted((r["offset"], r["length"]) for r in pieces if r["sequence_id"] == sequence)
        assert [at for at, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
