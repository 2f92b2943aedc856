"""Toxicity learned from document labels (texts and insults are made up for these tests)."""

import numpy as np
import pytest

from haulcast.llm import texts, toxicity

INSULTS = ["zargblat", "fnordish", "quibbleton"]


def made_up(rng, toxic, sentences=12):
    """Plain sentences, one of them with an insult if ``toxic``, and where that one starts."""
    lines = ["Élan said " + " ".join(f"word{k}" for k in rng.integers(0, 300, 8)) + "." for _ in range(sentences)]
    at = int(rng.integers(0, sentences))
    if toxic:
        lines[at] = f"Élan said word{rng.integers(0, 300)}, {INSULTS[rng.integers(0, 3)]}."
    return " ".join(lines), sum(len(line) + 1 for line in lines[:at])


@pytest.fixture(scope="module")
def model(spark):
    texts.prepare(spark)
    rng = np.random.default_rng(1)
    rows = [(k, made_up(rng, k % 5 == 0)[0], int(k % 5 == 0)) for k in range(400)] + [(900, None, 1), (None, "word1", 1), (901, "word2", None), (902, "word3 " * 9000, 1)]
    docs = spark.createDataFrame([(r[0], r[1], 0.1) for r in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    return toxicity.learn(docs, labels)


def test_unseen_documents_and_their_sentences(spark, model):
    rng = np.random.default_rng(2)
    rows = [(k, *made_up(rng, k % 2 == 0, 12 if k < 190 else 3000)) for k in range(200)]
    found = {r.doc_id: r for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, score long"), model).collect()}
    for key, text, at in rows:
        assert (found[key].score >= 0.7) == (key % 2 == 0)
        assert [s.start for s in found[key].sentences] == ([at] if key % 2 == 0 else [])
        for s in found[key].sentences:
            assert text[s.start : s.start + s.length].startswith("Élan")


def test_score_is_the_noisy_or_of_the_sentences(model):
    import pyarrow as pa

    chance, text, _ = model.sentences(pa.array([f"A {INSULTS[0]}. A {INSULTS[1]}! Nothing", "word1. word2", None]))
    whole = toxicity.noisy_or(chance, text, 3)
    assert np.allclose(whole, [1 - np.prod(1 - chance[text == k]) for k in range(3)])
    assert whole[2] == 0


def test_odd_rows_and_labels_of_one_kind(spark, model):
    rows = [(1, None), (1, None), (2, ""), (3, " .!? "), (None, f"{INSULTS[0]} {INSULTS[1]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = toxicity.score(docs, model).collect()
    assert sorted((r.doc_id or 0, r.score >= 0.7) for r in found) == [(0, True), (1, False), (1, False), (2, False), (3, False)]
    assert toxicity.score(docs.limit(0), model).count() == 0
    one_sided = toxicity.learn(docs, spark.createDataFrame([(2, 1), (3, 1)], "doc_id long, toxic int"))
    none = toxicity.learn(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    for empty in (one_sided, none):
        assert {r.score for r in toxicity.score(docs, empty).collect()} == {0.0}
