"""All stages of the corpus pipeline on odd rows (texts are made up)."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, copy string"


def made_up(rng, good):
    words = [f"word{k}" for k in rng.integers(0, 500, 80)]
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)


def folder_of(spark, path, rows):
    spark.createDataFrame([(i, t, "en", s, len(t or ""), 0.25, "own") for i, t, s, _ in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, q) for i, _, _, q in rows], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_on_odd_rows(spark, scratch):
    rng = np.random.default_rng(4)
    rows = [(k, made_up(rng, k % 3 > 0), "ab"[k % 2], int(k % 3 > 0)) for k in range(240)]
    first = next(r for r in rows if r[3])
    rows += [(1000, first[1], None, None), (1001, first[1] + " more", "a", None), (1001, first[1] + " more", "a", None), (None, made_up(rng, True), None, 1)]
    rows += [(1002, None, "a", None), (1003, "", None, 0), (1004, " ".join(made_up(rng, True) for _ in range(300)), "b", None)]
    folder = folder_of(spark, f"{scratch}/tables", rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{scratch}/{name.replace(' ', '-')}")
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
            assert {(r.score, r.copy) for r in kept[name]} == {(0.25, "own")}
    good = {r[0] for r in rows if r[3]}
    bad = {r[0] for r in rows[:240] if not r[3]}
    quality, distinct, mixed = ({r.doc_id for r in kept[name]} for name in ("quality", "near duplicates", "source mix"))
    assert len(good - quality) <= 2 and len(bad & quality) <= 2 and 1004 in quality
    copies = {first[0], 1000, 1001}
    assert distinct == quality - copies | {min(copies & quality)}
    assert mixed <= distinct and len(mixed) > len(distinct) / 3
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    tokens = sum(len(encode(r.text or "", add_special_tokens=False).ids) + 1 for r in kept["source mix"])
    assert sum(r.length for r in kept["packing"]) == tokens


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_empty_documents(spark, scratch, labels):
    folder = folder_of(spark, scratch, [])
    spark.createDataFrame(labels, "doc_id long, quality int").write.mode("append").parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
