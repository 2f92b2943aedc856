"""Repeated runs against a search over all periods, on small made-up texts."""

import random
import re

import numpy as np
import pytest

from haulcast.llm import repeated_runs, texts


def expected(words, times=4, least=6):
    """Runs of a list of words, found by comparing each word with the one a period further on."""
    found = {}
    for period in range(1, len(words) // times + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, times * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def collapsed(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def made_up(rng, size):
    words = []
    while len(words) < size:
        unit = [rng.choice("ab c é".split() + ["the"]) for _ in range(rng.randint(1, 5))]
        words += (unit * 12)[: rng.randint(1, 40)] if rng.random() < 0.5 else unit
    return words[:size]


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(7)
    for _ in range(200):
        rows = [made_up(rng, rng.randint(0, 60)) for _ in range(3)]
        number = {w: k for k, w in enumerate(sorted({w for row in rows for w in row}))}
        firsts = np.cumsum([0, *map(len, rows)])
        found = repeated_runs.find_runs(np.array([number[w] for row in rows for w in row], np.uint64), firsts)
        assert found.T.tolist() == [[s + int(f), n, p] for row, f in zip(rows, firsts, strict=False) for s, n, p in expected(row)]


@pytest.mark.parametrize("times,least", [(4, 6), (2, 2)])
def test_rows_of_all_kinds(spark, times, least):
    texts.prepare(spark)
    rng = random.Random(3)
    long = " ".join(made_up(rng, 3000))
    rows = [(1, "a  b\ta b\na b a b a"), (2, None), (3, ""), (4, " \t\n"), (5, long), (5, long), (None, "x x x x x x x"), (6, "X x X x x x"), (7, "no repeats here"), (8, "z " * 900)]
    docs = spark.createDataFrame([(*r, "kept out") for r in rows], "doc_id long, text string, runs string")
    got = repeated_runs.periodic_runs(docs, times, least).collect()
    assert len(got) == len(rows)
    want = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = expected(words, times, least)
        want[key] = ([tuple(r) for r in runs], collapsed(words, runs))
    for row in got:
        assert ([tuple(r) for r in row.runs], row.collapsed) == want[row.doc_id]


def test_empty_table(spark):
    texts.prepare(spark)
    assert repeated_runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
