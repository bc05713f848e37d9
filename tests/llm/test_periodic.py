"""Periodic runs against a plain version that tries every period at every place."""

import random

import numpy as np
import pytest

from costspark.llm.periodic import find_runs, periodic_runs, run_digests


def _plain_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i) + 1
    return sorted(((s, size, q) for (s, size), q in found.items()), key=lambda r: (r[0], r[2]))


def _periodic_words(pick, size):
    """Words made up for this test: stretches of all kinds of periods, also within each other."""
    words = []
    while len(words) < size:
        unit = [pick.choice("abcdef") + (str(pick.randint(0, 99)) if pick.random() < 0.5 else "") for _ in range(pick.choice([1, 2, 3, 5, 8, 13, 17, 31, 40, 64]))]
        if pick.random() < 0.3:
            unit = unit[:2] * pick.randint(3, 12) + unit
        part = unit * pick.randint(1, 7)
        words += part[:pick.randint(1, len(part))]
    return words[:size]


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_those_of_all_periods(seed):
    pick = random.Random(seed)
    for _ in range(60):
        words = _periodic_words(pick, pick.randint(1, 700))
        number = {w: i for i, w in enumerate(sorted(set(words)))}
        codes = np.random.default_rng(seed).integers(1, 1 << 63, len(number)).astype(np.uint64)[[number[w] for w in words]]
        start, end, period = find_runs(codes, len(codes))
        assert list(zip(start, end - start, period)) == _plain_runs(words)


def test_texts_are_collapsed(spark):
    pick = random.Random(9)
    texts = [pick.choice(["  ", " ", "\n"]).join(_periodic_words(pick, pick.randint(1, 300))) for _ in range(150)]
    texts += [None, "", "\t ", "one", "x " * 7, "a b " * 9 + "c", "é 日本 " * 5, " a b c d " * 4, "A a A a A a A a", texts[0]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, RUNS string")
    for r in periodic_runs(docs).collect():
        words = (texts[r["doc_id"]] or "").split()
        runs = _plain_runs(words)
        gone = {i for s, size, q in runs for i in range(s + q, s + size)}
        kept = None if texts[r["doc_id"]] is None else " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) == (len(words), runs, kept)
    assert periodic_runs(docs.where("doc_id < 0")).count() == 0


def test_strongest_run(spark):
    docs = spark.createDataFrame([(1, "x " * 6 + "a b " * 6 + "a"), (2, "a b a b a b a b c c c c c c c c d"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:6] for r in run_digests(docs).collect()}
    assert found == {1: (2, 6, 13, 2, 6500), 2: (2, 8, 8, 1, 8000), 3: (0, None, None, None, None)}
