"""Token ids, word passages and notices, against plain versions in Python."""

import hashlib
import os
import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from costspark.llm import notices, repeats, tokens
from costspark.llm.decontaminate import drop_contaminated, find_test_items, test_parts as parts
from costspark.llm.licenses import align, find_licenses
from costspark.llm.repeats import remove_repeats

ODD = [None, "", " ", "'", "it's  'll we've\n\nx ", "\t\t", "é日本 ²3 🙂!", "a" * 5000, "it's  'll we've\n\nx "]


def test_split_follows_the_pattern():
    pieces = ["'", "s", "re", "'ll", "ve", " ", "  ", "\n", "1", "²", "é", "日", "!", " ", "🙂", "\x1c", "d", "M"]
    pick = random.Random(3)
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randint(0, 12))) for _ in range(20_000)]
    found = []
    for w in tokens.pre_tokens(pa.array(texts)):
        spans = [w.data[a:b].tobytes().decode() for a, b in zip(w.start, w.end)]
        found += [spans[a:b] for a, b in zip(w.first, w.first[1:])]
    assert found == [regex.findall(tokens.PATTERN, t) for t in texts]


def test_ids_equal_those_of_the_library_and_decode_to_the_text(spark):
    path = tokens.default_ranks()
    with open(path, "rb") as file:
        library = tokens._encoding(file.read())
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, IDS string")
    ranks = tokens.load_ranks(spark, path)
    rows = {r["doc_id"]: r for r in tokens.decode_tokens(tokens.encode_texts(docs, ranks), ranks).collect()}
    assert {i: (r["ids"], r["text"]) for i, r in rows.items()} == {i: (library.encode_ordinary(t or ""), t or "") for i, t in enumerate(ODD)}
    digests = {r["doc_id"]: r["ids_sha256"] for r in tokens.token_digests(docs, ranks).collect()}
    assert digests == {i: hashlib.sha256(np.array(library.encode_ordinary(t or ""), "<u4").tobytes()).hexdigest() for i, t in enumerate(ODD)}
    assert tokens.token_digests(docs.where("doc_id < 0"), ranks).count() == 0


def _plain_removal(rows, length):
    seen, out = {}, {}
    for doc, text in rows:
        words = (text or "").split()
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            seen[key] = min(doc, seen.get(key, doc))
    for doc, text in rows:
        words = (text or "").split()
        gone = {j for i in range(len(words) - length + 1) if seen[tuple(words[i:i + length])] < doc for j in range(i, i + length)}
        out[doc] = (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])
    return out


def test_repeated_passages(spark):
    pick = random.Random(5)
    passages = [[pick.choice("abcdefgh") for _ in range(12)] for _ in range(6)]
    rows = [(i, " ".join(w for _ in range(pick.randint(0, 6)) for w in pick.choice(passages))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a b"), (103, " ".join(passages[0] * 300))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, N_WORDS string")
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], (r["text"] or "").split()) for r in remove_repeats(docs, 5).collect()}
    assert found == _plain_removal(rows, 5)
    assert remove_repeats(docs.where("doc_id < 0"), 5).count() == 0


def test_passages_that_share_half_a_fingerprint_stay(spark):
    # Made up: the last 32 bits of the fingerprints of these two lines are equal, and so is their first phrase.
    lines = [f"all rights reserved by the owners of this page{n}" for n in (94543, 386825)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartitionByRange(2, "doc_id")
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeats(docs, 9).collect()} == {i: (t, 0) for i, t in enumerate(lines)}


def test_passages_around_a_frequent_phrase_are_compared_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_SUFFIXES", 20)
    # Made up lines, most of which belong to the group of the phrase that they share.
    lines = [f"all rights reserved by the owners of this page{n}" for n in range(200)]
    docs = spark.createDataFrame([(i, lines[i % 200]) for i in range(400)], "doc_id long, text string").repartitionByRange(2, "doc_id")
    found = repeats.repeated_spans(docs, 9).select("doc_id", F.spark_partition_id().alias("part")).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(200, 400))
    phrase = repeats._suffixes(pa.array(lines), 9)[3]
    phrases, n = np.unique(phrase, return_counts=True)
    shared = set(np.flatnonzero(phrase == phrases[n.argmax()]).tolist())
    assert len({r["part"] for r in found if r["doc_id"] - 200 in shared}) > 1


def test_benchmark_matches(spark):
    items = spark.createDataFrame([("q1", "one two three four"), ("q2", "Seven, eight"), ("q3", None), ("q4", "")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x one TWO three. y seven eight"), (2, "one two x three four"), (3, None), (4, "zero one two three four five"), (4, "eight seven")],
                                 "doc_id long, text string")
    found = find_test_items(docs, parts(items, 3), 3).collect()
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted((m["item_id"], m["start"], m["words"]) for m in r["matches"]))) for r in found)
    assert got == [(1, 7, 5, (("q1", 1, 3), ("q2", 5, 2))), (2, 5, 0, ()), (3, 0, 0, ()), (4, 2, 0, ()), (4, 6, 4, (("q1", 1, 4),))]


def _plain_matches(text, items, window):
    words = lambda t: regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", regex.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for size in [min(window, len(item))] if item else []:
            for i in range(len(item) - size + 1):
                for j in range(len(own) - size + 1):
                    if own[j:j + size] == item[i:i + size]:
                        hit |= set(range(j, j + size))
                        names.add(name)
    return len(own), len(hit), names


@pytest.mark.parametrize("part_bytes", [1 << 20, 60])
def test_benchmark_in_parts(spark, part_bytes):
    pick = random.Random(part_bytes)
    texts = [" ".join(pick.choice("abcD") for _ in range(pick.randint(0, 25))) for _ in range(70)]
    items = [(f"q{i % 12}", t) for i, t in enumerate(texts[:14])] + [("none", None), ("empty", ""), (None, "a b")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts[10:], None, ""])], "doc_id long, text string, MATCHES string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r["doc_id"]: r for r in find_test_items(docs, parts(benchmark, 5, part_bytes=part_bytes), 5).collect()}
    for i, text in enumerate([*texts[10:], None, ""]):
        assert (found[i]["n_words"], found[i]["n_hit"], {m["item_id"] for m in found[i]["matches"]}) == _plain_matches(text, [x for x in items if x[0]], 5)
    nothing = benchmark.where("item_id = 'no such item'")
    assert {(r["n_hit"], len(r["matches"])) for r in find_test_items(docs, parts(nothing)).collect()} == {(0, 0)}
    assert drop_contaminated(docs, nothing).count() == docs.count()


def test_many_notices_in_one_text(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License. " * 20_000)], "doc_id long, text string")
    began = time.monotonic()
    assert [x["license"] for x in find_licenses(docs).first()["licenses"]] == ["MIT"]
    assert time.monotonic() - began < 60


def test_notices(spark):
    assert align([1, 2, 9, 3], [1, 2, 3]) == [(0, 0), (1, 1), (3, 2)]
    docs = spark.createDataFrame([(1, "Hello. Released under the  mit license. Bye"), (2, "the license was released"), (3, None), (4, "")], "doc_id long, text string")
    found = {r["doc_id"]: [(x["license"], x["start"], x["words"]) for x in r["licenses"]] for r in find_licenses(docs).collect()}
    assert found == {1: [("MIT", 1, 5)], 2: [], 3: [], 4: []}


def test_notices_of_related_licenses(spark):
    folder = Path(notices.__file__).parent / "license_texts"
    cases = [(t.read_text(encoding="utf-8"), [t.stem]) for t in sorted(folder.glob("*.txt"))]
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    cases += [(header.format(*x), [y]) for x, y in ((("General Public", "2"), "GPL-2.0"), (("General Public", "3"), "GPL-3.0"), (("Lesser General Public", "2.1"), "LGPL-2.1"),
                                                    (("Lesser General Public", "3"), "LGPL-3.0"), (("Affero General Public", "3"), "AGPL-3.0"))]
    cases += [("Released under the BSD License", []), ("Released under the BSD 2-Clause License", ["BSD-2-Clause"]), ("Released under the MIT No Attribution License", ["MIT-0"]),
              ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]), ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]), ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
              ("Licensed under the Apache License, Version 1.1", ["Apache-1.1"]), ("Licensed under the GNU GPL version 2.1", []), ("SPDX-License-Identifier: MIT-0", ["MIT-0"]),
              ("Licensed under the Apache License, Version 2.0 or the MIT License", ["Apache-2.0", "MIT"]), ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in find_licenses(docs).collect()}
    assert [(t[:90], found[i]) for i, (t, _) in enumerate(cases)] == [(t[:90], names) for t, names in cases]
