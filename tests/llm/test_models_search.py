"""Near duplicates and neighbours against brute force, models by held-out accuracy, chats by round trip."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costspark.llm.chat import chat_digests, format_chats, read_chats
from costspark.llm.frames import documents
from costspark.llm.language import document_languages
from costspark.llm.near import drop_near_duplicates, near_duplicates
from costspark.llm.logistic import Logistic
from costspark.llm.quality import FEATURES, document_quality, score_documents, score_quality
from costspark.llm.toxicity import document_toxicity, fit_toxicity_chain, predict_toxicity, score_toxicity


def _plain_links(rows, similarity=0.8):
    sets = []
    for doc, text in rows:
        words = re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words and doc is not None else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= similarity * len(a | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None) for g in set(group) if any(
        rows[i][0] is not None for i in range(len(rows)) if group[i] == g)}
    return Counter((rows[i][0], least.get(group[i]), links[i]) for i in range(len(rows)))


@pytest.mark.parametrize("part_sets", [2000, 4])
def test_near_duplicates(spark, part_sets):
    pick = np.random.default_rng(2)
    base = [[f"w{x}" for x in pick.integers(0, 5000, 120)] for _ in range(12)]
    rows = []
    for i in range(150):
        words = list(base[int(pick.integers(0, 12)) if i % 3 else 0])
        for at in pick.integers(0, 120, pick.integers(0, 4)):
            words[at] = f"new{pick.integers(0, 1000)}"
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "a b"), (203, "A, b!"), (204, rows[0][1]), (204, rows[0][1]), (None, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, near_duplicates(docs, part_sets=part_sets).collect())) == _plain_links(rows)


def test_one_of_each_class_stays(spark):
    docs = spark.createDataFrame([(3, "a b c", "x"), (1, "a b c", "y"), (1, "a b c", "y"), (5, "other", "z"), (None, "a b c", "n")], "doc_id long, text string, class_id string")
    assert sorted(map(tuple, drop_near_duplicates(docs).collect()), key=str) == [(1, "a b c", "y"), (5, "other", "z"), (None, "a b c", "n")]
    assert near_duplicates(docs.where("doc_id > 9")).count() == 0


def test_languages_of_unseen_documents(spark, sf001):
    found = document_languages(spark, sf001).join(documents(spark, sf001).select("doc_id", "lang", "text"), "doc_id")
    row = found.where("held_out and lang is not null and length(text) > 50").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert row[0] > 0.95
    assert found.where("text is null and lang_pred != 'und'").count() == 0


def test_quality_and_toxicity_agree_with_labels(spark, sf001):
    labels = documents(spark, sf001, "labels")
    keep = document_quality(spark, sf001).select("doc_id", "keep").join(labels, "doc_id").where("quality in (0, 1)")
    assert keep.agg(F.avg((F.col("keep").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9
    toxic = document_toxicity(spark, sf001).withColumnRenamed("toxic", "found").join(labels, "doc_id").where("toxic in (0, 1)")
    assert toxic.agg(F.avg((F.col("found").cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.95


def test_quality_and_toxicity_on_unseen_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"  # half of its labels are enough to learn from
    docs, labels = documents(spark, folder), documents(spark, folder, "labels")
    seen, unseen = labels.where("crc32(string(doc_id)) % 2 = 0"), labels.where("crc32(string(doc_id)) % 2 = 1")
    quality = score_documents(docs, seen).select("doc_id", F.col("quality").alias("found")).join(unseen, "doc_id").where("quality in (0, 1)")
    assert quality.agg(F.avg(((F.col("found") >= 0.5).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.9
    toxic = score_toxicity(docs, seen).join(unseen, "doc_id").where("toxic in (0, 1)")
    assert toxic.agg(F.avg(((F.col("p_toxic") >= 0.5).cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.95


def test_kinds_of_toxicity_follow_the_words_of_the_texts(spark):
    # Texts made up for this test; zib, zob and vak, vek stand for two sets of insults.
    pick = np.random.default_rng(9)
    insults = [["zib", "zob"], ["vak", "vek"]]
    rows = []
    for i in range(600):
        words = [f"w{x}" for x in pick.integers(0, 40, 12)]
        rows.append((i, " ".join(words + (insults[i % 2] if i % 3 == 0 else [])), int(i % 3 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1, "you zib zob w1", "x"), (2, "you vak vek w1", "x"), (3, "w1 w2", "x"), (4, None, "x"), (5, "", "x"), (6, "...", "x")],
                                  "doc_id long, text string, P_TOXIC string")
    chain = fit_toxicity_chain(labelled, ["toxic"])
    found = {r["doc_id"]: r for r in predict_toxicity(asked, chain).collect()}
    assert [found[i]["p_toxic"] > 0.5 for i in range(1, 7)] == [True, True, False, False, False, False]
    assert {found[1]["p_first_kind"] > 0.5, found[2]["p_first_kind"] > 0.5} == {True, False}
    assert all((found[i]["p_first_kind"] > 0.5) != (found[i]["p_second_kind"] > 0.5) for i in (1, 2))
    assert [found[i]["p_toxic"] for i in (4, 5, 6)] == [0, 0, 0]
    assert predict_toxicity(asked.where("doc_id > 9"), fit_toxicity_chain(labelled.where("doc_id < 0"), ["toxic"])).count() == 0


def test_a_document_does_not_vouch_for_its_own_site(spark):
    # The evidence is set by hand: the share of upper case letters decides.
    weights = np.zeros(2 * FEATURES + 1)
    weights[0], weights[-1] = 8.0, -4.0
    evidence = Logistic(np.zeros(2 * FEATURES), np.ones(2 * FEATURES), weights)
    rows = [(i, "AB" if i % 2 else "ab", f"s{i % 6}", None) for i in range(60)] + [(100, "AB", "alone", "a"), (101, "ab", "single", "a"), (102, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = {r["doc_id"]: r for r in score_quality(docs, evidence, F.col("source"), F.col("lang")).collect()}
    assert len(found) == 63 and found[1]["path_quality"] > 0.9 > 0.1 > found[0]["path_quality"]
    assert abs(found[100]["path_quality"] - found[101]["path_quality"]) < 1e-6
    assert score_quality(docs.where("doc_id < 0"), evidence, F.col("source"), F.col("lang")).count() == 0


def test_chats_come_back_unchanged(spark):
    # Turns made up for this test; some hold the template's own markers.
    texts = ["<|end|>", "<\\|text|> <|turn|>", "", None, "plain <| and <\\\\|", "a\nb"]
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", texts[(c + t) % 6]) for c in range(6) for t in range(4)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {r["conv_id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in chats.select("conv_id", read_chats(F.col("formatted")).alias("turns")).collect()}
    assert found == {c: [(r[2], r[3] or "") for r in rows if r[0] == c] for c in range(6)}
    assert chats.where("not valid").count() == 0
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect():
        turns = found[r["conv_id"]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (r["n_turns"], r["turns_sha256"]) == (len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), sha(learned))
