"""SimHash groups against a plain version over all pairs."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from costspark.llm.simhash import simhash_groups


def _plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_groups(rows, bits):
    prints = [_plain_print(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if group[i] != group[j] and rows[i][0] is not None and rows[j][0] is not None and (a ^ prints[j]).bit_count() <= bits:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group):
        if doc is not None:
            least[g] = min(doc, least.get(g, doc))
    return sorted(((doc, f"{p:016x}", least.get(g)) for (doc, _), p, g in zip(rows, prints, group)), key=str)


@pytest.mark.parametrize("bits,list_rows", [(4, 256), (4, 0), (3, 0)])
def test_groups_equal_those_of_all_pairs(spark, bits, list_rows):
    pick = random.Random(5)
    bases = [[f"w{pick.randint(0, 4000)}" for _ in range(150)] for _ in range(8)]
    rows = []
    for i in range(300):
        words = list(pick.choice(bases) if i % 3 else bases[0])
        for _ in range(pick.randint(0, 5)):
            words[pick.randrange(len(words))] = f"New{pick.randint(0, 900)}"
        rows.append((1000 - i, pick.choice(["  ", " ", "\n"]).join(words)))
    rows += [(5, None), (4, ""), (7, " \t"), (8, "A b"), (9, "a  B\n"), (10, "é 日本 x y z"), (None, rows[0][1]), (11, rows[0][1]), (11, rows[0][1]), (11, "another text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, print string")
    found = simhash_groups(docs, bits, list_rows=list_rows)
    assert sorted(map(tuple, found.collect()), key=str) == _plain_groups(rows, bits)


def test_no_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert simhash_groups(docs.where(F.col("doc_id") > 1)).count() == 0


def test_shingle_hashes_are_those_of_spark(spark):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    row = simhash_groups(docs).join(docs.select(F.lower(F.lpad(F.hex(F.xxhash64("text")), 16, "0")).alias("hash"))).first()
    assert row["fingerprint"] == row["hash"]
