"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits.

Bits that differ lie in at most as many bytes, so the other bytes of such a pair are equal.  An inverted
index lists the fingerprints by some of their bytes and positions.  Within a list, the equal bytes of each
pair are counted; pairs that reach the number that a link guarantees are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.llm.frames import documents, releasing, stored
from costspark.llm.near import connected_sets
from costspark.llm.words import PLAIN_WORDS, WHITE_SPACE_WORDS, WordKind, split_words

SHINGLE_WORDS = 4
SEED = 42
MOST_BITS = 4           # bits in which linked fingerprints may differ
LIST_ROWS = 256         # fingerprints that a list of the index should hold on average, at most
PART_ROWS = 1_000_000   # entries of the index that one task handles

# Runs of anything but ASCII white space, with A-Z lowered.
_KIND = WordKind(WHITE_SPACE_WORDS.inside, PLAIN_WORDS.value)


def fingerprints(column: pa.Array, length: int = SHINGLE_WORDS) -> np.ndarray:
    """The SimHash of each text: a bit is set if it is set in over half of its shingles' hashes.

    Shingles are ``length`` words joined by blanks, repeated ones included; a shorter text is one shingle.
    A text without words, or null, has the fingerprint 0.
    """
    out = np.zeros(len(column), np.uint64)
    for words in split_words(column, _KIND):
        n = np.diff(words.first)
        inside = _KIND.inside[words.data]
        keep = inside.copy()
        keep[1:] |= inside[:-1]  # one byte of white space after each word
        place = np.r_[0, np.cumsum(keep)]
        data = np.where(inside, words.data, 32)[keep].tobytes()
        last = np.repeat(words.first[1:], n) - 1
        at = np.arange(len(words.code))
        head = (at + length - 1 <= last) | (at == words.first[:-1][words.owner])
        at, last = at[head], np.minimum(at + length - 1, last)[head]
        start, end = place[words.start[at]].tolist(), place[words.end[last]].tolist()
        hashes = np.array([xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in zip(start, end)], "<u8")
        if len(hashes):
            rows = np.flatnonzero(n)
            total = np.where(n[rows] < length, 1, n[rows] - length + 1)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
            ones = np.add.reduceat(bits, np.cumsum(total) - total, axis=0, dtype=np.int32)
            out[words.row + rows] = np.packbits(ones * 2 > total[:, None], axis=1).view("<u8").ravel()
    return out


def _pairs(list_end: np.ndarray, group_end: np.ndarray, most: int = 1 << 20):
    """Each row with all rows of its list behind its group, at most about ``most`` pairs at a time."""
    total = np.r_[0, np.cumsum(list_end - group_end)]
    low = 0
    while low < len(list_end):
        high = max(low + 1, int(np.searchsorted(total, total[low] + most, side="right")) - 1)
        n = np.diff(total[low:high + 1])
        yield np.repeat(np.arange(low, high), n), np.arange(n.sum()) + np.repeat(group_end[low:high] - (np.cumsum(n) - n), n)
        low = high


def _ends(*keys: np.ndarray) -> np.ndarray:
    """Where the stretch of equal keys that each row belongs to ends."""
    new = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    ends = np.r_[np.flatnonzero(new) + 1, len(keys[0])]
    return np.repeat(ends, np.diff(np.r_[0, ends]))


def _links(prints: DataFrame, count: int, shared: int, bits: int) -> DataFrame:
    """Links between the groups of ``prints`` (columns print and root), found in lists of ``shared`` equal bytes.

    Any ``8 - bits`` of all positions hold ``shared`` of the first ``bits + shared``, so one list of each link is enough.
    """
    choices = list(combinations(range(min(8, bits + shared)), shared))
    masks = [int.from_bytes(bytes(255 * (i in c) for i in range(8)), "little", signed=True) for c in choices]
    entries = prints.select("print", "root", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(masks)])).alias("key"))
    parts = max(prints.sparkSession.sparkContext.defaultParallelism, -(-count * len(choices) // PART_ROWS))

    def search(batches):
        columns = [[x.to_numpy() for x in batch.columns] for batch in batches if batch.num_rows]
        if not columns:
            return
        own, root, choice, key = map(np.concatenate, zip(*columns))
        order = np.lexsort((root, key, choice))
        own, root, choice, key = own[order].view(np.uint64), root[order], choice[order], key[order]
        for a, b in _pairs(_ends(choice, key), _ends(choice, key, root)):
            differ = own[a] ^ own[b]
            some = np.flatnonzero(np.count_nonzero(differ.view(np.uint8).reshape(-1, 8) == 0, axis=1) >= 8 - bits)
            some = some[np.bitwise_count(differ[some]) <= bits]
            found = np.unique(np.array([root[a[some]], root[b[some]]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["a", "b"])

    return (entries.select("print", "root", "key.*").repartition(parts, "choice", "bytes")
            .mapInArrow(releasing(search), "a long, b long").distinct())


def _merged(prints: DataFrame, links: DataFrame) -> DataFrame:
    """``prints`` with their groups joined along ``links``."""
    roots = connected_sets(links).select(F.col("a").alias("root"), F.col("root").alias("above"))
    return stored(prints.join(roots, "root", "left").select("print", "id", F.coalesce("above", "root").alias("root")), "simhash-groups")


def simhash_groups(docs: DataFrame, bits: int = MOST_BITS, length: int = SHINGLE_WORDS, list_rows: int = LIST_ROWS, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, ``fingerprint`` in hexadecimal digits, and ``component_id``.

    Two texts are linked if their fingerprints differ in at most ``bits`` bits (up to 6); ``component_id`` is the
    smallest doc_id that a text is linked with directly or through others, itself included.  Texts without
    words, or null, have the fingerprint 0 and are linked like any other.  A row without doc_id links nothing
    and has no component.  All partners count, also those of a frequent fingerprint.
    """

    def read(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fingerprints(batch.column(1), length).view(np.int64))], names=["doc_id", "print"])

    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    rows = stored(own.mapInArrow(releasing(read), "doc_id long, print long"), "simhash-rows")
    prints = stored(rows.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("id")).withColumn("root", F.col("print")), "simhash-groups")
    count = prints.count()
    # Long lists come from many fingerprints close together.  Those are mostly linked within a single byte, where
    # lists hold 256 at most; what is grouped by then isn't compared again.
    prints = _merged(prints, _links(prints, count, 7, bits))
    shared = next((n for n in range(2, 8 - bits) if count <= list_rows << 8 * n), 8 - bits)
    prints = _merged(prints, _links(prints, count, shared, bits))
    groups = prints.groupBy("root").agg(F.min("id").alias("component_id"))
    prints = stored(prints.join(groups, "root").select(F.col("print").alias("own"), "component_id"), "simhash-groups")
    return (rows.join(prints, (F.col("print") == F.col("own")) & F.col("doc_id").isNotNull(), "left")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def document_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document, and the group of documents that it belongs to."""
    return simhash_groups(documents(spark, data_dir))
