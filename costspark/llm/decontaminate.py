"""Benchmark decontamination: verbatim matches of test items in a corpus, by suffix arrays.

Each shard of the corpus gets a suffix array over its words.  Every test suffix is looked up there
by binary search, and neighbouring hits are joined to the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.llm.frames import add_columns, documents, stored
from costspark.llm.words import PLAIN_WORDS, split_words

WINDOW_WORDS = 10
SHARD_BYTES = 1 << 20
PART_BYTES = 64 << 20  # test items that every task holds at a time


@dataclass(frozen=True)
class TestSuffixes:
    """Test suffixes cut at the window length, as bounds on packed word numbers.

    Words are numbered from 1 over the vocabulary of the tests; 0 is any other word.
    """

    names: list[str]
    vocabulary: np.ndarray
    item: np.ndarray
    start: np.ndarray
    length: np.ndarray
    least: np.ndarray    # per level and suffix
    most: np.ndarray


def _bits(vocabulary: np.ndarray) -> int:
    return max(1, int(len(vocabulary)).bit_length())


def _pack(numbers: np.ndarray, at: np.ndarray, window: int, bits: int, fill: np.ndarray | None = None):
    """The ``window`` word numbers from each position in ``at``, packed in order into 64-bit levels."""
    per = 64 // bits
    levels = []
    for first in range(0, window, per):
        level = np.zeros(len(at), dtype=np.uint64)
        for j in range(first, first + per):
            word = numbers[at + j] if j < window else np.uint64(0)
            if fill is not None:
                word = np.where(j < fill, word, np.uint64((1 << bits) - 1))
            level = level << np.uint64(bits) | word
        levels.append(level)
    return np.array(levels).reshape(len(levels), len(at))


def test_parts(benchmark: DataFrame, window: int = WINDOW_WORDS, item_id: str = "item_id",
               text: str = "text", part_bytes: int = PART_BYTES) -> Iterator[TestSuffixes]:
    """The test items, prepared in parts of about ``part_bytes`` of text, as every task gets a whole part.

    An item belongs to one part.  Items without id or text are left out.
    """
    rows = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(text).cast("string").alias("text")).dropna().distinct()
    parts = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes)
    for part in range(max(1, parts)):
        yield _suffixes([tuple(r) for r in rows.where(F.pmod(F.xxhash64("id"), F.lit(max(1, parts))) == part).collect()], window)


def _suffixes(rows: list[tuple[str, str]], window: int) -> TestSuffixes:
    """Test suffixes of items (id, text); an item of fewer than ``window`` words is one shorter suffix."""
    rows.sort()
    names = sorted({name for name, _ in rows})
    number = {name: i for i, name in enumerate(names)}
    codes, item, start, length, base = [], [], [], [], 0
    for words in split_words(pa.array([t for _, t in rows], pa.string()), PLAIN_WORDS):
        for i, n in enumerate(np.diff(words.first)):
            own = np.arange(max(1, n - window + 1) if n else 0)
            codes.append(words.code[words.first[i]:words.first[i + 1]])
            item.append(np.full(len(own), number[rows[words.row + i][0]]))
            start.append(own + base)
            length.append(np.full(len(own), min(n, window)))
            base += int(n) + window  # so that no window reaches the next text
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *codes]))
    numbers = np.zeros(base + window, dtype=np.uint64)
    at = 0
    for code in codes:
        numbers[at:at + len(code)] = np.searchsorted(vocabulary, code) + 1
        at += len(code) + window
    item, start, length = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (item, start, length))
    bits = _bits(vocabulary)
    keep = np.where(np.arange(window)[:, None] < length, True, False)
    least = _pack_masked(numbers, start, window, bits, keep)
    return TestSuffixes(names, vocabulary, item, start, length, least, _pack(numbers, start, window, bits, length))


def _pack_masked(numbers: np.ndarray, start: np.ndarray, window: int, bits: int, keep: np.ndarray) -> np.ndarray:
    """As :func:`_pack`, with 0 beyond the end of a short suffix."""
    own = np.zeros((len(start), window), dtype=np.uint64)
    for j in range(window):
        own[:, j] = np.where(keep[j], numbers[start + j], 0)
    return _pack(own.ravel(), np.arange(len(start)) * window, window, bits)


def _bisect(keys: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """For each search, the first place in keys[low:high] not below (or, with ``after``, above) what is wanted."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        key = keys[np.minimum(middle, len(keys) - 1)]
        right = open_ & ((key <= wanted) if after else (key < wanted))
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def _search(numbers: np.ndarray, tests: TestSuffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a position in the shard and a test suffix that starts there."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(tests.item):
        return none
    # A suffix can only match where enough words in a row occur in the tests at all.
    outside = np.flatnonzero(numbers == 0)
    at = np.flatnonzero(numbers)
    known = outside[np.searchsorted(outside, at)] - at
    at = at[known >= tests.length.min()]
    if not len(at):
        return none
    levels = _pack(numbers, at, window, _bits(tests.vocabulary))
    order = np.lexsort(levels[::-1])  # the suffix array
    low, high = np.zeros(len(tests.item), np.int64), np.full(len(tests.item), len(at))
    for level, least, most in zip(levels, tests.least, tests.most):
        keys = level[order]
        low, high = _bisect(keys, low, high, least, False), _bisect(keys, low, high, most, True)
    n = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(n)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[which]
    return at[order[place]], which


def find_test_items(docs: DataFrame, tests: Iterable[TestSuffixes], window: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` and ``matches``: the longest verbatim matches with test items.

    A match has the item, its first word in the document (from 0) and its number of words; it holds
    at least ``window`` words, or a whole shorter item.  Words are runs of letters, digits and
    characters beyond ASCII, with A-Z lowered.  A null text has no words, and without test items
    nothing is hit.  Columns of these names, in any case, are replaced.

    Each part of ``tests`` takes a pass over ``docs``; the matches of all parts are put together.
    """
    found = None
    for part in tests:
        found = _find(docs, part, None, window, text) if found is None else _find(stored(found, "benchmark-matches"), part, "matches", window, text)
    return found


def _find(docs: DataFrame, tests: TestSuffixes, earlier: str | None, window: int, text: str) -> DataFrame:
    """One pass of :func:`find_test_items`, which adds to the matches in the column ``earlier``."""
    shared = docs.sparkSession.sparkContext.broadcast(tests)  # a part of bounded size

    def find(batch: pa.RecordBatch) -> list[pa.Array]:
        tests = shared.value
        n_words, n_hit = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        matches: list[list] = batch.column(batch.schema.get_field_index(earlier)).to_pylist() if earlier else [[] for _ in range(batch.num_rows)]
        for words in split_words(batch.column(batch.schema.get_field_index(text)), PLAIN_WORDS, SHARD_BYTES):
            rows = len(words.first) - 1
            n_words[words.row:words.row + rows] = np.diff(words.first)
            number = np.searchsorted(tests.vocabulary, words.code)
            same = tests.vocabulary[np.minimum(number, len(tests.vocabulary) - 1)] == words.code if len(tests.vocabulary) else number < 0
            place = np.arange(len(words.code)) + words.owner  # one empty place after each document
            numbers = np.zeros(len(words.code) + rows + window, dtype=np.uint64)
            numbers[place] = np.where(same, number + 1, 0)
            starts = words.first[:-1] + np.arange(rows)
            known = [(starts[i] + m["start"], m["words"]) for i in range(rows) for m in matches[words.row + i]]
            at, which = _search(numbers, tests, window)
            if not len(at) and not known:
                continue
            # Hits that go on in both texts are one longer match.
            item, along, length = tests.item[which], at - tests.start[which], tests.length[which]
            order = np.lexsort((at, along, item))
            at, item, along, length = at[order], item[order], along[order], length[order]
            new = np.r_[True, (item[1:] != item[:-1]) | (along[1:] != along[:-1]) | (at[1:] != at[:-1] + 1)][:len(at)]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(at)][:len(first)] - 1
            begin, end = at[first], at[last] + length[last]
            covered = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(covered, np.r_[begin, [b for b, _ in known]].astype(np.int64), 1)
            np.add.at(covered, np.r_[end, [b + n for b, n in known]].astype(np.int64), -1)
            hit = np.cumsum(covered)[place] > 0
            n_hit[words.row:words.row + rows] = np.bincount(words.owner, weights=hit, minlength=rows)
            owner = np.searchsorted(starts, begin, side="right") - 1
            for o, i, b, e in zip(owner, item[first], begin, end):
                matches[words.row + o].append({"item_id": tests.names[i], "start": int(b - starts[o]), "words": int(e - b)})
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))
        return [pa.array(n_words), pa.array(n_hit), pa.array(matches, kind)]

    return add_columns(docs, "n_words long, n_hit long, matches array<struct<item_id string, start long, words long>>", find)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any verbatim match, with the columns they came with."""
    own = docs.withColumn("_text", F.col("text")).select("_text", F.struct(*docs.columns).alias("_row"))
    return find_test_items(own, test_parts(benchmark, window), window, "_text").where("n_hit = 0").select("_row.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside test items, and which items it holds."""
    tests = test_parts(documents(spark, data_dir, "benchmark"))
    found = find_test_items(documents(spark, data_dir).select("doc_id", "text"), tests)
    items = F.array_sort(F.array_distinct(F.col("matches.item_id")))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "matches")
