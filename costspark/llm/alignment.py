"""Which tokens of two tokenizers cover the same bytes, and how telling each pair of tokens is.

The token ends of both tokenizers are two ordered lists.  Their merge path is cut by diagonals into
pieces of equal work: a binary search on each diagonal finds where its piece begins in both lists, so
all pieces are merged independently, whatever text they belong to.  Every step of a piece emits one
overlap; ends that both lists share close a group, and groups that cross pieces are numbered afterwards.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from costspark.llm.frames import documents, releasing, stored
from costspark.llm.tokens import load_ranks, pre_tokens
from costspark.llm.words import Words, fingerprints, runs, text_bytes

PIECE_STEPS = 64        # merge steps of each piece
BLOCK_BYTES = 8 << 20   # texts whose token pairs are counted together before the shuffle
KNOWN_WORDS = 100_000   # encoded words that a task remembers

_NEW = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


@dataclass(frozen=True)
class Tokens:
    """A tokenizer: how it encodes words, and the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    sizes: np.ndarray
    texts: pa.Array

    @staticmethod
    def of(encode: Callable, texts: list[bytes]) -> Tokens:
        return Tokens(encode, np.array(list(map(len, texts))), pa.array(texts, pa.large_binary()))


@lru_cache(2)
def byte_level_tokens(file: bytes) -> Tokens:
    """A byte-level BPE tokenizer from the content of its JSON file; special tokens are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
    own = Tokenizer.from_str(file.decode())
    own.encode_special_tokens = True
    # Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    names = {i: token for token, i in own.get_vocab().items()}
    texts = [bytes(value.get(c, 63) for c in names.get(i, "")) for i in range(max(names) + 1)]
    return Tokens.of(lambda words: [x.ids for x in own.encode_batch(words, add_special_tokens=False)], texts)


@lru_cache(2)
def piece_tokens(file: bytes) -> Tokens:
    """A sentence-piece tokenizer that puts a blank before each text, from the content of its model file.

    It encodes words that begin with a blank.
    """
    own = sentencepiece.SentencePieceProcessor(model_proto=file)
    blank = own.piece_to_id("▁")
    names = [own.id_to_piece(i) for i in range(own.get_piece_size())]
    texts = [bytes([int(p[3:5], 16)]) if own.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return Tokens.of(lambda words: [x or [blank] for x in own.encode([w[1:] for w in words], num_threads=1)], texts)


def blank_words(column: pa.Array) -> Iterator[Words]:
    """Words with the blanks before them; no sentence piece reaches from one into the next."""
    data, offsets = text_bytes(column)
    for low, high in runs(offsets):
        own, edges = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        blank = own == 32
        head = blank.copy()
        head[1:] &= ~blank[:-1]
        head[edges[:-1][np.diff(edges) > 0]] = True
        start = np.flatnonzero(head)
        end = np.r_[start[1:], len(own)][:len(start)]
        yield Words(low, np.searchsorted(start, edges), start, end, own, fingerprints(own, start, end))


def _encode(words: Words, tokens: Tokens, known: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in order, and where those of each row begin; every distinct word is encoded once."""
    _, first, number = np.unique(words.code, return_index=True, return_inverse=True)
    data = words.data.tobytes()
    spans = [data[a:b] for a, b in zip(words.start[first].tolist(), words.end[first].tolist())]
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [x for x in spans if x not in known]
    for word, ids in zip(new, tokens.encode([x.decode() for x in new]) if new else []):
        known[word] = np.array(ids, np.uint32).tobytes()
    found = [known[x] for x in spans]
    size = np.array([len(x) // 4 for x in found], np.int64)
    n = size[number]
    ends = np.r_[0, np.cumsum(n)]
    begin = np.cumsum(size) - size
    flat = np.frombuffer(b"".join(found), np.uint32)
    return flat[np.arange(ends[-1]) + np.repeat(begin[number] - ends[:-1], n)], ends[words.first]


def merge_path(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlaps of the tokens that end at ``a`` and ``b``, in order, and whether both end with one.

    Both lists must be strictly ascending and have the same last value.
    """
    total = len(a) + len(b)
    # On each diagonal i + j = d, find how many ends of a come before those of b; a goes first where equal.
    diagonal = np.arange(0, total, steps)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low = np.where(before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    i, j = low, diagonal - low
    # All pieces advance together, one end at a time.  The end of a list never comes before the other's.
    never = np.iinfo(np.int64).max
    a, b = np.r_[a, never], np.r_[b, never]
    left, right, fresh, shared = (np.zeros((steps, len(i)), kind) for kind in (np.int64, np.int64, bool, bool))
    for step in range(steps):
        own, other = a[i], b[j]
        first = own <= other
        left[step], right[step] = i, j
        shared[step] = own == other
        fresh[step] = first | (a[i - 1] != other)  # else a has emitted this overlap already
        i, j = np.minimum(i + first, len(a) - 1), np.minimum(j + ~first, len(b) - 1)
    keep = fresh.T.ravel()
    keep[total:] = False
    return left.T.ravel()[keep], right.T.ravel()[keep], shared.T.ravel()[keep]


@lru_cache(2)
def _labels(size: int) -> pa.Array:
    """Each id as text behind a comma, then behind a semicolon, then behind a bar."""
    return pa.array([f"{mark}{i}" for mark in ",;|" for i in range(size)], pa.large_string())


def _group_texts(a: np.ndarray, b: np.ndarray, left: np.ndarray, right: np.ndarray, shared: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """The groups of each row as text: ids of a, a bar, ids of b; groups are parted by semicolons."""
    size = int(max(a.max(), b.max())) + 1
    size = 1 << size.bit_length()
    last = left[shared], right[shared]  # the last tokens of each group
    count = [np.diff(np.r_[-1, x]) for x in last]
    group = [np.repeat(np.arange(len(n)), n) for n in count]
    marks = [np.zeros(len(x), np.int64) for x in (a, b)]
    for mark, n, which in zip(marks, count, (1, 2)):
        mark[np.cumsum(n) - n] = which
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + (np.cumsum(count[1]) - count[1])[group[0]]] = a + marks[0] * size
    codes[np.arange(len(b)) + np.cumsum(count[0])[group[1]]] = b + marks[1] * size
    _, offsets, data = _labels(size).take(pa.array(codes)).buffers()
    ends = np.frombuffer(offsets, np.int64)[edges].tolist()
    data = memoryview(data)
    return [bytes(data[x + 1:y]) for x, y in zip(ends, ends[1:])]


def _joined(ids: np.ndarray, edges: np.ndarray, tokens: Tokens) -> list[bytes]:
    """The bytes of each row's tokens."""
    taken = tokens.texts.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    ends = np.frombuffer(offsets, np.int64)[edges].tolist() if len(ids) else [0] * len(edges)
    data = memoryview(data or b"")
    return [bytes(data[x:y]) for x, y in zip(ends, ends[1:])]


def _rows(edges: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(edges) - 1), np.diff(edges))


def _align(column: pa.Array, one: Tokens, two: Tokens, known: tuple[dict, dict]):
    """Counts and group digest of each row, and the links of each row by pair of ids: row, pair, times."""
    counts, digests, cells = np.zeros((4, len(column)), np.int64), [""] * len(column), [np.zeros((3, 0), np.int64)]
    column = pc.fill_null(column, "")
    column = pc.if_else(pc.equal(column, ""), "", pc.binary_join_element_wise(pa.scalar("", column.type), column, pa.scalar(" ", column.type)))
    for first, second in zip(pre_tokens(column), blank_words(column)):
        (a, a_edges), (b, b_edges) = _encode(first, one, known[0]), _encode(second, two, known[1])
        texts = [(x or "").encode() for x in column.slice(first.row, len(first.first) - 1).to_pylist()]
        good = np.array([bool(t) and t == x == y for t, x, y in zip(texts, _joined(a, a_edges, one), _joined(b, b_edges, two))])
        if not good.any():
            continue
        a, b = a[good[_rows(a_edges)]], b[good[_rows(b_edges)]]
        rows = np.flatnonzero(good) + first.row
        n_a, n_b = np.diff(a_edges)[good], np.diff(b_edges)[good]
        left, right, shared = merge_path(np.cumsum(one.sizes[a]), np.cumsum(two.sizes[b]))
        owner = np.repeat(np.arange(len(rows)), n_a)[left]
        counts[:, rows] = n_a, n_b, np.bincount(owner[shared], minlength=len(rows)), np.bincount(owner, minlength=len(rows))
        for row, text in zip(rows.tolist(), _group_texts(a, b, left, right, shared, np.r_[0, np.cumsum(n_a + n_b)])):
            digests[row] = hashlib.sha256(text).hexdigest()
        pair = a[left].astype(np.int64) * len(two.sizes) + b[right]
        key, times = np.unique(owner * (len(one.sizes) * len(two.sizes)) + pair, return_counts=True)
        cells.append(np.array([rows[key // (len(one.sizes) * len(two.sizes))], key % (len(one.sizes) * len(two.sizes)), times]))
    return counts, digests, np.concatenate(cells, axis=1)


def align_tokens(docs: DataFrame, byte_level: Broadcast, pieces: Broadcast, text: str = "text") -> DataFrame:
    """``docs`` without the text, but with how its tokens under two tokenizers overlap.

    A is the byte-level tokenizer, B that of sentence pieces; both get the text behind one blank.
    ``n_a``, ``n_b``: tokens.  ``n_groups``: parts of the text between ends that A and B share.
    ``n_links``: overlapping tokens of A and B.  A pair of ids counts as often as rows of ``docs`` hold it
    linked; ``count_sum`` adds that up over the links, and ``n_best`` counts the links whose pair counts
    as much as any pair of their A id.  ``groups_sha256`` is a digest of the groups as text.

    A text that is null or empty, or that one of the tokenizers doesn't give back unchanged, has no tokens:
    all numbers are 0, and the digest is empty.  Columns of these names, in any case, are replaced.
    Every row counts, also repeated ones.
    """
    made = T.StructType.fromDDL(_NEW)
    taken = {text.lower(), *(f.name.lower() for f in made)}
    rest = [c for c in docs.columns if c.lower() not in taken]
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row") if rest else F.lit(None).cast("struct<x:int>").alias("row"), F.col(f"`{text}`").cast("string").alias("text"))

    def read(batches):
        """Each block of rows; its first row carries the distinct pairs and which rows hold them."""
        one, two, known, number = byte_level_tokens(byte_level.value), piece_tokens(pieces.value), ({}, {}), TaskContext.get().partitionId() << 32
        for batch in batches:
            for low, high in runs(text_bytes(batch.column(1))[1], BLOCK_BYTES):
                block, n = batch.slice(low, high - low), high - low
                counts, digests, (row, pair, times) = _align(block.column(1), one, two, known)
                pair, at, held = np.unique(pair, return_inverse=True, return_counts=True)
                cells = zstandard.compress(np.array([row, at, times], np.uint32).tobytes())
                none = [None] * (n - 1)
                yield pa.RecordBatch.from_arrays(
                    [block.column(0), pa.array(np.full(n, number)), pa.array(np.arange(n)), *map(pa.array, counts), pa.array(digests, pa.string()), pa.array([cells, *none], pa.binary()),
                     pa.array([pair, *none], pa.list_(pa.int64())), pa.array([held, *none], pa.list_(pa.int64()))], names=kinds.names)
                number += 1

    kinds = T.StructType([own.schema["row"], *T.StructType.fromDDL(
        "block long, at long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, cells binary, pairs array<long>, held array<long>")])
    rows = stored(own.mapInArrow(releasing(read), kinds), "token-overlaps")

    # Pairs of one A id are no more than there are B ids, however large the corpus is.
    pairs = rows.where("pairs is not null").select("block", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("held").alias("held"))))
    a = F.expr(f"pair div {len(piece_tokens(pieces.value).sizes)}")
    counts = stored(pairs.groupBy("pair").agg(F.sum("held").alias("n")).withColumn("a", a), "token-pairs")
    counts = counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    found = pairs.join(counts, "pair").select(F.col("block").alias("of"), "pair", "n", "best")

    def weigh(rows: pa.Table, found: pa.Table) -> pa.Table:
        """Add up the counts of each row's links."""
        rows, found = rows.sort_by("at"), found.sort_by("pair")
        row, at, times = np.frombuffer(zstandard.decompress(rows["cells"][0].as_py()), np.uint32).reshape(3, -1).astype(np.int64)
        best, total = np.zeros((2, len(rows)), np.int64)
        np.add.at(best, row, times * found["best"].to_numpy()[at])
        np.add.at(total, row, times * found["n"].to_numpy()[at])
        return pa.table([rows["row"], *(rows[c] for c in ("n_a", "n_b", "n_groups", "n_links")), pa.array(best), pa.array(total), rows["groups_sha256"]], names=["row", *made.names])

    out = (rows.select("row", "block", "at", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "cells").groupBy("block").cogroup(found.groupBy("of"))
           .applyInArrow(weigh, T.StructType([own.schema["row"], *made])))
    return out.select(*[F.col("row").getField(c).alias(c) for c in rest], *made.names)


def document_alignment(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of every document overlap under a byte-level and a sentence-piece tokenizer.

    Their files are taken from ``folder``, by default the one that TOKENIZER_DIR names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = (load_ranks(spark, os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(documents(spark, data_dir).select("doc_id", "text"), *files)
