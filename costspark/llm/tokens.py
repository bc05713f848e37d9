"""Byte-level BPE: texts to token ids and back.

Each text is split into pre-tokens by position.  Every distinct pre-token goes to one place, is encoded
there once, and its ids return to the texts, which are put together again by position.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costspark.llm.frames import add_columns, documents, releasing
from costspark.llm.words import Words, fingerprints, mix, runs, text_bytes

BLOCK_BYTES = 8 << 20   # texts that share one list of distinct pre-tokens
PART_BYTES = 64 << 20   # about this much text stands behind each part of the pre-tokens

# The split pattern that the rank files were made with; pre_tokens() follows it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)


def _pack(x: np.ndarray | bytes) -> bytes:
    return zstandard.compress(x if isinstance(x, bytes) else x.tobytes())


def _unpack(x: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(x), np.uint32)


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    points = np.arange(0x110000, dtype=np.uint32)
    points = points[(points < 0xD800) | (points >= 0xE000)].tobytes().decode("utf-32-le")
    kinds = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        kinds[[ord(c) for c in regex.findall(pattern, points)]] = kind
    return kinds


@lru_cache(4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(4)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where each id begins."""
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = [table.get(i, b"") for i in range(max(table) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.r_[0, np.cumsum([len(t) for t in tokens])]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def load_ranks(spark: SparkSession, path: str) -> Broadcast:
    """A rank file for all tasks; its size is that of the vocabulary, whatever the data."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def pre_tokens(column: pa.Array):
    """The pre-tokens of a text column as byte spans, a run of rows at a time."""
    data, offsets = text_bytes(column)
    for low, high in runs(offsets):
        own = data[offsets[low]:offsets[high]]
        edges = offsets[low:high + 1] - offsets[low]
        points = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.r_[np.flatnonzero((own & 0xC0) != 0x80), len(own)]  # first byte of each character
        n = len(points)
        kind = np.r_[_kinds()[points], np.full(3, _OTHER, np.uint8)]
        points = np.r_[points, np.zeros(3, np.uint32)]
        head = np.zeros(n + 3, bool)  # a text starts here
        head[np.searchsorted(at, edges)] = True
        start = head.copy()
        start[1:] |= kind[1:] != kind[:-1]
        run = start.copy()
        # The last white space before a word stands alone, or joins the word if it is a blank.
        last = np.flatnonzero((kind[:n] == _SPACE) & (kind[1:n + 1] != _SPACE) & ~head[1:n + 1])
        start[last] = True
        start[last[points[last] == 32] + 1] = False
        # An apostrophe starts a contraction unless a blank has joined it.
        mark = np.flatnonzero((points[:n] == 39) & start[:n] & run[:n] & ~head[1:n + 1])
        one, two = points[mark + 1], np.where(head[mark + 2], 0, points[mark + 2])
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.any([(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)
        start[mark[short | long] + 1] = False
        start[mark[short] + 2] = True
        start[mark[long] + 3] = True
        start = at[np.flatnonzero(start[:n])]
        end = np.r_[start[1:], len(own)][:len(start)]
        yield Words(low, np.searchsorted(start, edges), start, end, own, fingerprints(own, start, end))


def _block(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """Pre-tokens per row, the number of each one, the distinct ones, and their fingerprints."""
    counts, numbers, prints, spans, base = [], [], [], [], 0
    for found in pre_tokens(column):
        counts.append(np.diff(found.first))
        own, first, inverse = np.unique(found.code, return_index=True, return_inverse=True)
        numbers.append((inverse + base).astype(np.uint32))
        prints.append(own)
        data = found.data.tobytes()
        spans += [data[a:b] for a, b in zip(found.start[first].tolist(), found.end[first].tolist())]
        base += len(own)
    if not base:
        return np.zeros(len(column), np.int64), np.zeros(0, np.uint32), [], np.zeros(0, np.uint64)
    prints, first, inverse = np.unique(np.concatenate(prints), return_index=True, return_inverse=True)
    numbers = inverse[np.concatenate(numbers)]
    # Frequent ones get small numbers, which take less room.
    order = np.argsort(-np.bincount(numbers), kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    return np.concatenate(counts), place[numbers], [spans[i] for i in first[order]], prints[order]


def _blocks(batches, text: str):
    """Each batch in blocks, with a key that depends on the place and the content of the block."""
    number = 0
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        for low, high in runs(text_bytes(column)[1], BLOCK_BYTES):
            counts, numbers, words, prints = _block(column.slice(low, high - low))
            seal = hashlib.blake2b(counts.tobytes() + prints.tobytes(), digest_size=8, salt=f"{TaskContext.get().partitionId()}.{number}".encode())
            yield int.from_bytes(seal.digest(), "little", signed=True), batch.slice(low, high - low), counts, numbers, words, prints
            number += 1


def encode_texts(docs: DataFrame, ranks: Broadcast, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in place of the text; null counts as empty.

    ``docs`` is read twice and must give the same rows in the same order, as files do; if it does not,
    the job fails.  No special tokens are made: their strings are ordinary text.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // PART_BYTES))

    def distinct(batches):
        for block, _, _, _, words, prints in _blocks(batches, text):
            part = (mix(prints) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            sizes = np.array(list(map(len, words)), np.uint32)[order]
            ends = np.r_[0, np.cumsum(np.bincount(part, minlength=parts))]
            out = [(i, block, _pack(b"".join([words[k] for k in order[a:b]])), _pack(sizes[a:b])) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                                                 names=["part", "block", "words", "sizes"])

    def encode(batches):
        """The ids of the words of each block in this part, every distinct word encoded once."""
        encoding, known = _encoding(ranks.value), {}
        for batch in batches:
            for part, block, words, sizes in zip(*(batch.column(i) for i in range(4))):
                ends, words = np.cumsum(_unpack(sizes.as_py())).tolist(), zstandard.decompress(words.as_py())
                own = [words[a:b] for a, b in zip([0, *ends], ends)]
                for word in own:
                    if word not in known:
                        known[word] = np.array(encoding.encode_ordinary(word.decode()), np.uint32).tobytes()
                found = [known[word] for word in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()]), pa.array([part.as_py()], pa.int32()), pa.array([_pack(b"".join(found))]),
                     pa.array([_pack(np.array([len(x) // 4 for x in found], np.uint32))])], names=["block", "part", "ids", "sizes"])

    rest = [c for c in docs.columns if c.lower() not in (text.lower(), ids.lower())]
    kept = T.StructType([docs.schema[c] for c in rest])

    def place(batches):
        """All rows without their text; the first row of a block carries the numbers of its pre-tokens."""
        for block, batch, counts, numbers, _, prints in _blocks(batches, text):
            n = batch.num_rows
            part = (mix(prints) % np.uint64(parts)).astype(np.uint32)
            numbers, part = ([_pack(x), *[None] * (n - 1)] for x in (numbers, part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, block)), pa.array(np.arange(n)), pa.array(counts), pa.array(numbers, pa.binary()), pa.array(part, pa.binary()),
                 *[batch.column(batch.schema.get_field_index(c)) for c in rest]], names=["_block", "_at", "_n", "_numbers", "_parts", *rest])

    def join(rows: pa.Table, found: pa.Table) -> pa.Table:
        """Put the ids of a block's pre-tokens in their places."""
        rows, found = rows.sort_by("_at"), found.sort_by("part")
        edges = np.r_[0, np.cumsum(rows["_n"].to_numpy())]
        sizes, flat = (np.concatenate([np.zeros(0, np.uint32), *map(_unpack, found[c].to_pylist())]) for c in ("sizes", "ids"))
        order = np.argsort(_unpack(rows["_parts"][0].as_py()), kind="stable")
        begin, size = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        begin[order], size[order] = np.cumsum(sizes) - sizes, sizes
        numbers, out = _unpack(rows["_numbers"][0].as_py()), []
        for low, high in runs(edges, 1 << 18):
            some = numbers[edges[low]:edges[high]]
            n = size[some]
            ends = np.r_[0, np.cumsum(n)]
            own = flat[np.arange(ends[-1]) + np.repeat(begin[some] - ends[:-1], n)]
            out.append(pa.ListArray.from_arrays(pa.array(ends[edges[low:high + 1] - edges[low]], pa.int32()), pa.array(own.view(np.int32))))
        return rows.select(rest).append_column(ids, pa.chunked_array(out))

    plain = T.StructType.fromDDL("_block long, _at long, _n long, _numbers binary, _parts binary")
    found = (docs.mapInArrow(releasing(distinct), "part int, block long, words binary, sizes binary").repartitionById(parts, "part")
             .mapInArrow(releasing(encode), "block long, part int, ids binary, sizes binary"))
    return (docs.mapInArrow(releasing(place), T.StructType([*plain, *kept])).groupBy("_block").cogroup(found.groupBy("block"))
            .applyInArrow(join, T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))])))


def _decoded(column: pa.Array, ranks: bytes) -> pa.Array:
    """The bytes that each row of ids stands for."""
    data, begin = _token_bytes(ranks)
    own = column.flatten().to_numpy(zero_copy_only=False)
    edges = np.r_[0, np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))]
    starts, texts = np.r_[begin, begin[-1]], []
    for low, high in runs(edges):
        some = own[edges[low]:edges[high]].astype(np.int64)
        some = np.where((some >= 0) & (some < len(begin) - 1), some, len(begin) - 1)
        size = starts[some + 1] - starts[some]
        ends = np.r_[0, np.cumsum(size)]
        flat = data[np.arange(ends[-1]) + np.repeat(starts[some] - ends[:-1], size)]
        offsets = ends[edges[low:high + 1] - edges[low]].astype(np.int64)
        texts.append(pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [None, pa.py_buffer(offsets), pa.py_buffer(flat.tobytes())]))
    return pa.concat_arrays(texts).cast(pa.binary())


def decode_tokens(tokens: DataFrame, ranks: Broadcast, ids: str = "ids", text: str = "text") -> DataFrame:
    """``tokens`` with the ``text`` that its ids stand for, joined from the table of token bytes.

    Null ids give an empty text, and an id outside the table gives no characters.
    """
    decode = lambda batch: [_decoded(batch.column(batch.schema.get_field_index(ids)), ranks.value)]
    return add_columns(tokens, f"{text} binary", decode).withColumn(text, F.decode(text, "UTF-8"))


def token_digests(docs: DataFrame, ranks: Broadcast) -> DataFrame:
    """``docs`` without their text, but with its number of tokens, a digest of the ids as little-endian
    32-bit integers, and a digest of the text decoded from them."""

    def digest(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(batch.schema.get_field_index("ids"))
        texts = _decoded(column, ranks.value)
        return [column.value_lengths().cast(pa.int64()),
                pa.array([hashlib.sha256(np.asarray(x.values, "<u4").tobytes()).hexdigest() for x in column], pa.string()),
                pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in texts], pa.string())]

    return add_columns(encode_texts(docs, ranks), "n_tokens long, ids_sha256 string, decoded_sha256 string", digest).drop("ids")


def document_tokens(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of the token ids of every document, and of the text that they decode to.

    The ranks come from ``ranks_path``, or from a file in the folder that TOKENIZER_DIR names.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    return token_digests(docs, load_ranks(spark, ranks_path or default_ranks()))
