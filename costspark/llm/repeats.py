"""Removal of passages that an earlier document already holds, word for word.

Every suffix of every text is cut at the repeat length.  A cut suffix belongs to the group of the
phrase in it with the smallest fingerprint; equal suffixes always share that phrase, so each group is
judged on its own.  Groups are dealt out in parts that fit in memory; the group of a phrase that is
too frequent for one part is dealt out by whole suffixes.  Within a part, equal suffixes form one node;
all but those of the smallest document are repeats.  Neighbouring repeats are joined to maximal ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.llm.frames import add_columns, documents, releasing
from costspark.llm.words import WHITE_SPACE_WORDS, mix, runs, split_words, text_bytes

REPEAT_WORDS = 50
PHRASE_WORDS = 8
BLOCK_BYTES = 4 << 20   # texts whose repeats are found together before anything is shuffled
PART_BYTES = 12 << 20   # about this much text stands behind each part of the groups
GROUP_SUFFIXES = 500_000  # larger groups are split
SAMPLE_BYTES = 32 << 20   # text in which frequent phrases are counted

_SPANS = "doc_id long, tag int, begin int, finish int"


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    n, size, least = len(x) - width + 1, 1, x
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[:n], least[width - size:width - size + n])


def _suffixes(column: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Row, first word, fingerprint and phrase of every suffix of at least ``length`` words, cut there."""
    phrase = min(PHRASE_WORDS, length)
    found = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]]
    for words in split_words(column, WHITE_SPACE_WORDS):
        at, prints = words.windows(length)
        if len(at):
            grams = np.full(len(words.code), np.iinfo(np.uint64).max)
            start, own = words.windows(phrase)
            grams[start] = own
            owner = words.owner[at]
            for part, x in zip(found, (owner + words.row, at - words.first[owner], prints, _smallest(grams, length - phrase + 1)[at])):
                part.append(x)
    return tuple(map(np.concatenate, found))


def _spans(doc: np.ndarray, tag: np.ndarray, begin: np.ndarray, length: int) -> list[np.ndarray]:
    """Neighbouring suffixes of one document joined to spans of words."""
    order = np.lexsort((begin, tag, doc))
    doc, tag, begin = doc[order], tag[order], begin[order]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (begin[1:] > begin[:-1] + length)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(doc)] - 1 if len(first) else first
    return [doc[first], tag[first], begin[first], begin[last] + length]


def _later(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which entries have the key of an entry with a smaller document; ``doc`` must be in order."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    least = np.repeat(doc[order][first], np.diff(np.r_[first, len(key)]))
    later = np.zeros(len(key), dtype=bool)
    later[order] = doc[order] > least
    return later


def _tag(text: str) -> Column:
    return F.pmod(F.xxhash64(text), F.lit((1 << 31) - 1)).cast("int")


def _frequent_phrases(rows: DataFrame, size: int, length: int) -> np.ndarray:
    """The phrases whose groups hold more than about GROUP_SUFFIXES suffixes, estimated from a sample.

    They only decide where suffixes are compared, so a phrase that the sample misses changes no result.
    """
    share = min(1.0, SAMPLE_BYTES / max(1, size))

    def count(batches):
        for batch in batches:
            for low, high in runs(text_bytes(batch.column(0))[1], BLOCK_BYTES):
                phrase, n = np.unique(_suffixes(batch.column(0).slice(low, high - low), length)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(phrase.view(np.int64)), pa.array(n)], names=["phrase", "n"])

    picked = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    found = (picked.mapInArrow(releasing(count), "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
             .where(F.col("n") > GROUP_SUFFIXES * share).collect())
    return np.array([r["phrase"] for r in found], dtype=np.int64).view(np.uint64)


def repeated_spans(docs: DataFrame, length: int = REPEAT_WORDS, text: str = "text") -> DataFrame:
    """Spans of words (begin to finish, from 0) that a document with a smaller doc_id also holds.

    Each span is a union of runs of ``length`` words that start in such a document.  ``tag`` tells
    rows with the same doc_id apart by their text.  Rows without doc_id or text take no part.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _tag(text).alias("tag"),
                       F.col(text).alias("text")).dropna()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-size // PART_BYTES))
    frequent = _frequent_phrases(rows, size, length)

    def split(batches):
        """Settle repeats within a block; the rest goes to the part of its phrase."""
        for batch in batches:
            batch = batch.sort_by("doc_id")
            for low, high in runs(text_bytes(batch.column(2))[1], BLOCK_BYTES):
                block = batch.slice(low, high - low)
                row, begin, prints, phrase = _suffixes(block.column(2), length)
                if not len(row):
                    continue
                doc, tag = (block.column(i).to_numpy()[row] for i in (0, 1))
                known = _later(prints, doc)
                spans = _spans(doc[known], tag[known], begin[known], length)
                doc, tag, begin, prints, phrase = (x[~known] for x in (doc, tag, begin, prints, phrase))
                part = (mix(np.where(np.isin(phrase, frequent), prints, phrase)) % np.uint64(parts)).astype(np.int64)
                # Neighbouring suffixes with one phrase and part travel under one head.
                new = np.ones(len(doc), dtype=bool)
                new[1:] = (phrase[1:] != phrase[:-1]) | (part[1:] != part[:-1]) | (doc[1:] != doc[:-1]) | (tag[1:] != tag[:-1]) | (begin[1:] != begin[:-1] + 1)
                first = np.flatnonzero(new)
                heads = np.zeros(len(first), dtype=[("phrase", "u8"), ("doc", "i8"), ("tag", "i4"), ("begin", "i4"), ("n", "i4")])
                heads["phrase"], heads["doc"], heads["tag"], heads["begin"] = phrase[first], doc[first], tag[first], begin[first]
                heads["n"] = np.diff(np.r_[first, len(doc)])
                own = prints[np.argsort(part, kind="stable")]
                part = part[first]
                order = np.argsort(part, kind="stable")
                heads, part = heads[order], part[order]
                cut = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][:len(part)])
                ends = np.r_[0, np.cumsum(heads["n"])]
                out = [(int(part[a]), heads[a:b].tobytes(), own[ends[a]:ends[b]].tobytes(), None) for a, b in zip(cut, np.r_[cut[1:], len(part)])]
                if len(spans[0]):
                    out.append((int(spans[0][0] % parts), None, None, np.array(spans, dtype=np.int64).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                    names=["part", "heads", "prints", "spans"])

    def judge(batches):
        heads, prints, names = [], [], ["doc_id", "tag", "begin", "finish"]

        def made(spans):
            kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array(x).cast(k) for x, k in zip(spans, kinds)], names=names)

        for batch in batches:
            for head, own, spans in zip(*(batch.column(i) for i in (1, 2, 3))):
                if spans.is_valid:
                    yield made(np.frombuffer(spans.as_buffer(), dtype=np.int64).reshape(4, -1))
                else:
                    heads.append(np.frombuffer(head.as_buffer(), dtype=[("phrase", "u8"), ("doc", "i8"), ("tag", "i4"), ("begin", "i4"), ("n", "i4")]).copy())
                    prints.append(np.frombuffer(own.as_buffer(), dtype=np.uint64).copy())
        if heads:
            heads, prints = np.concatenate(heads), np.concatenate(prints)
            start = np.cumsum(heads["n"]) - heads["n"]
            order = np.argsort(heads["doc"], kind="stable")
            heads = heads[order]
            within = np.arange(len(prints)) - np.repeat(np.cumsum(heads["n"]) - heads["n"], heads["n"])
            prints = prints[np.repeat(start[order], heads["n"]) + within]
            doc = np.repeat(heads["doc"], heads["n"])
            later = _later(mix(np.repeat(heads["phrase"], heads["n"]) ^ mix(prints)), doc)
            yield made(_spans(doc[later], np.repeat(heads["tag"], heads["n"])[later], (np.repeat(heads["begin"], heads["n"]) + within)[later], length))

    return (rows.mapInArrow(releasing(split), "part int, heads binary, prints binary, spans binary")
            .repartitionById(parts, "part").mapInArrow(releasing(judge), _SPANS))


def remove_repeats(docs: DataFrame, length: int = REPEAT_WORDS, text: str = "text") -> DataFrame:
    """``docs`` without the words that a document with a smaller doc_id already holds.

    Adds ``n_words`` and ``n_removed``, in place of columns with these names in any case.  Words are runs of anything but ASCII white space.  A removed
    word takes the white space after it along.  Rows without doc_id keep their text; null stays null.
    """
    names = docs.columns
    spans = repeated_spans(docs, length, text).groupBy("doc_id", "tag").agg(F.collect_list(F.struct("begin", "finish")).alias("_spans"))
    spans = spans.withColumnsRenamed({"doc_id": "_id", "tag": "_tag"})
    joined = docs.join(spans, (F.col("doc_id") == F.col("_id")) & (_tag(text) == F.col("_tag")), "left").drop("_id", "_tag")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        column, spans = (batch.column(batch.schema.get_field_index(c)) for c in ("_text", "_spans"))
        rows = np.repeat(np.arange(batch.num_rows), np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
        flat = spans.flatten()
        begin, finish = (flat.field(i).to_numpy() for i in (0, 1))
        n_words, n_removed, texts = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), []
        for words in split_words(column, WHITE_SPACE_WORDS):
            n = len(words.first) - 1
            own = slice(*np.searchsorted(rows, [words.row, words.row + n]))
            base = words.first[rows[own] - words.row]
            change = np.zeros(len(words.code) + 1, np.int64)
            np.add.at(change, base + begin[own], 1)
            np.add.at(change, base + finish[own], -1)
            gone = np.cumsum(change)[:-1] > 0
            n_words[words.row:words.row + n] = np.diff(words.first)
            n_removed[words.row:words.row + n] = np.bincount(words.owner, weights=gone, minlength=n)
            # Bytes go from the start of a removed word to the next word or the end of its text.
            edges = text_bytes(column.slice(words.row, n))[1]
            edges = edges - edges[0]
            until = np.minimum(np.r_[words.start[1:], len(words.data)], edges[1:][words.owner])
            change = np.zeros(len(words.data) + 1, np.int64)
            change[words.start[gone]] += 1
            np.add.at(change, until[gone], -1)
            keep = np.cumsum(change)[:-1] == 0
            ends = np.r_[0, np.cumsum(keep)][edges]
            texts.append(pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(words.data[keep].tobytes())))
        kept = pa.concat_arrays(texts).cast(pa.string()) if texts else pa.array([], pa.string())
        kept = pc.if_else(column.is_valid(), kept, pa.scalar(None, pa.string()))
        return [kept, pa.array(n_words), pa.array(n_removed)]

    done = add_columns(joined.withColumn("_text", F.col(text)), f"{text} string, n_words long, n_removed long", cut)
    return done.select(*[c for c in names if c.lower() not in ("n_words", "n_removed")], "n_words", "n_removed")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds, and a digest of the rest."""
    found = remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
