"""Near duplicates by a chosen-path join on the word shingles of texts.

Each set of shingles is known by a row of sampled shingles (minhashes).  A run splits all sets on a few
of them, the parts again on others, and so on, so similar sets stay together more often than not.  Parts
that are small enough are compared in full.  Enough runs are made to reach the wanted recall.
"""

from __future__ import annotations

from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.llm.frames import documents, releasing, stored
from costspark.llm.words import PLAIN_WORDS, mix, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
SAMPLES = 128        # sampled shingles of each set
FIRST_LEVELS = 2     # levels that every run splits
MOST_LEVELS = 4      # levels down to which large parts are split
PART_SETS = 2000     # sets that one task compares with each other
BITMAP_BITS = 1 << 26  # spares most texts without a partner the way to the join
GROUP_ROWS = 20_000  # sets of small parts that are handled together

_RUN_SHIFT = np.uint64(56)
_SAMPLERS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
_DRAWS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) << np.uint64(40))


def runs_needed(similarity: float, recall: float, levels: int = MOST_LEVELS) -> int:
    """Runs after which a pair of that similarity has met with the wanted probability.

    A node samples each shingle with chance 1 / (similarity x SAMPLES), so that a pair stays together in
    one child on average.
    """
    together = 1.0
    for _ in range(levels):
        together = 1 - (1 - together / SAMPLES) ** SAMPLES
    return min(255, ceil(log(1 - recall) / log(1 - together)))


def _shingles(column: pa.Array, length: int):
    """Owner row and fingerprint of every distinct shingle, a run of rows at a time, in order of both."""
    for words in split_words(column, PLAIN_WORDS):
        at, prints = words.windows(length)
        n = np.diff(words.first)
        short = np.flatnonzero((n > 0) & (n < length))  # a shorter text is one shingle
        owner = np.r_[words.owner[at], short]
        prints = np.r_[prints, words.spans(words.first[short], words.first[short + 1])]
        order = np.lexsort((prints, owner))
        owner, prints = owner[order], prints[order]
        new = np.r_[True, (owner[1:] != owner[:-1]) | (prints[1:] != prints[:-1])][:len(owner)]
        yield owner[new] + words.row, prints[new]


def _heads(owner: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][:len(owner)])


def _set_keys(owner: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First shingle and key of each set; equal sets have equal keys."""
    heads = _heads(owner)
    return heads, mix(np.add.reduceat(mix(prints), heads) if len(heads) else prints).view(np.int64)


def _split(node: np.ndarray, row: np.ndarray, samples: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The children of each node that its set goes to, and the set's row."""
    chance = np.uint64(int(2**64 / (similarity * SAMPLES)))
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for low in range(0, len(node), 4096):
        some, own = node[low:low + 4096], row[low:low + 4096]
        at, which = np.nonzero(mix(some[:, None] ^ _DRAWS) < chance)
        value = samples[own[at], which].astype(np.uint64) | which.astype(np.uint64) << np.uint64(32)
        child = mix(some[at] ^ mix(value + np.uint64(1)))
        # The run stays on top: of several parts with the same pair, that of the first run counts.
        child = some[at] >> _RUN_SHIFT << _RUN_SHIFT | child >> np.uint64(8)
        found.append((child, own[at]))
    return tuple(map(np.concatenate, zip(*found)))


def _samples(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, SAMPLES)


def _met_before(leaves: np.ndarray, a: np.ndarray, b: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Which pairs also share a leaf before ``node``; 0 fills up rows of leaves."""
    out = np.zeros(len(a), bool)
    for low in range(0, len(a), 8192):
        some = slice(low, low + 8192)
        left, right = leaves[a[some]], leaves[b[some]]
        left = np.where(left < node[some, None], left, 0)
        for i in range(leaves.shape[1]):
            own = left[:, i]
            if own.any():
                out[some] |= (own != 0) & (right == own[:, None]).any(axis=1)
    return out


def _pairs(first: np.ndarray, size: np.ndarray, most: int = 1 << 17):
    """All pairs of rows within each part, at most about ``most`` at a time."""
    row = np.repeat(np.arange(len(first)), size)
    at = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    ahead = size[row] - at - 1
    start = first[row] + at
    low, total = 0, np.r_[0, np.cumsum(ahead)]
    while low < len(row):
        high = max(low + 1, int(np.searchsorted(total, total[low] + most, side="right")) - 1)
        n = ahead[low:high]
        a = np.repeat(start[low:high], n)
        yield a, a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n)
        low = high


def _leaf_rows(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    size = column.value_lengths().to_numpy().astype(np.int64)
    out = np.zeros((len(size), max(1, size.max(initial=0))), np.uint64)
    out[np.repeat(np.arange(len(size)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = column.flatten().to_numpy().view(np.uint64)
    return out


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets shares."""
    shingle, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    keep = count[number] > 1
    place = np.cumsum(count > 1) - 1
    owner, number = owner[keep], place[number[keep]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        a, b = np.searchsorted(number, [low, low + 4096])
        held = np.zeros((len(sets), int(number[b - 1]) - low + 1), np.float32)
        held[owner[a:b], number[a:b] - low] = 1
        out += held @ held.T
    return out


def _components(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row is linked with, directly or not."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _cells(found: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The rows in order of their cells, with the first row and the size of each cell."""
    found = found.sort_by([("node", "ascending"), ("low", "ascending"), ("high", "ascending"), ("set", "ascending")])
    key = np.column_stack([found[c].to_numpy() for c in ("node", "low", "high")])
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)][:len(key)])
    return found, first, np.diff(np.r_[first, len(key)])


def _likely(found: pa.Table, similarity: float) -> pa.Table:
    """The sets that sampled shingles show to have a partner in their cell, five deviations below the limit."""
    found, first, size = _cells(found)
    samples = _samples(found["samples"]).astype(np.uint8)
    leaves, node = _leaf_rows(found["leaves"]), found["node"].to_numpy().view(np.uint64)
    side, whole = found["side"].to_numpy(), found["low"].to_numpy() == found["high"].to_numpy()
    least = int(SAMPLES * similarity - 5 * np.sqrt(SAMPLES * similarity * (1 - similarity)))
    wanted = np.zeros(len(found), bool)
    for a, b in _pairs(first, size):
        some = np.flatnonzero(whole[a] | (side[a] != side[b]))
        some = some[np.count_nonzero(samples[a[some]] == samples[b[some]], axis=1) >= least]
        a, b = a[some], b[some]
        new = ~_met_before(leaves, a, b, node[a])
        wanted[a[new]] = wanted[b[new]] = True
    return found.select(["set", "node", "side", "low", "high"]).filter(pa.array(wanted))


def _links(found: pa.Table, similarity: float) -> pa.Table:
    """Per set and cell: the rows it is linked with, and the first set of its connected group."""
    found, first, size = _cells(found)
    leaves, node = _leaf_rows(found["leaves"]), found["node"].to_numpy().view(np.uint64)
    side, copies, key = (found[c].to_numpy() for c in ("side", "copies", "set"))
    whole = found["low"].to_numpy() == found["high"].to_numpy()
    out = []
    for low, n in zip(first.tolist(), size.tolist()):
        sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in found["shingles"].slice(low, n)]
        total, both = np.array(list(map(len, sets)), np.float32), _overlaps(sets)
        near = np.triu(both >= similarity * (total[:, None] + total - both) - 1e-3, 1)
        if not whole[low]:
            near &= side[low:low + n, None] != side[low:low + n]
        a, b = np.nonzero(near)
        new = ~_met_before(leaves, a + low, b + low, node[a + low])
        near[:] = False
        near[a[new], b[new]] = near[b[new], a[new]] = True
        own = slice(low, low + n)
        out.append((key[own], key[own][_components(near)], near @ copies[own]))
    columns = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 3
    return pa.Table.from_arrays(list(map(pa.array, columns)), names=["set", "root", "links"]).filter(pc.greater(pc.field("links"), 0))


def _bitmap(sets: DataFrame) -> np.ndarray:
    """A fixed number of bits that tell most keys that are not in ``sets`` from those that are."""
    place = F.pmod("set", F.lit(BITMAP_BITS))
    pages = sets.groupBy(F.floor(place / 32768).cast("int").alias("page")).agg(F.bitmap_construct_agg(F.pmod(place, F.lit(32768))).alias("bits")).collect()
    out = np.zeros(BITMAP_BITS // 8, np.uint8)
    for page, bits in pages:
        out[page * 4096:(page + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return out


def connected_sets(edges: DataFrame) -> DataFrame:
    """The smallest member, ``root``, of the connected group of each ``a`` or ``b``.

    Groups are halved in height each round, and every round is written to the shared store.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "near-links")
    roots = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")), "near-groups")
    while True:
        near = both.join(roots.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        least = stored(roots.join(near, "a").select("a", "root", F.least("root", "near").alias("near")), "near-groups")
        above = least.select(F.col("a").alias("near"), F.col("near").alias("above"))
        following = stored(least.join(above, "near").select("a", F.least("near", "above").alias("root"), (F.col("root") != F.least("near", "above")).alias("moved")), "near-groups")
        roots = following.select("a", "root")
        if not following.where("moved").head(1):
            return roots


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, length: int = SHINGLE_WORDS, recall: float = RECALL,
                    part_sets: int = PART_SETS, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, ``class_id`` and ``n_links``.

    Two texts are linked if their sets of ``length`` words have a Jaccard similarity of ``similarity`` or
    more.  ``n_links`` counts the other rows that a row is linked with; ``class_id`` is the smallest doc_id
    that it is linked with directly or through others.  A row without doc_id or without words has no
    links, and is a class of its own.
    """

    def read(batches):
        """The key and the sampled shingles of each text."""
        for batch in batches:
            keys, samples = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, SAMPLES), np.uint16)
            for owner, prints in _shingles(batch.column(1), length):
                heads, key = _set_keys(owner, prints)
                if len(heads):
                    keys[owner[heads]] = key
                    samples[owner[heads]] = np.column_stack([mix(np.minimum.reduceat(prints * s, heads)).astype(np.uint16) for s in _SAMPLERS])
            data = pa.py_buffer(samples.tobytes())
            offsets = pa.py_buffer((np.arange(len(keys) + 1, dtype=np.int32) * SAMPLES * 2))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, mask=keys == 0), pa.BinaryArray.from_buffers(pa.binary(), len(keys), [None, offsets, data])],
                                             names=["doc_id", "set", "samples"])

    runs = np.arange(runs_needed(similarity, recall), dtype=np.uint64) << _RUN_SHIFT
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = stored(own.mapInArrow(releasing(read), "doc_id long, set long, samples binary"), "near-rows")
    sets = stored(rows.where("doc_id is not null and set is not null").groupBy("set").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("samples").alias("samples")), "near-sets")

    def begin(batches):
        for batch in batches:
            samples, keys = _samples(batch.column(1)), batch.column(0).to_numpy()
            node, row = np.tile(runs, len(keys)), np.repeat(np.arange(len(keys)), len(runs))
            for _ in range(FIRST_LEVELS):
                node, row = _split(node, row, samples, similarity)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(keys[row])], names=["node", "set"])

    def deeper(batches):
        for batch in batches:
            node, row = _split(batch.column(2).to_numpy().view(np.uint64), np.arange(batch.num_rows), _samples(batch.column(1)), similarity)
            yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), pa.array(batch.column(0).to_numpy()[row])], names=["node", "set"])

    def shared(paths: DataFrame) -> DataFrame:
        """Parts with more than one set; a set comes to a part only once."""
        sizes = stored(paths.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "near-parts")
        return stored(paths.join(sizes, "node"), "near-parts")

    parts = shared(sets.select("set", "samples").mapInArrow(releasing(begin), "node long, set long"))
    leaves = parts.where(F.col("n") <= part_sets)
    for level in range(FIRST_LEVELS, MOST_LEVELS):
        large = parts.where(F.col("n") > part_sets)
        if not large.head(1):
            break
        parts = shared(sets.join(large, "set").select("set", "samples", "node").mapInArrow(releasing(deeper), "node long, set long"))
        leaves = leaves.union(parts.where(F.col("n") <= part_sets) if level + 1 < MOST_LEVELS else parts)

    held = leaves.groupBy("set").agg(F.collect_list("node").alias("leaves"))  # at most a few per run
    known = stored(sets.join(held, "set").select("set", "copies", "leaves", "samples"), "near-sets")
    # A part that no level could make small is dealt out in blocks: each pair of blocks is a cell of its own.
    blocks = F.ceil(F.col("n") / part_sets).cast("int")
    cells = (leaves.withColumn("side", F.pmod(F.xxhash64("set"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("set", "node", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")))
    groups = F.lit(max(rows.sparkSession.sparkContext.defaultParallelism, leaves.count() // GROUP_ROWS))
    group = F.pmod(F.xxhash64("node", "low", "high"), groups).alias("group")
    likely = stored(cells.join(known, "set").groupBy(group).applyInArrow(
        lambda found: _likely(found, similarity), "set long, node long, side int, low int, high int"), "near-pairs")

    asked = rows.sparkSession.sparkContext.broadcast(_bitmap(likely))

    def shingles(batches):
        for batch in batches:
            for owner, prints in _shingles(batch.column(0), length):
                heads, keys = _set_keys(owner, prints)
                _, first = np.unique(keys, return_index=True)
                place = keys[first] % BITMAP_BITS
                first = first[asked.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0]
                data, ends = prints.astype(np.uint32).tobytes(), np.r_[heads, len(prints)] * 4
                yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array([data[ends[i]:ends[i + 1]] for i in first], pa.binary())], names=["set", "shingles"])

    texts = (own.where("doc_id is not null").select("text").mapInArrow(releasing(shingles), "set long, shingles binary")
             .join(likely.select("set").distinct(), "set", "left_semi").groupBy("set").agg(F.first("shingles").alias("shingles")))
    texts = stored(texts.join(known.drop("samples"), "set"), "near-sets")
    links = stored(likely.join(texts, "set").groupBy(group).applyInArrow(
        lambda found: _links(found, similarity), "set long, root long, links long"), "near-links")

    roots = connected_sets(links.where("set != root").select(F.col("set").alias("a"), F.col("root").alias("b")))
    linked = stored(links.groupBy("set").agg(F.sum("links").alias("links")).join(roots.withColumnRenamed("a", "set"), "set")
                    .join(sets.select("set", "id"), "set"), "near-groups")
    classes = stored(linked.groupBy("root").agg(F.min("id").alias("class_id")), "near-groups")
    linked = linked.join(classes, "root").select("set", "class_id", "links")
    classes = stored(sets.select("set", "id", "copies").join(linked, "set", "left").select(
        F.col("set").alias("own"), F.coalesce("class_id", "id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "near-groups")
    return (rows.join(classes, (F.col("set") == F.col("own")) & F.col("doc_id").isNotNull(), "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, that with the smallest doc_id; rows without doc_id all stay."""
    kept = near_duplicates(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns).union(docs.where("doc_id is null"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and its number of links."""
    return near_duplicates(documents(spark, data_dir))
