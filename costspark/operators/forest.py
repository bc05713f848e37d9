"""A regression forest over sparse text vectors, grown and applied as Spark jobs.

Every tree learns from a bootstrap sample of the training rows.  Rows with equal
vectors always end in the same leaf, so each tree keeps one row per distinct vector
with the number and the sum of its sampled labels.  A split is the term and weight
that lower the squared error most, out of all terms and weights in the node; only
terms that a text holds cost any work.  Nodes with many vectors are split by joins
and aggregates over the whole cluster, smaller ones are grown to their leaves in one task.

A forest is a table of nodes: ``tree``, ``node`` (1 is the root, 2n and 2n + 1 are the
children of n), ``term`` (-1 in a leaf), ``threshold`` and ``value``, the mean label.
Texts whose weight of the term is above the threshold go to the child 2n + 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costspark.operators.similarity import dense
from costspark.session import new_folder, write_snapshot

NODE_ROWS = 100_000  # a node with no more vectors is grown to its leaves in one task
TREE_PARTS = 20      # groups of trees that are applied in separate tasks
TEXT_ROWS = 100_000  # texts that one task sends through its trees
_CHUNK_ROWS = 1024   # vectors held in dense form at once

NODES = "tree int, node long, term int, threshold double, value double"
_ROWS = "tree int, node long, idx array<int>, w array<double>, n double, total double"


def _sampled(training: DataFrame, trees: int, seed: int) -> DataFrame:
    """Bootstrap samples: per tree and vector, how many labels were drawn and their sum.

    A row is drawn a Poisson number of times, seeded by its content, so that a repeated task draws the same.
    """
    counted = (training.groupBy("idx", "w", "label").agg(F.count(F.lit(1)).alias("copies"))
               .withColumn("vector", F.xxhash64("idx", "w")).withColumn("row", F.xxhash64("vector", "label"))
               .repartition("vector").sortWithinPartitions("vector", "row"))

    def draw(batches):
        for batch in batches:
            if not len(batch):
                continue
            label, copies, vector, row = (batch.column(i).to_numpy() for i in range(2, 6))
            keys = np.c_[np.full(len(row), seed, np.uint32), row.view(np.uint32).reshape(-1, 2)]
            drawn = np.array([np.random.default_rng(key).poisson(c, trees) for key, c in zip(keys, copies)], float)
            first = np.flatnonzero(np.r_[True, vector[1:] != vector[:-1]])
            n, total = np.add.reduceat(drawn, first), np.add.reduceat(drawn * label[:, None], first)
            for tree in range(trees):
                own = np.flatnonzero(n[:, tree])
                at = pa.array(first[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), tree, np.int32)), pa.array(np.ones(len(own), np.int64)), batch.column(0).take(at),
                     batch.column(1).take(at), pa.array(n[own, tree]), pa.array(total[own, tree])], names=["tree", "node", "idx", "w", "n", "total"])

    return counted.mapInArrow(draw, _ROWS)


def _split(rows: DataFrame) -> DataFrame:
    """The best split of each node of ``rows``, found by aggregates; nodes of equal vectors have none."""
    node = ["tree", "node"]
    whole = rows.groupBy(*node).agg(F.sum("n").alias("count"), (F.sum("total") / F.sum("n")).alias("value"))
    falling = Window.partitionBy(*node, "term").orderBy(F.desc("weight"))
    weights = (rows.select(*node, "n", "total", F.explode(F.arrays_zip("idx", "w")).alias("e"))
               .groupBy(*node, F.col("e.idx").alias("term"), F.col("e.w").alias("weight")).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
               .select(*node, "term", "weight", F.sum("n").over(falling).alias("above"), F.sum("total").over(falling).alias("total"),
                       F.coalesce(F.lead("weight").over(falling), F.lit(0.0)).alias("next")))
    off = F.col("total") - F.col("value") * F.col("above")
    gain = off * off * (1 / F.col("above") + 1 / (F.col("count") - F.col("above")))
    middle = (F.col("weight") + F.col("next")) / 2
    threshold = F.when(middle < F.col("weight"), middle).otherwise(F.col("next"))
    return (weights.join(whole, node).where(F.col("above") < F.col("count"))
            .groupBy(*node).agg(F.max_by(F.struct("term", threshold.alias("threshold"), "value"), F.struct(gain, -F.col("term"), "weight")).alias("best"))
            .select(*node, "best.*"))


def _grow(rows: pa.Table, max_depth: int) -> pa.Table:
    """All nodes from the one that holds ``rows`` down to the leaves, level by level."""
    tree, top = rows["tree"][0].as_py(), rows["node"][0].as_py()
    n, total = rows["n"].to_numpy(), rows["total"].to_numpy()
    terms = rows["idx"].combine_chunks()
    owner, term = np.repeat(np.arange(len(n)), terms.value_lengths().to_numpy()), terms.flatten().to_numpy()
    weight = rows["w"].combine_chunks().flatten().to_numpy()
    order = np.lexsort((-weight, term))
    owner, term, weight = owner[order], term[order], weight[order]
    at, depth, levels = np.full(len(n), top), top.bit_length() - 1, []
    while len(at):
        nodes, place = np.unique(at, return_inverse=True)
        count = np.bincount(place, n)
        value = np.bincount(place, total) / count
        off = total - value[place] * n
        # Entries by node and term, heaviest first, with what lies at or above each weight.
        own = place.take(owner)
        order = np.argsort(own.astype(np.uint16) if len(nodes) < 1 << 16 else own, kind="stable")  # short numbers sort much faster
        owner, own, term, weight = owner.take(order), own.take(order), term.take(order), weight.take(order)
        held = np.bincount(own, minlength=len(nodes))  # entries of each node
        new = np.r_[True, (own[1:] != own[:-1]) | (term[1:] != term[:-1])][:len(own)]
        first = np.flatnonzero(new)
        run = np.diff(np.r_[first, len(own)])

        def above(x):
            sums = np.cumsum(x)
            return sums - np.repeat(sums[first] - x[first], run)

        more, off_more = above(n.take(owner)), above(off.take(owner))
        lower = np.r_[np.where(new[1:], 0.0, weight[1:]), 0.0][:len(own)]  # texts without the term weigh 0
        rest = np.repeat(count, held) - more
        gain = np.where((lower < weight) & (rest > 0), off_more ** 2 * (1 / more + 1 / np.maximum(rest, 1)), -1.0)
        best = np.full(len(nodes), -1.0)
        some = np.flatnonzero(held)
        best[some] = np.maximum.reduceat(gain, (np.cumsum(held) - held)[some]) if len(some) else -1.0
        mixed = np.bincount(place, np.abs(off) > 1e-12 * np.abs(total)) > 0
        # Where nothing can be split, no gain is high enough.
        enough = np.where(mixed & (best >= 0) & (depth < max_depth), best, np.inf)
        hit = np.flatnonzero(gain == np.repeat(enough, held))
        split, one = np.unique(own[hit], return_index=True)
        hit = hit[one]
        by, threshold = np.full(len(nodes), -1, np.int32), np.zeros(len(nodes))
        middle = (weight[hit] + lower[hit]) / 2
        by[split], threshold[split] = term[hit], np.where(middle < weight[hit], middle, lower[hit])
        levels.append(pa.table({"tree": np.full(len(nodes), tree, np.int32), "node": nodes, "term": by, "threshold": threshold, "value": value}))
        # Rows of leaves are done, the others go on to the children.
        heavy = np.zeros(len(n), np.int64)
        heavy[owner[(term == np.repeat(by, held)) & (weight > np.repeat(threshold, held))]] = 1
        going = by[place] >= 0
        at, n, total = (2 * at + heavy)[going], n[going], total[going]
        kept = np.flatnonzero(np.repeat(by >= 0, held))
        owner, term, weight = (np.cumsum(going) - 1).take(owner.take(kept)), term.take(kept), weight.take(kept)
        depth += 1
    return pa.concat_tables(levels)


def fit(training: DataFrame, trees: int, max_depth: int, seed: int, node_rows: int = NODE_ROWS, most_vectors: int | None = None) -> DataFrame:
    """The nodes of a forest grown on ``training``: term numbers ``idx``, their weights ``w`` and ``label``.

    ``most_vectors`` is a number that the distinct vectors don't exceed, if one is known.  When all of them fit
    into one node, the samples go straight to the tasks that grow the trees.
    """
    spark = training.sparkSession
    rows, node, upper = _sampled(training, trees, seed), ["tree", "node"], []
    by_joins = most_vectors is None or most_vectors > node_rows
    if by_joins:
        rows = write_snapshot(rows, new_folder(spark, "work/forest_rows"))
    while by_joins:
        large = rows.groupBy(*node).count().where((F.col("count") > node_rows) & (F.col("node") < 1 << max_depth))
        if large.isEmpty():
            break
        found = write_snapshot(_split(rows.join(F.broadcast(large.select(*node)), node)), new_folder(spark, "work/forest_splits"))
        if found.isEmpty():
            break
        upper.append(found)
        heavy = F.exists(F.arrays_zip("idx", "w"), lambda e: (e["idx"] == F.col("term")) & (e["w"] > F.col("threshold")))
        child = F.when(F.col("term").isNull(), F.col("node")).otherwise(2 * F.col("node") + heavy.cast("long"))
        rows = write_snapshot(rows.join(F.broadcast(found.drop("value")), node, "left").select("tree", child.alias("node"), "idx", "w", "n", "total"),
                              new_folder(spark, "work/forest_rows"))
    # A small table can be long work, so it is spread over all cores here.
    tasks = 4 * spark.sparkContext.defaultParallelism
    forest = rows.repartition(tasks, *node).groupBy(*node).applyInArrow(lambda group: _grow(group, max_depth), NODES)
    for found in upper:
        forest = forest.unionByName(found)
    return write_snapshot(forest, new_folder(spark, "work/forest"))


def _walk(texts: pa.Table, nodes: pa.Table, width: int) -> pa.Table:
    """The sum of what the trees in ``nodes`` say about each text, and their number."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    tree, node, term, threshold, value = (nodes[c].to_numpy() for c in ("tree", "node", "term", "threshold", "value"))
    key = (tree.astype(np.int64) << 40) + node
    left, roots = np.searchsorted(key, key + node), np.flatnonzero(node == 1)
    sums = [np.zeros(0)]
    for batch in texts.select(["idx", "w"]).to_batches(_CHUNK_ROWS):
        x, at = dense(batch.column(0), batch.column(1), width), np.tile(roots, (len(batch), 1))
        while (inner := term[at] >= 0).any():
            heavy = x[np.arange(len(x))[:, None], term[at]] > threshold[at]
            at = np.where(inner, left[at] + heavy, at)
        sums.append(value[at].sum(axis=1))
    return pa.table({"text": texts["text"], "part": texts["part"], "total": np.concatenate(sums), "trees": np.full(len(texts), len(roots))})


def predict(forest: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """``text`` and ``prediction``, the mean over all trees, for distinct texts with their ``vec``."""
    blocks = 1 + texts.count() // TEXT_ROWS
    place = ["part", "block"]
    asked = texts.select("text", F.col("vec.index").alias("idx"), F.col("vec.weight").alias("w"), F.pmod(F.xxhash64("text"), F.lit(blocks)).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(TREE_PARTS - 1))).alias("part"))
    nodes = forest.withColumn("part", F.col("tree") % TREE_PARTS).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    said = asked.groupBy(*place).cogroup(nodes.groupBy(*place)).applyInArrow(
        lambda some, trees: _walk(some, trees, width), "text string, part int, total double, trees long")
    # Added in one order, so that a text gets the same rate each time.
    parts = F.array_sort(F.collect_list(F.struct("part", "total")))
    return said.groupBy("text").agg((F.aggregate(parts, F.lit(0.0), lambda total, p: total + p["total"]) / F.sum("trees")).alias("prediction"))
