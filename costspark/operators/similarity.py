"""Best-match confidence: the highest cosine between a text and any catalog text.

Vectors are unit length and non-negative, so the cosine is a dot product.  The
catalog's distinct vectors are kept in blocks of neighbours: ordered by their
heaviest terms, so that a block holds similar texts.  Each block is known by the
largest weight of every term in it, which bounds the score of any vector there.
A request is first compared with the two most promising blocks, and then only
with blocks whose bound is above the score found so far.  Only the bounds, whose
number is limited, reach the driver and every task; vectors and requests meet by
shuffles, and a block that many requests ask for is searched in several tasks.
"""

from __future__ import annotations

from bisect import bisect_right
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costspark.session import new_folder, write_snapshot

BLOCK_ROWS = 512      # catalog vectors per block
MOST_BLOCKS = 2048    # larger catalogs get larger blocks instead of more
GROUP_ROWS = 20_000   # requests compared with a block in one task
_CHUNK_ROWS = 1024    # vectors held in dense form at once
_ROUNDING = 1e-12


def dense(indices: pa.Array, weights: pa.Array, width: int) -> np.ndarray:
    """Sparse vectors as rows of a matrix with ``width`` columns."""
    out = np.zeros((len(indices), width))
    rows = np.repeat(np.arange(len(indices)), indices.value_lengths().to_numpy(zero_copy_only=False))
    out[rows, indices.flatten().to_numpy()] = weights.flatten().to_numpy()
    return out


def _by_weight(vec: Column) -> Column:
    """The term numbers of a vector, heaviest first."""
    return F.transform(F.array_sort(F.transform(vec, lambda e: F.struct((-e["weight"]).alias("w"), e["index"].alias("i")))),
                       lambda e: e["i"])


def _search(asked: DataFrame, catalog: DataFrame, width: int, group_rows: int) -> DataFrame:
    """The best score of each request (``key``) within the blocks that it asks for."""
    slices = asked.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / group_rows).cast("int").alias("slices"))
    left = asked.join(slices, "block").withColumn("slice", F.pmod(F.xxhash64("key"), F.col("slices")).cast("int"))
    right = catalog.join(slices, "block").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))

    def compare(requests: pa.Table, entries: pa.Table) -> pa.Table:
        best = np.zeros(len(requests))
        for known in entries.select(["idx", "w"]).to_batches(_CHUNK_ROWS):
            block = dense(known.column(0), known.column(1), width).T
            at = 0
            for some in requests.select(["idx", "w"]).to_batches(_CHUNK_ROWS):
                own = best[at:at + len(some)]
                if len(some) and len(known):
                    np.maximum(own, (dense(some.column(0), some.column(1), width) @ block).max(axis=1), out=own)
                at += len(some)
        return pa.table({"key": requests["key"], "confidence": np.clip(best, 0.0, 1.0)})

    names = ["key", "block", "slice", "idx", "w"]
    return (left.select(names).groupBy("block", "slice").cogroup(right.select(names[1:]).groupBy("block", "slice"))
            .applyInArrow(compare, f"key {asked.schema['key'].dataType.simpleString()}, confidence double"))


def best_match(requests: DataFrame, catalog: DataFrame, width: int, key_col: str = "text",
               block_rows: int = BLOCK_ROWS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``key_col`` and ``confidence`` per request vector: the best dot product with the catalog.

    ``requests`` holds ``key_col``, each key once, and ``vec``; ``catalog`` holds ``vec``.  Zero
    vectors and an empty catalog give 0.  Exact but for rounding in the last digits.
    """
    spark = requests.sparkSession
    known = write_snapshot(catalog.select("vec").filter(F.size("vec") > 0).distinct(), new_folder(spark, "work/match_catalog"))
    n_rows = known.count()
    if n_rows == 0:
        return requests.select(key_col, F.lit(0.0).alias("confidence"))
    n_blocks = min(MOST_BLOCKS, ceil(n_rows / block_rows))
    known = write_snapshot(
        known.withColumn("order", _by_weight(F.col("vec"))).repartitionByRange(n_blocks, "order")
        .select(F.spark_partition_id().alias("block"), "order", F.col("vec.index").alias("idx"), F.col("vec.weight").alias("w")),
        new_folder(spark, "work/match_blocks"))

    # At most MOST_BLOCKS rows of at most ``width`` weights, whatever the size of the catalog.
    largest = known.select("block", F.explode(F.arrays_zip("idx", "w")).alias("e")).groupBy("block", "e.idx").agg(F.max("e.w").alias("w")).toPandas()
    first = sorted((r["order"], r["block"]) for r in known.groupBy("block").agg(F.min("order").alias("order")).collect())
    bounds = np.zeros((width, n_blocks))
    bounds[largest["idx"], largest["block"]] = largest["w"]
    shared = spark.sparkContext.broadcast((bounds, first))

    def promising(batches):
        """The block with the highest bound, and the one where the request itself would stand."""
        bounds, first = shared.value
        for batch in batches:
            for part in (batch.slice(at, _CHUNK_ROWS) for at in range(0, len(batch), _CHUNK_ROWS)):
                top = (dense(part.column(1), part.column(2), width) @ bounds).argmax(axis=1).tolist()
                home = [first[max(0, bisect_right(first, (order, n_blocks)) - 1)][1] for order in part.column(3).to_pylist()]
                blocks = pa.array([list({a, b}) if order else [] for a, b, order in zip(top, home, part.column(3).to_pylist())], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], blocks], names=["key", "idx", "w", "blocks"])

    def open_blocks(batches):
        """All blocks that may hold a better match than the one found."""
        bounds, _ = shared.value
        for batch in batches:
            for part in (batch.slice(at, _CHUNK_ROWS) for at in range(0, len(batch), _CHUNK_ROWS)):
                best = np.minimum(part.column(3).to_numpy(), 1 - _ROUNDING)
                above = (dense(part.column(1), part.column(2), width) @ bounds > best[:, None] + _ROUNDING) & (best < 1 - 2 * _ROUNDING)[:, None]
                blocks = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(above.sum(axis=1))], pa.int32()), pa.array(np.nonzero(above)[1], pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], blocks], names=["key", "idx", "w", "blocks"])

    own = requests.select(
        F.col(key_col).alias("key"), F.col("vec.index").alias("idx"), F.col("vec.weight").alias("w"), _by_weight(F.col("vec")).alias("order"))
    schema = f"key {own.schema['key'].dataType.simpleString()}, idx array<int>, w array<double>, blocks array<int>"
    asked = write_snapshot(own.mapInArrow(promising, schema), new_folder(spark, "work/match_requests"))
    each = asked.select("key", "idx", "w", F.explode("blocks").alias("block"))
    found = write_snapshot(_search(each, known, width, group_rows).groupBy("key").agg(F.max("confidence").alias("confidence")), new_folder(spark, "work/match_found"))
    more = asked.drop("blocks").join(found, "key").select("key", "idx", "w", "confidence").mapInArrow(open_blocks, schema)
    more = write_snapshot(more.select("key", "idx", "w", F.explode("blocks").alias("block")), new_folder(spark, "work/match_requests"))
    best = found.unionByName(_search(more, known, width, group_rows)).groupBy("key").agg(F.max("confidence").alias("confidence"))
    return asked.select("key").join(best, "key", "left").select(F.col("key").alias(key_col), F.coalesce("confidence", F.lit(0.0)).alias("confidence"))


def approximate_best_match(requests: DataFrame, catalog: DataFrame, key_col: str = "text",
                           tolerance: float = 0.05) -> DataFrame:
    """``key_col`` and a ``confidence`` at most ``tolerance`` below the exact best match, never above.

    For catalogs too large to compare with every request; all joins are shuffles.
    A request whose vector equals a catalog vector gets 1.  The others start from a
    lower bound: the best score on one term, or with an entry that shares their
    rarest term.  Their terms are then taken from rare to common until the rest
    cannot add up to more than that bound and the tolerance, and every catalog entry
    with one of the terms taken is scored.  A request with no vocabulary term gets 0.
    """
    spark = requests.sparkSession
    # Both sides feed several joins below; write them once to the shared
    # storage folder so the vectors are computed once and lineage is cut.
    cat = write_snapshot(catalog.select("vec").filter(F.size("vec") > 0).distinct()
                         .withColumn("cid", F.xxhash64("vec")), new_folder(spark, "work/approx_catalog"))
    req = write_snapshot(requests.select(key_col, "vec").filter(F.size("vec") > 0).distinct(),
                         new_folder(spark, "work/approx_requests"))
    same = (req.withColumn("cid", F.xxhash64("vec")).join(cat.select("cid", F.col("vec").alias("cvec")), "cid")
            .filter(F.col("vec") == F.col("cvec")).select(key_col, F.lit(1.0).alias("confidence")))
    rest = req.join(same, key_col, "left_anti")

    cat_terms = cat.select("cid", F.explode("vec").alias("e")).select(
        "cid", F.col("e.index").alias("index"), F.col("e.weight").alias("weight"))
    term_stats = cat_terms.groupBy("index").agg(F.count(F.lit(1)).alias("postings"), F.max("weight").alias("most"))
    common_last = Window.partitionBy(key_col).orderBy("postings", "index")
    terms = (rest.select(key_col, F.explode("vec").alias("e")).select(key_col, F.col("e.index").alias("index"),
                                                                      F.col("e.weight").alias("weight"))
             .join(term_stats, "index").withColumn("reach", F.col("weight") * F.col("most"))
             .withColumn("place", F.row_number().over(common_last))
             .withColumn("left", F.sum("reach").over(common_last.rowsBetween(0, Window.unboundedFollowing))))
    terms = write_snapshot(terms, new_folder(spark, "work/approx_terms"))

    def scores(chosen: DataFrame) -> DataFrame:
        """The best score of each request with the catalog entries that hold one of its chosen terms."""
        pairs = chosen.select(key_col, "index").join(cat_terms.select("index", "cid"), "index").select(key_col, "cid").distinct()
        own = F.map_from_entries(F.transform("vec", lambda e: F.struct(e["index"], e["weight"])))
        return (pairs.join(req.select(key_col, own.alias("own")), key_col).join(cat, "cid")
                .select(key_col, F.aggregate("vec", F.lit(0.0), lambda total, e: total + e["weight"] * F.coalesce(
                    F.try_element_at("own", e["index"]), F.lit(0.0))).alias("confidence"))
                .groupBy(key_col).agg(F.max("confidence").alias("confidence")))

    bound = (terms.select(key_col, F.col("reach").alias("confidence")).unionByName(scores(terms.filter("place = 1")))
             .groupBy(key_col).agg(F.max("confidence").alias("confidence")))
    bound = write_snapshot(bound, new_folder(spark, "work/approx_bounds"))
    open_terms = terms.join(bound, key_col).filter(
        (F.col("place") > 1) & (F.col("left") > F.col("confidence") + tolerance)).drop("confidence")
    best = same.unionByName(bound).unionByName(scores(open_terms)).groupBy(key_col).agg(F.max("confidence").alias("confidence"))
    return (requests.select(key_col).distinct().join(best, key_col, "left")
            .select(key_col, F.least(F.lit(1.0), F.coalesce("confidence", F.lit(0.0))).alias("confidence")))
