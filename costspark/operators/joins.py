"""Joins of very large tables whose keys are unevenly frequent, or mostly not asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOST_HEAVY = 100        # keys that are looked at as possibly heavy
TRACKED = 10_000        # keys that the frequency sketch counts at a time
FILTER_WORDS = 1 << 18  # 64-bit words of the filter, so it never takes more than a few megabytes


def heavy_keys(df: DataFrame, keys: list[str], tasks: int) -> dict[int, int]:
    """Hashes of the keys that hold more rows than an even share of ``tasks``, with the shares that they fill.

    Counts come from a frequency sketch, built in one pass over the key columns.
    """
    row = df.select(F.xxhash64(*keys).alias("key")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(key, {MOST_HEAVY}, {TRACKED})").alias("top")).first()
    share = max(1, row["n"] // max(1, tasks))
    return {x["item"]: -(-x["count"] // share) for x in row["top"] or [] if x["count"] > share}


def spread_join(left: DataFrame, right: DataFrame, keys: list[str] | str) -> DataFrame:
    """``left`` with the columns of ``right``, which holds each key at most once; a left join.

    The rows of a heavy key are dealt out over several parts of the shuffle, each of which gets a copy of
    the key's one row in ``right``.  Rows without a partner get nulls, as do null keys.
    """
    keys = [keys] if isinstance(keys, str) else keys
    spark = left.sparkSession
    heavy = heavy_keys(left, keys, max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    if not heavy:
        return left.join(right, keys, "left")
    key = F.xxhash64(*keys)
    parts = F.coalesce(F.try_element_at(F.create_map(*[F.lit(x) for pair in heavy.items() for x in pair]), key), F.lit(1))
    # Dealt by the content of the row, so that a task which runs again deals it the same way.
    content = F.xxhash64(*[F.col(f"`{f.name}`") for f in left.schema if not isinstance(f.dataType, T.MapType)], F.lit(1))
    dealt = left.withColumn("_part", F.pmod(content, parts).cast("int"))
    copies = right.withColumn("_part", F.explode(F.sequence(F.lit(0), parts.cast("int") - 1)))
    return dealt.join(copies, [*keys, "_part"], "left").drop("_part")


def only_requested(df: DataFrame, requests: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose key may occur in ``requests``, before anything is shuffled.

    A Bloom filter of fixed size goes to every task.  It lets all requested keys pass and stops most
    others; the more different keys are requested, the fewer it stops.
    """
    h = F.xxhash64(*keys)
    word, bit = F.pmod(F.shiftrightunsigned(h, 6), F.lit(FILTER_WORDS)), F.expr(f"shiftleft(1L, cast(xxhash64({', '.join(f'`{k}`' for k in keys)}) & 63 as int))")
    words = requests.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return df.join(F.broadcast(words), (word == F.col("_word")) & (bit.bitwiseAND(F.col("_bits")) != 0), "left_semi")
