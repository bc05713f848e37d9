"""Shared DataFrame steps of the corpus operators."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costspark.session import storage_root


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def releasing(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on Arrow batches, followed by handing freed memory back to the system.

    Spark keeps Python workers for later tasks, so what they hold on to would add up over many jobs.
    """

    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
        if trim:
            trim(0)

    return run


def add_columns(df: DataFrame, fields: str, make: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """``df`` with columns that ``make`` computes from each Arrow batch.

    ``fields`` is a schema string.  Columns of ``df`` with the same names, in any case, are replaced.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    rest = [c for c in df.columns if c.lower() not in taken]
    names = rest + new.names

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                own = [batch.column(i) for i, c in enumerate(batch.schema.names) if c.lower() not in taken]
                yield pa.RecordBatch.from_arrays(own + make(batch), names=names)

    return df.mapInArrow(releasing(run), T.StructType([df.schema[c] for c in rest] + list(new)))


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to a new folder of the shared store and read back, which cuts its lineage."""
    path = f"{storage_root(df.sparkSession)}/{kind}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, rows: int, key: str) -> DataFrame:
    """All of ``df``, or about ``rows`` of its rows picked by a hash of ``key`` when it has more."""
    share = rows / max(1, df.count())
    if share >= 1:
        return df
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000))
