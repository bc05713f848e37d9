"""Catalog changes applied as they arrive, with exactly-once progress.

The stored catalog is the initial one and a log of changed entries.  Changes are
read as a file stream.  Each micro-batch looks up the entries that it touches,
applies its changes in ``change_id`` order and adds the entries that changed to
the log, deleted ones with a mark; entries that it doesn't touch are never
written.  A commit record, written last, names the next insert number.  A
replayed batch whose commit exists is skipped, and one stopped before its commit
is redone on what earlier batches left, so a restart neither loses nor repeats a
change.  Rejected changes are kept per batch with their reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.operators import catalog as C
from costspark.operators.joins import only_requested
from costspark.session import read_if_complete

CHANGE_SCHEMA = ("change_id long, op string, entry_id long, description string, unit string, "
                 "location string, rate double, changed_at timestamp, editor string")


VALUES = [c for c in C.CATALOG_COLUMNS if c != "entry_id"]
LOG_SCHEMA = "entry_id long, description string, unit string, location string, rate double, deleted boolean, batch_id long"


def _latest_commit(spark: SparkSession, state: str):
    commits = read_if_complete(spark, f"{state}/commits")
    if commits is None:
        return None
    return commits.orderBy(F.desc("batch_id")).first()


def current_catalog(spark: SparkSession, state: str, initial: DataFrame, before: int, asked: DataFrame | None = None) -> DataFrame:
    """The catalog as the batches ``before`` this number left it, or only its entries with an id in ``asked``."""
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{state}/changed") if before else spark.createDataFrame([], LOG_SCHEMA)
    log = log.filter(F.col("batch_id") < before)
    if asked is not None:
        initial, log = (only_requested(df, asked, ["entry_id"]).join(asked, "entry_id", "left_semi") for df in (initial, log))
    last = log.groupBy("entry_id").agg(F.max_by(F.struct(*VALUES, "deleted"), "batch_id").alias("_last"))
    kept = initial.join(last, "entry_id", "left_anti")
    return kept.unionByName(last.filter(~F.col("_last.deleted")).select("entry_id", *[f"_last.{c}" for c in VALUES]))


def _apply_batch(spark: SparkSession, state: str, initial: DataFrame, initial_max: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        done = read_if_complete(spark, f"{state}/commits/batch_id={batch_id}")
        if done is not None:
            return
        last = _latest_commit(spark, state)
        before, base = (0, initial_max) if last is None else (last["batch_id"] + 1, last["next_insert"])
        batch = batch.persist()
        asked = batch.filter(F.col("entry_id").isNotNull()).select("entry_id").distinct()
        touched = current_catalog(spark, state, initial, before, asked).persist()
        result, rejects, next_base = C.apply_in_order(touched, batch, base)
        same = touched.withColumn("_same", F.struct(*VALUES))
        changed = (result.withColumn("deleted", F.lit(False)).join(same.select("entry_id", "_same"), "entry_id", "left")
                   .filter(F.col("_same").isNull() | ~F.col("_same").eqNullSafe(F.struct(*VALUES))).drop("_same"))
        deleted = touched.join(result.select("entry_id"), "entry_id", "left_anti").withColumn("deleted", F.lit(True))
        changed.unionByName(deleted).write.mode("overwrite").parquet(f"{state}/changed/batch_id={batch_id}")
        rejects.select("change_id", "op", "entry_id", "reason").write.mode("overwrite").parquet(
            f"{state}/rejects/batch_id={batch_id}")
        touched.unpersist()
        batch.unpersist()
        record = spark.createDataFrame([(int(next_base),)], "next_insert long")
        record.write.mode("overwrite").parquet(f"{state}/commits/batch_id={batch_id}")
    return run


def run(spark: SparkSession, changes_dir: str, initial: DataFrame, state: str,
        file_glob: str = "*.parquet", files_per_batch: int = 1_000_000) -> DataFrame:
    """Apply every change file available under ``changes_dir`` and return the final catalog.

    All files that are there go into one batch by default, so that changes are applied in
    ``change_id`` order whatever files they came in.  ``state`` is a folder of this stream's log, commits and checkpoint;
    rerunning with the same folder resumes where the last run stopped.
    """
    initial = C.clean_rates(initial).select(*C.CATALOG_COLUMNS)
    initial_max = C.max_entry_id(initial)
    stream = (spark.readStream.schema(CHANGE_SCHEMA).format("parquet")
              .option("pathGlobFilter", file_glob)
              .option("maxFilesPerTrigger", files_per_batch)
              .load(changes_dir))
    query = (stream.writeStream
             .foreachBatch(_apply_batch(spark, state, initial, initial_max))
             .option("checkpointLocation", os.path.join(state, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    last = _latest_commit(spark, state)
    return initial if last is None else current_catalog(spark, state, initial, last["batch_id"] + 1)
