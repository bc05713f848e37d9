"""Session helpers: the shared storage root, table loading and stored results."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What reading a table says when nothing has been written there yet.
_NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def build_session(app_name: str = "costspark", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session configured for these jobs: AQE with skew handling, UTC, no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Session key that may point the storage root at a subfolder of the shared
# folder, for example one per run; it can be set on a running session.
STORAGE_ROOT_KEY = "costspark.storage.root"

# Local sessions with no checkpoint folder get one of their own, kept here.
_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for snapshots, models and quarantine tables.

    It is ``costspark.storage.root`` when set, else the cluster's
    ``spark.checkpoint.dir``.  Only a local session with neither gets a
    folder of its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    setting = (spark.conf.get(STORAGE_ROOT_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
               or sc.getConf().get("spark.checkpoint.dir", None))
    if not setting:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        # One folder per user, so models fitted in one local session are found
        # by the next one over the same catalog.
        setting = _LOCAL_ROOTS.setdefault(
            sc.applicationId, os.path.join(tempfile.gettempdir(), f"costspark-store-{os.getuid()}"))
        os.makedirs(setting, exist_ok=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(setting)
    return setting.rstrip("/")


def new_folder(spark: SparkSession, kind: str) -> str:
    """A path that does not exist yet under the storage root, for one new snapshot."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{storage_root(spark)}/{kind}/{stamp}-{uuid.uuid4().hex[:12]}"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, read by name."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def write_snapshot(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    The folder must not exist: snapshots are never overwritten.
    """
    spark = df.sparkSession
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def one_row(spark: SparkSession, **values: str) -> DataFrame:
    """A table of one row in one partition, made without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(*[F.lit(value).alias(name) for name, value in values.items()])


def read_if_complete(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` when a finished write left one there, else None.

    Any other trouble with the storage is raised, not taken for a missing table.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in _NOTHING_THERE:
            return None
        raise


# Part of the key of stored job results: change it whenever a stored job's rules
# change, so results stored by earlier code are not returned.
RESULT_VERSION = "v3"


def stored_result(spark: SparkSession, folder: str) -> DataFrame | None:
    """A finished result stored by :func:`store_result` under ``folder``, or None."""
    marks = read_if_complete(spark, f"{folder}/*.done")
    done = [] if marks is None else sorted(r["path"] for r in marks.collect())
    return spark.read.parquet(done[0]) if done else None


def stored_results(spark: SparkSession, folder: str) -> DataFrame | None:
    """All finished results in the subfolders of ``folder`` as one table, or None."""
    marks = read_if_complete(spark, f"{folder}/*/*.done")
    done = [] if marks is None else sorted((r["path"] for r in marks.collect()), reverse=True)
    first = {path.rpartition("/")[0]: path for path in done}  # as in stored_result
    return spark.read.parquet(*first.values()) if first else None


def store_result(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new attempt under ``folder`` and mark it finished; returns it read back.

    The marker is written after the data, so a write stopped half way leaves an
    attempt without a marker, which :func:`stored_result` never returns.
    """
    attempt = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    return mark_finished(df.sparkSession, attempt)


def mark_finished(spark: SparkSession, attempt: str) -> DataFrame:
    """Mark the table written to ``attempt``, a new subfolder of a result's folder, as that result; returns it."""
    one_row(spark, path=attempt).write.parquet(f"{attempt}.done")
    return spark.read.parquet(attempt)


def fingerprint(df: DataFrame) -> str:
    """A content hash of ``df``: row count and an order-free sum of row hashes.

    Computed as one distributed aggregate; equal tables give equal prints.
    Hashes skip nulls, so each column is hashed with whether it is null.
    """
    cols = [x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']:x}-{int(row['h'] or 0) % (1 << 64):016x}"
