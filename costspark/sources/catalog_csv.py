"""The rate catalog as headed, quoted UTF-8 CSV snapshots.

Columns are bound by header name, never by position, so files with extra or
reordered columns read correctly.  Text is kept exactly: no trimming, embedded
commas, quotes and line breaks survive, ``NA`` stays text, and null and the
empty string stay distinct.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.functions.numbers import nan_to_null

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("description", "unit", "location", "rate")
SNAPSHOT_COLUMNS = ["entry_id", "description", "unit", "location", "rate", "source", "entered_at"]
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

_TYPES = {"entry_id": "long", "rate": "double", "entered_at": "timestamp"}


# A quoted empty field is read as this marker and then turned back into the
# empty string; an unquoted empty field is null.  Spark would read both as null.
_EMPTY_MARK = "\u0000empty\u0000"


class MissingColumnsError(ValueError):
    """A catalog file lacks a required column."""


def write_catalog_csv(catalog: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write ``catalog`` to a new folder as headed CSV; fails if the folder exists.

    NaN rates are written as empty (null).  Returns ``path``.
    """
    cols = [c for c in (columns or SNAPSHOT_COLUMNS) if c in catalog.columns]
    out = catalog.select(*cols)
    if "rate" in cols:
        out = out.withColumn("rate", nan_to_null(F.col("rate")))
    (out.write.mode("errorifexists")
     .options(**_CSV_OPTIONS)
     .option("quoteAll", "false")
     .option("emptyValue", '""')
     .csv(path))
    return path


# Headers of catalogs kept by hand.
TITLE_HEADERS = {c.capitalize(): c for c in REQUIRED_COLUMNS}


def read_catalog_csv(spark: SparkSession, path: str, required=REQUIRED_COLUMNS,
                     renamed: dict[str, str] | None = None) -> DataFrame:
    """Read a headed catalog CSV, binding columns by exact header name, case included.

    ``renamed`` maps other headers to column names, as :data:`TITLE_HEADERS` does for
    ``Description,Unit,Location,Rate``.  Every field is read as text and cast by name;
    extra columns are dropped.
    Raises :class:`MissingColumnsError` when a required column is absent.
    """
    raw = (spark.read.options(**_CSV_OPTIONS)
           .option("multiLine", "true")
           .option("inferSchema", "false")
           .option("mode", "FAILFAST")
           .option("emptyValue", _EMPTY_MARK)
           .csv(path))
    # Spark compares names in any case, so columns are picked by their place in the header.
    names = [(renamed or {}).get(c, c) for c in raw.columns]
    placed = raw.toDF(*[f"_{i}" for i in range(len(names))])
    raw = placed.select(*[F.col(f"_{names.index(c)}").alias(c) for c in SNAPSHOT_COLUMNS if c in names])
    missing = [c for c in required if c not in raw.columns]
    if missing:
        raise MissingColumnsError(f"catalog {path} lacks columns {missing}")
    present = [c for c in SNAPSHOT_COLUMNS if c in raw.columns]
    exprs = []
    for c in present:
        col = F.col(f"`{c}`")
        if c in _TYPES:  # a quoted empty number or time is null
            col = F.nullif(col, F.lit(_EMPTY_MARK))
        if c == "entered_at":
            exprs.append(F.to_timestamp(col, TIMESTAMP_FORMAT).alias(c))
        elif c in _TYPES:
            exprs.append(col.cast(_TYPES[c]).alias(c))
        else:
            exprs.append(F.when(col == _EMPTY_MARK, F.lit("")).otherwise(col).alias(c))
    out = raw.select(*exprs)
    if "rate" in present:
        out = out.withColumn("rate", nan_to_null(F.col("rate")))
    return out
