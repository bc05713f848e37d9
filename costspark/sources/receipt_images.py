"""Bulk text extraction from photographed receipts.

A folder of images is read with Spark's binary file source and each image is
passed to a recogniser (image bytes to text) inside Arrow-batched tasks.  A
failure is recorded in ``error`` for that image and never stops the job.  The
recogniser is supplied by the caller; :func:`tesseract_recognizer` wraps the
Tesseract engine when it and an image library are installed.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TEXT_SCHEMA = "path string, text string, error string"
TASKS_PER_CORE = 16


def tesseract_recognizer() -> Callable[[bytes], str]:
    """A recogniser backed by Tesseract; raises ImportError when it is not installed."""
    import io

    import pytesseract
    from PIL import Image

    def recognize(content: bytes) -> str:
        return pytesseract.image_to_string(Image.open(io.BytesIO(content)))

    return recognize


def extract_texts(spark: SparkSession, folder: str, recognize: Callable[[bytes], str],
                  file_glob: str = "*") -> DataFrame:
    """One row per image file of ``folder``: ``path``, recognised ``text`` or ``error``."""
    images = spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(folder)
    # Spark reads a few small files per task, which then takes longer to start than to run.
    images = images.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)

    def run(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows.append((path, recognize(bytes(content)), None))
                except Exception as exc:
                    rows.append((path, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["path", "text", "error"])

    return images.select("path", "content").mapInPandas(run, TEXT_SCHEMA)
