"""Quote requests quoted as they arrive, with a fixed model snapshot.

The model is fitted (or loaded) once before the stream starts and never
refitted.  Each micro-batch is quoted and written to its own folder of the
sink table, replacing that folder on replay, so after a stop and a restart
every request appears exactly once.  Requests are quoted on arrival whatever
their timestamp: nothing is dropped by event time.  Each micro-batch looks up the
whole catalog, so it takes all waiting files up to a total size, not one at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costspark.operators.rate_model import RateModel
from costspark.plans.pricing import quote
from costspark.session import read_if_complete

REQUEST_SCHEMA = "request_id long, description string, location string, quantity double, requested_at timestamp"
BATCH_BYTES = 1 << 30  # size of the request files that one micro-batch takes; at least one file
QUOTE_SCHEMA = ("request_id long, rate double, total double, confidence double, band string, unit string, "
                "historical_rate double, error string")


def run(spark: SparkSession, requests_dir: str, catalog: DataFrame, locations: DataFrame, model: RateModel,
        sink: str, file_glob: str = "*.parquet", batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Quote every request file available under ``requests_dir``; returns the sink table."""
    catalog = catalog.persist()
    locations = locations.persist()

    def quote_batch(batch: DataFrame, batch_id: int) -> None:
        out = quote(batch, catalog, locations, model)
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    stream = (spark.readStream.schema(REQUEST_SCHEMA).format("parquet")
              .option("pathGlobFilter", file_glob)
              .option("maxBytesPerTrigger", batch_bytes)
              .load(requests_dir))
    query = (stream.writeStream.foreachBatch(quote_batch)
             .option("checkpointLocation", f"{sink}-checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    catalog.unpersist()
    locations.unpersist()
    done = read_if_complete(spark, sink)
    if done is None:
        return spark.createDataFrame([], QUOTE_SCHEMA)
    return done.drop("batch_id")
